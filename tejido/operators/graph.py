"""Graph algorithms as iterated DataFrame joins and aggregations.

Both algorithms keep every step a distributed join or aggregation and cut the
lineage with a reliable ``checkpoint`` (written under the shared checkpoint
folder), so a long loop neither grows its plan without bound nor loses its
state with an executor.

* ``connected_components``: the alternating Large-Star / Small-Star algorithm
  (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014),
  which converges in O(log^2 n) rounds whatever the graph's diameter. Labels
  are the vertices themselves, so each component is named by its smallest
  vertex.
* ``pagerank``: power iteration with damping, where vertices without edges
  spread their score evenly over all vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tejido.storage import ensure_checkpoint_dir

#: Most vertices whose smallest neighbour is sent to all tasks.
HOT_VERTICES = 10_000


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _with_smallest(edges: DataFrame, n_edges: int) -> DataFrame:
    """``u, v, m``: each edge with the smallest ``v`` of its ``u``.

    A vertex with more than one in ``HOT_VERTICES`` of all edges is hot. There are at most
    ``HOT_VERTICES`` of them, so they are broadcast, and their edges stay where they are
    instead of meeting in one task.
    """
    mins = edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("_n"))
    is_hot = F.col("_n") * HOT_VERTICES > n_edges
    hot, others = F.broadcast(mins.where(is_hot).drop("_n")), mins.where(~is_hot).drop("_n")
    return edges.join(hot, "u").unionByName(edges.join(hot, "u", "left_anti").join(others, "u"))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Link every neighbour larger than a vertex to the smallest vertex of its
    closed neighbourhood."""
    return _with_smallest(_both_ways(edges), 2 * n_edges).where(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.least("m", "u").alias("v")
    ).distinct()


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them. Edges go from
    the larger vertex to the smaller one, here and in the result."""
    star = _with_smallest(edges, n_edges).select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = edges.groupBy("u").agg(F.min("v").alias("v"))
    return star.union(centre).where(F.col("u") != F.col("v")).distinct()


def _summary(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and a sum of their hashes: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(
    vertices: DataFrame, edges: DataFrame, max_rounds: int = 100
) -> DataFrame:
    """``vertex, component``: the smallest vertex reachable from each vertex.

    ``vertices`` has one column ``vertex``; ``edges`` has ``u, v`` (undirected;
    self loops and repeats are ignored). Vertices without edges are their own
    component.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    current = (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
        .checkpoint(eager=True)
    )
    summary = _summary(current)
    for _ in range(max_rounds):
        before = summary
        # Written too, since the next step reads it several times. It has no more edges than ``current``.
        larger = _large_star(current, before[0]).checkpoint(eager=True)
        current = _small_star(larger, before[0]).checkpoint(eager=True)
        summary = _summary(current)
        if summary == before:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = _both_ways(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return vertices.join(labels, vertices["vertex"] == labels["u"], "left").select(
        "vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component")
    )


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 500,
    steps_per_round: int = 10,
) -> DataFrame:
    """``vertex, score``: PageRank over an undirected graph.

    ``edges`` (``u, v``) are undirected and counted once per distinct pair.
    Each vertex passes ``damping * score / degree`` to each neighbour; the
    scores of vertices without edges are spread over all ``N`` vertices, and
    every vertex receives ``(1 - damping) / N``. Scores sum to 1.

    Vertices without edges receive only the uniform share, so they all hold
    the same score, which follows a scalar recurrence computed on the driver;
    only vertices with edges are iterated as a DataFrame. ``steps_per_round``
    steps are chained per round (each step reads the previous scores once),
    then the scores are checkpointed and the L1 change over the round is
    measured; the loop ends when it drops below ``tol``.
    """
    spark = vertices.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )
    directed = _both_ways(pairs)
    degree = directed.groupBy("u").agg(F.count(F.lit(1)).cast("double").alias("deg"))
    # Each edge u -> v carries 1 / degree(u); every vertex with an edge has a
    # neighbour with a positive score, so it always receives a share and the
    # shares alone list all linked vertices.
    weights = directed.join(degree, "u").select("u", "v", (1.0 / F.col("deg")).alias("w")).checkpoint(eager=True)
    linked = degree.select(F.col("u").alias("vertex")).checkpoint(eager=True)
    n = vertices.count()
    if n == 0:
        return vertices.select("vertex", F.lit(None).cast("double").alias("score"))
    n_linked = linked.count()
    n_alone = n - n_linked

    alone_score = 1.0 / n
    ranks = linked.select("vertex", F.lit(1.0 / n).alias("score"))
    step = 0
    while step < max_iter:
        start, start_alone = ranks, alone_score
        current = ranks
        for _ in range(steps_per_round):
            spread = (1.0 - damping) / n + damping * n_alone * alone_score / n
            received = (
                weights.join(current, weights["u"] == current["vertex"])
                .groupBy("v")
                .agg(F.sum(F.col("score") * F.col("w")).alias("got"))
            )
            current = received.select(
                F.col("v").alias("vertex"), (F.lit(spread) + damping * F.col("got")).alias("score")
            )
            alone_score = spread
            step += 1
        ranks = current.checkpoint(eager=True)
        delta = (
            ranks.join(start.select(F.col("vertex").alias("_v"), F.col("score").alias("_s")), F.col("vertex") == F.col("_v"))
            .agg(F.sum(F.abs(F.col("score") - F.col("_s"))))
            .first()[0]
            or 0.0
        ) + n_alone * abs(alone_score - start_alone)
        if delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} steps")
    scores = vertices.join(ranks, "vertex", "left").select(
        "vertex", F.coalesce(F.col("score"), F.lit(alone_score)).alias("score")
    )
    return scores

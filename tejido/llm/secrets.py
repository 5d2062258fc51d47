"""Secrets in documents, alone or as parts of a credential.

Strong patterns are reported wherever they occur: assignments of long values to names
like ``password``, access identifiers, and long hexadecimal strings. Weak ones say little
alone: an address, a short assigned value, 40 characters of mixed letters and digits.
They are reported only if a part that completes them lies close by in the same document,
which an interval join over the positions of all parts finds.

Only Spark's own functions run here. Spark gives the matches of a pattern but not their
positions; these follow from the lengths of the matches and of the text between them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejido.llm.rows import with_row_ids
from tejido.storage import ensure_checkpoint_dir

#: Most code points between a weak part and the part that completes it.
REACH = 300


@dataclass(frozen=True)
class Kind:
    """A pattern; matches count if ``group`` has ``least`` characters, at most ``most``,
    and fits ``also``. ``needs`` names the kinds of which one must lie close by."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    most: int | None = None
    also: str = ""
    needs: tuple[str, ...] = ()


_ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

KINDS = (
    Kind("assign", _ASSIGNED, group=2, least=12),
    Kind("access", "AKIA[A-Z0-9]+", least=18),
    Kind("hex", "[0-9a-f]{16,}"),
    Kind("value", _ASSIGNED, group=2, least=6, most=11, needs=("endpoint", "access")),
    Kind("key", "(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", also="(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])", needs=("access",)),
    Kind("endpoint", r"""(?:https?|ftp|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?)://[^\s"'<>]+""", needs=("assign", "value", "access")),
)
STRONG = tuple(k.name for k in KINDS if not k.needs)


def _matches(number: int, kind: Kind) -> F.Column:
    """Per match of one kind: characters since the match before, its length, and whether it counts."""
    text, pattern = F.col("text"), F.lit(kind.pattern)
    between = F.transform(F.split(text, kind.pattern, -1), F.length)
    held = F.regexp_extract_all(text, pattern, F.lit(kind.group))
    counts = F.transform(held, lambda m: (F.length(m) >= kind.least) & (F.length(m) <= (kind.most or 1 << 30)) & m.rlike(kind.also))
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    zipped = F.arrays_zip(F.slice(between, 1, F.size(lengths)).alias("gap"), lengths.alias("length"), counts.alias("counts"))
    return F.when(text.rlike(kind.pattern), F.struct(F.lit(number).alias("kind"), zipped.alias("found")))


def find_parts(docs: DataFrame, text: str = "text") -> DataFrame:
    """All matches that count in rows with a ``row_id``: that, ``kind`` (place in
    ``KINDS``), ``start`` and ``end`` in code points."""
    scanned = docs.select("row_id", F.col(text).alias("text"))
    by_kind = scanned.select("row_id", F.explode(F.filter(F.array(*(_matches(i, k) for i, k in enumerate(KINDS))), F.isnotnull)).alias("m"))
    each = by_kind.select("row_id", "m.kind", F.posexplode("m.found").alias("i", "f"))
    so_far = Window.partitionBy("row_id", "kind").orderBy("i")
    end = F.sum(F.col("f.gap") + F.col("f.length")).over(so_far)
    placed = each.select("row_id", "kind", "f.counts", (end - F.col("f.length")).alias("start"), end.alias("end"))
    return placed.where("counts").drop("counts")


def link_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """The strong parts, and the weak ones that begin at most ``reach`` code points before
    or after a part that completes them."""
    names = [k.name for k in KINDS]
    fits = reduce(lambda a, b: a | b, [
        (F.col("kind") == i) & F.col("other").isin([names.index(n) for n in k.needs]) for i, k in enumerate(KINDS) if k.needs
    ])
    strong = F.col("kind").isin([names.index(n) for n in STRONG])
    around = F.sequence(F.floor((F.col("start") - reach) / reach), F.floor((F.col("end") + reach) / reach))
    near = parts.select(F.col("row_id").alias("r"), F.col("kind").alias("other"), F.col("start").alias("s"), F.col("end").alias("e"), F.explode(around).alias("bin"))
    close = (F.col("start") >= F.col("s") - reach) & (F.col("start") <= F.col("e") + reach)
    weak = parts.where(~strong).join(near, (F.col("row_id") == F.col("r")) & (F.floor(F.col("start") / reach) == F.col("bin")) & close & fits, "left_semi")
    return parts.where(strong).unionByName(weak)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the number of matches of each strong kind,
    ``base_sha256`` (digest of their spans) and ``spans``, every reported part as
    ``kind:start:end`` in order. Null and empty texts have none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = with_row_ids(docs.select("doc_id", "text"))
    parts = link_parts(find_parts(docs).checkpoint())
    name = F.array(*(F.lit(k.name) for k in KINDS))
    count = lambda i: F.count(F.when(F.col("kind") == i, 1))
    ordered = F.array_sort(F.collect_list(F.struct("start", "kind", "end")))
    found = parts.groupBy("row_id").agg(*(count(i).alias(f"n_{k}") for i, k in enumerate(STRONG)), ordered.alias("parts"))
    written = lambda parts: F.array_join(F.transform(parts, lambda p: F.concat_ws(":", F.get(name, p["kind"]), p["start"], p["end"])), ",")
    rows = docs.select("doc_id", "row_id").join(found, "row_id", "left")
    base = F.filter("parts", lambda p: p["kind"] < len(STRONG))
    return rows.select(
        "doc_id",
        *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in STRONG),
        F.sha2(F.coalesce(written(base), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(written(F.col("parts")), F.lit("")).alias("spans"),
    )

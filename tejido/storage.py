"""Where jobs keep files that every executor must see.

Checkpoints, written tables and streaming progress all go under the folder the
cluster names in ``spark.checkpoint.dir``. The library never chooses a
machine-local folder itself: when the setting is absent it stops with an error
instead of guessing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def job_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder for one job's files under the shared folder.

    With ``fresh=True`` a new folder name is drawn for this run, so output of
    earlier runs is never mixed in.
    """
    path = "/".join([shared_dir(spark), "tejido", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def measured(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    For a small side of a join: the planner then knows its true size before the
    join starts, and broadcasts it instead of shuffling the large side.
    """
    path = job_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs run inside the block; the earlier ones return after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

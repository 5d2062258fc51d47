"""Physical lines of mainframe-style fixed-width batch files.

A line is kept as raw bytes: the files are Latin-1 (one byte per character),
so decoding is done explicitly by the parser, never by the reader. Two inputs
give the same ``(file_name, line_no, line)`` rows:

* a table that already holds one row per line (``read_batch_lines``);
* the raw files themselves (``read_batch_files``), split across any number of
  tasks, with line numbers rebuilt per file from split offsets.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejido.sources.tables import read_table
from tejido.storage import job_dir

BATCH_LINES_SCHEMA = "file_name string, line_no bigint, line binary"
LAYOUT_SCHEMA = (
    "row_no bigint, elm string, campo string, niv string, formato string, "
    "tipo string, pos_ini int, pos_fin int, longitud int"
)


def read_batch_lines(spark: SparkSession, folder: str, name: str = "batch_lines") -> DataFrame:
    """One row per physical line from a table of batch lines."""
    return read_table(spark, folder, name, BATCH_LINES_SCHEMA)


def read_layout(spark: SparkSession, folder: str, name: str = "record_layout") -> DataFrame:
    """The record layout sheet as a table (one row per sheet row)."""
    return read_table(spark, folder, name, LAYOUT_SCHEMA)


def read_batch_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw batch files as ``(file_name, line_no, line)``.

    Lines are split on LF only, so a CR stays in the line as its last byte and
    a lone CR inside a record is data. The text source hands back the bytes it
    read unchanged, so casting the value to binary recovers them exactly.

    Line numbers are rebuilt without putting a file in one task: each split
    knows its file and starting byte, rows keep their order inside a split, so
    a line's number is the number of lines in earlier splits of its file plus
    its place in its own split. Spark may cut the files differently each time it
    reads them, so they are read once: the lines are written to the shared folder
    with their splits, and everything else reads that copy. Only one row per
    split is aggregated and joined back, and the split table has as many rows as
    the file listing that Spark's driver holds in any case, so it is broadcast
    and the lines stay in their tasks.
    """
    copy = job_dir(spark, "batch_files", fresh=True)
    spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").cast("binary").alias("line"),
    ).write.parquet(copy)
    raw = spark.read.schema("_path string, file_name string, _block long, _row long, line binary").parquet(copy)
    splits = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    per_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(per_file), F.lit(0)).alias("_before"))
    return raw.join(F.broadcast(splits), ["_path", "_block"]).select(
        "file_name",
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def read_joined_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of one batch file that lies at ``path`` in parts, joined in name order.

    The numbers of lines in the parts, one row each, are broadcast.
    """
    lines = read_batch_files(spark, path)
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file_name").agg(F.count("*").alias("_n"))
    parts = parts.select("file_name", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return lines.join(F.broadcast(parts), "file_name").select((F.col("_before") + F.col("line_no")).alias("line_no"), "line")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, length`` of the files at ``path``. Their content is not read.

    A scan skips empty files, so the names come from the listing that Spark's driver
    holds for it.
    """
    found = spark.read.format("binaryFile").load(path)
    names = [(unquote(urlsplit(f).path.rsplit("/", 1)[-1]),) for f in found.inputFiles()]
    sizes = found.select(F.col("_metadata.file_name").alias("file_name"), "length")
    return spark.createDataFrame(names, "file_name string").join(sizes, "file_name", "left").select("file_name", F.coalesce("length", F.lit(0)).alias("length"))

"""Runnable fixed-width jobs over a folder holding ``record_layout`` and
``batch_lines``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.plans import fixed_width as W
from tejido.plans import intake, transactions
from tejido.sinks.csv import read_csv, write_csv
from tejido.sinks.files import write_files
from tejido.sources.batch_lines import list_files, read_batch_files, read_batch_lines, read_joined_lines, read_layout
from tejido.sources.tables import read_table
from tejido.storage import ensure_checkpoint_dir, job_dir, measured

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, tables_dir: str, files: str | None = None) -> tuple[DataFrame, list[W.Leaf]]:
    """Batch lines (from the ``batch_lines`` table, or from raw files at
    ``files``) and the validated leaf fields of the ``record_layout`` table."""
    lines = read_batch_files(spark, files) if files else read_batch_lines(spark, tables_dir)
    return lines, W.collect_leaves(read_layout(spark, tables_dir))


def _parsed_table(spark: SparkSession, tables_dir: str, files: str | None = None) -> tuple[DataFrame, list[W.Leaf]]:
    lines, leaves = _inputs(spark, tables_dir, files)
    return W.parse_records(lines, leaves), leaves


def fixed_width_to_table(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, files: str | None = None
) -> DataFrame:
    """Validate the layout, parse every batch file, write the table as CSV
    (one column per leaf, headed by its name) and report rows per file as a
    table in ``<out>/_manifest``.

    With ``files`` the raw batch files at that path are read (split across
    tasks) instead of the ``batch_lines`` table. The parsed rows are
    checkpointed once; the CSV, the report and the returned rows all read that
    copy.
    """
    ensure_checkpoint_dir(spark)
    parsed, leaves = _parsed_table(spark, tables_dir, files)
    parsed = parsed.checkpoint(eager=True)
    out = out_dir or job_dir(spark, "fixed_width_table", fresh=True)
    write_csv(W.as_columns(parsed, leaves), out)
    report = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_written"))
    report.write.mode("overwrite").parquet(f"{out}/_manifest")
    log.info("parsed table written to %s; rows per file in %s/_manifest", out, out)
    return parsed


def write_csv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the parsed table as one CSV output (record key, then one column
    per leaf), replacing earlier output, and read it back as ``fields``."""
    parsed, leaves = _parsed_table(spark, tables_dir)
    out = out_dir or job_dir(spark, "fixed_width_csv", fresh=True)
    write_csv(W.as_columns(parsed, leaves, ["file_name", "line_no"]), out)
    schema = "file_name string, line_no bigint, " + ", ".join(f"`{lf.name}` string" for lf in leaves)
    back = read_csv(spark, out, schema)
    return back.select(
        "file_name",
        "line_no",
        F.array(*[F.coalesce(F.col(f"`{lf.name}`"), F.lit("")) for lf in leaves]).alias("fields"),
    )


def scan_latin1_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.scan_latin1_records(read_batch_lines(spark, tables_dir))


def layout_leaf_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.layout_leaf_fields(read_layout(spark, tables_dir)).select("row_no", "name", "pos_ini", "pos_fin")


def layout_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.layout_validation(read_layout(spark, tables_dir))


def drop_header_trailer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.drop_header_trailer(read_batch_lines(spark, tables_dir))


def slice_fixed_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, leaves = _inputs(spark, tables_dir)
    return W.slice_fixed_width(W.data_lines(lines), leaves)


def drop_blank_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, leaves = _inputs(spark, tables_dir)
    return W.drop_blank_records(W.data_lines(lines), leaves)


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, leaves = _inputs(spark, tables_dir)
    return W.null_tokens(W.data_lines(lines), leaves)


def strip_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, leaves = _inputs(spark, tables_dir)
    return W.strip_fields(W.data_lines(lines), leaves)


def batch_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, leaves = _inputs(spark, tables_dir)
    return W.batch_file_manifest(lines, leaves)


def fixed_width_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, leaves = _parsed_table(spark, tables_dir)
    return W.fixed_width_field_profile(parsed, leaves)


def numeric_field_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, leaves = _parsed_table(spark, tables_dir)
    return W.numeric_field_validation(parsed, leaves)


def encoding_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.encoding_anomaly_report(read_batch_lines(spark, tables_dir))


def trailer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    leaves = W.collect_leaves(read_layout(spark, tables_dir))
    return W.trailer_reconciliation(read_table(spark, tables_dir, "batch_files"), leaves)


def layout_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.layout_coverage(read_layout(spark, tables_dir))


def fixed_width_hot_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    parsed, leaves = _parsed_table(spark, tables_dir)
    return W.fixed_width_hot_values(parsed.checkpoint(eager=True), leaves)


def typed_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the records with real dates and amounts to ``<out>/transactions``, one column
    per leaf, and every value that is neither to ``<out>/rejected``."""
    ensure_checkpoint_dir(spark)
    parsed, leaves = _parsed_table(spark, tables_dir)
    typed = transactions.typed_transactions(parsed, leaves).checkpoint()
    out = out_dir or job_dir(spark, "typed_transactions", fresh=True)
    transactions.typed_columns(typed, leaves).write.parquet(f"{out}/transactions")
    transactions.rejected_values(typed, leaves).write.parquet(f"{out}/rejected")
    log.info("typed records written to %s", out)
    return typed.drop("fields")


def _deliveries(spark: SparkSession, tables_dir: str, files: str | None) -> tuple[DataFrame, DataFrame, list[W.Leaf]]:
    """Lines of the delivered files, the check of each file, and the layout's leaf fields.

    Deliveries are read from ``files``, or from the ``batch_files`` table, whose files are
    first written out as they were sent.
    """
    leaves = W.collect_leaves(read_layout(spark, tables_dir))
    if files is None:
        files = job_dir(spark, "deliveries", fresh=True)
        write_files(read_table(spark, tables_dir, "batch_files"), files)
    lines = read_batch_files(spark, files)
    return lines, measured(intake.check_deliveries(lines, list_files(spark, files), leaves), "checked_deliveries"), leaves


def batch_file_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files: str | None = None) -> DataFrame:
    """Take in delivered batch files: the parsed records of the good ones go to
    ``<out>/records``, the names of the others to ``<out>/set_aside`` with the reason.

    Without ``files`` the deliveries are those of the ``batch_files`` table. A file that was
    sent before under another name is set aside, whatever the order of arrival.
    """
    lines, checked, leaves = _deliveries(spark, tables_dir, files)
    out = out_dir or job_dir(spark, "batch_file_intake", fresh=True)
    intake.set_aside(checked).write.mode("overwrite").parquet(f"{out}/set_aside")
    records = W.strip_fields(intake.accepted_lines(lines, checked), leaves)
    records.write.mode("overwrite").parquet(f"{out}/records")
    log.info("records written to %s/records, files set aside in %s/set_aside", out, out)
    return spark.read.schema(records.schema).parquet(f"{out}/records")


def batch_file_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files: str | None = None) -> DataFrame:
    """Merge the records of all good deliveries into one outgoing batch file with a trailer
    that matches, and return its lines after the header as written.

    The file lies in ``out_dir`` in parts that form it when joined in name order. An earlier
    outgoing file there is replaced.
    """
    lines, checked, leaves = _deliveries(spark, tables_dir, files)
    out = out_dir or job_dir(spark, "batch_file_merge", fresh=True)
    merged = intake.outgoing_lines(intake.accepted_lines(lines, checked), leaves)
    # The text writer passes bytes on as they are, whatever their encoding.
    merged.select(F.col("line").cast("string")).write.mode("overwrite").option("lineSep", "\n").text(out)
    log.info("outgoing batch file written to %s", out)
    return read_joined_lines(spark, out).where("line_no > 1")

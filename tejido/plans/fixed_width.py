"""Layout-driven parsing of mainframe-style fixed-width batch files.

A layout sheet lists fields by 1-based inclusive positions. Group rows
(``formato`` exactly ``Grupo``, ``GROUP`` or ``GRP``) and rows without an element
number or positions are not fields; every other row is a leaf named
``campo_<elm>``. Each batch file has a header line and a trailer line, chosen by
position only, around its data records.

Cleaning order per field, as a fixed-width reader does it: strip space, tab,
CR and LF; drop the record if every field is then empty; turn exact
not-available tokens into null; strip every Latin-1 whitespace character.

Scale: the layout is a small sheet and is collected once to build one
``select``; records are not shuffled. The only exchange is the per-file
line-number bounds (one row per file), which are written and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tejido.functions.fields import clean_fields
from tejido.functions.text import DEFAULT_NULL_TOKENS, drop_final_cr, latin1_text, reader_trim
from tejido.storage import measured

# Layout formats that mark a group (a container row, not a field); the test is
# exact and case-sensitive.
GROUP_FORMATS = ("Grupo", "GROUP", "GRP")

# Length of one record in the batch files.
RECORD_LENGTH = 680


class Leaf(NamedTuple):
    row_no: int
    name: str
    pos_ini: int
    pos_fin: int
    formato: str | None
    tipo: str | None = None


class LayoutError(ValueError):
    """The layout has fields that make parsing impossible."""


def layout_leaf_fields(layout: DataFrame) -> DataFrame:
    """Leaf fields in sheet order: ``row_no, name, pos_ini, pos_fin`` (+ ``formato``)."""
    is_leaf = (
        F.col("elm").isNotNull()
        & F.col("pos_ini").isNotNull()
        & F.col("pos_fin").isNotNull()
        & (F.col("formato").isNull() | ~F.col("formato").isin(list(GROUP_FORMATS)))
    )
    return (
        layout.where(is_leaf)
        .select(
            "row_no",
            F.concat(F.lit("campo_"), F.col("elm")).alias("name"),
            "pos_ini",
            "pos_fin",
            "formato",
            "tipo",
        )
        .orderBy("row_no")
    )


def layout_validation(layout: DataFrame) -> DataFrame:
    """One row per (leaf, problem): ``duplicate_name``, ``bad_start`` or ``bad_range``.

    An empty result means the layout may be used.
    """
    leaves = layout_leaf_fields(layout)
    same_name = F.count(F.lit(1)).over(Window.partitionBy("name"))
    problems = F.filter(
        F.array(
            F.when(F.col("_same") > 1, F.lit("duplicate_name")),
            F.when(F.col("pos_ini") < 1, F.lit("bad_start")),
            F.when(F.col("pos_fin") < F.col("pos_ini"), F.lit("bad_range")),
        ),
        lambda p: p.isNotNull(),
    )
    return (
        leaves.withColumn("_same", same_name)
        .select("row_no", "name", F.explode(problems).alias("problem"))
    )


def collect_leaves(layout: DataFrame) -> list[Leaf]:
    """Validate the layout and bring its leaf fields to the driver.

    The layout is a sheet of a few hundred rows that describes the columns to
    build, so collecting it is bounded by the sheet, not by the data.
    """
    problems = layout_validation(layout).orderBy("row_no", "problem").collect()
    if problems:
        shown = ", ".join(f"{r.name} (row {r.row_no}): {r.problem}" for r in problems)
        raise LayoutError(f"unusable layout: {shown}")
    return [
        Leaf(r.row_no, r.name, r.pos_ini, r.pos_fin, r.formato, r.tipo)
        for r in layout_leaf_fields(layout).collect()
    ]


def without_final_cr(raw: Column) -> Column:
    """Bytes of a line with one final CR byte removed."""
    return F.when(F.substring(raw, -1, 1) == F.lit(bytearray(b"\r")), raw.substr(F.lit(1), F.length(raw) - 1)).otherwise(
        raw
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line but the first and last of its file, as bytes without a
    final CR: ``file_name, line_no, raw``. Files of one or two lines give no rows.

    The per-file bounds, one row per file, are written first, so that the
    planner knows their size; while they are small enough to broadcast, the
    lines never move.
    """
    bounds = measured(
        lines.groupBy("file_name").agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last")), "file_bounds"
    )
    return (
        lines.join(bounds, "file_name")
        .where((F.col("line_no") > F.col("_first")) & (F.col("line_no") < F.col("_last")))
        .select("file_name", "line_no", without_final_cr(F.col("line")).alias("raw"))
    )


def drop_header_trailer(lines: DataFrame) -> DataFrame:
    """Data lines decoded one byte per character: ``file_name, line_no, text``."""
    return data_lines(lines).select("file_name", "line_no", latin1_text("raw").alias("text"))


def scan_latin1_records(lines: DataFrame) -> DataFrame:
    """Every line decoded one byte per character, final CR removed, with its length."""
    text = drop_final_cr(latin1_text("line"))
    return lines.select("file_name", "line_no", text.alias("text"), F.length(text).alias("n_chars"))


def _spans(leaves: Iterable[Leaf]) -> Column:
    """Where each field starts and how long it is, as one constant array."""
    return F.array(*(F.struct(F.lit(lf.pos_ini).alias("start"), F.lit(lf.pos_fin - lf.pos_ini + 1).alias("length")) for lf in leaves))


def _cut(span: Column) -> Column:
    """A field's characters, cut from the raw bytes and then decoded.

    In Latin-1 a byte is a character, so a byte cut is a character cut; cutting
    bytes is constant time, while cutting decoded (UTF-8) text has to walk the
    line from its start for every field.
    """
    return latin1_text(F.col("raw").substr(span["start"], span["length"]))


def slice_fixed_width(data: DataFrame, leaves: Iterable[Leaf]) -> DataFrame:
    """``fields``: the characters at each leaf's positions, in leaf order,
    partial or empty past the end of the line, untrimmed. ``data`` holds the
    raw data lines (see ``data_lines``)."""
    return data.select("file_name", "line_no", F.transform(_spans(leaves), _cut).alias("fields"))


def has_value(leaves: Iterable[Leaf]) -> Column:
    """True for a raw line with a field that is not empty after the reader trim. The
    search stops at the first one. A field of only A0 bytes counts as a value."""
    return F.exists(_spans(leaves), lambda span: reader_trim(_cut(span)) != "")


def clean_records(data: DataFrame, leaves: list[Leaf], tokens: Iterable[str] = (), strip: bool = False) -> DataFrame:
    """Records with at least one value, each field trimmed, those equal to one of
    ``tokens`` null, and with ``strip`` without Latin-1 whitespace at both ends.

    The lines are cut in batches (see ``clean_fields``): one expression for every field of
    every line costs many times more.
    """
    spans, tokens = [(lf.pos_ini, lf.pos_fin) for lf in leaves], list(tokens)
    schema = StructType([data.schema["file_name"], data.schema["line_no"], StructField("fields", ArrayType(StringType()))])
    return data.select("file_name", "line_no", "raw").mapInArrow(lambda lines: clean_fields(lines, spans, tokens, strip), schema)


def drop_blank_records(data: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """Records with at least one non-blank field, each field reader-trimmed."""
    return clean_records(data, leaves)


def null_tokens(data: DataFrame, leaves: list[Leaf], tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Those records with fields equal to a not-available token (exact, case-sensitive) null."""
    return clean_records(data, leaves, tokens)


def strip_fields(data: DataFrame, leaves: list[Leaf], tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Those records with every non-null field free of Latin-1 whitespace at both ends."""
    return clean_records(data, leaves, tokens, strip=True)


def parse_records(lines: DataFrame, leaves: list[Leaf], tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """The parsed batch table: ``file_name, line_no, fields`` (one per leaf)."""
    return strip_fields(data_lines(lines), leaves, tokens)


def as_columns(parsed: DataFrame, leaves: list[Leaf], keys: Iterable[str] = ()) -> DataFrame:
    """One string column per leaf (headed by its name), after optional key columns."""
    return parsed.select(
        *keys, *[F.col("fields")[i].alias(lf.name) for i, lf in enumerate(leaves)]
    )


def batch_file_manifest(lines: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """Per file: physical lines, dropped edge lines, dropped blank records, rows written."""
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    checked = data_lines(lines).select("file_name", has_value(leaves).alias("kept"))
    data = checked.groupBy("file_name").agg(
        F.count_if(~F.col("kept")).alias("blank_dropped"),
        F.count_if("kept").alias("rows_written"),
    )
    return per_file.join(data, "file_name", "left").select(
        "file_name",
        "lines",
        F.least(F.col("lines"), F.lit(2)).cast("bigint").alias("edge_dropped"),
        F.coalesce(F.col("blank_dropped"), F.lit(0)).cast("bigint").alias("blank_dropped"),
        F.coalesce(F.col("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
    )


def field_values(parsed: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """The parsed table unpivoted to ``file_name, line_no, name, value``."""
    names = F.array(*[F.lit(lf.name) for lf in leaves])
    return parsed.select(
        "file_name",
        "line_no",
        F.explode(F.arrays_zip(names.alias("name"), F.col("fields").alias("value"))).alias("_f"),
    ).select("file_name", "line_no", "_f.name", "_f.value")


def fixed_width_field_profile(parsed: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """Per leaf field: rows, nulls, empty values, distinct values, longest value."""
    values = field_values(parsed, leaves)
    return values.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(F.col("value") == "", 1)).alias("empties"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_chars"),
    )


def numeric_field_validation(parsed: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """Values of fields with format exactly ``N`` that hold a non-digit."""
    numeric = [(i, lf) for i, lf in enumerate(leaves) if lf.formato == "N"]
    pairs = F.array(
        *[F.struct(F.lit(lf.name).alias("name"), F.col("fields")[i].alias("value")) for i, lf in numeric]
    )
    return (
        parsed.select("file_name", "line_no", F.explode(pairs).alias("_f"))
        .select("file_name", "line_no", "_f.name", "_f.value")
        .where(F.col("value").isNotNull() & (F.col("value") != "") & F.col("value").rlike("[^0-9]"))
    )


def encoding_anomaly_report(lines: DataFrame, record_length: int = RECORD_LENGTH) -> DataFrame:
    """Data lines with bytes that suggest a wrong encoding or a broken length.

    Works on the decoded text, where each character is one byte: ``utf8_pair``
    (C2/C3 followed by 80-BF), ``control`` (00-08, 0E-1F, 7F), ``short`` (non-empty
    and under ``record_length``), ``long`` (over it).
    """
    data = drop_header_trailer(lines)
    t = F.col("text")
    n = F.length(t)
    issues = F.filter(
        F.array(
            F.when(t.rlike("[ÂÃ][\u0080-¿]"), F.lit("utf8_pair")),
            F.when(t.rlike("[\u0000-\u0008\u000e-\u001f\u007f]"), F.lit("control")),
            F.when((n > 0) & (n < record_length), F.lit("short")),
            F.when(n > record_length, F.lit("long")),
        ),
        lambda i: i.isNotNull(),
    )
    return data.select("file_name", "line_no", F.explode(issues).alias("issue"))


# Trailer record: ``TRL``, the record count in 9 digits, the amount total in 15.
TRAILER_TAG = "TRL"
TRAILER_COUNT = (4, 9)
TRAILER_AMOUNT = (13, 15)


def amount_field(leaves: list[Leaf]) -> Leaf | None:
    """The widest leaf typed as an amount (``importe``), the first in sheet order if several are as wide."""
    amounts = [lf for lf in leaves if lf.tipo == "importe"]
    return max(amounts, key=lambda lf: (lf.pos_fin - lf.pos_ini, -lf.row_no), default=None)


def trailer_reconciliation(files: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """Check each batch file's trailer against its data lines.

    ``files`` holds ``file_name`` and the raw bytes as ``content``. The trailer is
    the last line that is not blank, if it is not the first and begins with ``TRL``,
    nine digits (the number of data lines) and fifteen (the total, in cents, of
    ``amount_field``). Data lines lie between the first line and the trailer,
    blank ones included; without a trailer, all after the first line are. An
    amount that is cut short or not all digits counts as 0. A file is read
    within its row, so nothing is shuffled.
    """
    amount = F.lit(0).cast("decimal(38,0)")
    total = amount
    if (leaf := amount_field(leaves)) is not None:
        width = leaf.pos_fin - leaf.pos_ini + 1
        digits = lambda line: F.regexp_extract(F.substring(line, leaf.pos_ini, width), f"^[0-9]{{{width}}}$", 0)
        value = lambda line: F.coalesce(F.nullif(digits(line), F.lit("")).cast("decimal(38,0)"), amount)
        total = F.aggregate("_data", amount, lambda so_far, line: (so_far + value(line)).cast("decimal(38,0)"))
    text = F.regexp_replace(latin1_text("content"), "\n\\z", "")
    lines = F.when(F.length("content") > 0, F.transform(F.split(text, "\n", -1), drop_final_cr)).otherwise(F.array().cast("array<string>"))
    written = F.transform("_lines", lambda line, i: F.when(line.rlike("[^ \\t\\r]"), i + 1))
    last = F.coalesce(F.array_max(written), F.lit(0))
    trailer = F.get("_lines", F.col("_last") - 1)
    found = (F.col("_last") > 1) & trailer.rlike("^TRL[0-9]{24}")
    size = F.when(F.col("_found"), F.col("_last") - 2).otherwise(F.greatest(F.size("_lines") - 1, F.lit(0)))
    declared = lambda at, n, kind: F.when(F.col("_found"), F.substring(trailer, at, n).cast(kind))
    checked = (
        files.select("file_name", lines.alias("_lines"))
        .withColumn("_last", last)
        .withColumn("_found", found)
        .withColumn("_data", F.slice("_lines", 2, size))
        .select(
            "file_name",
            F.size("_data").cast("bigint").alias("records"),
            declared(*TRAILER_COUNT, "bigint").alias("declared_records"),
            total.alias("amount"),
            declared(*TRAILER_AMOUNT, "decimal(38,0)").alias("declared_amount"),
        )
    )
    count_ok, amount_ok = F.col("records") == F.col("declared_records"), F.col("amount") == F.col("declared_amount")
    status = (
        F.when(F.col("declared_records").isNull(), "no_trailer")
        .when(count_ok & amount_ok, "ok")
        .when(amount_ok, "count_mismatch")
        .when(count_ok, "amount_mismatch")
        .otherwise("both_mismatch")
    )
    return checked.withColumn("status", status)


def layout_coverage(layout: DataFrame) -> DataFrame:
    """Byte positions of the record that no leaf field covers, or more than one.

    ``position``, ``n_fields`` and the ``names`` of the fields in sheet order, from 1
    to the record length, or to the last position of any leaf beyond it.
    """
    leaves = layout_leaf_fields(layout).where(F.col("pos_fin") >= F.col("pos_ini"))
    covered = leaves.select(F.explode(F.sequence("pos_ini", "pos_fin")).alias("position"), F.struct("row_no", "name").alias("leaf"))
    reach = leaves.agg(F.greatest(F.lit(RECORD_LENGTH), F.max("pos_fin")).alias("reach"))
    places = reach.select(F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("position"))
    names = F.transform(F.array_sort(F.collect_list("leaf")), lambda leaf: leaf["name"]).alias("names")
    found = places.join(covered, "position", "left").groupBy("position").agg(F.count("leaf").cast("int").alias("n_fields"), names)
    return found.where("n_fields != 1")


def fixed_width_hot_values(parsed: DataFrame, leaves: list[Leaf], share: float = 0.05) -> DataFrame:
    """Per leaf field, the non-null values held by at least ``share`` of the
    records: ``name, value, records, fraction``.

    Counts are exact: each (field, value) pair is counted with an aggregation
    that combines map-side, so a value held by most records costs one row per
    task before the shuffle. The record total is counted first (one number
    comes back to the driver) and applied as a literal threshold.
    """
    total = parsed.count()
    values = field_values(parsed, leaves).where(F.col("value").isNotNull())
    counts = values.groupBy("name", "value").agg(F.count(F.lit(1)).alias("records"))
    return counts.where(F.col("records") >= F.lit(share * total)).select(
        "name", "value", "records", (F.col("records") / F.lit(max(total, 1))).alias("fraction")
    )

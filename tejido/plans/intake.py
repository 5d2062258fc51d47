"""Taking in batch files as they are delivered.

A file is accepted if its trailer agrees with its records and no file with the same bytes
goes before it. Everything about a file follows from one aggregation over its lines, which
may lie in any number of splits, so a file that holds a third of all records is no
heavier for any task than many small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejido.functions.text import latin1_text
from tejido.plans.fixed_width import (
    RECORD_LENGTH,
    TRAILER_AMOUNT,
    TRAILER_COUNT,
    TRAILER_TAG,
    Leaf,
    amount_field,
    has_value,
    without_final_cr,
)


def line_amount(raw: Column, leaves: list[Leaf]) -> Column:
    """A line's value in the amount field, 0 if it is cut short or not all digits."""
    nothing = F.lit(0).cast("decimal(38,0)")
    if (leaf := amount_field(leaves)) is None:
        return nothing
    width = leaf.pos_fin - leaf.pos_ini + 1
    value = latin1_text(F.substring(raw, leaf.pos_ini, width))
    return F.when(value.rlike(f"^[0-9]{{{width}}}\\z"), value.cast("decimal(38,0)")).otherwise(nothing)


def check_deliveries(lines: DataFrame, sizes: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """Per delivered file: ``file_name, status, first_copy, last_record``.

    ``lines`` holds ``file_name, line_no, line``, ``sizes`` the ``file_name`` and ``length``
    in bytes of every file, empty ones too. ``status`` compares the trailer with the lines
    between it and the header: ``ok``, ``no_trailer``, ``count_mismatch``,
    ``amount_mismatch`` or ``both_mismatch``. ``first_copy`` is the first name, by bytes,
    of the files with the same content, and ``last_record`` the number of the last line
    before the trailer.
    """
    text = latin1_text("line")
    amount = F.when(F.col("line_no") > 1, line_amount(without_final_cr(F.col("line")), leaves)).otherwise(0)
    filled = F.when(text.rlike(r"[^ \t\r]"), F.struct("line_no", F.substring(text, 1, 27).alias("start"), amount.alias("amount")))
    # Together with the length, 128 bits that depend on every line and its place stand for the content.
    facts = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.sum(amount).cast("decimal(38,0)").alias("total"), F.max(filled).alias("last"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("hash"), F.bit_xor(F.xxhash64("line", "line_no", F.lit(1))).alias("hash2"),
    )
    files = sizes.join(facts, "file_name", "left")
    found = F.coalesce((F.col("last.line_no") > 1) & F.col("last.start").rlike("^TRL[0-9]{24}"), F.lit(False))
    declared = lambda place, kind: F.substring("last.start", *place).cast(kind)
    count_ok = F.col("last.line_no") - 2 == declared(TRAILER_COUNT, "long")
    amount_ok = F.col("total") - F.col("last.amount") == declared(TRAILER_AMOUNT, "decimal(38,0)")
    status = (
        F.when(~F.col("found"), "no_trailer").when(count_ok & amount_ok, "ok")
        .when(amount_ok, "count_mismatch").when(count_ok, "amount_mismatch").otherwise("both_mismatch")
    )
    copies = Window.partitionBy("length", "lines", "hash", "hash2")
    return files.withColumn("found", found).select(
        "file_name", status.alias("status"), F.min("file_name").over(copies).alias("first_copy"), (F.col("last.line_no") - 1).alias("last_record")
    )


def set_aside(checked: DataFrame) -> DataFrame:
    """``file_name, reason`` for every file that is not accepted: ``resent`` for a good file
    that came before, else what is wrong with its trailer."""
    reason = F.when(F.col("status") != "ok", F.col("status")).when(F.col("first_copy") != F.col("file_name"), "resent")
    return checked.select("file_name", reason.alias("reason")).where("reason is not null")


def accepted_lines(lines: DataFrame, checked: DataFrame) -> DataFrame:
    """The lines between header and trailer of the accepted files: ``file_name, line_no, raw``."""
    accepted = checked.where("status = 'ok' and first_copy = file_name").select("file_name", "last_record")
    return lines.join(accepted, "file_name").where("line_no > 1 and line_no <= last_record").select(
        "file_name", "line_no", without_final_cr(F.col("line")).alias("raw")
    )


def outgoing_lines(records: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """The lines of one batch file that holds all ``records`` (as from ``accepted_lines``)
    that are not blank, in order: column ``line``.

    Records go in order of file and line, filled up with blanks to full length; a longer
    one stays whole. The header comes first and a trailer with their number and total last.
    Raises ValueError if either is too large for its place.
    """
    kept = records.where(has_value(leaves))
    count, total = kept.agg(F.count("*"), F.coalesce(F.sum(line_amount(F.col("raw"), leaves)), F.lit(0)).cast("decimal(38,0)")).first()
    numbers = [f"{int(n):0{width}}" for n, (_, width) in ((count, TRAILER_COUNT), (total, TRAILER_AMOUNT))]
    if [len(n) for n in numbers] != [TRAILER_COUNT[1], TRAILER_AMOUNT[1]]:
        raise ValueError(f"{count} records with a total of {total} do not fit in a trailer")
    blanks = F.repeat(F.lit(" "), F.greatest(F.lit(0), RECORD_LENGTH - F.length("raw")))
    ends = [(0, "", 0, bytearray(b"HDR")), (2, "", 0, bytearray((TRAILER_TAG + "".join(numbers)).encode()))]
    lines = records.sparkSession.createDataFrame(ends, "section int, file_name string, line_no long, line binary").union(
        kept.select(F.lit(1), "file_name", "line_no", F.concat("raw", blanks.cast("binary")))
    )
    return lines.orderBy("section", "file_name", "line_no").select("line")

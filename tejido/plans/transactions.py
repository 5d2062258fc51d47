"""Parsed batch records with real dates and money amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tejido.plans.fixed_width import Leaf

DATE, AMOUNT = "fecha", "importe"


def _date(value: Column) -> Column:
    """The date written as ``yyyyMMdd``, or null."""
    return F.when(value.rlike("^[0-9]{8}$") & ~value.startswith("0000"), F.try_to_date(value, "yyyyMMdd"))


def _amount(value: Column, width: Column) -> Column:
    """Cents that fill the field's whole width, as money; a cut amount is none."""
    written = F.regexp_replace(F.concat(F.lit("00"), value), "(..)$", ".$1")
    return F.when(value.rlike("^[0-9]+$") & (F.length(value) == width), written.try_cast("decimal(38,2)"))


def typed_transactions(parsed: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """``parsed`` with ``fechas`` and ``importes``, one element per leaf of that type, and
    ``malos``, the names of those leaves whose value is neither null nor of its type."""
    place = {kind: [i for i, leaf in enumerate(leaves) if leaf.tipo == kind] for kind in (DATE, AMOUNT)}
    values = lambda kind: F.array(*(F.col("fields")[i] for i in place[kind])).cast("array<string>")
    widths = F.array(*(F.lit(leaves[i].pos_fin - leaves[i].pos_ini + 1) for i in place[AMOUNT])).cast("array<int>")
    typed = parsed.select(
        "file_name", "line_no", "fields",
        F.transform(values(DATE), _date).alias("fechas"), F.zip_with(values(AMOUNT), widths, _amount).alias("importes"),
    )
    bad = [(i, F.when(F.col("fields")[i].isNotNull() & F.get(column, F.lit(k)).isNull(), leaves[i].name))
           for kind, column in ((DATE, "fechas"), (AMOUNT, "importes")) for k, i in enumerate(place[kind])]
    names = F.array(*(name for _, name in sorted(bad, key=lambda b: b[0]))).cast("array<string>")
    return typed.withColumn("malos", F.filter(names, F.isnotnull))


def typed_columns(typed: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """One column per leaf after the record's key: a date, an amount or text."""
    seen = {DATE: 0, AMOUNT: 0}
    columns = []
    for i, leaf in enumerate(leaves):
        source, at = {DATE: "fechas", AMOUNT: "importes"}.get(leaf.tipo, "fields"), seen.get(leaf.tipo, i)
        columns.append(F.col(source)[at].alias(leaf.name))
        if leaf.tipo in seen:
            seen[leaf.tipo] += 1
    return typed.select("file_name", "line_no", *columns)


def rejected_values(typed: DataFrame, leaves: list[Leaf]) -> DataFrame:
    """``file_name, line_no, name, value`` of every value named in ``malos``."""
    position = F.array_position(F.array(*(F.lit(leaf.name) for leaf in leaves)), F.col("name"))
    named = typed.select("file_name", "line_no", "fields", F.explode("malos").alias("name"))
    return named.select("file_name", "line_no", "name", F.element_at("fields", position.cast("int")).alias("value"))

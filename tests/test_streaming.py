"""Streaming jobs on inputs landed by the test itself (all rows made up):
late pages fill gaps and replace copies, a restart resumes, a repeated file
name adds nothing, late-dated sales still update their month."""

from __future__ import annotations

import json
import time
import uuid
from pathlib import Path

from pyspark.sql import functions as F
from tejido.streaming import fixed_width as fixed_width_stream
from tejido.streaming import sales as sales_stream

ENVELOPE = "genre string, market string, offset bigint, fetched string, body string"


def _land(spark, rows, schema, landing):
    df = spark.createDataFrame(rows, schema)
    if "fetched" in df.columns:
        df = df.selectExpr("genre", "market", "offset", "cast(fetched as timestamp) as fetched_at", "body")
    df.coalesce(1).write.parquet(f"{landing}/{uuid.uuid4().hex}")


def _page(genre, offset, names, fetched, total=50):
    items = [{"name": n, "popularity": p} for n, p in names]
    return (genre, "CO", offset, fetched, json.dumps({"tracks": {"total": total, "items": items}}))


def test_fixed_width_stream_takes_the_first_of_two_files_of_one_name(spark, scratch):
    landing, table, ledger, ckpt = (f"{scratch}/{x}" for x in ("in", "table", "ledger", "ckpt"))
    layout = spark.createDataFrame(
        [(1, "1", "a", "03", "N", None, 1, 3, 3)],
        "row_no bigint, elm string, campo string, niv string, formato string, tipo string, pos_ini int, pos_fin int, longitud int",
    )
    for lines in ([b"HDR", b"111", b"TRL"], [b"HDR", b"222", b"333", b"444", b"TRL"]):
        _land(spark, [("f", i + 1, bytearray(x)) for i, x in enumerate(lines)], "file_name string, line_no bigint, line binary", landing)
        time.sleep(1.1)
    got = fixed_width_stream.fixed_width_file_stream(spark, f"{landing}/*/*.parquet", layout, table, ledger, ckpt, files_per_batch=None)
    assert [r.fields for r in got.collect()] == [["111"]]


def test_fixed_width_stream_ingests_each_file_once(spark, scratch):
    landing, table, ledger, ckpt = (f"{scratch}/{x}" for x in ("in", "table", "ledger", "ckpt"))
    pattern = f"{landing}/*/*.parquet"
    layout = spark.createDataFrame(
        [(1, "1", "a", "03", "N", None, 1, 3, 3), (2, "2", "b", "03", "A", None, 4, 5, 2), (3, "3", "g", "02", "GRP", None, 1, 5, 5)],
        "row_no bigint, elm string, campo string, niv string, formato string, tipo string, pos_ini int, pos_fin int, longitud int",
    )
    schema = "file_name string, line_no bigint, line binary"

    def file_rows(name, records):
        lines = [b"HDR", *records, b"TRL"]
        return [(name, i + 1, bytearray(b)) for i, b in enumerate(lines)]

    _land(spark, file_rows("a.txt", [b"001xy", b"     ", b"002NA"]), schema, landing)
    got = fixed_width_stream.fixed_width_file_stream(spark, pattern, layout, table, ledger, ckpt)
    assert sorted((r.file_name, r.line_no, tuple(r.fields)) for r in got.collect()) == [
        ("a.txt", 2, ("001", "xy")),
        ("a.txt", 4, ("002", None)),
    ]
    _land(spark, file_rows("b.txt", [b"003zz"]), schema, landing)
    _land(spark, file_rows("a.txt", [b"999qq"]), schema, landing)
    got = fixed_width_stream.fixed_width_file_stream(spark, pattern, layout, table, ledger, ckpt)
    assert sorted((r.file_name, r.line_no) for r in got.collect()) == [("a.txt", 2), ("a.txt", 4), ("b.txt", 2)]


def test_sales_stream_updates_old_months(spark, scratch):
    landing, out, ckpt = (f"{scratch}/{x}" for x in ("in", "out", "ckpt"))
    pattern = f"{landing}/*/*.parquet"
    clientes = spark.createDataFrame([(1, "a", 1, "X"), (2, "b", 1, None)], "id_cliente bigint, nombre string, edad bigint, ciudad string")
    schema = "id_venta bigint, id_cliente bigint, id_producto bigint, fecha string, cantidad bigint"
    _land(spark, [(1, 1, 1, "2024-01-10", 2), (2, 2, 1, "2024-05-01", 1)], schema, landing)
    sales_stream.sales_city_month_stream(spark, pattern, clientes, out, ckpt, compact_every=2)
    _land(spark, [(3, 1, 1, "2024-01-20", 3), (4, 9, 1, "2024-01-20", 3)], schema, landing)
    _land(spark, [(5, 1, 1, "bad", None)], schema, landing)
    _land(spark, [(6, 2, 1, "2024-05-02", None)], schema, landing)
    _land(spark, [(7, 2, 1, "2024-05-03", None)], schema, landing)
    sales_stream.sales_city_month_stream(spark, pattern, clientes, out, ckpt, compact_every=2)
    _land(spark, [(8, 2, 1, "2024-05-04", None)], schema, landing)
    got = sales_stream.sales_city_month_stream(spark, pattern, clientes, out, ckpt, compact_every=2)
    rows = sorted(((r.ciudad or ""), (r.mes or ""), r.transacciones, r.unidades) for r in got.collect())
    assert rows == [("", "2024-05", 4, 1), ("X", "", 1, None), ("X", "2024-01", 2, 5)]
    assert len(list(Path(out, "_snapshots").iterdir())) >= 2
    assert got.where(F.col("ciudad").isNull()).count() == 1

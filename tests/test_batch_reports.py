"""Trailers, layout coverage and record joins of the fixed-width reports."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tejido.jobs import fixed_width as jobs
from tejido.plans import fixed_width as W
from tejido.sources.batch_lines import read_batch_files, read_batch_lines


def _expected(content: bytes, start: int, end: int):
    lines = [line[:-1] if line.endswith("\r") else line for line in content.decode("latin-1").split("\n")]
    if lines[-1] == "" and not content.endswith(b"\r"):
        lines.pop()
    filled = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
    last = filled[-1] if filled else 0
    found = last > 0 and re.match("TRL([0-9]{9})([0-9]{15})", lines[last])
    data = lines[1:last] if found else lines[1:]
    width = end - start + 1
    amount = sum(int(v) for line in data if re.fullmatch(f"[0-9]{{{width}}}", v := line[start - 1 : end]))
    declared = (int(found[1]), int(found[2])) if found else (None, None)
    right = (declared[0] == len(data), declared[1] == amount)
    status = {(True, True): "ok", (False, True): "count_mismatch", (True, False): "amount_mismatch", (False, False): "both_mismatch"}[right]
    return len(data), declared[0], amount, declared[1], status if found else "no_trailer"


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_trailers_equal_a_plain_reading(spark, request, folder):
    path = request.getfixturevalue(folder)
    field = W.amount_field(W.collect_leaves(jobs.read_layout(spark, path)))
    files = pq.read_table(f"{path}/batch_files.parquet").to_pylist()
    found = {r.file_name: tuple(r)[1:] for r in jobs.trailer_reconciliation(spark, path).collect()}
    assert found == {f["file_name"]: _expected(f["content"], field.pos_ini, field.pos_fin) for f in files}


def test_positions_covered_by_no_field_or_several(spark, sf01):
    spans = [(f.name, f.pos_ini, f.pos_fin) for f in jobs.layout_leaf_fields(spark, sf01).orderBy("row_no").collect()]
    expected = {p: names for p in range(1, 681) if len(names := [n for n, a, b in spans if a <= p <= b]) != 1}
    found = {r.position: r.names for r in jobs.layout_coverage(spark, sf01).collect()}
    assert found == expected


def test_records_are_not_shuffled(spark, sf01, scratch):
    """Files as large as these no longer count as small enough to broadcast, their bounds do."""
    line = b"x" * 680
    for name in ("a", "b"):
        with open(f"{scratch}/{name}.txt", "wb") as f:
            f.write(b"\n".join([b"HDR", *[line] * 200, b"TRL"]))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        for lines in (read_batch_lines(spark, sf01), read_batch_files(spark, scratch)):
            plan = W.data_lines(lines)._jdf.queryExecution().executedPlan().toString().splitlines()
            assert any("BroadcastHashJoin" in line for line in plan) and not any("SortMergeJoin" in line for line in plan)
            moved = [plan[i + 1] for i, line in enumerate(plan) if "hashpartitioning" in line]
            assert all("HashAggregate" in line for line in moved), moved
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

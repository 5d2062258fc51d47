"""Intake of delivered batch files against a plain reading of their bytes."""

from __future__ import annotations

from pathlib import Path

import fixed_width_reference as ref
import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows

from tejido.jobs import fixed_width as jobs


def _expected(path):
    contents = {r["file_name"]: r["content"] for r in pq.read_table(f"{path}/batch_files.parquet").to_pylist()}
    status = {r.file_name: r.status for r in _STATUS[path]}
    leaves, records, aside, seen = ref.leaves(path), [], [], set()
    for name in sorted(contents, key=str.encode):
        content = contents[name]
        if status[name] != "ok" or content in seen:
            aside.append((name, "resent" if status[name] == "ok" else status[name]))
            continue
        seen.add(content)
        lines = [ref.text(line) for line in content.split(b"\n")]
        last = max(i for i, line in enumerate(lines) if line.strip(" \t\r"))
        for n, line in enumerate(lines[1:last], 2):
            values = [line[f["pos_ini"] - 1 : f["pos_fin"]].strip(" \t\r\n") for f in leaves]
            if any(values):
                records.append((name, n, tuple(None if v in ref.TOKENS else v.strip(ref.LATIN1_WS) for v in values)))
    return records, aside


_STATUS = {}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_good_files_are_parsed_and_others_set_aside(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    _STATUS[path] = jobs.trailer_reconciliation(spark, path).collect()
    records, aside = _expected(path)
    found = jobs.batch_file_intake(spark, path, out_dir=scratch)
    assert_same_rows([(r.file_name, r.line_no, tuple(r.fields)) for r in found.collect()], records)
    assert_same_rows(spark.read.parquet(f"{scratch}/set_aside").collect(), aside)
    assert {"resent", "no_trailer"} <= {reason for _, reason in aside}


def test_files_are_written_byte_for_byte(spark, sf01, scratch):
    from tejido.sinks.files import write_files

    files = spark.read.parquet(f"{sf01}/batch_files.parquet")
    write_files(files, f"{scratch}/landed")
    for r in files.collect():
        with open(f"{scratch}/landed/{r.file_name}", "rb") as f:
            assert f.read() == bytes(r.content)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_merged_file_is_accepted_with_the_same_records(spark, request, folder, scratch):
    path = request.getfixturevalue(folder)
    before = [tuple(r.fields) for r in jobs.batch_file_intake(spark, path, out_dir=f"{scratch}/first").orderBy("file_name", "line_no").collect()]
    for _ in range(2):  # the second run replaces the first one's file
        lines = {r.line_no: bytes(r.line) for r in jobs.batch_file_merge(spark, path, out_dir=f"{scratch}/out").collect()}
    assert sorted(lines) == list(range(2, len(before) + 3))
    parts = b"".join(part.read_bytes() for part in sorted(Path(f"{scratch}/out").glob("part-*")))
    assert parts.startswith(b"HDR") and parts.split(b"\n")[1:-1] == [lines[n] for n in sorted(lines)]
    Path(f"{scratch}/sent").mkdir()
    Path(f"{scratch}/sent/merged.txt").write_bytes(parts)
    again = jobs.batch_file_intake(spark, path, out_dir=f"{scratch}/second", files=f"{scratch}/sent")
    assert [tuple(r.fields) for r in again.orderBy("line_no").collect()] == before
    assert spark.read.parquet(f"{scratch}/second/set_aside").count() == 0


def test_merge_of_nothing_is_a_trailer_of_zeros(spark, sf01, scratch):
    Path(f"{scratch}/sent").mkdir()
    # A made-up delivery without a trailer: nothing is accepted.
    Path(f"{scratch}/sent/a.txt").write_bytes(b"HDR\nrecord\n")
    found = jobs.batch_file_merge(spark, sf01, out_dir=f"{scratch}/out", files=f"{scratch}/sent").collect()
    assert [(r.line_no, bytes(r.line)) for r in found] == [(2, b"TRL" + b"0" * 24)]

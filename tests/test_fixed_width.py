"""Fixed-width plans against a brute-force parse, plus layout and file cases
built here."""

from __future__ import annotations

import itertools
import threading
from collections import Counter

import fixed_width_reference as ref
import pytest
from helpers import assert_same_rows

from tejido.jobs import fixed_width as jobs
from tejido.plans import fixed_width as W
from tejido.sources.batch_lines import read_batch_files


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rows(df):
    return [(r.file_name, r.line_no, tuple(r.fields)) for r in df.collect()]


def test_parsed_table(spark, folder, scratch):
    expected = [(f, n, tuple(v)) for f, n, v in ref.parsed(folder)]
    assert_same_rows(_rows(jobs.fixed_width_to_table(spark, folder, out_dir=f"{scratch}/t")), expected)


def test_slices_and_stages(spark, folder):
    assert_same_rows(_rows(jobs.slice_fixed_width(spark, folder)), [(f, n, tuple(v)) for f, n, v in ref.sliced(folder)])
    kept = [(f, n, tuple(x.strip(" \t\r\n") for x in v)) for f, n, v in ref.sliced(folder)]
    kept = [r for r in kept if any(x != "" for x in r[2])]
    assert_same_rows(_rows(jobs.drop_blank_records(spark, folder)), kept)
    nulls = [(f, n, tuple(None if x in ref.TOKENS else x for x in v)) for f, n, v in kept]
    assert_same_rows(_rows(jobs.null_tokens(spark, folder)), nulls)
    assert_same_rows(_rows(jobs.strip_fields(spark, folder)), [(f, n, tuple(v)) for f, n, v in ref.parsed(folder)])


def test_edges_and_latin1(spark, folder):
    expected = list(ref.data_lines(folder))
    assert_same_rows(jobs.drop_header_trailer(spark, folder).collect(), expected)
    all_lines = [(f, n, ref.text(raw), len(ref.text(raw))) for f, ls in ref.files(folder).items() for n, raw in ls]
    assert_same_rows(jobs.scan_latin1_records(spark, folder).collect(), all_lines)


def test_layout(spark, folder):
    expected = [(lf["row_no"], lf["name"], lf["pos_ini"], lf["pos_fin"]) for lf in ref.leaves(folder)]
    assert_same_rows(jobs.layout_leaf_fields(spark, folder).collect(), expected, ordered=True)
    assert jobs.layout_validation(spark, folder).count() == 0


def test_write_csv_round_trip(spark, folder, scratch):
    expected = [(f, n, tuple("" if x is None else x for x in v)) for f, n, v in ref.parsed(folder)]
    assert_same_rows(_rows(jobs.write_csv_job(spark, folder, out_dir=f"{scratch}/csv")), expected)


def test_manifest_and_reports(spark, folder):
    per_file = ref.files(folder)
    kept = Counter(f for f, _, _ in ref.parsed(folder))
    data = Counter(f for f, _, _ in ref.data_lines(folder))
    expected = [(f, len(ls), min(len(ls), 2), data[f] - kept[f], kept[f]) for f, ls in per_file.items()]
    assert_same_rows(jobs.batch_file_manifest(spark, folder).collect(), expected)

    lv = ref.leaves(folder)
    numeric = []
    values = {lf["name"]: [] for lf in lv}
    for f, n, v in ref.parsed(folder):
        for lf, x in zip(lv, v):
            values[lf["name"]].append(x)
            if lf["formato"] == "N" and x not in (None, "") and not all("0" <= c <= "9" for c in x):
                numeric.append((f, n, lf["name"], x))
    assert_same_rows(jobs.numeric_field_validation(spark, folder).collect(), numeric)
    profile = [
        (name, len(xs), xs.count(None), xs.count(""), len({x for x in xs if x is not None}),
         max((len(x) for x in xs if x is not None), default=None))
        for name, xs in values.items()
    ]
    assert_same_rows(jobs.fixed_width_field_profile(spark, folder).collect(), profile)

    issues = []
    for f, n, t in ref.data_lines(folder):
        b = t.encode("latin-1")
        if any(b[i] in (0xC2, 0xC3) and 0x80 <= b[i + 1] <= 0xBF for i in range(len(b) - 1)):
            issues.append((f, n, "utf8_pair"))
        if any(c <= 0x08 or 0x0E <= c <= 0x1F or c == 0x7F for c in b):
            issues.append((f, n, "control"))
        if 0 < len(b) < 680:
            issues.append((f, n, "short"))
        if len(b) > 680:
            issues.append((f, n, "long"))
    assert_same_rows(jobs.encoding_anomaly_report(spark, folder).collect(), issues)


# The layouts and files below are made up for the test.
LAYOUT = "row_no bigint, elm string, campo string, niv string, formato string, tipo string, pos_ini int, pos_fin int, longitud int"


def test_layout_problems(spark):
    rows = [
        (1, "1", "g", "01", "GRP", None, 1, 5, 5),
        (2, "2", "a", "02", "grp", None, 1, 3, 3),
        (3, "2", "b", "02", None, None, 0, 2, 3),
        (4, "4", "c", "02", "N", None, 5, 4, 0),
        (5, None, "note", None, None, None, None, None, None),
    ]
    layout = spark.createDataFrame(rows, LAYOUT)
    got = sorted((r.row_no, r.problem) for r in W.layout_validation(layout).collect())
    assert got == [(2, "duplicate_name"), (3, "bad_start"), (3, "duplicate_name"), (4, "bad_range")]
    with pytest.raises(W.LayoutError):
        W.collect_leaves(layout)


def test_raw_files_many_splits(spark, scratch):
    # Each file ends with a blank line after its trailer.
    body = [b"HDR", *[(b"%05d\xf1\xc3\xb1 NA" % i) for i in range(3000)], b"TRL", b"", b""]
    for k in range(3):
        data = b"\r\n".join(body) if k == 1 else b"\n".join(body)
        with open(f"{scratch}/f{k}.txt", "wb") as fh:
            fh.write(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_batch_files(spark, scratch)
        got = {(r.file_name, r.line_no): bytes(r.line) for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for k in range(3):
        expect = body[:-1] if k != 1 else [b + b"\r" for b in body[:-1]]
        for n, raw in enumerate(expect, 1):
            assert got[(f"f{k}.txt", n)] == raw
    leaves = [W.Leaf(1, "campo_1", 1, 5, "N"), W.Leaf(2, "campo_2", 6, 8, "A"), W.Leaf(3, "campo_3", 10, 11, None)]
    parsed = W.parse_records(lines, leaves).collect()
    # The blank last line is taken as the trailer, so each TRL line stays as data.
    assert len(parsed) == 3 * 3001
    rec = next(r for r in parsed if r.file_name == "f0.txt" and r.line_no == 2)
    assert list(rec.fields) == ["00000", "ñÃ±", None]


def test_raw_files_while_the_cluster_changes(spark, scratch):
    """Spark cuts files by the number of cores; here that number changes all the time."""
    for k in range(3):
        with open(f"{scratch}/f{k}.txt", "wb") as fh:
            fh.write(b"\n".join(b"%d-%05d" % (k, i) for i in range(1, 20_001)))
    stop = threading.Event()

    def change():
        cores = itertools.cycle([1, 16, 3, 40])
        while not stop.wait(0.02):
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", str(next(cores)))

    changing = threading.Thread(target=change)
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    changing.start()
    try:
        for _ in range(3):
            lines = read_batch_files(spark, scratch)
            right = lines.where("cast(line as string) = concat(substring(file_name, 2, 1), '-', lpad(line_no, 5, '0'))")
            assert lines.count() == right.count() == 60_000
    finally:
        stop.set()
        changing.join()
        for name in ("leafNodeDefaultParallelism", "files.openCostInBytes"):
            spark.conf.unset(f"spark.sql.{name}")


def test_raw_files_packed_in_one_partition(spark, scratch):
    # Made-up small files: several land in one scan partition.
    expected = {}
    for k in range(5):
        lines = [b"HDR", *[b"%d-%03d" % (k, i) for i in range(k + 2)], b"TRL"]
        with open(f"{scratch}/s{k}.txt", "wb") as fh:
            fh.write(b"\n".join(lines) + b"\n")
        for n, raw in enumerate(lines, 1):
            expected[(f"s{k}.txt", n)] = raw
    got = {(r.file_name, r.line_no): bytes(r.line) for r in read_batch_files(spark, scratch).collect()}
    assert got == expected


def test_job_reads_raw_files(spark, sf01, scratch):
    # The lines of the given table written back out as raw files.
    per_file = ref.files(sf01)
    for name, lines in per_file.items():
        with open(f"{scratch}/{name}", "wb") as fh:
            fh.write(b"\n".join(raw for _, raw in lines) + b"\n")
    from_files = jobs.fixed_width_to_table(spark, sf01, out_dir=f"{scratch}/o1", files=f"{scratch}/*.txt")
    expected = [(f, n, tuple(v)) for f, n, v in ref.parsed(sf01)]
    assert_same_rows(_rows(from_files), expected)


def test_hot_values(spark, folder):
    lv = ref.leaves(folder)
    rows = list(ref.parsed(folder))
    counts = Counter((lf["name"], v) for _, _, vals in rows for lf, v in zip(lv, vals) if v is not None)
    expected = [(n, v, c, c / len(rows)) for (n, v), c in counts.items() if c >= 0.05 * len(rows)]
    assert_same_rows(jobs.fixed_width_hot_values(spark, folder).collect(), expected)


def test_fields_are_cleaned_in_batches(spark):
    """Made-up lines: short, blank, missing, with tokens, Latin-1 letters and odd whitespace."""
    raw = [b"ab \xf1 NA", b"", None, b" \t\r\n  ", b"\xa0NAnull1", b"\xa0", b"x", b"a\x85b\x1f\t NaN"]
    rows = [("f", i, None if r is None else bytearray(r)) for i, r in enumerate(raw)]
    data = spark.createDataFrame(rows, "file_name string, line_no bigint, raw binary").coalesce(1)
    leaves = [W.Leaf(1, "a", 1, 3, None), W.Leaf(2, "b", 4, 7, None), W.Leaf(3, "c", 2, 9, None)]
    cleaned = {
        W.drop_blank_records: {
            0: ["ab", "ñ NA", "b ñ NA"], 4: ["\xa0NA", "null", "NAnull1"], 5: ["\xa0", "", ""], 6: ["x", "", ""],
            7: ["a\x85b", "\x1f\t N", "\x85b\x1f\t NaN"],
        },
        W.null_tokens: {
            0: ["ab", "ñ NA", "b ñ NA"], 4: ["\xa0NA", None, "NAnull1"], 5: ["\xa0", None, None], 6: ["x", None, None],
            7: ["a\x85b", "\x1f\t N", "\x85b\x1f\t NaN"],
        },
        W.strip_fields: {
            0: ["ab", "ñ NA", "b ñ NA"], 4: ["NA", None, "NAnull1"], 5: ["", None, None], 6: ["x", None, None],
            7: ["a\x85b", "N", "b\x1f\t NaN"],
        },
    }
    for clean, expected in cleaned.items():
        df = clean(data, leaves)
        assert {r.line_no: r.fields for r in df.collect()} == expected
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "MapInArrow" in plan and "transform(" not in plan

"""Property test: on generated layouts and records (made up by Hypothesis), the
Spark parser agrees with pandas.read_fwf followed by a whitespace strip."""

from __future__ import annotations

import io

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tejido.plans.fixed_width import Leaf, parse_records

# No A0 here: read_fwf treats an A0-only record as blank, while this parser keeps
# it (only space, tab, CR and LF make a record blank); see the test below.
CHARS = st.sampled_from(list("ab01 \tNñ") + ["NA", "null", "n/a"])


@st.composite
def cases(draw):
    width = draw(st.integers(4, 16))
    # At least two fields and two records: read_fwf returns no rows for a lone
    # one-column record, which is a quirk of that reader, not a rule to copy.
    n_fields = draw(st.integers(2, 5))
    fields = []
    for _ in range(n_fields):
        start = draw(st.integers(1, width))
        end = draw(st.integers(start, width))
        fields.append((start, end))
    records = []
    for _ in range(draw(st.integers(2, 12))):
        if draw(st.integers(0, 6)) == 0:
            records.append("   ")
            continue
        text = "".join(draw(st.lists(CHARS, min_size=1, max_size=width)))
        records.append(text[:width])
    return fields, records


# Not blank in any field: read_fwf drops blank lines before it cuts off the last one.
HEADER, TRAILER = "H" * 16, "T" * 16


def _pandas(fields, records):
    content = "\n".join([HEADER, *records, TRAILER]).encode("latin-1")
    df = pd.read_fwf(
        io.BytesIO(content),
        colspecs=[(a - 1, b) for a, b in fields],
        names=[f"c{i}" for i in range(len(fields))],
        header=None,
        skiprows=1,
        skipfooter=1,
        dtype=str,
        encoding="latin-1",
        engine="python",
    )
    df = df.apply(lambda col: col.str.strip())
    return [tuple(None if pd.isna(v) else v for v in row) for row in df.itertuples(index=False)]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases())
def test_matches_read_fwf(spark, case):
    fields, records = case
    lines = [HEADER, *records, TRAILER]
    df = spark.createDataFrame(
        [("f.txt", i + 1, bytearray(t.encode("latin-1"))) for i, t in enumerate(lines)],
        "file_name string, line_no bigint, line binary",
    )
    leaves = [Leaf(i + 1, f"campo_{i + 1}", a, b, "A") for i, (a, b) in enumerate(fields)]
    got = [tuple(r.fields) for r in parse_records(df, leaves).orderBy("line_no").collect()]
    assert got == _pandas(fields, records)


def test_record_blank_only_in_a0_is_kept(spark):
    lines = ["HEADER", "\xa0\xa0", "  ", "TRAILER"]
    df = spark.createDataFrame(
        [("f.txt", i + 1, bytearray(t.encode("latin-1"))) for i, t in enumerate(lines)],
        "file_name string, line_no bigint, line binary",
    )
    leaves = [Leaf(1, "campo_1", 1, 1, "A"), Leaf(2, "campo_2", 2, 2, "A")]
    got = [(r.line_no, tuple(r.fields)) for r in parse_records(df, leaves).collect()]
    assert got == [(2, ("", ""))]

"""Shared helpers of the corpus tests."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts, or from (doc_id, text, lang, source) rows."""

    def make(texts, extra=None):
        rows = [t if isinstance(t, tuple) else (i, t, "en", "web") for i, t in enumerate(texts)]
        rows = [(*r, None if r[1] is None else len(r[1])) for r in rows]
        schema = T.StructType.fromDDL(DOCUMENTS)
        df = spark.createDataFrame(rows, schema)
        return df if extra is None else df.selectExpr("*", *extra)

    return make

"""Readers under declared schemas."""

from __future__ import annotations

import json

from tejido.sources import read_search_pages, read_table, scan_search_pages


def test_json_lines_pages_keep_the_envelope(spark, scratch):
    # Made-up landed pages; the third line is cut off mid-record.
    good = {"genre": "pop", "market": "CO", "offset": 0, "fetched_at": "2024-12-01T00:00:00Z",
            "body": json.dumps({"tracks": {"total": 1, "items": [{"name": "a"}]}})}
    lines = [json.dumps(good), json.dumps({**good, "offset": 10, "body": '{"tracks": {"total": '}), '{"genre": "pop", "mar']
    with open(f"{scratch}/pages.json", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    pages = read_search_pages(spark, f"{scratch}/pages.json", fmt="json")
    assert [f.name for f in pages.schema.fields] == ["genre", "market", "offset", "fetched_at", "body"]
    rows = scan_search_pages(pages).collect()
    assert len(rows) == 3
    by_offset = {r.offset: r for r in rows}
    assert by_offset[0].parsed and by_offset[0].n_items == 1 and by_offset[0].total == 1
    assert not by_offset[10].parsed and by_offset[10].n_items == 0 and list(by_offset[10]["items"]) == []


def test_read_table_declares_types(spark, sf01):
    df = read_table(spark, sf01, "ventas", "id_venta bigint, fecha string")
    assert df.columns == ["id_venta", "fecha"]
    assert "ReadSchema: struct<id_venta:bigint,fecha:string>" in df._jdf.queryExecution().executedPlan().toString()

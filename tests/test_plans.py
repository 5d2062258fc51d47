"""Plan checks: no Python row evaluation, no single-partition exchange of
unaggregated rows, filters and column pruning reach the scan; and results that
do not depend on how the data is split."""

from __future__ import annotations

import re

import pytest
from helpers import assert_same_rows

from tejido.jobs import catalog as catalog_jobs
from tejido.jobs import fixed_width as fixed_width_jobs
from tejido.jobs import sales as sales_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator feeding each single-partition exchange."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line and i + 1 < len(lines)]


DISTRIBUTED = {
    "customer_spend": sales_jobs.customer_spend,
    "city_month_activity": sales_jobs.city_month_activity,
    "assign_row_ids": sales_jobs.assign_row_ids,
    "order_by": sales_jobs.order_by,
    "rank_by_measure": sales_jobs.rank_by_measure,
    "duplicate_sale_entries": sales_jobs.duplicate_sale_entries,
    "sales_orphan_report": sales_jobs.sales_orphan_report,
    "top_products_per_city": sales_jobs.top_products_per_city,
    "explode_tracks": catalog_jobs.explode_tracks,
    "track_genre_overlap": catalog_jobs.track_genre_overlap,
    "strip_fields": fixed_width_jobs.strip_fields,
}


@pytest.mark.parametrize("name", sorted(DISTRIBUTED))
def test_no_python_and_no_single_partition_of_raw_rows(spark, sf01, name):
    df = DISTRIBUTED[name](spark, sf01)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "EvalPython" not in plan
    for child in _single_partition_inputs(plan):
        assert "Aggregate" in child, child


def test_scan_is_pruned_and_filtered(spark, sf01):
    df = sales_jobs.customer_spend(spark, sf01)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "ReadSchema: struct<id_cliente:bigint,id_producto:bigint,cantidad:bigint>" in plan
    assert "PushedFilters: [IsNotNull(id_producto), IsNotNull(id_cliente)]" in plan


def test_pre_aggregation_before_star_join(spark, sf01):
    df = sales_jobs.customer_spend(spark, sf01)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    below_first_join = plan[plan.index("Join") :]
    assert re.search(r"Aggregate \[id_cliente#\d+L, id_producto#\d+L\]", below_first_join)


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_partition_invariance(spark, sf01, partitions):
    base = {
        "ids": sales_jobs.assign_row_ids(spark, sf01).collect(),
        "top": catalog_jobs.top_songs_by_genre(spark, sf01).collect(),
        "rank": sales_jobs.rank_by_measure(spark, sf01).collect(),
    }
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert_same_rows(sales_jobs.assign_row_ids(spark, sf01).collect(), base["ids"])
        assert_same_rows(catalog_jobs.top_songs_by_genre(spark, sf01).collect(), base["top"])
        assert_same_rows(sales_jobs.rank_by_measure(spark, sf01).collect(), base["rank"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

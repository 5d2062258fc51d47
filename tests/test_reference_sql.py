"""Every query with reference SQL against DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck

from tejido.jobs import catalog as catalog_jobs
from tejido.jobs import fixed_width as fixed_width_jobs
from tejido.jobs import sales as jobs
from tejido.plans.reference import reference_sql

JOBS = {
    "assign_row_ids": jobs.assign_row_ids,
    "city_month_revenue": jobs.city_month_revenue,
    "customer_first_last_purchase": jobs.customer_first_last_purchase,
    "customer_monthly_running_spend": jobs.customer_monthly_running_spend,
    "duplicate_sale_entries": jobs.duplicate_sale_entries,
    "group_by_expression": jobs.group_by_expression,
    "group_count_sum": jobs.group_count_sum,
    "group_revenue": jobs.group_revenue,
    "join_anti": jobs.join_anti,
    "join_fact_dimension": jobs.join_fact_dimension,
    "join_star": jobs.join_star,
    "load_sales_tables": jobs.load_sales_tables,
    "month_bucket": jobs.month_bucket,
    "namesake_customers": jobs.namesake_customers,
    "order_by": jobs.order_by,
    "product_name_collisions": jobs.product_name_collisions,
    "products_sold_once": jobs.products_sold_once,
    "rank_by_measure": jobs.rank_by_measure,
    "sales_late_entries": jobs.sales_late_entries,
    "safe_ratio": jobs.safe_ratio,
    "sales_date_quarantine": jobs.sales_date_quarantine,
    "sales_orphan_report": jobs.sales_orphan_report,
    "top_k": jobs.top_k,
    "top_products_per_city": jobs.top_products_per_city,
}


OTHER_JOBS = {
    "safe_key_name": (catalog_jobs.safe_key_name_job, ("search_pages",)),
    "layout_leaf_fields": (fixed_width_jobs.layout_leaf_fields, ("record_layout",)),
    "layout_validation": (fixed_width_jobs.layout_validation, ("record_layout",)),
}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(OTHER_JOBS))
def test_other_matches_reference(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    job, tables = OTHER_JOBS[name]
    expected = duck(path, tables).execute(reference_sql(name)).fetchall()
    assert_same_rows(job(spark, path).collect(), expected)

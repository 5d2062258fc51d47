"""The command-line runner."""

from __future__ import annotations

from tejido.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    assert {"customer_spend", "top_songs_by_genre", "fixed_width_to_table", "scan_search_pages"} <= set(jobs)
    assert "_parsed_table" not in jobs and "parsed_table" not in jobs


def test_runs_a_job(spark, sf01, scratch):
    main(["top_products", sf01, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == 5

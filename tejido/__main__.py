"""Run one job from the command line (works with ``spark-submit``).

    python -m tejido customer_spend /data/star --out /out/customer_spend
    python -m tejido top_songs_by_genre /data/catalog --show 20

Every public function of ``tejido.jobs.sales``, ``tejido.jobs.catalog`` and
``tejido.jobs.fixed_width`` that takes ``(spark, tables_dir)`` is a job. The
result is written as Parquet (or CSV) to ``--out``, or shown with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tejido.jobs import catalog, fixed_width, sales
from tejido.sinks.csv import write_csv


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for module in (sales, catalog, fixed_width):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name.removesuffix("_job")] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tejido", description="Run one tejido job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tejido-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        if args.format == "csv":
            write_csv(result, args.out)
        else:
            result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Sales queries whose tasks need no more memory when there are more sales."""

from __future__ import annotations

from tejido.plans import ledger, sales


def _sales(spark, n):
    return spark.range(n).selectExpr("id id_venta", "id % 7 id_cliente", "id % 5 id_producto", "'2024-01-02' fecha", "id % 3 cantidad")


def _dimensions(spark):
    clientes = spark.range(7).selectExpr("id id_cliente", "'n' nombre", "'c' ciudad")
    return clientes, spark.range(5).selectExpr("id id_producto", "'p' nombre_producto", "1.5D precio")


def test_the_star_join_does_not_sort_the_sales(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = sales.join_star(*_dimensions(spark), _sales(spark, 100))
        joined.explain()
        assert "Sort" not in capsys.readouterr().out
        assert joined.count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_more_sales_are_grouped_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sales, "ROWS_PER_TASK", 10)
    totals = sales.pair_totals(_sales(spark, 400))
    assert totals.rdd.getNumPartitions() == 40
    assert totals.agg({"n": "sum"}).first()[0] == 400


def test_the_ledger_does_not_sort_the_sales(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = ledger.clean_sales_ledger(*_dimensions(spark), _sales(spark, 100))
        rows.explain()
        assert "Sort" not in capsys.readouterr().out
        assert rows.count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

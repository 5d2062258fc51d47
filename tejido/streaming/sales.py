"""Sales totals kept current while sale rows arrive.

Sale rows stream in (in id order, late-dated rows included); customers and
products are fixed tables joined to each micro-batch. The totals live in
Spark's state store, one entry per group, and survive restarts through the
query checkpoint. No watermark is set: a sale dated months back still updates
its month's group, however late it arrives. Each micro-batch's changed groups
go to a change log (see ``changelog``), so the current totals can be read at
any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tejido.functions.dates import month_bucket
from tejido.functions.money import money
from tejido.sources.sales import VENTAS_SCHEMA
from tejido.streaming.changelog import current_rows, write_changes


def read_sales_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Sale rows landing as Parquet files in ``landing``, under the declared schema."""
    reader = spark.readStream.schema(VENTAS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def customer_totals(sales: DataFrame, clientes: DataFrame, productos: DataFrame) -> DataFrame:
    """Running rows, units and money per joined customer (name and city are
    fixed per id, so grouping by them adds no groups)."""
    joined = sales.join(clientes.select("id_cliente", "nombre", "ciudad"), "id_cliente").join(
        productos.select("id_producto", "precio"), "id_producto"
    )
    return joined.groupBy("id_cliente", "nombre", "ciudad").agg(
        F.count(F.lit(1)).alias("num_compras"),
        F.sum("cantidad").alias("unidades_totales"),
        F.sum(money("cantidad", "precio")).alias("monto_total"),
    )


def city_month_totals(sales: DataFrame, clientes: DataFrame) -> DataFrame:
    """Running rows and units per customer city and sale month."""
    joined = sales.join(clientes.select("id_cliente", "ciudad"), "id_cliente")
    return joined.groupBy("ciudad", month_bucket("fecha").alias("mes")).agg(
        F.count(F.lit(1)).alias("transacciones"), F.sum("cantidad").alias("unidades")
    )


COMPACT_EVERY = 20


def start_totals(
    totals: DataFrame,
    keys: list[str],
    output: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a change log keyed by
    ``keys``, compacted every ``compact_every`` batches."""
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda changes, batch_id: write_changes(changes, batch_id, output, keys, compact_every))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def customer_spend_stream(
    spark: SparkSession,
    landing: str,
    clientes: DataFrame,
    productos: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Consume every sale file landed so far (resuming from ``checkpoint``) and
    return each buying customer's current totals."""
    query = start_totals(
        customer_totals(read_sales_stream(spark, landing, files_per_batch), clientes, productos),
        ["id_cliente", "nombre", "ciudad"],
        output,
        checkpoint,
        compact_every=compact_every,
    )
    query.awaitTermination()
    return current_rows(spark, output, ["id_cliente", "nombre", "ciudad"]).select(
        "id_cliente", "nombre", "ciudad", "num_compras", "unidades_totales", "monto_total"
    )


def sales_city_month_stream(
    spark: SparkSession,
    landing: str,
    clientes: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Consume every sale file landed so far and return current city and
    month activity."""
    query = start_totals(
        city_month_totals(read_sales_stream(spark, landing, files_per_batch), clientes),
        ["ciudad", "mes"],
        output,
        checkpoint,
        compact_every=compact_every,
    )
    query.awaitTermination()
    return current_rows(spark, output, ["ciudad", "mes"]).select("ciudad", "mes", "transacciones", "unidades")

"""Reading named Parquet tables from a folder under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    With a schema the columns are read under the declared types and only those
    columns are scanned; a stored type that differs is cast.
    """
    df = spark.read.parquet(table_path(folder, name))
    if schema is None:
        return df
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

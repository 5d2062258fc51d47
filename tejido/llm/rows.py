"""Numbers for rows that do not depend on how Spark splits the input."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejido.llm.words import free_name
from tejido.storage import job_dir, measured

#: Bits of a row number that count the rows of one file.
_ROW_BITS = 40


def with_row_ids(docs: DataFrame, name: str = "row_id") -> DataFrame:
    """``docs`` with ``name``, a different whole number for every row.

    Spark cuts files by the number of cores, so a row's place in its partition can change
    each time the rows are read. Rows of Parquet files are known by their file and their
    place in it, which never change; ``docs`` may select and filter such rows, but must not
    repeat them. Other rows are written to the shared folder with their numbers, and that
    copy is returned.
    """
    file, row = free_name([*docs.columns, name], "file"), free_name([*docs.columns, name], "row")
    try:
        placed = docs.withColumns({file: F.col("_metadata.file_path"), row: F.col("_metadata.row_index")})
    except AnalysisException:
        path = job_dir(docs.sparkSession, "numbered", fresh=True)
        numbered = docs.withColumn(name, F.monotonically_increasing_id())
        numbered.write.parquet(path)
        return docs.sparkSession.read.schema(numbered.schema).parquet(path)
    # One row per file; Spark's driver holds that list for every scan.
    files = placed.select(file).distinct().withColumn(name, F.row_number().over(Window.orderBy(file)).cast("long"))
    numbers = F.broadcast(measured(files, "file_numbers"))
    return placed.join(numbers, file).withColumn(name, F.shiftleft(name, _ROW_BITS) + F.col(row)).select(*docs.columns, name)

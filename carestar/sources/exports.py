"""Read raw EHR exports with their declared schema.

An export folder holds one Parquet file (or folder of files) per export,
named ``raw_<table>.parquet``.  Schemas are declared, never inferred.

Several jobs depend on a table's *row order* (the first row of a repeated
id wins, a row's position, rows arriving late).  Row order is the order of
(file path, row index within the file), both taken from Spark's hidden
``_metadata`` column of the Parquet source, so it is a property of the stored
data and not of how Spark happens to split or schedule the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.schemas import EXPORT_COLUMNS, export_schema

ORDER_FILE = "_row_file"
ORDER_INDEX = "_row_index"
ORDER_COLUMNS = (ORDER_FILE, ORDER_INDEX)


def export_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/raw_{table}.parquet"


def read_export(
    spark: SparkSession, source_dir: str, table: str, ordered: bool = False
) -> DataFrame:
    """One export as an all-text DataFrame; ``ordered`` adds the row-order columns."""
    df = spark.read.schema(export_schema(table)).parquet(export_path(source_dir, table))
    if ordered:
        df = with_row_order(df)
    return df


def with_row_order(df: DataFrame) -> DataFrame:
    """Add the file path and row index that define a file-backed table's row order."""
    return df.select(
        *[F.col(c) for c in df.columns],
        F.col("_metadata.file_path").alias(ORDER_FILE),
        F.col("_metadata.row_index").alias(ORDER_INDEX),
    )


def with_row_position(
    df: DataFrame, name: str = "row_position", table: DataFrame | None = None
) -> DataFrame:
    """0-based position of every row of ``df`` in its table's row order.

    ``table`` is the whole table when ``df`` is a filtered part of it
    (default: ``df`` itself).  Rows are numbered within their file by the
    Parquet row index; each file is offset by the rows of the files before it.
    A one-file table needs no offsets.  Otherwise the offsets come from a
    one-row-per-file summary, so the join back is bounded by the file count
    and no row is moved to a single task.
    """
    table = df if table is None else table
    if len(table.inputFiles()) <= 1:
        return df.withColumn(name, F.col(ORDER_INDEX).cast("bigint"))
    per_file = table.groupBy(ORDER_FILE).agg(F.count(F.lit(1)).alias("_file_rows"))
    before = Window.orderBy(ORDER_FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        ORDER_FILE, F.coalesce(F.sum("_file_rows").over(before), F.lit(0)).alias("_offset")
    )
    # Always broadcast: a join by file would send all rows of a file to one task.
    return df.join(F.broadcast(offsets), ORDER_FILE).withColumn(
        name, (F.col("_offset") + F.col(ORDER_INDEX)).cast("bigint")
    ).drop("_offset")


def export_columns(table: str) -> list[str]:
    return list(EXPORT_COLUMNS[table])

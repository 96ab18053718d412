"""Small hand-built export tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.schemas import EXPORT_COLUMNS, export_schema
from carestar.sources.exports import ORDER_FILE, ORDER_INDEX


def raw(spark: SparkSession, table: str, rows: list[dict], ordered: bool = True) -> DataFrame:
    """An all-text export from dicts (unlisted columns NULL), with row order columns."""
    cols = EXPORT_COLUMNS[table]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    df = spark.createDataFrame(data, export_schema(table))
    if not ordered:
        return df
    indexed = spark.createDataFrame(
        [tuple(r.get(c) for c in cols) + (i,) for i, r in enumerate(rows)],
        export_schema(table).add(ORDER_INDEX, "long"),
    )
    return indexed.withColumn(ORDER_FILE, F.lit("part-0")).select(*cols, ORDER_FILE, ORDER_INDEX)

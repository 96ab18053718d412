"""Intermediate tables in the session's shared folder.

A stage that several later ones read is written once as Parquet, which also cuts
its lineage: an executor lost later costs no more than a reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestar.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared root and read it back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

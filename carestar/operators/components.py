"""Connected components of a graph of any shape.

Links are rewired until every node points straight at the smallest node of its component.
A round has two steps.  First every node hands its larger neighbours to the smallest node it
knows; then every node hands its smaller neighbours, and itself, to the smallest of them.
Distances shrink by a constant factor each round, so a chain of n nodes needs about log(n)
rounds.  Both steps are a grouped ``min`` (combined before the shuffle) and a join.

Each round is written to the session's shared folder, which cuts its lineage, and the
round before is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.session import new_run_dir


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; ``component`` is its smallest node.

    ``links`` has one row per link between the nodes in columns ``one`` and ``other``.
    Rows with a NULL end are no links; a node linked to itself only is its own component.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    ends = links.select(F.col(one).alias("a"), F.col(other).alias("b")).where("a is not null and b is not null")
    current = ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    current, state, rounds = written(current, f"{folder}/0"), None, 0
    while True:
        found = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if found == state:
            break
        state, rounds = found, rounds + 1
        current = written(smaller_to_least(larger_to_least(current)), f"{folder}/{rounds}")
        delete(spark, f"{folder}/{rounds - 1}")
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return current.select("node", F.col("low").alias("component")).unionByName(roots).distinct()


def larger_to_least(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of its neighbours and itself."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    upward = links.where("node > low").select(F.col("low").alias("center"), F.col("node").alias("larger"))
    moved = upward.join(least, upward.center == least.node, "left").select(
        F.col("larger").alias("node"), F.coalesce("least", "center").alias("low")
    )
    loops = links.where("node = low")
    return moved.unionByName(loops).distinct()


def smaller_to_least(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    handed = links.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return handed.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)

"""Order-dependent numbering that stays distributed when one group is huge.

``row_number() over (partition by g order by t)`` sorts each group inside a
single task; a patient holding a large share of all events would then pin one
executor.  Here the rows are range-partitioned on the *full* sort key, so a hot
group is split across many partitions by its own sort columns.  Each
partition numbers its rows locally, a small per-(partition, group) summary
supplies the offsets of earlier partitions, and the offsets are joined back.

The same idea gives a running maximum over a table's row order: rows are cut
into fixed-size blocks of consecutive positions, each block is scanned on its
own, and a small per-block summary carries the maximum of all earlier blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.sources.exports import ORDER_FILE, ORDER_INDEX


def number_within_groups(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    name: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows of every ``group`` 1, 2, ... in ``order``.

    ``order`` holds sort expressions (with their NULL placement).  The rows
    are range-partitioned into ``partitions`` parts (default: the session's
    ``spark.sql.shuffle.partitions``).  Rows tied
    on the whole order get consecutive numbers in an unspecified order.  The
    locally numbered rows are checkpointed to the session's checkpoint folder
    so that the numbers stay fixed if a task is recomputed after an executor
    loss.
    """
    spark = df.sparkSession
    # The session's shuffle partition count is the knob sized to the data.
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    sort_key = [F.col(group).asc_nulls_last(), *order]
    local = (
        df.repartitionByRange(n, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    summary = local.groupBy("_part", group).agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        "_part",
        group,
        "_first_pos",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
    )
    # A NULL group is numbered like any other.
    same = (F.col("l._part") == F.col("o._part")) & F.col(f"l.{group}").eqNullSafe(F.col(f"o.{group}"))
    joined = local.alias("l").join(offsets.alias("o"), same).select("l.*", "o._first_pos", "o._offset")
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first_pos") + 1).cast("bigint")
    ).drop("_part", "_pos", "_first_pos", "_offset")


def late_rows(
    df: DataFrame, time: str, position: str, block_rows: int = 1 << 20
) -> DataFrame:
    """Rows of ``df`` with ``_prior_max``: the greatest ``time`` of all rows before
    them in ``position`` order (NULL for the first timed row).

    ``position`` is a dense 0-based row position.  Rows are grouped into
    blocks of ``block_rows`` consecutive positions; a block is scanned by one
    task, so the work per task is bounded whatever the table size.
    """
    blocked = df.withColumn("_block", (F.col(position) / F.lit(block_rows)).cast("bigint"))
    block_max = blocked.groupBy("_block").agg(F.max(time).alias("_block_max"))
    before_block = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("_block", F.max("_block_max").over(before_block).alias("_carry"))
    within = (
        Window.partitionBy("_block")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = blocked.withColumn("_local_max", F.max(time).over(within))
    return (
        local.join(carried, "_block")
        .withColumn("_prior_max", F.greatest("_local_max", "_carry"))
        .drop("_block", "_local_max", "_carry")
    )


__all__ = ["number_within_groups", "late_rows", "ORDER_FILE", "ORDER_INDEX"]

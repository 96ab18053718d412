"""Pick one row per key by row order, without windows.

A window ``row_number() over (partition by id order by ...)`` sends every row
of an id to one task and sorts it there; an id holding a large share of the
rows would then stall a single task.  ``min_by``/``max_by`` are declarative
aggregates with a map-side partial step, so every task first reduces its own
rows of a hot key to one candidate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.sources.exports import ORDER_COLUMNS


def _pick(df: DataFrame, key: str, order: Sequence[str], keep: Sequence[str] | None, last: bool):
    keep = [c for c in (keep or df.columns) if c not in order]
    # The key is in every group already; a second copy would only make the shuffle larger.
    others = [c for c in keep if c != key]
    keyed = df.where(F.col(key).isNotNull())
    if not others:
        return keyed.select(key).distinct()
    agg = F.max_by if last else F.min_by
    picked = agg(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    return (
        keyed.groupBy(key)
        .agg(picked.alias("_row"))
        .select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in keep])
    )


def first_row_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str] = ORDER_COLUMNS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The first row (in ``order``) of every non-null ``key``; NULL keys are left out."""
    return _pick(df, key, order, keep, last=False)


def last_row_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str] = ORDER_COLUMNS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The last row (in ``order``) of every non-null ``key``; NULL keys are left out."""
    return _pick(df, key, order, keep, last=True)

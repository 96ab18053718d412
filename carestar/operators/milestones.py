"""Per-entity milestones on a timeline: first event, first event before or
after an anchor.

All three reduce the events per entity with a grouped ``min`` (map-side
partial aggregation) before any join, so an entity with a large share of the
events costs one partial row per task rather than a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_event_per_entity(events: DataFrame, key: str, time: str, alias: str) -> DataFrame:
    """Earliest non-null ``time`` per non-null ``key``."""
    return (
        events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(key)
        .agg(F.min(time).alias(alias))
    )


def first_event_before_anchor(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    time: str,
    anchor: str,
    alias: str,
    bound: Column | None = None,
) -> DataFrame:
    """Earliest event at or before its entity's anchor (unlimited look-back).

    The earliest event qualifies exactly when any event does, so the minimum
    is taken first and the bound tested after the join: the join sees one row
    per entity.  ``bound(event_min, anchor)`` overrides the default
    ``event_min <= anchor`` comparison (e.g. to compare calendar dates).
    """
    firsts = first_event_per_entity(events, key, time, alias)
    joined = anchors.select(key, anchor).join(firsts, key)
    condition = bound if bound is not None else F.col(alias) <= F.col(anchor)
    return joined.where(condition).select(key, alias)


def first_event_after_anchor(
    events: DataFrame, anchors: DataFrame, key: str, time: str, anchor: str, alias: str
) -> DataFrame:
    """Earliest event on or after its entity's anchor.

    Events are first reduced to distinct (key, time) pairs, which bounds what
    a busy entity sends through the join by its number of distinct times.
    """
    distinct_times = (
        events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .select(key, time)
        .distinct()
    )
    return (
        distinct_times.join(anchors.select(key, anchor), key)
        .where(F.col(time) >= F.col(anchor))
        .groupBy(key)
        .agg(F.min(time).alias(alias))
    )

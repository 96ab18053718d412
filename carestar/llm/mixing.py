"""Mix the sources of a corpus to target weights.

Documents of a source are put in the order of a random-looking hash of id and text.  Words are
summed first per range of that order, then within each range, so the running
total of a source of any size comes from many small sorts.  A source is taken as many
whole times as its target holds, then in order up to the exact word where the target ends.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.storage import stored

#: Hash ranges per source, as bits: each holds about 1/4096 of the source's documents.
RANGE_BITS = 12
WORD = r"[^ \t\n\x0B\f\r]+"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Words to take of each source: one row per source with its size and ``target``.

    Sources get ``weights`` in turn, in code-point order (NULL last), and share ``share`` times all words by
    weight.  None gets more than ``most_epochs`` times its size: the excess goes to the others by
    weight.  A source is full if the level at which it fills up is reached while the ones that fill
    up earlier are full, which one sorted pass over the sources decides.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(most_epochs))).withColumn(
        "wanted", F.sum("source_size").over(everything) * F.lit(float(share))
    )
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    filled = ranked.withColumn(
        "full", full_before + F.col("most") / F.col("weight") * weight_left <= F.col("wanted")
    )
    rest = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    weights_open = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return filled.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("most")).otherwise(rest * F.col("weight") / weights_open).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_epochs: float = 2.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """How many words the mix takes of each document.

    Returns one row per row of ``docs``: the id, ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted
    of the source) and ``taken``.  ``taken`` counts repeats: with 1.4 times a source, each document is
    taken once and some twice; one document per source may be taken in part.  The order depends on id
    and text alone, so reruns agree.

    A NULL or empty text has size 0 and gives nothing; NULL is a source of its own; equal rows may
    swap places.  An empty table gives an empty result.
    """
    text = F.col(text_column).cast("string")
    key = F.xxhash64(F.col(id_column), text)
    sized = docs.select(
        F.col(id_column),
        F.col(source_column).cast("string").alias("source"),
        word_count(text).alias("size"),
        key.alias("key"),
        F.shiftright(key, 64 - RANGE_BITS).alias("range"),
    )
    sized = stored(sized, "mix-sizes")

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, most_epochs)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    targets = targets.withColumn("epochs", epochs).withColumn("part", budget - F.col("epochs") * F.col("source_size"))

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start"))
    starts = starts.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        "r.*", "source_size", "target", "epochs", "part"
    )

    before = Window.partitionBy("source", "range").orderBy("key", id_column, "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    joined = placed.alias("d").join(
        starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.range") == F.col("s.range"))
    )
    left = F.col("part") - F.col("range_start") - F.col("before")
    taken = F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return joined.select(
        f"d.{id_column}", "d.source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )

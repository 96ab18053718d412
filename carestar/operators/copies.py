"""Number identical rows and give each copy its own stable key.

Event exports contain exact repeats that are all real rows.  A key built from
the row's values alone would collide on repeats, and a key built from scan
order would change when the rows are re-read in another order.  Instead every
group of identical rows is counted, and its copies are numbered 1..n: the key
hashes the values together with that occurrence number, so the multiset of
(row, key) is the same for any order or partitioning of the same rows, and a
reload of the same export produces the same keys.

Counting is an aggregate with a map-side partial step, so a group of copies
that holds a large share of all rows is reduced before the shuffle.  Groups
larger than ``chunk`` rows are re-expanded in chunks spread over the cluster
instead of inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.parsing import packed_id, unpacked_id

OCCURRENCE = "occurrence"
DEFAULT_CHUNK = 1 << 16


def number_copies(
    df: DataFrame, columns: Sequence[str] | None = None, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Every row of ``df`` (over ``columns``) once per copy, with its ``occurrence`` number."""
    columns = list(columns or df.columns)
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    small = counted.where(F.col("_copies") <= chunk).select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias(OCCURRENCE)
    )
    return small.unionByName(numbered_from(counted.where(F.col("_copies") > chunk), columns, 1, chunk))


def numbered_from(
    counted: DataFrame, columns: list[str], start: int, chunk: int = DEFAULT_CHUNK, partitions: int | None = None
) -> DataFrame:
    """The copies ``start``, ``start + 1``, ... of rows that ``counted`` holds once, with their number in ``_copies``.

    First one row per ``chunk`` copies is moved, to ``partitions`` tasks (default: one per core), so that
    no task makes all copies of a hot group.  ``counted`` is read only once.
    """
    chunks = counted.where(F.col("_copies") >= start).select(
        *columns, "_copies", F.explode(F.sequence(F.lit(start), F.col("_copies"), F.lit(chunk))).alias("_from")
    )
    # An explicit repartition: adaptive execution keeps its partition count.
    spread = chunks.repartition(partitions or counted.sparkSession.sparkContext.defaultParallelism, "_from", *columns)
    last = F.least(F.col("_copies"), F.col("_from") + (chunk - 1))
    return spread.select(*columns, F.explode(F.sequence(F.col("_from"), last)).alias(OCCURRENCE))


def content_key(columns: Sequence[str | Column], occurrence: str | Column = OCCURRENCE) -> Column:
    """32-hex key of a row's values and its occurrence number.

    The values are serialised as a JSON array, which keeps NULL apart from
    ``''`` and keeps column positions (plain concatenation would not).
    """
    number = F.col(occurrence) if isinstance(occurrence, str) else occurrence
    parts = [F.col(c) if isinstance(c, str) else c for c in columns] + [number.cast("string")]
    return F.md5(F.to_json(F.array(*parts)))


def with_row_keys(
    df: DataFrame, key_name: str, columns: Sequence[str] | None = None, keep_occurrence: bool = False
) -> DataFrame:
    """Add ``key_name``: a stable, unique key per row, repeats included."""
    columns = list(columns or df.columns)
    out = number_copies(df, columns).withColumn(key_name, content_key(columns))
    return out if keep_occurrence else out.drop(OCCURRENCE)


def export_key(key: Column, export_id: str | None) -> Column:
    """``key`` made specific to one export, so that equal rows of two exports differ."""
    return key if export_id is None else F.md5(F.concat_ws("/", F.lit(export_id), key))


def with_placed_row_keys(
    df: DataFrame, key_name: str, buckets: int, export_id: str | None = None, ids: Sequence[str] = ()
) -> DataFrame:
    """The keys of :func:`with_row_keys`, with the rows placed by their key in ``buckets`` partitions.

    The key of a first copy needs no counting, so the rows are moved once, straight to where they
    are stored, and their copies are counted there.  Only repeated rows move again, as the keys of
    further copies differ.  The columns named in ``ids`` travel packed.
    """
    columns = df.columns
    values = [unpacked_id(c) if c in ids else F.col(c) for c in columns]
    unpacked = [v.alias(c) for v, c in zip(values, columns, strict=True)]
    packed = [packed_id(c).alias(c) if c in ids else F.col(c) for c in columns]
    first = export_key(content_key(values, F.lit(1)), export_id)
    placed = df.select(*packed).repartition(buckets, first).select(*unpacked, first.alias(key_name))
    counted = placed.groupBy(key_name, *columns).agg(F.count(F.lit(1)).alias("_copies"))
    further = numbered_from(counted.select(*packed, "_copies"), columns, 2, partitions=buckets)
    further = further.select(*columns, export_key(content_key(values), export_id).alias(key_name)).repartition(buckets, key_name)
    return counted.drop("_copies").unionByName(further.select(key_name, *unpacked))


def row_digest(columns: Sequence[str]) -> Column:
    """16 bytes that are the same for equal rows only; NULL equals NULL but not ``''``."""
    return F.unhex(F.md5(F.to_json(F.array(*[F.col(c) for c in columns]))))


def content_digest(df: DataFrame, columns: Sequence[str] | None = None) -> str:
    """Digest of a table's rows: equal for the same rows in any order, repeats counted.

    Every row's SHA-256 is cut into eight numbers, and each is summed over all rows: one small
    partial sum per task, no shuffle of rows.
    """
    digits = F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in columns or df.columns])), 256)
    numbers = [F.conv(F.substring(digits, start, 8), 16, 10).cast("decimal(20,0)") for start in range(1, 65, 8)]
    sums = df.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(n), F.lit(0)) for n in numbers]).first()
    return "-".join(str(int(n)) for n in sums)

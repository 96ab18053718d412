"""Near-duplicate documents by SimHash fingerprints in a Gray-order hierarchical index.

Two fingerprints that differ in at most ``distance`` bits agree in one of any ``distance + 1`` blocks
of bits, and in the rest of the bits the same holds again.  So each distinct fingerprint is shuffled under
its bits in every pair of such blocks, and fingerprints that agree nowhere never meet.  A pair of blocks that very
many fingerprints share is split by blocks of the remaining bits.

Inside a task the fingerprints of a group are sorted by Gray rank, which puts those with
long common patterns side by side.  Neighbours form nodes that keep only the bits all their
members share; nodes form upper nodes in the same way.  The differences between the shared bits of two
nodes are a lower bound for every pair below them, so whole groups are dropped at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import stored
from carestar.llm.textscan import counted_ranges, signed
from carestar.operators.components import connected_components

ALL_BITS = (1 << 64) - 1
#: Children of an index node, and pairs of nodes compared at a time.
FAN = 8
PAIRS = 1 << 20
#: Fingerprints that share a pair of blocks before it is split further.
CROWDED = 2000


def fingerprint(text: str, shingle: int) -> int:
    """The majority of each bit over the 64-bit hashes of all word shingles; 0 without a word."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    ends = ends[min(shingle, len(words)) - 1 :]
    hashes = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[:last].tolist(), ends.tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, id_column: str, text_column: str) -> DataFrame:
    """``(id, fingerprint)`` of each document; a NULL text is an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or "", shingle) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), signed(np.array(found, np.uint64))], names=["id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column).cast("string")).mapInArrow(run, f"id {kind}, fingerprint long")


def bit_blocks(mask: int, count: int) -> list[int]:
    """Split the set bits of ``mask`` into ``count`` masks of about equal size."""
    bits = [1 << i for i in range(64) if mask >> i & 1]
    return [sum(bits[i * len(bits) // count : (i + 1) * len(bits) // count]) for i in range(count)]


def as_long(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def masked_keys(masks: list[int]) -> Column:
    """One key per mask: the fingerprint's bits under it."""
    value = F.col("fingerprint")
    return F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(as_long(m)))) for i, m in enumerate(masks)])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def index_levels(keys: np.ndarray, values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nodes per level, leaves first: shared bits, their values, and the first child (one more at the end)."""
    shared, pattern = np.full(len(values), ALL_BITS, np.uint64), values
    levels = [(shared, pattern, np.arange(len(values) + 1))]
    while True:
        opens = np.ones(len(keys), bool)
        opens[1:] = keys[1:] != keys[:-1]
        heads = np.flatnonzero(opens)
        if len(heads) == len(keys):
            return levels
        place = np.arange(len(keys)) - np.repeat(heads, np.diff(np.append(heads, len(keys))))
        first = np.flatnonzero(place % FAN == 0)
        both, either = np.bitwise_and.reduceat(pattern, first), np.bitwise_or.reduceat(pattern, first)
        shared = np.bitwise_and.reduceat(shared, first) & ~(both ^ either)
        pattern, keys = both & shared, keys[first]
        levels.append((shared, pattern, np.append(first, len(place))))


def near_pairs(keys: np.ndarray, values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions with equal key whose values differ in at most ``distance`` bits; sorted input."""
    levels = index_levels(keys, values)
    roots = np.arange(len(levels[-1][0]))
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS:
            stack += [(level, a[i : i + PAIRS], b[i : i + PAIRS]) for i in range(0, len(a), PAIRS)]
            continue
        shared, pattern, first = levels[level]
        close = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b]) <= distance
        a, b = a[close], b[close]
        if not level:
            yield a[a < b], b[a < b]
            continue
        wide = first[b + 1] - first[b]
        count = (first[a + 1] - first[a]) * wide
        step, wide = counted_ranges(count), np.repeat(wide, count)
        left, right = np.repeat(first[a], count) + step // wide, np.repeat(first[b], count) + step % wide
        ordered = left <= right
        stack.append((level - 1, left[ordered], right[ordered]))


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked positions one label, the smallest position of their component."""
    while len(a):
        one, other = labels[a], labels[b]
        apart = one != other
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def linked_fingerprints(distance: int):
    """From rows sorted by key: a link from each fingerprint to one it is connected with in its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in whole_groups(batches):
            order = np.lexsort((gray_rank(values), keys))
            keys, values = keys[order], values[order]
            labels = np.arange(len(keys))
            for a, b in near_pairs(keys, values, distance):
                labels = merge(labels, a, b)
            linked = labels != np.arange(len(keys))
            yield pa.record_batch([signed(values[linked]), signed(values[labels[linked]])], names=["one", "other"])

    return run


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and fingerprints of whole groups, several groups at a time."""
    keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
        if len(keys) > rows and keys[0] != keys[-1]:
            last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            yield keys[:last], values[:last]
            keys, values = keys[last:], values[last:]
    if len(keys):
        yield keys, values


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all distinct fingerprints within ``distance`` bits of each other."""
    blocks = distance + 1
    pairs = [(a | b) for a in bit_blocks(ALL_BITS, blocks) for b in bit_blocks(ALL_BITS ^ a, blocks)]
    triples = [F.array(*[F.lit(as_long(c)) for c in bit_blocks(ALL_BITS ^ p, blocks)]) for p in pairs]
    keyed = fingerprints.select("fingerprint", F.posexplode(masked_keys(pairs)).alias("pair", "key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    met = keyed.join(sizes, "key")
    rest = F.element_at(F.array(*triples), F.col("pair") + 1)
    finer = F.when(F.col("count") <= CROWDED, F.array("key")).otherwise(
        F.transform(rest, lambda mask: F.xxhash64("key", mask, F.col("fingerprint").bitwiseAND(mask)))
    )
    return (
        met.select(F.explode(finer).alias("key"), "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(linked_fingerprints(distance), "one long, other long")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for each row of ``docs``.

    Fingerprints link at ``distance`` or fewer differing bits; ``component_id`` is the smallest id that can be reached over any
    number of links.  Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text of fewer than
    ``shingle`` words is one shingle; one without words (or NULL) has fingerprint 0 and links like any other.
    A row without an id gets its component's smallest id, NULL if none has one.
    """
    marked = with_fingerprints(docs, shingle, id_column, text_column)
    marked = stored(marked, "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), distance), "one", "other")
    placed = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = placed.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")

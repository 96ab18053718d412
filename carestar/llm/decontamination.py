"""Find and remove benchmark passages with an FM-index per shard of documents.

A shard's words are numbered by the benchmark's vocabulary.  A word that no phrase uses ends any
match, so stretches of them are one separator, and only the rest is indexed: its suffixes are
sorted, the words before them form the Burrows-Wheeler transform, and a wavelet tree over that answers how
often a word occurs before a row.  All phrases are searched backwards at once, one word per step.
Of the suffix array only every sixteenth position is kept; other rows walk back to one.
Documents are never split over shards, so the spans to remove are merged in the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.columns import named, packed, unpacked
from carestar.llm.repeats import slices
from carestar.llm.suffix_dedup import refined
from carestar.llm.textscan import ALPHANUMERIC, LOWER, chunks, counted_ranges, find_words, per_text, word_codes

SHARD_BYTES = 1 << 20
SAMPLED = 16
#: Benchmark text searched for at a time.
BLOCK_BYTES = 16 << 20


class Phrases(NamedTuple):
    """Phrases as rows of word numbers (from 1; 0 fills up), with their lengths and items."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str | None]


def phrases_of(names: list[str | None], texts: list[str | None], width: int) -> Phrases:
    """Every window of ``width`` words of every item; an item of fewer words is one window."""
    (chunk,) = chunks(pa.array([*texts, ""], pa.string()), 1 << 62)
    data = LOWER[chunk.data]
    found = find_words(data, chunk.bounds, ALPHANUMERIC)
    vocabulary, words = np.unique(word_codes(data, found), return_inverse=True)
    sizes = np.diff(found.first)
    windows = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    items = np.repeat(np.arange(len(sizes)), windows)
    starts, lengths = found.first[items] + counted_ranges(windows), np.minimum(sizes, width)[items]
    inside = np.arange(width) < lengths[:, None]
    padded = np.append(words + 1, np.zeros(width, np.int64))
    return Phrases(vocabulary, np.where(inside, padded[starts[:, None] + np.arange(width)], 0), lengths, items, names)


class WaveletTree:
    """Ranks and values of a sequence of integers, one bit per level from the highest."""

    def __init__(self, values: np.ndarray, highest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(highest).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            self.levels.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each value occurs before each row."""
        start = np.zeros_like(row)
        for bit, before, zeros in self.levels:
            one = (value >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            row = np.where(one, zeros + before[row], row - before[row])
        return row - start

    def value(self, row: np.ndarray) -> np.ndarray:
        found = np.zeros_like(row)
        for bit, before, zeros in self.levels:
            one = before[row + 1] > before[row]
            found |= one.astype(found.dtype) << bit
            row = np.where(one, zeros + before[row], row - before[row])
        return found


class FmIndex:
    """Full-text index of a sequence of word numbers; inside, numbers are one higher and a 0 ends them."""

    def __init__(self, words: np.ndarray):
        words = np.append(words + 1, 0)
        order = suffix_order(words)
        self.tree = WaveletTree(words[order - 1], int(words.max()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=int(words.max()) + 1))])
        self.kept = order % SAMPLED == 0
        self.kept_before = np.concatenate([[0], np.cumsum(self.kept)])
        self.samples = order[self.kept]

    def step(self, value: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[value] + self.tree.rank(value, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows whose suffixes begin with each phrase, as a range."""
        phrases = phrases + 1
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.kept), np.int64)
        known = phrases.max(axis=1, initial=0) < len(self.smaller) - 1
        high[~known] = 0
        for back in range(1, phrases.shape[1] + 1):
            active = np.flatnonzero((lengths >= back) & (low < high))
            value = phrases[active, lengths[active] - back]
            low[active], high[active] = self.step(value, low[active]), self.step(value, high[active])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of ``rows`` start."""
        found, steps, open_ = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            done = self.kept[rows[open_]]
            ready = open_[done]
            found[ready] = self.samples[self.kept_before[rows[ready]]] + steps[ready]
            open_ = open_[~done]
            rows[open_] = self.step(self.tree.value(rows[open_]), rows[open_])
            steps[open_] += 1
        return found


def suffix_order(words: np.ndarray) -> np.ndarray:
    """The suffix array, by refining buckets of equal first words."""
    order = np.argsort(words, kind="stable")
    sizes = np.bincount(words)
    pointers = (np.cumsum(sizes) - sizes)[words]
    depth = 1
    while depth < len(words) and np.bincount(pointers, minlength=1).max() > 1:
        pointers = refined(pointers, depth)
        depth *= 2
    order[pointers] = np.arange(len(words))
    return order


def find_phrases(phrases: Phrases, data: np.ndarray, first: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of phrases in a shard: phrase, and the word it starts at."""
    none = np.zeros(0, np.int64)
    if not len(phrases.lengths) or not len(words):
        return none, none
    number = np.minimum(np.searchsorted(phrases.vocabulary, words), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[number] == words, number + 1, 0)
    # A separator stands between documents, and one for every stretch of words no phrase uses.
    position = np.arange(len(words))
    ends = np.unique(first[1:-1])
    ends = ends[(ends > 0) & (ends < len(words))]
    number, position = np.insert(number, ends, 0), np.insert(position, ends, -1)
    number, position = np.append(number, 0), np.append(position, -1)
    runs = number > 0
    opens = np.flatnonzero(runs & ~np.append(False, runs[:-1]))
    closes = np.flatnonzero(runs & ~np.append(runs[1:], False)) + 1
    long_enough = closes - opens >= phrases.lengths.min()
    opens, sizes = opens[long_enough], (closes - opens)[long_enough] + 1
    taken = np.repeat(opens, sizes) + counted_ranges(sizes)
    if not len(taken):
        return none, none
    index = FmIndex(number[taken])
    low, high = index.search(phrases.words, phrases.lengths)
    counts = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(counts)), counts)
    return phrase, position[taken[index.locate(np.repeat(low, counts) + counted_ranges(counts))]]


def cleaned_documents(blocks: list[Broadcast]):
    """Search every shard for the phrases of every block and cut what they cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), SHARD_BYTES):
                data = LOWER[chunk.data]
                found = find_words(data, chunk.bounds, ALPHANUMERIC)
                words, size = word_codes(data, found), len(found.starts)
                depth = np.zeros(size + 1, np.int64)
                items: list[set] = [set() for _ in range(chunk.high - chunk.low)]
                for block in blocks:
                    phrases = block.value
                    phrase, start = find_phrases(phrases, data, found.first, words)
                    depth += np.bincount(start, minlength=size + 1)
                    depth -= np.bincount(start + phrases.lengths[phrase], minlength=size + 1)
                    text = np.searchsorted(found.first, start, "right") - 1
                    pairs = np.unique(text * len(phrases.names) + phrases.items[phrase])
                    for pair in pairs.tolist():
                        items[pair // len(phrases.names)].add(phrases.names[pair % len(phrases.names)])
                hit = np.cumsum(depth)[:-1] > 0
                after = np.append(found.starts[1:], len(data))
                filled = np.flatnonzero(np.diff(found.first))
                after[found.first[filled + 1] - 1] = chunk.bounds[filled + 1]
                steps = np.zeros(len(data) + 1, np.int8)
                np.add.at(steps, found.starts[hit], 1)
                np.add.at(steps, after[hit], -1)
                kept = np.cumsum(steps[:-1], dtype=np.int8) == 0
                bounds = np.concatenate([[0], np.cumsum(per_text(kept, chunk.bounds))])
                yield pa.record_batch(
                    [
                        batch.column("rest").slice(chunk.low, chunk.high - chunk.low),
                        slices(chunk.data[kept], bounds[:-1], bounds[1:]).cast(pa.string()),
                        np.diff(found.first),
                        per_text(hit, found.first),
                        pa.array([list(own) for own in items], pa.list_(pa.string())),
                    ],
                    names=["rest", "text", "n_words", "n_hit", "items"],
                )

    return run


def phrase_blocks(benchmark: DataFrame, item: str, text: str, width: int) -> list[Broadcast]:
    """The benchmark's phrases in blocks of bounded size, each a broadcast of its own."""
    context, blocks, names, texts, size = benchmark.sparkSession.sparkContext, [], [], [], 0
    for name, words in benchmark.select(F.col(item).cast("string"), F.col(text).cast("string")).distinct().toLocalIterator():
        names.append(name)
        texts.append(words)
        size += len(words or "")
        if size > BLOCK_BYTES:
            blocks.append(context.broadcast(phrases_of(names, texts, width)))
            names, texts, size = [], [], 0
    return [*blocks, context.broadcast(phrases_of(names, texts, width))] if names else blocks


def remove_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``docs`` without the words that any ``width`` consecutive words of a benchmark item cover.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased, so punctuation does not hide a
    match.  An item of fewer words is searched as a whole; one without words never matches.  A removed word takes
    what follows it up to the next word.  Adds ``n_words``, ``n_hit`` (words covered) and ``items`` (ids of the items found,
    as text); these replace columns of the same name.

    A NULL text has no words and stays NULL; NULL ids are left out of ``items``.
    """
    own = docs.select(named(text_column).cast("string").alias("text"), packed(docs, text_column))
    rest = own.schema["rest"].dataType.simpleString()
    blocks = phrase_blocks(benchmark, item_column, item_text, width)
    cleaned = own.mapInArrow(
        cleaned_documents(blocks), f"rest {rest}, text string, n_words long, n_hit long, items array<string>"
    )
    made = ["n_words", "n_hit", "items"]
    text = F.when(~F.col("rest.no_text"), F.col("text"))
    return cleaned.select(
        *unpacked(docs, text_column, text, made),
        "n_words",
        "n_hit",
        F.array_sort(F.array_distinct(F.filter("items", lambda i: i.isNotNull()))).alias("items"),
    )

"""Group the spelling variants of a corpus' words, through a reduced alphabet.

Letters are hashed to a few symbols, so that words in one edit of each other become reduced words that are equal or in one
edit of each other.  Few symbols keep the full neighbourhood of a reduced word (every replaced, deleted and inserted
symbol) small.  Each neighbour is shuffled to the words that have it as their reduced form, and the original
strings decide.  A word so meets all its near words in one place, where they are counted without another shuffle.

Most neighbours are no word's reduced form.  A table of bits, of one size for any corpus, keeps them from the shuffle.
Where many words share a reduced form, the alphabet is widened until they no longer do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.repeats import slices
from carestar.llm.storage import stored
from carestar.llm.textscan import BASE, INVERSE, LOWER, chunks, counted_ranges, find_words, mixed, powers, signed

#: Texts are scanned in groups of about so many bytes; a longer one is cut between words.
GROUP_BYTES = 4 << 20
#: Symbols to begin with, and words of one reduced form from which on there are twice as many.
SYMBOLS, CROWDED = 10, 500
#: Neighbours are looked up among 2**27 bits, 16 MB.
TABLE_BITS = 27
BLOCK_LETTERS = 1 << 15


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to ASCII letters or to characters from U+00C0 to U+00FF."""
    small = LOWER[data]
    latin = data == 0xC3
    member = latin | ((small >= 97) & (small <= 122))
    member[1:] |= latin[:-1]
    return member


def text_groups(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and bounds of some texts; a very long one comes in parts that end between words."""
    for chunk in chunks(column, GROUP_BYTES):
        low, size = 0, len(chunk.data)
        if size <= GROUP_BYTES:
            yield chunk.data, chunk.bounds
            continue
        while low < size:
            gaps = np.flatnonzero(~letter_bytes(chunk.data[low + GROUP_BYTES - 1 :])[1:])
            high = low + GROUP_BYTES + int(gaps[0]) if len(gaps) else size
            part = chunk.data[low:high]
            yield part, np.array([0, len(part)])
            low = high


def counted_words(min_length: int):
    """From texts: words of at least ``min_length`` letters with A-Z lower-cased, and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, bounds in text_groups(batch.column(0)):
                data = np.where(letter_bytes(data), LOWER[data], 32).astype(np.uint8)
                starts, ends, _ = find_words(data, bounds)
                later = np.concatenate([[0], np.cumsum(data == 0xC3)])
                enough = ends - starts - (later[ends] - later[starts]) >= min_length
                found = slices(data, starts[enough], ends[enough]).value_counts()
                yield pa.record_batch([found.field(0).cast(pa.string()), found.field(1)], names=["word", "n"])

    return run


class ReducedWords:
    """Words in symbols, with what the hashes of their neighbours are made of."""

    def __init__(self, words: pa.Array, symbols: int):
        texts = [word.encode("latin-1") for word in words.to_pylist()]
        self.symbols = symbols
        self.sizes = np.array([len(text) for text in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        letters = np.frombuffer(b"".join(texts), np.uint8)
        # From 256 symbols on, every letter has its own.
        table = np.arange(256) if symbols >= 256 else mixed(np.arange(1, 257, dtype=np.uint64)) % np.uint64(symbols)
        self.letters = table.astype(np.int64)[letters]
        self.codes = mixed(np.arange(1, symbols + 1, dtype=np.uint64)) | np.uint64(1)
        longest = int(self.sizes.max(initial=0)) + 1
        self.powers = powers(BASE, longest)
        values = self.codes[self.letters] * self.powers[counted_ranges(self.sizes)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        self.hashes = self.sums[self.ends] - self.sums[self.ends - self.sizes]

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(hash, index of the word)``: every reduced word in at most one edit, each once."""
        yield self.hashes, np.arange(len(self.sizes))
        every = np.arange(self.symbols)
        # One place per letter, and one behind the last letter of each word for insertions.
        for low in range(0, int(self.ends[-1]) + len(self.ends) if len(self.ends) else 0, BLOCK_LETTERS):
            place = np.arange(low, min(low + BLOCK_LETTERS, int(self.ends[-1]) + len(self.ends)))
            word = np.searchsorted(self.ends + np.arange(1, len(self.ends) + 1), place, "right")
            at = place - word
            first, end = (self.ends - self.sizes)[word], self.ends[word]
            before, rest = self.sums[at] - self.sums[first], self.sums[end] - self.sums[at]
            power = self.powers[at - first]
            previous = np.where(at > first, self.letters[at - 1], -1)
            # A symbol put behind its like gives the same word as one put before it.
            fresh = every != previous[:, None]
            added = (before + rest * np.uint64(BASE))[:, None] + self.codes * power[:, None]
            yield added[fresh], np.repeat(word, fresh.sum(1))
            inner = at < end
            at, word, before, rest, power, previous = (x[inner] for x in (at, word, before, rest, power, previous))
            own = self.letters[at]
            left = rest - self.codes[own] * power
            fresh = own != previous
            yield (before + left * np.uint64(INVERSE))[fresh], word[fresh]
            fresh = every != own[:, None]
            yield ((before + left)[:, None] + self.codes * power[:, None])[fresh], np.repeat(word, self.symbols - 1)


def reduced_words(symbols: int):
    """``(key, word)``: the hash of each word in symbols."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = mixed(ReducedWords(batch.column(0), symbols).hashes)
            yield pa.record_batch([signed(keys), batch.column(0)], names=["key", "word"])

    return run


def known_neighbours(symbols: int, table):
    """``(key, near, near_n)``: each word under those of its neighbours that may be a word's reduced form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in batches:
            for low in range(0, batch.num_rows, 2_000):
                words = batch.slice(low, 2_000)
                for keys, owner in ReducedWords(words.column(0), symbols).neighbours():
                    keys = mixed(keys)
                    bit = keys >> np.uint64(64 - TABLE_BITS)
                    known = np.flatnonzero(bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                    rows = words.take(pa.array(owner[known]))
                    yield pa.record_batch([signed(keys[known]), *rows.columns], names=["key", "near", "near_n"])

    return run


def bit_table(reduced: DataFrame) -> np.ndarray:
    """One bit for the leading bits of every key."""
    bit = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))
    rows = reduced.groupBy(F.shiftright(bit, 6).alias("place")).agg(F.bit_or(one).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[rows.column("place").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return table


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for each word that has near words: their number, and the most frequent of them."""
    symbols = SYMBOLS
    while True:
        reduced = words.select("word").mapInArrow(reduced_words(symbols), "key long, word string")
        largest = reduced.groupBy("key").count().agg(F.max("count")).first()[0]
        if symbols >= 256 or (largest or 0) <= CROWDED:
            break
        symbols *= 2
    table = words.sparkSession.sparkContext.broadcast(bit_table(reduced))
    neighbours = words.select("word", "n").mapInArrow(known_neighbours(symbols, table), "key long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (
        neighbours.join(reduced.hint("shuffle_hash"), "key")
        .where(F.levenshtein("word", "near", 1) == 1)
        .groupBy("key", "word")
        .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
        .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms from each word ends.

    Each round doubles the steps taken.  A form is several times as frequent as its word, so chains are short.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        if links.where("next is not null").isEmpty():
            return links.select("word", "root")
        links = links.drop("next")


def spelling_variants(
    docs: DataFrame, text_column: str = "text", min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word of ``docs``.

    Words are runs of ASCII letters and of characters from U+00C0 to U+00FF, with A-Z lower-cased, of at least
    ``min_length`` characters and ``min_count`` occurrences (``n``).  Near words differ in one inserted, deleted or replaced
    character; ``n_near`` counts them.  ``form`` is the most frequent near word (of equals the first in code-point order) if it is at least
    ``ratio`` times as frequent, else NULL, as is ``form_n``.  ``root`` is the last word on the way from form to form.
    A NULL text has no words.  ``ratio`` must exceed 1.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could lead in a circle")
    text = docs.select(F.col(f"`{text_column}`").cast("string").alias("text"))
    found = text.mapInArrow(counted_words(min_length), "word string, n long")
    words = stored(found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "words")
    near = words.join(near_words(words), "word", "left")
    frequent = F.col("form_n") >= ratio * F.col("n")
    judged = stored(
        near.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("form")).alias("form"),
            F.when(frequent, F.col("form_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

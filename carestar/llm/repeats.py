"""Find every stretch of text that already occurred earlier in a corpus.

A *unit* is a word or a byte; a *window* is ``width`` consecutive units of one text.
A window is repeated when an equal one starts in an earlier document (or, if
``within`` is set, earlier in the same one).  Every unit under a repeated window
is covered.  The answer is exact, and no text is compared with all others:

1. Each window is represented by the least hash among its fragments of ``gram`` units.
   Neighbouring windows mostly share that fragment, so a text becomes a few
   *contexts*: runs of windows with one fragment in common.  Equal windows always
   have equal fragments, so only contexts of one fragment need to be compared.
2. Contexts are shuffled as hashes.  One that equals an earlier context as a whole
   is repeated as a whole.  What is left are the first contexts of fragments
   that occur in several different contexts: edges of shared passages and edited copies.
3. Only those travel as text, grouped by fragment; ``classify`` tells which of their windows
   are equal.  A fragment in very many different contexts is split: its windows
   travel one by one, grouped by their whole content.
4. Each document collects its repeated windows and is cut.

Documents are told apart by id and a hash of their text, so rows that repeat an
id keep their own result: an exact repeat of a row is the same document, and rows with
one id and different texts count as one document with several parts.  Documents
without an id take no part: nothing is removed from them or because of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.columns import named, packed
from carestar.llm.storage import stored
from carestar.llm.textscan import (
    BYTE_CODES,
    Chunk,
    Hasher,
    chunks,
    counted_ranges,
    find_words,
    mixed,
    per_text,
    signed,
)

#: A place packs a hash of the text, a unit's index and a run of windows into one integer.
RUN_BITS, INDEX_BITS = 11, 33
LONGEST_RUN = 1 << RUN_BITS
#: From so many different contexts on, the windows of a fragment are grouped one by one.
CROWDED = 2000
PACK_BYTES = 1 << 20


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: ``width`` units, represented by fragments of ``gram`` units.

    ``classify(data, bounds, starts, width)`` gets texts and the unit index at which each
    window starts, and returns an integer per window, equal for equal windows.
    """

    unit: str
    width: int
    gram: int
    within: bool
    classify: Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


class Units:
    """The units of a chunk of texts: their codes, byte spans and first index per text."""

    def __init__(self, chunk: Chunk, unit: str):
        letters = BYTE_CODES[chunk.data]
        hasher = Hasher(letters)
        self.marks = (hasher.spans(chunk.bounds[:-1], chunk.bounds[1:]) >> np.uint64(45)).astype(np.int64)
        if unit == "bytes":
            self.codes, self.hasher, self.first = letters, hasher, chunk.bounds
            self.starts = np.arange(len(letters))
            self.ends = self.starts + 1
        else:
            words = find_words(chunk.data, chunk.bounds)
            self.starts, self.ends, self.first = words
            self.codes = hasher.contents(self.starts, self.ends)
            self.hasher = Hasher(self.codes)


def place(marks: np.ndarray, index: np.ndarray, run: np.ndarray | int = 1) -> np.ndarray:
    return (marks << (INDEX_BITS + RUN_BITS)) | (index << RUN_BITS) | (run - 1)


def unplace(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's hash, the unit index and the number of windows."""
    index = (places >> RUN_BITS) & ((1 << INDEX_BITS) - 1)
    return places >> (INDEX_BITS + RUN_BITS), index, (places & (LONGEST_RUN - 1)) + 1


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: span - width], values[width - span :]) if width > span else values


def contexts(units: Units, rule: Windows) -> tuple[np.ndarray, ...]:
    """Of each run of windows with one fragment: fragment, content hash, text, index, length."""
    first, width, positions = units.first, rule.width, rule.width - rule.gram + 1
    grams = units.hasher.windows(rule.gram)
    least = sliding_least(grams, positions)
    long_enough = np.diff(first) >= width
    opened = np.zeros(len(units.codes) + 2, np.int8)
    opened[first[:-1][long_enough]] += 1
    opened[first[1:][long_enough] - width + 1] -= 1
    at = np.flatnonzero(np.cumsum(opened[: len(least)], dtype=np.int8))
    value = least[at]
    fresh = np.ones(len(at), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (at[1:] != at[:-1] + 1)
    heads = np.flatnonzero(fresh)
    runs = np.diff(np.append(heads, len(at)))
    parts = -(-runs // LONGEST_RUN)
    skipped = counted_ranges(parts) * LONGEST_RUN
    heads = np.repeat(heads, parts) + skipped
    runs = np.minimum(np.repeat(runs, parts) - skipped, LONGEST_RUN)
    start = at[heads]
    if rule.within:
        # Windows of one context can only be equal if its fragment occurs in it twice.  The last of
        # them is then listed once more by itself, so that the fragment has two contexts.
        chosen = np.flatnonzero(grams == ~sliding_least(~np.pad(least, positions - 1), positions)[: len(grams)])
        low, high = np.searchsorted(chosen, start), np.searchsorted(chosen, start + runs - 1 + positions)
        owner = np.repeat(np.arange(len(start)), high - low)
        inside = chosen[np.repeat(low, high - low) + counted_ranges(high - low)]
        twice = np.bincount(owner, grams[inside] == value[heads][owner], len(start)) > 1
        twice &= runs > 1
        heads = np.concatenate([heads, heads[twice]])
        start = np.concatenate([start, start[twice] + runs[twice] - 1])
        runs = np.concatenate([runs, np.ones(twice.sum(), runs.dtype)])
    text = np.searchsorted(first, start, "right") - 1
    content = units.hasher.contents(start, start + runs - 1 + width)
    return value[heads], content, text, start - first[text], runs


def earlier(rule: Windows, doc, where, first_doc, first_where) -> np.ndarray:
    """Whether a first occurrence makes another one a repeat."""
    found = doc > first_doc
    return found | ((doc == first_doc) & (where > first_where)) if rule.within else found


def group_heads(*keys: np.ndarray) -> np.ndarray:
    """For rows sorted by ``keys``: the index of the first row of each row's group."""
    fresh = np.ones(len(keys[0]), bool)
    fresh[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))


def context_rows(rule: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Contexts of each document as hashes.

    Contexts that repeat one of the same chunk are known to be repeated: they lose their
    content and get a key of their own, so that a common passage reaches the shuffle
    once per chunk and not once per document.
    """

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(1)):
                units = Units(chunk, rule.unit)
                key, content, text, index, runs = contexts(units, rule)
                doc, where = ids[chunk.low : chunk.high][text], place(units.marks[text], index, runs)
                order = np.lexsort((where, doc, content, key))
                key, content, doc, where = key[order], content[order], doc[order], where[order]
                head = group_heads(key, content)
                known = earlier(rule, doc, where, doc[head], where[head])
                key = np.where(known, mixed(where.view(np.uint64)), key)
                yield pa.record_batch(
                    [signed(key), pa.array(signed(content), mask=known), doc, where],
                    names=["key", "content", "doc", "place"],
                )

    return run


def judged_contexts(rule: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows sorted by key, content, document and place: repeated contexts (no key),
    and those whose windows must be compared.  Keeps one row between batches."""

    def run(batches):
        last = None
        for batch in batches:
            known = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            key, doc, where = (batch.column(i).to_numpy() for i in (0, 2, 3))
            content = batch.column(1).fill_null(0).to_numpy()
            yield judged_batch(doc[known], where[known], None)
            rows = [x[~known] for x in (key, content, doc, where)]
            if not len(rows[0]):
                continue
            carried = last is not None
            if carried:
                rows = [np.concatenate([[x], y]) for x, y in zip(last, rows, strict=True)]
            key, content, doc, where = rows
            head = group_heads(key, content)
            repeated = earlier(rule, doc, where, doc[head], where[head])
            # A fragment in one context only needs no comparison; at the edges of a batch
            # its other contexts may lie in the neighbouring one.
            of_key = group_heads(key)
            varied = np.zeros(len(key), bool)
            varied[of_key[head != of_key]] = True
            varied[of_key[-1]] = True
            varied[0] |= carried
            compare = ~repeated & varied[of_key]
            if carried:
                repeated[0] = compare[0] = False
            yield judged_batch(doc[repeated], where[repeated], None)
            yield judged_batch(doc[compare], where[compare], key[compare])
            last = [x[head[-1]] for x in rows]

    return run


def judged_batch(doc: np.ndarray, where: np.ndarray, key: np.ndarray | None) -> pa.RecordBatch:
    keys = pa.nulls(len(doc), pa.int64()) if key is None else pa.array(key)
    return pa.record_batch([pa.array(doc), pa.array(where), keys], names=["doc", "place", "key"])


def marked(batch: pa.RecordBatch, column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The elements of a list column, with the row of each."""
    return pc.list_parent_indices(column).to_numpy(), pc.list_flatten(column)


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte strings cut from ``data``."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    taken = data[np.repeat(starts, sizes) + counted_ranges(sizes)]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def context_texts(rule: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the contexts to compare out of their documents."""

    def run(batches):
        for batch in batches:
            batch = batch.filter(batch.column("marks").is_valid())
            ids = batch.column("doc").to_numpy(zero_copy_only=False)
            row, marks = marked(batch, batch.column("marks"))
            where, key = (pc.struct_field(marks, n).to_numpy(zero_copy_only=False) for n in ("place", "key"))
            crowded = pc.struct_field(marks, "crowded").to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column("text")):
                low, high = np.searchsorted(row, [chunk.low, chunk.high])
                units, text = Units(chunk, rule.unit), row[low:high] - chunk.low
                mark, index, runs = unplace(where[low:high])
                own = mark == units.marks[text]
                text, index, runs = text[own], index[own], runs[own]
                keys, split = key[low:high][own], crowded[low:high][own].astype(bool)
                counts = np.where(split, runs, 1)
                text, keys, alone = (np.repeat(x, counts) for x in (text, keys, split))
                index = np.repeat(index, counts) + counted_ranges(counts)
                runs = np.where(alone, 1, np.repeat(runs, counts))
                start = units.first[text] + index
                end = start + runs - 1 + rule.width
                keys = np.where(alone, signed(units.hasher.contents(start, end)), keys)
                for part in range(0, len(start), 2_000):
                    cut = slice(part, part + 2_000)
                    yield pa.record_batch(
                        [
                            keys[cut],
                            ids[chunk.low : chunk.high][text[cut]],
                            place(units.marks[text[cut]], index[cut], runs[cut]),
                            slices(chunk.data, units.starts[start[cut]], units.ends[end[cut] - 1]),
                            alone[cut],
                        ],
                        names=["key", "doc", "place", "piece", "alone"],
                    )

    return run


def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of equal key, several at a time.

    Windows that were split from a crowded fragment may fill packs with one key.  They are all equal and
    sorted by document, so the first row stands for those already seen.  Other groups are held whole, as their size is bounded.
    """
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size < PACK_BYTES:
            continue
        table = pa.Table.from_batches(held)
        key = table.column("key").to_numpy()
        if key[0] != key[-1]:
            last = int(np.flatnonzero(key != key[-1])[-1]) + 1
            yield table.slice(0, last)
            held = table.slice(last).combine_chunks().to_batches()
        else:
            if not pc.all(table.column("alone")).as_py():
                continue
            yield table
            held = table.slice(0, 1).combine_chunks().to_batches()
        size = sum(x.nbytes for x in held)
    if held:
        yield pa.Table.from_batches(held)


def repeated_windows(rule: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the windows of contexts that share a fragment; return the repeated ones as runs."""

    def run(batches):
        for table in packs(batches):
            doc, where = table.column("doc").to_numpy(), table.column("place").to_numpy()
            mark, index, runs = unplace(where)
            pieces = table.column("piece").combine_chunks().cast(pa.large_binary())
            for whole in chunks(pieces, 1 << 62):
                first = Units(whole, rule.unit).first if rule.unit == "words" else whole.bounds
                offset = counted_ranges(runs)
                owner = np.repeat(np.arange(len(runs)), runs)
                same = rule.classify(whole.data, whole.bounds, first[owner] + offset, rule.width)
                docs, position = doc[owner], place(mark[owner], index[owner] + offset)
                order = np.lexsort((position, docs, same))
                head = order[group_heads(same[order])]
                repeated = np.zeros(len(order), bool)
                repeated[order] = earlier(rule, docs[order], position[order], docs[head], position[head])
                hit = np.flatnonzero(repeated)
                fresh = np.ones(len(hit), bool)
                fresh[1:] = (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])
                begins = np.flatnonzero(fresh)
                length = np.diff(np.append(begins, len(hit)))
                begins = hit[begins]
                yield pa.record_batch(
                    [docs[begins], place(mark[owner[begins]], index[owner[begins]] + offset[begins], length)],
                    names=["doc", "place"],
                )

    return run


def cut_texts(rule: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Remove every unit under a repeated window from its document."""

    def run(batches):
        for batch in batches:
            row, where = marked(batch, batch.column("marks"))
            where = where.to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column("text")):
                low, high = np.searchsorted(row, [chunk.low, chunk.high])
                units, text = Units(chunk, rule.unit), row[low:high] - chunk.low
                mark, index, runs = unplace(where[low:high])
                own = mark == units.marks[text]
                start = units.first[text[own]] + index[own]
                depth = np.bincount(start, minlength=len(units.codes) + 1) - np.bincount(
                    start + runs[own] - 1 + rule.width, minlength=len(units.codes) + 1
                )
                covered = np.cumsum(depth)[:-1] > 0
                # A removed unit takes what follows it, up to the next unit or the end of the text.
                after = np.append(units.starts[1:], len(chunk.data))
                filled = np.flatnonzero(np.diff(units.first))
                after[units.first[filled + 1] - 1] = chunk.bounds[filled + 1]
                steps = np.zeros(len(chunk.data) + 1, np.int8)
                np.add.at(steps, units.starts[covered], 1)
                np.add.at(steps, after[covered], -1)
                kept = np.cumsum(steps[:-1], dtype=np.int8) == 0
                bounds = np.concatenate([[0], np.cumsum(per_text(kept, chunk.bounds))])
                span = covered.copy()
                span[1:] &= ~covered[:-1]
                heads = units.first[filled]
                span[heads] = covered[heads]
                rows = batch.slice(chunk.low, chunk.high - chunk.low)
                yield pa.record_batch(
                    [
                        rows.column("rest"),
                        slices(chunk.data[kept], bounds[:-1], bounds[1:]),
                        np.diff(units.first),
                        per_text(covered, units.first),
                        per_text(span, units.first),
                    ],
                    names=["rest", "kept", "n_units", "n_removed", "n_spans"],
                )

    return run


def remove_repeats(docs: DataFrame, rule: Windows, id_column: str, text_column: str) -> DataFrame:
    """``docs`` with repeated stretches removed.

    Returns ``rest`` (the other columns of ``docs``, see :func:`packed`), ``kept`` (what is left of the
    text, as bytes), ``n_units``, ``n_removed`` and ``n_spans`` (removed stretches).
    """
    text = named(text_column).cast("string")
    texts = docs.select(
        # Documents without an id are spread by their text.
        F.coalesce(named(id_column).cast("long"), F.xxhash64(text)).alias("doc"),
        text.alias("text"),
        packed(docs, text_column, no_id=named(id_column).isNull()),
    )
    found = (
        texts.where("not rest.no_id")
        .select("doc", "text")
        .mapInArrow(context_rows(rule), "key long, content long, doc long, place long")
        .repartition("key")
        .sortWithinPartitions("key", "content", "doc", "place")
        .mapInArrow(judged_contexts(rule), "doc long, place long, key long")
    )
    found = stored(found, "repeated-contexts")
    compare = found.where("key is not null")
    crowded = compare.groupBy("key").count().where(F.col("count") > CROWDED).select("key", F.lit(True).alias("crowded"))
    marks = (
        compare.join(crowded, "key", "left")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("place", "key", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("marks"))
    )
    # Both joins below read this one shuffle of the texts.
    texts = texts.repartition("doc")
    windows = (
        texts.join(marks, "doc", "left")
        .mapInArrow(context_texts(rule), "key long, doc long, place long, piece binary, alone boolean")
        .repartition("key")
        .sortWithinPartitions("key", "doc", "place")
        .mapInArrow(repeated_windows(rule), "doc long, place long")
    )
    repeated = found.where("key is null").select("doc", "place").unionByName(windows)
    removals = repeated.groupBy("doc").agg(F.collect_list("place").alias("marks"))
    rest = texts.schema["rest"].dataType.simpleString()
    return texts.join(removals, "doc", "left").mapInArrow(
        cut_texts(rule), f"rest {rest}, kept binary, n_units long, n_removed long, n_spans long"
    )

"""Score texts with a hidden Markov language model learned from the whole corpus.

Hidden states stand for kinds of text, such as a language.  Each state has its own distribution over
symbols: the most frequent words, and classes of the other words by how they end.  A word
of a class then has its share of the class.  That makes the score a proper probability over
texts of any vocabulary:

    P(text) = P(symbols | model) * product over class words of P(word | class)

Training is Baum-Welch: tasks run forwards and backwards over their texts and return expected counts,
which Spark sums to one model per iteration.  The scaled forward recursion gives the exact
probability of each whole text.  Word counts never leave the cluster: frequent words travel as a table of fixed size, all others
are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import stored
from carestar.llm.textscan import LOWER, chunks, counted_ranges, find_words, per_text, signed, word_codes

#: Words whose counts every task holds; of these, the first ones are symbols of their own.
FREQUENT_WORDS = 1 << 18
OWN_SYMBOLS = 4096
CLASSES = 512
SYMBOLS = OWN_SYMBOLS + CLASSES
#: Added to every count, and once for all words never seen.
UNSEEN = 0.1
#: The token that ends each text.
END = np.uint64(0x456E64)
SEGMENT = 128
SEGMENTS_AT_ONCE = 1024


class Vocabulary(NamedTuple):
    """Frequent words in the order of their hashes, with counts and symbols, and the size of each class."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    class_totals: np.ndarray


class HiddenMarkov(NamedTuple):
    """Probabilities of the first state, of the next state, and of symbols by state."""

    start: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each token, an end token after each text, and the texts' first tokens."""
    data = LOWER[data]
    words = find_words(data, bounds)
    last = data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, data[words.ends - 2], 0)
    kinds = (last * 37 + before) % CLASSES
    codes = np.insert(word_codes(data, words), words.first[1:], END)
    return codes, np.insert(kinds, words.first[1:], 0), words.first + np.arange(len(bounds))


def token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(0), 1 << 20):
            codes, kinds, _ = tokens(chunk.data, chunk.bounds)
            words, first, counts = np.unique(codes, return_index=True, return_counts=True)
            yield pa.record_batch([signed(words), kinds[first].astype(np.int32), counts], names=["word", "class", "n"])


def vocabulary_of(counts: DataFrame) -> Vocabulary:
    """The frequent words, and the size of each class over all other words of the corpus.

    Words are frequent from the lowest sixteenth of a power of two on at which they all fit, so no task sorts the vocabulary.
    """
    magnitude = F.floor(F.log2("n") * 16)
    least, fitting = None, 0
    for found, words in counts.groupBy(magnitude.alias("magnitude")).count().orderBy(F.desc("magnitude")).collect():
        fitting += words
        if fitting > FREQUENT_WORDS:
            break
        least = found
    top = counts.where(F.lit(False) if least is None else magnitude >= least).toArrow()
    words, kinds, n = (top.column(c).to_numpy() for c in ("word", "class", "n"))
    words = words.view(np.uint64)
    order = np.lexsort((words, -n))
    own = order[: OWN_SYMBOLS - 1]
    own = np.append(own[words[own] != END], np.flatnonzero(words == END))
    symbols = OWN_SYMBOLS + kinds.astype(np.int64)
    sizes = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    totals, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    totals[sizes.column("class").to_numpy()] = sizes.column("n").to_numpy()
    distinct[sizes.column("class").to_numpy()] = sizes.column("words").to_numpy()
    totals -= np.bincount(kinds[own], n[own], CLASSES)
    distinct -= np.bincount(kinds[own], minlength=CLASSES)
    symbols[own] = np.arange(len(own))
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], symbols[order], totals + UNSEEN * (distinct + 1))


def encoded_texts(vocabulary):
    """Each text as symbols, with the log-probabilities of its frequent words and its other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, symbols, class_totals = vocabulary.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                codes, kinds, first = tokens(chunk.data, chunk.bounds)
                at = np.minimum(np.searchsorted(words, codes), max(len(words) - 1, 0))
                known = words[at] == codes if len(words) else np.zeros(len(codes), bool)
                symbol = np.where(known, symbols[at] if len(words) else 0, OWN_SYMBOLS + kinds)
                share = np.where(known, np.log10((counts[at] if len(words) else 0) + UNSEEN), 0)
                in_class = symbol >= OWN_SYMBOLS
                of_class = np.where(in_class, share - np.log10(class_totals[kinds]), 0)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                order = np.lexsort((codes[~known], text[~known]))
                rare, owner = codes[~known][order], text[~known][order]
                fresh = np.ones(len(rare), bool)
                fresh[1:] = (rare[1:] != rare[:-1]) | (owner[1:] != owner[:-1])
                heads = np.flatnonzero(fresh)
                offsets = pa.array(np.searchsorted(owner[heads], np.arange(len(first))).astype(np.int32))
                size = chunk.high - chunk.low
                raw = np.ascontiguousarray(symbol.astype("<u2")).view(np.uint8)
                yield pa.record_batch(
                    [
                        np.arange(row, row + size),
                        batch.column("id").slice(chunk.low, size),
                        batch.column("held_out").slice(chunk.low, size),
                        np.diff(first),
                        per_text(known, first),
                        per_text(share, first),
                        per_text(of_class, first),
                        pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer((2 * first).astype(np.int32)), pa.py_buffer(raw)]),
                        pa.ListArray.from_arrays(offsets, signed(rare[heads])),
                        pa.ListArray.from_arrays(offsets, np.diff(np.append(heads, len(rare)))),
                    ],
                    names=["row", "id", "held_out", "n_tokens", "n_known", "frequent", "of_class", "symbols", "rare", "times"],
                )
                row += size

    return run


def sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All symbols of a batch of texts, and where each text begins."""
    (chunk,) = chunks(column, 1 << 62)
    return chunk.data.view("<u2").astype(np.int64), chunk.bounds // 2


def segment_passages(model: HiddenMarkov, by_symbol: np.ndarray, symbols: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each segment, how likely (up to a factor) it leads from each state at its first token to each one at its last."""
    states = len(model.start)
    found = np.empty((len(begin), states, states))
    order = np.argsort(-size, kind="stable")
    for low in range(0, len(order), SEGMENTS_AT_ONCE):
        own = order[low : low + SEGMENTS_AT_ONCE]
        active = np.searchsorted(-size[own], -np.arange(size[own[0]]), "left")
        passage = np.eye(states) * by_symbol[symbols[begin[own]]][:, None]
        for t, n in enumerate(active):
            if t:
                passage[:n] = (passage[:n].reshape(-1, states) @ model.moves).reshape(n, states, states)
                passage[:n] *= by_symbol[symbols[begin[own[:n]] + t]][:, None]
            if t % 8 == 7:
                passage[:n] /= passage[:n].sum(axis=(1, 2), keepdims=True)
        found[own] = passage / passage.sum(axis=(1, 2), keepdims=True)
    return found


def segment_borders(model: HiddenMarkov, passages: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states at the end of each segment given the text up to there, and how well each goes with the text after it.

    ``parts`` is the number of segments per text.  A step takes the next segment of every text that has one.
    """
    ends, later = np.empty(passages.shape[:2]), np.ones(passages.shape[:2])
    texts = np.argsort(-parts, kind="stable")
    first = (np.cumsum(parts) - parts)[texts]
    active = np.searchsorted(-parts[texts], -np.arange(parts.max(initial=0)), "left")
    for j, n in enumerate(active):
        at = first[:n] + j
        entry = ends[at - 1] @ model.moves if j else np.tile(model.start, (n, 1))
        state = np.einsum("ni,nij->nj", entry, passages[at])
        ends[at] = state / state.sum(axis=1, keepdims=True)
    for j in range(len(active) - 1, 0, -1):
        at = first[: active[j]] + j
        value = np.einsum("nij,nj->ni", passages[at], later[at]) @ model.moves.T
        later[at - 1] = value / value.sum(axis=1, keepdims=True)
    return ends, later


def expected_counts(model: HiddenMarkov, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Expected first states, moves and emitted symbols over whole texts.

    Texts are worked on in segments, many at a time, which bounds memory.  Each segment begins and ends
    with what the rest of its text says about the states there, so the counts are those of uncut texts.
    """
    states = len(model.start)
    start, moves, emitted = np.zeros(states), np.zeros((states, states)), np.zeros((SYMBOLS, states))
    parts = -(-np.diff(first) // SEGMENT)
    begin = np.repeat(first[:-1], parts) + counted_ranges(parts) * SEGMENT
    size = np.minimum(np.repeat(first[1:], parts) - begin, SEGMENT)
    opens = counted_ranges(parts) == 0
    by_symbol = np.ascontiguousarray(model.symbols.T)
    ends, later = segment_borders(model, segment_passages(model, by_symbol, symbols, begin, size), parts)
    before = np.roll(ends, 1, axis=0)
    order = np.argsort(-size, kind="stable")
    for low in range(0, len(order), SEGMENTS_AT_ONCE):
        own = order[low : low + SEGMENTS_AT_ONCE]
        length, steps = size[own], int(size[own[0]])
        active = np.searchsorted(-length, -np.arange(steps), "left")
        taken = np.minimum(begin[own] + np.arange(steps)[:, None], len(symbols) - 1)
        seen = symbols[taken]
        likely = by_symbol[seen]
        forward = np.zeros((steps, len(own), states))
        scale = np.ones((steps, len(own), 1))
        state = np.where(opens[own][:, None], model.start, before[own] @ model.moves)
        for t in range(steps):
            n = active[t]
            state = (state[:n] if not t else state[:n] @ model.moves) * likely[t, :n]
            scale[t, :n] = state.sum(axis=1, keepdims=True)
            state = state / scale[t, :n]
            forward[t, :n] = state
        after = later[own] / (ends[own] * later[own]).sum(axis=1, keepdims=True)
        for t in reversed(range(steps)):
            n = active[t]
            arriving = likely[t, :n] * after[:n] / scale[t, :n]
            forward[t, :n] *= after[:n]
            if t:
                moves += forward[t - 1, :n].T @ arriving
                after[:n] = arriving @ model.moves.T
            else:
                inner = ~opens[own]
                moves += before[own][inner].T @ arriving[inner]
        posterior = forward
        real = np.arange(steps)[:, None] < length
        for k in range(states):
            emitted[:, k] += np.bincount(seen[real], posterior[..., k][real], SYMBOLS)
        start += posterior[0][opens[own]].sum(axis=0)
    return start, moves * model.moves, emitted.T


def summed_counts(model):
    """One task's expected counts as ``(cell, value)`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                symbols, first = sequences(batch.column(0))
                found = np.concatenate([x.ravel() for x in expected_counts(model.value, symbols, first)])
                total = found if total is None else total + found
        if total is not None:
            cells = np.flatnonzero(total)
            yield pa.record_batch([cells, total[cells]], names=["cell", "value"])

    return run


def train(symbols: DataFrame, unigram: np.ndarray, states: int, iterations: int, seed: int = 11) -> HiddenMarkov:
    """Baum-Welch over all ``symbols``; each iteration sums the expected counts of all tasks."""
    random = np.random.default_rng(seed)
    context = symbols.sparkSession.sparkContext
    tilted = unigram * np.exp(random.normal(0, 0.5, (states, SYMBOLS)))
    moves = np.full((states, states), 0.1 / max(states - 1, 1))
    np.fill_diagonal(moves, 0.9)
    model = HiddenMarkov(np.full(states, 1 / states), moves / moves.sum(axis=1, keepdims=True), tilted / tilted.sum(axis=1, keepdims=True))
    for _ in range(iterations):
        shared = context.broadcast(model)
        cells = symbols.mapInArrow(summed_counts(shared), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        rows = cells.toArrow()
        total = np.zeros(states * (1 + states + SYMBOLS))
        total[rows.column("cell").to_numpy()] = rows.column("value").to_numpy()
        start, moves, emitted = np.split(total, [states, states * (1 + states)])
        start, moves = start + 0.1, moves.reshape(states, states) + 0.1
        emitted = emitted.reshape(states, SYMBOLS)
        emitted = emitted + 10 * unigram
        model = HiddenMarkov(
            start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=1, keepdims=True)
        )
    return model


def log_likelihood(model: HiddenMarkov, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The log10 probability of each text's symbols, by the scaled forward recursion over all texts at once."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    active = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    by_symbol, begin = np.ascontiguousarray(model.symbols.T), first[:-1][order]
    total, state = np.zeros(len(order)), np.tile(model.start, (len(order), 1))
    for t, n in enumerate(active):
        state = (state[:n] @ model.moves if t else state[:n]) * by_symbol[symbols[begin[:n] + t]]
        scale = state.sum(axis=1)
        total[:n] += np.log10(scale)
        state /= scale[:, None]
    found = np.empty(len(order))
    found[order] = total
    return found


def scored_sequences(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = log_likelihood(model.value, *sequences(batch.column("symbols")))
                yield pa.record_batch([*batch.columns[:-1], found], names=[*batch.schema.names[:-1], "likelihood"])

    return run


def score_texts(
    docs: DataFrame,
    held_out: Column,
    states: int = 8,
    iterations: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Log10 probabilities of every text under the model, and under plain word frequencies.

    Learns from the rows where ``held_out`` is not true.  Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that
    occur in training texts), ``train_tokens``, ``base_score`` (word frequencies) and ``score`` (the model).  Tokens are words in lower case (A-Z) and
    one end of text.  A NULL text is an empty one: its only token is the end.  Without training
    texts every token is unseen.
    """
    context = docs.sparkSession.sparkContext
    own = docs.select(
        F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).cast("string").alias("text")
    )
    counted = own.where("not held_out").select("text").mapInArrow(token_counts, "word long, class int, n long")
    counts = stored(counted.groupBy("word", "class").agg(F.sum("n").alias("n")), "word-counts")
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    vocabulary = vocabulary_of(counts)

    kind = docs.schema[id_column].dataType.simpleString()
    encoded = own.mapInArrow(
        encoded_texts(context.broadcast(vocabulary)),
        f"row long, id {kind}, held_out boolean, n_tokens long, n_known long, frequent double, of_class double, "
        "symbols binary, rare array<long>, times array<long>",
    )
    encoded = stored(encoded, "encoded-texts")

    unigram = np.full(SYMBOLS, UNSEEN)
    is_own = vocabulary.symbols < OWN_SYMBOLS
    unigram[vocabulary.symbols[is_own]] += vocabulary.counts[is_own]
    unigram[OWN_SYMBOLS:] += vocabulary.class_totals
    model = train(encoded.where("not held_out").select("symbols"), unigram / unigram.sum(), states, iterations)

    pairs = encoded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("pair")).select("row", "pair.rare", "pair.times")
    log_count = F.log10(F.coalesce("n", F.lit(0)) + F.lit(UNSEEN))
    rare = (
        pairs.join(counts.select("word", "n"), F.col("rare") == F.col("word"), "left")
        .groupBy("row")
        .agg(F.sum(F.col("times") * log_count).alias("rare_score"), F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rare_known"))
    )
    scored = encoded.select("row", "id", "held_out", "n_tokens", "n_known", "frequent", "of_class", "symbols").mapInArrow(
        scored_sequences(context.broadcast(model)),
        f"row long, id {kind}, held_out boolean, n_tokens long, n_known long, frequent double, of_class double, likelihood double",
    )
    rest = F.coalesce("rare_score", F.lit(0.0))
    all_tokens = float(np.log10(train_tokens + UNSEEN * (distinct + 1)))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent") + rest - F.col("n_tokens") * F.lit(all_tokens)).alias("base_score"),
        (F.col("likelihood") + F.col("of_class") + rest).alias("score"),
    )

"""A text quality classifier over learned subword vectors.

Every word, every pair of neighbouring words and every run of 3 and 4 bytes of a word is a feature, hashed
into a fixed number of buckets; so is the end of the text, which weighs more the shorter a text is.
Each bucket has a learned vector; a document is the mean of its features' vectors, and a softmax over
that mean gives the probability of each class.  Vectors and output weights are trained together
by stochastic gradient descent in numpy, on a bounded sample of labelled documents.

Scoring needs no vectors: the output is linear in the mean, so each bucket's contribution is
one number, and a document's score is the mean of those of its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.columns import named, packed, unpacked
from carestar.llm.textscan import BYTE_CODES, NOT_SPACE, Chunk, Hasher, chunks, find_words, mixed, per_text

BUCKETS = 1 << 18
GRAMS = (3, 4)


class QualityModel(NamedTuple):
    """Each bucket's contribution to the log-odds, whether it was trained, and the bias."""

    weights: np.ndarray
    trained: np.ndarray
    bias: float


def features(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of a chunk's features, sorted by text, with the first feature of each text; one kind at a time."""
    hasher = Hasher(BYTE_CODES[chunk.data])
    words = find_words(chunk.data, chunk.bounds)
    codes = hasher.spans(words.starts, words.ends)
    yield (codes % BUCKETS).astype(np.int64), words.first
    yield np.zeros(len(chunk.bounds) - 1, np.int64), np.arange(len(chunk.bounds))
    # A pair is hashed by its difference, so a word that is repeated at once is one feature whatever the word.
    paired = np.ones(max(len(codes) - 1, 0), bool)
    ends = words.first[1:-1]
    paired[ends[(ends > 0) & (ends < len(codes))] - 1] = False
    first = np.concatenate([[0], np.cumsum(paired)])[np.minimum(words.first, len(paired))]
    yield (mixed(codes[1:] - codes[:-1])[paired] % BUCKETS).astype(np.int64), first
    breaks = np.concatenate([[0], np.cumsum(~NOT_SPACE[chunk.data])])
    for size in GRAMS:
        buckets = hasher.windows(size)
        inside = breaks[size:] == breaks[: len(buckets)]
        ends = chunk.bounds[1:-1]
        for back in range(1, size):
            inside[ends[(ends >= back) & (ends - back < len(inside))] - back] = False
        first = np.concatenate([[0], np.cumsum(inside)])[np.minimum(chunk.bounds, len(inside))]
        yield (buckets[inside] % BUCKETS).astype(np.int64), first


def counted_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of labelled documents with their share of the document."""
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            kinds = list(features(chunk))
            for i in range(chunk.high - chunk.low):
                own = np.concatenate([buckets[first[i] : first[i + 1]] for buckets, first in kinds])
                bucket, count = np.unique(own, return_counts=True)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(chunk.low + i, 1),
                        pa.array([bucket.astype(np.int32)], pa.list_(pa.int32())),
                        pa.array([(count / max(len(own), 1)).astype(np.float32)], pa.list_(pa.float32())),
                    ],
                    names=["label", "buckets", "shares"],
                )


def train(
    documents: list[tuple[int, np.ndarray, np.ndarray]], size: int = 16, epochs: int = 5, rate: float = 0.3, seed: int = 7
) -> QualityModel:
    """Fit vectors and a two-class softmax by stochastic gradient descent, one document at a time."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    trained = np.zeros(BUCKETS, bool)
    steps = epochs * len(documents)
    order = np.concatenate([random.permutation(len(documents)) for _ in range(epochs)]) if documents else []
    for step, i in enumerate(order):
        label, bucket, share = documents[i]
        if not len(bucket):
            continue
        trained[bucket] = True
        mean = share @ vectors[bucket]
        scores = mean @ output + bias
        odds = np.exp(scores - scores.max())
        error = odds / odds.sum()
        error[label] -= 1
        error *= rate * (1 - step / steps)
        vectors[bucket] -= np.outer(share * min(len(share), 100), output @ error)
        output -= np.outer(mean, error)
        bias -= 0.1 * error
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), trained, float(bias[1] - bias[0]))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 3000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their id.

    The bound keeps training on one machine; it is the only sampled step.  Rows without id or label are ignored.
    """
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .where("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(sample)
    )
    rows = (
        docs.join(F.broadcast(chosen), F.col(id_column) == F.col("id"))
        .select("label", F.col(text_column).cast("string"))
        .mapInArrow(counted_features, "label int, buckets array<int>, shares array<float>")
        .toArrow()
    )
    columns = [rows.column(i) for i in range(3)]
    documents = [
        (label.as_py(), bucket.values.to_numpy(), share.values.to_numpy()) for label, bucket, share in zip(*columns, strict=True)
    ]
    documents.sort(key=lambda d: (d[0], len(d[1]), d[1].tobytes()))
    return train(documents)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that a document is of good quality, from its whole text.

    A text without a known feature (NULL and empty ones too) gets the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, trained, bias = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for chunk in chunks(batch.column("text")):
                total = count = 0
                for buckets, first in features(chunk):
                    total = total + per_text(weights[buckets].astype(np.float64) * trained[buckets], first)
                    count = count + per_text(trained[buckets], first)
                scores.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias))))
            yield pa.record_batch([batch.column("rest"), batch.column("text"), np.concatenate(scores)], names=["rest", "text", "score"])

    own = docs.select(packed(docs, text_column), named(text_column).cast("string").alias("text"))
    scored = own.mapInArrow(run, f"rest {own.schema['rest'].dataType.simpleString()}, text string, score double")
    return scored.select(
        *unpacked(docs, text_column, F.col("text"), [score_column]),
        F.col("score").alias(score_column),
    )

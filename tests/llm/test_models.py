"""The quality classifier on held-out texts, and exact probabilities of the language model."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestar.llm import markov_model
from carestar.llm.markov_model import HiddenMarkov, expected_counts, log_likelihood, score_texts
from carestar.llm.quality_model import fit_quality_model, score_quality
from tests.llm.corpora import corpus, table, words_of


def test_classifier_on_held_out_texts(spark):
    pick = random.Random(4)
    good, bad = ["river", "stone", "garden", "window"], ["win$$$", "free!!", "CLICK", "now%%"]
    docs = [(i, " ".join(pick.choice(good if i % 4 or pick.random() < 0.2 else bad) for _ in range(40))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "€")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("input"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(None, 1), (900, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(frame, fit_quality_model(frame, labels)).collect()}
    assert len(scores) == len(docs) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.7) == (i % 4 > 0) for i in range(200, 400)) >= 190


def test_classifier_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(docs, model).first().score == 0.5
    assert score_quality(docs.where("false"), model).collect() == []


@pytest.fixture
def small_model():
    draw = np.random.default_rng(2)
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(draw.random(shape))
    return HiddenMarkov(share(2), share(2, 2), share(2, markov_model.SYMBOLS))


def path_probability(model, seen, path):
    steps = zip(path[1:], path, seen[1:], strict=False)
    return model.start[path[0]] * model.symbols[path[0], seen[0]] * math.prod(model.moves[b, a] * model.symbols[a, s] for a, b, s in steps)


def test_forward_recursion_sums_over_all_paths(small_model):
    texts = [[3, 5, 3, 9], [7], [1, 1, 2, 8, 4]]
    first = np.cumsum([0, *map(len, texts)])
    found = log_likelihood(small_model, np.concatenate(texts), first)
    for seen, value in zip(texts, found, strict=True):
        total = sum(path_probability(small_model, seen, p) for p in itertools.product((0, 1), repeat=len(seen)))
        assert value == pytest.approx(math.log10(total))


@pytest.mark.parametrize("segment", [128, 2])
def test_expected_counts_match_all_paths(small_model, monkeypatch, segment):
    monkeypatch.setattr(markov_model, "SEGMENT", segment)
    texts = [[3, 5, 3, 9], [7], [1, 1, 2, 8, 4]]
    first = np.cumsum([0, *map(len, texts)])
    start, moves, emitted = expected_counts(small_model, np.concatenate(texts), first)
    expected = np.zeros(2), np.zeros((2, 2)), np.zeros((2, markov_model.SYMBOLS))
    for seen in texts:
        paths = {p: path_probability(small_model, seen, p) for p in itertools.product((0, 1), repeat=len(seen))}
        for path, weight in paths.items():
            weight /= sum(paths.values())
            expected[0][path[0]] += weight
            for a, b in zip(path, path[1:], strict=False):
                expected[1][a, b] += weight
            for state, symbol in zip(path, seen, strict=True):
                expected[2][state, symbol] += weight
    for a, b in zip((start, moves, emitted), expected, strict=True):
        np.testing.assert_allclose(a, b)


def test_long_texts_count_as_if_uncut(small_model, monkeypatch):
    symbols = np.random.default_rng(5).integers(0, 40, 3100)
    cut = expected_counts(small_model, symbols, np.array([0, 1000, 1100, 3100]))
    monkeypatch.setattr(markov_model, "SEGMENT", 5000)
    for a, b in zip(cut, expected_counts(small_model, symbols, np.array([0, 1000, 1100, 3100])), strict=True):
        np.testing.assert_allclose(a, b)


@pytest.mark.parametrize("frequent", [markov_model.FREQUENT_WORDS, 20])
def test_word_frequency_score_and_gain(spark, monkeypatch, frequent):
    monkeypatch.setattr(markov_model, "FREQUENT_WORDS", frequent)
    docs = corpus()
    lowered = {i: words_of(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in docs}
    counts = Counter(w for i, words in lowered.items() if i % 10 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    rows = score_texts(table(spark, docs), held_out=F.col("doc_id") % 10 == 0, states=3, iterations=3).collect()
    assert len(rows) == len(docs)
    for r in rows:
        words = lowered[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0


def test_language_model_on_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert score_texts(docs.where("false"), F.lit(True)).collect() == []
    rows = score_texts(docs, F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(3, 0, 0), (1, 0, 0)]

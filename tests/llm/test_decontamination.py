"""Benchmark passages found by the index against a plain search."""

from __future__ import annotations

import re

import numpy as np

from carestar.llm import decontamination
from carestar.llm.decontamination import FmIndex, remove_benchmark
from tests.llm.corpora import corpus, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(docs, items, width=10):
    found = {}
    for doc, text in docs:
        words, hit, names = words_of(text), set(), set()
        for name, item in items:
            own = words_of(item)
            size = min(width, len(own))
            for window in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ():
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) == window:
                        hit |= set(range(i, i + size))
                        names.add(str(name))
        found[doc] = (len(words), len(hit), sorted(names), [w for i, w in enumerate(words) if i not in hit])
    return found


def test_hits_match_plain_search(spark, monkeypatch):
    docs = [(i, t) for i, t in corpus(size=120) if i != 11]
    texts = [t for _, t in docs if t and len(words_of(t)) > 30]
    items = [(i, " ".join(words_of(t)[3:18]).upper()) for i, t in enumerate(texts[:8])]
    items += [(20, "w1, W2!"), (21, None), (22, "..."), (23, "unseen words only"), (24, "w5-w6")]
    docs += [(500, f"start. {items[0][1].replace(' ', ', ')} end"), (501, "w1")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_hits(docs, items)
    for size in (16 << 20, 100):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        rows = remove_benchmark(table(spark, docs), benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.items, words_of(r.text)) for r in rows} == expected
    assert sum(v[1] > 0 for v in expected.values()) > 10


def test_index_counts_and_locates():
    words = np.random.default_rng(1).integers(0, 4, 500)
    index = FmIndex(words)
    phrases = np.array([[1, 2, 0], [3, 3, 3], [2, 0, 0]])
    lengths = np.array([2, 3, 1])
    low, high = index.search(phrases, lengths)
    for phrase, size, a, b in zip(phrases, lengths, low, high, strict=True):
        found = sorted(index.locate(np.arange(a, b)).tolist())
        assert found == [i for i in range(501 - size) if (words[i : i + size] == phrase[:size]).all()]


def test_empty_inputs(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    rows = remove_benchmark(docs, benchmark).collect()
    assert [(r.text, r.n_words, r.n_hit, r["items"]) for r in rows] == [("a b", 2, 0, []), (None, 0, 0, [])]
    assert remove_benchmark(docs.where("false"), docs.select(docs.doc_id.alias("item_id"), "text")).collect() == []

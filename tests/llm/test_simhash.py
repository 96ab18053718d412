"""Fingerprints and near-duplicate groups against all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from carestar.llm import simhash
from tests.llm.corpora import corpus, table, words_of


def plain_fingerprint(text, shingle=3):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + shingle]).encode(), 42) for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, distance=3):
    """The smallest id reachable from each id over links of at most ``distance`` bits."""
    least = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i, a in values.items():
            for j, b in values.items():
                if (a ^ b).bit_count() <= distance and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_groups_match_all_pairs(spark, monkeypatch):
    docs = [(i, t) for i, t in corpus(size=120)]
    # Edited copies of one long text: near duplicates over several steps.
    base = words_of(docs[11][1])[:400]
    docs += [(200 + i, " ".join(base[: 400 - 2 * i] + [f"new{i}"])) for i in range(30)]
    expected = {i: plain_fingerprint(t) for i, t in docs}
    for crowded in (2000, 2):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        rows = simhash.near_duplicates(table(spark, docs)).collect()
        assert {r.doc_id: r.fingerprint & simhash.ALL_BITS for r in rows} == expected
        assert {r.doc_id: r.component_id for r in rows} == components(expected)


def test_index_finds_every_close_pair():
    random = np.random.default_rng(3)
    centers = random.integers(0, 1 << 63, 12, dtype=np.uint64)
    values = np.unique([int(c) ^ sum(1 << int(b) for b in random.integers(0, 64, n)) for c in centers for n in (0, 1, 1, 2, 3, 3, 5)]).astype(np.uint64)
    keys = np.zeros(len(values), np.int64)
    values = values[np.argsort(simhash.gray_rank(values))]
    found = {(int(i), int(j)) for a, b in simhash.near_pairs(keys, values, 3) for i, j in zip(a, b, strict=True)}
    close = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if int(values[i] ^ values[j]).bit_count() <= 3}
    assert found == close and close


def test_odd_rows(spark):
    docs = spark.createDataFrame([(4, None), (2, " "), (None, "a b"), (None, "a b"), (9, "a b")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert rows == [(0, 9), (0, 9), (2, 2), (4, 2), (9, 9)]
    assert simhash.near_duplicates(docs.where("false")).collect() == []

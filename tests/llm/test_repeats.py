"""Removal of repeated passages and strings against plain searches."""

from __future__ import annotations

import pytest

from carestar.llm import repeats
from carestar.llm.substring_dedup import prefix_groups, remove_repeated_passages
from carestar.llm.suffix_dedup import remove_repeated_strings, repeated_strings
from tests.llm.corpora import corpus, table, words_of


def without_passages(docs, width=13):
    first, texts = {}, {}
    for doc, text in docs:
        words = texts[doc] = words_of(text)
        for i in range(len(words) - width + 1):
            first.setdefault(tuple(words[i : i + width]), doc)
    found = {}
    for doc, words in texts.items():
        cut = [False] * len(words)
        for i in range(len(words) - width + 1):
            if first[tuple(words[i : i + width])] < doc:
                cut[i : i + width] = [True] * width
        found[doc] = (len(words), sum(cut), [w for w, c in zip(words, cut, strict=True) if not c])
    return found


def without_strings(docs, width=100):
    seen, found = set(), {}
    for doc, text in docs:
        data = (text or "").encode()
        cut = [False] * len(data)
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                cut[i : i + width] = [True] * width
            seen.add(data[i : i + width])
        runs = sum(c and not (i and cut[i - 1]) for i, c in enumerate(cut))
        found[doc] = (len(data), sum(cut), runs, bytes(b for b, c in zip(data, cut, strict=True) if not c))
    return found


@pytest.fixture(params=["shared fragments", "split fragments"])
def crowding(request, monkeypatch):
    """The same answers are due when common fragments are split into single windows."""
    if request.param == "split fragments":
        monkeypatch.setattr(repeats, "CROWDED", 3)
    return request.param


def test_passages_match_plain_search(spark, crowding):
    docs = corpus()
    rows = remove_repeated_passages(table(spark, docs)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, words_of(r.text)) for r in rows} == without_passages(docs)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[7].text is None
    assert by_id[4].kept == "k" and by_id[4].place == "p"


def test_strings_match_plain_search(spark, crowding):
    docs = corpus(seed=6)
    rows = remove_repeated_strings(table(spark, docs)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == without_strings(docs)


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (6, text), (None, None)], "doc_id long, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert removed == [(0, 0), (0, 0), (5, 0), (5, 0), (6, 30)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []
    assert remove_repeated_strings(docs).collect() == []


def test_prefix_groups_keep_equal_prefixes_together():
    import numpy as np

    words = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3, 5, 5, 5, 0, 0, 0])
    suffixes = np.arange(12)
    groups = list(prefix_groups(words, suffixes, 3, limit=2))
    assert sorted(i for g in groups for i in g) == list(range(12))
    place = {int(i): n for n, g in enumerate(groups) for i in g}
    assert place[0] == place[6]
    assert max(map(len, groups)) <= 2


def test_buckets_of_equal_strings():
    import numpy as np

    data = np.frombuffer(b"abcabcabcabcabdabcabcabd", np.uint8)
    starts = np.arange(len(data) - 9)
    found = repeated_strings(data, np.array([0, len(data)]), starts, 10)
    for i in starts:
        for j in starts:
            assert (found[i] == found[j]) == (bytes(data[i : i + 10]) == bytes(data[j : j + 10]))

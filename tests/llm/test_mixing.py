"""Source targets and what is taken of each document."""

from __future__ import annotations

from collections import defaultdict

import pytest

from carestar.llm.mixing import mix_sources
from tests.llm.corpora import corpus, table, words_of


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share out by weight; what a full source cannot take is shared out again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, wanted = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        rest = wanted - sum(full.values())
        found = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if found[s] > most * sizes[s]]
        if not over:
            return found | full
        full |= {s: most * sizes[s] for s in over}


def test_sources_reach_their_targets(spark):
    docs = table(spark, corpus())
    rows = mix_sources(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert {r.doc_id: r.size for r in rows} == {i: len(words_of(t)) for i, t in corpus()}
    assert all(r.source_size == sizes[r.source] for r in rows)
    assert target == pytest.approx(targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    # One document of a source at most is taken in part.
    part = [r for r in rows if r.size and r.taken % r.size]
    assert len(part) == len({r.source for r in part})
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs.repartition(3)).collect())) if None not in sizes else True


def test_reruns_agree(spark):
    first = {r.doc_id: r.taken for r in mix_sources(table(spark, corpus(seed=2))).collect()}
    assert first == {r.doc_id: r.taken for r in mix_sources(table(spark, corpus(seed=2), 2)).collect()}


def test_empty_and_wordless_tables(spark):
    schema = "doc_id long, source string, text string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    rows = mix_sources(spark.createDataFrame([(1, "a", None), (None, None, " ")], schema)).collect()
    assert [r.taken for r in rows] == [0, 0]

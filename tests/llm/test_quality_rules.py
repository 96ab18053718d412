"""Counts of the quality rules against plain loops, and boilerplate lines."""

from __future__ import annotations

import re

from carestar.llm.quality_rules import COUNTS, apply_quality_rules
from tests.llm.corpora import corpus, table, words_of


def plain_counts(text):
    text = text or ""
    words, lines = words_of(text), text.split("\n")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    repeats = sum(bool(words_of(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside)


def test_counts_match_plain_loops(spark):
    docs = [(i, t) for i, t in corpus() if i != 11]
    docs += [(300, "a b\n\na b\n # a b c\r\na b"), (301, "x y z x y z x y z"), (302, "\u2003 a\u00a0b $|\n$|")]
    for r in apply_quality_rules(table(spark, docs)).collect():
        expected = plain_counts(dict(docs)[r.doc_id])
        assert tuple(r[c] for c in COUNTS) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_boilerplate_is_cut_and_depleted_documents_go(spark):
    footer = " ".join(f"menu{i}" for i in range(60))
    body = "\n".join(" ".join(f"copied{i}x{k}" for i in range(30)) for k in range(4))
    docs = [(i, "site", " ".join(f"d{i}w{k}" for k in range(60)) + "\n" + footer.upper()) for i in range(40)]
    docs += [(100, "site", footer), (101, "other", footer), (102, None, None)]
    docs += [(200 + i, "site", body) for i in range(60)]
    rows = apply_quality_rules(spark.createDataFrame(docs, "doc_id long, source string, text string")).collect()
    by_id = {r.doc_id: r for r in rows}
    assert all(by_id[i].kept and "MENU" not in by_id[i].text for i in range(40))
    assert not by_id[100].kept and not by_id[100].base_failed
    assert by_id[101].kept and by_id[101].text == footer
    assert not by_id[102].kept and by_id[102].text is None
    # Copies count once, so a text that was copied often is not boilerplate.
    assert all(by_id[200 + i].kept for i in range(60))


def test_pages_of_mostly_shared_lines_are_depleted(spark):
    footers = [" ".join(f"footer{k}word{i}" for i in range(10)) for k in range(30)]
    pages = ["\n".join([*footers, f"own line of page {i}"]) for i in range(60)]
    # Copies enlarge neither the count of a line nor the host.
    copied = " ".join(f"copied{i}" for i in range(60))
    docs = [(i, "site", t) for i, t in enumerate(pages + [copied] * 2000)]
    rows = apply_quality_rules(spark.createDataFrame(docs, "doc_id long, source string, text string")).collect()
    assert {(r.kept, r.n_common_words, r.text) for r in rows if r.doc_id < 60} == {
        (False, 300, f"own line of page {i}") for i in range(60)
    }
    assert {(r.kept, r.n_common_words) for r in rows if r.doc_id >= 60} == {(True, 0)}


def test_empty_table(spark):
    assert apply_quality_rules(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []

"""Which rows the stages of the corpus pipeline keep."""

from __future__ import annotations

from corpus_pipeline import COLUMNS, near_duplicate_removal


def prose(name, count=80):
    return " ".join(f"{name}{i}" for i in range(count))


def test_one_row_stays_of_each_group_of_near_duplicates(spark):
    docs = [
        # A row that is repeated with its id, also with another source.
        *[(1, prose("repeated"), "b")] * 3,
        (1, prose("repeated"), "a"),
        # Copies without an id, and one such text beside a row with an id.
        *[(None, prose("nameless"), "a")] * 3,
        (None, prose("named"), "a"),
        (9, prose("named"), "a"),
        # Two texts share an id; one of them is a copy of an earlier document.
        (5, prose("original"), "a"),
        (6, prose("original").upper(), "a"),
        (6, prose("clean"), "a"),
        # Both texts of this id are the first of their group.
        (7, prose("one"), "a"),
        (7, prose("two"), "a"),
        (8, prose("two"), "a"),
    ]
    rows = [(i, t, "en", source, len(t)) for i, t, source in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4)
    kept = near_duplicate_removal(spark, table, "")
    assert tuple(kept.columns) == COLUMNS
    assert sorted((r.doc_id or 0, r.text.split("0")[0], r.source, r.n_chars == len(r.text)) for r in kept.collect()) == [
        (0, "nameless", "a", True),
        (1, "repeated", "a", True),
        (5, "original", "a", True),
        (6, "clean", "a", True),
        (7, "one", "a", True),
        (7, "two", "a", True),
        (9, "named", "a", True),
    ]

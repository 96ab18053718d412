"""Every operator on documents whose other columns have odd names, and on texts that weak hashes mix up."""

from __future__ import annotations

import pytest

from carestar.llm import repeats
from carestar.llm.decontamination import remove_benchmark
from carestar.llm.markov_model import score_texts
from carestar.llm.mixing import mix_sources
from carestar.llm.quality_model import fit_quality_model, score_quality
from carestar.llm.quality_rules import apply_quality_rules
from carestar.llm.simhash import near_duplicates
from carestar.llm.substring_dedup import remove_repeated_passages
from carestar.llm.suffix_dedup import remove_repeated_strings
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, _row int, _no_text int, `a.b` int, N_WORDS int, rest int, key int"


@pytest.fixture
def docs(spark):
    rows = [(i, f"text {i % 3} " * (5 * i), "s", *range(6)) for i in range(12)] + [(12, None, None, *[None] * 6)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def scored(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    return score_quality(docs, fit_quality_model(docs, labels))


@pytest.mark.parametrize(
    "operator",
    [
        scored,
        remove_repeated_passages,
        remove_repeated_strings,
        mix_sources,
        near_duplicates,
        apply_quality_rules,
        lambda docs: remove_benchmark(docs, docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id = 3")),
        lambda docs: score_texts(docs, held_out=F.col("doc_id") % 10 == 0),
    ],
)
def test_any_column_names(docs, operator):
    found = operator(docs)
    assert len({c.lower() for c in found.columns}) == len(found.columns)
    assert len(found.collect()) == 13
    if "a.b" in found.columns:
        assert {r["a.b"] for r in found.collect() if r.doc_id != 12} == {2}


def alternating():
    """Two made-up words whose polynomial hashes modulo 2**64 are equal for any base."""
    letters = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    return letters, letters.translate(str.maketrans("ab", "ba"))


def test_alternating_patterns_are_told_apart(spark):
    one, other = alternating()
    filler = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{one} {filler}"), (2, f"{other} {filler}")], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(docs).collect()] == [0, 0]
    benchmark = spark.createDataFrame([("i", one)], "item_id string, text string")
    assert {r.doc_id: r.n_hit for r in remove_benchmark(docs, benchmark).collect()} == {1: 1, 2: 0}
    scores = score_texts(docs.drop("source"), held_out=F.col("doc_id") == 2)
    assert {r.doc_id: r.n_known for r in scores.collect()} == {1: 14, 2: 13}


def test_windows_of_long_words_in_small_batches(spark, monkeypatch):
    # 300 different windows with one common fragment, and a later document that repeats one of the first.
    monkeypatch.setattr(repeats, "PACK_BYTES", 1 << 14)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        common = "a b c d e"
        texts = [" ".join([f"{i}-{j}" * 30 for j in range(4)]) + f" {common} " + " ".join([f"{j}+{i}" * 30 for j in range(4)]) for i in range(300)]
        rows = list(enumerate([*texts, texts[7]]))
        cut = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {r.doc_id: r.n_removed for r in cut.where("n_removed > 0").collect()} == {300: 13}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

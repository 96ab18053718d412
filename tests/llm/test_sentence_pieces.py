"""Ids and decoded texts against the SentencePiece library itself."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carestar.llm import sentence_pieces
from carestar.llm.sentence_pieces import piece_ids, round_trip, text_of_ids
from tests.llm.corpora import corpus

# Made up for the test: white space, markers and control pieces in odd places.
ODD = ["", None, " ", "  ", "a", " a", "a ", "a  b", "a\n\tb ", " x", "▁", "▁a▁ b ", "a▁", "\x00", "😀 x", "é", "<s> </s><unk>", "<0x41> <0x20>", "b" * 3000]


@pytest.fixture
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("limits", [(8 << 20, 500_000), (50, 5)])
def test_same_ids_and_texts_as_the_library(spark, model_file, monkeypatch, limits):
    monkeypatch.setattr(sentence_pieces, "GROUP_BYTES", limits[0])
    monkeypatch.setattr(sentence_pieces, "TABLE_CHUNKS", limits[1])
    library = SentencePieceProcessor(model_file=model_file)
    texts = ODD + [text for _, text in corpus(size=60)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, `a.b` int").repartition(3)
    coded = docs.select("*", piece_ids(F.col("text"), model_file).alias("ids"), round_trip(F.col("text"), model_file).alias("both"))
    rows = coded.select("text", "ids", "both", text_of_ids(F.col("ids"), model_file).alias("back")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(row.text or "", add_eos=True)
        assert (row.ids, row.back) == (row.both.ids, row.both.text) == (ids, library.decode(ids))


def test_empty_table(spark, model_file):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(text_of_ids(piece_ids(F.col("text"), model_file), model_file)).collect() == []

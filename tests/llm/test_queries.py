"""Digests of the ready-to-run jobs against plain Python."""

from __future__ import annotations

import hashlib
import os

from sentencepiece import SentencePieceProcessor

from carestar.llm import queries
from tests.conftest import data_dir


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_tokenized_documents(spark):
    folder = data_dir("odd")
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = set()
    for row in queries.table(spark, folder, "documents").select("doc_id", "text").collect():
        ids = library.encode(row.text or "", add_eos=True)
        expected.add((row.doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids))))
    assert {tuple(row) for row in queries.tokenized_documents(spark, folder).collect()} == expected


def test_clustered_embeddings(spark):
    folder = data_dir("odd")
    rows = queries.clustered_embeddings(spark, folder).collect()
    usable = queries.table(spark, folder, "embeddings").where("size(embedding) = 64").count()
    assert len(rows) == usable
    assert {row.inertia for row in rows} == {sum(row.distance for row in rows)}
    for cluster in {row.cluster for row in rows}:
        own = [row for row in rows if row.cluster == cluster]
        assert {row.cluster_inertia for row in own} == {sum(row.distance for row in own)}
        assert len({row.centroid_sha256 for row in own}) == 1

"""Ready-to-run jobs over a folder with ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` tables.

Each takes ``(spark, source_dir)``, applies one operator to the whole table and returns a row per
document or page with its measures and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.decontamination import remove_benchmark
from carestar.llm.markov_model import score_texts
from carestar.llm.mixing import mix_sources
from carestar.llm.pivot_clusters import pivot_clusters
from carestar.llm.quality_model import fit_quality_model, score_quality
from carestar.llm.quality_rules import apply_quality_rules
from carestar.llm.sentence_pieces import round_trip
from carestar.llm.simhash import near_duplicates
from carestar.llm.substring_dedup import remove_repeated_passages
from carestar.llm.suffix_dedup import remove_repeated_strings
from carestar.llm.url_templates import Rule, judge_urls
from carestar.llm.warc import read_archives, write_archives
from carestar.session import new_run_dir

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """A stable split of documents: the CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of the ids."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(4) == 2
    model = fit_quality_model(docs, table(spark, source_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives with equal payloads stored once, and list the records read back."""
    pages = table(spark, source_dir, "pages")
    path = new_run_dir(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("key"), F.col("url").alias("uri"), F.col("html").alias("payload")), path)
    return read_archives(spark, path).select(
        F.col("record_key").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut 13-word passages that an earlier document has, and digest the words that stay."""
    cut = remove_repeated_passages(table(spark, source_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "n_spans")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words to take of each document so that sources reach their weights."""
    mixed = mix_sources(table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def judged_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Block or allow every page by its url."""
    pages = table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    found = near_duplicates(table(spark, source_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_by_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = apply_quality_rules(table(spark, source_dir, "documents").select("doc_id", "source", "text"))
    return judged.drop("source", "text")


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that passages of the benchmark cover, and the items found."""
    found = remove_benchmark(
        table(spark, source_dir, "documents").select("doc_id", "text"), table(spark, source_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document under a model of nine tenths of them."""
    docs = table(spark, source_dir, "documents")
    return score_texts(docs, held_out=id_remainder(10) == 0)


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut 100-byte strings that occur earlier in the corpus, and digest the bytes that stay."""
    cut = remove_repeated_strings(table(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokenized_documents(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and digest of the text they turn back into.

    The model is ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names, unless another is given.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = table(spark, source_dir, "documents").select("doc_id", round_trip(F.col("text"), model_file).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def clustered_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding of 64 components."""
    found = pivot_clusters(table(spark, source_dir, "embeddings"), clusters=40, rounds=5, size=64, seed=2)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    about = found.centroids.select("cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
    return found.assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

"""Turn raw documents into a training mix, one operator per stage.

Every stage takes ``(spark, docs, source_dir)`` and works on all documents that the stage before has kept.
All but the last return the columns of ``documents``; ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.decontamination import remove_benchmark
from carestar.llm.mixing import mix_sources
from carestar.llm.quality_rules import apply_quality_rules
from carestar.llm.simhash import near_duplicates
from carestar.llm.storage import stored
from carestar.llm.substring_dedup import remove_repeated_passages

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def document_columns(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop rejected documents and cut their host's boilerplate lines from the others."""
    return document_columns(apply_quality_rules(docs).where("kept"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: that of smallest id, then of least text digest.

    Rows without an id come last.  An id that several texts share stands for none of them, so rows are told apart by
    id and text.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    keyed = docs.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", digest.alias("digest")).alias("key"), *COLUMNS)
    groups = near_duplicates(keyed, shingle=3, distance=3, id_column="key")
    kept = groups.where("key = component_id").select("key")
    # Equal texts end up in one group; of rows with equal id and text the least of the other columns stays.
    others = [c for c in COLUMNS if c not in ("doc_id", "text")]
    rows = keyed.groupBy("key").agg(F.min(F.struct(*others, "text")).alias("row"))
    return rows.join(kept, "key", "left_semi").select("key.doc_id", "row.*").select(*COLUMNS)


def passage_removal(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = remove_repeated_passages(docs)
    return document_columns(cut.where("n_words = 0 or n_removed < n_words"))


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut benchmark passages."""
    benchmark = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return document_columns(remove_benchmark(docs, benchmark))


def source_mixing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Words to take of each document for the training mix."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("repeated passages", passage_removal),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mixing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written before the next one reads it."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)

"""Reject documents that repeat themselves or consist of their host's boilerplate.

A line that stands in many documents of one host is navigation, a notice or a footer.  Lines are
compared in lower case with white space collapsed.  A line counts a document once, and copies of a document
once in all, so that a page mirrored a thousand times does not turn its own text into boilerplate.
Copies have the same lines in the same order.  Common lines are cut from the documents; those with too
little left are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.columns import named, packed, unpacked
from carestar.llm.storage import stored
from carestar.llm.textscan import sliced

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = "\t\n\x0b\x0c\r "
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_hash(line: str) -> int | None:
    """Of a line in lower case with single spaces; None without a word."""
    words = line.lower().encode().split()
    return xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63) if words else None


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, twice = set(), set()
    for window in windows:
        (twice if window in seen else seen).add(window)
    total = end = 0
    for i, window in enumerate(windows):
        if window in twice:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def text_counts(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    words = text.encode().split()
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            repeats += line in seen
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeats,
        repeated_words(words),
    )


def document_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct lines of each document and one NULL line, each with a hash of all its lines."""
    for batch in sliced(batches):
        hosts, lines, documents = [], [], []
        for host, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            hashes = [h for line in (text or "").split("\n") if (h := line_hash(line)) is not None]
            own = [None, *set(hashes)]
            hosts += [host] * len(own)
            documents += [xxhash.xxh64_intdigest(np.array(hashes, np.int64).tobytes()) - (1 << 63)] * len(own)
            lines += own
        yield pa.record_batch(
            [pa.array(hosts, pa.string()), pa.array(lines, pa.int64()), pa.array(documents, pa.int64())],
            names=["host", "line", "document"],
        )


def common_lines(docs: DataFrame, host: str, text: str, least_documents: int, share: float) -> DataFrame:
    """Per host, the lines in at least ``least_documents`` distinct documents and ``share`` of them all."""
    own = docs.select(F.col(host).cast("string").alias("host"), F.col(text).cast("string").alias("text"))
    lines = own.mapInArrow(document_lines, "host string, line long, document long")
    counted = lines.groupBy("host", "line").agg(F.count_distinct("document").alias("documents"))
    # Every document has the NULL line, so its count is the size of the host.
    counted = stored(counted.where(F.col("line").isNull() | (F.col("documents") >= least_documents)), "line-counts")
    sizes = counted.where("line is null").select("host", F.col("documents").alias("size"))
    return (
        counted.where("line is not null")
        .alias("l")
        .join(sizes.alias("h"), F.col("l.host").eqNullSafe(F.col("h.host")))
        .where(F.col("documents") >= F.col("size") * share)
        .groupBy("l.host")
        .agg(F.collect_list("line").alias("common"))
    )


def judged_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each text and cut its common lines."""
    for batch in sliced(batches):
        counts, texts, common_words = [], [], []
        for text, common in zip(batch.column("text").to_pylist(), batch.column("common").to_pylist(), strict=True):
            counts.append(text_counts(text or ""))
            cut = 0
            if common and text:
                common, kept = set(common), []
                for line in text.split("\n"):
                    if line_hash(line) in common:
                        cut += len(line.encode().split())
                    else:
                        kept.append(line)
                text = "\n".join(kept)
            texts.append(text)
            common_words.append(cut)
        columns = zip(*counts, strict=True) if counts else [[]] * len(COUNTS)
        yield pa.record_batch(
            [batch.column("rest"), pa.array(texts, pa.string()), *[pa.array(c, pa.int64()) for c in columns], pa.array(common_words, pa.int64())],
            names=["rest", "text", *COUNTS, "n_common_words"],
        )


def apply_quality_rules(
    docs: DataFrame,
    least_words: int = 50,
    most_repeated: float = 0.5,
    least_documents: int = 20,
    common_share: float = 0.05,
    least_left: float = 0.3,
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with common lines cut from the text, the counts of the given text, and the verdict.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` of them in repeated
    3-word windows.  ``kept``: not so, and at least ``least_left`` of the words stand outside lines that are common
    on the host (in ``least_documents`` documents and ``common_share`` of all, copies counted once).
    New columns replace input columns of the same name.

    A NULL text has no words and fails; it stays NULL.  NULL is a host of its own.  Equal rows get equal
    verdicts.
    """
    common = stored(common_lines(docs, host_column, text_column, least_documents, common_share), "common-lines")
    own = docs.select(
        named(host_column).cast("string").alias("host"),
        named(text_column).cast("string").alias("text"),
        packed(docs, text_column),
    )
    # The stored table's size decides whether Spark broadcasts it or sorts both sides.
    joined = own.alias("d").join(common.alias("c"), F.col("d.host").eqNullSafe(F.col("c.host")), "left")
    rest = own.schema["rest"].dataType.simpleString()
    judged = joined.select("text", "rest", "common").mapInArrow(
        judged_documents, f"rest {rest}, text string, {', '.join(f'{c} long' for c in COUNTS)}, n_common_words long"
    )
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.col("n_words") * most_repeated)
    left = F.col("n_words") - F.col("n_common_words") >= F.col("n_words") * least_left
    judged = judged.withColumn("base_failed", failed).withColumn("kept", ~failed & left)
    made = [*COUNTS, "n_common_words", "base_failed", "kept"]
    return judged.select(
        *unpacked(docs, text_column, F.col("text"), made),
        *made,
    )

"""Small invented corpora for the tests: shared passages, copies, odd and empty texts."""

from __future__ import annotations

import random
import re

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, kept string"


def words_of(text):
    return SPACE_WORD.findall(text or "")


def corpus(seed: int = 5, size: int = 250, vocabulary: int = 60) -> list[tuple[int, str | None]]:
    """Documents with common passages, exact copies and made-up odd texts."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)] + ["é", "A", "ÀB", "x.", "\u00a0"]

    def prose(count):
        return " ".join(pick.choice(words) for _ in range(count))

    passages = [prose(20) for _ in range(3)]
    docs: list[tuple[int, str | None]] = []
    for i in range(size):
        text = prose(pick.choice([0, 3, 12, 13, 40]))
        for _ in range(pick.randrange(3)):
            text += pick.choice([" ", "\n\n", "\t"]) + pick.choice(passages) + " " + prose(pick.choice([0, 5, 30]))
        if docs and pick.random() < 0.2:
            text = pick.choice(docs)[1] or ""
        docs.append((i, text))
    docs[7], docs[8], docs[9], docs[10] = (7, None), (8, "a" * 700), (9, "a " * 90), (10, " \n")
    docs[11] = (11, "long " + prose(9000))
    return docs


def table(spark, docs, partitions: int = 5):
    """The documents with the other columns of the table, and columns whose names operators use too."""
    rows = [(i, t, None if i == 3 else "en", None if i % 5 == 0 else f"s{i % 3}", None if t is None else len(t), "p", "k") for i, t in docs]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)

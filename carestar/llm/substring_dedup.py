"""Remove passages of ``width`` words and more that already occur in an earlier document.

The text windows that may repeat (see :mod:`carestar.llm.repeats`) are suffixes cut off after
``width`` words.  A task splits its suffixes by prefixes of variable length: a prefix
that too many share is extended by another word, and small ones are put together, so
every group fits in memory.  Each group gives one subtree of the suffix tree, held as
its sorted leaves and the depth at which neighbours part.  An internal node ``width``
words deep or deeper is a repeat, and its leaves are the places where it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.columns import unpacked
from carestar.llm.repeats import Windows, remove_repeats
from carestar.llm.textscan import find_words, word_codes

#: Suffixes whose subtree is built at once.
SUBTREE_LEAVES = 100_000


def prefix_groups(words: np.ndarray, suffixes: np.ndarray, width: int, limit: int = SUBTREE_LEAVES) -> Iterator[np.ndarray]:
    """Split suffixes into groups of about ``limit``; those with one prefix stay together.

    Only suffixes that are equal over ``width`` words can form a larger group.
    """
    group = np.zeros(len(suffixes), np.int64)
    for depth in range(width):
        crowded = np.bincount(group)[group] > limit
        if not crowded.any():
            break
        longer = group[crowded] * (int(words.max()) + 1) + words[suffixes[crowded] + depth]
        group[crowded] = group.max() + 1 + np.unique(longer, return_inverse=True)[1]
        group = np.unique(group, return_inverse=True)[1]
    order = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group)) if len(group) else np.zeros(0, np.int64)
    low = 0
    while low < len(order):
        high = int(ends[max(np.searchsorted(ends, low + limit, "right") - 1, np.searchsorted(ends, low, "right"))])
        yield order[low:high]
        low = high


def subtree(words: np.ndarray, suffixes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves in lexicographic order, and how many words each shares with the one before."""
    columns = [words[suffixes + i] for i in range(width)]
    leaves = np.lexsort(columns[::-1])
    shared = np.zeros(len(leaves), np.int64)
    equal = np.ones(max(len(leaves) - 1, 0), bool)
    for column in columns:
        equal &= column[leaves[1:]] == column[leaves[:-1]]
        shared[1:] += equal
    return leaves, shared


def repeated_passages(data: np.ndarray, bounds: np.ndarray, suffixes: np.ndarray, width: int) -> np.ndarray:
    """The node of depth ``width`` above each suffix, as an integer."""
    words = np.unique(word_codes(data, find_words(data, bounds)), return_inverse=True)[1]
    nodes = np.zeros(len(suffixes), np.int64)
    found = 0
    for group in prefix_groups(words, suffixes, width):
        leaves, shared = subtree(words, suffixes[group], width)
        nodes[group[leaves]] = found + np.cumsum(shared < width)
        found = nodes[group[leaves[-1]]] + 1
    return nodes


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` without the words of any ``width``-word window that starts in a document of smaller id.

    Words are runs of anything but ASCII white space and compare exactly.  Windows are judged on the
    given texts, not on what is left of them.  A removed word takes the white
    space after it.  Adds ``n_words``, ``n_removed`` and ``n_spans`` (removed passages), which replace columns of
    the same name.

    A NULL text has no words and stays NULL; a text shorter than a window is kept.  Rows without an
    id are kept whole and remove nothing elsewhere.  Rows that share an id remove nothing from each
    other.
    """
    rule = Windows("words", width, min(5, width), within=False, classify=repeated_passages)
    cut = remove_repeats(docs, rule, id_column, text_column)
    text = F.when(~F.col("rest.no_text"), F.col("kept").cast("string"))
    made = {"n_words": "n_units", "n_removed": "n_removed", "n_spans": "n_spans"}
    return cut.select(
        *unpacked(docs, text_column, text, made),
        *[F.col(c).alias(name) for name, c in made.items()],
    )

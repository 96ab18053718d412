"""Remove byte strings that already occur earlier in a corpus, by suffix sorting.

The strings that may repeat (see :mod:`carestar.llm.repeats`) are sorted by
bucket-pointer refinement.  Suffixes start in buckets of equal first bytes.  Every suffix
points to its bucket, and a bucket is refined by sorting its members on the
buckets that their later offsets point to.  As each pass reuses the pointers that the
pass before has updated, the depth doubles, and buckets of one suffix drop out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.columns import unpacked
from carestar.llm.repeats import Windows, group_heads, remove_repeats

#: Bytes that the first buckets are sorted by.
FIRST_BYTES = 8


def first_buckets(data: np.ndarray, size: int) -> np.ndarray:
    """Each suffix's pointer to the bucket of its first ``size`` (at most 8) bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(len(data), np.uint64)
    for i in range(size):
        key = (key << np.uint64(8)) | padded[i : i + len(data)]
    order = np.argsort(key)
    pointers = np.empty(len(data), np.int64)
    pointers[order] = group_heads(key[order]) if len(key) else 0
    return pointers


def refined(pointers: np.ndarray, offset: int) -> np.ndarray:
    """Sort the members of each bucket on the bucket ``offset`` bytes later."""
    sizes = np.bincount(pointers, minlength=len(pointers))
    shared = np.flatnonzero(sizes[pointers] > 1)
    later = np.append(pointers, -1)[np.minimum(shared + offset, len(pointers))] + 1
    key = (pointers[shared] << 32) | later
    order = np.argsort(key)
    key, members = key[order], shared[order]
    bucket = key >> 32
    updated = pointers.copy()
    if len(key):
        updated[members] = bucket + group_heads(key) - group_heads(bucket)
    return updated


def repeated_strings(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The bucket of the ``width`` bytes from each of ``starts``."""
    depth = min(FIRST_BYTES, width)
    pointers = first_buckets(data, depth)
    while depth < width:
        offset = min(depth, width - depth)
        pointers = refined(pointers, offset)
        depth += offset
    return pointers[starts]


def remove_repeated_strings(
    docs: DataFrame, width: int = 100, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` without any byte under a ``width``-byte string that also starts earlier.

    Earlier is in a document of smaller id, or before in the same one; the two strings may overlap.
    Texts are taken as UTF-8 and judged as given, not on what is left.  The rest of a text is
    returned as bytes in ``kept`` in its place, as a cut may split a character.  Adds ``n_bytes``, ``n_removed``
    and ``n_spans`` (maximal removed runs).  These replace columns of the same name.

    A NULL text is an empty one.  Rows without an id are kept whole and remove nothing elsewhere.
    Exact repeats of a row with its id count as one document; different texts under one id count as
    its parts, in the order of a hash.
    """
    rule = Windows("bytes", width, min(20, width), within=True, classify=repeated_strings)
    cut = remove_repeats(docs, rule, id_column, text_column)
    made = {"kept": "kept", "n_bytes": "n_units", "n_removed": "n_removed", "n_spans": "n_spans"}
    return cut.select(
        *unpacked(docs, text_column, None, made),
        *[F.col(c).alias(name) for name, c in made.items()],
    )

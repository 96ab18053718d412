"""SentencePiece ids of whole texts, and texts from ids, through a table of distinct chunks.

A piece may begin with white-space markers but never holds one after another character.  So a text falls apart
into marked words (white space and what follows it) that can be segmented one by one.  Each task looks up the
distinct marked words of its texts in a table, segments those it has not met yet, and joins the ids back by position.
Ids turn into text in the same way, a chunk being the ids from one marked piece to the next.

The table is kept between batches and emptied when it is full, so a task's memory depends on its batches only.  The
words are not shuffled: a row per word would take several times the size of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
#: Texts are handled in groups of about so many bytes; a table holds so many chunks at most, before the next group.
GROUP_BYTES = 1 << 20
TABLE_CHUNKS = 100_000


class ChunkTable:
    """What each distinct chunk of bytes turns into."""

    def __init__(self, convert: Callable[[list[bytes]], list[bytes]]):
        self.convert = convert
        self.known: dict[bytes, bytes] = {}

    def converted(self, chunks: pa.Array) -> pa.Array:
        """The results by position; only chunks that the table lacks are converted."""
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > TABLE_CHUNKS:
            self.known = {}
        missing = [chunk for chunk in distinct if chunk not in self.known]
        self.known.update(zip(missing, self.convert(missing), strict=True))
        return pa.array([self.known[chunk] for chunk in distinct], pa.large_binary()).take(coded.indices)


@lru_cache(maxsize=4)
def processor(model: bytes) -> SentencePieceProcessor:
    """The model, if marked words can be segmented one by one."""
    loaded = SentencePieceProcessor(model_proto=model)
    pieces = loaded.id_to_piece(list(range(loaded.get_piece_size())))
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
        raise ValueError("some pieces of this model cross white space")
    sample = " ﬁ  Ａ\t\n "
    if loaded.normalize(sample) != MARKER + sample.replace(" ", MARKER):
        raise ValueError("this model normalises texts; only models that take them as they are can be used")
    return loaded


def byte_chunks(data: pa.Buffer | None, starts: np.ndarray, size: int) -> pa.Array:
    """Cut ``size`` bytes at ``starts``, the first of which is 0."""
    offsets = np.append(starts, size).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), data])


def array_groups(column: pa.Array, width: int) -> Iterator[pa.Array]:
    """Slices of a string or list array of about ``GROUP_BYTES``, or one long row each; ``width`` is the bytes of an element."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column) if width == 1 else pc.list_value_length(column), 0).to_numpy() * width)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(ends, (ends[low - 1] if low else 0) + GROUP_BYTES, "right"))
        high = max(high, low + 1)
        yield column.slice(low, high - low)
        low = high


def encoder(model: bytes) -> Callable[[pa.Array], pa.Array]:
    pieces = processor(model)
    # A text that ends in one blank has a last chunk without a word, which is no text by itself.
    alone = pieces.encode("a ")[len(pieces.encode("a")) :]

    def segment(chunks: list[bytes]) -> list[bytes]:
        # The model puts the first marker back.
        found = pieces.encode([chunk[1:].decode() for chunk in chunks], num_threads=1)
        return [np.array(ids if chunk != b" " else alone, np.int32).tobytes() for chunk, ids in zip(chunks, found, strict=True)]

    table = ChunkTable(segment)

    def encode(texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), MARKER, " ")
        blank, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(blank, texts, nothing))
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        blanks = np.frombuffer(data, np.uint8, bounds[-1]) == 32 if data else np.zeros(0, bool)
        opens = blanks.copy()
        opens[1:] &= ~blanks[:-1]
        opens[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(opens)
        ids = table.converted(byte_chunks(data, starts, len(blanks)))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[: len(ids) + 1] // 4
        # Every text gets an end id behind its own.
        closes = ends[np.searchsorted(starts, bounds[1:])] + np.arange(len(texts))
        values = np.full(ends[-1] + len(texts), pieces.eos_id(), np.int32)
        own = np.ones(len(values), bool)
        own[closes] = False
        if len(ids):
            values[own] = np.frombuffer(ids.buffers()[2], np.int32, ends[-1])
        return pa.ListArray.from_arrays(np.append(0, closes + 1).astype(np.int32), values)

    return encode


def decoder(model: bytes) -> Callable[[pa.Array], pa.Array]:
    pieces = processor(model)
    names = pieces.id_to_piece(list(range(pieces.get_piece_size())))
    marked = np.array([name.startswith(MARKER) for name in names])

    def join(chunks: list[bytes]) -> list[bytes]:
        ids = [np.frombuffer(chunk, np.int32).tolist() for chunk in chunks]
        texts = pieces.decode(ids, num_threads=1) if ids else []
        # The model drops a first marker, which only the first chunk of a text has to lose.
        return [b" " * int(marked[i[0]]) + text.encode() for i, text in zip(ids, texts, strict=True)]

    table = ChunkTable(join)

    def decode(lists: pa.Array) -> pa.Array:
        values = lists.flatten().cast(pa.int32()).to_numpy()
        bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy()))
        opens = marked[values]
        opens[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(opens)
        texts = table.converted(byte_chunks(pa.py_buffer(values), starts * 4, len(values) * 4))
        ends = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
        offsets = ends[np.searchsorted(starts, bounds)]
        whole = pa.Array.from_buffers(pa.large_string(), len(lists), [None, pa.py_buffer(offsets), texts.buffers()[2]])
        return pc.if_else(pc.starts_with(whole, " "), pc.utf8_slice_codeunits(whole, 1), whole)

    return decode


def in_groups(convert: Callable[[pa.Array], pa.Array], column: pa.Array, width: int, kind: pa.DataType) -> pa.Array:
    parts = [convert(group) for group in array_groups(column, width)]
    return pa.concat_arrays(parts).cast(kind) if parts else pa.array([], kind)


IDS, TEXT = pa.list_(pa.int32()), pa.string()


def piece_ids(text: Column, model_file: str) -> Column:
    """The ids of ``text``, with an end id; those of a NULL or empty text are the end id alone.

    ``model_file`` is read here and travels with the job.  Equal to the library's own ``encode(text, add_eos=True)``.
    """
    model = Path(model_file).read_bytes()

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(model)
        for batch in batches:
            yield in_groups(encode, batch, 1, IDS)

    return ids(text.cast("string"))


def text_of_ids(ids: Column, model_file: str) -> Column:
    """The text of ``ids`` as ``piece_ids`` returns them; empty for NULL."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = decoder(model)
        for batch in batches:
            yield in_groups(decode, batch, 4, TEXT)

    return text(ids)


def round_trip(text: Column, model_file: str) -> Column:
    """A struct of ``ids`` and the ``text`` they turn back into; one Python worker does both."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("ids array<int>, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, decode = encoder(model), decoder(model)
        for batch in batches:
            ids = in_groups(encode, batch, 1, IDS)
            yield pa.StructArray.from_arrays([ids, in_groups(decode, ids, 4, TEXT)], ["ids", "text"])

    return both(text.cast("string"))

"""Write and read web archives (WARC 1.1) and store equal payloads once.

A capture whose payload was seen before becomes a *revisit* record, which names the original response
and carries no payload.  Headers are shuffled to find the originals, by the payload's digest; payloads stay where they
are read, but for a few that a table of bits cannot tell from revisits.  Archives are written by Spark's text writer with the record separator
as its line separator, so tasks commit like any other Spark output, and are read as whole
files of bounded record count, record by record by ``Content-Length``.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.storage import stored

SEPARATOR = "\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5000
#: Unpacked records handed on at a time, and what a record takes beside its block.
BATCH_BYTES, RECORD_OVERHEAD = 8 << 20, 1000
#: 32 bits per revisit leave about 3% of the responses unclear; tables end at 2**30 bits.
BITS_PER_MARK, MOST_BITS, BITS_PER_ROW = 32, 1 << 30, 1 << 15
#: The 32 digits as Spark's conv() writes them, and as RFC 4648 does.
CONV_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_FIELDS = "record_key string, record_type string, target_uri string, payload_digest string, payload_bytes long, refers_to string, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32 (32 digits): each five hexadecimal digits are four of base32."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 40, 5)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32_DIGITS)


def resolve_revisits(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of captures with equal payload, the smallest other ``key``.

    ``captures`` has ``key``, ``payload_digest`` and ``payload_bytes``.  NULL marks a response: the capture with the smallest key
    of its payload, or a payload below ``least_bytes``.  Only digests that occur twice reach the join; as the originals are stored
    first, adaptive execution can split a payload with very many captures.
    """
    headers = captures.where(F.col("payload_bytes") >= least_bytes)
    originals = stored(
        headers.groupBy("payload_digest")
        .agg(F.min("key").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("payload_digest", "original"),
        "original-captures",
    )
    repeats = (F.col("payload_bytes") >= least_bytes) & ~F.col("key").eqNullSafe(F.col("original"))
    return captures.join(originals, "payload_digest", "left").withColumn("refers_to", F.when(repeats, F.col("original"))).drop("original")


def record_id(key: Column) -> Column:
    digits = F.md5(F.concat(F.lit("capture "), F.coalesce(key.cast("string"), F.lit(""))))
    parts = [F.substring(digits, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def header(name: str, value: Column) -> Column:
    """A header line, or nothing for NULL; line breaks in a value would end the header."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def archive_records(captures: DataFrame) -> DataFrame:
    """Captures with ``refers_to`` as WARC records, without the separator that ends them.

    The block is an HTTP response; of a revisit it is the HTTP header alone.  Besides the standard headers a record
    has its capture's key and the length of the full payload, which a revisit does not hold.
    """
    revisit = F.col("refers_to").isNotNull()
    payload = F.coalesce(F.col("payload"), F.lit(""))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(SEPARATOR),
    )
    size = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.octet_length(payload))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", record_id(F.col("key"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.col("uri")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        header("WARC-Profile", F.when(revisit, F.lit(IDENTICAL_PAYLOAD))),
        header("WARC-Refers-To", F.when(revisit, record_id(F.col("refers_to")))),
        header("Capture-Key", F.col("key")),
        header("Capture-Refers-To", F.col("refers_to")),
        header("Capture-Payload-Length", F.col("payload_bytes")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", size),
        F.lit("\r\n"),
    )
    return captures.select(F.concat(head, http, F.when(revisit, F.lit("")).otherwise(payload)).alias("value"))


def bit_table(headers: DataFrame) -> tuple[DataFrame, int]:
    """Bits set at the marks of ``headers``, 4 KB to a row, and their number: at most 128 MB, whatever the corpus."""
    size = min(MOST_BITS, 1 << (BITS_PER_MARK * headers.count()).bit_length())
    place = F.col("mark").bitwiseAND(size - 1)
    bits = F.bitmap_construct_agg(place.bitwiseAND(BITS_PER_ROW - 1)).alias("bits")
    return headers.groupBy((place / BITS_PER_ROW).cast("long").alias("bits_row")).agg(bits), size


def with_bit(captures: DataFrame, table: tuple[DataFrame, int], name: str) -> DataFrame:
    """Add whether the bit of each mark is set; it is for every mark in the table, and by chance for a few others."""
    bits, size = table
    place = F.col("mark").bitwiseAND(size - 1)
    offset = place.bitwiseAND(BITS_PER_ROW - 1).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(offset, 3) + 1, F.lit(1))), 16, 10).cast("int")
    found = captures.withColumn("bits_row", (place / BITS_PER_ROW).cast("long")).join(F.broadcast(bits), "bits_row", "left")
    return found.withColumn(name, F.coalesce(F.getbit(byte, offset.bitwiseAND(7)) == 1, F.lit(False))).drop("bits", "bits_row")


def write_archives(captures: DataFrame, path: str, least_bytes: int = 0, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``key``, ``uri`` and ``payload`` (text) as gzipped archives below ``path``, equal payloads once.

    A NULL payload is an empty one; a NULL key or uri leaves its header out.  Captures that repeat both key and payload of an
    original are responses like it.

    Revisit records are made of the shuffled headers alone.  Responses are written where their payload is read: a table of bits
    rules out that they are revisits.  Only responses that share a bit with a revisit by chance are joined to their headers.
    """
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    measured = captures.select("key", "uri", payload.alias("payload")).withColumns(
        {
            "payload_digest": payload_digest(F.col("payload")),
            "payload_bytes": F.octet_length("payload").cast("long"),
            "mark": F.xxhash64("key", "payload"),
        }
    )
    headers = stored(resolve_revisits(measured.drop("payload"), least_bytes), "capture-headers")
    revisits = headers.where("refers_to is not null")
    revisit_bits = bit_table(revisits)
    unclear = with_bit(headers.where("refers_to is null"), revisit_bits, "unclear").where("unclear")
    unclear = stored(unclear.select("key", "payload_digest", "mark").distinct(), "unclear-responses")

    responses = measured.withColumn("refers_to", F.lit(None).cast(headers.schema["refers_to"].dataType))
    maybe_revisit = with_bit(responses, revisit_bits, "maybe_revisit")
    written_in_place = maybe_revisit.where("not maybe_revisit")
    looked_up = with_bit(maybe_revisit.where("maybe_revisit"), bit_table(unclear), "unclear").where("unclear").alias("c")
    same = [F.col("c.payload_digest") == F.col("u.payload_digest"), F.col("c.key").eqNullSafe(F.col("u.key"))]
    looked_up = looked_up.join(unclear.alias("u"), same, "left_semi")

    parts = [revisits.withColumn("payload", F.lit(None).cast("string")), written_in_place, looked_up]
    records = reduce(DataFrame.unionByName, [archive_records(part) for part in parts])
    records.write.options(lineSep=SEPARATOR, compression="gzip", maxRecordsPerFile=records_per_file).text(path)


def parsed_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of an archive, one at a time."""
    while archive.readline():
        headers = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, value = line.decode().split(": ", 1)
            headers[name.lower()] = value
        yield headers, archive.read(int(headers["content-length"]))
        archive.read(len(SEPARATOR))


def record_row(headers: dict[str, str], block: bytes) -> tuple:
    return (
        headers.get("capture-key"),
        headers["warc-type"],
        headers.get("warc-target-uri"),
        headers["warc-payload-digest"].removeprefix("sha1:"),
        int(headers["capture-payload-length"]),
        headers.get("capture-refers-to"),
        None if headers["warc-type"] == "revisit" else block[block.index(b"\r\n\r\n") + 4 :],
    )


def archive_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of gzipped archives; a few megabytes of an archive are unpacked at a time."""
    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    for batch in batches:
        for content in batch.column(0):
            rows, held = [], 0
            for headers, block in parsed_records(gzip.open(pa.BufferReader(content.as_buffer()))):
                rows.append(record_row(headers, block))
                held += len(block) + RECORD_OVERHEAD
                if held > BATCH_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``; a revisit has no payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(archive_rows, RECORD_FIELDS)

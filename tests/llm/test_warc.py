"""Web archives: round trip, digests and revisits."""

from __future__ import annotations

import base64
import hashlib

import pytest

from carestar.llm import warc
from carestar.llm.warc import read_archives, write_archives
from carestar.session import new_run_dir


def digest(payload):
    return base64.b32encode(hashlib.sha1((payload or "").encode()).digest()).decode()


def archived(spark, rows, **options):
    path = new_run_dir(spark, "archives-test")
    write_archives(spark.createDataFrame(rows, "key long, uri string, payload string, value string").repartition(3), path, **options)
    return read_archives(spark, path).collect()


@pytest.mark.parametrize("bits", [1, 1 << 16])
def test_equal_payloads_are_stored_once(spark, monkeypatch, bits):
    # one bit for all captures leaves every response to the join
    monkeypatch.setattr(warc, "MOST_BITS", bits)
    monkeypatch.setattr(warc, "BATCH_BYTES", 2000)
    payloads = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", "", None, "x" * 5000, "x" * 5000, "tiny", "tiny", "x" * 5000]
    rows = archived(spark, [(i, f"http://a/{i}\r\nb", p, "v") for i, p in enumerate(payloads)], records_per_file=2)
    first = {}
    for i, p in enumerate(payloads):
        first.setdefault(p or "", i)
    by_key = {int(r.record_key): r for r in rows}
    assert len(rows) == len(payloads)
    for i, p in enumerate(payloads):
        r, original = by_key[i], first[p or ""]
        assert (r.payload_bytes, r.payload_digest) == (len((p or "").encode()), digest(p))
        assert r.record_type == ("response" if original == i else "revisit")
        assert r.refers_to == (None if original == i else str(original))
        assert r.payload == (None if original != i else bytearray((p or "").encode()))
        assert r.target_uri == f"http://a/{i}  b"


def test_small_payloads_stay_responses(spark):
    rows = archived(spark, [(1, None, "ab", None), (2, None, "ab", None), (3, None, "abc", None), (4, None, "abc", None)], least_bytes=3)
    assert sorted((r.record_key, r.record_type) for r in rows) == [
        ("1", "response"), ("2", "response"), ("3", "response"), ("4", "revisit"),
    ]


def test_missing_keys_and_repeated_rows(spark):
    rows = archived(spark, [(None, None, "a", None), (5, "u", "a", None), (5, "u", "a", None)])
    assert sorted((r.record_key or "", r.record_type, r.refers_to) for r in rows) == [
        ("", "revisit", "5"), ("5", "response", None), ("5", "response", None),
    ]


def test_no_captures(spark):
    assert archived(spark, []) == []

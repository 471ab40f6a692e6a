from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from ledgerstar.llm.warc import archive_folder, read_archives, read_records, write_archives, write_record

PAGES = [
    (5, "http://a.com/x y\r\nHost: é", "<p>é</p>" * 40, 1),
    (3, None, "<p>é</p>" * 40, 1),
    (9, "http://a.com/", "<p>é</p>" * 40, 1),
    (1, "http://b.com/", None, 1),
    (2, "http://b.com/", "", 1),
    (4, "http://c.com/", "x" * 99, 1),
    (6, "http://c.com/", "x" * 99, 1),
    (7, "http://c.com/", "x" * 100, 1),
    (8, "http://c.com/", "x" * 100, 1),
    (10, "http://d.com/", "\r\n\r\nWARC/1.1\r\n\r\n" * 90_000, 1),
]


def test_pages_come_back_as_they_were(spark, rows):
    table = rows("page_id long, url string, html string, payload int", *PAGES)
    archives = write_archives(spark, table, archive_folder(spark))
    found = {r.page_id: r for r in read_archives(archives).collect()}
    assert len(found) == len(PAGES)
    revisits = {5: 3, 9: 3, 8: 7}
    for page, _, html, _ in PAGES:
        payload, row = (html or "").encode(), found[page]
        assert row.record_type == ("revisit" if page in revisits else "response") and row.refers_to == revisits.get(page)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.payload == (None if page in revisits else payload)
        assert "\n" not in row.url


def test_empty_table(spark, rows):
    archives = write_archives(spark, rows("page_id long, url string, html string"), archive_folder(spark))
    assert read_archives(archives).count() == 0


def test_members_are_plain_gzip_and_damage_is_found():
    digest = hashlib.sha256(b"abc").hexdigest()
    record = write_record("1", "http://a.com/", b"abc", digest, None, "2024-01-01T00:00:00Z")
    assert gzip.decompress(record * 2).count(b"WARC/1.1") == 2
    assert [r.payload for r in read_records(io.BytesIO(record * 3))] == [b"abc"] * 3
    wrong = write_record("1", None, b"abd", digest, None, "2024-01-01T00:00:00Z")
    longer = gzip.compress(gzip.decompress(record) + b"x")
    for damaged in (record[:-9], record + b"junk", wrong, longer, record[:40] + b"\0\0\0" + record[43:]):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(damaged)))

import base64
import hashlib

import pytest

from larder.llm.warc import archived_pages, read_warc, write_warc

# Made-up pages: payloads that look like record starts, empty and null ones, copies and long texts.
PAGES = [
    (1, "a", "<p>same</p>"), (2, "a", "<p>same</p>"), (9, "a", "<p>same</p>"), (3, "b", None), (4, "b", ""),
    (5, "c\r\nX: y", "WARC/1.1\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"), (6, None, "é" * 5000 + "WARC/1.1\r\n"),
    (7, "d", "WARC/1.1"), (8, "e", "x" * 4096), (11, "f", "\r\n\r\n"), (12, "g", "y" * 9000), (12, "g", "y" * 9000),
]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip(spark, tmp_path, compression):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    write_warc(pages, str(tmp_path / "w"), chunk_bytes=1024, compression=compression)
    chunks = read_warc(spark, str(tmp_path / "w"))
    assert max(len(r.data or b"") for r in chunks.collect()) == 1024
    expected = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        holder = max(i for i, _, h in PAGES if (h or "").encode() == data)
        expected.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         *(("response", None) if holder == page_id else ("revisit", holder))))
    stored = [r.value.split("\r\n")[0] for r in spark.read.text(str(tmp_path / "w"), lineSep="WARC/1.1\r\nWARC-Type: ").collect() if r.value]
    assert sorted(set(stored)) == ["continuation", "response", "revisit"]
    got = [tuple(r) for r in archived_pages(chunks).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_small_copies_are_stored_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (None, "u", "ab")], "page_id long, url string, html string")
    write_warc(pages, str(tmp_path / "a"), smallest_copy=3)
    assert {r.record_type for r in archived_pages(read_warc(spark, str(tmp_path / "a"))).collect()} == {"response"}
    write_warc(pages.where("false"), str(tmp_path / "b"))
    assert archived_pages(read_warc(spark, str(tmp_path / "b"))).count() == 0

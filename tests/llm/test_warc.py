"""Archives are read back as they were written."""

from __future__ import annotations

import hashlib

from proxigrid.llm.warc import archive_job, read_records, write_archives

PAGE = "page_id long, url string, html string, extra string"


def expected(rows):
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", i)
    out = {}
    for i, _, html in rows:
        data = (html or "").encode()
        revisit = len(data) >= 100 and first[html] != i
        out[i] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first[html] if revisit else None)
    return out


def test_round_trip(spark):
    # Made-up pages with line breaks, zero bytes and headers inside their text.
    same = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9
    htmls = [None, "", "short", "short", same, same, "\x00\r\n\r\n" * 60, "🙂" * 50_000, same, "\n", "x" * 99, "x" * 99, "x" * 100, "x" * 100]
    rows = [(i, None if i == 3 else f"http://made.up/{i}\r\nWARC-Type: x", h) for i, h in enumerate(htmls)]
    index = write_archives(spark, spark.createDataFrame([(*r, "record") for r in rows], PAGE), "2024-01-01T00:00:00Z")
    got = {r["page_id"]: r for r in read_records(index).collect()}
    assert {i: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for i, r in got.items()} == expected(rows)
    for i, _, html in rows:
        assert bytes(got[i]["payload"]) == (b"" if got[i]["record_type"] == "revisit" else (html or "").encode())
    some = read_records(index.where("page_id in (7, 9)")).collect()
    assert {r["page_id"] for r in some} == {7, 9}


def test_repeated_rows_null_ids_and_empty_table(spark):
    page = "<html>" * 30
    rows = [(1, "u", page, None), (1, "u", page, None), (None, None, page, None), (None, None, None, None)]
    got = read_records(write_archives(spark, spark.createDataFrame(rows, PAGE), "2024-01-01T00:00:00Z")).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0) for r in got) == [(0, "response", 0), (0, "revisit", 1), (1, "response", 0), (1, "response", 0)]
    assert read_records(write_archives(spark, spark.createDataFrame([], PAGE), "2024-01-01T00:00:00Z")).collect() == []


def test_job(spark, medium_dir):
    rows = [(r["page_id"], r["url"], r["html"]) for r in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()]
    assert {r[0]: tuple(r)[1:] for r in archive_job(spark, medium_dir).collect()} == expected(rows)

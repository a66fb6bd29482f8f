"""Tests for WARC round trips, gzip member layout and indexing. All pages and corrupt files are synthetic."""

import gzip
import json
import zlib

import pytest
from pyspark.sql import functions as F

from crashworks.llm.queries import archived_pages
from crashworks.llm.warc import (
    normalise_archives,
    read_records,
    resolve_revisits,
    write_pages,
)
from crashworks.storage.outputs import OutputError
from tests.llm.support import to_multiset, random_text, with_conflicting_columns
from tests.support import frame

PAGES_SCHEMA = "page_id long, url string, html string"


def record(name, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n http://{name}.test/\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_through_archives(spark, tmp_path):
    nested_warc = record("inner", b"x").decode() * 2
    shared_html = "é" * 50
    null_id_html = random_text("unnamed", 40)
    cases = [
        (3, "http://a.test/", shared_html, "response", None),
        (3, "http://a.test/", shared_html, "response", None),
        (9, "http://b.test/", shared_html, "revisit", 3),
        (None, "http://c.test/", shared_html, "revisit", 3),
        (None, "http://d.test/", null_id_html, "response", None),
        (None, "http://e.test/", null_id_html, "response", None),
        (4, "http://f.test/", "x" * 99, "response", None),
        (5, "http://g.test/", "x" * 99, "response", None),
        (6, None, None, "response", None),
        (7, "http://h.test/\r\nPage-ID: 0", "", "response", None),
        (
            8,
            "http://数.test/",
            f"\r\n\r\n\x00{nested_warc}" + random_text("long", 400_000),
            "response",
            None,
        ),
    ]
    pages = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, [case[:3] for case in cases]),
        "digest",
        "original",
        "payload",
    )
    raw_dir = str(tmp_path / "whole streams")
    indexed_dir = str(tmp_path / "indexed é%")
    write_pages(pages.repartition(2), raw_dir)
    archives = normalise_archives(spark, raw_dir, indexed_dir)
    assert tuple(archives.agg(F.sum("records"), F.count("error")).first()) == (
        len(cases),
        0,
    )

    sanitised_urls = {
        None: "about:blank",
        "http://h.test/\r\nPage-ID: 0": "http://h.test/%0D%0APage-ID: 0",
    }
    expected = [
        (page_id, sanitised_urls.get(url, url), (html or "").encode(), *rest)
        for page_id, url, html, *rest in cases
    ]
    result = resolve_revisits(read_records(spark, indexed_dir))
    assert to_multiset(
        result.select("page_id", "url", "payload", "record_type", "refers_to")
    ) == to_multiset(expected)


def test_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [
        record("a", b"first"),
        record("b", b""),
        record("c", bytes(range(256)) * 9_000),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    [archive] = normalise_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).collect()

    content = (tmp_path / "out" / archive.archive).read_bytes()
    index = map(
        json.loads,
        (tmp_path / "out" / f"{archive.archive}.idx").read_text().splitlines(),
    )
    members = [content[entry["offset"] :][: entry["length"]] for entry in index]
    assert [zlib.decompress(member, wbits=31) for member in members] == records
    assert b"".join(members) == content
    filtered = read_records(
        spark, str(tmp_path / "out"), F.col("url") == "http://a.test/"
    )
    assert filtered.select("http_head", "payload").collect() == [(None, b"first")]
    with pytest.raises(OutputError):
        normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_recovers_records_preceding_corrupt_data(spark, tmp_path):
    valid_record = record("a", b"whole")
    large_record = record("b", random_text("large", 50_000).encode())
    corrupt_files = {
        "cut-stream": gzip.compress(valid_record + large_record)[:-1_000],
        "cut-record": gzip.compress(valid_record + large_record[:-1_000]),
        "cut-header": gzip.compress(valid_record + large_record[:20]),
        "no-length": gzip.compress(valid_record + b"WARC/1.0\r\n\r\n"),
        "no-record": gzip.compress(valid_record + b"noise"),
        "no-gzip": gzip.compress(valid_record) + b"noise",
    }
    (tmp_path / "in").mkdir()
    for name, content in corrupt_files.items():
        (tmp_path / "in" / f"{name}.gz").write_bytes(content)
    archives = normalise_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    ).collect()
    assert [(archive.records, bool(archive.error)) for archive in archives] == [
        (1, True)
    ] * len(corrupt_files)
    assert read_records(spark, str(tmp_path / "out")).select("payload").collect() == [
        (b"whole",)
    ] * len(corrupt_files)


def test_empty_table(spark):
    assert (
        archived_pages(spark, {"pages": frame(spark, PAGES_SCHEMA, [])}).collect() == []
    )

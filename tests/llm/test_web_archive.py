"""Tests for WARC files and their CDX index. All URLs and pages are synthetic."""

import base64
import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quaytally.llm import web_archive
from tests.brute_force import assert_rows_equal, table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_df,
    prose,
    with_clashing_columns,
    write_tables,
)

EDGE_CASE_URLS = [
    None,
    "",
    " ",
    "no scheme",
    "http://a.test/x\r\nWARC-Type: other",
    "http://東京.test/é",
]


def make_edge_case_pages() -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        prose(1, 200_000),
        *["<p>Hot"] * 30,
    ]
    pages = [
        (40 - n, EDGE_CASE_URLS[n % len(EDGE_CASE_URLS)], html)
        for n, html in enumerate(texts)
    ]
    return [*pages, pages[3], pages[20], (None, None, "<p>Hot"), (None, None, "alone")]


@pytest.fixture(scope="module")
def site_archive(spread_spark, tmp_path_factory):
    hosts = [
        "example.test",
        "www.example.test",
        "blog.example.test",
        "example-two.test",
        "z.test",
    ]
    pages = [
        (n, f"https://{hosts[n % 5]}/{n % 7}", f"<p>{n % 150}") for n in range(200)
    ]
    archive_dir = str(tmp_path_factory.mktemp("site") / "my archive")
    pages_df = with_clashing_columns(make_df(spread_spark, pages, "pages"))
    web_archive.write_archive(
        pages_df, archive_dir, max_file_bytes=3000, lines_per_block=4
    )
    return pages, archive_dir


@pytest.mark.parametrize(
    "tables, least", [("sample", 0), ("awkward", 0), ("awkward", 7)]
)
def test_pages_round_trip_and_duplicates_become_revisit_records(
    spread_spark, sample_dir, tmp_path, tables, least
):
    data_dir = (
        sample_dir
        if tables == "sample"
        else write_tables(tmp_path, pages=make_edge_case_pages())
    )
    pages = table(data_dir, "pages")
    first_id_by_payload = {}
    expected = []
    for page in sorted(
        pages, key=lambda page: (page["page_id"] is None, page["page_id"])
    ):
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        is_revisit = len(payload) >= least and first_id != page["page_id"]
        expected.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": "revisit" if is_revisit else "response",
                "refers_to": first_id if is_revisit else None,
            }
        )
    result_df = web_archive.archive_pages(
        spread_spark, data_dir, min_revisit_bytes=least
    )
    assert_rows_equal(result_df, expected)


def test_url_keys_start_with_reversed_host(spark):
    expected_keys = {
        "https://me@www.Example.test:443/A/b?y=1&x=2#top": "test,example)/A/b?x=2&y=1",
        "http://blog.example.test.:8080": "test,example,blog:8080)/",
        "example.test/a b?": "test,example)/a%20b",
        None: ")/",
    }
    urls_df = make_df(spark, list(enumerate(expected_keys)), "pages").orderBy("page_id")
    actual = urls_df.select(web_archive.url_key(F.col("url"))).collect()
    assert [row[0] for row in actual] == list(expected_keys.values())


def test_prefix_lookup_matches_urls_hosts_and_domains(spread_spark, site_archive):
    pages, archive_dir = site_archive
    patterns = {
        "test,example)/3 ": r"//(www\.)?example\.test/3",
        "test,example)": r"//(www\.)?example\.test/",
        "test,example,": r"//blog\.",
        "test,z)/6 ": r"//z\.test/6",
        "": "",
        "a": "nothing",
        "test,f": "nothing",
        "zz": "nothing",
    }
    requests_df = spread_spark.createDataFrame(
        zip([*patterns, None, "a"]), "prefix STRING"
    )
    entries_df = web_archive.find_captures(requests_df, archive_dir)
    expected = [
        (prefix, page)
        for prefix, pattern in patterns.items()
        for page in pages
        if re.search(pattern, page[1])
    ]
    assert sorted(row[:2] for row in entries_df.collect()) == sorted(
        (p, n) for p, (n, *_) in expected
    )
    records = web_archive.read_captures(entries_df, archive_dir).collect()
    actual = Counter((row.page_id, row.url, row.payload.decode()) for row in records)
    assert actual == Counter(page for _, page in expected)


def test_warc_files_can_be_read_sequentially_without_index(site_archive):
    pages, archive_dir = site_archive
    records = []
    for file in Path(archive_dir, "warc").iterdir():
        with gzip.open(file) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                records.append(
                    dict(line.decode().strip().split(": ", 1) for line in lines)
                )
                stream.read(int(records[-1]["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")

    type_by_id = {record["WARC-Record-ID"]: record["WARC-Type"] for record in records}
    counts = Counter(type_by_id.values())
    assert (counts["response"], counts["revisit"]) == (150, 50) and counts[
        "warcinfo"
    ] > 8
    assert {
        type_by_id[r["WARC-Refers-To"]] for r in records if "WARC-Refers-To" in r
    } == {"response"}

    index_files = list(Path(archive_dir).glob("index/*.cdx.gz"))
    shards = sorted(
        gzip.decompress(file.read_bytes()).splitlines() for file in index_files
    )
    lines = [line for shard in shards for line in shard]
    assert len(shards) > 1 and len(lines) == len(pages) and lines == sorted(lines)
    num_blocks = sum(
        len(Path(f"{file}.idx").read_text().splitlines()) for file in index_files
    )
    assert len(pages) / 4 <= num_blocks < len(pages) / 4 + len(shards)


def test_pages_with_invalid_utf8_url_round_trip(spark, tmp_path):
    url = F.concat(F.lit("http://a.test/"), F.unhex(F.lit("EDA080")).cast("string"))
    pages_df = (
        spark.range(4)
        .toDF("page_id")
        .withColumns({"url": url, "html": F.hex("page_id")})
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = web_archive.archive_pages(spark, str(tmp_path)).collect()
    assert sorted(row.page_id for row in actual) == [0, 1, 2, 3]


def test_missing_required_capture_raises_lookup_error(spread_spark, site_archive):
    requests_df = spread_spark.createDataFrame(
        [("test,z)",), ("test,gone)",)], "prefix STRING"
    )
    with pytest.raises(LookupError, match="1 keys, such as 'test,gone"):
        web_archive.require_captures(requests_df, site_archive[1])

"""Tests for the HTML, CSV and PDF sources. All pages and corrupt files here are synthetic."""

import csv
import io
import random
import zlib
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import functions as F

from quaytally.operators.containers import container_arrivals
from quaytally.operators.listings import crawl_resume_points, listing_page_health
from quaytally.sources import folder_stream, pdfs
from quaytally.sources import pages as saved_pages
from quaytally.sources.downloads import export_layout_history, scan_terminal_exports
from quaytally.sources.pages import (
    extract_detail_pages,
    extract_listing_rows,
    listing_rows,
)
from quaytally.sources.pdfs import decode_pdf_folder
from tests import brute_force
from tests.brute_force import (
    assert_rows_equal,
    read_latest_version,
    collect_rows,
    table,
)
from tests.made_up import (
    ERROR_PAGE,
    EXPORT_HEADER,
    NOON,
    make_detail_page,
    make_export_file,
    make_ledger_row,
    make_listing_page,
    write_tables,
)


def test_listing_rows_match_reference_parser(session_and_data):
    spark, data_dir = session_and_data
    assert_rows_equal(
        extract_listing_rows(spark, data_dir), brute_force.listing_rows(data_dir)
    )


def test_detail_pages_match_reference_parser(session_and_data):
    spark, data_dir = session_and_data
    assert_rows_equal(
        extract_detail_pages(spark, data_dir), brute_force.detail_visits(data_dir)
    )


def test_listing_page_parsing_matches_browser_behavior(spark, tmp_path):
    full_page = make_listing_page("<tr><td>a<td>b <a href='x'>c</a>")
    cases = {
        make_listing_page("<tr><td></td><TH>b</TH></tr><tr></tr>"): [["", "b"], []],
        make_listing_page("<tr><td> a&nbsp;\n<br>b<br/>c&amp;lt;&#233; "): [
            ["a b c&lt;\xe9"]
        ],
        make_listing_page("<tr><td>a<!-- <td>x --><script>'<td>'</script>b"): [["ab"]],
        make_listing_page("<tr><td><span title='<td>'>a</span> < b"): [["a < b"]],
        make_listing_page("<tr><td>a<table><tr><td>b<tr><td>c</table>d<td>e"): [
            ["abcd", "e"]
        ],
        make_listing_page("<tr><td><b>a<td>b</div></b>c</td>stray</tr><td>d"): [
            ["a", "bc"],
            ["d"],
        ],
        make_listing_page("<tr><form><td>a</td></form><input><td>b"): [["a", "b"]],
        make_listing_page("<tr><td>&am<b></b>p;"): [["&amp;"]],
        make_listing_page("<tr><td>a" * 12): [["a"]] * 10,
        full_page[: full_page.index("x'>")]: [["a", "b"]],
        full_page.replace("<form>", "<p><form>"): [["a", "b c"]],
        full_page.replace("<div>", "<center><div>"): [],
        "<table><tr><td>" * 3000: [],
        None: [],
    }
    pages = [
        {"page_id": page_id, "page_offset": 20, "html": html}
        for page_id, html in enumerate(cases)
    ]
    expected = [
        {"page_id": page_id, "crawl_id": None, "seq": seq, "cells": cells}
        for page_id, rows in enumerate(cases.values())
        for seq, cells in enumerate(rows, 20)
    ]
    assert_rows_equal(
        extract_listing_rows(spark, write_tables(tmp_path, listing_pages=pages)),
        expected,
    )


def test_detail_page_parsing_matches_browser_behavior(spark, tmp_path):
    nested_table = "<table><tr><th>x<td>a<table><tr><td>b</table><td></table>"
    cases = {
        make_detail_page('<input name="txtInvNo" value=" A&amp;B ">', ""): (
            " A&B ",
            [],
        ),
        make_detail_page("<INPUT VALUE='a>b' NAME=txtInvNo />", None): ("a>b", None),
        make_detail_page("<input name=txtInvNo><input name=txtInvNo value=2>", ""): (
            "",
            [],
        ),
        make_detail_page("<input name=txtInvNo value=A&copy1 value=2>", ""): (
            "A&copy1",
            [],
        ),
        make_detail_page("<!-- <input name=txtInvNo value=1> -->", nested_table): (
            None,
            ["ab", "b", ""],
        ),
        make_detail_page("<input name=TXTINVNO data-name=txtInvNo value=1>", ""): (
            None,
            [],
        ),
        make_detail_page("<input name=txtInvNo value=1>", ERROR_PAGE): (None, None),
        make_detail_page("<td name=txtInvNo value=X>", ""): ("X", []),
        make_detail_page("</b name=txtInvNo><br name=txtInvNo value=X>", ""): ("X", []),
        make_detail_page("<textarea name=txtInvNo>X</textarea>", ""): ("", []),
        make_detail_page(
            "<TEXTAREA rows='>'><input name=txtInvNo value=1></textarea ><a name=txtInvNo value=2>",
            "<textarea><table><tr><td>Released</table></textarea>",
        ): ("2", []),
    }
    pages = [{"page_id": page_id, "html": html} for page_id, html in enumerate(cases)]
    result_df = extract_detail_pages(spark, write_tables(tmp_path, detail_pages=pages))
    actual = [
        (row.invoice_number, row.release_cells)
        for row in result_df.orderBy("page_id").collect()
    ]
    assert actual == list(cases.values())


def test_parses_page_truncated_inside_multibyte_character(spark):
    page_bytes = make_listing_page("<tr><td>caf\xe9").encode()
    truncated_rows = [(1, 0, page_bytes[: page_bytes.index(b"\xa9")])]
    pages_df = spark.createDataFrame(
        truncated_rows, "page_id BIGINT, page_offset BIGINT, html BINARY"
    )
    (row,) = listing_rows(
        pages_df.withColumn("html", pages_df.html.cast("string"))
    ).collect()
    assert row.cells == ["caf\N{REPLACEMENT CHARACTER}"]


def test_plain_cells_are_tokenized_in_one_match_and_preserve_text():
    row = (
        "<tr><td>a &amp;lt; b</td><td></TD><TD> c\x1c\xa0d </td><td>&am<!-- -->p;<br>e"
    )
    assert saved_pages._MARKUP.match(row).end() == row.index("&am<")
    document, _ = saved_pages._parse_page(
        f"{row}<table>{row}</td></tr>{row}</table>{row}"
    )
    rows = saved_pages._find_elements(
        document, saved_pages._parse_path_steps("/html/body/table/tbody/tr")
    )
    texts = [list(map(saved_pages._get_cell_text, cells)) for cells in rows]
    assert texts == [["a &lt; b", "", "c\x1c d", "&amp; e"]] * 2


def test_page_health_assigns_each_page_to_one_category(session_and_data):
    spark, data_dir = session_and_data
    counts_by_date = defaultdict(Counter)
    for page in table(data_dir, "listing_pages"):
        rows = [
            r
            for r in brute_force.listing_rows(data_dir)
            if r["page_id"] == page["page_id"]
        ]
        counts = counts_by_date[page["captured_at"].date()]
        counts["capture_date"] = page["captured_at"].date()
        counts["pages"] += 1
        if not page["html"]:
            counts["blank_pages"] += 1
        elif brute_force.ERROR_TEXT in page["html"]:
            counts["error_pages"] += 1
        else:
            counts[
                {0: "rowless_pages", 10: "full_pages"}.get(len(rows), "short_pages")
            ] += 1
            counts["extracted_rows"] += len(rows)
            counts["unparsable_rows"] += sum(
                not brute_force.declaration(r["cells"]) for r in rows
            )
    assert_rows_equal(listing_page_health(spark, data_dir), counts_by_date.values())


def test_crawls_resume_at_first_missing_page(session_and_data):
    spark, data_dir = session_and_data
    captured_rows = table(data_dir, "listing_cells") + brute_force.listing_rows(
        data_dir
    )
    url_by_branch = {
        branch["branch"]: branch["listing_url"]
        for branch in table(data_dir, "branches")
    }
    expected = []
    for crawl in brute_force.read_valid_crawls(data_dir):
        rows = [row for row in captured_rows if row["crawl_id"] == crawl["crawl_id"]]
        page_offsets = {row["seq"] // 10 * 10 for row in rows}
        offset = 0
        while offset in page_offsets:
            offset += 10
        cells_before_gap = [row["cells"] for row in rows if row["seq"] < offset]
        declarations = filter(None, map(brute_force.declaration, cells_before_gap))
        is_finished = any(
            row["status"] == "AG" and row["creation_date"] < crawl["window_start"]
            for row in declarations
        )
        if crawl["window_start"] <= crawl["window_end"] and not is_finished:
            url = (
                f"{url_by_branch[crawl['branch']]}{offset}"
                if crawl["branch"] in url_by_branch
                else None
            )
            expected.append(
                {
                    **crawl,
                    "pages_read": len(page_offsets),
                    "next_offset": offset,
                    "next_url": url,
                }
            )
    assert expected
    assert_rows_equal(crawl_resume_points(spark, data_dir), expected)


def test_export_records_match_csv_module(session_and_data):
    spark, data_dir = session_and_data
    files = [
        f for f in table(data_dir, "export_files") if f["file_name"].endswith(".csv")
    ]
    expected = [
        record for file in files for record in brute_force.parse_export_records(file)
    ]
    assert_rows_equal(scan_terminal_exports(spark, data_dir), expected)


def test_export_fields_round_trip_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    header = ["Remark", "Event Date", "Container", "Point Event", "Container"]
    records = [
        [
            "".join(rng.choices('a ,"\\\r\n\xe9', k=rng.randrange(5)))
            for _ in range(field_count)
        ]
        for field_count in rng.choices(range(2, 8), k=20_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerow(header)
    csv.writer(buffer).writerows(records)
    file = make_export_file(1, "\N{BYTE ORDER MARK}\n" + buffer.getvalue() + "\n\n")
    expected = brute_force.parse_export_records(file)
    assert len(expected) == len(records)
    assert_rows_equal(
        scan_terminal_exports(spark, write_tables(tmp_path, export_files=[file])),
        expected,
    )


def test_invalid_exports_are_recorded_without_failing_the_run(
    spark, tmp_path, output_dir
):
    files = [
        make_export_file(1, EXPORT_HEADER + "A,ARRIVE,x"),
        make_export_file(2, "Container,Event Date\nA,x"),
        make_export_file(3, None),
        make_export_file(4, EXPORT_HEADER + 'A"B,"ARRIVE,x'),
        make_export_file(5, "nothing", file_name="a.csv.crdownload"),
    ]
    result_df = scan_terminal_exports(
        spark, write_tables(tmp_path, export_files=files), output_dir
    )
    assert {row["export_id"] for row in collect_rows(result_df)} == {1, 4}
    unusable_df = read_latest_version(spark, f"{output_dir}/unusable_exports")
    assert {row.export_id: row.missing_columns for row in unusable_df.collect()} == {
        2: ["Point Event"],
        3: ["Container", "Point Event", "Event Date"],
    }


def test_export_layouts_are_identified_by_header_only(spark, tmp_path):
    header = EXPORT_HEADER.strip()
    later_ts = NOON + timedelta(days=9)
    files = [
        make_export_file(1, f"{header}\nA,ARRIVE,x"),
        make_export_file(
            2, f"\N{BYTE ORDER MARK}\r\n{header}\r\nB", downloaded_at=later_ts
        ),
        make_export_file(3, 'Container,"Event\nKind"\nA,B', downloaded_at=later_ts),
        make_export_file(4, None, terminal="pier"),
        make_export_file(5, "Cont", file_name="a.csv.tmp"),
    ]
    layouts_df = export_layout_history(
        spark, write_tables(tmp_path, export_files=files)
    )
    assert {tuple(row.values()) for row in collect_rows(layouts_df)} == {
        ("quay", header, 2, NOON, later_ts, True),
        ("quay", 'Container,"Event\nKind"', 1, later_ts, later_ts, False),
        ("pier", "", 1, NOON, NOON, False),
    }


def make_pdf(first_page: bytes, font: bytes = b"", trailer: bytes = b"") -> bytes:
    """Build a PDF whose first page is stored last in the file, under a nested page tree."""
    unicode_map = b"1 beginbfchar <0001> <4e8b> endbfchar"
    unicode_map += b" 1 beginbfrange <0010> <0012> <0041> endbfrange"
    objects = [
        b"<</Type/Catalog/Pages 2 0 R>>",
        b"<</Type/Pages/Kids[3 0 R 4 0 R]/Resources 6 0 R>>",
        b"<</Type/Pages/Kids[9 0 R]>>",
        b"<</Type/Page/Contents 5 0 R>>",
        b"<<>>\nstream\nBT (Container No SECOND) Tj ET\nendstream",
        b"<</Font<</F1 7 0 R>>>>",
        b"<</Type/Font%b>>" % font,
        b"<<>>\nstream\n%b\nendstream" % unicode_map,
        b"<</Type/Page/Contents[10 0 R]>>",
        b"<</Filter/FlateDecode>>\nstream\r\n%b\nendstream" % zlib.compress(first_page),
    ]
    body = b"".join(b"%d 0 obj\n%b\nendobj\n" % pair for pair in enumerate(objects, 1))
    return b"%%PDF-1.4\n%btrailer<</Root 1 0 R%b>>\n%%%%EOF" % (body, trailer)


def test_decode_pdf_folder_extracts_first_pages_and_rejects_unreadable_files(
    spark, tmp_path, output_dir
):
    content_stream = rb"BT /F1 9 Tf 9 80 Td (No\(s\) caf\351 \\) Tj ET BT 9 70 Td (Container No ) Tj ET"
    content_stream += b" BT 50 70 Td [(A)-20(1)-400(B(2))] TJ ET"
    files = {
        "R1.pdf": make_pdf(content_stream),
        "later/R 2 (1).PDF": make_pdf(
            b"BT /F1 9 Tf <00010012> Tj <0010> ' ET", b"/ToUnicode 8 0 R"
        ),
        "R3.pdf": make_pdf(content_stream)[:-40],
        "R4.pdf": ERROR_PAGE.encode(),
        "R5.pdf": b"Sign in again.",
        "R6.pdf": make_pdf(content_stream).replace(b"stream\r\n", b"stream\r\nxx"),
        "R7.pdf": make_pdf(content_stream, trailer=b"/Encrypt 8 0 R"),
        "R8.pdf": make_pdf(content_stream).replace(b"Kids[9", b"Kids[2"),
        "R9.pdf.crdownload": make_pdf(content_stream),
        "R%2F10.pdf": make_pdf(content_stream, b"/ToUnicode 8 0 R").replace(
            b"<0012>", b"<FF0012>"
        ),
    }
    (tmp_path / "pdfs/later").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "pdfs" / name).write_bytes(content)

    texts_df = decode_pdf_folder(spark, str(tmp_path / "pdfs"), output_dir)
    assert {
        row.reference_number: row.first_page_text for row in texts_df.collect()
    } == {
        "R1": "No(s) caf\xe9 \\\nContainer No A1 B(2)",
        "R 2": f"{chr(0x4E8B)}C\nA",
    }
    unreadable_df = read_latest_version(spark, f"{output_dir}/unreadable_pdfs")
    assert {
        row.reference_number: row.reject_reason for row in unreadable_df.collect()
    } == {
        "R3": "cut_off",
        "R4": "server_error",
        "R5": "not_a_pdf",
        "R6": "undecodable",
        "R7": "undecodable",
        "R8": "undecodable",
        "R/10": "undecodable",
    }

    data_dir = write_tables(tmp_path, ledger_rows=[make_ledger_row("R1")])
    assert (
        container_arrivals(spark, data_dir, output_dir).first().container_number
        == "B(2)"
    )


def test_pdf_reader_matches_binary_file_source_without_driver_side_listing(
    spark, tmp_path, output_dir, monkeypatch
):
    pdf_dir = tmp_path / "caf\xe9 100%"
    names = [
        "R1.pdf",
        "a/b/c/d/R 2 (1).PDF",
        "_day=1/R%2F3.pdf",
        "_R4.pdf",
        ".a/R5.pdf",
        "R6.txt",
    ]
    for name in names:
        (pdf_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (pdf_dir / name).write_text(name)
    (pdf_dir / "empty.pdf").touch()
    monkeypatch.setattr(pdfs, "decode_pdfs", lambda df, _: df)

    downloads_df = decode_pdf_folder(spark, str(pdf_dir), output_dir)
    assert not [
        name for name in downloads_df.inputFiles() if name.lower().endswith(".pdf")
    ]
    options = {"pathGlobFilter": "*.[pP][dD][fF]", "recursiveFileLookup": True}
    expected_df = spark.read.load(str(pdf_dir), "binaryFile", **options).select(
        F.xxhash64("path"), F.col("modificationTime").cast("timestamp_ntz"), "content"
    )
    assert sorted(downloads_df.drop("reference_number").collect()) == sorted(
        expected_df.collect()
    )
    assert {row.reference_number for row in downloads_df.collect()} == {
        "R1",
        "R 2",
        "R/3",
    }
    assert (
        decode_pdf_folder(spark, f"{pdf_dir}/R*", output_dir).first().reference_number
        == "R1"
    )


def test_large_directory_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(folder_stream, "NAMES_PER_BATCH", 4)
    for i in range(10):
        (tmp_path / f"R{i}.pdf").touch()
    root_batch = pa.RecordBatch.from_pylist([{"path": "", "size": -1}])
    batches = folder_stream._expand_dirs(tmp_path.as_uri(), False, iter([root_batch]))
    assert [batch.num_rows for batch in batches] == [4, 4, 2]

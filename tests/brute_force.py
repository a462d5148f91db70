"""Naive reference implementations of jobs that SQL cannot express, and comparison helpers."""

import csv
import io
import re
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from functools import cache
from html.parser import HTMLParser
from operator import itemgetter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quaytally.folders import list_current_dirs
from quaytally.schemas import DECLARATION_FIELDS, LEDGER_KEY, SLOT
from tests.made_up import ERROR_PAGE, TABLES

ERROR_TEXT = re.sub("<.*?>", "", ERROR_PAGE)
get_ledger_key = itemgetter(*LEDGER_KEY)
get_slot_key = itemgetter(*SLOT)
call_sort_key = itemgetter("called_at", "call_id")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_latest_version(spark: SparkSession, table_dir: str) -> DataFrame:
    current_dirs = list_current_dirs(spark, table_dir)
    return (
        spark.read.option("basePath", table_dir).parquet(*current_dirs).drop("version")
    )


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that rows match on the DataFrame's columns, ignoring order but counting duplicates."""

    def normalize(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    def count_rows(rows):
        return Counter(tuple(normalize(row[name]) for name in columns) for row in rows)

    columns = actual_df.columns
    actual_counts = count_rows(collect_rows(actual_df))
    expected_counts = count_rows(expected)
    extra = list((actual_counts - expected_counts).items())[:3]
    missing = list((expected_counts - actual_counts).items())[:3]
    assert not extra and not missing, f"{columns}\nsurplus: {extra}\nmissing: {missing}"


class ParsedPage(HTMLParser):
    """An HTML page parsed with the standard library, with each element's text keyed by its path."""

    def __init__(self, html: str):
        super().__init__()
        self.path: list[tuple[str, int]] = []
        self.texts: dict[tuple, str] = {}
        self.values: dict[str, str] = {}
        self.feed(re.sub(r"<[/!]?[A-Za-z-](?:[^>\"]|\"[^\"]*(?:\"|\Z))*+\Z", "", html))
        self.close()

    def handle_starttag(self, tag, attrs):
        self.values.setdefault(dict(attrs).get("name"), dict(attrs).get("value") or "")
        if tag == "br":
            self.handle_data(" ")
        if tag in ("br", "img", "input", "html", "head", "body"):
            return
        if tag in ("tr", "td", "th"):
            parents = ["table", "tbody"] if tag == "tr" else ["table", "tbody", "tr"]
            while self.path[-1][0] not in parents:
                self.path.pop()
            if self.path[-1][0] != parents[-1]:
                self.handle_starttag(parents[-1], [])
        position = 1
        while (*self.path, (tag, position)) in self.texts:
            position += 1
        self.path.append((tag, position))
        self.texts[tuple(self.path)] = ""

    def handle_endtag(self, tag):
        if tag in dict(self.path):
            while self.path.pop()[0] != tag:
                pass

    def handle_data(self, data):
        if "script" not in dict(self.path):
            for depth in range(1, len(self.path) + 1):
                self.texts[tuple(self.path[:depth])] += data

    def cells(self, selector: str, nested: bool) -> list[str] | None:
        """Return the cell texts under a path like `form table tbody tr9`, or None if not found."""
        root = tuple(
            (tag, int(n or 1)) for tag, n in re.findall(r"([a-z]+)(\d*)", selector)
        )
        if root not in self.texts:
            return None
        return [
            " ".join(text.split())
            for path, text in self.texts.items()
            if path[:-1][: len(root)] == root
            and (path[-1][0] == "td" if nested else path[:-1] == root)
        ]


@cache
def listing_rows(data_dir: str) -> list[dict]:
    grid_path = (
        "form table tbody tr9 td2 table tbody tr td div table tbody tr td table tbody"
    )
    rows = []
    for record in table(data_dir, "listing_pages"):
        page = ParsedPage(record["html"] or "")
        for row_no in range(15, 25):
            cells = page.cells(f"{grid_path} tr{row_no}", nested=False)
            if cells is not None:
                rows.append(
                    {
                        **record,
                        "seq": record["page_offset"] + row_no - 15,
                        "cells": cells,
                    }
                )
    return rows


@cache
def detail_visits(data_dir: str) -> list[dict]:
    visits = []
    for record in table(data_dir, "detail_pages"):
        is_error_page = ERROR_TEXT in (record["html"] or "")
        page = ParsedPage("" if is_error_page else record["html"] or "")
        visit = {
            "server_error": is_error_page,
            "invoice_number": page.values.get("txtInvNo"),
            "container_type": page.values.get("txtTotContType"),
            "quantity": page.values.get("txtPackages"),
            "release_cells": page.cells("form table tbody tr8 td2", nested=True),
        }
        visits.append({**record, **visit})
    return visits


def declaration(cells: list[str] | None) -> dict | None:
    if cells is None or len(cells) < 8 or None in cells[:8]:
        return None
    try:
        creation_date = datetime.strptime(cells[7], "%m/%d/%Y %I:%M:%S %p").date()
        count = int(re.sub(r"\.0+$", "", cells[5].strip()).encode("ascii"))
    except ValueError:
        return None
    if not -(2**63) <= count < 2**63:
        return None
    fields = dict(
        zip(DECLARATION_FIELDS, [*cells[1:5], count, cells[6], creation_date])
    )
    return {"reference_number": cells[0].replace("-", "").strip(), **fields}


def read_valid_crawls(data_dir: str) -> list[dict]:
    windows = {
        window["window_id"]: window
        for window in table(data_dir, "run_windows")
        if None not in window.values()
        and (window["window_end"] - window["window_start"]).days <= 7
    }
    crawls = table(data_dir, "crawls")
    return [
        {**c, **windows[c["window_id"]]} for c in crawls if c["window_id"] in windows
    ]


def build_expected_ledger(data_dir: str, stored: list[dict]) -> list[dict]:
    candidates = []
    for crawl in read_valid_crawls(data_dir):
        accepted = [
            {**crawl, **row, **fields}
            for row in listing_rows(data_dir)
            if row["crawl_id"] == crawl["crawl_id"]
            and (fields := declaration(row["cells"]))
            and fields["status"] == "AG"
        ]
        cutoffs = [
            row["seq"]
            for row in accepted
            if row["creation_date"] < crawl["window_start"]
        ]
        candidates += [
            row
            for row in accepted
            if crawl["window_start"] <= row["creation_date"] <= crawl["window_end"]
            and all(row["seq"] < cutoff for cutoff in cutoffs)
        ]
    ledger = {get_ledger_key(row): {**row, "added": False} for row in stored}
    for row in sorted(candidates, key=itemgetter("captured_at", "page_id", "seq")):
        ledger.setdefault(get_ledger_key(row), {**row, "scraped": False, "added": True})
    return list(ledger.values())


def apply_calls(stored: list[dict], calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """Apply the calls sequentially and return their responses and the final ledger rows."""
    ledger: dict[tuple, list[dict]] = {}
    for row in stored:
        ledger.setdefault(get_ledger_key(row), []).append({**row, "call_id": None})
    responses = []
    for call in sorted({c["call_id"]: c for c in calls}.values(), key=call_sort_key):
        rows, outcome = ledger.get(get_ledger_key(call), []), "ignored"
        if call["call_type"] == "check":
            outcome = "cached" if rows else "not_cached"
        elif call["call_type"] == "remove":
            outcome = (
                "removed" if ledger.pop(get_ledger_key(call), None) else "not_found"
            )
        elif call["call_type"] == "add" and call["declaration"]:
            outcome = "refused" if rows else "added"
            ledger.setdefault(
                get_ledger_key(call),
                [{**call, **call["declaration"], "scraped": False}],
            )
        unique_match = rows[0] if len(rows) == 1 else {}
        match_fields = {
            "scraped": unique_match.get("scraped"),
            "stored_by": unique_match.get("call_id"),
        }
        responses.append(
            {**call, **match_fields, "match_count": len(rows), "outcome": outcome}
        )
    return responses, [row for rows in ledger.values() for row in rows]


def parse_event_time(text: str | None) -> datetime | None:
    if not re.fullmatch(r"\d\d?-\w{3}-\d\d \d\d?:\d\d?", text or "", re.ASCII):
        return None
    day, month, rest = text.split("-")
    century = "19" if rest >= "70" else "20"
    try:
        return datetime.strptime(f"{day} {month} {century}{rest}", "%d %b %Y %H:%M")
    except ValueError:
        return None


def parse_export_records(file: dict) -> list[dict]:
    text = (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
    header, *records = [r for r in csv.reader(io.StringIO(text, newline="")) if r] or [
        []
    ]
    required_columns = ["Container", "Point Event", "Event Date"]
    if not set(required_columns) <= set(header):
        return []
    rows = []
    for record_no, record in enumerate(records, 1):
        fields = dict(enumerate(record))
        container, event_type, event_date = (
            fields.get(header.index(name)) or None for name in required_columns
        )
        values = {
            "container_number": container,
            "point_event": event_type,
            "event_date": event_date,
        }
        for name in ("Booking", "Truck", "Points"):
            values[name.lower()] = (
                name in header and fields.get(header.index(name)) or None
            )
        rows.append(
            {
                **file,
                "record_no": record_no,
                **values,
                "event_ts": parse_event_time(event_date),
            }
        )
    return rows


def read_terminal_events(data_dir: str) -> list[dict]:
    return [
        {
            **row,
            "container_number": row["container"],
            "event_ts": parse_event_time(row["event_date"]),
        }
        for row in table(data_dir, "terminal_events")
    ]


def get_latest_files(files: list[dict]) -> dict[tuple, dict]:
    sorted_files = sorted(files, key=itemgetter("downloaded_at", "export_id"))
    return {
        get_slot_key(file): file
        for file in sorted_files
        if file["file_name"].endswith(".csv")
    }


def build_expected_events(files: list[dict], filed: list[dict]) -> list[dict]:
    events_by_slot: dict[tuple, list[dict]] = {}
    for row in filed:
        events_by_slot.setdefault(get_slot_key(row), []).append(row)
    for slot, file in get_latest_files(files).items():
        if all(
            row["downloaded_at"] <= file["downloaded_at"]
            for row in events_by_slot.get(slot, [])
        ):
            events_by_slot[slot] = parse_export_records(file)
    return [row for rows in events_by_slot.values() for row in rows]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components

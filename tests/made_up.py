"""Factories for test rows, pages and tables. All names, numbers and malformed text are synthetic."""

import random
from datetime import date, datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaytally import schemas

TABLES = [
    "run_windows",
    "branches",
    "crawls",
    "listing_cells",
    "listing_pages",
    "ledger_rows",
    "ledger_calls",
    "detail_reads",
    "detail_pages",
    "declaration_texts",
    "terminal_events",
    "export_files",
]
WEEK = {"window_start": date(2024, 3, 4), "window_end": date(2024, 3, 10)}
NEXT_WEEK = {"window_start": date(2024, 3, 11), "window_end": date(2024, 3, 17)}
NOON = datetime(2024, 3, 11, 12)
ERROR_PAGE = (
    "<p>The page cannot be displayed because an internal server error has occurred.</p>"
)
EXPORT_HEADER = "Container,Point Event,Event Date\n"


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(getattr(schemas, table_name.upper())))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def make_ledger_row(reference: str, **overrides) -> dict:
    return {
        "reference_number": reference,
        **WEEK,
        "status": "AG",
        "document_declaration_type": "EX1",
        "consignee": "Acme Ltd.",
        "waybill": "",
        "number_of_containers": 1,
        "document_number": "007",
        "creation_date": date(2024, 3, 5),
        "scraped": False,
        **overrides,
    }


def make_ledger_call(call_id: int, call_type: str, reference: str, **overrides) -> dict:
    call = {"call_id": call_id, "called_at": NOON, "call_type": call_type}
    declaration = {
        name: make_ledger_row(reference)[name] for name in schemas.DECLARATION_FIELDS
    }
    return {
        **call,
        **WEEK,
        "reference_number": reference,
        "declaration": declaration,
        **overrides,
    }


def listing_cells(
    reference: str = "R-1",
    status: str = "AG",
    count: str = "1",
    created: str = "3/5/2024 1:02:03 PM",
) -> list[str]:
    return [reference, status, "EX1", "Acme Ltd.", "WB1", count, "007", created]


def make_cell_rows(*rows: list[str] | None, first_id: int = 0) -> list[dict]:
    return [
        {
            "row_id": first_id + seq,
            "crawl_id": 1,
            "seq": seq,
            "captured_at": NOON,
            "cells": cells,
        }
        for seq, cells in enumerate(rows)
    ]


def make_single_crawl_tables() -> dict[str, list[dict]]:
    return {
        "run_windows": [{"window_id": 1, **WEEK}],
        "crawls": [
            {"crawl_id": 1, "branch": "north", "window_id": 1, "started_at": NOON}
        ],
    }


def make_detail_read(read_id: int, reference: str, **overrides) -> dict:
    return {
        "read_id": read_id,
        "reference_number": reference,
        "captured_at": NOON,
        "server_error": False,
        "invoice_number": "INV-1",
        "container_type": "FCL",
        "quantity": "12",
        "release_cells": ["Released"],
        **overrides,
    }


def make_declaration_text(
    text_id: int, reference: str, text: str | None, **overrides
) -> dict:
    row = {"text_id": text_id, "reference_number": reference, "captured_at": NOON}
    return {**row, "first_page_text": text, **overrides}


def make_terminal_event(
    container: str | None, event_date: str | None = "06-Mar-24 10:00", **overrides
):
    metadata = {
        "export_id": 900,
        "branch": "north",
        "terminal": "quay",
        **WEEK,
        "downloaded_at": NOON,
    }
    event = {"container": container, "point_event": "ARRIVE", "event_date": event_date}
    return {**metadata, **event, **overrides}


def make_export_file(export_id: int, csv_text: str | None, **overrides) -> dict:
    metadata = {"branch": "north", "terminal": "quay", **WEEK, "downloaded_at": NOON}
    return {
        "export_id": export_id,
        **metadata,
        "file_name": "a.csv",
        "csv_text": csv_text,
        **overrides,
    }


def make_listing_page(rows_html: str) -> str:
    """Wrap declaration row HTML in the portal's layout, omitting `tbody` and row/cell end tags."""
    grid = f"<table>{'<tr><td>' * 14}{rows_html}</table>"
    nested = f"<table><tr><td><div><table><tr><td>{grid}</table></div></table>"
    return f"<html><body><form><table>{'<tr><td>' * 9}<td>{nested}</table></form></body></html>"


def make_detail_page(inputs: str, progress: str | None) -> str:
    last_row = "" if progress is None else f"<tr><td>Progress<td>{progress}"
    return f"<body><form><table>{'<tr><td>Released' * 7}<td>{inputs}{last_row}</table></form>"


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small, low-cardinality tables with many ties, duplicates, nulls and boundary values.

    The data is skewed: a third of the captures share one reference. Timestamps cluster around
    midnight and in the hour skipped by daylight saving time.
    """
    rng = random.Random(seed)
    references = [f"R{number}" for number in range(60)] + [
        "",
        "007",
        "R-1",
        " R2",
        "\xe9",
    ]
    containers = [f"ABCU00000{number:02d}" for number in range(14)] + [
        "CSQU3054383",
        "abcu0000001",
    ]
    containers += ["ABCU000001", "ABCU00000011", "BACU0000001", "", "-"] + [
        "TBAU0000000"
    ] * 8
    day_ranges = [
        (4, 10),
        (4, 10),
        (7, 14),
        (11, 17),
        (16, 16),
        (18, 24),
        (4, 12),
        (10, 4),
    ]
    windows = [
        {"window_start": date(2024, 3, a), "window_end": date(2024, 3, b)}
        for a, b in day_ranges
    ]

    def pick(*values):
        return rng.choice(values)

    def pick_biased(default, *alternatives):
        return default if rng.random() < 0.8 else rng.choice(alternatives)

    def random_reference():
        return "R0" if rng.random() < 1 / 3 else rng.choice(references)

    def random_date():
        return date(2024, 2, 29) + timedelta(rng.randrange(26))

    def random_timestamp():
        midnight = datetime(2024, 3, rng.randrange(2, 32, 2))
        near_midnight = midnight + timedelta(minutes=pick(-1, 0, 0, 1, 60))
        return pick_biased(
            near_midnight, datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 30)
        )

    def random_declaration():
        return {
            "status": pick_biased("AG", "ER", "ag"),
            "document_declaration_type": pick_biased("EX1", "EX2", "", None),
            "consignee": pick(
                f"Company {rng.randrange(30)}", "ACME", "Acme.", "", "?", None
            ),
            "waybill": pick(f"WB{rng.randrange(90)}", "", None),
            "number_of_containers": pick_biased(1, 0, -1, 2),
            "document_number": pick_biased("007", "NULL", None, 'a "b",\r\nc'),
            "creation_date": random_date(),
        }

    def random_cells():
        created = f"{pick_biased(date(2024, 3, rng.randrange(7, 12)), random_date()):%m/%d/%Y} 1:02:03 pm"
        count = pick_biased("1", "1.0", " +1 ", "1_0", "x")
        row = listing_cells(
            f" {random_reference()}-",
            pick_biased("AG", "ER"),
            count,
            pick_biased(created, created, ""),
        )
        return pick_biased(row, row[:7], [*row, "more"], row, row, row)

    def random_form_fields():
        return {
            "invoice_number": pick_biased(
                f"inv{rng.randrange(40)}", "\xa0INV1", " ", None
            ),
            "container_type": pick_biased("FCL", "LCL", "LCL", "fcl", None),
            "quantity": pick_biased("12", "", "1,200", None),
        }

    def random_release_steps():
        steps = [
            "Released",
            "Transferred",
            "Approved",
            "Auto-Inspected",
            "Not Released",
            "",
            "-",
        ]
        return rng.sample(steps, rng.randrange(3))

    def random_event():
        event_date = f"{random_timestamp():%d-%b-%y %H:%M}"
        return {
            "container": pick_biased(rng.choice(containers), None, "ZZZU1111111"),
            "point_event": pick(
                "ARRIVE", "ARRIVE", "ARRIVE", "LEAVE", "LATE", "CANCEL", None
            ),
            "event_date": pick_biased(
                event_date, event_date.upper(), "5-Mar-98 4:7", "30-Feb-24 10:00", None
            ),
        }

    def random_export_metadata():
        location = {
            "branch": pick("north", "south"),
            "terminal": pick("quay", "Pier 7", ""),
        }
        return {**location, **rng.choice(windows), "downloaded_at": random_timestamp()}

    def render_table_rows(rows):
        wrappers = [
            "{}",
            "<b>{}</b>",
            "{}</td>",
            "<!-- <td> -->{}<BR>",
            '<i title="a>b">{}</i>',
        ]
        return "".join(
            "<TR>"
            + "".join("<td>" + rng.choice(wrappers).format(escape(c)) for c in row)
            for row in rows
        )

    def random_listing_html():
        return make_listing_page(
            render_table_rows(random_cells() for _ in range(pick(0, 4, 10, 10, 12)))
        )

    def random_detail_html():
        fields = zip(
            ["txtInvNo", "txtTotContType", "txtPackages"], random_form_fields().values()
        )
        inputs = "".join(
            f"<input name={name} value='{v}'>" for name, v in fields if v is not None
        )
        return make_detail_page(
            inputs,
            pick_biased(
                f"<table>{render_table_rows([random_release_steps()])}</table>",
                "",
                None,
            ),
        )

    def random_export_csv():
        columns = {
            "Container": "container",
            "Point Event": "point_event",
            "Event Date": "event_date",
        }
        header = rng.sample([*columns, "Remark"], 4)
        events = [random_event() for _ in range(rng.randrange(12))]
        records = [
            [e.get(columns.get(name), '"a,\n""b"""') or "" for name in header]
            for e in events
        ]
        return pick("\n", "\r\n").join(
            ",".join(record) for record in [header, *records]
        )

    def random_capture_metadata():
        return {
            "reference_number": random_reference(),
            "captured_at": random_timestamp(),
        }

    def random_crawl_metadata():
        return {"crawl_id": rng.randrange(26), "captured_at": random_timestamp()}

    def random_page_text():
        lines = [
            f"Container No {rng.choice(containers)}"
            for _ in range(pick_biased(1, 0, 3))
        ]
        return "\r\n".join(["Marks - Container No(s) - Kind", *lines, "End"])

    def with_duplicates(rows):
        return rng.sample(rows + rng.choices(rows, k=40), len(rows) + 40)

    def random_ledger_key():
        return {"reference_number": random_reference(), **rng.choice(windows)}

    unique_keys = {
        tuple(key.values()): key for key in (random_ledger_key() for _ in range(330))
    }
    return {
        "run_windows": [
            {"window_id": number, **window}
            for number, window in enumerate(
                [*windows, {"window_start": date(2024, 3, 4)}]
            )
        ],
        "branches": [
            {
                "branch": "north",
                "listing_url": "n?",
                "terminals": ["quay", "quay", None, "Dock"],
            },
            {"branch": "south", "listing_url": "s?", "terminals": None},
        ],
        "crawls": [
            {
                "crawl_id": number,
                "branch": pick_biased("north", "south", "west"),
                "window_id": pick(0, 1, 2, rng.randrange(10)),
                "started_at": random_timestamp(),
            }
            for number in range(1, 30)
        ],
        "listing_cells": [
            {
                "row_id": number,
                **random_crawl_metadata(),
                "seq": pick_biased(rng.randrange(20), -3, 45),
                "cells": pick_biased(
                    random_cells(),
                    random_cells(),
                    random_cells(),
                    None,
                    [None, *random_cells()[1:]],
                ),
            }
            for number in range(700)
        ],
        "listing_pages": [
            {
                "page_id": number,
                **random_crawl_metadata(),
                "page_offset": pick(0, 0, 10, 25),
                "html": pick_biased(
                    random_listing_html(),
                    None,
                    "",
                    ERROR_PAGE,
                    random_listing_html() + ERROR_PAGE,
                ),
            }
            for number in range(70)
        ],
        "ledger_rows": with_duplicates(
            [
                {**key, **random_declaration(), "scraped": pick_biased(False, True)}
                for key in unique_keys.values()
            ]
        ),
        "ledger_calls": with_duplicates(
            [
                {
                    "call_id": number,
                    "called_at": random_timestamp(),
                    "call_type": pick("add", "add", "remove", "check", "Add"),
                    **random_ledger_key(),
                    "declaration": pick_biased(random_declaration(), None, {}),
                }
                for number in range(500)
            ]
        ),
        "detail_reads": with_duplicates(
            [
                {
                    "read_id": number,
                    **random_capture_metadata(),
                    "server_error": pick_biased(False, True),
                    **random_form_fields(),
                    "release_cells": pick_biased(
                        random_release_steps(), None, [None, *random_release_steps()]
                    ),
                }
                for number in range(330)
            ]
        ),
        "detail_pages": [
            {
                "page_id": number,
                **random_capture_metadata(),
                "html": pick_biased(random_detail_html(), None, ERROR_PAGE),
            }
            for number in range(200)
        ],
        "declaration_texts": [
            {
                "text_id": number,
                **random_capture_metadata(),
                "first_page_text": pick_biased(random_page_text(), None, ""),
            }
            for number in range(260)
        ],
        "terminal_events": with_duplicates(
            [
                {
                    "export_id": rng.randrange(5),
                    **random_export_metadata(),
                    **random_event(),
                    "booking": pick_biased(f"B{rng.randrange(30)}", "", None),
                    "points": pick("-3", "-3.00", "1.5", "n/a", None),
                }
                for _ in range(450)
            ]
        ),
        "export_files": [
            {
                "export_id": number,
                **random_export_metadata(),
                "file_name": pick_biased("a.csv", "a.csv.crdownload", "a.CSV"),
                "csv_text": pick_biased(
                    random_export_csv(), None, "", "Container,Event Date\nA,B"
                ),
            }
            for number in range(140)
        ],
    }

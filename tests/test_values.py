"""Test edge cases of the value parsing and validation rules. All malformed values are synthetic."""

import random
from datetime import date, datetime

from pyspark.sql import functions as F

from quaytally.functions import values
from quaytally.operators.bookings import peak_trucks_daily
from quaytally.operators.listings import (
    crawl_cutoff,
    eligible_declarations,
    parse_declarations,
    validate_windows,
)
from tests.brute_force import assert_rows_equal, collect_rows
from tests.made_up import (
    make_cell_rows,
    listing_cells,
    make_single_crawl_tables,
    make_terminal_event,
    write_tables,
)


def apply_rule(spark, rule, inputs, input_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {input_type}")
    return [
        row["out"] for row in collect_rows(df.select(rule(F.col("value")).alias("out")))
    ]


def parse_column_values(spark, tmp_path, rows, column) -> list:
    parsed_df = parse_declarations(
        spark, write_tables(tmp_path, listing_cells=make_cell_rows(*rows))
    )
    return [row[column] for row in collect_rows(parsed_df.orderBy("row_id"))]


def test_parses_event_times(spark):
    cases = {
        "05-Mar-25 14:07": datetime(2025, 3, 5, 14, 7),
        "5-MAR-25 4:7": datetime(2025, 3, 5, 4, 7),
        "31-dec-69 23:59": datetime(2069, 12, 31, 23, 59),
        "01-Jan-70 00:00": datetime(1970, 1, 1),
        "29-Feb-00 10:00": datetime(2000, 2, 29, 10),
        "10-Mar-24 02:30": datetime(2024, 3, 10, 2, 30),
        "05-Mar-25 24:00": None,
        "05-Mar-25 10:60": None,
        "29-Feb-23 10:00": None,
        "00-Mar-25 10:00": None,
        "05-Mrz-25 10:00": None,
        "05-March-25 10:00": None,
        "05-Mar-2025 10:00": None,
        "05-Mar-25 14:07:00": None,
        "05-Mar-25  14:07": None,
        " 05-Mar-25 14:07": None,
        "05-Mar-25 14:07\n": None,
        "": None,
        None: None,
    }
    assert apply_rule(spark, values.event_time, cases) == list(cases.values())


def test_declared_container_is_last_token_of_first_container_line(spark):
    cases = {
        "Container No A1 B2\nContainer No C3": "B2",
        "Container No A1\r\nEnd": "A1",
        "Container No A1\rEnd B2": "B2",
        "Container No A1 ": "",
        "Container No": "No",
        "Container No:A1": "No:A1",
        "Marks - Container No(s) - Kind\nContainer No A1": "A1",
        "Container - Container No(s) -No A1": "A1",
        "Marks - Container No(s) - Kind": None,
        "container no A1": None,
        None: None,
    }
    assert apply_rule(spark, values.declared_container, cases) == list(cases.values())


def test_listed_containers_matches_only_whole_tokens(spark):
    text = "ZZZU0000001,AAAU0000002_ZZZU0000001 xBBBU0000003 CCCU00000044 dddu0000005"
    containers = apply_rule(spark, values.listed_containers, [text, "", None])
    assert containers == [["AAAU0000002", "ZZZU0000001"], [], None]


def test_check_digit(spark):
    numbers = ["CSQU3054383", "CSQU3054380", "csqu3054383", "CSQU3054383\n", ""]
    assert apply_rule(spark, values.check_digit, numbers) == [3, 3, None, None, None]


def test_release_status_requires_exact_cell_match(spark):
    cell_arrays = [["Approved", "Transferred"], [None, "Auto-Inspected"]]
    cell_arrays += [["Released "], [None], [], None]
    statuses = apply_rule(spark, values.release_status, cell_arrays, "array<string>")
    assert statuses == ["Released", "Approved", None, None, None, None]


def test_strips_hyphens_and_surrounding_whitespace_from_references(spark, tmp_path):
    cases = {"\t25-001-7\xa0": "250017", "A B-1": "A B1", "- 1 -": "1", "--": ""}
    rows = [listing_cells(reference) for reference in cases]
    assert parse_column_values(spark, tmp_path, rows, "reference_number") == list(
        cases.values()
    )


def test_parses_container_counts(spark, tmp_path):
    cases = {" 3\xa0": 3, "-1": -1, "+03.00": 3, "1_000": 1000, str(-(2**63)): -(2**63)}
    cases |= dict.fromkeys(["3.5", "3.", "1,000", "1__0", "_1", "1e3", "", str(2**63)])
    rows = [listing_cells(count=count) for count in cases]
    assert parse_column_values(spark, tmp_path, rows, "number_of_containers") == list(
        cases.values()
    )


def test_parses_creation_dates(spark, tmp_path):
    cases = {
        "3/4/2025 1:02:03 PM": date(2025, 3, 4),
        "03/04/2025\t 12:2:3\xa0am": date(2025, 3, 4),
        "3/10/2024 2:30:00 AM": date(2024, 3, 10),
        "2/30/2025 1:02:03 PM": None,
        "3/4/2025 13:02:03 PM": None,
        "3/4/2025 0:02:03 AM": None,
        "3/4/2025 1:02:60 PM": None,
        "3/4/25 1:02:03 PM": None,
        "3/4/2025 1:02:03 PM\n": None,
        "2025-03-04": None,
        "": None,
    }
    rows = [listing_cells(created=created) for created in cases]
    assert parse_column_values(spark, tmp_path, rows, "creation_date") == list(
        cases.values()
    )


def test_reject_reason_is_first_failed_check(spark, tmp_path):
    invalid_cells = listing_cells(count="x", created="x")
    rows = [None, invalid_cells[:7], [None, *invalid_cells[1:]]]
    rows += [invalid_cells, listing_cells(count="x"), [*listing_cells(), None]]
    expected_reasons = ["short_row"] * 3 + [
        "bad_creation_date",
        "bad_container_count",
        None,
    ]
    assert (
        parse_column_values(spark, tmp_path, rows, "reject_reason") == expected_reasons
    )


def test_validate_windows_accepts_eight_day_and_reversed_ranges(spark, tmp_path):
    windows = [
        {
            "window_id": day,
            "window_start": date(2025, 3, 3),
            "window_end": date(2025, 3, day),
        }
        for day in (1, 10, 11)
    ]
    result_df = validate_windows(spark, write_tables(tmp_path, run_windows=windows))
    assert [tuple(row)[3:] for row in result_df.orderBy("window_id").collect()] == [
        (None, 0, "Mar 03 2025 - Mar 01 2025", "3/3/2025", "1/3/2025"),
        (None, 8, "Mar 03 2025 - Mar 10 2025", "3/3/2025", "10/3/2025"),
        ("too_long", None, None, None, None),
    ]


def test_crawl_stops_only_at_accepted_row_older_than_window(spark, tmp_path):
    listing = [("AG", 11), ("AG", 10), ("ER", 1), ("AG", 4), ("AG", 3), ("AG", 5)]
    rows = [
        listing_cells(status=s, created=f"3/{day}/2024 1:02:03 PM")
        for s, day in listing
    ]
    data_dir = write_tables(
        tmp_path, listing_cells=make_cell_rows(*rows), **make_single_crawl_tables()
    )
    kept_by_day = {
        row.creation_date.day: row.kept
        for row in crawl_cutoff(spark, data_dir).collect()
    }
    assert kept_by_day == {10: True, 4: True, 5: False}


def test_crawl_of_sorted_listing_keeps_all_eligible_rows(spark, tmp_path):
    rng = random.Random(6)
    days = sorted(rng.choices(range(1, 15), k=200), reverse=True)
    rows = [
        listing_cells(
            status=rng.choice(["AG", "ER"]), created=f"3/{day}/2024 1:02:03 PM"
        )
        for day in days
    ]
    data_dir = write_tables(
        tmp_path, listing_cells=make_cell_rows(*rows), **make_single_crawl_tables()
    )
    kept_df = crawl_cutoff(spark, data_dir).filter(F.col("kept")).select("row_id")
    assert_rows_equal(kept_df, collect_rows(eligible_declarations(spark, data_dir)))


def test_outlier_date_does_not_inflate_truck_stay(spark, tmp_path):
    stays = {
        "overnight": ("05-Mar-24 23:00", "06-Mar-24 01:00"),
        "takes its place": ("06-Mar-24 01:00", "06-Mar-24 02:00"),
        "stray": ("01-Jan-70 10:00", "06-Mar-24 09:00"),
    }
    events = [
        make_terminal_event("A", event_time, booking=booking, point_event=event_type)
        for booking, times in stays.items()
        for event_type, event_time in zip(["ARRIVE", "LEAVE"], times)
    ]
    daily_peaks = peak_trucks_daily(
        spark, write_tables(tmp_path, terminal_events=events)
    ).collect()
    assert sorted(row[1:] for row in daily_peaks) == [
        (date(2024, 3, 5), 0, 1, 1, 0, 0, 0),
        (date(2024, 3, 6), 1, 1, 4, 1, 0, 0),
    ]

"""Test bookings, holds and missing arrivals on dirty records against hand-computed results.

All containers, bookings and malformed dates are synthetic.
"""

import re
from datetime import date, datetime, timedelta

from quaytally.operators import bookings, hot_keys
from quaytally.operators.containers import customs_hold_days
from quaytally.operators.duckdb_sql import DECLARATION_HISTORY
from quaytally.operators.listings import declaration_history
from quaytally.operators.terminals import terminal_event_history
from quaytally.plans.duckdb_sql import SHIPMENT_TIMELINE
from quaytally.plans.exports import land_terminal_exports
from quaytally.plans.history import shipment_timeline
from quaytally.plans.reports import explain_missing_arrivals
from tests import made_up
from tests.brute_force import assert_rows_equal, read_latest_version, run_sql
from tests.made_up import (
    NEXT_WEEK,
    make_declaration_text,
    make_detail_read,
    make_ledger_row,
    make_terminal_event,
    write_tables,
)


def move(booking: str | None, kind: str, event_time: str | None, **overrides) -> dict:
    return make_terminal_event(
        "C1", event_time, point_event=kind, booking=booking, **overrides
    )


def test_outlier_and_missing_dates_do_not_shift_or_drop_bookings(spark, tmp_path):
    events = [
        move("sound", "BOOK", "01-Jan-70 00:00"),
        move("sound", "ARRIVE", "05-Mar-24 10:00"),
        move("sound", "ARRIVE", "05-Mar-24 10:00", **NEXT_WEEK),
        move("sound", "LEAVE", "05-Mar-24 10:40"),
        move("stray arrival", "ARRIVE", "05-Mar-98 10:00"),
        move("stray arrival", "LEAVE", "06-Mar-24 11:00"),
        move("undated arrival", "LATE", "06-Mar-24 09:00"),
        move("undated arrival", "ARRIVE", "n/a"),
        move("no date at all", "CANCEL", None, **NEXT_WEEK),
        move(None, "ARRIVE", "12-Mar-24 08:00", **NEXT_WEEK),
        move("", "ARRIVE", "12-Mar-24 08:00", **NEXT_WEEK),
    ]
    outcomes_df = bookings.booking_outcomes(
        spark, write_tables(tmp_path, terminal_events=events)
    )
    assert sorted(outcomes_df.collect()) == [
        ("quay", date(2024, 3, 4), 3, 3, 1, 0, 0, 0, 0, 1, 40.0, 0),
        ("quay", date(2024, 3, 11), 1, 0, 0, 0, 1, 0, 1, 0, None, 1),
    ]


def test_every_truck_is_counted_in_peak_or_reported(spark, tmp_path):
    events = [
        move("five days", "ARRIVE", "04-Mar-24 08:00"),
        move("five days", "LEAVE", "09-Mar-24 08:00"),
        move("never left", "ARRIVE", "05-Mar-24 10:00"),
        move("stray arrival", "ARRIVE", "01-Jan-70 00:00"),
        move("stray arrival", "LEAVE", "05-Mar-24 11:30"),
        move(None, "ARRIVE", "05-Mar-24 11:00"),
        move("left first", "LEAVE", "06-Mar-24 09:00"),
        move("left first", "ARRIVE", "07-Mar-24 23:30"),
        move("undated", "ARRIVE", None),
    ]
    data_dir = write_tables(tmp_path, terminal_events=events)
    daily_peaks_df = bookings.peak_trucks_daily(
        spark, data_dir, assumed_stay_minutes=60
    )
    # Day of month: (overnight trucks, peak, gate moves, open stays, invalid stays, undated stays).
    assert {row.gate_date.day: row[2:] for row in daily_peaks_df.collect()} == {
        4: (0, 1, 1, 0, 0, 1),
        5: (1, 3, 3, 3, 0, 0),
        6: (1, 1, 1, 0, 0, 0),
        7: (1, 2, 1, 0, 1, 0),
        9: (1, 1, 1, 0, 0, 0),
    }


def test_points_statement_includes_undated_and_unpriced_charges(
    spark, tmp_path, output_dir
):
    february_window = {
        "window_start": date(2024, 2, 26),
        "window_end": date(2024, 3, 3),
    }
    events = [
        move("B1", "LATE", "n/a", points="-2.125", **february_window),
        move("B2", "BOOK", "01-Mar-24 10:00", points="-1", **february_window),
        move("B2", "BOOK", "01-Mar-24 10:00", points="-1.00"),
        move("B3", "BOOK", "01-Jan-70 00:00", points="10000000000"),
        move("B4", "BOOK", "05-Mar-24 10:00", points="waived"),
    ]
    csv_text = "Points,Booking,Container,Point Event,Event Date\n-5,B5,C1,NOSHOW,12-Mar-24 10:00"
    files = [made_up.make_export_file(1, csv_text, **NEXT_WEEK)]
    data_dir = write_tables(tmp_path, terminal_events=events, export_files=files)

    land_terminal_exports(spark, data_dir, output_dir)
    monthly_rows = bookings.points_statement(spark, data_dir, output_dir).collect()
    assert sorted(row[2:] for row in monthly_rows) == [
        (date(2024, 2, 1), 1, 1, 0, -2.125, -2.125, -2.125),
        (date(2024, 3, 1), 4, 1, 1, 9_999_999_994, -5, 9_999_999_991.875),
    ]


def test_customs_hold_ends_at_first_release_and_can_start_late(spark, tmp_path):
    def make_read(read_id, reference, month, day, *cells):
        captured_at = datetime(2024, month, day, 12)
        return make_detail_read(
            read_id, reference, captured_at=captured_at, release_cells=list(cells)
        )

    arrivals = {
        "EARLY": "6-Mar-24 10:00",
        "VANISHED": "6-Mar-24 10:00",
        "LATE": "1-Apr-24 10:00",
    }
    data_dir = write_tables(
        tmp_path,
        ledger_rows=[make_ledger_row(name) for name in arrivals],
        declaration_texts=[
            make_declaration_text(n, name, f"Container No {name}")
            for n, name in enumerate(arrivals)
        ],
        terminal_events=[make_terminal_event(*arrival) for arrival in arrivals.items()],
        detail_reads=[
            make_read(1, "EARLY", 3, 5, "Released"),
            make_read(2, "EARLY", 4, 9),
            make_read(3, "VANISHED", 3, 8, "Approved"),
            make_read(4, "VANISHED", 3, 9, "Released"),
            make_read(5, "VANISHED", 4, 9),
            make_read(6, "LATE", 4, 9),
        ],
    )
    holds = customs_hold_days(spark, data_dir).collect()
    assert {row.reference_number: row[-2:] for row in holds} == {
        "VANISHED": (2, 0),
        "LATE": (8, 5),
    }


def test_missing_arrival_cause_is_derived_from_all_events(spark, tmp_path):
    expected_causes = {
        "A": ("unreadable_arrival_time", None),
        "B": ("arrived_in_other_window", datetime(2024, 3, 18, 23, 59)),
        "C": ("arrived_after_horizon", datetime(2024, 3, 19)),
        "D": ("booking_fell_through", None),
        "E": ("booked_not_arrived", None),
        "F": ("arrived_before_declaration", datetime(2024, 3, 4, 23, 59)),
        "G": ("booked_in_other_window", None),
        "CSQU3054383": ("unknown_to_terminals", None),
        "CSQU3054384": ("invalid_number", None),
    }
    containers = list(enumerate([*expected_causes, "FOUND"]))
    data_dir = write_tables(
        tmp_path,
        ledger_rows=[make_ledger_row(name) for _, name in containers],
        detail_reads=[
            make_detail_read(n, name, release_cells=[]) for n, name in containers
        ],
        declaration_texts=[
            make_declaration_text(n, x, f"Container No {x}") for n, x in containers
        ],
        terminal_events=[
            make_terminal_event("FOUND"),
            make_terminal_event("A", "n/a"),
            make_terminal_event("B", "18-Mar-24 23:59", **NEXT_WEEK),
            make_terminal_event("B", "01-Mar-24 10:00", **NEXT_WEEK),
            make_terminal_event("C", "19-Mar-24 00:00", **NEXT_WEEK),
            make_terminal_event("D", point_event="NOSHOW"),
            make_terminal_event("E", point_event="BOOK"),
            make_terminal_event("F", "04-Mar-24 23:59", **NEXT_WEEK),
            make_terminal_event("F", "01-Jan-70 00:00", **NEXT_WEEK),
            make_terminal_event("G", point_event="CANCEL", **NEXT_WEEK),
        ],
    )
    rows = explain_missing_arrivals(spark, data_dir).collect()
    assert {
        row.container_number: (row.cause, row.arrived_at) for row in rows
    } == expected_causes


def test_incomplete_events_are_recorded_with_reject_reason(spark, tmp_path, output_dir):
    events = [
        make_terminal_event("A"),
        make_terminal_event(None),
        make_terminal_event("B", point_event=None),
        make_terminal_event("C", "30-Feb-24 10:00"),
    ]
    data_dir = write_tables(tmp_path, terminal_events=events)
    assert terminal_event_history(spark, data_dir, output_dir).count() == 1
    rejected_df = read_latest_version(spark, f"{output_dir}/incomplete_events")
    reasons = dict(rejected_df.select("container_number", "reject_reason").collect())
    assert reasons == {
        None: "no_container",
        "B": "no_point_event",
        "C": "unreadable_date",
    }


def test_timeline_orders_sources_and_includes_all_containers(spark, tmp_path):
    midnight = datetime(2024, 3, 5)
    data_dir = write_tables(
        tmp_path,
        ledger_rows=[
            make_ledger_row("R1"),
            make_ledger_row("R1", status="ER", **NEXT_WEEK),
        ],
        listing_cells=made_up.make_cell_rows(
            *(made_up.listing_cells(status=x) for x in ("PN", "AG"))
        ),
        detail_reads=[make_detail_read(1, "R1"), make_detail_read(2, "UNKNOWN")],
        declaration_texts=[
            make_declaration_text(1, "R1", "AAAU0000001, BBBU0000002 TBAU0000000")
        ],
        terminal_events=[
            make_terminal_event("AAAU0000001", "05-Mar-24 00:00"),
            make_terminal_event("AAAU0000001", "05-Mar-24 00:00", **NEXT_WEEK),
            make_terminal_event("AAAU0000001", "19-Mar-24 00:00"),
            make_terminal_event("BBBU0000002", "18-Mar-24 23:59", point_event="BOOK"),
            make_terminal_event("TBAU0000000"),
        ],
    )
    assert sorted(row[1:5] for row in shipment_timeline(spark, data_dir).collect()) == [
        (1, midnight, "ledger", "AG"),
        (2, midnight, "gate", "ARRIVE"),
        (3, made_up.NOON, "listing", "PN"),
        (4, made_up.NOON, "listing", "AG"),
        (5, made_up.NOON, "customs", "Released"),
        (6, datetime(2024, 3, 18, 23, 59), "gate", "BOOK"),
    ]


def test_only_hot_references_are_range_partitioned(spread_spark, tmp_path, monkeypatch):
    statuses = [("R-1", "AG" if n % 50 < 35 else "PN") for n in range(400)]
    statuses += [("R-2", status) for status in ("PN", "PN", "AG", "PN")]
    event_times = [datetime(2024, 3, 5) + timedelta(minutes=n) for n in range(300)]
    data_dir = write_tables(
        tmp_path,
        ledger_rows=[make_ledger_row("R1"), make_ledger_row("R2")],
        listing_cells=made_up.make_cell_rows(
            *(made_up.listing_cells(*args) for args in statuses)
        ),
        declaration_texts=[make_declaration_text(1, "R1", "AAAU0000001")],
        terminal_events=[
            make_terminal_event("AAAU0000001", f"{ts:%d-%b-%y %H:%M}")
            for ts in event_times
        ],
    )
    dataframe_cls = type(spread_spark.range(0))
    repartitioned_references = []
    original_repartition = dataframe_cls.repartitionByRange

    def spy_repartition(df, *columns):
        repartitioned_references.append({row.reference_number for row in df.collect()})
        return original_repartition(df, *columns)

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", spy_repartition)
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 100)
    assert_rows_equal(
        shipment_timeline(spread_spark, data_dir), run_sql(data_dir, SHIPMENT_TIMELINE)
    )
    assert repartitioned_references == [{"R1"}, {"R1"}]
    assert_rows_equal(
        declaration_history(spread_spark, data_dir),
        run_sql(data_dir, DECLARATION_HISTORY),
    )


def test_declaration_history_uses_one_shuffle_without_hot_keys(spark, tmp_path, capsys):
    cells = made_up.make_cell_rows(
        *(made_up.listing_cells(status=x) for x in ("PN", "AG"))
    )
    history_df = declaration_history(spark, write_tables(tmp_path, listing_cells=cells))
    assert len(history_df.collect()) == 2
    history_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    # The lag comparison is part of this plan, so its shuffle did not run in an earlier job.
    assert "lag(fields" in final_plan
    assert len(re.findall("ShuffleQueryStage", final_plan)) == 1


def test_timeline_keeps_undated_entries_and_drops_duplicates_and_null_references(
    spark, tmp_path
):
    cells = made_up.make_cell_rows(made_up.listing_cells(), None)
    data_dir = write_tables(
        tmp_path,
        ledger_rows=[
            *[make_ledger_row("R1", creation_date=None, status=None)] * 2,
            make_ledger_row(None),
        ],
        listing_cells=cells * 2,
        detail_reads=[
            make_detail_read(1, "R1"),
            make_detail_read(1, "R1"),
            make_detail_read(2, None),
        ],
        declaration_texts=[make_declaration_text(1, "R1", None)],
    )
    timeline_df = shipment_timeline(spark, data_dir)
    assert dict(timeline_df.dtypes)["step_no"] == "bigint"
    assert sorted(row[:5] for row in timeline_df.collect()) == [
        ("R1", 1, None, "ledger", None),
        ("R1", 2, made_up.NOON, "listing", "AG"),
        ("R1", 3, made_up.NOON, "customs", "Released"),
    ]
    assert shipment_timeline(spark, write_tables(tmp_path / "empty")).collect() == []

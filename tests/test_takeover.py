"""Test that input tables are migrated into new stores lazily, one requested window at a time."""

from datetime import timedelta
from pathlib import Path

from quaytally import logs
from quaytally.folders import list_committed_versions, list_version_dirs
from quaytally.plans import exports, ledgers, runs
from quaytally.schemas import WINDOW
from quaytally.stores import (
    INPUT_FALLBACK_MARKER,
    read_current_events,
    read_current_ledger,
    read_stored_events,
    exclude_window_partitions,
)
from tests import made_up
from tests.brute_force import assert_rows_equal, read_latest_version, collect_rows
from tests.made_up import (
    NEXT_WEEK,
    NOON,
    WEEK,
    make_ledger_call,
    make_ledger_row,
    write_tables,
)

REQUESTS = [{"window_id": 1, **WEEK}, {"window_id": 2, **NEXT_WEEK}]


def list_stored_weeks(output_dir: str, table: str) -> set[str]:
    partition_dirs = Path(output_dir, table).glob("version=*/window_start=*")
    return {path.name.partition("=")[2] for path in partition_dirs}


def has_input_fallback(spark, output_dir: str, table: str) -> bool:
    version_dir = list_committed_versions(spark, f"{output_dir}/{table}")[
        -1
    ].removeprefix("file:")
    return Path(version_dir, INPUT_FALLBACK_MARKER).exists()


def values(df, column: str) -> list[str]:
    return sorted(row[column] for row in df.collect())


def test_first_request_stores_and_parses_only_its_own_week(spark, tmp_path, output_dir):
    html = made_up.make_detail_page("", None)
    data_dir = write_tables(
        tmp_path / "data",
        run_windows=REQUESTS,
        ledger_rows=[
            make_ledger_row("R1"),
            make_ledger_row("R2"),
            make_ledger_row("R3", **NEXT_WEEK),
        ],
        detail_reads=[made_up.make_detail_read(1, "R1")],
        detail_pages=[
            {
                "page_id": page_id,
                "reference_number": f"R{page_id}",
                "captured_at": NOON,
                "html": html,
            }
            for page_id in (2, 3)
        ],
        terminal_events=[
            made_up.make_terminal_event("A1"),
            made_up.make_terminal_event("B1", **NEXT_WEEK),
        ],
    )
    result_df = runs.run_window_requests(spark, data_dir, output_dir, window_ids=[1])

    assert values(result_df, "reference_number") == ["R1", "R2"]
    for store in ("ledger", "events"):
        assert list_stored_weeks(output_dir, store) == {"2024-03-04"}
    assert values(
        read_latest_version(spark, f"{output_dir}/parsed_detail_pages"), "page_id"
    ) == [2]
    # The stores record their input table paths, and the fallback must not restore a deleted key.
    assert values(read_current_ledger(spark, None, output_dir), "reference_number") == [
        "R1",
        "R3",
    ]
    assert values(read_stored_events(spark, output_dir), "container_number") == [
        "A1",
        "B1",
    ]

    # Deliberately corrupt both input tables to verify that a migrated week no longer reads them.
    for name in ("ledger_rows", "terminal_events"):
        Path(data_dir, f"{name}.parquet").write_text("damaged")
    week_df = spark.createDataFrame([WEEK])
    assert values(
        read_current_ledger(spark, data_dir, output_dir, week_df), "reference_number"
    ) == ["R1"]
    assert values(
        read_current_events(spark, data_dir, output_dir, week_df), "container_number"
    ) == ["A1"]


def test_emptied_week_stays_empty_and_full_update_migrates_remaining_weeks(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        run_windows=REQUESTS,
        ledger_rows=[make_ledger_row("R1"), make_ledger_row("R2", **NEXT_WEEK)],
        ledger_calls=[make_ledger_call(1, "check", "R1")],
    )
    ledgers.process_ledger_documents(spark, data_dir, output_dir, window_ids=[1])
    assert (
        ledgers.answer_ledger_calls(spark, data_dir, output_dir).first().outcome
        == "not_cached"
    )
    assert values(
        read_current_ledger(spark, data_dir, output_dir), "reference_number"
    ) == ["R2"]
    assert has_input_fallback(spark, output_dir, "ledger") and not list_stored_weeks(
        output_dir, "ledger"
    )

    calls = [make_ledger_call(2, "add", "R3")]
    made_up.write_rows(Path(data_dir, "ledger_calls.parquet"), "ledger_calls", calls)
    ledgers.replay_ledger_calls(spark, data_dir, output_dir)
    assert not has_input_fallback(spark, output_dir, "ledger")
    assert values(read_current_ledger(spark, None, output_dir), "reference_number") == [
        "R2",
        "R3",
    ]


def test_log_compaction_skips_excluded_window_partitions(
    spark, output_dir, monkeypatch
):
    def append_to_log(log_dirs: list[str], *rows: dict) -> list[str]:
        batch_df = spark.createDataFrame(rows)
        version = logs.write_log_version(
            batch_df, output_dir, log_dirs, logs.keep_all, WINDOW
        )
        return list_version_dirs(spark, version)

    monkeypatch.setattr(logs, "LOG_FAN_IN", 2)
    initial_dirs = append_to_log(
        [], {"name": "taken in", **WEEK}, {"name": "kept", **NEXT_WEEK}
    )
    remaining_dirs = exclude_window_partitions(
        spark, initial_dirs, {("2024-03-04", "2024-03-10")}
    )
    (compacted_dir,) = append_to_log(remaining_dirs, {"name": "new", **WEEK})
    expected = [{"name": "kept", **NEXT_WEEK}, {"name": "new", **WEEK}]
    assert_rows_equal(spark.read.parquet(compacted_dir), expected)


def test_incremental_weekly_load_matches_full_load(spark, tmp_path, output_dir):
    def make_export(export_id: int, days: int, **overrides) -> dict:
        text = f"{made_up.EXPORT_HEADER}NEW{export_id},ARRIVE,11-Mar-24 12:00"
        return made_up.make_export_file(
            export_id, text, downloaded_at=NOON + timedelta(days), **overrides
        )

    unrequested_week = {name: day + timedelta(7) for name, day in NEXT_WEEK.items()}
    data_dir = write_tables(
        tmp_path / "data",
        run_windows=REQUESTS,
        terminal_events=[
            made_up.make_terminal_event(f"OLD{i}", **week)
            for i, week in enumerate([WEEK, NEXT_WEEK, unrequested_week], 1)
        ],
        export_files=[make_export(1, days=1), make_export(2, days=-1, **NEXT_WEEK)],
    )
    full_load_rows = collect_rows(exports.land_terminal_exports(spark, data_dir))
    assert sorted(row["container_number"] for row in full_load_rows) == [
        "NEW1",
        "OLD2",
        "OLD3",
    ]

    for window_id in (1, 2):
        exports.land_terminal_exports(
            spark, data_dir, output_dir, window_ids=[window_id]
        )
    exports.compact_event_store(spark, output_dir)
    assert list_stored_weeks(output_dir, "events") == {"2024-03-04", "2024-03-11"}
    assert_rows_equal(
        read_stored_events(spark, output_dir).select(*exports.RECORD_COLUMNS),
        full_load_rows,
    )

    assert_rows_equal(
        exports.land_terminal_exports(spark, data_dir, output_dir), full_load_rows
    )
    assert not has_input_fallback(spark, output_dir, "events")

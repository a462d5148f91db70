"""Tests for the event store: slot replacement, interrupted writes and idempotent reruns."""

import os
import shutil
from collections import Counter
from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from quaytally import stores
from quaytally.plans import exports
from quaytally.schemas import SLOT
from quaytally.sources import downloads
from quaytally.streaming.ingest import watch_download_folder
from tests import brute_force, made_up
from tests.brute_force import (
    assert_rows_equal,
    read_latest_version,
    get_slot_key,
    table,
)
from tests.made_up import (
    EXPORT_HEADER,
    NOON,
    WEEK,
    make_export_file,
    make_terminal_event,
    write_tables,
)

HOUR = timedelta(hours=1)


def collect_branch_containers(events_df) -> list[tuple]:
    return sorted(map(tuple, events_df.select("branch", "container_number").collect()))


def test_landing_matches_brute_force_and_is_idempotent(session_and_data, output_dir):
    spark, data_dir = session_and_data
    files = table(data_dir, "export_files")
    existing_events = brute_force.read_terminal_events(data_dir)
    expected = brute_force.build_expected_events(files, existing_events)

    assert_rows_equal(
        exports.land_terminal_exports(spark, data_dir, output_dir), expected
    )
    assert list(
        Path(output_dir).glob(
            "events/*/window_start=*/window_end=*/terminal=*/*.parquet"
        )
    )
    assert not read_latest_version(spark, f"{output_dir}/unusable_exports").isEmpty()
    assert_rows_equal(
        exports.land_terminal_exports(spark, data_dir, output_dir), expected
    )


def test_slot_is_replaced_atomically_and_only_by_newer_export(
    spark, tmp_path, output_dir, stop_during_write
):
    existing_events = [
        make_terminal_event("OLD"),
        make_terminal_event("OTHER", branch="south"),
    ]

    def land_export(export_id, records, downloaded_at, store_dir=output_dir):
        file = make_export_file(
            export_id, EXPORT_HEADER + records, downloaded_at=downloaded_at
        )
        data_dir = write_tables(
            tmp_path, terminal_events=existing_events, export_files=[file]
        )
        return collect_branch_containers(
            exports.land_terminal_exports(spark, data_dir, store_dir)
        )

    expected_after_tie = [("north", "A"), ("north", "B"), ("south", "OTHER")]
    assert land_export(1, "A\nB", NOON) == expected_after_tie
    for interrupted_table in ("events", "filed_slots"):
        with stop_during_write(interrupted_table):
            land_export(2, "LOST", NOON + HOUR)
        assert (
            collect_branch_containers(stores.read_stored_events(spark, output_dir))
            == expected_after_tie
        )
    assert land_export(3, "", NOON + 2 * HOUR) == [("south", "OTHER")]
    assert land_export(4, "LATE", NOON + HOUR) == [("south", "OTHER")]

    # After compaction, the latest version is a full snapshot of the store.
    exports.compact_event_store(spark, output_dir)
    latest_version = max(Path(output_dir, "events").iterdir()).name
    for name in ("events", "filed_slots"):
        shutil.copytree(
            Path(output_dir, name, latest_version),
            tmp_path / "kept" / name / latest_version,
        )
    assert land_export(4, "LATE", NOON + HOUR, str(tmp_path / "kept")) == [
        ("south", "OTHER")
    ]


def test_landing_above_broadcast_limit_matches_brute_force(
    spread_spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_BROADCAST_EXPORTS", 1)
    files = table(awkward_dir, "export_files")
    existing_events = brute_force.read_terminal_events(awkward_dir)
    events_df = exports.land_terminal_exports(spread_spark, awkward_dir)
    assert_rows_equal(
        events_df, brute_force.build_expected_events(files, existing_events)
    )


def test_window_with_too_many_versions_is_compacted(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_FILINGS_PER_WINDOW", 2)
    existing_events = [
        make_terminal_event("OLD"),
        make_terminal_event("QUIET", **made_up.NEXT_WEEK),
    ]
    for export_id, (branch, records) in enumerate(
        [("a", "A"), ("north", ""), ("b", "B")]
    ):
        file = make_export_file(export_id, EXPORT_HEADER + records, branch=branch)
        data_dir = write_tables(
            tmp_path, terminal_events=existing_events, export_files=[file]
        )
        events_df = exports.land_terminal_exports(spark, data_dir, output_dir)

    assert collect_branch_containers(events_df) == [
        ("a", "A"),
        ("b", "B"),
        ("north", "QUIET"),
    ]
    latest_version = stores.get_latest_events_version(spark, output_dir)
    for folders in stores.list_event_store_folders(spark, latest_version):
        assert [folder.partition("/version=")[2] for folder in folders] == [
            "00000001/window_start=2024-03-11/window_end=2024-03-17",
            "00000003",
        ]
    assert stores.filed_slots(spark, latest_version).count() == 4


def test_small_versions_are_compacted_without_rewriting_large_version(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_FILINGS_PER_WINDOW", 2)
    existing_events = [
        make_terminal_event("OLD", branch=branch) for branch in "abcdefg"
    ]
    export_specs = [
        ("a", "A", 2),
        ("b", "", 2),
        ("c", "C", 2),
        ("c", "D", 3),
        ("b", "LATE", 1),
    ]
    for export_id, (branch, records, hours) in enumerate(export_specs):
        downloaded_at = NOON + hours * HOUR
        file = make_export_file(
            export_id,
            EXPORT_HEADER + records,
            branch=branch,
            downloaded_at=downloaded_at,
        )
        data_dir = write_tables(
            tmp_path, terminal_events=existing_events, export_files=[file]
        )
        events_df = exports.land_terminal_exports(spark, data_dir, output_dir)

    unchanged = [(branch, "OLD") for branch in "defg"]
    assert collect_branch_containers(events_df) == [("a", "A"), ("c", "D"), *unchanged]
    for folders in stores.list_event_store_folders(
        spark, stores.get_latest_events_version(spark, output_dir)
    ):
        assert [folder.partition("/version=")[2] for folder in folders] == [
            "00000001",
            "00000005",
        ]


def test_shuffled_records_are_partitioned_by_slot_without_local_shuffle_read(
    spark, tmp_path, output_dir
):
    # Mimic a large store, where the replaced slots are only found to be small enough to broadcast after the shuffle.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    existing_events = [
        make_terminal_event("OLD", branch=branch) for branch in "abcdefgh"
    ]
    files = [
        make_export_file(
            export_id, EXPORT_HEADER + "NEW", branch=branch, downloaded_at=NOON + HOUR
        )
        for export_id, branch in enumerate("bcdefgh")
    ]
    for batch in ([], files):
        data_dir = write_tables(
            tmp_path, terminal_events=existing_events, export_files=batch
        )
        events_df = exports.land_terminal_exports(session, data_dir, output_dir)

    assert sorted(row.container_number for row in events_df.collect()) == [
        "NEW"
    ] * 7 + ["OLD"]
    plan = events_df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "AQEShuffleRead local" not in plan


def test_fetch_manifest_accepts_custom_url_pattern(spark, tmp_path):
    branch = {"branch": "north", "listing_url": "", "terminals": ["Quay"]}
    data_dir = write_tables(
        tmp_path, **made_up.make_single_crawl_tables(), branches=[branch]
    )
    (row,) = exports.export_fetch_manifest(
        spark, data_dir, url_pattern="gate/%s?at=%s"
    ).collect()
    assert (row.url, row.reason, row.search_from) == (
        "gate/quay?at=QUAY",
        "missing",
        "4/3/2024",
    )


def test_downloads_are_ingested_from_window_folders(spark, tmp_path, output_dir):
    documents_dir = str(tmp_path / "documents")
    folder = Path(documents_dir, "Mar 04 2024 - Mar 10 2024")
    (folder / "cache").mkdir(parents=True)
    (folder / "quay.csv").write_text(EXPORT_HEADER + "A,ARRIVE,05-Mar-24 10:00\n")
    (folder / "cache/pier.csv").write_text(
        "Event Date,Point Event,Container\n,BOOK,B\n"
    )
    (folder / "cache/rows.csv").write_text(EXPORT_HEADER + "LEDGER\n")
    (folder / "dock.csv.crdownload").write_text(EXPORT_HEADER + "UNFINISHED\n")
    folder.with_name("stray.csv").write_text(EXPORT_HEADER + "STRAY\n")

    def land_downloads():
        events_df = exports.land_download_folder(spark, documents_dir, output_dir)
        return events_df.select(*WEEK, "terminal", "container_number")

    pier_event = {**WEEK, "terminal": "pier", "container_number": "B"}
    assert_rows_equal(
        land_downloads(),
        [pier_event, {**WEEK, "terminal": "quay", "container_number": "A"}],
    )
    (folder / "quay.csv").write_text(EXPORT_HEADER)
    new_mtime = (folder / "quay.csv").stat().st_mtime + 7200
    os.utime(folder / "quay.csv", (new_mtime, new_mtime))
    assert_rows_equal(land_downloads(), [pier_event])
    assert (
        read_latest_version(spark, f"{output_dir}/stray_files")
        .first()
        .path.endswith("/stray.csv")
    )


@pytest.mark.parametrize("way", ["landed", "watched"])
def test_large_export_is_split_across_tasks_without_changing_rows(
    spark, tmp_path, monkeypatch, way
):
    monkeypatch.setattr(downloads, "RECORDS_PER_CHUNK", 400)
    # Synthetic exports covering the CSV edge cases of single-line records.
    record_templates = [
        'A{0},ARRIVE,5-Mar-24 4:07,"a,""b"" "',
        '"",BOOK',
        "",
        ' B ,,x,\\,"",more',
        "#{0}",
    ]
    lines = [record_templates[n % 5].format(n) for n in range(3000)]
    multiline_records = ['"two\nlines",LEAVE', 'C,"\r\n\n,""\n",,"and\nmore"', "D,\t"]
    header = "Container,Point Event,Event Date,Truck"
    csv_by_terminal = {
        "plain": "\n".join([header, *lines]),
        "crlf [1]": "\N{BYTE ORDER MARK}\r\n" + "\r\n".join([header, *lines, ""]),
        "turned": "\n".join(['Event Date,"Container",Point Event', *lines]),
        "long_fields": "\r\n".join(["", header, *multiline_records * 500, " ", *lines]),
        "stray_quote": "\n".join(
            [header, *lines, '5" pipe,BOOK', *multiline_records, "\tend"]
        ),
        "unusable": "\n".join(["Container", *lines]),
        "small": f"{header}\nS,LEAVE",
    }
    for i, (terminal, text) in enumerate(csv_by_terminal.items()):
        slot_path = f"branch=main/terminal={terminal}/2024-03-04_2024-03-10/2024-03-11T120000_{i}.csv"
        name = (
            f"Mar 04 2024 - Mar 10 2024/{terminal}.csv"
            if way == "landed"
            else slot_path
        )
        (tmp_path / "downloads" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "downloads" / name).write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9k")

    if way == "landed":
        events_df = exports.land_download_folder(
            session, f"{tmp_path}/downloads", large_file_bytes=99
        )
    else:
        events_df = watch_download_folder(
            session, made_up.write_tables(tmp_path), large_file_bytes=99
        )
    files = [
        made_up.make_export_file(0, csv_by_terminal[name], terminal=name, branch="main")
        for name in csv_by_terminal
    ]
    assert_rows_equal(
        events_df.drop("export_id"), brute_force.build_expected_events(files, filed=[])
    )

    def read_chunks(terminal: str):
        locations = [
            (str(path),) for path in tmp_path.rglob("*.csv") if terminal in str(path)
        ]
        return downloads.read_large_exports(
            session.createDataFrame(locations, "location STRING")
        )

    assert (
        downloads.parse_large_export_records(
            read_chunks("plain")
        ).rdd.getNumPartitions()
        > 4
    )
    assert (
        read_chunks("long_fields").count() > 10
        and read_chunks("stray_quote").count() == 1
    )


def test_revision_diff_matches_brute_force_counts(session_and_data):
    spark, data_dir = session_and_data
    columns = [*SLOT, "container_number", "point_event", "event_ts"]
    get_event_key = itemgetter(*columns)
    records = brute_force.read_terminal_events(data_dir)
    files = brute_force.get_latest_files(table(data_dir, "export_files"))
    slots = files.keys() & set(map(get_slot_key, records))
    existing_counts = Counter(
        get_event_key(row) for row in records if get_slot_key(row) in slots
    )
    new_counts = Counter(
        get_event_key(r)
        for slot in slots
        for r in brute_force.parse_export_records(files[slot])
    )
    expected = [
        {
            **dict(zip(columns, event)),
            "filed_rows": existing_counts[event],
            "new_rows": new_counts[event],
        }
        for event in existing_counts + new_counts
        if None not in event and existing_counts[event] != new_counts[event]
    ]
    assert expected
    assert_rows_equal(exports.export_revision_diff(spark, data_dir), expected)

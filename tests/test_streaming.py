"""Test that streams reach the same final state regardless of delivery order or restarts."""

import os
import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quaytally.__main__ import SESSION_SETTINGS
from quaytally.folders import list_committed_versions
from quaytally.plans.duckdb_sql import SHIPMENT_REPORT
from quaytally.plans.ledgers import delete_references
from quaytally.sources import folder_stream
from quaytally.streaming import arrivals, duckdb_sql, ingest, releases
from tests import brute_force, made_up
from tests.brute_force import (
    assert_rows_equal,
    get_ledger_key,
    read_latest_version,
    collect_rows,
    run_sql,
    table,
)

STREAMING_JOBS = {
    releases.stream_release_status: (["detail_reads"], duckdb_sql.RELEASE_STATUSES),
    releases.stream_overdue_releases: (["detail_reads"], duckdb_sql.OVERDUE_RELEASES),
    releases.stream_shipment_report: (["detail_reads"], SHIPMENT_REPORT),
    releases.stream_portal_error_rate: (
        ["detail_reads"],
        duckdb_sql.PORTAL_ERROR_RATES,
    ),
    arrivals.stream_hourly_arrivals: (["terminal_events"], duckdb_sql.HOURLY_ARRIVALS),
    arrivals.stream_arrival_matches: (
        ["terminal_events", "declaration_texts"],
        duckdb_sql.ARRIVAL_MATCHES,
    ),
    ingest.stream_ledger_ingest: (["listing_cells"], duckdb_sql.INGESTED_LEDGERS),
}


@pytest.fixture(scope="module")
def cluster_spark(spark):
    """Return a session configured with the same state store as the CLI."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    for name, value in SESSION_SETTINGS.items():
        if name.startswith("spark.sql.streaming."):
            session.conf.set(name, value)
    return session


def run_with_restart(
    spark, job, streamed_tables: list[str], source_dir: str, work_dir: Path
):
    """Run the job on half of the rows, delete its checkpoint commits, and restart with the rest."""
    data_dir = work_dir / "data"
    output_dir = work_dir / "output"
    remaining_rows = {}
    for name in made_up.TABLES:
        rows = table(source_dir, name)
        if name in streamed_tables:
            random.Random(name).shuffle(rows)
            rows, remaining_rows[name] = rows[: len(rows) // 2], rows[len(rows) // 2 :]
        made_up.write_rows(data_dir / f"{name}.parquet/first.parquet", name, rows)
    job(spark, str(data_dir), str(output_dir))

    # Simulate a crash between writing the output and committing, so the batch is replayed.
    (commit_file,) = output_dir.glob("checkpoints/*/commits/0")
    for file in commit_file.parent.iterdir():
        file.unlink()
    for name, rows in remaining_rows.items():
        made_up.write_rows(data_dir / f"{name}.parquet/second.parquet", name, rows)
        # A new file with an old mtime (e.g. restored from a backup) must still be ingested.
        os.utime(data_dir / f"{name}.parquet/second.parquet", (0, 86_400))
        made_up.write_rows(data_dir / f"{name}.parquet/third.parquet", name, [])
    return job(spark, str(data_dir), str(output_dir))


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_batch_replay_is_idempotent(cluster_spark, awkward_dir, tmp_path, job):
    streamed_tables, expected_sql = STREAMING_JOBS[job]
    result_df = run_with_restart(
        cluster_spark, job, streamed_tables, awkward_dir, tmp_path
    )
    assert_rows_equal(result_df, run_sql(awkward_dir, expected_sql))


def test_latest_export_is_retained_across_restart(cluster_spark, awkward_dir, tmp_path):
    job = ingest.stream_terminal_exports
    events_df = run_with_restart(
        cluster_spark, job, ["export_files"], awkward_dir, tmp_path
    )
    assert_rows_equal(
        events_df,
        brute_force.build_expected_events(table(awkward_dir, "export_files"), filed=[]),
    )


def test_single_file_is_streamed_in_multiple_batches(spark, sample_dir, output_dir):
    events_df = ingest.stream_terminal_exports(spark, sample_dir, output_dir)
    assert_rows_equal(
        events_df,
        brute_force.build_expected_events(table(sample_dir, "export_files"), filed=[]),
    )
    assert (
        len(list_committed_versions(spark, f"{output_dir}/events"))
        == ingest.MIN_BATCHES
    )


@pytest.mark.parametrize(
    "job", [releases.stream_release_status, arrivals.stream_hourly_arrivals]
)
def test_rows_added_to_single_file_are_ingested(
    cluster_spark, awkward_dir, tmp_path, output_dir, job
):
    (name,), expected_sql = STREAMING_JOBS[job]
    rows = table(awkward_dir, name)
    job(cluster_spark, made_up.write_tables(tmp_path, **{name: rows[::2]}), output_dir)
    result_df = job(
        cluster_spark, made_up.write_tables(tmp_path, **{name: rows}), output_dir
    )
    assert_rows_equal(result_df, run_sql(awkward_dir, expected_sql))


def test_plan_batches_caps_batch_size_and_rejects_folder_to_file_change(
    spark, tmp_path, output_dir
):
    folder = tmp_path / "old/reads.parquet"
    file = tmp_path / "reads.parquet"
    folder.mkdir(parents=True)
    max_files = ingest.MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    for path in [file, *(folder / f"{i}.parquet" for i in range(10 * max_files))]:
        path.touch()

    _, options = ingest.plan_batches(spark, str(folder), "read_id BIGINT", output_dir)
    assert options["maxFilesPerTrigger"] == max_files
    with pytest.raises(ValueError, match="was a folder"):
        ingest.plan_batches(spark, str(file), "read_id BIGINT", output_dir)


def test_live_report_is_correct_after_each_batch(cluster_spark, awkward_dir, tmp_path):
    reads = table(awkward_dir, "detail_reads")
    data_dir = tmp_path / "data"
    shutil.copytree(
        awkward_dir, data_dir, ignore=shutil.ignore_patterns("detail_reads*")
    )
    for batch_id in range(3):
        file = data_dir / f"detail_reads.parquet/{batch_id}.parquet"
        made_up.write_rows(
            file, "detail_reads", reads[130 * batch_id : 130 * (batch_id + 1)]
        )
        os.utime(file, (0, 1000 + batch_id))
    releases.stream_shipment_report(
        cluster_spark, str(data_dir), str(tmp_path / "output")
    )

    changelog, reports = (
        collect_rows(
            read_latest_version(cluster_spark, str(tmp_path / "output/live_report"))
        ),
        {},
    )
    snapshot_dir = shutil.copytree(awkward_dir, tmp_path / "seen")
    for batch_id in range(3):
        reports |= {
            get_ledger_key(row): row["report"]
            for row in changelog
            if row["batch_id"] == batch_id
        }
        processed_reads = reads[: 130 * (batch_id + 1)]
        made_up.write_rows(
            snapshot_dir / "detail_reads.parquet", "detail_reads", processed_reads
        )
        expected = {
            tuple(row.values()) for row in run_sql(str(snapshot_dir), SHIPMENT_REPORT)
        }
        assert {
            (*key, *report.values()) for key, report in reports.items() if report
        } == expected


def test_matches_are_written_once_after_interrupted_batch(
    cluster_spark, awkward_dir, output_dir, stop_during_write
):
    with stop_during_write("container_sightings"):
        arrivals.stream_arrival_matches(cluster_spark, awkward_dir, output_dir)
    matches_df = arrivals.stream_arrival_matches(cluster_spark, awkward_dir, output_dir)
    assert_rows_equal(matches_df, run_sql(awkward_dir, duckdb_sql.ARRIVAL_MATCHES))


@pytest.mark.parametrize("texts, arrived", [(20_000, 2), (2, 20_000)])
def test_skew_join_splits_hot_container_on_either_side(spark, capsys, texts, arrived):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    id_col = F.col("id")

    def make_sightings(num_rows, text_id):
        seen_at = F.lit("2024-03-11").cast("timestamp_ntz") + F.make_dt_interval(
            secs=id_col
        )
        return session.range(num_rows).withColumns(
            {
                **dict.fromkeys(
                    ["container_number", "reference_number", "terminal"], F.lit("X")
                ),
                "text_id": text_id,
                "seen_at": seen_at,
                "period": F.floor(
                    F.unix_date(seen_at.cast("date")) / arrivals.PERIOD_DAYS
                ),
            }
        )

    matches_df = arrivals.join_texts_to_arrivals(
        make_sightings(texts, id_col), make_sightings(arrived, F.lit(None))
    )
    assert len(matches_df.collect()) == 40_000
    matches_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_watch_download_folder_ingests_new_exports(
    spark, tmp_path, output_dir, stop_during_write
):
    existing_events = [
        made_up.make_terminal_event("OLD", booking="B0"),
        made_up.make_terminal_event("K", branch="far"),
    ]
    data_dir = made_up.write_tables(tmp_path, terminal_events=existing_events)
    header = "Truck,Container,Booking,Point Event,Event Date\n"

    def write_download(branch, filename, text):
        folder = (
            tmp_path / f"downloads/branch={branch}/terminal=quay/2024-03-04_2024-03-10"
        )
        folder.mkdir(parents=True, exist_ok=True)
        (folder / filename).write_text(text)
        return folder / filename

    def run_watcher():
        events_df = ingest.watch_download_folder(
            spark, data_dir, output_dir, files_per_batch=2
        )
        return set(
            events_df.select("branch", "container_number", "booking", "truck").collect()
        )

    first_file = write_download(
        "a%2Fb+c", "2024-03-11T120000.5_1.csv", header + "T1,A,B1,ARRIVE,"
    )
    partial_file = write_download(
        "south", "2024-03-11T120000_2.csv.part", header + "T2,B,,BOOK,"
    )
    write_download("south", "notes.csv", header)
    write_download("west", "2024-03-11T120000_3.csv", "Container\nC")
    unchanged_events = {("far", "K", None, None), ("a/b+c", "A", "B1", "T1")}
    assert run_watcher() == {*unchanged_events, ("north", "OLD", "B0", None)}

    first_file.write_text("Never read again")
    os.utime(partial_file.rename(partial_file.with_suffix("")), (0, 86_400))
    write_download("north", "2024-03-12T000000_4.csv", "")
    write_download("north", "2024-03-11T130000_5.csv", header + "T5,LATE,,BOOK,")
    with stop_during_write("events"):
        run_watcher()
    assert run_watcher() == {*unchanged_events, ("south", "B", None, "T2")}

    unrecognized_files, unusable_exports = (
        spark.read.parquet(
            *list_committed_versions(spark, f"{output_dir}/{name}")
        ).collect()
        for name in ("stray_files", "unusable_exports")
    )
    assert [Path(row.path).name for row in unrecognized_files] == ["notes.csv"]
    assert {row.export_id for row in unusable_exports} == {3, 4}


def test_folder_stream_emits_each_file_once_without_checkpointing_filenames(
    spark, tmp_path, stop_during_write
):
    watched_dir = tmp_path / "a folder"
    checkpoint_dir = tmp_path / "checkpoint"
    journal_dir = str(tmp_path / "journal")
    contents = {f"{'deep/' * (n % 5)}é {n}.csv": b"x" * n for n in range(14)}
    batches = []

    def write_and_journal_files(paths):
        for path in paths:
            (watched_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (watched_dir / path).write_bytes(contents[path])
            os.utime(watched_dir / path, (0, 86_400))
        listed_files = folder_stream.list_files(spark, str(watched_dir))
        folder_stream.journal_new_files(listed_files, journal_dir, files_per_piece=2)

    def run_stream(fail_at=None):
        def collect_batch(batch_df, batch_id):
            if batch_id == fail_at:
                raise InterruptedError("The job was stopped.")
            batches.append(batch_df.collect())

        files_df = folder_stream.read_journal(
            spark, str(watched_dir), journal_dir, 2, max_file_bytes=12
        )
        query = files_df.writeStream.foreachBatch(collect_batch).start(
            checkpointLocation=str(checkpoint_dir)
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    paths = list(contents)
    write_and_journal_files(paths[:9])
    with pytest.raises(Exception, match="was stopped"):
        run_stream(fail_at=1)
    with stop_during_write("listings"):
        write_and_journal_files(paths[9:])
    write_and_journal_files([])
    (watched_dir / paths[10]).unlink()
    run_stream()

    expected = {
        path: (path, len(content), content) for path, content in contents.items()
    }
    expected |= {paths[10]: (paths[10], None, None), paths[13]: (paths[13], 13, None)}
    assert sorted(row for batch in batches for row in batch) == sorted(
        expected.values()
    )
    assert max(map(len, batches)) <= 4
    assert not any(
        b".csv" in file.read_bytes()
        for file in checkpoint_dir.rglob("*")
        if file.is_file()
    )


def test_pending_rows_are_ingested_when_late_crawl_or_request_arrives(
    cluster_spark, awkward_dir, tmp_path, output_dir, stop_during_write
):
    tables = {name: table(awkward_dir, name) for name in made_up.TABLES}
    partial_tables = {
        "crawls": tables["crawls"][::2],
        "run_windows": tables["run_windows"][1:],
    }
    data_dir = made_up.write_tables(tmp_path, **tables | partial_tables)
    ledger_df = ingest.stream_ledger_ingest(cluster_spark, data_dir, output_dir)
    assert_rows_equal(ledger_df, run_sql(data_dir, duckdb_sql.INGESTED_LEDGERS))

    def build_expected_pending_rows(
        crawls: list[dict], run_windows: list[dict], **_
    ) -> list[dict]:
        window_id_by_crawl = {crawl["crawl_id"]: crawl["window_id"] for crawl in crawls}
        requested_window_ids = {request["window_id"] for request in run_windows}
        return [
            {
                **row,
                **fields,
                "waiting_for": (
                    "window" if row["crawl_id"] in window_id_by_crawl else "crawl"
                ),
            }
            for row in tables["listing_cells"]
            if (fields := brute_force.declaration(row["cells"]))
            and fields["status"] == "AG"
            if window_id_by_crawl.get(row["crawl_id"]) not in requested_window_ids
        ]

    pending_df = ingest.list_pending_rows(cluster_spark, data_dir, output_dir)
    assert_rows_equal(pending_df, build_expected_pending_rows(**partial_tables))

    made_up.write_tables(tmp_path, **tables)
    with stop_during_write("streamed_ledger_rows"):
        ingest.stream_ledger_ingest(cluster_spark, data_dir, output_dir)
    ledger_df = ingest.stream_ledger_ingest(cluster_spark, data_dir, output_dir)
    assert_rows_equal(ledger_df, run_sql(awkward_dir, duckdb_sql.INGESTED_LEDGERS))
    pending_df = ingest.list_pending_rows(cluster_spark, data_dir, output_dir)
    assert_rows_equal(pending_df, build_expected_pending_rows(**tables))


def test_batch_is_counted_once_after_failed_write(
    cluster_spark, awkward_dir, output_dir, stop_during_write
):
    with stop_during_write("hourly_arrivals"):
        arrivals.stream_hourly_arrivals(cluster_spark, awkward_dir, output_dir)
    counts_df = arrivals.stream_hourly_arrivals(cluster_spark, awkward_dir, output_dir)
    assert_rows_equal(counts_df, run_sql(awkward_dir, duckdb_sql.HOURLY_ARRIVALS))


def test_ledger_stream_reinserts_deleted_reference(spark, tmp_path, output_dir):
    first = made_up.listing_cells("R-1")
    second = made_up.listing_cells("R-2")
    remove_call = {
        "call_id": 1,
        "call_type": "remove",
        **made_up.WEEK,
        "reference_number": "R1",
    }

    def run_stream(*rows):
        data_dir = made_up.write_tables(
            tmp_path,
            **made_up.make_single_crawl_tables(),
            ledger_calls=[remove_call],
            listing_cells=made_up.make_cell_rows(*rows),
        )
        ledger_df = ingest.stream_ledger_ingest(spark, data_dir, output_dir)
        return sorted((row.reference_number, row.row_id) for row in ledger_df.collect())

    assert run_stream(first, second, ["short"], first) == [("R1", 0), ("R2", 1)]
    delete_references(spark, str(tmp_path), output_dir)
    assert run_stream(first, second, ["short"], first, second, first) == [
        ("R1", 5),
        ("R2", None),
    ]
    batch_dirs = list_committed_versions(
        spark, f"{output_dir}/unparsable_listing_rows/batch=*"
    )
    rejected_df = spark.read.parquet(*batch_dirs).select("row_id", "reject_reason")
    assert_rows_equal(rejected_df, [{"row_id": 2, "reject_reason": "short_row"}])


def test_ledger_stream_recovers_from_partial_inbox_write(spark, tmp_path, output_dir):
    cells = [
        ["short"],
        *(made_up.listing_cells(reference) for reference in ("R-1", "R-2", "R-2")),
    ]
    rows = made_up.make_cell_rows(*cells, ["short"])
    data_dir = made_up.write_tables(
        tmp_path, **made_up.make_single_crawl_tables(), listing_cells=rows
    )
    partial_file = Path(output_dir, "inbox/listing_cells.parquet/part.parquet")
    made_up.write_rows(partial_file, "listing_cells", [rows[0], rows[3], rows[4]])

    ledger_df = ingest.stream_ledger_ingest(spark, data_dir, output_dir)
    assert {row.reference_number: row.row_id for row in ledger_df.collect()} == {
        "R1": 1,
        "R2": 2,
    }
    batch_dirs = list_committed_versions(
        spark, f"{output_dir}/unparsable_listing_rows/batch=*"
    )
    assert sorted(row.row_id for row in spark.read.parquet(*batch_dirs).collect()) == [
        0,
        4,
    ]


def test_ledger_stream_ingests_late_file_with_lower_ids(spark, tmp_path, output_dir):
    rows = made_up.make_cell_rows(
        *(made_up.listing_cells(reference) for reference in ("R-1", "R-2", "R-2"))
    )
    for name in ("run_windows", "crawls", "ledger_rows"):
        made_up.write_rows(
            tmp_path / f"{name}.parquet",
            name,
            made_up.make_single_crawl_tables().get(name, []),
        )

    def write_and_ingest(filename, new_rows):
        made_up.write_rows(
            tmp_path / "listing_cells.parquet" / filename, "listing_cells", new_rows
        )
        ledger_df = ingest.stream_ledger_ingest(spark, str(tmp_path), output_dir)
        return sorted((row.reference_number, row.row_id) for row in ledger_df.collect())

    assert write_and_ingest("first.parquet", rows[2:]) == [("R2", 2)]
    assert write_and_ingest("late.parquet", rows[:2]) == [("R1", 0), ("R2", 1)]

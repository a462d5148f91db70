"""Tests for the stored report: reruns, failure recovery, refreshes and end-to-end runs."""

import re
from collections import Counter
from datetime import date, timedelta
from operator import itemgetter
from pathlib import Path

from quaytally.__main__ import main
from quaytally.folders import list_committed_versions
from quaytally.operators.containers import container_arrivals
from quaytally.plans import duckdb_sql, history, reports
from quaytally.plans.exports import land_terminal_exports
from quaytally.plans.ledgers import backfill_ledger, replay_ledger_calls
from quaytally.stores import read_current_ledger
from tests import brute_force, made_up
from tests.brute_force import (
    assert_rows_equal,
    get_ledger_key,
    read_latest_version,
    collect_rows,
    run_sql,
    table,
)


def compute_expected_rejects(data_dir: str) -> list[dict]:
    return [
        dict(
            row,
            reject_reason=reason,
            stage="container" if "container" in reason else "document",
        )
        for row in run_sql(data_dir, duckdb_sql.SHIPMENT_OUTCOMES)
        if not (reason := row["outcome"]).startswith("reported")
    ]


def write_extracted_tables(data_dir: str, target_dir: Path) -> str:
    """Extract the raw captures into the input tables of the report's SQL query."""
    events = brute_force.build_expected_events(
        table(data_dir, "export_files"), filed=[]
    )
    return made_up.write_tables(
        target_dir,
        ledger_rows=brute_force.build_expected_ledger(data_dir, stored=[]),
        detail_reads=[
            {**v, "read_id": v["page_id"]} for v in brute_force.detail_visits(data_dir)
        ],
        declaration_texts=table(data_dir, "declaration_texts"),
        terminal_events=[
            {**event, "container": event["container_number"]} for event in events
        ],
    )


def test_rerun_overwrites_report_and_records_unreported_keys(
    spark, awkward_dir, output_dir
):
    for _ in range(2):
        reports.shipment_report(spark, awkward_dir, output_dir)
    expected = run_sql(awkward_dir, duckdb_sql.SHIPMENT_REPORT)
    assert_rows_equal(read_latest_version(spark, f"{output_dir}/report"), expected)
    assert_rows_equal(
        read_latest_version(spark, f"{output_dir}/unreported_keys"),
        compute_expected_rejects(awkward_dir),
    )
    assert list(Path(output_dir).glob("report/*/window_start=*/window_end=*/*.parquet"))


def test_report_reads_upstream_job_outputs(spark, tmp_path, output_dir):
    data_dir = made_up.write_tables(
        tmp_path,
        **made_up.make_single_crawl_tables(),
        listing_cells=made_up.make_cell_rows(made_up.listing_cells("R-1")),
        detail_reads=[made_up.make_detail_read(1, "R1", release_cells=[])],
        declaration_texts=[made_up.make_declaration_text(1, "R1", "Container No A1")],
        export_files=[
            made_up.make_export_file(
                1, made_up.EXPORT_HEADER + "A1,ARRIVE,11-Mar-24 12:00"
            )
        ],
    )
    backfill_ledger(spark, data_dir, output_dir)
    land_terminal_exports(spark, data_dir, output_dir)
    (row,) = collect_rows(reports.shipment_report(spark, data_dir, output_dir))
    assert (row["container_number"], row["checked_date"]) == ("A1", made_up.NOON)
    assert reports.check_fcl_arrivals(spark, data_dir, output_dir).first().arrivals == 1
    assert (
        reports.window_funnel(spark, data_dir, output_dir).first().reported_with_arrival
        == 1
    )
    assert container_arrivals(spark, data_dir, output_dir).first().found


def test_readme_steps_report_newly_crawled_keys(
    spark, sample_dir, output_dir, monkeypatch
):
    monkeypatch.setattr("quaytally.__main__.SESSION_SETTINGS", {})
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    steps = re.search(r"# Or step by step.*?```", readme, re.DOTALL)[0]
    for job, options in re.findall(
        r"python -m quaytally (\w+) data/ output/(.*)", steps
    ):
        main([job, sample_dir, output_dir, *options.split()])

    crawled_df = read_latest_version(
        spark, f"{output_dir}/results/crawl_listing_to_ledger"
    )
    added_df = crawled_df.filter(crawled_df.added)
    reported_df = added_df.join(
        read_latest_version(spark, f"{output_dir}/finished_shipments"),
        reports.LEDGER_KEY,
    )
    assert reported_df.count() > 0.7 * added_df.count() > 0


def test_rejects_are_partitioned_by_stage(spark, awkward_dir, output_dir):
    reports.rejected_records(spark, awkward_dir, output_dir)
    expected = Counter(
        row["stage"] for row in run_sql(awkward_dir, duckdb_sql.REJECTED_RECORDS)
    )
    partition_dirs = Path(output_dir).glob("rejects/*/stage=*")
    assert {
        p.name[6:]: spark.read.parquet(str(p)).count() for p in partition_dirs
    } == expected


def test_keys_are_marked_scraped_only_after_report_commit(
    spark, awkward_dir, output_dir, stop_during_write
):
    for interrupted_table in ("finished_shipments", "ledger"):
        with stop_during_write(interrupted_table):
            reports.mark_scraped(spark, awkward_dir, output_dir)
        ledger_df = read_current_ledger(spark, awkward_dir, output_dir).drop(
            "origin", "row_id"
        )
        assert_rows_equal(ledger_df, table(awkward_dir, "ledger_rows"))

    expected = run_sql(awkward_dir, duckdb_sql.MARK_SCRAPED)
    assert_rows_equal(reports.mark_scraped(spark, awkward_dir, output_dir), expected)
    expected_on_rerun = [{**row, "newly_marked": False} for row in expected]
    assert_rows_equal(
        reports.mark_scraped(spark, awkward_dir, output_dir), expected_on_rerun
    )
    finished_df = spark.read.parquet(
        *list_committed_versions(spark, f"{output_dir}/finished_shipments")
    )
    assert_rows_equal(finished_df, run_sql(awkward_dir, duckdb_sql.SHIPMENT_REPORT))


def test_refresh_applies_inserts_updates_and_deletes_to_report(
    spark, awkward_dir, output_dir, stop_during_write
):
    with stop_during_write("report_changes"):
        reports.refresh_report_changes(spark, awkward_dir, output_dir)
    changes_df = reports.refresh_report_changes(spark, awkward_dir, output_dir)
    assert_rows_equal(
        changes_df, run_sql(awkward_dir, duckdb_sql.REFRESH_REPORT_CHANGES)
    )
    assert {row["change_kind"] for row in collect_rows(changes_df)} == {
        "insert",
        "update",
        "delete",
    }

    expected = run_sql(awkward_dir, duckdb_sql.SHIPMENT_REPORT)
    assert_rows_equal(read_latest_version(spark, f"{output_dir}/report"), expected)
    assert reports.refresh_report_changes(spark, awkward_dir, output_dir).isEmpty()
    assert_rows_equal(read_latest_version(spark, f"{output_dir}/report"), expected)


def test_refresh_recomputes_only_affected_keys_and_partitions(
    spark, tmp_path, output_dir
):
    tables = {
        "ledger_rows": [made_up.make_ledger_row(ref) for ref in ("A", "B")]
        + [made_up.make_ledger_row(ref, **made_up.NEXT_WEEK) for ref in ("C", "D")],
        "detail_reads": [
            made_up.make_detail_read(i, ref) for i, ref in enumerate("ABC", 10)
        ]
        + [made_up.make_detail_read(20, "D", release_cells=[])],
        "declaration_texts": [made_up.make_declaration_text(1, "D", "Container No X")],
    }

    def run_refresh():
        data_dir = made_up.write_tables(tmp_path, **tables)
        changes = reports.refresh_report_changes(spark, data_dir, output_dir).collect()
        report_df = read_latest_version(spark, f"{output_dir}/report")
        assert_rows_equal(report_df, run_sql(data_dir, duckdb_sql.SHIPMENT_REPORT))
        recomputed_keys = read_latest_version(
            spark, f"{output_dir}/settled_keys"
        ).collect()
        written_partitions = max(Path(output_dir, "report").iterdir()).glob(
            "window_start=*"
        )
        return (
            "".join(sorted(row.reference_number for row in recomputed_keys)),
            {row.reference_number: row.change_kind for row in changes},
            [partition.name[-2:] for partition in written_partitions],
        )

    assert run_refresh() == ("", {}, [])
    # A late-arriving read has a low ID and a timestamp that predates the last refresh.
    late_read = made_up.make_detail_read(
        1, "A", captured_at=made_up.NOON + timedelta(1), quantity="13"
    )
    tables["detail_reads"].append(late_read)
    assert run_refresh() == ("A", {"A": "update"}, ["04"])
    tables["terminal_events"] = [made_up.make_terminal_event("X", **made_up.NEXT_WEEK)]
    assert run_refresh() == ("CD", {"D": "insert"}, ["11"])
    del tables["ledger_rows"][1]
    assert run_refresh() == ("AB", {"B": "delete"}, ["04"])
    tables["detail_reads"].remove(late_read)
    assert run_refresh() == ("ACD", {"A": "update"}, ["04"])


def test_refresh_can_include_saved_pages(spark, awkward_dir, output_dir):
    reports.refresh_report_changes(spark, awkward_dir, output_dir, saved_pages=True)
    expected = collect_rows(
        reports.shipment_report(spark, awkward_dir, saved_pages=True)
    )
    assert_rows_equal(read_latest_version(spark, f"{output_dir}/report"), expected)


def test_reconcile_current_stores_resumes_after_interrupted_writes(
    session_and_data, tmp_path, output_dir, stop_during_write
):
    spark, data_dir = session_and_data
    crawled_ledger = brute_force.build_expected_ledger(
        data_dir, table(data_dir, "ledger_rows")
    )
    _, ledger = brute_force.apply_calls(crawled_ledger, table(data_dir, "ledger_calls"))
    events = brute_force.build_expected_events(
        table(data_dir, "export_files"), brute_force.read_terminal_events(data_dir)
    )
    page_reads = [
        {**v, "read_id": v["page_id"] + 2**62}
        for v in brute_force.detail_visits(data_dir)
    ]
    reference_dir = made_up.write_tables(
        tmp_path,
        ledger_rows=ledger,
        detail_reads=table(data_dir, "detail_reads") + page_reads,
        declaration_texts=table(data_dir, "declaration_texts"),
        terminal_events=[
            {**event, "container": event["container_number"]} for event in events
        ],
    )
    report = run_sql(reference_dir, duckdb_sql.SHIPMENT_REPORT)
    rejects = compute_expected_rejects(reference_dir)
    origin_by_key = {
        get_ledger_key(row): {None: "call", True: "crawl", False: "stored"}[
            row.get("added")
        ]
        for row in ledger
    }
    outcomes = [{**row, "reject_reason": None} for row in report]
    outcomes += [row | dict.fromkeys(reports.REPORT_FIELDS) for row in rejects]
    expected = [
        {**row, "origin": origin_by_key[get_ledger_key(row)]} for row in outcomes
    ]

    for interrupted_table in ("reconciliation_progress", "refused_adds", "events"):
        with stop_during_write(interrupted_table):
            reports.reconcile_current_stores(spark, data_dir, output_dir)
    assert_rows_equal(
        reports.reconcile_current_stores(spark, data_dir, output_dir), expected
    )
    assert len(list_committed_versions(spark, f"{output_dir}/ledger")) == 2
    assert_rows_equal(read_latest_version(spark, f"{output_dir}/report"), report)
    assert_rows_equal(
        read_latest_version(spark, f"{output_dir}/unreported_keys"), rejects
    )
    report_counts, reject_counts = (
        Counter(map(itemgetter(*made_up.WEEK), rows)) for rows in (report, rejects)
    )
    expected_counts = {
        (*window, report_counts[window], reject_counts[window])
        for window in report_counts + reject_counts
    }
    assert (
        set(read_latest_version(spark, f"{output_dir}/window_counts").collect())
        == expected_counts
    )


def test_archive_preserves_all_rows_and_report_for_retained_windows(
    spark, awkward_dir, output_dir, stop_during_write
):
    cutoff = date(2024, 3, 17)
    with stop_during_write("kept"):
        history.archive_expired_windows(spark, awkward_dir, output_dir, cutoff=cutoff)
    history.archive_expired_windows(spark, awkward_dir, output_dir, cutoff=cutoff)
    (counts_version_dir,) = Path(output_dir, "archive_counts").iterdir()
    archive_dir = f"{output_dir}/archives/{counts_version_dir.name}"

    for name, (schema, _) in history.ARCHIVED_TABLES.items():
        reader, columns = spark.read.schema(schema), list(table(awkward_dir, name)[0])
        archived, retained, original = (
            Counter(
                map(
                    repr,
                    reader.parquet(f"{base_dir}/{name}.parquet")
                    .select(columns)
                    .collect(),
                )
            )
            for base_dir in (
                f"{archive_dir}/archived",
                f"{archive_dir}/kept",
                awkward_dir,
            )
        )
        assert archived and retained and archived + retained == original
    full_report = run_sql(awkward_dir, duckdb_sql.SHIPMENT_REPORT)
    expected = [row for row in full_report if row["window_end"] >= cutoff]
    assert_rows_equal(reports.shipment_report(spark, f"{archive_dir}/kept"), expected)


def test_archiving_stores_retains_a_resumable_snapshot(spark, awkward_dir, output_dir):
    replay_ledger_calls(spark, awkward_dir, output_dir)
    land_terminal_exports(spark, awkward_dir, output_dir)
    report = collect_rows(reports.shipment_report(spark, awkward_dir, output_dir))

    cutoff = date(2024, 3, 17)
    history.archive_expired_windows(spark, awkward_dir, output_dir, cutoff=cutoff)
    retained_dir = f"{output_dir}/archives/version=00000001/kept"
    expected = [row for row in report if row["window_end"] >= cutoff]
    assert (
        expected
        and spark.read.parquet(f"{retained_dir}/ledger_calls.parquet").isEmpty()
    )
    assert_rows_equal(reports.shipment_report(spark, retained_dir), expected)


def test_end_to_end_run_reports_or_rejects_every_key(
    session_and_data, tmp_path, output_dir
):
    spark, data_dir = session_and_data
    extracted_dir = write_extracted_tables(data_dir, tmp_path)
    expected = run_sql(extracted_dir, duckdb_sql.SHIPMENT_REPORT)
    rejects = compute_expected_rejects(extracted_dir)
    assert expected and rejects

    assert_rows_equal(
        reports.reconcile_from_captures(spark, data_dir, output_dir), expected
    )
    run_dir = f"{output_dir}/runs/run=1"
    assert_rows_equal(read_latest_version(spark, f"{run_dir}/unreported_keys"), rejects)
    expected_ledger = expected + [row for row in rejects if row["stage"] == "container"]
    assert_rows_equal(
        read_current_ledger(spark, data_dir, run_dir).select(*reports.LEDGER_KEY),
        expected_ledger,
    )


def test_end_to_end_run_resumes_after_interruption_in_any_stage(
    spark, awkward_dir, tmp_path, output_dir, stop_during_write
):
    for interrupted_table in ("ledger", "events", "report"):
        with stop_during_write(interrupted_table):
            reports.reconcile_from_captures(spark, awkward_dir, output_dir)

    extracted_dir = write_extracted_tables(awkward_dir, tmp_path)
    report_df = reports.reconcile_from_captures(spark, awkward_dir, output_dir)
    assert_rows_equal(report_df, run_sql(extracted_dir, duckdb_sql.SHIPMENT_REPORT))
    run_dir = f"{output_dir}/runs/run=1"
    assert_rows_equal(
        read_latest_version(spark, f"{run_dir}/unreported_keys"),
        compute_expected_rejects(extracted_dir),
    )
    assert len(list_committed_versions(spark, f"{run_dir}/events")) == 1

"""Tests shared across jobs: output schemas, query plans, versioned directories and the CLI."""

import re
from configparser import ConfigParser
from pathlib import Path
from types import SimpleNamespace

import pytest

from quaytally.__main__ import discover_jobs, main
from quaytally.folders import (
    list_committed_versions,
    list_current_dirs,
    ensure_checkpoint_dir,
    reserve_next_version,
)
from quaytally.logs import append_to_log
from quaytally.operators import containers, ledger_checks, listings
from quaytally.plans import reports
from quaytally.sources import pages
from tests import made_up
from tests.brute_force import read_latest_version

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def results_on_empty_tables(side_by_side, spark, tmp_path_factory):
    empty_dir = made_up.write_tables(tmp_path_factory.mktemp("empty"))
    Path(empty_dir, "downloads").mkdir()

    def run_job(name):
        result_df = JOBS[name](spark, empty_dir)
        return result_df.dtypes, result_df.collect()

    return side_by_side(
        test_empty_tables_give_an_empty_result_with_all_columns, run_job
    )


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_an_empty_result_with_all_columns(
    results_on_empty_tables, name
):
    expected_schemas = ConfigParser()
    expected_schemas.read(Path(__file__).with_name("result_columns.ini"))
    columns = [
        tuple(column.split()) for column in expected_schemas["columns"][name].split(",")
    ]
    assert results_on_empty_tables[name].result() == (columns, [])


@pytest.mark.parametrize(
    "job, scans, shuffles",
    [(reports.check_fcl_arrivals, 4, 6), (reports.explain_missing_arrivals, 3, 8)],
)
def test_reports_scan_each_table_once(
    spread_spark, sample_dir, capsys, job, scans, shuffles
):
    plan = capture_query_plan(job(spread_spark, sample_dir), capsys)
    plan_nodes = re.findall(r"\(\d+\) (Scan parquet|Exchange)", plan)
    assert (plan_nodes.count("Scan parquet"), plan_nodes.count("Exchange")) == (
        scans,
        shuffles,
    )


def test_scans_use_column_pruning_and_predicate_pushdown(
    spread_spark, sample_dir, capsys
):
    plan = capture_query_plan(reports.window_funnel(spread_spark, sample_dir), capsys)
    assert re.search(r"PushedFilters: .*point_event,ARRIVE", plan)
    assert not re.search(r"ReadSchema: .*(consignee|waybill|booking|branch)", plan)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        pages.extract_listing_rows,
        pages.extract_detail_pages,
        listings.listing_page_health,
        listings.crawl_resume_points,
    ],
)
def test_each_page_is_parsed_once(spark, sample_dir, capsys, job):
    assert (
        len(
            re.findall(
                r"\(\d+\) ArrowEvalPython",
                capture_query_plan(job(spark, sample_dir), capsys),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.check_fcl_arrivals,
        containers.arrivals_across_windows,
        containers.container_arrivals,
        listings.crawl_cutoff,
        ledger_checks.ledger_lookups,
    ],
)
def test_adaptive_execution_splits_skewed_join_key(spread_spark, tmp_path, capsys, job):
    row_ids = range(6000)
    check_call = {"call_type": "check", **made_up.WEEK, "reference_number": "R1"}
    tables = {
        **made_up.make_single_crawl_tables(),
        "listing_cells": made_up.make_cell_rows(
            *(made_up.listing_cells() for _ in row_ids)
        ),
        "ledger_rows": [made_up.make_ledger_row(f"R{n}") for n in row_ids],
        "ledger_calls": [{"call_id": n, **check_call} for n in row_ids],
        "detail_reads": [
            made_up.make_detail_read(n, f"R{n}", release_cells=[]) for n in row_ids
        ],
        "declaration_texts": [
            made_up.make_declaration_text(n, f"R{n}", "Container No X") for n in row_ids
        ],
        "terminal_events": [
            made_up.make_terminal_event("X", f"6-Mar-24 {n % 23}:{n % 59}")
            for n in row_ids
        ],
    }
    # AQE splits a skewed partition by map task, so each table needs several input files.
    for name, rows in tables.items():
        for part in range(4):
            made_up.write_rows(
                tmp_path / f"{name}.parquet/{part}.parquet", name, rows[part::4]
            )
    session = spread_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )

    result_df = job(session, str(tmp_path))
    assert len(result_df.collect()) == len(row_ids)
    assert "skew=true" in capture_query_plan(result_df, capsys)


def test_uncommitted_versions_are_ignored_and_their_numbers_not_reused(
    spark, output_dir
):
    assert list_committed_versions(spark, output_dir) == []
    spark.range(1).write.parquet(reserve_next_version(spark, output_dir))
    Path(reserve_next_version(spark, output_dir), "_temporary").mkdir(parents=True)
    assert list_committed_versions(spark, output_dir) == [
        f"file:{output_dir}/version=00000001"
    ]
    assert reserve_next_version(spark, output_dir) == f"{output_dir}/version=00000003"


def test_log_is_compacted_automatically_without_data_loss(
    spark, output_dir, stop_during_write
):
    def append_batch(start_id):
        append_to_log(
            spark.range(start_id, start_id + 2),
            output_dir,
            fold=lambda df: df.distinct(),
        )

    for start_id in range(17):
        append_batch(start_id)
    with stop_during_write("output"):
        append_batch(99)
    folders = list_current_dirs(spark, output_dir)
    assert [folder[-2:] for folder in folders] == ["08", "16", "17"]
    ids = sorted(row.id for row in spark.read.parquet(*folders).collect())
    assert ids == sorted([*range(18), 8, 16])


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_runs_job_with_options(spark, sample_dir, output_dir, monkeypatch):
    monkeypatch.setattr("quaytally.__main__.SESSION_SETTINGS", {})
    main(["top_waiting_consignees", sample_dir, output_dir, "--places", "2"])
    result_df = read_latest_version(
        spark, f"{output_dir}/results/top_waiting_consignees"
    )
    assert {row.place for row in result_df.collect()} == {1, 2}


def test_cli_accepts_list_of_window_ids(spark, awkward_dir, output_dir, monkeypatch):
    monkeypatch.setattr("quaytally.__main__.SESSION_SETTINGS", {})
    main(["container_arrivals", awkward_dir, output_dir, "--window-ids", "0", "3"])
    result_df = read_latest_version(spark, f"{output_dir}/results/container_arrivals")
    assert {row.window_start.day for row in result_df.collect()} == {4, 11}
    with pytest.raises(ValueError, match=r"not known: \[99\]"):
        main(["run_window_requests", awkward_dir, output_dir, "--window-ids", "99"])

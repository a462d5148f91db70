"""Test consecutive runs on shared stores against a sequential reference implementation."""

import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise
from operator import itemgetter
from pathlib import Path
from threading import Barrier

from quaytally.operators import containers, listings
from quaytally.operators import duckdb_sql as operators_sql
from quaytally.plans import duckdb_sql, runs
from quaytally.plans.reports import REPORT_FIELDS
from quaytally.stores import read_current_events, read_current_ledger, collect_windows
from tests import brute_force, made_up
from tests.brute_force import (
    assert_rows_equal,
    get_ledger_key,
    read_latest_version,
    collect_rows,
    run_sql,
    table,
)
from tests.made_up import make_ledger_row, write_tables

get_window_key = itemgetter("window_start", "window_end")
DOCUMENT_REJECT_REASONS = {"missing_page", "already_scraped", *runs.FINAL_REASONS}


def read_distinct_ledger_rows(spark, data_dir, output_dir):
    return (
        read_current_ledger(spark, data_dir, output_dir)
        .drop("origin", "row_id")
        .distinct()
    )


def write_captures_before(
    data_dir: str, target_dir: Path, events: list[dict], cutoff=datetime.max
) -> str:
    """Write the visits, texts and events before `cutoff` as input tables for the report query."""
    visits = [
        (r["captured_at"], 0, r["read_id"], r) for r in table(data_dir, "detail_reads")
    ]
    visits += [
        (p["captured_at"], 1, p["page_id"], p)
        for p in brute_force.detail_visits(data_dir)
    ]
    ranked_visits = enumerate(
        visit for *_, visit in sorted(visits, key=itemgetter(0, 1, 2))
    )
    texts = table(data_dir, "declaration_texts")
    return write_tables(
        target_dir,
        detail_reads=[
            {**v, "read_id": rank}
            for rank, v in ranked_visits
            if v["captured_at"] < cutoff
        ],
        declaration_texts=[text for text in texts if text["captured_at"] < cutoff],
        terminal_events=[
            {**event, "container": event["container_number"]}
            for event in events
            if event["downloaded_at"] < cutoff
        ],
    )


def compute_expected_outcomes(captures_dir: str, ledger: list[dict]) -> list[dict]:
    """Return each ledger row with its report fields, or its `reject_reason` if rejected."""
    made_up.write_rows(Path(captures_dir, "ledger_rows.parquet"), "ledger_rows", ledger)
    outcomes = run_sql(captures_dir, duckdb_sql.SHIPMENT_OUTCOMES)
    report_by_key = {
        get_ledger_key(row): row
        for row in run_sql(captures_dir, duckdb_sql.SHIPMENT_REPORT)
    }
    return [
        (
            {**report_by_key[get_ledger_key(row)], "reject_reason": None}
            if get_ledger_key(row) in report_by_key
            else {
                **row,
                **dict.fromkeys(REPORT_FIELDS),
                "reject_reason": row["outcome"],
            }
        )
        for row in outcomes
    ]


def compute_expected_requests(
    data_dir: str, work_dir: Path
) -> tuple[list[dict], list[dict]]:
    files = table(data_dir, "export_files")
    stored_events = brute_force.read_terminal_events(data_dir)
    captures_dir = write_captures_before(
        data_dir, work_dir, brute_force.build_expected_events(files, stored_events)
    )
    ledger = {get_ledger_key(row): row for row in table(data_dir, "ledger_rows")}
    rows_by_crawl = defaultdict(list)
    page_rows = brute_force.listing_rows(data_dir)
    cell_rows = table(data_dir, "listing_cells")
    for is_cell_row, rows, id_column in [
        (False, page_rows, "page_id"),
        (True, cell_rows, "row_id"),
    ]:
        for row in rows:
            if (fields := brute_force.declaration(row["cells"])) and fields[
                "status"
            ] == "AG":
                sort_key = row["captured_at"], is_cell_row, row[id_column], row["seq"]
                rows_by_crawl[row["crawl_id"]].append(
                    {**fields, "seq": row["seq"], "order": sort_key}
                )

    expected, crawls = [], table(data_dir, "crawls")
    for request in sorted(table(data_dir, "run_windows"), key=itemgetter("window_id")):
        start, end = get_window_key(request)
        if not (start and end) or (end - start).days > 7:
            reason = "too_long" if start and end else "missing_bound"
            null_fields = dict.fromkeys(["reference_number", "added", *REPORT_FIELDS])
            expected.append({**request, **null_fields, "reject_reason": reason})
            continue
        candidates, existing_keys = [], set(ledger)
        for crawl in (c for c in crawls if c["window_id"] == request["window_id"]):
            rows = rows_by_crawl[crawl["crawl_id"]]
            stop_seq = min(
                (row["seq"] for row in rows if row["creation_date"] < start),
                default=10**9,
            )
            candidates += [
                row
                for row in rows
                if row["seq"] < stop_seq and row["creation_date"] <= end
            ]
        for row in sorted(candidates, key=itemgetter("order")):
            row = {**row, **request, "scraped": False}
            ledger.setdefault(get_ledger_key(row), row)
        window_rows = [
            row for row in ledger.values() if get_window_key(row) == (start, end)
        ]
        for row in (
            compute_expected_outcomes(captures_dir, window_rows) if window_rows else []
        ):
            expected.append(
                {**row, **request, "added": get_ledger_key(row) not in existing_keys}
            )
            if row["reject_reason"] in DOCUMENT_REJECT_REASONS:
                del ledger[get_ledger_key(row)]
    return expected, list(ledger.values())


def compute_expected_runs(data_dir: str, work_dir: Path, cutoffs: list[datetime]):
    ledger = list(
        {get_ledger_key(row): row for row in table(data_dir, "ledger_rows")}.values()
    )
    calls = table(data_dir, "ledger_calls")
    events = brute_force.read_terminal_events(data_dir)
    expected = []
    for run_no, (prev_cutoff, cutoff) in enumerate(
        pairwise([datetime.min, *cutoffs, datetime.max]), 1
    ):
        new_calls = [
            call for call in calls if prev_cutoff <= call["called_at"] < cutoff
        ]
        rows_by_key = {
            get_ledger_key(row): row
            for row in brute_force.apply_calls(ledger, new_calls)[1]
        }
        captures_dir = write_captures_before(data_dir, work_dir, events, cutoff)
        for row in compute_expected_outcomes(
            captures_dir, [row for row in rows_by_key.values() if not row["scraped"]]
        ):
            expected.append({**row, "run_no": run_no})
            if not row["reject_reason"]:
                rows_by_key[get_ledger_key(row)]["scraped"] = True
            elif row["reject_reason"] in runs.FINAL_REASONS:
                del rows_by_key[get_ledger_key(row)]
        ledger = list(rows_by_key.values())
    return expected, ledger


def test_window_requests_match_sequential_reference(
    spark, sample_dir, tmp_path, output_dir
):
    expected, expected_ledger = compute_expected_requests(
        sample_dir, tmp_path / "by_hand"
    )
    assert_rows_equal(runs.run_window_requests(spark, sample_dir, output_dir), expected)
    assert_rows_equal(
        read_distinct_ledger_rows(spark, sample_dir, output_dir), expected_ledger
    )


def test_window_requests_run_separately_and_resume_after_interruption(
    spread_spark, awkward_dir, tmp_path, output_dir, stop_during_write
):
    expected, expected_ledger = compute_expected_requests(
        awkward_dir, tmp_path / "by_hand"
    )
    assert any(row["added"] for row in expected if row["window_id"] == 1)

    def run_requests(*window_ids):
        return runs.run_window_requests(
            spread_spark, awkward_dir, output_dir, window_ids=window_ids
        )

    assert_rows_equal(
        run_requests(6, 8), [row for row in expected if row["window_id"] in (6, 8)]
    )
    assert [path.name for path in Path(output_dir).iterdir()] == ["refused_requests"]
    assert_rows_equal(
        run_requests(0), [row for row in expected if row["window_id"] == 0]
    )
    with stop_during_write("ledger"):
        run_requests()
    assert_rows_equal(run_requests(), expected)
    assert_rows_equal(
        read_distinct_ledger_rows(spread_spark, awkward_dir, output_dir),
        expected_ledger,
    )
    assert list(
        Path(output_dir).glob("request_outcomes/*/window_id=2/fate=reported/*.parquet")
    )


def test_request_inputs_are_prepared_concurrently(
    spark, tmp_path, output_dir, monkeypatch
):
    step_names = [
        "land_terminal_exports",
        "_first_sightings",
        "current_documents",
        "current_containers",
    ]
    barrier = Barrier(len(step_names), timeout=30)

    def wrap_with_barrier(step):
        def wrapper(*args, **kwargs):
            barrier.wait()
            return step(*args, **kwargs)

        return wrapper

    for name in step_names:
        monkeypatch.setattr(runs, name, wrap_with_barrier(getattr(runs, name)))
    cells = made_up.make_cell_rows(made_up.listing_cells("R-3"))
    data_dir = write_tables(
        tmp_path, **made_up.make_single_crawl_tables(), listing_cells=cells
    )
    (row,) = runs.run_window_requests(spark, data_dir, output_dir).collect()
    assert (row.reference_number, row.added, row.reject_reason) == (
        "R3",
        True,
        "missing_page",
    )


def test_incremental_runs_match_sequential_reference(
    spark, sample_dir, tmp_path, output_dir
):
    cutoffs = [datetime(2024, 2, 1), datetime(2024, 3, 15)]
    expected, expected_ledger = compute_expected_runs(
        sample_dir, tmp_path / "by_hand", cutoffs
    )
    assert_rows_equal(
        runs.reconcile_incrementally(spark, sample_dir, output_dir), expected
    )
    assert_rows_equal(
        read_distinct_ledger_rows(spark, sample_dir, output_dir), expected_ledger
    )

    # Each page is parsed exactly once, by the first run that includes it.
    parsed_df = read_latest_version(spark, f"{output_dir}/parsed_detail_pages")
    assert_rows_equal(parsed_df.select("page_id"), table(sample_dir, "detail_pages"))


def test_incremental_runs_resume_after_interruption_and_are_idempotent(
    spread_spark, awkward_dir, tmp_path, output_dir, stop_during_write
):
    spark = spread_spark
    cutoffs = [datetime(2024, 3, 12)]
    expected, expected_ledger = compute_expected_runs(
        awkward_dir, tmp_path / "by_hand", cutoffs
    )
    reported_rows = [row for row in expected if not row["reject_reason"]]

    runs.reconcile_up_to(spark, awkward_dir, output_dir, cutoff=cutoffs[0])
    with stop_during_write("ledger"):
        runs.reconcile_incrementally(spark, awkward_dir, output_dir, cutoffs=cutoffs)
    first_run_rows = [row for row in reported_rows if row["run_no"] == 1]
    assert_rows_equal(
        runs.read_cumulative_report(spark, awkward_dir, output_dir), first_run_rows
    )
    resumed_df = runs.reconcile_incrementally(
        spark, awkward_dir, output_dir, cutoffs=cutoffs
    )
    assert_rows_equal(resumed_df, expected)

    rerun_rows = collect_rows(runs.reconcile_up_to(spark, awkward_dir, output_dir))
    assert all(row["reject_reason"] for row in rerun_rows)
    assert_rows_equal(
        runs.read_cumulative_report(spark, awkward_dir, output_dir), reported_rows
    )
    assert_rows_equal(
        read_distinct_ledger_rows(spark, awkward_dir, output_dir), expected_ledger
    )


def test_consecutive_runs_scan_events_once_and_prior_calls_once_per_run(
    spread_spark, tmp_path, output_dir, capsys, monkeypatch
):
    cutoff = datetime(2024, 3, 12)
    after_cutoff = datetime(2024, 3, 20)
    refs = ["EARLY", "LATE", "UNDATED", "ADDED"]
    next_week = made_up.NEXT_WEEK
    data_dir = write_tables(
        tmp_path,
        ledger_rows=[
            make_ledger_row(ref) for ref in ["EARLY", "EARLY", "LATE", "UNDATED"]
        ],
        ledger_calls=[
            made_up.make_ledger_call(1, "check", "EARLY"),
            *[
                made_up.make_ledger_call(
                    2, "add", "ADDED", called_at=after_cutoff, **next_week
                )
            ]
            * 2,
            made_up.make_ledger_call(
                3, "add", "BLANK", called_at=after_cutoff, declaration=None
            ),
        ],
        detail_reads=[
            made_up.make_detail_read(i, ref, release_cells=[])
            for i, ref in enumerate(refs)
        ],
        declaration_texts=[
            made_up.make_declaration_text(i, ref, f"Container No {ref}")
            for i, ref in enumerate(refs)
        ],
        terminal_events=[
            *[made_up.make_terminal_event("EARLY")] * 2,
            made_up.make_terminal_event("LATE", downloaded_at=after_cutoff),
            made_up.make_terminal_event("LATE", None),
            made_up.make_terminal_event("UNDATED", downloaded_at=None),
            made_up.make_terminal_event("ADDED", **next_week),
            made_up.make_terminal_event(None),
        ],
    )
    df_class = type(spread_spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )

    result_df = runs.reconcile_incrementally(
        spread_spark, data_dir, output_dir, cutoffs=[cutoff]
    )
    assert sorted(
        map(tuple, result_df["run_no", "reference_number", "reject_reason"].collect())
    ) == [
        (1, "EARLY", None),
        (1, "LATE", "container_not_found"),
        (1, "UNDATED", "container_not_found"),
        (2, "ADDED", None),
        (2, "LATE", None),
        (2, "UNDATED", None),
    ]
    scanned_tables = re.findall(
        r"FileScan .*/(terminal_events|call_answers)\b", capsys.readouterr().out
    )
    assert scanned_tables == ["terminal_events", "call_answers"]


def test_arrivals_cache_loads_windows_absent_from_ledger_calls(spark, tmp_path):
    event_rows = [
        made_up.make_terminal_event("A"),
        made_up.make_terminal_event("B", **made_up.NEXT_WEEK),
    ]
    data_dir = write_tables(tmp_path, terminal_events=event_rows)
    events_df = read_current_events(spark, data_dir, None)
    empty_calls_df = spark.read.parquet(f"{data_dir}/ledger_calls.parquet")
    all_windows = collect_windows(events_df)
    cache = runs.ArrivalsCache()

    arrival_dfs = [
        cache.covering(windows, events_df, empty_calls_df)
        for windows in (set(), {min(all_windows)}, all_windows)
    ]
    assert [df.count() for df in arrival_dfs] == [0, 1, 2]
    assert (
        cache.covering({max(all_windows)}, events_df, empty_calls_df) is arrival_dfs[-1]
    )


def compute_expected_allocations(data_dir: str) -> list[dict]:
    documents = run_sql(data_dir, operators_sql.CLASSIFY_DOCUMENTS)
    fcl_refs = {
        row["reference_number"] for row in documents if row["container_type"] == "FCL"
    }
    counts = run_sql(data_dir, operators_sql.DECLARED_CONTAINER_COUNTS)
    containers_by_ref = {
        row["reference_number"]: row["containers"] or [] for row in counts
    }
    arrivals_by_container = defaultdict(set)
    for event in run_sql(data_dir, operators_sql.PARSE_TERMINAL_EVENTS):
        if event["is_arrival"]:
            arrivals_by_container[event["container_number"]].add(
                (event["event_ts"], event["terminal"])
            )

    rows, unclaimed = [], {
        container: set(arrivals)
        for container, arrivals in arrivals_by_container.items()
    }
    declarations = run_sql(data_dir, operators_sql.CONSOLIDATE_LEDGERS)
    for day, ref in sorted(
        map(itemgetter("creation_date", "reference_number"), declarations)
    ):
        for container in containers_by_ref[ref] if ref in fcl_refs else []:
            candidates = {
                a
                for a in arrivals_by_container[container]
                if 0 <= (a[0].date() - day).days < 14
            }
            allocated = min(
                candidates & unclaimed.get(container, set()), default=(None, None)
            )
            unclaimed.get(container, set()).discard(allocated)
            outcome = (
                "matched"
                if allocated[0]
                else "contested" if candidates else "no_arrival"
            )
            rows.append((container, ref, day, *allocated, outcome))
    rows += [
        (container, None, None, *a, "unclaimed")
        for container in unclaimed
        for a in unclaimed[container]
    ]
    columns = "container_number reference_number creation_date event_ts terminal outcome".split()
    return [dict(zip(columns, row)) for row in rows]


def test_allocations_match_sequential_reference(session_and_data):
    spark, data_dir = session_and_data
    assert_rows_equal(
        containers.allocate_arrivals(spark, data_dir),
        compute_expected_allocations(data_dir),
    )


def test_allocation_handles_one_container_spanning_many_tasks(spread_spark, tmp_path):
    rng, ids = random.Random(3), range(900)
    creation_dates = [
        date(2024, 1, 1) + timedelta(int(rng.triangular(0, 90, 30))) for _ in ids
    ]
    arrival_times = [
        datetime(2024, 1, 1) + timedelta(hours=rng.randrange(24 * 95)) for _ in ids
    ]
    data_dir = write_tables(
        tmp_path,
        ledger_rows=[
            make_ledger_row(f"R{i}", creation_date=creation_dates[i]) for i in ids
        ],
        detail_reads=[made_up.make_detail_read(i, f"R{i}") for i in ids],
        declaration_texts=[
            made_up.make_declaration_text(i, f"R{i}", "Container No TBAU0000000")
            for i in ids
        ],
        terminal_events=[
            made_up.make_terminal_event("TBAU0000000", f"{ts:%d-%b-%y %H:%M}")
            for ts in arrival_times
        ],
    )
    expected = compute_expected_allocations(data_dir)
    assert {row["outcome"] for row in expected} == {"matched", "contested", "unclaimed"}
    assert_rows_equal(containers.allocate_arrivals(spread_spark, data_dir), expected)


def test_planned_crawls_match_day_by_day_reference(session_and_data, output_dir):
    spark, data_dir = session_and_data

    def get_window_days(window: dict) -> set[date]:
        start, end = get_window_key(window)
        day_count = (end - start).days + 1 if start and end else 0
        return {start + timedelta(i) for i in range(day_count)}

    today = max(crawl["started_at"] for crawl in table(data_dir, "crawls")).date()
    requests = table(data_dir, "run_windows")
    due_days = {
        day for request in requests for day in get_window_days(request) if day < today
    }
    unfinished_ids = {
        row.crawl_id for row in listings.crawl_resume_points(spark, data_dir).collect()
    }
    covered = {
        (crawl["branch"], day)
        for crawl in brute_force.read_valid_crawls(data_dir)
        for day in get_window_days(crawl)
        if crawl["crawl_id"] not in unfinished_ids and day < crawl["started_at"].date()
    }
    expected = []
    for branch in table(data_dir, "branches"):
        windows = []
        for day in sorted(
            day for day in due_days if (branch["branch"], day) not in covered
        ):
            if windows and len(windows[-1]) < 8 and (day - windows[-1][-1]).days == 1:
                windows[-1].append(day)
            else:
                windows.append([day])
        expected += [
            {
                **branch,
                "window_start": days[0],
                "window_end": days[-1],
                "day_count": len(days),
                "folder_name": f"{days[0]:%b %d %Y} - {days[-1]:%b %d %Y}",
                "first_url": branch["listing_url"] + "0",
            }
            for days in windows
        ]
    assert covered and expected
    assert_rows_equal(
        listings.plan_listing_crawls(spark, data_dir, output_dir), expected
    )
    assert_rows_equal(
        read_latest_version(spark, f"{output_dir}/planned_crawls"), expected
    )

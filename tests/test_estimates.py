"""Test that approximate results stay within their error bounds relative to the exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quaytally.operators import duckdb_sql, estimates
from tests.brute_force import (
    read_terminal_events,
    get_ledger_key,
    read_latest_version,
    collect_rows,
    run_sql,
    table,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_containers(spark, data_dir, output_dir):
    weekly_containers = defaultdict(list)
    for row in read_terminal_events(data_dir):
        if row["container"] is not None and row["event_ts"]:
            week_start = row["event_ts"].date() - timedelta(row["event_ts"].weekday())
            weekly_containers[row["terminal"], week_start].append(row["container"])

    result_df = estimates.approx_distinct_containers(spark, data_dir, output_dir)
    actual = result_df.orderBy("week_start").collect()
    assert len(actual) == len(weekly_containers)
    seen_containers = defaultdict(set)
    for row in actual:
        containers = weekly_containers[row.terminal, row.week_start]
        seen_containers[row.terminal].update(containers)
        assert row.event_rows == len(containers)
        assert row.containers == pytest.approx(len(set(containers)), rel=0.05, abs=2)
        assert row.containers_to_date == pytest.approx(
            len(seen_containers[row.terminal]), rel=0.05, abs=2
        )

    sketches_df = read_latest_version(spark, f"{output_dir}/container_sketches")
    (merged_estimate,) = sketches_df.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).first()
    assert merged_estimate == pytest.approx(
        len(set().union(*seen_containers.values())), rel=0.05, abs=2
    )


def test_lag_quantiles(spark, data_dir):
    lags_by_group = defaultdict(list)
    for row in run_sql(data_dir, duckdb_sql.ARRIVALS_ACROSS_WINDOWS):
        if row["arrived_at"]:
            lags_by_group[row["terminal"], row["creation_date"].replace(day=1)].append(
                row["lag_minutes"]
            )

    actual = estimates.approx_arrival_lag_quantiles(spark, data_dir).collect()
    assert len(actual) == len(lags_by_group)
    for row in actual:
        lags = lags_by_group[row.terminal, row.month_start]
        assert row.shipments == len(lags)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in lags
            assert sum(lag <= estimate for lag in lags) >= (quantile - 0.005) * len(
                lags
            )
            assert sum(lag < estimate for lag in lags) <= (quantile + 0.005) * len(lags)


def test_frequent_containers(spark, data_dir):
    records = [
        row
        for row in table(data_dir, "terminal_events")
        if row["container"] is not None
    ]
    totals = Counter(row["terminal"] for row in records)
    counts = Counter((row["terminal"], row["container"]) for row in records)

    result_df = estimates.approx_frequent_containers(spark, data_dir)
    actual = {row[:2]: row for row in result_df.collect()}
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.002 * totals[key[0]]
    }
    for key, row in actual.items():
        assert row.terminal_rows == totals[row.terminal]
        assert (
            abs(row.estimated_rows - counts[key])
            <= 0.001 * row.terminal_rows
            <= counts[key]
        )


def test_ledger_membership(spark, data_dir, output_dir):
    ledger_keys = set(map(get_ledger_key, table(data_dir, "ledger_rows")))
    check_ids = {
        c["call_id"]
        for c in table(data_dir, "ledger_calls")
        if c["call_type"] == "check"
    }

    actual = collect_rows(
        estimates.approx_ledger_membership(spark, data_dir, output_dir)
    )
    assert sorted(row["call_id"] for row in actual) == sorted(check_ids)
    assert all(
        row["maybe_cached"] for row in actual if get_ledger_key(row) in ledger_keys
    )
    absent_key_results = {
        get_ledger_key(r): r["maybe_cached"]
        for r in actual
        if get_ledger_key(r) not in ledger_keys
    }
    assert sum(absent_key_results.values()) <= 0.02 * len(absent_key_results) + 3

    filter_bytes = sum(
        file.stat().st_size
        for file in Path(output_dir).glob("ledger_filter/*/*.parquet")
    )
    assert (
        0
        < filter_bytes
        <= 4 * len(ledger_keys) + 4096 * len({key[:2] for key in ledger_keys})
    )

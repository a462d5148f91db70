"""Tests that the models beat their baselines on held-out data without data leakage."""

import math
from datetime import date, timedelta
from statistics import mean, median

import pandas as pd
import pytest

from quaytally.operators import duckdb_sql, predictions
from tests.brute_force import (
    assert_rows_equal,
    read_terminal_events,
    read_latest_version,
    collect_rows,
    run_sql,
    table,
)
from tests.made_up import (
    make_detail_read,
    make_ledger_row,
    make_terminal_event,
    write_tables,
)

FIRST_PREDICTED_DAY = date(2024, 3, 4)
FIRST_FORECAST_DAY = date(2024, 3, 18)


def apply_saved_model(spark, data_dir: str, model_dir: str) -> pd.DataFrame:
    model_df = read_latest_version(spark, model_dir)
    feature_names = list({row.trait for row in model_df.collect()} - {"base"})
    ledger_df = spark.read.parquet(f"{data_dir}/ledger_rows.parquet")
    scored_df = predictions.apply_additive_model(
        predictions.build_declaration_features(ledger_df), model_df, feature_names
    )
    return pd.DataFrame(
        collect_rows(scored_df.select("reference_number", "prediction"))
    )


def test_unreleased_model_meets_auc_threshold(spark, large_dir, output_dir):
    labels = {
        row["reference_number"]: int(row["release_status"] != "Released")
        for row in run_sql(large_dir, duckdb_sql.CLASSIFY_DOCUMENTS)
        if not row["reject_reason"]
    }
    expected = [
        {**row, "label": labels.get(row["reference_number"])}
        for row in run_sql(large_dir, duckdb_sql.CONSOLIDATE_LEDGERS)
        if row["creation_date"] >= FIRST_PREDICTED_DAY
    ]
    result_df = predictions.predict_unreleased(spark, large_dir, output_dir)
    assert_rows_equal(result_df.drop("probability"), expected)

    result_pdf = pd.DataFrame(collect_rows(result_df))
    assert result_pdf.probability.between(0, 1).all()
    holdout_pdf = result_pdf.dropna()
    positive_ranks = holdout_pdf.probability.rank()[holdout_pdf.label == 1]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(holdout_pdf) - len(positive_ranks)
    )
    assert auc >= 0.63
    metrics = read_latest_version(spark, f"{output_dir}/unreleased_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.002)
    rescored_pdf = apply_saved_model(
        spark, large_dir, f"{output_dir}/unreleased_model"
    ).merge(result_pdf)
    assert list(rescored_pdf.prediction.clip(0.01, 0.99)) == pytest.approx(
        list(rescored_pdf.probability)
    )


def test_arrival_lag_model_beats_median_baseline(spark, large_dir, output_dir):
    shipments = run_sql(large_dir, duckdb_sql.ARRIVALS_ACROSS_WINDOWS)
    training_lags = [
        row["lag_minutes"]
        for row in shipments
        if row["creation_date"] < FIRST_PREDICTED_DAY
    ]
    holdout_rows = [
        row for row in shipments if row["creation_date"] >= FIRST_PREDICTED_DAY
    ]
    result_df = predictions.predict_arrival_lag(spark, large_dir, output_dir)
    assert_rows_equal(result_df.drop("predicted_minutes"), holdout_rows)

    result_pdf = pd.DataFrame(collect_rows(result_df))
    assert result_pdf.predicted_minutes.between(0, 20_160).all()
    mae = (result_pdf.lag_minutes - result_pdf.predicted_minutes).abs().mean()
    baseline = median(lag for lag in training_lags if lag is not None)
    baseline_mae = (result_pdf.lag_minutes - baseline).abs().mean()
    assert mae <= 0.9 * baseline_mae
    metrics = read_latest_version(spark, f"{output_dir}/arrival_lag_quality").first()
    assert metrics[1:] == pytest.approx((mae, baseline_mae), rel=0.001)
    rescored_pdf = apply_saved_model(
        spark, large_dir, f"{output_dir}/arrival_lag_model"
    ).merge(result_pdf)
    assert list(map(math.expm1, rescored_pdf.prediction)) == pytest.approx(
        list(rescored_pdf.predicted_minutes)
    )


def test_forecast_beats_four_week_mean_baseline(spark, large_dir, output_dir):
    daily_arrivals = run_sql(large_dir, duckdb_sql.TERMINAL_DAILY_ARRIVALS)
    counts = {
        (row["terminal"], row["arrival_date"]): row["arrivals"]
        for row in daily_arrivals
    }
    terminals = {terminal for terminal, day in counts if day < FIRST_FORECAST_DAY}
    lookback_days = [FIRST_FORECAST_DAY - timedelta(offset) for offset in range(1, 29)]
    baseline = {
        t: mean(counts.get((t, day), 0) for day in lookback_days) for t in terminals
    }

    rows = predictions.forecast_terminal_arrivals(
        spark, large_dir, output_dir
    ).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 14 * len(terminals)
    assert all(
        row.arrivals == counts.get(row[:2], 0) and row.forecast >= 0 for row in rows
    )
    error = sum(abs(row.arrivals - row.forecast) for row in rows)
    baseline_error = sum(abs(row.arrivals - baseline[row.terminal]) for row in rows)
    assert error <= 0.75 * baseline_error
    metrics = read_latest_version(
        spark, f"{output_dir}/arrival_forecast_quality"
    ).first()
    assert metrics[1:] == pytest.approx((error, baseline_error))


def test_holdout_labels_do_not_leak_into_probabilities(spark, awkward_dir, tmp_path):
    expected = collect_rows(predictions.predict_unreleased(spark, awkward_dir))
    holdout_references = {row["reference_number"] for row in expected}
    ledger = table(awkward_dir, "ledger_rows")
    all_reads = table(awkward_dir, "detail_reads")
    training_reads = [
        read for read in all_reads if read["reference_number"] not in holdout_references
    ]
    data_dir = write_tables(tmp_path, ledger_rows=ledger, detail_reads=training_reads)
    assert_rows_equal(
        predictions.predict_unreleased(spark, data_dir).drop("label"), expected
    )


def test_holdout_lags_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    expected = collect_rows(predictions.predict_arrival_lag(spark, awkward_dir))
    holdout_references = {row["reference_number"] for row in expected}
    texts = table(awkward_dir, "declaration_texts")
    for text in texts:
        if text["reference_number"] in holdout_references:
            text["first_page_text"] = "Container No NEVER"
    other_tables = {
        name: table(awkward_dir, name) for name in ("ledger_rows", "terminal_events")
    }
    data_dir = write_tables(tmp_path, declaration_texts=texts, **other_tables)
    assert_rows_equal(
        predictions.predict_arrival_lag(spark, data_dir).drop("lag_minutes"), expected
    )


def test_future_arrivals_do_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    expected = collect_rows(predictions.forecast_terminal_arrivals(spark, awkward_dir))
    timestamped_events = [
        row for row in read_terminal_events(awkward_dir) if row["event_ts"]
    ]
    training_events = [
        row for row in timestamped_events if row["event_ts"].date() < FIRST_FORECAST_DAY
    ]
    data_dir = write_tables(tmp_path, terminal_events=training_events)
    result_df = predictions.forecast_terminal_arrivals(spark, data_dir)
    assert_rows_equal(result_df.drop("arrivals"), expected)


def test_forecast_uses_old_arrivals_but_ignores_outlier_dates(spark, tmp_path):
    def run_forecast(*older_dates):
        dates = [f"{day}-Mar-24" for day in range(4, 18)] * 20 + [*older_dates] * 300
        events = [
            make_terminal_event(f"C{n}", f"{day} 10:00") for n, day in enumerate(dates)
        ]
        data_dir = write_tables(tmp_path, terminal_events=events)
        rows = predictions.forecast_terminal_arrivals(spark, data_dir, days=7).collect()
        return [row.forecast for row in sorted(rows)]

    assert run_forecast("5-Mar-98", "1-Jan-70") == pytest.approx([20] * 7, rel=0.02)
    monday, *other_days = run_forecast("20-Mar-23")
    assert monday > 2 * max(other_days)


def test_anomalous_declarations_are_detected_per_consignee(spark, tmp_path):
    shipments = {f"S{n}": ("Small Ltd.", 1 + n % 2, 10 + n % 9, 5) for n in range(300)}
    shipments |= {f"B{n}": ("Big Inc.", 38 + n % 5, 900 + n, 5) for n in range(40)}
    shipments |= {
        "containers": ("SMALL LTD", 40, 12, 5),
        "packages": ("Small Ltd.", 1, "1,000", 5),
        "sunday": ("Small Ltd.", 1, 12, 10),
        "negative": (None, -1, "", 5),
    }
    ledger = [
        make_ledger_row(
            reference,
            consignee=consignee,
            number_of_containers=count,
            creation_date=date(2024, 3, day),
        )
        for reference, (consignee, count, _, day) in shipments.items()
    ]
    reads = [
        make_detail_read(read_id, reference, quantity=str(shipments[reference][2]))
        for read_id, reference in enumerate(shipments)
    ]
    data_dir = write_tables(tmp_path, ledger_rows=ledger, detail_reads=reads)

    anomalies = predictions.unusual_declarations(spark, data_dir).collect()
    assert {row.reference_number: row.reasons for row in anomalies} == {
        "containers": "container_count",
        "packages": "quantity",
        "sunday": "weekday",
        "negative": "negative_container_count",
    }

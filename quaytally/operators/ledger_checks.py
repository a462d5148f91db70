"""Lookups, consolidation, data quality checks and drift detection for the stored ledgers.

Date windows overlap, so one declaration can appear in several ledgers. The row from its earliest
window is treated as canonical.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytally.functions.values import ACCEPTED_STATUS, WHITESPACE_CHARS
from quaytally.operators.listings import MAX_WINDOW_SPAN_DAYS, parse_declaration_cells
from quaytally.schemas import (
    DECLARATION_FIELDS,
    LEDGER_CALLS,
    LEDGER_KEY,
    LEDGER_ROWS,
    LISTING_CELLS,
    WINDOW,
)
from quaytally.stores import read_current_ledger, build_window_filter, collect_windows


def ledger_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return, for each `check` call, whether the reference is stored in that window and scraped.

    `scraped` is null unless exactly one row matches. If `output_dir` is set, the lookup includes
    ledger updates written to that directory. Only the requested windows are read.
    """
    calls = spark.read.schema(LEDGER_CALLS).parquet(f"{data_dir}/ledger_calls.parquet")
    ledger = read_current_ledger(spark, data_dir, output_dir)

    check_calls = calls.filter(F.col("call_type") == "check").select(
        "call_id", *LEDGER_KEY
    )
    matches = (
        ledger.filter(build_window_filter(collect_windows(check_calls)))
        .groupBy(*LEDGER_KEY)
        .agg(F.count("*").alias("match_count"), F.bool_or("scraped").alias("scraped"))
    )
    # Rebalance `matches` so that adaptive query execution (AQE) can split skewed join keys.
    return (
        check_calls.distinct()
        .join(matches.hint("rebalance"), LEDGER_KEY, "left")
        .select(
            "call_id",
            *LEDGER_KEY,
            F.coalesce("match_count", F.lit(0)).alias("match_count"),
            F.col("match_count").isNotNull().alias("cached"),
            F.when(F.col("match_count") == 1, F.col("scraped")).alias("scraped"),
        )
    )


def consolidate_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all ledgers to one row per declaration and flag conflicting field values.

    Fields come from the earliest window. `scraped` is true if it is true in any window.
    """
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")

    fields = F.struct(*DECLARATION_FIELDS)
    return (
        ledger.distinct()
        .groupBy("reference_number")
        .agg(
            F.min(F.struct(*WINDOW, *DECLARATION_FIELDS)).alias("leading"),
            F.bool_or("scraped").alias("scraped"),
            F.count("*").alias("window_count"),
            (F.min(fields) != F.max(fields)).alias("conflicting"),
        )
        .select(
            "reference_number", "leading.*", "scraped", "window_count", "conflicting"
        )
    )


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion rule violations in the stored ledgers, usually caused by manual edits.

    Returns one row per ledger key and violated rule. Valid keys are omitted.
    """
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")

    reference = F.col("reference_number")
    start = F.col("window_start")
    end = F.col("window_end")
    has_null = (
        F.col("document_declaration_type").isNull()
        | F.col("consignee").isNull()
        | F.col("waybill").isNull()
        | F.col("document_number").isNull()
    )
    is_padded = reference != F.btrim(reference, F.lit(WHITESPACE_CHARS))
    rules = {
        "repeated_key": F.col("stored_rows") > 1,
        "unclean_reference": (reference == "") | reference.contains("-") | is_padded,
        "not_ag": F.col("status") != ACCEPTED_STATUS,
        "out_of_window": ~F.col("creation_date").between(start, end),
        "window_too_long": F.datediff(end, start) > MAX_WINDOW_SPAN_DAYS,
        "null_field": F.col("has_null"),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        ledger.groupBy(
            *LEDGER_KEY, "status", "creation_date", has_null.alias("has_null")
        )
        .agg(F.count("*").alias("stored_rows"))
        .select(*LEDGER_KEY, F.explode(violations).alias("rule_name"), "stored_rows")
        .filter(F.col("rule_name").isNotNull())
    )


def ledger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fields that differ from the latest capture of the portal's listing.

    A ledger retains the first observed version of a declaration, so later cancellations and
    amendments appear only in this report. Stored and current values are cast to strings.
    """
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    cells = spark.read.schema(LISTING_CELLS).parquet(
        f"{data_dir}/listing_cells.parquet"
    )

    observation = F.struct("captured_at", "row_id", *DECLARATION_FIELDS)
    latest_observations = (
        parse_declaration_cells(cells)
        .filter(F.col("reject_reason").isNull())
        .groupBy("reference_number")
        .agg(F.max(observation).alias("current"))
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).cast("string").alias("stored_value"),
            F.col("current")[name].cast("string").alias("current_value"),
        )
        for name in DECLARATION_FIELDS
    ]
    return (
        ledger.select(*LEDGER_KEY, *DECLARATION_FIELDS)
        .distinct()
        .join(latest_observations, "reference_number")
        .select(*LEDGER_KEY, F.inline(F.array(*comparisons)))
        .filter(~F.col("stored_value").eqNullSafe(F.col("current_value")))
    )


def declaration_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up declaration, container and waybill counts by month, type and consignee.

    `depth` is the number of columns that a row is grouped by. Each declaration is counted once.
    """
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")

    rollup_cols = ["month_start", "document_declaration_type", "consignee"]
    fields = F.struct(*rollup_cols, "number_of_containers", "waybill")
    return (
        ledger.withColumn("month_start", F.trunc("creation_date", "month"))
        .groupBy("reference_number")
        .agg(F.min_by(fields, F.struct(*WINDOW)).alias("leading"))
        .select("leading.*")
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id()))
            .cast("bigint")
            .alias("depth"),
            F.count("*").alias("declarations"),
            F.try_sum("number_of_containers").alias("containers"),
            F.count_distinct(F.nullif("waybill", F.lit(""))).alias("waybills"),
        )
        .select("depth", *rollup_cols, "declarations", "containers", "waybills")
    )

"""Jobs that build per-shipment timelines and archive expired windows."""

from datetime import date
from functools import reduce
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally import schemas
from quaytally.folders import (
    ensure_checkpoint_dir,
    reserve_next_version,
    create_scratch_dir,
)
from quaytally.functions.values import PLACEHOLDER_CONTAINER, release_status
from quaytally.operators.calls import ANSWERS_TABLE, CALL_ANSWERS_SCHEMA
from quaytally.operators.containers import (
    ARRIVAL_HORIZON_DAYS,
    get_latest_container_lists,
)
from quaytally.operators.hot_keys import split_hot_keys, with_prefix_sums
from quaytally.operators.listings import declaration_history
from quaytally.operators.terminals import EVENT, parse_events
from quaytally.schemas import LEDGER_KEY, WINDOW
from quaytally.stores import (
    read_current_events,
    get_latest_events_version,
    open_ledger_store,
)

# Tie-break order for timeline entries with the same timestamp.
TIMELINE_SOURCES = ["ledger", "listing", "customs", "gate"]

# Maps each archived table to its schema and the join key used to look up a row's window.
# The key is None if the table already has window columns.
ARCHIVED_TABLES = {
    "ledger_rows": (schemas.LEDGER_ROWS, None),
    "ledger_calls": (schemas.LEDGER_CALLS, None),
    "terminal_events": (schemas.TERMINAL_EVENTS, None),
    "export_files": (schemas.EXPORT_FILES, None),
    "listing_cells": (schemas.LISTING_CELLS, "crawl_id"),
    "listing_pages": (schemas.LISTING_PAGES, "crawl_id"),
    "detail_reads": (schemas.DETAIL_READS, "reference_number"),
    "detail_pages": (schemas.DETAIL_PAGES, "reference_number"),
    "declaration_texts": (schemas.DECLARATION_TEXTS, "reference_number"),
}


def shipment_timeline(
    spark: SparkSession, data_dir: str, *, gate_days: int = ARRIVAL_HORIZON_DAYS
) -> DataFrame:
    """Build a numbered, chronological timeline for each declaration in the ledgers.

    `source` identifies the entry type, and `detail` holds its status or event:

    ledger   the declaration's creation date, with the status of its earliest ledger row
    listing  each version seen in the listing, with its status
    customs  the first read with status `Approved`, and the first with status `Released`
    gate     each distinct event for a container in the latest PDF, in the `gate_days` days starting
             on the creation date; the placeholder container is excluded
    """
    ensure_checkpoint_dir(spark)
    ledger = spark.read.schema(schemas.LEDGER_ROWS).parquet(
        f"{data_dir}/ledger_rows.parquet"
    )
    reads = spark.read.schema(schemas.DETAIL_READS).parquet(
        f"{data_dir}/detail_reads.parquet"
    )
    texts_path = f"{data_dir}/declaration_texts.parquet"
    texts = spark.read.schema(schemas.DECLARATION_TEXTS).parquet(texts_path)
    events_path = f"{data_dir}/terminal_events.parquet"
    raw_events = spark.read.schema(schemas.TERMINAL_EVENTS).parquet(events_path)
    versions = declaration_history(spark, data_dir)

    declarations = (
        ledger.groupBy("reference_number")
        .agg(F.min(F.struct(*WINDOW, "status", "creation_date")).alias("leading"))
        .select("reference_number", "leading.status", "leading.creation_date")
        .checkpoint()
    )
    ledger_entries = declarations.select(
        "reference_number",
        F.col("creation_date").cast("timestamp_ntz").alias("happened_at"),
        F.lit("ledger").alias("source"),
        F.col("status").alias("detail"),
    )
    version_entries = versions.select(
        "reference_number",
        F.col("valid_from").alias("happened_at"),
        F.lit("listing").alias("source"),
        F.col("status").alias("detail"),
        "version_no",
    )
    # Checkpoint first so computing the versions does not compete for memory with the join's sort.
    listing_entries = version_entries.checkpoint().join(
        declarations, "reference_number", "left_semi"
    )
    customs_entries = (
        reads.filter(~F.col("server_error"))
        .groupBy(
            "reference_number", release_status(F.col("release_cells")).alias("detail")
        )
        .agg(
            F.min("captured_at").alias("happened_at"), F.lit("customs").alias("source")
        )
        .filter(F.col("detail").isNotNull())
        .join(declarations, "reference_number", "left_semi")
    )

    # Bin dates into periods of `gate_days`; a declaration's date range spans at most two.
    # Adding the period to the join key limits fan-out for frequently reused containers.
    first_day = F.unix_date("creation_date")
    event_day = F.unix_date(F.col("event_ts").cast("date"))
    last_day = first_day + gate_days - 1
    periods = F.sequence(F.floor(first_day / gate_days), F.floor(last_day / gate_days))
    events = (
        parse_events(raw_events.filter(F.col("container") != PLACEHOLDER_CONTAINER))
        .select(*EVENT)
        .dropna()
        .distinct()
        .withColumn("period", F.floor(event_day / gate_days))
    )
    gate_entries = (
        declarations.join(get_latest_container_lists(texts), "reference_number")
        .withColumn("container_number", F.explode("containers"))
        .withColumn("period", F.explode(periods))
        .join(events, ["container_number", "period"])
        .filter(event_day.between(first_day, last_day))
        .select(
            "reference_number",
            F.col("event_ts").alias("happened_at"),
            F.lit("gate").alias("source"),
            F.col("point_event").alias("detail"),
            "terminal",
            "container_number",
        )
    )

    # Checkpoint because the entries are counted per reference to find hot keys, then numbered.
    entries = (
        ledger_entries.unionByName(listing_entries, allowMissingColumns=True)
        .unionByName(customs_entries, allowMissingColumns=True)
        .unionByName(gate_entries, allowMissingColumns=True)
        .dropna(subset="reference_number")
        .withColumn(
            "source_no", F.array_position(F.lit(TIMELINE_SOURCES), F.col("source"))
        )
        .checkpoint()
    )
    detail_cols = ["detail", "terminal", "container_number"]
    sort_cols = ["happened_at", "source_no", "version_no", *detail_cols]
    regular_rows, hot_rows = split_hot_keys(entries, ["reference_number"])
    window_spec = Window.partitionBy("reference_number").orderBy(*sort_cols)
    numbered = regular_rows.withColumn(
        "earlier", F.row_number().over(window_spec) - 1
    ).unionByName(
        with_prefix_sums(
            hot_rows, sort_cols, {"earlier": F.lit(1)}, keys=["reference_number"]
        )
    )
    step_no = (F.col("earlier") + 1).alias("step_no")
    return numbered.select(
        "reference_number", step_no, "happened_at", "source", *detail_cols
    )


def archive_expired_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = date(2024, 2, 1),
) -> DataFrame:
    """Split each table into archived rows, whose window ended before `cutoff`, and retained rows.

    Listing captures belong to their crawl's window. Detail page visits and PDFs belong to the
    latest window with a ledger row or call for their reference, so they are retained while a newer
    window needs them. Rows without a window are also retained. The input is not modified.

    If the output directory has ledgers or an event store, they are used instead of `ledger_rows`
    and `terminal_events`. Calls already applied to those ledgers are archived regardless of their
    window, so that processing can resume from the retained data in a new output directory.

    Each run writes a new version of `archives` containing `archived`, partitioned by table and
    window, and `kept`, which jobs can use as a data directory. A version is committed once the
    matching version of `archive_counts` exists, which is written only if the output and input row
    counts match. Returns those counts by table and window.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    requests = spark.read.schema(schemas.RUN_WINDOWS).parquet(
        f"{data_dir}/run_windows.parquet"
    )
    crawls = spark.read.schema(schemas.CRAWLS).parquet(f"{data_dir}/crawls.parquet")
    tables = {
        name: spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
        for name, (schema, _) in ARCHIVED_TABLES.items()
    }
    store = open_ledger_store(spark, data_dir, output_dir)
    tables["ledger_rows"] = store.rows.select(*tables["ledger_rows"].columns)
    if get_latest_events_version(spark, output_dir):
        events = read_current_events(spark, data_dir, output_dir)
        events = events.withColumnRenamed("container_number", "container")
        tables["terminal_events"] = events.select(*tables["terminal_events"].columns)

    window_lookups = {
        "crawl_id": crawls.join(requests.dropna(subset=WINDOW), "window_id"),
        "reference_number": (
            tables["ledger_rows"]
            .select(*LEDGER_KEY)
            .union(tables["ledger_calls"].select(*LEDGER_KEY))
            .groupBy("reference_number")
            .agg(F.max(F.struct("window_end", "window_start")).alias("last"))
            .select("reference_number", "last.*")
            .checkpoint()
        ),
    }

    version_dir = reserve_next_version(spark, f"{output_dir}/archives")
    is_expired = F.col("window_end") < F.lit(cutoff)
    table_counts = []
    for name, (_, join_key) in ARCHIVED_TABLES.items():
        rows = enriched = tables[name]
        should_archive = is_expired
        if name == "ledger_calls" and ANSWERS_TABLE in store.records:
            applied_calls = store.record(ANSWERS_TABLE, CALL_ANSWERS_SCHEMA).select(
                "call_id", "applied_on"
            )
            enriched = rows.join(applied_calls, "call_id", "left").checkpoint()
            should_archive = is_expired | F.isnotnull("applied_on")
        is_archived = F.coalesce(should_archive, F.lit(False))
        if join_key:
            # Checkpoint because both writes and the counts reuse the join result.
            enriched = rows.join(
                window_lookups[join_key].select(join_key, *WINDOW), join_key, "left"
            ).checkpoint()

        archived_path, kept_path = (
            f"{version_dir}/{x}/{name}.parquet" for x in ("archived", "kept")
        )
        archived = enriched.filter(should_archive).hint("rebalance", *WINDOW)
        archived.write.partitionBy(*WINDOW).parquet(archived_path)
        enriched.filter(~is_archived).select(*rows.columns).write.parquet(kept_path)
        counts = (
            enriched.groupBy(
                F.lit(name).alias("table_name"), *WINDOW, is_archived.alias("archived")
            )
            .agg(F.count("*").alias("row_count"))
            .checkpoint()
        )

        reader = spark.read.schema(enriched.schema).option("recursiveFileLookup", True)
        written_count = reader.parquet(archived_path, kept_path).count()
        input_count = rows.count()
        if written_count != input_count:
            raise RuntimeError(
                f"{name} has {input_count} rows, but {written_count} were written."
            )
        table_counts.append(counts)

    counts = reduce(DataFrame.union, table_counts)
    counts.coalesce(1).write.parquet(
        f"{output_dir}/archive_counts/{basename(version_dir)}"
    )
    return counts

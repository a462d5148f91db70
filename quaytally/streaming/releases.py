"""Streaming jobs over detail page reads: release status, overdue alerts, report and error rate.

State is independent of arrival order, and each reference's reads are pre-aggregated before the
shuffle. Each batch either appends its changed rows to a self-compacting log or replaces a small
table. The writes are idempotent, so a batch can safely be replayed after a failure.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytally.folders import (
    list_current_dirs,
    ensure_checkpoint_dir,
    reserve_next_version,
    create_scratch_dir,
)
from quaytally.functions.values import (
    FULL_CONTAINER,
    RELEASED,
    truncate_to_hour,
    release_status,
)
from quaytally.logs import append_to_log
from quaytally.operators.containers import latest_containers
from quaytally.operators.documents import get_latest_documents
from quaytally.plans.reports import classify_shipments, join_container_arrivals
from quaytally.schemas import DETAIL_READS, LEDGER_KEY
from quaytally.stores import (
    read_current_events,
    read_current_ledger,
    read_current_texts,
)
from quaytally.streaming.ingest import deduplicate_stream, plan_batches

OVERDUE_AFTER_DAYS = 14
PERIOD_HOURS = 6

DEADLINES = """
    reference_number STRING, first_seen_at TIMESTAMP_NTZ, due_at TIMESTAMP_NTZ,
    last_read_at TIMESTAMP_NTZ, is_released BOOLEAN, batch_id BIGINT
"""
ERROR_RATES = """
    period_start TIMESTAMP_NTZ, read_count BIGINT, failed_reads BIGINT, error_rate DOUBLE,
    batch_id BIGINT
"""


def stream_release_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each declaration's last known release status. A failed read never overwrites it.

    Each batch appends its changed references to the `release_status` log, where the row with the
    highest `batch_id` per reference is current. Returns the current rows.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    table_path = f"{data_dir}/detail_reads.parquet"
    source_dir, options = plan_batches(spark, table_path, DETAIL_READS, output_dir)
    reads = spark.readStream.schema(DETAIL_READS).options(**options).parquet(source_dir)

    is_usable = ~F.col("server_error") & F.col("release_cells").isNotNull()
    is_released = is_usable & (F.col("status") == RELEASED)
    statuses = (
        reads.withColumn("status", release_status(F.col("release_cells")))
        .groupBy("reference_number")
        .agg(
            F.max(
                F.when(is_usable, F.struct("captured_at", "read_id", "status"))
            ).alias("latest"),
            F.min(F.when(is_released, F.col("captured_at"))).alias("first_released_at"),
            F.max("captured_at").alias("last_attempt_at"),
        )
        .select(
            "reference_number",
            F.col("latest.status").alias("release_status"),
            F.col("latest.captured_at").alias("status_at"),
            "first_released_at",
            "last_attempt_at",
        )
    )

    table_dir = f"{output_dir}/release_status"

    def append_changes(batch_df: DataFrame, batch_id: int) -> None:
        log_rows = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        append_to_log(log_rows, table_dir, fold=_get_latest_rows)

    (
        statuses.writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", f"{output_dir}/checkpoints/release_status")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    log_reader = spark.read.schema(f"{statuses.schema.toDDL()}, batch_id BIGINT")
    return _get_latest_rows(
        log_reader.parquet(*list_current_dirs(spark, table_dir))
    ).drop("batch_id")


def stream_overdue_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for full containers still unreleased two weeks after they were first seen.

    Deadlines are checked against the latest event time across all references, so an alert can open
    without a new read of its own reference. A release closes it permanently, however late that
    read arrives.

    Each batch appends opened, updated and closed alerts to the `overdue_alerts` log, where the row
    with the highest `batch_id` per reference is current. It then replaces `pending_deadlines`,
    which holds at most two weeks of shipments. Returns the open alerts.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    table_path = f"{data_dir}/detail_reads.parquet"
    source_dir, options = plan_batches(spark, table_path, DETAIL_READS, output_dir)
    reads = spark.readStream.schema(DETAIL_READS).options(**options).parquet(source_dir)

    is_usable = ~F.col("server_error") & F.col("release_cells").isNotNull()
    usable_read_at = F.when(is_usable, F.col("captured_at"))
    is_full_container = F.col("container_type") == FULL_CONTAINER
    is_released = is_usable & release_status(F.col("release_cells")).eqNullSafe(
        RELEASED
    )
    # The rollup's grand total row (null reference) has the max event time in `last_attempt_at`.
    shipments = reads.rollup("reference_number").agg(
        F.min(F.when(is_full_container, usable_read_at)).alias("first_seen_at"),
        F.max(usable_read_at).alias("last_read_at"),
        F.bool_or(is_released).alias("is_released"),
        F.max("captured_at").alias("last_attempt_at"),
    )

    alerts_dir = f"{output_dir}/overdue_alerts"
    pending_dir = f"{output_dir}/pending_deadlines"
    due_at = F.col("first_seen_at") + F.make_dt_interval(days=F.lit(OVERDUE_AFTER_DAYS))

    def update_deadlines(batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.checkpoint()
        is_total = F.col("reference_number").isNull()
        total_row = (
            changes.filter(is_total)
            .select(F.col("last_attempt_at").cast("string"))
            .first()
        )
        if total_row is None:
            return
        is_due = F.col("due_at") <= F.lit(total_row[0]).cast("timestamp_ntz")
        pending = spark.read.schema(DEADLINES).parquet(
            *list_current_dirs(spark, pending_dir)
        )
        deadlines = (
            pending.join(changes, "reference_number", "left_anti")
            .unionByName(changes.filter(~is_total), allowMissingColumns=True)
            .withColumns({"due_at": due_at, "batch_id": F.lit(batch_id).cast("bigint")})
            .drop("last_attempt_at")
        )
        # Write alerts first, so a failure cannot drop a pending deadline before it is logged.
        append_to_log(deadlines.filter(is_due), alerts_dir, fold=_get_latest_rows)
        still_pending = deadlines.filter(~is_due & ~F.col("is_released"))
        still_pending.write.parquet(reserve_next_version(spark, pending_dir))

    (
        shipments.writeStream.outputMode("update")
        .foreachBatch(update_deadlines)
        .option("checkpointLocation", f"{output_dir}/checkpoints/overdue_releases")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    log = spark.read.schema(DEADLINES).parquet(*list_current_dirs(spark, alerts_dir))
    open_alerts = _get_latest_rows(log).filter(~F.col("is_released"))
    return open_alerts.select(
        "reference_number", "first_seen_at", "due_at", "last_read_at"
    )


def stream_shipment_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the shipment report from new reads, treating all other inputs as static.

    Each batch appends the new outcome for each affected key to the `live_report` log: either a
    report row or a `reject_reason` that retracts it. The outcome with the highest `batch_id` per
    key is current. Returns the current report.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    texts = read_current_texts(spark, data_dir, output_dir)
    ledger = read_current_ledger(spark, data_dir, output_dir)
    events = read_current_events(spark, data_dir, output_dir)
    table_path = f"{data_dir}/detail_reads.parquet"
    source_dir, options = plan_batches(spark, table_path, DETAIL_READS, output_dir)
    reads = spark.readStream.schema(DETAIL_READS).options(**options).parquet(source_dir)

    # Compute the static side of the join once and cache it with the same partitioning as the
    # streaming state, so later batches do not need to shuffle or sort it.
    unscraped = (
        ledger.filter(~F.col("scraped"))
        .select(*LEDGER_KEY, "status", "document_number", "creation_date", "scraped")
        .distinct()
        .join(
            latest_containers(texts).drop("text_id", "text_time"),
            "reference_number",
            "left",
        )
    )
    static_shipments = (
        join_container_arrivals(unscraped, events)
        .select(*unscraped.columns, "first_arrival")
        .repartition("reference_number")
        .sortWithinPartitions("reference_number")
        .persist()
    )
    outcomes = classify_shipments(
        get_latest_documents(reads).join(static_shipments, "reference_number")
    ).select(*LEDGER_KEY, "report", "reject_reason")

    table_dir = f"{output_dir}/live_report"

    def append_changes(batch_df: DataFrame, batch_id: int) -> None:
        log_rows = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        append_to_log(
            log_rows, table_dir, fold=partial(_get_latest_rows, keys=LEDGER_KEY)
        )

    try:
        (
            outcomes.writeStream.outputMode("update")
            .foreachBatch(append_changes)
            .option("checkpointLocation", f"{output_dir}/checkpoints/live_report")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    finally:
        static_shipments.unpersist()
    log_reader = spark.read.schema(f"{outcomes.schema.toDDL()}, batch_id BIGINT")
    return (
        _get_latest_rows(
            log_reader.parquet(*list_current_dirs(spark, table_dir)), LEDGER_KEY
        )
        .filter(F.col("report").isNotNull())
        .select(*LEDGER_KEY, "report.*")
    )


def stream_portal_error_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the read error rate over six-hour sliding windows that start on every hour.

    Returns the current rates, which are stored in the latest version of `portal_error_rates`.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    table_path = f"{data_dir}/detail_reads.parquet"
    source_dir, options = plan_batches(spark, table_path, DETAIL_READS, output_dir)
    reads = spark.readStream.schema(DETAIL_READS).options(**options).parquet(source_dir)

    hour = truncate_to_hour(F.col("captured_at")).alias("hour")
    new_reads = deduplicate_stream(reads.select("read_id", hour, "server_error"))

    table_dir = f"{output_dir}/portal_error_rates"
    period_starts = F.array(
        *(
            F.col("hour") - F.make_dt_interval(hours=F.lit(offset))
            for offset in range(PERIOD_HOURS)
        )
    )

    def merge_error_rates(batch_df: DataFrame, batch_id: int) -> None:
        stored = spark.read.schema(ERROR_RATES).parquet(
            *list_current_dirs(spark, table_dir)
        )
        # Each row stores the last batch ID applied to it, so a replayed batch is not counted twice.
        increments = (
            batch_df.groupBy("hour")
            .agg(
                F.count("*").alias("read_count"),
                F.count_if("server_error").alias("failed_reads"),
            )
            .withColumn("period_start", F.explode(period_starts))
            .withColumn("batch_id", F.lit(batch_id))
            .join(stored, ["period_start", "batch_id"], "left_anti")
        )
        rates = (
            stored.unionByName(increments, allowMissingColumns=True)
            .groupBy("period_start")
            .agg(
                F.sum("read_count").alias("read_count"),
                F.sum("failed_reads").alias("failed_reads"),
                (F.sum("failed_reads") / F.sum("read_count")).alias("error_rate"),
                F.max("batch_id").alias("batch_id"),
            )
        )
        rates.write.parquet(reserve_next_version(spark, table_dir))

    (
        new_reads.writeStream.outputMode("update")
        .foreachBatch(merge_error_rates)
        .option("checkpointLocation", f"{output_dir}/checkpoints/portal_error_rate")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    rates = spark.read.schema(ERROR_RATES).parquet(*list_current_dirs(spark, table_dir))
    return rates.drop("batch_id")


def _get_latest_rows(
    log: DataFrame, keys: Sequence[str] = ("reference_number",)
) -> DataFrame:
    """Return the row with the highest `batch_id` for each key in a change log."""
    latest = F.max_by(F.struct(*log.columns), "batch_id")
    return log.groupBy(*keys).agg(latest.alias("latest")).select("latest.*")

"""Streaming jobs over terminal events: hourly arrival counts and declaration-to-arrival matches.

Exports overlap, so the same arrival can reappear in later files. Both jobs deduplicate arrivals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytally.folders import (
    list_current_dirs,
    ensure_checkpoint_dir,
    reserve_next_version,
    create_scratch_dir,
)
from quaytally.functions.values import (
    PLACEHOLDER_CONTAINER,
    declared_container,
    truncate_to_hour,
)
from quaytally.logs import append_to_log
from quaytally.operators.terminals import ARRIVAL, parse_events
from quaytally.schemas import DECLARATION_TEXTS, TERMINAL_EVENTS
from quaytally.streaming.ingest import deduplicate_stream, plan_batches

# A declaration text matches its container's arrivals within this many days before or after it.
# Dates are bucketed into periods as long as that range, so each range overlaps two periods.
MATCH_DAYS = 7
PERIOD_DAYS = 2 * MATCH_DAYS

# A sighting is either a declaration text (`text_id` is set) or a container's arrival at a terminal.
SIGHTINGS = """
    container_number STRING, seen_at TIMESTAMP_NTZ, text_id BIGINT, reference_number STRING,
    terminal STRING, period BIGINT
"""
MATCHES = """
    text_id BIGINT, reference_number STRING, container_number STRING, terminal STRING,
    event_ts TIMESTAMP_NTZ, batch_id BIGINT
"""
HOURLY_ARRIVALS = """
    terminal STRING, hour_start TIMESTAMP_NTZ, arrivals BIGINT, listed_rows BIGINT, batch_id BIGINT
"""


def stream_hourly_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count distinct arrivals and raw arrival rows per terminal and hour.

    Returns the current counts, which are stored in the latest version of `hourly_arrivals`.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    table_path = f"{data_dir}/terminal_events.parquet"
    source_dir, options = plan_batches(spark, table_path, TERMINAL_EVENTS, output_dir)
    raw_events = (
        spark.readStream.schema(TERMINAL_EVENTS).options(**options).parquet(source_dir)
    )

    all_arrivals = parse_events(raw_events).filter(F.col("is_arrival")).select(*ARRIVAL)
    new_arrivals = deduplicate_stream(all_arrivals).withColumn("is_new", F.lit(True))
    flagged_arrivals = new_arrivals.union(
        all_arrivals.withColumn("is_new", F.lit(False))
    ).select(
        "terminal", truncate_to_hour(F.col("event_ts")).alias("hour_start"), "is_new"
    )

    table_dir = f"{output_dir}/hourly_arrivals"

    def merge_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        stored = spark.read.schema(HOURLY_ARRIVALS).parquet(
            *list_current_dirs(spark, table_dir)
        )
        # Each row stores the last batch ID applied to it, so a replayed batch is not counted twice.
        increments = (
            batch_df.groupBy("terminal", "hour_start")
            .agg(
                F.count_if("is_new").alias("arrivals"),
                F.count_if(~F.col("is_new")).alias("listed_rows"),
            )
            .withColumn("batch_id", F.lit(batch_id))
            .join(stored, ["terminal", "hour_start", "batch_id"], "left_anti")
        )
        counts = (
            stored.unionByName(increments)
            .groupBy("terminal", "hour_start")
            .agg(
                F.sum("arrivals").alias("arrivals"),
                F.sum("listed_rows").alias("listed_rows"),
                F.max("batch_id").alias("batch_id"),
            )
        )
        counts.write.parquet(reserve_next_version(spark, table_dir))

    (
        flagged_arrivals.writeStream.outputMode("update")
        .foreachBatch(merge_hourly_counts)
        .option("checkpointLocation", f"{output_dir}/checkpoints/hourly_arrivals")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    counts = spark.read.schema(HOURLY_ARRIVALS).parquet(
        *list_current_dirs(spark, table_dir)
    )
    return counts.drop("batch_id")


def stream_arrival_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each declaration text to its container's arrivals, regardless of ingestion order.

    The placeholder container is excluded. Each match is appended to the `arrival_matches` log
    exactly once, as soon as it is found. Returns all matches.

    A stream-stream join would permanently pin each container to one state partition. Instead,
    history is stored in the `container_sightings` log, and each batch is joined to the periods it
    can match. Adaptive query execution can then split a skewed container key on either side.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    table_path = f"{data_dir}/declaration_texts.parquet"
    source_dir, options = plan_batches(spark, table_path, DECLARATION_TEXTS, output_dir)
    texts = (
        spark.readStream.schema(DECLARATION_TEXTS)
        .options(**options)
        .parquet(source_dir)
    )
    table_path = f"{data_dir}/terminal_events.parquet"
    source_dir, options = plan_batches(spark, table_path, TERMINAL_EVENTS, output_dir)
    raw_events = (
        spark.readStream.schema(TERMINAL_EVENTS).options(**options).parquet(source_dir)
    )

    declarations = texts.select(
        declared_container(F.col("first_page_text")).alias("container_number"),
        F.col("captured_at").alias("seen_at"),
        "text_id",
        "reference_number",
    )
    arrivals = (
        parse_events(raw_events)
        .filter(F.col("is_arrival"))
        .select("container_number", F.col("event_ts").alias("seen_at"), "terminal")
    )
    sightings = (
        declarations.unionByName(arrivals, allowMissingColumns=True)
        .filter(~F.col("container_number").isin("", PLACEHOLDER_CONTAINER))
        .withColumn(
            "period", F.floor(F.unix_date(F.col("seen_at").cast("date")) / PERIOD_DAYS)
        )
    )

    sightings_dir = f"{output_dir}/container_sightings"
    matches_dir = f"{output_dir}/arrival_matches"

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = batch_df.distinct().checkpoint()
        # Safe to collect to the driver: there are only 26 periods per year.
        periods = incoming.agg(F.collect_set("period")).first()[0]
        history = (
            spark.read.schema(SIGHTINGS)
            .parquet(*list_current_dirs(spark, sightings_dir))
            .filter(
                F.col("period").isin(
                    [period + offset for period in periods for offset in (-1, 0, 1)]
                )
            )
        )
        new = incoming.subtract(history).checkpoint()

        # Write matches before sightings. A batch replayed after a failure finds them and adds none.
        stored_matches = spark.read.schema(MATCHES).parquet(
            *list_current_dirs(spark, matches_dir)[-1:]
        )
        if stored_matches.filter(F.col("batch_id") == batch_id).isEmpty():
            matches = join_texts_to_arrivals(history, new).union(
                join_texts_to_arrivals(new, history.union(new))
            )
            log_rows = matches.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            append_to_log(log_rows, matches_dir, fold=lambda df: df.hint("rebalance"))
        append_to_log(_cluster_by_period(new), sightings_dir, fold=_cluster_by_period)

    (
        sightings.writeStream.foreachBatch(match_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoints/arrival_matches")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return (
        spark.read.schema(MATCHES)
        .parquet(*list_current_dirs(spark, matches_dir))
        .drop("batch_id")
    )


def join_texts_to_arrivals(
    text_sightings: DataFrame, arrival_sightings: DataFrame
) -> DataFrame:
    """Join the text rows of `text_sightings` to the arrival rows of `arrival_sightings`.

    The period is part of the join key so that a frequently reused container is not joined to its
    entire history.
    """
    first_day = F.unix_date(F.col("seen_at").cast("date")) - MATCH_DAYS
    first_period = F.floor(first_day / PERIOD_DAYS)
    texts = (
        text_sightings.filter(F.col("text_id").isNotNull())
        .withColumn("period", F.explode(F.array(first_period, first_period + 1)))
        .drop("terminal")
    )
    arrivals = arrival_sightings.filter(F.col("text_id").isNull()).select(
        "container_number", "period", "terminal", F.col("seen_at").alias("event_ts")
    )
    time_diff = F.abs(F.col("event_ts") - F.col("seen_at"))
    return (
        texts.join(arrivals, ["container_number", "period"])
        .filter(time_diff <= F.make_dt_interval(days=F.lit(MATCH_DAYS)))
        .select(
            "text_id", "reference_number", "container_number", "terminal", "event_ts"
        )
    )


def _cluster_by_period(sightings: DataFrame) -> DataFrame:
    """Cluster rows by period so that readers filtering on it can skip Parquet row groups."""
    return sightings.hint("rebalance", "period").sortWithinPartitions("period")

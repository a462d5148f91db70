"""Parse, deduplicate and aggregate the events in terminal exports.

Exports from overlapping windows and different branches contain duplicate events. An event is
therefore keyed by terminal, container, event type and timestamp, regardless of its source export.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import reserve_next_version, create_scratch_dir
from quaytally.functions.values import ARRIVAL_EVENT, event_time
from quaytally.operators.listings import explode_window_days
from quaytally.schemas import RUN_WINDOWS, TERMINAL_EVENTS, WINDOW

EVENT = ["terminal", "container_number", "point_event", "event_ts"]
ARRIVAL = ["terminal", "container_number", "event_ts"]

# A container with no events for longer than this is considered to have left the terminal.
VISIT_GAP_HOURS = 48
TRAILING_DAYS = 7


def parse_terminal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp of every stored record and flag the arrivals.

    No records are dropped. One with an unparseable date has a null `event_ts` and is not an arrival.
    """
    records = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )
    return parse_events(records).select(
        "export_id",
        "terminal",
        "container_number",
        "point_event",
        "event_date",
        "event_ts",
        "is_arrival",
    )


def parse_events(records: DataFrame) -> DataFrame:
    """Add `event_ts` (null if the date cannot be parsed) and `is_arrival`.

    An arrival requires a container number and a valid timestamp. A filter on `is_arrival` is pushed
    down to the scan, so the dates of other events are never parsed.
    """
    is_arrival = (
        F.col("point_event").eqNullSafe(ARRIVAL_EVENT)
        & F.col("container_number").isNotNull()
        & F.col("event_ts").isNotNull()
    )
    # Spark inlines a projected expression into every filter that it pushes down. Wrapping it in a
    # generator (explode) ensures that each timestamp is parsed only once.
    return (
        records.withColumnRenamed("container", "container_number")
        .withColumn("event_ts", F.explode(F.array(event_time(F.col("event_date")))))
        .withColumn("is_arrival", is_arrival)
    )


def terminal_event_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all exports into a deduplicated history with one row per event.

    `occurrences` counts duplicates within a single export, but not overlap between exports. Writes
    the result to `event_history` and the rejected records to `incomplete_events`.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    records = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    reject_reason = (
        F.when(F.col("container_number").isNull(), "no_container")
        .when(F.col("point_event").isNull(), "no_point_event")
        .when(F.col("event_ts").isNull(), "unreadable_date")
    )
    events = parse_events(records).withColumn("reject_reason", reject_reason)
    history = (
        events.filter(F.col("reject_reason").isNull())
        .groupBy(*EVENT, "export_id")
        .agg(
            F.count("*").alias("listed_rows"),
            F.min("downloaded_at").alias("first_downloaded_at"),
            F.max("downloaded_at").alias("last_downloaded_at"),
        )
        .groupBy(*EVENT)
        .agg(
            F.count("*").alias("exports"),
            F.max("listed_rows").alias("occurrences"),
            F.min("first_downloaded_at").alias("first_downloaded_at"),
            F.max("last_downloaded_at").alias("last_downloaded_at"),
        )
    )
    rejected = events.filter(F.col("reject_reason").isNotNull()).select(
        "export_id",
        "terminal",
        "container_number",
        "point_event",
        "event_date",
        "reject_reason",
    )

    rejected.write.parquet(
        reserve_next_version(spark, f"{output_dir}/incomplete_events")
    )
    history_path = reserve_next_version(spark, f"{output_dir}/event_history")
    history.write.parquet(history_path)
    return spark.read.schema(history.schema).parquet(history_path)


def events_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events in each requested window, as the portal's date search would.

    An event belongs to every window that contains its date, regardless of the window it was stored
    under. This serves new requests without downloading the exports again.
    """
    records = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    return (
        parse_events(records)
        .select(*EVENT)
        .dropna()
        .join(
            F.broadcast(explode_window_days(requests)),
            F.col("event_ts").cast("date") == F.col("day"),
        )
        .select(*WINDOW, *EVENT)
        .distinct()
    )


def container_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each container's events at a terminal into visits, to detect container reuse.

    A gap within a single day is never long enough to end a visit, so events are pre-aggregated by
    day. This limits skew: even the placeholder container adds only one row per day to its window
    partition.
    """
    records = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    event_ts = F.col("event_ts")
    daily_activity = (
        parse_events(records)
        .select(*EVENT)
        .dropna()
        .distinct()
        .groupBy("terminal", "container_number", event_ts.cast("date").alias("day"))
        .agg(
            F.min(event_ts).alias("started_at"),
            F.max(event_ts).alias("ended_at"),
            F.count("*").alias("event_count"),
            F.min(F.when(F.col("point_event") == ARRIVAL_EVENT, event_ts)).alias(
                "arrived_at"
            ),
        )
    )
    window_spec = Window.partitionBy("terminal", "container_number").orderBy("day")
    gap = F.col("started_at") - F.lag("ended_at").over(window_spec)
    return (
        daily_activity.withColumn(
            "follows_gap", gap > F.make_dt_interval(hours=F.lit(VISIT_GAP_HOURS))
        )
        .withColumn("visit_no", 1 + F.count_if("follows_gap").over(window_spec))
        .groupBy("terminal", "container_number", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.min("arrived_at").alias("arrived_at"),
        )
    )


def terminal_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each terminal's daily arrivals, share of the daily total and rolling container count.

    `containers_7d` is the exact distinct count of containers over the day and the six days before.
    """
    records = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    container_days = (
        parse_events(records)
        .filter(F.col("is_arrival"))
        .groupBy(
            "terminal", "container_number", F.col("event_ts").cast("date").alias("day")
        )
        .agg(F.count_distinct("event_ts").alias("arrivals"))
    )

    # Count a container for seven days from each arrival day, or until its next arrival day if that
    # is sooner. It is then counted once per date, which reduces the distinct count to a plain sum.
    next_day = F.lead("day").over(
        Window.partitionBy("terminal", "container_number").orderBy("day")
    )
    days_counted = F.least(F.datediff(next_day, "day"), F.lit(TRAILING_DAYS))
    is_arrival_day = F.col("days_later") == 0
    daily_counts = (
        container_days.withColumn("days_counted", days_counted)
        .groupBy("terminal", "day", "days_counted")
        .agg(F.sum("arrivals").alias("arrivals"), F.count("*").alias("containers"))
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.col("days_counted") - 1))
        )
        .groupBy("terminal", F.date_add("day", "days_later").alias("arrival_date"))
        .agg(
            F.sum(F.when(is_arrival_day, F.col("arrivals"))).alias("arrivals"),
            F.sum(F.when(is_arrival_day, F.col("containers"))).alias("containers"),
            F.sum("containers").alias("containers_7d"),
        )
        .filter(F.col("arrivals").isNotNull())
    )
    total_arrivals = F.sum("arrivals").over(Window.partitionBy("arrival_date"))
    return daily_counts.withColumn("day_share", F.col("arrivals") / total_arrivals)

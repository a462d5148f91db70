"""Truck booking reports per terminal: outcomes, peak yard occupancy and points charged.

Dirty records are never dropped. A timestamp that is unparseable, or far outside the window of the
export it came from, is treated as invalid. The record is still counted, and falls back to the
window's start date if no valid timestamp is available. Each job reports these cases in data
quality columns.

If `output_dir` is given, the jobs read from the event store in that directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import ensure_checkpoint_dir
from quaytally.functions.values import ARRIVAL_EVENT
from quaytally.stores import read_current_events

# Exports contain valid events some days outside their window, but also invalid dates like 1970.
MAX_DAYS_OUTSIDE = 60

# Other event types from the booking portal.
DEPARTURE_EVENT = "LEAVE"
PENALTY_EVENTS = ("LATE", "NOSHOW")
BOOKING_EVENTS = {
    "arrived": ARRIVAL_EVENT,
    "late": "LATE",
    "amended": "AMEND",
    "cancelled": "CANCEL",
    "no_shows": "NOSHOW",
}


def booking_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_days_outside: int = MAX_DAYS_OUTSIDE,
) -> DataFrame:
    """Aggregate booking outcomes and truck turn times by terminal and week.

    A booking is assigned to the week of its earliest valid timestamp; `undated` counts bookings
    without one. Turn time runs from first arrival to last departure, and is averaged over the
    `timed_turns`. `unbooked_events` counts the distinct records that have no booking.
    """
    events = read_current_events(spark, data_dir, output_dir)

    event_type = F.col("point_event")
    valid_ts = F.col("moment")
    booking = F.col("booking")
    turn_time = F.max(F.when(event_type == DEPARTURE_EVENT, valid_ts)) - F.min(
        F.when(event_type == ARRIVAL_EVENT, valid_ts)
    )
    first_day = F.coalesce(F.min(valid_ts).cast("date"), F.min("window_start"))
    bookings = (
        events.withColumns(_booking_columns(max_days_outside))
        .groupBy("terminal", "booking", "unbooked_event")
        .agg(
            F.trunc(first_day, "week").alias("week_start"),
            F.min(valid_ts).isNull().alias("undated"),
            (turn_time.cast("bigint") / 60).alias("turn_minutes"),
            *(
                F.bool_or(event_type == event).alias(name)
                for name, event in BOOKING_EVENTS.items()
            ),
        )
    )
    is_booked = booking.isNotNull()
    turn_minutes = F.when(F.col("turn_minutes") >= 0, F.col("turn_minutes"))
    return bookings.groupBy("terminal", "week_start").agg(
        F.count(booking).alias("bookings"),
        *(
            F.count_if(is_booked & F.col(name)).alias(name)
            for name in [*BOOKING_EVENTS, "undated"]
        ),
        F.count(turn_minutes).alias("timed_turns"),
        F.avg(turn_minutes).alias("mean_turn_minutes"),
        F.count_if(~is_booked).alias("unbooked_events"),
    )


def peak_trucks_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    assumed_stay_minutes: int = 120,
    max_days_outside: int = MAX_DAYS_OUTSIDE,
) -> DataFrame:
    """Compute the peak number of concurrent trucks per terminal for each day with a gate move.

    A booking's stay runs from its first arrival to its last departure, with no maximum duration.
    A move without a booking counts as a separate truck. If only one end of a stay has a valid
    timestamp (`open_stays`), or the departure is not after the arrival (`bad_stays`), the stay
    lasts `assumed_stay_minutes`, starting at the arrival if known and otherwise ending at the
    departure. Stays with no valid timestamp are excluded from peaks and counted in `undated_stays`.

    Occupancy is a two-level running sum, first within each day and then across days, so no window
    partition is larger than the minutes in a day or the days of a terminal.
    """
    ensure_checkpoint_dir(spark)
    events = read_current_events(spark, data_dir, output_dir)

    event_type = F.col("point_event")
    valid_ts = F.col("moment")
    truck_key = ["terminal", "booking", "unbooked_event"]
    gate_moves = (
        events.filter(event_type.isin(ARRIVAL_EVENT, DEPARTURE_EVENT))
        .withColumns(_booking_columns(max_days_outside))
        .groupBy(*truck_key, "point_event", "moment")
        .agg(F.min("window_start").alias("window_start"))
        .checkpoint()
    )

    arrival_ts = F.col("came_at")
    departure_ts = F.col("left_at")
    assumed_stay = F.make_dt_interval(mins=F.lit(assumed_stay_minutes))
    stay_start = F.coalesce(arrival_ts, departure_ts - assumed_stay)
    stay_end = F.when(stay_start < departure_ts, departure_ts).otherwise(
        stay_start + assumed_stay
    )
    issue_type = (
        F.when(stay_start.isNull(), "undated_stays")
        .when(arrival_ts.isNull() | departure_ts.isNull(), "open_stays")
        .when(departure_ts <= arrival_ts, "bad_stays")
    )
    issue_ts = F.coalesce(
        arrival_ts, departure_ts, F.col("window_start").cast("timestamp_ntz")
    )
    markers = [
        (stay_start, F.lit("in")),
        (stay_end, F.lit("out")),
        (issue_ts, issue_type),
    ]
    timeline = (
        gate_moves.groupBy(*truck_key)
        .agg(
            F.min(F.when(event_type == ARRIVAL_EVENT, valid_ts)).alias("came_at"),
            F.max(F.when(event_type == DEPARTURE_EVENT, valid_ts)).alias("left_at"),
            F.min("window_start").alias("window_start"),
        )
        .select(
            "terminal",
            F.inline(
                F.array(
                    *(
                        F.struct(ts.alias("moment"), x.alias("mark"))
                        for ts, x in markers
                    )
                )
            ),
        )
        .union(gate_moves.select("terminal", "moment", F.lit("gate_moves")))
        .dropna()
    )

    marker = F.col("mark")
    count_cols = ["gate_moves", "open_stays", "bad_stays", "undated_stays"]
    intraday_window = Window.partitionBy("terminal", "gate_date").orderBy("moment")
    daily_totals = (
        timeline.groupBy("terminal", "moment")
        .agg(
            (F.count_if(marker == "in") - F.count_if(marker == "out")).alias("change"),
            *(F.count_if(marker == name).alias(name) for name in count_cols),
        )
        .withColumn("gate_date", valid_ts.cast("date"))
        .withColumn("since_midnight", F.sum("change").over(intraday_window))
        .groupBy("terminal", "gate_date")
        .agg(
            F.greatest(F.max("since_midnight"), F.lit(0)).alias("highest_rise"),
            *(F.sum(name).alias(name) for name in ["change", *count_cols]),
        )
    )
    daily_window = Window.partitionBy("terminal").orderBy("gate_date")
    return (
        daily_totals.withColumn(
            "overnight_trucks", F.sum("change").over(daily_window) - F.col("change")
        )
        .withColumn("peak_trucks", F.col("overnight_trucks") + F.col("highest_rise"))
        .filter(F.col("gate_moves") + F.col("undated_stays") > 0)
        .select("terminal", "gate_date", "overnight_trucks", "peak_trucks", *count_cols)
    )


def points_statement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_days_outside: int = MAX_DAYS_OUTSIDE,
) -> DataFrame:
    """Compute monthly and cumulative booking points charged to each branch by each terminal.

    Export windows overlap, so transactions are deduplicated on booking, container, event, time and
    amount to avoid double counting. Charges are negative. `penalty_points` is the portion due to
    late arrivals and no-shows. Of the `transactions`, `undated` counts those with no valid
    timestamp, and `unpriced` those with no parseable amount, which is normal for departures.
    """
    events = read_current_events(spark, data_dir, output_dir)

    amount = F.col("amount")
    event_ts = F.col("event_ts")
    day = F.coalesce(F.min("moment").cast("date"), F.min("window_start"))
    transactions = (
        events.withColumns(_booking_columns(max_days_outside))
        .withColumn("amount", F.col("points").try_cast("decimal(28, 9)"))
        .groupBy(
            "branch",
            "terminal",
            "booking",
            "container_number",
            "point_event",
            event_ts,
            F.when(event_ts.isNull(), F.col("event_date")),
            amount,
            F.when(amount.isNull(), F.col("points")),
        )
        .agg(
            F.trunc(day, "month").alias("month_start"),
            F.min("moment").isNull().alias("undated"),
        )
    )
    penalty = F.when(F.col("point_event").isin(*PENALTY_EVENTS), amount)
    monthly_window = Window.partitionBy("branch", "terminal").orderBy("month_start")
    return (
        transactions.groupBy("branch", "terminal", "month_start")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if("undated").alias("undated"),
            F.count_if(amount.isNull()).alias("unpriced"),
            F.zeroifnull(F.sum(amount)).alias("points"),
            F.zeroifnull(F.sum(penalty)).cast("double").alias("penalty_points"),
        )
        .withColumn(
            "points_to_date", F.sum("points").over(monthly_window).cast("double")
        )
        .withColumn("points", F.col("points").cast("double"))
    )


def _booking_columns(max_days_outside: int) -> dict[str, Column]:
    """Build the validated timestamp (`moment`), `booking`, and a fallback key if it is missing."""
    day = F.col("event_ts").cast("date")
    is_valid_ts = day.between(
        F.date_sub("window_start", max_days_outside),
        F.date_add("window_end", max_days_outside),
    )
    booking = F.nullif("booking", F.lit(""))
    fallback_key = F.struct("container_number", "point_event", "event_date")
    return {
        "moment": F.when(is_valid_ts, F.col("event_ts")),
        "booking": booking,
        "unbooked_event": F.when(booking.isNull(), fallback_key),
    }

"""Jobs that build, diagnose, incrementally refresh and rebuild the shipment report.

Every ledger key is either reported or rejected. A reported key needs a valid document, and a full
container that customs has not released also needs a container number with an arrival in the exports
of its window. `build_shipment_outcomes` applies these rules for all jobs in this module.

Given an output directory, a job uses the ledgers, exports and decoded PDFs stored there. Documents
come from `detail_reads`, and also from `detail_pages` when `saved_pages` is set. The output
directory also caches each reference's latest document and container, so later runs read only new
captures. `window_ids` restricts a job to the windows of the given requests.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import (
    NO_SUCCESS_MARKER_OPTIONS,
    commit_version,
    list_committed_versions,
    list_current_dirs,
    ensure_checkpoint_dir,
    write_retained_manifest,
    get_latest_version,
    reserve_next_version,
    create_scratch_dir,
)
from quaytally.functions.values import (
    ACCEPTED_STATUS,
    ARRIVAL_EVENT,
    PLACEHOLDER_CONTAINER,
    check_digit,
    declared_container,
)
from quaytally.incremental import select_references
from quaytally.operators.containers import (
    ARRIVAL_HORIZON_DAYS,
    PLACEHOLDER_SALTS,
    current_containers,
    latest_containers,
)
from quaytally.operators.documents import (
    current_documents,
    get_latest_documents,
    merge_latest_documents,
    flag_rejected_ledger_keys,
)
from quaytally.operators.listings import (
    read_selected_requests,
    parse_declaration_cells,
    explode_window_days,
)
from quaytally.operators.terminals import parse_events
from quaytally.overlap import meanwhile
from quaytally.plans.exports import commit_exports, land_terminal_exports
from quaytally.plans.ledgers import (
    add_listing_rows,
    crawl_listing_to_ledger,
    replay_ledger_calls,
)
from quaytally.schemas import (
    CRAWLS,
    DECLARATION_FIELDS,
    DECLARATION_TEXTS,
    DETAIL_PAGES,
    DETAIL_READS,
    EXPORT_FILES,
    LEDGER_COLUMNS,
    LEDGER_KEY,
    LEDGER_ROWS,
    LISTING_CELLS,
    LISTING_PAGES,
    RUN_WINDOWS,
    TERMINAL_EVENTS,
    WINDOW,
)
from quaytally.sources.pages import get_cached_detail_visits, get_cached_listing_rows
from quaytally.stores import (
    CSV_READ_OPTIONS,
    STORED_LEDGER_SCHEMA,
    read_current_events,
    read_current_ledger,
    read_current_texts,
    build_window_filter,
    open_ledger_store,
    write_window_partitions,
    read_stored_events,
    collect_windows,
    exclude_window_partitions,
)

REPORT = """
    window_start DATE, window_end DATE, reference_number STRING, document_number STRING,
    invoice_number STRING, container_number STRING, container_type STRING, quantity STRING,
    creation_date TIMESTAMP_NTZ, document_status STRING, release_status STRING,
    checked_date TIMESTAMP_NTZ
"""
REPORT_FIELDS = [
    "document_number",
    "invoice_number",
    "container_number",
    "container_type",
    "quantity",
    "creation_date",
    "document_status",
    "release_status",
    "checked_date",
]
REPORT_COLUMNS = [*LEDGER_KEY, *REPORT_FIELDS]
# The ledger columns needed to compute a key's outcome, and the full set of non-key ledger columns.
SETTLING_FIELDS = ["status", "document_number", "creation_date", "scraped"]
ALL_LEDGER_FIELDS = [*DECLARATION_FIELDS, "scraped", "origin"]

# Reasons for excluding a ledger key from the report, in order of precedence.
REJECT_REASONS = [
    "missing_page",
    "server_error",
    "already_scraped",
    "no_release_table",
    "missing_field",
    "no_container_number",
    "container_not_found",
]


def shipment_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    saved_pages: bool = False,
    window_ids: Sequence[int] = (),
) -> DataFrame:
    """Report declaration, document, release status, container and arrival for all ledgers.

    `checked_date` is the first arrival of a container that required a lookup. Writes `report`
    partitioned by window, and `unreported_keys` with the reason for each key this run rejects. With
    `window_ids`, other stored partitions are preserved and only the rewritten ones are returned.
    """
    ensure_checkpoint_dir(spark)
    requests = read_selected_requests(spark, data_dir, window_ids)
    outcomes = (
        build_shipment_outcomes(
            *load_current_inputs(spark, data_dir, output_dir, saved_pages, requests)
        )
        .select(*LEDGER_KEY, "report.*", "stage", "reject_reason")
        .hint("rebalance", *WINDOW)
        .checkpoint()
    )

    output_dir = output_dir or create_scratch_dir(spark)
    is_reported = F.col("reject_reason").isNull()
    unreported = outcomes.filter(~is_reported).select(
        *LEDGER_KEY, "stage", "reject_reason"
    )
    unreported.write.parquet(
        reserve_next_version(spark, f"{output_dir}/unreported_keys")
    )
    report = outcomes.filter(is_reported).select(*REPORT_COLUMNS)
    report_path = write_window_partitions(report, f"{output_dir}/report", requests)
    return spark.read.schema(REPORT).parquet(report_path).select(*REPORT_COLUMNS)


def load_current_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    saved_pages: bool,
    requests: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the current ledger, documents, containers and events."""
    ledger = read_current_ledger(spark, data_dir, output_dir, requests)
    references = None if requests is None else select_references(ledger)
    return (
        ledger,
        current_documents(spark, data_dir, output_dir, saved_pages, references),
        current_containers(spark, data_dir, output_dir, references),
        read_current_events(spark, data_dir, output_dir, requests),
    )


def build_shipment_outcomes(
    ledger: DataFrame,
    documents: DataFrame,
    containers: DataFrame,
    events: DataFrame,
    ledger_fields: Sequence[str] = SETTLING_FIELDS,
) -> DataFrame:
    """Join ledger keys and `ledger_fields` to documents, containers and arrivals, and classify them."""
    # A single shuffle deduplicates and partitions by the join key. Each set has one row per window.
    shipments = (
        ledger.groupBy("reference_number")
        .agg(F.collect_set(F.struct(*WINDOW, *ledger_fields)).alias("rows"))
        .join(documents, "reference_number", "left")
        .join(
            containers.select("reference_number", "container_number"),
            "reference_number",
            "left",
        )
        .select("*", F.inline("rows"))
        .drop("rows")
    )
    return classify_shipments(join_container_arrivals(shipments, events))


def join_container_arrivals(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Left-join shipments to arrival events aggregated by window and container."""
    arrivals = (
        events.filter(F.col("is_arrival"))
        .groupBy(*WINDOW, "container_number")
        .agg(
            F.count("*").alias("arrivals"),
            F.min("event_ts").alias("first_arrival"),
            F.max("event_ts").alias("last_arrival"),
            F.min_by("terminal", F.struct("event_ts", "terminal")).alias("terminal"),
        )
    )
    # Placeholder and null container numbers skew the join, so salt them. The salt also forces a
    # shuffle on both sides of this join, which lets adaptive execution split other hot keys.
    container_number = F.coalesce("container_number", F.lit(PLACEHOLDER_CONTAINER))
    num_salts = F.when(
        container_number == PLACEHOLDER_CONTAINER, PLACEHOLDER_SALTS
    ).otherwise(1)
    salted_arrivals = arrivals.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        shipments.withColumn("salt", F.pmod(F.hash("reference_number"), num_salts))
        .join(salted_arrivals, ["container_number", *WINDOW, "salt"], "left")
        .drop("salt")
    )


def classify_shipments(shipments: DataFrame) -> DataFrame:
    """Add a `report` struct to valid shipments, and `stage` and `reject_reason` to rejected ones."""
    needs_container = F.col("needs_container")
    container_reject_reason = F.when(
        needs_container & F.col("container_number").isNull(), "no_container_number"
    ).when(needs_container & F.col("first_arrival").isNull(), "container_not_found")
    is_rejected = F.col("reject_reason").isNotNull()
    report = F.struct(
        "document_number",
        "invoice_number",
        F.when(needs_container, F.col("container_number")).alias("container_number"),
        "container_type",
        "quantity",
        F.col("creation_date").cast("timestamp_ntz").alias("creation_date"),
        F.col("status").alias("document_status"),
        "release_status",
        F.when(needs_container, F.col("first_arrival")).alias("checked_date"),
    )
    stage = F.when(is_rejected & needs_container, "container").when(
        is_rejected, "document"
    )
    return (
        flag_rejected_ledger_keys(shipments)
        .withColumn(
            "reject_reason", F.coalesce("reject_reason", container_reject_reason)
        )
        .withColumns({"stage": stage, "report": F.when(~is_rejected, report)})
    )


def check_fcl_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    saved_pages: bool = False,
    window_ids: Sequence[int] = (),
) -> DataFrame:
    """Return the terminal arrival times for each unreleased full-container shipment.

    Only exports from the shipment's own window are considered, and `arrivals` includes duplicate
    events. A shipment without a container number or without an arrival has a `reject_reason`.
    """
    requests = read_selected_requests(spark, data_dir, window_ids)
    ledger, documents, containers, events = load_current_inputs(
        spark, data_dir, output_dir, saved_pages, requests
    )
    return (
        build_shipment_outcomes(
            ledger.filter(~F.col("scraped")), documents, containers, events
        )
        .filter(F.col("needs_container"))
        .select(
            *LEDGER_KEY,
            "container_number",
            F.zeroifnull("arrivals").alias("arrivals"),
            "first_arrival",
            "last_arrival",
            "terminal",
            "reject_reason",
        )
    )


def explain_missing_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon_days: int = ARRIVAL_HORIZON_DAYS,
    saved_pages: bool = False,
) -> DataFrame:
    """Return the likely cause for each shipment whose container was not found in its window.

    Considers all of the container's events, regardless of window or date. Causes, by precedence:

    unreadable_arrival_time     the window's exports list an arrival without a parseable timestamp
    arrived_in_other_window     the container arrived within `horizon_days` from the declaration date
    arrived_after_horizon       the container arrived later, possibly for another shipment
    booking_fell_through        the window's exports list a cancellation or a no-show
    booked_not_arrived          the window's exports list only other event types
    arrived_before_declaration  all arrivals with a valid timestamp predate the declaration
    booked_in_other_window      the container appears only in other windows, with no valid arrival
    unknown_to_terminals        the number is valid but appears in no export
    invalid_number              the number appears in no export and has a bad format or check digit

    `arrived_at` and `terminal` come from the first arrival on or after the declaration date, falling
    back to the last arrival before it.
    """
    ensure_checkpoint_dir(spark)
    ledger, documents, containers, events = load_current_inputs(
        spark, data_dir, output_dir, saved_pages
    )

    # Scan the events once. Aggregation reduces even the placeholder to one row per window and day.
    event_type = F.col("point_event")
    container_number = F.col("container_number")
    arrival = F.when(F.col("is_arrival"), F.struct("event_ts", "terminal"))
    daily_events = (
        events.filter(container_number.isNotNull())
        .groupBy(
            "container_number", *WINDOW, arrival["event_ts"].cast("date").alias("day")
        )
        .agg(
            F.min(arrival).alias("first"),
            F.max(arrival).alias("last"),
            F.bool_or(event_type == ARRIVAL_EVENT).alias("lists_arrival"),
            F.bool_or(event_type.isin("CANCEL", "NOSHOW")).alias("fell_through"),
        )
        .checkpoint()
    )
    arrivals = daily_events.select(
        "*", "first.*", F.col("day").isNotNull().alias("is_arrival")
    )
    unmatched_shipments = (
        build_shipment_outcomes(
            ledger.filter(~F.col("scraped")), documents, containers, arrivals
        )
        .filter(
            F.col("needs_container") & (F.col("reject_reason") == "container_not_found")
        )
        .select(*LEDGER_KEY, "container_number", "creation_date")
    )

    in_window = F.col("listed_in") == F.struct(*WINDOW)
    days_to_arrival = F.datediff(F.col("next.event_ts").cast("date"), "creation_date")
    cause = (
        F.when(F.col("lists_arrival"), "unreadable_arrival_time")
        .when(days_to_arrival < horizon_days, "arrived_in_other_window")
        .when(days_to_arrival >= horizon_days, "arrived_after_horizon")
        .when(F.col("fell_through"), "booking_fell_through")
        .when(F.col("is_in_window"), "booked_not_arrived")
        .when(F.col("last").isNotNull(), "arrived_before_declaration")
        .when(F.col("is_in_window").isNotNull(), "booked_in_other_window")
        .when(
            container_number.endswith(check_digit(container_number).cast("string")),
            "unknown_to_terminals",
        )
        .otherwise("invalid_number")
    )
    container_history = daily_events.withColumn("listed_in", F.struct(*WINDOW)).drop(
        *WINDOW
    )
    return (
        unmatched_shipments.join(container_history, "container_number", "left")
        .groupBy(*LEDGER_KEY, "container_number", "creation_date")
        .agg(
            F.min(F.when(F.col("day") >= F.col("creation_date"), F.col("first"))).alias(
                "next"
            ),
            F.max("last").alias("last"),
            F.bool_or(in_window).alias("is_in_window"),
            F.bool_or(in_window & F.col("lists_arrival")).alias("lists_arrival"),
            F.bool_or(in_window & F.col("fell_through")).alias("fell_through"),
        )
        .select(
            *LEDGER_KEY,
            "container_number",
            cause.alias("cause"),
            F.coalesce("next", "last")["event_ts"].alias("arrived_at"),
            F.coalesce("next", "last")["terminal"].alias("terminal"),
        )
    )


def window_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    saved_pages: bool = False,
) -> DataFrame:
    """Count the reported ledger keys per window, and the rejected keys by reason.

    Each key is counted once, under its first reject reason or as reported. A sudden drop in
    `reported_share` suggests a portal failure or a missing export.
    """
    ledger, documents, containers, events = load_current_inputs(
        spark, data_dir, output_dir, saved_pages
    )

    reason = F.col("reject_reason")
    return (
        build_shipment_outcomes(ledger, documents, containers, events)
        .groupBy(*WINDOW)
        .agg(
            F.count("*").alias("ledger_keys"),
            *(F.count_if(reason == name).alias(name) for name in REJECT_REASONS),
            F.count_if(reason.isNull() & F.col("needs_container")).alias(
                "reported_with_arrival"
            ),
            F.count_if(~F.col("needs_container")).alias("reported_without_lookup"),
            (F.count_if(reason.isNull()) / F.count("*")).alias("reported_share"),
        )
    )


def top_waiting_consignees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    places: int = 10,
    saved_pages: bool = False,
) -> DataFrame:
    """Rank the top consignees per window by full-container shipments awaiting release.

    Use this to prioritize follow-ups. `at_terminal` counts the waiting shipments that have already
    arrived. Ties are broken by consignee name.
    """
    ledger, documents, containers, events = load_current_inputs(
        spark, data_dir, output_dir, saved_pages
    )

    pending_ledger = ledger.filter(~F.col("scraped") & F.col("consignee").isNotNull())
    ledger_fields = [*SETTLING_FIELDS, "consignee", "number_of_containers"]
    aggregations = {
        "waiting": F.count("*"),
        "at_terminal": F.count("first_arrival"),
        "containers": F.try_sum("number_of_containers"),
        "oldest_creation_date": F.min("creation_date"),
    }
    # Spark applies the rank limit in each task before the shuffle, so a window with many consignees
    # does not overload a single task.
    rank_spec = Window.partitionBy(*WINDOW).orderBy(F.desc("waiting"), "consignee")
    return (
        build_shipment_outcomes(
            pending_ledger, documents, containers, events, ledger_fields
        )
        .filter(F.col("needs_container"))
        .groupBy(*WINDOW, "consignee")
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .withColumn("place", F.row_number().over(rank_spec))
        .filter(F.col("place") <= places)
        .select(*WINDOW, F.col("place").cast("bigint"), "consignee", *aggregations)
    )


def rejected_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    saved_pages: bool = False,
) -> DataFrame:
    """Write every record that a run skips to `rejects`, with its stage and first reject reason.

    Listing rows are rejected at the `parse` and `eligibility` stages, ledger keys at `document` and
    `container`. A listing row is a duplicate if it is not its key's earliest capture in any window.
    """
    ensure_checkpoint_dir(spark)
    cells = spark.read.schema(LISTING_CELLS).parquet(
        f"{data_dir}/listing_cells.parquet"
    )
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    ledger, documents, containers, events = load_current_inputs(
        spark, data_dir, output_dir, saved_pages
    )

    is_accepted = F.col("status") == ACCEPTED_STATUS
    is_eligible = is_accepted & (F.col("creation_date") == F.col("day"))
    listing_rows = (
        parse_declaration_cells(cells)
        .join(F.broadcast(explode_window_days(requests)), is_eligible, "left")
        .select("row_id", "captured_at", *LEDGER_KEY, "status", "reject_reason")
        .checkpoint()
    )
    eligibility_reason = F.when(is_accepted, "out_of_window").otherwise("not_ag")
    ineligible = listing_rows.filter(F.col("window_start").isNull()).select(
        F.when(F.col("reject_reason").isNull(), "eligibility")
        .otherwise("parse")
        .alias("stage"),
        "row_id",
        "reference_number",
        F.coalesce("reject_reason", eligibility_reason).alias("reject_reason"),
    )
    eligible = listing_rows.filter(F.col("window_start").isNotNull())
    earliest_rows = eligible.groupBy(*LEDGER_KEY).agg(
        F.min_by("row_id", F.struct("captured_at", "row_id")).alias("row_id")
    )
    duplicates = (
        eligible.select("row_id", "reference_number")
        .join(earliest_rows, "row_id", "left_anti")
        .distinct()
        .withColumns(
            {"stage": F.lit("eligibility"), "reject_reason": F.lit("duplicate")}
        )
    )
    rejects = (
        build_shipment_outcomes(ledger, documents, containers, events)
        .filter(F.col("reject_reason").isNotNull())
        .select("stage", *LEDGER_KEY, "reject_reason")
        .unionByName(ineligible, allowMissingColumns=True)
        .unionByName(duplicates, allowMissingColumns=True)
        .select("stage", "row_id", *LEDGER_KEY, "reject_reason")
    )

    rejects_path = reserve_next_version(
        spark, f"{output_dir or create_scratch_dir(spark)}/rejects"
    )
    rejects.write.partitionBy("stage").parquet(rejects_path)
    return (
        spark.read.schema(rejects.schema).parquet(rejects_path).select(*rejects.columns)
    )


def mark_scraped(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    saved_pages: bool = False,
) -> DataFrame:
    """Mark reported ledger keys as scraped, so the next run processes only the remaining keys.

    Report rows are written to `finished_shipments` before the flags are committed to `ledger`, so no
    key is ever flagged without its row. `finished_shipments` is append-only across versions, and a
    rerun after an interruption does not duplicate rows. Returns the ledgers with `newly_marked`.
    """
    ensure_checkpoint_dir(spark)
    _, documents, containers, events = load_current_inputs(
        spark, data_dir, output_dir, saved_pages
    )
    output_dir = output_dir or create_scratch_dir(spark)
    ledger_store = open_ledger_store(spark, data_dir, output_dir)

    outcomes = (
        build_shipment_outcomes(
            ledger_store.rows, documents, containers, events, ALL_LEDGER_FIELDS
        )
        .select(*LEDGER_COLUMNS, "origin", "report")
        .checkpoint()
    )
    is_reported = F.col("report").isNotNull()
    finished = outcomes.filter(is_reported).select(*LEDGER_KEY, "report.*")
    previous_versions = list_committed_versions(
        spark, f"{output_dir}/finished_shipments"
    )
    if previous_versions:
        finished = finished.subtract(
            spark.read.schema(REPORT).parquet(*previous_versions)
        )
    flags = {"scraped": F.col("scraped") | is_reported, "newly_marked": is_reported}
    marked = outcomes.withColumns(flags)

    finished.write.parquet(
        reserve_next_version(spark, f"{output_dir}/finished_shipments")
    )
    ledger_store.commit(marked, outcomes.filter(is_reported))
    return marked.select(*LEDGER_COLUMNS, "newly_marked")


def report_as_of(
    spark: SparkSession, data_dir: str, *, days_after_window: int = 3
) -> DataFrame:
    """Build each window's point-in-time report, as of `days_after_window` days after it closed.

    Cutoffs fall at midnight, so only a reference's latest read and latest text per day matter. Each
    is valid until the day of the next one, and a ledger key is joined to the one that is valid on
    its cutoff date.
    """
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    reads = spark.read.schema(DETAIL_READS).parquet(f"{data_dir}/detail_reads.parquet")
    texts = spark.read.schema(DECLARATION_TEXTS).parquet(
        f"{data_dir}/declaration_texts.parquet"
    )
    raw_events = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    capture_keys = {
        "captured_for": F.col("reference_number"),
        "day": F.col("captured_at").cast("date"),
    }
    next_day = F.lead("day").over(Window.partitionBy("captured_for").orderBy("day"))
    documents = get_latest_documents(
        reads.withColumns(capture_keys), keys=list(capture_keys)
    )
    containers = (
        texts.withColumns(
            {**capture_keys, "number": declared_container(F.col("first_page_text"))}
        )
        .groupBy(*capture_keys)
        .agg(
            F.max_by("number", F.struct("captured_at", "text_id")).alias(
                "container_number"
            )
        )
    )

    cutoff_date = F.date_add("window_end", days_after_window)
    as_of_condition = (
        (F.col("captured_for") == F.col("reference_number"))
        & (F.col("day") <= cutoff_date)
        & (F.col("next_day").isNull() | (F.col("next_day") > cutoff_date))
    )
    shipments = (
        ledger.filter(~F.col("scraped"))
        .dropDuplicates(LEDGER_KEY)
        .join(documents.withColumn("next_day", next_day), as_of_condition)
        .drop(*capture_keys, "next_day")
        .join(containers.withColumn("next_day", next_day), as_of_condition, "left")
    )
    events = parse_events(
        raw_events.filter(F.col("downloaded_at").cast("date") <= cutoff_date)
    )
    return (
        classify_shipments(join_container_arrivals(shipments, events))
        .filter(F.col("reject_reason").isNull())
        .select(*LEDGER_KEY, "report.*")
    )


def refresh_report_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_report_before: datetime = datetime(2024, 3, 20),
    saved_pages: bool = False,
) -> DataFrame:
    """Incrementally refresh the stored report, and publish the inserts, updates and deletes.

    Only keys that may have changed are recomputed: those whose reference was captured on a day with
    new captures, including late-arriving ones, and those in windows whose ledger or arrivals have
    changed. The checksums in `report_inputs` identify these keys. If the checksums are missing or a
    day has lost captures, every key is recomputed.

    If no report exists yet, an initial one is built from the captures before `first_report_before`.
    Writes `settled_keys`, `report_changes` and then the changed partitions of `report`, and returns
    the changes.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    page_paths = [f"{data_dir}/detail_pages.parquet"] if saved_pages else []
    pages = spark.read.schema(DETAIL_PAGES).parquet(*page_paths)
    if saved_pages:
        pages = get_cached_detail_visits(pages, output_dir)
    reads = spark.read.schema(DETAIL_READS).parquet(f"{data_dir}/detail_reads.parquet")
    ledger = read_current_ledger(spark, data_dir, output_dir).filter(~F.col("scraped"))
    captures = [pages, reads, read_current_texts(spark, data_dir, output_dir)]
    events = read_current_events(spark, data_dir, output_dir)

    def build_report_rows(
        ledger_df: DataFrame, capture_dfs: list[DataFrame], events_df: DataFrame
    ) -> DataFrame:
        pages, reads, texts = capture_dfs
        documents = (
            merge_latest_documents(pages, reads)
            if saved_pages
            else get_latest_documents(reads)
        )
        outcomes = build_shipment_outcomes(
            ledger_df, documents, latest_containers(texts), events_df
        )
        return outcomes.filter(F.col("reject_reason").isNull()).select(
            *LEDGER_KEY, "report"
        )

    report_dir = f"{output_dir}/report"
    inputs_dir = f"{output_dir}/report_inputs"
    if not get_latest_version(spark, report_dir):
        cutoff = F.lit(first_report_before.isoformat()).cast("timestamp_ntz")
        initial_captures = [df.filter(F.col("captured_at") < cutoff) for df in captures]
        initial_events = events.filter(F.col("downloaded_at") < cutoff)
        initial_report = build_report_rows(
            ledger, initial_captures, initial_events
        ).select(*LEDGER_KEY, "report.*")
        version = write_window_partitions(
            initial_report.hint("rebalance", *WINDOW), report_dir
        )
        checksums = _compute_input_checksums(ledger, *initial_captures, initial_events)
        checksums.write.parquet(
            reserve_next_version(spark, f"{inputs_dir}/report_{basename(version)}")
        )

    current_dirs = list_current_dirs(spark, report_dir)
    stored_report = (
        spark.read.schema(REPORT).option("basePath", report_dir).parquet(*current_dirs)
    )
    checksums = _compute_input_checksums(ledger, *captures, events).checkpoint()
    checksum_dirs = list_current_dirs(
        spark, f"{inputs_dir}/report_{basename(current_dirs[-1])}"
    )
    saved_checksums = spark.read.schema(checksums.schema).parquet(*checksum_dirs)
    affected_keys = _find_changed_keys(
        ledger, stored_report, captures, saved_checksums, checksums
    )
    keys_path = reserve_next_version(spark, f"{output_dir}/settled_keys")
    affected_keys.write.parquet(keys_path)

    # Read the keys back so that Spark knows their size. If they are small enough it broadcasts them,
    # and only the captures for these keys are parsed and shuffled.
    keys = spark.read.schema(affected_keys.schema).parquet(keys_path)
    in_affected_window = build_window_filter(collect_windows(keys))
    new_rows = build_report_rows(
        ledger.filter(in_affected_window).join(keys, LEDGER_KEY, "left_semi"),
        [df.join(keys, "reference_number", "left_semi") for df in captures],
        events.filter(in_affected_window),
    )
    old_rows = (
        stored_report.filter(in_affected_window)
        .join(keys, LEDGER_KEY, "left_semi")
        .select(*LEDGER_KEY, F.struct(*REPORT_FIELDS).alias("old"))
    )
    old, new = F.col("old"), F.col("report")
    change_kind = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changes = (
        new_rows.join(old_rows, LEDGER_KEY, "full")
        .filter(~old.eqNullSafe(new))
        .withColumns({"values": F.coalesce(new, old), "change_kind": change_kind})
        .select(*LEDGER_KEY, "values.*", "change_kind")
    )
    changes_path = reserve_next_version(spark, f"{output_dir}/report_changes")
    changes.write.parquet(changes_path)

    # Merge by removing every changed key and reinserting the published inserts and updates. This
    # makes applying the changes idempotent.
    published_changes = spark.read.schema(changes.schema).parquet(changes_path)
    changed_windows = collect_windows(published_changes)
    unchanged_rows = stored_report.filter(build_window_filter(changed_windows)).join(
        published_changes, LEDGER_KEY, "left_anti"
    )
    version = reserve_next_version(spark, report_dir)
    write_retained_manifest(
        spark, version, exclude_window_partitions(spark, current_dirs, changed_windows)
    )
    (
        published_changes.filter(F.col("change_kind") != "delete")
        .select(*REPORT_COLUMNS)
        .union(unchanged_rows.select(*REPORT_COLUMNS))
        .hint("rebalance", *WINDOW)
        .write.partitionBy(*WINDOW)
        .options(**NO_SUCCESS_MARKER_OPTIONS)
        .parquet(version, mode="append")
    )
    commit_version(spark, version, base=current_dirs[-1])
    checksums.write.parquet(
        reserve_next_version(spark, f"{inputs_dir}/report_{basename(version)}")
    )
    return published_changes


def _find_changed_keys(
    ledger: DataFrame,
    report: DataFrame,
    captures: list[DataFrame],
    saved_checksums: DataFrame,
    checksums: DataFrame,
) -> DataFrame:
    """Return the keys whose report row may have changed since the checksums were saved."""
    # There is only one checksum per table and day or window, so compare them on the driver.
    previous = set(saved_checksums.collect())
    current = set(checksums.collect())
    row_counts = {(row.table, row.day): row.rows for row in current}
    is_append_only = all(
        row.rows < row_counts.get((row.table, row.day), 0)
        for row in previous - current
        if row.day
    )
    changed_days = [row.day for row in current - previous if row.day]
    changed_windows = {
        (row.window_start, row.window_end) for row in current ^ previous if not row.day
    }
    is_stale = (
        build_window_filter(changed_windows)
        if previous and is_append_only
        else F.lit(True)
    )

    affected_references = (
        reduce(
            DataFrame.union, (df["reference_number", "captured_at"] for df in captures)
        )
        .filter(F.col("captured_at").cast("date").cast("string").isin(changed_days))
        .select("reference_number")
        .distinct()
    )
    return (
        ledger.filter(~is_stale)
        .join(affected_references, "reference_number", "left_semi")
        .select(*LEDGER_KEY)
        .union(ledger.filter(is_stale).select(*LEDGER_KEY))
        .union(report.filter(is_stale).select(*LEDGER_KEY))
        .distinct()
    )


def _compute_input_checksums(
    ledger: DataFrame,
    pages: DataFrame,
    reads: DataFrame,
    texts: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Compute row counts and checksums for captures by day, and ledger rows and arrivals by window.

    Captures are immutable, so they are hashed by ID without reading their content. Partial
    aggregation in each task keeps the shuffle minimal.
    """
    day = F.col("captured_at").cast("date").cast("string")
    null_string = F.lit(None).cast("string")
    by_day = [day, null_string, null_string]
    by_window = [null_string, *(F.col(c).cast("string") for c in WINDOW)]
    ledger_json = F.to_json(F.struct("reference_number", *SETTLING_FIELDS))
    arrival_hash = F.xxhash64("container_number", "event_ts")
    return (
        reads.select(F.lit("reads"), *by_day, F.xxhash64("read_id"))
        .union(pages.select(F.lit("pages"), *by_day, F.xxhash64("page_id")))
        .union(
            texts.select(F.lit("texts"), *by_day, F.xxhash64("text_id", "captured_at"))
        )
        .union(ledger.select(F.lit("ledger"), *by_window, F.xxhash64(ledger_json)))
        .union(
            events.filter(F.col("is_arrival")).select(
                F.lit("arrivals"), *by_window, arrival_hash
            )
        )
        .toDF("table", "day", *WINDOW, "hash")
        .groupBy("table", "day", *WINDOW)
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col("hash").cast("decimal(28, 0)")).alias("sum"),
        )
    )


def reconcile_from_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full reconciliation from raw pages, texts and downloads, and return the report.

    Each run starts with no ledgers or stored exports and writes `ledger`, the event store,
    `skipped_listing_rows`, `unreported_keys` and `report` to its own directory, `runs/run=N`.
    Restarting after an interruption resumes the unfinished run and skips its completed stages.
    Only the parsed page cache is shared between runs.
    """
    ensure_checkpoint_dir(spark)
    page_cache_dir = output_dir
    output_dir = output_dir or create_scratch_dir(spark)
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    crawls = spark.read.schema(CRAWLS).parquet(f"{data_dir}/crawls.parquet")
    listings = spark.read.schema(LISTING_PAGES).parquet(
        f"{data_dir}/listing_pages.parquet"
    )
    details = spark.read.schema(DETAIL_PAGES).parquet(
        f"{data_dir}/detail_pages.parquet"
    )
    texts = spark.read.schema(DECLARATION_TEXTS).parquet(
        f"{data_dir}/declaration_texts.parquet"
    )
    downloads = spark.read.schema(EXPORT_FILES).parquet(
        f"{data_dir}/export_files.parquet"
    )

    report_versions = list_committed_versions(spark, f"{output_dir}/runs/run=*/report")
    finished_runs = [
        int(path.rpartition("/run=")[2].partition("/")[0]) for path in report_versions
    ]
    run_dir = f"{output_dir}/runs/run={max(finished_runs, default=0) + 1}"
    ledger_dir = f"{run_dir}/ledger"

    # Stage 1: build the ledgers from the listing pages.
    if not get_latest_version(spark, ledger_dir):
        empty_store = open_ledger_store(spark, None, run_dir)
        add_listing_rows(
            empty_store,
            get_cached_listing_rows(listings, page_cache_dir),
            crawls,
            requests,
        )

    # Stage 2: load the downloads into the event store.
    if not get_latest_version(spark, f"{run_dir}/events"):
        commit_exports(downloads, run_dir)

    # Stage 3: join documents and containers. Always reads the ledger version written by stage 1.
    unpruned_path = list_committed_versions(spark, ledger_dir)[0]
    ledger = (
        spark.read.schema(STORED_LEDGER_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .csv(unpruned_path)
    )
    visits = get_cached_detail_visits(details, page_cache_dir)
    documents = get_latest_documents(visits, order=["captured_at", "page_id"])
    containers = latest_containers(texts)
    events = read_stored_events(spark, run_dir)
    outcomes = (
        build_shipment_outcomes(
            ledger, documents, containers, events, ALL_LEDGER_FIELDS
        )
        .select(*LEDGER_COLUMNS, "origin", "report", "stage", "reject_reason")
        .hint("rebalance", *WINDOW)
        .checkpoint()
    )
    is_rejected = F.col("reject_reason").isNotNull()
    unreported = outcomes.filter(is_rejected).select(
        *LEDGER_KEY, "stage", "reject_reason"
    )
    unreported.write.parquet(reserve_next_version(spark, f"{run_dir}/unreported_keys"))
    is_pruned = F.col("stage").eqNullSafe("document")
    open_ledger_store(spark, None, run_dir).commit(
        outcomes.filter(~is_pruned), outcomes.filter(is_pruned)
    )

    # Write the report last, because committing it marks the run as finished.
    report = outcomes.filter(~is_rejected).select(*LEDGER_KEY, "report.*")
    report_path = reserve_next_version(spark, f"{run_dir}/report")
    report.write.partitionBy(*WINDOW).parquet(report_path)
    return spark.read.schema(REPORT).parquet(report_path).select(*REPORT_COLUMNS)


def reconcile_current_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ledgers and exports, then report or reject every key.

    Each of the four stages can also run as a standalone job on the same output directory. Completed
    stages are recorded in `reconciliation_progress`, and an interrupted run resumes at the next one.
    Stages are idempotent: no call is applied twice and no page is parsed twice. Returns the result
    of `report_current_stores`.

    Documents and containers depend on neither store, so they are updated concurrently with the
    earlier stages.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    progress_dir = f"{output_dir}/reconciliation_progress"
    progress_paths = list_current_dirs(spark, progress_dir)
    progress = spark.read.schema("next_stage INT").parquet(*progress_paths).first()

    stages = [
        crawl_listing_to_ledger,
        replay_ledger_calls,
        land_terminal_exports,
        report_current_stores,
    ]
    start_index = progress.next_stage if progress else 0
    job_args = (spark, data_dir, output_dir)
    with meanwhile(spark) as submit:
        lookup_futures = [
            submit(current_documents, *job_args, saved_pages=True),
            submit(current_containers, *job_args),
        ]
        for index, stage in enumerate(stages[start_index:], start_index):
            if stage is report_current_stores:
                for future in lookup_futures:
                    future.result()
            result = stage(*job_args)
            progress_record = spark.range(1, numPartitions=1).select(
                F.lit(stage.__name__).alias("finished"),
                F.lit((index + 1) % len(stages)).alias("next_stage"),
            )
            progress_record.write.parquet(reserve_next_version(spark, progress_dir))
    return result


def report_current_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every key in the current stores using its latest visit (saved page or detail read).

    Writes `unreported_keys`, `report` partitioned by window, and `window_counts`. Returns every key
    with its `origin`, and either its `reject_reason` or its report fields.
    """
    ensure_checkpoint_dir(spark)
    ledger, documents, containers, events = load_current_inputs(
        spark, data_dir, output_dir, True
    )
    output_dir = output_dir or create_scratch_dir(spark)

    outcomes = (
        build_shipment_outcomes(
            ledger, documents, containers, events, [*SETTLING_FIELDS, "origin"]
        )
        .select(*LEDGER_KEY, "origin", "stage", "reject_reason", "report.*")
        .hint("rebalance", *WINDOW)
        .checkpoint()
    )
    is_reported = F.col("reject_reason").isNull()
    unreported = outcomes.filter(~is_reported).select(
        *LEDGER_KEY, "stage", "reject_reason"
    )
    report = outcomes.filter(is_reported).select(*REPORT_COLUMNS)
    counts = outcomes.groupBy(*WINDOW).agg(
        F.count_if(is_reported).alias("reported"),
        F.count("reject_reason").alias("rejected"),
    )

    unreported.write.parquet(
        reserve_next_version(spark, f"{output_dir}/unreported_keys")
    )
    write_window_partitions(report, f"{output_dir}/report")
    counts.write.parquet(reserve_next_version(spark, f"{output_dir}/window_counts"))
    return outcomes.drop("stage")

"""Derive each declaration's document and customs status history from its detail page visits.

A read is valid if there was no server error and the page had a progress table.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import ensure_checkpoint_dir, get_latest_version, materialize
from quaytally.functions.values import (
    APPROVED,
    FULL_CONTAINER,
    PACKAGE_LABEL,
    RELEASED,
    SHARED_CONTAINER,
    WHITESPACE_CHARS,
    truncate_to_hour,
    release_status,
)
from quaytally.incremental import upsert_latest_per_reference, filter_by_references
from quaytally.operators.hot_keys import with_group_min_and_size, with_previous_row
from quaytally.operators.listings import (
    load_accepted_observations,
    apply_crawl_rules,
    compute_crawl_cutoffs,
)
from quaytally.schemas import (
    CRAWLS,
    DETAIL_PAGES,
    DETAIL_READS,
    LEDGER_ROWS,
    LISTING_CELLS,
    RUN_WINDOWS,
    WINDOW,
)
from quaytally.sources.pages import get_cached_detail_visits

FORM_FIELDS = ["invoice_number", "container_type", "quantity"]
DOCUMENT_FIELDS = [*FORM_FIELDS, "release_status", "needs_container"]
# Sort keys for a reference's reads, and for the union of its reads and saved pages.
READ_ORDER = ("captured_at", "read_id")
VISIT_ORDER = ("captured_at", "is_page", "visit_id")


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document and release status from each declaration's latest read.

    `lenient_status` is for consumers that treat every valid, unreleased document as approved.
    """
    reads = spark.read.schema(DETAIL_READS).parquet(f"{data_dir}/detail_reads.parquet")
    is_valid = F.col("reject_reason").isNull()
    return get_latest_documents(reads).select(
        "reference_number",
        "read_id",
        "reject_reason",
        *FORM_FIELDS,
        "release_status",
        F.when(is_valid, F.coalesce("release_status", F.lit(APPROVED))).alias(
            "lenient_status"
        ),
        "needs_container",
    )


def get_latest_documents(
    visits: DataFrame,
    keys: Sequence[str] = ("reference_number",),
    order: Sequence[str] = READ_ORDER,
) -> DataFrame:
    """Return the document from each key's latest visit by `order`, even if that visit failed.

    A rejected visit has a `reject_reason` and null document fields. `needs_container` marks the
    full containers that customs has not released, which have to be traced to a terminal.
    """
    container_type = F.col("container_type")
    quantity = F.col("quantity")
    reason = (
        F.when(F.col("server_error"), "server_error")
        .when(F.col("release_cells").isNull(), "no_release_table")
        .when(F.concat(*FORM_FIELDS).isNull(), "missing_field")
    )
    visit = F.struct(
        *order,
        reason.alias("reject_reason"),
        *FORM_FIELDS,
        release_status(F.col("release_cells")).alias("release_status"),
    )
    unit = F.when(container_type == SHARED_CONTAINER, PACKAGE_LABEL).otherwise("")
    is_unreleased = ~F.col("release_status").eqNullSafe(RELEASED)
    is_valid = F.col("reject_reason").isNull()
    return (
        visits.select(*keys, visit.alias("visit"))
        .groupBy(*keys)
        .agg(F.max("visit").alias("latest"))
        .select(*keys, "latest.*")
        .withColumns(
            {
                "quantity": F.concat(quantity, unit),
                "needs_container": (container_type == FULL_CONTAINER) & is_unreleased,
            }
        )
        .withColumns({name: F.when(is_valid, F.col(name)) for name in DOCUMENT_FIELDS})
    )


def merge_latest_documents(page_visits: DataFrame, reads: DataFrame) -> DataFrame:
    """Return each reference's latest document, preferring saved pages over reads on ties."""
    page_rows = page_visits.withColumnRenamed("page_id", "visit_id").withColumn(
        "is_page", F.lit(True)
    )
    read_rows = reads.withColumnRenamed("read_id", "visit_id").withColumn(
        "is_page", F.lit(False)
    )
    return get_latest_documents(page_rows.unionByName(read_rows), order=VISIT_ORDER)


def current_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    saved_pages: bool,
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the document from each reference's latest visit.

    A branch that saves its listing pages also saves its detail pages, so the keys added by
    `crawl_listing_to_ledger` only have a document when `saved_pages` is set.

    With `output_dir`, the result is upserted into a table bucketed by reference, and only new
    captures are read. If `references` is given and the table does not exist yet, it is not created
    and the captures are filtered to those references instead.
    """
    sources = [(DETAIL_READS, [f"{data_dir}/detail_reads.parquet"])]
    if saved_pages:
        sources.append((DETAIL_PAGES, [f"{data_dir}/detail_pages.parquet"]))

    def select_latest(reads: DataFrame, pages: DataFrame | None = None) -> DataFrame:
        if pages is None:
            return get_latest_documents(reads)
        return merge_latest_documents(
            get_cached_detail_visits(pages, output_dir), reads
        )

    table_dir = (
        f"{output_dir}/latest_visits" if saved_pages else f"{output_dir}/latest_reads"
    )
    if output_dir and (references is None or get_latest_version(spark, table_dir)):
        order = VISIT_ORDER if saved_pages else READ_ORDER
        return upsert_latest_per_reference(
            spark, table_dir, sources, select_latest, order
        )
    captures = [spark.read.schema(schema).parquet(*paths) for schema, paths in sources]
    if references is not None:
        captures = [
            materialize(filter_by_references(df, references)) for df in captures
        ]
    return select_latest(*captures)


def flag_rejected_ledger_keys(keys: DataFrame) -> DataFrame:
    """Update `reject_reason` on ledger rows that were left-joined to their latest document.

    A key is also rejected if its page was never visited or an earlier run already scraped it.
    """
    reason = (
        F.when(F.col("captured_at").isNull(), "missing_page")
        .when(F.col("reject_reason") == "server_error", "server_error")
        .when(F.col("scraped"), "already_scraped")
        .otherwise(F.col("reject_reason"))
    )
    is_valid = F.col("reject_reason").isNull()
    return keys.withColumn("reject_reason", reason).withColumns(
        {name: F.when(is_valid, F.col(name)) for name in DOCUMENT_FIELDS}
    )


def crawl_and_scrape_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crawl's accepted rows directly to their documents, bypassing the ledger.

    In this mode, `Auto-Inspected` does not count as approval, approved containers are not traced,
    and the form fields are validated before the progress table.
    """
    cells = spark.read.schema(LISTING_CELLS).parquet(
        f"{data_dir}/listing_cells.parquet"
    )
    crawls = spark.read.schema(CRAWLS).parquet(f"{data_dir}/crawls.parquet")
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    reads = spark.read.schema(DETAIL_READS).parquet(f"{data_dir}/detail_reads.parquet")

    observations = load_accepted_observations(cells)
    accepted = (
        apply_crawl_rules(
            observations, compute_crawl_cutoffs(observations, crawls, requests)
        )
        .filter(F.col("reject_reason").isNull())
        .select("row_id", "crawl_id", "reference_number")
    )

    container_type = F.col("container_type")
    status = release_status(F.col("release_cells"), approved_cells=[APPROVED])
    unit = F.when(container_type == SHARED_CONTAINER, PACKAGE_LABEL).otherwise("")
    reason = (
        F.when(F.col("server_error"), "server_error")
        .when(F.concat(*FORM_FIELDS).isNull(), "missing_field")
        .when(F.col("release_cells").isNull(), "no_release_table")
    )
    document = F.struct(
        "invoice_number",
        "container_type",
        F.concat("quantity", unit).alias("quantity"),
        status.alias("release_status"),
        ((container_type == FULL_CONTAINER) & status.isNull()).alias("needs_container"),
    )
    outcome = F.struct(
        reason.alias("reason"), F.when(reason.isNull(), document).alias("document")
    )
    latest = (
        reads.withColumn("outcome", outcome)
        .groupBy("reference_number")
        .agg(F.max_by("outcome", F.struct("captured_at", "read_id")).alias("latest"))
    )

    missing_page_reason = F.when(F.col("latest").isNull(), "missing_page")
    # Rebalance `latest` so that AQE can split partitions skewed by frequently listed references.
    return accepted.join(latest.hint("rebalance"), "reference_number", "left").select(
        "row_id",
        "crawl_id",
        "reference_number",
        F.coalesce(missing_page_reason, "latest.reason").alias("reject_reason"),
        "latest.document.*",
    )


def release_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each declaration's valid reads: first approval, first release and reversals.

    `status_changes` counts the reads whose status differs from the previous read, and `reversals`
    counts the changes that revoked a release.
    """
    reads = spark.read.schema(DETAIL_READS).parquet(f"{data_dir}/detail_reads.parquet")

    statuses = (
        reads.filter(~F.col("server_error") & F.col("release_cells").isNotNull())
        .withColumn("status", release_status(F.col("release_cells")))
        .select("reference_number", "captured_at", "read_id", "status")
        .distinct()
    )
    status = F.col("status")
    captured_at = F.col("captured_at")
    is_change = F.col("previous").isNotNull() & ~status.eqNullSafe(
        F.col("previous.status")
    )
    return (
        with_previous_row(
            statuses, ["reference_number"], ["captured_at", "read_id"], ["status"]
        )
        .groupBy("reference_number")
        .agg(
            F.count("*").alias("read_count"),
            F.min(captured_at).alias("first_read_at"),
            F.max(captured_at).alias("last_read_at"),
            F.min(F.when(status == APPROVED, captured_at)).alias("approved_at"),
            F.min(F.when(status == RELEASED, captured_at)).alias("released_at"),
            F.count_if(is_change).alias("status_changes"),
            F.count_if(is_change & (F.col("previous.status") == RELEASED)).alias(
                "reversals"
            ),
        )
    )


def release_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share still unreleased at each age, per declaration type (Kaplan-Meier).

    A declaration with no observed release is right-censored at its last valid read.
    """
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    reads = spark.read.schema(DETAIL_READS).parquet(f"{data_dir}/detail_reads.parquet")

    ledger_entry = F.struct(*WINDOW, "document_declaration_type", "creation_date")
    declarations = (
        ledger.groupBy("reference_number")
        .agg(F.min(ledger_entry).alias("leading"))
        .select("reference_number", "leading.*")
        .filter(F.col("document_declaration_type").isNotNull())
    )
    day = F.col("captured_at").cast("date")
    is_released = release_status(F.col("release_cells")) == RELEASED
    observations = (
        reads.filter(~F.col("server_error") & F.col("release_cells").isNotNull())
        .groupBy("reference_number")
        .agg(
            F.min(F.when(is_released, day)).alias("released_on"),
            F.max(day).alias("last_read_on"),
        )
    )
    age = F.datediff(F.coalesce("released_on", "last_read_on"), "creation_date")
    counts_by_age = (
        declarations.join(observations, "reference_number")
        .filter(age >= 0)
        .groupBy("document_declaration_type", age.cast("bigint").alias("age_days"))
        .agg(
            F.count("released_on").alias("released"),
            F.count_if(F.col("released_on").isNull()).alias("censored"),
        )
    )

    # Window partitions stay small: one row per day of age, however many declarations a type has.
    by_type = Window.partitionBy("document_declaration_type")
    at_risk = F.sum(F.col("released") + F.col("censored")).over(
        by_type.orderBy(F.desc("age_days"))
    )
    survival = 1 - F.col("released") / F.col("at_risk")
    return counts_by_age.withColumn("at_risk", at_risk).select(
        "document_declaration_type",
        "age_days",
        "at_risk",
        "released",
        "censored",
        F.product(survival).over(by_type.orderBy("age_days")).alias("unreleased_share"),
    )


def unreleased_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the daily counts of declarations known to be released or unreleased.

    The counts are running sums of state changes, which avoids exploding each declaration into one
    row for every day it stays unreleased.
    """
    reads = spark.read.schema(DETAIL_READS).parquet(f"{data_dir}/detail_reads.parquet")

    is_released = release_status(F.col("release_cells")).eqNullSafe(RELEASED)
    states = {
        "released": is_released,
        "unreleased": ~is_released,
        "unreleased_fcl": ~is_released
        & F.col("container_type").eqNullSafe(FULL_CONTAINER),
    }
    state = F.struct(
        *(condition.cast("int").alias(name) for name, condition in states.items())
    )
    # This window sees one row per reference and day, however often the reference was read.
    previous_state = F.lag("state").over(
        Window.partitionBy("reference_number").orderBy("day")
    )
    daily_deltas = (
        reads.filter(~F.col("server_error") & F.col("release_cells").isNotNull())
        .withColumns({"day": F.col("captured_at").cast("date"), "state": state})
        .groupBy("reference_number", "day")
        .agg(F.max_by("state", F.struct("captured_at", "read_id")).alias("state"))
        .withColumn("before", previous_state)
        .groupBy("day")
        .agg(
            *(
                F.sum(F.col("state")[name] - F.zeroifnull(F.col("before")[name])).alias(
                    name
                )
                for name in states
            )
        )
    )

    # The unpartitioned window sees one row per day. Totals are forward-filled up to the next read.
    by_day = Window.orderBy("day")
    last_day = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "day")
    return daily_deltas.select(
        F.sequence("day", last_day).alias("days"),
        *(F.sum(name).over(by_day).alias(name) for name in states),
    ).select(F.explode("days").alias("backlog_date"), *states)


def reused_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the declarations that share an invoice number, which may indicate duplicate filing.

    Numbers are trimmed and compared ignoring ASCII case. Each declaration is returned with its
    group's size and smallest reference, rather than paired with every other group member.
    """
    ensure_checkpoint_dir(spark)
    reads = spark.read.schema(DETAIL_READS).parquet(f"{data_dir}/detail_reads.parquet")

    trimmed = F.btrim("invoice_number", F.lit(WHITESPACE_CHARS))
    invoices = (
        get_latest_documents(reads)
        .select("reference_number", "invoice_number")
        .withColumn(
            "invoice_key", F.translate(trimmed, ascii_lowercase, ascii_uppercase)
        )
        .filter(trimmed != "")
        .checkpoint()
    )
    return (
        with_group_min_and_size(invoices, ["invoice_key"], F.col("reference_number"))
        .filter(F.col("group_size") > 1)
        .select(
            "reference_number",
            "invoice_number",
            "invoice_key",
            F.col("group_size").alias("declarations"),
            F.col("leader").alias("first_reference"),
        )
    )


def portal_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive hours in which at least half of the reads failed.

    `stranded_references` counts the references whose latest read failed during the outage and
    needs a retry.
    """
    reads = spark.read.schema(DETAIL_READS).parquet(f"{data_dir}/detail_reads.parquet")

    attempts = reads.select(
        "reference_number", "captured_at", "read_id", "server_error"
    ).distinct()
    outage_hours = (
        attempts.groupBy(truncate_to_hour(F.col("captured_at")).alias("hour"))
        .agg(
            F.count("*").alias("read_count"),
            F.count_if("server_error").alias("failed_reads"),
        )
        .filter(2 * F.col("failed_reads") >= F.col("read_count"))
    )
    pending_retries = (
        attempts.groupBy("reference_number")
        .agg(F.max(F.struct("captured_at", "read_id", "server_error")).alias("latest"))
        .filter(F.col("latest.server_error"))
        .groupBy(truncate_to_hour(F.col("latest.captured_at")).alias("hour"))
        .agg(F.count("*").alias("stranded"))
    )
    # There is one row per outage hour. Consecutive hours start 60 minutes apart and others at
    # least 120, so a 90-minute session gap merges only consecutive ones.
    return (
        outage_hours.join(pending_retries, "hour", "left")
        .groupBy(F.session_window("hour", "90 minutes"))
        .agg(
            F.min("hour").alias("outage_start"),
            (F.max("hour") + F.make_dt_interval(hours=F.lit(1))).alias("outage_end"),
            F.sum("read_count").alias("read_count"),
            F.sum("failed_reads").alias("failed_reads"),
            F.sum(F.zeroifnull("stranded")).alias("stranded_references"),
        )
        .drop("session_window")
    )

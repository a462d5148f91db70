"""Parsing, validation, crawl planning and change tracking for the customs listing.

A crawl reads one branch's listing for one date window, newest declaration first, ten rows per page.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import (
    ensure_checkpoint_dir,
    reserve_next_version,
    create_scratch_dir,
)
from quaytally.functions.values import (
    ACCEPTED_STATUS,
    FOLDER_DATE_FORMAT,
    SEARCH_DATE_FORMAT,
    SERVER_ERROR_TEXT,
    WHITESPACE_CHARS,
)
from quaytally.operators.hot_keys import split_hot_keys, with_previous_row
from quaytally.schemas import (
    BRANCHES,
    CRAWLS,
    DECLARATION_FIELDS,
    LISTING_CELLS,
    LISTING_PAGES,
    RUN_WINDOWS,
    WINDOW,
)
from quaytally.sources.pages import ROWS_PER_PAGE, listing_rows, get_cached_listing_rows

# Window bounds are inclusive, so a seven-day span covers eight calendar days.
MAX_WINDOW_SPAN_DAYS = 7

# Regexes for a creation timestamp such as `3/4/2024 1:02:03 PM` (capturing month, day and year)
# and for a container count such as `+3`, `1_000` or `3.0`.
CREATION_TIME_FORM = (
    r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\p{IsWhite_Space}+"
    r"(?:0?[1-9]|1[0-2]):[0-5]?[0-9]:[0-5]?[0-9]\p{IsWhite_Space}+[AaPp][Mm]"
)
COUNT_FORM = (
    r"\A\p{IsWhite_Space}*+([+-]?[0-9]++(?:_[0-9]++)*+)(?:\.0+)?\p{IsWhite_Space}*+\z"
)


def validate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested window and add a folder name and search dates to the valid ones.

    Invalid requests are rejected as `missing_bound` or `too_long`. Search dates use the format
    expected by the terminal portal's form.
    """
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    derived_cols = {
        "day_count": F.greatest(F.col("span_days") + 1, F.lit(0)).cast("bigint"),
        "folder_name": folder_name(),
        "search_from": F.date_format("window_start", SEARCH_DATE_FORMAT),
        "search_to": F.date_format("window_end", SEARCH_DATE_FORMAT),
    }
    is_valid = F.col("reject_reason").isNull()
    return flag_invalid_windows(requests).select(
        "window_id",
        *WINDOW,
        "reject_reason",
        *(F.when(is_valid, expr).alias(name) for name, expr in derived_cols.items()),
    )


def flag_invalid_windows(requests: DataFrame) -> DataFrame:
    """Add `span_days` and `reject_reason`. A window that ends before it starts is valid but empty."""
    span = F.col("span_days")
    reason = F.when(span.isNull(), "missing_bound").when(
        span > MAX_WINDOW_SPAN_DAYS, "too_long"
    )
    return requests.withColumn(
        "span_days", F.datediff("window_end", "window_start")
    ).withColumn("reject_reason", reason)


def folder_name() -> Column:
    """Spell a row's window like `Mar 03 2025 - Mar 10 2025`."""
    return F.concat_ws(
        " - ", *(F.date_format(bound, FOLDER_DATE_FORMAT) for bound in WINDOW)
    )


def read_selected_requests(
    spark: SparkSession, data_dir: str, window_ids: Sequence[int]
) -> DataFrame | None:
    """Read the requests matching `window_ids`, or return None (no filter) if it is empty.

    Raises ValueError if an ID is unknown or its window is invalid.
    """
    if not window_ids:
        return None
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    selected = flag_invalid_windows(requests).filter(
        F.col("window_id").isin(list(window_ids))
    )
    reasons = dict(selected.select("window_id", "reject_reason").collect())
    if rejected := {
        id_: reason for id_ in window_ids if (reason := reasons.get(id_, "unknown"))
    }:
        raise ValueError(f"These requests cannot be served: {rejected}")
    return selected.select("window_id", *WINDOW)


def explode_window_days(requests: DataFrame) -> DataFrame:
    """Explode each distinct valid window into one row per `day`, allowing an equi-join on date.

    The result is safe to broadcast: at most eight rows for each of a few dozen requests.
    """
    return (
        flag_invalid_windows(requests)
        .filter(F.col("reject_reason").isNull() & (F.col("span_days") >= 0))
        .select(*WINDOW)
        .distinct()
        .withColumn("day", F.explode(F.sequence("window_start", "window_end")))
    )


def parse_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each captured listing row into a declaration, setting `reject_reason` on failure.

    Reject reasons are checked in the order `short_row`, `bad_creation_date`, `bad_container_count`.
    References are stripped of hyphens and surrounding whitespace to match the other datasets.
    """
    cells = spark.read.schema(LISTING_CELLS).parquet(
        f"{data_dir}/listing_cells.parquet"
    )
    return parse_declaration_cells(cells).select(
        "row_id", "reference_number", *DECLARATION_FIELDS, "reject_reason"
    )


def parse_declaration_cells(df: DataFrame) -> DataFrame:
    """Replace `cells` with `reference_number`, the declaration fields and `reject_reason`.

    A rejected row keeps its reference; its other fields are null.
    """
    cells = [F.get("cells", position) for position in range(8)]
    (
        reference,
        status,
        declaration_type,
        consignee,
        waybill,
        count,
        document,
        created,
    ) = cells

    # The catch-all alternative turns any malformed timestamp into `--`, which casts to a null date.
    iso_date = F.regexp_replace(
        created, rf"\A(?:{CREATION_TIME_FORM}\z|(?s:.*))", "$3-$1-$2"
    )
    digits = F.replace(F.regexp_extract(count, COUNT_FORM, 1), F.lit("_"))
    parsed = F.struct(
        iso_date.try_cast("date").alias("creation_date"),
        digits.try_cast("bigint").alias("number_of_containers"),
    )
    reason = (
        F.when(reduce(or_, (cell.isNull() for cell in cells)), "short_row")
        .when(F.col("creation_date").isNull(), "bad_creation_date")
        .when(F.col("number_of_containers").isNull(), "bad_container_count")
    )
    fields = {
        "status": status,
        "document_declaration_type": declaration_type,
        "consignee": consignee,
        "waybill": waybill,
        "number_of_containers": F.col("number_of_containers"),
        "document_number": document,
        "creation_date": F.col("creation_date"),
    }
    is_valid = F.col("reject_reason").isNull()
    clean_reference = F.btrim(F.replace(reference, F.lit("-")), F.lit(WHITESPACE_CHARS))
    # Predicate pushdown copies a projected expression into every pushed filter. Wrapping the two
    # regexes in a generator (`inline`) ensures that they are evaluated only once per row.
    return (
        df.select("*", F.inline(F.array(parsed)))
        .withColumns({"reference_number": clean_reference, "reject_reason": reason})
        .withColumns({name: F.when(is_valid, value) for name, value in fields.items()})
        .drop("cells")
    )


def eligible_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each accepted listing row to every requested window that contains its date.

    Rows are matched regardless of which crawl captured them. A row in two overlapping windows
    appears twice; duplicate requests for the same window are deduplicated.
    """
    cells = spark.read.schema(LISTING_CELLS).parquet(
        f"{data_dir}/listing_cells.parquet"
    )
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    return (
        parse_declaration_cells(cells)
        .filter(F.col("status") == ACCEPTED_STATUS)
        .join(
            F.broadcast(explode_window_days(requests)),
            F.col("creation_date") == F.col("day"),
        )
        .select(*WINDOW, "row_id", "reference_number", *DECLARATION_FIELDS)
    )


def crawl_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each accepted row in its crawl's window precedes the crawl's cutoff.

    `kept` is false for rows that the crawl misses because the listing was out of order.
    """
    cells = spark.read.schema(LISTING_CELLS).parquet(
        f"{data_dir}/listing_cells.parquet"
    )
    crawls = spark.read.schema(CRAWLS).parquet(f"{data_dir}/crawls.parquet")
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")

    observations = load_accepted_observations(cells)
    return (
        apply_crawl_rules(
            observations, compute_crawl_cutoffs(observations, crawls, requests)
        )
        .filter(
            F.col("creation_date").between(F.col("window_start"), F.col("window_end"))
        )
        .select(
            "row_id",
            "crawl_id",
            *WINDOW,
            "seq",
            "reference_number",
            "creation_date",
            "stop_seq",
            F.col("reject_reason").isNull().alias("kept"),
        )
    )


def load_accepted_observations(cells: DataFrame) -> DataFrame:
    """Parse the listing and return the accepted rows with the columns the crawl rules need.

    The result is checkpointed because the crawl rules read it twice.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    fields = ["reference_number", "status", "creation_date", "reject_reason"]
    return (
        parse_declaration_cells(cells)
        .filter(F.col("status") == ACCEPTED_STATUS)
        .select("row_id", "crawl_id", "seq", *fields)
        .checkpoint()
    )


def compute_crawl_cutoffs(
    declarations: DataFrame, crawls: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the window and cutoff (`stop_seq`) of each crawl with parsed rows and a valid window.

    The listing is expected to be sorted newest first, so the cutoff is the first accepted row
    dated before the window.
    """
    valid_windows = flag_invalid_windows(requests).filter(
        F.col("reject_reason").isNull()
    )
    accepted_date = F.when(F.col("status") == ACCEPTED_STATUS, F.col("creation_date"))
    is_before_window = F.col("accepted_on") < F.col("window_start")
    return (
        declarations.groupBy("crawl_id", accepted_date.alias("accepted_on"))
        .agg(F.min("seq").alias("seq"))
        .join(crawls.join(F.broadcast(valid_windows), "window_id"), "crawl_id")
        .groupBy("crawl_id", "branch", "started_at", "window_id", *WINDOW)
        .agg(F.min(F.when(is_before_window, F.col("seq"))).alias("stop_seq"))
    )


def apply_crawl_rules(declarations: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Join parsed rows to the output of `compute_crawl_cutoffs` and fill in `reject_reason`.

    A row is valid if it has the accepted status, is in its crawl's window and precedes the cutoff.
    """
    is_before_window = F.col("creation_date") < F.col("window_start")
    reason = (
        F.when(F.col("window_start").isNull(), "no_valid_window")
        .when(F.col("status") != ACCEPTED_STATUS, "not_ag")
        .when(
            is_before_window | (F.col("creation_date") > F.col("window_end")),
            "out_of_window",
        )
        .when(F.col("seq") >= F.col("stop_seq"), "after_cutoff")
    )
    # AQE splits a skewed key only if both sides are shuffled for the join itself. The rebalance
    # hint discards the partitioning that `cutoffs` inherits from its aggregation.
    return declarations.join(cutoffs.hint("rebalance"), "crawl_id", "left").withColumn(
        "reject_reason", F.coalesce("reject_reason", reason)
    )


def crawl_resume_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the crawls that have not reached their cutoff, with the page to resume each from.

    A crawl resumes at its first missing page. A cutoff row beyond that gap does not finish it.
    """
    branches = spark.read.schema(BRANCHES).parquet(f"{data_dir}/branches.parquet")
    unfinished = crawl_progress(spark, data_dir, output_dir).filter(
        ~F.col("is_finished")
    )
    next_url = F.concat("listing_url", F.col("next_offset").cast("string"))
    return unfinished.join(branches, "branch", "left").select(
        "crawl_id", "branch", "pages_read", "next_offset", next_url.alias("next_url")
    )


def plan_listing_crawls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan backfill windows for the requested days not covered by a branch's finished crawls.

    A day is due if it falls in any request, even one rejected as too long, and precedes the date
    of the latest crawl. A finished crawl covers the days in its window that had ended when it
    started. Each gap in coverage is split from its start into windows of up to eight days. Writes
    `planned_crawls`; nothing is fetched.
    """
    crawls = spark.read.schema(CRAWLS).parquet(f"{data_dir}/crawls.parquet")
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    branches = spark.read.schema(BRANCHES).parquet(f"{data_dir}/branches.parquet")

    # Dates are epoch days. There are only a few dozen requests, so merge their spans on the driver.
    start, end = (F.unix_date(bound) for bound in WINDOW)
    day_before_crawl = F.unix_date(F.col("started_at").cast("date")) - 1
    last_due_day = crawls.agg(F.max(day_before_crawl)).first()[0]
    spans = []
    due_requests = requests.filter(start <= F.lit(last_due_day)).filter(start <= end)
    for first, last in sorted(
        due_requests.select(start, F.least(end, F.lit(last_due_day))).collect()
    ):
        if spans and first <= spans[-1][1] + 1:
            spans[-1][1] = max(spans[-1][1], last)
        else:
            spans.append([first, last])

    # `collect_set` deduplicates days, so a branch's array does not grow with repeated crawls.
    coverage = (
        crawl_progress(spark, data_dir, output_dir)
        .filter(F.col("is_finished") & (start <= day_before_crawl))
        .select(
            "branch",
            F.explode(F.sequence(start, F.least(end, day_before_crawl))).alias("day"),
        )
        .groupBy("branch")
        .agg(F.collect_set("day").alias("covered"))
    )
    # A gap starts at the span start or after a covered day, and ends at the span end or before one.
    span = F.col("span")
    covered_days = F.coalesce("covered", F.array())

    def find_gap_bounds(span_bound: Column, offset: int) -> Column:
        candidates = F.array_append(
            F.transform(covered_days, lambda day: day + offset), span_bound
        )
        in_span = F.filter(candidates, lambda day: day.between(span[0], span[1]))
        return F.sort_array(F.array_except(in_span, covered_days))

    gaps = F.arrays_zip(
        find_gap_bounds(span[0], 1).alias("first"),
        find_gap_bounds(span[1], -1).alias("last"),
    )
    max_window_days = MAX_WINDOW_SPAN_DAYS + 1
    last_day = F.least(F.col("day") + max_window_days - 1, "last")
    plan = (
        branches.select("branch", "listing_url")
        .distinct()
        .join(coverage, "branch", "left")
        .withColumn("span", F.explode(F.lit(spans).cast("ARRAY<ARRAY<INT>>")))
        .select("branch", "listing_url", F.inline(gaps))
        .withColumn(
            "day", F.explode(F.sequence("first", "last", F.lit(max_window_days)))
        )
        .withColumns(dict(zip(WINDOW, map(F.date_from_unix_date, ["day", last_day]))))
        .select(
            "branch",
            *WINDOW,
            (last_day - F.col("day") + 1).cast("bigint").alias("day_count"),
            folder_name().alias("folder_name"),
            F.concat("listing_url", F.lit("0")).alias("first_url"),
        )
    )

    plan_path = reserve_next_version(
        spark, f"{output_dir or create_scratch_dir(spark)}/planned_crawls"
    )
    plan.write.parquet(plan_path)
    return spark.read.schema(plan.schema).parquet(plan_path)


def crawl_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Compute `pages_read`, `next_offset` and `is_finished` for crawls of valid, non-empty windows."""
    cells = spark.read.schema(LISTING_CELLS).parquet(
        f"{data_dir}/listing_cells.parquet"
    )
    pages = spark.read.schema(LISTING_PAGES).parquet(
        f"{data_dir}/listing_pages.parquet"
    )
    crawls = spark.read.schema(CRAWLS).parquet(f"{data_dir}/crawls.parquet")
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")

    raw_cols = ["crawl_id", "seq", "cells"]
    page_rows = get_cached_listing_rows(pages, output_dir)
    parsed_rows = parse_declaration_cells(
        cells.select(*raw_cols).union(page_rows.select(*raw_cols))
    )
    page_offset = F.col("seq") - F.pmod("seq", ROWS_PER_PAGE)
    accepted_date = F.when(F.col("status") == ACCEPTED_STATUS, F.col("creation_date"))
    is_read = F.col("is_read")

    # The first missing page is either page 0 or follows a page that was read. Generating those
    # candidates lets an aggregation find it without sorting a crawl's pages in a single task.
    candidate_pages = (
        parsed_rows.withColumn(
            "page", F.explode(F.array(page_offset, page_offset + ROWS_PER_PAGE))
        )
        .withColumn("is_read", F.col("page") == page_offset)
        .select(
            "crawl_id",
            "page",
            "is_read",
            F.when(is_read, accepted_date).alias("oldest"),
        )
        .union(crawls.select("crawl_id", F.lit(0), F.lit(False), F.lit(None)))
        .groupBy("crawl_id", "page")
        .agg(F.bool_or("is_read").alias("is_read"), F.min("oldest").alias("oldest"))
    )
    by_oldest_date = candidate_pages.groupBy("crawl_id", "oldest").agg(
        F.count_if(is_read).alias("pages_read"),
        F.min("page").alias("first_page"),
        F.min(F.when(~is_read & (F.col("page") >= 0), F.col("page"))).alias(
            "first_gap"
        ),
    )
    windows = flag_invalid_windows(requests).filter(
        F.col("span_days").between(0, MAX_WINDOW_SPAN_DAYS)
    )
    cutoff_page = F.when(F.col("oldest") < F.col("window_start"), F.col("first_page"))
    return (
        crawls.join(F.broadcast(windows), "window_id")
        .join(by_oldest_date, "crawl_id")
        .groupBy("crawl_id", "branch", "started_at", *WINDOW)
        .agg(
            F.sum("pages_read").alias("pages_read"),
            F.min("first_gap").alias("next_offset"),
            F.min(cutoff_page).alias("stop_page"),
        )
        .withColumn(
            "is_finished", (F.col("stop_page") <= F.col("next_offset")).eqNullSafe(True)
        )
    )


def listing_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily listing pages by extraction result to detect lost sessions and layout changes.

    Each page is classified as blank, error, rowless, short or full; the first match applies.
    """
    pages = spark.read.schema(LISTING_PAGES).parquet(
        f"{data_dir}/listing_pages.parquet"
    )

    html = F.coalesce("html", F.lit(""))
    flagged_pages = pages.withColumns(
        {"is_blank": html == "", "is_error": html.contains(SERVER_ERROR_TEXT)}
    ).withColumn("html", F.when(~F.col("is_error"), html))
    parsed_rows = parse_declaration_cells(
        listing_rows(flagged_pages, keep_rowless_pages=True)
    )

    # Count non-empty pages by their first row, and full pages by a row in the last position.
    position = F.col("seq") - F.col("page_offset")
    is_row = F.col("seq").isNotNull()
    pages_with_rows = F.count_if(position == 0)
    full_pages = F.count_if(position == ROWS_PER_PAGE - 1)
    return parsed_rows.groupBy(
        F.col("captured_at").cast("date").alias("capture_date")
    ).agg(
        (pages_with_rows + F.count_if(~is_row)).alias("pages"),
        F.count_if("is_blank").alias("blank_pages"),
        F.count_if("is_error").alias("error_pages"),
        F.count_if(~is_row & ~F.col("is_blank") & ~F.col("is_error")).alias(
            "rowless_pages"
        ),
        (pages_with_rows - full_pages).alias("short_pages"),
        full_pages.alias("full_pages"),
        F.count_if(is_row).alias("extracted_rows"),
        F.count_if(is_row & F.col("reject_reason").isNotNull()).alias(
            "unparsable_rows"
        ),
    )


def declaration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each declaration's version history (SCD Type 2) from repeated crawls.

    A version is a run of consecutive observations with identical fields. Each reference's
    observations are shuffled once to a single task, except for hot keys.
    """
    ensure_checkpoint_dir(spark)
    cells = spark.read.schema(LISTING_CELLS).parquet(
        f"{data_dir}/listing_cells.parquet"
    )

    observations = (
        parse_declaration_cells(cells)
        .filter(F.col("reject_reason").isNull())
        .withColumn("fields", F.struct(*DECLARATION_FIELDS))
        .select("reference_number", "captured_at", "row_id", "fields")
        .checkpoint()
    )
    regular_rows, hot_key_rows = split_hot_keys(observations, ["reference_number"])
    return (
        _collapse_unchanged_runs(regular_rows, ["reference_number"])
        .withColumnRenamed("run_no", "version_no")
        .unionByName(_build_versions_across_blocks(hot_key_rows))
        .select(
            "reference_number",
            "version_no",
            "fields.*",
            "valid_from",
            "valid_to",
            "sightings",
        )
    )


def _collapse_unchanged_runs(observations: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse each key's consecutive observations with equal `fields` into runs numbered from 1."""
    fields = F.col("fields")
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("captured_at", "row_id")
    return (
        observations.withColumn(
            "is_change", ~fields.eqNullSafe(F.lag(fields).over(ordered_window))
        )
        .withColumn("run_no", F.count_if("is_change").over(ordered_window))
        .groupBy(*keys, "run_no", "fields")
        .agg(F.min("captured_at").alias("valid_from"), F.count("*").alias("sightings"))
        .withColumn("valid_to", F.lead("valid_from").over(key_window.orderBy("run_no")))
    )


def _build_versions_across_blocks(observations: DataFrame) -> DataFrame:
    """Build versions for hot keys, whose observations must be spread over several tasks.

    Observations are range-partitioned into evenly sized blocks. Versions are computed per block
    and then merged across block boundaries.
    """
    partitioned = observations.repartitionByRange(
        "reference_number", "captured_at", "row_id"
    )
    blocks = partitioned.withColumn("block", F.spark_partition_id())
    # Checkpoint so that both uses of `runs` below see the same partition boundaries.
    runs = _collapse_unchanged_runs(blocks, ["reference_number", "block"]).checkpoint()

    # A block's first run continues the previous block's last run if their fields are equal.
    block_window = Window.partitionBy("reference_number").orderBy("block")
    is_continuation = F.col("first_fields").eqNullSafe(
        F.lag("last_fields").over(block_window)
    )
    block_offsets = (
        runs.groupBy("reference_number", "block")
        .agg(
            F.count("*").alias("runs"),
            F.min("valid_from").alias("block_from"),
            F.min_by("fields", "run_no").alias("first_fields"),
            F.max_by("fields", "run_no").alias("last_fields"),
        )
        .withColumn("new_versions", F.col("runs") - is_continuation.cast("bigint"))
        .select(
            "reference_number",
            "block",
            (F.sum("new_versions").over(block_window) - F.col("runs")).alias(
                "versions_before"
            ),
            F.lead("block_from").over(block_window).alias("next_block_from"),
        )
        .filter((F.col("versions_before") > 0) | F.col("next_block_from").isNotNull())
    )
    version_no = F.col("run_no") + F.coalesce("versions_before", F.lit(0))
    return (
        runs.join(block_offsets, ["reference_number", "block"], "left")
        .groupBy("reference_number", version_no.alias("version_no"), "fields")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_block_from"), "block").alias(
                "valid_to"
            ),
            F.sum("sightings").alias("sightings"),
        )
    )


def recrawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the references added or removed in each recrawl compared with the previous crawl.

    A recrawl is a later crawl of the same branch and window. Only rows that pass the crawl rules
    are compared, and crawls with no such rows are skipped.
    """
    ensure_checkpoint_dir(spark)
    cells = spark.read.schema(LISTING_CELLS).parquet(
        f"{data_dir}/listing_cells.parquet"
    )
    crawls = spark.read.schema(CRAWLS).parquet(f"{data_dir}/crawls.parquet")
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")

    # Deduplicate within each crawl: only a row's first occurrence can affect the cutoff.
    observations = (
        parse_declaration_cells(cells)
        .filter(F.col("status") == ACCEPTED_STATUS)
        .groupBy(
            "crawl_id", "reference_number", "status", "creation_date", "reject_reason"
        )
        .agg(F.min("seq").alias("seq"))
    )
    group_keys = ["branch", *WINDOW]
    valid_rows = (
        apply_crawl_rules(
            observations, compute_crawl_cutoffs(observations, crawls, requests)
        )
        .filter(F.col("reject_reason").isNull())
        .select(*group_keys, "started_at", "crawl_id", "reference_number")
        .checkpoint()
    )
    non_empty_crawls = valid_rows.drop("reference_number").distinct()
    crawl_pairs = (
        with_previous_row(
            non_empty_crawls, group_keys, ["started_at", "crawl_id"], ["crawl_id"]
        )
        .filter(F.col("previous").isNotNull())
        .select(
            "crawl_id",
            F.col("previous.crawl_id").alias("previous_crawl_id"),
            *group_keys,
        )
        .withColumn("seen_by", F.explode(F.array("crawl_id", "previous_crawl_id")))
    )
    return (
        valid_rows.select(F.col("crawl_id").alias("seen_by"), "reference_number")
        .join(crawl_pairs, "seen_by")
        .groupBy("crawl_id", "previous_crawl_id", *group_keys, "reference_number")
        .agg(
            F.bool_or(F.col("seen_by") == F.col("crawl_id")).alias("in_later"),
            F.bool_or(F.col("seen_by") == F.col("previous_crawl_id")).alias(
                "in_earlier"
            ),
        )
        .filter(F.col("in_later") != F.col("in_earlier"))
        .withColumn(
            "change_kind", F.when(F.col("in_later"), "appeared").otherwise("vanished")
        )
        .drop("in_later", "in_earlier")
    )

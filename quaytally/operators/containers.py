"""Extract and validate declared container numbers, and match them with terminal arrivals.

The placeholder container is a hot key in both declarations and events. To limit skew, every join
below first reduces at least one side to a few rows per container.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import (
    ensure_checkpoint_dir,
    get_latest_version,
    reserve_next_version,
    create_scratch_dir,
)
from quaytally.functions.values import (
    FULL_CONTAINER,
    PLACEHOLDER_CONTAINER,
    RELEASED,
    ANCHORED_CONTAINER_PATTERN,
    check_digit,
    declared_container,
    listed_containers,
    release_status,
)
from quaytally.incremental import (
    upsert_latest_per_reference,
    filter_by_references,
    select_references,
)
from quaytally.operators.documents import current_documents, get_latest_documents
from quaytally.operators.hot_keys import with_prefix_sums, with_previous_row
from quaytally.operators.listings import read_selected_requests
from quaytally.operators.terminals import ARRIVAL, parse_events
from quaytally.schemas import (
    DECLARATION_TEXTS,
    DETAIL_READS,
    LEDGER_KEY,
    LEDGER_ROWS,
    TERMINAL_EVENTS,
    WINDOW,
)
from quaytally.stores import (
    read_current_events,
    read_current_ledger,
    read_current_texts,
    list_text_folders,
)

# A declaration matches arrivals within this many days, starting on its creation date.
ARRIVAL_HORIZON_DAYS = 14
# A container cannot be exported twice within this many days.
MIN_REUSE_DAYS = 7
# Number of salt buckets used to spread the placeholder container's declarations in a join.
PLACEHOLDER_SALTS = 64
# Mask width for fuzzy matching: two numbers join if they are equal outside the mask. A wider mask
# shuffles fewer rows, but each extra masked digit allows ten times as many false candidates.
TYPO_GAP = 3


def extract_container_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each declaration's container number from the latest text of its PDF.

    Only the first container line is read, and its value is not validated. Use
    `declared_container_counts` and `container_number_checks` to find the affected declarations.
    """
    texts = spark.read.schema(DECLARATION_TEXTS).parquet(
        f"{data_dir}/declaration_texts.parquet"
    )
    return latest_containers(texts).drop("text_time")


def latest_containers(texts: DataFrame) -> DataFrame:
    """Return the `text_id`, `container_number` and `text_time` of each reference's latest text.

    The number is extracted before the aggregation to avoid shuffling the full texts.
    """
    number = declared_container(F.col("first_page_text")).alias("container_number")
    return (
        texts.select(
            "reference_number", F.struct("captured_at", "text_id", number).alias("text")
        )
        .groupBy("reference_number")
        .agg(F.max("text").alias("latest"))
        .select(
            "reference_number",
            "latest.text_id",
            "latest.container_number",
            F.col("latest.captured_at").alias("text_time"),
        )
    )


def current_containers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the `container_number` from each reference's latest text or decoded PDF.

    With `output_dir`, the result is upserted into a table bucketed by reference, and only new texts
    are read. If `references` is given and the table does not exist yet, it is not created and the
    texts are filtered to those references instead.
    """
    table_dir = f"{output_dir}/latest_containers"
    order = ["text_time", "text_id"]
    if output_dir and (references is None or get_latest_version(spark, table_dir)):
        texts = [(DECLARATION_TEXTS, list_text_folders(spark, data_dir, output_dir))]
        latest = upsert_latest_per_reference(
            spark, table_dir, texts, latest_containers, order
        )
    else:
        texts = read_current_texts(spark, data_dir, output_dir)
        latest = latest_containers(filter_by_references(texts, references))
    return latest.select("reference_number", "container_number")


def declared_container_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the containers in each declaration and compare their count with the declared count.

    The report tracks only one container per declaration, so the others are not traced. A `verdict`
    of `fewer` or `more` means that the PDF and the listing disagree.
    """
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    texts = spark.read.schema(DECLARATION_TEXTS).parquet(
        f"{data_dir}/declaration_texts.parquet"
    )

    listed_count = F.array_size("containers")
    declared_count = F.col("number_of_containers")
    verdict = (
        F.when(listed_count == declared_count, "equal")
        .when(listed_count < declared_count, "fewer")
        .when(listed_count > declared_count, "more")
        .otherwise("no_text")
    )
    return (
        ledger.select(*LEDGER_KEY, "number_of_containers")
        .distinct()
        .join(get_latest_container_lists(texts), "reference_number", "left")
        .select(
            *LEDGER_KEY, "number_of_containers", "containers", verdict.alias("verdict")
        )
    )


def get_latest_container_lists(texts: DataFrame) -> DataFrame:
    """Return all `containers` found anywhere in each reference's latest text."""
    numbers = listed_containers(F.col("first_page_text")).alias("containers")
    return (
        texts.select(
            "reference_number",
            F.struct("captured_at", "text_id", numbers).alias("text"),
        )
        .groupBy("reference_number")
        .agg(F.max("text").alias("latest"))
        .select("reference_number", "latest.containers")
    )


def container_number_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format and ISO 6346 check digit of every number in declarations and events.

    A mistyped number is a common reason why a declared container is not found at any terminal.
    """
    raw_events = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )
    texts = spark.read.schema(DECLARATION_TEXTS).parquet(
        f"{data_dir}/declaration_texts.parquet"
    )

    number = F.col("container_number")
    numbers = (
        latest_containers(texts)
        .select("container_number", F.lit(True).alias("is_declared"))
        .union(raw_events.select("container", F.lit(False)))
        .filter(number.isNotNull())
        .groupBy("container_number")
        .agg(
            F.count_if(~F.col("is_declared")).alias("event_rows"),
            F.count_if("is_declared").alias("declarations"),
        )
    )
    verdict = (
        F.when(F.col("expected_digit").isNull(), "bad_form")
        .when(number.endswith(F.col("expected_digit").cast("string")), "valid")
        .otherwise("bad_check_digit")
    )
    return numbers.withColumn("expected_digit", check_digit(number)).withColumn(
        "verdict", verdict
    )


def container_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_ids: Sequence[int] = (),
) -> DataFrame:
    """Look up every arrival of each declared container in the exports of its window.

    Arrivals are not deduplicated. A container with no arrival yields one row with `found` false.
    With `output_dir`, the lookup uses the ledgers and exports stored there. With `window_ids`,
    only the windows of those requests are read.
    """
    ensure_checkpoint_dir(spark)
    requests = read_selected_requests(spark, data_dir, window_ids)
    ledger = read_current_ledger(spark, data_dir, output_dir, requests)
    references = select_references(ledger) if window_ids else None
    containers = current_containers(spark, data_dir, output_dir, references)
    events = read_current_events(spark, data_dir, output_dir, requests)

    join_keys = [*WINDOW, "container_number"]
    declared = (
        ledger.select(*LEDGER_KEY)
        .distinct()
        .join(containers, "reference_number")
        .select(*join_keys)
        .filter(F.col("container_number").isNotNull())
        .distinct()
        .checkpoint()
    )
    arrivals = events.filter(F.col("is_arrival"))

    # A single left join would put the skewed arrivals on the side that AQE cannot split.
    found = arrivals.join(declared, join_keys, "left_semi").select(
        *join_keys, F.lit(True).alias("found"), "terminal", "event_ts"
    )
    missing = declared.join(
        arrivals.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return found.unionByName(
        missing.withColumn("found", F.lit(False)), allowMissingColumns=True
    )


def arrivals_across_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each declared container's first arrival within two weeks, in any window's exports.

    A container declared late in a week often arrives the next week, outside the report's window.
    `lag_minutes` is measured from midnight at the start of the declaration's creation date.
    """
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    texts = spark.read.schema(DECLARATION_TEXTS).parquet(
        f"{data_dir}/declaration_texts.parquet"
    )
    raw_events = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    declared = (
        ledger.groupBy("reference_number")
        .agg(F.min_by("creation_date", F.struct(*WINDOW)).alias("creation_date"))
        .join(latest_containers(texts).drop("text_id", "text_time"), "reference_number")
        .filter(F.col("container_number") != "")
    )
    return with_first_arrival(declared, parse_events(raw_events))


def with_first_arrival(
    declared: DataFrame,
    events: DataFrame,
    horizon_days: int | None = ARRIVAL_HORIZON_DAYS,
) -> DataFrame:
    """Add `arrived_at`, `terminal` and `lag_minutes` to rows with a container and a creation date.

    This is a forward as-of join. A container's first arrival of each day matches the declarations
    created after its previous arrival day, limited to the horizon if one is set. These date ranges
    do not overlap, so a declaration matches at most one. Dates are binned into periods of
    `horizon_days` to limit the comparisons in the range join. The placeholder container is salted.
    """
    horizon_days = horizon_days or date.max.toordinal()
    previous_day = F.lag("day").over(
        Window.partitionBy("container_number").orderBy("day")
    )
    range_start = F.greatest(
        F.date_add(previous_day, 1), F.date_sub("day", horizon_days - 1)
    )
    first_period, last_period, creation_period = (
        F.floor(F.unix_date(day) / horizon_days)
        for day in ("answers_from", "day", "creation_date")
    )
    is_placeholder = F.col("container_number") == PLACEHOLDER_CONTAINER
    num_salts = F.when(is_placeholder, PLACEHOLDER_SALTS).otherwise(1)
    arrival_days = (
        events.filter(F.col("is_arrival"))
        .groupBy("container_number", F.col("event_ts").cast("date").alias("day"))
        .agg(F.min(F.struct("event_ts", "terminal")).alias("first"))
        .withColumn("answers_from", range_start)
        .withColumn("period", F.explode(F.sequence(first_period, last_period)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .withColumnRenamed("container_number", "arrived_container")
    )
    join_condition = (
        (F.col("container_number") == F.col("arrived_container"))
        & (creation_period == F.col("period"))
        & (F.pmod(F.hash("reference_number"), num_salts) == F.col("salt"))
        & F.col("creation_date").between(F.col("answers_from"), F.col("day"))
    )
    arrived_at = F.col("first.event_ts")
    lag_hours = F.datediff("day", "creation_date") * 24 + F.hour(arrived_at)
    return declared.join(arrival_days, join_condition, "left").select(
        *declared.columns,
        arrived_at.alias("arrived_at"),
        "first.terminal",
        (lag_hours * 60 + F.minute(arrived_at)).cast("bigint").alias("lag_minutes"),
    )


def customs_hold_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    free_days: int = 3,
) -> DataFrame:
    """List the containers held unreleased at a terminal, with their chargeable storage days.

    A hold starts at the container's first arrival since its declaration, with no horizon limit.
    It ends at the last read that showed the full container unreleased before any read showed a
    release, so a release that later disappears from the page does not extend it. The
    placeholder container is excluded because its arrivals belong to other shipments.
    """
    ensure_checkpoint_dir(spark)
    reads = spark.read.schema(DETAIL_READS).parquet(f"{data_dir}/detail_reads.parquet")
    ledger = read_current_ledger(spark, data_dir, output_dir)
    texts = read_current_texts(spark, data_dir, output_dir)
    events = read_current_events(spark, data_dir, output_dir)

    is_released = release_status(F.col("release_cells")).eqNullSafe(RELEASED)
    release_counts = (
        reads.filter(~F.col("server_error") & F.col("release_cells").isNotNull())
        .filter(is_released | (F.col("container_type") == FULL_CONTAINER))
        .groupBy("reference_number", "captured_at")
        .agg(F.count_if(is_released).alias("releases"))
    )
    sum_exprs = {"releases_before": F.col("releases")}
    last_unreleased = (
        with_prefix_sums(
            release_counts, ["captured_at"], sum_exprs, keys=["reference_number"]
        )
        .filter(F.col("releases_before") + F.col("releases") == 0)
        .groupBy("reference_number")
        .agg(F.max("captured_at").alias("last_unreleased_at"))
    )
    declared = (
        ledger.groupBy("reference_number")
        .agg(
            F.min_by(F.struct("consignee", "creation_date"), F.struct(*WINDOW)).alias(
                "leading"
            )
        )
        .select("reference_number", "leading.*")
        .join(last_unreleased, "reference_number")
        .join(latest_containers(texts), "reference_number")
        .filter(~F.col("container_number").isin("", PLACEHOLDER_CONTAINER))
    )
    held_days = F.datediff(
        F.col("last_unreleased_at").cast("date"), F.col("arrived_at").cast("date")
    )
    return (
        with_first_arrival(declared, events, horizon_days=None)
        .filter(F.col("arrived_at") < F.col("last_unreleased_at"))
        .select(
            "reference_number",
            "consignee",
            "container_number",
            "terminal",
            "arrived_at",
            "last_unreleased_at",
            held_days.cast("bigint").alias("held_days"),
            F.greatest(held_days - free_days, F.lit(0))
            .cast("bigint")
            .alias("chargeable_days"),
        )
    )


def undeclared_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the arrivals with no matching declaration in the preceding two weeks.

    This is the reverse reconciliation, and it considers every container listed in a declaration.
    `last_declared` is the container's latest declaration date on or before the arrival, if any.
    """
    ensure_checkpoint_dir(spark)
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    texts = spark.read.schema(DECLARATION_TEXTS).parquet(
        f"{data_dir}/declaration_texts.parquet"
    )
    raw_events = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    arrivals = (
        parse_events(raw_events)
        .filter(F.col("is_arrival"))
        .select(*ARRIVAL, F.col("event_ts").cast("date").alias("day"))
        .distinct()
        .checkpoint()
    )
    declared_days = (
        ledger.select("reference_number", "creation_date")
        .distinct()
        .join(get_latest_container_lists(texts), "reference_number")
        .select(
            F.explode("containers").alias("container_number"),
            F.col("creation_date").alias("day"),
            F.col("creation_date").alias("declared_on"),
        )
    )

    # Backward as-of join: union both sides into one row per container and day, then forward-fill.
    running_window = Window.partitionBy("container_number").orderBy("day")
    days_since_declared = F.datediff("day", "last_declared")
    unmatched_days = (
        arrivals.select("container_number", "day")
        .unionByName(declared_days, allowMissingColumns=True)
        .groupBy("container_number", "day")
        .agg(F.max("declared_on").alias("declared_on"))
        .withColumn("last_declared", F.max("declared_on").over(running_window))
        .filter(
            days_since_declared.isNull() | (days_since_declared >= ARRIVAL_HORIZON_DAYS)
        )
    )
    return arrivals.join(unmatched_days, ["container_number", "day"]).select(
        *ARRIVAL, "last_declared"
    )


def allocate_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon_days: int = ARRIVAL_HORIZON_DAYS,
    saved_pages: bool = False,
) -> DataFrame:
    """Match declared full containers to arrivals one to one, keeping unmatched rows on both sides.

    In the report, one arrival may match many shipments. Here each container in a full-container
    declaration is a claim, and claims are processed in order of date, then reference. Each gets its
    container's first unallocated arrival within `horizon_days`, starting on its creation date.

    A claim's `outcome` is `matched`, `contested` if earlier claims took all eligible arrivals, or
    `no_arrival` if there were none. An unallocated arrival is `unclaimed`. The result is written
    to `allocations`, partitioned by `outcome`.
    """
    ensure_checkpoint_dir(spark)
    ledger = read_current_ledger(spark, data_dir, output_dir)
    documents = current_documents(spark, data_dir, output_dir, saved_pages)
    texts = read_current_texts(spark, data_dir, output_dir)
    events = read_current_events(spark, data_dir, output_dir)

    full_containers = documents.filter(F.col("container_type") == FULL_CONTAINER)
    claims = (
        ledger.groupBy("reference_number")
        .agg(F.min_by("creation_date", F.struct(*WINDOW)).alias("creation_date"))
        .join(full_containers, "reference_number", "left_semi")
        .join(get_latest_container_lists(texts), "reference_number")
        .withColumn("container_number", F.explode("containers"))
        .select("container_number", "reference_number", "creation_date")
    )
    arrivals = events.filter(F.col("is_arrival")).select(*ARRIVAL).distinct()
    allocations = match_claims_to_arrivals(claims, arrivals, horizon_days)

    path = reserve_next_version(
        spark, f"{output_dir or create_scratch_dir(spark)}/allocations"
    )
    allocations.write.partitionBy("outcome").parquet(path)
    return spark.read.schema(allocations.schema).parquet(path)


def match_claims_to_arrivals(
    claims: DataFrame, arrivals: DataFrame, horizon_days: int
) -> DataFrame:
    """Match `claims` (container_number, reference_number, creation_date) to distinct `arrivals`.

    All claims have the same horizon, so a container's arrivals are allocated in FIFO order, and
    each day's claims get a run of consecutive arrivals. Only the run boundaries are computed
    sequentially, from daily counts. Claims and arrivals are indexed in evenly sized range
    partitions and joined on the index, so the placeholder container does not cause skew.
    """
    container_key = ["container_number"]
    claims = with_prefix_sums(
        claims,
        ["reference_number"],
        {"turn": F.lit(1)},
        [*container_key, "creation_date"],
    )
    arrivals = with_prefix_sums(
        arrivals, ["event_ts", "terminal"], {"place": F.lit(1)}, container_key
    )

    # The arrivals eligible for a day's claims have an index (`place`) in the range [low, high).
    by_day = Window.partitionBy(*container_key).orderBy("day")
    low, high = (
        F.zeroifnull(
            F.sum("arrivals").over(by_day.rangeBetween(Window.unboundedPreceding, end))
        )
        for end in (-1, horizon_days - 1)
    )
    claim_day = F.unix_date("creation_date")
    arrival_day = F.unix_date(F.col("event_ts").cast("date"))
    run_type = "STRUCT<day: INT, first: BIGINT, taken: BIGINT, has_arrivals: BOOLEAN>"

    def append_run(acc: Column, day: Column) -> Column:
        previous_run = F.try_element_at(acc, F.lit(-1))
        first_index = F.greatest(
            day["low"], previous_run["first"] + previous_run["taken"]
        )
        num_allocated = F.least(day["claims"], day["high"] - first_index)
        run = F.struct(day["day"], first_index, num_allocated, day["high"] > day["low"])
        return F.array_append(acc, run.cast(run_type))

    days = F.sort_array(F.collect_list(F.struct("day", "claims", "low", "high")))
    runs = (
        claims.select(*container_key, claim_day.alias("day"), F.lit(1).alias("claim"))
        .union(arrivals.select(*container_key, arrival_day, F.lit(0)))
        .groupBy(*container_key, "day")
        .agg(
            F.sum("claim").alias("claims"), F.sum(1 - F.col("claim")).alias("arrivals")
        )
        .withColumns({"low": low, "high": high})
        .filter(F.col("claims") > 0)
        .groupBy(*container_key)
        .agg(
            F.aggregate(days, F.array().cast(f"ARRAY<{run_type}>"), append_run).alias(
                "runs"
            )
        )
        .select(*container_key, F.inline("runs"))
        .withColumn("creation_date", F.date_from_unix_date("day"))
    )

    # Unmatched claims get negative indexes, which spreads them across partitions in the join.
    rank = F.col("turn")
    arrival_index = F.when(rank < F.col("taken"), F.col("first") + rank).otherwise(
        -1 - rank
    )
    outcome = (
        F.when(F.isnull("reference_number"), "unclaimed")
        .when(F.isnotnull("event_ts"), "matched")
        .when(F.col("has_arrivals"), "contested")
        .otherwise("no_arrival")
        .alias("outcome")
    )
    return (
        claims.join(runs, [*container_key, "creation_date"])
        .withColumn("place", arrival_index)
        .join(arrivals, [*container_key, "place"], "full")
        .select(
            *container_key,
            "reference_number",
            "creation_date",
            "terminal",
            "event_ts",
            outcome,
        )
    )


def container_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest arrived containers within one edit of a declared number that has no arrival.

    Two numbers one edit apart are equal outside a short substring, so masked patterns serve as
    blocking keys. An arrived number gets one pattern per `TYPO_GAP` characters, with those
    characters masked. A missing number gets the same masks for each length reachable in one edit.
    After an equi-join on the pattern, the masked substrings are compared to classify the edit.
    """
    ensure_checkpoint_dir(spark)
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    texts = spark.read.schema(DECLARATION_TEXTS).parquet(
        f"{data_dir}/declaration_texts.parquet"
    )
    raw_events = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    declared = (
        ledger.select(*LEDGER_KEY)
        .distinct()
        .join(latest_containers(texts), "reference_number")
        .select(*WINDOW, "container_number", F.lit(False).alias("is_arrival"))
    )
    arrived = (
        parse_events(raw_events).filter(F.col("is_arrival")).select(*declared.columns)
    )
    normalized = F.col("plain")
    has_arrived = F.col("has_arrived")
    numbers = (
        declared.union(arrived)
        .groupBy(*WINDOW, "container_number")
        .agg(F.bool_or("is_arrival").alias("has_arrived"))
        .withColumn(
            "plain", F.upper(F.regexp_replace("container_number", "[^A-Za-z0-9]+", ""))
        )
        .checkpoint()
    )

    # Drop values too long to be within one edit of anything on the other side, such as misparsed
    # lines of text. They would explode into as many variants as they have characters.
    max_lengths = numbers.agg(
        F.max(F.when(has_arrived, F.length(normalized))),
        F.max(F.when(~has_arrived, F.length(normalized))),
    ).first()
    length = F.length(normalized)
    numbers = numbers.filter(
        length.between(1, min(max_len or 0 for max_len in max_lengths) + 1)
    )

    start = F.col("start")
    size = F.col("size")
    variant = F.col("reading")
    mask_starts = F.sequence(F.lit(1), size, F.lit(TYPO_GAP))
    pattern, masked_chars = _mask_substring(normalized, start, size)
    arrived_patterns = (
        numbers.filter(has_arrived)
        .withColumn("size", length)
        .withColumn("start", F.explode(mask_starts))
        .select(*WINDOW, pattern, "container_number", masked_chars.alias("seen"))
        .withColumnRenamed("container_number", "candidate")
    )

    # No single mask covers a swap across a mask boundary, so add a swapped variant for the second.
    both_variants = F.array_distinct(
        F.array(normalized, _transpose_adjacent_chars(normalized, start - 1))
    )
    variants = F.when((size == length) & (start > 1), both_variants).otherwise(
        F.array(normalized)
    )
    pattern, masked_chars = _mask_substring(variant, start, size)
    inner_swaps = F.array(
        *(
            _transpose_adjacent_chars(masked_chars, F.lit(pos))
            for pos in range(1, TYPO_GAP)
        )
    )
    swaps = F.when(variant != normalized, F.array(masked_chars)).when(
        size == length, inner_swaps
    )
    missing_patterns = (
        numbers.filter(~has_arrived)
        .withColumn(
            "size", F.explode(F.sequence(F.greatest(length - 1, F.lit(1)), length + 1))
        )
        .withColumn("start", F.explode(mask_starts))
        .withColumn("reading", F.explode(variants))
        .withColumns(
            {"typed": F.when(variant == normalized, masked_chars), "swaps": swaps}
        )
        .select(*WINDOW, pattern, "container_number", "typed", "swaps")
    )

    declared_chars = F.col("typed")
    arrived_chars = F.col("seen")
    length_diff = F.length(arrived_chars) - F.length(declared_chars)
    char_edit_kind = (
        F.when(length_diff > 0, "insert")
        .when(length_diff < 0, "delete")
        .otherwise("replace")
    )
    edit_kind = (
        F.when(declared_chars == arrived_chars, "format")
        .when(F.levenshtein(declared_chars, arrived_chars) == 1, char_edit_kind)
        .when(F.array_contains("swaps", arrived_chars), "swap")
    )
    # Deduplicate: numbers that are equal after normalization match on every mask, and repeated
    # characters can make other pairs match more than once.
    return (
        missing_patterns.join(arrived_patterns, ["pattern", *WINDOW])
        .filter(edit_kind.isNotNull())
        .select(*WINDOW, "container_number", "candidate", edit_kind.alias("edit_kind"))
        .distinct()
    )


def _mask_substring(text: Column, start: Column, size: Column) -> tuple[Column, Column]:
    """Return a `pattern` of `size` characters masked with `*` at `start`, and the masked substring.

    The pattern keeps the text's prefix and suffix, so the mask absorbs any difference in length.
    """
    width = F.least(F.lit(TYPO_GAP), size - start + 1)
    suffix = F.right(text, size - start + 1 - width)
    pattern = F.concat(F.left(text, start - 1), F.repeat(F.lit("*"), width), suffix)
    return pattern.alias("pattern"), F.substr(
        text, start, width + F.length(text) - size
    )


def _transpose_adjacent_chars(text: Column, pos: Column) -> Column:
    """Swap the character at `pos` with the next one, if there is one."""
    return F.overlay(text, F.reverse(F.substr(text, pos, F.lit(2))), pos)


def double_declared_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag full containers that appear in two declarations within a week.

    A single arrival would match both. Each declaration is compared only with the previous one for
    the same container.
    """
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    reads = spark.read.schema(DETAIL_READS).parquet(f"{data_dir}/detail_reads.parquet")
    texts = spark.read.schema(DECLARATION_TEXTS).parquet(
        f"{data_dir}/declaration_texts.parquet"
    )

    full_containers = get_latest_documents(reads).filter(
        F.col("container_type") == FULL_CONTAINER
    )
    claims = (
        ledger.groupBy("reference_number")
        .agg(F.min_by("creation_date", F.struct(*WINDOW)).alias("creation_date"))
        .join(full_containers, "reference_number")
        .join(latest_containers(texts), "reference_number")
        .filter(F.col("container_number").rlike(ANCHORED_CONTAINER_PATTERN))
        .select("reference_number", "container_number", "creation_date")
    )
    order = ["creation_date", "reference_number"]
    days_apart = F.datediff("creation_date", "previous.creation_date")
    return (
        with_previous_row(claims, ["container_number"], order, carried=order)
        .filter(days_apart <= MIN_REUSE_DAYS)
        .select(
            *claims.columns,
            F.col("previous.reference_number").alias("previous_reference"),
            days_apart.cast("bigint").alias("days_apart"),
        )
    )

"""Sequential end-to-end runs against the same stores, either per window or up to a cutoff time.

Each run commits its ledger changes atomically with its run records. After a failure, a run is
either fully committed or not committed at all, and restarting the job resumes from that state.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytally.folders import (
    ensure_checkpoint_dir,
    reserve_next_version,
    create_scratch_dir,
    materialize,
)
from quaytally.functions.values import ACCEPTED_STATUS
from quaytally.incremental import filter_by_references, select_references
from quaytally.logs import keep_all
from quaytally.operators.calls import apply_new_calls
from quaytally.operators.containers import current_containers, latest_containers
from quaytally.operators.documents import current_documents, merge_latest_documents
from quaytally.operators.listings import (
    apply_crawl_rules,
    flag_invalid_windows,
    read_selected_requests,
    compute_crawl_cutoffs,
    parse_declaration_cells,
)
from quaytally.operators.terminals import ARRIVAL
from quaytally.overlap import meanwhile
from quaytally.plans.exports import land_terminal_exports
from quaytally.plans.reports import (
    ALL_LEDGER_FIELDS,
    REPORT,
    REPORT_FIELDS,
    build_shipment_outcomes,
)
from quaytally.schemas import (
    CRAWLS,
    DECLARATION_FIELDS,
    DETAIL_PAGES,
    DETAIL_READS,
    LEDGER_CALLS,
    LEDGER_COLUMNS,
    LEDGER_KEY,
    LISTING_CELLS,
    LISTING_PAGES,
    RUN_WINDOWS,
    WINDOW,
)
from quaytally.sources.pages import get_cached_detail_visits, get_cached_listing_rows
from quaytally.stores import (
    CRAWL,
    LedgerStore,
    WindowDates,
    read_current_events,
    read_current_ledger,
    read_current_texts,
    build_window_filter,
    open_ledger_store,
    collect_windows,
)

# Ledger store tables that track processed requests and their per-key outcomes.
SERVED = "served_requests"
SERVED_REQUESTS = "window_id BIGINT"
REQUEST_OUTCOMES = "request_outcomes"
REQUEST_ROWS = (
    f"{REPORT}, added BOOLEAN, reject_reason STRING, window_id BIGINT, fate STRING"
)

# The equivalent tables for cutoff-based runs.
RUNS = "runs_so_far"
RUN_ROWS = "run_no BIGINT, cutoff TIMESTAMP_NTZ"
RUN_OUTCOMES = "run_outcomes"
JUDGED_ROWS = f"{REPORT}, reject_reason STRING, run_no BIGINT, fate STRING"

# Statuses of an evaluated key, stored in the `fate` partition column of the outcome tables.
REPORTED = "reported"
REMOVED = "removed"
WAITING = "waiting"
# Keys whose page was visited but is unusable are removed. Other keys may still be reported later.
FINAL_REASONS = ["server_error", "no_release_table", "missing_field"]


def run_window_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_ids: Sequence[int] = (),
) -> DataFrame:
    """Process each requested window as an independent run, from crawls to report.

    A run ingests its window's downloads, adds keys from its own crawls to the ledger, evaluates
    every key in that ledger, and removes those without a valid document. Other windows are not
    modified. `window_ids` selects the requests; by default all are processed, and requests with
    the same dates run sequentially.

    Each request is processed once, and reruns return its stored rows. These are written to
    `request_outcomes`, partitioned by request and key status (reported, removed or waiting). An
    invalid request modifies no store and returns one row with its `reject_reason`.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    is_selected = (
        F.col("window_id").isin(list(window_ids)) if window_ids else F.lit(True)
    )
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    requests = flag_invalid_windows(requests.filter(is_selected))
    if unknown_ids := set(window_ids) - {
        request.window_id for request in requests.collect()
    }:
        raise ValueError(f"These requests are not known: {sorted(unknown_ids)}")

    # There are only a few dozen requests to collect. Batch n holds each window's n-th request.
    processed = open_ledger_store(spark, data_dir, output_dir).record(
        SERVED, SERVED_REQUESTS
    )
    pending = requests.filter(F.isnull("reject_reason")).join(
        processed, "window_id", "left_anti"
    )
    request_counts = Counter()
    batches = defaultdict(list)
    for window_id, *window in sorted(
        pending.select("window_id", *WINDOW).distinct().collect()
    ):
        batches[request_counts[tuple(window)]].append(window_id)
        request_counts[tuple(window)] += 1
    if batches:
        _process_requests(
            spark, data_dir, output_dir, list(batches.values()), bool(window_ids)
        )

    rejected = requests.dropna(subset="reject_reason").select(
        "window_id", *WINDOW, "reject_reason"
    )
    rejected.write.parquet(
        reserve_next_version(spark, f"{output_dir}/refused_requests")
    )
    outcomes = open_ledger_store(spark, data_dir, output_dir).record(
        REQUEST_OUTCOMES, REQUEST_ROWS
    )
    return (
        outcomes.filter(is_selected)
        .unionByName(rejected, allowMissingColumns=True)
        .select("window_id", *LEDGER_KEY, "added", "reject_reason", *REPORT_FIELDS)
    )


def _process_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    waves: list[list[int]],
    is_choice: bool,
) -> None:
    """Process the request batches in `waves`. No two requests in a batch have the same dates.

    Exports, crawls, documents and containers are prepared concurrently, once for all batches. If
    specific requests were selected (`is_choice`), only their references' pages and texts are parsed.
    """
    window_ids = [window_id for batch in waves for window_id in batch]
    with meanwhile(spark) as submit:
        submit(
            land_terminal_exports, spark, data_dir, output_dir, window_ids=window_ids
        )
        crawl_future = submit(_first_sightings, spark, data_dir, output_dir, window_ids)
        references = None
        if is_choice:
            selected = read_selected_requests(spark, data_dir, window_ids)
            keys = read_current_ledger(spark, data_dir, output_dir, selected).select(
                *LEDGER_KEY
            )
            references = select_references(
                keys.union(crawl_future.result().select(*LEDGER_KEY))
            )
        documents_future = submit(
            current_documents, spark, data_dir, output_dir, True, references
        )
        containers = current_containers(spark, data_dir, output_dir, references)
    crawled_rows = crawl_future.result()
    documents = documents_future.result()

    for batch in waves:
        requests = read_selected_requests(spark, data_dir, batch)
        ledgers = open_ledger_store(spark, data_dir, output_dir).within(requests)
        events = read_current_events(spark, data_dir, output_dir, requests)

        new_rows = (
            crawled_rows.filter(F.col("window_id").isin(batch))
            .join(ledgers.rows.select(*LEDGER_KEY).distinct(), LEDGER_KEY, "left_anti")
            .withColumns(
                {"scraped": F.lit(False), "origin": F.lit(CRAWL), "added": F.lit(True)}
            )
        )
        existing_rows = ledgers.rows.withColumn("added", F.lit(False))
        rows = existing_rows.unionByName(new_rows, allowMissingColumns=True)
        outcome_columns = ["added", "reject_reason", "window_id", "fate"]
        outcomes = (
            build_shipment_outcomes(
                rows, documents, containers, events, [*ALL_LEDGER_FIELDS, "added"]
            )
            .join(F.broadcast(requests), WINDOW)
            .withColumn("fate", _key_status(is_final=F.col("stage") == "document"))
            .select(*LEDGER_COLUMNS, "origin", "report", *outcome_columns)
            .hint("rebalance", *WINDOW)
            .checkpoint()
        )

        is_retained = F.col("fate") != REMOVED
        evaluated = outcomes.select(*LEDGER_KEY, "report.*", *outcome_columns)
        ledgers.commit(
            outcomes.filter(is_retained),
            outcomes.filter(F.col("added") == is_retained),
            ledgers.extend_record(
                REQUEST_OUTCOMES, evaluated, partition_by=["window_id", "fate"]
            ),
            ledgers.extend_record(SERVED, requests.select("window_id"), keep_all),
        )


def _first_sightings(
    spark: SparkSession, data_dir: str, output_dir: str, window_ids: list[int]
) -> DataFrame:
    """Return the earliest valid crawl row per request and reference, from saved pages or cells."""
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    crawls = spark.read.schema(CRAWLS).parquet(f"{data_dir}/crawls.parquet")
    pages = spark.read.schema(LISTING_PAGES).parquet(
        f"{data_dir}/listing_pages.parquet"
    )
    cells = spark.read.schema(LISTING_CELLS).parquet(
        f"{data_dir}/listing_cells.parquet"
    )

    # Materialize the crawls so Spark knows their size. If they are small, no captures are shuffled.
    crawls = materialize(crawls.filter(F.col("window_id").isin(window_ids)))
    crawl_pages = materialize(pages.join(crawls, "crawl_id", "left_semi"))
    crawl_cells = cells.join(crawls, "crawl_id", "left_semi")
    capture_columns = ["crawl_id", "seq", "captured_at", "cells"]
    page_rows = get_cached_listing_rows(crawl_pages, output_dir).select(
        *capture_columns, F.lit(False), "page_id"
    )
    cell_rows = crawl_cells.select(
        *capture_columns, F.lit(True).alias("is_read"), F.col("row_id").alias("id")
    )

    # Only accepted rows can be kept or end a crawl.
    rows = materialize(
        parse_declaration_cells(cell_rows.union(page_rows)).filter(
            F.col("status") == ACCEPTED_STATUS
        )
    )
    earliest_row = F.min(
        F.struct("captured_at", "is_read", "id", "seq", *DECLARATION_FIELDS)
    )
    return materialize(
        apply_crawl_rules(rows, compute_crawl_cutoffs(rows, crawls, requests))
        .filter(F.isnull("reject_reason"))
        .groupBy("window_id", *LEDGER_KEY)
        .agg(earliest_row.alias("first"))
        .select(
            "window_id", *LEDGER_KEY, *(f"first.{name}" for name in DECLARATION_FIELDS)
        )
    )


@dataclass
class ArrivalsCache:
    """Cache of arrival events, shared by consecutive runs to avoid rescanning the events."""

    windows: set[WindowDates] = field(default_factory=set)
    rows: DataFrame | None = None

    def covering(
        self, windows: set[WindowDates], events: DataFrame, later_calls: DataFrame
    ) -> DataFrame:
        """Return the arrivals for `windows` and for any window where a later call may add a key.

        The events are rescanned only if another job has added a key in an uncached window.
        """
        if self.rows is None or not windows <= self.windows:
            self.windows = windows | collect_windows(
                later_calls.filter(F.col("call_type") == "add")
            )
            self.rows = (
                events.filter(F.col("is_arrival") & build_window_filter(self.windows))
                .select(*WINDOW, "downloaded_at", *ARRIVAL, "is_arrival")
                .checkpoint()
            )
        return self.rows


def reconcile_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = (datetime(2024, 2, 1), datetime(2024, 3, 15)),
) -> DataFrame:
    """Run `reconcile_up_to` for each of the `cutoffs`, then once more on all captures.

    Cutoffs already covered by an earlier run are skipped, so the job resumes after a failure. The
    runs share a single scan of the terminal events. Returns the keys evaluated by all runs to
    date.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    runs = (
        open_ledger_store(spark, data_dir, output_dir).record(RUNS, RUN_ROWS).collect()
    )
    last_cutoff = max(
        (run.cutoff or datetime.max for run in runs), default=datetime.min
    )
    pending_cutoffs = [
        cutoff for cutoff in sorted(set(cutoffs)) if cutoff > last_cutoff
    ]
    arrivals_cache = ArrivalsCache() if pending_cutoffs else None
    for cutoff in [*pending_cutoffs, None]:
        reconcile_up_to(spark, data_dir, output_dir, arrivals_cache, cutoff=cutoff)
    return _select_evaluated_keys(open_ledger_store(spark, data_dir, output_dir))


def reconcile_up_to(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shared: ArrivalsCache | None = None,
    *,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Reconcile the data captured before `cutoff`, reporting each shipment only once.

    The run applies new calls, parses new detail pages, and evaluates every key not flagged as
    `scraped`. Reported keys are flagged and can only be reopened by a remove followed by an add.
    Keys with an unusable page are removed from the ledger, and the rest wait for the next run. All
    outcomes go to `run_outcomes`, partitioned by run and status, and this run's are returned.

    Runs given the same `shared` cache reuse the arrivals loaded by the first run.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    calls = spark.read.schema(LEDGER_CALLS).parquet(f"{data_dir}/ledger_calls.parquet")
    pages = spark.read.schema(DETAIL_PAGES).parquet(f"{data_dir}/detail_pages.parquet")
    reads = spark.read.schema(DETAIL_READS).parquet(f"{data_dir}/detail_reads.parquet")
    texts = read_current_texts(spark, data_dir, output_dir)
    events = read_current_events(spark, data_dir, output_dir)
    ledgers = open_ledger_store(spark, data_dir, output_dir)

    cutoff_ts = F.lit(cutoff and cutoff.isoformat()).cast("timestamp_ntz")

    def filter_before_cutoff(
        df: DataFrame, timestamp_col: str = "captured_at"
    ) -> DataFrame:
        return df.filter(F.col(timestamp_col) < cutoff_ts) if cutoff else df

    applied = apply_new_calls(ledgers, filter_before_cutoff(calls, "called_at"))
    # Dropping `call_id` avoids a lookup against earlier calls.
    open_rows = applied.rows.filter(~F.col("scraped")).drop("call_id").checkpoint()

    # Skip completed shipments: process only the captures and windows of open keys.
    references = select_references(open_rows)
    visits = filter_by_references(
        get_cached_detail_visits(filter_before_cutoff(pages), output_dir), references
    )
    documents = merge_latest_documents(
        visits, filter_by_references(filter_before_cutoff(reads), references)
    )
    containers = latest_containers(
        filter_by_references(filter_before_cutoff(texts), references)
    )
    windows = collect_windows(open_rows)
    if shared:
        events = shared.covering(
            windows, events, calls.filter(F.col("called_at") >= cutoff_ts)
        )
    window_events = filter_before_cutoff(events, "downloaded_at").filter(
        build_window_filter(windows)
    )

    status = F.col("fate")
    run_no = F.lit(ledgers.record(RUNS, RUN_ROWS).count() + 1).cast("bigint")
    outcomes = (
        build_shipment_outcomes(
            open_rows, documents, containers, window_events, ALL_LEDGER_FIELDS
        )
        .withColumn(
            "fate", _key_status(is_final=F.col("reject_reason").isin(FINAL_REASONS))
        )
        .withColumns({"scraped": status == REPORTED, "run_no": run_no})
        .select(*LEDGER_COLUMNS, "origin", "run_no", "reject_reason", "report", "fate")
        .checkpoint()
    )

    evaluated = outcomes.select(
        *LEDGER_KEY, "report.*", "reject_reason", "run_no", "fate"
    )
    run_record = spark.range(1).select(
        run_no.alias("run_no"), cutoff_ts.alias("cutoff")
    )
    completed_rows = applied.rows.filter(F.col("scraped"))
    ledgers.commit(
        completed_rows.unionByName(
            outcomes.filter(status != REMOVED), allowMissingColumns=True
        ),
        applied.changed_keys.union(
            outcomes.filter(status != WAITING).select(*LEDGER_KEY)
        ),
        *applied.records,
        ledgers.extend_record(RUN_OUTCOMES, evaluated, partition_by=["run_no", "fate"]),
        ledgers.extend_record(RUNS, run_record, fold=keep_all),
    )
    return _select_evaluated_keys(
        open_ledger_store(spark, data_dir, output_dir)
    ).filter(F.col("run_no") == run_no)


def read_cumulative_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the rows reported by all `reconcile_up_to` runs, each with its run number."""
    evaluated = open_ledger_store(spark, data_dir, output_dir).record(
        RUN_OUTCOMES, JUDGED_ROWS
    )
    return evaluated.filter(F.col("fate") == REPORTED).select(
        "run_no", *LEDGER_KEY, *REPORT_FIELDS
    )


def _key_status(is_final: Column) -> Column:
    return (
        F.when(F.isnull("reject_reason"), REPORTED)
        .when(is_final, REMOVED)
        .otherwise(WAITING)
    )


def _select_evaluated_keys(ledgers: LedgerStore) -> DataFrame:
    evaluated = ledgers.record(RUN_OUTCOMES, JUDGED_ROWS)
    return evaluated.select("run_no", *LEDGER_KEY, "reject_reason", *REPORT_FIELDS)

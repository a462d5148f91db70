"""Jobs that maintain the ledgers: each window's accepted declarations, deduplicated by reference.

Each job starts from the current ledgers in its output directory (see `quaytally.stores`). It
computes the changed keys, reading only the ledgers of the affected windows, and rewrites only the
windows that changed. An interrupted job does not lose any rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaytally.folders import (
    ensure_checkpoint_dir,
    reserve_next_version,
    create_scratch_dir,
    materialize,
)
from quaytally.functions.values import (
    ACCEPTED_STATUS,
    LEDGER_FILE_NAME,
    RELEASED,
    parse_window_from_path,
)
from quaytally.incremental import select_references
from quaytally.logs import keep_all
from quaytally.operators.calls import ANSWER_FIELDS, answer_removes, apply_new_calls
from quaytally.operators.containers import current_containers
from quaytally.operators.documents import (
    DOCUMENT_FIELDS,
    current_documents,
    flag_rejected_ledger_keys,
)
from quaytally.operators.listings import (
    apply_crawl_rules,
    read_selected_requests,
    compute_crawl_cutoffs,
    parse_declaration_cells,
    explode_window_days,
)
from quaytally.schemas import (
    CRAWLS,
    DECLARATION_FIELDS,
    LEDGER_CALLS,
    LEDGER_COLUMNS,
    LEDGER_KEY,
    LEDGER_ROWS,
    LISTING_CELLS,
    LISTING_PAGES,
    RUN_WINDOWS,
    WINDOW,
)
from quaytally.sources.pages import get_cached_listing_rows
from quaytally.stores import (
    CRAWL,
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    STORED,
    LedgerStore,
    read_current_ledger,
    build_window_filter,
    open_ledger_store,
    collect_windows,
)

# Customs portal URL prefixes; append a reference number to get the full URL.
DETAIL_URL_PREFIX = "https://customs.example/detail?ApplNo="
PDF_URL_PREFIX = "https://customs.example/pdf?aplid="


def crawl_listing_to_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the declarations from saved listing pages to the ledger of the crawled window.

    Writes `ledger`, and `skipped_listing_rows` with the reject reason for each skipped row.
    Returns the updated ledgers, with `added` set to true for new rows. Subsequent runs on the same
    output directory parse only new pages.
    """
    ensure_checkpoint_dir(spark)
    pages = spark.read.schema(LISTING_PAGES).parquet(
        f"{data_dir}/listing_pages.parquet"
    )
    crawls = spark.read.schema(CRAWLS).parquet(f"{data_dir}/crawls.parquet")
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    store = open_ledger_store(spark, data_dir, output_dir or create_scratch_dir(spark))
    return add_listing_rows(
        store, get_cached_listing_rows(pages, output_dir), crawls, requests
    )


def add_listing_rows(
    store: LedgerStore, listing_rows: DataFrame, crawls: DataFrame, requests: DataFrame
) -> DataFrame:
    """Insert the listing rows that pass the crawl rules, and return the updated ledgers.

    All branches share a window's ledger. Deduplication keeps the first row captured for each key,
    even if later ones differ, and existing ledger rows always take precedence.
    """
    spark = listing_rows.sparkSession
    existing_rows = store.rows
    # Materialize the rows because they are reused and the HTML should be parsed only once.
    parsed_rows = materialize(parse_declaration_cells(listing_rows))
    cutoffs = compute_crawl_cutoffs(parsed_rows, crawls, requests).checkpoint()
    crawled_rows = apply_crawl_rules(parsed_rows, cutoffs)

    capture_struct = F.struct("captured_at", "page_id", "seq", *DECLARATION_FIELDS)
    existing_keys = existing_rows.filter(
        build_window_filter(collect_windows(cutoffs))
    ).select(*LEDGER_KEY)
    # Existing keys take precedence because their capture time is null, which sorts first.
    new_rows = (
        crawled_rows.filter(F.col("reject_reason").isNull())
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*LEDGER_KEY)
        .agg(F.min(capture_struct).alias("first"))
        .filter(F.col("first.page_id").isNotNull())
        .select(
            *LEDGER_KEY,
            "first.*",
            F.lit(False).alias("scraped"),
            F.lit(CRAWL).alias("origin"),
        )
        .checkpoint()
    )
    skipped_rows = crawled_rows.join(new_rows, ["page_id", "seq"], "left_anti").select(
        "page_id",
        "crawl_id",
        "seq",
        *LEDGER_KEY,
        F.when(F.col("status").isNull(), "parse")
        .otherwise("eligibility")
        .alias("stage"),
        F.coalesce("reject_reason", F.lit("duplicate")).alias("reject_reason"),
    )
    ledger = (
        existing_rows.select(*LEDGER_COLUMNS, "origin", F.lit(False).alias("added"))
        .distinct()
        .union(new_rows.select(*LEDGER_COLUMNS, "origin", F.lit(True)))
    )

    skipped_rows.write.parquet(
        reserve_next_version(spark, f"{store.output_dir}/skipped_listing_rows")
    )
    store.commit(ledger, new_rows)
    return ledger.drop("origin")


def backfill_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing keys in all ledgers from the listing rows captured by any crawl.

    Keeps the earliest capture of each key and never updates existing rows. Writes `ledger` and
    returns the inserted rows, with `refused` counting each key's later duplicates.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    cells = spark.read.schema(LISTING_CELLS).parquet(
        f"{data_dir}/listing_cells.parquet"
    )
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    store = open_ledger_store(spark, data_dir, output_dir)
    existing_rows = store.rows.drop("row_id")

    capture_struct = F.struct("captured_at", "row_id", *DECLARATION_FIELDS)
    existing_keys = existing_rows.filter(
        build_window_filter(collect_windows(requests))
    ).select(*LEDGER_KEY)
    # Existing keys take precedence because their capture time is null, which sorts first.
    new_rows = (
        parse_declaration_cells(cells)
        .filter(F.col("status") == ACCEPTED_STATUS)
        .join(
            F.broadcast(explode_window_days(requests)),
            F.col("creation_date") == F.col("day"),
        )
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*LEDGER_KEY)
        .agg(F.min(capture_struct).alias("first"), (F.count("*") - 1).alias("refused"))
        .filter(F.col("first.row_id").isNotNull())
        .select(*LEDGER_KEY, "first.*", "refused")
        .withColumns({"scraped": F.lit(False), "origin": F.lit(CRAWL)})
        .checkpoint()
    )

    store.commit(
        existing_rows.distinct().union(new_rows.select(*existing_rows.columns)),
        new_rows,
    )
    return new_rows.select(*LEDGER_COLUMNS, "row_id", "refused")


def delete_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete every key targeted by a `remove` call. Writes `ledger` and returns the remaining rows.

    Each call is applied only once, so a key reinserted since an earlier run is not deleted again.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    calls = spark.read.schema(LEDGER_CALLS).parquet(f"{data_dir}/ledger_calls.parquet")
    store = open_ledger_store(spark, data_dir, output_dir)

    result = apply_new_calls(
        store, calls.filter(F.col("call_type") == "remove"), answer_removes
    )
    store.commit(result.rows, result.changed_keys, *result.records)
    return read_current_ledger(spark, data_dir, output_dir).select(*LEDGER_COLUMNS)


def replay_ledger_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a log of add and remove calls against the ledgers in call order.

    An add never overwrites an existing row, but a removed key can be reinserted. Calls applied by
    an earlier run are skipped. Commits `ledger` together with the `call_answers` and `refused_adds`
    records. Returns the ledgers with the `call_id` that inserted each row.
    """
    calls = spark.read.schema(LEDGER_CALLS).parquet(f"{data_dir}/ledger_calls.parquet")
    store = open_ledger_store(spark, data_dir, output_dir or create_scratch_dir(spark))

    result = apply_new_calls(store, calls)
    records = result.records
    rows = result.rows.distinct()
    if records:
        refused_answers = result.new_answers.filter(F.col("outcome") == "refused")
        refused_adds = refused_answers.select("call_id", "called_at", *LEDGER_KEY)
        records = [
            *records,
            store.extend_record("refused_adds", refused_adds, keep_all),
        ]
    store.commit(rows, result.changed_keys, *records)
    return rows.drop("origin")


def answer_ledger_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each add, remove and check call using the ledger state after all preceding calls.

    Commits `ledger` together with the `call_answers` record, so later lookups see the changes and a
    repeated call returns its original answer. See `operators.calls` for the possible answers.
    """
    calls = spark.read.schema(LEDGER_CALLS).parquet(f"{data_dir}/ledger_calls.parquet")
    store = open_ledger_store(spark, data_dir, output_dir or create_scratch_dir(spark))

    result = apply_new_calls(store, calls)
    store.commit(result.rows, result.changed_keys, *result.records)
    answers = result.all_answers.join(
        calls.select("call_id").distinct(), "call_id", "left_semi"
    )
    return answers.select("call_id", "call_type", *LEDGER_KEY, *ANSWER_FIELDS)


def process_ledger_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_ids: Sequence[int] = (),
) -> DataFrame:
    """Validate each ledger key against its latest detail page visit, and remove invalid keys.

    Both saved pages and browser reads count as visits; the saved page wins timestamp ties. If
    `window_ids` is given, only those requests' ledgers are read and updated. Writes `removed_keys`
    and then `ledger`. Returns every key with its document fields or reject reason.
    """
    ensure_checkpoint_dir(spark)
    requests = read_selected_requests(spark, data_dir, window_ids)
    store = open_ledger_store(
        spark, data_dir, output_dir or create_scratch_dir(spark)
    ).within(requests)
    references = select_references(store.rows) if window_ids else None
    documents = current_documents(spark, data_dir, output_dir, True, references)

    flagged_rows = (
        flag_rejected_ledger_keys(
            store.rows.distinct().join(documents, "reference_number", "left")
        )
        .select(*LEDGER_COLUMNS, "origin", "reject_reason", *DOCUMENT_FIELDS)
        .checkpoint()
    )

    is_valid = F.col("reject_reason").isNull()
    removed_keys = flagged_rows.filter(~is_valid).select(*LEDGER_KEY, "reject_reason")
    removed_keys.write.parquet(
        reserve_next_version(spark, f"{store.output_dir}/removed_keys")
    )
    store.commit(flagged_rows.filter(is_valid), removed_keys)
    return flagged_rows.select(*LEDGER_KEY, "reject_reason", *DOCUMENT_FIELDS)


def ledger_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ledgers as CSV to `ledger_export`, and read them back losslessly.

    A missing window partition means an empty ledger. A file with a mismatched header is rejected.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    existing_rows = read_current_ledger(spark, data_dir, output_dir).select(
        *LEDGER_COLUMNS
    )

    ledger = existing_rows.distinct().hint("rebalance", *WINDOW)
    export_path = reserve_next_version(spark, f"{output_dir}/ledger_export")
    ledger.write.partitionBy(*WINDOW).options(**CSV_WRITE_OPTIONS).csv(export_path)

    reloaded = (
        spark.read.schema(LEDGER_ROWS).options(**CSV_READ_OPTIONS).csv(export_path)
    )
    return reloaded.select(*LEDGER_COLUMNS)


def import_ledger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Make each file `<window folder>/cache/rows.csv` below `data_dir` its window's ledger.

    Window folders are named like `Mar 03 2025 - Mar 10 2025`, and a file's records may end in LF or
    in CRLF. Writes `stray_files` with the files outside such a folder, and `ledger`, in which other
    windows stay as they are. Returns the ledgers.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    file_schema = StructType(
        [f for f in StructType.fromDDL(LEDGER_ROWS) if f.name not in WINDOW]
    )
    lookup_options = {"pathGlobFilter": LEDGER_FILE_NAME, "recursiveFileLookup": True}
    lines = spark.read.options(**lookup_options).text(data_dir, lineSep="\n")

    # Detect line endings here: the CSV reader's auto-detection would also alter them inside values.
    path = F.col("_metadata.file_path")
    is_crlf_header = F.col("value").endswith(",".join(file_schema.names) + "\r")
    files = (
        lines.groupBy(path.alias("path"))
        .agg(F.when(F.bool_or(is_crlf_header), "\r\n").otherwise("\n").alias("ending"))
        .withColumns(parse_window_from_path(F.col("path")))
        .checkpoint()
    )
    has_window = F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    # Safe to collect: there is only one file per window.
    window_files = files.filter(has_window).collect()
    lf_rows, crlf_rows = (
        spark.read.schema(file_schema)
        .options(**CSV_READ_OPTIONS, **lookup_options)
        .csv(data_dir, lineSep=line_ending)
        .filter(
            path.isin(
                [file.path for file in window_files if file.ending == line_ending]
            )
        )
        .withColumns({**parse_window_from_path(path), "origin": F.lit(STORED)})
        .select(*LEDGER_COLUMNS, "origin")
        for line_ending in ("\n", "\r\n")
    )
    store = open_ledger_store(spark, None, output_dir)
    unchanged_rows = store.rows.filter(~build_window_filter(collect_windows(files)))

    unmatched_files = files.filter(~has_window).select("path")
    unmatched_files.write.parquet(
        reserve_next_version(spark, f"{output_dir}/stray_files")
    )
    store.commit(lf_rows.union(crlf_rows).union(unchanged_rows.drop("row_id")), files)
    return read_current_ledger(spark, None, output_dir).select(*LEDGER_COLUMNS)


def document_fetch_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    detail_url_prefix: str = DETAIL_URL_PREFIX,
    pdf_url_prefix: str = PDF_URL_PREFIX,
) -> DataFrame:
    """List the detail pages and PDFs still to be fetched for unscraped ledger rows.

    A detail page is listed until it shows a release. A PDF is listed while a shipment that requires
    tracing has no container number. Writes `document_fetch_manifest` without fetching anything.
    """
    ledger = read_current_ledger(spark, data_dir, output_dir)
    documents = current_documents(spark, data_dir, output_dir, saved_pages=False)
    containers = current_containers(spark, data_dir, output_dir)
    output_dir = output_dir or create_scratch_dir(spark)

    needs_detail = ~F.col("release_status").eqNullSafe(RELEASED)
    needs_pdf = F.col("needs_container") & (
        F.coalesce("container_number", F.lit("")) == ""
    )
    document_kinds = F.array(F.when(needs_detail, "detail"), F.when(needs_pdf, "pdf"))
    url_prefix = F.when(F.col("kind") == "pdf", pdf_url_prefix).otherwise(
        detail_url_prefix
    )
    manifest = (
        ledger.filter(~F.col("scraped"))
        .groupBy("reference_number")
        .agg(F.count_distinct(*WINDOW).alias("window_count"))
        .join(documents, "reference_number", "left")
        .join(containers, "reference_number", "left")
        .withColumn("kind", F.explode(document_kinds))
        .filter(F.col("kind").isNotNull())
        .withColumn("url", F.concat(url_prefix, "reference_number"))
        .select("reference_number", "kind", "url", "window_count")
    )

    manifest_path = reserve_next_version(spark, f"{output_dir}/document_fetch_manifest")
    manifest.write.parquet(manifest_path)
    return spark.read.schema(manifest.schema).parquet(manifest_path)

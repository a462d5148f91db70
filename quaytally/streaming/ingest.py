"""Streaming ingestion of raw data: listing rows into the ledgers, downloads into the event store.

These jobs use the stored tables as their state instead of Spark's state store, so they reflect
changes made by batch jobs. For example, a reference deleted from a ledger can be ingested again.
"""

import math
from collections.abc import Iterator
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytally.folders import (
    count_paths,
    create_dir,
    ensure_checkpoint_dir,
    is_file,
    get_latest_version,
    reserve_next_version,
    retry_on_conflict,
    create_scratch_dir,
)
from quaytally.functions.values import ACCEPTED_STATUS, percent_decode
from quaytally.operators.listings import flag_invalid_windows, parse_declaration_cells
from quaytally.plans.exports import BOOKING_COLUMNS, RECORD_COLUMNS, commit_exports
from quaytally.schemas import (
    CRAWLS,
    EXPORT_FILES,
    LEDGER_KEY,
    LISTING_CELLS,
    RUN_WINDOWS,
    WINDOW,
)
from quaytally.sources.downloads import (
    FINISHED_SUFFIX,
    LARGE_FILE_BYTES,
    read_large_exports,
)
from quaytally.sources.folder_stream import (
    FILES_PER_PIECE,
    journal_new_files,
    list_files,
    read_journal,
)
from quaytally.stores import (
    STREAMED_ROWS_TABLE,
    LedgerStore,
    read_current_ledger,
    first_streamed_rows,
    build_window_filter,
    get_latest_events_version,
    open_ledger_store,
    read_stored_events,
)

# Split a backlog into at least MIN_BATCHES micro-batches, so a failure loses only part of the work.
# MAX_FILES_PER_CORE caps the batch size regardless of how large the backlog is.
MIN_BATCHES = 3
MAX_FILES_PER_CORE = 8
# Override `maxFileAge`, which by default skips files modified over a week before the newest file.
ANY_FILE_AGE = "365000d"

# Ledger store table of pending rows: accepted listing rows whose window is not yet known.
WAITING = "waiting_listing_rows"
WAITING_ROWS = """
    row_id BIGINT, crawl_id BIGINT, reference_number STRING, status STRING,
    document_declaration_type STRING, consignee STRING, waybill STRING, number_of_containers BIGINT,
    document_number STRING, creation_date DATE
"""

# Regex for a download's path, for example
# `branch=north/terminal=quay/2024-03-04_2024-03-10/2024-03-11T120000_17.csv`. The file name
# consists of the download timestamp, with optional fractional seconds, and the export ID.
DOWNLOAD_PATH = (
    r"(?:\A|/)branch=([^/]*)/terminal=([^/]*)/(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)"
    r"/(\d{4}-\d\d-\d\dT\d\d)(\d\d)(\d\d(?:\.\d+)?)_(-?\d+)\.csv\z"
)


def plan_batches(
    spark: SparkSession, table_path: str, schema: str, output_dir: str
) -> tuple[str, dict[str, int | str]]:
    """Return the source directory for streaming a table and the options that size its batches.

    A directory is streamed in place, and later runs pick up newly added files. Spark cannot stream
    a single file, so each run copies any rows missing from `inbox` there, split into several files.
    The source file can therefore be replaced with a longer one, and an interrupted copy can resume.
    """
    source_dir = table_path
    inbox_dir = f"{output_dir}/inbox/{basename(table_path)}"
    has_inbox = count_paths(spark, inbox_dir)
    in_place_marker = f"{inbox_dir}.streamed_in_place"
    if has_inbox or is_file(spark, table_path):
        if count_paths(spark, in_place_marker):
            raise ValueError(
                f"{table_path} was a folder in earlier runs and has to stay one."
            )
        source_dir = inbox_dir
        new_rows = spark.read.schema(schema).parquet(table_path)
        if has_inbox:
            new_rows = new_rows.exceptAll(spark.read.schema(schema).parquet(inbox_dir))
        rows_per_file = math.ceil(new_rows.count() / MIN_BATCHES)
        if rows_per_file or not has_inbox:
            new_rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
                inbox_dir, mode="append"
            )
    elif count_paths(spark, table_path):
        create_dir(spark, in_place_marker)

    file_count = count_paths(spark, f"{source_dir}/*.parquet")
    max_files = MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    # A table stored in subdirectories has no top-level files to count, so use the maximum.
    files_per_batch = (
        min(max(file_count // MIN_BATCHES, 1), max_files) if file_count else max_files
    )
    return source_dir, {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": ANY_FILE_AGE,
    }


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    Streaming `dropDuplicates` shuffles every duplicate and sends all copies of a row to one task.
    To limit that skew, each Arrow batch is deduplicated before the shuffle.
    """
    columns = df.columns

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(columns, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_arrow_batches, df.schema).dropDuplicates()


def stream_terminal_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest completed downloads, keeping the latest export per slot, and return the stored events.

    Replaying a batch after a failure is a no-op because its exports are already committed.
    A new store starts empty; run `land_terminal_exports` first to backfill historical records.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    table_path = f"{data_dir}/export_files.parquet"
    source_dir, options = plan_batches(spark, table_path, EXPORT_FILES, output_dir)
    downloads = (
        spark.readStream.schema(EXPORT_FILES).options(**options).parquet(source_dir)
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        retry_on_conflict(lambda: commit_exports(batch_df, output_dir))

    (
        downloads.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoints/terminal_exports")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_stored_events(spark, output_dir).select(*RECORD_COLUMNS)


def watch_download_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    download_dir: str = "",
    files_per_batch: int = 20_000,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Ingest new CSV downloads from a directory and return the stored events with booking columns.

    `download_dir` defaults to `downloads` under `data_dir`. The slot, download time and export ID
    are parsed from each file's path, which may be percent-encoded, for example
    `branch=north/terminal=quay/2024-03-04_2024-03-10/2024-03-11T120000_17.csv`. A file is ignored
    until it has the `.csv` suffix and is then read once, by multiple tasks if it is larger than
    `large_file_bytes`. Completed files that have an invalid path or were deleted before being read
    are recorded in `stray_files`. A new store is initialized from the `terminal_events` table.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    download_dir = download_dir or f"{data_dir}/downloads"
    journal_dir = f"{output_dir}/checkpoints/download_journal"

    files_per_core = math.ceil(files_per_batch / spark.sparkContext.defaultParallelism)
    files_per_chunk = min(files_per_core, FILES_PER_PIECE)
    completed_files = list_files(spark, download_dir).filter(
        F.col("path").endswith(FINISHED_SUFFIX)
    )
    journal_new_files(completed_files, journal_dir, files_per_chunk)
    chunks_per_batch = files_per_batch // files_per_chunk
    file_stream = read_journal(
        spark, download_dir, journal_dir, chunks_per_batch, large_file_bytes
    )

    path_groups = [F.regexp_extract("path", DOWNLOAD_PATH, group) for group in range(9)]
    path_fields = {
        "branch": percent_decode(path_groups[1]),
        "terminal": percent_decode(path_groups[2]),
        "window_start": path_groups[3].try_cast("date"),
        "window_end": path_groups[4].try_cast("date"),
        "downloaded_at": F.concat_ws(":", *path_groups[5:8]).try_cast("timestamp_ntz"),
        "export_id": path_groups[8].try_cast("bigint"),
    }
    has_valid_path = F.concat(
        *(F.col(name).cast("string") for name in path_fields)
    ).isNotNull()

    metadata_columns = [
        *(value.alias(name) for name, value in path_fields.items()),
        F.substring_index("path", "/", -1).alias("file_name"),
    ]
    reject_reason = F.when(F.isnull("size"), "vanished").when(
        ~has_valid_path, "no_slot"
    )

    def ingest_downloads(batch_df: DataFrame, batch_id: int | None = None) -> None:
        # Opening many small files is slow, so checkpoint the batch to read them only once.
        csv_text = F.col("content").cast("string").alias("csv_text")
        files = batch_df.select(
            "path", *metadata_columns, reject_reason.alias("reason"), csv_text
        ).checkpoint()
        is_rejected = F.isnotnull("reason")
        is_large = F.isnull("reason") & F.isnull("csv_text")
        rejected_count, large_count = files.agg(
            F.count_if(is_rejected), F.count_if(is_large)
        ).first()
        if rejected_count:
            rejected_files = files.filter(is_rejected).select("path", "reason")
            rejected_files.write.parquet(
                reserve_next_version(spark, f"{output_dir}/stray_files")
            )

        downloads = files.filter(~is_rejected & ~is_large).drop("path", "reason")
        if large_count:
            location = F.concat(F.lit(f"{download_dir}/"), "path").alias("location")
            large_files = files.filter(is_large).select(
                *path_fields, "file_name", location
            )
            downloads = downloads.unionByName(
                read_large_exports(large_files), allowMissingColumns=True
            )

        retry_on_conflict(lambda: commit_exports(downloads, output_dir, data_dir))

    writer = file_stream.writeStream.foreachBatch(ingest_downloads)
    query = writer.option(
        "checkpointLocation", f"{output_dir}/checkpoints/download_folder"
    ).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if not get_latest_events_version(spark, output_dir):
        ingest_downloads(spark.read.schema(file_stream.schema).parquet())
    return read_stored_events(spark, output_dir).select(
        *RECORD_COLUMNS, *BOOKING_COLUMNS
    )


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the listing rows added since the last run into the ledger for their crawl.

    Stored rows are never overwritten. Streamed rows are deduplicated by keeping the lowest
    `row_id`, even if its file arrives late, so replaying a batch after a failure adds nothing.
    Rows whose crawl or request is not yet known stay pending and are retried at the start of
    each later run.

    Each batch commits to `streamed_ledger_rows` and `waiting_listing_rows`, and writes
    `unparsable_listing_rows`. Returns the ledgers, including the `row_id` of each streamed row.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    table_path = f"{data_dir}/listing_cells.parquet"
    source_dir, options = plan_batches(spark, table_path, LISTING_CELLS, output_dir)
    cells = (
        spark.readStream.schema(LISTING_CELLS).options(**options).parquet(source_dir)
    )
    windows = _read_crawl_windows(spark, data_dir)

    def retry_pending_rows() -> None:
        store = open_ledger_store(spark, data_dir, output_dir)
        pending = store.record(WAITING, WAITING_ROWS)
        requested_windows = windows.filter(F.col("is_requested"))
        if (
            WAITING in store.records
            and not pending.join(requested_windows, "crawl_id", "semi").isEmpty()
        ):
            _commit_accepted_rows(
                store, pending.distinct(), windows, replace_waiting=True
            )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejects_dir = f"{output_dir}/unparsable_listing_rows/batch={batch_id}"
        if not get_latest_version(spark, rejects_dir):
            unparsable = batch_df.filter(F.col("reject_reason").isNotNull()).select(
                "row_id", "crawl_id", "reference_number", "reject_reason"
            )
            unparsable.write.parquet(reserve_next_version(spark, rejects_dir))
        accepted = batch_df.filter(F.col("status") == ACCEPTED_STATUS)
        retry_on_conflict(
            lambda: _commit_accepted_rows(
                open_ledger_store(spark, data_dir, output_dir), accepted, windows
            )
        )

    retry_on_conflict(retry_pending_rows)
    (
        parse_declaration_cells(cells)
        .writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoints/ledger_ingest")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_current_ledger(spark, data_dir, output_dir).drop("origin").distinct()


def list_pending_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the streamed listing rows left pending by a missing crawl or requested window.

    `waiting_for` is null for rows that the next run of `stream_ledger_ingest` will process.
    """
    pending = (
        open_ledger_store(spark, data_dir, output_dir)
        .record(WAITING, WAITING_ROWS)
        .distinct()
    )
    is_requested = F.col("is_requested")
    waiting_for = F.when(is_requested.isNull(), "crawl").when(~is_requested, "window")
    return pending.join(
        _read_crawl_windows(spark, data_dir), "crawl_id", "left"
    ).select(*pending.columns, waiting_for.alias("waiting_for"))


def _read_crawl_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's `is_requested` flag and window dates (null unless the window is valid)."""
    crawls = spark.read.schema(CRAWLS).parquet(f"{data_dir}/crawls.parquet")
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    windows = flag_invalid_windows(requests).withColumn("is_requested", F.lit(True))
    return crawls.join(F.broadcast(windows), "window_id", "left").select(
        "crawl_id",
        F.isnotnull("is_requested").alias("is_requested"),
        *(
            F.when(F.isnull("reject_reason"), F.col(name)).alias(name)
            for name in WINDOW
        ),
    )


def _commit_accepted_rows(
    store: LedgerStore,
    accepted: DataFrame,
    crawl_windows: DataFrame,
    replace_waiting: bool = False,
) -> None:
    """Write accepted rows to their ledgers or to the pending table in a single commit."""
    is_pending = ~F.col("is_requested").eqNullSafe(True)
    is_in_window = F.col("creation_date").between(
        F.col("window_start"), F.col("window_end")
    )
    columns = store.record(WAITING, WAITING_ROWS).columns
    candidates = (
        accepted.select(*columns)
        .join(crawl_windows, "crawl_id", "left")
        .filter(is_pending | is_in_window)
        .checkpoint()
    )
    # Pending rows are those with null window dates.
    window_dates = candidates.select(*(F.col(name).cast("string") for name in WINDOW))
    windows = set(map(tuple, window_dates.distinct().collect()))
    has_pending = (None, None) in windows
    version_dirs = []
    pending = candidates.filter(is_pending).select(*columns)
    if replace_waiting:
        version_dirs.append(
            reserve_next_version(
                candidates.sparkSession, f"{store.output_dir}/{WAITING}"
            )
        )
        pending.write.parquet(version_dirs[-1])
    elif has_pending:
        version_dirs.append(
            store.extend_record(WAITING, pending, fold=lambda df: df.distinct())
        )

    if windows := windows - {(None, None)}:
        # Read only these windows' ledgers. Stored rows get the minimum ID so they take precedence.
        existing_keys = (
            store.rows.filter(build_window_filter(windows))
            .groupBy(*LEDGER_KEY)
            .agg(F.min(F.coalesce("row_id", F.lit(-(2**63)))).alias("held_by"))
        )
        new_rows = (
            first_streamed_rows(
                candidates.filter(~is_pending).withColumn("scraped", F.lit(False))
            )
            .join(existing_keys, LEDGER_KEY, "left")
            .filter(F.col("held_by").isNull() | (F.col("row_id") < F.col("held_by")))
            .drop("held_by")
        )
        version_dirs.append(
            store.extend_record(
                STREAMED_ROWS_TABLE, new_rows, first_streamed_rows, WINDOW
            )
        )
    store.commit_records(*version_dirs)

"""Jobs that maintain the event store, which holds the records of the latest export for each slot.

A slot is a (branch, terminal, window) key; see `quaytally.stores` for the store layout. Commits are
incremental: each reads only the slots of the windows that its downloads cover, and writes only the
exports that are the latest for their slot. When a window has accumulated many versions, the commit
also compacts the smaller ones.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytally.folders import (
    NO_SUCCESS_MARKER_OPTIONS,
    commit_version,
    ensure_checkpoint_dir,
    write_retained_manifest,
    reserve_next_version,
    create_scratch_dir,
    version_number,
)
from quaytally.functions.values import (
    LEDGER_FILE_NAME,
    SEARCH_DATE_FORMAT,
    parse_window_from_path,
)
from quaytally.operators.listings import (
    MAX_WINDOW_SPAN_DAYS,
    flag_invalid_windows,
    read_selected_requests,
)
from quaytally.operators.terminals import parse_events
from quaytally.schemas import (
    BRANCHES,
    CRAWLS,
    EXPORT_FILES,
    RUN_WINDOWS,
    SLOT,
    TERMINAL_EVENTS,
    WINDOW,
)
from quaytally.sources.downloads import (
    FINISHED_SUFFIX,
    LARGE_FILE_BYTES,
    OPTIONAL_COLUMNS,
    validate_export_headers,
    parse_export_records,
    read_large_exports,
    parse_large_export_records,
)
from quaytally.stores import (
    WindowDates,
    read_current_events,
    read_events_snapshot,
    read_event_history,
    filed_slots,
    list_event_store_folders,
    filter_by_requests,
    build_window_filter,
    input_table,
    get_latest_events_version,
    read_stored_events,
    list_window_partitions,
    collect_windows,
    exclude_window_partitions,
)

FOLDERS = [*WINDOW, "terminal"]
RECORD_COLUMNS = [*SLOT, "export_id", "container_number", "point_event", "event_ts"]
BOOKING_COLUMNS = list(OPTIONAL_COLUMNS.values())
STORED_COLUMNS = [
    *RECORD_COLUMNS,
    *BOOKING_COLUMNS,
    "downloaded_at",
    "event_date",
    "is_arrival",
]

# Maximum number of versions that a window's records may be spread across.
MAX_FILINGS_PER_WINDOW = 8
# Broadcast the list of latest exports (about 100 bytes each) for up to this many downloads.
MAX_BROADCAST_EXPORTS = 500_000

# URL of a terminal's search page. The placeholders take its name in lowercase, then in uppercase.
EXPORT_URL_PATTERN = "https://%s.gate.example/transactions?facility=%s"


def land_terminal_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_ids: Sequence[int] = (),
) -> DataFrame:
    """Upsert completed downloads by slot, keeping the latest, and return the whole event store.

    The first run seeds the store from the `terminal_events` table. If `window_ids` is given, only
    the windows of those requests are seeded, updated and returned.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    requests = read_selected_requests(spark, data_dir, window_ids)
    downloads = spark.read.schema(EXPORT_FILES).parquet(
        f"{data_dir}/export_files.parquet"
    )

    commit_exports(downloads, output_dir, data_dir, requests)
    return read_current_events(spark, data_dir, output_dir, requests).select(
        *RECORD_COLUMNS
    )


def land_download_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    branch: str = "main",
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Ingest one branch's `<terminal>.csv` files from window folders and return the whole store.

    Window folders are named like `Mar 03 2025 - Mar 10 2025`. A file's modification time is used as
    its download time, so saving a file again overwrites its slot. Files outside a window folder are
    listed in `stray_files`. Files larger than `large_file_bytes` are split across multiple tasks.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{FINISHED_SUFFIX}", recursiveFileLookup=True)
        .load(data_dir)
    )

    file_name = F.substring_index("path", "/", -1)
    exports = files.filter(file_name != LEDGER_FILE_NAME).withColumns(
        parse_window_from_path(F.col("path"))
    )
    has_window = F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
    metadata_cols = [
        F.xxhash64("path", "modificationTime").alias("export_id"),
        F.lit(branch).alias("branch"),
        F.left(file_name, F.length(file_name) - len(FINISHED_SUFFIX)).alias("terminal"),
        *WINDOW,
        F.col("modificationTime").cast("timestamp_ntz").alias("downloaded_at"),
        file_name.alias("file_name"),
    ]
    is_large = F.col("length") > large_file_bytes
    text = F.col("content").cast("string")
    small_exports = exports.filter(has_window & ~is_large).select(
        *metadata_cols, text.alias("csv_text")
    )
    large_exports = exports.filter(has_window & is_large).select(
        *metadata_cols, F.col("path").alias("location")
    )
    downloads = small_exports.unionByName(
        read_large_exports(large_exports), allowMissingColumns=True
    )

    unmatched_files = exports.filter(~has_window).select("path")
    unmatched_files.write.parquet(
        reserve_next_version(spark, f"{output_dir}/stray_files")
    )
    commit_exports(downloads, output_dir)
    return read_stored_events(spark, output_dir).select(*RECORD_COLUMNS)


def commit_exports(
    downloads: DataFrame,
    output_dir: str,
    data_dir: str | None = None,
    requests: DataFrame | None = None,
) -> None:
    """Commit a version with each slot's latest completed download, unless a newer one is stored.

    If `data_dir` is given, a new store is seeded from its `terminal_events` table. Seed records fill
    the slots in which they are newer than every download. If `requests` is given, only the requested
    windows are updated or seeded.

    Files missing a required column are listed in `unusable_exports`. The downloads are scanned
    twice, to select and then to parse them, and are never shuffled. They may include rows returned
    by `read_large_exports`. If there is no new data, no version is committed.
    """
    spark = downloads.sparkSession
    ensure_checkpoint_dir(spark)
    base_version = get_latest_events_version(spark, output_dir)
    completed = filter_by_requests(downloads, requests).filter(
        F.col("file_name").endswith(FINISHED_SUFFIX)
    )
    export_metadata = validate_export_headers(completed).checkpoint()
    is_unusable = F.size("missing_columns") > 0
    window_stats = (
        export_metadata.groupBy(
            *(F.col(col_name).cast("string") for col_name in WINDOW)
        )
        .agg(F.count("*").alias("files"), F.count_if(is_unusable).alias("unusable"))
        .collect()
    )
    if base_version and not window_stats:
        return
    if any(row.unusable for row in window_stats):
        unusable_exports = export_metadata.filter(is_unusable).distinct()
        unusable_exports.write.parquet(
            reserve_next_version(spark, f"{output_dir}/unusable_exports")
        )

    seed_table = input_table(
        spark, base_version, data_dir and f"{data_dir}/terminal_events.parquet"
    )
    seed_records = seed_windows = None
    if seed_table and seed_table.location:
        seed_windows = None if requests is None else collect_windows(requests)
        seed_records = seed_table.rows(spark, TERMINAL_EVENTS, seed_windows)

    slot_folders, event_folders = list_event_store_folders(spark, base_version)
    can_broadcast = sum(row.files for row in window_stats) <= MAX_BROADCAST_EXPORTS
    file_counts = {row[:2]: row.files for row in window_stats if None not in row}
    version_counts = Counter(
        window
        for path in slot_folders
        for window in list_window_partitions(spark, path)
    )
    windows_to_compact = {
        window
        for window in file_counts
        if version_counts[window] >= MAX_FILINGS_PER_WINDOW
    }

    # A stored export has a non-null version and so outranks its own duplicate, which makes ingestion
    # idempotent. The export IDs of seed records are not comparable, so seed records lose ties.
    candidates = export_metadata.select(*SLOT, "downloaded_at", "export_id")
    if seed_records is not None:
        seed_slots = seed_records.select(*SLOT, "downloaded_at").distinct()
        candidates = candidates.unionByName(seed_slots, allowMissingColumns=True)
    stored_slots = filed_slots(spark, base_version).filter(
        build_window_filter(file_counts)
    )
    merged_from = _plan_compaction(
        stored_slots, {window: file_counts[window] for window in windows_to_compact}
    )
    should_compact = _compaction_predicate(merged_from)
    if (
        base_version
        and can_broadcast
        and seed_records is None
        and not windows_to_compact
    ):
        stored_slots = stored_slots.join(
            F.broadcast(export_metadata.select(*SLOT)), SLOT, "left_semi"
        )
    latest_exports = (
        candidates.unionByName(stored_slots, allowMissingColumns=True)
        .groupBy(*SLOT)
        .agg(F.max(F.struct("downloaded_at", "export_id", "version")).alias("newest"))
        .select(*SLOT, "newest.*")
        .withColumn("is_new", F.col("version").isNull())
        .filter(F.col("is_new") | should_compact)
        .withColumnRenamed("version", "carried_from")
    )
    slots_path = reserve_next_version(spark, f"{output_dir}/filed_slots")
    write_retained_manifest(
        spark, slots_path, _exclude_compacted_dirs(spark, slot_folders, merged_from)
    )
    latest_exports.hint("rebalance", *WINDOW).write.partitionBy(*WINDOW).parquet(
        slots_path, mode="append"
    )
    if base_version and not list_window_partitions(spark, slots_path):
        return

    slots = spark.read.schema(latest_exports.schema).parquet(slots_path)
    download_key = [*SLOT, "downloaded_at", "export_id"]
    new_exports = slots.filter(F.col("is_new")).select(*download_key).dropna()
    if can_broadcast:
        records = parse_export_records(
            completed.join(F.broadcast(new_exports), download_key, "left_semi")
        )
    else:
        records = parse_export_records(completed).join(
            new_exports.hint("shuffle_hash"), download_key
        )
    events = parse_events(records).select(*STORED_COLUMNS)
    if "location" in downloads.columns:
        large_exports = completed.dropna(subset="location").join(
            new_exports, download_key, "left_semi"
        )
        if (records := parse_large_export_records(large_exports)) is not None:
            events = events.unionByName(parse_events(records).select(*STORED_COLUMNS))
    if seed_records is not None:
        # In a new store, only a download can supersede seed records. If the downloads are few enough
        # to broadcast, the records are shuffled only once, into their output partitions.
        if can_broadcast and not base_version:
            retained_records = seed_records.dropna(subset=SLOT).join(
                F.broadcast(new_exports), SLOT, "left_anti"
            )
        else:
            retained_slots = slots.filter(F.col("export_id").isNull()).hint(
                "shuffle_hash"
            )
            retained_records = seed_records.join(retained_slots, SLOT, "left_semi")
        events = events.unionByName(
            parse_events(retained_records).select(*STORED_COLUMNS)
        )
    if windows_to_compact:
        # The join hint distributes the records evenly, as in `read_events_snapshot`.
        slot_versions = slots.select(
            *SLOT, F.col("carried_from").alias("version")
        ).hint("shuffle_hash")
        events_to_compact = read_event_history(spark, base_version).filter(
            should_compact
        )
        compacted_events = events_to_compact.join(
            slot_versions, [*SLOT, "version"], "left_semi"
        )
        events = events.unionByName(compacted_events.select(*STORED_COLUMNS))

    events_path = f"{output_dir}/events/{basename(slots_path)}"
    write_retained_manifest(
        spark, events_path, _exclude_compacted_dirs(spark, event_folders, merged_from)
    )
    if seed_windows is not None:
        seed_table.note_in(spark, events_path, seed_windows)
    writer = events.hint("rebalance", *FOLDERS).write.partitionBy(*FOLDERS)
    writer.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(events_path, mode="append")
    commit_version(spark, events_path, base=base_version)


def _plan_compaction(
    filed: DataFrame, new_file_counts: dict[WindowDates, int]
) -> dict[WindowDates, int]:
    """Return the first version to compact into the new commit for each of the given windows.

    A version is retained while it has more slots than all later versions combined. This limits write
    amplification: a long run of small batches does not repeatedly rewrite the whole window.
    """
    if not new_file_counts:
        return {}
    window_cols = [F.col(col_name).cast("string") for col_name in WINDOW]
    slot_counts = (
        filed.filter(build_window_filter(new_file_counts))
        .groupBy(*window_cols, "version")
        .count()
    )
    sizes_by_window = defaultdict(dict)
    start_versions = {}
    for *window, version, size in slot_counts.collect():
        sizes_by_window[tuple(window)][version] = size
    for window, version_sizes in sizes_by_window.items():
        remaining_size = sum(version_sizes.values()) + new_file_counts[window]
        for version in sorted(version_sizes)[:MAX_FILINGS_PER_WINDOW]:
            start_versions[window], remaining_size = (
                version,
                remaining_size - version_sizes[version],
            )
            if version_sizes[version] <= remaining_size:
                break
    return start_versions


def _compaction_predicate(merged_from: dict[WindowDates, int]) -> Column:
    """Build a predicate that matches the versions being compacted and prunes all other partitions."""
    windows_by_version = defaultdict(list)
    for window, version in merged_from.items():
        windows_by_version[version].append(window)
    predicates = (
        build_window_filter(windows) & (F.col("version") >= start)
        for start, windows in windows_by_version.items()
    )
    return reduce(or_, predicates, F.lit(False))


def _exclude_compacted_dirs(
    spark: SparkSession, folders: list[str], merged_from: dict[WindowDates, int]
) -> list[str]:
    """Return a table's folders, excluding the window partitions that are being compacted."""
    retained_folders = []
    for folder in folders:
        version = version_number(folder)
        compacted_windows = {
            window for window, start in merged_from.items() if start <= version
        }
        retained_folders += exclude_window_partitions(
            spark, [folder], compacted_windows
        )
    return retained_folders


def compact_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store in `data_dir` as a single version, so that older versions can be expired.

    Empty slots are retained so that older downloads cannot repopulate them. Returns the slots.
    """
    base_version = get_latest_events_version(spark, data_dir)
    if len(list_event_store_folders(spark, base_version)[0]) < 2:
        return filed_slots(spark, base_version).drop("version")
    slots = (
        filed_slots(spark, base_version)
        .groupBy(*SLOT)
        .agg(F.max_by(F.struct("downloaded_at", "export_id"), "version").alias("last"))
        .select(*SLOT, "last.*")
    )
    events = (
        read_events_snapshot(spark, base_version)
        .select(*STORED_COLUMNS)
        .hint("rebalance", *FOLDERS)
    )

    slots_path = reserve_next_version(spark, f"{data_dir}/filed_slots")
    slots.hint("rebalance", *WINDOW).write.partitionBy(*WINDOW).parquet(slots_path)
    events_path = f"{data_dir}/events/{basename(slots_path)}"
    events.write.partitionBy(*FOLDERS).options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
        events_path
    )
    if seed_table := input_table(spark, base_version, None):
        seed_table.note_in(spark, events_path)
    commit_version(spark, events_path, base=base_version)
    return spark.read.schema(slots.schema).parquet(slots_path).select(*slots.columns)


def export_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the events that each slot's latest download would add or remove once committed.

    Returns the events whose row counts differ between the stored export and the download. Only
    slots that have both are compared, and incomplete records are ignored.
    """
    downloads = spark.read.schema(EXPORT_FILES).parquet(
        f"{data_dir}/export_files.parquet"
    )
    records = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    latest_downloads = (
        downloads.filter(F.col("file_name").endswith(FINISHED_SUFFIX))
        .groupBy(*SLOT)
        .agg(
            F.max_by("export_id", F.struct("downloaded_at", "export_id")).alias(
                "export_id"
            )
        )
        .join(records.select(*SLOT).distinct(), SLOT)
    )
    # Materialize the slots so that they are computed once for both joins and Spark knows their size.
    slots_path = f"{create_scratch_dir(spark)}/revised_slots"
    latest_downloads.write.parquet(slots_path)
    revised_slots = spark.read.schema(latest_downloads.schema).parquet(slots_path)

    stored_events = parse_events(records.join(revised_slots, SLOT, "left_semi"))
    new_events = parse_events(
        parse_export_records(downloads.join(revised_slots, "export_id", "left_semi"))
    )

    event_key = [*SLOT, "container_number", "point_event", "event_ts"]
    return (
        stored_events.select(*event_key, F.lit(True).alias("is_filed"))
        .union(new_events.select(*event_key, F.lit(False)))
        .dropna()
        .groupBy(*event_key)
        .agg(
            F.count_if("is_filed").alias("filed_rows"),
            F.count_if(~F.col("is_filed")).alias("new_rows"),
        )
        .filter(F.col("filed_rows") != F.col("new_rows"))
    )


def export_fetch_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    url_pattern: str = EXPORT_URL_PATTERN,
) -> DataFrame:
    """List the exports that are missing or were downloaded before their window ended.

    A branch needs an export from each of its terminals for every window that it crawled. Writes
    `export_fetch_manifest`; nothing is fetched.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    crawls = spark.read.schema(CRAWLS).parquet(f"{data_dir}/crawls.parquet")
    requests = spark.read.schema(RUN_WINDOWS).parquet(f"{data_dir}/run_windows.parquet")
    branches = spark.read.schema(BRANCHES).parquet(f"{data_dir}/branches.parquet")
    records = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )
    downloads = spark.read.schema(EXPORT_FILES).parquet(
        f"{data_dir}/export_files.parquet"
    )

    valid_windows = flag_invalid_windows(requests).filter(
        F.col("span_days").between(0, MAX_WINDOW_SPAN_DAYS)
    )
    required_slots = (
        crawls.join(F.broadcast(valid_windows), "window_id")
        .select("branch", *WINDOW)
        .distinct()
        .join(branches, "branch")
        .withColumn("terminal", F.explode(F.array_distinct("terminals")))
        .filter(F.col("terminal").isNotNull())
    )
    download_cols = [*SLOT, "downloaded_at"]
    latest_downloads = (
        downloads.filter(F.col("file_name").endswith(FINISHED_SUFFIX))
        .select(*download_cols)
        .union(records.select(*download_cols))
        .union(
            filed_slots(spark, get_latest_events_version(spark, output_dir)).select(
                *download_cols
            )
        )
        .groupBy(*SLOT)
        .agg(F.max("downloaded_at").alias("last_downloaded_at"))
    )
    download_date = F.col("last_downloaded_at").cast("date")
    reason = F.when(download_date.isNull(), "missing").when(
        download_date <= F.col("window_end"), "premature"
    )
    manifest = (
        required_slots.join(latest_downloads, SLOT, "left")
        .filter(reason.isNotNull())
        .select(
            *SLOT,
            reason.alias("reason"),
            "last_downloaded_at",
            F.format_string(
                url_pattern, F.lower("terminal"), F.upper("terminal")
            ).alias("url"),
            F.date_format("window_start", SEARCH_DATE_FORMAT).alias("search_from"),
            F.date_format("window_end", SEARCH_DATE_FORMAT).alias("search_to"),
        )
    )

    manifest_path = reserve_next_version(spark, f"{output_dir}/export_fetch_manifest")
    manifest.write.parquet(manifest_path)
    return spark.read.schema(manifest.schema).parquet(manifest_path)

"""Versioned stores that jobs share through an output directory, and their snapshot readers.

Ledgers are stored in `ledger` as CSV with a header, partitioned by date window and row `origin`.
A commit rewrites only the affected windows and retains all other partitions.

Some tables, such as the log of applied calls, must always be consistent with the ledgers. These
are the record tables. A job first writes a new version of each, then lists those versions in the
ledger version's `_records` manifest, so a single commit publishes all of them atomically.

The event store holds the latest export for each slot. Each load adds one version to two tables:
first `filed_slots`, which lists the replaced slots, then `events`, which holds their rows. A load
is visible only once its events are fully written, and a slot's events come from the latest load
that lists it. An empty export therefore still clears its slot, and an interrupted load is harmless.

A store initially falls back to its input table, `ledger_rows` or `terminal_events`. A commit scoped
to some windows migrates only those, and marks its version as still falling back to the input table
for the others. The first unscoped commit migrates the remaining windows.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from posixpath import basename, dirname
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import (
    NO_SUCCESS_MARKER_OPTIONS,
    to_absolute_path,
    commit_version,
    create_file_if_absent,
    list_current_dirs,
    is_file,
    write_retained_manifest,
    list_paths,
    get_latest_version,
    reserve_next_version,
    read_text,
    list_version_dirs,
)
from quaytally.incremental import read_captures
from quaytally.logs import write_log_version
from quaytally.operators.terminals import parse_events
from quaytally.schemas import (
    DECLARATION_FIELDS,
    DECLARATION_TEXTS,
    LEDGER_COLUMNS,
    LEDGER_KEY,
    LEDGER_ROWS,
    SLOT,
    TERMINAL_EVENTS,
    WINDOW,
)

# A window's start and end as ISO dates. Each window is one partition of the stores and exists only
# if a user requested it, so a set of windows is no larger than a partition listing.
WindowDates = tuple[str, str]

# Origin of a ledger row: a legacy system, a crawled listing row, or an `add` call.
STORED, CRAWL, CALL = "stored", "crawl", "call"
STORED_LEDGER_SCHEMA = f"{LEDGER_ROWS}, origin STRING"
STREAMED_LEDGER_SCHEMA = f"{LEDGER_ROWS}, row_id BIGINT"

RECORD_MANIFEST = "_records"
# Record table that stages streamed rows, partitioned by window, until a commit merges them.
STREAMED_ROWS_TABLE = "streamed_ledger_rows"
# Marks a partially migrated version. Lists the input table's path, then the migrated windows.
INPUT_FALLBACK_MARKER = "_on_input_table"

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    # Escape quotes by doubling them. The second option's default would drop NUL characters.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # An explicit line separator preserves carriage returns inside values.
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and the empty string as `""`, so no null sentinel is needed.
# Multiline CSV files are not splittable, so cap the number of records per file.
CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "maxRecordsPerFile": 1_000_000}
CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    # By default `""` is also read as null. A sentinel that appears in no file prevents that.
    "nullValue": uuid4().hex,
    # Fail on mismatched headers and malformed records instead of binding columns by position.
    "enforceSchema": False,
    "mode": "FAILFAST",
}

SLOT_SCHEMA = """
    branch STRING, terminal STRING, window_start DATE, window_end DATE,
    downloaded_at TIMESTAMP_NTZ, export_id BIGINT, version INT
"""
STORED_EVENTS_SCHEMA = f"""
    {SLOT_SCHEMA}, container_number STRING, point_event STRING, event_date STRING,
    event_ts TIMESTAMP_NTZ, is_arrival BOOLEAN, booking STRING, truck STRING, points STRING
"""


@dataclass(frozen=True)
class FallbackInputTable:
    """The input table that serves windows not yet migrated to a store (not in `taken_over`)."""

    location: str | None
    taken_over: frozenset[WindowDates] = frozenset()

    def rows(
        self, spark: SparkSession, schema: str, scope: set[WindowDates] | None
    ) -> DataFrame:
        """Read the unmigrated windows. If `scope` contains none of them, no file is opened."""
        rows = spark.read.schema(schema).parquet(
            *([self.location] if self.location else [])
        )
        if scope is not None:
            return rows.filter(build_window_filter(scope - self.taken_over))
        return (
            rows.filter(~build_window_filter(self.taken_over))
            if self.taken_over
            else rows
        )

    def note_in(
        self,
        spark: SparkSession,
        version: str,
        newly_migrated: Iterable[WindowDates] = (),
    ) -> None:
        """Write the fallback marker to a new version, adding the `newly_migrated` windows."""
        location = to_absolute_path(spark, self.location) if self.location else ""
        lines = [
            location,
            *map("/".join, sorted(self.taken_over.union(newly_migrated))),
        ]
        create_file_if_absent(
            spark,
            f"{version}/{INPUT_FALLBACK_MARKER}",
            "".join(f"{line}\n" for line in lines),
        )


def input_table(
    spark: SparkSession, version: str | None, location: str | None
) -> FallbackInputTable | None:
    """Return the fallback input table of a store version, or None if it is fully migrated.

    The table's path is `location` if given, otherwise the path saved by the version's writer.
    """
    if not version:
        return FallbackInputTable(location)
    if not is_file(spark, f"{version}/{INPUT_FALLBACK_MARKER}"):
        return None
    saved_location, *windows = read_text(
        spark, f"{version}/{INPUT_FALLBACK_MARKER}"
    ).splitlines() or [""]
    return FallbackInputTable(
        location or saved_location,
        frozenset(tuple(line.split("/")) for line in windows),
    )


@dataclass(frozen=True)
class LedgerStore:
    """A snapshot of the ledgers and their record tables, with methods to commit the next version.

    Every row has an `origin`. Streamed rows also carry the `row_id` of their listing row. A commit
    raises `ConcurrentWriteError` if another job has committed since `open_ledger_store`.
    """

    spark: SparkSession
    output_dir: str | None
    version: str | None
    folders: list[str]
    records: dict[str, str]
    input_table: FallbackInputTable | None
    requests: DataFrame | None = None
    scope: set[WindowDates] | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """Union the stored windows, the input table's unmigrated windows and the streamed rows."""
        dfs = []
        null_row_id = F.lit(None).cast("bigint").alias("row_id")
        if self.folders:
            reader = self.spark.read.schema(STORED_LEDGER_SCHEMA).options(
                **CSV_READ_OPTIONS
            )
            stored = reader.option("basePath", f"{self.output_dir}/ledger").csv(
                self.folders
            )
            stored = filter_by_requests(stored, self.requests)
            dfs.append(stored.select(*LEDGER_COLUMNS, "origin", null_row_id))
        if self.input_table:
            input_rows = self.input_table.rows(self.spark, LEDGER_ROWS, self.scope)
            dfs.append(
                input_rows.select(
                    *LEDGER_COLUMNS, F.lit(STORED).alias("origin"), null_row_id
                )
            )
        if STREAMED_ROWS_TABLE in self.records:
            streamed = filter_by_requests(
                self.record(STREAMED_ROWS_TABLE, STREAMED_LEDGER_SCHEMA), self.requests
            )
            dfs.append(first_streamed_rows(streamed).withColumn("origin", F.lit(CRAWL)))
        return reduce(DataFrame.unionByName, dfs)

    def within(self, requests: DataFrame | None) -> Self:
        """Scope `rows` to the requested windows. Commits then leave other windows unchanged."""
        if requests is None:
            return self
        return replace(self, requests=requests, scope=collect_windows(requests))

    def record(self, name: str, schema: str) -> DataFrame:
        """Read the committed version of a record table, or an empty DataFrame if there is none."""
        spark = self.spark
        empty_df = spark.read.schema(schema).parquet()
        if name not in self.records:
            return empty_df
        reader = spark.read.schema(schema).option(
            "basePath", f"{self.output_dir}/{name}"
        )
        return reader.parquet(*self._record_folders(name)).select(*empty_df.columns)

    def extend_record(
        self,
        name: str,
        rows: DataFrame,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Append to a record table like `append_to_log`, and return the uncommitted version."""
        table_dir = f"{self.output_dir}/{name}"
        return write_log_version(
            rows, table_dir, self._record_folders(name), fold, partition_by
        )

    def commit(
        self, rows: DataFrame, changed_keys: DataFrame, *record_versions: str
    ) -> None:
        """Commit `rows` as the ledgers. They must differ from this snapshot only in `changed_keys`.

        Only windows with changed keys or streamed rows are computed and written, as the filter is
        pushed down to the partitions that `rows` reads. In-scope windows still served by the input
        table are migrated at the same time. Streamed rows in out-of-scope windows stay in their
        record table. A window with no remaining rows is dropped. If no row or record table
        changed, nothing is written.
        """
        spark = self.spark
        retained_dirs = self.folders
        fallback = self.input_table
        scope = self.scope
        rows = rows.select(*LEDGER_COLUMNS, "origin")
        retained_records = [
            path for name, path in self.records.items() if name != STREAMED_ROWS_TABLE
        ]
        if retained_dirs or scope is not None:
            streamed_windows = self._streamed_windows()
            deferred_windows = set() if scope is None else streamed_windows - scope
            changed_windows = collect_windows(changed_keys) | (
                streamed_windows - deferred_windows
            )
            if fallback and scope is not None:
                changed_windows |= scope - fallback.taken_over
            if not changed_windows:
                return self.commit_records(*record_versions)
            if deferred_windows:
                all_deferred = deferred_windows == streamed_windows
                retained_records.append(
                    self.records[STREAMED_ROWS_TABLE]
                    if all_deferred
                    else self._drop_streamed(scope)
                )
            write_filter = build_window_filter(changed_windows)
            if fallback and scope is None:
                write_filter |= ~build_window_filter(fallback.taken_over)
            retained_dirs = exclude_window_partitions(
                spark, retained_dirs, changed_windows
            )
            rows = rows.filter(write_filter)

        version = reserve_next_version(spark, f"{self.output_dir}/ledger")
        write_retained_manifest(spark, version, retained_dirs)
        if fallback and scope is not None:
            fallback.note_in(spark, version, scope)
        # Rebalance so that a small window gets one file and a large one is split across tasks.
        (
            rows.hint("rebalance", *WINDOW)
            .write.partitionBy(*WINDOW, "origin")
            .options(**CSV_WRITE_OPTIONS, **NO_SUCCESS_MARKER_OPTIONS)
            .csv(version, mode="append")
        )
        self._finish(version, [*retained_records, *record_versions])

    def commit_records(self, *record_versions: str) -> None:
        """Commit new record table versions, leaving the stored ledger rows unchanged."""
        if record_versions:
            spark = self.spark
            version = reserve_next_version(spark, f"{self.output_dir}/ledger")
            write_retained_manifest(
                spark, version, exclude_window_partitions(spark, self.folders, set())
            )
            if self.input_table:
                self.input_table.note_in(spark, version)
            self._finish(version, [*self.records.values(), *record_versions])

    def _record_folders(self, name: str) -> list[str]:
        return (
            list_version_dirs(self.spark, self.records[name])
            if name in self.records
            else []
        )

    def _streamed_windows(self) -> set[WindowDates]:
        folders = self._record_folders(STREAMED_ROWS_TABLE)
        return {
            window
            for folder in folders
            for window in list_window_partitions(self.spark, folder)
        }

    def _drop_streamed(self, windows: set[WindowDates]) -> str:
        """Create a version of the streamed rows table without the given windows' partitions."""
        version = reserve_next_version(
            self.spark, f"{self.output_dir}/{STREAMED_ROWS_TABLE}"
        )
        retained_dirs = exclude_window_partitions(
            self.spark, self._record_folders(STREAMED_ROWS_TABLE), windows
        )
        write_retained_manifest(self.spark, version, retained_dirs)
        return version

    def _finish(self, version: str, record_versions: list[str]) -> None:
        spark = self.spark
        if latest_versions := {
            basename(dirname(path)): basename(path) for path in record_versions
        }:
            lines = (f"{name}/{folder}\n" for name, folder in latest_versions.items())
            create_file_if_absent(spark, f"{version}/{RECORD_MANIFEST}", "".join(lines))
        commit_version(spark, version, base=self.version)


def open_ledger_store(
    spark: SparkSession, data_dir: str | None, output_dir: str | None
) -> LedgerStore:
    """Open the latest version of the ledgers. Without `data_dir`, a new store starts empty."""
    version = get_latest_version(spark, f"{output_dir}/ledger") if output_dir else None
    fallback = input_table(
        spark, version, data_dir and f"{data_dir}/ledger_rows.parquet"
    )
    folders = (
        list_version_dirs(spark, version) if not fallback or fallback.taken_over else []
    )
    return LedgerStore(
        spark,
        output_dir,
        version,
        folders,
        get_committed_record_versions(spark, version),
        fallback,
    )


def read_current_ledger(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Read the current ledger rows, optionally filtered to the requested windows."""
    return open_ledger_store(spark, data_dir, output_dir).within(requests).rows


def get_committed_record_versions(
    spark: SparkSession, ledger_version: str | None
) -> dict[str, str]:
    """Return the version of each record table listed in a ledger version's manifest."""
    if not ledger_version:
        return {}
    lines = read_text(spark, f"{ledger_version}/{RECORD_MANIFEST}").splitlines()
    return {
        dirname(line): f"{dirname(dirname(ledger_version))}/{line}" for line in lines
    }


def first_streamed_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate by ledger key, keeping the lowest `row_id` regardless of arrival order."""
    first_row = F.min(F.struct("row_id", *DECLARATION_FIELDS, "scraped"))
    return (
        rows.groupBy(*LEDGER_KEY)
        .agg(first_row.alias("first"))
        .select(*LEDGER_KEY, "first.*")
    )


def get_latest_events_version(
    spark: SparkSession, output_dir: str | None
) -> str | None:
    return get_latest_version(spark, f"{output_dir}/events") if output_dir else None


def list_event_store_folders(
    spark: SparkSession, events_version: str | None
) -> tuple[list[str], list[str]]:
    """List the `filed_slots` and `events` directories as of a committed version."""
    if not events_version:
        return [], []
    slots_version = (
        f"{dirname(dirname(events_version))}/filed_slots/{basename(events_version)}"
    )
    return list_version_dirs(spark, slots_version), list_version_dirs(
        spark, events_version
    )


def filed_slots(spark: SparkSession, events_version: str | None) -> DataFrame:
    """Read the slots of all retained versions, each with the `version` that wrote it."""
    folders, _ = list_event_store_folders(spark, events_version)
    if not folders:
        return spark.createDataFrame([], SLOT_SCHEMA).limit(0)
    reader = spark.read.schema(SLOT_SCHEMA).option("basePath", dirname(folders[-1]))
    return reader.parquet(*folders)


def read_event_history(
    spark: SparkSession, events_version: str | None, requests: DataFrame | None = None
) -> DataFrame:
    """Read the events of all retained versions, including superseded events."""
    _, folders = list_event_store_folders(spark, events_version)
    if not folders:
        return spark.createDataFrame([], STORED_EVENTS_SCHEMA).limit(0)
    reader = spark.read.schema(STORED_EVENTS_SCHEMA).option(
        "basePath", dirname(events_version)
    )
    # An empty partition value is read back as null, but `terminal` is never null.
    return filter_by_requests(reader.parquet(*folders), requests).fillna(
        {"terminal": ""}
    )


def read_events_snapshot(
    spark: SparkSession, events_version: str | None, requests: DataFrame | None = None
) -> DataFrame:
    """Read the events as of a version, keeping only the latest version of each slot."""
    events = read_event_history(spark, events_version, requests)
    if len(list_event_store_folders(spark, events_version)[1]) < 2:
        return events
    superseded_slots = (
        filter_by_requests(filed_slots(spark, events_version), requests)
        .withColumn("last_version", F.max("version").over(Window.partitionBy(*SLOT)))
        .filter(F.col("version") < F.col("last_version"))
    )
    # Without the hint, AQE may switch to a broadcast join after shuffling the events. Tasks then
    # follow the source files, causing skew: one task gets most of a large load.
    return events.join(
        superseded_slots.hint("shuffle_hash"), [*SLOT, "version"], "left_anti"
    )


def read_stored_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current snapshot of the event store, which is empty before the first load."""
    return read_current_events(spark, None, output_dir)


def read_current_events(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Read typed events from the store, using `terminal_events` for unmigrated windows."""
    events_version = get_latest_events_version(spark, output_dir)
    fallback = input_table(
        spark, events_version, data_dir and f"{data_dir}/terminal_events.parquet"
    )
    if not (fallback and fallback.location):
        return read_events_snapshot(spark, events_version, requests)
    scope = None if requests is None else collect_windows(requests)
    input_events = parse_events(fallback.rows(spark, TERMINAL_EVENTS, scope))
    if not events_version:
        return input_events
    stored_events = read_events_snapshot(spark, events_version, requests)
    return stored_events.unionByName(input_events, allowMissingColumns=True).select(
        *stored_events.columns
    )


def list_text_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> list[str]:
    """List the paths of the `declaration_texts` input table and the decoded PDF texts."""
    decoded_dirs = (
        list_current_dirs(spark, f"{output_dir}/declaration_texts")
        if output_dir
        else []
    )
    return [f"{data_dir}/declaration_texts.parquet", *decoded_dirs]


def read_current_texts(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return read_captures(
        spark, DECLARATION_TEXTS, list_text_folders(spark, data_dir, output_dir)
    )


def write_window_partitions(
    rows: DataFrame, table_dir: str, requests: DataFrame | None = None
) -> str:
    """Write a table partitioned by window. With `requests`, overwrite only their windows."""
    spark = rows.sparkSession
    base_version = get_latest_version(spark, table_dir)
    version = reserve_next_version(spark, table_dir)
    writer = rows.write.partitionBy(*WINDOW)
    if requests is not None and base_version:
        retained_dirs = exclude_window_partitions(
            spark, list_version_dirs(spark, base_version), collect_windows(requests)
        )
        write_retained_manifest(spark, version, retained_dirs)
    writer.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(version, mode="append")
    commit_version(spark, version, base_version)
    return version


def filter_by_requests(rows: DataFrame, requests: DataFrame | None) -> DataFrame:
    """Filter rows to the requested windows, or return all rows if `requests` is None.

    There are only a few dozen requests. Broadcasting them enables dynamic partition pruning, so
    files in a store's other window partitions are never opened.
    """
    if requests is None:
        return rows
    windows = F.broadcast(requests.select(*WINDOW))
    return rows.join(windows, WINDOW, "left_semi").select(*rows.columns)


def collect_windows(rows: DataFrame) -> set[WindowDates]:
    """Collect the distinct windows (partition values) of the rows to the driver."""
    windows = rows.select(*WINDOW).dropna().distinct()
    return set(
        map(
            tuple,
            windows.select(
                *(F.col(date_col).cast("string") for date_col in WINDOW)
            ).collect(),
        )
    )


def build_window_filter(windows: Collection[WindowDates]) -> Column:
    """Build a predicate for the given windows that prunes partitions and Parquet row groups."""
    if not windows:
        return F.lit(False)
    min_start, max_start = (
        F.lit(start).cast("date") for start, _ in (min(windows), max(windows))
    )
    is_in_windows = F.concat_ws("/", *WINDOW).isin(
        sorted("/".join(window) for window in windows)
    )
    return F.col("window_start").between(min_start, max_start) & is_in_windows


def list_window_partitions(spark: SparkSession, folder: str) -> dict[WindowDates, str]:
    """Map windows to partition paths. `folder` is a version directory or one of its partitions."""
    is_version = basename(folder).startswith("version=")
    paths = (
        list_paths(spark, f"{folder}/window_start=*/window_end=*")
        if is_version
        else [folder]
    )
    return {
        tuple(name.partition("=")[2] for name in path.split("/")[-2:]): path
        for path in paths
    }


def exclude_window_partitions(
    spark: SparkSession, folders: list[str], windows: set[WindowDates]
) -> list[str]:
    """Return a table's directories without the given windows. Unaffected versions are not split."""
    retained_dirs = []
    for folder in folders:
        partitions = list_window_partitions(spark, folder)
        if partitions and windows.isdisjoint(partitions):
            retained_dirs.append(folder)
        else:
            retained_dirs += [
                path for window, path in partitions.items() if window not in windows
            ]
    return retained_dirs

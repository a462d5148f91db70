"""Log-structured tables that use tiered compaction to keep the number of directories small."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quaytally.folders import (
    NO_SUCCESS_MARKER_OPTIONS,
    commit_version,
    list_current_dirs,
    write_retained_manifest,
    get_latest_version,
    reserve_next_version,
    retry_on_conflict,
    list_version_dirs,
    version_number,
)

# A log compacts its latest versions whenever this many accumulate in the same tier.
LOG_FAN_IN = 8


def keep_all(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged. Use as the `fold` for logs in which no row supersedes another."""
    return rows


def append_to_log(
    rows: DataFrame, table_dir: str, fold: Callable[[DataFrame], DataFrame]
) -> str:
    """Append a batch of rows to a log, whose full contents are in `list_current_dirs`.

    Every 8th version compacts the previous 7 into itself, every 64th the previous 63, and so on,
    with `fold` dropping superseded rows. After n batches the log has O(log n) directories, and
    each row has been written O(log n) times. Returns the new version.
    """
    return write_log_version(
        rows, table_dir, list_current_dirs(rows.sparkSession, table_dir), fold
    )


def append_to_shared_log(
    rows: DataFrame, table_dir: str, fold: Callable[[DataFrame], DataFrame]
) -> str:
    """Like `append_to_log`, but safe for concurrent writers.

    On a commit conflict, the append is retried on top of the latest version, so no rows are lost.
    """
    spark = rows.sparkSession

    def append_and_commit() -> str:
        base_version = get_latest_version(spark, table_dir)
        base_dirs = list_version_dirs(spark, base_version) if base_version else []
        version = write_log_version(
            rows, table_dir, base_dirs, fold, **NO_SUCCESS_MARKER_OPTIONS
        )
        commit_version(spark, version, base_version)
        return version

    return retry_on_conflict(append_and_commit)


def write_log_version(
    rows: DataFrame,
    table_dir: str,
    base_dirs: list[str],
    fold: Callable[[DataFrame], DataFrame] | None,
    partition_by: Sequence[str] = (),
    **options: str,
) -> str:
    """Write the next log version on top of `base_dirs`. Compaction is skipped if `fold` is None.

    With `partition_by`, the output is partitioned by those columns, and `base_dirs` may include
    partition directories.
    """
    spark = rows.sparkSession
    version = reserve_next_version(spark, table_dir)
    version_num, span = version_number(version), 1
    while fold and version_num % (span * LOG_FAN_IN) == 0:
        span *= LOG_FAN_IN
    retained_dirs = [
        path for path in base_dirs if version_number(path) <= version_num - span
    ]
    if dirs_to_compact := base_dirs[len(retained_dirs) :]:
        reader = spark.read.schema(rows.schema)
        if partition_by:
            reader = reader.option("basePath", table_dir)
        rows = fold(reader.parquet(*dirs_to_compact).select(*rows.columns).union(rows))
    if partition_by and fold:
        # Rebalance so a small partition gets one file and a large one is split across tasks.
        rows = rows.hint("rebalance", *partition_by)
    write_retained_manifest(spark, version, retained_dirs)
    rows.write.partitionBy(*partition_by).options(**options).parquet(
        version, mode="append"
    )
    return version

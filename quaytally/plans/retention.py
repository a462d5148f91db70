"""Find output directories that are safe to delete because no retained version references them.

The library never deletes a table's files. It lists them for an operator or a storage lifecycle rule
to remove. The job only lists versions and window partitions, so its cost is independent of row count.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession

from quaytally.folders import (
    list_committed_versions,
    list_paths,
    list_version_dirs,
    version_number,
)
from quaytally.sources.folder_stream import find_consumed_listings
from quaytally.stores import get_committed_record_versions, list_window_partitions

# Append-only audit tables: each version records a separate run and never supersedes another.
RECORDS_OF_RUNS = {
    "archives",
    "finished_shipments",
    "refused_requests",
    "removed_keys",
    "report_changes",
    "skipped_listing_rows",
    "stray_files",
    "unreadable_pdfs",
    "unusable_exports",
}
# Glob patterns for table locations, relative to the output directory.
TABLE_PATTERNS = ["*", "results/*", "checkpoints/*/known"]
EXPIRED_FOLDERS = "table_name STRING, version INT, folder STRING"


def list_expired_folders(
    spark: SparkSession, data_dir: str, *, keep_versions: int = 1
) -> DataFrame:
    """List the directories under the output directory `data_dir` that its tables no longer need.

    Each table retains its last `keep_versions` versions for in-flight readers, plus any directories
    they reference in earlier versions. The ledger's record tables and `filed_slots` are retained as
    long as a retained ledger or events version references them. If only some window partitions of a
    version are still needed, its expired partitions are listed individually.

    The tables of a full rebuild from raw captures expire once `keep_versions` later runs have
    finished. A download directory listing expires once its stream has advanced to a later one.

    A version newer than the latest committed one may be an in-progress write and is never listed.
    Audit tables and the streams' own checkpoints are also excluded.
    """
    if keep_versions < 1:
        raise ValueError("At least the current version has to be kept.")
    versions_by_table: dict[str, list[str]] = {}
    for pattern in TABLE_PATTERNS:
        for version in list_paths(spark, f"{data_dir}/{pattern}/version=*"):
            versions_by_table.setdefault(dirname(version), []).append(version)

    committed = {
        table_dir: list_committed_versions(spark, table_dir)
        for table_dir in versions_by_table
    }
    retained = {
        table_dir: versions[-keep_versions:]
        for table_dir, versions in committed.items()
    }
    # For a table committed through a parent table, only the versions the parent references are valid.
    committed_refs = _find_referenced_versions(spark, committed)
    retained_refs = _find_referenced_versions(spark, retained)
    committed |= committed_refs
    retained |= {
        table_dir: retained_refs.get(table_dir, []) for table_dir in committed_refs
    }

    expired = []
    for table_dir, versions in versions_by_table.items():
        table_name = basename(table_dir)
        if table_name in RECORDS_OF_RUNS:
            continue
        live_dirs = {
            path
            for root in retained[table_dir]
            for path in list_version_dirs(spark, root)
        }
        latest_committed = max(map(version_number, committed[table_dir]), default=0)
        for version in versions:
            if version_number(version) <= latest_committed and version not in live_dirs:
                partition_dirs = set(list_window_partitions(spark, version).values())
                expired_dirs = (
                    partition_dirs - live_dirs
                    if partition_dirs & live_dirs
                    else [version]
                )
                expired += [
                    (table_name, version_number(version), path) for path in expired_dirs
                ]

    # Input checksums are only needed to refresh the report version they were saved for.
    for path in list_paths(spark, f"{data_dir}/report_inputs/report_version=*"):
        retained_reports = retained.get(f"{dirname(dirname(path))}/report", [])
        if retained_reports and version_number(path) < version_number(
            retained_reports[0]
        ):
            expired.append(("report_inputs", version_number(path), path))

    for planned_dir in list_paths(spark, f"{data_dir}/checkpoints/*/planned"):
        for path, listing_number in find_consumed_listings(
            spark, dirname(planned_dir)
        ).items():
            expired.append((basename(dirname(path)), listing_number, path))
    expired += _list_superseded_runs(spark, data_dir, keep_versions)
    return spark.createDataFrame(sorted(expired), EXPIRED_FOLDERS)


def _list_superseded_runs(
    spark: SparkSession, data_dir: str, keep: int
) -> Iterator[tuple[str, int, str]]:
    """Yield the non-audit tables of runs superseded by the last `keep` finished runs."""
    run_dirs = list_paths(spark, f"{data_dir}/runs/run=*")
    runs = {int(run_dir.rpartition("=")[2]): run_dir for run_dir in run_dirs}
    finished_runs = [
        run_id
        for run_id in sorted(runs)
        if list_committed_versions(spark, f"{runs[run_id]}/report")
    ]
    oldest_retained = min(finished_runs[-keep:], default=0)
    for run_id, run_dir in runs.items():
        if run_id < oldest_retained:
            for table_dir in list_paths(spark, f"{run_dir}/*"):
                if basename(table_dir) not in RECORDS_OF_RUNS:
                    yield "runs", run_id, table_dir


def _find_referenced_versions(
    spark: SparkSession, versions: dict[str, list[str]]
) -> dict[str, list[str]]:
    """Return the record and slot versions referenced by ledger and events versions, keyed by table."""
    refs_by_table = defaultdict(list)
    for version in chain.from_iterable(versions.values()):
        table_dir, referenced_paths = dirname(version), []
        if basename(table_dir) == "ledger":
            referenced_paths = get_committed_record_versions(spark, version).values()
        elif basename(table_dir) == "events":
            referenced_paths = [f"{dirname(table_dir)}/filed_slots/{basename(version)}"]
        for path in referenced_paths:
            refs_by_table[dirname(path)].append(path)
    return dict(refs_by_table)

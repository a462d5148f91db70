"""Versioned output tables with atomic commits, plus file system helpers.

An output table is a directory of numbered versions, such as `report/version=00000002`. A job
reserves the next free number and writes to it. `_SUCCESS` is added when the write completes, and
readers ignore versions without it. A job can therefore read the table it is replacing, and a
partial write has no visible effect. Versions are never overwritten or deleted.

An incremental version does not rewrite unchanged data. Instead, its `_kept` manifest lists the
directories from earlier versions that are still part of the table.

Incremental versions use optimistic concurrency control to prevent lost updates. They are written
with `NO_SUCCESS_MARKER_OPTIONS` and become visible only after `commit_version` records them as the
sole successor of their base version. If two jobs start from the same base, the second commit fails.
"""

import os
from collections.abc import Callable, Sequence
from contextlib import closing, suppress
from itertools import count
from pathlib import Path
from posixpath import basename, dirname
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
RETAINED_MANIFEST = "_kept"
CLAIMS_DIR = "_claims"
# Writer option that stops Spark from creating the `_SUCCESS` marker itself.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

Result = TypeVar("Result")


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit is rejected because another job changed the table after it was read."""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if it has none.

    On a cluster the directory must be configured. In local mode it defaults to a temporary
    directory in the warehouse that is deleted when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = _create_temp_dir(
            spark, spark.conf.get("spark.sql.warehouse.dir")
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    return _create_temp_dir(spark, ensure_checkpoint_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in a scratch directory and read it back.

    Like a checkpoint, the result survives executor loss. It also enables column pruning and gives
    Spark size statistics, so the result is broadcast only when it is small enough.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def list_committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """List the table's version directories that have a `_SUCCESS` marker, oldest first."""
    return [
        dirname(marker)
        for marker in list_paths(spark, f"{table_dir}/version=*/_SUCCESS")
    ]


def get_latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Return the latest committed version directory, or None, without inspecting earlier ones."""
    statuses = _glob_statuses(spark, f"{table_dir}/version=*")
    version_dirs = (
        statuses[i].getPath().toString() for i in reversed(range(len(statuses)))
    )
    latest_dir = next(
        (path for path in version_dirs if is_file(spark, f"{path}/_SUCCESS")), None
    )
    # Roll forward any commit whose job stopped after claiming it but before writing `_SUCCESS`.
    while statuses and (
        successor := read_text(spark, _successor_claim_path(table_dir, latest_dir))
    ):
        latest_dir = f"{statuses[0].getPath().getParent().toString()}/{successor}"
        create_file_if_absent(spark, f"{latest_dir}/_SUCCESS")
    return latest_dir


def list_current_dirs(spark: SparkSession, table_dir: str) -> list[str]:
    """List the directories in the table's current snapshot, or none before the first commit."""
    latest_dir = get_latest_version(spark, table_dir)
    return list_version_dirs(spark, latest_dir) if latest_dir else []


def list_version_dirs(spark: SparkSession, version_dir: str) -> list[str]:
    """List the directories a version retains from earlier versions, followed by its own."""
    retained_dirs = read_text(spark, f"{version_dir}/{RETAINED_MANIFEST}").splitlines()
    return [
        *(f"{dirname(version_dir)}/{folder}" for folder in retained_dirs),
        version_dir,
    ]


def reserve_next_version(spark: SparkSession, table_dir: str) -> str:
    """Reserve and return the table's next version directory. Version numbers are never reused."""
    statuses = _glob_statuses(spark, f"{table_dir}/version=*")
    max_version = (
        version_number(statuses[len(statuses) - 1].getPath().getName())
        if statuses
        else 0
    )
    candidates = (f"version={number:08d}" for number in count(max_version + 1))
    reserved = next(
        name
        for name in candidates
        if create_file_if_absent(spark, f"{table_dir}/{CLAIMS_DIR}/{name}")
    )
    return f"{table_dir}/{reserved}"


def write_retained_manifest(
    spark: SparkSession, version_dir: str, retained_dirs: Sequence[str]
) -> None:
    """Write a version's manifest of retained directories, if any. Append its own rows afterward."""
    if retained_dirs:
        lines = (folder[folder.rindex("version=") :] + "\n" for folder in retained_dirs)
        create_file_if_absent(
            spark, f"{version_dir}/{RETAINED_MANIFEST}", "".join(lines)
        )


def commit_version(spark: SparkSession, version_dir: str, base: str | None) -> None:
    """Commit a fully written version that has no `_SUCCESS` yet, if `base` is still the latest."""
    table_dir = dirname(version_dir)
    create_dir(spark, version_dir)
    if not create_file_if_absent(
        spark, _successor_claim_path(table_dir, base), basename(version_dir)
    ):
        raise ConcurrentWriteError(
            f"Another job changed {table_dir} while this one was at work. Run this one again."
        )
    create_file_if_absent(spark, f"{version_dir}/_SUCCESS")


def retry_on_conflict(operation: Callable[[], Result], max_attempts: int = 3) -> Result:
    """Call `operation`, retrying against the current table state on `ConcurrentWriteError`."""
    for _ in range(max_attempts - 1):
        with suppress(ConcurrentWriteError):
            return operation()
    return operation()


def create_file_if_absent(
    spark: SparkSession, location: str, content: str = ""
) -> bool:
    """Atomically create a small file unless it exists. Return whether this call created it."""
    fs, path = _resolve_hadoop_path(spark, location)
    suffix = f".{uuid4().hex}"
    if fs.getUri().getScheme() == "file":
        # On a local disk Hadoop's check-then-rename is racy, whereas a hard link is atomic.
        target = Path(fs.makeQualified(path).toUri().getPath())
        temp_path = target.with_name(target.name + suffix)
        target.parent.mkdir(parents=True, exist_ok=True)
        temp_path.write_text(content)
        try:
            os.link(temp_path, target)
        except FileExistsError:
            return False
        finally:
            temp_path.unlink()
        return True

    temp_path = path.suffix(suffix)
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content.encode())
    is_created = not fs.exists(path) and fs.rename(temp_path, path)
    if not is_created:
        fs.delete(temp_path, False)
    return is_created


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        return ""
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def version_number(folder: str) -> int:
    """Parse the version number from the path of a version directory or one of its descendants."""
    return int(folder.rpartition("version=")[2].partition("/")[0])


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def count_paths(spark: SparkSession, pattern: str) -> int:
    return len(_glob_statuses(spark, pattern))


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def create_dir(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def to_absolute_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified path that does not depend on the working directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the URI that Spark resolves a location to, for libraries that open files directly."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def _successor_claim_path(table_dir: str, base: str | None) -> str:
    return f"{table_dir}/{CLAIMS_DIR}/after_{basename(base) if base else 'nothing'}"


def _create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    temp_dir = f"{parent_dir}/quaytally-{uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


def _glob_statuses(spark: SparkSession, pattern: str):
    """Expand a glob pattern to a sorted `FileStatus` array that stays in the JVM."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return fs.globStatus(path) or []


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location on any storage Spark supports."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

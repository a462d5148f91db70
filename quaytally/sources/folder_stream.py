"""Stream each file that appears in a directory tree exactly once, including old and empty files.

Spark's built-in file source lists the tree on the driver and retains the name of every file it has
seen. It also skips empty files. Here the executors list the tree, and an anti-join against a log of
known files finds the new ones. These are written to a journal with one version per listing, split
into Parquet part files ("pieces") of bounded size.

A Python data source streams the journal. Its offset is a listing number and a count of part files,
so a replayed micro-batch contains exactly the same files. Each task reads the files named in one
part file. The driver holds only one listing's part file names, so its memory use does not grow
with the number of files already processed.
"""

import math
import os
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from posixpath import basename

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from quaytally.folders import (
    to_absolute_path,
    create_dir,
    list_current_dirs,
    list_paths,
    get_latest_version,
    reserve_next_version,
    to_qualified_uri,
    materialize,
    version_number,
)
from quaytally.logs import append_to_log

# Paths are relative to the watched directory. `content` is null if the file is too large for one
# row. Both `content` and `size` are null if the file no longer exists when it is read.
LISTED_FILES = "path STRING, size BIGINT"
STREAMED_FILES = f"{LISTED_FILES}, content BINARY"

# Number of directory levels to repartition across tasks before each task lists recursively.
SPREAD_LEVELS = 2
FILES_PER_PIECE = 500
# A task emits an Arrow batch once it has buffered this many bytes of file content.
BYTES_PER_BATCH = 8 * 2**20
# Maximum number of paths per Arrow batch when listing.
NAMES_PER_BATCH = 10_000
# Target file count and bytes per task when reading an entire directory.
FILES_PER_TASK = 20_000
BYTES_PER_TASK = 128 * 2**20


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` and `size` of all files in a directory, on the executors."""
    uri = to_qualified_uri(spark, folder)
    num_partitions = spark.sparkContext.defaultParallelism
    entries = (
        spark.range(1, numPartitions=1)
        .select(F.lit(""), F.lit(-1))
        .toDF("path", "size")
    )
    for level in range(SPREAD_LEVELS + 1):
        partitioned = entries.repartition(num_partitions, "path") if level else entries
        expand_partition = partial(_expand_dirs, uri, level == SPREAD_LEVELS)
        entries = partitioned.mapInArrow(expand_partition, LISTED_FILES)
    return entries


def is_listable(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a directory on a filesystem tasks can access without Hadoop."""
    try:
        fs, dir_path = FileSystem.from_uri(to_qualified_uri(spark, location))
        return fs.get_file_info(dir_path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the listed `files` on the executors, without collecting their paths to the driver.

    Returns the absolute `path`, `modificationTime` and `content`, like Spark's `binaryFile` source.
    """
    spark = files.sparkSession
    files = materialize(files)
    file_count, total_bytes = files.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    cores = spark.sparkContext.defaultParallelism
    num_partitions = math.ceil(
        max(cores, file_count / FILES_PER_TASK, total_bytes / BYTES_PER_TASK)
    )
    read_partition = partial(_read_file_contents, to_qualified_uri(spark, folder))
    root = F.lit(to_absolute_path(spark, folder).rstrip("/"))
    return (
        files.repartition(num_partitions, "path")
        .mapInArrow(read_partition, "path STRING, modified BIGINT, content BINARY")
        .select(
            F.concat_ws("/", root, "path").alias("path"),
            F.timestamp_millis("modified").alias("modificationTime"),
            "content",
        )
    )


def journal_new_files(files: DataFrame, journal_dir: str, files_per_piece: int) -> None:
    """Append the previously unseen `files` to the journal as a new listing.

    The known-files log lags one listing behind and is updated first, so a failure at any point
    neither loses nor duplicates a file.
    """
    spark = files.sparkSession
    known_dir = f"{journal_dir}/known"
    listings_dir = f"{journal_dir}/listings"
    latest_dir = get_latest_version(spark, listings_dir)
    latest_files = spark.read.schema("path STRING").parquet(*filter(None, [latest_dir]))
    known_files = spark.read.schema("path STRING").parquet(
        *list_current_dirs(spark, known_dir)
    )

    new_files = materialize(
        files.join(known_files.union(latest_files), "path", "left_anti")
    )
    if not new_files.isEmpty():
        if latest_dir:
            append_to_log(latest_files, known_dir, fold=lambda paths: paths.distinct())
        writer = new_files.write.option("maxRecordsPerFile", files_per_piece)
        writer.parquet(reserve_next_version(spark, listings_dir))


def read_journal(
    spark: SparkSession,
    folder: str,
    journal_dir: str,
    pieces_per_batch: int,
    max_file_bytes: int,
) -> DataFrame:
    """Stream the files of a directory in journal order."""
    for name in ("listings", "planned"):
        create_dir(spark, f"{journal_dir}/{name}")
    spark.dataSource.register(JournalSource)
    return spark.readStream.format(JournalSource.name()).load(
        folder_uri=to_qualified_uri(spark, folder),
        journal_uri=to_qualified_uri(spark, journal_dir),
        pieces_per_batch=pieces_per_batch,
        max_file_bytes=max_file_bytes,
    )


def find_consumed_listings(spark: SparkSession, journal_dir: str) -> dict[str, int]:
    """Return the journal directories the stream no longer needs, mapped to their listing numbers.

    A micro-batch is planned only after the previous one commits. All listings before that of the
    last planned batch are therefore fully consumed, and their paths are in the known-files log.
    """
    marker_dirs = {
        path: int(basename(path))
        for path in list_paths(spark, f"{journal_dir}/planned/*")
    }
    listing_dirs = list_paths(spark, f"{journal_dir}/listings/version=*")
    listing_by_dir = marker_dirs | {path: version_number(path) for path in listing_dirs}
    last_planned = max(marker_dirs.values(), default=0)
    return {
        path: version
        for path, version in listing_by_dir.items()
        if version < last_planned
    }


class JournalSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "quaytally_journal"

    def schema(self) -> str:
        return STREAMED_FILES

    def streamReader(self, schema) -> DataSourceStreamReader:
        return JournalReader(self.options)


class JournalReader(DataSourceStreamReader):
    """Stream reader that consumes the journal in micro-batches.

    Spark requests the latest offset without passing the current one, so each planned batch's end
    offset is saved as a marker file in the journal directory, and a restarted stream resumes from
    it. Markers are stored in one directory per listing, and only the latest listing's are read.
    """

    def __init__(self, options: dict[str, str]):
        self.folder_uri = options["folder_uri"]
        self.journal_uri = options["journal_uri"]
        self.pieces_per_batch = int(options["pieces_per_batch"])
        self.max_file_bytes = int(options["max_file_bytes"])

    def initialOffset(self) -> dict[str, int]:
        return {"listing": 0, "pieces": 0}

    def latestOffset(self) -> dict[str, int]:
        listing = max(map(int, self._names("planned")), default=0)
        num_planned = max(map(int, self._names(f"planned/{listing}")), default=0)
        for version in self._listings(listing):
            start_idx = num_planned * (version == listing)
            num_parts = len(self._pieces(version))
            if start_idx < num_parts:
                return {
                    "listing": version,
                    "pieces": min(start_idx + self.pieces_per_batch, num_parts),
                }
        return {"listing": listing, "pieces": num_planned}

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        fs, journal_dir = FileSystem.from_uri(self.journal_uri)
        marker_dir = f"{journal_dir}/planned/{end['listing']}"
        fs.create_dir(marker_dir)
        fs.open_output_stream(f"{marker_dir}/{end['pieces']}").close()
        part_files = []
        for version in self._listings(start["listing"]):
            if version <= end["listing"]:
                start_idx = start["pieces"] if version == start["listing"] else 0
                end_idx = end["pieces"] if version == end["listing"] else None
                part_files += self._pieces(version)[start_idx:end_idx]
        return [InputPartition(part_file) for part_file in part_files]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        journal_fs, journal_dir = FileSystem.from_uri(self.journal_uri)
        source_fs, source_dir = FileSystem.from_uri(self.folder_uri)
        with journal_fs.open_input_file(
            f"{journal_dir}/{partition.value}"
        ) as part_file:
            paths = pq.ParquetFile(part_file).read(["path"])["path"].to_pylist()

        schema = pa.schema(
            {"path": pa.string(), "size": pa.int64(), "content": pa.binary()}
        )
        rows, buffered_bytes = [], 0
        for path in paths:
            rows.append({"path": path})
            try:
                with source_fs.open_input_file(f"{source_dir}/{path}") as file:
                    rows[-1]["size"] = file.size()
                    if file.size() <= self.max_file_bytes:
                        rows[-1]["content"], buffered_bytes = (
                            file.read(),
                            buffered_bytes + file.size(),
                        )
            except FileNotFoundError:
                rows[-1]["size"] = None
            if buffered_bytes >= BYTES_PER_BATCH or path == paths[-1]:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0

    def _names(self, folder: str) -> list[str]:
        fs, journal_dir = FileSystem.from_uri(self.journal_uri)
        selector = FileSelector(f"{journal_dir}/{folder}", allow_not_found=True)
        return sorted(entry.base_name for entry in fs.get_file_info(selector))

    def _listings(self, min_version: int) -> list[int]:
        names = (
            name for name in self._names("listings") if name.startswith("version=")
        )
        return [
            version for version in map(version_number, names) if version >= min_version
        ]

    def _pieces(self, listing: int) -> list[str]:
        """Return a listing's part files, or an empty list if its write did not complete."""
        listing_dir = f"listings/version={listing:08d}"
        names = self._names(listing_dir)
        part_files = [
            f"{listing_dir}/{name}" for name in names if name.endswith(".parquet")
        ]
        return part_files if "_SUCCESS" in names else []


def _expand_dirs(
    root_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry, marked by a size of -1, with its contents."""
    fs, root = FileSystem.from_uri(root_uri)
    root = root.rstrip("/")
    schema = pa.schema({"path": pa.string(), "size": pa.int64()})
    for batch in batches:
        rows = []
        for entry in batch.to_pylist():
            path, is_dir = entry["path"], entry["size"] < 0
            for row in _list_entries(fs, root, path, recursive) if is_dir else [entry]:
                rows.append(row)
                if len(rows) >= NAMES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)


def _list_entries(
    fs: FileSystem, root: str, folder: str, recursive: bool
) -> Iterator[dict]:
    """List a directory. Arrow loads all entries at once, so local paths are scanned lazily."""
    location = f"{root}/{folder}".rstrip("/")
    if not isinstance(fs, LocalFileSystem):
        for entry in fs.get_file_info(FileSelector(location, recursive=recursive)):
            if entry.is_file or (entry.type == FileType.Directory and not recursive):
                size = entry.size if entry.is_file else -1
                yield {"path": entry.path[len(root) + 1 :], "size": size}
        return
    with os.scandir(location) as entries:
        for entry in entries:
            path = entry.path[len(root) + 1 :]
            # A download may be renamed while its directory is being listed.
            with suppress(FileNotFoundError):
                if entry.is_file():
                    yield {"path": path, "size": entry.stat().st_size}
                elif entry.is_dir() and recursive:
                    yield from _list_entries(fs, root, path, recursive)
                elif entry.is_dir():
                    yield {"path": path, "size": -1}


def _read_file_contents(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each listed file's content and modification time in epoch milliseconds."""
    fs, root = FileSystem.from_uri(root_uri)
    schema = pa.schema(
        {"path": pa.string(), "modified": pa.int64(), "content": pa.binary()}
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        paths = batch["path"].to_pylist()
        for path, info in zip(
            paths, fs.get_file_info([f"{root}/{path}" for path in paths])
        ):
            with fs.open_input_file(info.path) as file:
                content = file.read()
            rows.append(
                {"path": path, "modified": info.mtime_ns // 10**6, "content": content}
            )
            buffered_bytes += len(content)
            if buffered_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)

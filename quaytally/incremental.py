"""Incremental processing of captures, with results persisted between runs.

Captures are immutable, so each page is parsed only once, and a reference's latest visit or text
only needs to be compared with newly arrived captures. Both results are stored in the output
directory and can always be rebuilt from the captures.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytally.folders import (
    create_file_if_absent,
    list_current_dirs,
    get_latest_version,
    reserve_next_version,
    read_text,
    materialize,
    list_version_dirs,
)
from quaytally.logs import keep_all, write_log_version

REFERENCE_COLUMN = "reference_number"


def parse_incrementally(
    pages_df: DataFrame, parse_fn: Callable[[DataFrame], DataFrame], table_dir: str
) -> DataFrame:
    """Return the parsed rows for `pages_df`, running `parse_fn` only on pages not yet in the log.

    `parse_fn` must preserve `page_id` and return at least one row per page. A new version is based
    on the snapshot its pages were checked against. If two jobs run concurrently, some pages may
    need to be parsed again later, but no page is ever duplicated in the log.
    """
    spark = pages_df.sparkSession
    log_dirs = list_current_dirs(spark, table_dir)
    if not log_dirs:
        parsed_df = parse_fn(pages_df)
        return spark.read.schema(parsed_df.schema).parquet(
            write_log_version(parsed_df, table_dir, [], keep_all)
        )

    new_pages_df = filter_new_rows(
        pages_df, spark.read.schema("page_id BIGINT").parquet(*log_dirs), "page_id"
    )
    if not new_pages_df.isEmpty():
        log_dirs = list_version_dirs(
            spark,
            write_log_version(parse_fn(new_pages_df), table_dir, log_dirs, keep_all),
        )
    log_df = spark.read.schema(parse_fn(pages_df.limit(0)).schema).parquet(*log_dirs)
    return log_df.join(pages_df.select("page_id"), "page_id", "left_semi")


def filter_new_rows(df: DataFrame, existing_df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows, including duplicates, whose id is not in `existing_df`. Ids must be non-null.

    The anti join uses only the distinct ids. Ids mostly increase, so a range filter on the new ids
    lets the scan skip older files. If the new ids fit in a broadcast, no other column is shuffled.
    """
    ids_df = df.select(id_column).distinct()
    new_ids_df = materialize(
        ids_df.join(existing_df.select(id_column), id_column, "left_anti")
    )
    min_id, max_id = new_ids_df.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return df.limit(0)
    in_range_df = df.filter(F.col(id_column).between(min_id, max_id))
    return materialize(
        in_range_df.join(new_ids_df, id_column, "left_semi").select(*df.columns)
    )


def upsert_latest_per_reference(
    spark: SparkSession,
    table_dir: str,
    sources: Sequence[tuple[str, Sequence[str]]],
    select_latest: Callable[..., DataFrame],
    order_columns: Sequence[str],
) -> DataFrame:
    """Upsert the latest record per reference into a table bucketed by reference, and return it.

    Each source is a (schema, paths) pair. `select_latest` takes one DataFrame per source and returns
    one row per reference. When merging, the row that sorts last by `order_columns` is kept. Only
    files added since the stored version are read. A modified or deleted file forces a full rebuild.

    The table has one sorted bucket per shuffle partition, so a join on the reference shuffles only
    the other side. If nothing has changed, no captures are read and nothing is written.
    """
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Safe to collect: Spark keeps a listing of the same size on the driver to scan these files.
    files = reduce(
        DataFrame.union, (_list_files(spark, paths) for _, paths in sources)
    ).collect()
    path_by_fingerprint = {
        f"{file.path} {file.size} {file.modified}": file.path for file in files
    }

    version_dir = get_latest_version(spark, table_dir)
    processed_files = (
        set(read_text(spark, f"{version_dir}/_files").splitlines())
        if version_dir
        else set()
    )
    if not processed_files <= path_by_fingerprint.keys():
        version_dir, processed_files = None, set()
    stored_num_buckets = version_dir and int(
        read_text(spark, f"{version_dir}/_buckets")
    )
    new_paths = [
        path
        for fingerprint, path in path_by_fingerprint.items()
        if fingerprint not in processed_files
    ]
    if not new_paths and stored_num_buckets == num_buckets:
        return _read_bucketed(spark, version_dir, num_buckets)

    is_new = (
        F.col("_metadata.file_path").isin(new_paths) if processed_files else F.lit(True)
    )
    latest_df = select_latest(
        *(read_captures(spark, *source).filter(is_new) for source in sources)
    )
    if version_dir:
        value_columns = [
            name
            for name in latest_df.columns
            if name not in (REFERENCE_COLUMN, *order_columns)
        ]
        record = F.struct(*order_columns, *value_columns)
        existing_df = _read_bucketed(spark, version_dir, stored_num_buckets).select(
            REFERENCE_COLUMN, record.alias("old")
        )
        updates_df = latest_df.select(REFERENCE_COLUMN, record.alias("new"))
        merged_df = existing_df.join(updates_df, REFERENCE_COLUMN, "full").withColumn(
            "later", F.greatest("old", "new")
        )
        latest_df = merged_df.select(REFERENCE_COLUMN, "later.*").select(
            *latest_df.columns
        )
    if stored_num_buckets != num_buckets:
        latest_df = latest_df.repartition(num_buckets, REFERENCE_COLUMN)

    version_dir = reserve_next_version(spark, table_dir)
    with _temp_table_name(spark) as table_name:
        writer = latest_df.write.bucketBy(num_buckets, REFERENCE_COLUMN).sortBy(
            REFERENCE_COLUMN
        )
        writer.saveAsTable(table_name, format="parquet", path=f"{version_dir}/rows")
    create_file_if_absent(
        spark,
        f"{version_dir}/_files",
        "".join(f"{fingerprint}\n" for fingerprint in path_by_fingerprint),
    )
    create_file_if_absent(spark, f"{version_dir}/_buckets", str(num_buckets))
    create_file_if_absent(
        spark, f"{version_dir}/_columns", latest_df.schema.toNullable().toDDL()
    )
    create_file_if_absent(spark, f"{version_dir}/_SUCCESS")
    return _read_bucketed(spark, version_dir, num_buckets)


def read_captures(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files recursively from several paths, without partition discovery."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def filter_by_references(
    captures_df: DataFrame, references_df: DataFrame | None
) -> DataFrame:
    """Filter captures to the given references, or return them all if `references_df` is None."""
    return (
        captures_df
        if references_df is None
        else captures_df.join(references_df, REFERENCE_COLUMN, "left_semi")
    )


def select_references(ledger_df: DataFrame) -> DataFrame:
    """Return a ledger's distinct references, materialized so Spark can broadcast them if small."""
    return materialize(ledger_df.select(REFERENCE_COLUMN).distinct())


def _list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("length").alias("size"),
        F.unix_micros("modificationTime").alias("modified"),
    )


def _read_bucketed(
    spark: SparkSession, version_dir: str, num_buckets: int
) -> DataFrame:
    location = f"{version_dir}/rows".replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({read_text(spark, f'{version_dir}/_columns')}) USING parquet "
            f"CLUSTERED BY ({REFERENCE_COLUMN}) SORTED BY ({REFERENCE_COLUMN}) INTO {num_buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Spark supports bucketing only through the catalog. Dropping an external table does not affect
    its files or any query plans already built from it.
    """
    table_name = f"quaytally_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

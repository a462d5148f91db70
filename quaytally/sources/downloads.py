"""Parse downloaded terminal exports: CSV files whose column order varies by terminal and over time.

Spark's CSV reader binds columns by position and uses one header for all files. Instead, each file
is loaded as a row and parsed against its own header, using only built-in expressions.

Files too large for one task are not loaded as single rows. They are grouped by header, and each
group goes to Spark's CSV reader, which splits a file across tasks. That reader cannot split files
with multiline fields, so those are split into chunks at record boundaries.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quaytally.folders import (
    ensure_checkpoint_dir,
    reserve_next_version,
    to_qualified_uri,
    create_scratch_dir,
)
from quaytally.functions.values import percent_decode
from quaytally.operators.hot_keys import with_prefix_sums
from quaytally.schemas import EXPORT_FILES, SLOT

# Required export headers, mapped to their output column names.
REQUIRED_COLUMNS = {
    "Container": "container_number",
    "Point Event": "point_event",
    "Event Date": "event_date",
}
# Additional columns that are kept when present.
OPTIONAL_COLUMNS = {"Booking": "booking", "Truck": "truck", "Points": "points"}
# Browsers apply this extension only once a download is complete.
FINISHED_SUFFIX = ".csv"
# Files above this size are read by multiple tasks, in chunks of RECORDS_PER_CHUNK if necessary.
LARGE_FILE_BYTES = 32 * 2**20
RECORDS_PER_CHUNK = 50_000

# All quantifiers are possessive, so matching is linear and long records cannot overflow the stack.
_QUOTED = r'(?:"[^"]*+")*+'
_FIELD = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_FIELD_AND_COMMA = rf"({_QUOTED}[^,]*+),"
# An empty line or single-line record that Spark's CSV reader parses the same way as `_RECORD`.
_PLAIN_FIELD = r'(?:(?:"[^"\p{Cntrl}]*+")++|[^",\p{Cntrl}]*+)'
_PLAIN_LINE = rf"\A(?! ++\r?\z){_PLAIN_FIELD}(?:,{_PLAIN_FIELD})*+\r?\z"
# A well-formed record, in which quotes only enclose entire fields.
_SOUND_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_SOUND_RECORD = rf"\A{_SOUND_FIELD}(?:,{_SOUND_FIELD})*+\r?\z"
_SCHEME = r"^\w+:/+"


def scan_terminal_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all completed downloads into one DataFrame of records, resolving columns by name.

    Files missing a required column produce no records and are listed in `unusable_exports`.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    files = spark.read.schema(EXPORT_FILES).parquet(f"{data_dir}/export_files.parquet")
    completed_files = files.filter(F.col("file_name").endswith(FINISHED_SUFFIX))

    invalid_files = validate_export_headers(completed_files).filter(
        F.size("missing_columns") > 0
    )
    invalid_files.write.parquet(
        reserve_next_version(spark, f"{output_dir}/unusable_exports")
    )
    return parse_export_records(completed_files).select(
        "export_id", "record_no", *REQUIRED_COLUMNS.values()
    )


def export_layout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each terminal's distinct export headers and when they were seen, to detect schema drift.

    An export with an unusable header produces no records, so ingesting it empties its slot.
    """
    files = spark.read.schema(EXPORT_FILES).parquet(f"{data_dir}/export_files.parquet")

    header = F.regexp_extract(F.coalesce("csv_text", F.lit("")), _RECORD, 1)
    positions = _column_positions(F.col("header"), REQUIRED_COLUMNS)
    return (
        files.filter(F.col("file_name").endswith(FINISHED_SUFFIX))
        .groupBy("terminal", header.alias("header"))
        .agg(
            F.count("*").alias("files"),
            F.min("downloaded_at").alias("first_downloaded_at"),
            F.max("downloaded_at").alias("last_downloaded_at"),
        )
        .withColumn("is_usable", F.array_min(positions) >= 0)
    )


def parse_export_records(files: DataFrame) -> DataFrame:
    """Explode `csv_text` into one row per record, with `record_no` and the known string columns.

    Empty and missing fields become null. Empty lines are skipped.
    """
    known_columns = REQUIRED_COLUMNS | OPTIONAL_COLUMNS
    positions = _column_positions(F.col("csv_text"), known_columns)
    records = F.regexp_extract_all("csv_text", F.lit(_RECORD))
    # Wrapping the positions in a generator parses the header once per file, not once per record.
    return (
        files.withColumn("positions", F.explode(F.array(positions)))
        .filter(F.array_min(F.slice("positions", 1, len(REQUIRED_COLUMNS))) >= 0)
        .select("*", F.posexplode(records).alias("record_no", "record"))
        .filter(F.col("record_no") > 0)
        .withColumn("fields", _split_fields(F.col("record")))
        .withColumns(
            {
                name: F.nullif(
                    _unquote_field(F.get("fields", F.col("positions")[i])), F.lit("")
                )
                for i, name in enumerate(known_columns.values())
            }
        )
        .withColumn("record_no", F.col("record_no").cast("bigint"))
        .drop("csv_text", "positions", "record", "fields")
    )


def read_large_exports(files: DataFrame) -> DataFrame:
    """Add `csv_text` to a small DataFrame whose rows reference large files by `location`.

    The files are scanned line by line, in parallel. A file containing only plain single-line
    records keeps its location for `parse_large_export_records` and gets only its header as
    `csv_text`. Any other file becomes one row per chunk of records, with a null location.
    """
    spark = files.sparkSession
    # Safe to collect: a 1 TB batch contains at most about 30,000 large files.
    files_by_key = {_get_file_key(spark, file): file for file in files.collect()}
    scan_results = []
    if files_by_key:
        line = F.col("line")
        scan_results = (
            _read_lines(spark, files_by_key.values())
            .groupBy("key")
            .agg(
                F.min_by(line, F.when(~line.isin("", "\r"), F.col("place"))).alias(
                    "header"
                ),
                F.bool_and(line.rlike(_PLAIN_LINE)).alias("is_plain"),
            )
            .collect()
        )

    plain_files = [
        (*files_by_key[key], f"{header or ''}\n")
        for key, header, is_plain in scan_results
        if is_plain
    ]
    exports = spark.createDataFrame(
        plain_files, f"{files.schema.toNullable().toDDL()}, csv_text STRING"
    )
    if files_to_chunk := [
        files_by_key[key] for key, _, is_plain in scan_results if not is_plain
    ]:
        chunks = _read_csv_chunks(spark, files_to_chunk).join(
            F.broadcast(_create_keyed_files_df(spark, files_to_chunk, files)), "key"
        )
        exports = exports.unionByName(
            chunks.drop("key").withColumn("location", F.lit(None))
        )
    return exports


def parse_large_export_records(files: DataFrame) -> DataFrame | None:
    """Parse the files from `read_large_exports` that still have a `location`.

    The output matches `parse_export_records`, without `record_no`. Returns None if no file has all
    the required columns.
    """
    spark = files.sparkSession
    known_columns = REQUIRED_COLUMNS | OPTIONAL_COLUMNS
    positions = _column_positions(F.coalesce("csv_text", F.lit("")), known_columns)
    metadata = files.drop("csv_text")
    files_by_layout = defaultdict(list)
    for file, file_positions in files.select(
        F.struct(*metadata.columns), positions
    ).collect():
        if min(file_positions[: len(REQUIRED_COLUMNS)]) >= 0:
            files_by_layout[tuple(file_positions)].append(file)

    def read_file_group(layout: tuple[int, ...], group: list[Row]) -> DataFrame:
        schema = ", ".join(f"field_{pos} STRING" for pos in range(max(layout) + 1))
        fields = {
            name: (
                F.nullif(f"field_{pos}", F.lit(""))
                if pos >= 0
                else F.lit(None).cast("string")
            )
            for name, pos in zip(known_columns.values(), layout)
        }
        return (
            spark.read.csv(_escape_glob_paths(group), schema, header=True, escape='"')
            .select(
                _file_key_column(),
                *(value.alias(name) for name, value in fields.items()),
            )
            .join(F.broadcast(_create_keyed_files_df(spark, group, metadata)), "key")
            .drop("key")
        )

    return (
        reduce(
            DataFrame.union,
            map(read_file_group, files_by_layout, files_by_layout.values()),
        )
        if files_by_layout
        else None
    )


def validate_export_headers(files: DataFrame) -> DataFrame:
    """Return each file's metadata with `missing_columns`, the required columns its header lacks."""
    positions = _column_positions(F.coalesce("csv_text", F.lit("")), REQUIRED_COLUMNS)
    missing = F.filter(
        F.lit(list(REQUIRED_COLUMNS)), lambda _, i: F.col("positions")[i] < 0
    )
    return files.withColumn("positions", F.explode(F.array(positions))).select(
        "export_id",
        *SLOT,
        "downloaded_at",
        "file_name",
        missing.alias("missing_columns"),
    )


def _read_lines(spark: SparkSession, files: Iterable[Row]) -> DataFrame:
    """Read files in splits, returning each `line` with its file `key` and sort key (`place`)."""
    sort_key = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    lines = spark.read.text(_escape_glob_paths(files), lineSep="\n")
    return lines.select(_file_key_column(), F.col("value").alias("line"), sort_key)


def _read_csv_chunks(spark: SparkSession, files: Sequence[Row]) -> DataFrame:
    """Split files into (key, csv_text) chunks, each holding the header and a subset of the records.

    Lines with an odd number of quotes alternately open and close a multiline record, so a running
    count of them assigns each line to its record. This does not hold if quotes appear anywhere but
    around entire fields, or if the header spans multiple lines. Such files are read as one chunk.
    """
    ensure_checkpoint_dir(spark)
    line = F.col("line")
    odd_before = F.col("odd_before")
    quote_parity = F.regexp_count(line, F.lit('"')) % 2
    increments = {"line_no": F.lit(1), "odd_before": quote_parity}
    lines = with_prefix_sums(
        _read_lines(spark, files), ["place"], increments, ["key"]
    ).checkpoint()

    open_quote, close_quote = (
        F.repeat(F.lit('"'), n % 2) for n in (odd_before, odd_before + quote_parity)
    )
    header = F.min(F.when(~line.isin("", "\r"), F.struct("line_no", "line")))
    is_well_formed = (
        F.bool_and(F.concat(open_quote, line, close_quote).rlike(_SOUND_RECORD))
        & (F.sum(quote_parity) % 2 == 0)
        & header["line"].rlike(_SOUND_RECORD)
    )
    headers = lines.groupBy("key").agg(
        header.alias("header"), is_well_formed.alias("is_sound")
    )
    well_formed_files = headers.filter(F.col("is_sound")).checkpoint()

    is_multiline = (odd_before % 2 == 1) | (quote_parity == 1)
    record_no = F.when(is_multiline, F.floor(odd_before / 2)).otherwise(
        F.col("line_no")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    chunks = (
        lines.join(F.broadcast(well_formed_files), "key")
        .filter(F.col("line_no") >= F.col("header.line_no"))
        .withColumn(
            "line",
            F.when(F.col("line_no") > F.col("header.line_no"), line).otherwise(""),
        )
        .groupBy("key", "header", is_multiline, F.floor(record_no / RECORDS_PER_CHUNK))
        .agg(
            F.concat_ws("\n", "header.line", sorted_lines, F.lit("")).alias("csv_text")
        )
        .select("key", "csv_text")
    )
    well_formed_keys = {file.key for file in well_formed_files.select("key").collect()}
    if unsplittable := [
        file for file in files if _get_file_key(spark, file) not in well_formed_keys
    ]:
        whole_files = spark.read.text(_escape_glob_paths(unsplittable), wholetext=True)
        chunks = chunks.union(whole_files.select(_file_key_column(), "value"))
    return chunks


def _escape_glob_paths(files: Iterable[Row]) -> list[str]:
    """Escape glob characters in the file locations so that Spark reads them as literal paths."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.location) for file in files]


def _file_key_column() -> Column:
    """Build the join key for a row's source file, normalized to match `_get_file_key`."""
    return F.regexp_replace(
        percent_decode(F.col("_metadata.file_path")), _SCHEME, ""
    ).alias("key")


def _get_file_key(spark: SparkSession, file: Row) -> str:
    return re.sub(_SCHEME, "", unquote(to_qualified_uri(spark, file.location)))


def _create_keyed_files_df(
    spark: SparkSession, files: Sequence[Row], like: DataFrame
) -> DataFrame:
    schema = f"{like.schema.toNullable().toDDL()}, key STRING"
    return spark.createDataFrame(
        [(*file, _get_file_key(spark, file)) for file in files], schema
    )


def _column_positions(csv_text: Column, names: Iterable[str]) -> Column:
    """Return the zero-based index of each name in a file's header, or -1 if it is missing."""
    header = F.transform(
        _split_fields(F.regexp_extract(csv_text, _RECORD, 1)), _unquote_field
    )

    def find_positions(columns: Column) -> Column:
        return F.array(
            *(F.array_position(columns, name).cast("int") - 1 for name in names)
        )

    # Binding the header to a lambda variable parses it once instead of once per name.
    return F.transform(F.array(header), find_positions)[0]


def _split_fields(record: Column) -> Column:
    """Split a CSV record into fields. Only records containing quotes need the slower regex."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )

"""WARC archives of web pages, with a two-level index for looking up captures in a few range reads.

Archive directory layout:

    warc/*.warc.gz    WARC 1.1 records, each compressed as a separate gzip member
    index/*.cdx.gz    one line per capture, `<URL key> <page id> <JSON>`, globally sorted and
                      compressed in independently readable blocks
    index/*.idx       sparse index of a CDX file: each block's first key, offset and length
    index_parts       the key range of each index file; written last, it commits the archive
    revisits          the pages whose payload is deduplicated against another page

A URL key starts with the reversed host, as in `org,example)/about`, so all captures of a page, a
site or a domain are contiguous. Each task writes to temporary files and renames them to their
content hash once they are complete. Task retries are therefore safe, and readers see only the
files that the index references.
"""

import base64
import gzip
import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain, islice
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaytally.folders import (
    ensure_checkpoint_dir,
    reserve_next_version,
    to_qualified_uri,
    create_scratch_dir,
    materialize,
)
from quaytally.operators.hot_keys import with_group_min_and_size

# WARC 1.1: the revisit profile for duplicate payloads, the warcinfo block at the start of each
# file, and the HTTP header that precedes each payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_DESCRIPTION = b"software: quaytally\r\nformat: WARC File Format 1.1\r\n"
HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
BLANK_LINE = b"\r\n\r\n"
# Placeholders for a missing URL and a missing page id.
NO_URL = "about:blank"
NO_ID = "-"

LOCATION = "STRUCT<file: STRING, offset: BIGINT, length: BIGINT>"
WRITTEN = f"page_id BIGINT, url STRING, digest STRING, record_type STRING, location {LOCATION}"
INDEX_ENTRY = f"{WRITTEN}, original {LOCATION}"
INDEX_PARTS = "first_key STRING, last_key STRING, name STRING"
RECORDS = """
    page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload_digest STRING,
    payload BINARY
"""

# Records are read in file order, with each byte range of this size assigned to a single task.
STRETCH_BYTES = 4 * 2**20
# An Arrow batch is flushed to Spark once it reaches this row count or total payload size.
ROWS_PER_BATCH = 2000
BYTES_PER_BATCH = 8 * 2**20


class IndexBlock(NamedTuple):
    """A sparse index entry: the first key and byte range of one compressed block."""

    first_key: str
    offset: int
    length: int


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages to `web_archive`, then look up each one in the index and read it back.

    Returns each page's full payload size, payload digest and record type. Raises an error if a
    page is missing from the index. An empty input table returns no rows.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")

    archive_dir = reserve_next_version(spark, f"{output_dir}/web_archive")
    write_archive(pages, archive_dir, min_revisit_bytes=min_revisit_bytes)

    requests = pages.select(capture_key(F.col("url"), F.col("page_id")).alias("prefix"))
    return read_captures(require_captures(requests, archive_dir), archive_dir).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def url_key(url: Column) -> Column:
    """Canonicalize `https://www.Example.org:443/a?y=1&x=2#top` to `org,example)/a?x=2&y=1`.

    The scheme, user info, `www.`, default ports and fragment are dropped. A null or empty URL has
    the key `)/`, and invalid UTF-8 bytes become replacement characters.
    """
    clean_url = _sanitize_url(F.coalesce(url, F.lit("")))
    regex = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)([^/?#]*)/?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        F.regexp_extract(clean_url, regex, group) for group in range(1, 5)
    )
    labels = F.split(F.regexp_replace(F.lower(host), r"^www\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")/"),
        F.concat_ws("?", path, F.nullif(sorted_query, F.lit(""))),
    )


def capture_key(url: Column, page_id: Column) -> Column:
    """Build the prefix of a page's index line. The page id spreads a hot URL across blocks."""
    return F.format_string(
        "%s %s ", url_key(url), F.coalesce(page_id.cast("string"), F.lit(NO_ID))
    )


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 2**30,
    lines_per_block: int = 1000,
) -> None:
    """Write and index one WARC record per row of `pages` (page_id, url, html) in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id becomes a `response` and the others become `revisit` records. Null ids sort last, and
    duplicate rows produce duplicate records. Null HTML is an empty payload. A missing URL is
    written as `about:blank`, and whitespace or control characters in a URL as `%20`. Extra columns
    are ignored. Records are timestamped with `captured_at`, which defaults to now. The directory
    must be on storage that PyArrow can access from the executors.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    archive_uri = to_qualified_uri(spark, archive_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    page_id = F.col("page_id")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        page_id.cast("bigint"),
        _sanitize_url(F.col("url")).alias("url"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        payload.alias("payload"),
    )

    # Detect revisits from digests alone. Writing them and reading them back gives Spark size
    # statistics, so it can broadcast a small revisit table and avoid shuffling the payloads.
    digests = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1", "page_id")
        .agg(F.min("url").alias("url"))
        .checkpoint()
    )
    revisits = (
        with_group_min_and_size(
            digests, ["sha1"], F.struct(page_id.isNull(), "page_id", "url")
        )
        .where(~page_id.eqNullSafe(F.col("leader.page_id")))
        .select(
            F.struct("sha1", "page_id").alias("capture"),
            F.col("leader.page_id").alias("original_id"),
            F.col("leader.url").alias("original_url"),
        )
    )
    revisits.write.parquet(f"{archive_dir}/revisits")
    revisits = spark.read.schema(revisits.schema).parquet(f"{archive_dir}/revisits")

    records = (
        captures.withColumn("capture", F.struct("sha1", "page_id"))
        .join(revisits, "capture", "left")
        .drop("capture")
    )
    write_records = partial(_write_records, archive_uri, date, max_file_bytes)
    written = _map_partitions(records, write_records, WRITTEN).checkpoint()

    # Store the original payload's location in a revisit's index line to avoid a second lookup.
    is_revisit = F.col("record_type") == "revisit"
    original = F.when(is_revisit, F.col("leader.location")).alias("original")
    lines = with_group_min_and_size(
        written, ["digest"], F.struct(is_revisit, "location")
    ).select(
        capture_key(F.col("url"), page_id).alias("key"),
        F.to_json(F.struct(*written.columns, original)).alias("entry"),
    )
    sorted_lines = lines.repartitionByRange("key", "entry").sortWithinPartitions(
        "key", "entry"
    )
    parts = _map_partitions(
        sorted_lines, partial(_write_index, archive_uri, lines_per_block), INDEX_PARTS
    )
    parts.write.parquet(f"{archive_dir}/index_parts")


def find_captures(requests: DataFrame, archive_dir: str) -> DataFrame:
    """Return the index entries whose key starts with a `prefix` in `requests`, with that prefix.

    A `capture_key` matches one page, a `url_key` followed by a space matches all captures of a URL,
    `org,example)` matches a host and `org,example,` its subdomains. Null and duplicate prefixes are
    ignored.
    """
    spark = requests.sparkSession
    archive_uri = to_qualified_uri(spark, archive_dir)
    # Safe to collect: there is at most one index file per shuffle partition of the write job.
    parts = (
        spark.read.schema(INDEX_PARTS).parquet(f"{archive_dir}/index_parts").collect()
    )

    # Sort the prefixes so each task loads only a few sparse indexes. Then repartition by block, so
    # that a prefix matching much of the archive is read by many tasks.
    prefixes = requests.select("prefix").dropna().distinct()
    blocks = _map_partitions(
        prefixes.repartitionByRange("prefix").sortWithinPartitions("prefix"),
        partial(_search_directories, archive_uri, sorted(map(tuple, parts))),
        "prefix STRING, name STRING, offset BIGINT, length BIGINT",
    )
    lines = _map_partitions(
        blocks.repartition("name", "offset").sortWithinPartitions("name", "offset"),
        partial(_search_blocks, archive_uri),
        "prefix STRING, entry STRING",
    )
    return lines.withColumn("entry", F.from_json("entry", INDEX_ENTRY)).select(
        "prefix", "entry.*"
    )


def require_captures(requests: DataFrame, archive_dir: str) -> DataFrame:
    """Like `find_captures`, but raise a `LookupError` if any prefix has no match."""
    entries = materialize(find_captures(requests, archive_dir))
    prefixes = requests.select("prefix").dropna().distinct()
    unmatched = prefixes.join(
        entries.select("prefix").distinct(), "prefix", "left_anti"
    )
    count, example = unmatched.agg(F.count("*"), F.min("prefix")).first()
    if count:
        raise LookupError(
            f"The index has no entry for {count} keys, such as {example!r}."
        )
    return entries


def read_captures(entries: DataFrame, archive_dir: str) -> DataFrame:
    """Read each index entry's record by byte range, resolving revisits to their full payload.

    All values come from the WARC records rather than the index. Raises an error if a payload does
    not match its record's digest.
    """
    spark = entries.sparkSession
    archive_uri = to_qualified_uri(spark, archive_dir)
    # Set the partition count explicitly, or AQE would size tasks by entry size, not record size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_locations = (
        entries.select("location", "original")
        .repartition(
            num_partitions,
            "location.file",
            F.floor(F.col("location.offset") / STRETCH_BYTES),
        )
        .sortWithinPartitions("location")
    )
    return _map_partitions(
        sorted_locations, partial(_read_records, archive_uri), RECORDS
    )


def _sanitize_url(url: Column) -> Column:
    return F.regexp_replace(F.trim(F.make_valid_utf8(url)), r"[\x00-\x20\x7f]", "%20")


def _write_records(
    archive_uri: str, date: str, max_file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    """Write a partition's pages to one or more WARC files and yield each record's location."""
    for first_page in pages:
        written = []
        with _open_atomic_writer(archive_uri, "warc", ".warc.gz") as writer:
            warcinfo_headers = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": f"<urn:warcinfo:{first_page['page_id']}>",
                "WARC-Date": date,
                "Content-Type": "application/warc-fields",
            }
            writer.add_member(_format_record(warcinfo_headers, FILE_DESCRIPTION))
            for page in chain([first_page], pages):
                digest = base64.b32encode(page["sha1"]).decode()
                headers = {
                    "WARC-Type": (
                        "response" if page["original_id"] is None else "revisit"
                    ),
                    "WARC-Record-ID": _format_record_id(page["page_id"], digest),
                    "WARC-Date": date,
                    "WARC-Target-URI": page["url"] or NO_URL,
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "Content-Type": "application/http; msgtype=response",
                }
                block = HTTP_HEADER % len(page["payload"]) + BLANK_LINE
                if page["original_id"] is None:
                    block += page["payload"]
                else:
                    headers["WARC-Profile"] = REVISIT_PROFILE
                    headers["WARC-Refers-To"] = _format_record_id(
                        page["original_id"], digest
                    )
                    headers["WARC-Refers-To-Target-URI"] = (
                        page["original_url"] or NO_URL
                    )
                    headers["WARC-Refers-To-Date"] = date
                span = writer.add_member(_format_record(headers, block))
                written.append(
                    (page["page_id"], page["url"], digest, headers["WARC-Type"], *span)
                )
                # Also cap the record count: metadata is buffered until the file name is known.
                if writer.size >= max_file_bytes or len(written) == 200_000:
                    break
        for page_id, url, digest, record_type, offset, length in written:
            location = {"file": writer.name, "offset": offset, "length": length}
            yield dict(
                page_id=page_id,
                url=url,
                digest=digest,
                record_type=record_type,
                location=location,
            )


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{NO_ID if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str | None) -> int | None:
    page_id = record_id.split(":")[2] if record_id else NO_ID
    return None if page_id == NO_ID else int(page_id)


def _format_record(headers: dict[str, str], block: bytes) -> bytes:
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    head = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}"
    return b"".join([head.encode(), BLANK_LINE, block, BLANK_LINE])


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Split a record into its WARC headers and the payload that follows the HTTP header."""
    head, _, rest = record.partition(BLANK_LINE)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])].partition(BLANK_LINE)[2]


def _read_records(archive_uri: str, entries: Iterator[dict]) -> Iterator[dict]:
    read_member = _make_member_reader(archive_uri, "warc")
    for entry in entries:
        headers, payload = _parse_record(read_member(**entry["location"]))
        if headers["WARC-Type"] == "revisit":
            _, payload = _parse_record(read_member(**entry["original"]))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(f"The payload of {headers['WARC-Record-ID']} is damaged.")
        yield {
            "page_id": _parse_page_id(headers["WARC-Record-ID"]),
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "refers_to": _parse_page_id(headers.get("WARC-Refers-To")),
            "payload_digest": digest,
            "payload": payload,
        }


def _write_index(
    archive_uri: str, lines_per_block: int, lines: Iterator[dict]
) -> Iterator[dict]:
    """Write a sorted partition of index lines as compressed blocks, plus their sparse index."""
    chunk = list(islice(lines, lines_per_block))
    if not chunk:
        return
    blocks = []
    with _open_atomic_writer(archive_uri, "index", ".cdx.gz") as writer:
        while chunk:
            text = "".join(f"{line['key']}{line['entry']}\n" for line in chunk)
            blocks.append(
                IndexBlock(chunk[0]["key"], *writer.add_member(text.encode()))
            )
            last_key, chunk = chunk[-1]["key"], list(islice(lines, lines_per_block))

    fs, index_dir = FileSystem.from_uri(f"{archive_uri}/index")
    temp_path = f"{index_dir}/{uuid4().hex}.open"
    with fs.open_output_stream(temp_path) as stream:
        stream.write("".join("%s\t%d\t%d\n" % block for block in blocks).encode())
    fs.move(temp_path, f"{index_dir}/{writer.name}.idx")
    yield {"first_key": blocks[0].first_key, "last_key": last_key, "name": writer.name}


def _search_directories(
    archive_uri: str, parts: list[tuple[str, str, str]], requests: Iterator[dict]
) -> Iterator[dict]:
    """Binary search for the index files, and then the blocks, that may contain each prefix."""
    fs, index_dir = FileSystem.from_uri(f"{archive_uri}/index")

    @lru_cache(maxsize=4)
    def load_sparse_index(name: str) -> list[IndexBlock]:
        with fs.open_input_stream(f"{index_dir}/{name}.idx") as stream:
            rows = [
                line.split("\t") for line in stream.read().decode().split("\n")[:-1]
            ]
        return [
            IndexBlock(key, int(offset), int(length)) for key, offset, length in rows
        ]

    for request in requests:
        prefix = request["prefix"]

        def is_past_prefix(part_or_block: tuple, prefix: str = prefix) -> bool:
            return part_or_block[0][: len(prefix)] > prefix

        first_part = bisect_left(parts, prefix, key=lambda part: part[1])
        for _, _, name in parts[
            first_part : bisect_left(parts, True, key=is_past_prefix)
        ]:
            blocks = load_sparse_index(name)
            # Start one block early, since the first match may be at the end of the previous block.
            start = max(
                0, bisect_left(blocks, prefix, key=lambda block: block.first_key) - 1
            )
            for _, offset, length in blocks[
                start : bisect_left(blocks, True, key=is_past_prefix)
            ]:
                yield {
                    "prefix": prefix,
                    "name": name,
                    "offset": offset,
                    "length": length,
                }


def _search_blocks(archive_uri: str, requests: Iterator[dict]) -> Iterator[dict]:
    """Read each requested block once and binary search it for the lines matching each prefix."""
    read_member = _make_member_reader(archive_uri, "index")

    @lru_cache(maxsize=1)
    def load_block(name: str, offset: int, length: int) -> list[str]:
        return read_member(name, offset, length).decode().split("\n")[:-1]

    for request in requests:
        prefix = request["prefix"]
        lines = load_block(request["name"], request["offset"], request["length"])
        pos = bisect_left(lines, prefix)
        while pos < len(lines) and lines[pos].startswith(prefix):
            yield {"prefix": prefix, "entry": lines[pos].split(" ", 2)[2]}
            pos += 1


class _GzipMemberWriter:
    """Writes gzip members to a stream, tracking the total size and content hash."""

    def __init__(self, stream: pa.NativeFile, suffix: str) -> None:
        self.stream = stream
        self.suffix = suffix
        self.size = 0
        self.content = hashlib.sha1()

    @property
    def name(self) -> str:
        return self.content.hexdigest() + self.suffix

    def add_member(self, data: bytes) -> tuple[int, int]:
        """Append `data` as a separate gzip member and return the member's offset and length."""
        member = gzip.compress(data, compresslevel=6, mtime=0)
        self.stream.write(member)
        self.content.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)


@contextmanager
def _open_atomic_writer(
    archive_uri: str, subfolder: str, suffix: str
) -> Iterator[_GzipMemberWriter]:
    """Write to a unique temporary file, and rename it to its content hash on success."""
    fs, target_dir = FileSystem.from_uri(f"{archive_uri}/{subfolder}")
    fs.create_dir(target_dir)
    temp_path = f"{target_dir}/{uuid4().hex}.open"
    with fs.open_output_stream(temp_path, buffer_size=2**20) as stream:
        writer = _GzipMemberWriter(stream, suffix)
        yield writer
    fs.move(temp_path, f"{target_dir}/{writer.name}")


def _make_member_reader(
    archive_uri: str, subfolder: str
) -> Callable[[str, int, int], bytes]:
    """Return a function that reads and decompresses one gzip member by byte range."""
    fs, source_dir = FileSystem.from_uri(f"{archive_uri}/{subfolder}")
    open_file = lru_cache(maxsize=8)(fs.open_input_file)

    def read_member(file: str, offset: int, length: int) -> bytes:
        return gzip.decompress(
            open_file(f"{source_dir}/{file}").read_at(length, offset)
        )

    return read_member


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's row iterator, emitting Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            pending.append(row)
            pending_bytes += len(row.get("payload", b""))
            if len(pending) == ROWS_PER_BATCH or pending_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                pending, pending_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return df.mapInArrow(process_batches, schema)

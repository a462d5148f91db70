"""Token ids of whole documents, and ORC files that hold them in the order of their ids.

ORC stores integers run-length encoded and bit-packed, in stripes that different tasks can read at
the same time. Each stripe has a row index with the range of `doc_id`, and a Bloom filter of it, for
every thousand rows. So reading a few documents skips nearly all data by its metadata alone.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import reserve_next_version, create_scratch_dir
from quaytally.llm.encoding import make_document_encoder

# `part` numbers the files, and `offset` counts the ids before a document within its file.
TOKEN_ROWS = "doc_id BIGINT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
TOKEN_FILES = f"{TOKEN_ROWS}, part INT"
PART_STARTS = "part INT, part_start BIGINT"


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_file: str = "word_bpe_49k.json",
    end_id: int = 1,
) -> DataFrame:
    """Write the token ids of all documents to `token_files`, and describe what the files hold.

    Returns per document, as read back: the number of ids before it, its own number with the end
    id, and the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    files_dir = reserve_next_version(spark, f"{output_dir}/token_files")
    write_token_files(docs, files_dir, tokenizer_file, end_id)

    @F.arrow_udf("bigint")
    def checksums(documents: pa.Array) -> pa.Array:
        ids = documents.values.to_numpy().astype("<u4")
        spans = pairwise(documents.offsets.to_numpy())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in spans], pa.int64()
        )

    stored = read_token_files(spark, files_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", checksums("ids").alias("ids_crc32")
    )


def write_token_files(
    docs: DataFrame,
    files_dir: str,
    tokenizer_file: str,
    end_id: int,
    *,
    stripe_bytes: int = 32 * 2**20,
    by_word: bool | None = None,
) -> None:
    """Encode `docs` (doc_id, text) into ORC files in a new folder, in ascending order of id.

    Every row is stored, repeats too. Null ids come first, and equal ids are ordered by a hash of
    their text. A null text is empty and gives only `end_id`. Further columns are ignored, and
    an empty table gives files without rows. The small table `part_starts` is written last, and
    marks the folder as complete. `document_encoder` explains `by_word`.
    """
    spark = docs.sparkSession
    encode = make_document_encoder(spark, tokenizer_file, end_id, by_word)

    def encode_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in encode(batches):
            offsets = written + batch["ids"].offsets.to_numpy().astype(np.int64)
            written = offsets[-1]
            columns = [batch["doc_id"], offsets[:-1], np.diff(offsets), batch["ids"]]
            yield pa.record_batch(
                columns, names=["doc_id", "offset", "n_tokens", "ids"]
            )

    # Texts are sorted before they are encoded, as finding the ranges reads the input a second time.
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    (
        docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(encode_part, TOKEN_ROWS)
        .withColumn("part", F.spark_partition_id())
        .write.option("orc.write.format", "0.12")
        .option("orc.stripe.size", stripe_bytes)
        .option("orc.row.index.stride", 1000)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .orc(f"{files_dir}/tokens", compression="zstd")
    )

    # This reads two small columns, and the window sees one row per file.
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (
        spark.read.schema(TOKEN_FILES)
        .orc(f"{files_dir}/tokens")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "part",
            F.zeroifnull(F.sum("n_tokens").over(earlier_parts)).alias("part_start"),
        )
        .write.orc(f"{files_dir}/part_starts")
    )


def read_token_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids), where `start` counts the ids of all earlier documents.

    A filter on `doc_id` reaches the files' indexes and Bloom filters, and nothing is shuffled.
    """
    tokens = spark.read.schema(TOKEN_FILES).orc(f"{files_dir}/tokens")
    part_starts = spark.read.schema(PART_STARTS).orc(f"{files_dir}/part_starts")
    # There are no more parts than the writing job had shuffle partitions.
    return tokens.join(F.broadcast(part_starts), "part").select(
        "doc_id",
        (F.col("part_start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )

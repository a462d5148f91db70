"""Pack documents into fixed-length training sequences with minimal splitting.

Best-fit decreasing bin packing leaves almost no padding (Ding et al., 2024), but it is sequential.
To parallelize it, document pieces are partitioned into groups that are packed independently. Nearly
full bins are finalized. Underfull bins become items at the next level of a merge tree, where those
from several groups are packed together, until one group remains. Packing uses only piece lengths
and identifiers, never the tokens themselves.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaytally.folders import materialize
from quaytally.llm.encoding import make_document_encoder
from quaytally.operators.hot_keys import with_prefix_sums

SEQUENCE_LENGTH = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
# A bin's id is that of its first item, whose `open_length` is the used length of a still-open bin.
PLACEMENTS = "group BIGINT, item BIGINT, bin BIGINT, offset BIGINT, open_length BIGINT"


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str = TOKENIZER_FILE,
    end_id: int = END_ID,
) -> DataFrame:
    """Pack all documents into sequences and return each piece's placement and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = tokenize_and_chunk(docs, sequence_length, tokenizer_file, end_id)
    piece_metadata = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(piece_metadata, sequence_length, order=["doc_id", "piece"])


def tokenize_and_chunk(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str = TOKENIZER_FILE,
    end_id: int = END_ID,
    *,
    carried: Sequence[Column] = (),
    by_word: bool | None = None,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) and split them into (doc_id, piece, start, length, ids).

    Only documents longer than `sequence_length` are split; every piece but the first is full
    length. `ids` are little-endian unsigned 32-bit integers. Each document ends with `end_id`,
    which is the only token for null or empty text. Every input row produces its own pieces,
    including duplicates and rows with a null id, and empty input returns no rows. Columns in
    `carried` are passed through to each piece; other extra columns are ignored. See
    `make_document_encoder` for `by_word`.
    """
    encode = make_document_encoder(docs.sparkSession, tokenizer_file, end_id, by_word)
    passthrough_fields = docs.select(*carried).schema.fields

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encode(batches):
            n_tokens = batch["ids"].value_lengths().to_numpy().astype(np.int64)
            n_pieces = (n_tokens - 1) // sequence_length + 1
            row_idx = np.repeat(np.arange(batch.num_rows), n_pieces)
            piece_idx = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
            end = (
                (n_tokens[row_idx] - 1) % sequence_length
                + 1
                + piece_idx * sequence_length
            )
            length = np.minimum(end, sequence_length)
            # Pieces are contiguous in the batch's token buffer, so splitting only needs new offsets.
            offsets = pa.py_buffer(np.cumsum([0, *(4 * length)], dtype=np.int32))
            id_bytes = pa.py_buffer(batch["ids"].values.to_numpy().astype("<u4"))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(row_idx), [None, offsets, id_bytes]
                    ),
                    **{
                        field.name: batch[field.name].take(row_idx)
                        for field in passthrough_fields
                    },
                }
            )

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), *carried)
    return texts.mapInArrow(
        split_into_pieces,
        StructType([*StructType.fromDDL(PIECES), *passthrough_fields]),
    )


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    *,
    order: Sequence[str] = (),
    keep_order: bool = False,
    fill_threshold: float = 0.99,
    group_size: int = 100_000,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Each piece's `length` must be between 1 and `sequence_length`. Duplicate rows are treated as
    separate pieces. Existing `sequence_id` and `offset` columns are overwritten, and all other
    columns are preserved. Empty input returns no rows.

    Pieces are ranked by the `order` columns and then by row hash, and a sequence's id is the rank
    of its first piece, so the result is independent of partitioning. With `keep_order`, each group
    is a contiguous range of ranks, and the sequences follow the order of the pieces.

    A bin is finalized once its fill ratio reaches `fill_threshold`. To limit each task to about
    `group_size` items, a group passes only its `group_size // fan_in` emptiest bins to the next
    level. The parent group saves as many sequences as it would with all of them: best fit leaves at
    most one bin per group half empty, so at most `fan_in` bins can be merged into another, and
    anything that would fit an omitted bin also fits one of the emptier, still unmodified bins.
    """
    if fan_in < 2 or group_size // fan_in <= fan_in:
        raise ValueError(
            "fan_in must be at least 2, and less than group_size // fan_in."
        )
    # Materialize to make the row ids stable and to avoid tokenizing the texts a second time.
    rows = materialize(
        pieces.select(
            F.struct("*").alias("piece"),
            F.struct(*order, F.xxhash64("*").alias("hash")).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    lengths = rows.select("key", "row", "piece.length")
    items = materialize(
        with_prefix_sums(lengths, ["key", "row"], {"item": F.lit(1)}).drop("key")
    )

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        # Break length ties by hash, which is deterministic and keeps duplicate documents apart.
        item_hashes = pd.util.hash_array(group["item"].to_numpy())
        group = group.iloc[np.lexsort([item_hashes, -group["length"].to_numpy()])]
        if not group["length"].between(1, sequence_length).all():
            raise ValueError(
                f"Every piece needs a length between 1 and {sequence_length}."
            )
        bins, offsets, bin_loads = pack_best_fit(
            group["length"].tolist(), sequence_length
        )

        underfull = np.flatnonzero(
            (bin_loads > 0) & (bin_loads < fill_threshold * sequence_length)
        )
        emptiest = underfull[np.argsort(bin_loads[underfull], kind="stable")][
            : group_size // fan_in
        ]
        open_length = np.zeros(len(group), np.int64)
        open_length[emptiest] = bin_loads[emptiest]
        return group[["group", "item"]].assign(
            bin=group["item"].to_numpy()[bins], offset=offsets, open_length=open_length
        )

    n_items = max(1, items.count())
    n_groups = math.ceil(n_items / group_size)
    range_group = F.floor(F.col("item") / math.ceil(n_items / n_groups))
    leaf_group = range_group if keep_order else F.pmod(F.xxhash64("item"), n_groups)
    pending = items.select(leaf_group.alias("group"), "item", "length")
    levels = []
    while True:
        packed = (
            pending.groupBy("group").applyInPandas(pack_group, PLACEMENTS).checkpoint()
        )
        levels.append(packed.select("item", "bin", "offset"))
        if n_groups == 1:
            break
        n_groups = math.ceil(n_groups / fan_in)
        pending = packed.where(F.col("open_length") > 0).select(
            F.floor(F.col("group") / fan_in).alias("group"),
            "item",
            F.col("open_length").alias("length"),
        )

    # Resolve final bins and offsets top-down, joining each level to the placements above it.
    placements = levels.pop()
    for level in reversed(levels):
        placements = level.join(
            placements.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
        )
    piece = F.col("piece").withField("sequence_id", F.col("bin"))
    return (
        rows.join(items.join(placements, "item"), "row")
        .select(piece.withField("offset", F.col("offset")).alias("placed"))
        .select("placed.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows (sequence_id, ids, doc_ids, piece_lengths).

    `ids` are little-endian unsigned 32-bit integers, without padding. `piece_lengths` gives the
    trainer the boundaries for attention masking.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


def pack_best_fit(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int], np.ndarray]:
    """Assign each item, in order, to the fullest bin that fits it, opening a new bin if none does.

    A bin's id is the index of its first item. Returns each item's bin and offset, and each bin's
    load (total length).
    """
    bins = []
    offsets = []
    bin_loads = [0] * len(lengths)
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    for item, length in enumerate(lengths):
        idx = bisect_left(free_sizes, length)
        if idx == len(free_sizes):
            bin_id = item
        else:
            bin_id = bins_by_free_size[free_sizes[idx]].pop()
            if not bins_by_free_size[free_sizes[idx]]:
                del free_sizes[idx]
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        if free_size := capacity - bin_loads[bin_id]:
            if not bins_by_free_size[free_size]:
                insort(free_sizes, free_size)
            bins_by_free_size[free_size].append(bin_id)
    return bins, offsets, np.array(bin_loads)

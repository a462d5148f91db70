"""Align the tokens of two tokenizers across a corpus.

Both tokenizers split the same bytes, so every token is a byte interval. The intervals are sorted by
start offset and merged into groups: a new group begins where a start reaches the running maximum
end offset, i.e. at a token boundary shared by both tokenizers. Within a group, every A token is
linked to every B token. These links support cross-tokenizer distillation and vocabulary transfer.

A is a byte-level tokenizer from the `tokenizers` library, and B is a SentencePiece model. Texts are
encoded once and never shuffled. Only the id pair counts are shuffled, after map-side aggregation,
plus, for very large corpora, the links of pairs too rare to fit in the size-limited broadcast.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quaytally.folders import reserve_next_version, create_scratch_dir, materialize
from quaytally.llm import encoding
from quaytally.llm.encoding import (
    encode_by_word,
    pack_numbers,
    chunk_slices,
    get_text_buffers,
    unpack_numbers,
)

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"

# Each column holds packed little-endian 32-bit integers: the token ids of each tokenizer and, per
# group, the token count of each tokenizer and the length in bytes.
TOKEN_COLUMNS = ["a_ids", "b_ids", "a_sizes", "b_sizes"]
PACKED_COLUMNS = [*TOKEN_COLUMNS, "group_bytes"]
ALIGNED = "doc_id BIGINT, " + ", ".join(f"{name} BINARY" for name in PACKED_COLUMNS)
SCORE_COLUMNS = ["n_links", "n_best", "count_sum"]
# A row's partial scores from the broadcast pairs, plus its occurrence count for every other pair.
PARTIAL_SCORES = """
    n_links BIGINT, n_best BIGINT, count_sum BIGINT, rare ARRAY<STRUCT<pair: BIGINT, n: BIGINT>>
"""

# Bit width of each field (A id, B id, row index within a batch) in a packed 64-bit key.
ID_BITS = 21
# Aligned rows are five times the size of their texts, so they are sent to Python, encoded and
# written in chunks of this size, well below Spark's defaults.
PORTION_BYTES = 4 * 2**20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Maximum number of uncached words per encode call, since each one becomes a Python object.
WORDS_PER_CALL = 20_000
# Intervals are processed in chunks of roughly this many tokens so they fit in the CPU cache.
TOKENS_PER_RUN = 200_000
# In groups with more links than this, ids are deduplicated before taking the cross product.
MAX_PLAIN_LINKS = 256
# Maximum number of id pair counts a task buffers during map-side aggregation.
PAIRS_PER_BATCH = 3_000_000
# Maximum number of id pairs to broadcast, most frequent first, at 17 bytes each.
MAX_BROADCAST_PAIRS = 4_000_000

# Appended to a SentencePiece model, this message sets `normalizer_spec.add_dummy_prefix` to false.
NO_ADDED_SPACE = b"\x1a\x02\x18\x00"
# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class _LinkBatch(NamedTuple):
    """The distinct links in the `rows` slice of a batch, sorted by id pair."""

    rows: slice
    pairs: np.ndarray
    row_numbers: np.ndarray
    occurrences: np.ndarray


def align_tokenizers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    a_file: str = A_FILE,
    b_file: str = B_FILE,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Align two tokenizers on all documents and score each document's links by corpus frequency.

    Writes `token_alignments` and `link_counts`. Returns each document's token, group and link
    counts, its `score_links` scores, and the SHA-256 of its groups formatted as `a1,a2|b1;a3|b2,b3`.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")

    aligned_path = reserve_next_version(spark, f"{output_dir}/token_alignments")
    counts_path = reserve_next_version(spark, f"{output_dir}/link_counts")
    write_options = {
        "parquet.enable.dictionary": False,
        "parquet.block.size": 2 * PORTION_BYTES,
    }
    size_cols = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
    with small_batches(spark):
        writer = align_tokens(docs_df, a_file, b_file).write.options(**write_options)
        writer.parquet(aligned_path, compression="zstd")
        aligned_df = (
            spark.read.schema(ALIGNED).parquet(aligned_path).drop("group_bytes")
        )
        count_links(aligned_df).write.parquet(counts_path)
        summary_cols = [
            "doc_id",
            *(
                (F.length(packed) / 4).cast("bigint").alias(name)
                for name, packed in size_cols.items()
            ),
            hash_token_groups().alias("groups_sha256"),
        ]
        counts_df = spark.read.parquet(counts_path)
        scored_df = score_links(
            aligned_df, counts_df, max_broadcast_pairs, summary_cols
        )
        return materialize(
            scored_df.select("doc_id", *size_cols, *SCORE_COLUMNS, "groups_sha256")
        )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python to `PORTION_BYTES`."""
    previous_limit = spark.conf.get(ARROW_BATCH_SETTING)
    spark.conf.set(ARROW_BATCH_SETTING, PORTION_BYTES)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, previous_limit)


def align_tokens(
    docs_df: DataFrame,
    a_file: str = A_FILE,
    b_file: str = B_FILE,
    by_word: bool | None = None,
) -> DataFrame:
    """Encode each text, prefixed with a space, with both tokenizers and group the tokens.

    Takes `docs_df` (doc_id, text) and returns `doc_id` and the `PACKED_COLUMNS`. Special token
    strings are treated as plain text. A text has no tokens if it is null, empty or invalid UTF-8,
    or if either tokenizer's tokens do not round-trip to its bytes. Texts are never truncated. Each
    input row produces one output row, including duplicates and rows with a null id. Extra columns
    are ignored, and empty input returns no rows.

    Texts are encoded word by word if both files are in `WORDWISE_TOKENIZERS` or `by_word` is true.
    """
    tokenizer = encoding.load_tokenizer(a_file)
    processor = SentencePieceProcessor(
        model_file=encoding.resolve_tokenizer_path(b_file)
    )
    a_vocab = _byte_level_vocab(tokenizer)
    b_vocab = _sentencepiece_vocab(processor)
    if max(len(a_vocab), len(b_vocab)) > 2**ID_BITS:
        raise ValueError(f"A vocabulary may have {2**ID_BITS} ids at most.")
    if by_word is None:
        by_word = {a_file, b_file} <= encoding.WORDWISE_TOKENIZERS
    normalization_map = encoding.get_normalization_map(tokenizer) if by_word else None

    # B's merges only produce its own pieces, so none spans two bytes that are adjacent in no piece.
    can_merge = np.zeros((256, 256), bool)
    for piece in b_vocab:
        can_merge[list(piece[:-1]), list(piece[1:])] = True
    # Both tokenizers share one combined vocabulary, with B's ids offset to follow A's.
    vocab = pa.array(a_vocab + b_vocab, pa.large_binary())
    b_id_offset = len(a_vocab)
    model_proto = processor.serialized_model_proto() + NO_ADDED_SPACE
    state_bc = docs_df.sparkSession.sparkContext.broadcast(
        (tokenizer, model_proto, vocab, can_merge)
    )
    cache_key = uuid4().hex

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, model_proto, vocab, can_merge = state_bc.value
        tokenizer.encode_special_tokens = True
        processor = SentencePieceProcessor(model_proto=model_proto)

        def encode_both(texts: pa.StringArray) -> pa.Array:
            if len(texts) > WORDS_PER_CALL:
                offsets = range(0, len(texts), WORDS_PER_CALL)
                word_chunks = (
                    texts.slice(offset, WORDS_PER_CALL) for offset in offsets
                )
                return pa.concat_arrays([encode_both(words) for words in word_chunks])
            a_ids = encoding.encode_each(tokenizer, texts, normalization_map)
            id_lists = processor.encode(texts.to_pylist(), num_threads=1)
            pieces = pa.array(id_lists, pa.list_(pa.int32()))
            b_ids = pack_numbers(
                pieces.offsets.to_numpy(), pieces.values.to_numpy() + b_id_offset
            )
            return pc.binary_join_element_wise(
                a_ids, b_ids, pa.scalar(b"", pa.large_binary())
            )

        for batch in batches:
            all_texts = batch["text"].cast(pa.string())
            for rows in chunk_slices(
                get_text_buffers(all_texts)[0], PORTION_BYTES + 2**20
            ):
                texts, doc_ids = all_texts[rows], batch["doc_id"][rows]
                if by_word:
                    starts, ids = encode_by_word(
                        texts, encode_both, cache_key, can_merge
                    )
                else:
                    starts, ids = unpack_numbers(encode_both(texts))
                for chunk in chunk_slices(starts, TOKENS_PER_RUN):
                    chunk_starts = starts[chunk.start : chunk.stop + 1]
                    tokens = (
                        chunk_starts - chunk_starts[0],
                        ids[chunk_starts[0] : chunk_starts[-1]],
                    )
                    packed = _group_tokens(texts[chunk], *tokens, vocab, b_id_offset)
                    yield pa.record_batch(
                        [doc_ids[chunk], *packed], ["doc_id", *PACKED_COLUMNS]
                    )
                pa.default_memory_pool().release_unused()

    text = F.col("text")
    is_valid = (F.octet_length(text) > 0) & F.is_valid_utf8(text)
    prefixed_text = F.when(is_valid, F.concat(F.lit(" "), text)).otherwise("")
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), prefixed_text.alias("text")
    )
    return texts_df.mapInArrow(align_partition, ALIGNED)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the document frequency (`documents`) and `is_best` for each linked (a_id, b_id) pair.

    A pair is best if no other pair with the same A id appears in more documents. Duplicate rows
    are counted separately.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts, n_buffered = [], 0
        for batch in batches:
            for links in _distinct_links(batch):
                partial_counts.append(
                    _sum_by_sorted_key(links.pairs, np.ones(len(links.pairs), np.int64))
                )
                n_buffered += len(partial_counts[-1][0])
                if n_buffered >= PAIRS_PER_BATCH:
                    partial_counts = [_merge_counts(partial_counts)]
                    n_buffered = len(partial_counts[0][0])
                    if 2 * n_buffered >= PAIRS_PER_BATCH:
                        yield pa.record_batch(
                            list(partial_counts.pop()), ["pair", "documents"]
                        )
                        n_buffered = 0
        if partial_counts:
            yield pa.record_batch(
                list(_merge_counts(partial_counts)), ["pair", "documents"]
            )

    # Each window partition is bounded by the size of B's vocabulary.
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    return (
        aligned_df.select(*TOKEN_COLUMNS)
        .mapInArrow(count_partition, "pair BIGINT, documents BIGINT")
        .groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .select(
            F.shiftright("pair", ID_BITS).cast("int").alias("a_id"),
            (F.col("pair") % 2**ID_BITS).cast("int").alias("b_id"),
            "documents",
        )
        .withColumn("is_best", F.col("documents") == max_documents)
    )


def score_links(
    aligned_df: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return `columns`, `n_links`, `n_best` (best-pair links) and `count_sum` per aligned row.

    `counts` is the output of `count_links`, possibly for another corpus. Unknown pairs count as 0.

    The most frequent pairs are broadcast and looked up map-side, which resolves nearly all links.
    Only the links of the remaining pairs are joined. Those pairs are rare, so the join has no hot
    keys. `max_broadcast_pairs` shifts work between the two paths without affecting the result.
    """
    pair_key = F.shiftleft(F.col("a_id").cast("bigint"), ID_BITS) + F.col("b_id")
    common_df, rare_df = _split_by_frequency(
        counts.select(pair_key.alias("pair"), "documents", "is_best"),
        max_broadcast_pairs,
    )
    common_table = common_df.toArrow().sort_by("pair")
    # Append a sentinel that sorts after every pair and supplies the defaults for lookup misses.
    sentinel = {"pair": 2 ** (2 * ID_BITS), "documents": 0, "is_best": False}
    lookup = [
        np.append(common_table[name].to_numpy(), value)
        for name, value in sentinel.items()
    ]
    lookup_bc = aligned_df.sparkSession.sparkContext.broadcast(lookup)
    scores = _apply_token_udf(
        lambda batch: _look_up_links(batch, *lookup_bc.value), PARTIAL_SCORES
    )
    scored_df = aligned_df.select(
        F.struct(*columns).alias("kept"), scores.alias("scores")
    )
    if rare_df is None:
        return scored_df.select("kept.*", *(f"scores.{name}" for name in SCORE_COLUMNS))

    row_id = F.monotonically_increasing_id().alias("row")
    indexed_df = materialize(scored_df.select(row_id, "kept", "scores.*"))
    rare_scores_df = (
        indexed_df.select("row", F.inline("rare"))
        .join(rare_df, "pair")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("is_best"), F.col("n"))).alias("rare_best"),
            F.sum(F.col("n") * F.col("documents")).alias("rare_sum"),
        )
    )
    return indexed_df.join(rare_scores_df, "row", "left").select(
        "kept.*",
        "n_links",
        (F.col("n_best") + F.zeroifnull("rare_best")).alias("n_best"),
        (F.col("count_sum") + F.zeroifnull("rare_sum")).alias("count_sum"),
    )


def hash_token_groups() -> Column:
    """Return the SHA-256 of a row's groups formatted as `a1,a2|b1;a3|b2,b3`, or '' if it has none."""

    def hash_batch(batch: pa.RecordBatch) -> pa.Array:
        max_id = max(
            unpack_numbers(batch[name])[1].max(initial=0) for name in ("a_ids", "b_ids")
        )
        id_strings = pc.cast(pa.array(np.arange(max_id + 1).repeat(3)), pa.string())
        delimited_ids = pc.binary_join_element_wise(
            id_strings, pa.array([*",|;"] * (max_id + 1)), ""
        )
        digests = []
        for _, (
            (a_starts, a_ids),
            (b_starts, b_ids),
            (_, a_sizes),
            (_, b_sizes),
        ) in _iter_token_chunks(batch):
            sizes = np.column_stack([a_sizes, b_sizes]).ravel()
            is_b = np.tile([False, True], len(a_sizes)).repeat(sizes)
            indices = np.empty(len(is_b), np.int32)
            indices[~is_b], indices[is_b] = 3 * a_ids, 3 * b_ids
            indices[sizes.cumsum() - 1] += np.tile([1, 2], len(a_sizes))
            offsets, serialized = get_text_buffers(delimited_ids.take(indices))
            digests += [
                (
                    hashlib.sha256(serialized[start : end - 1]).hexdigest()
                    if start < end
                    else ""
                )
                for start, end in pairwise(offsets[a_starts + b_starts].tolist())
            ]
        return pa.array(digests, pa.string())

    return _apply_token_udf(hash_batch, "STRING")


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals into groups and return the group id of each interval."""
    order = np.lexsort([starts])
    is_new_group = np.zeros(len(order), np.int32)
    is_new_group[1:] = starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])
    group_ids = np.empty(len(order), np.int32)
    group_ids[order] = is_new_group.cumsum(dtype=np.int32)
    return group_ids


def _byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]


def _sentencepiece_vocab(processor: SentencePieceProcessor) -> list[bytes]:
    pieces = processor.id_to_piece(list(range(len(processor))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in enumerate(pieces)
    ]


def _group_tokens(
    texts: pa.StringArray,
    starts: np.ndarray,
    ids: np.ndarray,
    vocab: pa.Array,
    b_id_offset: int,
) -> list[pa.Array]:
    """Build the `PACKED_COLUMNS` from both tokenizers' mixed `ids`, with row offsets `starts`."""
    round_trips, sides = np.ones(len(texts), bool), []
    for indices in np.flatnonzero(ids < b_id_offset), np.flatnonzero(
        ids >= b_id_offset
    ):
        side_ids = ids[indices]
        side_starts = np.searchsorted(indices, starts)
        offsets, token_bytes = get_text_buffers(vocab.take(side_ids))
        buffers = [None, pa.py_buffer(offsets[side_starts]), pa.py_buffer(token_bytes)]
        decoded = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)
        round_trips &= pc.equal(decoded, texts).to_numpy(zero_copy_only=False)
        sides.append((side_starts, side_ids, offsets))
    if not round_trips.all():
        sizes = np.diff(starts)
        starts = np.append(0, (sizes * round_trips).cumsum())
        ids = ids[round_trips.repeat(sizes)]
        return _group_tokens(
            pc.if_else(round_trips, texts, ""), starts, ids, vocab, b_id_offset
        )

    # The texts are contiguous, so every text boundary is also a group boundary.
    (a_starts, a_ids, a_offsets), (b_starts, b_ids, b_offsets) = sides
    group_ids = coalesce_intervals(
        np.concatenate([a_offsets[:-1], b_offsets[:-1]]),
        np.concatenate([a_offsets[1:], b_offsets[1:]]),
    )
    a_sizes = np.bincount(group_ids[: len(a_ids)])
    b_sizes = np.bincount(group_ids[len(a_ids) :])
    a_boundaries = np.append(0, a_sizes.cumsum())
    group_starts = np.searchsorted(a_boundaries, a_starts)
    columns = [
        (a_starts, a_ids),
        (b_starts, b_ids - b_id_offset),
        *(
            (group_starts, sizes)
            for sizes in (a_sizes, b_sizes, np.diff(a_offsets[a_boundaries]))
        ),
    ]
    return [pack_numbers(*column).cast(pa.binary()) for column in columns]


def _split_by_frequency(
    counts: DataFrame, max_common: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into at most `max_common` most frequent pairs and the rest (None if all pairs fit)."""
    # Eight buckets per power of two limit the collected histogram to 505 rows.
    bucket_col = F.floor(8 * F.log2("documents"))
    histogram = counts.groupBy(bucket_col.alias("level")).count().collect()
    running_total = 0
    for bucket, n_pairs in sorted(histogram, reverse=True):
        running_total += n_pairs
        if running_total > max_common:
            return counts.filter(bucket_col > bucket), counts.filter(
                bucket_col <= bucket
            )
    return counts, None


def _apply_token_udf(
    batch_fn: Callable[[pa.RecordBatch], pa.Array], kind: str
) -> Column:
    @F.arrow_udf(kind)
    def token_udf(
        a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array
    ) -> pa.Array:
        return batch_fn(
            pa.record_batch([a_ids, b_ids, a_sizes, b_sizes], TOKEN_COLUMNS)
        )

    return token_udf(*TOKEN_COLUMNS)


def _iter_token_chunks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, list[tuple[np.ndarray, np.ndarray]]]]:
    for rows in chunk_slices(unpack_numbers(batch["a_ids"])[0], TOKENS_PER_RUN // 2):
        yield rows, [unpack_numbers(batch[name][rows]) for name in TOKEN_COLUMNS]


def _distinct_links(batch: pa.RecordBatch) -> Iterator[_LinkBatch]:
    """Pair every A token with every B token in its group, and count each pair per row."""
    for rows, (
        (a_starts, a_ids),
        (_, b_ids),
        (_, a_sizes),
        (_, b_sizes),
    ) in _iter_token_chunks(batch):
        row_numbers = np.arange(len(a_starts) - 1).repeat(np.diff(a_starts))
        a_keys = a_ids.astype(np.int64) << 2 * ID_BITS | row_numbers
        b_keys = b_ids.astype(np.int64) << ID_BITS
        a_ends, b_ends = a_sizes.cumsum(), b_sizes.cumsum()
        is_large = a_sizes.astype(np.int64) * b_sizes > MAX_PLAIN_LINKS

        fan_out = np.where(is_large, 0, b_sizes).repeat(a_sizes)
        b_indices = (b_ends.repeat(a_sizes) - fan_out.cumsum()).repeat(fan_out)
        b_indices += np.arange(len(b_indices))
        partial_counts = [
            np.unique(a_keys.repeat(fan_out) | b_keys[b_indices], return_counts=True)
        ]
        # Large groups occur when the tokenizers share no boundary in a long run of one character.
        for group in np.flatnonzero(is_large):
            (a, a_counts), (b, b_counts) = (
                np.unique(
                    keys[ends[group] - sizes[group] : ends[group]], return_counts=True
                )
                for keys, ends, sizes in [
                    (a_keys, a_ends, a_sizes),
                    (b_keys, b_ends, b_sizes),
                ]
            )
            partial_counts.append(
                ((a[:, None] | b).ravel(), np.outer(a_counts, b_counts).ravel())
            )
        keys, occurrences = (
            _merge_counts(partial_counts)
            if len(partial_counts) > 1
            else partial_counts[0]
        )
        yield _LinkBatch(rows, keys >> ID_BITS, keys & (2**ID_BITS - 1), occurrences)


def _look_up_links(
    batch: pa.RecordBatch,
    sorted_pairs: np.ndarray,
    documents: np.ndarray,
    is_best: np.ndarray,
) -> pa.StructArray:
    """Compute each row's `PARTIAL_SCORES` by looking up its links in `sorted_pairs`."""
    scores = np.zeros((3, batch.num_rows), np.int64)
    unmatched_chunks = [np.empty((3, 0), np.int64)]
    for links in _distinct_links(batch):
        unique_pairs, repeats = _sum_by_sorted_key(
            links.pairs, np.ones(len(links.pairs), np.int64)
        )
        indices = np.searchsorted(sorted_pairs, unique_pairs)
        is_unmatched = sorted_pairs[indices] != unique_pairs
        indices[is_unmatched] = len(sorted_pairs) - 1
        weights = (
            1,
            is_best[indices].repeat(repeats),
            documents[indices].repeat(repeats),
        )
        for score, weight in zip(scores, weights):
            np.add.at(score[links.rows], links.row_numbers, links.occurrences * weight)
        misses = np.flatnonzero(is_unmatched.repeat(repeats))
        rows = links.rows.start + links.row_numbers[misses]
        unmatched_chunks.append(
            np.stack([rows, links.pairs[misses], links.occurrences[misses]])
        )

    unmatched = np.concatenate(unmatched_chunks, axis=1)
    rows, *fields = unmatched[:, np.argsort(unmatched[0], kind="stable")]
    starts = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
    rare_links = pa.ListArray.from_arrays(
        starts, pa.StructArray.from_arrays(fields, ["pair", "n"])
    )
    return pa.StructArray.from_arrays([*scores, rare_links], [*SCORE_COLUMNS, "rare"])


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    return _sum_by_sorted_key(keys[order], counts[order])


def _sum_by_sorted_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum `counts` by key. `keys` must be sorted."""
    key_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[key_starts], np.add.reduceat(counts, key_starts)

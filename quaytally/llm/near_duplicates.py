"""Near-duplicate detection using 64-bit SimHash fingerprints bucketed by Golay-code keys.

The Golay code has 4,096 codewords of 23 bits, and every 23-bit word is within Hamming distance 3 of
exactly one. Two words at distance 2 or less have an intermediate word whose codeword is within
distance 4 of both. The codewords within distance 4 of a segment (either one or six) therefore act
as fuzzy keys: two segments at distance 2 or less always share at least one.

A codeword's 12-bit index alone would make buckets far too large, so the pigeonhole principle is
applied twice. Four differing bits leave at least three of a fingerprint's seven blocks equal, and
any three blocks include one of the `ANCHORS`. The other five blocks form two segments, one of which
differs in at most two bits. A bucket key combines an anchor's exact bits with one codeword index of
one segment. This gives 30-bit keys, about 96 per fingerprint, with no false negatives. Candidates
that share a key are then verified by Hamming distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quaytally.folders import ensure_checkpoint_dir
from quaytally.operators.groups import connected_components
from quaytally.operators.hot_keys import with_group_min_and_size

HASH_SEED = 42
# Maximum Hamming distance at which the bucket keys guarantee no false negatives.
MAX_DISTANCE = 4

# Golay code length, number of check bits, and generator polynomial x^11+x^10+x^6+x^5+x^4+x^2+1.
CODE_BITS = 23
CHECK_BITS = 11
GENERATOR = 0b110001110101
# Bit widths of the fingerprint blocks. Of any three blocks, two are among the first three or among
# the last four.
BLOCK_BITS = (10, 9, 9, 9, 9, 9, 9)
ANCHORS = (*combinations(range(3), 2), *combinations(range(3, 7), 2))

# Number of shingles hashed at a time, and number of Arrow batches a task verifies at a time.
SHINGLES_PER_STRETCH = 50_000
BATCHES_PER_CHUNK = 50
# Sample one in this many fingerprints to detect hot buckets, which the first pass splits into
# chunks of about this size. This affects only load balancing, not the result.
PROBE_INTERVAL = 64
# Maximum number of hot buckets to broadcast, at no more than 24 bytes each.
MAX_BROADCAST_BUCKETS = 1_000_000

LINKS = "node BIGINT, neighbour BIGINT"


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_near_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Deduplicate to one row per group, keeping the smallest `doc_id` and all input columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = groups.where(F.col("is_first")).select(
        F.struct("doc_id", "text_hash").alias("identity")
    )
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return (
        docs.select(doc_key.alias("identity"), F.struct("*").alias("document"))
        .dropDuplicates(["identity"])
        .join(canonical_keys.distinct(), "identity", "left_semi")
        .select("document.*")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = 1024,
) -> DataFrame:
    """Cluster `docs` (doc_id, text) by transitively linking fingerprints within `max_distance`.

    Returns one row per input row, including duplicates: `doc_id`, `text_hash`, `fingerprint`,
    `component_id` (the group's smallest id) and `is_first` (whether the row is the group's
    canonical document). Null ids sort last, and the text hash breaks ties between equal ids. Texts
    with no words have fingerprint 0 and are linked like any other. Extra input columns are ignored,
    and empty input returns no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    fingerprinted = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        simhash(F.col("text"), shingle_words).alias("fingerprint"),
    ).checkpoint()

    # Collapse identical fingerprints into one node, so exact duplicates add no comparisons.
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    nodes = (
        fingerprinted.groupBy(F.col("fingerprint").alias("node"))
        .agg(F.min(sort_key).alias("first"))
        .checkpoint()
    )
    linked_nodes = nodes.join(
        find_near_duplicate_components(nodes, max_distance, bucket_size), "node"
    )
    canonical_docs = (
        with_group_min_and_size(linked_nodes, ["component"], F.col("first"))
        .select("node", "leader")
        .join(nodes, "node", "right")
        .select(
            F.col("node").alias("fingerprint"),
            F.coalesce("leader", "first").alias("leader"),
        )
        # Rebalance so that AQE can split skewed join partitions caused by hot fingerprints.
        .hint("rebalance")
    )
    return fingerprinted.join(canonical_docs, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("is_first"),
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a full text: a bit is set if over half of the shingle hashes set it.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` words forms a single
    shingle, and null or empty text returns 0. The result is a signed 64-bit integer.
    """

    def compute_fingerprint(utf8: bytes) -> int:
        # bytes.lower() and bytes.split() handle only ASCII letters and ASCII whitespace.
        words = utf8.lower().split()
        shingles = zip(
            *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(
            hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_STRETCH), "<u8")
        ):
            bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(hash_batch)
        return np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[
            0
        ]

    @F.pandas_udf("bigint")
    def simhash_udf(texts: pd.Series) -> pd.Series:
        return pd.Series([compute_fingerprint(utf8) for utf8 in texts], dtype="int64")

    return simhash_udf(F.coalesce(text, F.lit("")).cast("binary"))


def find_near_duplicate_components(
    nodes: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Assign a connected `component` to each distinct fingerprint (`node`) with a near duplicate.

    Hot buckets, those with more than about `bucket_size` fingerprints, are salted into chunks that
    are verified independently. The salt differs per key, so this first pass already connects most
    of a large near-duplicate cluster. A second pass finds all edges missed because of salting.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}.")
    generate_keys = partial(_generate_bucket_keys, corrections=_golay_corrections())
    keys_schema = "key BIGINT, node BIGINT"
    nodes = nodes.select("node")

    hot_buckets = (
        nodes.where(F.pmod(F.xxhash64("node"), PROBE_INTERVAL) == 0)
        .mapInArrow(generate_keys, keys_schema)
        .groupBy("key")
        .agg(F.count("*").alias("chunks"))
        .where(F.col("chunks") * PROBE_INTERVAL > bucket_size)
        .checkpoint()
    )
    n_hot_buckets = hot_buckets.count()
    if n_hot_buckets <= MAX_BROADCAST_BUCKETS:
        hot_buckets = F.broadcast(hot_buckets)

    keyed_nodes = nodes.mapInArrow(generate_keys, keys_schema)
    salt = F.pmod(F.hash("key", "node"), "chunks")
    bucket = F.when(salt.isNull(), F.col("key")).otherwise(F.xxhash64("key", salt))
    components = connected_components(
        keyed_nodes.join(hot_buckets, "key", "left")
        .select(bucket.alias("bucket"), "node")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
        .withColumns({"component": F.col("node"), "is_stray": F.lit(True)})
        .mapInArrow(partial(_verify_candidates, max_distance=max_distance), LINKS)
    )
    if not n_hot_buckets:
        return components

    members = (
        keyed_nodes.join(hot_buckets, "key", "left_semi")
        .join(components, "node", "left")
        .select("key", "node", F.coalesce("component", "node").alias("component"))
        .checkpoint()
    )
    edges = find_cross_component_links(members, max_distance, bucket_size).checkpoint()
    if edges.isEmpty():
        return components

    merges = connected_components(edges)
    return (
        components.join(merges.toDF("component", "merged_into"), "component", "left")
        .select("node", F.coalesce("merged_into", "component").alias("component"))
        .union(merges.join(components, "node", "left_anti"))
        .checkpoint()
    )


def find_cross_component_links(
    members: DataFrame, max_distance: int, chunk_size: int
) -> DataFrame:
    """Link components that have near-duplicate `members` (key, node, component) in the same bucket.

    Members of the same component need no comparison, so only minority members (`is_stray`), those
    outside the bucket's largest component, are compared with the whole bucket. Single-component
    buckets are skipped. Each minority chunk is paired with every other chunk to form a tile, which
    distributes the comparisons across many tasks.
    """
    bucket_stats = (
        members.groupBy("key", "component")
        .agg(F.count("*").alias("size"))
        .groupBy("key")
        .agg(
            F.max_by("component", F.struct("size", "component")).alias("largest"),
            F.ceil(F.max("size") / chunk_size).cast("int").alias("main_chunks"),
            F.ceil((F.sum("size") - F.max("size")) / chunk_size)
            .cast("int")
            .alias("stray_chunks"),
        )
        .where(F.col("stray_chunks") > 0)
        .checkpoint()
    )
    if bucket_stats.count() <= MAX_BROADCAST_BUCKETS:
        bucket_stats = F.broadcast(bucket_stats)

    # Minority chunks are numbered from 0 up, and chunks of the largest component from -1 down.
    is_minority = F.col("component") != F.col("largest")
    node_hash = F.hash("node")
    other_chunk = F.col("other")
    main_chunk = -1 - F.pmod(node_hash, "main_chunks")
    chunk = F.when(is_minority, F.pmod(node_hash, "stray_chunks")).otherwise(main_chunk)
    min_other_chunk = F.when(is_minority, -F.col("main_chunks")).otherwise(0)
    tile = F.xxhash64(
        "key", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
    )
    return (
        members.join(bucket_stats, "key")
        .withColumn(
            "other", F.explode(F.sequence(min_other_chunk, F.col("stray_chunks") - 1))
        )
        .select(
            tile.alias("bucket"), "node", "component", is_minority.alias("is_stray")
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", F.desc("is_stray"), "node")
        .mapInArrow(partial(_verify_candidates, max_distance=max_distance), LINKS)
    )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Reduce 23-bit words modulo the generator polynomial. Codewords have syndrome 0."""
    for shift in reversed(range(CODE_BITS - CHECK_BITS)):
        words = words ^ (words >> (CHECK_BITS + shift) & 1) * (GENERATOR << shift)
    return words


def _golay_corrections() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of up to four bits, padded with -1."""
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(5)
            for bits in combinations(range(CODE_BITS), weight)
        ]
    )
    errors = errors[np.argsort(_syndromes(errors), kind="stable")]
    syndromes = _syndromes(errors)
    corrections = np.full((2**CHECK_BITS, 6), -1)
    corrections[
        syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)
    ] = errors
    return corrections


def _generate_bucket_keys(
    batches: Iterator[pa.RecordBatch], corrections: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket key for each fingerprint, anchor, segment and codeword near that segment."""
    index_bits = CODE_BITS - CHECK_BITS
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for anchor_idx, anchor in enumerate(ANCHORS):
            anchor_bits = np.zeros_like(nodes)
            remaining_bits = np.zeros_like(nodes)
            shift = 0
            for block, width in enumerate(BLOCK_BITS):
                bits = nodes >> shift & (2**width - 1)
                if block in anchor:
                    anchor_bits = anchor_bits << width | bits
                else:
                    remaining_bits = remaining_bits << width | bits
                shift += width
            for segment_idx, segment in enumerate(
                [remaining_bits % 2**CODE_BITS, remaining_bits >> CODE_BITS]
            ):
                errors = corrections[_syndromes(segment)]
                rows, cols = np.nonzero(errors >= 0)
                codeword_idx = (segment[rows] ^ errors[rows, cols]) >> CHECK_BITS
                key = (
                    (2 * anchor_idx + segment_idx) << 32
                    | anchor_bits[rows] << index_bits
                    | codeword_idx
                )
                yield pa.record_batch({"key": key, "node": nodes[rows]})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate edges for each bucket of a sorted partition, one chunk at a time."""
    last_bucket = []
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        members = pa.Table.from_batches(last_bucket + chunk)
        buckets = members["bucket"].to_numpy()
        # Buffer the last bucket, since it may continue in the next chunk.
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _link_within_buckets(members[:last_bucket_start], max_distance)
        last_bucket = members[last_bucket_start:].to_batches()
    if last_bucket:
        yield _link_within_buckets(pa.Table.from_batches(last_bucket), max_distance)


def _link_within_buckets(members: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Compare each `is_stray` row with later rows in its bucket and merge matching components.

    Uses union-find and emits at most one edge per component, pointing to its root, so the full set
    of matching pairs is never materialized.
    """
    buckets = members["bucket"].to_numpy()
    fingerprints = members["node"].to_numpy().view(np.uint64)
    components, component_idx = np.unique(
        members["component"].to_numpy(), return_inverse=True
    )
    root = np.arange(len(components))
    bucket_end = np.searchsorted(buckets, buckets, side="right")
    rows = np.flatnonzero(members["is_stray"].to_numpy())
    for offset in count(1):
        rows = rows[rows + offset < bucket_end[rows]]
        if not len(rows):
            break
        matches = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
            <= max_distance
        ]
        left = component_idx[matches]
        right = component_idx[matches + offset]
        while not np.array_equal(root[left], root[right]):
            left, right = root[left], root[right]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
    is_linked = components != components[root]
    return pa.record_batch(
        {"node": components[is_linked], "neighbour": components[root][is_linked]}
    )

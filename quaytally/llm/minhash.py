"""Near-duplicate detection with MinHash LSH over word shingles, verified by exact Jaccard similarity.

Under a random hash function, two sets have the same minimum with probability equal to their Jaccard
similarity (Broder, 1997). A signature stores one byte from each of many such minima.

1. Exact duplicates are collapsed into one node, so they add no comparison work.
2. Signatures are split into LSH bands. Nodes that share a band are compared by full signature, and
   those with enough matching positions are merged into candidate clusters.
3. Only texts in candidate clusters are fetched, and they are linked by their exact shingle sets.

There are therefore no false positives. Banding and the signature check are each tuned to miss a
pair exactly at the threshold with probability at most `MISS_CHANCE`, and more similar pairs far
less often.

Pages that share a template but differ in content can share bands and candidate clusters without
being duplicates. `parts_by_rare_shingles` splits large groups of them first, to avoid comparing all
pairs.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quaytally.folders import materialize
from quaytally.llm.linking import link_within_groups, compute_star_components

HASH_FUNCTIONS = 256
HASH_SEED = 42
MISS_CHANCE = 1e-6

# Shingles per batch when computing minima, sized so that the products fit in the CPU cache.
SHINGLES_PER_STRETCH = 256
# Minimum weight of a text, in shingles, when a candidate cluster is split into chunks.
MIN_TEXT_WEIGHT = 256
# The keys of the texts to compare (40 bytes each) are broadcast up to this row count. Only above it
# are the remaining texts shuffled, once.
MAX_BROADCAST_TEXTS = 2_000_000

SKETCH = "digest BINARY, n_shingles BIGINT, signature BINARY"


def group_similar_documents(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 5, min_percent: int = 85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_similarity_groups(docs, shingle_words, min_percent).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_similar_documents(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 85
) -> DataFrame:
    """Deduplicate to one row per similarity group, keeping the smallest `doc_id` and all columns.

    Documents with no words are all retained, except that rows with equal id and text appear once.
    """
    groups = find_similarity_groups(docs, shingle_words, min_percent)
    canonical_keys = groups.filter(F.col("is_first")).select(
        F.struct("doc_id", "text_hash").alias("identity")
    )
    return (
        docs.select(_document_key().alias("identity"), F.struct("*").alias("document"))
        .dropDuplicates(["identity"])
        .join(canonical_keys.distinct(), "identity", "left_semi")
        .select("document.*")
    )


def find_similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 85,
    tile_size: int = 1024,
) -> DataFrame:
    """Group `docs` (doc_id, text) into connected components by shingle-set similarity.

    Two documents are linked if their Jaccard similarity is at least `min_percent`. Only ASCII
    letters are lowercased, and a text shorter than `shingle_words` forms a single shingle. A text
    that is null or has no words has an empty set and matches nothing. Texts are never truncated.

    Returns one row per input row, including duplicates: `doc_id`, `text_hash`, `n_shingles`,
    `component_id` (the group's smallest id) and `is_first` (whether it is the group's canonical
    row). Null ids sort last, and the text hash breaks ties between equal ids. Extra input columns
    are ignored, and empty input returns no rows. `tile_size` only affects load balancing.
    """
    band_length, min_agreement = choose_lsh_params(min_percent)
    text = F.coalesce("text", F.lit("")).cast("binary")
    sketches = materialize(
        docs.select(
            _document_key().alias("identity"),
            _minhash_sketch(text, shingle_words).alias("sketch"),
        ).select("identity.*", "sketch.*")
    )

    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min(sort_key).alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    def with_texts(df: DataFrame) -> DataFrame:
        """Join each node in `df` to its `n_shingles` and its text, as `payload`."""
        doc_key = F.struct("first.doc_id", "first.text_hash").alias("identity")
        lookup = materialize(
            df.join(nodes, "node").select(*df.columns, "n_shingles", doc_key)
        )
        if lookup.count() <= MAX_BROADCAST_TEXTS:
            lookup = F.broadcast(lookup)
        return (
            docs.select(_document_key().alias("identity"), text.alias("payload"))
            .join(lookup, "identity")
            .dropDuplicates(["identity"])
            .drop("identity")
        )

    def split_by_prefix_filter(nodes_to_split: DataFrame) -> DataFrame:
        texts = with_texts(nodes_to_split).select(
            "node", F.col("payload").alias("text")
        )
        return parts_by_rare_shingles(texts, shingle_words, min_percent)

    band = F.substring("signature", F.col("band") * band_length + 1, band_length)
    buckets = nodes.withColumn(
        "band",
        F.explode(F.sequence(F.lit(0), F.lit(HASH_FUNCTIONS // band_length - 1))),
    ).select(F.xxhash64("band", band).alias("group"), "node")
    shared_buckets = buckets.groupBy("group").count().filter(F.col("count") > 1)
    candidate_clusters = link_within_groups(
        # Rebalance the shared buckets so that AQE can split a skewed one.
        buckets.join(shared_buckets.hint("rebalance"), "group", "left_semi")
        .join(nodes, "node")
        .select(
            "group",
            "node",
            F.lit(1).alias("weight"),
            F.col("signature").alias("payload"),
        ),
        partial(_make_signature_comparator, min_agreement),
        capacity=tile_size,
        divider=split_by_prefix_filter,
    )

    weight = F.greatest("n_shingles", F.lit(MIN_TEXT_WEIGHT)).alias("weight")
    components = link_within_groups(
        with_texts(_add_root_nodes(candidate_clusters).toDF("node", "group")).select(
            "group", "node", weight, "payload"
        ),
        partial(_make_jaccard_comparator, shingle_words, min_percent),
        capacity=tile_size * MIN_TEXT_WEIGHT,
        cuts=2,
        divider=split_by_prefix_filter,
    )

    linked_nodes = _add_root_nodes(components).join(nodes, "node")
    canonical_docs = linked_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    linked_digests = linked_nodes.join(
        canonical_docs.hint("rebalance"), "component"
    ).select("digest", "leader")
    canonical_by_digest = nodes.join(linked_digests, "digest", "left").select(
        "digest", F.coalesce("leader", "first").alias("leader")
    )
    canonical_key = F.coalesce("leader", sort_key)
    return sketches.join(
        canonical_by_digest.hint("rebalance"), "digest", "left"
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (sort_key == canonical_key).alias("is_first"),
    )


def parts_by_rare_shingles(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Partition `texts` (node, text) into (node, part) so that similar texts share a part.

    Implements the prefix filter of Xiao et al. (2008), with shingles ordered rarest first. Two sets
    with similarity t share at least a fraction t of the larger set and 2t / (1 + t) of the smaller.
    The suffix starting at their first shared shingle must therefore cover that much of each set.
    Texts are connected only through shingles in these prefixes, which exclude template shingles.

    No pairs are materialized, and the cost scales with the number of shingles. A text connected to
    no other has no match and is omitted from the result, as are null and empty texts.
    """
    hashes = _shingle_hashes(
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")), shingle_words
    )
    postings = materialize(texts.select("node", hashes.alias("hashes"))).select(
        "node",
        F.size("hashes").cast("bigint").alias("size"),
        F.explode("hashes").alias("shingle"),
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )

    # Rank from the most frequent shingle, so that shingles unique to one text can be left out.
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    suffix_length = F.col("onwards")
    size = F.col("size")
    # Rebalance the small side of each join so that AQE can split the skew from a common shingle.
    prefixes = materialize(
        postings.join(shared_shingles.hint("rebalance"), "shingle")
        .withColumn("onwards", F.row_number().over(frequency_window).cast("bigint"))
        .filter(100 * suffix_length >= min_percent * size)
        .drop("holders")
    )
    min_nodes = (
        prefixes.filter((100 + min_percent) * suffix_length >= 2 * min_percent * size)
        .groupBy("shingle")
        .agg(F.min("node").alias("neighbour"))
    )
    edges = prefixes.join(min_nodes.hint("rebalance"), "shingle").select(
        "node", "neighbour"
    )
    return _add_root_nodes(compute_star_components(edges)).toDF("node", "part")


def choose_lsh_params(min_percent: int) -> tuple[int, int]:
    """Return the largest band length and signature match threshold that satisfy `MISS_CHANCE`."""
    if not 10 <= min_percent <= 100:
        raise ValueError("min_percent must be between 10 and 100.")
    similarity = min_percent / 100
    n_hashes = HASH_FUNCTIONS
    band_length = max(
        length
        for length in range(1, n_hashes + 1)
        if (1 - similarity**length) ** (n_hashes // length) <= MISS_CHANCE
    )
    binomial_pmf = (
        math.comb(n_hashes, k) * similarity**k * (1 - similarity) ** (n_hashes - k)
        for k in range(n_hashes + 1)
    )
    return band_length, sum(cdf <= MISS_CHANCE for cdf in accumulate(binomial_pmf))


def _document_key() -> Column:
    # Match the type read back from a table, so that joins need no cast and keep their partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
    )


def _add_root_nodes(components: DataFrame) -> DataFrame:
    return components.union(components.select("component", "component").distinct())


def _shingles(words: list[bytes], shingle_words: int) -> set[bytes]:
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    return set(map(b" ".join, zip(*shifted_words)))


def _shingle_hashes(utf8: Column, shingle_words: int) -> Column:
    def hash_shingles(utf8: bytes) -> np.ndarray:
        shingles = _shingles(utf8.lower().split(), shingle_words)
        return np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64).view(np.int64)

    @F.arrow_udf("ARRAY<BIGINT>")
    def hash_shingles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [hash_shingles(text.as_py()) for text in texts], pa.list_(pa.int64())
            )

    return hash_shingles_udf(utf8)


def _minhash_sketch(utf8: Column, shingle_words: int) -> Column:
    """Return a struct of a text's word digest, distinct shingle count and MinHash signature.

    Uses the universal multiply-shift hash family x -> (a * x mod 2^64) div 2^32 for random odd a
    (Dietzfelbinger et al., 1997). Each minimum's lowest byte is kept, since its top bits are zero.
    """
    multipliers = np.random.default_rng(HASH_SEED).integers(
        2**64, size=HASH_FUNCTIONS, dtype=np.uint64
    )
    multipliers |= np.uint64(1)

    def compute_sketch(utf8: bytes) -> dict:
        # On bytes, lower() and split() handle only ASCII letters and ASCII whitespace.
        words = utf8.lower().split()
        shingles = _shingles(words, shingle_words)
        hashes = np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64, len(shingles))
        minima = np.full(HASH_FUNCTIONS, 2**64 - 1, np.uint64)
        for start in range(0, len(hashes), SHINGLES_PER_STRETCH):
            products = hashes[start : start + SHINGLES_PER_STRETCH, None] * multipliers
            np.minimum(minima, products.min(axis=0), out=minima)
        return {
            "digest": xxh3_128_digest(b" ".join(words)),
            "n_shingles": len(shingles),
            "signature": (minima >> 32).astype(np.uint8).tobytes(),
        }

    @F.arrow_udf(SKETCH)
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = {
            "digest": pa.binary(),
            "n_shingles": pa.int64(),
            "signature": pa.binary(),
        }
        for texts in batches:
            yield pa.array(
                [compute_sketch(text.as_py()) for text in texts], pa.struct(fields)
            )

    return sketch_udf(utf8)


def _make_signature_comparator(min_agreement: int, signatures: Sequence[bytes]):
    minima = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, HASH_FUNCTIONS)

    def is_match(row: int, candidates: np.ndarray) -> np.ndarray:
        agreements = (minima[candidates] == minima[row]).view(np.uint64)
        return np.bitwise_count(agreements).sum(axis=1) >= min_agreement

    return is_match


def _make_jaccard_comparator(
    shingle_words: int, min_percent: int, texts: Sequence[bytes]
):
    """Build an exact Jaccard comparator, using bitsets of the shingles found in multiple texts."""
    shingle_sets = [_shingles(text.lower().split(), shingle_words) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    all_shingles = pa.array(list(chain.from_iterable(shingle_sets)), pa.large_binary())
    shingle_ids = all_shingles.dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[shared_mask]
    bit_positions = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]].astype(
        np.uint64
    )
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (rows, bit_positions // 64), np.uint64(1) << bit_positions % 64
    )

    def is_match(row: int, candidates: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        return 100 * overlap >= min_percent * (sizes[candidates] + sizes[row] - overlap)

    return is_match

"""Exact top-k search by inner product, pruned with segment statistics from coarse to fine.

Cut two vectors into segments of length l. Their squared distance is at least the sum over the
segments of l * ((difference of means)^2 + (difference of deviations)^2), and shorter segments give
a tighter bound. As |q - x|^2 = |q|^2 + |x|^2 - 2 q.x, a candidate can only beat a query's k-th best
score if that bound is small enough. Only the candidates that pass every level are scored exactly.

Queries and candidates are both cut into blocks as large as a task's memory allows, and each task
searches one block in another, so neither side is broadcast or collected. Every query first gets a
score to beat from a few seed candidates. Candidates are blocked by their length, and a query never
travels to a block whose longest vector cannot reach that score. The bounds prune most where
neighbouring components are alike; the result is exact in any case.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import materialize

# The longest candidates, so many of them, are scored first and seed each query's threshold.
SEEDS = 1024
# No score is this low, and no seeded threshold is higher than the second value.
NO_SCORE, HIGHEST_THRESHOLD = -(2**63) + 1, 2**62
# Bounds are computed for so many queries and candidates at once.
QUERIES_PER_STEP = 256
CANDIDATES_PER_STEP = 4096
# Bounds are floating-point numbers. They are lowered by this share of the squared norms, which is
# far more than rounding can add.
ROUNDING_MARGIN = 1e-9

# What `search_embeddings` returns for vectors of one length, in DuckDB's SQL.
BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT
    AS rank, vec_id, score
FROM (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        list_inner_product(query.vector, candidate.vector)::BIGINT AS score
    FROM vectors query JOIN vectors candidate ON candidate.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""


def search_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    query_interval: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the `k` best matches among all embeddings for each id divisible by `query_interval`."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = quantize(embeddings, scale)
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_interval == 0), vectors, k
    )


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Turn (vec_id, embedding) into (vec_id, vector), each component x as floor(scale * x).

    Embeddings that are null, or have a null, NaN or infinite component, are left out.
    """
    components = F.col("embedding").cast("ARRAY<DOUBLE>")
    # Spark orders NaN above infinity.
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(scale * x))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    segment_lengths: Sequence[int] = (16, 4, 2),
    block_bytes: int = 64 * 2**20,
    counters: Sequence[Accumulator] = (),
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's `k` highest inner products.

    Both inputs have a `vec_id` and a `vector` of integers; further columns are ignored. A query
    never matches its own id, ties go to the smaller id, and a query with fewer candidates gets them
    all. Rows with a null id, vector or component take no part. Repeated rows count once, and
    queries that share an id share one ranking. A shorter vector is padded with zeros. Vectors so
    large that a score might not fit 64 bits are refused with an error. If either table is empty,
    so is the result.

    A block's vectors take about `block_bytes`. The `counters`, if given, add up the pairs that meet
    in a task, and then those that are left after each of the `segment_lengths`.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    is_complete = F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    squares = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    queries, candidates = (
        materialize(
            rows.filter(is_complete)
            .select("vec_id", F.col("vector").cast("ARRAY<BIGINT>"))
            .distinct()
            .withColumns(
                {"length": F.sqrt(squares), "draw": F.xxhash64("vec_id", "vector")}
            )
        )
        for rows in (queries, candidates)
    )

    def blocks(rows: DataFrame, cores: int) -> int:
        count, width = rows.agg(
            F.count("*"), F.zeroifnull(F.max(F.size("vector")))
        ).first()
        for_cores = min(cores, count // CANDIDATES_PER_STEP)
        return max(1, for_cores, math.ceil(8 * count * width / block_bytes))

    query_blocks = blocks(queries, cores=1)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    longest_first = F.desc("length"), "draw"
    candidates = materialize(
        candidates.repartitionByRange(
            blocks(candidates, cores), *longest_first
        ).withColumn("candidate_block", F.spark_partition_id())
    )
    # One number for each block, and the seeds, reach the driver.
    longest = sorted(candidates.groupBy("candidate_block").max("length").collect())
    seeds = candidates.orderBy(*longest_first).limit(max(SEEDS, k + 1)).toArrow()
    shared = queries.sparkSession.sparkContext.broadcast(
        (seeds, [length for _, length in longest])
    )

    @F.arrow_udf("threshold BIGINT, blocks INT")
    def seeded(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        return _compute_seed_thresholds(ids, vectors, k, *shared.value)

    query_tiles = (
        queries.withColumn("seeded", seeded("vec_id", "vector"))
        .select(
            "vec_id",
            "vector",
            "seeded.threshold",
            F.pmod("draw", query_blocks).cast("int").alias("query_block"),
            F.posexplode(F.array_repeat(F.lit(0), "seeded.blocks")).alias(
                "candidate_block", "_"
            ),
        )
        .groupBy("query_block", "candidate_block")
    )
    candidate_tiles = (
        candidates.select("vec_id", "vector", "candidate_block")
        .withColumn(
            "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))
        )
        .groupBy("query_block", "candidate_block")
    )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        in_order = candidate_rows.sort_by("vec_id")
        return _search_tile(query_rows, in_order, k, segment_lengths, counters)

    # Spark applies the limit on the rank in every task before the shuffle.
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_tiles.cogroup(candidate_tiles)
        .applyInArrow(search_tile, "query_id BIGINT, vec_id BIGINT, score BIGINT")
        .select(
            "query_id", F.row_number().over(best_first).alias("rank"), "vec_id", "score"
        )
        .filter(F.col("rank") <= k)
    )


def _compute_seed_thresholds(
    ids: pa.Array, vectors: pa.Array, k: int, seeds: pa.Table, longest: list[float]
) -> pa.StructArray:
    """Give each query a score that `k` seeds exceed, and the number of blocks that might."""
    both = pa.concat_arrays(
        [vectors.cast(seeds["vector"].type), seeds["vector"].combine_chunks()]
    )
    queries, seed_vectors = np.split(_as_matrix(both, 1).astype(np.float64), [len(ids)])
    lengths = np.linalg.norm(queries, axis=1)
    thresholds = np.full(len(ids), NO_SCORE)
    margins = ROUNDING_MARGIN * lengths * max(longest, default=0) + 1
    for first in range(0, len(ids) if len(seeds) > k else 0, QUERIES_PER_STEP):
        rows = slice(first, first + QUERIES_PER_STEP)
        scores = queries[rows] @ seed_vectors.T
        scores[ids.to_numpy()[rows, None] == seeds["vec_id"].to_numpy()] = -np.inf
        safe = np.floor(np.partition(scores, -k)[:, -k] - margins[rows])
        in_range = safe.clip(-HIGHEST_THRESHOLD, HIGHEST_THRESHOLD).astype(np.int64)
        thresholds[rows] = np.where(safe < -HIGHEST_THRESHOLD, NO_SCORE, in_range)
    # No score exceeds the product of the two lengths, and the blocks get ever shorter.
    shortest_useful = (thresholds - margins) / np.maximum(lengths, 1)
    blocks = np.searchsorted(np.negative(longest), -shortest_useful, side="right")
    columns = [thresholds, blocks.astype(np.int32)]
    return pa.StructArray.from_arrays(columns, ["threshold", "blocks"])


def _search_tile(
    query_rows: pa.Table,
    candidate_rows: pa.Table,
    k: int,
    segment_lengths: Sequence[int],
    counters: Sequence[Accumulator],
) -> pa.Table:
    """Find each query's `k` best above its threshold, among candidates that are sorted by id."""
    tile = pa.concat_tables([query_rows, candidate_rows], promote_options="permissive")
    ids = tile["vec_id"].to_numpy().astype(np.int64)
    vectors = _as_matrix(tile["vector"].combine_chunks(), math.lcm(*segment_lengths))
    norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    levels = [compute_segment_statistics(vectors, length) for length in segment_lengths]
    pairs = [0] * (len(levels) + 1)

    # Queries come first in the matrix. An empty place has the row -1 and the query's threshold.
    query_count = query_rows.num_rows
    best_scores = query_rows["threshold"].to_numpy()[:, None].repeat(k, axis=1)
    best_rows = np.full((query_count, k), -1)
    for first_query in range(0, query_count, QUERIES_PER_STEP):
        active = slice(first_query, min(first_query + QUERIES_PER_STEP, query_count))
        for start in range(query_count, len(ids), CANDIDATES_PER_STEP):
            rows = np.arange(start, min(start + CANDIDATES_PER_STEP, len(ids)))
            is_alive = ids[active, None] != ids[rows]
            pairs[0] += np.count_nonzero(is_alive)
            for level, statistics in enumerate(levels, 1):
                both_norms = norms[active, None] + norms[rows]
                least_distance = (
                    both_norms - 2 * statistics[active] @ statistics[rows].T
                )
                distance_to_beat = both_norms - 2.0 * best_scores[active, -1:]
                is_alive &= (
                    least_distance - ROUNDING_MARGIN * both_norms < distance_to_beat
                )
                is_wanted = is_alive.any(axis=0)
                rows = rows[is_wanted]
                is_alive = is_alive[:, is_wanted]
                pairs[level] += np.count_nonzero(is_alive)
            for query, survives in enumerate(is_alive, first_query):
                survivors = rows[survives]
                if norms[query] * norms[survivors].max(initial=0) >= 2.0**126:
                    raise OverflowError(
                        f"A score of query {ids[query]} may not fit 64 bits."
                    )
                scores = np.concatenate(
                    [best_scores[query], vectors[survivors] @ vectors[query]]
                )
                # A stable sort leaves ties in the order of their ids.
                top = np.argsort(-scores, kind="stable")[:k]
                best_scores[query] = scores[top]
                best_rows[query] = np.concatenate([best_rows[query], survivors])[top]

    for counter, count in zip(counters, pairs):
        counter.add(int(count))
    is_found = best_rows >= 0
    return pa.table(
        {
            "query_id": ids[is_found.nonzero()[0]],
            "vec_id": ids[best_rows[is_found]],
            "score": best_scores[is_found],
        }
    )


def compute_segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """List each vector's segment means and deviations, scaled by the root of the segment length.

    Such a list has its vector's norm, and two lists are never further apart than their vectors.
    """
    segments = vectors.reshape(len(vectors), -1, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _as_matrix(vectors: pa.ListArray, multiple: int) -> np.ndarray:
    """Stack vectors, padded with zeros to a width that is a positive multiple of `multiple`."""
    lengths = vectors.value_lengths().to_numpy()
    width = max(1, math.ceil(lengths.max(initial=0) / multiple)) * multiple
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix

"""Connected components of similar rows within groups, without materializing all pairs.

Rows are compared within tiles of bounded size, and each merged set is emitted only as a star graph.
The stars from all tiles are then merged by alternating large-star and small-star steps (Kiveris et
al., 2014), which need only aggregations and joins.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaytally.folders import materialize

# Takes a tile's payloads and returns a function that flags which candidate rows match a given row.
Comparator = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

# Takes nodes and returns (node, part) such that no required edge crosses two parts.
GroupSplitter = Callable[[DataFrame], DataFrame]

# A task flushes its edge buffer once it reaches this size.
EDGES_PER_BATCH = 200_000
# A group is split before comparison if its strays (members outside its largest component) fill
# more chunks than this.
MAX_STRAY_CHUNKS = 32


def link_within_groups(
    members: DataFrame,
    comparer: Comparator,
    capacity: int,
    cuts: int = 1,
    divider: GroupSplitter | None = None,
) -> DataFrame:
    """Return (node, component) for transitively matching `members` (group, node, weight, payload).

    Two members of a group that match under `comparer` always end up in the same component. The
    component id is its smallest node, and that root node is omitted from the result.

    A group whose total weight exceeds `capacity` is hash-partitioned into chunks in `cuts`
    different ways, which already merges most of a large cluster. Members of the same component need
    no comparison, so a second pass compares only the strays (members outside the group's largest
    component) against the whole group, chunk by chunk.

    That pass is quadratic in the number of strays, so a group with too many is first split by
    `divider` and compared only within each part. Members assigned no part are skipped in that pass.
    """
    members = materialize(
        members.withColumn("weight", F.least("weight", F.lit(capacity // 2)))
    )

    def count_chunks(weight: Column) -> Column:
        return F.ceil(weight / capacity).cast("int")

    oversized_groups = materialize(
        members.groupBy("group")
        .agg(count_chunks(F.sum("weight")).alias("chunks"))
        .filter(F.col("chunks") > 1)
    )
    n_cuts = F.when(F.isnull("chunks"), 1).otherwise(cuts)
    chunk_tile = F.xxhash64(
        "group", "cut", F.pmod(F.hash("group", "cut", "node"), "chunks")
    )
    edges = _link_tiles(
        members.join(oversized_groups, "group", "left")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), n_cuts)))
        .withColumns(
            {"tile": chunk_tile, "component": F.col("node"), "is_stray": F.lit(True)}
        ),
        comparer,
    )
    components = compute_star_components(edges)
    if oversized_groups.isEmpty():
        return components

    labelled = (
        members.join(oversized_groups, "group", "left_semi")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )

    def plan_chunks(labelled: DataFrame) -> DataFrame:
        return materialize(
            labelled.groupBy("group", "component")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("group")
            .agg(
                F.max_by("component", F.struct("weight", "component")).alias("largest"),
                count_chunks(F.max("weight")).alias("main_chunks"),
                count_chunks(F.sum("weight") - F.max("weight")).alias("stray_chunks"),
            )
            .filter(F.col("stray_chunks") > 0)
        )

    chunk_plan = plan_chunks(labelled)
    max_chunks = chunk_plan.agg(F.max("stray_chunks")).first()[0]
    if not max_chunks:
        return components
    if divider and max_chunks > MAX_STRAY_CHUNKS:
        needs_split = F.col("stray_chunks") > MAX_STRAY_CHUNKS
        members_to_split = labelled.join(
            chunk_plan.filter(needs_split), "group", "left_semi"
        )
        split_members = (
            members_to_split.join(
                divider(members_to_split.select("node").distinct()), "node"
            )
            .withColumn("group", F.xxhash64("group", "part"))
            .drop("part")
        )
        unsplit_members = labelled.join(
            chunk_plan.filter(~needs_split), "group", "left_semi"
        )
        labelled = materialize(unsplit_members.unionByName(split_members))
        chunk_plan = plan_chunks(labelled)

    # Stray chunks are numbered from 0 upwards, and the largest component's from -1 downwards.
    is_stray = F.col("component") != F.col("largest")
    salt = F.hash("node")
    other = F.col("other")
    main_chunk = -1 - F.pmod(salt, "main_chunks")
    chunk = F.when(is_stray, F.pmod(salt, "stray_chunks")).otherwise(main_chunk)
    min_other_chunk = F.when(is_stray, -F.col("main_chunks")).otherwise(0)
    chunk_pair_tile = F.xxhash64(
        "group", F.least(chunk, other), F.greatest(chunk, other)
    )
    second_pass_edges = _link_tiles(
        labelled.join(chunk_plan, "group")
        .withColumn(
            "other", F.explode(F.sequence(min_other_chunk, F.col("stray_chunks") - 1))
        )
        .withColumns({"tile": chunk_pair_tile, "is_stray": is_stray}),
        comparer,
    )
    return compute_star_components(second_pass_edges.union(components))


def compute_star_components(edges: DataFrame) -> DataFrame:
    """Label each `node` and `neighbour` with its `component`, the smallest reachable node.

    Root nodes are omitted from the result. Edges are directed from the larger node to the smaller.
    Large-star redirects each edge to its target's minimum neighbour, and small-star connects all of
    a node's smaller neighbours to their minimum. Converges to a star forest in about log n rounds.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    lowest = F.col("lowest")

    def with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
        minima = edges.groupBy(node.alias(join_key)).agg(
            F.min(neighbour).alias("lowest")
        )
        # Rebalance the minima so that AQE can split the skewed key at the centre of a large star.
        return edges.join(minima.hint("rebalance"), join_key, "left")

    endpoints = F.greatest(node, neighbour).alias("node"), F.least(
        node, neighbour
    ).alias("neighbour")
    edges = materialize(edges.filter(node != neighbour).select(*endpoints).distinct())
    while not _is_star_forest(edges):
        large_star = with_min_neighbour(edges, "neighbour").select(
            node, F.coalesce(lowest, neighbour).alias("neighbour")
        )
        small_star = with_min_neighbour(large_star, "node").select(
            F.when(neighbour == lowest, node).otherwise(neighbour).alias("node"),
            lowest.alias("neighbour"),
        )
        edges = materialize(small_star.distinct())
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.min("side").alias("side")
    )
    return not degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).count()


def _link_tiles(df: DataFrame, comparer: Comparator) -> DataFrame:
    # Pin the partition count, since AQE would size tasks by bytes rather than by comparison cost.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.select("tile", "component", "is_stray", "payload")
        .repartition(n_partitions, "tile")
        .sortWithinPartitions("tile", F.desc("is_stray"))
        .mapInArrow(
            partial(_union_within_tiles, comparer), "node BIGINT, neighbour BIGINT"
        )
    )


def _union_within_tiles(
    comparer: Comparator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each `is_stray` row with later rows of its tile in other components; merge matches."""

    def to_record_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
        nodes, neighbours = np.array(list(edges), np.int64).reshape(-1, 2).T.copy()
        return pa.record_batch({"node": nodes, "neighbour": neighbours})

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    edges = set()
    for _, tile_rows in groupby(rows, itemgetter(0)):
        _, components, stray_flags, payloads = zip(*tile_rows)
        labels = np.array(components)
        is_match = comparer(payloads)
        for row in range(min(sum(stray_flags), len(labels) - 1)):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            if len(candidates) and len(
                matches := candidates[is_match(row, candidates)]
            ):
                merged_labels = np.append(labels[matches], labels[row])
                labels[np.isin(labels, merged_labels, kind="sort")] = (
                    merged_labels.min()
                )
        edges.update(zip(components, labels.tolist()))
        if len(edges) >= EDGES_PER_BATCH:
            yield to_record_batch(edges)
            edges.clear()
    yield to_record_batch(edges)

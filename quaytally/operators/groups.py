"""Connected-components clustering of consignments and of consignee name variants.

Rows that share a link key are connected to one representative row instead of pairwise, so the edge
count grows linearly with the row count. Each connected component of the graph is one group.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import ensure_checkpoint_dir
from quaytally.functions.values import (
    PLACEHOLDER_CONTAINER,
    ANCHORED_CONTAINER_PATTERN,
    normalize_name,
)
from quaytally.operators.containers import latest_containers
from quaytally.operators.hot_keys import with_group_min_and_size
from quaytally.schemas import DECLARATION_TEXTS, LEDGER_KEY, LEDGER_ROWS, WINDOW

# Minimum length for fuzzy matching. Shorter names are too often one edit apart by coincidence.
MIN_TYPO_LENGTH = 8
# Number of Arrow batches a task contracts at a time: a million edges at the default batch size.
BATCHES_PER_CHUNK = 100


def consignment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group declarations that share a waybill, or a non-placeholder container in the same window.

    A customs hold on one declaration can delay its whole group. `group_id` is the smallest
    reference number in the group.
    """
    ensure_checkpoint_dir(spark)
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    texts = spark.read.schema(DECLARATION_TEXTS).parquet(
        f"{data_dir}/declaration_texts.parquet"
    )

    container = F.col("container_number")
    waybill_links = (
        ledger.where(F.col("waybill") != "")
        .select(
            "reference_number", F.concat(F.lit("waybill "), "waybill").alias("link")
        )
        .distinct()
    )
    container_links = (
        ledger.select(*LEDGER_KEY)
        .distinct()
        .join(latest_containers(texts), "reference_number")
        .where(
            container.rlike(ANCHORED_CONTAINER_PATTERN)
            & (container != PLACEHOLDER_CONTAINER)
        )
        .select(
            "reference_number", F.concat_ws(" ", F.lit("container"), container, *WINDOW)
        )
    )
    links = waybill_links.union(container_links).checkpoint()
    edges = (
        with_group_min_and_size(links, ["link"], F.col("reference_number"))
        .where(F.col("group_size") > 1)
        .select(
            F.col("reference_number").alias("node"), F.col("leader").alias("neighbour")
        )
    )

    groups = with_group_min_and_size(
        connected_components(edges), ["component"], F.col("node")
    )
    return (
        ledger.select("reference_number")
        .distinct()
        .join(groups, F.col("reference_number") == F.col("node"), "left")
        .select(
            "reference_number",
            F.coalesce("leader", "reference_number").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def consignee_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster consignee name variants and map each to the variant with the most declarations.

    Variants are linked if their normalized names are equal, or have at least `MIN_TYPO_LENGTH`
    characters and a Levenshtein distance of 1. To find every match without pairwise comparison,
    each normalized name is grouped by its blocking keys: the full name and each of its
    single-character deletions.
    """
    ensure_checkpoint_dir(spark)
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")

    # Names can be long, so use their hashes as node IDs. A punctuation-only name normalizes to an
    # empty string, so it is hashed as is and remains a separate node.
    normalized = F.col("plain")
    position = F.col("position")
    name_variants = (
        ledger.where(F.col("consignee").isNotNull())
        .groupBy("consignee")
        .agg(F.count_distinct("reference_number").alias("declarations"))
        .withColumn("plain", normalize_name(F.col("consignee")))
        .withColumn(
            "node",
            F.unhex(F.sha1(F.coalesce(F.nullif(normalized, F.lit("")), "consignee"))),
        )
        .checkpoint()
    )

    # A blocking key is shared by at most one name per deleted position and character. A name equal
    # to the key (position 0) is one deletion away from all the others; names with the same deleted
    # position are one substitution apart.
    blocking_key = F.concat(
        F.left(normalized, position - 1), F.substr(normalized, position + 1)
    )
    full_name_node = F.min(F.when(position == 0, F.col("node"))).over(
        Window.partitionBy("entry")
    )
    substitution_node = F.min("node").over(Window.partitionBy("entry", "position"))
    edges = (
        name_variants.where(F.length(normalized) >= MIN_TYPO_LENGTH)
        .select("node", "plain")
        .distinct()
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.length(normalized))))
        .select("node", "position", F.unhex(F.sha1(blocking_key)).alias("entry"))
        .withColumn("whole_form", full_name_node)
        .select("node", F.coalesce("whole_form", substitution_node).alias("neighbour"))
    )

    # Rebalance the components so that AQE can split the skewed join on a name with many variants.
    members = name_variants.join(
        connected_components(edges).hint("rebalance"), "node", "left"
    ).select(
        "consignee", "declarations", F.coalesce("component", "node").alias("cluster")
    )
    canonical_sort_key = F.struct((-F.col("declarations")).alias("rank"), "consignee")
    return with_group_min_and_size(members, ["cluster"], canonical_sort_key).select(
        "consignee",
        "declarations",
        F.col("leader.consignee").alias("canonical_name"),
        F.col("group_size").alias("spellings"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a (`node`, `neighbour`) edge list with its `component`.

    Self-loops are ignored. In each iteration, every task contracts its local edges into stars with
    one root each. A node seen by several tasks links their roots, and these links form the smaller
    graph for the next iteration. Roots are chosen by hash, so even a long path loses a constant
    fraction of its nodes per iteration. Once no edges remain, the final labels are propagated back
    through the iterations in reverse order.
    """
    node, root = F.col("node"), F.col("component")
    edges = edges.where(node != F.col("neighbour"))
    labels_by_iteration = []
    while True:
        pairs = edges.select("node", F.col("neighbour").alias("component"))
        stars = (
            pairs.hint("rebalance", "component")
            # Sort so that a retried task produces the same chunks, and therefore the same stars.
            .sortWithinPartitions("component", "node")
            .mapInPandas(_contract_edges, pairs.schema)
            # A node has one row per chunk that contains it, regardless of its degree.
            .withColumn("lowest_root", F.min(root).over(Window.partitionBy("node")))
            .distinct()
            .checkpoint()
        )
        is_lowest_root = root == F.col("lowest_root")
        labels_by_iteration.append(
            stars.where(is_lowest_root).select("node", "component")
        )
        edges = stars.where(~is_lowest_root).select(
            root.alias("node"), F.col("lowest_root").alias("neighbour")
        )
        if edges.isEmpty():
            break

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        labels = (
            previous_labels.join(
                labels.toDF("component", "merged_into"), "component", "left"
            )
            .select("node", F.coalesce("merged_into", "component").alias("component"))
            .checkpoint()
        )
    return labels


def _contract_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on each chunk of edges, mapping nodes to the lowest-hash reachable node."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoint_codes, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel())
        hash_order = np.argsort(pd.util.hash_array(nodes, categorize=False))
        src, dst = np.argsort(hash_order)[endpoint_codes].reshape(-1, 2).T
        parent = np.arange(len(nodes))
        while not np.array_equal(parent[src], parent[dst]):
            src, dst = parent[src], parent[dst]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        yield pd.DataFrame(
            {"node": nodes[hash_order], "component": nodes[hash_order[parent]]}
        )

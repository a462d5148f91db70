"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of 64-bit hashes. A row goes to the first node
clockwise from the hash of its key, and on from there while that node's shard is full (Mirrokni,
Thorup and Zadimoghaddam, 2018). So no shard exceeds its capacity, and adding a shard moves little
more than the rows that the new one takes.

Rows are never placed one by one. They are numbered along the ring and counted per node, and the
overflow is worked out on those counts. Everything on the executors is a built-in expression.
"""

import json
import math
from collections import deque
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import (
    ensure_checkpoint_dir,
    reserve_next_version,
    create_scratch_dir,
)
from quaytally.operators.hot_keys import with_group_min_and_size, with_prefix_sums


class SlotRange(NamedTuple):
    """Rows with consecutive numbers along the ring that get consecutive slots of one shard."""

    first_number: int
    shard: int
    first_slot: int


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 8,
) -> DataFrame:
    """Write all documents to `shards`, a folder per shard, with row counts at most one apart.

    Returns what the written shards hold: each document's place, its size (UTF-8 bytes plus a
    separator) and the CRC-32 of its text, a null text counting as empty. `law` names what is
    balanced. `grown_shard` is null, as with bounded loads a row's shard depends on the other rows.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    sharded = assign_shards(docs, shards)
    shards_path = reserve_next_version(spark, f"{output_dir}/shards")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        shards_path
    )

    text = F.coalesce("text", F.lit("")).cast("binary")
    stored = spark.read.schema(sharded.schema).parquet(shards_path)
    return stored.select(
        "doc_id",
        (F.length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    key: str = "text",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's `shard`, and its `slot` there, which counts from 0 without gaps.

    A shard takes at most `1 + slack` times the mean number of rows, rounded up; without slack the
    counts are at most one apart. More slack means less overflow, and less movement between runs.

    Documents with an equal `key` are placed before all others, so they stay together unless they
    fill a shard. Null keys are equal, and `doc_id` may be null. Every repeat of a row gets a slot
    of its own. Input columns named `shard` or `slot` are replaced, and all others are kept. An
    empty input gives an empty result.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative."
        )
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)

    # A node's position does not depend on the number of shards, which makes the ring consistent.
    ring = sorted(
        spark.range(shards)
        .withColumn("replica", F.explode(F.sequence(F.lit(1), F.lit(virtual_nodes))))
        .select(
            F.xxhash64("id", "replica").alias("position"), F.col("id").alias("shard")
        )
        .collect()
    )
    next_node = _bisect_right([node.position for node in ring], F.col("point")) % len(
        ring
    )

    identity = ["point", "id_hash"]
    hashed = docs.select(
        F.struct("*").alias("document"),
        F.xxhash64(key).alias("point"),
        F.xxhash64("doc_id").alias("id_hash"),
    )
    entries = hashed.groupBy(*identity).agg(F.count("*").alias("rows")).checkpoint()
    located = with_group_min_and_size(entries, ["point"], F.col("id_hash")).select(
        (F.col("group_size") == 1).alias("is_single"),
        next_node.alias("node"),
        *identity,
        "rows",
    )
    numbered = with_prefix_sums(
        located, ["is_single", "node", *identity], {"number": F.col("rows")}
    )

    # At most two counts per virtual node reach the driver, whatever the number of rows.
    loads = (
        numbered.groupBy("is_single", "node").agg(F.sum("rows").alias("rows")).collect()
    )
    total = sum(load.rows for load in loads)
    if slack:
        capacities = [math.ceil((1 + slack) * total / shards)] * shards
    else:
        capacities = [
            total // shards + (shard < total % shards) for shard in range(shards)
        ]
    runs = _fill_shards(sorted(loads), [node.shard for node in ring], capacities)

    # The window and the join share the only shuffle of the documents themselves. Their ids spread
    # the copies of a text over all tasks.
    repeat = F.row_number().over(Window.partitionBy(*identity).orderBy(*identity)) - 1
    run_shards = _constant_array([run.shard for run in runs])
    run_shifts = _constant_array([run.first_slot - run.first_number for run in runs])
    return (
        hashed.withColumn("repeat", repeat)
        .join(numbered, identity)
        .withColumn("number", F.col("number") + F.col("repeat"))
        .withColumn(
            "run",
            _bisect_right([run.first_number for run in runs], F.col("number")) - 1,
        )
        .select(
            F.col("document")
            .withField("shard", F.get(run_shards, "run").cast("int"))
            .withField("slot", F.col("number") + F.get(run_shifts, "run"))
            .alias("placed")
        )
        .select("placed.*")
    )


def _fill_shards(
    loads: list[Row], owners: list[int], capacities: list[int]
) -> list[SlotRange]:
    """Let each node admit its rows, and pass what does not fit to the next node clockwise.

    `loads` are in the order of the rows' numbers. Overflow waits until every node has admitted its
    own rows, so that it displaces none of them.
    """
    runs = []
    filled = [0] * len(capacities)
    next_number = 0
    for _, tier in groupby(loads, key=lambda load: load.is_single):
        waiting = deque()
        for load in tier:
            waiting.append((load.node, next_number, load.rows))
            next_number += load.rows
        while waiting:
            node, first_number, rows = waiting.popleft()
            shard = owners[node]
            admitted = min(rows, capacities[shard] - filled[shard])
            if admitted:
                runs.append(SlotRange(first_number, shard, filled[shard]))
                filled[shard] += admitted
            if admitted < rows:
                waiting.append(
                    ((node + 1) % len(owners), first_number + admitted, rows - admitted)
                )
    return sorted(runs)


def _bisect_right(ascending: Sequence[int], value: Column) -> Column:
    """Count by binary search how many of the ascending numbers are at most `value`."""
    numbers = _constant_array(ascending)
    steps = [2**power for power in range(len(ascending).bit_length(), -1, -1)]

    def advance(found: Column, step: Column) -> Column:
        return F.when(
            F.get(numbers, found + step - 1) <= value, found + step
        ).otherwise(found)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _constant_array(numbers: Sequence[int]) -> Column:
    """Give the plan one constant, where `lit` would add an expression for each number."""
    return F.from_json(F.lit(json.dumps(numbers)), "ARRAY<BIGINT>")

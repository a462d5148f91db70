"""Approximate queries that use mergeable sketches to avoid the large shuffle of an exact result."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import reserve_next_version, create_scratch_dir
from quaytally.operators.containers import latest_containers, with_first_arrival
from quaytally.operators.terminals import parse_events
from quaytally.schemas import (
    DECLARATION_TEXTS,
    LEDGER_CALLS,
    LEDGER_KEY,
    LEDGER_ROWS,
    TERMINAL_EVENTS,
    WINDOW,
)

# HyperLogLog with 2**14 registers has a standard error of 0.8% and takes 8 KB.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Minimum share of a terminal's rows for a container to count as frequent. With this many counters,
# the error of the frequent-items sketch is below 0.04% of those rows.
FREQUENT_SHARE = 0.0015
FREQUENCY_COUNTERS = 10_000
# Each Bloom filter block has eight 64-bit words. At 32 keys per block (two bytes per key), the
# false positive rate is about 0.1%.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32


def approx_distinct_containers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the weekly and cumulative distinct container counts for each terminal.

    Writes one HyperLogLog sketch per terminal and week to `container_sketches`. Any subset can be
    merged with `hll_union_agg` without rereading the events.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    raw_events = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    # Hash the container number first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("container_number"), HLL_PRECISION)
    sketches = (
        parse_events(raw_events)
        .filter(F.col("container_number").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy(
            "terminal",
            F.trunc(F.col("event_ts").cast("date"), "week").alias("week_start"),
        )
        .agg(F.count("*").alias("event_rows"), sketch.alias("sketch"))
    )
    sketches_path = reserve_next_version(spark, f"{output_dir}/container_sketches")
    sketches.write.parquet(sketches_path)

    cumulative = F.hll_union_agg("sketch").over(
        Window.partitionBy("terminal").orderBy("week_start")
    )
    return (
        spark.read.schema(sketches.schema)
        .parquet(sketches_path)
        .select(
            "terminal",
            "week_start",
            "event_rows",
            F.hll_sketch_estimate("sketch").alias("containers"),
            F.hll_sketch_estimate(cumulative).alias("containers_to_date"),
        )
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 declaration-to-arrival lag in minutes, by terminal and month.

    Each declaration with an arrival is counted once. The quantiles are merged from partial
    sketches, so no group needs to be sorted.
    """
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    texts = spark.read.schema(DECLARATION_TEXTS).parquet(
        f"{data_dir}/declaration_texts.parquet"
    )
    raw_events = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    declarations = (
        ledger.groupBy("reference_number")
        .agg(F.min_by("creation_date", F.struct(*WINDOW)).alias("creation_date"))
        .join(latest_containers(texts).drop("text_id", "text_time"), "reference_number")
        .filter(F.col("container_number") != "")
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "lag_minutes", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        with_first_arrival(declarations, parse_events(raw_events))
        .filter(F.col("lag_minutes").isNotNull())
        .groupBy("terminal", F.trunc("creation_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("shipments"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def approx_frequent_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter container numbers in each terminal's exports, such as placeholders.

    Returns every number with at least 0.2% of a terminal's rows, and none with less than 0.1%. Each
    task shuffles one sketch per terminal instead of one count per container.
    """
    raw_events = spark.read.schema(TERMINAL_EVENTS).parquet(
        f"{data_dir}/terminal_events.parquet"
    )

    # k = 1,000 is enough: at most that many numbers can each account for 0.1% of the rows.
    top_k = F.call_function(
        "approx_top_k", F.col("container"), F.lit(1_000), F.lit(FREQUENCY_COUNTERS)
    )
    return (
        raw_events.filter(F.col("container").isNotNull())
        .groupBy("terminal")
        .agg(top_k.alias("most_frequent"), F.count("*").alias("terminal_rows"))
        .select(
            "terminal",
            F.inline("most_frequent").alias("container_number", "estimated_rows"),
            "terminal_rows",
        )
        .filter(F.col("estimated_rows") >= FREQUENT_SHARE * F.col("terminal_rows"))
    )


def approx_ledger_membership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a split-block Bloom filter of the ledger keys and probe it for every `check` call.

    `maybe_cached` can have false positives but no false negatives. The filter is written to the
    `ledger_filter` table with one row per block, so it can be built and probed in parallel at any
    size. Each key hashes to one block and sets one bit in each of that block's words.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    ledger = spark.read.schema(LEDGER_ROWS).parquet(f"{data_dir}/ledger_rows.parquet")
    calls = spark.read.schema(LEDGER_CALLS).parquet(f"{data_dir}/ledger_calls.parquet")

    key_count = ledger.agg(F.approx_count_distinct(F.xxhash64(*LEDGER_KEY))).first()[0]
    block_count = max(math.ceil(key_count / KEYS_PER_BLOCK), 1)
    block_id, masks = _bloom_filter_position(block_count)
    blocks = (
        ledger.groupBy(block_id.alias("block"))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
        .withColumn("block_count", F.lit(block_count).cast("bigint"))
    )
    filter_path = reserve_next_version(spark, f"{output_dir}/ledger_filter")
    blocks.write.parquet(filter_path)

    checks = (
        calls.filter(F.col("call_type") == "check")
        .select("call_id", *LEDGER_KEY)
        .distinct()
    )
    return probe_ledger_filter(
        checks, spark.read.schema(blocks.schema).parquet(filter_path)
    )


def probe_ledger_filter(keys: DataFrame, blocks: DataFrame) -> DataFrame:
    """Probe the `blocks` of a saved `ledger_filter` for each ledger key and add `maybe_cached`."""
    first_block = blocks.select("block_count").first()
    block_id, masks = _bloom_filter_position(
        first_block.block_count if first_block else 1
    )
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    return keys.join(blocks, block_id == F.col("block"), "left").select(
        *keys.columns, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_cached")
    )


def _bloom_filter_position(block_count: int) -> tuple[Column, dict[str, Column]]:
    """Return a ledger key's block index and its bit mask for each word of that block."""
    key_hash = F.xxhash64(*LEDGER_KEY)
    one = F.lit(1).cast("bigint")
    masks = {
        f"word_{i}": F.call_function(
            "shiftleft", one, F.pmod(F.hash(key_hash, F.lit(i)), 64)
        )
        for i in range(WORDS_PER_BLOCK)
    }
    return F.pmod(key_hash, block_count), masks

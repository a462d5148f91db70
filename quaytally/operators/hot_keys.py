"""Skew-resistant window computations that stay parallel when one key holds most of the rows.

A window partitioned by a key sends all rows of that key to one task, which adaptive query execution
(AQE) cannot split. A hot key, such as the placeholder container or a frequently scraped reference,
would then create a straggler task that dominates the job's runtime.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaytally.folders import materialize

# Maximum number of salt buckets per group.
SALTS = 1024
# Row count above which a key is hot. Smaller keys fit in a single task without causing skew.
HOT_KEY_ROWS = 10_000


def split_hot_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (regular, hot) rows, where a hot key has more than `HOT_KEY_ROWS` rows.

    A plain window handles regular keys in one shuffle, so only hot keys need the extra shuffles of
    range partitioning. The hot keys are materialized so Spark can broadcast them if there are few.

    Keys must not be null. `df` is scanned three times, so checkpoint it first if it is expensive.
    """
    key_counts = df.groupBy(*keys).count()
    hot_keys = materialize(
        key_counts.filter(F.col("count") > HOT_KEY_ROWS).select(*keys)
    )
    return df.join(hot_keys, keys, "left_anti"), df.join(hot_keys, keys, "left_semi")


def with_previous_row(
    df: DataFrame, keys: list[str], order: list[str], carried: list[str]
) -> DataFrame:
    """Add `previous`: a struct of the `carried` columns lagged by one row within each key.

    `previous` is null for a key's first row. The rows are range-partitioned into evenly sized
    blocks, so a hot key spans many blocks even if all its rows share one timestamp. The last row of
    each block is copied into the next, so every row's predecessor is in its own block. Spark takes
    range boundaries from actual rows, so no intermediate block is empty.

    `order` must be unique within each key. The result does not depend on the partition boundaries,
    and a retried task sees the same boundaries because they are fixed with the shuffle.
    """
    # The lower 33 bits of the ID are the row's index in its partition. The sort is descending, so
    # index 0 is the last row.
    is_last_row = F.monotonically_increasing_id() % 2**33 == 0
    partition_id = F.spark_partition_id()
    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    return (
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order, ascending=False)
        .withColumns(
            {
                "own_block": partition_id,
                "lent_to": partition_id + is_last_row.cast("int"),
            }
        )
        .withColumn("block", F.explode(F.sequence("own_block", "lent_to")))
        .withColumn("previous", F.lag(F.struct(*carried)).over(block_window))
        .filter(F.col("block") == F.col("own_block"))
        .drop("own_block", "lent_to", "block")
    )


def with_group_min_and_size(
    df: DataFrame, keys: list[str], value_col: Column
) -> DataFrame:
    """Add each group's row count as `group_size` and its minimum `value_col` as `leader`.

    Uses a salted two-stage aggregation: rows are aggregated per salt bucket, the partial results
    are combined per group, and the totals are joined back on the keys and salt. Only non-empty
    buckets produce a row, so small groups are not replicated.

    `value_col` must be unique within each group, and keys must not be null. `df` is scanned twice,
    so checkpoint it first if it is expensive.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(value_col), SALTS))
    group_window = Window.partitionBy(*keys)
    group_stats = (
        salted.groupBy(*keys, "salt")
        .agg(F.count("*").alias("group_size"), F.min(value_col).alias("leader"))
        .withColumns(
            {
                "group_size": F.sum("group_size").over(group_window),
                "leader": F.min("leader").over(group_window),
            }
        )
    )
    return salted.join(group_stats, [*keys, "salt"]).drop("salt")


def with_prefix_sums(
    df: DataFrame,
    order: Sequence[str],
    amounts: dict[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum of each of `amounts` over the rows with the same `keys`.

    An amount of 1 gives a zero-based rank. The rows are range-partitioned evenly, so a hot key
    spans many ranges. Only one subtotal per key and range is needed to compute the range offsets,
    which are then added to the running sums within each range. Range boundaries are sampled, so
    the checkpoint keeps them consistent across both sides of the join and across task retries.

    `order` must be unique within each key, and keys must not be null.
    """
    partitioned = (
        df.repartitionByRange(*keys, *order)
        .withColumn("range_id", F.spark_partition_id())
        .checkpoint()
    )
    frame = (Window.unboundedPreceding, -1)
    preceding_ranges = Window.partitionBy(*keys).orderBy("range_id").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*keys, "range_id").orderBy(*order).rowsBetween(*frame)
    )
    range_offsets = (
        partitioned.groupBy(*keys, "range_id")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(preceding_ranges)) for name in amounts}
        )
    )
    prefix_sums = {
        name: F.col(name) + F.zeroifnull(F.sum(amount).over(preceding_rows))
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(range_offsets, [*keys, "range_id"])
        .withColumns(prefix_sums)
        .drop("range_id")
    )

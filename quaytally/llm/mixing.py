"""Weighted mixing of sources, interleaved so that the target proportions hold throughout training.

Each source's documents are randomly ordered and concatenated, over multiple epochs if the source is
upsampled, until they reach its target size. That stream is split into fixed-size blocks, which are
also randomly ordered. Slot i of the mixture is assigned to the source whose cumulative weight
interval contains the i-th van der Corput point, and a source's r-th slot holds its r-th block.
Because this is a low-discrepancy sequence, every contiguous range of the mixture is within a few
blocks of the targets, whereas random sampling would deviate by the square root of its length.

Sizes are measured in words. The text column is scanned once to count them and is never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytally.folders import (
    ensure_checkpoint_dir,
    reserve_next_version,
    create_scratch_dir,
)
from quaytally.llm import WORD_PATTERN
from quaytally.operators.hot_keys import with_prefix_sums

# Either a mapping from source name to weight, or weights assigned round-robin to sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]

DEFAULT_WEIGHTS = (5, 2, 1)
# Size threshold for broadcasting the sources table.
MAX_BROADCAST_BYTES = 8 * 2**20
# The range join of points to sources is binned on equal-width cells of the unit interval. It uses
# 2^12 cells, or more if needed to keep the average at about 64 sources per cell.
MIN_CELL_BITS = 12
SOURCES_PER_CELL = 64


class Mixture(NamedTuple):
    """How much of each document is sampled, and where it is placed in the mixture.

    documents  doc_id, source, size, source_size, target (per source), taken (including repeats),
               first_slot (null if the document is not sampled)
    spans      slot, position (in the slot's block), doc_id, source, size, epoch, first_word, words

    Slots define the block order; slot numbers are not contiguous.
    """

    documents: DataFrame
    spans: DataFrame


def mix_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources with round-robin weights 5, 2, 1 and return the words sampled per document.

    Writes the spans to `mix` in slot order. The result is computed from that output.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    spans_dir = reserve_next_version(
        spark, f"{output_dir or create_scratch_dir(spark)}/mix"
    )
    mixture = mix_sources(
        docs,
        DEFAULT_WEIGHTS,
        budget=budget,
        max_epochs=max_epochs,
        seed=seed,
        spans_dir=spans_dir,
    )
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 1024,
    seed: int = 0,
    spans_dir: str | None = None,
) -> Mixture:
    """Sample `docs` (doc_id, source, text) to `budget` times their size, allocated by weight.

    Each source contributes its target, rounded to whole words, and no document is used more than
    `max_epochs` times. The result depends only on the rows and the seed, not on partitioning. Spans
    are written in slot order to `spans_dir`, which must not exist yet, or to a scratch directory.

    A null source is treated as a separate source and sorts last. Sources missing from a weight
    mapping contribute nothing. Null and empty texts have size 0, and `doc_id` may be null. Rows are
    deduplicated on id, source and size. Extra columns are ignored, and empty input produces an
    empty mixture.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
        "bigint"
    )
    doc_sizes = (
        docs.select("doc_id", "source", word_count.alias("size"))
        .distinct()
        .checkpoint()
    )

    sources = (
        compute_source_targets(doc_sizes, weights, budget, max_epochs)
        .withColumn("quota", F.round("target").cast("bigint"))
        .checkpoint()
    )
    schedule = schedule_blocks(sources, block_size, seed)

    source_lookup = sources.withColumnRenamed("source", "name")
    table_bytes = F.sum(F.zeroifnull(F.octet_length("name")) + 64)
    # Above the threshold this falls back to a shuffle join, where AQE splits skewed sources.
    if source_lookup.agg(F.zeroifnull(table_bytes)).first()[0] <= MAX_BROADCAST_BYTES:
        source_lookup = F.broadcast(source_lookup)
    docs_with_sort_key = (
        doc_sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    )
    doc_offsets = with_prefix_sums(
        docs_with_sort_key,
        order=["draw", "doc_id", "size"],
        amounts={"start": F.col("size")},
        keys=["source_no"],
    )

    # Each document appears once per epoch in its source's stream, which is truncated at the quota.
    begin = F.col("epoch") * F.col("source_size") + F.col("start")
    end = F.least(begin + F.col("size"), "quota")
    overlapping_blocks = F.sequence(
        F.floor(begin / block_size), F.floor((end - 1) / block_size)
    )
    block_begin = F.col("block") * block_size
    span_begin = F.greatest(begin, block_begin)
    span_end = F.least(end, block_begin + block_size)
    spans = (
        doc_offsets.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .filter(begin < end)
        .withColumn("block", F.explode(overlapping_blocks))
        .withColumns(
            {
                "position": span_begin - block_begin,
                "first_word": span_begin - begin,
                "words": span_end - span_begin,
            }
        )
        .join(schedule, ["source_no", "block"])
        .select(
            "slot",
            "position",
            "doc_id",
            "source",
            "size",
            "epoch",
            "first_word",
            "words",
        )
    )
    spans_dir = spans_dir or f"{create_scratch_dir(spark)}/spans"
    spans.orderBy("slot", "position").write.parquet(spans_dir)
    saved_spans = spark.read.schema(spans.schema).parquet(spans_dir)

    doc_key = F.struct("doc_id", "source", "size").alias("identity")
    sampled_totals = saved_spans.groupBy(doc_key).agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
    )
    documents = (
        docs_with_sort_key.select(doc_key, "source_size", "target")
        .join(sampled_totals, "identity", "left")
        .fillna({"taken": 0})
        .select("identity.*", "source_size", "target", "taken", "first_slot")
    )
    return Mixture(documents, saved_spans)


def compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute `source_no`, `source_size` and `target` for each source.

    Uses water-filling: each target is a common level times the source's weight, capped at
    `max_epochs` times its size. Budget left over by capped sources is redistributed among the
    others until the level converges.

    Scales to any number of sources, such as one per website, since only one row per distinct weight
    is collected to the driver.
    """
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), x) for name, x in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0)).cast("double")
    else:
        weight_cycle = F.lit([float(x) for x in weights])
        weight = weight_cycle[F.col("source_no") % len(weights)]

    source_totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("is_unnamed", F.isnull("source"))
    )
    sources = (
        with_prefix_sums(
            source_totals, ["is_unnamed", "source"], {"source_no": F.lit(1)}
        )
        .withColumn("source_no", F.col("source_no").cast("int"))
        .withColumn("weight", F.greatest(weight, F.lit(0.0)))
        .checkpoint()
    )

    cap = max_epochs * F.col("source_size")
    level = 0.0
    while True:
        is_capped = level * F.col("weight") > cap
        tiers = (
            sources.groupBy("weight")
            .agg(
                F.sum("source_size").alias("words"),
                F.sum(F.when(is_capped, cap).otherwise(0)).alias("capped_words"),
                F.count_if(~is_capped).alias("open_sources"),
            )
            .collect()
        )
        remaining_budget = budget * sum(tier.words for tier in tiers) - sum(
            tier.capped_words for tier in tiers
        )
        uncapped_weight = math.fsum(tier.weight * tier.open_sources for tier in tiers)
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            break
        level = remaining_budget / uncapped_weight

    target = F.least(cap, level * F.col("weight"))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def schedule_blocks(sources: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Assign a `slot` to each `block` of `sources` (source_no, source_size, quota).

    The first 2^k van der Corput points are exactly the multiples of 2^-k. Each block adds 2^-k to
    its source's weight, so even the smallest source gets exactly one point per block. Slots whose
    points fall beyond the total weight are left unused.
    """
    spark = sources.sparkSession
    active_sources = sources.filter(F.col("quota") > 0).select(
        "source_no", "source_size", F.ceil(F.col("quota") / block_size).alias("blocks")
    )
    intervals = with_prefix_sums(
        active_sources, ["source_no"], {"low": F.col("blocks")}
    ).withColumn("high", F.col("low") + F.col("blocks") - 1)
    source_count, block_count = active_sources.agg(
        F.count("*"), F.sum("blocks")
    ).first()
    bits = max(1, ((block_count or 1) - 1).bit_length())
    cell_bits = max(MIN_CELL_BITS, (source_count // SOURCES_PER_CELL).bit_length())
    shift = max(0, bits - cell_bits)
    cells = intervals.withColumn(
        "cell",
        F.explode(F.sequence(F.shiftright("low", shift), F.shiftright("high", shift))),
    )

    # A slot's van der Corput point, in units of 2^-bits, is its bit-reversed index.
    point = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("bigint")
    slots = (
        spark.range(2**bits)
        .select(F.col("id").alias("slot"), point.alias("point"))
        .withColumn("cell", F.shiftright("point", shift))
        .join(cells, "cell")
        .filter(F.col("point").between(F.col("low"), F.col("high")))
        .select(
            "slot",
            "source_no",
            "source_size",
            (F.col("point") - F.col("low")).alias("block"),
        )
        .checkpoint()
    )
    # Randomize block order within each epoch, so that a source is exhausted before it repeats.
    blocks = slots.select(
        "source_no",
        "block",
        F.floor(F.col("block") * block_size / F.col("source_size")).alias("epoch"),
        F.xxhash64("source_no", "block", F.lit(seed)).alias("draw"),
    )
    rank = {"rank": F.lit(1)}
    ranked_slots = with_prefix_sums(
        slots.select("source_no", "slot"), ["slot"], rank, ["source_no"]
    )
    ranked_blocks = with_prefix_sums(
        blocks, ["epoch", "draw", "block"], rank, ["source_no"]
    )
    return ranked_slots.join(ranked_blocks, ["source_no", "rank"]).select(
        "slot", "source_no", "block"
    )


def repeat_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Apply a mixture to whole documents, emitting each row of `docs` once per time it is sampled.

    Copies are ordered by the position of their first span in the mixture. A source's quota
    truncates at most one copy, which is included in full if at least half of it was sampled and
    dropped otherwise. All columns are preserved. Input rows are deduplicated on id and source.
    """
    doc_key = F.struct("doc_id", "source").alias("identity")
    copies = (
        mixture.spans.groupBy(doc_key, "epoch")
        .agg(
            F.min(F.struct("slot", "position")).alias("place"),
            (2 * F.sum("words") >= F.max("size")).alias("is_taken"),
        )
        .filter(F.col("is_taken"))
    )
    return (
        docs.select(doc_key, F.struct("*").alias("document"))
        .dropDuplicates(["identity"])
        .join(copies, "identity")
        .orderBy("place")
        .select("document.*")
    )


def build_block_texts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return (slot, source, text) for each block of a mixture, with its words joined by spaces."""
    doc_key = F.struct("doc_id", "source", "size").alias("identity")
    span = F.struct("slot", "position", "first_word", "words")
    # Aggregate spans per document before the join, so that its words are shuffled only once.
    spans_by_doc = mixture.spans.groupBy(doc_key).agg(
        F.collect_list(span).alias("spans")
    )

    def with_span_text(span: Column) -> Column:
        words = F.slice(
            "words", (span["first_word"] + 1).cast("int"), span["words"].cast("int")
        )
        return span.withField("text", F.array_join(words, " "))

    sorted_spans = F.sort_array(F.collect_list(F.struct("position", "text")))
    return (
        docs.select("doc_id", "source", "text")
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .withColumn("size", F.array_size("words").cast("bigint"))
        .groupBy(doc_key)
        .agg(F.min("words").alias("words"))
        .join(spans_by_doc, "identity")
        .select("identity.source", F.inline(F.transform("spans", with_span_text)))
        .groupBy("slot", "source")
        .agg(F.array_join(sorted_spans["text"], " ").alias("text"))
    )

"""Process calls that add, remove or check a ledger key, computing their answers and row changes.

Each call is applied exactly once. Its answer is appended to the ledger store's `call_answers`
table, which is committed atomically with the changed rows, and call ids already in that table are
skipped. Reruns are therefore idempotent, even if other jobs have since modified the ledgers.

Within a run, calls are applied in call-time order. A call that arrives after a later call for the
same key has been applied takes effect on the current ledger state and is flagged `is_late`.
Recorded answers are never revised.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaytally.folders import ensure_checkpoint_dir, version_number
from quaytally.incremental import filter_new_rows
from quaytally.logs import keep_all
from quaytally.schemas import LEDGER_COLUMNS, LEDGER_KEY
from quaytally.stores import CALL, LedgerStore, build_window_filter, collect_windows

ANSWERS_TABLE = "call_answers"
# `applied_on` is the ledger version number at the start of the run that applied the call.
CALL_ANSWERS_SCHEMA = """
    call_id BIGINT, called_at TIMESTAMP_NTZ, call_type STRING, window_start DATE, window_end DATE,
    reference_number STRING, match_count BIGINT, scraped BOOLEAN, stored_by BIGINT, outcome STRING,
    is_late BOOLEAN, applied_on INT
"""
ANSWER_FIELDS = ["match_count", "scraped", "stored_by", "outcome"]
CALL_ORDER = ["called_at", "call_id"]


class AppliedCalls(NamedTuple):
    """Result of applying new calls. It takes effect only when `records` and `rows` are committed.

    `rows` holds the updated ledger rows, with the `call_id` of the add that inserted each, if any.
    """

    new_answers: DataFrame
    all_answers: DataFrame
    rows: DataFrame
    changed_keys: DataFrame
    records: list[str]


def apply_new_calls(
    ledgers: LedgerStore,
    calls: DataFrame,
    answer_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> AppliedCalls:
    """Apply the calls not yet processed, using `answer_fn` (`answer_calls` by default)."""
    ensure_checkpoint_dir(calls.sparkSession)
    prior_answers = ledgers.record(ANSWERS_TABLE, CALL_ANSWERS_SCHEMA)
    sort_key = F.struct(*CALL_ORDER)
    stored = ledgers.rows.drop("row_id")
    answer_fn = answer_fn or answer_calls
    if ANSWERS_TABLE in ledgers.records:
        add_order = F.when(
            F.col("outcome") == "added", F.struct("applied_on", *CALL_ORDER)
        )
        history = prior_answers.groupBy(*LEDGER_KEY).agg(
            F.max(sort_key).alias("last_call"),
            F.max(add_order)["call_id"].alias("last_add"),
        )
        new_calls = filter_new_rows(calls, prior_answers, "call_id")
        # The history for the new calls' windows is joined twice; checkpoint to aggregate it once.
        window_history = history.filter(
            build_window_filter(collect_windows(new_calls))
        ).checkpoint()
        answered_calls = (
            answer_fn(new_calls, _with_last_add_call_id(stored, window_history))
            .join(window_history, LEDGER_KEY, "left")
            .withColumn("is_late", (sort_key < F.col("last_call")).eqNullSafe(True))
        )
        # Rebalance so that AQE can split skewed keys in the join.
        stored = _with_last_add_call_id(stored, history.hint("rebalance"))
    else:
        stored = stored.withColumn("call_id", F.lit(None).cast("bigint"))
        answered_calls = answer_fn(calls, stored).withColumn("is_late", F.lit(False))
    applied_on = version_number(ledgers.version) if ledgers.version else 0
    answered_calls = answered_calls.withColumn(
        "applied_on", F.lit(applied_on)
    ).checkpoint()
    new_answers = answered_calls.select(*prior_answers.columns)

    # Checkpoint because every action on `rows` or `changed_keys` depends on this result.
    last_changes = (
        answered_calls.filter(F.col("outcome").isin("added", "removed"))
        .groupBy(*LEDGER_KEY)
        .agg(F.max(F.struct(*CALL_ORDER, "outcome", "declaration")).alias("last"))
        .checkpoint()
    )
    added_rows = last_changes.filter(F.col("last.outcome") == "added").select(
        *LEDGER_KEY,
        "last.declaration.*",
        F.lit(False).alias("scraped"),
        F.lit(CALL).alias("origin"),
        "last.call_id",
    )
    changed_keys = last_changes.select(*LEDGER_KEY)
    unchanged_rows = stored.join(changed_keys, LEDGER_KEY, "left_anti")
    rows = unchanged_rows.select(*LEDGER_COLUMNS, "origin", "call_id").unionByName(
        added_rows
    )

    records = []
    if not new_answers.isEmpty():
        records.append(ledgers.extend_record(ANSWERS_TABLE, new_answers, fold=keep_all))
    return AppliedCalls(
        new_answers, prior_answers.union(new_answers), rows, changed_keys, records
    )


def answer_calls(calls: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate the calls and add each one's `outcome` and the prior state of its key.

    `match_count` is the key's row count just before the call, `scraped` is the row's flag if there
    is exactly one row, and `stored_by` is the id of the add call that inserted it, if any.

    Calls are not replayed sequentially. A key holds its `stored` rows until the first remove, and
    otherwise the first add since the last remove. This effective change is a running maximum over
    the preceding calls, so it is computed within evenly sized range partitions first, and then
    across partitions. This spreads a hot key over many tasks.
    """
    call_type = F.col("call_type")
    order_cols = ["called_at", "call_id"]
    is_add = (call_type == "add") & F.col("declaration").isNotNull()
    is_remove = call_type == "remove"
    preceding = (Window.unboundedPreceding, -1)

    # The effective change has the highest running remove count. Ties prefer adds over removes,
    # and then the earliest call.
    range_window = Window.partitionBy(*LEDGER_KEY, "range_id").orderBy(*order_cols)
    change = F.struct(
        F.count_if(is_remove).over(range_window).alias("removes"),
        is_add.alias("is_add"),
        (-F.row_number().over(range_window)).alias("earliness"),
        "call_id",
    )
    partitioned_calls = (
        calls.distinct()
        .repartitionByRange(*LEDGER_KEY, *order_cols)
        .withColumn("range_id", F.spark_partition_id())
        .withColumn("change", F.when(is_add | is_remove, change))
        .withColumn(
            "decider_in_range",
            F.max("change").over(range_window.rowsBetween(*preceding)),
        )
        # Checkpoint so that both uses below see the same partition boundaries.
        .checkpoint()
    )

    def to_global_order(col_name: str) -> Column:
        removes = F.col(f"{col_name}.removes") + F.col("earlier_removes")
        return (
            F.col(col_name)
            .withField("removes", removes)
            .withField("earliness", -F.col("range_id"))
        )

    prior_ranges = (
        Window.partitionBy(*LEDGER_KEY).orderBy("range_id").rowsBetween(*preceding)
    )
    range_start_states = (
        partitioned_calls.groupBy(*LEDGER_KEY, "range_id")
        .agg(F.max("change").alias("last"))
        .withColumn(
            "earlier_removes", F.zeroifnull(F.sum("last.removes").over(prior_ranges))
        )
        .withColumn(
            "decider_before_range", F.max(to_global_order("last")).over(prior_ranges)
        )
        .join(_summarize_initial_state(stored, partitioned_calls), LEDGER_KEY, "left")
    )

    effective_change = F.greatest(
        F.col("decider_before_range"), to_global_order("decider_in_range")
    )
    is_original = F.col("original_rows").isNotNull() & (
        F.zeroifnull(effective_change["removes"]) == 0
    )
    added_by = F.when(effective_change["is_add"], effective_change["call_id"])
    stored_by = F.when(is_original, F.col("original_call")).otherwise(added_by)
    match_count = F.when(is_original, F.col("original_rows")).otherwise(
        added_by.isNotNull().cast("bigint")
    )
    is_present = F.col("match_count") > 0
    outcome = (
        F.when(
            call_type == "check", F.when(is_present, "cached").otherwise("not_cached")
        )
        .when(is_add, F.when(is_present, "refused").otherwise("added"))
        .when(is_remove, F.when(is_present, "removed").otherwise("not_found"))
        .otherwise("ignored")
    )
    scraped = F.when(F.col("match_count") == 1, is_original & F.col("original_flag"))
    return (
        partitioned_calls.join(range_start_states, [*LEDGER_KEY, "range_id"])
        .withColumns({"match_count": match_count, "stored_by": stored_by})
        .withColumns({"scraped": scraped, "outcome": outcome})
        .select(*calls.columns, *ANSWER_FIELDS)
    )


def answer_removes(calls: DataFrame, stored: DataFrame) -> DataFrame:
    """Like `answer_calls`, for remove-only input. Only the first remove per key can match."""
    calls = calls.distinct()
    sort_key = F.struct(*CALL_ORDER)
    first_calls = calls.groupBy(*LEDGER_KEY).agg(F.min(sort_key).alias("first"))
    # Rebalance the matches so that AQE can split hot keys in the join below.
    matches = first_calls.join(
        _summarize_initial_state(stored, calls), LEDGER_KEY
    ).hint("rebalance")
    is_match = sort_key.eqNullSafe(F.col("first"))
    return calls.join(matches, LEDGER_KEY, "left").select(
        *calls.columns,
        F.when(is_match, F.col("original_rows")).otherwise(0).alias("match_count"),
        F.when(is_match & (F.col("original_rows") == 1), F.col("original_flag")).alias(
            "scraped"
        ),
        F.when(is_match, F.col("original_call")).alias("stored_by"),
        F.when(is_match, "removed").otherwise("not_found").alias("outcome"),
    )


def _with_last_add_call_id(stored: DataFrame, history: DataFrame) -> DataFrame:
    """Add `call_id`: the id of the key's last add for rows inserted by a call, otherwise null."""
    added_by = F.when(F.col("origin") == CALL, F.col("last_add")).alias("call_id")
    return stored.join(history, LEDGER_KEY, "left").select(*stored.columns, added_by)


def _summarize_initial_state(stored: DataFrame, calls: DataFrame) -> DataFrame:
    """Aggregate each key's rows before the calls, reading only the windows the calls reference."""
    return (
        stored.filter(build_window_filter(collect_windows(calls)))
        .groupBy(*LEDGER_KEY)
        .agg(
            F.count("*").alias("original_rows"),
            F.bool_or("scraped").alias("original_flag"),
            F.max("call_id").alias("original_call"),
        )
    )

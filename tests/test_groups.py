"""Tests for connected components and the operators that handle skewed keys."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from quaytally.operators import duckdb_sql, groups
from quaytally.operators.hot_keys import with_group_min_and_size, with_previous_row
from tests.brute_force import (
    assert_rows_equal,
    find_connected_components,
    run_sql,
    table,
)
from tests.made_up import make_ledger_row, write_tables


def compute_expected_clusters(data_dir: str) -> list[dict]:
    consignee_references = {
        (row["consignee"], row["reference_number"])
        for row in table(data_dir, "ledger_rows")
    }
    declaration_counts = Counter(
        name for name, _ in consignee_references if name is not None
    )
    to_lowercase = str.maketrans(ascii_uppercase, ascii_lowercase)
    punctuation = re.compile(r"(?![a-z0-9])[\0-\x7f]")
    normalized = {
        name: punctuation.sub("", name.translate(to_lowercase))
        for name in declaration_counts
    }

    def is_fuzzy_match(shorter, longer):
        if shorter == longer or len(shorter) < 8 or len(longer) > len(shorter) + 1:
            return shorter == longer != ""
        first_diff = next(
            (i for i, character in enumerate(shorter) if character != longer[i]),
            len(shorter),
        )
        return (
            longer[first_diff + 1 :]
            == shorter[first_diff + (len(shorter) == len(longer)) :]
        )

    pairs = combinations(sorted(normalized, key=lambda name: len(normalized[name])), 2)
    components = find_connected_components(
        normalized,
        [(a, b) for a, b in pairs if is_fuzzy_match(normalized[a], normalized[b])],
    )
    return [
        {
            "consignee": name,
            "declarations": declaration_counts[name],
            "canonical_name": min(
                cluster, key=lambda member: (-declaration_counts[member], member)
            ),
            "spellings": len(cluster),
        }
        for name, cluster in components.items()
    ]


def test_consignee_clusters_match_pairwise_comparison(session_and_data):
    spark, data_dir = session_and_data
    expected = compute_expected_clusters(data_dir)
    assert_rows_equal(groups.consignee_clusters(spark, data_dir), expected)


def test_fuzzy_matching_has_no_false_positives_or_negatives(spread_spark, tmp_path):
    # Generate names from a small alphabet so that many are one or two edits apart.
    rng = random.Random(2)
    names = [
        "Name" + "".join(rng.choices("aAb.\xc9\xe9\N{SHIP}", k=rng.randrange(3, 9)))
        for _ in range(500)
    ]
    names += ["x" * 2000, "x" * 1000 + "y" + "x" * 1000, "", "...", "-"]
    rows = [make_ledger_row(f"R{i}", consignee=name) for i, name in enumerate(names)]
    data_dir = write_tables(tmp_path, ledger_rows=rows)
    expected = compute_expected_clusters(data_dir)
    assert_rows_equal(groups.consignee_clusters(spread_spark, data_dir), expected)


def test_consignment_groups_match_brute_force_components(session_and_data):
    spark, data_dir = session_and_data
    container_rows = run_sql(data_dir, duckdb_sql.EXTRACT_CONTAINER_NUMBERS)
    containers = {
        row["reference_number"]: row["container_number"] or "" for row in container_rows
    }
    ledger = table(data_dir, "ledger_rows")
    references_by_key = defaultdict(set)
    for row in ledger:
        reference, container = row["reference_number"], containers.get(
            row["reference_number"], ""
        )
        if row["waybill"]:
            references_by_key[row["waybill"]].add(reference)
        if re.fullmatch("[A-Z]{4}[0-9]{7}", container) and container != "TBAU0000000":
            references_by_key[container, row["window_start"], row["window_end"]].add(
                reference
            )
    edges = [
        pair
        for references in references_by_key.values()
        for pair in combinations(references, 2)
    ]
    expected = [
        {
            "reference_number": reference,
            "group_id": min(group),
            "group_size": len(group),
        }
        for reference, group in find_connected_components(
            (r["reference_number"] for r in ledger), edges
        ).items()
    ]
    assert_rows_equal(groups.consignment_groups(spark, data_dir), expected)


def test_connected_components_on_chain_star_and_sparse_graphs(spread_spark):
    rng = random.Random(4)
    edges = [(f"chain{n:05}", f"chain{n + 1:05}") for n in range(5000)]
    edges += [("hub", f"spoke{n}") for n in range(3000)]
    edges += [(f"a{rng.randrange(900)}", f"b{rng.randrange(900)}") for _ in range(900)]
    edges_df = spread_spark.createDataFrame(edges, "node STRING, neighbour STRING")

    actual = defaultdict(list)
    for row in groups.connected_components(edges_df).collect():
        actual[row.component].append(row.node)
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {id(group): group for group in components.values()}
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


def test_previous_row_crosses_partition_boundaries_of_hot_key(spread_spark):
    keys = ["a"] + ["hot"] * 900 + [None] * 5 + ["z"] * 2
    rows = [(key, i, i if i % 3 else None) for i, key in enumerate(keys)]
    df = spread_spark.createDataFrame(rows, "key STRING, at INT, value INT")
    actual = with_previous_row(df, ["key"], ["at"], ["value"]).orderBy("at").collect()
    assert [row.previous and tuple(row.previous) for row in actual] == [
        rows[i - 1][2:] if i and keys[i - 1] == key else None
        for i, key in enumerate(keys)
    ]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_previous_row_uses_two_shuffles_and_handles_tiny_partitions(
    spark, capsys, coalesce
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "100")
    df = session.range(40).withColumn("key", F.col("id") % 2)

    result_df = with_previous_row(df, ["key"], ["id"], ["id"])
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    gap_counts_df = result_df.groupBy(F.col("id") - F.col("previous.id")).count()
    assert dict(gap_counts_df.collect()) == {None: 2, 2: 38}


def test_group_min_and_size_are_aggregated_across_salts(spread_spark):
    df = spread_spark.range(9000).withColumn("key", F.greatest("id", F.lit(8997)))
    totals_df = (
        with_group_min_and_size(df, ["key"], F.col("id"))
        .groupBy("leader", "group_size")
        .count()
    )
    assert sorted(map(tuple, totals_df.collect())) == [
        (0, 8998, 8998),
        (8998, 1, 1),
        (8999, 1, 1),
    ]

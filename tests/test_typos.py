"""Test fuzzy matching of container numbers against an all-pairs comparison, on synthetic data."""

from itertools import product

from quaytally.operators.containers import container_typo_candidates
from quaytally.operators.duckdb_sql import CONTAINER_TYPO_CANDIDATES
from tests.brute_force import assert_rows_equal, run_sql
from tests.made_up import (
    NEXT_WEEK,
    make_declaration_text,
    make_ledger_row,
    make_terminal_event,
    write_tables,
)


def make_lookup_tables(
    declared: list[str], arrived: list[str | None]
) -> dict[str, list[dict]]:
    return {
        "ledger_rows": [make_ledger_row(f"R{n}") for n in range(len(declared))],
        "declaration_texts": [
            make_declaration_text(n, f"R{n}", f"Container No {x}")
            for n, x in enumerate(declared)
        ],
        "terminal_events": [make_terminal_event(number) for number in arrived],
    }


def test_detects_every_edit_kind_at_every_position(spread_spark, tmp_path):
    numbers = [
        "".join(x) for length in range(1, 9) for x in product("A1", repeat=length)
    ]
    base_number = "CSQU3054383"
    for i in range(len(base_number) + 1):
        prefix, suffix = base_number[:i], base_number[i:]
        numbers += [prefix + suffix[1:], f"{prefix}X{suffix}", f"{prefix}X{suffix[1:]}"]
        numbers += [
            prefix + suffix[:2][::-1] + suffix[2:],
            prefix + suffix[:3][::-1] + suffix[3:],
        ]
    # Lowercasing prevents exact matches, so each declared number is compared with every arrival.
    data_dir = write_tables(
        tmp_path, **make_lookup_tables([x.lower() for x in numbers], numbers)
    )

    expected = run_sql(data_dir, CONTAINER_TYPO_CANDIDATES)
    assert len({row["edit_kind"] for row in expected}) == 5
    assert_rows_equal(container_typo_candidates(spread_spark, data_dir), expected)


def test_duplicates_nulls_and_blank_numbers_add_no_candidates(spark, tmp_path):
    declared = ["AB1", "AB1", "", "**", "AB2", "A*3"]
    tables = make_lookup_tables(
        declared, arrived=["AB2", "AB2", "a-b1", "A3", "-", None]
    )
    tables["ledger_rows"] += [
        make_ledger_row("R0"),
        make_ledger_row("R0", window_end=None),
        make_ledger_row("N"),
    ]
    tables["declaration_texts"] += [make_declaration_text(9, "N", None)]
    tables["terminal_events"] += [
        make_terminal_event("AB4", **NEXT_WEEK),
        make_terminal_event("AB5", window_end=None),
        make_terminal_event("AB6", None),
    ]
    candidates_df = container_typo_candidates(spark, write_tables(tmp_path, **tables))
    assert sorted(row[2:] for row in candidates_df.collect()) == [
        ("A*3", "A3", "format"),
        ("AB1", "AB2", "replace"),
        ("AB1", "a-b1", "format"),
    ]
    assert (
        container_typo_candidates(spark, write_tables(tmp_path / "empty")).collect()
        == []
    )


def test_arrived_number_expands_to_four_join_rows(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path, **make_lookup_tables(["CSQU3054384"], ["CSQU3054383"])
    )
    dataframe_cls = type(spark.range(0))
    right_dfs = []
    original_join = dataframe_cls.join
    monkeypatch.setattr(
        dataframe_cls,
        "join",
        lambda *args: right_dfs.append(args[1]) or original_join(*args),
    )

    assert container_typo_candidates(spark, data_dir).count() == 1
    assert right_dfs[-1].count() == 4

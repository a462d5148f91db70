"""Tests for the ledger jobs: results, output files, interrupted writes and reruns."""

import random
from datetime import date
from operator import itemgetter
from pathlib import Path

import pytest

from quaytally.operators.ledger_checks import ledger_lookups
from quaytally.plans import ledgers, reports
from quaytally.schemas import DECLARATION_FIELDS
from quaytally.stores import read_current_ledger
from tests import brute_force, made_up
from tests.brute_force import (
    assert_rows_equal,
    get_ledger_key,
    read_latest_version,
    collect_rows,
    table,
)
from tests.made_up import (
    NEXT_WEEK,
    NOON,
    WEEK,
    make_ledger_call,
    make_ledger_row,
    write_tables,
)

HEADER = ",".join(["reference_number", *DECLARATION_FIELDS, "scraped"])


def read_ledger_rows(spark, data_dir, output_dir):
    return read_current_ledger(spark, data_dir, output_dir).drop("origin", "row_id")


def test_crawl_inserts_first_occurrences_and_reconciles_row_counts(
    session_and_data, output_dir
):
    spark, data_dir = session_and_data
    expected = brute_force.build_expected_ledger(
        data_dir, table(data_dir, "ledger_rows")
    )

    assert_rows_equal(
        ledgers.crawl_listing_to_ledger(spark, data_dir, output_dir), expected
    )
    assert_rows_equal(read_ledger_rows(spark, data_dir, output_dir), expected)
    added_count = sum(row["added"] for row in expected)
    skipped_df = read_latest_version(
        spark, f"{output_dir}/skipped_listing_rows"
    ).dropna(subset="reject_reason")
    assert (
        0 < added_count == len(brute_force.listing_rows(data_dir)) - skipped_df.count()
    )


def test_crawl_recovers_from_interrupted_write_and_is_idempotent(
    spark, awkward_dir, output_dir, stop_during_write
):
    with stop_during_write("ledger"):
        ledgers.crawl_listing_to_ledger(spark, awkward_dir, output_dir)
    assert_rows_equal(
        read_ledger_rows(spark, awkward_dir, output_dir),
        table(awkward_dir, "ledger_rows"),
    )

    first_run_rows = collect_rows(
        ledgers.crawl_listing_to_ledger(spark, awkward_dir, output_dir)
    )
    rerun_df = ledgers.crawl_listing_to_ledger(spark, awkward_dir, output_dir)
    assert_rows_equal(rerun_df, [{**row, "added": False} for row in first_run_rows])


def test_backfill_persists_rows_and_is_idempotent(spark, awkward_dir, output_dir):
    existing_rows = {
        get_ledger_key(row): row for row in table(awkward_dir, "ledger_rows")
    }
    added_rows = collect_rows(ledgers.backfill_ledger(spark, awkward_dir, output_dir))
    assert ledgers.backfill_ledger(spark, awkward_dir, output_dir).isEmpty()
    assert_rows_equal(
        read_ledger_rows(spark, awkward_dir, output_dir),
        [*existing_rows.values(), *added_rows],
    )


def test_replay_matches_applying_calls_sequentially(session_and_data, output_dir):
    spark, data_dir = session_and_data
    ledger = {
        get_ledger_key(row): {**row, "call_id": None}
        for row in table(data_dir, "ledger_rows")
    }
    calls = {call["call_id"]: call for call in table(data_dir, "ledger_calls")}
    rejected_adds = []
    for call in sorted(calls.values(), key=itemgetter("called_at", "call_id")):
        if call["call_type"] == "remove":
            ledger.pop(get_ledger_key(call), None)
        elif call["call_type"] == "add" and call["declaration"]:
            if get_ledger_key(call) in ledger:
                rejected_adds.append(call)
            else:
                ledger[get_ledger_key(call)] = {
                    **call,
                    **call["declaration"],
                    "scraped": False,
                }

    assert_rows_equal(
        ledgers.replay_ledger_calls(spark, data_dir, output_dir), ledger.values()
    )
    assert_rows_equal(read_ledger_rows(spark, data_dir, output_dir), ledger.values())
    assert_rows_equal(
        read_latest_version(spark, f"{output_dir}/refused_adds"), rejected_adds
    )


def test_call_answers_match_applying_calls_sequentially(session_and_data, output_dir):
    spark, data_dir = session_and_data
    answers, ledger = brute_force.apply_calls(
        table(data_dir, "ledger_rows"), table(data_dir, "ledger_calls")
    )
    assert len({answer["outcome"] for answer in answers}) == 7

    assert_rows_equal(ledgers.answer_ledger_calls(spark, data_dir, output_dir), answers)
    stored_answers = [
        {**answer, "is_late": False, "applied_on": 0} for answer in answers
    ]
    assert_rows_equal(
        read_latest_version(spark, f"{output_dir}/call_answers"), stored_answers
    )
    assert_rows_equal(read_ledger_rows(spark, data_dir, output_dir), ledger)


def test_calls_for_one_key_can_span_multiple_tasks(spread_spark, tmp_path):
    call_types_by_phase = [
        ["check"],
        ["add"],
        ["add", "remove", "check"],
        ["remove"],
        ["add"],
        ["check"],
    ]
    rng = random.Random(8)
    calls = [
        make_ledger_call(n, rng.choice(call_types_by_phase[n // 200]), "R1")
        for n in range(1200)
    ]
    rows = [make_ledger_row("R1", scraped=True)] * 2
    data_dir = write_tables(
        tmp_path, ledger_rows=rows, ledger_calls=rng.sample(calls, 1200)
    )
    answers, _ = brute_force.apply_calls(rows, calls)
    assert_rows_equal(ledgers.answer_ledger_calls(spread_spark, data_dir), answers)


@pytest.mark.parametrize(
    "job, references",
    [
        (ledgers.crawl_listing_to_ledger, {"R1", "R2", "PAGE"}),
        (ledgers.backfill_ledger, {"R1", "R2", "CELLS"}),
        (ledgers.delete_references, {"R2"}),
        (ledgers.replay_ledger_calls, {"R2", "CALL"}),
        (ledgers.process_ledger_documents, {"R2"}),
        (reports.mark_scraped, {"R1", "R2"}),
    ],
)
def test_only_changed_window_partitions_are_rewritten(
    spark, tmp_path, output_dir, job, references
):
    rows = [
        make_ledger_row("R1"),
        make_ledger_row("R2"),
        make_ledger_row("OTHER", **NEXT_WEEK),
    ]
    ledgers.delete_references(
        spark, write_tables(tmp_path / "start", ledger_rows=rows), output_dir
    )

    html = made_up.make_listing_page(
        "<tr><td>" + "<td>".join(made_up.listing_cells("PAGE"))
    )
    data_dir = write_tables(
        tmp_path / "news",
        **made_up.make_single_crawl_tables(),
        listing_pages=[
            dict(page_id=1, crawl_id=1, page_offset=0, captured_at=NOON, html=html)
        ],
        listing_cells=made_up.make_cell_rows(made_up.listing_cells("CELLS")),
        ledger_calls=[
            make_ledger_call(1, "remove", "R1"),
            make_ledger_call(2, "add", "CALL"),
            make_ledger_call(3, "remove", "UNKNOWN", **NEXT_WEEK),
        ],
        detail_reads=[
            made_up.make_detail_read(1, "R2"),
            made_up.make_detail_read(2, "OTHER", release_cells=[]),
        ],
    )
    job(spark, data_dir, output_dir)
    written_partitions = Path(output_dir, "ledger/version=00000002").glob(
        "window_start=*"
    )
    assert [folder.name for folder in written_partitions] == ["window_start=2024-03-04"]
    ledger = read_ledger_rows(spark, data_dir, output_dir).collect()
    assert sorted(row.reference_number for row in ledger) == sorted(
        {*references, "OTHER"}
    )


def test_lookups_reflect_inserts_and_deletes(spark, tmp_path, output_dir):
    calls = [("remove", "OLD"), ("add", "NEW"), ("check", "OLD"), ("check", "NEW")]
    calls = [make_ledger_call(call_id, *call) for call_id, call in enumerate(calls)]
    data_dir = write_tables(
        tmp_path, ledger_rows=[make_ledger_row("OLD")], ledger_calls=calls
    )

    def get_cached_references():
        lookups = ledger_lookups(spark, data_dir, output_dir).collect()
        return [row.reference_number for row in lookups if row.cached]

    assert get_cached_references() == ["OLD"]
    ledgers.replay_ledger_calls(spark, data_dir, output_dir)
    assert get_cached_references() == ["NEW"]


def test_keys_are_validated_against_latest_visit_and_rejects_removed(
    session_and_data, output_dir
):
    spark, data_dir = session_and_data
    visits = [
        (r["captured_at"], 0, r["read_id"], r) for r in table(data_dir, "detail_reads")
    ]
    visits += [
        (p["captured_at"], 1, p["page_id"], p)
        for p in brute_force.detail_visits(data_dir)
    ]
    latest_visits = {
        v["reference_number"]: v for *_, v in sorted(visits, key=itemgetter(0, 1, 2))
    }
    required_fields = ["invoice_number", "container_type", "quantity"]
    expected = []
    for row in {
        get_ledger_key(row): row for row in table(data_dir, "ledger_rows")
    }.values():
        visit = latest_visits.get(row["reference_number"], {})
        reject_conditions = {
            "missing_page": not visit,
            "server_error": visit.get("server_error"),
            "already_scraped": row["scraped"],
            "no_release_table": visit.get("release_cells") is None,
            "missing_field": None in map(visit.get, required_fields),
        }
        row |= dict.fromkeys([*required_fields, "release_status", "needs_container"])
        row["reject_reason"] = next(
            (reason for reason, applies in reject_conditions.items() if applies), None
        )
        if not row["reject_reason"]:
            row |= {name: visit[name] for name in required_fields}
            row["quantity"] += " PK - PACKAGE" * (row["container_type"] == "LCL")
            is_released = bool(
                {"Released", "Transferred"} & set(visit["release_cells"])
            )
            is_approved = bool(
                {"Approved", "Auto-Inspected"} & set(visit["release_cells"])
            )
            row["release_status"] = (
                "Released" if is_released else "Approved" * is_approved or None
            )
            row["needs_container"] = row["container_type"] == "FCL" and not is_released
        expected.append(row)

    assert_rows_equal(
        ledgers.process_ledger_documents(spark, data_dir, output_dir), expected
    )
    rejected_rows = [row for row in expected if row["reject_reason"]]
    assert_rows_equal(
        read_latest_version(spark, f"{output_dir}/removed_keys"), rejected_rows
    )
    valid_rows = [row for row in expected if not row["reject_reason"]]
    assert_rows_equal(read_ledger_rows(spark, data_dir, output_dir), valid_rows)


@pytest.mark.parametrize(
    "job", [ledgers.delete_references, ledgers.process_ledger_documents]
)
def test_ledger_can_be_emptied_but_not_by_interrupted_write(
    spark, tmp_path, output_dir, stop_during_write, job
):
    rows = [make_ledger_row("R1"), make_ledger_row("R1")]
    call = {
        "call_id": 1,
        "called_at": NOON,
        "call_type": "remove",
        "reference_number": "R1",
    } | WEEK
    data_dir = write_tables(tmp_path, ledger_rows=rows, ledger_calls=[call])
    ledgers.backfill_ledger(spark, data_dir, output_dir)

    with stop_during_write("ledger"):
        job(spark, data_dir, output_dir)
    assert_rows_equal(read_ledger_rows(spark, data_dir, output_dir), rows[:1])
    job(spark, data_dir, output_dir)
    assert read_ledger_rows(spark, data_dir, output_dir).isEmpty()


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, output_dir):
    # Generate strings from characters that need special handling in CSV.
    rng = random.Random(5)
    alphabet = "a ,\"'\\\r\n\t#\0\xe9\N{BYTE ORDER MARK}\N{SHIP}"
    texts = [None, "", '""', "NULL", "null", "\\N", "007", "x" * 100_000]
    texts += [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 6))) for _ in range(3000)
    ]
    rows = [
        make_ledger_row(
            text,
            consignee=text,
            waybill=rng.choice(texts),
            status=rng.choice(texts[1:]),
        )
        for text in set(texts) - {None}
    ]
    rows.append(
        make_ledger_row(
            "R1", **NEXT_WEEK, consignee=None, creation_date=date(999, 1, 2)
        )
    )
    empty_window = {
        "window_id": 1,
        "window_start": date(2030, 1, 1),
        "window_end": date(2030, 1, 2),
    }
    data_dir = write_tables(
        tmp_path, ledger_rows=rows + rows[:9], run_windows=[empty_window]
    )

    assert_rows_equal(ledgers.ledger_csv_round_trip(spark, data_dir, output_dir), rows)
    (file,) = Path(output_dir).glob("ledger_export/*/window_start=2024-03-11/*/*.csv")
    assert file.read_text() == f'{HEADER}\nR1,AG,EX1,,"",1,007,0999-01-02,false\n'


def test_ledger_files_are_imported_from_window_folders(spark, tmp_path, output_dir):
    file = tmp_path / "documents/Mar 04 2024 - Mar 10 2024/cache/rows.csv"
    file.parent.mkdir(parents=True)
    file.write_text(f'{HEADER}\n001,AG,EX1,Acme Ltd.,"",1,007,2024-03-05,false\n')
    file.with_name("quay.csv").write_text("Container\n")
    documents_dir = str(tmp_path / "documents")
    assert_rows_equal(
        ledgers.import_ledger_files(spark, documents_dir, output_dir),
        [make_ledger_row("001")],
    )

    file.write_text(file.read_text().replace("consignee,waybill", "waybill,consignee"))
    with pytest.raises(Exception, match="CSV header does not conform"):
        ledgers.import_ledger_files(spark, documents_dir, output_dir)
    assert_rows_equal(
        read_ledger_rows(spark, documents_dir, output_dir), [make_ledger_row("001")]
    )


def test_import_accepts_lf_and_crlf_and_reports_unrecognized_files(
    spark, tmp_path, output_dir
):
    record = '001,AG,EX1,"a\r\nb\nc","",1,007,2024-03-05,false'
    files = {
        "Mar 04 2024 - Mar 10 2024/cache/rows.csv": f"{HEADER}\n{record}\n",
        "Mar 11 2024 - Mar 17 2024/cache/rows.csv": f"{HEADER}\r\n{record}\r\n",
        "backup/rows.csv": "not a ledger\n",
    }
    for name, text in files.items():
        (tmp_path / "documents" / name).parent.mkdir(parents=True)
        (tmp_path / "documents" / name).write_bytes(text.encode())

    imported_df = ledgers.import_ledger_files(
        spark, str(tmp_path / "documents"), output_dir
    )
    expected = [
        make_ledger_row("001", consignee="a\r\nb\nc", **window)
        for window in (WEEK, NEXT_WEEK)
    ]
    assert_rows_equal(imported_df, expected)
    (unrecognized_file,) = read_latest_version(
        spark, f"{output_dir}/stray_files"
    ).collect()
    assert unrecognized_file.path.endswith("backup/rows.csv")


def test_fetch_manifest_accepts_custom_url_prefix(spark, tmp_path):
    data_dir = write_tables(tmp_path, ledger_rows=[make_ledger_row("R 1")])
    manifest_df = ledgers.document_fetch_manifest(
        spark, data_dir, detail_url_prefix="portal?id="
    )
    assert [row.url for row in manifest_df.collect()] == ["portal?id=R 1"]

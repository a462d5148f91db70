"""Check that every job expressible in SQL exactly matches its DuckDB reference query."""

import pytest

from quaytally.operators import (
    bookings,
    containers,
    documents,
    ledger_checks,
    listings,
    terminals,
)
from quaytally.operators import duckdb_sql as operators_sql
from quaytally.plans import duckdb_sql as plans_sql
from quaytally.plans import exports, history, ledgers, reports
from quaytally.streaming import arrivals, ingest, releases
from quaytally.streaming import duckdb_sql as streaming_sql
from tests.brute_force import assert_rows_equal, run_sql

SQL_BY_JOB = {
    listings.validate_windows: operators_sql.VALIDATE_WINDOWS,
    listings.parse_declarations: operators_sql.PARSE_DECLARATIONS,
    listings.eligible_declarations: operators_sql.ELIGIBLE_DECLARATIONS,
    listings.crawl_cutoff: operators_sql.CRAWL_CUTOFF,
    listings.declaration_history: operators_sql.DECLARATION_HISTORY,
    listings.recrawl_changes: operators_sql.RECRAWL_CHANGES,
    ledger_checks.ledger_lookups: operators_sql.LEDGER_LOOKUPS,
    ledger_checks.consolidate_ledgers: operators_sql.CONSOLIDATE_LEDGERS,
    ledger_checks.ledger_audit: operators_sql.LEDGER_AUDIT,
    ledger_checks.ledger_drift: operators_sql.LEDGER_DRIFT,
    ledger_checks.declaration_volume_rollup: operators_sql.DECLARATION_VOLUME_ROLLUP,
    documents.crawl_and_scrape_direct: operators_sql.CRAWL_AND_SCRAPE_DIRECT,
    documents.classify_documents: operators_sql.CLASSIFY_DOCUMENTS,
    documents.release_milestones: operators_sql.RELEASE_MILESTONES,
    documents.release_time_curve: operators_sql.RELEASE_TIME_CURVE,
    documents.unreleased_backlog_daily: operators_sql.UNRELEASED_BACKLOG_DAILY,
    documents.reused_invoices: operators_sql.REUSED_INVOICES,
    documents.portal_outages: operators_sql.PORTAL_OUTAGES,
    terminals.parse_terminal_events: operators_sql.PARSE_TERMINAL_EVENTS,
    terminals.terminal_event_history: operators_sql.TERMINAL_EVENT_HISTORY,
    terminals.events_in_window: operators_sql.EVENTS_IN_WINDOW,
    terminals.container_visits: operators_sql.CONTAINER_VISITS,
    terminals.terminal_daily_arrivals: operators_sql.TERMINAL_DAILY_ARRIVALS,
    bookings.booking_outcomes: operators_sql.BOOKING_OUTCOMES,
    bookings.points_statement: operators_sql.POINTS_STATEMENT,
    bookings.peak_trucks_daily: operators_sql.PEAK_TRUCKS_DAILY,
    containers.customs_hold_days: operators_sql.CUSTOMS_HOLD_DAYS,
    containers.extract_container_numbers: operators_sql.EXTRACT_CONTAINER_NUMBERS,
    containers.declared_container_counts: operators_sql.DECLARED_CONTAINER_COUNTS,
    containers.container_number_checks: operators_sql.CONTAINER_NUMBER_CHECKS,
    containers.container_arrivals: operators_sql.CONTAINER_ARRIVALS,
    containers.arrivals_across_windows: operators_sql.ARRIVALS_ACROSS_WINDOWS,
    containers.undeclared_arrivals: operators_sql.UNDECLARED_ARRIVALS,
    containers.container_typo_candidates: operators_sql.CONTAINER_TYPO_CANDIDATES,
    containers.double_declared_containers: operators_sql.DOUBLE_DECLARED_CONTAINERS,
    ledgers.backfill_ledger: plans_sql.BACKFILL_LEDGER,
    ledgers.ledger_csv_round_trip: plans_sql.STORED_LEDGERS,
    ledgers.delete_references: plans_sql.DELETE_REFERENCES,
    ledgers.replay_ledger_calls: plans_sql.REPLAY_LEDGER_CALLS,
    ledgers.document_fetch_manifest: plans_sql.DOCUMENT_FETCH_MANIFEST,
    exports.export_fetch_manifest: plans_sql.EXPORT_FETCH_MANIFEST,
    reports.check_fcl_arrivals: plans_sql.CHECK_FCL_ARRIVALS,
    reports.explain_missing_arrivals: plans_sql.EXPLAIN_MISSING_ARRIVALS,
    reports.shipment_report: plans_sql.SHIPMENT_REPORT,
    reports.rejected_records: plans_sql.REJECTED_RECORDS,
    reports.mark_scraped: plans_sql.MARK_SCRAPED,
    reports.window_funnel: plans_sql.WINDOW_FUNNEL,
    reports.report_as_of: plans_sql.REPORT_AS_OF,
    reports.refresh_report_changes: plans_sql.REFRESH_REPORT_CHANGES,
    reports.top_waiting_consignees: plans_sql.TOP_WAITING_CONSIGNEES,
    history.shipment_timeline: plans_sql.SHIPMENT_TIMELINE,
    history.archive_expired_windows: plans_sql.ARCHIVE_COUNTS,
    ingest.stream_ledger_ingest: streaming_sql.INGESTED_LEDGERS,
    releases.stream_shipment_report: plans_sql.SHIPMENT_REPORT,
    releases.stream_release_status: streaming_sql.RELEASE_STATUSES,
    releases.stream_portal_error_rate: streaming_sql.PORTAL_ERROR_RATES,
    releases.stream_overdue_releases: streaming_sql.OVERDUE_RELEASES,
    arrivals.stream_arrival_matches: streaming_sql.ARRIVAL_MATCHES,
    arrivals.stream_hourly_arrivals: streaming_sql.HOURLY_ARRIVALS,
}


@pytest.fixture(scope="module")
def comparisons(side_by_side, spark, spread_spark, sample_dir, awkward_dir):
    setups = {"sample": (spark, sample_dir), "awkward": (spread_spark, awkward_dir)}

    def assert_matches_sql(job, tables):
        session, data_dir = setups[tables]
        expected_rows = run_sql(data_dir, SQL_BY_JOB[job])
        result_df = job(session, data_dir)
        assert result_df.columns == list(expected_rows[0])
        assert_rows_equal(result_df, expected_rows)

    return side_by_side(test_job_equals_its_statement, assert_matches_sql)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_equals_its_statement(request, comparisons, job, tables):
    comparisons[request.node.callspec.id].result()

"""DuckDB reference queries for the expected output of each stream after processing all input.

The live report has no query of its own because it must equal the shipment report.
"""

from quaytally.operators.duckdb_sql import (
    DECLARED_CONTAINERS,
    DISTINCT_ARRIVALS,
    FIELDS,
    KEY,
    SIGHTINGS,
    TYPED_EVENTS,
    USABLE_READS,
)

INGESTED_LEDGERS = f"""
SELECT DISTINCT {KEY}, {FIELDS}, scraped, NULL::BIGINT AS row_id FROM ledger_rows
UNION ALL
SELECT {KEY}, {FIELDS}, false, row_id
FROM ({SIGHTINGS}) JOIN crawls USING (crawl_id) JOIN run_windows USING (window_id)
ANTI JOIN ledger_rows USING ({KEY})
WHERE status = 'AG' AND window_end - window_start <= 7
    AND creation_date BETWEEN window_start AND window_end
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY row_id) = 1
"""

RELEASE_STATUSES = f"""
SELECT reference_number, release_status, status_at, first_released_at, last_attempt_at
FROM (SELECT reference_number, max(captured_at) AS last_attempt_at FROM detail_reads GROUP BY 1)
LEFT JOIN (
    SELECT reference_number, last(status ORDER BY captured_at, read_id) AS release_status,
        max(captured_at) AS status_at,
        min(captured_at) FILTER (status = 'Released') AS first_released_at
    FROM ({USABLE_READS}) GROUP BY reference_number
) USING (reference_number)
"""

OVERDUE_RELEASES = f"""
SELECT reference_number, min(captured_at) FILTER (container_type = 'FCL') AS first_seen_at,
    first_seen_at + INTERVAL 14 DAY AS due_at, max(captured_at) AS last_read_at
FROM ({USABLE_READS}) GROUP BY reference_number
HAVING count(*) FILTER (status = 'Released') = 0
    AND due_at <= (SELECT max(captured_at) FROM detail_reads)
"""

PORTAL_ERROR_RATES = """
SELECT date_trunc('hour', captured_at) - to_hours(hours_back) AS period_start,
    count(*) AS read_count, count(*) FILTER (server_error) AS failed_reads,
    failed_reads / read_count AS error_rate
FROM (SELECT DISTINCT read_id, captured_at, server_error FROM detail_reads), range(6) t(hours_back)
GROUP BY period_start
"""

HOURLY_ARRIVALS = f"""
SELECT terminal, date_trunc('hour', event_ts) AS hour_start,
    count(DISTINCT (container, event_ts)) AS arrivals, count(*) AS listed_rows
FROM ({TYPED_EVENTS}) WHERE is_arrival GROUP BY ALL
"""

ARRIVAL_MATCHES = f"""
SELECT text_id, reference_number, container_number, terminal, event_ts
FROM ({DECLARED_CONTAINERS}) JOIN ({DISTINCT_ARRIVALS}) USING (container_number)
WHERE container_number NOT IN ('', 'TBAU0000000')
    AND event_ts BETWEEN captured_at - INTERVAL 168 HOUR AND captured_at + INTERVAL 168 HOUR
"""

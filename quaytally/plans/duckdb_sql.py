"""DuckDB reference queries for the first-run output of the jobs in this package.

Jobs that parse HTML or CSV text have no query. They are tested against plain Python instead.
"""

from quaytally.operators.duckdb_sql import (
    CLASSIFY_DOCUMENTS,
    CONSOLIDATE_LEDGERS,
    CONTAINER_NUMBER_CHECKS,
    DECLARATION_HISTORY,
    DECLARED_CONTAINER_COUNTS,
    DECLARED_CONTAINERS,
    DISTINCT_ARRIVALS,
    ELIGIBLE_DECLARATIONS,
    EXTRACT_CONTAINER_NUMBERS,
    FIELDS,
    KEY,
    PARSE_DECLARATIONS,
    READ_STATUS,
    RELEASE_MILESTONES,
    TERMINAL_EVENT_HISTORY,
    TYPED_EVENTS,
    WINDOW,
)

STORED_LEDGERS = f"SELECT DISTINCT {KEY}, {FIELDS}, scraped FROM ledger_rows"

BACKFILL_LEDGER = f"""
SELECT {KEY}, {FIELDS}, false AS scraped, row_id, count(*) OVER (PARTITION BY {KEY}) - 1 AS refused
FROM ({ELIGIBLE_DECLARATIONS}) JOIN listing_cells USING (row_id)
ANTI JOIN ledger_rows USING ({KEY})
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY captured_at, row_id) = 1
"""

DELETE_REFERENCES = f"""
SELECT {KEY}, {FIELDS}, scraped FROM ledger_rows
ANTI JOIN (SELECT * FROM ledger_calls WHERE call_type = 'remove') USING ({KEY})
"""

REPLAY_LEDGER_CALLS = f"""
WITH calls AS (
    SELECT *, count(*) FILTER (call_type = 'remove')
        OVER (PARTITION BY {KEY} ORDER BY called_at DESC, call_id DESC) AS later_removes
    FROM ledger_calls
)
SELECT DISTINCT *, NULL::BIGINT AS call_id FROM ({DELETE_REFERENCES})
UNION ALL
SELECT {KEY}, declaration.*, false, call_id
FROM calls ANTI JOIN ({DELETE_REFERENCES}) USING ({KEY})
WHERE call_type = 'add' AND declaration IS NOT NULL AND later_removes = 0
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY called_at, call_id) = 1
"""

DOCUMENT_FETCH_MANIFEST = f"""
WITH unfinished AS (
    SELECT * FROM (
        SELECT reference_number, count(*) AS window_count FROM ({STORED_LEDGERS})
        WHERE NOT scraped GROUP BY reference_number
    )
    LEFT JOIN ({CLASSIFY_DOCUMENTS}) USING (reference_number)
    LEFT JOIN ({EXTRACT_CONTAINER_NUMBERS}) USING (reference_number)
)
SELECT reference_number, 'detail' AS kind,
    'https://customs.example/detail?ApplNo=' || reference_number AS url, window_count
FROM unfinished WHERE release_status IS DISTINCT FROM 'Released'
UNION ALL
SELECT reference_number, 'pdf', 'https://customs.example/pdf?aplid=' || reference_number,
    window_count
FROM unfinished WHERE needs_container AND coalesce(container_number, '') = ''
"""

EXPORT_FETCH_MANIFEST = f"""
WITH needed AS (
    SELECT DISTINCT branch, unnest(terminals) AS terminal, {WINDOW}
    FROM crawls JOIN run_windows USING (window_id) JOIN branches USING (branch)
    WHERE window_end - window_start BETWEEN 0 AND 7
), downloads AS (
    SELECT branch, terminal, {WINDOW}, downloaded_at FROM terminal_events
    UNION ALL
    SELECT branch, terminal, {WINDOW}, downloaded_at FROM export_files WHERE file_name LIKE '%.csv'
)
SELECT branch, terminal, {WINDOW}, if(max(downloaded_at) IS NULL, 'missing', 'premature') AS reason,
    max(downloaded_at) AS last_downloaded_at,
    'https://' || lower(terminal) || '.gate.example/transactions?facility=' || upper(terminal)
        AS url,
    strftime(window_start, '%-d/%-m/%Y') AS search_from,
    strftime(window_end, '%-d/%-m/%Y') AS search_to
FROM needed LEFT JOIN downloads USING (branch, terminal, {WINDOW})
WHERE terminal IS NOT NULL GROUP BY branch, terminal, {WINDOW}
HAVING max(downloaded_at) IS NULL OR max(downloaded_at)::DATE <= window_end
"""

SHIPMENT_OUTCOMES = f"""
SELECT * EXCLUDE (reject_reason),
    CASE WHEN read_id IS NULL THEN 'missing_page'
         WHEN reject_reason = 'server_error' THEN 'server_error'
         WHEN scraped THEN 'already_scraped'
         WHEN reject_reason IS NOT NULL THEN reject_reason
         WHEN NOT needs_container THEN 'reported_without_lookup'
         WHEN container_number IS NULL THEN 'no_container_number'
         WHEN arrivals IS NULL THEN 'container_not_found'
         ELSE 'reported_with_arrival' END AS outcome
FROM ({STORED_LEDGERS})
LEFT JOIN ({CLASSIFY_DOCUMENTS}) USING (reference_number)
LEFT JOIN ({EXTRACT_CONTAINER_NUMBERS}) USING (reference_number)
LEFT JOIN (
    SELECT {WINDOW}, container_number, count(*) AS arrivals, min(event_ts) AS first_arrival,
        max(event_ts) AS last_arrival, first(terminal ORDER BY event_ts, terminal) AS terminal
    FROM ({TYPED_EVENTS}) WHERE is_arrival GROUP BY {WINDOW}, container_number
) USING ({WINDOW}, container_number)
"""

SHIPMENT_REPORT = f"""
SELECT {KEY}, document_number, invoice_number,
    if(needs_container, container_number, NULL) AS container_number, container_type, quantity,
    creation_date::TIMESTAMP AS creation_date, status AS document_status, release_status,
    if(needs_container, first_arrival, NULL) AS checked_date
FROM ({SHIPMENT_OUTCOMES}) WHERE outcome LIKE 'reported%'
"""

CHECK_FCL_ARRIVALS = f"""
SELECT {KEY}, container_number, coalesce(arrivals, 0) AS arrivals, first_arrival, last_arrival,
    terminal, nullif(outcome, 'reported_with_arrival') AS reject_reason
FROM ({SHIPMENT_OUTCOMES}) WHERE needs_container AND NOT scraped
"""

EXPLAIN_MISSING_ARRIVALS = f"""
SELECT {KEY}, container_number,
    CASE WHEN 'ARRIVE' IN kinds THEN 'unreadable_arrival_time'
         WHEN event_ts >= creation_date + 14 THEN 'arrived_after_horizon'
         WHEN event_ts >= creation_date THEN 'arrived_in_other_window'
         WHEN list_has_any(kinds, ['CANCEL', 'NOSHOW']) THEN 'booking_fell_through'
         WHEN kinds IS NOT NULL THEN 'booked_not_arrived'
         WHEN event_ts < creation_date THEN 'arrived_before_declaration'
         WHEN event_rows > 0 THEN 'booked_in_other_window'
         WHEN verdict = 'valid' THEN 'unknown_to_terminals' ELSE 'invalid_number' END AS cause,
    event_ts AS arrived_at, arrived.terminal
FROM ({SHIPMENT_OUTCOMES}) JOIN ({CONTAINER_NUMBER_CHECKS}) USING (container_number)
LEFT JOIN (
    SELECT {WINDOW}, container AS container_number, list(point_event) AS kinds
    FROM terminal_events GROUP BY ALL
) USING ({WINDOW}, container_number)
LEFT JOIN ({DISTINCT_ARRIVALS}) arrived USING (container_number)
WHERE outcome = 'container_not_found'
QUALIFY row_number() OVER (
    PARTITION BY {KEY}
    ORDER BY if(event_ts >= creation_date, event_ts, NULL) NULLS LAST,
        if(event_ts >= creation_date, arrived.terminal, NULL), event_ts DESC, arrived.terminal DESC
) = 1
"""

WINDOW_FUNNEL = f"""
SELECT {WINDOW}, count(*) AS ledger_keys,
    count(*) FILTER (outcome = 'missing_page') AS missing_page,
    count(*) FILTER (outcome = 'server_error') AS server_error,
    count(*) FILTER (outcome = 'already_scraped') AS already_scraped,
    count(*) FILTER (outcome = 'no_release_table') AS no_release_table,
    count(*) FILTER (outcome = 'missing_field') AS missing_field,
    count(*) FILTER (outcome = 'no_container_number') AS no_container_number,
    count(*) FILTER (outcome = 'container_not_found') AS container_not_found,
    count(*) FILTER (outcome = 'reported_with_arrival') AS reported_with_arrival,
    count(*) FILTER (outcome = 'reported_without_lookup') AS reported_without_lookup,
    count(*) FILTER (outcome LIKE 'reported%') / count(*) AS reported_share
FROM ({SHIPMENT_OUTCOMES}) GROUP BY {WINDOW}
"""

TOP_WAITING_CONSIGNEES = f"""
SELECT {WINDOW},
    row_number() OVER (PARTITION BY {WINDOW} ORDER BY count(*) DESC, consignee) AS place,
    consignee, count(*) AS waiting, count(*) FILTER (arrivals > 0) AS at_terminal,
    try_cast(sum(number_of_containers) AS BIGINT) AS containers,
    min(creation_date) AS oldest_creation_date
FROM ({CHECK_FCL_ARRIVALS}) JOIN ({STORED_LEDGERS}) USING ({KEY})
WHERE consignee IS NOT NULL GROUP BY {WINDOW}, consignee QUALIFY place <= 10
"""

REJECTED_RECORDS = f"""
WITH places AS (
    SELECT row_id, min(place) AS best_place FROM (
        SELECT row_id, row_number() OVER (PARTITION BY {KEY} ORDER BY captured_at, row_id) AS place
        FROM ({ELIGIBLE_DECLARATIONS}) JOIN listing_cells USING (row_id)
    ) GROUP BY row_id
)
SELECT if(reject_reason IS NULL, 'eligibility', 'parse') AS stage, row_id,
    NULL::DATE AS window_start, NULL::DATE AS window_end, reference_number,
    CASE WHEN reject_reason IS NOT NULL THEN reject_reason WHEN status <> 'AG' THEN 'not_ag'
         WHEN best_place IS NULL THEN 'out_of_window' ELSE 'duplicate' END AS reject_reason
FROM ({PARSE_DECLARATIONS}) LEFT JOIN places USING (row_id) WHERE best_place IS DISTINCT FROM 1
UNION ALL
SELECT if(outcome LIKE '%container%', 'container', 'document'), NULL, {KEY}, outcome
FROM ({SHIPMENT_OUTCOMES}) WHERE outcome NOT LIKE 'reported%'
"""

MARK_SCRAPED = f"""
SELECT {KEY}, {FIELDS}, scraped OR outcome LIKE 'reported%' AS scraped,
    outcome LIKE 'reported%' AS newly_marked
FROM ({SHIPMENT_OUTCOMES})
"""

REPORT_AS_OF = f"""
WITH documents AS (
    SELECT *, {READ_STATUS} AS release_status,
        container_type = 'FCL' AND release_status IS DISTINCT FROM 'Released' AS is_traced
    FROM ledger_rows JOIN detail_reads USING (reference_number) WHERE captured_at < window_end + 4
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY captured_at DESC, read_id DESC) = 1
), containers AS (
    SELECT {KEY}, container_number
    FROM ledger_rows JOIN ({DECLARED_CONTAINERS}) USING (reference_number)
    WHERE captured_at < window_end + 4
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY captured_at DESC, text_id DESC) = 1
), arrivals AS (
    SELECT {WINDOW}, container_number, min(event_ts) AS first_arrival FROM ({TYPED_EVENTS})
    WHERE is_arrival AND downloaded_at < window_end + 4 GROUP BY ALL
)
SELECT {KEY}, document_number, invoice_number,
    if(is_traced, container_number, NULL) AS container_number, container_type,
    quantity || if(container_type = 'LCL', ' PK - PACKAGE', '') AS quantity,
    creation_date::TIMESTAMP AS creation_date, status AS document_status, release_status,
    if(is_traced, first_arrival, NULL) AS checked_date
FROM documents LEFT JOIN containers USING ({KEY})
LEFT JOIN arrivals USING ({WINDOW}, container_number)
WHERE NOT scraped AND NOT server_error AND release_cells IS NOT NULL
    AND invoice_number || container_type || quantity IS NOT NULL
    AND (NOT is_traced OR first_arrival IS NOT NULL)
"""

REFRESH_REPORT_CHANGES = f"""
WITH early_reads AS (SELECT * FROM detail_reads WHERE captured_at < '2024-03-20'),
early_texts AS (SELECT * FROM declaration_texts WHERE captured_at < '2024-03-20'),
early_events AS (SELECT * FROM terminal_events WHERE downloaded_at < '2024-03-20'),
old_report AS (
    WITH detail_reads AS (FROM early_reads), declaration_texts AS (FROM early_texts),
        terminal_events AS (FROM early_events)
    {SHIPMENT_REPORT}
), new_report AS ({SHIPMENT_REPORT})
SELECT *, 'insert' AS change_kind FROM new_report ANTI JOIN old_report USING ({KEY})
UNION ALL
SELECT *, 'delete' FROM old_report ANTI JOIN new_report USING ({KEY})
UNION ALL
SELECT *, 'update' FROM (FROM new_report EXCEPT FROM old_report) SEMI JOIN old_report USING ({KEY})
"""

SHIPMENT_TIMELINE = f"""
WITH declarations AS MATERIALIZED ({CONSOLIDATE_LEDGERS}), entries AS (
    SELECT reference_number, creation_date::TIMESTAMP AS happened_at, 1 AS source_no,
        0 AS version_no, status AS detail, NULL AS terminal, NULL AS container_number
    FROM declarations
    UNION ALL
    SELECT reference_number, valid_from, 2, version_no, status, NULL, NULL
    FROM ({DECLARATION_HISTORY})
    UNION ALL
    SELECT reference_number, unnest([approved_at, released_at]), 3, 0,
        unnest(['Approved', 'Released']), NULL, NULL
    FROM ({RELEASE_MILESTONES})
    UNION ALL
    SELECT reference_number, event_ts, 4, 0, point_event, terminal, container_number
    FROM (
        SELECT DISTINCT reference_number, unnest(containers) AS container_number
        FROM ({DECLARED_CONTAINER_COUNTS})
    )
    JOIN declarations USING (reference_number)
    JOIN ({TERMINAL_EVENT_HISTORY}) USING (container_number)
    WHERE container_number <> 'TBAU0000000'
        AND event_ts::DATE BETWEEN creation_date AND creation_date + 13
)
SELECT reference_number,
    row_number() OVER (
        PARTITION BY reference_number
        ORDER BY happened_at, source_no, version_no, detail, terminal, container_number
    ) AS step_no,
    happened_at, ['ledger', 'listing', 'customs', 'gate'][source_no] AS source, detail, terminal,
    container_number
FROM entries SEMI JOIN declarations USING (reference_number) WHERE happened_at IS NOT NULL
"""

ARCHIVE_COUNTS = f"""
WITH crawled AS (
    SELECT crawl_id, {WINDOW} FROM crawls JOIN run_windows USING (window_id)
    WHERE window_start IS NOT NULL AND window_end IS NOT NULL
), last_needed AS (
    FROM (SELECT {KEY} FROM ledger_rows UNION SELECT {KEY} FROM ledger_calls)
    QUALIFY row_number() OVER (
        PARTITION BY reference_number ORDER BY window_end DESC, window_start DESC) = 1
)
SELECT table_name, {WINDOW}, coalesce(window_end < '2024-02-01', false) AS archived,
    count(*) AS row_count
FROM (
    SELECT 'ledger_rows' AS table_name, {WINDOW} FROM ledger_rows
    UNION ALL SELECT 'ledger_calls', {WINDOW} FROM ledger_calls
    UNION ALL SELECT 'terminal_events', {WINDOW} FROM terminal_events
    UNION ALL SELECT 'export_files', {WINDOW} FROM export_files
    UNION ALL SELECT 'listing_cells', {WINDOW} FROM listing_cells NATURAL LEFT JOIN crawled
    UNION ALL SELECT 'listing_pages', {WINDOW} FROM listing_pages NATURAL LEFT JOIN crawled
    UNION ALL SELECT 'detail_reads', {WINDOW} FROM detail_reads NATURAL LEFT JOIN last_needed
    UNION ALL SELECT 'detail_pages', {WINDOW} FROM detail_pages NATURAL LEFT JOIN last_needed
    UNION ALL
    SELECT 'declaration_texts', {WINDOW} FROM declaration_texts NATURAL LEFT JOIN last_needed
)
GROUP BY table_name, {WINDOW}
"""

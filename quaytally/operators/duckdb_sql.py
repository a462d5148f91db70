"""What the jobs of this package return, stated in DuckDB's SQL over the input tables.

The statements take the most direct way, with plain windows and pairwise joins, and share no code
with the jobs. The tests compare the two.
"""

WINDOW = "window_start, window_end"
KEY = f"{WINDOW}, reference_number"
FIELDS = """status, document_declaration_type, consignee, waybill, number_of_containers,
    document_number, creation_date"""
SPACE = r"[\t-\r\x{85}\p{Z}]"
OUTER_SPACE = f"^{SPACE}+|{SPACE}+$"

VALIDATE_WINDOWS = f"""
SELECT window_id, {WINDOW},
    CASE WHEN window_start IS NULL OR window_end IS NULL THEN 'missing_bound'
         WHEN window_end - window_start > 7 THEN 'too_long' END AS reject_reason,
    if(reject_reason IS NULL, greatest(window_end - window_start + 1, 0), NULL) AS day_count,
    if(reject_reason IS NULL,
       strftime(window_start, '%b %d %Y - ') || strftime(window_end, '%b %d %Y'),
       NULL) AS folder_name,
    if(reject_reason IS NULL, strftime(window_start, '%-d/%-m/%Y'), NULL) AS search_from,
    if(reject_reason IS NULL, strftime(window_end, '%-d/%-m/%Y'), NULL) AS search_to
FROM run_windows
"""

VALID_WINDOWS = (
    f"SELECT DISTINCT {WINDOW} FROM run_windows WHERE window_end - window_start <= 7"
)

PARSE_DECLARATIONS = rf"""
SELECT row_id,
    regexp_replace(replace(cells[1], '-', ''), '{OUTER_SPACE}', '', 'g') AS reference_number,
    if(reason IS NULL, cells[2], NULL) AS status,
    if(reason IS NULL, cells[3], NULL) AS document_declaration_type,
    if(reason IS NULL, cells[4], NULL) AS consignee,
    if(reason IS NULL, cells[5], NULL) AS waybill,
    if(reason IS NULL, containers, NULL) AS number_of_containers,
    if(reason IS NULL, cells[7], NULL) AS document_number,
    if(reason IS NULL, created, NULL) AS creation_date,
    reason AS reject_reason
FROM (
    SELECT *,
        upper(regexp_replace(cells[8], '{SPACE}+', ' ', 'g')) AS time_text,
        regexp_replace(cells[6], '{OUTER_SPACE}', '', 'g') AS count_text,
        if(regexp_full_match(time_text, '\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d?:\d\d? [AP]M'),
           try_strptime(time_text, '%m/%d/%Y %I:%M:%S %p')::DATE, NULL) AS created,
        if(regexp_full_match(count_text, '[+-]?\d+(_\d+)*(\.0+)?'),
           try_cast(replace(split_part(count_text, '.', 1), '_', '') AS BIGINT),
           NULL) AS containers,
        CASE WHEN coalesce(list_count(cells[1:8]), 0) < 8 THEN 'short_row'
             WHEN created IS NULL THEN 'bad_creation_date'
             WHEN containers IS NULL THEN 'bad_container_count' END AS reason
    FROM listing_cells
)
"""

SIGHTINGS = f"""
SELECT parsed.*, crawl_id, seq, captured_at
FROM ({PARSE_DECLARATIONS}) parsed JOIN listing_cells USING (row_id)
WHERE reject_reason IS NULL
"""

ELIGIBLE_DECLARATIONS = f"""
SELECT {WINDOW}, row_id, reference_number, {FIELDS}
FROM ({SIGHTINGS}) JOIN ({VALID_WINDOWS}) ON creation_date BETWEEN window_start AND window_end
WHERE status = 'AG'
"""

CRAWL_CUTOFF = f"""
SELECT *, stop_seq IS NULL OR seq < stop_seq AS kept
FROM (
    SELECT row_id, crawl_id, {WINDOW}, seq, reference_number, creation_date,
        min(if(creation_date < window_start, seq, NULL)) OVER (PARTITION BY crawl_id) AS stop_seq
    FROM ({SIGHTINGS}) JOIN crawls USING (crawl_id) JOIN run_windows USING (window_id)
    WHERE status = 'AG' AND window_end - window_start <= 7
)
WHERE creation_date BETWEEN window_start AND window_end
"""

DECLARATION_HISTORY = f"""
WITH compared AS (
    SELECT *, row({FIELDS}) IS DISTINCT FROM lag(row({FIELDS})) OVER in_order AS is_change
    FROM ({SIGHTINGS})
    WINDOW in_order AS (PARTITION BY reference_number ORDER BY captured_at, row_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_change)
        OVER (PARTITION BY reference_number ORDER BY captured_at, row_id) AS version_no
    FROM compared
)
SELECT reference_number, version_no, {FIELDS}, min(captured_at) AS valid_from,
    lead(min(captured_at)) OVER (PARTITION BY reference_number ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered GROUP BY reference_number, version_no, {FIELDS}
"""

RECRAWL_CHANGES = f"""
WITH seen AS (
    SELECT crawl_id, branch, started_at, {WINDOW}, list(DISTINCT reference_number) AS now
    FROM ({CRAWL_CUTOFF}) JOIN crawls USING (crawl_id) WHERE kept GROUP BY ALL
), paired AS (
    SELECT *, lag(crawl_id) OVER reruns AS previous_crawl_id, lag(now) OVER reruns AS before
    FROM seen WINDOW reruns AS (PARTITION BY branch, {WINDOW} ORDER BY started_at, crawl_id)
)
SELECT crawl_id, previous_crawl_id, branch, {KEY},
    if(list_contains(now, reference_number), 'appeared', 'vanished') AS change_kind
FROM (SELECT *, unnest(list_concat(now, before)) AS reference_number FROM paired)
WHERE list_contains(now, reference_number) <> list_contains(before, reference_number)
"""

LEDGER_LOOKUPS = f"""
SELECT call_id, {KEY}, count(stored.scraped) AS match_count, count(stored.scraped) > 0 AS cached,
    if(count(stored.scraped) = 1, any_value(stored.scraped), NULL) AS scraped
FROM (SELECT DISTINCT call_id, {KEY} FROM ledger_calls WHERE call_type = 'check')
LEFT JOIN ledger_rows stored USING ({KEY})
GROUP BY call_id, {KEY}
"""

CONSOLIDATE_LEDGERS = f"""
SELECT reference_number, {WINDOW}, {FIELDS}, bool_or(scraped) OVER whole AS scraped,
    count(*) OVER whole AS window_count,
    count(DISTINCT row({FIELDS})) OVER whole > 1 AS conflicting
FROM (SELECT DISTINCT * FROM ledger_rows)
WINDOW whole AS (PARTITION BY reference_number)
QUALIFY row_number() OVER (PARTITION BY reference_number ORDER BY {WINDOW}) = 1
"""

LEDGER_AUDIT = f"""
SELECT * FROM (
    SELECT {KEY}, unnest([
        if(stored_rows > 1, 'repeated_key', NULL),
        if(regexp_matches(reference_number, '^$|-|{OUTER_SPACE}'), 'unclean_reference', NULL),
        if(status <> 'AG', 'not_ag', NULL),
        if(creation_date < window_start OR creation_date > window_end, 'out_of_window', NULL),
        if(window_end - window_start > 7, 'window_too_long', NULL),
        if(document_declaration_type || consignee || waybill || document_number IS NULL,
           'null_field', NULL)
    ]) AS rule_name, stored_rows
    FROM (SELECT *, count(*) AS stored_rows FROM ledger_rows GROUP BY ALL)
) WHERE rule_name IS NOT NULL
"""

_FIELD_NAMES = FIELDS.replace(",", " ").split()
LEDGER_DRIFT = f"""
SELECT * FROM (
    SELECT {KEY}, unnest({_FIELD_NAMES}) AS field_name,
        unnest([{", ".join(f"stored.{name}::TEXT" for name in _FIELD_NAMES)}]) AS stored_value,
        unnest([{", ".join(f"latest.{name}::TEXT" for name in _FIELD_NAMES)}]) AS current_value
    FROM (SELECT DISTINCT * FROM ledger_rows) stored
    JOIN (
        SELECT DISTINCT ON (reference_number) * FROM ({SIGHTINGS})
        ORDER BY captured_at DESC, row_id DESC
    ) latest USING (reference_number)
) WHERE stored_value IS DISTINCT FROM current_value
"""

DECLARATION_VOLUME_ROLLUP = f"""
SELECT 3 - grouping(month_start) - grouping(document_declaration_type) - grouping(consignee)
        AS depth,
    month_start, document_declaration_type, consignee, count(*) AS declarations,
    try_cast(sum(number_of_containers) AS BIGINT) AS containers,
    count(DISTINCT nullif(waybill, '')) AS waybills
FROM (
    SELECT *, date_trunc('month', creation_date)::DATE AS month_start FROM ({CONSOLIDATE_LEDGERS})
)
GROUP BY ROLLUP (month_start, document_declaration_type, consignee)
"""

READ_STATUS = """
CASE WHEN list_has_any(release_cells, ['Released', 'Transferred']) THEN 'Released'
     WHEN list_has_any(release_cells, ['Approved', 'Auto-Inspected']) THEN 'Approved' END
"""

LATEST_READS = """
SELECT * FROM detail_reads
QUALIFY row_number() OVER (
    PARTITION BY reference_number ORDER BY captured_at DESC, read_id DESC) = 1
"""

USABLE_READS = f"""
SELECT DISTINCT reference_number, read_id, captured_at, container_type, {READ_STATUS} AS status
FROM detail_reads WHERE NOT server_error AND release_cells IS NOT NULL
"""

CLASSIFY_DOCUMENTS = f"""
SELECT reference_number, read_id, reason AS reject_reason,
    if(reason IS NULL, invoice_number, NULL) AS invoice_number,
    if(reason IS NULL, container_type, NULL) AS container_type,
    if(reason IS NULL, quantity || if(container_type = 'LCL', ' PK - PACKAGE', ''), NULL)
        AS quantity,
    if(reason IS NULL, status, NULL) AS release_status,
    if(reason IS NULL, coalesce(status, 'Approved'), NULL) AS lenient_status,
    if(reason IS NULL, container_type = 'FCL' AND status IS DISTINCT FROM 'Released', NULL)
        AS needs_container
FROM (
    SELECT *, {READ_STATUS} AS status,
        CASE WHEN server_error THEN 'server_error'
             WHEN release_cells IS NULL THEN 'no_release_table'
             WHEN invoice_number || container_type || quantity IS NULL THEN 'missing_field'
        END AS reason
    FROM ({LATEST_READS})
)
"""

CRAWL_AND_SCRAPE_DIRECT = f"""
SELECT row_id, crawl_id, reference_number, reason AS reject_reason,
    if(reason IS NULL, invoice_number, NULL) AS invoice_number,
    if(reason IS NULL, container_type, NULL) AS container_type,
    if(reason IS NULL, quantity || if(container_type = 'LCL', ' PK - PACKAGE', ''), NULL)
        AS quantity,
    if(reason IS NULL, status, NULL) AS release_status,
    if(reason IS NULL, container_type = 'FCL' AND status IS NULL, NULL) AS needs_container
FROM (
    SELECT *,
        CASE WHEN list_has_any(release_cells, ['Released', 'Transferred']) THEN 'Released'
             WHEN list_contains(release_cells, 'Approved') THEN 'Approved' END AS status,
        CASE WHEN read_id IS NULL THEN 'missing_page'
             WHEN server_error THEN 'server_error'
             WHEN invoice_number || container_type || quantity IS NULL THEN 'missing_field'
             WHEN release_cells IS NULL THEN 'no_release_table' END AS reason
    FROM ({CRAWL_CUTOFF}) LEFT JOIN ({LATEST_READS}) USING (reference_number) WHERE kept
)
"""

RELEASE_MILESTONES = f"""
SELECT reference_number, count(*) AS read_count,
    min(captured_at) AS first_read_at, max(captured_at) AS last_read_at,
    min(captured_at) FILTER (status = 'Approved') AS approved_at,
    min(captured_at) FILTER (status = 'Released') AS released_at,
    count(*) FILTER (before <> now) AS status_changes,
    count(*) FILTER (before <> now AND before = 'Released') AS reversals
FROM (
    SELECT *, coalesce(status, 'none') AS now,
        lag(now) OVER (PARTITION BY reference_number ORDER BY captured_at, read_id) AS before
    FROM ({USABLE_READS})
)
GROUP BY reference_number
"""

RELEASE_TIME_CURVE = f"""
WITH ages AS (
    SELECT document_declaration_type, released_at,
        coalesce(released_at, last_read_at)::DATE - creation_date AS age_days,
        count(*) OVER (PARTITION BY document_declaration_type ORDER BY age_days DESC) AS at_risk
    FROM ({CONSOLIDATE_LEDGERS}) JOIN ({RELEASE_MILESTONES}) USING (reference_number)
    WHERE document_declaration_type IS NOT NULL AND age_days >= 0
)
SELECT document_declaration_type, age_days, at_risk, count(released_at) AS released,
    count(*) - count(released_at) AS censored,
    product(1 - count(released_at) / at_risk)
        OVER (PARTITION BY document_declaration_type ORDER BY age_days) AS unreleased_share
FROM ages GROUP BY document_declaration_type, age_days, at_risk
"""

UNRELEASED_BACKLOG_DAILY = f"""
WITH usable AS ({USABLE_READS}), calendar AS (
    SELECT unnest(generate_series(min(captured_at)::DATE, max(captured_at)::DATE, INTERVAL 1 DAY))
        ::DATE AS backlog_date
    FROM usable
), states AS (
    SELECT backlog_date, container_type, status IS DISTINCT FROM 'Released' AS waits
    FROM calendar JOIN usable ON captured_at::DATE <= backlog_date
    QUALIFY row_number() OVER (
        PARTITION BY backlog_date, reference_number ORDER BY captured_at DESC, read_id DESC) = 1
)
SELECT backlog_date, count(*) FILTER (NOT waits) AS released, count(*) FILTER (waits) AS unreleased,
    count(*) FILTER (waits AND container_type = 'FCL') AS unreleased_fcl
FROM states GROUP BY backlog_date
"""

REUSED_INVOICES = f"""
SELECT reference_number, invoice_number,
    translate(regexp_replace(invoice_number, '{OUTER_SPACE}', '', 'g'),
              'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS invoice_key,
    count(*) OVER (PARTITION BY invoice_key) AS declarations,
    min(reference_number) OVER (PARTITION BY invoice_key) AS first_reference
FROM ({CLASSIFY_DOCUMENTS}) WHERE invoice_key <> '' QUALIFY declarations > 1
"""

PORTAL_OUTAGES = f"""
WITH hours AS (
    SELECT date_trunc('hour', captured_at) AS hour_start, count(*) AS read_count,
        count(*) FILTER (server_error) AS failed_reads,
        count(*) FILTER (server_error AND read_id IN (SELECT read_id FROM ({LATEST_READS})))
            AS stranded
    FROM (SELECT DISTINCT read_id, captured_at, server_error FROM detail_reads) GROUP BY 1
)
SELECT min(hour_start) AS outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end,
    sum(read_count)::BIGINT AS read_count, sum(failed_reads)::BIGINT AS failed_reads,
    sum(stranded)::BIGINT AS stranded_references
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS outage
    FROM hours WHERE 2 * failed_reads >= read_count
)
GROUP BY outage
"""

TYPED_EVENTS = r"""
SELECT *, container AS container_number,
    if(regexp_full_match(event_date, '\d\d?-[A-Za-z]{3}-\d\d \d\d?:\d\d?'),
       try_strptime(
           regexp_replace(regexp_replace(event_date, '-([7-9]\d) ', '-19\1 '),
                          '-(\d\d) ', '-20\1 '),
           '%d-%b-%Y %H:%M'),
       NULL) AS event_ts,
    point_event IS NOT DISTINCT FROM 'ARRIVE' AND container IS NOT NULL AND event_ts IS NOT NULL
        AS is_arrival
FROM terminal_events
"""

PARSE_TERMINAL_EVENTS = f"""
SELECT export_id, terminal, container_number, point_event, event_date, event_ts, is_arrival
FROM ({TYPED_EVENTS})
"""

DISTINCT_ARRIVALS = f"""
SELECT DISTINCT terminal, container_number, event_ts FROM ({TYPED_EVENTS}) WHERE is_arrival
"""

TERMINAL_EVENT_HISTORY = f"""
SELECT terminal, container_number, point_event, event_ts, count(DISTINCT export_id) AS exports,
    max(in_export) AS occurrences, min(downloaded_at) AS first_downloaded_at,
    max(downloaded_at) AS last_downloaded_at
FROM (
    SELECT *, count(*) OVER (PARTITION BY terminal, container, point_event, event_ts, export_id)
        AS in_export
    FROM ({TYPED_EVENTS})
    WHERE container IS NOT NULL AND point_event IS NOT NULL AND event_ts IS NOT NULL
)
GROUP BY ALL
"""

EVENTS_IN_WINDOW = f"""
SELECT {WINDOW}, terminal, container_number, point_event, event_ts
FROM ({TERMINAL_EVENT_HISTORY})
JOIN ({VALID_WINDOWS}) ON event_ts::DATE BETWEEN window_start AND window_end
"""

CONTAINER_VISITS = f"""
WITH gaps AS (
    SELECT *, date_diff('minute',
        lag(event_ts) OVER (PARTITION BY terminal, container_number ORDER BY event_ts), event_ts)
        AS gap
    FROM ({TERMINAL_EVENT_HISTORY})
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 48 * 60)
        OVER (PARTITION BY terminal, container_number ORDER BY event_ts) AS visit_no
    FROM gaps
)
SELECT terminal, container_number, visit_no, min(event_ts) AS started_at, max(event_ts) AS ended_at,
    count(*) AS event_count, min(event_ts) FILTER (point_event = 'ARRIVE') AS arrived_at
FROM numbered GROUP BY ALL
"""

TERMINAL_DAILY_ARRIVALS = f"""
WITH arrived AS ({DISTINCT_ARRIVALS}), daily AS (
    SELECT terminal, event_ts::DATE AS arrival_date, count(*) AS arrivals,
        count(DISTINCT container_number) AS containers
    FROM arrived GROUP BY ALL
)
SELECT *,
    (SELECT count(DISTINCT container_number) FROM arrived
     WHERE arrived.terminal = daily.terminal
         AND event_ts::DATE BETWEEN arrival_date - 6 AND arrival_date) AS containers_7d,
    arrivals / sum(arrivals) OVER (PARTITION BY arrival_date) AS day_share
FROM daily
"""

BOOKED_EVENTS = f"""
SELECT * REPLACE (nullif(booking, '') AS booking),
    if(event_ts::DATE BETWEEN window_start - 60 AND window_end + 60, event_ts, NULL) AS moment,
    if(booking <> '', [booking], [container, point_event, event_date]) AS truck_key
FROM ({TYPED_EVENTS})
"""

BOOKING_OUTCOMES = f"""
SELECT terminal, date_trunc('week', coalesce(booked_at::DATE, listed_from))::DATE AS week_start,
    count(booking) AS bookings,
    count(booking) FILTER ('ARRIVE' IN kinds) AS arrived,
    count(booking) FILTER ('LATE' IN kinds) AS late,
    count(booking) FILTER ('AMEND' IN kinds) AS amended,
    count(booking) FILTER ('CANCEL' IN kinds) AS cancelled,
    count(booking) FILTER ('NOSHOW' IN kinds) AS no_shows,
    count(booking) FILTER (booked_at IS NULL) AS undated,
    count(*) FILTER (came_at <= left_at) AS timed_turns,
    avg(date_diff('minute', came_at, left_at)) FILTER (came_at <= left_at) AS mean_turn_minutes,
    count(*) FILTER (booking IS NULL) AS unbooked_events
FROM (
    SELECT terminal, booking, min(moment) AS booked_at, min(window_start) AS listed_from,
        list(point_event) AS kinds, min(moment) FILTER (point_event = 'ARRIVE') AS came_at,
        max(moment) FILTER (point_event = 'LEAVE') AS left_at
    FROM ({BOOKED_EVENTS}) GROUP BY terminal, booking, truck_key
)
GROUP BY terminal, week_start
"""

PEAK_TRUCKS_DAILY = f"""
WITH moves AS (FROM ({BOOKED_EVENTS}) WHERE point_event IN ('ARRIVE', 'LEAVE')),
stays AS MATERIALIZED (
    SELECT terminal AS place, min(moment) FILTER (point_event = 'ARRIVE') AS came_at,
        max(moment) FILTER (point_event = 'LEAVE') AS left_at,
        coalesce(came_at::DATE, left_at::DATE, min(window_start)) AS known_on,
        coalesce(came_at, left_at - INTERVAL 2 HOUR) AS entered,
        if(entered < left_at, left_at, entered + INTERVAL 2 HOUR) AS exited
    FROM moves GROUP BY terminal, truck_key
), days AS (
    SELECT terminal, moment::DATE AS gate_date FROM moves WHERE moment IS NOT NULL
    UNION
    SELECT place, known_on FROM stays
), instants AS (
    SELECT terminal, gate_date::TIMESTAMP AS instant FROM days
    UNION
    SELECT place, entered FROM stays WHERE entered IS NOT NULL
), peaks AS (
    SELECT terminal, instant::DATE AS gate_date, max(inside) AS most_inside
    FROM (
        SELECT terminal, instant, count(place) AS inside FROM instants
        LEFT JOIN stays ON place = terminal AND entered <= instant AND exited > instant GROUP BY ALL
    )
    GROUP BY ALL
), move_counts AS (
    SELECT terminal, moment::DATE AS gate_date, count(*) AS moves
    FROM (SELECT DISTINCT terminal, truck_key, point_event, moment FROM moves) GROUP BY ALL
)
SELECT terminal, gate_date,
    count(*) FILTER (entered < gate_date AND exited >= gate_date) AS overnight_trucks,
    greatest(most_inside, overnight_trucks) AS peak_trucks, coalesce(moves, 0) AS gate_moves,
    count(*) FILTER (known_on = gate_date AND (came_at IS NULL) <> (left_at IS NULL)) AS open_stays,
    count(*) FILTER (known_on = gate_date AND left_at <= came_at) AS bad_stays,
    count(*) FILTER (known_on = gate_date AND entered IS NULL) AS undated_stays
FROM days JOIN peaks USING (terminal, gate_date) LEFT JOIN move_counts USING (terminal, gate_date)
JOIN stays ON place = terminal
GROUP BY terminal, gate_date, most_inside, moves
"""

POINTS_STATEMENT = f"""
SELECT branch, terminal, date_trunc('month', coalesce(moment::DATE, listed_from))::DATE
        AS month_start,
    count(*) AS transactions, count(*) - count(moment) AS undated,
    count(*) - count(amount) AS unpriced, coalesce(sum(amount), 0)::DOUBLE AS points,
    coalesce(sum(amount) FILTER (point_event IN ('LATE', 'NOSHOW')), 0)::DOUBLE AS penalty_points,
    coalesce(sum(sum(amount)) OVER (PARTITION BY branch, terminal ORDER BY month_start), 0)::DOUBLE
        AS points_to_date
FROM (
    SELECT branch, terminal, point_event, try_cast(points AS DECIMAL(28, 9)) AS amount,
        min(moment) AS moment, min(window_start) AS listed_from
    FROM ({BOOKED_EVENTS})
    GROUP BY branch, terminal, booking, container, point_event, event_ts, amount,
        if(event_ts IS NULL, event_date, NULL),
        if(try_cast(points AS DECIMAL(28, 9)) IS NULL, points, NULL)
)
GROUP BY branch, terminal, month_start
"""

DECLARED_CONTAINERS = f"""
SELECT *, regexp_replace(string_split(line, ' ')[-1], '{OUTER_SPACE}', '', 'g') AS container_number
FROM (
    SELECT *, list_filter(
        string_split(replace(first_page_text, '- Container No(s) -', ''), chr(10)),
        lambda candidate: contains(candidate, 'Container No'))[1] AS line
    FROM declaration_texts
)
"""

EXTRACT_CONTAINER_NUMBERS = f"""
SELECT reference_number, text_id, container_number FROM ({DECLARED_CONTAINERS})
QUALIFY row_number() OVER (
    PARTITION BY reference_number ORDER BY captured_at DESC, text_id DESC) = 1
"""

DECLARED_CONTAINER_COUNTS = f"""
SELECT {KEY}, number_of_containers,
    list_sort(list_distinct(list_filter(
        regexp_extract_all(first_page_text, '[A-Za-z0-9]+'),
        lambda word: regexp_full_match(word, '[A-Z]{{4}}[0-9]{{7}}')))) AS containers,
    CASE sign(len(containers) - number_of_containers)
        WHEN 0 THEN 'equal' WHEN -1 THEN 'fewer' WHEN 1 THEN 'more' ELSE 'no_text' END AS verdict
FROM (SELECT DISTINCT * FROM ledger_rows)
LEFT JOIN (
    SELECT * FROM declaration_texts
    WHERE text_id IN (SELECT text_id FROM ({EXTRACT_CONTAINER_NUMBERS}))
) USING (reference_number)
"""

CONTAINER_NUMBER_CHECKS = f"""
WITH numbers AS (
    SELECT container_number, count(*) FILTER (side = 'event') AS event_rows,
        count(*) FILTER (side = 'text') AS declarations
    FROM (
        SELECT container AS container_number, 'event' AS side FROM terminal_events
        UNION ALL SELECT container_number, 'text' FROM ({EXTRACT_CONTAINER_NUMBERS})
    ) WHERE container_number IS NOT NULL GROUP BY container_number
), digits AS (
    SELECT container_number, (sum((1 << place) * if(code < 65, code - 48,
        list_filter(range(10, 39), lambda worth: worth % 11 <> 0)[code - 64])) % 11 % 10)::BIGINT
        AS expected_digit
    FROM (SELECT *, ascii(container_number[place + 1]) AS code FROM numbers, range(10) t(place))
    WHERE regexp_full_match(container_number, '[A-Z]{{4}}[0-9]{{7}}') GROUP BY container_number
)
SELECT *, CASE WHEN expected_digit IS NULL THEN 'bad_form'
               WHEN container_number[11] = expected_digit::TEXT THEN 'valid'
               ELSE 'bad_check_digit' END AS verdict
FROM numbers LEFT JOIN digits USING (container_number)
"""

CONTAINER_ARRIVALS = f"""
SELECT {WINDOW}, container_number, event_ts IS NOT NULL AS found, terminal, event_ts
FROM (
    SELECT DISTINCT {WINDOW}, container_number
    FROM ledger_rows JOIN ({EXTRACT_CONTAINER_NUMBERS}) USING (reference_number)
    WHERE container_number IS NOT NULL
)
LEFT JOIN (SELECT * FROM ({TYPED_EVENTS}) WHERE is_arrival) USING ({WINDOW}, container_number)
"""

ARRIVALS_ACROSS_WINDOWS = f"""
SELECT reference_number, creation_date, declared.container_number, event_ts AS arrived_at, terminal,
    date_diff('minute', creation_date::TIMESTAMP, event_ts) AS lag_minutes
FROM ({CONSOLIDATE_LEDGERS}) JOIN ({EXTRACT_CONTAINER_NUMBERS}) declared USING (reference_number)
LEFT JOIN ({DISTINCT_ARRIVALS}) arrived ON arrived.container_number = declared.container_number
    AND event_ts >= creation_date AND event_ts < creation_date + 14
WHERE declared.container_number <> ''
QUALIFY row_number() OVER (PARTITION BY reference_number ORDER BY event_ts, terminal) = 1
"""

CUSTOMS_HOLD_DAYS = f"""
SELECT reference_number, consignee, container_number, terminal, event_ts AS arrived_at,
    last_unreleased_at, last_unreleased_at::DATE - arrived_at::DATE AS held_days,
    greatest(held_days - 3, 0) AS chargeable_days
FROM ({CONSOLIDATE_LEDGERS}) JOIN ({EXTRACT_CONTAINER_NUMBERS}) USING (reference_number)
JOIN ({DISTINCT_ARRIVALS}) USING (container_number)
JOIN (
    SELECT reference_number, max(captured_at) AS last_unreleased_at
    FROM ({USABLE_READS}) JOIN ({RELEASE_MILESTONES}) USING (reference_number)
    WHERE container_type = 'FCL' AND (released_at IS NULL OR captured_at < released_at)
    GROUP BY reference_number
) USING (reference_number)
WHERE container_number NOT IN ('', 'TBAU0000000')
    AND event_ts >= creation_date AND event_ts < last_unreleased_at
QUALIFY row_number() OVER (PARTITION BY reference_number ORDER BY event_ts, terminal) = 1
"""

UNDECLARED_ARRIVALS = f"""
WITH declared AS (
    SELECT DISTINCT unnest(containers) AS number, creation_date
    FROM ({DECLARED_CONTAINER_COUNTS}) JOIN ledger_rows USING ({KEY})
)
SELECT terminal, container_number, event_ts, max(creation_date) AS last_declared
FROM ({DISTINCT_ARRIVALS})
LEFT JOIN declared ON number = container_number AND creation_date <= event_ts::DATE
GROUP BY terminal, container_number, event_ts
HAVING last_declared IS NULL OR event_ts::DATE - last_declared >= 14
"""

CONTAINER_TYPO_CANDIDATES = f"""
WITH missing AS (
    SELECT {WINDOW}, container_number,
        upper(regexp_replace(container_number, '[^A-Za-z0-9]', '', 'g')) AS typed
    FROM ({CONTAINER_ARRIVALS}) WHERE NOT found
), arrived AS (
    SELECT DISTINCT {WINDOW}, container AS candidate,
        upper(regexp_replace(container, '[^A-Za-z0-9]', '', 'g')) AS seen
    FROM ({TYPED_EVENTS}) WHERE is_arrival
)
SELECT {WINDOW}, container_number, candidate,
    CASE WHEN typed = seen THEN 'format'
         WHEN len(typed) < len(seen) THEN 'insert'
         WHEN len(typed) > len(seen) THEN 'delete'
         WHEN levenshtein(typed, seen) = 1 THEN 'replace' ELSE 'swap' END AS edit_kind
FROM missing JOIN arrived USING ({WINDOW})
WHERE typed <> '' AND seen <> '' AND damerau_levenshtein(typed, seen) <= 1
"""

DOUBLE_DECLARED_CONTAINERS = f"""
SELECT reference_number, container_number, creation_date,
    lag(reference_number) OVER claims AS previous_reference,
    creation_date - lag(creation_date) OVER claims AS days_apart
FROM ({CONSOLIDATE_LEDGERS})
JOIN ({CLASSIFY_DOCUMENTS}) USING (reference_number)
JOIN ({EXTRACT_CONTAINER_NUMBERS}) USING (reference_number)
WHERE container_type = 'FCL' AND regexp_full_match(container_number, '[A-Z]{{4}}[0-9]{{7}}')
WINDOW claims AS (PARTITION BY container_number ORDER BY creation_date, reference_number)
QUALIFY days_apart <= 7
"""

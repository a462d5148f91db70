"""Input table schemas and the key columns shared across jobs.

A window is an inclusive date range reconciled by one run. A ledger holds the accepted declarations
of one window. A slot is the composite key of a terminal export: branch, terminal and window. All
timestamps are in local time, without a time zone.
"""

WINDOW = ["window_start", "window_end"]
LEDGER_KEY = [*WINDOW, "reference_number"]
SLOT = ["branch", "terminal", *WINDOW]
DECLARATION_FIELDS = [
    "status",
    "document_declaration_type",
    "consignee",
    "waybill",
    "number_of_containers",
    "document_number",
    "creation_date",
]
LEDGER_COLUMNS = [*LEDGER_KEY, *DECLARATION_FIELDS, "scraped"]

# Windows requested by users. Only a few dozen rows, regardless of capture volume.
RUN_WINDOWS = "window_id BIGINT, window_start DATE, window_end DATE"

# The exporter's sites. Each has its own listing URL and uses a subset of the terminals.
BRANCHES = "branch STRING, listing_url STRING, terminals ARRAY<STRING>"

# One row per crawl of a branch's listing for a window. Crawls visit the newest declaration first.
CRAWLS = "crawl_id BIGINT, branch STRING, window_id BIGINT, started_at TIMESTAMP_NTZ"

# A branch captures its listing either as cell text extracted by the browser or as full HTML pages.
LISTING_CELLS = """
    row_id BIGINT, crawl_id BIGINT, seq BIGINT, captured_at TIMESTAMP_NTZ, cells ARRAY<STRING>
"""
LISTING_PAGES = """
    page_id BIGINT, crawl_id BIGINT, page_offset BIGINT, captured_at TIMESTAMP_NTZ, html STRING
"""

# Ledgers written by earlier runs. Rows with the same ledger key are exact duplicates.
LEDGER_ROWS = """
    reference_number STRING, window_start DATE, window_end DATE, status STRING,
    document_declaration_type STRING, consignee STRING, waybill STRING,
    number_of_containers BIGINT, document_number STRING, creation_date DATE, scraped BOOLEAN
"""

# Requests to add, remove or check a ledger key. Rows with the same call_id are exact duplicates.
LEDGER_CALLS = """
    call_id BIGINT, called_at TIMESTAMP_NTZ, call_type STRING, window_start DATE, window_end DATE,
    reference_number STRING,
    declaration STRUCT<
        status: STRING, document_declaration_type: STRING, consignee: STRING, waybill: STRING,
        number_of_containers: BIGINT, document_number: STRING, creation_date: DATE
    >
"""

# Visits to a declaration's detail page, captured as extracted fields or as full HTML. Rows with
# the same read_id are exact duplicates.
DETAIL_READS = """
    read_id BIGINT, reference_number STRING, captured_at TIMESTAMP_NTZ, server_error BOOLEAN,
    invoice_number STRING, container_type STRING, quantity STRING, release_cells ARRAY<STRING>
"""
DETAIL_PAGES = (
    "page_id BIGINT, reference_number STRING, captured_at TIMESTAMP_NTZ, html STRING"
)

# First-page text of a declaration's PDF, one row per download.
DECLARATION_TEXTS = """
    text_id BIGINT, reference_number STRING, captured_at TIMESTAMP_NTZ, first_page_text STRING
"""

# Records from previously ingested terminal exports, as raw strings.
TERMINAL_EVENTS = """
    export_id BIGINT, branch STRING, terminal STRING, window_start DATE, window_end DATE,
    downloaded_at TIMESTAMP_NTZ, container STRING, point_event STRING, event_date STRING,
    booking STRING, truck STRING, points STRING
"""

# Downloaded terminal exports awaiting ingestion, one complete file per row.
EXPORT_FILES = """
    export_id BIGINT, branch STRING, terminal STRING, window_start DATE, window_end DATE,
    downloaded_at TIMESTAMP_NTZ, file_name STRING, csv_text STRING
"""

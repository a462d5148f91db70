"""Portal constants and formats, and the Column expressions that parse them.

Nothing here depends on the session time zone or the system locale.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customs portal: listing status of an accepted declaration, error page text, container types,
# package unit of a shared container, and progress table cell values.
ACCEPTED_STATUS = "AG"
SERVER_ERROR_TEXT = (
    "The page cannot be displayed because an internal server error has occurred."
)
FULL_CONTAINER = "FCL"
SHARED_CONTAINER = "LCL"
PACKAGE_LABEL = " PK - PACKAGE"
RELEASED_CELLS = ("Released", "Transferred")
APPROVED_CELLS = ("Approved", "Auto-Inspected")

# Printed declaration: goods box caption, container number label and format, and the placeholder
# that clerks enter until a container is assigned.
GOODS_CAPTION = "- Container No(s) -"
CONTAINER_LABEL = "Container No"
CONTAINER_PATTERN = "[A-Z]{4}[0-9]{7}"
ANCHORED_CONTAINER_PATTERN = rf"\A{CONTAINER_PATTERN}\z"
PLACEHOLDER_CONTAINER = "TBAU0000000"

# Terminal portal: gate arrival event, event time format (e.g. `05-Mar-24 14:07`), pivot year for
# two-digit years, and search form date format.
ARRIVAL_EVENT = "ARRIVE"
EVENT_TIME_PATTERN = r"\A\d\d?+-\p{Alpha}{3}-\d\d \d\d?+:\d\d?+\z"
MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
FIRST_EVENT_YEAR = 1970
SEARCH_DATE_FORMAT = "d/M/yyyy"

# Users store each date window in a directory named like `Mar 03 2025 - Mar 10 2025`. It contains
# the ledger and one export per terminal, named after that terminal.
FOLDER_DATE_FORMAT = "MMM dd yyyy"
LEDGER_FILE_NAME = "rows.csv"

# ISO 6346: a character's value is its index in this string. Letters skip multiples of 11.
CHECK_DIGIT_ALPHABET = "0123456789A.BCDEFGHIJK.LMNOPQRSTU.VWXYZ"

# Characters with the Unicode White_Space property. Spark's built-in `trim` removes only spaces.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

RELEASED = "Released"
APPROVED = "Approved"


def release_status(
    cells: Column, approved_cells: Sequence[str] = APPROVED_CELLS
) -> Column:
    """Map the cells of a progress table to `Released`, `Approved` or null.

    Cells must match exactly, so `Not Released` is ignored.
    """
    is_released = F.arrays_overlap(cells, F.lit(list(RELEASED_CELLS)))
    is_approved = F.arrays_overlap(cells, F.lit(list(approved_cells)))
    return F.when(is_released, RELEASED).when(is_approved, APPROVED)


def declared_container(page_text: Column) -> Column:
    """Extract the last token of a declaration's first container line, or null if it has none.

    The token is not validated: a line with a trailing space yields an empty string.
    """
    without_caption = F.replace(page_text, F.lit(GOODS_CAPTION))
    container_line = F.regexp_substr(
        without_caption, F.lit(rf"{CONTAINER_LABEL}[^\n]*")
    )
    return F.btrim(F.substring_index(container_line, " ", -1), F.lit(WHITESPACE_CHARS))


def listed_containers(page_text: Column) -> Column:
    """Extract all distinct, well-formed container numbers from the text, in ascending order."""
    # Placing the lookbehind after the 11-character match halves the run time.
    standalone_pattern = F.lit(
        CONTAINER_PATTERN + "(?![A-Za-z0-9])(?<![A-Za-z0-9].{11})"
    )
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(page_text, standalone_pattern, 0))
    )


def check_digit(number: Column) -> Column:
    """Compute the expected ISO 6346 check digit of a container number, or null if malformed."""
    weighted_sum = sum(
        (F.instr(F.lit(CHECK_DIGIT_ALPHABET), F.substring(number, i + 1, 1)) - 1) * 2**i
        for i in range(10)
    )
    return F.when(
        number.rlike(ANCHORED_CONTAINER_PATTERN), weighted_sum % 11 % 10
    ).cast("bigint")


def event_time(text: Column) -> Column:
    """Parse a terminal event time, returning null unless the whole string is a valid timestamp.

    `to_timestamp` is avoided because it maps every two-digit year to this century and shifts times
    that fall in a daylight saving gap of the session time zone.
    """
    month_year_time = F.substring_index(text, "-", -2)
    two_digit_year = F.substring(month_year_time, 5, 2).try_cast("int")
    time_part = F.substring_index(text, " ", -1)
    timestamp = F.try_make_timestamp_ntz(
        FIRST_EVENT_YEAR + F.pmod(two_digit_year - FIRST_EVENT_YEAR, 100),
        F.find_in_set(F.lower(F.substring(month_year_time, 1, 3)), F.lit(MONTH_NAMES)),
        F.substring_index(text, "-", 1).try_cast("int"),
        F.substring_index(time_part, ":", 1).try_cast("int"),
        F.substring_index(text, ":", -1).try_cast("int"),
        F.lit(0),
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN), timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour. `date_trunc` would apply the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def parse_window_from_path(path: Column) -> dict[str, Column]:
    """Parse `window_start` and `window_end` from a path's window directory, or null if absent."""
    dir_pattern = r".*/(\w{3} \d\d \d{4}) - (\w{3} \d\d \d{4})/"
    decoded_path = F.replace(path, F.lit("%20"), F.lit(" "))
    return {
        "window_start": F.try_to_date(
            F.regexp_extract(decoded_path, dir_pattern, 1), FOLDER_DATE_FORMAT
        ),
        "window_end": F.try_to_date(
            F.regexp_extract(decoded_path, dir_pattern, 2), FOLDER_DATE_FORMAT
        ),
    }


def percent_decode(name: Column) -> Column:
    """Decode escapes like `%2F` in a file or directory name. Malformed names are left unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def normalize_name(name: Column) -> Column:
    """Lowercase ASCII letters and strip ASCII whitespace and punctuation. Non-ASCII is unchanged."""
    letters_and_digits = F.regexp_replace(name, r"[\p{ASCII}&&[^A-Za-z0-9]]+", "")
    # Fast path for the common all-ASCII case, where `lower` is equivalent and much faster.
    is_ascii = F.octet_length(name) == F.length(name)
    ascii_lowercased = F.translate(letters_and_digits, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(letters_and_digits)).otherwise(ascii_lowercased)

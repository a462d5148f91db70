"""Parse saved customs portal pages into rows, matching how a browser would parse them.

Spark's XPath functions require well-formed XML, but these pages omit `tbody` and end tags and are
sometimes truncated, even mid-character. Each page is therefore parsed once in Python, in Arrow
batches, and only the required cell texts and form values are returned to Spark.
"""

import re
from functools import partial
from html import unescape
from html.entities import html5
from xml.etree.ElementTree import Element, SubElement

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytally.functions.values import SERVER_ERROR_TEXT, WHITESPACE_CHARS
from quaytally.incremental import parse_incrementally
from quaytally.schemas import DETAIL_PAGES, LISTING_PAGES

# Portal page layout (1-based positions): the listing grid and its declaration rows, the
# customs progress table, and the inputs of the declaration form.
LISTING_GRID = "/html/body/form/table/tbody/tr[9]/td[2]/table/tbody/tr/td/div/table/tbody/tr/td/table/tbody"
FIRST_LISTING_ROW = 15
ROWS_PER_PAGE = 10
PROGRESS_TABLE = "/html/body/form/table/tbody/tr[8]/td[2]"
FORM_INPUTS = {
    "invoice_number": "txtInvNo",
    "container_type": "txtTotContType",
    "quantity": "txtPackages",
}


def extract_listing_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the declaration rows and their cell texts from every saved listing page.

    All rows in the declaration positions are returned, including pagination rows, and pages are
    not deduplicated. `seq` is the row's position in its crawl. If `output_dir` is set, only pages
    missing from `parsed_listing_pages` are parsed.
    """
    pages = spark.read.schema(LISTING_PAGES).parquet(
        f"{data_dir}/listing_pages.parquet"
    )
    return get_cached_listing_rows(pages, output_dir).select(
        "page_id", "crawl_id", "seq", "cells"
    )


def extract_detail_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the error flag, form values and progress table from every saved detail page.

    A missing input or table is null, while an empty one stays empty. Downstream jobs reject a
    document only in the null case. If `output_dir` is set, only pages missing from
    `parsed_detail_pages` are parsed.
    """
    pages = spark.read.schema(DETAIL_PAGES).parquet(f"{data_dir}/detail_pages.parquet")
    return get_cached_detail_visits(pages, output_dir).select(
        "page_id", "reference_number", "server_error", *FORM_INPUTS, "release_cells"
    )


def get_cached_listing_rows(pages: DataFrame, output_dir: str | None) -> DataFrame:
    """Return the `listing_rows` of the pages, caching parse results in `output_dir` if set."""
    if not output_dir:
        return listing_rows(pages)
    parse = partial(listing_rows, keep_rowless_pages=True)
    return parse_incrementally(
        pages, parse, f"{output_dir}/parsed_listing_pages"
    ).dropna(subset="seq")


def get_cached_detail_visits(pages: DataFrame, output_dir: str | None) -> DataFrame:
    """Return the `detail_visits` of the pages, caching parse results in `output_dir` if set."""
    if not output_dir:
        return detail_visits(pages)
    return parse_incrementally(
        pages, detail_visits, f"{output_dir}/parsed_detail_pages"
    )


def listing_rows(pages: DataFrame, keep_rowless_pages: bool = False) -> DataFrame:
    """Explode each page into declaration rows with their `cells` and their `seq` in the crawl.

    With `keep_rowless_pages`, a page without declaration rows yields one row with both set to null.
    """

    @F.arrow_udf("array<array<string>>")
    def read_grid(html: pa.Array) -> pa.Array:
        grids, steps = [], _parse_path_steps(LISTING_GRID)
        for page in html:
            document, _ = _parse_page(page.as_py() or "")
            rows: list[Element] = []
            # If several tables match the path, take each row position from the first that has it.
            for grid in _find_elements(document, steps):
                rows += grid.findall("tr")[FIRST_LISTING_ROW - 1 :][
                    len(rows) : ROWS_PER_PAGE
                ]
            grids.append(
                [
                    [_get_cell_text(cell) for cell in row if cell.tag in _CELLS]
                    for row in rows
                ]
            )
        return pa.array(grids, pa.list_(pa.list_(pa.string())))

    explode = F.posexplode_outer if keep_rowless_pages else F.posexplode
    return (
        _ensure_min_partitions(pages)
        .select(
            "*",
            explode(read_grid(F.make_valid_utf8("html"))).alias("position", "cells"),
        )
        .withColumn("seq", F.col("page_offset") + F.col("position"))
        .drop("html", "position")
    )


def detail_visits(pages: DataFrame) -> DataFrame:
    """Parse `html` into `server_error`, the three form values and `release_cells`, then drop it.

    Missing values are null. Error pages are detected in Spark and never parsed.
    """

    @F.arrow_udf("form ARRAY<STRING>, release_cells ARRAY<STRING>")
    def read_details(html: pa.Array) -> pa.Array:
        forms = []
        release_cells = []
        steps = _parse_path_steps(PROGRESS_TABLE)
        for page in html:
            document, raw_attributes = _parse_page(page.as_py() or "")
            values: dict[str | None, str] = {}
            for attributes in map(_parse_attributes, raw_attributes):
                values.setdefault(attributes.get("name"), attributes.get("value", ""))
            forms.append([values.get(name) for name in FORM_INPUTS.values()])
            tables = _find_elements(document, steps)[:1]
            cells = [
                _get_cell_text(cell)
                for table in tables
                for child in table
                for cell in child.iter("td")
            ]
            release_cells.append(cells if tables else None)
        columns = [
            pa.array(texts, pa.list_(pa.string())) for texts in (forms, release_cells)
        ]
        return pa.StructArray.from_arrays(columns, ["form", "release_cells"])

    is_error_page = F.coalesce(F.col("html").contains(SERVER_ERROR_TEXT), F.lit(False))
    valid_html = F.when(~F.col("server_error"), F.make_valid_utf8("html"))
    return (
        _ensure_min_partitions(pages)
        .withColumn("server_error", is_error_page)
        .withColumn("details", read_details(valid_html))
        .withColumns(
            {name: F.col("details.form")[i] for i, name in enumerate(FORM_INPUTS)}
        )
        .withColumn("release_cells", F.col("details.release_cells"))
        .drop("html", "details")
    )


def _ensure_min_partitions(pages: DataFrame) -> DataFrame:
    """Repartition only if there are fewer partitions than cores, so large inputs never shuffle.

    HTML compresses so well that a single input split can take many seconds to parse.
    """
    num_cores = pages.sparkSession.sparkContext.defaultParallelism
    return (
        pages.repartition(num_cores, "page_id")
        if pages.rdd.getNumPartitions() < num_cores
        else pages
    )


# Maps each table tag to the ancestors required between it and the enclosing table.
_TABLE_PARTS = {
    "thead": (),
    "tbody": (),
    "tfoot": (),
    "tr": ("tbody",),
    "td": ("tbody", "tr"),
    "th": ("tbody", "tr"),
}
_CELLS = {"td", "th"}
_BETWEEN_CELLS = {"table", "thead", "tbody", "tfoot", "tr"}
# Void elements. `p` is treated as one because any block element implicitly closes it.
_CHILDLESS = set(
    "area base col embed hr img input link meta p param source track wbr".split()
)
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)++"""
_MARKUP = re.compile(
    rf"""<
    (?:
        # Bare cells in a row, without the end tags that they imply. The last one stays open.
        (?:/td><|)(?:(?:/tr><|)(tr)><|)td>((?:[^<]*+</td><td>)*+)
      | (?:/td><(?=/tr>)|)
        (?=(script|style|title|textarea)[\s/>]|)  # inside these, nothing is a tag
        (/?[a-z][^\s/>]*+)({_TAG_BODY})?+>(?(3)(.*?)(?:</\3(?=[\s/>])[^>]*>?|\Z))
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | (?:[!?]|/(?!\Z))[^>]*>?
      | [a-z].*  # a tag that the end of the page cut off
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NEXT_CELL = re.compile("</[tT][dD]><[tT][dD]>")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|[A-Za-z0-9]+[;=]?)")
_WORD = re.compile(f"[^{WHITESPACE_CHARS}]+")


def _parse_page(html: str) -> tuple[Element, list[str]]:
    """Parse a page into an element tree, inserting implied tags as a browser would.

    Also returns the raw attribute strings of elements that may have a `name` attribute.
    Entities in text stay escaped until `_get_cell_text` decodes them.
    """
    document = Element("document")
    stack = [SubElement(SubElement(document, "html"), "body")]
    open_tables: list[int] = []
    raw_attributes: list[str] = []
    parts = iter(_MARKUP.split(html))
    next(parts)
    for new_row, cells, _, tag, attributes, raw_text, text in zip(*[parts] * 7):
        if cells is not None:
            if open_tables:
                row_depth = open_tables[-1] + 2
                del stack[row_depth if new_row else row_depth + 1 :]
                if len(stack) <= row_depth:
                    if len(stack) < row_depth:
                        stack.append(SubElement(stack[-1], "tbody"))
                    stack.append(SubElement(stack[-1], "tr"))
                row = stack[-1]
                if cells:
                    for cell_text in _NEXT_CELL.split(cells)[:-1]:
                        SubElement(row, "td").text = cell_text
                cell = SubElement(row, "td")
                cell.text = text
                stack.append(cell)
            continue
        tag = tag and tag.lower()
        # Browsers ignore attributes on end tags, and table tags outside a table.
        if attributes and "name" in attributes.lower() and tag[0] != "/":
            if open_tables or tag not in _TABLE_PARTS:
                raw_attributes.append(attributes)
        if raw_text is not None:
            if tag == "textarea":
                SubElement(stack[-1], tag).text = raw_text
        elif tag in _TABLE_PARTS:
            if open_tables:
                ancestors = _TABLE_PARTS[tag]
                child_depth = open_tables[-1] + 1
                for implied_tag in ancestors[len(stack) - child_depth :]:
                    stack.append(SubElement(stack[-1], implied_tag))
                del stack[child_depth + len(ancestors) :]
                stack.append(SubElement(stack[-1], tag))
        elif tag in ("br", "/br"):
            text = " " + text
        elif tag and tag[0] == "/":
            # An end tag cannot close an element outside the innermost table.
            for depth in range(
                len(stack) - 1, open_tables[-1] - 1 if open_tables else 0, -1
            ):
                if stack[depth].tag == tag[1:]:
                    del stack[open_tables.pop() if tag == "/table" else depth :]
                    break
        elif tag not in (None, "html", "head", "body"):
            if tag == "table":
                if stack[-1].tag in _BETWEEN_CELLS:
                    del stack[open_tables.pop() :]
                open_tables.append(len(stack))
            element = SubElement(stack[-1], tag)
            if tag not in _CHILDLESS and stack[-1].tag not in _BETWEEN_CELLS:
                stack.append(element)
        if text:
            text_node = stack[-1]
            if text_node.text or len(text_node):
                text_node = SubElement(text_node, "#text")
            text_node.text = text
    return document, raw_attributes


def _parse_path_steps(path: str) -> list[tuple[str, slice]]:
    """Split an XPath into (tag, slice) steps, where the slice selects among same-tag siblings."""
    steps = re.findall(r"/(\w+)(?:\[(\d+)\])?", path)
    return [
        (tag, slice(int(pos) - 1, int(pos)) if pos else slice(None))
        for tag, pos in steps
    ]


def _find_elements(document: Element, steps: list[tuple[str, slice]]) -> list[Element]:
    """Find elements by path. `iterfind` would scan the whole tree for positional predicates."""
    matches = [document]
    for tag, positions in steps:
        matches = [
            child for parent in matches for child in parent.findall(tag)[positions]
        ]
    return matches


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first duplicate and decoding only complete entities."""

    def decode_entity(entity: re.Match) -> str:
        return (
            unescape(entity[0])
            if entity[1][0] == "#" or entity[1] in html5
            else entity[0]
        )

    values = {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in reversed(
            _ATTRIBUTE.findall(source)
        )
    }
    if "&" not in source:
        return values
    return {name: _ENTITY.sub(decode_entity, value) for name, value in values.items()}


def _get_cell_text(cell: Element) -> str:
    if len(cell):
        text = "".join(map(unescape, cell.itertext()))
    elif "&" in (text := cell.text or ""):
        text = unescape(text)
    # The ASCII space is the only printable whitespace character.
    if not text.isprintable():
        return " ".join(_WORD.findall(text))
    return " ".join(text.split()) if " " in text else text

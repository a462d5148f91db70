"""Extract the first-page text of downloaded declaration PDFs.

Spark distributes the files across the cluster, and each is decoded in Python. The decoder supports
what a form generator writes: plain objects, Flate compression, and fonts that use Windows-1252 or
a ToUnicode CMap. Any other file is quarantined with a reject reason and does not fail the run.
"""

import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytally.folders import (
    ensure_checkpoint_dir,
    reserve_next_version,
    create_scratch_dir,
)
from quaytally.logs import append_to_shared_log
from quaytally.functions.values import SERVER_ERROR_TEXT, percent_decode
from quaytally.sources.folder_stream import is_listable, list_files, read_files

# Matches paths containing a file or directory that Spark's readers treat as hidden.
HIDDEN_PATH = r"(?:\A|/)(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(?:/|\z)"


def decode_pdf_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recursively decode every `<reference>.pdf`. Partial downloads have a different extension.

    A file's modification time is used as its download time. Reports and lookups that share the
    output directory read these texts together with the `declaration_texts` table.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    files = _read_pdf_files(spark, data_dir)
    # Browsers add a suffix to duplicate downloads, e.g. `XD24000012345 (1).pdf`.
    reference = F.regexp_extract("path", r"(?i)/([^/]*?)(?: \([0-9]+\))?\.pdf\z", 1)
    downloads = files.select(
        F.xxhash64("path").alias("text_id"),
        percent_decode(reference).alias("reference_number"),
        F.col("modificationTime").cast("timestamp_ntz").alias("captured_at"),
        "content",
    )
    return decode_pdfs(downloads, output_dir)


def decode_pdfs(downloads: DataFrame, output_dir: str) -> DataFrame:
    """Return the decodable downloads, with `content` replaced by `first_page_text`.

    Appends these rows to the `declaration_texts` log, and quarantines the remaining files in
    `unreadable_pdfs` with a reject reason.
    """
    spark = downloads.sparkSession
    ensure_checkpoint_dir(spark)

    @F.arrow_udf("string")
    def read_first_page(contents: pa.Array) -> pa.Array:
        texts = []
        for pdf in contents:
            try:
                texts.append(
                    _extract_first_page_text(pdf.as_py()) if pdf.is_valid else None
                )
            except (LookupError, OverflowError, TypeError, ValueError, zlib.error):
                texts.append(None)
        return pa.array(texts, pa.string())

    content = F.col("content")
    reject_reason = (
        F.when(F.contains(content, F.lit(SERVER_ERROR_TEXT.encode())), "server_error")
        .when(~F.contains(F.substring(content, 1, 1024), F.lit(b"%PDF-")), "not_a_pdf")
        .when(~F.contains(content, F.lit(b"%%EOF")), "cut_off")
    )
    valid_content = F.when(F.col("reject_reason").isNull(), content)
    decoded = (
        downloads.withColumn("reject_reason", reject_reason)
        .withColumn("first_page_text", read_first_page(valid_content))
        .drop("content")
        .checkpoint()
    )

    is_decoded = F.col("first_page_text").isNotNull()
    unreadable = decoded.filter(~is_decoded).fillna({"reject_reason": "undecodable"})
    unreadable_path = reserve_next_version(spark, f"{output_dir}/unreadable_pdfs")
    unreadable.drop("first_page_text").write.parquet(unreadable_path)
    texts = decoded.filter(is_decoded).drop("reject_reason")
    append_to_shared_log(
        texts, f"{output_dir}/declaration_texts", fold=lambda rows: rows.distinct()
    )
    return texts


def _read_pdf_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read the PDFs in a directory, skipping hidden and empty files.

    There is one file per download, so listing runs on the executors. Spark's built-in reader keeps
    every path on the driver, so it is used only for globs, single files and Hadoop-only storage.
    """
    if not is_listable(spark, location):
        options = {"pathGlobFilter": "*.[pP][dD][fF]", "recursiveFileLookup": True}
        return spark.read.format("binaryFile").options(**options).load(location)
    path = F.col("path")
    is_pdf = path.rlike(r"(?i)\.pdf\z") & ~path.rlike(HIDDEN_PATH) & (F.col("size") > 0)
    return read_files(list_files(spark, location).filter(is_pdf), location)


_OBJECT = re.compile(
    rb"\b(\d+)\s+\d+\s+obj\b(.*?)(?:\bstream\r?\n(.*?)endstream\s*)?endobj", re.S
)
_LINK = rb"(\d+)\s+\d+\s+R\b"
# A literal string, a hexadecimal string, a number, a name or an operator.
_TOKEN = re.compile(
    rb"\((?:\\.|[^\\()]|\((?:\\.|[^\\()])*+\))*+\)|<[0-9A-Fa-f\s]*>|[-+.\d]+|/[^\s/<(\[]+"
    rb"|[A-Za-z*'\"]+",
    re.S,
)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(.))", re.S)
_ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b""}
_HEX = rb"<([0-9A-Fa-f]+)>\s*"
# A horizontal gap above this threshold, in thousandths of the font size, is treated as a space.
_WORD_GAP = 200


def _extract_first_page_text(pdf: bytes) -> str:
    """Extract the text of the first leaf in the page tree. Raises on a broken object reference."""
    objects = {
        object_id: (entries, data) for object_id, entries, data in _OBJECT.findall(pdf)
    }

    def get_refs(entries: bytes, key: bytes) -> list[bytes]:
        match = re.search(key + rb"\b\s*(\[[^\]]*\]|" + _LINK + rb")", entries)
        return re.findall(_LINK, match[1]) if match else []

    def read_stream(object_id: bytes) -> bytes:
        entries, data = objects[object_id]
        return zlib.decompress(data) if b"/Filter" in entries else data

    if get_refs(pdf, rb"/Encrypt"):
        raise ValueError("The file is encrypted.")
    catalog = objects[re.findall(rb"/Root\s+" + _LINK, pdf)[-1]][0]
    page_nodes = [objects.pop(get_refs(catalog, rb"/Pages")[0])[0]]
    while kids := get_refs(page_nodes[0], rb"/Kids"):
        page_nodes.insert(0, objects.pop(kids[0])[0])

    # A page inherits resources from its ancestors, and they may be stored as indirect objects.
    resources = b" ".join(page_nodes)
    for key in (rb"/Resources", rb"/Font"):
        resources += b"".join(
            objects[object_id][0] for object_id in get_refs(resources, key)
        )
    content = b"\n".join(
        read_stream(object_id) for object_id in get_refs(page_nodes[0], rb"/Contents")
    )
    fonts = {
        name: _parse_unicode_cmap(read_stream(cmap_id))
        for name in set(re.findall(rb"(/[^\s/]+)\s+[\d.]+\s+Tf", content))
        for font_id in get_refs(resources, re.escape(name))
        for cmap_id in get_refs(objects[font_id][0], rb"/ToUnicode")
    }
    return _extract_content_text(content, fonts)


def _parse_unicode_cmap(cmap: bytes) -> dict[bytes, str]:
    """Parse a font's ToUnicode CMap into a mapping from character code to text."""
    ranges = [
        (code, code, target)
        for section in re.findall(rb"beginbfchar(.*?)endbfchar", cmap, re.S)
        for code, target in re.findall(_HEX * 2, section)
    ]
    for section in re.findall(rb"beginbfrange(.*?)endbfrange", cmap, re.S):
        if b"[" in section:
            raise ValueError("Ranges with a list of targets are not supported.")
        ranges += re.findall(_HEX * 3, section)
    mapping = {}
    for first, last, target in ranges:
        if int(last, 16) - int(first, 16) > 0xFFFF:
            raise ValueError("A range has more codes than a font can have characters.")
        for offset in range(int(last, 16) - int(first, 16) + 1):
            code = (int(first, 16) + offset).to_bytes(len(first) // 2)
            text = (int(target, 16) + offset).to_bytes(len(target) // 2)
            mapping[code] = text.decode("utf-16-be", "replace")
    return mapping


def _extract_content_text(content: bytes, fonts: dict[bytes, dict[bytes, str]]) -> str:
    """Concatenate the strings in a content stream, starting a new line when y changes."""
    fragments, operands, font = [], [], None
    current_y, line_y = 0.0, None
    for token in _TOKEN.findall(content):
        if not token[:1].isalpha() and token not in (b"'", b'"'):
            operands.append(token)
            continue
        if token == b"Tf":
            font = fonts.get(operands[0])
        elif token in (b"BT", b"Tm"):
            current_y = float(operands[-1]) if operands else 0.0
        elif token in (b"Td", b"TD"):
            current_y += float(operands[-1])
        elif token in (b"T*", b"'", b'"'):
            fragments.append("\n")
        if token in (b"Tj", b"TJ", b"'", b'"'):
            if line_y not in (None, current_y):
                fragments.append("\n")
            line_y = current_y
            for operand in operands:
                if operand[:1] in b"(<":
                    fragments.append(_decode_string(operand, font))
                elif token == b"TJ" and float(operand) < -_WORD_GAP:
                    fragments.append(" ")
        operands = []
    return "".join(fragments)


def _decode_string(token: bytes, font: dict[bytes, str] | None) -> str:
    if token.startswith(b"<"):
        codes = bytes.fromhex(token[1:-1].decode())
    else:
        codes = _ESCAPE.sub(
            lambda m: bytes([int(m[1], 8) % 256]) if m[1] else _ESCAPED.get(m[2], m[2]),
            token[1:-1],
        )
    if not font:
        return codes.decode("cp1252", "replace")
    code_width = len(next(iter(font)))
    return "".join(
        font[codes[i : i + code_width]] for i in range(0, len(codes), code_width)
    )

"""Extract positioned text strings from statement PDFs.

Only the format that the portal generates is supported: unencrypted PDF 1.4 with a single
cross-reference table, uncompressed or deflated streams, single-byte Windows-1252 fonts and upright
text. Anything else is unreadable. Each file is first split into pages, which Spark redistributes
before parsing so that a long statement is spread across many tasks. ``operators.glyphs`` assembles
the strings into words.
"""

import re
import sys
import zlib
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAGES_SCHEMA = (
    "page_no int, height double, content binary,"
    " fonts array<struct<name string, descent double, widths array<double>>>"
)
# Strings in a *run* are laid out consecutively from ``x``, each shifted back by its ``kerning``.
# Kerning, widths and descent are in thousandths of the font size, which is ``em`` points wide and
# ``size`` points high. The ``baseline`` is measured from the top of the page.
_STRINGS_SCHEMA = (
    "page_no int, string_no int, run_no int, x double, baseline double, em double, size double,"
    " descent double, kerning double, text string, widths array<double>"
)

_TOKEN = re.compile(rb"(?:\s|%[^\r\n]*)*+(<<|>>|[][(]|<[^<>]*>|/?[^\s\0%/()<>[\]]+|\Z)")
_NUMBER = re.compile(rb"[-+]?(?:\d+\.?\d*|\.\d+)")
_STRING_DELIMITER = re.compile(rb"\\.|[()]", re.S)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))")
_ESCAPE_MAP = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    None: b"",
}
# Exceptions that the parser raises when part of a file is missing or malformed.
_PARSE_ERRORS = (
    ArithmeticError,
    AttributeError,
    LookupError,
    RecursionError,
    TypeError,
    ValueError,
    zlib.error,
)


def split_pages(files: DataFrame) -> DataFrame:
    """Split each ``content`` into pages, in order. A corrupt file ends with a ``broken`` row."""
    return _flat_map_rows(
        files.select("statement_id", "content"), _parse_pages, _PAGES_SCHEMA
    )


def extract_strings(pages: DataFrame) -> DataFrame:
    """Extract the text strings from each page. A corrupt page ends with a ``broken`` row."""
    return _flat_map_rows(pages.drop("broken"), _parse_page_strings, _STRINGS_SCHEMA)


def _flat_map_rows(
    rows: DataFrame, read: Callable[..., Iterator[tuple]], columns_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(f"statement_id bigint, broken boolean, {columns_ddl}")
    return rows.mapInArrow(
        partial(_parse_batches, read, to_arrow_schema(schema)), schema
    )


def _parse_batches(
    read: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    def parse_row(statement_id: int, **row: object) -> Iterator[tuple]:
        try:
            for result in read(**row):
                yield statement_id, False, *result
        except _PARSE_ERRORS:
            yield statement_id, True

    # Convert one row at a time, since Python objects use many times more memory than Arrow.
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    parsed_rows = (result for row in rows for result in parse_row(**row))
    for chunk in batched(parsed_rows, 1024):
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in chunk], schema
        )


def _parse_values(data: bytes, offset: int, *end_tokens: bytes) -> tuple[list, int]:
    """Parse values from ``offset`` up to an end token; return them and the offset after that token.

    Names and operators become ``str``, strings ``bytes``, and references ``(object_number,)``.
    """
    values = []
    while True:
        token, offset = (token_match := _TOKEN.match(data, offset))[
            1
        ], token_match.end()
        if token in end_tokens:
            return values, offset
        if token == b"[":
            value, offset = _parse_values(data, offset, b"]")
        elif token == b"<<":
            entries, offset = _parse_values(data, offset, b">>")
            value = dict(batched(entries, 2))
        elif token == b"(":
            value, offset = _parse_literal_string(data, offset)
        elif token[0] == ord("<"):
            hex_digits = "".join(token[1:-1].decode().split())
            value = bytes.fromhex(hex_digits + "0" * (len(hex_digits) % 2))
        elif token == b"R":
            value = (int(values[-2]),)
            del values[-2:]
        else:
            value = (
                float(token) if _NUMBER.fullmatch(token) else token.decode("latin-1")
            )
        values.append(value)


def _parse_literal_string(data: bytes, start: int) -> tuple[bytes, int]:
    def unescape(escape: re.Match) -> bytes:
        return (
            bytes([int(escape[1], 8) % 256])
            if escape[1]
            else _ESCAPE_MAP.get(escape[2], escape[2])
        )

    depth, offset = 1, start
    while depth:
        delimiter = _STRING_DELIMITER.search(data, offset)
        depth = depth + (delimiter[0] == b"(") - (delimiter[0] == b")")
        offset = delimiter.end()
    return _ESCAPE.sub(unescape, data[start : offset - 1]), offset


# If nested in ``_parse_pages``, these two recursive functions would create reference cycles that
# keep each file in memory until the next full garbage collection.
def _look_up(bodies: dict, value: object, *keys: str) -> object:
    value = bodies[value[0]][0][0] if isinstance(value, tuple) else value
    return (
        _look_up(bodies, value.get(keys[0]), *keys[1:])
        if keys and value is not None
        else value
    )


def _walk_page_tree(resolve: Callable, node: dict, inherited: dict) -> Iterator[dict]:
    if "/Kids" not in node:
        yield inherited | node
    for child in resolve(node, "/Kids") or []:
        yield from _walk_page_tree(resolve, resolve(child), inherited | node)


def _parse_pages(content: bytes) -> Iterator[tuple]:
    xref_offset = int(re.search(rb"startxref\s+(\d+)\s+%%EOF\s*\Z", content[-1024:])[1])
    xref_table = re.compile(rb"xref[\s\dnf]+trailer").match(content, xref_offset)
    offsets = map(int, re.findall(rb"(\d{10}) \d{5} n", xref_table[0]))
    headers = [
        re.compile(rb"\s*(\d+)\s+\d+\s+obj").match(content, offset)
        for offset in offsets
    ]
    bodies = {
        int(header[1]): _parse_values(content, header.end(), b"endobj", b"stream")
        for header in headers
    }
    if not content.startswith(b"%PDF-"):
        raise ValueError("not a PDF")

    resolve = partial(_look_up, bodies)

    def read_stream(reference: tuple) -> bytes:
        start = content.index(b"\n", bodies[reference[0]][1]) + 1
        end = start + int(resolve(reference, "/Length"))
        _parse_values(content[end : end + 16], 0, b"endstream")
        data = content[start:end]
        return zlib.decompress(data) if resolve(reference, "/Filter") else data

    def read_font_metrics(font: object) -> tuple[float, list[float]]:
        width_by_code = dict(
            enumerate(
                map(resolve, resolve(font, "/Widths")), int(resolve(font, "/FirstChar"))
            )
        )
        default_width = resolve(font, "/FontDescriptor", "/MissingWidth") or 0.0
        widths = [width_by_code.get(code, default_width) for code in range(256)]
        return float(resolve(font, "/FontDescriptor", "/Descent")), list(
            map(float, widths)
        )

    (trailer,), _ = _parse_values(content, xref_table.end(), b"startxref")
    cached_font_metrics = cache(read_font_metrics)
    for page_no, page in enumerate(
        _walk_page_tree(resolve, resolve(trailer, "/Root", "/Pages"), {}), 1
    ):
        page_contents = resolve(page, "/Contents") or []
        content_stream = b"\n".join(
            map(
                read_stream,
                (
                    page_contents
                    if isinstance(page_contents, list)
                    else [page["/Contents"]]
                ),
            )
        )
        fonts = [
            (
                name,
                *(
                    cached_font_metrics
                    if isinstance(font, tuple)
                    else read_font_metrics
                )(font),
            )
            for name, font in (resolve(page, "/Resources", "/Font") or {}).items()
        ]
        yield page_no, float(
            resolve(resolve(page, "/MediaBox")[3])
        ), content_stream, fonts


def _parse_page_strings(
    page_no: int, height: float, content: bytes, fonts: list[dict]
) -> Iterator[tuple]:
    fonts_by_name = {font["name"]: font for font in fonts}
    string_counter = count()
    state_stack = []
    operands = []
    ctm, line_matrix, font, font_size, run_no, kerning = (
        np.eye(3),
        np.eye(3),
        None,
        0.0,
        0,
        0.0,
    )
    for index, value in enumerate(_parse_values(content, 0, b"")[0]):
        if not isinstance(value, str) or value.startswith("/"):
            operands += value if isinstance(value, list) else [value]
            continue
        match value:
            case "q":
                state_stack.append((ctm, font, font_size))
            case "Q":
                ctm, font, font_size = state_stack.pop()
            case "cm":
                ctm = _affine_matrix(*operands) @ ctm
            case "Tf":
                font, font_size = fonts_by_name[operands[0]], operands[1]
            case "BT" | "Tm":
                line_matrix = _affine_matrix(*operands) if operands else np.eye(3)
                run_no = index
                kerning = 0.0
            case "Td":
                line_matrix = _affine_matrix(1, 0, 0, 1, *operands) @ line_matrix
                run_no = index
                kerning = 0.0
            case "Tj" | "TJ":
                (scale_x, _, _), (_, scale_y, _), (x, y, _) = (
                    line_matrix @ ctm
                ).tolist()
                run_fields = (
                    run_no,
                    x,
                    height - y,
                    font_size * scale_x,
                    font_size * scale_y,
                    font["descent"],
                )
                for operand in operands:
                    if not isinstance(operand, bytes):
                        kerning += operand
                    elif operand:
                        text = operand.decode("cp1252", "replace")
                        widths = [font["widths"][code] for code in operand]
                        yield page_no, next(
                            string_counter
                        ), *run_fields, kerning, text, widths
                        kerning = 0.0
        operands = []


def _affine_matrix(
    a: float, b: float, c: float, d: float, e: float, f: float
) -> np.ndarray:
    return np.array([[a, b, 0], [c, d, 0], [e, f, 1]], float)

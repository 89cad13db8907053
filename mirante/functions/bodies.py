"""Arrow UDFs that use the standard library for document parsing that Spark has no built-in for.

Covers HTML character references, HTML tables with ``rowspan`` or ``colspan`` cells, and JSON records whose field
order and literal formatting must be preserved.
"""

import html
import json
import re
import sys
from html.entities import html5
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

from mirante.functions.text import WHITE_SPACE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keys under which an API response may nest its list of records, in order of precedence.
ENVELOPE_KEYS = ("data", "dados", "results", "records", "items")

_MAX_HEADER_WIDTH = 2**24
_MAX_PARSE_DEPTH = 400
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]')
_ENTITY = re.compile(r"&(?:#\w+;?|(\w+[;=]?))", re.ASCII)
_FIELDS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
_RECORDS_TYPE = pa.list_(
    pa.struct({"table_no": pa.int32(), "row_no": pa.int32(), "fields": _FIELDS_TYPE})
)


class _RawJson(str):
    """JSON text that is serialised verbatim, such as a numeric literal."""


class _JsonObject(tuple):
    """A JSON object as (key, value) pairs, preserving source order and duplicate keys."""


def _to_compact_json(value) -> str:
    tokens, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, _JsonObject):
            members = [
                part
                for key, member in value
                for part in (_RawJson(","), key, _RawJson(":"), member)
            ]
            stack += [_RawJson("}"), *members[:0:-1], _RawJson("{")]
        elif isinstance(value, list):
            elements = [part for element in value for part in (_RawJson(","), element)]
            stack += [_RawJson("]"), *elements[:0:-1], _RawJson("[")]
        else:
            tokens.append(
                value
                if isinstance(value, _RawJson)
                else json.dumps(value, ensure_ascii=False)
            )
    return "".join(tokens)


def _encode_member(value) -> bytes | None:
    if value is None:
        return None
    # JSON allows unpaired surrogates, which cannot be encoded as UTF-8.
    return (value if isinstance(value, str) else _to_compact_json(value)).encode(
        errors="replace"
    )


def _parse_json(text: str, nested_values=()):
    """Parse strict JSON, replacing each ``NaN`` placeholder with the next item in ``nested_values``."""
    remaining = list(reversed(nested_values))

    def resolve_placeholder(name: str):
        if not remaining:
            raise ValueError(f"{name} is not JSON")
        return remaining.pop()

    decoder_hooks = {
        "parse_int": _RawJson,
        "parse_float": _RawJson,
        "object_pairs_hook": _JsonObject,
    }
    return json.loads(text, parse_constant=resolve_placeholder, **decoder_hooks)


def _parse_deep_json(body: str):
    """Parse JSON nested beyond the recursion limit, innermost first and ``_MAX_PARSE_DEPTH`` levels at a time."""
    stack, depth, start = [([], [])], 0, 0
    for token in _STRING_OR_BRACKET.finditer(body):
        depth_delta = (token[0] in "[{") - (token[0] in "]}")
        if depth_delta > 0 and (depth + 1) % _MAX_PARSE_DEPTH == 0:
            stack[-1][0].append(body[start : token.start()] + " NaN ")
            stack.append(([], []))
            start = token.start()
        elif depth_delta < 0 and depth % _MAX_PARSE_DEPTH == 0 and len(stack) > 1:
            fragments, nested_values = stack.pop()
            stack[-1][1].append(
                _parse_json(
                    "".join(fragments) + body[start : token.end()], nested_values
                )
            )
            start = token.end()
        depth += depth_delta
    ((fragments, nested_values),) = stack
    return _parse_json("".join(fragments) + body[start:], nested_values)


def _parse_json_records(body: str) -> list[tuple]:
    try:
        document = _parse_json(body)
    except RecursionError:
        document = _parse_deep_json(body)
    if isinstance(document, _JsonObject):
        members = dict(document)
        record_lists = (
            members[key] for key in ENVELOPE_KEYS if isinstance(members.get(key), list)
        )
        document = next(record_lists, None) or [document]
    return [
        (
            0,
            row_no,
            [
                (_encode_member(key.strip(WHITE_SPACE).lower()), _encode_member(value))
                for key, value in row
            ],
        )
        for row_no, row in enumerate(document if isinstance(document, list) else [], 1)
        if isinstance(row, _JsonObject) and row
    ]


class _HtmlTable:
    """Parser state for one table: rows as lists of (attributes, text fragments), plus the open row and cell."""

    def __init__(self):
        self.rows, self.row, self.cell = [], None, None


class _HtmlTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables = []
        self._open = []
        self._in_script = False

    def handle_starttag(self, tag, attrs):
        self._in_script = tag in ("script", "style")
        if tag == "table":
            self._open.append(_HtmlTable())
            self.tables.append(self._open[-1])
        elif self._open and tag in ("tr", "td", "th"):
            table = self._open[-1]
            if tag == "tr" or table.row is None:
                table.row, table.cell = [], None
                table.rows.append(table.row)
            if tag != "tr":
                table.cell = []
                table.row.append((dict(attrs), table.cell))

    def handle_endtag(self, tag):
        self._in_script = False
        if self._open and tag == "table":
            self._open.pop()
        elif self._open and tag in ("td", "th"):
            self._open[-1].cell = None
        elif self._open and tag in ("tr", "thead", "tbody", "tfoot"):
            self._open[-1].row = self._open[-1].cell = None

    def handle_data(self, data):
        for table in self._open:
            if table.cell is not None and not self._in_script:
                table.cell.append(data)


def _expand_cell_spans(rows: list) -> list[dict[int, str]]:
    """Map column index to text for each row, repeating merged cells across their span, up to the header width."""
    grid = [{} for _ in rows]
    header_width = sum(_parse_span(attributes, "colspan") for attributes, _ in rows[0])
    if header_width > _MAX_HEADER_WIDTH:
        raise ValueError("No row could hold a record of this width")
    for row_index, cells in enumerate(rows):
        start_col = 0
        for attributes, fragments in cells:
            while start_col in grid[row_index]:
                start_col += 1
            end_col = min(start_col + _parse_span(attributes, "colspan"), header_width)
            spanned_cells = dict.fromkeys(
                range(start_col, end_col), "".join(fragments).strip(WHITE_SPACE)
            )
            for row in grid[row_index : row_index + _parse_span(attributes, "rowspan")]:
                row.update(spanned_cells)
    return grid


def _parse_span(attributes: dict, name: str) -> int:
    return max(int(attributes.get(name) or 1), 1)


def _parse_html_records(body: str) -> list[tuple]:
    if "<table" not in body.lower():
        return []
    parser = _HtmlTableParser()
    try:
        parser.feed(body)
        parser.close()
    except AssertionError:
        # HTMLParser raises on some malformed declarations; tables parsed before the error are still valid.
        pass
    records = []
    for table_no, table in enumerate(parser.tables, 1):
        if len(table.rows) < 2:
            continue
        try:
            header, *rows = _expand_cell_spans(table.rows)
        except ValueError:
            # Skip tables with a non-numeric span or a header wider than _MAX_HEADER_WIDTH.
            continue
        field_names = {
            position: header[position].lower() for position in sorted(header)
        }
        records += [
            (
                table_no,
                row_no,
                [
                    (name, row.get(position) or None)
                    for position, name in field_names.items()
                ],
            )
            for row_no, row in enumerate(rows if field_names else [], 1)
        ]
    return records


def _parse_body_records(body: str | None, may_be_json: bool) -> list[tuple]:
    if body and may_be_json:
        try:
            return _parse_json_records(body)
        except (ValueError, RecursionError):
            pass
    return _parse_html_records(body or "")


@arrow_udf(from_arrow_type(_RECORDS_TYPE))
def records_in(body: pa.Array, may_be_json: pa.Array) -> pa.Array:
    """Extract records from a JSON body (``table_no`` 0), falling back to HTML tables. Field names are lowercased."""
    return pa.array(
        list(map(_parse_body_records, body.to_pylist(), may_be_json.to_pylist())),
        _RECORDS_TYPE,
    )


@arrow_udf(StringType())
def unescape_text(text: pa.Array) -> pa.Array:
    """Decode the character references in HTML text."""
    return pa.array(
        [value and html.unescape(value) for value in text.to_pylist()], pa.string()
    )


@arrow_udf(StringType())
def unescape_attribute(text: pa.Array) -> pa.Array:
    """Decode an HTML attribute value. Entity names must match in full, so ``&regiao=`` in a URL is preserved."""

    def decode_entity(match: re.Match) -> str:
        return (
            html.unescape(match[0])
            if match[1] is None or match[1] in html5
            else match[0]
        )

    return pa.array(
        [value and _ENTITY.sub(decode_entity, value) for value in text.to_pylist()],
        pa.string(),
    )

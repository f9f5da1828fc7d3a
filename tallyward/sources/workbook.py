"""Parse XLSX workbooks, each within a single task. Spark has no built-in data source for the format."""

import io
import posixpath
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import batched
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.keys import PERIOD
from tallyward.runtime import map_batches
from tallyward.sources.csv_file import Record

# Built-in number format IDs that ECMA-376 defines as dates or times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2}|FFF[EF])_")
_LAST_SHEET_ROW = 1_048_576
_LAST_SHEET_COLUMN = 16_384
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    ParseError,
    LookupError,
    ArithmeticError,
    RuntimeError,
    OSError,
)
_SHEET_ROW_SCHEMA = pa.schema(
    {
        PERIOD: pa.string(),
        "path": pa.string(),
        "sheet": pa.string(),
        "block": pa.int32(),
        "row_num": pa.int32(),
    }
    | {"texts": pa.list_(pa.string()), "numbers": pa.list_(pa.float64())}
)
_ROWS_PER_BATCH = 4_096
_FAST_PATH_MAX_BYTES = 80 * 2**20
_FAST_PATH_START = re.compile(
    rb'<\?xml version="1.0" encoding="UTF-8"\?>\s*<worksheet [^<>]*>(<cols>(<col [^<>]*/>)*</cols>)?<sheetData>'
)
_FAST_PATH_END = b"</sheetData></worksheet>"
# These two characters are illegal in XML, so they are safe to use as cell and row delimiters.
_CELL_END, _ROW_END = b"\x01", b"\x02"
# All markup supported by the fast path. A non-empty cell becomes a one-letter type prefix followed by its value.
_FAST_PATH_MARKUP = {
    b'<c t="inlineStr"><is><t xml:space="preserve">': b"t",
    b"</t></is></c>": _CELL_END,
    b'<c t="inlineStr" s="1"><is><t>': b"t",
    b"<c><v>": b"n",
    b"</v></c>": _CELL_END,
    b"<c/>": _CELL_END,
    b"<row>": b"",
    b"</row>": _ROW_END,
    b"<row/>": _ROW_END,
}
_UNSUPPORTED_ENTITY_PATTERN = re.compile(rb"&(?!lt;|gt;|amp;)")


def iter_workbook_records(content: bytes) -> Iterator[Record]:
    """Yield the first sheet's header, then its rows up to the last non-empty one, padded or cut to the header width.

    Raises ``ValueError`` if the content is not a valid workbook.
    """
    try:
        workbook = _Workbook(content)
        rows = workbook.filled_rows(workbook.tabs[0], workbook.filled_text)
        prev_row_number, header = next(rows, (0, {}))
        if prev_row_number != 1:
            return
        columns = range(max(header) + 1)
        yield [header.get(column, "") for column in columns]
        for row_number, cells in rows:
            if not prev_row_number < row_number <= _LAST_SHEET_ROW:
                raise ValueError(
                    f"sheet row {row_number} cannot follow row {prev_row_number}"
                )
            yield from [[None] * len(columns)] * (row_number - prev_row_number - 1)
            yield [cells.get(column) for column in columns]
            prev_row_number = row_number
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise ValueError(f"not an intact workbook: {error}") from error


def read_sheet_rows(workbooks_df: DataFrame) -> DataFrame:
    """Return the non-empty rows of every sheet in ``workbooks_df``, which has period, ``path`` and ``content`` columns.

    Empty rows split a sheet into blocks. Blocks and the rows within them are zero-indexed. Numeric cell values go in
    ``numbers`` and all others in ``texts``, at the cell's column index.
    """
    return map_batches(
        workbooks_df.select(PERIOD, "path", "content"),
        _read_sheets,
        from_arrow_schema(_SHEET_ROW_SCHEMA),
    )


def _read_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        workbook = _Workbook(file.pop("content"))
        for sheet in workbook.tabs:
            sheet_metadata = file | {"sheet": sheet.get("name")}
            if (delimited_rows := workbook.plain_rows(sheet)) is not None:
                yield from _parse_fast_path_batches(sheet_metadata, delimited_rows)
                continue
            for rows in batched(workbook.typed_rows(sheet), _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [sheet_metadata | row for row in rows], _SHEET_ROW_SCHEMA
                )


def _parse_fast_path_batches(
    sheet_metadata: dict[str, str], rows: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Parse the output of ``plain_rows`` into record batches. This is the vectorized equivalent of ``typed_rows``."""
    non_empty_indices = np.flatnonzero(pc.binary_length(rows).to_numpy())
    is_block_start = np.diff(non_empty_indices, prepend=-2) > 1
    block_ids = np.cumsum(is_block_start) - 1
    row_nums = non_empty_indices - non_empty_indices[is_block_start][block_ids]
    for start in range(0, len(non_empty_indices), _ROWS_PER_BATCH):
        batch_slice = slice(start, start + _ROWS_PER_BATCH)
        cells = pc.split_pattern(rows.take(non_empty_indices[batch_slice]), _CELL_END)
        values = pc.utf8_replace_slice(cells.values, 0, 1, "")
        texts, numbers = (
            pc.if_else(pc.starts_with(cells.values, prefix), values, None)
            for prefix in "tn"
        )
        if (has_escape := pc.match_substring(values, "_x")).true_count:
            unescaped = [
                text and _unescape_text(text)
                for text in texts.filter(has_escape).to_pylist()
            ]
            texts = pc.replace_with_mask(
                texts, has_escape, pa.array(unescaped, pa.string())
            )
        columns = {
            name: pa.repeat(pa.scalar(value, pa.string()), len(cells))
            for name, value in sheet_metadata.items()
        }
        columns["block"], columns["row_num"] = (
            block_ids[batch_slice],
            row_nums[batch_slice],
        )
        columns["texts"] = pa.ListArray.from_arrays(cells.offsets, texts)
        columns["numbers"] = pa.ListArray.from_arrays(
            cells.offsets, numbers.cast(pa.float64())
        )
        yield pa.RecordBatch.from_pydict(columns, _SHEET_ROW_SCHEMA)


def _unescape_text(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


class _Workbook:
    def __init__(self, content: bytes) -> None:
        self.archive = ZipFile(io.BytesIO(content))
        root = self._xml("xl/workbook.xml")
        self.namespace = root.tag.removesuffix("workbook")
        self.parts = parts = {}
        for relationship in self._xml("xl/_rels/workbook.xml.rels"):
            path = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            parts[relationship.attrib["Id"]] = parts[
                posixpath.basename(relationship.attrib["Type"])
            ] = path
        self.tabs = root.findall("{*}sheets/{*}sheet")
        shared_strings = (
            self._elements(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self.strings = [self._rich_text(element) for element in shared_strings]
        self.date_styles = (
            _find_date_styles(self._xml(parts["styles"]))
            if "styles" in parts
            else set()
        )
        uses_1904_epoch = any(
            element.get("date1904") in ("1", "true")
            for element in root.findall("{*}workbookPr")
        )
        self.epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def filled_rows(
        self, sheet: Element, parse_cell: Callable[[Element], object]
    ) -> Iterator[tuple[int, dict]]:
        """Yield the row number and values by column index for each row where ``parse_cell`` returns a value."""
        row_number = 0
        for row in self._elements(self._sheet_part(sheet), "row"):
            row_number = int(row.get("r", row_number + 1))
            column = -1
            cells = {}
            for cell in row:
                column = (
                    _column_index(address) if (address := cell.get("r")) else column + 1
                )
                if (value := parse_cell(cell)) is not None:
                    cells[column] = value
            if cells:
                yield row_number, cells

    def typed_rows(self, sheet: Element) -> Iterator[dict]:
        block_id, block_start, prev_row_number = -1, 0, -1
        for row_number, cells in self.filled_rows(sheet, self._typed_value):
            if row_number > prev_row_number + 1:
                block_id, block_start = block_id + 1, row_number
            prev_row_number, values = row_number, [
                cells.get(column) for column in range(max(cells) + 1)
            ]
            yield {
                "block": block_id,
                "row_num": row_number - block_start,
                "texts": [
                    value if isinstance(value, str) else None for value in values
                ],
                "numbers": [
                    value if isinstance(value, float) else None for value in values
                ],
            }

    def plain_rows(self, sheet: Element) -> pa.Array | None:
        """Return each row as a delimited string, or None if the sheet is not eligible for the fast path.

        An eligible sheet is within the size limit and uses only ``_FAST_PATH_MARKUP``.
        """
        part = self._sheet_part(sheet)
        if self.archive.getinfo(part).file_size > _FAST_PATH_MAX_BYTES:
            return None
        xml = self.archive.read(part)
        start = _FAST_PATH_START.match(xml)
        if not (start and xml.endswith(_FAST_PATH_END)) or any(
            char in xml for char in (_CELL_END, _ROW_END, b"\r")
        ):
            return None
        xml = xml[start.end() : -len(_FAST_PATH_END)]
        for markup, replacement in _FAST_PATH_MARKUP.items():
            xml = xml.replace(markup, replacement)
        if b"<" in xml or _UNSUPPORTED_ENTITY_PATTERN.search(xml):
            return None
        text = pa.array(
            [xml.replace(b"&lt;", b"<").replace(b"&gt;", b">").replace(b"&amp;", b"&")]
        ).cast(pa.string())
        if pc.match_substring_regex(text, r"(^|[\x01\x02])[^tn\x01\x02]").true_count:
            return None
        return pc.ascii_rtrim(pc.split_pattern(text, _ROW_END).values, _CELL_END)

    def filled_text(self, cell: Element) -> str | None:
        return self._cell_text(cell) or None

    def _typed_value(self, cell: Element) -> str | float | None:
        number = (
            cell.findtext(self.namespace + "v") if cell.get("t", "n") == "n" else None
        )
        return float(number) if number else self._cell_text(cell)

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(self.namespace + "is")))
        value = cell.findtext(self.namespace + "v")
        if not value:
            return None
        if cell_type == "s":
            return self.strings[int(value)]
        if cell_type == "n":
            return (
                self._date_text(value)
                if cell.get("s", "0") in self.date_styles
                else _format_number(value)
            )
        if cell_type == "d":
            return (
                datetime.fromisoformat(value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        return str(value == "1") if cell_type == "b" else value

    def _date_text(self, serial: str) -> str:
        days = float(serial)
        # Excel's 1900 date system wrongly treats 1900 as a leap year, so dates before 29 February 1900 are off by one.
        days += self.epoch.year == 1899 and 0 < days < 60
        try:
            return (self.epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
        except OverflowError:
            return _format_number(serial)

    def _rich_text(self, element: Element) -> str:
        text_tag = self.namespace + "t"
        text = "".join(
            [
                run.findtext(text_tag, "")
                for run in (element, *element.findall(self.namespace + "r"))
            ]
        )
        return _unescape_text(text)

    def _sheet_part(self, sheet: Element) -> str:
        return [
            self.parts[value] for name, value in sheet.items() if name.endswith("}id")
        ][0]

    def _xml(self, part: str) -> Element:
        return fromstring(self.archive.read(part))

    def _elements(self, part: str, name: str) -> Iterator[Element]:
        tag = self.namespace + name
        for _, element in iterparse(self.archive.open(part)):
            if element.tag == tag:
                yield element
                element.clear()


def _find_date_styles(styles: Element) -> set[str]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.attrib["formatCode"]
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            letter in format_code for letter in "ymdhs"
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    if not 0 < index <= _LAST_SHEET_COLUMN:
        raise ValueError(f"{address!r} is no cell address")
    return index - 1


def _format_number(value: str) -> str:
    return (
        str(int(value))
        if value.isdigit()
        else format(Decimal(repr(float(value))).normalize(), "f")
    )

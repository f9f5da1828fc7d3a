"""XLSX output format. Spark renders the cell XML, and each task builds the workbooks for its buckets.

Large tables are split across multiple workbooks. Each workbook includes all sheets and headers, so it is self-contained.
"""

import io
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StructType

from tallyward.functions.sql import Sql
from tallyward.keys import PERIOD
from tallyward.sinks.formats import FileFormat, joined
from tallyward.sinks.parts import ROWS_PER_SLOT, OutputSpec, hash_bucket_expr

MAX_SHEET_ROWS = 1_048_576

# Namespaces and content types defined by ECMA-376.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"
# Style 1 is bold.
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
<fonts><font><sz val="11"/><name val="Calibri"/></font><font><b/><sz val="11"/><name val="Calibri"/></font></fonts>
<fills><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>
<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf/><xf fontId="1" applyFont="1"/></cellXfs>
</styleSheet>"""
# Characters that XML cannot preserve are escaped as _xHHHH_, as is any underscore that would start such a sequence.
_XML_UNSAFE_CHARS = [
    chr(code) for code in (*range(32), 0xFFFE, 0xFFFF) if chr(code) not in "\t\n"
]
_ESCAPE_START = re.compile(rb"_x(?=[0-9A-Fa-f]{4})")


@dataclass(frozen=True)
class SheetTable:
    """A table on ``sheet`` that selects ``columns`` from ``rows``, sorted by the ``order`` expressions cast to strings.

    Tables on the same sheet are stacked vertically, separated by an empty row. For a table that grows with the data,
    set ``sizes`` to the size of each period so that it is distributed across tasks.
    """

    sheet: str
    rows: DataFrame
    columns: Sequence[Sql]
    order: Sequence[Sql]
    sizes: Mapping[str, int] = field(default_factory=dict)


def build_workbook_output(
    name: str, tables: Sequence[SheetTable], max_sheet_rows: int = MAX_SHEET_ROWS
) -> OutputSpec:
    """Build the output spec for each period's workbooks, with at most ``max_sheet_rows`` rows per sheet.

    Numbers are written as full-precision numeric cells and nulls as empty cells. Other values are text, never formulas.
    """
    records_per_workbook = max_sheet_rows - 2 * len(tables)
    if records_per_workbook < 1:
        raise ValueError(f"{max_sheet_rows} rows leave no room below the headers.")
    rendered_dfs, layout = [], []
    for table_index, table in enumerate(tables):
        sort_key_expr = (
            f"array({', '.join(f'string({key})' for key in table.order)}) AS place"
        )
        rows_df = table.rows.selectExpr(
            PERIOD, f"struct({', '.join(table.columns)}) AS cells", sort_key_expr
        )
        cell_schema = rows_df.schema["cells"].dataType
        cell_exprs = [
            f"coalesce({_cell_xml_expr(f'cells.{column.name}', column.dataType)}, '<c/>')"
            for column in cell_schema
        ]
        bucket_expr = hash_bucket_expr(
            table.sizes, min(ROWS_PER_SLOT, records_per_workbook), "xxhash64(cells)"
        )
        xml_expr = f"concat('<row>', {', '.join(cell_exprs)}, '</row>') AS xml"
        rendered_dfs.append(
            rows_df.selectExpr(
                PERIOD,
                f"{table_index} AS block",
                "place",
                f"bigint({bucket_expr}) AS share",
                xml_expr,
            )
        )
        layout.append((table.sheet, cell_schema.names))
    file_format = FileFormat(
        "xlsx",
        "struct(block, xml)",
        partial(_encode_workbook, layout),
        records_per_workbook,
    )
    return OutputSpec(
        name,
        reduce(DataFrame.union, rendered_dfs),
        file_format,
        "share",
        "struct(block, place)",
    )


def _cell_xml_expr(value: Sql, data_type: DataType) -> Sql:
    """Return SQL for a cell's XML, or null. A struct represents a mixed-type column; its first non-null field is used."""
    if isinstance(data_type, StructType):
        return f"coalesce({', '.join(_cell_xml_expr(f'{value}.{subfield.name}', subfield.dataType) for subfield in data_type)})"
    if isinstance(data_type, NumericType):
        return f"concat('<c><v>', string({value}), '</v></c>')"
    escaped_text = f"replace(replace(replace(string({value}), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    return f"""concat('<c t="inlineStr"><is><t xml:space="preserve">', {escaped_text}, '</t></is></c>')"""


def _encode_workbook(
    layout: Sequence[tuple[str, Sequence[str]]], records: pa.StructArray
) -> bytes:
    tables_by_sheet: dict[str, list[bytes]] = {}
    for index, (sheet, column_names) in enumerate(layout):
        header_xml = "".join(
            f'<c t="inlineStr" s="1"><is><t>{name}</t></is></c>'
            for name in column_names
        )
        rows_xml = joined(
            records.field("xml").filter(pc.equal(records.field("block"), index))
        )
        tables_by_sheet.setdefault(sheet, []).append(
            f"<row>{header_xml}</row>".encode() + _escape_xml(rows_xml)
        )

    parts = {
        path: xml.encode()
        for path, xml in _build_package_parts(list(tables_by_sheet)).items()
    }
    sheet_prefix = f'<worksheet xmlns="{_SPREADSHEET_NS}"><cols><col min="1" max="16" width="24" customWidth="1"/></cols><sheetData>'
    for index, tables in enumerate(tables_by_sheet.values(), 1):
        sheet_parts = (
            sheet_prefix.encode(),
            b"<row/>".join(tables),
            b"</sheetData></worksheet>",
        )
        parts[f"xl/worksheets/sheet{index}.xml"] = b"".join(sheet_parts)
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            # A default ZipInfo has a fixed timestamp, so a retried task writes identical bytes.
            archive.writestr(
                ZipInfo(path),
                b'<?xml version="1.0" encoding="UTF-8"?>\n' + xml,
                ZIP_DEFLATED,
            )
    return buffer.getvalue()


def _escape_xml(xml: bytes) -> bytes:
    xml = _ESCAPE_START.sub(b"_x005F_x", xml.decode(errors="replace").encode())
    for character in _XML_UNSAFE_CHARS:
        if character.encode() in xml:
            xml = xml.replace(character.encode(), b"_x%04X_" % ord(character))
    return xml


def _build_package_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    def build_relationships_xml(targets: Mapping[str, str]) -> str:
        entries = [
            f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{target}"/>'
            for index, (target, part_type) in enumerate(targets.items(), 1)
        ]
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(entries)}</Relationships>'

    workbook_targets = {
        f"worksheets/sheet{index}.xml": "worksheet"
        for index in range(1, len(sheet_names) + 1)
    }
    workbook_targets["styles.xml"] = "styles"
    content_types = [
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
    ] + [
        f'<Override PartName="/xl/{path}" ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.{part_type}+xml"/>'
        for path, part_type in (
            {"workbook.xml": "sheet.main"} | workbook_targets
        ).items()
    ]
    sheet_entries = [
        f'<sheet name="{name}" sheetId="{index}" r:id="rId{index}"/>'
        for index, name in enumerate(sheet_names, 1)
    ]
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">{"".join(content_types)}</Types>',
        "_rels/.rels": build_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{"".join(sheet_entries)}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(workbook_targets),
        "xl/styles.xml": _STYLES_XML,
    }

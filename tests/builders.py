"""Test data builders. All providers, people, NPIs and addresses in the tests are fictional."""

import csv
import io
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import groupby
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from tallyward.config import AUDIT, ONBOARDING, ROSTER, STANDARD_FEEDS
from tallyward.operators.staging import stage_feeds
from tallyward.rules import ReferenceData
from tallyward.runtime import create_local_df
from tallyward.sources.tables import SCHEMAS

NPI = "1234567893"
OTHER_NPI = "1234567802"
THIRD_NPI = "1111111112"
LANDED_AT = datetime(2025, 2, 3, 8)


def roster(period: str = "2025-01", **overrides: object) -> dict:
    defaults = {
        "provider_name": "Ada Quill",
        "team_code": "T1",
        "workflow_status": "completed",
    }
    return _make_feed_row(ROSTER, period, defaults | overrides)


def onboarding(period: str = "2025-01", **overrides: object) -> dict:
    return _make_feed_row(
        ONBOARDING,
        period,
        {"owner_name": "Bo Reed", "workflow_status": "completed"} | overrides,
    )


def audit(period: str = "2025-01", **overrides: object) -> dict:
    return _make_feed_row(
        AUDIT,
        period,
        {"audit_result": "pass", "workflow_status": "published"} | overrides,
    )


def _make_feed_row(feed: str, period: str, overrides: dict) -> dict:
    metadata = {
        "feed": feed,
        "reporting_period": period,
        "source_file_name": feed,
        "landed_at": LANDED_AT,
    }
    return metadata | {"provider_npi": NPI, "market_name": "North"} | overrides


def make_feed_tables(spark: SparkSession, rows: Iterable[dict]) -> dict[str, DataFrame]:
    """Build the raw feed tables. ``source_row_num`` defaults to the row's 1-based position in ``rows``."""
    numbered_rows = [
        {"source_row_num": row_num} | row for row_num, row in enumerate(rows, 1)
    ]
    return {
        feed.name: table(
            spark, feed.name, [row for row in numbered_rows if row["feed"] == feed.name]
        )
        for feed in STANDARD_FEEDS
    }


def stage(spark: SparkSession, *rows: dict) -> DataFrame:
    return stage_feeds(make_feed_tables(spark, rows))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name])


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_local_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def make_reference_data(
    spark: SparkSession, providers: Iterable[dict] = ()
) -> ReferenceData:
    markets = [
        {"market_name": "North", "allowed_teams": ["T1"], "region_name": "Upland"},
        {"market_name": "South"},
    ]
    teams = [{"team_code": "T1", "team_name": "Intake"}, {"team_code": "T2"}]
    return ReferenceData(
        table(spark, "ref_markets", markets),
        table(spark, "ref_teams", teams),
        table(spark, "ref_providers", providers),
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples, sorted with nulls first. A single column is returned as scalars."""
    rows = sorted(
        map(tuple, df.selectExpr(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_files_table(
    spark: SparkSession, contents: Mapping[str, bytes], period: str = "2025-01"
) -> DataFrame:
    files = [
        {"file_id": file_id, "reporting_period": period, "landed_at": LANDED_AT}
        | {"source_file_name": name, "content": content}
        for file_id, (name, content) in enumerate(contents.items(), 1)
    ]
    return table(spark, "feed_files", files)


def list_published_folders(root: Path, period: str) -> list[str]:
    """Return a period's published folders in manifest order, collapsing consecutive duplicates."""
    manifests = (
        json.loads(path.read_text()) for path in sorted(root.glob("_manifests/*.json"))
    )
    return [
        folder
        for folder, _ in groupby(
            entries[period]["folder"] for entries in manifests if period in entries
        )
    ]


def read_published_files(root: Path, period: str, output: str) -> list[bytes]:
    """Read an output's part files, in name order, from the latest published version."""
    folders = list_published_folders(root, period)
    return [
        path.read_bytes()
        for folder in folders[-1:]
        for path in sorted((root / folder / output).glob("part-*"))
    ]


def make_hadoop_only_path(spark: SparkSession, folder: Path) -> str:
    """Return a ViewFS path to ``folder`` that only the Hadoop FileSystem API can open."""
    mount_table = f"mount{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", folder.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def make_csv_bytes(
    rows: Iterable[Sequence[str | None]], line_terminator: str = "\n"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode()


def make_workbook_bytes(rows: Iterable[Sequence[str | None]]) -> bytes:
    """Build an XLSX workbook whose cells are inline strings."""

    def render_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text, {"\r": "&#13;"})}</t></is></c>'
        )

    return workbook_from_xml(
        "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
    )


def workbook_from_xml(
    rows_xml: str, shared_strings: str = "", properties: str = ""
) -> bytes:
    """Build a workbook whose first sheet is ``sheet2.xml``. Cell styles 1 and 2 are dates; 3 is a number with a unit."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{rels_ns}">{properties}<sheets>
            <sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>""",
        "_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{rels_ns}/styles" Target="styles.xml"/>
            <Relationship Id="d" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>""",
        "sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "styles.xml": f"""<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="d/m/yy h:mm"/>
            <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>
            <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)

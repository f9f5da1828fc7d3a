"""Tests for the CSV and workbook decoders. The malformed files here are corrupted on purpose."""

import csv
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.sources.csv_file import parse_csv
from tallyward.sources.workbook import iter_workbook_records
from tests.builders import make_csv_bytes, make_workbook_bytes, workbook_from_xml

CELLS = st.none() | st.text(alphabet='ab ,"\\\n\r\t<&é診', min_size=1)
ROWS = st.lists(st.lists(CELLS, min_size=3, max_size=3), max_size=6)
HEADER = ["a", " b", "c,d"]


def parse_csv_records(content):
    header, records = parse_csv(content)
    return [header, *records.to_pylist()]


def parse_with_stdlib_csv(text):
    """Parse the same grammar with the standard library, masking lone CRs. Return None if the text is malformed."""
    masked = (
        (text.removeprefix("\N{BOM}") + "\n").replace("\r", "§").replace("§\n", "\r\n")
    )
    *records, last = filter(
        None, csv.reader(f"{line}\n" for line in f"{masked}END".split("\n"))
    )
    if last != ["END"] or not records or max(map(len, records)) > len(records[0]):
        return None
    header, *rows = ([cell.replace("§", "\r") for cell in cells] for cells in records)
    return [
        header,
        *(
            [cell or None for cell in row] + [None] * (len(header) - len(row))
            for row in rows
        ),
    ]


@settings(database=None, deadline=None, max_examples=1_000)
@given(st.sampled_from(["", "a,b,c\n"]), st.text('aé,,""\r\n\n\N{BOM}', max_size=25))
def test_csv_parser_matches_stdlib_on_arbitrary_text(prefix, body):
    try:
        actual = parse_csv_records((prefix + body).encode())
    except ValueError:
        actual = None
    assert actual == parse_with_stdlib_csv(prefix + body)


def test_lone_carriage_return_is_not_a_line_terminator():
    content = b'a,b\n1,Suite 4\rMain St\n\r"x,y\r\r\n'
    assert parse_csv_records(content) == [
        ["a", "b"],
        ["1", "Suite 4\rMain St"],
        ['\r"x', "y\r"],
    ]


@settings(database=None, deadline=None)
@given(ROWS, st.sampled_from(["\n", "\r\n"]))
def test_csv_round_trip(rows, line_terminator):
    assert list(
        parse_csv_records(make_csv_bytes([HEADER, *rows], line_terminator))
    ) == [HEADER, *rows]


@settings(database=None, deadline=None)
@given(ROWS)
def test_workbook_round_trip(rows):
    sheet = [HEADER, *rows, ["last", None, None]]
    assert list(iter_workbook_records(make_workbook_bytes(sheet))) == sheet


def test_csv_skips_empty_lines_pads_short_records_and_preserves_text():
    content = '\N{BOM}\na,b\r\n\r\n N/A ,""\n,\nx\\\n \n5" disk,last'.encode()
    assert list(parse_csv_records(content)) == [
        ["a", "b"],
        [" N/A ", None],
        [None, None],
        ["x\\", None],
        [" ", None],
        ['5" disk', "last"],
    ]


def test_csv_cells_have_no_length_limit():
    assert list(parse_csv_records(b"a\n" + b"x" * 300_000)) == [["a"], ["x" * 300_000]]


@pytest.mark.parametrize(
    "content",
    [
        "a,b\n1,2\n".encode("utf-16"),
        b"a\n\xff\n",
        b'a,b\n1,"open\n2,3\n',
        b'a,b\n1,"',
        b'"',
        b"a,b\n1,2,\n",
    ],
)
def test_malformed_csv_is_rejected(content):
    with pytest.raises(ValueError):
        list(parse_csv_records(content))


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>1234567893</v></c>", "1234567893"),
        ("<c><v>1234567890.0</v></c>", "1234567890"),
        ("<c><v>1.234567893E9</v></c>", "1234567893"),
        ("<c><v>0.10000000000000001</v></c>", "0.1"),
        ("<c><v>-2.5E-5</v></c>", "-0.000025"),
        ('<c s="1"><v>45723</v></c>', "2025-03-07 00:00:00"),
        ('<c s="2"><v>45723.524999999</v></c>', "2025-03-07 12:36:00"),
        ('<c s="1"><v>1</v></c>', "1900-01-01 00:00:00"),
        ('<c s="1"><v>1234567893</v></c>', "1234567893"),
        ('<c s="3"><v>12</v></c>', "12"),
        ('<c t="s" s="1"><v>1</v></c>', " two\rruns"),
        ('<c t="str"><f>A1</f><v>N/A</v></c>', "N/A"),
        ('<c t="b"><v>1</v></c>', "True"),
        ('<c t="d"><v>2025-03-07T10:00:00Z</v></c>', "2025-03-07 10:00:00"),
    ],
)
def test_workbook_cells_are_converted_to_strings(cell, text):
    shared_strings = "<si><t>Head</t></si><si><r><t> two_x000D_</t></r><r><t>runs</t></r><rPh><t>sound</t></rPh></si>"
    content = workbook_from_xml(
        f'<row><c t="s"><v>0</v></c></row><row>{cell}</row>', shared_strings
    )
    assert list(iter_workbook_records(content)) == [["Head"], [text]]


def test_workbook_supports_1904_date_system():
    rows = '<row><c><v>1</v></c></row><row><c s="1"><v>1</v></c></row>'
    content = workbook_from_xml(rows, properties='<workbookPr date1904="1"/>')
    assert list(iter_workbook_records(content))[1] == ["1904-01-02 00:00:00"]


def test_workbook_keeps_gaps_but_not_trailing_empty_rows():
    rows = """<row r="1"><c r="A1"><v>1</v></c><c r="AA1"><v>2</v></c></row>
        <row r="4"><c r="AA4"><v>3</v></c><c r="AB4"><v>4</v></c></row><row r="9"><c r="A9" s="1"/></row>"""
    header, *records = iter_workbook_records(workbook_from_xml(rows))
    assert (header[0], header[26], len(header)) == ("1", "2", 27)
    assert records == [[None] * 27, [None] * 27, [None] * 26 + ["3"]]


@pytest.mark.parametrize(
    "content",
    [
        b"not a workbook",
        make_workbook_bytes([["a"], ["b"]])[:-40],
        make_workbook_bytes([["a"], ["intact"]]).replace(b"intact", b"rotten"),
        workbook_from_xml("<row><c>"),
        workbook_from_xml('<row><c t="s"><v>7</v></c></row>'),
        workbook_from_xml('<row><c r="ZZZZZZZ1"><v>7</v></c></row>'),
    ],
    ids=[
        "no_archive",
        "cut_off",
        "wrong_checksum",
        "bad_xml",
        "unknown_string",
        "impossible_address",
    ],
)
def test_corrupt_workbooks_are_rejected(content):
    with pytest.raises(ValueError):
        list(iter_workbook_records(content))


@settings(max_examples=1_000, deadline=None)
@given(
    st.text(alphabet='aé,"\r\n\N{BOM}', max_size=40),
    st.sampled_from([b"", b"\n", b"\xc3"]),
    st.integers(1, 9),
)
def test_csv_parsing_is_independent_of_chunk_size(text, suffix, chunk_bytes):
    def parse_or_error():
        try:
            return parse_csv_records(text.encode() + suffix)
        except ValueError as error:
            return str(error)

    expected = parse_or_error()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tallyward.sources.csv_file._PIECE_BYTES", chunk_bytes)
        assert parse_or_error() == expected


def test_large_csv_peak_memory_overhead_is_below_file_size():
    content = b"name,address\n" + b'Ada Quill,"12 Long Road, Suite 3"\n' * 1_000_000
    tracemalloc.start()
    try:
        _, records = parse_csv(content)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(records) == 1_000_000 and records[-1].as_py() == [
        "Ada Quill",
        "12 Long Road, Suite 3",
    ]
    assert peak - records.nbytes < len(content)

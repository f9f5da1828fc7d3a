"""Parse a single CSV file inside a task.

Spark's CSV source maps every file to one header by position, does not number rows and cannot reject
an individual malformed file, so each file is parsed separately. Parsing is vectorized and its arrays use many
times more memory than the raw text, so large files are processed in record-aligned splits.

Records end at LF or CRLF; a lone CR is data, unless it is the file's last byte. A cell is quoted only
if it starts with a quote; elsewhere a quote is a literal character.
"""

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Record = list[str | None]

_PIECE_BYTES = 2**20
_QUOTED_FIELD_PATTERN = re.compile(rb'"(?<![^,\n]")(?:[^"]++|"")*+(?P<closing>")?')
_UNCLOSED_QUOTE_MESSAGE = "a quoted cell is never closed"
_QUOTE, _COMMA, _CR, _LF = b'",\r\n'


def parse_csv(content: bytes) -> tuple[list[str], pa.ListArray]:
    """Return the header and the records, padded to the header's width. Empty and missing cells are null.

    Raises ``ValueError`` for invalid UTF-8, a missing header, an unclosed quote or a record wider than the header.
    """
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for start in range(0, len(content), _PIECE_BYTES):
            decoder.decode(
                content[start : start + _PIECE_BYTES],
                final=start + _PIECE_BYTES >= len(content),
            )
    except UnicodeDecodeError:
        # A full decode also fails, but reports the error offset relative to the whole file.
        content.decode()
        raise
    parsed_splits = []
    for start, end in list(_iter_split_bounds(content)):
        width = len(parsed_splits[0][0]) if parsed_splits else None
        if (
            records := _parse_records(
                content[start:end] + b"\n", width, sum(map(len, parsed_splits))
            )
        ) is not None:
            parsed_splits.append(records)
    if not parsed_splits:
        raise ValueError("there is no header")
    records = (
        pa.concat_arrays(parsed_splits) if len(parsed_splits) > 1 else parsed_splits[0]
    )
    return [name or "" for name in records[0].as_py()], records[1:]


def _iter_split_bounds(content: bytes) -> Iterator[tuple[int, int]]:
    """Yield record-aligned byte ranges. A range exceeds ``_PIECE_BYTES`` only to fit an oversized record."""
    start = len(codecs.BOM_UTF8) * content.startswith(codecs.BOM_UTF8)
    window_size = _PIECE_BYTES
    while start + window_size < len(content):
        window = content[start : start + window_size]
        line_ends = np.flatnonzero(
            (np.frombuffer(window, np.uint8) == _LF) & ~get_quoted_mask(window)
        )
        if len(line_ends):
            yield start, (start := start + int(line_ends[-1]) + 1)
        window_size = _PIECE_BYTES if len(line_ends) else 2 * window_size
    if len(content) > _PIECE_BYTES and get_quoted_mask(content[start:] + b"\n")[-1]:
        raise ValueError(_UNCLOSED_QUOTE_MESSAGE)
    yield start, len(content)


def _parse_records(
    content: bytes, width: int | None, record_offset: int
) -> pa.ListArray | None:
    """Parse one split, or return None if it has no records. Without ``width``, infer it from the first (header) record."""
    data = np.frombuffer(content, np.uint8)
    is_quoted, is_syntax = _get_quote_masks(content)
    if is_quoted[-1]:
        raise ValueError(_UNCLOSED_QUOTE_MESSAGE)

    is_line_end = (data == _LF) & ~is_quoted
    is_cell_end = (data == _COMMA) & ~is_quoted
    is_syntax |= is_line_end | is_cell_end
    is_syntax[:-1] |= is_line_end[1:] & (data[:-1] == _CR)
    is_cell_end[find_record_ends(data, is_quoted)] = True
    cell_ends = np.flatnonzero(is_cell_end)
    last_cell_indices = np.flatnonzero(is_line_end[cell_ends])
    if not len(last_cell_indices):
        return None
    widths = np.diff(last_cell_indices, prepend=-1)
    width = width or widths[0]
    if widths[record_index := np.argmax(widths > width)] > width:
        raise ValueError(
            f"record {record_offset + record_index} has {widths[record_index]} cells, but the header has {width}"
        )

    # Pad short records by repeating the end offset of their last cell, which leaves the missing cells empty.
    cell_indices = np.minimum(
        (last_cell_indices - widths + 1)[:, None] + np.arange(width),
        last_cell_indices[:, None],
    )
    offsets = np.append(
        0,
        (cell_ends - np.searchsorted(np.flatnonzero(is_syntax), cell_ends))[
            cell_indices
        ],
    ).astype(np.int32)
    buffers = (
        np.packbits(np.diff(offsets) > 0, bitorder="little"),
        offsets,
        data[~is_syntax],
    )
    cells = pa.Array.from_buffers(
        pa.string(), cell_indices.size, list(map(pa.py_buffer, buffers))
    )
    return pa.ListArray.from_arrays(
        np.arange(0, cell_indices.size + 1, width, dtype=np.int32), cells
    )


def find_record_ends(data: np.ndarray, is_quoted: np.ndarray) -> np.ndarray:
    """Return the positions of the line feeds that terminate a record, skipping empty lines."""
    line_ends = np.flatnonzero((data == _LF) & ~is_quoted)
    return line_ends[np.diff(line_ends, prepend=-1) > 1 + (data[line_ends - 1] == _CR)]


def get_quoted_mask(content: bytes) -> np.ndarray:
    """Return a mask of the bytes in the quoted part of a cell. ``content`` must start at a record boundary."""
    return _get_quote_masks(content)[0]


def _get_quote_masks(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the quoted bytes and of the syntax quotes: enclosing quotes and the first of each escaped pair."""
    quote_bounds = np.fromiter(
        (
            bound
            for match in _QUOTED_FIELD_PATTERN.finditer(content)
            for bound in match.span()
        ),
        np.int64,
    )
    toggles = np.zeros(len(content) + 1, bool)
    is_syntax = np.zeros(len(content), bool)
    if not len(quote_bounds):
        return toggles[:-1], is_syntax
    toggles[quote_bounds] = True
    is_quoted = np.logical_xor.accumulate(toggles[:-1])
    quote_positions = np.flatnonzero(
        (np.frombuffer(content, np.uint8) == _QUOTE) & is_quoted
    )
    is_syntax[quote_bounds[::2]] = is_syntax[quote_positions[1::2]] = True
    return is_quoted, is_syntax

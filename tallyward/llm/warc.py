"""Write pages as WARC 1.1 archives with revisit records, and read archives back with recovery from corruption."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, takewhile
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.operators.joins import lookup_join
from tallyward.runtime import (
    get_hadoop_fs_and_path,
    map_batches,
    scratch_folder,
    utc_now,
    written,
)
from tallyward.storage import TaskFileSystem, qualify_path, is_accessible_from_tasks

QUARANTINED_TYPE = "quarantined"
STREAMING_THRESHOLD_BYTES = 2**27
ENTRY_SCHEMA = """archive string, offset bigint, length bigint, record_type string, problem string, record_id string,
    url string, page_id bigint, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"""

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE_RE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_LINE_BYTES = len(b"WARC/1.1\r\n")
_RESYNC_RE = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_RE.pattern)
_BLANK_LINE = b"\r\n\r\n"
# A header ends at a blank line, or is truncated by a NUL byte, a gzip member or another record.
_HEADER_END_RE = re.compile(
    rb"\r\n(?:\r\n|" + _VERSION_LINE_RE.pattern + rb")|\0|" + re.escape(_GZIP_MAGIC)
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DIGEST_FIELDS = ("warc-block-digest", "warc-payload-digest")
_GZIP_WBITS = 31
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_READ_BYTES = 2**13
_CHUNK_BYTES = 2**23
_BUFFER_BYTES = 2**22
_BATCH_BYTES = 2**22
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems that Arrow supports.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "gs": "gs",
    "s3": "s3",
    "s3a": "s3",
}


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The affected byte range is quarantined."""


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory ``path``.

    Each record is a separate gzip member, compressed at ``level``, with the UTF-8 encoded HTML as its payload.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id is written as a
    response record and the others as revisit records that refer to it.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Null ids rank lowest. Rows that tie for the largest id, such as duplicate rows, are all written as
    responses. Pages are never truncated. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    payload_expr = "binary(coalesce(string(html), '')) AS payload"
    pages_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", payload_expr
    )
    pages_df = pages_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates_df = (
        pages_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    with scratch_folder(spark, "warc") as temp_dir:
        joined_df = lookup_join(
            pages_df,
            written(duplicates_df, f"{temp_dir}/repeated"),
            ["content"],
            spread_by=["page_id"],
        )
        serialize = partial(
            _serialize_batches,
            date=f"{date or utc_now():%Y-%m-%dT%H:%M:%SZ}",
            level=level,
        )
        members = map_batches(
            joined_df.select("page_id", "url", "payload", "original"),
            serialize,
            "member binary",
        )
        (
            _write_in_tasks
            if is_accessible_from_tasks(spark, path)
            else _write_through_spark
        )(members, path)


def _write_in_tasks(members: DataFrame, path: str) -> None:
    """Stream each partition's gzip members to one archive, atomically. A retried task overwrites its own output."""
    spark = members.sparkSession
    output_dir, (file_system, hadoop_path) = qualify_path(
        spark, path
    ), get_hadoop_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b"".join(batch["member"].to_pylist()) for batch in batches if len(batch)
        )
        if first_chunk := next(chunks, None):
            file_name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
            TaskFileSystem().put_all(
                f"{output_dir}/{file_name}", chain([first_chunk], chunks)
            )
            yield pa.record_batch({"name": [file_name]})

    file_system.mkdirs(hadoop_path)
    terminated_df = members.select(F.concat("member", F.lit(b"\0")).alias("member"))
    map_batches(terminated_df, write_archive, "name string").write.format("noop").mode(
        "append"
    ).save()
    file_system.create(hadoop_path.suffix("/_SUCCESS")).close()


def _write_through_spark(members: DataFrame, path: str) -> None:
    """Write archives with Spark's text writer, for file systems that Arrow does not support.

    The text writer passes bytes through unchanged, but its part files must be renamed afterwards.
    """
    spark = members.sparkSession
    members.select(F.col("member").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    file_system, output_dir = get_hadoop_fs_and_path(spark, path)
    for status in file_system.globStatus(output_dir.suffix("/part-*.txt")):
        part_path = status.getPath()
        archive_path = output_dir.suffix(
            f"/{part_path.getName().removesuffix('.txt')}.warc.gz"
        )
        if status.getLen() and not file_system.rename(part_path, archive_path):
            raise OSError(f"Could not name the archive {archive_path}.")


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    payloads: bool = True,
    stream_above: int | None = STREAMING_THRESHOLD_BYTES,
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files into one ``ENTRY_SCHEMA`` row per valid record or corrupt byte range.

    A record is valid if its gzip checksum, version line, fields, length, terminator and digests all pass validation.
    After a failure, the reader resynchronizes at the next gzip member or version line that starts a valid record. The
    skipped bytes are reported as a ``QUARANTINED_TYPE`` row with their ``offset``, ``length`` and first ``problem``.
    Entries inside a gzip member have that member's offset and length. If a member is truncated or corrupt, the leading
    records that pass their own digest checks are recovered and only the remainder is quarantined.

    ``payload_digest`` is a base32 SHA-1. For revisit records, it and ``payload_bytes`` describe the original payload.
    If ``payloads`` is false, payloads are validated but not returned. Members, headers and records have no size limit.

    Spark loads files of up to ``stream_above`` bytes fully into memory. Tasks open larger files directly, using Arrow's
    credentials, and stream them one record at a time. The results are the same. If ``stream_above`` is ``None`` or
    Arrow does not support the file system, all files are loaded fully and must be under 2 GB.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files_df = reader.load(path)
    if (
        stream_above is not None
        and get_hadoop_fs_and_path(spark, path)[0].getUri().getScheme()
        in _ARROW_SCHEMES
    ):
        is_large = F.col("length") > stream_above
        large_files_df = files_df.where(is_large).withColumn(
            "content", F.lit(None).cast("binary")
        )
        files_df = (
            files_df
            if large_files_df.isEmpty()
            else large_files_df.union(files_df.where(~is_large))
        )
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for entry in _salvage_file(file_path, content):
                    payload = entry.get("payload") if payloads else None
                    buffer.append(entry | {"archive": file_path, "payload": payload})
                    buffered_bytes += 512 + len(payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return map_batches(files_df.select("path", "content"), parse_batches, ENTRY_SCHEMA)


def salvage(archive: bytes | BinaryIO, members: bool = True) -> Iterator[dict]:
    """Yield the valid records and quarantined byte ranges of an archive, which together cover every byte.

    Gzip members are decompressed only if ``members`` is true.
    """
    file = io.BytesIO(archive) if isinstance(archive, bytes) else archive
    offset, quarantined, file_size = 0, None, file.seek(0, io.SEEK_END)
    while offset < file_size:
        try:
            if (
                members
                and _read_bytes_at(file, offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            ):
                entries, end = _GzipMemberReader(file, offset).entries()
            else:
                record, end = _read_record(file, offset, file_size)
                entries = [record]
        except _CorruptRecordError as error:
            quarantined = quarantined or {
                "record_type": QUARANTINED_TYPE,
                "offset": offset,
                "problem": str(error),
            }
            offset = _find_pattern(file, _RESYNC_RE, offset + 1, file_size) or file_size
            continue
        if quarantined:
            yield quarantined | {"length": offset - quarantined["offset"]}
        yield from (
            entry | {"offset": offset, "length": end - offset} for entry in entries
        )
        offset, quarantined = end, None
    if quarantined:
        yield quarantined | {"length": offset - quarantined["offset"]}


def _salvage_file(file_path: str, content: pa.BinaryScalar) -> Iterator[dict]:
    """Run ``salvage`` on the ``content`` loaded by Spark or, if it is null, on the file at the given Hadoop path."""
    if content.is_valid:
        source = pa.BufferReader(content.as_buffer())
    else:
        scheme, authority, uri_path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", file_path, re.DOTALL
        ).groups("")
        file_system, arrow_path = FileSystem.from_uri(
            f"{_ARROW_SCHEMES[scheme]}://{authority}{quote(uri_path)}"
        )
        source = file_system.open_input_file(arrow_path)
    with io.BufferedReader(source, _BUFFER_BYTES) as file:
        yield from salvage(file)


def _serialize_batches(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Serialize rows to gzip members without their trailing NUL byte, which the writer restores as a line separator.

    That byte is the most significant byte of the uncompressed size. When it is nonzero, for records of 16 MB or more,
    an empty member is appended so that the output still ends in NUL.
    """
    empty_member = zlib.compress(b"", level, _GZIP_WBITS)
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=512):
            members = (
                zlib.compress(_record(date=date, **row), level, _GZIP_WBITS)
                for row in chunk.to_pylist()
            )
            lines = [
                (member + empty_member if member[-1] else member)[:-1]
                for member in members
            ]
            yield pa.record_batch({"member": pa.array(lines, pa.binary())})


def _record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    digest = _sha1_base32(payload)
    target_uri = _target(url)
    is_revisit = original is not None and original["page_id"] != page_id
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, target_uri, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(
                original["page_id"], _target(original["url"]), digest
            ),
            "WARC-Refers-To-Target-URI": _target(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, _BLANK_LINE])


def _target(url: str | None) -> str:
    return quote(url, _URL_SAFE_CHARS) if url else "about:blank"


def _make_record_id(page_id: int | None, target_uri: str, digest: str) -> str:
    """Build a deterministic record id, so retried tasks write the same ids and a revisit can reference its response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {page_id} {digest}').urn}>"


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_bytes_at(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def _find_pattern(
    file: BinaryIO, pattern: re.Pattern, start: int, end: int
) -> int | None:
    """Return the offset of the next match of ``pattern``, or ``None`` if there is none.

    Reads overlap by two version lines, so matches up to that length are found across read boundaries.
    """
    for offset in range(start, end, _READ_BYTES):
        if match := pattern.search(
            _read_bytes_at(file, offset, _READ_BYTES + 2 * _VERSION_LINE_BYTES)
        ):
            return offset + match.start()
    return None


class _GzipMemberReader:
    """A seekable file-like view of the gzip member at ``offset``, decompressed in chunks to bound memory use.

    An initial pass determines ``size``, ``end`` and any ``problem``, and checkpoints the decompressor before each chunk
    of a few megabytes. Reads decompress a chunk again from its checkpoint, unless it is one of the two cached chunks.
    """

    def __init__(self, file: BinaryIO, offset: int) -> None:
        self._file = file
        self._at = offset
        self._position = 0
        self._marks = []
        self._held = {}
        self.size = 0
        self.end = offset
        self.problem = None
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not (decompressor.eof or self.problem):
            self._marks.append((self.size, self.end, decompressor))
            content, self.end, decompressor, self.problem = self._inflate(
                self.end, decompressor
            )
            self._held = {self.size: content}
            self.size += len(content)

    def entries(self) -> tuple[Iterator[dict], int]:
        """Return the member's entries and the file offset where they end.

        For a truncated or corrupt member, only the leading digest-verified records are returned.
        """
        if not self.problem:
            return salvage(self, members=False), self.end
        verified_entries = takewhile(
            lambda entry: entry.get("is_proven"), salvage(self, members=False)
        )
        self.size = sum(entry["length"] for entry in verified_entries)
        if not self.size:
            raise _CorruptRecordError(self.problem)
        return salvage(self, members=False), max(
            self._at + 1, self._packed_position(self.size - 1) - _VERSION_LINE_BYTES
        )

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        self._position = position + self.size * (whence == io.SEEK_END)
        return self._position

    def read(self, size: int) -> bytes:
        parts = []
        end = min(self._position + size, self.size)
        while self._position < end:
            start, file_offset, decompressor = self._mark_before(self._position)
            if start not in self._held:
                self._held = dict(
                    [
                        self._held.popitem(),
                        (start, self._inflate(file_offset, decompressor)[0]),
                    ]
                )
            parts.append(self._held[start][self._position - start : end - start])
            self._position += len(parts[-1])
        return b"".join(parts)

    def _mark_before(self, position: int) -> tuple[int, int, Any]:
        return self._marks[bisect_right(self._marks, position, key=itemgetter(0)) - 1]

    def _inflate(
        self, start: int, checkpoint: Any, bytewise_from: int | None = None
    ) -> tuple[bytes, int, Any, str | None]:
        """Decompress one chunk and return its content, end offset, decompressor state and any error message.

        A read that fails to decompress is retried byte by byte.
        """
        decompressor = checkpoint.copy()
        parts = []
        size = 0
        offset = start
        while not decompressor.eof and size < _CHUNK_BYTES:
            compressed = _read_bytes_at(
                self._file,
                offset,
                _READ_BYTES if bytewise_from is None or offset < bytewise_from else 1,
            )
            if not compressed:
                return b"".join(parts), offset, decompressor, "gzip member is cut off"
            try:
                parts.append(decompressor.decompress(compressed))
            except zlib.error:
                if bytewise_from is None:
                    return self._inflate(start, checkpoint, offset)
                return b"".join(parts), offset, decompressor, "gzip member is corrupt"
            offset = offset + len(compressed)
            size = size + len(parts[-1])
        return (
            b"".join(parts),
            offset - len(decompressor.unused_data),
            decompressor,
            None,
        )

    def _packed_position(self, position: int) -> int:
        """Return the compressed file offset that corresponds to the decompressed ``position``."""
        decompressed_bytes, file_offset, checkpoint = self._mark_before(position)
        decompressor = checkpoint.copy()
        while decompressed_bytes < position:
            compressed = _read_bytes_at(self._file, file_offset, _READ_BYTES)
            decompressed_bytes += len(
                decompressor.decompress(compressed, position - decompressed_bytes)
            )
            file_offset += len(compressed) - len(decompressor.unconsumed_tail)
        return file_offset


def _read_header(
    file: BinaryIO, offset: int, file_size: int
) -> tuple[dict[str, str], int]:
    """Return the header fields of the record at ``offset`` and the start offset of its content block."""
    if not _VERSION_LINE_RE.match(_read_bytes_at(file, offset, _VERSION_LINE_BYTES)):
        raise _CorruptRecordError("no version line")
    end = _find_pattern(file, _HEADER_END_RE, offset, file_size)
    if end is None or _read_bytes_at(file, end, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("header is cut off")
    header = _read_bytes_at(file, offset, end - offset)[_VERSION_LINE_BYTES:]
    # The end of a URL can look like a version line, so treat a match as a new record only if a full header follows.
    if (match := _VERSION_LINE_RE.search(header)) and _has_mandatory_fields(
        _parse_header_fields(header[match.end() :])
    ):
        raise _CorruptRecordError("header is cut off")
    return _parse_header_fields(header), end + len(_BLANK_LINE)


def _read_record(file: BinaryIO, offset: int, file_size: int) -> tuple[dict, int]:
    """Read and validate the record at ``offset``, and return it with its end offset."""
    fields, start = _read_header(file, offset, file_size)
    length = _parse_bigint(fields.get("content-length"))
    if length is None or length < 0 or not _has_mandatory_fields(fields):
        raise _CorruptRecordError("mandatory field is missing")
    if (
        start + length > file_size
        or _read_bytes_at(file, start + length, len(_BLANK_LINE)) != _BLANK_LINE
    ):
        raise _CorruptRecordError("block has the wrong length")
    payload = block = _read_bytes_at(file, start, length)
    if not _digest_matches(fields.get("warc-block-digest"), block):
        raise _CorruptRecordError("block digest differs")

    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        http_fields = _parse_header_fields(http_header)
    expected_digest = fields.get("warc-payload-digest")
    if fields["warc-type"] == "revisit":
        size = _parse_bigint(http_fields.get("content-length"))
        digest = expected_digest and expected_digest.partition(":")[2].upper()
    elif (
        "transfer-encoding" in http_fields
        or "warc-truncated" in fields
        or _digest_matches(expected_digest, payload)
    ):
        size, digest = len(payload), _sha1_base32(payload)
    else:
        raise _CorruptRecordError("payload digest differs")
    record = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_bigint(fields.get("warc-page-id")),
        "refers_to": _parse_bigint(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
        "is_proven": any(
            fields.get(name, "").lower().startswith(_DIGEST_ALGORITHMS)
            for name in _DIGEST_FIELDS
        ),
    }
    return record, start + length + len(_BLANK_LINE)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.lower(): value.strip() for name, _, value in lines}


def _has_mandatory_fields(fields: dict[str, str]) -> bool:
    return all(map(fields.get, _MANDATORY_FIELDS))


def _parse_bigint(text: str | None) -> int | None:
    """Parse a field value as a bigint, returning ``None`` if it is missing, not an integer or out of range."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _digest_matches(expected_digest: str | None, content: bytes) -> bool:
    """Check ``content`` against an ``algorithm:value`` digest in base32 or hex. Missing or unsupported digests pass."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")

"""File I/O that Spark's readers and writers do not cover: files that tasks name or list, and small control records."""

import io
import json
import os
import re
import uuid
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

from tallyward.runtime import get_hadoop_fs_and_path

Record = dict[str, Any]

_QUALIFIED_PATH_PATTERN = re.compile(
    r"(?s)(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)"
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# In these object stores an upload is atomic, whereas a rename is a copy.
_OBJECT_STORES = ("s3", "gcs")


class TaskFileSystem:
    """Arrow-based file access for Spark tasks, using paths from ``qualify_path``.

    Supports mounted directories, HDFS, S3, GCS and Azure.
    """

    def __init__(self) -> None:
        self._stores: dict[str, tuple[fs.FileSystem, str]] = {}

    def listing(self, directory: str) -> list[fs.FileInfo]:
        """List the files directly in ``directory``, including empty and hidden ones, or ``[]`` if it is missing."""
        file_system, location = self.resolve(directory)
        entries = file_system.get_file_info(
            fs.FileSelector(location, allow_not_found=True)
        )
        return [entry for entry in entries if entry.is_file]

    def open(self, path: str) -> pa.NativeFile:
        file_system, location = self.resolve(path)
        return file_system.open_input_stream(location, compression=None)

    def open_seekable(self, path: str) -> io.BufferedReader:
        file_system, location = self.resolve(path)
        return io.BufferedReader(file_system.open_input_file(location))

    def read(self, path: str) -> bytes:
        with self.open(path) as stream:
            return stream.read()

    def put(self, path: str, content: bytes) -> None:
        """Write ``content`` to ``path`` atomically. Safe for concurrent attempts of the same task."""
        file_system, location = self.resolve(path)
        parent = location.rpartition("/")[0]
        write_path = (
            location
            if file_system.type_name in _OBJECT_STORES
            else f"{parent}/.attempt-{uuid.uuid4().hex}"
        )
        if write_path != location:
            file_system.create_dir(parent)
        with file_system.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)
        if write_path != location:
            file_system.move(write_path, location)

    def share(self, path: str, content: bytes, existing_path: str) -> bool:
        """Hard-link ``path`` to ``existing_path`` if that file matches ``content`` and hard links are supported."""
        (file_system, location), (_, source) = self.resolve(path), self.resolve(
            existing_path
        )
        if file_system.type_name != "local":
            return False
        temp_path = Path(location).with_name(f".attempt-{uuid.uuid4().hex}")
        try:
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            # Compare the link rather than the source, which another job may replace concurrently.
            os.link(source, temp_path)
        except OSError:
            return False
        try:
            if (
                is_equal := temp_path.stat().st_size == len(content)
                and temp_path.read_bytes() == content
            ):
                temp_path.replace(location)
        finally:
            temp_path.unlink(missing_ok=True)
        return is_equal

    def put_all(self, path: str, chunks: Iterable[bytes]) -> None:
        """Like ``put``, but stream content of any size. The parent directory must exist.

        If iterating over ``chunks`` raises, ``path`` is left unchanged.
        """
        file_system, location = self.resolve(path)
        temp_path = f"{location.rpartition('/')[0]}/.attempt-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        file_system.move(temp_path, location)

    def resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, uri_path = _QUALIFIED_PATH_PATTERN.fullmatch(path).groups("")
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root_uri not in self._stores:
            self._stores[root_uri] = fs.FileSystem.from_uri(root_uri)
        file_system, prefix = self._stores[root_uri]
        return file_system, prefix.rstrip("/") + uri_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that it resolves the same way on every node."""
    file_system, location = get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(location).toString()


def is_accessible_from_tasks(spark: SparkSession, path: str) -> bool:
    """Return whether ``TaskFileSystem`` can open the file system of ``path``."""
    try:
        TaskFileSystem().resolve(qualify_path(spark, path))
    except (pa.ArrowException, OSError):
        return False
    return True


def list_file_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names in ``directory`` that match the glob ``pattern``. Use only for small listings."""
    file_system, location = get_hadoop_fs_and_path(spark, f"{directory}/{pattern}")
    return sorted(
        entry.getPath().getName() for entry in file_system.globStatus(location) or ()
    )


def read_json_record(spark: SparkSession, path: str) -> Record | None:
    """Read the JSON record at ``path``, or return None if it does not exist."""
    file_system, location = get_hadoop_fs_and_path(spark, path)
    try:
        stream = file_system.open(location)
    except Py4JJavaError:
        if file_system.exists(location):
            raise
        return None
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_record(spark: SparkSession, path: str, record: Record) -> bool:
    """Atomically write a JSON record unless ``path`` exists. Only one of any concurrent writers succeeds.

    This relies on a hard link in mounted directories, and elsewhere on a rename that never overwrites, as on HDFS.
    """
    file_system, location = get_hadoop_fs_and_path(spark, path)
    target = file_system.makeQualified(location)
    content = json.dumps(record, indent=1).encode()
    temp_path = target.getParent().suffix(f"/.offer-{uuid.uuid4().hex}")
    if target.toUri().getScheme() == "file":
        return _link_if_absent(
            Path(temp_path.toUri().getPath()), Path(target.toUri().getPath()), content
        )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.exists(target) and file_system.rename(temp_path, target):
        return True
    file_system.delete(temp_path, False)
    if not file_system.exists(target):
        raise OSError(f"Could not create {path}.")
    return False


def _link_if_absent(temp_path: Path, target: Path, content: bytes) -> bool:
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(content)
    try:
        os.link(temp_path, target)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True

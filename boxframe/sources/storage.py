"""Single-file I/O on local disks, HDFS and object stores, using the same paths and URIs as Spark."""

import functools
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

BUFFER_BYTES = 1 << 20

_TEMP_FILE_MARKER = ".draft-"
_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-zA-Z][a-zA-Z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?",
    re.DOTALL,
)
# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Add a URI scheme to a path so that Spark's writers and Python tasks resolve it to the same location."""
    folder = os.fspath(folder).rstrip("/")
    if _URI_PATTERN.fullmatch(folder):
        return folder
    default_fs = _get_default_file_system(spark)
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(folder)}"
    if not folder.startswith("/"):
        raise ValueError(f"Give an absolute path on {default_fs} instead of {folder!r}")
    return default_fs.rstrip("/") + folder


def open_file(address: str, buffered: bool = True) -> NativeFile:
    """Open a file for sequential reading. The bytes are never decompressed, regardless of the file extension."""
    file_system, path = resolve_file_system(address)
    return file_system.open_input_stream(
        path, compression=None, buffer_size=BUFFER_BYTES if buffered else None
    )


@contextmanager
def create_file(address: str) -> Iterator[NativeFile]:
    """Write a file atomically, so that it appears at its final path only once complete.

    Each attempt writes to its own hidden temp file, so retried and speculative tasks cannot interleave their output.
    """
    file_system, path = resolve_file_system(address)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/{_TEMP_FILE_MARKER}{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def file_size(address: str) -> int:
    file_system, path = resolve_file_system(address)
    return file_system.get_file_info(path).size


def file_exists(address: str) -> bool:
    file_system, path = resolve_file_system(address)
    return file_system.get_file_info(path).is_file


def list_names(folder: str) -> list[str]:
    """Return the sorted, non-hidden names directly inside a directory, or an empty list if it does not exist."""
    file_system, path = resolve_file_system(folder)
    entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(
        entry.base_name for entry in entries if not entry.base_name.startswith(".")
    )


def list_entries(
    folder: str, recursive: bool
) -> list[tuple[str, int | None, int | None]]:
    """Return the path, size and modification time of each entry in a directory.

    Hidden and empty files are included, but temp files from ``create_file`` are not. Directories have a size of None.
    """
    file_system, path = resolve_file_system(folder)
    entries = file_system.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    non_temp_entries = (
        entry for entry in entries if not entry.base_name.startswith(_TEMP_FILE_MARKER)
    )
    return [
        (folder + entry.path[len(path) :], entry.size, entry.mtime_ns)
        for entry in non_temp_entries
    ]


def resolve_file_system(address: str) -> tuple[fs.FileSystem, str]:
    """Split a URI or local path into its file system and path.

    This is done manually because a URI parser would decode the '%' and '+' that object keys may contain.
    """
    uri_match = _URI_PATTERN.fullmatch(address)
    if uri_match is None:
        return fs.LocalFileSystem(), os.path.abspath(address)
    if uri_match["scheme"] == "file":
        return fs.LocalFileSystem(), uri_match["path"]
    file_system, root = _get_file_system(
        _ARROW_SCHEMES.get(uri_match["scheme"], uri_match["scheme"]),
        uri_match["authority"] or "",
    )
    return file_system, root.rstrip("/") + (uri_match["path"] or "")


@functools.lru_cache(maxsize=64)
def _get_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")


@functools.lru_cache(maxsize=8)
def _get_default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first()["value"]

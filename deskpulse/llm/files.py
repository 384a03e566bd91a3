"""Read and write binary files directly from tasks, since Spark has no binary file sink.

I/O goes through Arrow file systems (local or mounted, HDFS, S3, GCS, Azure), which read credentials from the executor
environment.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_path(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading. ``location`` must include a URI scheme."""
    filesystem, path = _resolve_path(location)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``location`` on success, so that task retries are safe."""
    filesystem, path = _resolve_path(location)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)

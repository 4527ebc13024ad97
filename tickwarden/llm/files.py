"""Binary file I/O for tasks, on storage shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``uri`` on success, so failed tasks can be retried safely."""
    file_system, path = fs.FileSystem.from_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, memory-mapping it if it is on a locally mounted file system."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )

"""Helpers for reading and writing Arrow IPC files on shared storage from within tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def unique_file_name(stem: str) -> str:
    """Generate a unique file name per task attempt, so a retry never sees a partial write."""
    return f"{stem}-{uuid4().hex}.arrow"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file" or path.startswith("/"):
        return fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


@contextmanager
def create(path: str, schema: pa.Schema) -> Iterator[pa.RecordBatchFileWriter]:
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    with filesystem.open_output_stream(fs_path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        yield writer


def open_mapped(path: str) -> pa.RecordBatchFileReader:
    """Open a file for random access, using a memory map if local and range reads otherwise."""
    filesystem, fs_path = _resolve_filesystem(path)
    return pa.ipc.open_file(filesystem.open_input_file(fs_path))

"""Files that tasks write to and read from a shared store by its URI."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


# Names that Hadoop gives to stores which the file library knows by another name.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path, and the path in it."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if colon else uri).lstrip("/")
    if scheme == "dbfs":  # mounted on every machine that has such a store
        return fs.LocalFileSystem(), "/dbfs/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{_SCHEMES.get(scheme, scheme)}:{rest}")


@contextmanager
def written(uri: str) -> Iterator[pa.NativeFile]:
    """A file to write that appears under its name only when complete, so a task may run again or twice."""
    files, path = store(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    try:
        with files.open_output_stream(part) as out:
            yield out
        files.move(part, path)
    except BaseException:
        files.delete_file(part)
        raise


def opened(uri: str) -> pa.NativeFile:
    """A file for random access; a local one is mapped into memory."""
    files, path = store(uri)
    return pa.memory_map(path) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(path)

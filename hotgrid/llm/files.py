"""Files that tasks write and read themselves, in whatever store the shared folder lies.

Spark has no sink for archives or custom binary files, so tasks write them with
pyarrow's filesystems. A task never writes to a name another attempt may use:
each attempt makes a new name and returns it in its rows, and only names in the
stored rows are ever read. An attempt that dies leaves a file nobody refers to.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The filesystem of `uri` and the path within it; plain paths and `file:` are local."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A file name in `folder` that no other task or attempt uses; creates the folder."""
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def read_range(uri: str, offset: int, length: int) -> bytes:
    store, path = open_store(uri)
    with store.open_input_file(path) as f:
        return f.read_at(length, offset)

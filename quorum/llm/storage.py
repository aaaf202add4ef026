"""Binary files on the storage that the cluster shares, by URI."""

from __future__ import annotations

from uuid import uuid4

from pyarrow import fs


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def new_file(folder: str, suffix: str) -> str:
    """The URI of a file that nothing else writes, not even another attempt at the same task."""
    system, path = open_storage(folder)
    system.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/{uuid4().hex}{suffix}"

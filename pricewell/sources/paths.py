"""Files as Python data sources see them, by the path forms that Spark accepts."""

from __future__ import annotations

# Hadoop's names of stores that Arrow knows by another scheme.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def file_system(path: str):
    """(Arrow file system, path in it) of a plain path, `file:` path or store URI."""
    from pyarrow import fs
    scheme, colon, rest = path.partition(":")
    if scheme == "file" and colon:
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
    return fs.LocalFileSystem(), path

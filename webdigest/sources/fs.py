"""File-system access by URI (local, HDFS, S3) through ``pyarrow.fs``.

Used on executors for object writes and moves, and on the driver only for
small files such as markers.
"""

from __future__ import annotations

import posixpath
import uuid


def normalize_uri(uri: str) -> str:
    """A URI ``pyarrow`` understands: ``s3a://`` becomes ``s3://``, ``file:/x`` becomes ``file:///x``."""
    if uri.startswith("s3a://"):
        return "s3://" + uri[len("s3a://"):]
    if uri.startswith("file:") and not uri.startswith("file://"):
        return "file://" + uri[len("file:"):]
    if uri.startswith("/"):
        return "file://" + uri
    return uri


def filesystem(uri: str):
    """``(FileSystem, path)`` for a URI."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(normalize_uri(uri))


def exists(uri: str) -> bool:
    from pyarrow import fs

    filesystem_, path = filesystem(uri)
    return filesystem_.get_file_info(path).type != fs.FileType.NotFound


def parent(path: str) -> str:
    return posixpath.dirname(path)


def list_names(folder: str) -> list[str]:
    """Names of the files in a folder; none if it is missing."""
    from pyarrow import fs

    filesystem_, path = filesystem(folder)
    return [f.base_name for f in filesystem_.get_file_info(fs.FileSelector(path, allow_not_found=True))]


def read_text(uri: str) -> str | None:
    """The content of a small file, or None if it is missing."""
    if not exists(uri):
        return None
    filesystem_, path = filesystem(uri)
    with filesystem_.open_input_stream(path) as source:
        return source.read().decode("utf-8")


def _write(uri: str, fill) -> None:
    filesystem_, path = filesystem(uri)
    filesystem_.create_dir(parent(path), recursive=True)
    # A name of its own: tasks may write the same file at the same time.
    unfinished = f"{parent(path)}/.{posixpath.basename(path)}.{uuid.uuid4().hex}.tmp"
    with filesystem_.open_output_stream(unfinished) as target:
        fill(target)
    filesystem_.move(unfinished, path)


def write_text(uri: str, text: str) -> None:
    """Write a small file in one step: readers see the old content or the new."""
    _write(uri, lambda target: target.write(text.encode("utf-8")))


def write_parquet(uri: str, table) -> None:
    """Write a small Arrow table as one Parquet file, in one step like ``write_text``."""
    import pyarrow.parquet as pq

    _write(uri, lambda target: pq.write_table(table, target))


def delete_file(uri: str) -> None:
    filesystem_, path = filesystem(uri)
    filesystem_.delete_file(path)

"""Files that Spark tasks write and read themselves, on any file system that Arrow reaches."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _at(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def new_file(folder: str, ending: str):
    """An output stream and its path. Names are fresh, so a repeated task never touches an earlier attempt's file."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{ending}"
    system, inner = _at(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner, compression=None), path


def open_random(path: str):
    """An open file with random access."""
    system, inner = _at(path)
    return system.open_input_file(inner)


def open_stream(path: str):
    """An open file to read from start to end, as stored."""
    system, inner = _at(path)
    return system.open_input_stream(inner, compression=None)

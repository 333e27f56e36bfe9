"""Binary files in shared storage, written by tasks and read by any worker."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow.fs as pafs


def write_file(uri: str, parts) -> int:
    """Write the byte strings ``parts`` as one file and return its size.

    The file appears under its name only when complete, so a task that runs
    twice or dies half-way leaves a whole file or none.
    """
    fs, path = pafs.FileSystem.from_uri(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    draft, size = f"{path}.{uuid.uuid4().hex}", 0
    with fs.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
            size += len(part)
    fs.move(draft, path)
    return size


def read_array(uri: str, dtype) -> np.ndarray:
    """The file as an array: memory-mapped where the storage is mounted, else read."""
    fs, path = pafs.FileSystem.from_uri(uri)
    if fs.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with fs.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def as_uri(path: str) -> str:
    """``path`` with a scheme, so that every worker resolves it alike."""
    return path if "://" in path else "file://" + path.removeprefix("file:")



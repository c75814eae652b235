"""Files that tasks write to and read from the shared folder.

Tasks give every file a name of its own and report it in their output rows, so
a repeated or speculative attempt leaves at most an unlisted file and never
changes a listed one.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs as pafs
from pyspark.sql import SparkSession

from gridform.session import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the session's shared folder."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def _resolve(uri: str):
    return pafs.FileSystem.from_uri(uri)


def create(uri: str):
    """Open a new file for writing the given bytes, with its parent folders."""
    store, path = _resolve(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_file(uri: str):
    """Open a file for range reads."""
    store, path = _resolve(uri)
    return store.open_input_file(path)


def mapped(uri: str, dtype) -> np.ndarray:
    """A file as an array: memory-mapped where the store is a file system of
    the machine, else read into memory."""
    store, path = _resolve(uri)
    if store.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype=dtype)

"""Files that tasks write and read in a folder shared by the whole cluster."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from ..session import shared_dir


def new_folder(spark: SparkSession, kind: str) -> str:
    """A new, empty folder for the files of one run."""
    folder = f"{shared_dir(spark)}/orderlens/{kind}/{uuid.uuid4().hex}"
    filesystem, path = located(folder)
    filesystem.create_dir(path, recursive=True)
    return folder


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path within it."""
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


@contextmanager
def replacing(uri: str):
    """A stream whose content appears under ``uri`` only once it is complete.

    A task that runs again, or twice at once, writes a file of its own first and
    then puts it in the place of the other attempt's.
    """
    filesystem, path = located(uri)
    own = f"{path}.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(own) as stream:
        yield stream
    filesystem.move(own, path)


def mapped(uri: str, dtype) -> np.ndarray:
    """The numbers in a flat file, memory-mapped where the folder is mounted."""
    filesystem, path = located(uri)
    if not filesystem.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(filesystem, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with filesystem.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=dtype)


def lean(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, giving its memory back to the system when a task ends. Python workers
    live on for later stages and would keep what their largest batch needed."""

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # the GNU library only
            trim(0)

    return wrapped


def batched(rows, schema: pa.Schema, size: int = 1000):
    """Arrow batches of up to ``size`` rows from an iterator of tuples."""
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)

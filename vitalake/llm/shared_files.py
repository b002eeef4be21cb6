"""Binary files in the session's shared checkpoint folder, written and memory-mapped by workers."""

from __future__ import annotations

import re
import tempfile
import uuid

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession

from vitalake.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder of the shared checkpoint folder, as a URI."""
    root = re.sub(r"^file:/+", "file:///", ensure_checkpoint_dir(spark).rstrip("/"))
    return f"{root if ':' in root else 'file://' + root}/{name}-{uuid.uuid4().hex}"


def open_new(folder: str, name: str):
    """The name and the open stream of a file that no other attempt of the same task writes to."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    file = f"{name}-{uuid.uuid4().hex}"
    return file, store.open_output_stream(f"{path}/{file}")


def write(folder: str, **arrays: np.ndarray) -> dict[str, str]:
    """One file for each array; returns their names."""
    files = {}
    for name, array in arrays.items():
        files[name], out = open_new(folder, name)
        with out:
            out.write(np.ascontiguousarray(array).data)
    return files


def mapped(folder: str, file: str, kind) -> np.ndarray:
    """The array in a file, mapped into memory; one from a remote store is first copied to an unnamed local file."""
    store, path = fs.FileSystem.from_uri(folder)
    if not store.get_file_info(f"{path}/{file}").size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{file}", kind, "r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{path}/{file}") as source:
        while part := source.read(16 << 20):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, kind, "r")

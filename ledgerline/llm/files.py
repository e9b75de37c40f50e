"""Files that tasks write themselves, for formats that Spark has no writer for.

Each task writes under a name of its own and reports it.  The reported names
are written as a table, which Spark commits only for tasks that succeeded, and
readers open nothing else.  What a lost or repeated task wrote is never read.
"""

from __future__ import annotations

import re
import uuid
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from ledgerline.sources.storage import cut_lineage


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_file(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """Open a file of a fresh name in a folder on shared storage."""
    system, path = _locate(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for reads at any position."""
    system, path = _locate(uri)
    return system.open_input_file(path)


def committed(reports: DataFrame) -> DataFrame:
    """Run the writing tasks once and keep what the successful ones report."""
    return cut_lineage(reports)


def one_per_task(reports: DataFrame, files: int) -> DataFrame:
    """Spread the reported files over as many tasks."""
    return reports.repartitionByRange(max(files, 1), "path")

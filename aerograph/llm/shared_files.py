"""Files that tasks write to storage shared by all executors.

A task gives each file a name of its own and returns a row about it.  Once those
rows are stored, they are the list of valid files: what a lost or repeated task
left behind is on no list, and readers never see it.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from aerograph.session import Scratch


def store_of(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a URI or an absolute path; ``s3a`` is Spark's name for ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def new_file(folder: str, ending: str) -> tuple[str, object]:
    """Path and output stream of a new file in ``folder``, a URI or an absolute path."""
    store, base = store_of(folder)
    store.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    return f"{folder}/{name}", store.open_output_stream(f"{base}/{name}", compression=None, buffer_size=1 << 20)


def open_file(path: str):
    """Input stream of a file that ``new_file`` named."""
    store, inner = store_of(path)
    return store.open_input_stream(inner, compression=None, buffer_size=1 << 20)


def listed(rows: DataFrame, label: str) -> DataFrame:
    """Run the writing tasks and keep their rows, one per file."""
    path = Scratch(rows.sparkSession, label).path("files")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """``files`` dealt out for reading, with about one file to a task."""
    return files.repartition(max(files.count(), 1), "file")

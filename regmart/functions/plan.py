"""Plan helpers: broadcasting only what is proven small.

A broadcast copies a table to every executor, so it is safe only for tables
whose size is bounded.  ``broadcast_small`` checks the bound before hinting:
for a table read from files it sums the sizes of the files the plan reads (an
upper bound of what a filter or an aggregate over them can produce, checked
from file metadata without running a job); a table materialized by the jobs
carries its own hint from ``hint_if_small``, which counts its rows.  Beyond
the bound no hint is given and Spark's planner picks a shuffle join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest input, in bytes, a broadcast side may be read from.  Reference
# tables (towns, activity classes, code tables) are kilobytes to a few
# megabytes and stay far below it at any registry size.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Largest materialized table, in rows, that is hinted for broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def _file_size(df: DataFrame, path: str) -> int:
    if "://" not in path or path.startswith("file:"):
        local = path[5:] if path.startswith("file:") else path
        return os.path.getsize(local)
    jvm = df.sparkSession.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).getLen()


def input_bytes(df: DataFrame) -> int | None:
    """Total size of the files ``df`` reads; None when it reads no files."""
    files = df.inputFiles()
    if not files:
        return None
    return sum(_file_size(df, f) for f in files)


def broadcast_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast when the files behind ``df`` are within the bound.

    A plan over materialized tables reads no files; it keeps whatever hint
    ``hint_if_small`` gave its tables when they were written.
    """
    size = input_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df


def hint_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a materialized table for broadcast when its row count is within the bound."""
    return F.broadcast(df) if df.count() <= max_rows else df

"""Published tables behind one pointer, so that all of them change together.

Every table is written to a folder of its own that never changes afterwards.  A
manifest lists the folders that make up each version; readers use the newest
version.  Publishing appends the new version to the manifest as a single file, which
appears whole or not at all: a run that stops before leaves every old table as it
was, on any storage that Spark writes to.

Tables that keep a history have one folder per month, so a late month
replaces only its own.  One job may publish at a time.  Folders of older versions
stay, for readers that still use them and for going back; the storage's own expiry
rules can remove them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "versao long, lote string, tabela string, mes string, pasta string"


def path_exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path:
        return os.path.exists(path)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


class PublishedTables:
    """The tables published under a folder, and the ones about to be."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.staged: dict[tuple[str, str], str] = {}

    def version(self) -> tuple[int, dict[tuple[str, str], str]]:
        """Number of the newest version, and the folder of each table and month; 0 while nothing is published."""
        path = f"{self.folder}/_manifest"
        if not path_exists(self.spark, path):
            return 0, {}
        rows = self.spark.read.schema(MANIFEST).parquet(path)
        newest = rows.select(F.max(F.struct("versao", "lote")).alias("m")).first()["m"]
        if newest is None:
            return 0, {}
        rows = rows.where((F.col("versao") == newest["versao"]) & (F.col("lote") == newest["lote"])).collect()
        return newest["versao"], {(r["tabela"], r["mes"]): r["pasta"] for r in rows}

    def names(self) -> list[str]:
        return sorted({table for table, _ in self.version()[1]})

    def months(self, table: str) -> list[str]:
        """Months of a table that keeps a history."""
        return sorted(month for name, month in self.version()[1] if name == table and month)

    def read(self, table: str, month: str | None = None) -> DataFrame:
        """The published table, or one month of it."""
        folders = [path for (name, m), path in sorted(self.version()[1].items()) if name == table and month in (None, m)]
        if not folders:
            raise KeyError(f"{table} is not published under {self.folder}")
        return self.spark.read.parquet(*folders)

    def stage(self, table: str, df: DataFrame, month: str = "") -> DataFrame:
        """Write a table, or one month of it, for the next version; returns the written rows."""
        path = self.new_folder(table, month)
        df.write.parquet(path)
        self.stage_written(table, path, month)
        return self.spark.read.parquet(path)

    def new_folder(self, table: str, month: str = "") -> str:
        """A folder of its own for a table, for callers that write several months in one job."""
        return f"{self.folder}/{table}/{month or 'all'}-{uuid.uuid4().hex}"

    def stage_written(self, table: str, path: str, month: str = "") -> None:
        """Take an already written folder for the next version."""
        self.staged[table, month] = path

    def publish(self) -> int:
        """Make what was staged part of the published tables, all at once; returns the new version."""
        number, folders = self.version()
        lot = uuid.uuid4().hex
        rows = [(number + 1, lot, table, month, path) for (table, month), path in sorted((folders | self.staged).items())]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.folder}/_manifest")
        self.staged = {}
        return number + 1

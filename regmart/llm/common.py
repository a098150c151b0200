"""What several of the text operators share: words, table access and small lookup tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.session import ensure_checkpoint_dir

# Words are runs of anything but ASCII white space; ``bytes.split()`` cuts the same way.
WORD_GAP = r"[\x20\x09-\x0D]+"
# A lookup table of at most this many rows is copied to every executor; a larger one is joined by shuffle.
LOOKUP_ROWS = 200_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text as an array; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """Stable bucket of a document id written as text; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets


def lookup_table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A DataFrame of driver-side rows, hinted for broadcast only while it is small."""
    rows = list(rows)
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= LOOKUP_ROWS else table


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so later jobs neither repeat nor lose it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()

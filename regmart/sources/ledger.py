"""A ledger of loaded files, so that only what changed is loaded again.

A file is known by its name, size and SHA-256.  The files of an entity's month are
loaded when they differ from those in the ledger, or when the month isn't published.
The ledger is itself a published table with one part per month, so it and the loaded
tables change together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.session import ensure_checkpoint_dir
from regmart.sources.ingest import stage_registry
from regmart.sources.published import PublishedTables
from regmart.sources.records import file_digest

LEDGER = "ingest_ledger"
ENTITY_MONTH = ["entidade", "mes_referencia"]
COLUMNS = (*ENTITY_MONTH, "arquivo", "bytes", "sha256", "linhas_lidas", "linhas_rejeitadas")

LandedFile = tuple[str, str, str]  # entity, month, path


def file_identities(spark: SparkSession, files: list[LandedFile]) -> DataFrame:
    """Name, size and SHA-256 of every file, read in pieces by a task of its own."""
    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [file_digest(path) for path in batch["caminho"]]
            yield batch.assign(arquivo=[p.rsplit("/", 1)[-1] for p in batch["caminho"]],
                               bytes=[size for size, _ in found], sha256=[digest for _, digest in found])

    listed = spark.createDataFrame(files, "entidade string, mes_referencia string, caminho string")
    return listed.repartition(max(1, len(files)), "caminho").mapInPandas(
        identify, "entidade string, mes_referencia string, caminho string, arquivo string, bytes long, sha256 string")


def changed_months(files: DataFrame, ledger: DataFrame | None, published: PublishedTables) -> set[tuple[str, str]]:
    """Entities and months whose files differ from the ledger's, or that are not published."""
    def known(df: DataFrame | None) -> dict[tuple[str, str], set[tuple]]:
        sets: dict[tuple[str, str], set[tuple]] = {}
        for entity, month, *identity in df.select(*COLUMNS[:5]).collect() if df is not None else ():  # one row per file
            sets.setdefault((entity, month), set()).add(tuple(identity))
        return sets

    before, present = known(ledger), published.version()[1]
    return {key for key, identities in known(files).items() if identities != before.get(key) or key not in present}


def load_changed(spark: SparkSession, files: list[LandedFile], out_root: str, **options) -> DataFrame:
    """Load the entities and months that changed into the tables under ``out_root``.

    Returns the ledger of the given files: (entidade, mes_referencia, arquivo, bytes, sha256,
    linhas_lidas, linhas_rejeitadas, recarregar), the last one telling what this run loaded.
    """
    ensure_checkpoint_dir(spark)
    published = PublishedTables(spark, out_root)
    identities = file_identities(spark, files).checkpoint()
    ledger = published.read(LEDGER) if LEDGER in published.names() else None
    changed = changed_months(identities, ledger, published)
    counts = [] if ledger is None else [ledger]
    for entity in sorted({e for e, _ in changed}):
        paths = [(month, path) for e, month, path in files if e == entity and (e, month) in changed]
        counts.append(stage_registry(spark, entity, paths, published, **options))
    if not counts:  # nothing was landed, ever
        counts = [identities.select("*", F.lit(0).alias("linhas_lidas"), F.lit(0).alias("linhas_rejeitadas"))]
    keys = spark.createDataFrame(sorted(changed), "entidade string, mes_referencia string")
    if ledger is not None:
        counts[0] = counts[0].join(F.broadcast(keys), ENTITY_MONTH, "left_anti")
    counts = reduce(DataFrame.unionByName, [c.select(*ENTITY_MONTH, "arquivo", "linhas_lidas", "linhas_rejeitadas") for c in counts])
    rows = identities.join(counts, [*ENTITY_MONTH, "arquivo"], "left").select(*COLUMNS).checkpoint()
    if changed:
        for month in sorted({m for _, m in changed}):
            kept = [] if ledger is None or month not in published.months(LEDGER) else [
                published.read(LEDGER, month).join(rows.select(*ENTITY_MONTH).distinct(), ENTITY_MONTH, "left_anti")]
            published.stage(LEDGER, reduce(DataFrame.unionByName, [rows.where(F.col("mes_referencia") == month), *kept]), month)
        published.publish()
    return rows.join(F.broadcast(keys.withColumn("recarregar", F.lit(True))), ENTITY_MONTH, "left").withColumn(
        "recarregar", F.coalesce("recarregar", F.lit(False)))

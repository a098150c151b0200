"""Access to the landed tables and resolution of the snapshot month.

Tables live under one root folder, as the loaders published them or as
``<root>/<name>.parquet`` (a file or a folder of part files).  Optional statistics tables read as empty frames with
their declared columns when missing, so enrichment degrades to NULL columns
rather than failing the run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from regmart.params import MONTH_PATTERN
from regmart.sources.published import PublishedTables, path_exists

REGISTRY_TABLES = ("registry_establishments", "registry_companies", "registry_tax_regime",
                   "registry_code_lists")
REFERENCE_TABLES = ("town_lookup", "activity_hierarchy", "town_population", "town_gdp",
                    "town_census", "town_neighbours", "stat_cube", "town_flows", "urban_hierarchy",
                    "town_attraction", "metro_regions")

# Declared text columns of the statistics tables that may be absent.
OPTIONAL_TABLE_COLUMNS = {
    "town_census": ["id_municipio", "sigla_uf", "domicilios", "populacao", "area",
                    "taxa_alfabetizacao", "idade_mediana", "razao_sexo", "indice_envelhecimento",
                    "populacao_indigena", "populacao_quilombola", "domicilios_indigenas",
                    "domicilios_quilombolas"],
    "town_flows": ["mun_origem", "mun_destino", "q1", "q2", "q3", "q4", "q5", "q6", "q7", "q8",
                   "q9", "q10", "perc_lig", "ia"],
}


def optional_schema(name: str) -> StructType:
    cols = [StructField(c, StringType()) for c in OPTIONAL_TABLE_COLUMNS[name]]
    cols += [StructField("_arquivo_origem", StringType()), StructField("_ingerido_em", TimestampType())]
    return StructType(cols)


class Tables:
    """Lazy readers for the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table as the loaders published it, else from a file or folder of its own."""
        p = self.path(name)
        if path_exists(self.spark, f"{self.root}/_manifest") and name in (published := PublishedTables(self.spark, self.root)).names():
            return published.read(name)
        if name in OPTIONAL_TABLE_COLUMNS and not path_exists(self.spark, p):
            return self.spark.createDataFrame([], optional_schema(name))
        return self.spark.read.parquet(p)


@dataclass(frozen=True)
class MonthInfo:
    month: str
    extract_date: dt.date | None
    rows: int


def month_catalog(est: DataFrame) -> list[MonthInfo]:
    """Months held, with their latest extract date and row count.

    One aggregate whose result has one row per month (a few dozen at most), so
    collecting it to resolve parameters is bounded.  It is asked anew for every
    run, so a month that landed since the last one is seen.
    """
    rows = (
        est.groupBy("_mes_referencia")
        .agg(F.max("_data_referencia").alias("d"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    return sorted((MonthInfo(r[0], r[1], r[2]) for r in rows), key=lambda m: m.month)


def resolve_month(catalog: list[MonthInfo], month: str | None) -> str:
    """Requested month, else the latest month of the table (string order)."""
    if month is not None:
        if not MONTH_PATTERN.match(month):
            raise ValueError(f"malformed snapshot month {month!r}")
        return month
    if not catalog:
        raise ValueError("the establishments table holds no month")
    return max(m.month for m in catalog)


def resolve_as_of(catalog: list[MonthInfo], month: str, override: dt.date | None) -> dt.date | None:
    """The override, else the latest extract date of the month (None if none)."""
    if override is not None:
        return override
    for m in catalog:
        if m.month == month:
            return m.extract_date
    return None

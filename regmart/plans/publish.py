"""Publishing the tables that BI tools read.

Every table is first written beside the published ones.  Its columns must equal
the declared ones and each of its keys must have a row in its dimension.  Only
when all tables pass are the published ones replaced, all at once; otherwise they stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regmart.operators import star
from regmart.params import RunParams
from regmart.plans.build import PublishRefused
from regmart.plans.model import RegistryModel
from regmart.sources.published import PublishedTables
from regmart.session import work_dir
from regmart.sources.ingest import checked_columns

# Tables in the order they are built, dimensions first.
TABLES: dict[str, Callable[[RegistryModel], DataFrame]] = {
    "town_dimension": lambda m: m.dim_town,
    "activity_dimension": lambda m: m.dim_activity,
    "legal_form_dimension": lambda m: m.dim_legal_form,
    "calendar_dimension": lambda m: m.dim_calendar,
    "size_dimension": lambda m: star.dim_size(m.spark),
    "status_dimension": lambda m: star.dim_status(m.spark),
    "establishment_fact": lambda m: m.fact,
    "monthly_summary": lambda m: m.monthly_summary_all,
    "secondary_activity_bridge": lambda m: m.bridge_secondary,
    "neighbour_bridge": lambda m: m.bridge_neighbours,
    "shopping_flow_bridge": lambda m: m.bridge_shopping,
    "flat_establishments": lambda m: m.flat,
    "establishment_aggregates": lambda m: m.aggregates,
    "competition_density": lambda m: m.density,
    "market_area": lambda m: m.market_area,
    "market_dynamics": lambda m: m.dynamics,
    "cohort_survival": lambda m: m.survival,
    "nearby_suppliers": lambda m: m.suppliers,
    "sector_employment": lambda m: m.sector_employment,
}
# Staged tables that later ones are built from.
SHARED = {"establishment_fact": "fact", "flat_establishments": "flat", "competition_density": "density"}
# Key columns and the dimension column that must hold their values.
KEYS = {
    "sk_municipio": ("town_dimension", "sk_municipio"),
    "sk_municipio_vizinho": ("town_dimension", "sk_municipio"),
    "sk_municipio_origem": ("town_dimension", "sk_municipio"),
    "sk_municipio_destino": ("town_dimension", "sk_municipio"),
    "sk_cnae": ("activity_dimension", "sk_cnae"),
    "sk_natureza_juridica": ("legal_form_dimension", "sk_natureza_juridica"),
    "sk_porte": ("size_dimension", "sk_porte"),
    "sk_situacao_cadastral": ("status_dimension", "sk_situacao_cadastral"),
    "sk_data_inicio_atividade": ("calendar_dimension", "sk_data"),
    "sk_data_situacao": ("calendar_dimension", "sk_data"),
    "sk_mes_referencia": ("calendar_dimension", "sk_data"),
}


def declared_columns() -> dict[str, str]:
    """Columns and types of each published table, as declared in ``published_tables.txt``."""
    lines = (Path(__file__).parent / "published_tables.txt").read_text(encoding="utf-8").splitlines()
    return dict(line.split(": ", 1) for line in lines if line)


def keys_without_dimension(tables: dict[str, DataFrame]) -> list[str]:
    """Table columns that hold a key without a row in its dimension."""
    checks = []
    for name, df in tables.items():
        for column in df.columns:
            dimension, key = KEYS.get(column, (name, None))
            if dimension != name:
                members = tables[dimension].select(F.col(key).alias(column))
                checks.append(df.select(column).distinct().join(members, column, "left_anti").select(
                    F.lit(f"{name}.{column}").alias("place")).limit(1))
    return sorted(r["place"] for r in reduce(DataFrame.unionByName, checks).collect())


def publish_into(spark: SparkSession, root: str, out_dir: str, params: RunParams | None = None) -> DataFrame:
    """Publish all tables under ``out_dir``; returns one row per published column."""
    m, published = RegistryModel(spark, root, params), PublishedTables(spark, out_dir)
    m.write_once("fact_wide")
    declared, staged = declared_columns(), {}
    for name, build in TABLES.items():
        staged[name] = published.stage(name, checked_columns(build(m), StructType.fromDDL(declared[name])))
        if name in SHARED:
            m.adopt(SHARED[name], staged[name])
    if missing := keys_without_dimension(staged):
        raise PublishRefused(f"keys without a dimension row in {', '.join(missing)}; published tables kept")
    published.publish()

    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("tabela"), "linhas") for name, df in staged.items()])
    columns = [(name, *column.rsplit(" ", 1), place) for name in staged
               for place, column in enumerate(declared[name].split(", "), 1)]
    return spark.createDataFrame(columns, "tabela string, coluna string, tipo string, posicao int").join(
        counts, "tabela").select("tabela", "coluna", "posicao", "tipo", "linhas")


def publish_tables(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Publish all tables into a fresh folder under the shared checkpoint folder."""
    return publish_into(spark, root, work_dir(spark, f"published-{uuid.uuid4().hex}"), params)

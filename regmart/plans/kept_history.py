"""The monthly history, kept between runs so that only changed months are rebuilt.

A month's rows follow from its registry rows and from the reference tables that
resolve its keys.  How many rows these have and when they last landed is stored
with each month; a month is rebuilt when that differs.  The run's own month comes from
its fact if that is already written; all other changed months are built in one plan.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmart.operators import star
from regmart.session import kept_dir, work_dir
from regmart.sources.published import PublishedTables

if TYPE_CHECKING:
    from regmart.plans.model import RegistryModel

MONTHLY = ("registry_establishments", "registry_companies", "registry_tax_regime")
REFERENCE = ("town_lookup", "activity_hierarchy")


def input_states(m: RegistryModel) -> dict[str, str]:
    """For each month held, what its history rows depend on."""
    def landed(name: str) -> DataFrame:
        month, extract = (F.col("_mes_referencia"), F.max("_data_referencia")) if name in MONTHLY else (F.lit(None).cast("string"), F.lit(None))
        return m.raw(name).groupBy(month.alias("mes")).agg(
            F.count(F.lit(1)).alias("linhas"), F.max("_ingerido_em").cast("string").alias("ingerido_em"),
            extract.cast("string").alias("extrato")).select(F.lit(name).alias("tabela"), "*")

    rows = [tuple(r) for r in reduce(DataFrame.unionByName, [landed(name) for name in MONTHLY + REFERENCE]).collect()]
    return {month: repr(sorted((r for r in rows if r[1] in (None, month)), key=str))
            for table, month, *_ in rows if table == MONTHLY[0]}


def kept_history(m: RegistryModel) -> DataFrame:
    """History rows of every month held, read from the kept history once it is up to date."""
    published, states = PublishedTables(m.spark, kept_dir(m.spark, "monthly-history", m.tables.root)), input_states(m)
    known = {r["mes"]: r["estado"] for r in published.read("states").collect()} if "states" in published.names() else {}
    changed = sorted(month for month, state in states.items() if known.get(month) != state)
    if changed:
        others = [month for month in changed if month != m.month or "fact_wide" not in m.written]
        built = work_dir(m.spark, f"history-{uuid.uuid4().hex}")
        if others:
            star.monthly_summary(m.fact_wide_months(others)).write.parquet(built)
        for month in changed:
            published.stage("monthly_summary", m.spark.read.parquet(built).where(F.col("mes_referencia") == month)
                            if month in others else m.monthly_summary, month)
            published.stage("states", m.spark.createDataFrame([(month, states[month])], "mes string, estado string"), month)
        published.publish()
    if not states:
        return star.monthly_summary(m.fact_wide_months())
    return published.read("monthly_summary").where(F.col("mes_referencia").isin(*states))

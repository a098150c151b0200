"""The monthly build, the refresh from deliveries and the backfill of a late month.

All of them write a month's tables beside the published ones, check them, and then
publish them together (see ``published.py``).  Each table is written once and later
tables read the written ones, so the fact is computed a single time and the lineage
stays short: a lost executor recomputes from the last written table.

``refresh_month`` takes deliveries in any order.  A month newer than the published
ones replaces all current tables and adds to the history; a late month replaces only its own
part of the history.  A delivery that is incomplete or fails its checks changes
nothing, and one whose files were loaded before is not loaded again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.operators import quality, star
from regmart.params import RunParams
from regmart.plans.model import RegistryModel
from regmart.sources.published import PublishedTables
from regmart.session import work_dir
from regmart.sources.tables import Tables


class PublishRefused(RuntimeError):
    """A staged partition failed its checks and was not published."""


AT_ONCE = 4  # tables written side by side


def _stage_side_by_side(published: PublishedTables, tables: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Write tables that do not need each other at the same time, so that the last tasks of one leave no cores idle."""
    def write(table: str) -> DataFrame:
        return published.stage(table, tables[table]())

    with ThreadPoolExecutor(AT_ONCE) as pool:
        running = {table: pool.submit(inheritable_thread_target(published.spark)(write), table) for table in tables}
        return {table: written.result() for table, written in running.items()}


def _stage_month(m: RegistryModel, published: PublishedTables) -> DataFrame:
    """Write all tables of the model's month for the next version; returns the month's history rows."""
    stage = published.stage
    # These are kept by the model and used by most of the tables below.
    stage("town_dimension", m.dim_town)
    stage("activity_dimension", m.dim_activity)
    stage("town_profile", m.town_profile)
    stage("legal_form_dimension", m.dim_legal_form)
    written = _stage_side_by_side(published, {
        "establishment_fact_wide": lambda: m.fact_wide,
        "flat_establishments": lambda: m.flat,
        "calendar_dimension": lambda: m.dim_calendar,
        "neighbour_bridge": lambda: m.bridge_neighbours,
        "shopping_flow_bridge": lambda: m.bridge_shopping,
        "current_month": lambda: m.spark.createDataFrame([(m.month,)], "mes_referencia string"),
    })
    # The wide fact is written once and every mart below reads it back.
    fact_wide = m.adopt("fact_wide", written["establishment_fact_wide"])
    m.adopt("flat", written["flat_establishments"])
    m.adopt("fact", stage("establishment_fact", fact_wide.select(*star.FACT_COLUMNS)))
    m.adopt("density", stage("competition_density", m.density))
    _stage_side_by_side(published, {
        "market_area": lambda: m.market_area,
        "establishment_aggregates": lambda: m.aggregates,
        "secondary_activity_bridge": lambda: m.bridge_secondary,
        "market_dynamics": lambda: m.dynamics,
        "cohort_survival": lambda: m.survival,
        "nearby_suppliers": lambda: m.suppliers,
        "sector_employment": lambda: m.sector_employment,
    })
    return stage("monthly_summary", m.monthly_summary, m.month)


def monthly_build(spark: SparkSession, root: str, out_dir: str,
                  params: RunParams | None = None) -> DataFrame:
    """Publish the month's tables under ``out_dir``; returns (tabela, linhas) per table."""
    m, published = RegistryModel(spark, root, params), PublishedTables(spark, out_dir)
    summary = _stage_month(m, published)
    checks = published.stage("reconcile_totals", quality.reconcile_totals(
        m.aggregates, m.flat, m.fact, m.clean_establishments, m.enriched, summary, m.employment))
    # Census classes need not add up to their totals; that comparison is reported, not enforced.
    failed = [r[0] for r in checks.where("verificacao != 'cempre_classes'").select("verificacao").distinct().collect()]
    if failed:
        raise PublishRefused(f"month {m.month} failed {', '.join(sorted(failed))}; published tables kept")
    written = {table: path for table, path in published.staged.items() if table[0] != "current_month"}
    published.publish()
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(table).alias("tabela"), "linhas")
        for (table, _), path in written.items()])


DELIVERED = ("registry_establishments", "registry_companies", "registry_tax_regime")


def delivered_files(m: RegistryModel) -> DataFrame:
    """Files that the month's registry rows came from, with their rows and when they landed."""
    return reduce(DataFrame.unionByName, [
        m.raw_month(name).groupBy(F.col("_arquivo_origem").alias("arquivo")).agg(
            F.max("_ingerido_em").cast("string").alias("ingerido_em"), F.count(F.lit(1)).alias("linhas")
        ).select(F.lit(name).alias("tabela"), "*") for name in DELIVERED])


@dataclass(frozen=True)
class Refresh:
    """What became of a delivery."""

    month: str
    late: bool       # a newer month was published before
    published: bool  # the published tables hold this delivery
    loaded: bool     # False: incomplete, or loaded before


def published_month(published: PublishedTables) -> str | None:
    """The month that the published current tables are of."""
    if "current_month" not in published.names():
        return None
    return published.read("current_month").first()["mes_referencia"]


def refresh_month(spark: SparkSession, tables: str | Tables, out_dir: str, month: str) -> Refresh:
    """Bring the tables under ``out_dir`` up to date with the delivery of ``month``."""
    m, published = RegistryModel(spark, tables, RunParams(month=month)), PublishedTables(spark, out_dir)
    late = (published_month(published) or "") > month
    files = delivered_files(m).collect()  # a few dozen a month
    if {f["tabela"] for f in files} != set(DELIVERED):
        return Refresh(month, late, published=False, loaded=False)
    if month in published.months("loaded_files") and set(published.read("loaded_files", month).collect()) == set(files):
        return Refresh(month, late, published=True, loaded=False)
    if late:  # the history needs no names or secondary activities, so they are not read
        path = work_dir(spark, f"fact-{month}-{uuid.uuid4().hex}")
        m.fact_wide_months([month]).write.parquet(path)
        m.adopt("fact_wide", spark.read.parquet(path))
        summary = published.stage("monthly_summary", m.monthly_summary, month)
    else:
        summary = _stage_month(m, published)
    agrees = not quality.reconcile_fact(m.clean_establishments, m.fact, summary).limit(1).count()
    if agrees:
        published.stage("loaded_files", spark.createDataFrame(files), month)
        published.publish()
    return Refresh(month, late, published=agrees, loaded=True)


def history_partition(spark: SparkSession, root: str, month: str) -> DataFrame:
    """History rows of one month, from that month's rows and own as-of date."""
    m = RegistryModel(spark, root, RunParams(month=month))
    return m.monthly_summary


def month_backfill_into(spark: SparkSession, root: str, out_dir: str, month: str) -> DataFrame:
    """Rebuild ``month``'s part of the history published under ``out_dir`` after checks pass.

    Reconciliation against the month's fact and the series key checks run on the
    written rows; a failed check raises and leaves the published tables as they were.
    """
    m, published = RegistryModel(spark, root, RunParams(month=month)), PublishedTables(spark, out_dir)
    if month >= max(c.month for c in m.catalog):
        raise ValueError(f"{month} is not older than the latest month; use the monthly build")
    summary = published.stage("monthly_summary", m.monthly_summary, month)
    recon = quality.reconcile_totals(m.aggregates, m.flat, m.fact, m.clean_establishments, m.enriched,
                                     summary, m.employment).filter(F.col("verificacao") != "cempre_classes")
    series = quality.check_series_integrity(spark, summary, m.dim_town, m.dim_activity, month).filter(
        (F.col("nivel") == "erro") & (F.col("coluna") != "mes_corrente"))
    if recon.limit(1).count() or series.limit(1).count():
        raise PublishRefused(f"history of {month} failed its checks; the published one is kept")
    published.publish()
    return published.read("monthly_summary", month)


def last_landed_older_month(m: RegistryModel) -> str:
    """The month, older than the latest, whose snapshot landed last."""
    latest = max(c.month for c in m.catalog)
    rows = (m.raw("registry_establishments").filter(F.col("_mes_referencia") < F.lit(latest))
            .groupBy("_mes_referencia").agg(F.max("_ingerido_em").alias("t"))
            .orderBy(F.desc("t"), F.desc("_mes_referencia")).limit(1).collect())
    if not rows:
        raise ValueError("no month older than the latest one")
    return rows[0]["_mes_referencia"]


def month_backfill(spark: SparkSession, root: str, params: RunParams | None = None,
                   month: str | None = None) -> DataFrame:
    """Backfill a late month into a fresh history: current months first, then ``month``.

    ``month`` defaults to the older month that landed last.  The other months
    are published first, so that the backfill demonstrably touches only its own.
    """
    published = PublishedTables(spark, work_dir(spark, f"history-{uuid.uuid4().hex}"))
    m = RegistryModel(spark, root, params)
    month = month or last_landed_older_month(m)
    for other in [c.month for c in m.catalog if c.month != month]:
        published.stage("monthly_summary", history_partition(spark, root, other), other)
    published.publish()
    return month_backfill_into(spark, root, published.folder, month)


def monthly_build_job(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """The monthly build into a fresh folder under the shared checkpoint folder."""
    return monthly_build(spark, root, work_dir(spark, f"build-{uuid.uuid4().hex}"), params)

"""Data-quality jobs: ``(spark, root) -> DataFrame`` of violations for a month.

``quality_run`` runs the whole suite and keeps one history row per check and
run; the other jobs return one check's violating rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.operators import quality, rules
from regmart.params import RunParams
from regmart.plans import jobs
from regmart.plans.model import RegistryModel
from regmart.session import kept_dir

REGISTRY = ("registry_establishments", "registry_companies", "registry_tax_regime")


def check_columns(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = jobs.model(spark, root, params)
    return quality.check_columns(m.fact, m.flat, m.dim_town, m.monthly_summary)


def check_unique(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = jobs.model(spark, root, params)
    return quality.check_unique(m.raw("registry_establishments"), m.raw("registry_companies"),
                                m.raw("town_lookup"), m.raw("activity_hierarchy"), m.fact)


def check_references(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = jobs.model(spark, root, params)
    return quality.check_references(m.raw("registry_establishments"), m.raw("registry_companies"),
                                    m.raw("registry_tax_regime"), m.code_lists)


def check_coverage(spark: SparkSession, root: str, params: RunParams | None = None,
                   exceptions: tuple[str, ...] = ("9707",)) -> DataFrame:
    m = jobs.model(spark, root, params)
    return quality.check_coverage(spark, m.clean_establishments, m.towns, m.activities, exceptions)


def check_company_ids(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Invalid ids of the month; fails the run above 100 ids and 0.1 percent."""
    m = jobs.model(spark, root, params)
    quality.company_id_gate(m.establishments)
    return quality.check_company_ids(m.establishments)


def check_personal_id_leaks(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = jobs.model(spark, root, params)
    return quality.check_personal_id_leaks(m.raw_month("registry_companies"),
                                           m.raw_month("registry_establishments"), m.flat)


def check_future_dates(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = jobs.model(spark, root, params)
    return quality.check_future_dates(m.clean_establishments, m.tax_regime, m.as_of)


def check_cast_loss(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = jobs.model(spark, root, params)
    return quality.check_cast_loss(m.raw_month("registry_establishments"),
                                   m.raw_month("registry_companies"), m.raw_month("registry_tax_regime"))


def check_freshness(spark: SparkSession, root: str, params: RunParams | None = None,
                    today: dt.date | None = None) -> DataFrame:
    """Staleness against ``today`` (default: the run's as-of date, for repeatable runs)."""
    m = jobs.model(spark, root, params)
    h = today or m.as_of or dt.date.today()
    return quality.check_freshness({t: m.raw(t) for t in REGISTRY}, m.month, h, m.params.stale_days)


def flat_table_parity(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = jobs.model(spark, root, params)
    rebuilt = quality.rebuild_flat(
        spark, m.raw("registry_establishments"), m.raw("registry_companies"),
        m.raw("registry_code_lists"), m.raw("activity_hierarchy"), m.raw("town_lookup"),
        m.month, m.as_of)
    return quality.diff_tables(m.flat, rebuilt, quality.FLAT_COLUMNS)


def join_loss_audit(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = jobs.model(spark, root, params)
    return quality.join_loss_audit(m.enriched, m.flat, m.raw_month("registry_establishments"),
                                   m.company_staging)


def reconcile_totals(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = jobs.model(spark, root, params)
    return quality.reconcile_totals(m.aggregates, m.flat, m.fact, m.clean_establishments, m.enriched,
                                    m.monthly_summary, m.employment)


def series_integrity(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = jobs.model(spark, root, params)
    return quality.check_series_integrity(spark, m.monthly_summary_all, m.dim_town, m.dim_activity, m.month)


def mart_invariants(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = jobs.model(spark, root, params)
    p = m.params
    return quality.check_mart_invariants(m.survival, m.density, m.market_area, m.suppliers, m.dim_town,
                                         p.case_town, p.case_state, p.radius_km)


def dimension_invariants(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = jobs.model(spark, root, params)
    return quality.check_dimension_invariants(spark, m.dim_calendar, m.bridge_neighbours,
                                              m.shopping_destinations, m.as_of)


def published_outputs(spark: SparkSession, root: str, params: RunParams | None = None
                      ) -> dict[str, DataFrame]:
    """The tables a monthly run publishes, by name (lazy; schemas are free)."""
    m = jobs.model(spark, root, params)
    return {
        "flat_establishments": m.flat, "establishment_aggregates": m.aggregates,
        "establishment_fact": m.fact, "town_dimension": m.dim_town,
        "activity_dimension": m.dim_activity, "legal_form_dimension": m.dim_legal_form,
        "calendar_dimension": m.dim_calendar, "secondary_activity_bridge": m.bridge_secondary,
        "neighbour_bridge": m.bridge_neighbours, "shopping_flow_bridge": m.bridge_shopping,
        "monthly_summary": m.monthly_summary, "competition_density": m.density,
        "market_area": m.market_area, "market_dynamics": m.dynamics, "cohort_survival": m.survival,
        "nearby_suppliers": m.suppliers, "sector_employment": m.sector_employment,
        "enrich_establishments": m.enriched, "clean_establishments": m.clean_establishments,
    }


def output_privacy_scan(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    outs = published_outputs(spark, root, params)
    rule_outs = jobs.rule_outputs(spark, root, params)
    outs.update(rule_outs)
    return quality.output_privacy_scan(spark, outs, rule_outs, rules.RULE_BREAKDOWNS)


# Checks of the suite and their severity: errors fail, warnings report.
SUITE = {
    "check_columns": "erro",
    "check_unique": "erro",
    "check_references": "aviso",
    "check_coverage": "aviso",
    "check_company_ids": "aviso",
    "check_personal_id_leaks": "erro",
    "check_future_dates": "aviso",
    "check_cast_loss": "aviso",
    "check_freshness": "aviso",
    "flat_table_parity": "erro",
    "join_loss_audit": "aviso",
    "reconcile_totals": "erro",
    "series_integrity": "erro",
    "mart_invariants": "erro",
    "dimension_invariants": "erro",
    "output_privacy_scan": "erro",
}


# Checks that say nothing once another one has failed; they are skipped then.
NEEDS = {
    "flat_table_parity": "check_unique",
    "series_integrity": "reconcile_totals",
    "mart_invariants": "reconcile_totals",
}


def _failing_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows of a check that count as failures (some checks list every column)."""
    if name == "check_columns":
        return df.filter(F.col("falha"))
    if name == "check_cast_loss":
        return df.filter(F.col("nivel") != "ok")
    if name == "check_freshness":
        return df.filter((F.col("nivel") != "ok") | F.col("extrato_desatualizado") | F.col("mes_vazio"))
    if name == "series_integrity":
        return df.filter(F.col("nivel") == "erro")
    if name == "reconcile_totals":  # census classes need not add up to their totals
        return df.filter(F.col("verificacao") != "cempre_classes")
    return df


def quality_run(spark: SparkSession, root: str, params: RunParams | None = None,
                run_id: str | None = None, history_dir: str | None = None) -> DataFrame:
    """Run the suite for the month: one row per check with its status and failing rows.

    The tables that several checks read are written once, and all checks share
    them.  Each check runs as its own Spark job and only its count of failing rows
    comes back (one number per check), so no plan holds the whole suite and
    the returned table does not rerun the checks.  The rows are appended to a
    history partitioned by ``run_id``: in ``history_dir``, else in the shared work folder.
    """
    m = jobs.model(spark, root, params)
    m.write_once("establishments", "company_staging", "tax_regime", "enriched", "fact_wide", "flat")
    rid = run_id or uuid.uuid4().hex[:12]
    runners = {
        "check_columns": check_columns, "check_unique": check_unique,
        "check_references": check_references, "check_coverage": check_coverage,
        "check_company_ids": lambda s, r, p: quality.check_company_ids(m.establishments),
        "check_personal_id_leaks": check_personal_id_leaks, "check_future_dates": check_future_dates,
        "check_cast_loss": check_cast_loss, "check_freshness": check_freshness,
        "flat_table_parity": flat_table_parity, "join_loss_audit": join_loss_audit,
        "reconcile_totals": reconcile_totals, "series_integrity": series_integrity,
        "mart_invariants": mart_invariants, "dimension_invariants": dimension_invariants,
        "output_privacy_scan": output_privacy_scan,
    }
    results, failed = [], set()
    for name, run in runners.items():
        # A check whose prerequisite failed or was skipped is skipped: it has no count.
        failing = None if NEEDS.get(name) in failed else _failing_rows(name, run(spark, m, params)).count()
        if failing is None or failing and SUITE[name] == "erro":
            failed.add(name)
        results.append((rid, m.month, name, SUITE[name], failing))
    rows = spark.createDataFrame(
        results, "run_id string, mes_referencia string, verificacao string, severidade string, "
                 "linhas_com_falha long")
    status = (F.when(F.col("linhas_com_falha").isNull(), "pulado").when(F.col("linhas_com_falha") == 0, "passou")
              .when(F.col("severidade") == "erro", "falhou").otherwise("alerta"))
    out = rows.withColumn("status", status)
    out.write.mode("append").partitionBy("run_id").parquet(history_dir or kept_dir(spark, "quality-history", root))
    return out


def quality_totals(history: DataFrame) -> DataFrame:
    """Per run: checks passed, warned, failed and skipped, and failing rows."""
    return history.groupBy("run_id", "mes_referencia").agg(
        F.count_if(F.col("status") == "passou").alias("passou"),
        F.count_if(F.col("status") == "alerta").alias("alerta"),
        F.count_if(F.col("status") == "falhou").alias("falhou"),
        F.count_if(F.col("status") == "pulado").alias("pulado"),
        F.sum("linhas_com_falha").alias("linhas_com_falha"))


def quality_summary(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Run the suite once and report the totals of every run in the history so far."""
    quality_run(spark, root, params)
    return quality_totals(spark.read.parquet(kept_dir(spark, "quality-history", root)))

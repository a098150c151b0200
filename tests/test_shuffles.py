"""What jobs over growing tables shuffle, sort and read."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regmart.operators import conform, metrics, quality, staging, star
from regmart.plans import checks
from regmart.plans.model import RegistryModel
from regmart.sources import ingest
from regmart.streaming import history


@pytest.fixture
def only_hinted(spark):
    """Spark broadcasts only what a job tells it to, as with tables too large to be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_reads_no_names_or_secondary_activities(spark, sf0001):
    read = plan(RegistryModel(spark, sf0001).fact_wide_months())
    assert "cnae_principal" in read
    assert "nome_fantasia:string" not in read and "cnaes_secundarios:string" not in read


def test_last_months_are_broadcast(spark, only_hinted):
    summary = spark.createDataFrame([], "mes_referencia string, sk_municipio int, qtd_estabelecimentos long, qtd_ativos long, opcao_mei boolean, "
                                        "qtd_matrizes long, soma_capital_social_matrizes decimal(18,2), soma_idade_anos double")
    towns = F.broadcast(spark.createDataFrame([], "sk_municipio int, sigla_uf string"))
    assert "SortMergeJoin" not in plan(metrics.snapshot_metrics(summary, towns, "month"))


def test_no_whole_archive_or_month_goes_to_one_task(spark, sf0001, only_hinted):
    m = RegistryModel(spark, sf0001)
    landed = m.raw("registry_establishments")
    assert "SortMergeJoin" not in plan(history.latest_landing(landed))
    assert "hashpartitioning(mes_referencia#" not in "".join(
        line for line in plan(history.month_history(m, landed, ["2026-09"])).splitlines() if "cnpj" not in line and "sk_" not in line)


def test_extract_dates_are_broadcast(spark, only_hinted):
    rows = spark.createDataFrame([("2026-09", "a.zip", "x")], "_mes_referencia string, _arquivo_origem string, v string")
    dates = spark.createDataFrame([("2026-09", "a.zip", dt.date(2026, 9, 12))], "_mes_referencia string, _arquivo_origem string, _data_referencia date")
    stamped = ingest.stamp_lineage(rows, dt.datetime(2026, 9, 15), dates)
    assert "SortMergeJoin" not in plan(stamped) and stamped.first()["_data_referencia"] == dt.date(2026, 9, 12)


def test_references_to_companies_are_counted_without_sorting(spark, only_hinted):
    est = spark.createDataFrame([("m1", "1", "01"), ("m1", "1", "01"), ("m1", "2", "01"), ("m2", "2", "01"), ("m1", None, "01")],
                                "_mes_referencia string, cnpj_raiz string, mot_situacao string")
    comp = spark.createDataFrame([("m1", "00000002", "2062")], "_mes_referencia string, cnpj_raiz string, natureza_jur string")
    regime = spark.createDataFrame([("m2", "2"), ("m1", "2")], "_mes_referencia string, cnpj_raiz string")
    codes = F.broadcast(spark.createDataFrame([("naturezas", "2062"), ("motivos", "01")], "entidade string, codigo string"))
    found = quality.check_references(est, comp, regime, codes)
    assert {tuple(r) for r in found.collect()} == {
        ("estabelecimentos_empresas", "m1", "00000001", 2), ("estabelecimentos_empresas", "m2", "00000002", 1),
        ("simples_empresas", "m2", "00000002", 1)}
    assert "cnpj_raiz" not in "".join(line for line in plan(found).splitlines() if "SortMergeJoin" in line or " Sort [" in line)
    assert "[mes_referencia" not in "".join(line for line in plan(found).splitlines() if "SortMergeJoin" in line)


def test_checks_share_written_tables(spark, sf0001):
    m = RegistryModel(spark, sf0001)
    m.write_once("company_staging")
    written = m.company_staging
    m.write_once("company_staging")
    assert m.company_staging is written
    assert "_mes_referencia" not in plan(checks.jobs.model(spark, m).company_staging)


def test_written_tables_save_joins(spark, sf0001):
    m = RegistryModel(spark, sf0001)
    expected = m.fact.collect()
    joined = RegistryModel(spark, sf0001)
    joined.write_once("enriched")
    assert "Join" not in plan(joined.fact_wide)
    assert sorted(map(repr, joined.fact.collect())) == sorted(map(repr, expected))


def test_history_takes_a_month_from_its_written_fact(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path)  # a folder without a kept history
    for table in Path(sf0001).iterdir():
        (tmp_path / table.name).symlink_to(table)
    m, built = RegistryModel(spark, root), []
    expected = star.monthly_summary(m.fact_wide_months())
    all_months = m.fact_wide_months
    monkeypatch.setattr(m, "fact_wide_months", lambda months: built.extend(months) or all_months(months))
    m.write_once("fact_wide")
    assert rounded(m.monthly_summary_all) == rounded(expected)
    assert built and m.month not in built


def rounded(summary) -> list[str]:
    """Rows in order; sums of ages depend on the order of their rows."""
    return sorted(map(repr, summary.withColumn("soma_idade_anos", F.round("soma_idade_anos", 3)).collect()))


def test_company_names_are_shuffled_once(spark):
    raw = spark.createDataFrame([("m1", "1", None, "b", "1,50", "1", None, None), ("m1", "1", "2062", "a", "2,50", "1", None, None)],
                                "_mes_referencia string, cnpj_raiz string, natureza_jur string, razao_social string, capital_soc string, "
                                "porte string, qualificacao_resp string, ente_fed_resp string")
    company = staging.company_staging(raw)
    partial = next(line for line in plan(company).splitlines() if "partial_min" in line)
    assert partial.count("razao_social#") == 2  # whether it is NULL, and the name
    assert company.first()["razao_social"] == "a"


def test_companies_are_shuffled_once_for_their_establishments(spark):
    # Made-up companies; the first three roots pad alike.
    raw = spark.createDataFrame([(m, root, form, name, "1,50", "1", "49", None) for m in ("m1", "m2") for root, form, name in (
        ("1", None, "b"), ("01", "2062", "c"), ("001", "2062", "a"), ("2", "0", None), ("2", "2135", None), (None, "2062", "d"))],
        "_mes_referencia string, cnpj_raiz string, natureza_jur string, razao_social string, capital_soc string, "
        "porte string, qualificacao_resp string, ente_fed_resp string")
    found = staging.companies_by_root(raw)
    assert plan(found).count("Exchange hashpartitioning") == 1
    staged = conform.one_company_per_root(staging.company_staging(raw)).select(*found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, staged.collect()))
    assert {r["razao_social"] for r in found.where("cnpj_raiz = '00000001'").collect()} == {"a"}

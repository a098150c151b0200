"""Publishing, establishment histories and the screening of locations."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from regmart.operators import history, star
from regmart.params import RunParams
from regmart.plans import jobs, publish
from regmart.plans.build import PublishRefused
from regmart.sources.published import PublishedTables
from regmart.sources.ingest import ContractViolation


def test_history_follows_changes_gaps_and_missing_months(spark):
    # Made-up establishments; the registry has no July.
    rows = [("a", "2026-05", 2, "10", "x"), ("a", "2026-06", 2, "10", "x"), ("a", "2026-08", 2, "10", "x"),
            ("b", "2026-05", 2, None, "x"), ("b", "2026-08", 2, None, "x"),
            ("c", "2026-05", 2, "10", "x"), ("c", "2026-05", 2, None, "x"), ("c", "2026-05", 2, "10", "x"),
            ("c", "2026-06", 8, "10", "x"), (None, "2026-05", 2, "10", "x")]
    clean = spark.createDataFrame(rows, "cnpj_completo string, mes_referencia string, situacao_codigo int, "
                                        "municipio_rfb_codigo string, cnae_principal string")
    got = sorted(tuple(r) for r in history.establishment_history(clean, ["2026-05", "2026-06", "2026-08"]).collect())
    assert got == [("a", 1, "2026-05", None, 2, "10", "x"),
                   ("b", 1, "2026-05", "2026-05", 2, None, "x"), ("b", 2, "2026-08", None, 2, None, "x"),
                   ("c", 1, "2026-05", "2026-05", 2, "10", "x"), ("c", 2, "2026-06", "2026-06", 8, "10", "x")]
    assert history.establishment_history(clean.limit(0), []).count() == 0


def test_screening_agrees_with_the_single_reports(spark, sf0001):
    params = RunParams()
    rows = {r["sk_municipio"]: r for r in jobs.location_screening(spark, sf0001, params).collect()}
    towns = jobs.town_dimension(spark, sf0001).where("sk_municipio != -1")
    assert len(rows) == towns.count()
    case = towns.where((F.upper("nome_municipio") == params.case_town.upper()) & (F.col("sigla_uf") == params.case_state)
                       ).agg(F.min("sk_municipio")).first()[0]
    assert rows[case]["fornecedores"] == jobs.nearby_suppliers(spark, sf0001, params).count()
    assert rows[case]["taxa_3a"] == jobs.case_survival(spark, sf0001, params).first()["taxa_3a"]
    active = jobs.establishment_fact(spark, sf0001).where(
        (F.col("sk_cnae") == int(params.case_activity)) & F.col("eh_ativa") & (F.col("sk_municipio") != -1))
    assert sum(r["ativos"] for r in rows.values()) == active.count()


def test_publishing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="regmart-published-")
    columns = publish.publish_into(spark, sf0001, out).collect()
    assert len({r["tabela"] for r in columns}) == 19
    sizes = {r["tabela"]: r["linhas"] for r in columns}
    assert (sizes["size_dimension"], sizes["status_dimension"]) == (5, 6)


def test_nothing_is_published_when_a_table_fails(spark, sf0001, monkeypatch):
    out = tempfile.mkdtemp(prefix="regmart-published-")
    published = PublishedTables(spark, out)
    published.stage("size_dimension", spark.range(3))
    published.publish()
    sizes = lambda m: star.dim_size(m.spark)
    facts = lambda m: m.spark.createDataFrame([(7,), (1,)], "sk_porte int")  # made up: there is no size 7
    monkeypatch.setattr(publish, "TABLES", {"size_dimension": sizes, "facts": facts})
    declared = publish.declared_columns()
    monkeypatch.setattr(publish, "declared_columns", lambda: declared | {"facts": "sk_porte int"})
    with pytest.raises(PublishRefused, match="facts.sk_porte"):
        publish.publish_into(spark, sf0001, out)
    monkeypatch.setattr(publish, "declared_columns", lambda: declared | {"facts": "sk_porte string"})
    with pytest.raises(ContractViolation):
        publish.publish_into(spark, sf0001, out)
    assert published.read("size_dimension").count() == 3


def test_tables_change_together(spark):
    published = PublishedTables(spark, tempfile.mkdtemp(prefix="regmart-published-") + "/tables")
    assert published.version() == (0, {}) and published.names() == []
    for month, rows in (("2026-01", 1), ("2026-02", 2)):
        published.stage("history", spark.range(rows), month)
        published.stage("current", spark.range(rows))
        published.publish()
    # Another run writes both tables and stops before it publishes.
    stopped = PublishedTables(spark, published.folder)
    stopped.stage("history", spark.range(50), "2026-02")
    stopped.stage("current", spark.range(50))
    assert (published.read("history").count(), published.read("current").count()) == (3, 2)
    published.stage("history", spark.range(7), "2026-01")
    assert published.publish() == 3
    assert published.months("history") == ["2026-01", "2026-02"]
    assert (published.read("history").count(), published.read("history", "2026-02").count(), published.read("current").count()) == (9, 2, 2)
    with pytest.raises(KeyError):
        published.read("unknown")

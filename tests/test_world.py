"""Known answers on the made-up registry of ``world.py``: every rule and check
catches the fault planted for it, the marts handle the edge rows, and monthly
runs follow the months as they land."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from regmart.operators import quality
from regmart.params import RunParams
from regmart.plans import build, checks, jobs
from regmart.plans.model import RegistryModel
from regmart.sources.published import PublishedTables
from world import BAKERY, BREAD_WHOLESALE, MILL, PERSONAL_ID, deliver

CASE = RunParams(case_activity=BAKERY, case_town="Pedra Lisa", case_state="SC",
                 supplier_activities=(MILL, BREAD_WHOLESALE), radius_km=60.0)


@pytest.fixture(scope="module")
def root(spark):
    return deliver(spark, tempfile.mkdtemp(prefix="regmart-world-"), ["2026-08", "2026-09"])


def by(df, *keys):
    """Rows by key; ids are cut to root and branch."""
    short = lambda r, k: r[k][:12] if k == "cnpj_completo" else r[k]
    return {short(r, keys[0]) if len(keys) == 1 else tuple(short(r, k) for k in keys): r for r in df.collect()}


def test_latest_month_and_repeated_rows(spark, root):
    r = jobs.snapshot_as_of(spark, root).first()
    assert (r["mes_referencia"], r["data_referencia"], r["linhas"]) == ("2026-09", dt.date(2026, 9, 12), 10)
    assert jobs.clean_establishments(spark, root).count() == 10
    assert jobs.enrich_establishments(spark, root).count() == 9
    assert jobs.establishment_fact(spark, root).count() == 9


def test_companies(spark, root):
    rows = by(jobs.company_staging(spark, root), "cnpj_raiz")
    assert rows["70500600"]["razao_social"] == "MOINHO VELHO LTDA"
    assert rows["70500600"]["capital_social"] is None  # thousands separator
    assert rows["71100300"]["porte_codigo"] is None
    assert str(rows["70700800"]["capital_social"]) == "40.50"


def test_flat_table(spark, root):
    flat = by(jobs.flat_establishments(spark, root), "cnpj_completo")
    assert "709001000001" not in flat
    mill = flat["705006000001"]
    assert mill["nome"] == "MOINHO ***.***.***-**"
    assert mill["idade_atual"] == round((dt.date(2026, 9, 12) - dt.date(1999, 12, 31)).days / 365.25, 1)


def test_fact(spark, root):
    fact = by(jobs.establishment_fact(spark, root), "cnpj_completo")
    lost = fact["709001000001"]
    assert (lost["sk_municipio"], lost["sk_cnae"], lost["sk_data_situacao"]) == (-1, -1, -1)
    assert fact["703004000001"]["opcao_mei"] is True and fact["705006000001"]["opcao_simples"] is False


@pytest.mark.parametrize("rule,key,expected", [
    ("rule_primary_activity_known", "situacao_codigo", {3: (1, 1)}),
    ("rule_secondary_not_primary", "situacao_codigo", {2: (3, 1)}),
    ("rule_secondary_no_repeat", "situacao_codigo", {2: (2, 1)}),
    ("rule_reason_matches_status", "situacao_codigo", {8: (2, 1)}),
    ("rule_inactive_has_status_date", "situacao_codigo", {3: (1, 1), 8: (2, 0)}),
    ("rule_closed_head_office_branches", "situacao_codigo", {2: (1, 1)}),
    ("rule_special_status_dated", "situacao_codigo", {2: (6, 1)}),
    ("rule_valid_check_digits", "situacao_codigo", {2: (6, 1)}),
    ("rule_town_known", "situacao_codigo", {3: (1, 1)}),
    ("rule_branch_not_after_head_office_end", "situacao_matriz", {8: (1, 1)}),
    ("rule_capital_non_negative", "porte_codigo", {3: (1, 1)}),
])
def test_rule_catches_planted_violation(spark, root, rule, key, expected):
    found = {k: (r["avaliados"], r["violacoes"]) for k, r in by(getattr(jobs, rule)(spark, root), key).items()}
    assert expected.items() <= found.items()


@pytest.mark.parametrize("rule,expected", [
    ("rule_mei_in_simples", (2, 1)), ("rule_mei_opt_in_after_2009", (2, 1)), ("rule_simples_opt_in_after_2007", (2, 1)),
    ("rule_tax_regime_grain", (3, 0)), ("rule_mei_micro_size", (2, 1)), ("rule_mei_not_partnership", (2, 1)),
    ("rule_simples_exclusion_after_opt_in", (1, 1)),
])
def test_rule_totals(spark, root, rule, expected):
    rows = getattr(jobs, rule)(spark, root).collect()
    assert (sum(r["avaliados"] for r in rows), sum(r["violacoes"] for r in rows)) == expected


def test_rules_report(spark, root):
    published = jobs.written_rules_report(spark, root, tempfile.mkdtemp(prefix="regmart-rules-"))
    report = by(published.read("rules_summary", "2026-09"), "regra")
    assert len(report) == 30 and report["rule_town_known"]["pct_violacoes"] == round(100 / 9, 2)
    top = published.read("rules_top_breakdowns").where("regra = 'rule_town_known'").orderBy("posto").collect()
    assert [(r["posto"], r["violacoes"]) for r in top][:2] == [(1, 1), (2, 0)]


def test_quality_history(spark, root, monkeypatch):
    rows = spark.range(2)
    for name in checks.SUITE:
        found = rows if name in ("check_unique", "check_coverage") else rows.limit(0)
        monkeypatch.setattr(checks, name, lambda *_, found=found: found)
    monkeypatch.setattr(checks, "_failing_rows", lambda name, df: df)
    monkeypatch.setattr(checks.quality, "check_company_ids", lambda df: rows.limit(0))
    first = by(checks.quality_run(spark, root), "verificacao")
    assert {n: r["status"] for n, r in first.items() if r["status"] != "passou"} == {
        "check_unique": "falhou", "check_coverage": "alerta", "flat_table_parity": "pulado"}
    totals = checks.quality_summary(spark, root).collect()
    assert [(r["passou"], r["alerta"], r["falhou"], r["pulado"], r["linhas_com_falha"]) for r in totals] == [(13, 1, 1, 1, 4)] * 2


def test_altered_values_and_lost_rows_are_found(spark, root):
    rows = [("a", 1.0, None), ("a", 1.0, None), ("b", 2.0, "x"), ("c", None, None)]
    table = lambda rows: spark.createDataFrame(rows, "id string, v double, w string")
    diff = lambda a, b: sorted(map(str, map(tuple, quality.diff_tables(table(a), table(b), ["id", "v", "w"]).collect())))
    assert diff(rows, rows[::-1]) == []
    assert diff(rows, [*rows[:2], ("b", 2.5, "x"), rows[3]]) == ["('so_publicada', 'b', 2.0, 'x')", "('so_reconstruida', 'b', 2.5, 'x')"]
    assert diff(rows, rows[1:]) == ["('so_publicada', 'a', 1.0, None)"]

    m = RegistryModel(spark, root)
    lost = m.flat.where("cnpj_raiz != '70500600'")  # as if the mill had been lost for no known reason
    audit = by(quality.join_loss_audit(m.enriched, lost, m.raw_month("registry_establishments"), m.company_staging)
               .where("tipo = 'descarte'"), "cnpj_completo")
    assert not any(audit["705006000001"][2:]) and audit["709001000001"]["sem_municipio"]


def test_ids(spark, root):
    bad = checks.check_company_ids(spark, root).collect()
    assert [(r["cnpj_completo"], r["motivo"]) for r in bad] == [("71100300000199", "digito")]
    leaks = checks.check_personal_id_leaks(spark, root).collect()
    assert {r["tabela"] for r in leaks} == {"registry_companies"} and PERSONAL_ID not in str(leaks)


def test_density_and_survival(spark, root):
    density = by(jobs.competition_density(spark, root), "cnae_principal", "municipio")
    here = density[BAKERY, "Pedra Lisa"]
    assert (here["ativos"], here["inativos"], here["ativos_por_10k_hab"]) == (3, 0, 1.25)
    assert density[BAKERY, "Morro Alto"]["inativos"] == 1
    cohorts = by(jobs.cohort_survival(spark, root), "ano_coorte", "cnae_principal")
    assert (cohorts[1999, MILL]["elegiveis_5a"], cohorts[1999, MILL]["sobreviventes_5a"]) == (1, 1)
    assert cohorts[2023, BAKERY]["elegiveis_5a"] == 0 and cohorts[2023, BAKERY]["taxa_5a"] is None


def test_market_area(spark, root):
    rows = by(jobs.market_area(spark, root), "cnae_principal", "municipio")
    gap = rows[MILL, "Pedra Lisa"]
    assert gap["tem_estabelecimento_local"] is False and gap["ativos_vizinhos"] == 1
    assert rows[BAKERY, "Vale Claro"]["ativos_regiao_metropolitana"] == 4
    assert all(r["ativos_regiao_metropolitana"] is None for r in rows.values() if r["sk_municipio"] == -1)


def test_case(spark, root):
    suppliers = by(jobs.nearby_suppliers(spark, root, CASE), "cnpj_completo")
    assert suppliers["705006000001"]["via"] == "principal" and "707008000001" not in suppliers
    rivals = by(jobs.case_competitors(spark, root, CASE), "situacao", "porte")
    assert rivals["ATIVA", "MICRO"]["qtd_empresas"] == 2 and rivals["ATIVA", "DEMAIS"]["qtd_empresas"] == 1


def test_quality_checks(spark, root):
    assert checks.flat_table_parity(spark, root).count() == 0
    assert ("empresas_naturezas", "9998") in by(checks.check_references(spark, root), "tabela", "chave")
    assert {("municipio", "7777"), ("cnae", "9999901")} <= by(checks.check_coverage(spark, root), "tipo", "codigo").keys()
    assert checks.reconcile_totals(spark, root).count() == 0
    assert "vizinhanca_assimetrica" not in by(checks.dimension_invariants(spark, root), "verificacao")


def test_activity_search(spark, root):
    rows = by(jobs.activity_search(spark, root, query=" PÃES"), "codigo_subclasse")
    assert rows.keys() == {BREAD_WHOLESALE}
    assert (rows[BREAD_WHOLESALE]["estabelecimentos"], rows[BREAD_WHOLESALE]["ativos"]) == (1, 0)
    assert jobs.activity_search(spark, root, query="%").count() == 0


def history(df):
    return {r[0]: r[1] for r in df.groupBy("mes_referencia").sum("qtd_estabelecimentos").collect()}


def test_metrics_read_a_published_history(spark, root):
    summary = jobs.monthly_summary(spark, root)
    assert history(summary) == {"2026-08": 4, "2026-09": 9}
    folder = tempfile.mkdtemp(prefix="regmart-history-") + "/h"
    summary.write.partitionBy("mes_referencia").parquet(folder)
    rows = lambda params: {tuple(r) for r in jobs.snapshot_metrics(spark, root, params).collect()}
    assert rows(None) == rows(RunParams(history_path=folder))


def test_kept_history_rebuilds_only_changed_months(spark, monkeypatch):
    root, built = tempfile.mkdtemp(prefix="regmart-kept-"), []
    right = RegistryModel.fact_wide_months
    monkeypatch.setattr(RegistryModel, "fact_wide_months", lambda m, months=None: (built.append(months), right(m, months))[1])
    for landed, total, changed in ((["2026-08"], {"2026-08": 4}, [["2026-08"]]), (["2026-08"], {"2026-08": 4}, []),
                                   (["2026-08", "2026-10"], {"2026-08": 4, "2026-10": 5}, [["2026-10"]]),
                                   (["2026-10"], {"2026-10": 5}, [])):
        deliver(spark, root, landed)
        built.clear()
        summary = jobs.monthly_summary(spark, root)
        assert history(summary) == total and built == changed
        assert not [f for f in jobs.snapshot_metrics(spark, root).inputFiles() if "registry_establishments" in f]


def test_monthly_builds_share_a_folder(spark, monkeypatch):
    root, out = tempfile.mkdtemp(prefix="regmart-months-"), tempfile.mkdtemp(prefix="regmart-marts-")
    published = PublishedTables(spark, out)
    density = lambda: published.read("competition_density").selectExpr("sum(ativos + inativos)").first()[0]
    for months, total in ((["2026-08"], 4), (["2026-08", "2026-09"], 9)):
        deliver(spark, root, months)
        assert jobs.snapshot_as_of(spark, root).first()["mes_referencia"] == months[-1]
        build.monthly_build(spark, root, out)
        assert density() == total
    assert history(published.read("monthly_summary")) == {"2026-08": 4, "2026-09": 9}

    deliver(spark, root, ["2026-09", "2026-10"])
    wrong = spark.createDataFrame([("fato_vs_staging", "linhas", 5.0, 4.0)], "verificacao string, chave string, a double, b double")
    monkeypatch.setattr(build.quality, "reconcile_totals", lambda *tables: wrong)
    with pytest.raises(build.PublishRefused):
        build.monthly_build(spark, root, out)
    assert density() == 9


def test_deliveries_in_any_order(spark, monkeypatch):
    root, out = tempfile.mkdtemp(prefix="regmart-deliveries-"), tempfile.mkdtemp(prefix="regmart-refresh-")
    published = PublishedTables(spark, out)

    def refresh(month, *landed):
        deliver(spark, root, list(landed))
        r = build.refresh_month(spark, root, out, month)
        return r.late, r.published, r.loaded, build.published_month(published), published.read("establishment_fact").count()

    assert refresh("2026-09", "2026-09") == (False, True, True, "2026-09", 9)
    before = published.version()
    assert refresh("2026-09", "2026-09") == (False, True, False, "2026-09", 9)   # the same files again
    assert refresh("2026-10", "2026-09") == (False, False, False, "2026-09", 9)  # nothing landed for October
    assert published.version() == before
    assert refresh("2026-08", "2026-08", "2026-09") == (True, True, True, "2026-09", 9)
    assert history(published.read("monthly_summary")) == {"2026-08": 4, "2026-09": 9}
    changed = {k for k, path in published.version()[1].items() if before[1].get(k) != path}
    assert changed == {("monthly_summary", "2026-08"), ("loaded_files", "2026-08")}

    # October's fact disagrees with its staged rows: nothing changes, and a later attempt is free to load it.
    before, right = published.version(), build.quality.reconcile_fact
    monkeypatch.setattr(build.quality, "reconcile_fact", lambda staging, fact, summary: right(staging, fact.limit(3), summary))
    assert refresh("2026-10", "2026-09", "2026-10") == (False, False, True, "2026-09", 9)
    assert published.version() == before
    monkeypatch.setattr(build.quality, "reconcile_fact", right)
    assert refresh("2026-10", "2026-09", "2026-10") == (False, True, True, "2026-10", 5)

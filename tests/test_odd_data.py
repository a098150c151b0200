"""Jobs run to completion on the odd tables (NULLs, repeated rows and keys)
and keep their declared keys unique."""

from __future__ import annotations

import pytest

from regmart.plans import checks, jobs

CORE = ["clean_establishments", "company_staging", "enrich_establishments", "establishment_fact",
        "flat_establishments", "establishment_aggregates", "town_dimension", "activity_dimension",
        "calendar_dimension", "secondary_activity_bridge", "neighbour_bridge", "shopping_flow_bridge",
        "monthly_summary", "competition_density", "market_area", "market_dynamics", "cohort_survival",
        "nearby_suppliers", "sector_employment", "employment_pivot", "income_pivot", "town_profile",
        "snapshot_metrics", "month_over_month", "counts_by_dimension", "rules_report"]

KEYS = {
    "establishment_fact": ["cnpj_completo"],
    "competition_density": ["sk_cnae", "sk_municipio"],
    "market_area": ["sk_cnae", "sk_municipio"],
    "market_dynamics": ["ano", "sk_cnae", "sk_municipio"],
    "cohort_survival": ["ano_coorte", "sk_cnae", "sk_porte", "uf"],
    "monthly_summary": ["mes_referencia", "sk_municipio", "sk_cnae", "sk_porte", "sk_situacao_cadastral",
                        "opcao_mei"],
    "employment_pivot": ["id_municipio", "classe_cnae", "ano"],
    "income_pivot": ["id_municipio", "ano"],
    "calendar_dimension": ["sk_data"],
    "neighbour_bridge": ["sk_municipio", "sk_municipio_vizinho"],
    "sector_employment": ["sk_municipio", "classe_cnae"],
    "snapshot_metrics": ["periodo", "uf"],
    "counts_by_dimension": ["dimensao", "valor"],
    "rules_report": ["regra"],
}


@pytest.mark.parametrize("name", CORE)
def test_job_runs_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    rows = df.count()
    assert rows >= 0
    key = KEYS.get(name)
    if key:
        assert df.select(*key).distinct().count() == rows, f"{name}: key {key} repeats"


def test_quality_run_on_odd_tables(spark, odd):
    out = checks.quality_run(spark, odd).collect()
    assert len(out) == len(checks.SUITE)

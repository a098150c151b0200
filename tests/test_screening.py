"""Screening of activities, shoppers, companion activities and status changes against plain counts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from regmart.operators import history, staging
from regmart.params import RunParams
from regmart.plans import jobs
from regmart.plans.model import RegistryModel


@pytest.fixture(scope="module")
def m(spark, sf0001):
    model = RegistryModel(spark, sf0001)
    model.adopt("fact_wide", model.materialize(model.fact_wide))
    return model


def test_companion_activities(spark, sf0001, m):
    shops = [(r[0], set(r[1] or ())) for r in m.fact_wide.where("eh_ativa and cnae_principal is not null")
             .select("cnae_principal", "cnaes_secundarios_lista").collect()]
    sizes, pairs = Counter(p for p, _ in shops), Counter((p, s) for p, others in shops for s in others if s != p)
    found = {(r[0], r[1]): r for r in jobs.companion_activities(spark, sf0001).collect()}
    assert {k: r["estabelecimentos"] for k, r in found.items()} == pairs
    for (primary, secondary), r in list(found.items())[:50]:
        assert r["pct"] == pytest.approx(100 * pairs[primary, secondary] / sizes[primary])
        rest = [others for p, others in shops if p != secondary]
        assert r["pct_geral"] == pytest.approx(100 * sum(secondary in others for others in rest) / len(rest))


def test_activity_reach(spark, sf0001, m):
    primary, secondary, either = Counter(), Counter(), Counter()
    for p, others in m.fact_wide.where("eh_ativa").select("cnae_principal", "cnaes_secundarios_lista").collect():
        primary.update({p})
        secondary.update(set(others or ()))
        either.update({p, *(others or ())})
    found = {r[0]: tuple(r)[1:] for r in jobs.activity_reach(spark, sf0001).collect()}
    assert found == {c: (primary[c], secondary[c], n) for c, n in either.items() if c is not None}


def test_status_transitions(spark, sf0001, m):
    clean = staging.clean_establishments(m.raw("registry_establishments"))
    states = defaultdict(dict)
    for r in history.monthly_states(clean).collect():
        states[r["cnpj_completo"]][r["mes_referencia"]] = r["state"]
    code = lambda s: None if s is None else s["situacao_codigo"] if s["situacao_codigo"] in (1, 2, 3, 4, 8) else -1
    expected = Counter()
    for months in states.values():
        for before, month in (("2026-07", "2026-08"), ("2026-08", "2026-09")):
            a, b = months.get(before), months.get(month)
            if a or b:
                expected[month, (b or a)["cnae_principal"], code(a), code(b)] += 1
    found = Counter()
    for r in jobs.status_transitions(spark, sf0001).collect():
        found[r["mes_referencia"], r["cnae_principal"], r["situacao_anterior"], r["situacao_atual"]] += r["estabelecimentos"]
    assert found == expected and history.status_transitions(clean, m.towns.selectExpr("codigo_rfb", "sigla_uf uf"), ["2026-07", "2026-09"]).count() == 0


def test_activity_screening(spark, sf0001, m):
    town = m.dim_town.where("upper(nome_municipio) = 'VALE PRETA' and sigla_uf = 'MQ'").first()["sk_municipio"]
    rows = jobs.activity_screening(spark, sf0001).collect()
    assert len(rows) == m.dim_activity.count() - 1
    active = Counter(tuple(r) for r in m.fact_wide.where("eh_ativa").select("sk_municipio", "sk_cnae").collect())
    around = {r[0] for r in m.bridge_neighbours.where(f"sk_municipio = {town}").select("sk_municipio_vizinho").collect()}
    levels = {int(r[0]): r[1] for r in jobs.town_urban_network(spark, sf0001).select("id_municipio", "codigo_hierarquia").collect()}
    people = {r[0]: r[1] for r in m.dim_town.where("sk_municipio != -1").select("sk_municipio", "populacao").collect()}
    like = [t for t, n in people.items() if t != town and n and levels.get(town) and levels.get(t) == levels[town]]
    for r in rows:
        key = int(r["codigo_subclasse"])
        assert r["ativos"] == active[town, key] and r["ativos_vizinhos"] == sum(active[t, key] for t in around)
        if like and people[town]:
            assert r["ativos_esperados"] == pytest.approx(people[town] * sum(active[t, key] for t in like) / sum(people[t] for t in like))
        else:
            assert r["ativos_esperados"] is None


def test_activity_screening_without_the_town(spark, sf0001, m):
    rows = jobs.activity_screening(spark, sf0001, RunParams(case_town="Nenhures")).collect()
    assert len(rows) == m.dim_activity.count() - 1
    assert {tuple(r)[2:] for r in rows} == {(0, 0, None, None, None)}


def test_shopping_catchment(spark, sf0001, m):
    profile = {r[0]: (r[1], r[2]) for r in m.town_profile.select("id_municipio_ibge", "moradores_renda_2022", "renda_per_capita_media_2022").collect()}
    senders = defaultdict(list)
    for r in m.shopping_destinations.where("tema = 'moveis_eletro' and id_municipio_destino is not null").collect():
        if r["id_municipio_origem"] in profile and r["id_municipio_origem"] != r["id_municipio_destino"]:
            senders[int(r["id_municipio_destino"])].append((r["pct"], r["posto"], *profile[r["id_municipio_origem"]]))
    rows = jobs.shopping_catchment(spark, sf0001).collect()
    assert len(rows) == m.dim_town.count() - 1 and any(r["municipios_polo"] for r in rows)
    for r in rows:
        sent = senders[r["sk_municipio"]]
        assert (r["municipios_origem"], r["municipios_polo"]) == (len(sent), sum(s[1] == 1 for s in sent))
        assert r["moradores_atraidos"] == pytest.approx(sum(p * n / 100 for p, _, n, _ in sent if n is not None))
        earning = [(p * n, float(i)) for p, _, n, i in sent if n is not None and i is not None]
        total = sum(w for w, _ in earning)
        assert r["renda_media_atraidos"] == (pytest.approx(sum(w * i for w, i in earning) / total) if total else None)

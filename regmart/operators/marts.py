"""Analytical marts: competition, market area, dynamics, survival, suppliers
and sector employment.

Every mart aggregates the fact first and attaches labels afterwards, so the
wide label columns never travel through a shuffle of fact rows.  Dimensions are
bounded by their domain (towns, activity subclasses) and are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regmart.functions.geo import haversine_km
from regmart.functions.text import mask_personal_ids
from regmart.functions.plan import broadcast_small

UNKNOWN = -1
UNKNOWN_LABEL = "NÃO INFORMADO"
NO_METRO_LABEL = "NÃO PERTENCE"
# Size labels of the size dimension, keyed by size code.
SIZE_LABELS = {0: "N/A", 1: "MICRO", 3: "PEQUENA", 5: "DEMAIS"}


def one_per_key(dim: DataFrame, key: str) -> DataFrame:
    """One dimension row per key (the least), so label joins never fan out."""
    others = [c for c in dim.columns if c != key]
    return (dim.groupBy(key).agg(F.min(F.struct(*others)).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in others]))


def activity_labels(dim_activity: DataFrame) -> DataFrame:
    return broadcast_small(one_per_key(dim_activity, "sk_cnae").select(
        "sk_cnae", F.col("codigo_subclasse").alias("cnae_principal"),
        F.col("descricao_subclasse").alias("desc_cnae_principal")))


def town_labels(dim_town: DataFrame) -> DataFrame:
    return broadcast_small(dim_town.select(
        "sk_municipio", F.col("nome_municipio").alias("municipio"), F.col("sigla_uf").alias("uf"),
        "populacao"))


def size_label(code: Column) -> Column:
    out = F.lit(UNKNOWN_LABEL)
    for k, v in SIZE_LABELS.items():
        out = F.when(code == k, F.lit(v)).otherwise(out)
    return out


# ---------------------------------------------------------------- density

def competition_density(fact: DataFrame, dim_activity: DataFrame, dim_town: DataFrame) -> DataFrame:
    """Active and inactive per (activity, town), density per 10,000 people, state rank.

    The rank window is per (activity, state): a group bounded by the number
    of towns in a state, never by the number of establishments.
    """
    counts = fact.groupBy("sk_cnae", "sk_municipio").agg(
        F.count_if("eh_ativa").alias("ativos"), F.count(F.lit(1)).alias("_n"))
    j = counts.join(activity_labels(dim_activity), "sk_cnae", "left").join(
        town_labels(dim_town), "sk_municipio", "left")
    dens = F.when(F.col("populacao") != 0,
                  F.round(F.col("ativos") * 10000 / F.col("populacao"), 2))
    j = j.select("sk_cnae", "cnae_principal", "desc_cnae_principal", "sk_municipio", "municipio",
                 "uf", "populacao", "ativos", (F.col("_n") - F.col("ativos")).alias("inativos"),
                 dens.alias("ativos_por_10k_hab"))
    w = Window.partitionBy("cnae_principal", "uf", F.col("ativos_por_10k_hab").isNull()).orderBy(
        F.col("ativos_por_10k_hab").desc())
    return j.withColumn("ranking_uf", F.when(F.col("ativos_por_10k_hab").isNotNull(),
                                             F.rank().over(w).cast("long")))


# ---------------------------------------------------------------- market area

def market_area(density: DataFrame, neighbours: DataFrame, dim_town: DataFrame,
                dim_activity: DataFrame, profile: DataFrame) -> DataFrame:
    """Competition of each (activity, town) with its neighbours, metro area and hub.

    Pairs are the towns with establishments plus the market gaps: towns next
    to a town with active ones, and towns of a metro area that has some.  Gaps
    are found by expanding along adjacency edges and metro membership, never
    by crossing all activities with all towns.  Edges and towns are bounded
    by the number of towns and are broadcast; the density rows stream.
    """
    towns = broadcast_small(dim_town.select(
        "sk_municipio", F.col("nome_municipio").alias("municipio"), F.col("sigla_uf").alias("uf"),
        "nome_regiao_metropolitana", "domicilios_2022", "area_km2"))
    edges = broadcast_small(neighbours.select(F.col("sk_municipio").alias("t"),
                                          F.col("sk_municipio_vizinho").alias("n")))
    p = density.select("sk_cnae", "sk_municipio", "ativos", "inativos")
    metro_of = broadcast_small(dim_town.select("sk_municipio", F.col("nome_regiao_metropolitana").alias("metro"))
                           .filter(~F.col("metro").isin(NO_METRO_LABEL, UNKNOWN_LABEL)))

    # Neighbour sums for every (activity, town) next to a town with rows.
    nb = (p.join(edges, p.sk_municipio == edges.n)
          .groupBy("sk_cnae", F.col("t").alias("sk_municipio"))
          .agg(F.sum("ativos").alias("ativos_vizinhos"), F.sum("inativos").alias("inativos_vizinhos")))
    # Metro sums per (activity, metro area).
    metro = (p.join(metro_of, "sk_municipio")
             .groupBy("sk_cnae", "metro")
             .agg(F.sum("ativos").alias("ativos_regiao_metropolitana"),
                  F.sum("inativos").alias("inativos_regiao_metropolitana")))

    known = (F.col("sk_cnae") != UNKNOWN) & (F.col("sk_municipio") != UNKNOWN)
    gap_nb = (p.filter(F.col("ativos") > 0).join(edges, p.sk_municipio == edges.t)
              .select("sk_cnae", F.col("n").alias("sk_municipio")))
    gap_metro = (metro.filter(F.col("ativos_regiao_metropolitana") > 0)
                 .join(metro_of, "metro").select("sk_cnae", "sk_municipio"))
    pairs = (p.select("sk_cnae", "sk_municipio")
             .unionByName(gap_nb.filter(known))
             .unionByName(gap_metro.filter(known))
             .distinct())

    degree = edges.groupBy(F.col("t").alias("sk_municipio")).agg(F.count(F.lit(1)).alias("qtd_vizinhos"))
    # Town plus neighbours: households and area, NULL if any member lacks them.
    members = edges.join(dim_town.select(F.col("sk_municipio").alias("n"),
                                         F.col("domicilios_2022").alias("_d"),
                                         F.col("area_km2").alias("_a")), "n")
    nb_census = members.groupBy(F.col("t").alias("sk_municipio")).agg(
        F.sum("_d").alias("_sd"), F.sum("_a").alias("_sa"),
        F.count_if(F.col("_d").isNull()).alias("_nd"), F.count_if(F.col("_a").isNull()).alias("_na"))
    area = dim_town.select("sk_municipio", "domicilios_2022", "area_km2").join(
        nb_census, "sk_municipio", "left").select(
        "sk_municipio",
        F.when(F.coalesce("_nd", F.lit(0)) == 0,
               F.col("domicilios_2022") + F.coalesce("_sd", F.lit(0))).alias("_dom_area"),
        F.when(F.coalesce("_na", F.lit(0)) == 0,
               F.col("area_km2") + F.coalesce("_sa", F.lit(0.0))).alias("_km2_area"))
    hubs = profile.select(F.col("id_municipio_ibge").cast("int").alias("sk_municipio"),
                          "id_municipio_polo_compras", "nome_municipio_polo_compras",
                          "pct_compras_no_polo")
    metro_k = metro.select(F.col("sk_cnae").alias("_m_cnae"), "metro", "ativos_regiao_metropolitana",
                           "inativos_regiao_metropolitana")
    hub_counts = p.select(F.col("sk_cnae").alias("_h_cnae"), F.col("sk_municipio").alias("_hub"),
                          F.col("ativos").alias("_ativos_hub"))

    j = (
        pairs.join(p.withColumn("_local", F.lit(True)), ["sk_cnae", "sk_municipio"], "left")
        .join(nb, ["sk_cnae", "sk_municipio"], "left")
        .join(towns, "sk_municipio", "left")
        .join(broadcast_small(degree), "sk_municipio", "left")
        .join(broadcast_small(area), "sk_municipio", "left")
        .join(metro_k, (F.col("sk_cnae") == F.col("_m_cnae"))
              & (F.col("nome_regiao_metropolitana") == F.col("metro")), "left")
        .join(broadcast_small(hubs), "sk_municipio", "left")
        .join(hub_counts, (F.col("sk_cnae") == F.col("_h_cnae"))
              & (F.col("id_municipio_polo_compras").cast("int") == F.col("_hub")), "left")
        .join(activity_labels(dim_activity), "sk_cnae", "left")
    )
    ativos = F.coalesce("ativos", F.lit(0))
    ativos_nb = F.coalesce("ativos_vizinhos", F.lit(0))
    in_metro = ~F.col("nome_regiao_metropolitana").isin(NO_METRO_LABEL, UNKNOWN_LABEL)

    def rate(num: Column, den: Column, scale: float) -> Column:
        return F.when(den != 0, F.round(num * F.lit(scale) / den, 6))

    return j.select(
        "sk_cnae", "cnae_principal", "desc_cnae_principal", "sk_municipio", "municipio", "uf",
        "nome_regiao_metropolitana", "domicilios_2022", "area_km2",
        F.coalesce("_local", F.lit(False)).alias("tem_estabelecimento_local"),
        ativos.cast("long").alias("ativos"),
        F.coalesce("inativos", F.lit(0)).cast("long").alias("inativos"),
        F.coalesce("qtd_vizinhos", F.lit(0)).cast("long").alias("qtd_vizinhos"),
        ativos_nb.cast("long").alias("ativos_vizinhos"),
        F.coalesce("inativos_vizinhos", F.lit(0)).cast("long").alias("inativos_vizinhos"),
        F.when(in_metro, F.coalesce("ativos_regiao_metropolitana", F.lit(0))).cast("long")
        .alias("ativos_regiao_metropolitana"),
        F.when(in_metro, F.coalesce("inativos_regiao_metropolitana", F.lit(0))).cast("long")
        .alias("inativos_regiao_metropolitana"),
        rate(ativos, F.col("domicilios_2022"), 1000.0).alias("ativos_por_mil_domicilios"),
        rate(ativos, F.col("area_km2"), 1.0).alias("ativos_por_km2"),
        rate(ativos + ativos_nb, F.col("_dom_area"), 1000.0).alias("ativos_area_por_mil_domicilios"),
        rate(ativos + ativos_nb, F.col("_km2_area"), 1.0).alias("ativos_area_por_km2"),
        "id_municipio_polo_compras", "nome_municipio_polo_compras", "pct_compras_no_polo",
        F.when(F.col("id_municipio_polo_compras").isNotNull(),
               F.coalesce("_ativos_hub", F.lit(0))).cast("long").alias("ativos_no_polo"),
    )


# ---------------------------------------------------------------- dynamics

def market_dynamics(fact_wide: DataFrame, dim_activity: DataFrame, dim_town: DataFrame) -> DataFrame:
    """Yearly openings, closures and net change per (activity, town).

    Both events come from one scan: each fact row emits up to two event
    structs, which are aggregated before any label join.
    """
    opening = F.when(F.col("sk_data_inicio_atividade") > 0, F.struct(
        F.year("dat_inicio_atividade").alias("ano"), F.lit(1).alias("a"), F.lit(0).alias("e")))
    closure = F.when(~F.col("eh_ativa") & (F.col("sk_data_situacao") > 0), F.struct(
        F.year("dat_situacao").alias("ano"), F.lit(0).alias("a"), F.lit(1).alias("e")))
    # explode + filter (not a lambda) keeps the event emission in generated code.
    events = (fact_wide.select("sk_cnae", "sk_municipio", F.explode(F.array(opening, closure)).alias("ev"))
              .filter(F.col("ev").isNotNull())
              .select("sk_cnae", "sk_municipio", "ev.ano", "ev.a", "ev.e"))
    agg = events.groupBy("ano", "sk_cnae", "sk_municipio").agg(
        F.sum("a").cast("long").alias("aberturas"), F.sum("e").cast("long").alias("encerramentos"))
    return (
        agg.join(activity_labels(dim_activity), "sk_cnae", "left")
        .join(town_labels(dim_town), "sk_municipio", "left")
        .select(F.col("ano").cast("int").alias("ano"), "sk_cnae", "sk_municipio", "cnae_principal",
                "desc_cnae_principal", "municipio", "uf", "aberturas", "encerramentos",
                (F.col("aberturas") - F.col("encerramentos")).alias("saldo"))
    )


# ---------------------------------------------------------------- survival

HORIZONS = (1, 3, 5)


def cohort_survival(fact_wide: DataFrame, dim_activity: DataFrame, dim_town: DataFrame,
                    as_of: dt.date | None, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Survival at 1, 3 and 5 years by (start year, activity, size, state).

    Eligibility belongs to the whole cohort: it is eligible at N once 31
    December of start year + N has passed by the as-of date.  A member
    survives N years if active, or if its status date is on or after the
    N-th anniversary of its start (29 February falls to 28 February).
    """
    d = F.lit(as_of).cast("date")
    states = broadcast_small(dim_town.select("sk_municipio", F.col("sigla_uf").alias("uf")))
    rows = (fact_wide.filter(F.col("sk_data_inicio_atividade") > 0)
            .join(states, "sk_municipio", "left")
            .withColumn("ano_coorte", F.year("dat_inicio_atividade").cast("long")))
    aggs = [F.count(F.lit(1)).alias("estabelecimentos")]
    for n in horizons:
        anniversary = F.add_months(F.col("dat_inicio_atividade"), 12 * n)
        survives = F.col("eh_ativa") | F.coalesce(
            (F.col("sk_data_situacao") > 0) & (F.col("dat_situacao") >= anniversary), F.lit(False))
        aggs.append(F.count_if(survives).alias(f"_s{n}"))
    g = rows.groupBy("ano_coorte", "sk_cnae", "sk_porte", "uf").agg(*aggs)
    out = [F.col("ano_coorte"), F.col("sk_cnae"), F.col("cnae_principal"), F.col("sk_porte"),
           size_label(F.col("sk_porte")).alias("porte"), F.col("uf"), F.col("estabelecimentos")]
    for n in horizons:
        eligible = F.make_date((F.col("ano_coorte") + n).cast("int"), F.lit(12), F.lit(31)) <= d
        el = F.when(eligible, F.col("estabelecimentos")).otherwise(F.lit(0)).cast("long")
        sv = F.when(eligible, F.col(f"_s{n}")).otherwise(F.lit(0)).cast("long")
        out += [el.alias(f"elegiveis_{n}a"), sv.alias(f"sobreviventes_{n}a"),
                F.when(el > 0, sv / el).alias(f"taxa_{n}a")]
    return g.join(activity_labels(dim_activity).select("sk_cnae", "cnae_principal"), "sk_cnae",
                  "left").select(*out)


# ---------------------------------------------------------------- suppliers

def resolve_origin(dim_town: DataFrame, name: str, state: str) -> tuple | None:
    """Centroid (lat, lon) of the case town: upper-cased name and state.

    The case is expected to name one town; when several match, the one with
    the smallest key is used (``mart_invariants`` reports the ambiguity).
    """
    r = (dim_town.filter((F.col("sk_municipio") != UNKNOWN)
                         & (F.upper("nome_municipio") == F.upper(F.lit(name)))
                         & (F.col("sigla_uf") == F.lit(state)))
         .agg(F.min(F.struct("sk_municipio", "latitude", "longitude")).alias("o")).collect())
    o = r[0]["o"] if r else None
    return (o["latitude"], o["longitude"]) if o is not None else None


def nearby_suppliers(fact_wide: DataFrame, bridge: DataFrame, dim_town: DataFrame,
                     activity_codes: DataFrame, origin: tuple | None,
                     codes: list[str], radius_km: float) -> DataFrame:
    """Active establishments of the supplier activities within a radius of a town.

    Distances are computed once per town (the origin against every town
    centroid), filtered by the radius, and only then joined to the
    establishments, so the per-establishment work is a broadcast lookup.
    """
    towns = dim_town.filter(F.col("sk_municipio") != UNKNOWN)
    olat, olon = origin if origin is not None else (None, None)
    near = (
        towns.select("sk_municipio", F.col("nome_municipio").alias("municipio"),
                     F.col("sigla_uf").alias("uf"),
                     F.round(haversine_km(F.lit(olat).cast("double"), F.lit(olon).cast("double"),
                                          F.col("latitude"), F.col("longitude")), 2)
                     .alias("distancia_km"))
        .filter(F.col("distancia_km") <= F.lit(radius_km))
    )
    code_list = list(codes)
    active = fact_wide.filter(F.col("eh_ativa")).join(broadcast_small(near), "sk_municipio")
    secondary = (bridge.filter(F.col("codigo_cnae_secundario").isin(*code_list))
                 .groupBy("cnpj_completo").agg(F.min("codigo_cnae_secundario").alias("_sec")))
    primary = F.col("cnae_principal").isin(*code_list)
    cand = (active.join(secondary, "cnpj_completo", "left")
            .withColumn("cnae_fornecido", F.when(primary, F.col("cnae_principal")).otherwise(F.col("_sec")))
            .withColumn("via", F.when(primary, F.lit("principal"))
                        .when(F.col("_sec").isNotNull(), F.lit("secundario")))
            .filter(F.col("cnae_fornecido").isNotNull()))
    known = broadcast_small(activity_codes.select(F.col("codigo").alias("cnae_fornecido")).distinct()
                        .withColumn("_known", F.lit(True)))
    return cand.join(known, "cnae_fornecido", "left").select(
        "cnpj_completo",
        mask_personal_ids(F.coalesce("nome_fantasia", "razao_social")).alias("nome"),
        F.when(F.col("_known"), F.col("cnae_fornecido").try_cast("int")).otherwise(F.lit(UNKNOWN))
        .alias("sk_cnae"),
        "cnae_fornecido", "via", "sk_municipio", "municipio", "uf", "distancia_km",
    )


# ---------------------------------------------------------------- employment

def latest_class_year(employment: DataFrame) -> int | None:
    """Latest census year among class rows (one scalar)."""
    return employment.filter(F.col("classe_cnae") != "TOTAL").agg(F.max("ano")).collect()[0][0]


def sector_employment(employment: DataFrame, fact_wide: DataFrame, dim_town: DataFrame,
                      activities: DataFrame, month: str, year: int | None) -> DataFrame:
    """Latest census employment per (town, class) against active registry counts.

    A full outer join keeps classes seen by only one side; pairs where both
    sides are empty are dropped.
    """
    census = employment.filter((F.col("classe_cnae") != "TOTAL") & (F.col("ano") == F.lit(year))).select(
        F.col("id_municipio").alias("_cid"), F.col("classe_cnae").alias("_ccls"),
        F.col("unidades").alias("unidades_locais_cempre"),
        F.col("pessoal_ocupado").alias("pessoal_ocupado_cempre"),
        F.col("pessoal_assalariado").alias("pessoal_assalariado_cempre"),
        "salarios_mil_reais", F.col("tem_sigilo").alias("_sig"), F.lit(True).alias("_has_census"))
    ids = broadcast_small(dim_town.filter(F.col("sk_municipio") != UNKNOWN).select(
        "sk_municipio", "id_municipio_ibge", F.col("nome_municipio").alias("municipio"),
        F.col("sigla_uf").alias("uf")))
    registry = (
        fact_wide.filter(F.col("eh_ativa") & (F.col("sk_municipio") != UNKNOWN))
        .groupBy("sk_municipio", F.substring("cnae_principal", 1, 5).alias("_rcls"))
        .agg(F.count(F.lit(1)).alias("ativos_rfb"),
             F.count_if(~F.coalesce("opcao_mei", F.lit(False))).alias("ativos_rfb_sem_mei"))
        .join(ids.select("sk_municipio", F.col("id_municipio_ibge").alias("_rid")), "sk_municipio")
        .drop("sk_municipio")
    )
    j = census.join(registry, (census._cid == registry._rid) & (census._ccls == registry._rcls), "full_outer")
    j = j.select(
        F.coalesce("_cid", "_rid").alias("id_municipio_ibge"),
        F.coalesce("_ccls", "_rcls").alias("classe_cnae"),
        "unidades_locais_cempre", "pessoal_ocupado_cempre", "pessoal_assalariado_cempre",
        "salarios_mil_reais", F.coalesce("_sig", F.lit(False)).alias("tem_sigilo"),
        F.coalesce("ativos_rfb", F.lit(0)).cast("long").alias("ativos_rfb"),
        F.coalesce("ativos_rfb_sem_mei", F.lit(0)).cast("long").alias("ativos_rfb_sem_mei"),
    ).filter((F.coalesce("unidades_locais_cempre", F.lit(0)) > 0) | (F.col("ativos_rfb") > 0))
    descr = broadcast_small(activities.groupBy(F.col("codigo_classe").alias("classe_cnae"))
                        .agg(F.min("descricao_classe").alias("descricao_classe")))
    out = j.join(ids, "id_municipio_ibge").join(descr, "classe_cnae", "left")
    return out.select(
        "sk_municipio", "id_municipio_ibge", "municipio", "uf", "classe_cnae", "descricao_classe",
        F.lit(year).cast("int").alias("ano_cempre"),
        "unidades_locais_cempre", "pessoal_ocupado_cempre", "pessoal_assalariado_cempre",
        "salarios_mil_reais", "tem_sigilo", "ativos_rfb", "ativos_rfb_sem_mei",
        F.when(F.col("unidades_locais_cempre") != 0,
               F.round(F.col("pessoal_ocupado_cempre") / F.col("unidades_locais_cempre"), 2))
        .alias("pessoal_por_unidade"),
        F.when(F.col("ativos_rfb") != 0,
               F.round(F.col("unidades_locais_cempre") / F.col("ativos_rfb"), 4))
        .alias("razao_unidades_cempre_ativos_rfb"),
        F.lit(month).alias("mes_referencia_rfb"),
    )

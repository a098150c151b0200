"""Case study and scenario analyses over the marts.

The case asks: is it viable to open activity A in town N/S, how many
competitors are there, how long do they last, and are suppliers near?  Every
function takes the published tables (DataFrames) and the case parameters and
returns a small result table; the heavy lifting already happened in the marts,
and these filters run on the aggregated grains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmart.functions.text import search_key
from regmart.functions.plan import broadcast_small

UNKNOWN = -1


def _case_town_filter(municipio: Column, uf: Column, town: str, state: str) -> Column:
    return (municipio == F.upper(F.btrim(F.lit(town), F.lit(" ")))) & (
        uf == F.upper(F.btrim(F.lit(state), F.lit(" "))))


def case_competitors(flat: DataFrame, activity: str, town: str, state: str) -> DataFrame:
    """Competitors of the case by status and size: counts and mean age.

    Computed on the flat rows behind the aggregate strata, so the mean age is
    the mean over establishments, not a mean of stratum means.
    """
    rows = flat.filter((F.col("cnae_principal") == F.lit(activity))
                       & _case_town_filter(F.col("municipio"), F.col("uf"), town, state))
    return rows.groupBy("situacao", "porte").agg(
        F.count(F.lit(1)).alias("qtd_empresas"), F.avg("idade_atual").alias("media_idade"))


def case_age_by_size(aggregates: DataFrame, activity: str, town: str, state: str) -> DataFrame:
    """Active count and the unweighted mean of stratum mean ages, per size."""
    rows = aggregates.filter((F.col("cnae_principal") == F.lit(activity))
                             & (F.col("situacao") == "ATIVA")
                             & _case_town_filter(F.col("municipio"), F.col("uf"), town, state))
    return rows.groupBy("porte").agg(F.sum("qtd_empresas").cast("long").alias("ativos"),
                                     F.avg("media_idade").alias("idade_media"))


def _contains_any(text: Column, codes: list[str]) -> Column:
    cond = F.lit(False)
    for c in codes:
        cond = cond | F.coalesce(text.contains(c), F.lit(False))
    return cond


def case_regions(towns: DataFrame, town: str, state: str) -> tuple[str | None, str | None]:
    """Upper-cased micro- and meso-region names of the case town (one small row)."""
    r = (towns.filter((F.upper("nome") == F.upper(F.lit(town)))
                      & (F.upper("sigla_uf") == F.upper(F.lit(state))))
         .agg(F.min(F.struct(F.upper("nome_microrregiao").alias("micro"),
                             F.upper("nome_mesorregiao").alias("meso"))).alias("r")).collect())
    row = r[0]["r"] if r else None
    return (row["micro"], row["meso"]) if row is not None else (None, None)


def case_supplier_funnel(aggregates: DataFrame, flat: DataFrame, regions: tuple,
                         town: str, state: str, codes: list[str]) -> DataFrame:
    """Six counts of active supply around the case town, always six rows.

    One conditional aggregate over the aggregate strata and one over the flat
    rows; the case town's micro- and meso-region names are matched by name.
    """
    t = F.upper(F.lit(town))
    s = F.upper(F.lit(state))
    micro, meso = (F.lit(r).cast("string") for r in regions)
    maker, wholesale = codes[0], list(codes[1:])
    q = F.col("qtd_empresas")
    is_maker = F.col("cnae_principal") == maker
    act = aggregates.filter(F.col("situacao") == "ATIVA")
    a = act.agg(
        F.sum(F.when(is_maker & (F.col("municipio") == t) & (F.col("uf") == s), q)).alias("o1"),
        F.sum(F.when(is_maker & (F.col("microrregiao_municipio") == micro), q)).alias("o2"),
        F.sum(F.when(is_maker & (F.col("mesorregiao_municipio") == meso), q)).alias("o3"),
        F.sum(F.when(F.col("cnae_principal").isin(*wholesale)
                     & (F.col("mesorregiao_municipio") == meso), q)).alias("o4"),
    )
    fl = flat.filter((F.col("situacao") == "ATIVA") & _contains_any(F.col("cnaes_secundarios"), codes))
    b = fl.agg(
        F.count_if(F.col("mesorregiao_municipio") == meso).alias("o5"),
        F.count_if(F.col("uf") == s).alias("o6"),
    )
    labels = [
        (1, f"fabricante {maker} no municipio"),
        (2, f"fabricante {maker} na microrregiao"),
        (3, f"fabricante {maker} na mesorregiao"),
        (4, "atacadistas " + ",".join(wholesale) + " na mesorregiao"),
        (5, "fornecedores como secundaria na mesorregiao"),
        (6, "fornecedores como secundaria na uf"),
    ]

    def rows(df: DataFrame, part: list) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(o).cast("int").alias("ordem"), F.lit(lbl).alias("busca"),
                     F.coalesce(F.col(f"o{o}"), F.lit(0)).cast("long").alias("qtd_empresas"))
            for o, lbl in part])))

    return rows(a, labels[:4]).unionByName(rows(b, labels[4:]))


def case_secondary_suppliers(flat: DataFrame, state: str, codes: list[str]) -> DataFrame:
    """Active establishments of the state whose secondary list mentions a supplier code."""
    return flat.filter((F.col("situacao") == "ATIVA") & (F.col("uf") == F.lit(state))
                       & _contains_any(F.col("cnaes_secundarios"), codes)).select(
        "cnpj_completo", "nome", "cnae_principal", "municipio", "cnaes_secundarios")


def pooled_survival(survival: DataFrame, by: list[str], rate_name: str, digits: int | None = None
                    ) -> DataFrame:
    """Sum eligible and surviving counts over strata, then divide."""
    aggs = []
    for n in (1, 3, 5):
        aggs += [F.coalesce(F.sum(f"elegiveis_{n}a"), F.lit(0)).cast("long").alias(f"elegiveis_{n}a"),
                 F.coalesce(F.sum(f"sobreviventes_{n}a"), F.lit(0)).cast("long").alias(f"sobreviventes_{n}a")]
    g = survival.groupBy(*by).agg(*aggs)
    cols = list(by)
    for n in (1, 3, 5):
        rate = F.when(F.col(f"elegiveis_{n}a") > 0,
                      F.col(f"sobreviventes_{n}a") / F.col(f"elegiveis_{n}a"))
        if digits is not None:
            rate = F.round(rate, digits)
        cols += [f"elegiveis_{n}a", f"sobreviventes_{n}a", rate.alias(rate_name.format(n=n))]
    return g.select(*cols)


def case_survival(survival: DataFrame, activity: str, state: str) -> DataFrame:
    """Pooled 1, 3 and 5-year survival of the case activity in the case state."""
    rows = survival.filter((F.col("cnae_principal") == F.lit(activity)) & (F.col("uf") == F.lit(state)))
    return pooled_survival(rows, [], "taxa_{n}a", digits=4)


def case_town_hub_state(dim_town: DataFrame, profile: DataFrame, density: DataFrame,
                        sector: DataFrame, activity: str, town: str, state: str) -> DataFrame:
    """The case town, its furniture hub and its state on income, competitors and jobs."""
    cls = activity[:5]
    towns = dim_town.filter(F.col("sk_municipio") != UNKNOWN).select(
        "sk_municipio", "id_municipio_ibge", "nome_municipio", "sigla_uf")
    comp = density.filter(F.col("cnae_principal") == F.lit(activity)).groupBy("sk_municipio").agg(
        F.sum("ativos").alias("_a"))
    emp = sector.filter(F.col("classe_cnae") == F.lit(cls)).select(
        "sk_municipio", F.col("unidades_locais_cempre").alias("_u"),
        F.col("pessoal_ocupado_cempre").alias("_p"), F.col("tem_sigilo").alias("_s"),
        F.lit(True).alias("_row"))
    per_town = (
        towns.join(profile, towns.id_municipio_ibge == profile.id_municipio_ibge, "left")
        .drop(profile.id_municipio_ibge)
        .join(comp, "sk_municipio", "left").join(emp, "sk_municipio", "left")
        .select(
            "sk_municipio", "id_municipio_ibge", "nome_municipio", "sigla_uf",
            "renda_per_capita_media_2022", "renda_per_capita_mediana_2022", "moradores_renda_2022",
            F.col("nome_municipio_polo_compras").alias("polo_compras"), "pct_compras_no_polo",
            "id_municipio_polo_compras",
            F.coalesce("_a", F.lit(0)).cast("long").alias("ativos_cnae"),
            F.when(F.col("_row"), F.col("_u")).when(F.col("ano_cempre").isNotNull(), F.lit(0))
            .cast("long").alias("unidades_locais_cempre"),
            F.when(F.col("_row"), F.col("_p")).when(F.col("ano_cempre").isNotNull(), F.lit(0))
            .cast("long").alias("pessoal_ocupado_cempre"),
            F.when(F.col("_row"), F.col("_s")).when(F.col("ano_cempre").isNotNull(), F.lit(False))
            .alias("tem_sigilo"),
            F.col("ano_cempre").cast("int").alias("ano_cempre"),
        )
    )
    case = per_town.filter((F.upper("nome_municipio") == F.upper(F.lit(town)))
                           & (F.col("sigla_uf") == F.lit(state)))
    hub_ids = case.select(F.col("id_municipio_polo_compras").alias("_hub_id")).filter(
        F.col("_hub_id").isNotNull())
    hub = per_town.join(broadcast_small(hub_ids), per_town.id_municipio_ibge == F.col("_hub_id"))
    cols = ["renda_per_capita_media_2022", "renda_per_capita_mediana_2022", "polo_compras",
            "pct_compras_no_polo", "ativos_cnae", "unidades_locais_cempre",
            "pessoal_ocupado_cempre", "tem_sigilo", "ano_cempre"]

    def town_row(df: DataFrame, ordem: int) -> DataFrame:
        return df.select(F.lit(ordem).alias("ordem"), F.col("nome_municipio").alias("municipio"),
                         F.col("sigla_uf").alias("uf"), *cols)

    st = per_town.filter(F.col("sigla_uf") == F.lit(state))
    both = F.col("renda_per_capita_media_2022").isNotNull() & F.col("moradores_renda_2022").isNotNull()
    state_row = st.agg(
        F.sum(F.when(both, F.col("renda_per_capita_media_2022") * F.col("moradores_renda_2022"))).alias("_num"),
        F.sum(F.when(both, F.col("moradores_renda_2022"))).alias("_den"),
        F.sum("ativos_cnae").cast("long").alias("ativos_cnae"),
        F.sum("unidades_locais_cempre").cast("long").alias("unidades_locais_cempre"),
        F.sum("pessoal_ocupado_cempre").cast("long").alias("pessoal_ocupado_cempre"),
        F.bool_or("tem_sigilo").alias("tem_sigilo"),
        F.max("ano_cempre").alias("ano_cempre"),
    ).select(
        F.lit(3).alias("ordem"), F.lit(state).alias("municipio"), F.lit(state).alias("uf"),
        F.when(F.col("_den") > 0, F.round(F.col("_num") / F.col("_den"), 2)).cast("decimal(12,2)")
        .alias("renda_per_capita_media_2022"),
        F.lit(None).cast("decimal(12,2)").alias("renda_per_capita_mediana_2022"),
        F.lit(None).cast("string").alias("polo_compras"),
        F.lit(None).cast("double").alias("pct_compras_no_polo"),
        "ativos_cnae", "unidades_locais_cempre", "pessoal_ocupado_cempre", "tem_sigilo", "ano_cempre",
    )
    return (town_row(case, 1).unionByName(town_row(hub, 2)).unionByName(state_row)
            .withColumn("ordem", F.col("ordem").cast("int")))


def underserved_markets(dim_town: DataFrame, profile: DataFrame, density: DataFrame,
                        activity: str) -> DataFrame:
    """Towns richer than their state's median where competition is at or below the median.

    The exact medians are per state, a group bounded by the number of towns.
    """
    towns = dim_town.filter(F.col("sk_municipio") != UNKNOWN).select(
        "sk_municipio", "id_municipio_ibge", F.col("nome_municipio").alias("municipio"),
        F.col("sigla_uf").alias("uf"), "populacao")
    dens = density.filter(F.col("cnae_principal") == F.lit(activity)).select(
        "sk_municipio", F.col("ativos_por_10k_hab").alias("_d"), F.lit(True).alias("_row"))
    t = (towns.join(profile.select("id_municipio_ibge", "renda_per_capita_media_2022"),
                    "id_municipio_ibge", "left")
         .join(dens, "sk_municipio", "left")
         .withColumn("densidade", F.when(F.col("_row"), F.col("_d"))
                     .when(F.col("populacao").isNotNull() & (F.col("populacao") != 0), F.lit(0.0))))
    med = t.groupBy("uf").agg(
        F.median(F.col("renda_per_capita_media_2022").cast("double")).alias("mediana_renda"),
        F.median("densidade").alias("mediana_densidade"))
    return (t.join(med, "uf")
            .filter(F.col("renda_per_capita_media_2022").cast("double") > F.col("mediana_renda"))
            .select("sk_municipio", "municipio", "uf", "renda_per_capita_media_2022", "mediana_renda",
                    "densidade", "mediana_densidade",
                    (F.col("densidade") <= F.col("mediana_densidade")).alias("abaixo_mediana_densidade")))


def demand_leakage(destinations: DataFrame, profile: DataFrame, dim_town: DataFrame,
                   density: DataFrame, activity: str) -> DataFrame:
    """Per town with a furniture hub: hub share, destinations, others share, competitors."""
    d = destinations.filter(F.col("tema") == "moveis_eletro").groupBy(
        F.col("id_municipio_origem").alias("id_municipio")).agg(
        F.count_if(~F.col("eh_outros")).alias("destinos_citados"),
        F.sum(F.when(F.col("eh_outros"), F.col("pct"))).alias("_outros"))
    comp = density.filter(F.col("cnae_principal") == F.lit(activity)).groupBy(
        F.col("sk_municipio").cast("string").alias("_id")).agg(F.sum("ativos").alias("_a"))
    hubs = profile.filter(F.col("id_municipio_polo_compras").isNotNull()).select(
        F.col("id_municipio_ibge").alias("id_municipio"), "id_municipio_polo_compras",
        F.col("pct_compras_no_polo").alias("pct_polo"))
    names = broadcast_small(dim_town.filter(F.col("sk_municipio") != UNKNOWN).select(
        F.col("id_municipio_ibge").alias("id_municipio"), F.col("nome_municipio").alias("municipio"),
        F.col("sigla_uf").alias("uf")))
    local = comp.select(F.col("_id").alias("id_municipio"), F.col("_a").alias("_al"))
    at_hub = comp.select(F.col("_id").alias("id_municipio_polo_compras"), F.col("_a").alias("_ah"))
    return (hubs.join(names, "id_municipio", "left").join(d, "id_municipio", "left")
            .join(local, "id_municipio", "left").join(at_hub, "id_municipio_polo_compras", "left")
            .select("id_municipio", "municipio", "uf", "id_municipio_polo_compras", "pct_polo",
                    F.coalesce("destinos_citados", F.lit(0)).cast("long").alias("destinos_citados"),
                    F.coalesce("_outros", F.lit(0.0)).alias("pct_outros"),
                    F.coalesce("_al", F.lit(0)).cast("long").alias("ativos_locais"),
                    F.coalesce("_ah", F.lit(0)).cast("long").alias("ativos_no_polo")))


def sector_size(sector: DataFrame, activity_class: str) -> DataFrame:
    """Census size of one activity class per town, with the estimated monthly wage."""
    wage = F.when(F.col("pessoal_assalariado_cempre") != 0, F.round(
        F.col("salarios_mil_reais").cast("double") * 1000 / F.col("pessoal_assalariado_cempre") / 13, 2))
    return sector.filter(F.col("classe_cnae") == F.lit(activity_class)).select(
        "sk_municipio", "municipio", "uf", "unidades_locais_cempre", "pessoal_ocupado_cempre",
        "pessoal_assalariado_cempre", "salarios_mil_reais", wage.alias("salario_medio_mensal"),
        "ativos_rfb")


def urban_hierarchy_penetration(levels: DataFrame, fact: DataFrame, dim_town: DataFrame,
                                activity: str) -> DataFrame:
    """Per urban-hierarchy level: towns, towns with an active one of the activity, pooled density.

    ``levels`` maps each town (``sk_municipio``) to a hierarchy ``nivel``.
    Density is pooled: active establishments over the summed population of
    the level's towns, per 10,000 people.
    """
    act = fact.filter(F.col("eh_ativa") & (F.col("sk_cnae") == F.lit(int(activity)))).groupBy(
        "sk_municipio").agg(F.count(F.lit(1)).alias("_a"))
    t = (levels.join(dim_town.select("sk_municipio", "populacao"), "sk_municipio", "left")
         .join(act, "sk_municipio", "left"))
    g = t.groupBy("nivel").agg(
        F.count(F.lit(1)).alias("municipios"),
        F.count_if(F.coalesce(F.col("_a"), F.lit(0)) > 0).alias("municipios_com_ativo"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("ativos"),
        F.sum("populacao").alias("populacao"))
    return g.withColumn("ativos_por_10k_hab", F.when(
        F.col("populacao") > 0, F.round(F.col("ativos") * 10000 / F.col("populacao"), 2)))


def search_towns(dim_town: DataFrame, fact: DataFrame, query: str) -> DataFrame:
    """Accent- and case-insensitive town search with establishment counts."""
    q = search_key(F.lit(query))
    counts = fact.groupBy("sk_municipio").agg(F.count(F.lit(1)).alias("_n"),
                                              F.count_if("eh_ativa").alias("_a"))
    hits = dim_town.filter((F.col("sk_municipio") != UNKNOWN)
                           & F.coalesce(search_key(F.col("nome_municipio")).contains(q), F.lit(False)))
    return hits.join(counts, "sk_municipio", "left").select(
        "sk_municipio", "nome_municipio", "sigla_uf",
        F.coalesce("_n", F.lit(0)).cast("long").alias("estabelecimentos"),
        F.coalesce("_a", F.lit(0)).cast("long").alias("ativos"))



def search_activities(dim_activity: DataFrame, fact: DataFrame, query: str) -> DataFrame:
    """Activities whose description contains the query, whatever its case and accents, with how many use each."""
    counts = fact.groupBy("sk_cnae").agg(F.count(F.lit(1)).alias("_n"), F.count_if("eh_ativa").alias("_a"))
    hits = dim_activity.where(search_key(F.col("descricao_subclasse")).contains(search_key(F.lit(query))))
    used = F.coalesce("_n", F.lit(0))
    return hits.join(counts, "sk_cnae", "left").select(
        "codigo_subclasse", "descricao_subclasse", "codigo_classe", "codigo_grupo", "codigo_secao",
        used.alias("estabelecimentos"), F.coalesce("_a", F.lit(0)).alias("ativos"), (used == 0).alias("sem_uso"))

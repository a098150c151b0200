"""Report slices over the marts: small, named views a report shows together.

Each function returns one table whose ``fatia`` column names the slice; the
slices have different columns, so they are unioned by name with the missing
columns left NULL.  All of them filter already aggregated marts, so they cost
little beyond the marts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmart.operators import analyses, metrics
from regmart.functions.plan import broadcast_small

UNKNOWN = -1


def union_slices(parts: list[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for name, df in parts:
        s = df.select(F.lit(name).alias("fatia"), *df.columns)
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    return out


def competition_slices(density: DataFrame, market_area: DataFrame, profile: DataFrame,
                       dim_town: DataFrame, activity: str, town: str, state: str) -> DataFrame:
    """A town's density, its state ranking, density beside income, gaps and hub competition."""
    act = density.filter(F.col("cnae_principal") == F.lit(activity))
    in_state = act.filter(F.col("uf") == F.lit(state))
    here = F.upper(F.col("municipio")) == F.upper(F.lit(town))
    income = profile.select(F.col("id_municipio_ibge").cast("int").alias("sk_municipio"),
                            "renda_per_capita_media_2022")
    area = market_area.filter((F.col("cnae_principal") == F.lit(activity)) & (F.col("uf") == F.lit(state)))
    return union_slices([
        ("densidade_municipio", in_state.filter(here)),
        ("ranking_uf", in_state.filter(F.col("ranking_uf").isNotNull())),
        ("densidade_renda", in_state.join(income, "sk_municipio", "left")),
        ("lacunas_mercado", area.filter(~F.col("tem_estabelecimento_local"))),
        ("concorrencia_polo", area.filter(here & F.col("id_municipio_polo_compras").isNotNull())),
    ])


def lifecycle_and_supply_slices(dynamics: DataFrame, survival: DataFrame, suppliers: DataFrame,
                                sector: DataFrame, activity: str, state: str) -> DataFrame:
    """Yearly dynamics, pooled survival, nearest supplier per town and sector jobs."""
    dyn = (dynamics.filter((F.col("cnae_principal") == F.lit(activity)) & (F.col("uf") == F.lit(state)))
           .groupBy("ano").agg(F.sum("aberturas").alias("aberturas"),
                               F.sum("encerramentos").alias("encerramentos"), F.sum("saldo").alias("saldo")))
    pooled = analyses.pooled_survival(survival, [], "taxa_{n}a", digits=4)
    by_size = analyses.pooled_survival(survival, ["porte"], "taxa_{n}a", digits=4)
    nearest = suppliers.groupBy("sk_municipio", "municipio", "uf").agg(
        F.count(F.lit(1)).alias("fornecedores"), F.min("distancia_km").alias("distancia_km"))
    jobs = sector.filter((F.col("classe_cnae") == F.lit(activity[:5])) & (F.col("uf") == F.lit(state)))
    return union_slices([
        ("dinamica_anual", dyn),
        ("sobrevivencia_total", pooled),
        ("sobrevivencia_porte", by_size),
        ("fornecedor_mais_proximo", nearest),
        ("emprego_setor", jobs.select("sk_municipio", "municipio", "uf", "unidades_locais_cempre",
                                      "pessoal_ocupado_cempre", "ativos_rfb")),
    ])


def case_mart_slices(density: DataFrame, dynamics: DataFrame, suppliers: DataFrame,
                     market_area: DataFrame, activity: str, town: str, state: str,
                     month: str, as_of) -> DataFrame:
    """The case's rows of the density, dynamics, supplier and market-area marts,
    with the case month and as-of date."""
    here = ((F.upper(F.col("municipio")) == F.upper(F.lit(town))) & (F.col("uf") == F.lit(state)))
    case = F.col("cnae_principal") == F.lit(activity)
    params = density.sparkSession.range(1).select(
        F.lit(month).alias("mes_referencia"), F.lit(as_of).cast("date").alias("data_referencia"))
    return union_slices([
        ("parametros", params),
        ("densidade", density.filter(case & here)),
        ("dinamica", dynamics.filter(case & here)),
        ("fornecedores", suppliers),
        ("area_mercado", market_area.filter(case & here)),
    ])


def town_profiles(dim_town: DataFrame, profile: DataFrame, economic: DataFrame, population: DataFrame,
                  fact: DataFrame) -> DataFrame:
    """Per town: GDP per head, state rankings, dominant sector, census against
    registry, population history and year coverage, and the code crosswalk."""
    towns = dim_town.filter(F.col("sk_municipio") != UNKNOWN)
    active = fact.filter(F.col("eh_ativa")).groupBy("sk_municipio").agg(F.count(F.lit(1)).alias("ativos_rfb"))
    hist = population.groupBy(F.col("id_municipio").alias("id_municipio_ibge")).agg(
        F.countDistinct("ano").alias("anos_populacao"), F.min("ano").alias("primeiro_ano_populacao"),
        F.max("ano").alias("ultimo_ano_populacao"))
    by_state = Window.partitionBy("sigla_uf")
    j = (towns.join(profile, "id_municipio_ibge", "left")
         .join(economic.select("id_municipio_ibge", "setor_dominante", "pct_dominante"), "id_municipio_ibge", "left")
         .join(active, "sk_municipio", "left").join(hist, "id_municipio_ibge", "left"))
    return j.select(
        "sk_municipio", "id_municipio_ibge", "codigo_rfb", "nome_municipio", "sigla_uf",
        "populacao", "pib",
        F.when(F.col("populacao") > 0, F.round(F.col("pib") / F.col("populacao"), 2)).alias("pib_per_capita"),
        F.when(F.col("populacao").isNotNull(),
               F.rank().over(by_state.orderBy(F.col("populacao").desc_nulls_last()))).alias("posto_populacao_uf"),
        "renda_per_capita_media_2022",
        F.when(F.col("renda_per_capita_media_2022").isNotNull(),
               F.rank().over(by_state.orderBy(F.col("renda_per_capita_media_2022").desc_nulls_last())))
        .alias("posto_renda_uf"),
        "setor_dominante", "pct_dominante",
        "unidades_locais_cempre", F.coalesce("ativos_rfb", F.lit(0)).alias("ativos_rfb"),
        "anos_populacao", "primeiro_ano_populacao", "ultimo_ano_populacao", "ano_va", "ano_cempre",
    )


def metric_presets(summary: DataFrame, dim_town: DataFrame, dim_activity: DataFrame, fact_wide: DataFrame,
                   survival: DataFrame, market_area: DataFrame, activity: str, town: str, state: str
                   ) -> DataFrame:
    """Five saved metric queries in one table, told apart by ``fatia``."""
    series = metrics.snapshot_metrics(summary, dim_town, "month")
    case_town = dim_town.filter((F.upper("nome_municipio") == F.upper(F.lit(town)))
                                & (F.col("sigla_uf") == F.lit(state))).select("sk_municipio")
    case_rows = (summary.filter(F.col("sk_cnae") == F.lit(int(activity)))
                 .join(broadcast_small(case_town), "sk_municipio", "left_semi"))
    latest = case_rows.agg(F.max("mes_referencia").alias("_m"))
    by_size = (case_rows.join(broadcast_small(latest), F.col("mes_referencia") == F.col("_m"))
               .groupBy("sk_porte").agg(F.sum("qtd_estabelecimentos").alias("qtd_estabelecimentos"),
                                        F.sum("qtd_ativos").alias("qtd_ativos")))
    sections = broadcast_small(dim_activity.groupBy("sk_cnae").agg(F.min("codigo_secao").alias("secao")))
    start_ok = F.col("sk_data_inicio_atividade") > 0
    closed = (F.col("sk_data_situacao") > 0) & ~F.col("eh_ativa")
    dyn = (fact_wide.join(sections, "sk_cnae", "left").select("secao", F.explode(F.array(
        F.when(start_ok, F.struct(F.year("dat_inicio_atividade").alias("ano"), F.lit(1).alias("a"), F.lit(0).alias("e"))),
        F.when(closed, F.struct(F.year("dat_situacao").alias("ano"), F.lit(0).alias("a"), F.lit(1).alias("e")))))
        .alias("ev")).filter(F.col("ev").isNotNull()).select("secao", "ev.ano", "ev.a", "ev.e")
        .groupBy("ano", "secao").agg(F.sum("a").alias("aberturas"), F.sum("e").alias("encerramentos")))
    surv = metrics.survival_metrics(survival)
    hub = market_area.filter((F.col("cnae_principal") == F.lit(activity))
                             & F.col("id_municipio_polo_compras").isNotNull()).select(
        "sk_municipio", "municipio", "uf", "ativos", "id_municipio_polo_compras", "ativos_no_polo")
    return union_slices([
        ("serie_mensal_uf", series),
        ("caso_por_porte", by_size),
        ("dinamica_anual_secao", dyn),
        ("sobrevivencia_coorte_porte", surv),
        ("polo_contra_concorrencia", hub),
    ])

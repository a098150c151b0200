"""Reusable metrics over the star schema.

Stock measures (counts of establishments) are semi-additive: adding months
double counts, so a period reports its last month.  Flow measures (openings,
closures) are additive over time.  Ratios are ratios of sums, never means of
per-row ratios.  Each metric is a plain DataFrame function: filter, aggregate,
then derive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmart.functions.plan import broadcast_small

UNKNOWN = -1
GRAINS = ("month", "quarter", "year")


def period_start(month: Column, grain: str) -> Column:
    """First day of the month's period as ``YYYY-MM-DD`` text."""
    d = F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")
    if grain == "month":
        p = d
    elif grain == "quarter":
        p = F.trunc(d, "quarter")
    elif grain == "year":
        p = F.trunc(d, "year")
    else:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    return F.date_format(p, "yyyy-MM-dd")


def with_state(df: DataFrame, dim_town: DataFrame) -> DataFrame:
    """Attach ``uf`` from the town dimension (NI for the unknown member)."""
    states = broadcast_small(dim_town.select("sk_municipio", F.col("sigla_uf").alias("uf")))
    return df.join(states, "sk_municipio", "left")


def snapshot_metrics(summary: DataFrame, dim_town: DataFrame, grain: str = "quarter",
                     where: Column | None = None) -> DataFrame:
    """Stock metrics per (period, state), each period taking its last month.

    The last month is found after the filter and over the whole filtered
    table, not per state: a state absent in that month gets no row.  The
    per-period last month is a tiny aggregate (one row per period) joined
    back by broadcast.
    """
    rows = summary if where is None else summary.filter(where)
    rows = rows.withColumn("periodo", period_start(F.col("mes_referencia"), grain))
    last = rows.groupBy("periodo").agg(F.max("mes_referencia").alias("_last"))
    cur = rows.join(F.broadcast(last), "periodo").filter(F.col("mes_referencia") == F.col("_last"))
    return with_state(cur, dim_town).groupBy("periodo", "uf").agg(
        F.sum("qtd_estabelecimentos").cast("long").alias("qtd_estabelecimentos"),
        F.sum("qtd_ativos").cast("long").alias("qtd_ativos"),
        F.coalesce(F.sum(F.when(F.col("opcao_mei"), F.col("qtd_ativos"))), F.lit(0)).cast("long")
        .alias("qtd_ativos_mei"),
        F.sum("qtd_matrizes").cast("long").alias("qtd_matrizes"),
        F.sum("soma_capital_social_matrizes").cast("decimal(18,2)").alias("capital_social_total"),
        F.sum("soma_idade_anos").alias("soma_idade_anos_ativos"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def ratio_metrics(stock: DataFrame) -> DataFrame:
    """Share active, mean age, mean head-office capital and MEI share among active."""
    return stock.select(
        "periodo", "uf",
        _ratio(F.col("qtd_ativos"), F.col("qtd_estabelecimentos")).alias("pct_ativos"),
        _ratio(F.col("soma_idade_anos_ativos"), F.col("qtd_ativos")).alias("idade_media_anos"),
        _ratio(F.col("capital_social_total"), F.col("qtd_matrizes")).alias("capital_social_medio"),
        _ratio(F.col("qtd_ativos_mei"), F.col("qtd_ativos")).alias("pct_mei_entre_ativos"),
    )


def month_over_month(stock_monthly: DataFrame) -> DataFrame:
    """Active establishments against the calendar previous month of the same state.

    A self join on ``periodo - 1 month`` rather than ``lag``: a gap month
    gives NULL instead of silently comparing with an older month.
    """
    cur = stock_monthly.select("periodo", "uf", "qtd_ativos")
    prev = stock_monthly.select(
        F.date_format(F.add_months(F.to_date("periodo"), 1), "yyyy-MM-dd").alias("periodo"),
        "uf", F.col("qtd_ativos").alias("qtd_ativos_mes_anterior"))
    j = cur.join(prev, ["periodo", "uf"], "left")
    delta = F.col("qtd_ativos") - F.col("qtd_ativos_mes_anterior")
    return j.select(
        "periodo", "uf", "qtd_ativos", "qtd_ativos_mes_anterior",
        delta.alias("variacao_mensal_ativos"),
        F.when(F.col("qtd_ativos_mes_anterior") != 0,
               delta / F.col("qtd_ativos_mes_anterior")).alias("variacao_mensal_ativos_pct"),
    )


def flow_metrics(fact_wide: DataFrame, dim_town: DataFrame) -> DataFrame:
    """Openings, closures, terminations and balance per calendar month and state.

    One scan emits up to three event structs per row; the events are counted
    in one aggregate.
    """
    start_ok = F.col("sk_data_inicio_atividade") > 0
    status_ok = F.col("sk_data_situacao") > 0

    def ev(cond: Column, date: Column, a: int, e: int, b: int) -> Column:
        return F.when(cond, F.struct(F.trunc(date, "month").alias("mes"), F.lit(a).alias("a"),
                                     F.lit(e).alias("e"), F.lit(b).alias("b")))

    events = (with_state(fact_wide, dim_town).select("uf", F.explode(F.array(
        ev(start_ok, F.col("dat_inicio_atividade"), 1, 0, 0),
        ev(status_ok & ~F.col("eh_ativa"), F.col("dat_situacao"), 0, 1, 0),
        ev(status_ok & (F.col("situacao_codigo") == 8), F.col("dat_situacao"), 0, 0, 1),
    )).alias("ev")).filter(F.col("ev").isNotNull()).select("uf", "ev.mes", "ev.a", "ev.e", "ev.b"))
    g = events.groupBy("mes", "uf").agg(
        F.sum("a").cast("long").alias("aberturas"), F.sum("e").cast("long").alias("encerramentos"),
        F.sum("b").cast("long").alias("baixas"))
    return g.withColumn("saldo_aberturas_encerramentos", F.col("aberturas") - F.col("encerramentos"))


def survival_metrics(survival: DataFrame) -> DataFrame:
    """Pooled survival by cohort year and size: strata summed before dividing."""
    aggs = []
    for n in (1, 3, 5):
        aggs += [F.sum(f"elegiveis_{n}a").cast("long").alias(f"elegiveis_{n}a"),
                 F.sum(f"sobreviventes_{n}a").cast("long").alias(f"sobreviventes_{n}a")]
    g = survival.groupBy("ano_coorte", "porte").agg(*aggs)
    cols = ["ano_coorte", "porte"]
    for n in (1, 3, 5):
        cols += [f"elegiveis_{n}a", f"sobreviventes_{n}a",
                 F.when(F.col(f"elegiveis_{n}a") > 0,
                        F.col(f"sobreviventes_{n}a") / F.col(f"elegiveis_{n}a"))
                 .alias(f"taxa_sobrevivencia_{n}a")]
    return g.select(*cols)


def employment_metrics(sector: DataFrame) -> DataFrame:
    """Census units and staff against active registry establishments per state."""
    return sector.groupBy("uf").agg(
        F.sum("unidades_locais_cempre").cast("long").alias("unidades_locais_cempre"),
        F.sum(F.when(~F.col("tem_sigilo"), F.col("pessoal_ocupado_cempre"))).cast("long")
        .alias("pessoal_ocupado_cempre"),
        F.sum("ativos_rfb").cast("long").alias("ativos_rfb"),
    )


def per_capita_rollup(fact: DataFrame, dim_town: DataFrame, activity: str | None = None) -> DataFrame:
    """Active establishments per 10,000 people and 1,000 households by state.

    Aggregating to towns first means each town's denominator is counted once
    however many establishments it has.
    """
    rows = fact.filter(F.col("sk_municipio") != UNKNOWN)
    if activity is not None:
        rows = rows.filter(F.col("sk_cnae") == F.lit(int(activity)))
    per_town = rows.groupBy("sk_municipio").agg(F.count_if("eh_ativa").alias("ativos"))
    towns = broadcast_small(dim_town.select("sk_municipio", F.col("sigla_uf").alias("uf"), "populacao",
                                        F.col("domicilios_2022").alias("domicilios")))
    g = per_town.join(towns, "sk_municipio").groupBy("uf").agg(
        F.sum("ativos").cast("long").alias("ativos"), F.sum("populacao").cast("long").alias("populacao"),
        F.sum("domicilios").cast("long").alias("domicilios"))
    return g.select(
        "uf", "ativos", "populacao", "domicilios",
        F.when(F.col("populacao") != 0, 10000 * F.col("ativos") / F.col("populacao")).alias("ativos_por_10k_hab"),
        F.when(F.col("domicilios") != 0, 1000 * F.col("ativos") / F.col("domicilios"))
        .alias("ativos_por_mil_domicilios"),
    )


def month_comparison(summary: DataFrame, month: str) -> DataFrame:
    """Active establishments per (town, activity) in ``month`` against the calendar previous month.

    Pairs present in either month appear; a side with no rows counts 0, and
    ``anterior_presente`` tells whether the previous month was held at all.
    """
    prev_month = F.date_format(F.add_months(F.to_date(F.lit(month + "-01")), -1), "yyyy-MM")
    held = summary.filter(F.col("mes_referencia") == prev_month).limit(1).count() > 0
    per = summary.groupBy("mes_referencia", "sk_municipio", "sk_cnae").agg(
        F.sum("qtd_ativos").alias("ativos"))
    cur = per.filter(F.col("mes_referencia") == F.lit(month)).select(
        "sk_municipio", "sk_cnae", F.col("ativos").alias("ativos_mes"))
    prev = per.filter(F.col("mes_referencia") == prev_month).select(
        "sk_municipio", "sk_cnae", F.col("ativos").alias("ativos_mes_anterior"))
    j = cur.join(prev, ["sk_municipio", "sk_cnae"], "full_outer")
    return j.select(
        F.lit(month).alias("mes_referencia"), "sk_municipio", "sk_cnae",
        F.coalesce("ativos_mes", F.lit(0)).cast("long").alias("ativos_mes"),
        F.coalesce("ativos_mes_anterior", F.lit(0)).cast("long").alias("ativos_mes_anterior"),
        (F.coalesce("ativos_mes", F.lit(0)) - F.coalesce("ativos_mes_anterior", F.lit(0))).cast("long")
        .alias("variacao"),
        F.lit(held).alias("anterior_presente"),
    )

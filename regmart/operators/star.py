"""Star schema: dimensions with unknown members, the establishment fact,
bridges and the additive monthly history.

Dimension keys are plain integers derived from the codes, so the fact needs no
lookup to build most keys; a key whose code is unknown becomes ``-1`` and is
kept, unlike the flat table which drops such rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.functions.dates import CALENDAR_START, date_key, month_key, years_between
from regmart.functions.plan import broadcast_small

UNKNOWN = -1
UNKNOWN_LABEL = "NÃO INFORMADO"
NO_METRO_LABEL = "NÃO PERTENCE"
UNKNOWN_STATE = "NI"
# Valid company sizes and establishment statuses of the registry.
SIZE_CODES = (0, 1, 3, 5)
STATUS_CODES = (1, 2, 3, 4, 8)
ACTIVE_STATUS = 2
CLOSED_STATUS = 8
HEAD_OFFICE = 1
BRANCH = 2


def _unknown_row(spark: SparkSession, df: DataFrame, values: dict) -> DataFrame:
    """A one-row frame with ``df``'s schema: given values, NULL elsewhere."""
    cols = [F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in df.schema.fields]
    return spark.range(1).select(*cols)


def with_unknown_member(df: DataFrame, values: dict) -> DataFrame:
    return df.unionByName(_unknown_row(df.sparkSession, df, values))


# ---------------------------------------------------------------- dimensions

def latest_year(df: DataFrame) -> int | None:
    """The latest ``ano`` of a statistics table, over all towns (one scalar)."""
    return df.agg(F.max(F.col("ano").cast("int"))).collect()[0][0]


def year_values(df: DataFrame, value_col: str, value_type: str, year: int | None) -> DataFrame:
    """Per town, its value for ``year`` (copies of a town-year collapse); strict cast."""
    return (df.filter(F.col("ano").cast("int") == F.lit(year))
            .groupBy("id_municipio").agg(F.max(F.col(value_col).cast(value_type)).alias(value_col)))


TOWN_DIM_TEXT = [
    ("nome", "nome_municipio"), ("sigla_uf", "sigla_uf"), ("nome_uf", "nome_uf"),
    ("nome_regiao", "nome_regiao"), ("id_mesorregiao", "id_mesorregiao"),
    ("nome_mesorregiao", "nome_mesorregiao"), ("id_microrregiao", "id_microrregiao"),
    ("nome_microrregiao", "nome_microrregiao"),
    ("id_regiao_intermediaria", "id_regiao_intermediaria"),
    ("nome_regiao_intermediaria", "nome_regiao_intermediaria"),
    ("id_regiao_imediata", "id_regiao_imediata"), ("nome_regiao_imediata", "nome_regiao_imediata"),
]


def dim_town(towns: DataFrame, population: DataFrame, gdp: DataFrame, census: DataFrame,
             population_year: int | None = None) -> DataFrame:
    """Town dimension keyed by the official id, plus the ``-1`` member."""
    pop_year = population_year if population_year is not None else latest_year(population)
    gdp_year = latest_year(gdp)
    pop = year_values(population, "populacao", "bigint", pop_year)
    pib = year_values(gdp, "pib", "double", gdp_year)
    cen = census.select(
        F.col("id_municipio"),
        F.col("populacao").cast("bigint").alias("populacao_censo_2022"),
        F.col("domicilios").cast("bigint").alias("domicilios_2022"),
        F.col("area").cast("double").alias("area_km2"),
    )
    j = (
        towns.join(pop, "id_municipio", "left")
        .join(pib, "id_municipio", "left")
        .join(cen, "id_municipio", "left")
    )
    dim = j.select(
        F.col("id_municipio").cast("int").alias("sk_municipio"),
        F.col("id_municipio").alias("id_municipio_ibge"),
        "codigo_rfb",
        *[F.col(a).alias(b) for a, b in TOWN_DIM_TEXT],
        "latitude",
        "longitude",
        F.lit(pop_year).cast("int").alias("ano_populacao"),
        "populacao",
        F.lit(gdp_year).cast("int").alias("ano_pib"),
        "pib",
        "populacao_censo_2022",
        "domicilios_2022",
        "area_km2",
        F.when(F.col("area_km2") != 0,
               F.round(F.col("populacao_censo_2022") / F.col("area_km2"), 2)).alias("densidade_hab_km2"),
        F.coalesce("nome_regiao_metropolitana", F.lit(NO_METRO_LABEL)).alias("nome_regiao_metropolitana"),
    )
    unknown = {"sk_municipio": UNKNOWN, "sigla_uf": UNKNOWN_STATE}
    for c in ("id_municipio_ibge", "codigo_rfb", "id_mesorregiao", "id_microrregiao",
              "id_regiao_intermediaria", "id_regiao_imediata"):
        unknown[c] = "-1"
    for c in ("nome_municipio", "nome_uf", "nome_regiao", "nome_mesorregiao", "nome_microrregiao",
              "nome_regiao_intermediaria", "nome_regiao_imediata", "nome_regiao_metropolitana"):
        unknown[c] = UNKNOWN_LABEL
    return with_unknown_member(dim, unknown)


def dim_activity(activities: DataFrame) -> DataFrame:
    """Activity dimension: five classification levels and the ``-1`` member."""
    dim = activities.select(
        F.col("codigo_subclasse").try_cast("int").alias("sk_cnae"),
        "codigo_secao", "descricao_secao", "codigo_divisao", "descricao_divisao",
        "codigo_grupo", "descricao_grupo", "codigo_classe", "descricao_classe",
        "codigo_subclasse", "descricao_subclasse",
    )
    unknown = {c: ("-1" if c.startswith("codigo") else UNKNOWN_LABEL) for c in dim.columns}
    unknown["sk_cnae"] = UNKNOWN
    return with_unknown_member(dim, unknown)


def dim_legal_form(legal_forms: DataFrame) -> DataFrame:
    """Legal-form dimension from the registry code table and the ``-1`` member."""
    dim = legal_forms.select(
        F.col("codigo").try_cast("int").alias("sk_natureza_juridica"),
        F.col("codigo").alias("codigo_natureza_juridica"),
        F.col("descricao").alias("descricao_natureza_juridica"),
    )
    return with_unknown_member(dim, {"sk_natureza_juridica": UNKNOWN,
                                     "codigo_natureza_juridica": "-1",
                                     "descricao_natureza_juridica": UNKNOWN_LABEL})


# Size and status members: (code, label, description).
SIZE_MEMBERS = [(0, "N/A", "NÃO INFORMADO PELA EMPRESA"), (1, "MICRO", "MICRO EMPRESA"),
                (3, "PEQUENA", "EMPRESA DE PEQUENO PORTE"), (5, "DEMAIS", "DEMAIS")]
STATUS_MEMBERS = [(1, "NULA", "NULA"), (2, "ATIVA", "ATIVA"), (3, "SUSPENSA", "SUSPENSA"),
                  (4, "INAPTA", "INAPTA"), (8, "BAIXADA", "BAIXADA")]


def _members(spark: SparkSession, key: str, name: str, members: list[tuple[int, str, str]]) -> DataFrame:
    rows = [(k, str(k), label, text) for k, label, text in [*members, (UNKNOWN, UNKNOWN_LABEL, UNKNOWN_LABEL)]]
    return spark.createDataFrame(rows, f"{key} int, codigo_{name} string, rotulo_{name} string, descricao_{name} string")


def dim_size(spark: SparkSession) -> DataFrame:
    """Company sizes and the ``-1`` member."""
    return _members(spark, "sk_porte", "porte", SIZE_MEMBERS)


def dim_status(spark: SparkSession) -> DataFrame:
    """Establishment statuses and the ``-1`` member."""
    return _members(spark, "sk_situacao_cadastral", "situacao_cadastral", STATUS_MEMBERS)


# Portuguese month and ISO weekday names of the calendar.
MONTH_NAMES = ["janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto",
               "setembro", "outubro", "novembro", "dezembro"]
WEEKDAY_NAMES = ["segunda-feira", "terça-feira", "quarta-feira", "quinta-feira", "sexta-feira",
                 "sábado", "domingo"]
INVALID_DATE_LABEL = "DATA INVÁLIDA"


def dim_calendar(spark: SparkSession, last_day: dt.date, start: dt.date = CALENDAR_START
                 ) -> DataFrame:
    """One row per day from ``start`` through ``last_day``, plus ``-1`` and ``-2``.

    Days come from ``spark.range``, so the calendar is generated in parallel
    rather than exploded inside one task.
    """
    n = (last_day - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(0, max(n, 0)).select(d.alias("data"))
    month_names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    weekday_names = F.array(*[F.lit(w) for w in WEEKDAY_NAMES])
    iso = F.weekday("data") + 1
    cal = days.select(
        (F.year("data") * 10000 + F.month("data") * 100 + F.dayofmonth("data")).alias("sk_data"),
        "data",
        F.year("data").alias("ano"),
        F.when(F.month("data") <= 6, 1).otherwise(2).alias("semestre"),
        F.quarter("data").alias("trimestre"),
        F.month("data").alias("mes"),
        F.element_at(month_names, F.month("data")).alias("nome_mes"),
        F.date_format("data", "yyyy-MM").alias("ano_mes"),
        F.dayofmonth("data").alias("dia"),
        iso.alias("dia_semana_numero"),
        F.element_at(weekday_names, iso).alias("dia_semana"),
    )
    special = spark.createDataFrame(
        [(-1, dt.date(1899, 12, 31), UNKNOWN_LABEL), (-2, dt.date(1899, 12, 30), INVALID_DATE_LABEL)],
        "sk_data int, data date, rotulo string",
    ).select(
        "sk_data", "data", *[F.lit(None).cast("int").alias(c) for c in ("ano", "semestre", "trimestre", "mes")],
        F.col("rotulo").alias("nome_mes"), F.col("rotulo").alias("ano_mes"),
        F.lit(None).cast("int").alias("dia"), F.lit(None).cast("int").alias("dia_semana_numero"),
        F.col("rotulo").alias("dia_semana"),
    )
    return cal.unionByName(special)


# ---------------------------------------------------------------- fact

# Columns of an enriched establishment that the fact is derived from.
FACT_INPUTS = [
    "cnpj_raiz", "id_municipio_ibge", "tem_cnae_bd", "cnae_principal", "tem_natureza", "natureza_juridica_codigo",
    "porte_codigo", "situacao_codigo", "dat_inicio_atividade", "dat_situacao", "opcao_simples", "opcao_mei",
    "capital_social", "matriz_filial_codigo", "cnaes_secundarios_lista", "nome_fantasia", "razao_social",
]


def establishment_fact_wide(enriched: DataFrame, as_of: Column) -> DataFrame:
    """One row per (month, establishment id) with keys, flags and working columns.

    Differing rows for one id collapse to one deterministic row (the least in
    the columns the fact needs; no others are read or shuffled).  Extra working columns (month, root,
    activity code, dates, secondary list) feed the marts; the published fact
    selects its contract columns from this frame.
    """
    keep = [*FACT_INPUTS, "_as_of"]
    enriched = enriched.withColumn("_as_of", as_of)
    one = (
        enriched.groupBy("mes_referencia", "cnpj_completo")
        .agg(F.min(F.struct(*keep)).alias("r"))
        .select("mes_referencia", "cnpj_completo", *[F.col(f"r.{c}").alias(c) for c in keep])
    )
    status, size = F.col("situacao_codigo"), F.col("porte_codigo")
    active = F.coalesce(status == ACTIVE_STATUS, F.lit(False))
    return one.select(
        "cnpj_completo",
        F.coalesce(F.col("id_municipio_ibge").try_cast("int"), F.lit(UNKNOWN)).alias("sk_municipio"),
        F.when(F.col("tem_cnae_bd"), F.col("cnae_principal").try_cast("int"))
        .otherwise(F.lit(UNKNOWN)).alias("sk_cnae"),
        F.coalesce(F.when(F.col("tem_natureza"), F.col("natureza_juridica_codigo").try_cast("int")),
                   F.lit(UNKNOWN)).alias("sk_natureza_juridica"),
        F.when(size.isin(*SIZE_CODES), size).otherwise(F.lit(UNKNOWN)).alias("sk_porte"),
        F.when(status.isin(*STATUS_CODES), status).otherwise(F.lit(UNKNOWN)).alias("sk_situacao_cadastral"),
        date_key(F.col("dat_inicio_atividade")).alias("sk_data_inicio_atividade"),
        date_key(F.col("dat_situacao")).alias("sk_data_situacao"),
        F.when(active, years_between(F.col("dat_inicio_atividade"), F.col("_as_of"))).alias("idade_anos"),
        "opcao_simples",
        "opcao_mei",
        "capital_social",
        F.coalesce(F.col("matriz_filial_codigo") == HEAD_OFFICE, F.lit(False)).alias("eh_matriz"),
        active.alias("eh_ativa"),
        # working columns
        "mes_referencia",
        "cnpj_raiz",
        "cnae_principal",
        "situacao_codigo",
        "matriz_filial_codigo",
        "dat_inicio_atividade",
        "dat_situacao",
        "cnaes_secundarios_lista",
        "nome_fantasia",
        "razao_social",
    )


# Texts and lists of an establishment, the last that differing rows of one id are compared by.
DETAILS = FACT_INPUTS[-3:]


def without_details(df: DataFrame) -> DataFrame:
    """NULL for names and secondary activities, for results that need none of them.

    They are most of a row's bytes.  The row that the fact keeps per id has
    the same values in all other columns, because these are compared first.
    """
    return df.withColumns({c: F.lit(None).cast(df.schema[c].dataType) for c in DETAILS if c in df.columns})


FACT_COLUMNS = [
    "cnpj_completo", "sk_municipio", "sk_cnae", "sk_natureza_juridica", "sk_porte",
    "sk_situacao_cadastral", "sk_data_inicio_atividade", "sk_data_situacao", "idade_anos",
    "opcao_simples", "opcao_mei", "capital_social", "eh_matriz", "eh_ativa",
]


# ---------------------------------------------------------------- bridges

def bridge_secondary_activity(fact_wide: DataFrame, activity_codes: DataFrame) -> DataFrame:
    """Distinct (establishment, secondary activity) pairs; unknown codes map to -1.

    The fact already holds one row per id, so exploding the distinct list
    gives unique pairs without another shuffle.
    """
    known = broadcast_small(activity_codes.select(F.col("codigo").alias("codigo_cnae_secundario"))
                        .distinct().withColumn("_known", F.lit(True)))
    pairs = fact_wide.select(
        "cnpj_completo",
        F.explode(F.array_distinct("cnaes_secundarios_lista")).alias("codigo_cnae_secundario"),
    )
    return pairs.join(known, "codigo_cnae_secundario", "left").select(
        "cnpj_completo",
        F.when(F.col("_known"), F.col("codigo_cnae_secundario").try_cast("int"))
        .otherwise(F.lit(UNKNOWN)).alias("sk_cnae"),
        "codigo_cnae_secundario",
    )


def bridge_neighbours(pairs: DataFrame, towns: DataFrame) -> DataFrame:
    """Symmetric adjacency of known towns for the latest year; no self pairs."""
    y = F.col("ano").cast("int")
    latest = pairs.agg(F.max(y).alias("_ano"))
    cur = pairs.join(broadcast_small(latest), y == F.col("_ano")).select(
        F.col("id_municipio_1").alias("a"), F.col("id_municipio_2").alias("b")
    ).filter(F.col("a") != F.col("b"))
    both = cur.unionByName(cur.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    ids = broadcast_small(towns.select("id_municipio").distinct())
    return (
        both.join(ids.withColumnRenamed("id_municipio", "a"), "a")
        .join(ids.withColumnRenamed("id_municipio", "b"), "b")
        .select(F.col("a").cast("int").alias("sk_municipio"),
                F.col("b").cast("int").alias("sk_municipio_vizinho"))
    )


def bridge_shopping_flows(destinations: DataFrame, towns: DataFrame) -> DataFrame:
    """Ranked destinations of known origins; unknown or "others" destinations are -1."""
    ids = broadcast_small(towns.select("id_municipio").distinct())
    known_dest = broadcast_small(towns.select(F.col("id_municipio").alias("id_municipio_destino"))
                             .distinct().withColumn("_known", F.lit(True)))
    return (
        destinations.join(ids.withColumnRenamed("id_municipio", "id_municipio_origem"),
                          "id_municipio_origem")
        .join(known_dest, "id_municipio_destino", "left")
        .select(
            F.col("id_municipio_origem").cast("int").alias("sk_municipio_origem"),
            F.when(F.col("_known"), F.col("id_municipio_destino").cast("int"))
            .otherwise(F.lit(UNKNOWN)).alias("sk_municipio_destino"),
            "eh_outros", "tema", "pct", "posto",
        )
    )


# ---------------------------------------------------------------- history

SUMMARY_KEYS = ["mes_referencia", "sk_municipio", "sk_cnae", "sk_porte",
                "sk_situacao_cadastral", "opcao_mei"]


def monthly_summary(fact_wide: DataFrame) -> DataFrame:
    """Additive monthly history at (month, town, activity, size, status, MEI) grain.

    All measures are sums or counts, so months and groups combine by
    addition; capital counts head offices only, so a company counts once.
    """
    return fact_wide.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("qtd_estabelecimentos"),
        F.count_if("eh_ativa").alias("qtd_ativos"),
        F.coalesce(F.sum("idade_anos"), F.lit(0.0)).alias("soma_idade_anos"),
        F.count_if("eh_matriz").alias("qtd_matrizes"),
        F.coalesce(F.sum(F.when(F.col("eh_matriz"), F.col("capital_social"))),
                   F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("soma_capital_social_matrizes"),
    ).select(
        "mes_referencia",
        month_key(F.col("mes_referencia")).alias("sk_mes_referencia"),
        *SUMMARY_KEYS[1:],
        "qtd_estabelecimentos", "qtd_ativos", "soma_idade_anos", "qtd_matrizes",
        "soma_capital_social_matrizes",
    )

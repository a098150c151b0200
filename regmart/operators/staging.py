"""Staging: raw published text to typed, cleaned rows.

Each function takes raw DataFrames as landed (all data columns text, plus the
lineage columns) and returns typed rows.  Rows keep ``mes_referencia`` so the
same code serves one snapshot or every month at once; callers filter the month
on the raw scan so the predicate reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmart.functions.text import (
    clean,
    flag_sn,
    pad,
    stat_value,
    to_date,
    to_int,
    to_money,
)

# Contact columns of the establishment extract; never carried past staging.
CONTACT_COLUMNS = ("ddd1", "tel1", "ddd2", "tel2", "ddd_fax", "fax", "email")

# Fixed code widths of the registry's code tables.
CODE_WIDTHS = {
    "cnaes": 7,
    "municipios": 4,
    "naturezas": 4,
    "motivos": 2,
    "qualificacoes": 2,
    "paises": 3,
}


def secondary_list(text: Column) -> Column:
    """Comma list to an array of padded codes; blanks dropped, order and repeats kept."""
    parts = F.split(text, ",")
    kept = F.filter(parts, lambda x: clean(x).isNotNull())
    codes = F.transform(kept, lambda x: pad(x, 7))
    return F.coalesce(F.when(text.isNotNull(), codes), F.array().cast("array<string>"))


def clean_establishments(raw: DataFrame) -> DataFrame:
    """Typed establishments, one row per raw row (repeats kept).

    Builds the 14-character id from the padded root, order and check digits,
    parses the three dates, pads codes to their widths and splits the
    secondary-activity list.  Contact columns are not output.
    """
    root, order, dv = pad("cnpj_raiz", 8), pad("cnpj_ordem", 4), pad("cnpj_dv", 2)
    sec_text = clean("cnaes_secundarios")
    return raw.select(
        root.alias("cnpj_raiz"),
        order.alias("cnpj_ordem"),
        dv.alias("cnpj_dv"),
        F.concat(root, order, dv).alias("cnpj_completo"),
        to_int("ind_matriz_filial").alias("matriz_filial_codigo"),
        clean("nome_fantasia").alias("nome_fantasia"),
        to_int("situacao").alias("situacao_codigo"),
        to_date("dat_situacao").alias("dat_situacao"),
        pad("mot_situacao", 2).alias("motivo_situacao_codigo"),
        clean("cidade_exterior").alias("cidade_exterior"),
        pad("pais", 3).alias("pais_codigo"),
        to_date("dat_inicio_atividade").alias("dat_inicio_atividade"),
        pad("cnae_principal", 7).alias("cnae_principal"),
        sec_text.alias("cnaes_secundarios"),
        secondary_list(sec_text).alias("cnaes_secundarios_lista"),
        clean("tip_logradouro").alias("tipo_logradouro"),
        clean("logradouro").alias("logradouro"),
        clean("num_logradouro").alias("numero"),
        clean("compl_logradouro").alias("complemento"),
        clean("bairro").alias("bairro"),
        clean("cep").alias("cep"),
        clean("uf").alias("uf"),
        pad("municipio", 4).alias("municipio_rfb_codigo"),
        clean("sit_especial").alias("situacao_especial"),
        to_date("dat_sit_especial").alias("dat_situacao_especial"),
        F.col("_mes_referencia").alias("mes_referencia"),
        F.col("_data_referencia").alias("data_referencia"),
    )


def _company_preference(raw_cols: list[str]) -> Column:
    """Sort key choosing one company row per raw root.

    A named row first, then a legal form whose integer value is non-zero, then
    the raw values in code-point order with NULLs last.  Each key is preceded
    by its NULL flag because struct ordering puts NULL first.
    """
    form_int = to_int("natureza_jur")
    fields = [
        clean("razao_social").isNull().alias("k0"),
        (form_int.isNull() | (form_int == 0)).alias("k1"),
    ]
    for i, c in enumerate(raw_cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


COMPANY_TIE_ORDER = ["natureza_jur", "razao_social", "capital_soc", "porte",
                     "qualificacao_resp", "ente_fed_resp"]


def company_staging(raw: DataFrame) -> DataFrame:
    """One preferred company row per raw root and month, then typed.

    The choice is a ``min`` over a preference struct, a hash aggregate with
    map-side combine: no window sort, and a root with many copies costs no
    more than its partial aggregates.  The output keeps ``_preferencia`` so a
    later join can break ties between raw roots that pad alike.
    """
    picked = (
        raw.groupBy("_mes_referencia", "cnpj_raiz")
        .agg(F.min(_company_preference(COMPANY_TIE_ORDER)).alias("p"))
    )
    return picked.select(
        pad(F.col("cnpj_raiz"), 8).alias("cnpj_raiz"),
        *_typed_company("p"),
        F.col("_mes_referencia").alias("mes_referencia"),
        F.struct("p", F.col("cnpj_raiz").alias("raiz")).alias("_preferencia"),
        F.col(f"p.v{COMPANY_TIE_ORDER.index('razao_social')}").alias("_razao_bruta"),
    )


def companies_by_root(raw: DataFrame) -> DataFrame:
    """The preferred company row per month and padded root, typed.

    The same choice as the first of the staged rows whose raw roots pad alike,
    made in one aggregate: companies are shuffled once instead of twice.
    """
    first = F.min(F.struct(_company_preference(COMPANY_TIE_ORDER).alias("p"), F.col("cnpj_raiz").alias("raiz")))
    picked = raw.groupBy(F.col("_mes_referencia").alias("mes_referencia"), pad("cnpj_raiz", 8).alias("raiz")).agg(first.alias("c"))
    return picked.select("mes_referencia", F.col("raiz").alias("cnpj_raiz"), *_typed_company("c.p"))


def _typed_company(chosen: str) -> list[Column]:
    """Typed columns of the company row that a preference struct stands for."""
    def r(c: str) -> Column:
        return F.col(f"{chosen}.v{COMPANY_TIE_ORDER.index(c)}")

    return [
        clean(r("razao_social")).alias("razao_social"),
        pad(r("natureza_jur"), 4).alias("natureza_juridica_codigo"),
        pad(r("qualificacao_resp"), 2).alias("qualificacao_codigo"),
        to_money(r("capital_soc")).alias("capital_social"),
        to_int(r("porte")).alias("porte_codigo"),
        clean(r("ente_fed_resp")).alias("ente_federativo"),
    ]


def clean_tax_regime(raw: DataFrame) -> DataFrame:
    """Typed simplified-regime rows, one per raw row (repeats kept)."""
    return raw.select(
        pad("cnpj_raiz", 8).alias("cnpj_raiz"),
        flag_sn("opcao_simples").alias("opcao_simples"),
        to_date("dat_opcao_simples").alias("dat_opcao_simples"),
        to_date("dat_exclusao_simples").alias("dat_exclusao_simples"),
        flag_sn("opcao_mei").alias("opcao_mei"),
        to_date("dat_opcao_mei").alias("dat_opcao_mei"),
        to_date("dat_exclusao_mei").alias("dat_exclusao_mei"),
        F.col("_mes_referencia").alias("mes_referencia"),
    )


def clean_code_lists(raw: DataFrame) -> DataFrame:
    """Registry code tables padded to their fixed widths (repeats kept)."""
    width = F.col("entidade")
    code = F.lit(None).cast("string")
    for ent, n in CODE_WIDTHS.items():
        code = F.when(width == ent, pad("codigo", n)).otherwise(code)
    return raw.select(
        F.col("entidade"),
        F.coalesce(code, clean("codigo")).alias("codigo"),
        clean("descricao").alias("descricao"),
    )


def code_set(codes: DataFrame, entity: str) -> DataFrame:
    """Distinct padded codes of one registry code table."""
    return codes.filter(F.col("entidade") == entity).select("codigo").distinct()


# Pattern of the centroid text: POINT(lon lat).
POINT_PATTERN = r"^\s*POINT\s*\(\s*(-?[0-9.]+)\s+(-?[0-9.]+)\s*\)\s*$"


def clean_towns(raw: DataFrame) -> DataFrame:
    """Town lookup with the padded registry code and parsed centroid."""
    lon = F.regexp_extract(F.col("centroide"), POINT_PATTERN, 1)
    lat = F.regexp_extract(F.col("centroide"), POINT_PATTERN, 2)
    label_cols = [
        "nome", "sigla_uf", "nome_uf", "nome_regiao", "id_mesorregiao", "nome_mesorregiao",
        "id_microrregiao", "nome_microrregiao", "id_regiao_intermediaria",
        "nome_regiao_intermediaria", "id_regiao_imediata", "nome_regiao_imediata",
        "id_regiao_metropolitana", "nome_regiao_metropolitana",
    ]
    return raw.select(
        clean("id_municipio").alias("id_municipio"),
        pad("id_municipio_rf", 4).alias("codigo_rfb"),
        *[clean(c).alias(c) for c in label_cols],
        F.nullif(lon, F.lit("")).try_cast("double").alias("longitude"),
        F.nullif(lat, F.lit("")).try_cast("double").alias("latitude"),
    )


def town_by_registry_code(towns: DataFrame) -> DataFrame:
    """One official town id per padded registry code: the smallest if shared."""
    return towns.groupBy("codigo_rfb").agg(F.min("id_municipio").alias("id_municipio_ibge"))


def clean_activities(raw: DataFrame) -> DataFrame:
    """Activity classification with padded codes at every level."""
    return raw.select(
        pad("subclasse", 7).alias("codigo_subclasse"),
        clean("descricao_subclasse").alias("descricao_subclasse"),
        pad("classe", 5).alias("codigo_classe"),
        clean("descricao_classe").alias("descricao_classe"),
        pad("grupo", 3).alias("codigo_grupo"),
        clean("descricao_grupo").alias("descricao_grupo"),
        pad("divisao", 2).alias("codigo_divisao"),
        clean("descricao_divisao").alias("descricao_divisao"),
        clean("secao").alias("codigo_secao"),
        clean("descricao_secao").alias("descricao_secao"),
    )


# Employment census variables: local units, staff, salaried staff, wages (thousands).
EMPLOYMENT_VARIABLES = {"706": "unidades", "707": "pessoal_ocupado",
                        "708": "pessoal_assalariado", "662": "salarios_mil_reais"}
EMPLOYMENT_TABLE = "6450"
EMPLOYMENT_TOTAL_CATEGORY = "117897"
# Income census: table, totals slice and variables (residents, mean, median income).
INCOME_TABLE = "10295"
INCOME_SLICE = {"d4c": "6794", "d5c": "95251", "d6c": "95253"}
INCOME_VARIABLES = {"13604": "moradores", "13431": "renda_media", "13534": "renda_mediana"}
CLASS_LABEL = r"^([0-9]{2})\.([0-9]{2})-([0-9]) "


def employment_pivot(cube: DataFrame) -> DataFrame:
    """Employment cube cells to one row per town, activity class and year.

    Class categories are named ``NN.NN-N description``; the total category is
    kept as class ``TOTAL`` so it is never summed with the classes.  The pivot
    is a single ``groupBy`` with conditional aggregates; repeated identical
    cells collapse in ``max``.
    """
    d4n = F.col("d4n")
    is_class = d4n.rlike(CLASS_LABEL)
    classe = (
        F.when(F.col("d4c") == EMPLOYMENT_TOTAL_CATEGORY, F.lit("TOTAL"))
        .when(is_class, F.concat(F.regexp_extract(d4n, CLASS_LABEL, 1),
                                 F.regexp_extract(d4n, CLASS_LABEL, 2),
                                 F.regexp_extract(d4n, CLASS_LABEL, 3)))
    )
    descr = F.when(F.col("d4c") != EMPLOYMENT_TOTAL_CATEGORY,
                   F.regexp_replace(d4n, CLASS_LABEL, ""))
    cells = (
        cube.filter(F.col("tabela") == EMPLOYMENT_TABLE)
        .select(clean("d1c").alias("id_municipio"), classe.alias("classe_cnae"),
                F.col("d3c").cast("int").alias("ano"), descr.alias("descricao"),
                F.col("d2c").alias("var"), F.col("v"))
        .filter(F.col("classe_cnae").isNotNull())
    )
    types = {"unidades": "bigint", "pessoal_ocupado": "bigint",
             "pessoal_assalariado": "bigint", "salarios_mil_reais": "decimal(18,3)"}
    aggs = [
        F.max(F.when(F.col("var") == code, stat_value("v", types[name]))).alias(name)
        for code, name in EMPLOYMENT_VARIABLES.items()
    ]
    aggs.append(F.coalesce(F.bool_or(
        F.col("var").isin(*EMPLOYMENT_VARIABLES) & (F.btrim("v", F.lit(" ")) == "X")), F.lit(False)
    ).alias("tem_sigilo"))
    aggs.append(F.max("descricao").alias("descricao"))
    out = cells.groupBy("id_municipio", "classe_cnae", "ano").agg(*aggs)
    return out.select("id_municipio", "classe_cnae", "ano", "descricao", "unidades",
                      "pessoal_ocupado", "pessoal_assalariado", "salarios_mil_reais", "tem_sigilo")


def income_pivot(cube: DataFrame) -> DataFrame:
    """Income cube totals slice to residents, mean and median income per town and year."""
    cond = F.col("tabela") == INCOME_TABLE
    for k, v in INCOME_SLICE.items():
        cond = cond & (F.col(k) == v)
    types = {"moradores": "bigint", "renda_media": "decimal(12,2)", "renda_mediana": "decimal(12,2)"}
    aggs = [
        F.max(F.when(F.col("d2c") == code, stat_value("v", types[name]))).alias(name)
        for code, name in INCOME_VARIABLES.items()
    ]
    return (
        cube.filter(cond)
        .groupBy(clean("d1c").alias("id_municipio"), F.col("d3c").cast("int").alias("ano"))
        .agg(*aggs)
    )


# Shopping themes ranked for the market analyses: clothing and furniture.
SHOPPING_THEMES = {"q1": "vestuario_calcados", "q2": "moveis_eletro"}


def shopping_destinations(flows: DataFrame) -> DataFrame:
    """Each origin's shopping destinations per theme, ranked by share.

    Identical input rows count once.  The "others" destination (code ``0``)
    keeps its share but no rank.  The rank window is per (origin, theme), a
    group bounded by the number of towns.
    """
    from pyspark.sql import Window

    base = flows.select("mun_origem", "mun_destino", *SHOPPING_THEMES).distinct()
    stacked = base.select(
        clean("mun_origem").alias("id_municipio_origem"),
        clean("mun_destino").alias("destino"),
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("tema"), F.col(q).try_cast("double").alias("pct"))
            for q, name in SHOPPING_THEMES.items()
        ])).alias("t"),
    ).select("id_municipio_origem", "destino", "t.tema", "t.pct").filter(F.col("pct") > 0)
    others = F.col("destino") == "0"
    w = Window.partitionBy("id_municipio_origem", "tema", others).orderBy(
        F.col("pct").desc(), F.col("destino").asc())
    return stacked.select(
        "id_municipio_origem",
        F.when(~others, F.col("destino")).alias("id_municipio_destino"),
        others.alias("eh_outros"),
        "tema",
        "pct",
        F.when(~others, F.row_number().over(w).cast("long")).alias("posto"),
    )


# Shopping and service themes of the trips table, in column order q1..q10.
FLOW_THEMES = ["vestuario_calcados", "moveis_eletro", "saude", "educacao", "cultura", "esporte",
               "aeroporto", "jornais", "transporte", "outros_servicos"]


def clean_flows(flows: DataFrame) -> DataFrame:
    """Trips between towns with the ten theme shares typed.

    Destination ``0`` stands for all unlisted destinations: it becomes NULL
    with ``eh_outros`` true.  Identical input rows count once.
    """
    base = flows.dropDuplicates()
    dest = clean("mun_destino")
    return base.select(
        clean("mun_origem").alias("id_municipio_origem"),
        F.when(dest != "0", dest).alias("id_municipio_destino"),
        (F.coalesce(dest, F.lit("")) == "0").alias("eh_outros"),
        *[F.col(f"q{i + 1}").try_cast("double").alias(f"pct_{name}") for i, name in enumerate(FLOW_THEMES)],
        F.col("perc_lig").try_cast("double").alias("pct_ligacao"),
        F.col("ia").try_cast("double").alias("indice_atracao"),
    )

"""Town profile from the statistics sources: income, value-added mix,
shopping hub and employment total.

All inputs are reference tables bounded by the number of towns, so these joins
are small; they are still plain DataFrame joins so the same code runs when the
statistics grow (more years, more slices).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmart.functions.text import clean
from regmart.functions.plan import broadcast_small

# Value-added sectors: output name and source column.
VA_SECTORS = [("agropecuaria", "va_agropecuaria"), ("industria", "va_industria"),
              ("servicos", "va_servicos"), ("adm_publica", "va_adespss")]
INCOME_YEAR = 2022
HUB_THEME = "moveis_eletro"


def value_added_mix(gdp: DataFrame) -> DataFrame:
    """Per town, the latest year whose four sector values are all present, with shares."""
    typed = gdp.select(
        clean("id_municipio").alias("id_municipio"),
        F.col("ano").cast("int").alias("ano"),
        *[F.col(src).cast("double").alias(f"va_{name}") for name, src in VA_SECTORS],
    )
    complete = typed.filter(F.greatest(*[F.col(f"va_{n}").isNull() for n, _ in VA_SECTORS]) == F.lit(False))
    picked = complete.groupBy("id_municipio").agg(
        F.max(F.struct("ano", *[f"va_{n}" for n, _ in VA_SECTORS])).alias("r"))
    total = sum(F.col(f"r.va_{n}") for n, _ in VA_SECTORS)
    cols = [F.col(f"r.va_{n}").alias(f"va_{n}") for n, _ in VA_SECTORS]
    pcts = [F.when(total != 0, F.round(100 * F.col(f"r.va_{n}") / total, 2)).alias(f"pct_va_{n}")
            for n, _ in VA_SECTORS]
    return picked.select("id_municipio", F.col("r.ano").alias("ano_va"), *cols, *pcts)


def town_profile(towns: DataFrame, income: DataFrame, gdp: DataFrame,
                 destinations: DataFrame, employment: DataFrame) -> DataFrame:
    """One row per town of the lookup with its statistics profile."""
    inc = income.filter(F.col("ano") == INCOME_YEAR).select(
        "id_municipio",
        F.col("moradores").alias("moradores_renda_2022"),
        F.col("renda_media").alias("renda_per_capita_media_2022"),
        F.col("renda_mediana").alias("renda_per_capita_mediana_2022"),
    )
    names = towns.select(F.col("id_municipio").alias("id_municipio_polo_compras"),
                         F.col("nome").alias("nome_municipio_polo_compras"))
    hub = (
        destinations.filter((F.col("tema") == HUB_THEME) & (F.col("posto") == 1))
        .select(F.col("id_municipio_origem").alias("id_municipio"),
                "id_municipio_destino", "pct")
        .groupBy("id_municipio").agg(F.min(F.struct("id_municipio_destino", "pct")).alias("h"))
        .select("id_municipio", F.col("h.id_municipio_destino").alias("id_municipio_polo_compras"),
                F.col("h.pct").alias("pct_compras_no_polo"))
        .join(names.dropDuplicates(["id_municipio_polo_compras"]), "id_municipio_polo_compras", "left")
    )
    totals = employment.filter(F.col("classe_cnae") == "TOTAL")
    latest = totals.agg(F.max("ano").alias("_y"))
    emp = totals.join(broadcast_small(latest), F.col("ano") == F.col("_y")).select(
        "id_municipio", F.col("ano").alias("ano_cempre"),
        F.col("unidades").alias("unidades_locais_cempre"),
        F.col("pessoal_ocupado").alias("pessoal_ocupado_cempre"))
    base = towns.select(F.col("id_municipio").alias("id_municipio"))
    j = (
        base.join(inc, "id_municipio", "left")
        .join(value_added_mix(gdp), "id_municipio", "left")
        .join(hub, "id_municipio", "left")
        .join(emp, "id_municipio", "left")
    )
    return j.select(
        F.col("id_municipio").alias("id_municipio_ibge"),
        "moradores_renda_2022", "renda_per_capita_media_2022", "renda_per_capita_mediana_2022",
        "ano_va", "va_agropecuaria", "va_industria", "va_servicos",
        F.col("va_adm_publica").alias("va_adm_publica"),
        "pct_va_agropecuaria", "pct_va_industria", "pct_va_servicos", "pct_va_adm_publica",
        "id_municipio_polo_compras", "nome_municipio_polo_compras", "pct_compras_no_polo",
        "ano_cempre", "unidades_locais_cempre", "pessoal_ocupado_cempre",
    )


# Tie order of the dominant sector: the first listed wins an exact tie.
SECTOR_TIE_ORDER = ["servicos", "industria", "agropecuaria", "adm_publica"]


def economic_profile(profile: DataFrame) -> DataFrame:
    """Dominant value-added sector per town, ties broken in a fixed order."""
    rows = profile.filter(F.col("ano_va").isNotNull())
    top = F.greatest(*[F.col(f"pct_va_{s}") for s in SECTOR_TIE_ORDER])
    pick = F.lit(None).cast("string")
    for s in reversed(SECTOR_TIE_ORDER):
        pick = F.when(F.col(f"pct_va_{s}") == top, F.lit(s)).otherwise(pick)
    return rows.select("id_municipio_ibge", "ano_va", pick.alias("setor_dominante"),
                       top.alias("pct_dominante"))

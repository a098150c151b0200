"""Conforming joins: establishments with their company, regime and lookups.

Two join policies live here on purpose.  ``enrich_establishments`` keeps every
establishment and records what matched; ``flat_establishments`` is the flat
published table and drops rows whose company, legal form, activity or town is
unknown.  Reference tables (codes, activities, towns) are bounded by their
domain (thousands of rows), so they are broadcast; companies and regime rows
grow with the registry and are joined by shuffle on (month, root).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmart.functions.dates import years_between
from regmart.functions.text import mask_personal_ids
from regmart.functions.plan import broadcast_small


def one_company_per_root(companies: DataFrame) -> DataFrame:
    """The preferred company row per (month, padded root).

    Two raw roots that pad alike give two staged rows; the one first in the
    staging preference order wins.
    """
    cols = [c for c in companies.columns
            if c not in ("mes_referencia", "cnpj_raiz", "_preferencia", "_razao_bruta")]
    return (
        companies.groupBy("mes_referencia", "cnpj_raiz")
        .agg(F.min(F.struct(F.col("_preferencia"), *cols)).alias("c"))
        .select("mes_referencia", "cnpj_raiz", *[F.col(f"c.{c}").alias(c) for c in cols])
    )


def regime_flags(regime: DataFrame) -> DataFrame:
    """Per (month, padded root): whether any regime row opts into Simples or MEI."""
    return regime.groupBy("mes_referencia", "cnpj_raiz").agg(
        F.bool_or("opcao_simples").alias("_simples"),
        F.bool_or("opcao_mei").alias("_mei"),
    )


def _flagged(codes: DataFrame, key: str, flag: str) -> DataFrame:
    return broadcast_small(codes.select(F.col("codigo").alias(key)).distinct()
                       .withColumn(flag, F.lit(True)))


def enrich_establishments(est: DataFrame, companies: DataFrame, regime: DataFrame,
                          legal_forms: DataFrame, activities: DataFrame,
                          town_codes: DataFrame) -> DataFrame:
    """Every establishment with its matches; nothing is dropped.

    ``est`` are staged establishments with exact repeats already collapsed;
    ``companies`` are staged companies, or already one row per month and root;
    ``legal_forms`` and ``activities`` are code lists with a ``codigo``
    column; ``town_codes`` maps a padded registry code to one official id.
    """
    if "_preferencia" in companies.columns:
        companies = one_company_per_root(companies)
    comp = companies.select(
        "mes_referencia", "cnpj_raiz", "razao_social", "natureza_juridica_codigo",
        "porte_codigo", "capital_social", F.lit(True).alias("tem_empresa"))
    reg = regime_flags(regime)
    towns = broadcast_small(town_codes.select(F.col("codigo_rfb").alias("municipio_rfb_codigo"),
                                          "id_municipio_ibge"))
    j = (
        est.join(comp, ["mes_referencia", "cnpj_raiz"], "left")
        .join(reg, ["mes_referencia", "cnpj_raiz"], "left")
        .join(_flagged(legal_forms, "natureza_juridica_codigo", "_nat"),
              "natureza_juridica_codigo", "left")
        .join(_flagged(activities, "cnae_principal", "_cnae"), "cnae_principal", "left")
        .join(towns, "municipio_rfb_codigo", "left")
    )
    return j.select(
        *est.columns,
        "id_municipio_ibge",
        "razao_social",
        "natureza_juridica_codigo",
        "porte_codigo",
        "capital_social",
        F.coalesce("_simples", F.lit(False)).alias("opcao_simples"),
        F.coalesce("_mei", F.lit(False)).alias("opcao_mei"),
        F.coalesce("tem_empresa", F.lit(False)).alias("tem_empresa"),
        F.coalesce("_nat", F.lit(False)).alias("tem_natureza"),
        F.coalesce("_cnae", F.lit(False)).alias("tem_cnae_bd"),
        F.col("id_municipio_ibge").isNotNull().alias("tem_municipio_bd"),
    )


ENRICHED_COLUMNS = [
    "cnpj_completo", "cnpj_raiz", "matriz_filial_codigo", "situacao_codigo",
    "dat_inicio_atividade", "dat_situacao", "cnae_principal", "cnaes_secundarios_lista",
    "municipio_rfb_codigo", "id_municipio_ibge", "natureza_juridica_codigo", "porte_codigo",
    "capital_social", "opcao_simples", "opcao_mei", "tem_empresa", "tem_natureza",
    "tem_cnae_bd", "tem_municipio_bd",
]

# Company size labels of the flat table.
SIZE_LABELS = {0: "N/A", 1: "MICRO", 3: "PEQUENA", 5: "DEMAIS"}
ACTIVE_STATUS = 2


def size_label(code: Column) -> Column:
    out = F.lit(None).cast("string")
    for k, v in SIZE_LABELS.items():
        out = F.when(code == k, F.lit(v)).otherwise(out)
    return out


def flat_establishments(est: DataFrame, companies: DataFrame, legal_forms: DataFrame,
                        activities: DataFrame, towns: DataFrame, as_of: Column) -> DataFrame:
    """The flat table: fifteen labelled columns through four inner joins.

    Establishments without a company, legal form, known activity or known town
    are dropped (``join_loss_audit`` lists them).  A registry code shared by
    two towns yields both.  Names are upper-cased and personal ids masked.
    """
    comp = companies.select("mes_referencia", "cnpj_raiz", "razao_social",
                            "natureza_juridica_codigo", "porte_codigo")
    forms = broadcast_small(legal_forms.select(F.col("codigo").alias("natureza_juridica_codigo"),
                                           F.col("descricao").alias("_nat_desc")))
    acts = broadcast_small(activities.select(F.col("codigo_subclasse").alias("cnae_principal"),
                                         "descricao_subclasse", "descricao_grupo"))
    tw = broadcast_small(towns.select(F.col("codigo_rfb").alias("municipio_rfb_codigo"),
                                  F.col("nome").alias("_mun"), "nome_microrregiao",
                                  "nome_mesorregiao", "sigla_uf"))
    j = (
        est.join(comp, ["mes_referencia", "cnpj_raiz"], "inner")
        .join(forms, "natureza_juridica_codigo", "inner")
        .join(acts, "cnae_principal", "inner")
        .join(tw, "municipio_rfb_codigo", "inner")
    )
    active = F.col("situacao_codigo") == ACTIVE_STATUS
    return j.select(
        "cnpj_raiz",
        "cnpj_completo",
        mask_personal_ids(F.upper(F.coalesce("nome_fantasia", "razao_social"))).alias("nome"),
        F.upper("_nat_desc").alias("natureza_juridica"),
        size_label(F.col("porte_codigo")).alias("porte"),
        "cnae_principal",
        F.upper("descricao_subclasse").alias("desc_cnae_principal"),
        F.upper("descricao_grupo").alias("grupo_cnae_principal"),
        "cnaes_secundarios",
        F.upper("_mun").alias("municipio"),
        F.upper("nome_microrregiao").alias("microrregiao_municipio"),
        F.upper("nome_mesorregiao").alias("mesorregiao_municipio"),
        F.upper("sigla_uf").alias("uf"),
        F.when(active, F.lit("ATIVA")).otherwise(F.lit("INATIVA")).alias("situacao"),
        F.when(active, years_between(F.col("dat_inicio_atividade"), as_of)).alias("idade_atual"),
    )


AGGREGATE_KEYS = [
    "municipio", "microrregiao_municipio", "mesorregiao_municipio", "uf", "cnae_principal",
    "desc_cnae_principal", "grupo_cnae_principal", "natureza_juridica", "porte", "situacao",
]


def establishment_aggregates(flat: DataFrame) -> DataFrame:
    """Count and mean age of flat rows by the ten label columns (NULL a value of its own)."""
    return flat.groupBy(*AGGREGATE_KEYS).agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.avg("idade_atual").alias("media_idade"),
    )

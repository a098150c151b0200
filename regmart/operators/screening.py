"""Where to open a business, what to open in a town, and who would come: figures side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmart.functions.geo import haversine_km
from regmart.operators.analyses import pooled_survival
from regmart.operators.star import UNKNOWN

KM_PER_DEGREE = 110.0  # of latitude; a little less than the least there is, so a band is never too narrow


def within_reach(origins: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """Pairs (sk_municipio, n) of origins and the counted places at most ``radius_km`` away.

    Both sides have latitude and longitude.  They meet on bands of latitude as
    wide as the radius, so a town is compared with those of three bands and
    not with all.
    """
    band = F.floor(F.col("latitude") / (max(radius_km, 1.0) / KM_PER_DEGREE))
    near = origins.select("sk_municipio", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                          F.explode(F.array(band - 1, band, band + 1)).alias("band"))
    distance = F.round(haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")), 2)
    return near.join(places.select("n", "latitude", "longitude", band.alias("band")), "band").where(
        distance <= radius_km).select("sk_municipio", "n")


def location_screening(fact_wide: DataFrame, dim_town: DataFrame, neighbours: DataFrame, survival: DataFrame,
                       profile: DataFrame, activity: str, suppliers: Sequence[str], radius_km: float) -> DataFrame:
    """Per known town: competitors, surroundings, survival, suppliers in reach, income and shopping hub."""
    towns = dim_town.where(F.col("sk_municipio") != UNKNOWN)
    active = fact_wide.where("eh_ativa")
    supplies = F.col("cnae_principal").isin(*suppliers) | F.exists(
        "cnaes_secundarios_lista", lambda code: code.isin(*suppliers))
    # One pass over the establishments gives both counts of every town.
    counts = active.groupBy("sk_municipio").agg(
        F.count_if(F.col("sk_cnae") == int(activity)).alias("ativos"), F.count_if(supplies).alias("n"))
    counted = towns.join(counts, "sk_municipio", "left").select(
        "sk_municipio", "id_municipio_ibge", "nome_municipio", "sigla_uf", "populacao", "latitude", "longitude",
        F.coalesce("ativos", F.lit(0)).alias("ativos"), F.coalesce("n", F.lit(0)).alias("n"))

    around = neighbours.join(
        counted.select(F.col("sk_municipio").alias("sk_municipio_vizinho"), "ativos"), "sk_municipio_vizinho"
    ).groupBy("sk_municipio").agg(F.sum("ativos").alias("ativos_vizinhos"))
    reach = within_reach(counted, counted.where("n > 0"), radius_km).groupBy("sk_municipio").agg(
        F.sum("n").alias("fornecedores"))
    rates = pooled_survival(survival.where(F.col("cnae_principal") == activity), ["uf"], "taxa_{n}a", digits=4).select(
        F.col("uf").alias("sigla_uf"), "taxa_3a")
    hubs = counted.select(F.col("id_municipio_ibge").alias("id_municipio_polo_compras"),
                          F.col("ativos").alias("ativos_no_polo"))
    figures = profile.select("id_municipio_ibge", "renda_per_capita_media_2022", "id_municipio_polo_compras")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        counted.join(around, "sk_municipio", "left").join(reach, "sk_municipio", "left")
        .join(rates, "sigla_uf", "left").join(figures, "id_municipio_ibge", "left")
        .join(hubs, "id_municipio_polo_compras", "left")
        .select(
            "sk_municipio", F.col("nome_municipio").alias("municipio"), F.col("sigla_uf").alias("uf"), "populacao",
            "ativos", F.coalesce("ativos_vizinhos", F.lit(0)).alias("ativos_vizinhos"),
            F.when(F.col("populacao") != 0, F.round(F.col("ativos") * 10000 / F.col("populacao"), 2)
                   ).alias("ativos_por_10k_hab"),
            "taxa_3a", F.when(located, F.coalesce("fornecedores", F.lit(0))).alias("fornecedores"),
            F.col("renda_per_capita_media_2022").cast("decimal(12,2)").alias("renda_per_capita_media_2022"),
            "id_municipio_polo_compras", "ativos_no_polo")
    )


def activity_screening(fact: DataFrame, dim_activity: DataFrame, dim_town: DataFrame, neighbours: DataFrame, survival: DataFrame,
                       profile: DataFrame, hierarchy: DataFrame, town: int | None) -> DataFrame:
    """Per activity: competitors in a town and around it, how many comparable towns lead one to expect, and survival.

    A town that the tables lack (or None) has no establishments and nothing to expect: zeros and NULLs.

    Comparable towns are those on the same level of the urban hierarchy.  What each town
    is to the given one is decided first, so one pass over the establishments counts them all.
    """
    towns = (dim_town.where(F.col("sk_municipio") != UNKNOWN)
             .join(hierarchy.select(F.col("id_municipio").alias("id_municipio_ibge"), "codigo_hierarquia"), "id_municipio_ibge", "left")
             .join(profile.select("id_municipio_ibge", "id_municipio_polo_compras"), "id_municipio_ibge", "left"))
    here = towns.where(F.col("sk_municipio") == town).first() or dict.fromkeys(towns.columns)
    adjacent = neighbours.where(F.col("sk_municipio") == town).select(F.col("sk_municipio_vizinho").alias("sk_municipio"), F.lit(True).alias("vizinho"))
    comparable = ((F.col("sk_municipio") != town) & (F.col("codigo_hierarquia") == F.lit(here["codigo_hierarquia"])) & (F.col("populacao") > 0))
    places = towns.join(adjacent, "sk_municipio", "left").select(
        "sk_municipio", (F.col("sk_municipio") == town).alias("aqui"), F.col("vizinho").isNotNull().alias("vizinho"),
        F.coalesce(F.col("id_municipio_ibge") == F.lit(here["id_municipio_polo_compras"]), F.lit(False)).alias("polo"),
        F.coalesce(comparable, F.lit(False)).alias("comparavel"), "populacao").where("aqui or vizinho or polo or comparavel")
    has_hub, residents = places.agg(F.max("polo"), F.sum(F.when(F.col("comparavel"), F.col("populacao")))).first()
    count = lambda flag: F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).alias(flag)
    counts = (fact.where("eh_ativa").groupBy("sk_municipio", "sk_cnae").agg(F.count(F.lit(1)).alias("n"))
              .join(places, "sk_municipio").groupBy("sk_cnae").agg(*map(count, ("aqui", "vizinho", "polo", "comparavel"))))
    rates = pooled_survival(survival.where(F.col("uf") == here["sigla_uf"]), ["cnae_principal"], "taxa_{n}a", digits=4).select(
        F.col("cnae_principal").alias("codigo_subclasse"), "taxa_3a")
    found = lambda flag: F.coalesce(flag, F.lit(0)).cast("long")
    expected = F.lit(here["populacao"]).cast("double") * found("comparavel") / F.lit(residents).cast("double")
    return (dim_activity.where(F.col("sk_cnae") != UNKNOWN).join(counts, "sk_cnae", "left").join(rates, "codigo_subclasse", "left")
            .select("codigo_subclasse", "descricao_subclasse", found("aqui").alias("ativos"), found("vizinho").alias("ativos_vizinhos"),
                    F.when(F.lit(bool(has_hub)), found("polo")).alias("ativos_no_polo"), expected.alias("ativos_esperados"), "taxa_3a"))


def shopping_catchment(destinations: DataFrame, dim_town: DataFrame, profile: DataFrame, fact: DataFrame, activity: str,
                       theme: str) -> DataFrame:
    """Per town: the towns that send shoppers there, the residents they stand for and their income, beside its own."""
    towns = dim_town.where(F.col("sk_municipio") != UNKNOWN).select("sk_municipio", "id_municipio_ibge")
    figures = profile.select("id_municipio_ibge", F.col("moradores_renda_2022").cast("long").alias("moradores"),
                             F.col("renda_per_capita_media_2022").cast("decimal(12,2)").alias("renda_media"))
    weight = F.col("moradores") * F.col("pct") / 100
    earning = F.when(F.col("renda_media").isNotNull(), weight)
    senders = (
        destinations.where((F.col("tema") == theme) & (F.col("id_municipio_origem") != F.col("id_municipio_destino")))
        .join(figures.withColumnRenamed("id_municipio_ibge", "id_municipio_origem"), "id_municipio_origem")
        .groupBy(F.col("id_municipio_destino").alias("id_municipio_ibge")).agg(
            F.count(F.lit(1)).alias("municipios_origem"), F.count_if(F.col("posto") == 1).alias("municipios_polo"),
            F.sum(weight).alias("moradores_atraidos"),
            F.try_divide(F.sum(earning * F.col("renda_media").cast("double")), F.sum(earning)).alias("renda_media_atraidos")))
    active = fact.where(F.col("eh_ativa") & (F.col("sk_cnae") == int(activity))).groupBy("sk_municipio").agg(F.count(F.lit(1)).alias("ativos"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (towns.join(senders, "id_municipio_ibge", "left").join(figures, "id_municipio_ibge", "left").join(active, "sk_municipio", "left")
            .select("sk_municipio", none("municipios_origem"), none("municipios_polo"), none("moradores_atraidos"),
                    "renda_media_atraidos", "moradores", "renda_media", none("ativos")))


def companion_activities(fact_wide: DataFrame, dim_activity: DataFrame) -> DataFrame:
    """Per primary activity: the secondary ones registered beside it, and how common each is at large.

    One pass counts pairs of activities; every other figure follows from the pairs,
    whose number is bounded by the classification.
    """
    # An establishment's primary activity pairs with itself, which counts the establishments.
    codes = F.array_distinct(F.concat(F.array("cnae_principal"), F.coalesce("cnaes_secundarios_lista", F.array().cast("array<string>"))))
    pairs = (fact_wide.where("eh_ativa and cnae_principal is not null").select("cnae_principal", F.explode(codes).alias("cnae_secundaria"))
             .groupBy("cnae_principal", "cnae_secundaria").agg(F.count(F.lit(1)).alias("estabelecimentos")))
    same = F.col("cnae_principal") == F.col("cnae_secundaria")
    sizes = pairs.where(same).select("cnae_principal", F.col("estabelecimentos").alias("ativos_principal"))
    everyone = sizes.agg(F.sum("ativos_principal").alias("todos"))
    holders = pairs.where(~same).groupBy("cnae_secundaria").agg(F.sum("estabelecimentos").alias("com"))
    others = sizes.select(F.col("cnae_principal").alias("cnae_secundaria"), F.col("ativos_principal").alias("proprios"))
    at_large = holders.join(others, "cnae_secundaria", "left").crossJoin(everyone).select(
        "cnae_secundaria", (100 * F.col("com") / (F.col("todos") - F.coalesce("proprios", F.lit(0)))).alias("pct_geral"))
    names = dim_activity.where(F.col("sk_cnae") != UNKNOWN).groupBy(F.col("codigo_subclasse").alias("cnae_secundaria")).agg(
        F.min("descricao_subclasse").alias("descricao_secundaria"))
    return (pairs.where(~same).join(sizes, "cnae_principal").join(at_large, "cnae_secundaria").join(names, "cnae_secundaria", "left")
            .select("cnae_principal", "cnae_secundaria", "descricao_secundaria", "estabelecimentos", "ativos_principal",
                    (100 * F.col("estabelecimentos") / F.col("ativos_principal")).alias("pct"), "pct_geral"))

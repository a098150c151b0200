"""Data-quality checks: each returns the rows that break it.

Structural checks (keys, references, reconciliations) are errors; content
anomalies (cast losses, stale data) are warnings that a threshold can promote.
A check never collects data to the driver: it is a DataFrame of violating rows
or of one summary row, and the caller decides whether to fail.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.functions.text import (
    ELEVEN_DIGIT_RUN,
    clean,
    company_id_digits_ok,
    company_id_format_ok,
    company_id_valid,
    pad,
    personal_id_valid,
    to_date,
    to_int,
    to_money,
)
from regmart.functions.plan import broadcast_small

UNKNOWN = -1


def _long_rows(df: DataFrame, items: list[tuple[str, Column]], name_col: str, value_col: str
               ) -> DataFrame:
    """One aggregate row turned into (name, value) rows without a join."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in items])))


# ---------------------------------------------------------------- column checks

def check_columns(fact: DataFrame, flat: DataFrame, dim_town: DataFrame, summary: DataFrame
                  ) -> DataFrame:
    """Not-null, accepted values, ranges, row predicates, exact length and row count.

    Four single-pass aggregates, one per table, each evaluating all its
    predicates with ``count_if``.  NULL passes every check but not-null.
    """
    f = fact.agg(F.count_if(F.col("cnpj_completo").isNull()).alias("a"),
                 F.count_if(F.length("cnpj_completo") != 14).alias("b"),
                 F.count(F.lit(1)).alias("n"))
    f = _long_rows(f, [("fct_cnpj_nao_nulo", F.col("a")), ("fct_cnpj_tamanho_14", F.col("b")),
                       ("fct_tem_linhas", F.when(F.col("n") == 0, 1).otherwise(0).cast("long"))],
                   "verificacao", "falhas")
    fl = flat.agg(
        F.count_if(~F.col("situacao").isin("ATIVA", "INATIVA")).alias("a"),
        F.count_if((F.col("idade_atual") < 0) | (F.col("idade_atual") > 200)).alias("b"),
        F.count_if(F.col("idade_atual").isNotNull() & (F.col("situacao") == "INATIVA")).alias("c"))
    fl = _long_rows(fl, [("flat_situacao_aceita", F.col("a")), ("flat_idade_faixa", F.col("b")),
                         ("flat_idade_so_ativa", F.col("c"))], "verificacao", "falhas")
    d = _long_rows(dim_town.agg(F.count_if(F.length("sigla_uf") != 2).alias("a")),
                   [("dim_uf_tamanho_2", F.col("a"))], "verificacao", "falhas")
    s = _long_rows(summary.agg(F.count_if(
        (F.col("qtd_ativos") > F.col("qtd_estabelecimentos"))
        | (F.col("qtd_matrizes") > F.col("qtd_estabelecimentos"))).alias("a")),
        [("resumo_contagens", F.col("a"))], "verificacao", "falhas")
    out = f.unionByName(fl).unionByName(d).unionByName(s)
    return out.select("verificacao", F.col("falhas").cast("long").alias("falhas"),
                      (F.col("falhas") > 0).alias("falha"))


def repeated_keys(table: str, df: DataFrame, keys: list[Column]) -> DataFrame:
    """Key values present more than once; NULL keys are ignored."""
    parts = [k.cast("string") for k in keys]
    not_null = F.lit(True)
    for p in parts:
        not_null = not_null & p.isNotNull()
    g = (df.select(F.concat_ws("|", *parts).alias("chave"), not_null.alias("_ok"))
         .filter("_ok").groupBy("chave").agg(F.count(F.lit(1)).alias("linhas"))
         .filter(F.col("linhas") > 1))
    return g.select(F.lit(table).alias("tabela"), "chave", "linhas")


def check_unique(est_raw: DataFrame, comp_raw: DataFrame, towns_raw: DataFrame,
                 activities_raw: DataFrame, fact: DataFrame) -> DataFrame:
    est_id = F.concat(pad("cnpj_raiz", 8), pad("cnpj_ordem", 4), pad("cnpj_dv", 2))
    return (
        repeated_keys("registry_establishments", est_raw, [F.col("_mes_referencia"), est_id])
        .unionByName(repeated_keys("registry_companies", comp_raw,
                                   [F.col("_mes_referencia"), pad("cnpj_raiz", 8)]))
        .unionByName(repeated_keys("town_lookup", towns_raw, [F.col("id_municipio")]))
        .unionByName(repeated_keys("activity_hierarchy", activities_raw, [pad("subclasse", 7)]))
        .unionByName(repeated_keys("establishment_fact", fact, [F.col("cnpj_completo")]))
    )


# ---------------------------------------------------------------- references

def _orphans(table: str, child: DataFrame, key: Column, parent: DataFrame) -> DataFrame:
    c = child.select(F.col("_mes_referencia").alias("mes_referencia"), key.alias("chave")).filter(
        F.col("chave").isNotNull())
    return (c.join(parent, "chave", "left_anti").groupBy("mes_referencia", "chave")
            .agg(F.count(F.lit(1)).alias("linhas"))
            .select(F.lit(table).alias("tabela"), "mes_referencia", "chave", "linhas"))


def _without_company(children: dict[str, DataFrame], companies: DataFrame) -> DataFrame:
    """Roots per month that a child table has and the companies lack.

    All tables are counted in one grouping by month and root, so no rows are
    sorted and a task holds a few counts per root.
    """
    names = list(children)
    def side(df: DataFrame, table: str | None) -> DataFrame:
        return df.select(F.col("_mes_referencia").alias("mes_referencia"), pad("cnpj_raiz", 8).alias("chave"),
                         *[F.lit(int(name == table)).cast("long").alias(name) for name in names],
                         (F.col("_mes_referencia").isNotNull() if table is None else F.lit(False)).alias("_tem"))

    rows = reduce(DataFrame.unionByName, [side(companies, None), *[side(df, name) for name, df in children.items()]])
    counts = rows.where(F.col("chave").isNotNull()).groupBy("mes_referencia", "chave").agg(
        F.max("_tem").alias("_tem"), *[F.sum(name).alias(name) for name in names])
    return counts.where(~F.col("_tem")).select("mes_referencia", "chave", F.inline(F.array(*[
        F.struct(F.lit(name).alias("tabela"), F.col(name).alias("linhas")) for name in names]))).where("linhas > 0").select(
        "tabela", "mes_referencia", "chave", "linhas")


def check_references(est_raw: DataFrame, comp_raw: DataFrame, regime_raw: DataFrame,
                     codes: DataFrame) -> DataFrame:
    """Orphan keys per month: children without a parent in the same month."""
    def code_parent(entity: str) -> DataFrame:
        return broadcast_small(codes.filter(F.col("entidade") == entity)
                           .select(F.col("codigo").alias("chave")).distinct())

    return (
        _without_company({"estabelecimentos_empresas": est_raw, "simples_empresas": regime_raw}, comp_raw)
        .unionByName(_orphans("empresas_naturezas", comp_raw, pad("natureza_jur", 4), code_parent("naturezas")))
        .unionByName(_orphans("estabelecimentos_motivos", est_raw, pad("mot_situacao", 2), code_parent("motivos")))
    )


def check_coverage(spark: SparkSession, est: DataFrame, towns: DataFrame, activities: DataFrame,
                   exceptions: tuple[str, ...] = ("9707",)) -> DataFrame:
    """Codes used by the month's establishments that the open lookups lack.

    Known exceptions are excused; an exception that now matches a town or is
    no longer used is reported as obsolete.
    """
    town_codes = broadcast_small(towns.select(F.col("codigo_rfb").alias("codigo")).distinct())
    act_codes = broadcast_small(activities.select(F.col("codigo_subclasse").alias("codigo")).distinct())
    exc = broadcast_small(spark.createDataFrame([(e,) for e in exceptions], "codigo string"))
    used_town = est.groupBy(F.col("municipio_rfb_codigo").alias("codigo")).agg(
        F.count(F.lit(1)).alias("linhas")).filter(F.col("codigo").isNotNull())
    used_act = est.groupBy(F.col("cnae_principal").alias("codigo")).agg(
        F.count(F.lit(1)).alias("linhas")).filter(F.col("codigo").isNotNull())
    town_gap = (used_town.join(town_codes, "codigo", "left_anti").join(exc, "codigo", "left_anti")
                .select(F.lit("municipio").alias("tipo"), "codigo", "linhas"))
    act_gap = used_act.join(act_codes, "codigo", "left_anti").select(
        F.lit("cnae").alias("tipo"), "codigo", "linhas")
    matched = town_codes.withColumn("_m", F.lit(True))
    obsolete = (exc.join(used_town, "codigo", "left").join(matched, "codigo", "left")
                .filter(F.col("_m") | F.col("linhas").isNull())
                .select(F.lit("excecao_obsoleta").alias("tipo"), "codigo",
                        F.coalesce("linhas", F.lit(0)).cast("long").alias("linhas")))
    return town_gap.unionByName(act_gap).unionByName(obsolete)


# ---------------------------------------------------------------- ids and dates

def check_company_ids(est: DataFrame) -> DataFrame:
    """Invalid establishment ids with the reason: ``formato`` or ``digito``.

    The rows are emitted by exploding a zero- or one-element array instead of
    a filter, so the check runs on the materialized id in generated code and
    is not pushed down (and copied) into the expression that builds the id.
    """
    id_ = F.col("cnpj_completo")
    reason = F.when(~company_id_format_ok(id_), F.lit("formato")).when(
        ~F.coalesce(company_id_digits_ok(id_), F.lit(False)), F.lit("digito"))
    flagged = est.select(id_, reason.alias("_motivo"))
    return flagged.select(F.inline(F.when(F.col("_motivo").isNotNull(), F.array(F.struct(
        id_.alias("cnpj_completo"), F.col("_motivo").alias("motivo")))).otherwise(
        F.array().cast("array<struct<cnpj_completo:string,motivo:string>>"))))


class CheckFailed(RuntimeError):
    """A structural check crossed its failure threshold."""


def company_id_gate(est: DataFrame, max_rows: int = 100, max_rate: float = 0.001) -> tuple[int, int]:
    """Fail when more than ``max_rows`` ids and more than ``max_rate`` of all are invalid."""
    r = est.agg(F.count(F.lit(1)).alias("n"),
                F.count_if(~company_id_valid(F.col("cnpj_completo"))).alias("bad")).collect()[0]
    n, bad = r["n"], r["bad"]
    if bad > max_rows and n and bad / n > max_rate:
        raise CheckFailed(f"{bad} of {n} establishment ids are invalid")
    return bad, n


def eleven_digit_runs(text: Column) -> Column:
    """Array of (position, run) for every maximal 11-digit run in the text.

    The text is split just before each run; a piece that starts with a run
    holds it, and its position is one plus the lengths of earlier pieces.
    """
    pieces = F.split(text, r"(?<![0-9])(?=[0-9]{11}(?![0-9]))")
    starts = F.transform(pieces, lambda p, i: F.struct(
        (F.aggregate(F.slice(pieces, 1, i), F.lit(0), lambda acc, x: acc + F.length(x)) + 1)
        .alias("posicao"),
        F.regexp_extract(p, r"^([0-9]{11})(?![0-9])", 1).alias("run")))
    return F.filter(starts, lambda s: s["run"] != "")


def personal_id_leaks(table: str, df: DataFrame, key: Column, text: Column) -> DataFrame:
    """Valid personal ids found in a text column, reported by position only.

    A regex prefilter keeps the split-and-scan to rows that hold a run.
    """
    cand = df.filter(text.rlike(ELEVEN_DIGIT_RUN)).select(
        key.alias("chave"), F.explode(eleven_digit_runs(text)).alias("r"))
    return cand.filter(personal_id_valid(F.col("r.run"))).select(
        F.lit(table).alias("tabela"), "chave", F.col("r.posicao").cast("int").alias("posicao"))


def check_personal_id_leaks(comp_raw: DataFrame, est_raw: DataFrame, flat: DataFrame) -> DataFrame:
    est_id = F.concat(F.col("cnpj_raiz"), F.col("cnpj_ordem"), F.col("cnpj_dv"))
    return (
        personal_id_leaks("registry_companies", comp_raw, F.col("cnpj_raiz"), F.col("razao_social"))
        .unionByName(personal_id_leaks("registry_establishments", est_raw, est_id,
                                       F.col("nome_fantasia")))
        .unionByName(personal_id_leaks("flat_establishments", flat, F.col("cnpj_completo"),
                                       F.col("nome")))
    )


def check_future_dates(est: DataFrame, regime: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Dates after the as-of date, one row per (row, column)."""
    d = F.lit(as_of).cast("date")

    def stack(df: DataFrame, table: str, key: str, cols: list[str]) -> DataFrame:
        return df.select(F.lit(table).alias("tabela"), F.col(key).alias("chave"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("coluna"), F.col(c).alias("data")) for c in cols])))

    e = stack(est, "estabelecimentos", "cnpj_completo",
              ["dat_inicio_atividade", "dat_situacao", "dat_situacao_especial"])
    r = stack(regime, "simples", "cnpj_raiz",
              ["dat_opcao_simples", "dat_exclusao_simples", "dat_opcao_mei", "dat_exclusao_mei"])
    return e.unionByName(r).filter(F.col("data") > d)


# Warning and failure thresholds of typed-value loss.
CAST_LOSS_WARN = 0.001
CAST_LOSS_FAIL = 0.05
DATE_SENTINEL = "00000000"


def check_cast_loss(est_raw: DataFrame, comp_raw: DataFrame, regime_raw: DataFrame) -> DataFrame:
    """Share of non-empty raw values whose typed form is NULL, per column."""

    def measure(df: DataFrame, table: str, specs: list[tuple[str, Column, bool]]) -> DataFrame:
        aggs = []
        for col, typed, is_date in specs:
            raw = F.col(col)
            non_empty = raw.isNotNull() & (clean(raw).isNotNull())
            if is_date:
                non_empty = non_empty & (clean(raw) != DATE_SENTINEL)
            aggs += [F.count_if(non_empty).alias(f"{col}__n"), F.count_if(non_empty & typed.isNull())
                     .alias(f"{col}__p")]
        g = df.agg(*aggs)
        return g.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("tabela"), F.lit(c).alias("coluna"),
                     F.col(f"{c}__n").alias("nao_vazios"), F.col(f"{c}__p").alias("perdidos"))
            for c, _, _ in specs])))

    out = (
        measure(est_raw, "estabelecimentos", [
            ("dat_inicio_atividade", to_date("dat_inicio_atividade"), True),
            ("dat_situacao", to_date("dat_situacao"), True),
            ("situacao", to_int("situacao"), False)])
        .unionByName(measure(comp_raw, "empresas", [
            ("capital_soc", to_money("capital_soc"), False), ("porte", to_int("porte"), False)]))
        .unionByName(measure(regime_raw, "simples", [
            ("dat_opcao_simples", to_date("dat_opcao_simples"), True)]))
    )
    taxa = F.when(F.col("nao_vazios") > 0, F.col("perdidos") / F.col("nao_vazios"))
    return out.select(
        "tabela", "coluna", F.col("nao_vazios").cast("long"), F.col("perdidos").cast("long"),
        taxa.alias("taxa"),
        F.when(taxa > CAST_LOSS_FAIL, "erro").when(taxa > CAST_LOSS_WARN, "aviso").otherwise("ok")
        .alias("nivel"))


# Ingest age thresholds in days: warn, then fail.
FRESHNESS_WARN_DAYS = 35
FRESHNESS_FAIL_DAYS = 65


def check_freshness(tables: dict[str, DataFrame], month: str, today: dt.date,
                    stale_days: int = FRESHNESS_FAIL_DAYS) -> DataFrame:
    """Per registry table: ingest age, extract age and whether the month is empty."""
    h = F.lit(today).cast("date")
    out = None
    for name, df in tables.items():
        in_month = F.col("_mes_referencia") == F.lit(month)
        g = df.agg(F.max("_ingerido_em").alias("ultima_ingestao"),
                   F.max(F.when(in_month, F.col("_data_referencia"))).alias("_extrato"),
                   F.count_if(in_month).alias("_n"))
        idade = F.datediff(h, F.to_date("ultima_ingestao"))
        g = g.select(
            F.lit(name).alias("tabela"), "ultima_ingestao", idade.cast("int").alias("idade_dias"),
            F.when(idade > FRESHNESS_FAIL_DAYS, "erro").when(idade > FRESHNESS_WARN_DAYS, "aviso")
            .otherwise("ok").alias("nivel"),
            F.coalesce(F.datediff(h, F.col("_extrato")) > stale_days, F.lit(True))
            .alias("extrato_desatualizado"),
            (F.col("_n") == 0).alias("mes_vazio"))
        out = g if out is None else out.unionByName(g)
    return out


# ---------------------------------------------------------------- parity and audits

FLAT_COLUMNS = ["cnpj_raiz", "cnpj_completo", "nome", "natureza_juridica", "porte", "cnae_principal",
                "desc_cnae_principal", "grupo_cnae_principal", "cnaes_secundarios", "municipio",
                "microrregiao_municipio", "mesorregiao_municipio", "uf", "situacao", "idade_atual"]


def diff_tables(published: DataFrame, rebuilt: DataFrame, cols: list[str]) -> DataFrame:
    """Two-way multiset difference: one row per surplus copy of a row on either side.

    Published rows count +1 and rebuilt ones -1.  Grouping makes NULL equal NULL, and
    each side is read once.
    """
    signed = published.select(*cols, F.lit(1).alias("_n")).unionByName(rebuilt.select(*cols, F.lit(-1).alias("_n")))
    surplus = signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n != 0")
    side = F.when(F.col("_n") > 0, "so_publicada").otherwise("so_reconstruida")
    return surplus.select(side.alias("lado"), *cols, F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_copia")).drop("_copia")


# An independent derivation of the flat table, written in SQL straight over the raw tables.
FLAT_REBUILD_SQL = """
WITH est AS (
  SELECT DISTINCT
    CASE WHEN length(trim(BOTH ' ' FROM cnpj_raiz)) >= 8 THEN trim(BOTH ' ' FROM cnpj_raiz)
         ELSE lpad(trim(BOTH ' ' FROM cnpj_raiz), 8, '0') END AS raiz,
    CASE WHEN length(trim(BOTH ' ' FROM cnpj_ordem)) >= 4 THEN trim(BOTH ' ' FROM cnpj_ordem)
         ELSE lpad(trim(BOTH ' ' FROM cnpj_ordem), 4, '0') END AS ordem,
    CASE WHEN length(trim(BOTH ' ' FROM cnpj_dv)) >= 2 THEN trim(BOTH ' ' FROM cnpj_dv)
         ELSE lpad(trim(BOTH ' ' FROM cnpj_dv), 2, '0') END AS dv,
    nullif(trim(BOTH ' ' FROM nome_fantasia), '') AS fantasia,
    CASE WHEN trim(BOTH ' ' FROM situacao) RLIKE '^[0-9]+$'
         THEN try_cast(trim(BOTH ' ' FROM situacao) AS INT) END AS sit,
    CASE WHEN trim(BOTH ' ' FROM dat_inicio_atividade) RLIKE '^[0-9]{{8}}$'
         THEN try_to_date(trim(BOTH ' ' FROM dat_inicio_atividade), 'yyyyMMdd') END AS inicio,
    CASE WHEN length(trim(BOTH ' ' FROM cnae_principal)) >= 7 THEN trim(BOTH ' ' FROM cnae_principal)
         ELSE lpad(trim(BOTH ' ' FROM cnae_principal), 7, '0') END AS cnae,
    nullif(trim(BOTH ' ' FROM cnaes_secundarios), '') AS secundarios,
    CASE WHEN length(trim(BOTH ' ' FROM municipio)) >= 4 THEN trim(BOTH ' ' FROM municipio)
         ELSE lpad(trim(BOTH ' ' FROM municipio), 4, '0') END AS mun,
    _data_referencia, _mes_referencia,
    dat_situacao, mot_situacao, cidade_exterior, pais, tip_logradouro, logradouro, num_logradouro,
    compl_logradouro, bairro, cep, uf, sit_especial, dat_sit_especial, ind_matriz_filial
  FROM {est}
  WHERE _mes_referencia = {month}
),
emp_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cnpj_raiz
    ORDER BY nullif(trim(BOTH ' ' FROM razao_social), '') IS NULL,
             coalesce(CASE WHEN trim(BOTH ' ' FROM natureza_jur) RLIKE '^[0-9]+$'
                           THEN try_cast(trim(BOTH ' ' FROM natureza_jur) AS INT) END, 0) = 0,
             natureza_jur ASC NULLS LAST, razao_social ASC NULLS LAST, capital_soc ASC NULLS LAST,
             porte ASC NULLS LAST, qualificacao_resp ASC NULLS LAST, ente_fed_resp ASC NULLS LAST) AS rn
  FROM {emp}
  WHERE _mes_referencia = {month}
),
emp AS (
  SELECT
    CASE WHEN length(trim(BOTH ' ' FROM cnpj_raiz)) >= 8 THEN trim(BOTH ' ' FROM cnpj_raiz)
         ELSE lpad(trim(BOTH ' ' FROM cnpj_raiz), 8, '0') END AS raiz,
    nullif(trim(BOTH ' ' FROM razao_social), '') AS razao,
    CASE WHEN length(trim(BOTH ' ' FROM natureza_jur)) >= 4 THEN trim(BOTH ' ' FROM natureza_jur)
         ELSE lpad(trim(BOTH ' ' FROM natureza_jur), 4, '0') END AS natureza,
    CASE WHEN trim(BOTH ' ' FROM porte) RLIKE '^[0-9]+$'
         THEN try_cast(trim(BOTH ' ' FROM porte) AS INT) END AS porte
  FROM emp_ranked WHERE rn = 1
),
nat AS (
  SELECT CASE WHEN length(trim(BOTH ' ' FROM codigo)) >= 4 THEN trim(BOTH ' ' FROM codigo)
              ELSE lpad(trim(BOTH ' ' FROM codigo), 4, '0') END AS codigo,
         nullif(trim(BOTH ' ' FROM descricao), '') AS descricao
  FROM {codes}
  WHERE entidade = 'naturezas'
    AND _mes_referencia = (SELECT max(_mes_referencia) FROM {codes})
),
cnae AS (
  SELECT CASE WHEN length(trim(BOTH ' ' FROM subclasse)) >= 7 THEN trim(BOTH ' ' FROM subclasse)
              ELSE lpad(trim(BOTH ' ' FROM subclasse), 7, '0') END AS subclasse,
         nullif(trim(BOTH ' ' FROM descricao_subclasse), '') AS descricao_subclasse,
         nullif(trim(BOTH ' ' FROM descricao_grupo), '') AS descricao_grupo
  FROM {act}
),
mun AS (
  SELECT CASE WHEN length(trim(BOTH ' ' FROM id_municipio_rf)) >= 4 THEN trim(BOTH ' ' FROM id_municipio_rf)
              ELSE lpad(trim(BOTH ' ' FROM id_municipio_rf), 4, '0') END AS rf,
         nullif(trim(BOTH ' ' FROM nome), '') AS nome,
         nullif(trim(BOTH ' ' FROM nome_microrregiao), '') AS micro,
         nullif(trim(BOTH ' ' FROM nome_mesorregiao), '') AS meso,
         nullif(trim(BOTH ' ' FROM sigla_uf), '') AS uf
  FROM {towns}
)
SELECT
  e.raiz AS cnpj_raiz,
  concat(e.raiz, e.ordem, e.dv) AS cnpj_completo,
  regexp_replace(upper(coalesce(e.fantasia, m.razao)), '(?<![0-9])[0-9]{{11}}(?![0-9])', '***.***.***-**') AS nome,
  upper(n.descricao) AS natureza_juridica,
  CASE m.porte WHEN 0 THEN 'N/A' WHEN 1 THEN 'MICRO' WHEN 3 THEN 'PEQUENA' WHEN 5 THEN 'DEMAIS' END AS porte,
  e.cnae AS cnae_principal,
  upper(c.descricao_subclasse) AS desc_cnae_principal,
  upper(c.descricao_grupo) AS grupo_cnae_principal,
  e.secundarios AS cnaes_secundarios,
  upper(t.nome) AS municipio,
  upper(t.micro) AS microrregiao_municipio,
  upper(t.meso) AS mesorregiao_municipio,
  upper(t.uf) AS uf,
  CASE WHEN e.sit = 2 THEN 'ATIVA' ELSE 'INATIVA' END AS situacao,
  CASE WHEN e.sit = 2 THEN round(datediff(try_cast({as_of} AS DATE), e.inicio) / 365.25D, 1) END AS idade_atual
FROM est e
JOIN emp m ON m.raiz = e.raiz
JOIN nat n ON n.codigo = m.natureza
JOIN cnae c ON c.subclasse = e.cnae
JOIN mun t ON t.rf = e.mun
"""


def rebuild_flat(spark: SparkSession, est_raw: DataFrame, comp_raw: DataFrame, codes_raw: DataFrame,
                 activities_raw: DataFrame, towns_raw: DataFrame, month: str,
                 as_of: dt.date | None) -> DataFrame:
    """The flat table derived a second time, in SQL, straight from raw rows."""
    return spark.sql(FLAT_REBUILD_SQL, est=est_raw, emp=comp_raw, codes=codes_raw,
                     act=activities_raw, towns=towns_raw, month=month,
                     as_of=as_of.isoformat() if as_of else "")


def join_loss_audit(enriched: DataFrame, flat: DataFrame, est_raw_month: DataFrame,
                    companies: DataFrame) -> DataFrame:
    """Establishments the flat table drops, with reasons; and names changed by trimming."""
    dropped = enriched.join(flat.select("cnpj_completo"), "cnpj_completo", "left_anti").select(
        F.lit("descarte").alias("tipo"), "cnpj_completo",
        (~F.col("tem_empresa")).alias("sem_empresa"),
        (F.col("tem_empresa") & ~F.col("tem_natureza")).alias("sem_natureza"),
        (~F.col("tem_cnae_bd")).alias("sem_cnae"),
        (~F.col("tem_municipio_bd")).alias("sem_municipio"))
    raw_names = est_raw_month.select(
        F.concat(pad("cnpj_raiz", 8), pad("cnpj_ordem", 4), pad("cnpj_dv", 2)).alias("cnpj_completo"),
        F.col("nome_fantasia").alias("_fant"))
    legal = companies.groupBy("cnpj_raiz").agg(F.min("_razao_bruta").alias("_razao"))
    source = (raw_names.withColumn("cnpj_raiz", F.substring("cnpj_completo", 1, 8))
              .join(legal, "cnpj_raiz", "left")
              .withColumn("_src", F.when(clean("_fant").isNotNull(), F.col("_fant"))
                          .otherwise(F.col("_razao")))
              .groupBy("cnpj_completo")
              .agg(F.bool_or(F.col("_src") != F.btrim("_src", F.lit(" "))).alias("_trimmed")))
    trimmed = flat.join(source, "cnpj_completo").filter(F.col("_trimmed")).select(
        F.lit("trim").alias("tipo"), "cnpj_completo",
        *[F.lit(None).cast("boolean").alias(c) for c in
          ("sem_empresa", "sem_natureza", "sem_cnae", "sem_municipio")])
    return dropped.unionByName(trimmed)


# ---------------------------------------------------------------- reconciliation

Measure = tuple[str, str, str, Column]  # comparison, key, side, value


def _sides(df: DataFrame, measures: list[Measure]) -> DataFrame:
    """One row per measure, from one aggregate; counts and money also as exact decimals."""
    agg = df.agg(*[value.alias(f"_{i}") for i, (*_, value) in enumerate(measures)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(check).alias("verificacao"), F.lit(key).alias("chave"), F.lit(side).alias("lado"),
                 F.col(f"_{i}").cast("double").alias("valor"),
                 (F.lit(None) if key in TOLERANCE else F.col(f"_{i}")).cast("decimal(38,2)").alias("exato"))
        for i, (check, key, side, _) in enumerate(measures)])))


# Sums of doubles depend on the order of their rows.
TOLERANCE = {"soma_idade_anos": 0.01}


def _disagreements(sides: list[DataFrame]) -> DataFrame:
    """Measures whose expected and obtained values differ."""
    value = lambda side, column: F.max(F.when(F.col("lado") == side, F.col(column)))
    paired = reduce(DataFrame.unionByName, sides).groupBy("verificacao", "chave").agg(
        value("esperado", "valor").alias("esperado"), value("obtido", "valor").alias("obtido"),
        (value("esperado", "exato") == value("obtido", "exato")).alias("igual"))
    near = F.lit(False)
    for key, tolerance in TOLERANCE.items():
        near |= (F.col("chave") == key) & (F.abs(F.col("esperado") - F.col("obtido")) <= tolerance)
    return paired.where(~F.coalesce(F.col("igual"), near, F.lit(False))).drop("igual")


def _fact_sides(staging: DataFrame, fact: DataFrame, summary: DataFrame, more: list[Measure] = []) -> list[DataFrame]:
    """The fact against staging, and the monthly summary against the fact."""
    n = F.count(F.lit(1))
    capital = F.when(F.col("eh_matriz"), F.col("capital_social"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return [
        _sides(staging, [("fato_vs_staging", "linhas", "esperado", F.count_distinct("cnpj_completo"))]),
        _sides(fact, [("fato_vs_staging", "linhas", "obtido", n)] + more + [
            ("resumo_vs_fato", key, "esperado", value) for key, value in (
                ("qtd_estabelecimentos", n), ("qtd_ativos", F.count_if("eh_ativa")), ("qtd_matrizes", F.count_if("eh_matriz")),
                ("soma_capital_social_matrizes", total(capital)), ("soma_idade_anos", total("idade_anos")))]),
        _sides(summary, [("resumo_vs_fato", key, "obtido", total(key)) for key in (
            "qtd_estabelecimentos", "qtd_ativos", "qtd_matrizes", "soma_capital_social_matrizes", "soma_idade_anos")])]


def reconcile_fact(staging: DataFrame, fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Disagreements of a month's fact with its staged rows, and of its summary with the fact."""
    return _disagreements(_fact_sides(staging, fact, summary))


def reconcile_totals(aggregates: DataFrame, flat: DataFrame, fact: DataFrame, staging: DataFrame,
                     enriched: DataFrame, summary: DataFrame, employment: DataFrame) -> DataFrame:
    """Summaries against their details; one row per disagreement.

    Every measure is part of a one-row aggregate; pairing expected and obtained
    values is a grouped pivot, so no join of aggregates is needed.
    """
    unmatched = ("fato_vs_flags", "sem_municipio")
    bad = _disagreements(_fact_sides(staging, fact, summary, [(*unmatched, "obtido", F.count_if(F.col("sk_municipio") == UNKNOWN))]) + [
        _sides(flat, [("agg_vs_flat", "qtd_empresas", "esperado", F.count(F.lit(1)))]),
        _sides(aggregates, [("agg_vs_flat", "qtd_empresas", "obtido", F.coalesce(F.sum("qtd_empresas"), F.lit(0)))]),
        _sides(enriched, [(*unmatched, "esperado", F.count_if(~F.col("tem_municipio_bd")))])])
    classes = employment.filter(F.col("classe_cnae") != "TOTAL").groupBy("id_municipio", "ano").agg(
        F.sum("unidades").alias("_c"))
    totals = employment.filter(F.col("classe_cnae") == "TOTAL").select(
        "id_municipio", "ano", F.col("unidades").alias("_t"))
    cempre = classes.join(totals, ["id_municipio", "ano"]).filter(F.col("_c") > F.col("_t")).select(
        F.lit("cempre_classes").alias("verificacao"),
        F.concat_ws("|", "id_municipio", F.col("ano").cast("string")).alias("chave"),
        F.col("_t").cast("double").alias("esperado"), F.col("_c").cast("double").alias("obtido"))
    return bad.unionByName(cempre)


SIZE_KEYS = (-1, 0, 1, 3, 5)
STATUS_KEYS = (-1, 1, 2, 3, 4, 8)


def check_series_integrity(spark: SparkSession, summary: DataFrame, dim_town: DataFrame,
                           dim_activity: DataFrame, month: str) -> DataFrame:
    """Orphan keys in the monthly history: errors for the month, warnings before it."""
    def orphans(col: str, keys: DataFrame) -> DataFrame:
        return (summary.join(broadcast_small(keys.select(F.col(keys.columns[0]).alias(col)).distinct()),
                             col, "left_anti")
                .groupBy("mes_referencia", F.col(col).cast("string").alias("chave"))
                .agg(F.count(F.lit(1)).alias("linhas"))
                .select("mes_referencia", F.lit(col).alias("coluna"), "chave", "linhas"))

    sizes = spark.createDataFrame([(k,) for k in SIZE_KEYS], "k int")
    statuses = spark.createDataFrame([(k,) for k in STATUS_KEYS], "k int")
    o = (orphans("sk_municipio", dim_town.select("sk_municipio"))
         .unionByName(orphans("sk_cnae", dim_activity.select("sk_cnae")))
         .unionByName(orphans("sk_porte", sizes))
         .unionByName(orphans("sk_situacao_cadastral", statuses)))
    o = o.withColumn("nivel", F.when(F.col("mes_referencia") == F.lit(month), "erro").otherwise("aviso"))
    current = summary.agg(F.max("mes_referencia").alias("_m")).filter(
        F.coalesce(F.col("_m") != F.lit(month), F.lit(True))).select(
        F.lit(month).alias("mes_referencia"), F.lit("mes_corrente").alias("coluna"),
        F.lit(month).alias("chave"), F.lit(0).cast("long").alias("linhas"), F.lit("erro").alias("nivel"))
    return o.unionByName(current)


def check_mart_invariants(survival: DataFrame, density: DataFrame, market_area: DataFrame,
                          suppliers: DataFrame, dim_town: DataFrame, town: str, state: str,
                          radius_km: float) -> DataFrame:
    """Survival rates bounded and non-increasing, market-area grain complete,
    distances valid and the case resolving to exactly one town."""
    key = F.concat_ws("|", F.col("ano_coorte").cast("string"), F.col("sk_cnae").cast("string"),
                      F.col("sk_porte").cast("string"), F.coalesce("uf", F.lit("NULL")))
    rates = [F.col(f"taxa_{n}a") for n in (1, 3, 5)]
    out_of = F.lit(False)
    for r in rates:
        out_of = out_of | F.coalesce((r < 0) | (r > 1), F.lit(False))
    all_el = (F.col("elegiveis_1a") > 0) & (F.col("elegiveis_3a") > 0) & (F.col("elegiveis_5a") > 0)
    rising = all_el & ((F.col("taxa_3a") > F.col("taxa_1a")) | (F.col("taxa_5a") > F.col("taxa_3a")))
    a = survival.filter(out_of).select(F.lit("taxa_fora").alias("verificacao"), key.alias("chave"))
    b = survival.filter(rising).select(F.lit("taxa_crescente").alias("verificacao"), key.alias("chave"))
    c = (density.select("sk_cnae", "sk_municipio")
         .join(market_area.select("sk_cnae", "sk_municipio"), ["sk_cnae", "sk_municipio"], "left_anti")
         .select(F.lit("area_incompleta").alias("verificacao"),
                 F.concat_ws("|", F.col("sk_cnae").cast("string"), F.col("sk_municipio").cast("string"))
                 .alias("chave")))
    d = suppliers.filter(F.col("distancia_km").isNull() | (F.col("distancia_km") < 0)
                         | (F.col("distancia_km") > F.lit(radius_km))).select(
        F.lit("distancia").alias("verificacao"), F.col("cnpj_completo").alias("chave"))
    e = (dim_town.filter((F.col("sk_municipio") != UNKNOWN)
                         & (F.upper("nome_municipio") == F.upper(F.lit(town)))
                         & (F.col("sigla_uf") == F.lit(state)))
         .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") != 1)
         .select(F.lit("caso").alias("verificacao"), F.col("_n").cast("string").alias("chave")))
    return a.unionByName(b).unionByName(c).unionByName(d).unionByName(e)


def check_dimension_invariants(spark: SparkSession, calendar: DataFrame, neighbours: DataFrame,
                               destinations: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Calendar without gaps covering the as-of date, symmetric adjacency,
    flow shares summing to 100 (plus or minus 1)."""
    days = calendar.filter(F.col("sk_data") > 0).select("data")
    bounds = days.agg(F.min("data").alias("lo"), F.max("data").alias("hi")).collect()[0]
    if bounds["lo"] is not None:
        n = (bounds["hi"] - bounds["lo"]).days + 1
        full = spark.range(0, n).select(F.date_add(F.lit(bounds["lo"]), F.col("id").cast("int")).alias("data"))
        gaps = full.join(days, "data", "left_anti").select(
            F.lit("calendario_lacuna").alias("verificacao"),
            F.date_format("data", "yyyy-MM-dd").alias("chave"), F.lit(None).cast("double").alias("valor"))
    else:
        gaps = spark.createDataFrame([], "verificacao string, chave string, valor double")
    d = F.lit(as_of).cast("date")
    cover = (days.agg(F.count_if(F.col("data") == d).alias("_n"))
             .filter(F.col("_n") == 0)
             .select(F.lit("calendario_cobertura").alias("verificacao"),
                     F.coalesce(F.date_format(d, "yyyy-MM-dd"), F.lit("NULL")).alias("chave"),
                     F.lit(None).cast("double").alias("valor")))
    rev = neighbours.select(F.col("sk_municipio_vizinho").alias("sk_municipio"),
                            F.col("sk_municipio").alias("sk_municipio_vizinho"))
    asym = neighbours.join(rev, ["sk_municipio", "sk_municipio_vizinho"], "left_anti").select(
        F.lit("vizinhanca_assimetrica").alias("verificacao"),
        F.concat_ws("|", F.col("sk_municipio").cast("string"), F.col("sk_municipio_vizinho").cast("string"))
        .alias("chave"), F.lit(None).cast("double").alias("valor"))
    sums = destinations.groupBy("id_municipio_origem", "tema").agg(F.sum("pct").alias("valor")).filter(
        (F.col("valor") < 99) | (F.col("valor") > 101)).select(
        F.lit("compras_soma").alias("verificacao"),
        F.concat_ws("|", "id_municipio_origem", "tema").alias("chave"), "valor")
    return gaps.unionByName(cover).unionByName(asym).unionByName(sums)


# Column-name fragments that betray contact data.
CONTACT_NAME_FRAGMENTS = ("email", "e_mail", "tel", "telefone", "ddd", "fax", "contato")
# A value looks like an id once '.', '/', '-' and spaces go: 8+ digits in a row, or an
# alphanumeric company id (12 characters then 2 digits, with a letter).
ID_LIKE_DIGITS = r"[0-9]{8,}"
ID_LIKE_ALNUM = r"[0-9A-Z]{12}[0-9]{2}"


def id_like(value: Column) -> Column:
    v = F.regexp_replace(F.upper(value), r"[./\- ]", "")
    alnum = F.regexp_extract(v, "(" + ID_LIKE_ALNUM + ")", 1)
    return v.rlike(ID_LIKE_DIGITS) | ((alnum != "") & alnum.rlike("[A-Z]"))


def contact_columns(outputs: dict[str, DataFrame]) -> list[tuple[str, str]]:
    """(table, column) pairs whose lower-case name contains a contact fragment (schema only)."""
    hits = []
    for table, df in outputs.items():
        for c in df.columns:
            if any(f in c.lower() for f in CONTACT_NAME_FRAGMENTS):
                hits.append((table, c))
    return hits


def output_privacy_scan(spark: SparkSession, outputs: dict[str, DataFrame],
                        rule_outputs: dict[str, DataFrame], breakdowns: dict[str, list[str]]
                        ) -> DataFrame:
    """Contact-like column names in any output, and id-like values in rule breakdowns."""
    cols = contact_columns(outputs)
    col_rows = spark.createDataFrame(
        [("coluna", t, c, None) for t, c in cols], "tipo string, tabela string, coluna string, linhas long")
    vals = None
    for name, df in rule_outputs.items():
        for c in breakdowns.get(name, []):
            g = df.agg(F.count_if(F.coalesce(id_like(F.col(c).cast("string")), F.lit(False))).alias("linhas"))
            g = g.select(F.lit("valor").alias("tipo"), F.lit(name).alias("tabela"), F.lit(c).alias("coluna"),
                         F.col("linhas").cast("long")).filter(F.col("linhas") > 0)
            vals = g if vals is None else vals.unionByName(g)
    return col_rows if vals is None else col_rows.unionByName(vals)

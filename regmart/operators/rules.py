"""Business rules: counts of rows that break a registry rule.

Every rule has the same shape, ``regra, <breakdown...>, avaliados,
violacoes``: the universe it evaluates, grouped by a breakdown, with how many
rows were evaluated and how many broke the rule.  Rules report counts only; a
violation never fails a run.  Each rule is one filter and one aggregate with
map-side combine, so a breakdown value holding a third of the rows costs no
more than any other.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmart.functions.text import company_id_valid
from regmart.functions.plan import broadcast_small

ACTIVE = 2
CLOSED = 8
HEAD_OFFICE = 1
BRANCH = 2
# The simplified regime began on 2007-07-01 and the micro-entrepreneur regime on 2009-07-01.
SIMPLES_START = dt.date(2007, 7, 1)
MEI_START = dt.date(2009, 7, 1)
# Legal form of the individual micro-entrepreneur.
MEI_LEGAL_FORM = "2135"
# Partnership and corporation legal forms a micro-entrepreneur cannot have.
PARTNERSHIP_FORMS = ("2038", "2046", "2054", "2062", "2070", "2089", "2097", "2127", "2232",
                     "2240", "2259", "2267", "2321")
# Head-office statuses that end it: void, unfit, closed.
ENDING_STATUSES = (1, 4, 8)


def evaluate(name: str, universe: DataFrame, breakdown: list[str], violation: Column) -> DataFrame:
    """Group the universe by the breakdown and count evaluated and violating rows."""
    g = universe.groupBy(*breakdown).agg(
        F.count(F.lit(1)).alias("avaliados"),
        F.count_if(F.coalesce(violation, F.lit(False))).alias("violacoes"))
    return g.select(F.lit(name).alias("regra"), *breakdown, "avaliados", "violacoes")


def surplus(name: str, parts: list[tuple[str, DataFrame, list[Column]]]) -> DataFrame:
    """Rows beyond the first per key, per table: rows minus distinct keys.

    NULL keys compare equal (a struct of the key columns is counted).
    """
    out = None
    for table, df, keys in parts:
        g = df.agg(F.count(F.lit(1)).alias("avaliados"),
                   F.count_distinct(F.struct(*keys)).alias("_k"))
        g = g.select(F.lit(name).alias("regra"), F.lit(table).alias("tabela"), "avaliados",
                     (F.col("avaliados") - F.col("_k")).alias("violacoes"))
        out = g if out is None else out.unionByName(g)
    return out


@dataclass
class RuleInputs:
    """The staged tables the rules read, all for one snapshot month."""

    establishments: DataFrame  # staged, exact repeats collapsed
    companies: DataFrame       # company staging
    regime: DataFrame          # staged regime rows, repeats kept
    codes: DataFrame           # padded registry code lists
    as_of: dt.date | None

    def code_flag(self, entity: str, key: str) -> DataFrame:
        return broadcast_small(self.codes.filter(F.col("entidade") == entity)
                           .select(F.col("codigo").alias(key)).distinct()
                           .withColumn("_known", F.lit(True)))

    @property
    def mei_roots(self) -> DataFrame:
        return self.regime.filter(F.col("opcao_mei")).select("cnpj_raiz").distinct()

    @property
    def secondary_occurrences(self) -> DataFrame:
        return self.establishments.select(
            "situacao_codigo", "cnae_principal",
            F.explode("cnaes_secundarios_lista").alias("codigo"))

    def head_office_summary(self) -> DataFrame:
        """Per padded root: number of head offices and the single one's status and dates."""
        e = self.establishments
        ho = F.col("matriz_filial_codigo") == HEAD_OFFICE
        return e.groupBy("cnpj_raiz").agg(
            F.count_if(ho).alias("_n_ho"),
            F.max(F.when(ho, F.struct("situacao_codigo", "dat_situacao", "dat_inicio_atividade")))
            .alias("_ho"))


def rule_primary_activity_known(i: RuleInputs) -> DataFrame:
    u = i.establishments.join(i.code_flag("cnaes", "cnae_principal"), "cnae_principal", "left")
    return evaluate("rule_primary_activity_known", u, ["situacao_codigo"], F.col("_known").isNull())


def rule_secondary_activity_known(i: RuleInputs) -> DataFrame:
    u = i.secondary_occurrences.join(i.code_flag("cnaes", "codigo"), "codigo", "left")
    return evaluate("rule_secondary_activity_known", u, ["situacao_codigo"], F.col("_known").isNull())


def rule_secondary_not_primary(i: RuleInputs) -> DataFrame:
    return evaluate("rule_secondary_not_primary", i.secondary_occurrences, ["situacao_codigo"],
                    F.col("codigo") == F.col("cnae_principal"))


def rule_secondary_no_repeat(i: RuleInputs) -> DataFrame:
    lst = F.col("cnaes_secundarios_lista")
    u = i.establishments.filter(F.size(lst) > 0)
    return evaluate("rule_secondary_no_repeat", u, ["situacao_codigo"],
                    F.size(F.array_distinct(lst)) < F.size(lst))


def rule_mei_single_establishment(i: RuleInputs) -> DataFrame:
    e = i.establishments
    open_known = F.col("situacao_codigo").isNotNull() & (F.col("situacao_codigo") != CLOSED)
    per_root = e.groupBy("cnpj_raiz").agg(F.count_if(open_known).alias("_n"))
    u = i.mei_roots.join(per_root, "cnpj_raiz", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    n = F.col("_n")
    u = u.withColumn("faixa", F.when(n == 0, "0").when(n == 1, "1").when(n == 2, "2")
                     .when(n <= 5, "3-5").otherwise("6+"))
    return evaluate("rule_mei_single_establishment", u, ["faixa"], n > 1)


def rule_mei_in_simples(i: RuleInputs) -> DataFrame:
    simples = i.regime.groupBy("cnpj_raiz").agg(F.bool_or("opcao_simples").alias("_s"))
    u = i.mei_roots.join(simples, "cnpj_raiz", "left")
    return evaluate("rule_mei_in_simples", u, [], ~F.coalesce("_s", F.lit(False)))


def _mei_companies(i: RuleInputs) -> DataFrame:
    return i.mei_roots.join(i.companies, "cnpj_raiz", "inner")


def rule_mei_micro_size(i: RuleInputs) -> DataFrame:
    return evaluate("rule_mei_micro_size", _mei_companies(i), ["porte_codigo"],
                    ~F.coalesce(F.col("porte_codigo") == 1, F.lit(False)))


def rule_mei_individual_form(i: RuleInputs) -> DataFrame:
    return evaluate("rule_mei_individual_form", _mei_companies(i), ["natureza_juridica_codigo"],
                    ~F.coalesce(F.col("natureza_juridica_codigo") == MEI_LEGAL_FORM, F.lit(False)))


def rule_mei_not_partnership(i: RuleInputs) -> DataFrame:
    return evaluate("rule_mei_not_partnership", _mei_companies(i), ["natureza_juridica_codigo"],
                    F.col("natureza_juridica_codigo").isin(*PARTNERSHIP_FORMS))


def _regime_pairs(regime: DataFrame) -> DataFrame:
    """Regime rows once per regime: (regime, opt-in date, exclusion date)."""
    return regime.select("cnpj_raiz", F.inline(F.array(
        F.struct(F.lit("simples").alias("regime"), F.col("dat_opcao_simples").alias("opcao"),
                 F.col("dat_exclusao_simples").alias("exclusao")),
        F.struct(F.lit("mei").alias("regime"), F.col("dat_opcao_mei").alias("opcao"),
                 F.col("dat_exclusao_mei").alias("exclusao")))))


def rule_simples_exclusion_after_opt_in(i: RuleInputs) -> DataFrame:
    u = _regime_pairs(i.regime).filter(F.col("opcao").isNotNull() & F.col("exclusao").isNotNull())
    return evaluate("rule_simples_exclusion_after_opt_in", u, ["regime"],
                    F.col("exclusao") < F.col("opcao"))


def rule_reason_matches_status(i: RuleInputs) -> DataFrame:
    r = F.coalesce(F.col("motivo_situacao_codigo"), F.lit("00"))
    active = F.coalesce(F.col("situacao_codigo") == ACTIVE, F.lit(False))
    return evaluate("rule_reason_matches_status", i.establishments, ["situacao_codigo"],
                    (active & (r != "00")) | (~active & (r == "00")))


def rule_inactive_has_status_date(i: RuleInputs) -> DataFrame:
    u = i.establishments.filter(~F.coalesce(F.col("situacao_codigo") == ACTIVE, F.lit(False)))
    return evaluate("rule_inactive_has_status_date", u, ["situacao_codigo"],
                    F.col("dat_situacao").isNull())


def rule_status_after_start(i: RuleInputs) -> DataFrame:
    u = i.establishments.filter(F.col("dat_situacao").isNotNull()
                                & F.col("dat_inicio_atividade").isNotNull())
    return evaluate("rule_status_after_start", u, ["situacao_codigo"],
                    F.col("dat_situacao") < F.col("dat_inicio_atividade"))


def rule_no_future_dates(i: RuleInputs) -> DataFrame:
    d = F.lit(i.as_of).cast("date")
    est = i.establishments.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("campo"), F.col(c).alias("data"))
        for c in ("dat_inicio_atividade", "dat_situacao", "dat_situacao_especial")])))
    reg = i.regime.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("campo"), F.col(c).alias("data"))
        for c in ("dat_opcao_simples", "dat_opcao_mei")])))
    u = est.unionByName(reg).filter(F.col("data").isNotNull())
    opt_in = F.col("campo").isin("dat_opcao_simples", "dat_opcao_mei")
    limit = F.when(opt_in, F.make_date(F.year(d) + 1, F.lit(1), F.lit(1))).otherwise(F.date_add(d, 1))
    return evaluate("rule_no_future_dates", u, ["campo"], F.col("data") > limit)


def rule_closed_head_office_branches(i: RuleInputs) -> DataFrame:
    e = i.establishments
    closed_roots = e.filter((F.col("matriz_filial_codigo") == HEAD_OFFICE)
                            & (F.col("situacao_codigo") == CLOSED)).select("cnpj_raiz").distinct()
    u = e.filter(F.col("matriz_filial_codigo") == BRANCH).join(closed_roots, "cnpj_raiz", "left_semi")
    return evaluate("rule_closed_head_office_branches", u, ["situacao_codigo"],
                    ~F.coalesce(F.col("situacao_codigo").isin(CLOSED, 1), F.lit(False)))


def rule_special_status_dated(i: RuleInputs) -> DataFrame:
    return evaluate("rule_special_status_dated", i.establishments, ["situacao_codigo"],
                    F.col("situacao_especial").isNull() != F.col("dat_situacao_especial").isNull())


def rule_one_head_office(i: RuleInputs) -> DataFrame:
    per_root = i.establishments.groupBy("cnpj_raiz").agg(
        F.count_if(F.col("matriz_filial_codigo") == HEAD_OFFICE).alias("_n"))
    n = F.col("_n")
    u = per_root.withColumn("matrizes", F.when(n == 0, "0").when(n == 1, "1").otherwise("2+"))
    return evaluate("rule_one_head_office", u, ["matrizes"], n != 1)


def rule_valid_check_digits(i: RuleInputs) -> DataFrame:
    return evaluate("rule_valid_check_digits", i.establishments, ["situacao_codigo"],
                    ~company_id_valid(F.col("cnpj_completo")))


def rule_establishment_has_company(i: RuleInputs) -> DataFrame:
    roots = i.companies.select("cnpj_raiz").distinct().withColumn("_c", F.lit(True))
    u = i.establishments.join(roots, "cnpj_raiz", "left")
    return evaluate("rule_establishment_has_company", u, ["situacao_codigo"], F.col("_c").isNull())


def rule_town_known(i: RuleInputs) -> DataFrame:
    u = i.establishments.join(i.code_flag("municipios", "municipio_rfb_codigo"),
                              "municipio_rfb_codigo", "left")
    return evaluate("rule_town_known", u, ["situacao_codigo"], F.col("_known").isNull())


def rule_public_body_form(i: RuleInputs) -> DataFrame:
    form = F.col("natureza_juridica_codigo")
    u = i.companies.withColumn("grupo_natureza", F.substring(form, 1, 1))
    public = F.coalesce(form.startswith("1"), F.lit(False))
    return evaluate("rule_public_body_form", u, ["grupo_natureza", "natureza_juridica_codigo"],
                    F.col("ente_federativo").isNotNull() != public)


def rule_capital_non_negative(i: RuleInputs) -> DataFrame:
    u = i.companies.filter(F.col("capital_social").isNotNull())
    return evaluate("rule_capital_non_negative", u, ["porte_codigo"], F.col("capital_social") < 0)


def rule_tax_regime_grain(i: RuleInputs) -> DataFrame:
    g = i.regime.agg(F.count(F.lit(1)).alias("avaliados"),
                     F.count_distinct("cnpj_raiz").alias("_k"))
    return g.select(F.lit("rule_tax_regime_grain").alias("regra"), "avaliados",
                    (F.col("avaliados") - F.col("_k")).alias("violacoes"))


def rule_simples_opt_in_after_2007(i: RuleInputs) -> DataFrame:
    u = i.regime.filter(F.col("dat_opcao_simples").isNotNull())
    return evaluate("rule_simples_opt_in_after_2007", u, [],
                    F.col("dat_opcao_simples") < F.lit(SIMPLES_START))


def rule_mei_opt_in_after_2009(i: RuleInputs) -> DataFrame:
    u = i.regime.filter(F.col("dat_opcao_mei").isNotNull())
    return evaluate("rule_mei_opt_in_after_2009", u, [], F.col("dat_opcao_mei") < F.lit(MEI_START))


def rule_branch_not_after_head_office_end(i: RuleInputs) -> DataFrame:
    ho = i.head_office_summary().filter(
        (F.col("_n_ho") == 1) & F.col("_ho.situacao_codigo").isin(*ENDING_STATUSES)
        & F.col("_ho.dat_situacao").isNotNull()
    ).select("cnpj_raiz", F.col("_ho.situacao_codigo").alias("situacao_matriz"),
             F.col("_ho.dat_situacao").alias("_fim"))
    u = i.establishments.filter((F.col("matriz_filial_codigo") == BRANCH)
                                & F.col("dat_inicio_atividade").isNotNull()).join(ho, "cnpj_raiz")
    return evaluate("rule_branch_not_after_head_office_end", u, ["situacao_matriz"],
                    F.col("dat_inicio_atividade") > F.col("_fim"))


def rule_opt_in_after_start(i: RuleInputs) -> DataFrame:
    ho = i.head_office_summary().filter(
        (F.col("_n_ho") == 1) & F.col("_ho.dat_inicio_atividade").isNotNull()
    ).select("cnpj_raiz", F.col("_ho.dat_inicio_atividade").alias("_inicio"))
    pairs = _regime_pairs(i.regime).filter(F.col("opcao").isNotNull()).join(ho, "cnpj_raiz")
    return evaluate("rule_opt_in_after_start", pairs, ["regime"], F.col("opcao") < F.col("_inicio"))


def status_rules(i: RuleInputs) -> DataFrame:
    """The establishment rules broken down by status, evaluated in one aggregate.

    Eight rules share the universe (the month's establishments) and the
    breakdown (status), differing only in their filters and violations, so
    one scan with conditional counts replaces eight.  The result has the
    shape of the single-rule outputs, one rule per ``regra`` value.
    """
    roots = i.companies.select("cnpj_raiz").distinct().withColumn("_c", F.lit(True))
    e = (i.establishments
         .join(i.code_flag("cnaes", "cnae_principal").withColumnRenamed("_known", "_cnae_ok"),
               "cnae_principal", "left")
         .join(i.code_flag("municipios", "municipio_rfb_codigo").withColumnRenamed("_known", "_mun_ok"),
               "municipio_rfb_codigo", "left")
         .join(roots, "cnpj_raiz", "left"))
    active = F.coalesce(F.col("situacao_codigo") == ACTIVE, F.lit(False))
    r = F.coalesce(F.col("motivo_situacao_codigo"), F.lit("00"))
    everyone = F.lit(True)
    specs = {
        "rule_primary_activity_known": (everyone, F.col("_cnae_ok").isNull()),
        "rule_reason_matches_status": (everyone, (active & (r != "00")) | (~active & (r == "00"))),
        "rule_inactive_has_status_date": (~active, F.col("dat_situacao").isNull()),
        "rule_status_after_start": (F.col("dat_situacao").isNotNull() & F.col("dat_inicio_atividade").isNotNull(),
                                    F.col("dat_situacao") < F.col("dat_inicio_atividade")),
        "rule_special_status_dated": (everyone, F.col("situacao_especial").isNull()
                                      != F.col("dat_situacao_especial").isNull()),
        "rule_valid_check_digits": (everyone, ~company_id_valid(F.col("cnpj_completo"))),
        "rule_establishment_has_company": (everyone, F.col("_c").isNull()),
        "rule_town_known": (everyone, F.col("_mun_ok").isNull()),
    }
    aggs = []
    for k, (universe, violation) in enumerate(specs.values()):
        aggs += [F.count_if(universe).alias(f"a{k}"),
                 F.count_if(universe & F.coalesce(violation, F.lit(False))).alias(f"v{k}")]
    g = e.groupBy("situacao_codigo").agg(*aggs)
    rows = g.select("situacao_codigo", F.inline(F.array(*[
        F.struct(F.lit(name).alias("regra"), F.col(f"a{k}").alias("avaliados"), F.col(f"v{k}").alias("violacoes"))
        for k, name in enumerate(specs)])))
    return rows.filter(F.col("avaliados") > 0).select("regra", "situacao_codigo", "avaliados", "violacoes")


STATUS_RULES = ("rule_primary_activity_known", "rule_reason_matches_status", "rule_inactive_has_status_date",
                "rule_status_after_start", "rule_special_status_dated", "rule_valid_check_digits",
                "rule_establishment_has_company", "rule_town_known")


def rule_census_matches_registry(sector: DataFrame) -> DataFrame:
    u = sector.filter(F.col("unidades_locais_cempre") >= 3)
    return evaluate("rule_census_matches_registry", u, ["uf"], F.col("ativos_rfb_sem_mei") == 0)


# Declared breakdown columns of every rule, in output order.
RULE_BREAKDOWNS = {
    "rule_primary_activity_known": ["situacao_codigo"],
    "rule_secondary_activity_known": ["situacao_codigo"],
    "rule_secondary_not_primary": ["situacao_codigo"],
    "rule_secondary_no_repeat": ["situacao_codigo"],
    "rule_mei_single_establishment": ["faixa"],
    "rule_mei_in_simples": [],
    "rule_mei_micro_size": ["porte_codigo"],
    "rule_mei_individual_form": ["natureza_juridica_codigo"],
    "rule_simples_exclusion_after_opt_in": ["regime"],
    "rule_reason_matches_status": ["situacao_codigo"],
    "rule_inactive_has_status_date": ["situacao_codigo"],
    "rule_status_after_start": ["situacao_codigo"],
    "rule_no_future_dates": ["campo"],
    "rule_closed_head_office_branches": ["situacao_codigo"],
    "rule_special_status_dated": ["situacao_codigo"],
    "rule_one_head_office": ["matrizes"],
    "rule_valid_check_digits": ["situacao_codigo"],
    "rule_establishment_has_company": ["situacao_codigo"],
    "rule_town_known": ["situacao_codigo"],
    "rule_public_body_form": ["grupo_natureza", "natureza_juridica_codigo"],
    "rule_capital_non_negative": ["porte_codigo"],
    "rule_tax_regime_grain": [],
    "rule_mart_grain": ["tabela"],
    "rule_source_grain": ["tabela"],
    "rule_simples_opt_in_after_2007": [],
    "rule_mei_opt_in_after_2009": [],
    "rule_branch_not_after_head_office_end": ["situacao_matriz"],
    "rule_opt_in_after_start": ["regime"],
    "rule_mei_not_partnership": ["natureza_juridica_codigo"],
    "rule_census_matches_registry": ["uf"],
}


class RuleOutputError(ValueError):
    """A rule output is malformed: unknown breakdown, negative counts or more
    violations than evaluated rows."""


def long_form(name: str, out: DataFrame) -> DataFrame:
    """A rule output as (regra, recorte, avaliados, violacoes), refusing unknown breakdowns."""
    declared = RULE_BREAKDOWNS.get(name)
    breakdown = [c for c in out.columns if c not in ("regra", "avaliados", "violacoes")]
    if declared is None or breakdown != declared:
        raise RuleOutputError(f"{name}: breakdown {breakdown} is not the declared {declared}")
    parts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("NULL"))) for c in breakdown]
    recorte = F.concat_ws("|", *parts) if parts else F.lit("")
    return out.select(F.lit(name).alias("regra"), recorte.alias("recorte"),
                      F.col("avaliados").cast("long").alias("avaliados"),
                      F.col("violacoes").cast("long").alias("violacoes"))


def validate(long: DataFrame) -> DataFrame:
    """Rows that make a rule output malformed (empty when all are well formed)."""
    return long.filter((F.col("violacoes") > F.col("avaliados")) | (F.col("avaliados") < 0)
                       | (F.col("violacoes") < 0))


def rules_summary(long: DataFrame) -> DataFrame:
    """Totals and percentage of violations per rule."""
    g = long.groupBy("regra").agg(F.sum("avaliados").cast("long").alias("avaliados"),
                                  F.sum("violacoes").cast("long").alias("violacoes"))
    return g.withColumn("pct_violacoes", F.when(
        F.col("avaliados") != 0, F.round(100 * F.col("violacoes") / F.col("avaliados"), 2)))


def top_breakdowns(long: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` breakdowns with most violations per rule (a top-k report)."""
    from pyspark.sql import Window

    w = Window.partitionBy("regra").orderBy(F.col("violacoes").desc(), F.col("recorte").asc())
    return long.withColumn("posto", F.row_number().over(w)).filter(F.col("posto") <= n)

"""Published jobs: one function per table or report, ``(spark, root) -> DataFrame``.

Each job builds the run's model over the tables under ``root`` (default
parameters: the latest month and the default case) and returns the result as a
lazy DataFrame with its published columns.  Pass ``params`` to choose another
month, as-of date or case.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.operators import (analyses, conform, history, metrics, profile, quality, rules, screening, slices, staging, star,
                               urban_network)
from regmart.params import RunParams
from regmart.plans.model import RegistryModel
from regmart.functions.plan import broadcast_small
from regmart.session import work_dir
from regmart.sources.published import PublishedTables


def model(spark: SparkSession, root: str | RegistryModel, params: RunParams | None = None) -> RegistryModel:
    """The model of the tables under ``root``, or the given one, whose tables several jobs share."""
    return root if isinstance(root, RegistryModel) else RegistryModel(spark, root, params)


# ---------------------------------------------------------------- snapshot and staging

def snapshot_as_of(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """The snapshot month, its deterministic as-of date and its row count."""
    m = model(spark, root, params)
    rows = next((c.rows for c in m.catalog if c.month == m.month), 0)
    return spark.createDataFrame([(m.month, m.as_of, rows)],
                                 "mes_referencia string, data_referencia date, linhas long")


CLEAN_EST_COLUMNS = [
    "cnpj_raiz", "cnpj_ordem", "cnpj_dv", "cnpj_completo", "matriz_filial_codigo", "nome_fantasia",
    "situacao_codigo", "dat_situacao", "motivo_situacao_codigo", "cidade_exterior", "pais_codigo",
    "dat_inicio_atividade", "cnae_principal", "cnaes_secundarios", "cnaes_secundarios_lista",
    "tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "cep", "uf",
    "municipio_rfb_codigo", "situacao_especial", "dat_situacao_especial", "mes_referencia",
    "data_referencia",
]


def clean_establishments(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).clean_establishments.select(*CLEAN_EST_COLUMNS)


COMPANY_COLUMNS = ["cnpj_raiz", "razao_social", "natureza_juridica_codigo", "qualificacao_codigo",
                   "capital_social", "porte_codigo", "ente_federativo", "mes_referencia"]


def company_staging(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).company_staging.select(*COMPANY_COLUMNS)


def clean_tax_regime(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).tax_regime.drop("mes_referencia")


def clean_code_lists(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).code_lists


def mask_personal_ids(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Names of the month's companies and establishments with 11-digit runs masked."""
    from regmart.functions.text import mask_personal_ids as mask

    m = model(spark, root, params)
    comp = m.raw_month("registry_companies").filter(F.col("razao_social").isNotNull()).select(
        F.lit("registry_companies").alias("origem"), F.col("cnpj_raiz").alias("cnpj"),
        mask(F.col("razao_social")).alias("nome"))
    est = m.raw_month("registry_establishments").filter(F.col("nome_fantasia").isNotNull()).select(
        F.lit("registry_establishments").alias("origem"),
        F.concat("cnpj_raiz", "cnpj_ordem", "cnpj_dv").alias("cnpj"),
        mask(F.col("nome_fantasia")).alias("nome"))
    return comp.unionByName(est)


def employment_pivot(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).employment


def income_pivot(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).income


def shopping_destinations(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).shopping_destinations


def metro_region_pick(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """One metropolitan region per town."""
    return urban_network.metro_region_pick(model(spark, root, params).raw("metro_regions"))


def urban_hierarchy_cleaning(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Hierarchy level, arrangement and centre of influence per town."""
    return urban_network.clean_urban_hierarchy(model(spark, root, params).raw("urban_hierarchy"))


def town_urban_network(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Every town's place in the urban network."""
    m = model(spark, root, params)
    return urban_network.town_urban_network(*map(m.raw, ("town_lookup", "urban_hierarchy", "town_attraction", "metro_regions")))


# ---------------------------------------------------------------- conform and star

def enrich_establishments(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).enriched.select(*conform.ENRICHED_COLUMNS)


def flat_establishments(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).flat


def establishment_aggregates(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).aggregates


def establishment_fact(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).fact


def town_dimension(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).dim_town


def town_profile(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).town_profile


def activity_dimension(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).dim_activity


def legal_form_dimension(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).dim_legal_form


def calendar_dimension(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).dim_calendar


def secondary_activity_bridge(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).bridge_secondary


def neighbour_bridge(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).bridge_neighbours


def shopping_flow_bridge(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).bridge_shopping


def monthly_summary(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """The monthly history over every month held, each with its own as-of date."""
    return model(spark, root, params).monthly_summary_all


def establishment_history(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """When each establishment's status, town or activity changed; written as a table and read back."""
    m = model(spark, root, params)
    path = work_dir(spark, f"establishment-history-{uuid.uuid4().hex}")
    history.establishment_history(staging.clean_establishments(m.raw("registry_establishments")),
                                  [c.month for c in m.catalog]).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- marts

def competition_density(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).density


def market_area(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).market_area


def market_dynamics(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).dynamics


def cohort_survival(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).survival


def nearby_suppliers(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).suppliers


def sector_employment(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return model(spark, root, params).sector_employment


# ---------------------------------------------------------------- case and scenarios

def case_competitors(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    p = m.params
    return analyses.case_competitors(m.flat, p.case_activity, p.case_town, p.case_state)


def case_age_by_size(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    p = m.params
    return analyses.case_age_by_size(m.aggregates, p.case_activity, p.case_town, p.case_state)


def case_supplier_funnel(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    p = m.params
    regions = analyses.case_regions(m.towns, p.case_town, p.case_state)
    return analyses.case_supplier_funnel(m.aggregates, m.flat, regions, p.case_town, p.case_state,
                                         list(p.supplier_activities))


def case_secondary_suppliers(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    return analyses.case_secondary_suppliers(m.flat, m.params.case_state, list(m.params.supplier_activities))


def case_survival(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    return analyses.case_survival(m.survival, m.params.case_activity, m.params.case_state)


def case_town_hub_state(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    p = m.params
    return analyses.case_town_hub_state(m.dim_town, m.town_profile, m.density, m.sector_employment,
                                        p.case_activity, p.case_town, p.case_state)


def underserved_markets(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    return analyses.underserved_markets(m.dim_town, m.town_profile, m.density, m.params.case_activity)


def demand_leakage(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    return analyses.demand_leakage(m.shopping_destinations, m.town_profile, m.dim_town, m.density,
                                   m.params.case_activity)


def sector_size(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    return analyses.sector_size(m.sector_employment, m.params.case_activity[:5])


def location_screening(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Every town's figures for opening a business of the case activity."""
    m = model(spark, root, params)
    p = m.params
    return screening.location_screening(m.fact_wide, m.dim_town, m.bridge_neighbours, m.survival, m.town_profile,
                                        p.case_activity, p.supplier_activities, p.radius_km)


def activity_screening(spark: SparkSession, root: str, params: RunParams | None = None, town: int | None = None) -> DataFrame:
    """Every activity's figures for opening a business in a town, by default that of the case."""
    m = model(spark, root, params)
    if town is None:
        named = (F.upper("nome_municipio") == m.params.case_town.upper()) & (F.col("sigla_uf") == m.params.case_state)
        town = m.dim_town.where(named & (F.col("sk_municipio") != star.UNKNOWN)).agg(F.min("sk_municipio")).first()[0]
    return screening.activity_screening(m.fact, m.dim_activity, m.dim_town, m.bridge_neighbours, m.survival, m.town_profile,
                                        urban_network.clean_urban_hierarchy(m.raw("urban_hierarchy")), town)


def shopping_catchment(spark: SparkSession, root: str, params: RunParams | None = None, theme: str = "moveis_eletro") -> DataFrame:
    """Who shops in each town, beside its own residents and the case activity's competitors."""
    m = model(spark, root, params)
    return screening.shopping_catchment(m.shopping_destinations, m.dim_town, m.town_profile, m.fact, m.params.case_activity, theme)


def companion_activities(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Secondary activities registered beside each primary one, to choose those of a new company."""
    m = model(spark, root, params)
    return screening.companion_activities(m.fact_wide, m.dim_activity)


def status_transitions(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """What became of each month's establishments by the next month, per state and activity."""
    m = model(spark, root, params)
    states = m.town_codes.join(m.towns.select(F.col("id_municipio").alias("id_municipio_ibge"), F.col("sigla_uf").alias("uf")),
                               "id_municipio_ibge").select("codigo_rfb", "uf")
    return history.status_transitions(staging.clean_establishments(m.raw("registry_establishments")), states, [c.month for c in m.catalog])


def economic_profile(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return profile.economic_profile(model(spark, root, params).town_profile)


def urban_hierarchy_penetration(spark: SparkSession, root: str, params: RunParams | None = None
                                ) -> DataFrame:
    """Per level of the urban hierarchy: reach of the case activity."""
    m = model(spark, root, params)
    levels = urban_network.clean_urban_hierarchy(m.raw("urban_hierarchy")).select(
        F.col("id_municipio").cast("int").alias("sk_municipio"), F.col("codigo_hierarquia").alias("nivel"))
    return analyses.urban_hierarchy_penetration(levels, m.fact, m.dim_town, m.params.case_activity)


def activity_search(spark: SparkSession, root: str, params: RunParams | None = None,
                    query: str = "comercio") -> DataFrame:
    """Activities by a word of their description, with how many establishments use each."""
    m = model(spark, root, params)
    return analyses.search_activities(m.dim_activity, m.fact, query)


def search_dimension(spark: SparkSession, root: str, params: RunParams | None = None,
                     query: str | None = None) -> DataFrame:
    m = model(spark, root, params)
    return analyses.search_towns(m.dim_town, m.fact, query or m.params.case_town)


# ---------------------------------------------------------------- metrics

def snapshot_metrics(spark: SparkSession, root: str, params: RunParams | None = None,
                     grain: str = "quarter") -> DataFrame:
    m = model(spark, root, params)
    return metrics.snapshot_metrics(m.monthly_summary_all, m.dim_town, grain)


def ratio_metrics(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return metrics.ratio_metrics(snapshot_metrics(spark, root, params))


def month_over_month(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    monthly = metrics.snapshot_metrics(m.monthly_summary_all, m.dim_town, "month")
    return metrics.month_over_month(monthly)


def flow_metrics(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    return metrics.flow_metrics(m.fact_wide, m.dim_town)


def survival_metrics(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return metrics.survival_metrics(model(spark, root, params).survival)


def employment_metrics(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return metrics.employment_metrics(model(spark, root, params).sector_employment)


def per_capita_rollup(spark: SparkSession, root: str, params: RunParams | None = None,
                      activity: str | None = None) -> DataFrame:
    m = model(spark, root, params)
    return metrics.per_capita_rollup(m.fact, m.dim_town, activity)


# ---------------------------------------------------------------- rules

def rule_inputs(m: RegistryModel) -> rules.RuleInputs:
    return rules.RuleInputs(m.establishments, m.company_staging, m.tax_regime, m.code_lists, m.as_of)


def _rule(fn):
    def job(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
        return fn(rule_inputs(model(spark, root, params)))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


rule_primary_activity_known = _rule(rules.rule_primary_activity_known)
rule_secondary_activity_known = _rule(rules.rule_secondary_activity_known)
rule_secondary_not_primary = _rule(rules.rule_secondary_not_primary)
rule_secondary_no_repeat = _rule(rules.rule_secondary_no_repeat)
rule_mei_single_establishment = _rule(rules.rule_mei_single_establishment)
rule_mei_in_simples = _rule(rules.rule_mei_in_simples)
rule_mei_micro_size = _rule(rules.rule_mei_micro_size)
rule_mei_individual_form = _rule(rules.rule_mei_individual_form)
rule_mei_not_partnership = _rule(rules.rule_mei_not_partnership)
rule_simples_exclusion_after_opt_in = _rule(rules.rule_simples_exclusion_after_opt_in)
rule_reason_matches_status = _rule(rules.rule_reason_matches_status)
rule_inactive_has_status_date = _rule(rules.rule_inactive_has_status_date)
rule_status_after_start = _rule(rules.rule_status_after_start)
rule_no_future_dates = _rule(rules.rule_no_future_dates)
rule_closed_head_office_branches = _rule(rules.rule_closed_head_office_branches)
rule_special_status_dated = _rule(rules.rule_special_status_dated)
rule_one_head_office = _rule(rules.rule_one_head_office)
rule_valid_check_digits = _rule(rules.rule_valid_check_digits)
rule_establishment_has_company = _rule(rules.rule_establishment_has_company)
rule_town_known = _rule(rules.rule_town_known)
rule_public_body_form = _rule(rules.rule_public_body_form)
rule_capital_non_negative = _rule(rules.rule_capital_non_negative)
rule_tax_regime_grain = _rule(rules.rule_tax_regime_grain)
rule_simples_opt_in_after_2007 = _rule(rules.rule_simples_opt_in_after_2007)
rule_mei_opt_in_after_2009 = _rule(rules.rule_mei_opt_in_after_2009)
rule_branch_not_after_head_office_end = _rule(rules.rule_branch_not_after_head_office_end)
rule_opt_in_after_start = _rule(rules.rule_opt_in_after_start)


def rule_census_matches_registry(spark: SparkSession, root: str, params: RunParams | None = None
                                 ) -> DataFrame:
    return rules.rule_census_matches_registry(model(spark, root, params).sector_employment)


def rule_mart_grain(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return mart_grain(model(spark, root, params))


def mart_grain(m: RegistryModel) -> DataFrame:
    return rules.surplus("rule_mart_grain", [
        ("establishment_aggregates", m.aggregates, [F.col(c) for c in conform.AGGREGATE_KEYS]),
        ("market_dynamics", m.dynamics, [F.col(c) for c in ("ano", "sk_cnae", "sk_municipio")]),
        ("cohort_survival", m.survival, [F.col(c) for c in ("ano_coorte", "sk_cnae", "sk_porte", "uf")]),
    ])


def rule_source_grain(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    return source_grain(model(spark, root, params))


def source_grain(m: RegistryModel) -> DataFrame:
    from regmart.functions.text import pad

    est = m.raw_month("registry_establishments")
    return rules.surplus("rule_source_grain", [
        ("registry_establishments", est,
         [F.concat(pad("cnpj_raiz", 8), pad("cnpj_ordem", 4), pad("cnpj_dv", 2))]),
        ("registry_companies", m.raw_month("registry_companies"), [pad("cnpj_raiz", 8)]),
        ("registry_code_lists", m.code_lists, [F.col("entidade"), F.col("codigo")]),
        ("town_lookup", m.raw("town_lookup"), [F.col("id_municipio")]),
        ("activity_hierarchy", m.raw("activity_hierarchy"), [pad("subclasse", 7)]),
        ("town_population", m.raw("town_population"), [F.col("ano"), F.col("id_municipio")]),
        ("town_census", m.raw("town_census"), [F.col("id_municipio")]),
    ])


RULE_JOBS = {
    "rule_primary_activity_known": rule_primary_activity_known,
    "rule_secondary_activity_known": rule_secondary_activity_known,
    "rule_secondary_not_primary": rule_secondary_not_primary,
    "rule_secondary_no_repeat": rule_secondary_no_repeat,
    "rule_mei_single_establishment": rule_mei_single_establishment,
    "rule_mei_in_simples": rule_mei_in_simples,
    "rule_mei_micro_size": rule_mei_micro_size,
    "rule_mei_individual_form": rule_mei_individual_form,
    "rule_simples_exclusion_after_opt_in": rule_simples_exclusion_after_opt_in,
    "rule_reason_matches_status": rule_reason_matches_status,
    "rule_inactive_has_status_date": rule_inactive_has_status_date,
    "rule_status_after_start": rule_status_after_start,
    "rule_no_future_dates": rule_no_future_dates,
    "rule_closed_head_office_branches": rule_closed_head_office_branches,
    "rule_special_status_dated": rule_special_status_dated,
    "rule_one_head_office": rule_one_head_office,
    "rule_valid_check_digits": rule_valid_check_digits,
    "rule_establishment_has_company": rule_establishment_has_company,
    "rule_town_known": rule_town_known,
    "rule_public_body_form": rule_public_body_form,
    "rule_capital_non_negative": rule_capital_non_negative,
    "rule_tax_regime_grain": rule_tax_regime_grain,
    "rule_mart_grain": rule_mart_grain,
    "rule_source_grain": rule_source_grain,
    "rule_simples_opt_in_after_2007": rule_simples_opt_in_after_2007,
    "rule_mei_opt_in_after_2009": rule_mei_opt_in_after_2009,
    "rule_branch_not_after_head_office_end": rule_branch_not_after_head_office_end,
    "rule_opt_in_after_start": rule_opt_in_after_start,
    "rule_mei_not_partnership": rule_mei_not_partnership,
    "rule_census_matches_registry": rule_census_matches_registry,
}


def rule_outputs(spark: SparkSession, root: str, params: RunParams | None = None) -> dict[str, DataFrame]:
    """All thirty rule outputs over one shared model.

    The staged month (establishments, companies, regime rows) and the wide
    fact feed most rules; they are checkpointed once into the shared
    checkpoint folder so each rule is a scan and an aggregate of a written
    table rather than a re-derivation from the raw extracts.
    """
    m = model(spark, root, params)
    m.write_once("establishments", "company_staging", "tax_regime", "fact_wide")
    inputs = rule_inputs(m)
    by_status = rules.status_rules(inputs)
    out = {}
    for name in RULE_JOBS:
        fn = getattr(rules, name, None)
        if name in rules.STATUS_RULES:
            out[name] = by_status.filter(F.col("regra") == name)
        elif name == "rule_census_matches_registry":
            out[name] = rules.rule_census_matches_registry(m.sector_employment)
        elif name == "rule_mart_grain":
            out[name] = mart_grain(m)
        elif name == "rule_source_grain":
            out[name] = source_grain(m)
        else:
            out[name] = fn(inputs)
    return out


def rules_long(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """All rule outputs in long form, checkpointed: a few rows per rule.

    The checkpoint (in the shared checkpoint folder) cuts the thirty-branch
    lineage, so validation, the privacy scan and the summary read the small
    result instead of recomputing every rule.
    """
    from regmart.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    outs = rule_outputs(spark, root, params)
    long = None
    for name, df in outs.items():
        part = rules.long_form(name, df)
        long = part if long is None else long.unionByName(part)
    return long.checkpoint(eager=True)


def written_rules_report(spark: SparkSession, root: str, out_dir: str, params: RunParams | None = None) -> PublishedTables:
    """Publish the rules' summary and their top 20 breakdowns together, by month.

    Malformed outputs or breakdowns that look like ids are refused, and nothing is published.
    """
    long = rules_long(spark, root, params)
    if rules.validate(long).limit(1).count():
        raise rules.RuleOutputError("a rule output has negative counts or more violations than rows")
    values = long.select(F.explode(F.split("recorte", r"\|")).alias("_p")).select(
        F.regexp_extract("_p", "^[^=]*=(.*)$", 1).alias("_v"))
    if values.filter(quality.id_like(F.col("_v"))).limit(1).count():
        raise rules.RuleOutputError("a rule breakdown holds id-like values; report refused")
    published, month = PublishedTables(spark, out_dir), model(spark, root, params).month
    published.stage("rules_summary", rules.rules_summary(long), month)
    published.stage("rules_top_breakdowns", rules.top_breakdowns(long, 20), month)
    published.publish()
    return published


def rules_report(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Summary of the thirty rules, from a report written to a fresh folder."""
    return written_rules_report(spark, root, work_dir(spark, f"rules-{uuid.uuid4().hex}"), params).read("rules_summary")


def rules_top_breakdowns(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """The 20 breakdowns with most violations per rule, from a report written to a fresh folder."""
    return written_rules_report(spark, root, work_dir(spark, f"rules-{uuid.uuid4().hex}"), params).read("rules_top_breakdowns")


# ---------------------------------------------------------------- golden profiles

def registry_totals(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Establishments, head offices, distinct roots and companies at three layers.

    Each layer is a one-row aggregate emitted as (layer, measure, value)
    rows; a grouped pivot lines them up, so no aggregates are joined.
    """
    m = model(spark, root, params)

    def measures(df: DataFrame, layer: str, items: list) -> DataFrame:
        a = df.agg(*[v.cast("long").alias(k) for k, v in items])
        return a.select(F.inline(F.array(*[
            F.struct(F.lit(layer).alias("camada"), F.lit(k).alias("k"), F.col(k).alias("v"))
            for k, _ in items])))

    n = F.count(F.lit(1))
    parts = [
        measures(m.raw_month("registry_establishments"), "raw", [
            ("estabelecimentos", n), ("matrizes", F.count_if(F.col("ind_matriz_filial") == "1")),
            ("raizes_distintas", F.count_distinct("cnpj_raiz"))]),
        measures(m.raw_month("registry_companies"), "raw", [("empresas", n)]),
        measures(m.clean_establishments, "staging", [
            ("estabelecimentos", n), ("matrizes", F.count_if(F.col("matriz_filial_codigo") == 1)),
            ("raizes_distintas", F.count_distinct("cnpj_raiz"))]),
        measures(m.company_staging, "staging", [("empresas", n)]),
        measures(m.fact, "fato", [
            ("estabelecimentos", n), ("matrizes", F.count_if("eh_matriz")),
            ("raizes_distintas", F.count_distinct(F.substring("cnpj_completo", 1, 8)))]),
        measures(m.company_staging, "fato", [("empresas", n)]),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    cols = ["estabelecimentos", "matrizes", "raizes_distintas", "empresas"]
    return u.groupBy("camada").agg(*[F.max(F.when(F.col("k") == c, F.col("v"))).alias(c) for c in cols])


def counts_by_dimension(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Counts of the month's fact by six dimensions in one aggregate.

    Each fact row emits one (dimension, value) pair per dimension; the pairs
    are counted together, so the fact is read and shuffled once.
    """
    m = model(spark, root, params)
    secao = broadcast_small(star_one(m.dim_activity, "sk_cnae", "codigo_secao"))
    regiao = broadcast_small(m.dim_town.select("sk_municipio", "nome_regiao"))
    f = m.fact.join(secao, "sk_cnae", "left").join(regiao, "sk_municipio", "left")

    def v(col, unknown) -> F.Column:
        return F.when(unknown, F.lit("-1")).otherwise(col.cast("string"))

    pairs = F.array(
        F.struct(F.lit("secao").alias("dimensao"), v(F.col("codigo_secao"), F.col("sk_cnae") == -1).alias("valor")),
        F.struct(F.lit("regiao").alias("dimensao"), v(F.col("nome_regiao"), F.col("sk_municipio") == -1).alias("valor")),
        F.struct(F.lit("natureza").alias("dimensao"),
                 v(F.format_string("%04d", F.col("sk_natureza_juridica")), F.col("sk_natureza_juridica") == -1)
                 .alias("valor")),
        F.struct(F.lit("situacao").alias("dimensao"), F.col("sk_situacao_cadastral").cast("string").alias("valor")),
        F.struct(F.lit("matriz").alias("dimensao"),
                 F.when(F.col("eh_matriz"), "1").otherwise("2").alias("valor")),
        F.struct(F.lit("porte").alias("dimensao"), F.col("sk_porte").cast("string").alias("valor")),
    )
    return f.select("eh_ativa", "idade_anos", F.inline(pairs)).groupBy("dimensao", "valor").agg(
        F.count(F.lit(1)).alias("estabelecimentos"), F.count_if("eh_ativa").alias("ativos"),
        F.avg("idade_anos").alias("idade_media"))


def star_one(dim: DataFrame, key: str, col: str) -> DataFrame:
    return dim.groupBy(key).agg(F.min(col).alias(col))


def capital_by_state(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    rows = metrics.with_state(m.fact.filter(F.col("eh_matriz")), m.dim_town)
    g = rows.groupBy("uf").agg(
        F.count(F.lit(1)).alias("matrizes"), F.count("capital_social").alias("com_capital"),
        F.sum("capital_social").cast("decimal(18,2)").alias("capital_total"))
    return g.withColumn("capital_medio", F.when(F.col("com_capital") > 0, F.round(
        F.col("capital_total") / F.col("com_capital"), 2)).cast("decimal(18,2)"))


def tax_regime_mix(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    act = metrics.with_state(m.fact.filter(F.col("eh_ativa")), m.dim_town)
    a = act.groupBy("uf", F.col("sk_porte").cast("string").alias("porte")).agg(
        F.count(F.lit(1)).alias("ativos"), F.count_if("opcao_mei").alias("ativos_mei"),
        F.count_if("opcao_simples").alias("ativos_simples"))
    a = a.select(F.lit("uf_porte").alias("tipo"), "uf", "porte", F.lit(None).cast("int").alias("ano"),
                 "ativos", "ativos_mei", "ativos_simples",
                 *[F.lit(None).cast("long").alias(c) for c in
                   ("opcoes_simples", "exclusoes_simples", "opcoes_mei", "exclusoes_mei")])
    cols = {"opcoes_simples": "dat_opcao_simples", "exclusoes_simples": "dat_exclusao_simples",
            "opcoes_mei": "dat_opcao_mei", "exclusoes_mei": "dat_exclusao_mei"}
    ev = m.tax_regime.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), F.year(c).alias("ano")) for k, c in cols.items()])))
    ev = ev.filter(F.col("ano").isNotNull()).groupBy("ano").agg(
        *[F.count_if(F.col("k") == k).alias(k) for k in cols])
    b = ev.select(F.lit("eventos").alias("tipo"), F.lit(None).cast("string").alias("uf"),
                  F.lit(None).cast("string").alias("porte"), F.col("ano").cast("int"),
                  *[F.lit(None).cast("long").alias(c) for c in ("ativos", "ativos_mei", "ativos_simples")],
                  *cols)
    return a.unionByName(b)


def activity_reach(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Active establishments with each activity as primary, as secondary, or either.

    The fact has one row per establishment, so each of its activities is counted once there.
    """
    secondary = F.coalesce("cnaes_secundarios_lista", F.array().cast("array<string>"))
    codes = F.array_distinct(F.concat(F.array("cnae_principal"), secondary))
    per = model(spark, root, params).fact_wide.where("eh_ativa").select(
        F.explode(codes).alias("cnae"), "cnae_principal", secondary.alias("outros")).where("cnae is not null")
    return per.groupBy("cnae").agg(F.count_if(F.col("cnae") == F.col("cnae_principal")).alias("como_principal"),
                                   F.count_if(F.array_contains("outros", F.col("cnae"))).alias("como_secundaria"),
                                   F.count(F.lit(1)).alias("em_qualquer"))


def active_series(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Monthly stock with the change from the previous month held.

    The window orders the per-month totals: one row per month, so a single
    ordered partition is bounded by the number of months.
    """
    from pyspark.sql import Window

    s = model(spark, root, params).monthly_summary_all
    g = s.groupBy("mes_referencia").agg(F.sum("qtd_estabelecimentos").cast("long").alias("estabelecimentos"),
                                        F.sum("qtd_ativos").cast("long").alias("ativos"))
    w = Window.orderBy("mes_referencia")
    return g.withColumn("variacao", F.col("ativos") - F.lag("ativos").over(w))


def event_breakdowns(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    e = model(spark, root, params).establishments
    rows = e.filter(~F.coalesce(F.col("situacao_codigo") == 2, F.lit(False)))
    return rows.groupBy(F.year("dat_situacao").alias("ano"), "situacao_codigo", "motivo_situacao_codigo").agg(
        F.count(F.lit(1)).alias("estabelecimentos"))


def branch_distribution(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    per_root = m.establishments.groupBy("cnpj_raiz").agg(
        F.count_if(F.col("matriz_filial_codigo") == 1).alias("matrizes"),
        F.count_if(F.col("matriz_filial_codigo") == 2).alias("filiais"))
    a = per_root.groupBy("matrizes", "filiais").agg(F.count(F.lit(1)).alias("raizes")).select(
        F.lit("estrutura").alias("tipo"), F.col("matrizes").cast("long"), F.col("filiais").cast("long"), "raizes")
    mei = m.enriched.groupBy("cnpj_raiz").agg(
        F.bool_or("opcao_mei").alias("_mei"),
        F.count_if(~F.coalesce(F.col("situacao_codigo") == 8, F.lit(False))).alias("_open"))
    b = mei.filter("_mei").groupBy(F.col("_open").cast("long").alias("matrizes")).agg(
        F.count(F.lit(1)).alias("raizes")).select(
        F.lit("mei").alias("tipo"), "matrizes", F.lit(None).cast("long").alias("filiais"), "raizes")
    return a.unionByName(b)


def weighted_rollups(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    towns = m.dim_town.select("id_municipio_ibge", F.col("sigla_uf").alias("uf"))
    prof = towns.join(m.town_profile, "id_municipio_ibge", "left")
    both = F.col("renda_per_capita_media_2022").isNotNull() & F.col("moradores_renda_2022").isNotNull()
    inc = prof.groupBy("uf").agg(
        F.sum(F.when(both, F.col("renda_per_capita_media_2022").cast("double")
                     * F.col("moradores_renda_2022"))).alias("_n"),
        F.sum(F.when(both, F.col("moradores_renda_2022"))).alias("_d"))
    inc = inc.select("uf", F.when(F.col("_d") > 0, F.col("_n") / F.col("_d")).alias("renda_media_ponderada"))
    year = m.census_year
    emp = (m.employment.filter((F.col("classe_cnae") != "TOTAL") & (F.col("ano") == F.lit(year)))
           .join(broadcast_small(towns.withColumnRenamed("id_municipio_ibge", "id_municipio")), "id_municipio")
           .groupBy("uf").agg(
               F.sum(F.when(~F.col("tem_sigilo"), F.col("salarios_mil_reais"))).cast("decimal(18,3)")
               .alias("salarios_mil_reais"),
               F.sum(F.when(~F.col("tem_sigilo"), F.col("pessoal_ocupado"))).cast("long").alias("pessoal_ocupado"),
               F.count_if("tem_sigilo").alias("celulas_sigilo")))
    return inc.join(emp, "uf", "left").select(
        "uf", "renda_media_ponderada", "salarios_mil_reais", "pessoal_ocupado",
        F.coalesce("celulas_sigilo", F.lit(0)).cast("long").alias("celulas_sigilo"))


def edge_lookups(spark: SparkSession, root: str, params: RunParams | None = None,
                 town_id: str | None = None) -> DataFrame:
    m = model(spark, root, params)
    if town_id is None:
        r = m.dim_town.filter((F.upper("nome_municipio") == F.upper(F.lit(m.params.case_town)))
                              & (F.col("sigla_uf") == m.params.case_state)).agg(F.min("sk_municipio")).collect()
        town_id = str(r[0][0]) if r and r[0][0] is not None else "-1"
    x = int(town_id)
    names = broadcast_small(m.dim_town.select(F.col("sk_municipio").alias("_d"), F.col("nome_municipio").alias("nome")))
    act = m.fact.filter(F.col("eh_ativa")).groupBy(F.col("sk_municipio").alias("_d")).agg(
        F.count(F.lit(1)).alias("_a"))
    nb = (m.bridge_neighbours.filter(F.col("sk_municipio") == x)
          .select(F.col("sk_municipio_vizinho").alias("_d"))
          .join(names, "_d", "left").join(act, "_d", "left")
          .select(F.lit("vizinho").alias("tipo"), F.col("_d").cast("string").alias("destino"), "nome",
                  F.lit(None).cast("string").alias("tema"),
                  F.coalesce("_a", F.lit(0)).cast("long").alias("ativos"),
                  F.lit(None).cast("double").alias("pct"), F.lit(None).cast("long").alias("posto")))
    sh = (m.bridge_shopping.filter(F.col("sk_municipio_origem") == x)
          .select(F.col("sk_municipio_destino").alias("_d"), "tema", "pct", "posto")
          .join(names, "_d", "left")
          .select(F.lit("compras").alias("tipo"), F.col("_d").cast("string").alias("destino"),
                  F.when(F.col("_d") != -1, F.col("nome")).alias("nome"), "tema",
                  F.lit(None).cast("long").alias("ativos"), "pct", "posto"))
    return nb.unionByName(sh)


def unknown_member_profile(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    d = F.lit(m.as_of).cast("date")
    f = m.fact_wide

    def c(cond):
        return F.count_if(cond)

    return f.agg(
        F.count(F.lit(1)).alias("total"),
        c(F.col("sk_municipio") == -1).alias("sem_municipio"),
        c(F.col("sk_cnae") == -1).alias("sem_cnae"),
        c(F.col("sk_natureza_juridica") == -1).alias("sem_natureza"),
        c(F.col("sk_porte") == -1).alias("sem_porte"),
        c(F.col("sk_situacao_cadastral") == -1).alias("sem_situacao"),
        c(F.col("sk_data_inicio_atividade") == -1).alias("inicio_nulo"),
        c(F.col("sk_data_inicio_atividade") == -2).alias("inicio_antigo"),
        c(F.col("sk_data_situacao") == -1).alias("situacao_data_nula"),
        c(F.col("sk_data_situacao") == -2).alias("situacao_data_antiga"),
        c(F.col("dat_inicio_atividade") > d).alias("inicio_futuro"),
        c(F.col("dat_situacao") > d).alias("situacao_futura"),
    )


def raw_value_profile(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    from regmart.functions.text import clean

    m = model(spark, root, params)

    def freq(df: DataFrame, campo: str, valor) -> DataFrame:
        return df.groupBy(valor.alias("valor")).agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(campo).alias("campo"), "valor", "linhas")

    est = m.raw_month("registry_establishments")
    comp = m.raw_month("registry_companies")
    reg = m.raw_month("registry_tax_regime")
    cap = F.col("capital_soc")
    fmt = (F.when(cap.isNull() | (cap == ""), "nulo").when(cap.rlike(r"^-?[0-9]+,[0-9]{2}$"), "virgula")
           .otherwise("outro"))
    parts = F.split(F.col("cnaes_secundarios"), ",")
    n_sec = F.when(F.col("cnaes_secundarios").isNull(), F.lit(0)).otherwise(
        F.size(F.filter(parts, lambda x: clean(x).isNotNull())))
    return (freq(est, "situacao", F.col("situacao"))
            .unionByName(freq(est, "ind_matriz_filial", F.col("ind_matriz_filial")))
            .unionByName(freq(comp, "porte", F.col("porte")))
            .unionByName(freq(reg, "opcao_simples", F.col("opcao_simples")))
            .unionByName(freq(reg, "opcao_mei", F.col("opcao_mei")))
            .unionByName(freq(comp, "formato_capital", fmt))
            .unionByName(freq(est, "qtd_secundarios", n_sec.cast("string"))))


def snapshot_inventory(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    from regmart.functions.text import pad

    est = model(spark, root, params).raw("registry_establishments")
    g = est.groupBy(F.col("_mes_referencia").alias("mes_referencia")).agg(
        F.max("_data_referencia").alias("data_extrato"), F.count(F.lit(1)).alias("linhas"),
        F.count_distinct(pad("cnpj_raiz", 8)).alias("raizes_distintas"),
        F.max("_ingerido_em").alias("ingerido_em"))
    latest = est.agg(F.max("_mes_referencia").alias("_m"))
    return g.join(broadcast_small(latest), how="left", on=F.col("mes_referencia") == F.col("_m")).select(
        "mes_referencia", "data_extrato", "linhas", "raizes_distintas", "ingerido_em",
        F.col("_m").isNotNull().alias("corrente"))


def approx_snapshot_inventory(spark: SparkSession, root: str, params: RunParams | None = None,
                              rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog distinct roots per (month, state).

    ``approx_count_distinct`` keeps a fixed-size sketch per group, merged
    map-side, instead of shuffling every root to count it exactly.
    """
    from regmart.functions.text import clean, pad

    est = model(spark, root, params).raw("registry_establishments")
    return est.groupBy(F.col("_mes_referencia").alias("mes_referencia"), clean("uf").alias("uf")).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.approx_count_distinct(pad("cnpj_raiz", 8), rsd).cast("long").alias("raizes_aprox"))


def raw_code_lookup(spark: SparkSession, root: str, params: RunParams | None = None,
                    code: str | None = None) -> DataFrame:
    from regmart.functions.text import pad

    m = model(spark, root, params)
    a = code or m.params.case_activity
    target = pad(F.lit(a), 7)
    reg = (m.raw("registry_code_lists").filter((F.col("_mes_referencia") == F.lit(m.code_list_month))
                                               & (F.col("entidade") == "cnaes")
                                               & (pad("codigo", 7) == target))
           .select(F.lit("registro").alias("fonte"), "codigo", "descricao"))
    cla = (m.raw("activity_hierarchy").filter(pad("subclasse", 7) == target)
           .select(F.lit("classificacao").alias("fonte"), F.col("subclasse").alias("codigo"),
                   F.col("descricao_subclasse").alias("descricao")))
    return reg.unionByName(cla)


def flat_table_rollups(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    agg = m.aggregates
    a = agg.groupBy("natureza_juridica", "situacao").agg(F.sum("qtd_empresas").cast("long").alias("qtd")).select(
        F.lit("natureza_situacao").alias("tipo"), "natureza_juridica", "situacao",
        F.lit(None).cast("string").alias("grupo"), "qtd")
    b = (agg.filter(F.col("cnae_principal").isin(*m.params.supplier_activities) & (F.col("situacao") == "ATIVA"))
         .groupBy(F.col("microrregiao_municipio").alias("grupo")).agg(F.sum("qtd_empresas").cast("long").alias("qtd"))
         .select(F.lit("fornecedores_micro").alias("tipo"), F.lit(None).cast("string").alias("natureza_juridica"),
                 F.lit(None).cast("string").alias("situacao"), "grupo", "qtd"))
    return a.unionByName(b)



# ---------------------------------------------------------------- report slices

def competition_slices(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    p = m.params
    return slices.competition_slices(m.small_table(m.density), m.market_area, m.town_profile, m.dim_town,
                                     p.case_activity, p.case_town, p.case_state)


def lifecycle_and_supply_slices(spark: SparkSession, root: str, params: RunParams | None = None
                                ) -> DataFrame:
    m = model(spark, root, params)
    return slices.lifecycle_and_supply_slices(m.dynamics, m.survival, m.suppliers, m.sector_employment,
                                              m.params.case_activity, m.params.case_state)


def case_mart_slices(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    p = m.params
    return slices.case_mart_slices(m.small_table(m.density), m.dynamics, m.suppliers, m.market_area,
                                   p.case_activity, p.case_town, p.case_state, m.month, m.as_of)


def town_profiles(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    return slices.town_profiles(m.dim_town, m.town_profile, profile.economic_profile(m.town_profile),
                                m.raw("town_population"), m.fact)


def metric_presets(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    m = model(spark, root, params)
    p = m.params
    return slices.metric_presets(m.monthly_summary_all, m.dim_town, m.dim_activity, m.fact_wide, m.survival,
                                 m.market_area, p.case_activity, p.case_town, p.case_state)


def attraction_cleaning(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Attraction indices per town, overall and by theme."""
    return urban_network.clean_attraction(model(spark, root, params).raw("town_attraction"))


def month_comparison(spark: SparkSession, root: str, params: RunParams | None = None) -> DataFrame:
    """Active establishments per town and activity: the snapshot month against the month before."""
    m = model(spark, root, params)
    return metrics.month_comparison(m.monthly_summary_all, m.month)

"""The registry model: every staged table, dimension, fact and mart of a run.

``RegistryModel`` wires the pure operators together for one root folder and one
set of run parameters.  Each table is a lazily built, memoized DataFrame, so a
job that needs the fact and three marts plans the fact once and Spark reuses
its exchanges.  Nothing is computed until an action runs; the only eager step
is resolving the snapshot month and as-of date (one small aggregate), which
lets the month reach the Parquet scan as a literal filter.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.functions.plan import hint_if_small
from regmart.operators import conform, marts, profile, staging, star
from regmart.params import RunParams
from regmart.plans.kept_history import kept_history
from regmart.session import ensure_checkpoint_dir, work_dir
from regmart.sources.tables import MonthInfo, Tables, month_catalog, resolve_as_of, resolve_month


class RegistryModel:
    """All derived tables of a run over the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str | Tables, params: RunParams | None = None):
        self.spark = spark
        self.params = params or RunParams()
        self.tables = root if isinstance(root, Tables) else Tables(spark, root)
        self.written: set[str] = set()
        ensure_checkpoint_dir(spark)

    def adopt(self, name: str, df: DataFrame) -> DataFrame:
        """Use an already published table in place of building ``name`` again."""
        self.__dict__[name] = df
        return df

    @staticmethod
    def materialize(df: DataFrame) -> DataFrame:
        """Write a table that many later plans read as Parquet, so that each reads only its columns."""
        path = work_dir(df.sparkSession, f"table-{uuid.uuid4().hex}")
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    def write_once(self, *names: str) -> None:
        """Write the named tables of this model; later uses, and later calls, read them."""
        for name in names:
            if name not in self.written:
                self.adopt(name, self.materialize(getattr(self, name)))
                self.written.add(name)

    @staticmethod
    def small_table(df: DataFrame) -> DataFrame:
        """Materialize a small derived table (a dimension or a mart grain).

        The checkpoint lands in the shared checkpoint folder and cuts the
        lineage, so the many plans that join it stay short and a lost
        executor does not recompute its inputs.  The written table is hinted
        for broadcast only if its row count is within the bound.
        """
        return hint_if_small(df.checkpoint(eager=True))

    # ------------------------------------------------------------ raw inputs

    def raw(self, name: str) -> DataFrame:
        return self.tables.read(name)

    @cached_property
    def catalog(self) -> list[MonthInfo]:
        return month_catalog(self.raw("registry_establishments"))

    @cached_property
    def month(self) -> str:
        return resolve_month(self.catalog, self.params.month)

    @cached_property
    def as_of(self) -> dt.date | None:
        return resolve_as_of(self.catalog, self.month, self.params.as_of)

    @property
    def as_of_col(self) -> Column:
        return F.lit(self.as_of).cast("date")

    def as_of_by_month(self) -> Column:
        """Each month's own as-of date, as a literal map over ``mes_referencia``."""
        pairs = []
        for m in self.catalog:
            d = self.params.as_of if (self.params.as_of and m.month == self.month) else m.extract_date
            pairs += [F.lit(m.month), F.lit(d).cast("date")]
        if not pairs:
            return F.lit(None).cast("date")
        return F.element_at(F.create_map(*pairs), F.col("mes_referencia"))

    def raw_month(self, name: str, month: str | None = None) -> DataFrame:
        """Raw rows of one snapshot month (literal filter, pushed to the scan)."""
        return self.raw(name).filter(F.col("_mes_referencia") == F.lit(month or self.month))

    @cached_property
    def code_list_month(self) -> str | None:
        cat = month_catalog(self.raw("registry_code_lists"))
        return max((c.month for c in cat), default=None)

    # ------------------------------------------------------------ staging

    @cached_property
    def clean_establishments(self) -> DataFrame:
        return staging.clean_establishments(self.raw_month("registry_establishments"))

    @cached_property
    def establishments(self) -> DataFrame:
        """Staged establishments of the month with exact repeats collapsed."""
        return self.clean_establishments.distinct()

    @cached_property
    def company_staging(self) -> DataFrame:
        return staging.company_staging(self.raw_month("registry_companies"))

    @cached_property
    def companies(self) -> DataFrame:
        """Companies to join with establishments: from the staged ones if these are written."""
        if "company_staging" in self.written:
            return self.company_staging
        return staging.companies_by_root(self.raw_month("registry_companies"))

    @cached_property
    def tax_regime(self) -> DataFrame:
        return staging.clean_tax_regime(self.raw_month("registry_tax_regime"))

    @cached_property
    def code_lists(self) -> DataFrame:
        raw = self.raw("registry_code_lists").filter(
            F.col("_mes_referencia") == F.lit(self.code_list_month))
        return staging.clean_code_lists(raw)

    def codes(self, entity: str) -> DataFrame:
        return self.code_lists.filter(F.col("entidade") == entity)

    @cached_property
    def towns(self) -> DataFrame:
        return staging.clean_towns(self.raw("town_lookup"))

    @cached_property
    def town_codes(self) -> DataFrame:
        return staging.town_by_registry_code(self.towns)

    @cached_property
    def activities(self) -> DataFrame:
        return staging.clean_activities(self.raw("activity_hierarchy"))

    @cached_property
    def activity_codes(self) -> DataFrame:
        return self.activities.select(F.col("codigo_subclasse").alias("codigo"))

    @cached_property
    def employment(self) -> DataFrame:
        return staging.employment_pivot(self.raw("stat_cube"))

    @cached_property
    def income(self) -> DataFrame:
        return staging.income_pivot(self.raw("stat_cube"))

    @cached_property
    def shopping_destinations(self) -> DataFrame:
        return staging.shopping_destinations(self.raw("town_flows"))

    # ------------------------------------------------------------ conform

    @cached_property
    def enriched(self) -> DataFrame:
        return conform.enrich_establishments(
            self.establishments, self.companies, self.tax_regime,
            self.codes("naturezas"), self.activity_codes, self.town_codes)

    @cached_property
    def flat(self) -> DataFrame:
        return conform.flat_establishments(
            self.establishments, self.company_staging, self.codes("naturezas"),
            self.activities, self.towns, self.as_of_col)

    @cached_property
    def aggregates(self) -> DataFrame:
        return conform.establishment_aggregates(self.flat)

    # ------------------------------------------------------------ star

    @cached_property
    def fact_wide(self) -> DataFrame:
        """The fact with its working columns.

        Enriched straight from the staged rows: the fact keeps one row per id
        anyway, so exact repeats collapse in that same aggregate and the
        separate dedup shuffle of the enrichment is not needed here.  An enriched
        table that is already written saves its joins.
        """
        enriched = self.enriched if "enriched" in self.written else conform.enrich_establishments(
            self.clean_establishments, self.companies, self.tax_regime,
            self.codes("naturezas"), self.activity_codes, self.town_codes)
        return star.establishment_fact_wide(enriched, self.as_of_col)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_wide.select(*star.FACT_COLUMNS)

    @cached_property
    def dim_town(self) -> DataFrame:
        return self.small_table(star.dim_town(
            self.towns, self.raw("town_population"), self.raw("town_gdp"), self.raw("town_census"),
            self.params.population_year))

    @cached_property
    def dim_activity(self) -> DataFrame:
        return self.small_table(star.dim_activity(self.activities))

    @cached_property
    def dim_legal_form(self) -> DataFrame:
        return star.dim_legal_form(self.codes("naturezas"))

    @cached_property
    def calendar_last_day(self) -> dt.date:
        e = self.clean_establishments
        r = e.agg(F.max("dat_inicio_atividade"), F.max("dat_situacao")).collect()[0]
        days = [d for d in (r[0], r[1], self.as_of, star.CALENDAR_START) if d is not None]
        return max(days)

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return star.dim_calendar(self.spark, self.calendar_last_day)

    @cached_property
    def bridge_secondary(self) -> DataFrame:
        return star.bridge_secondary_activity(self.fact_wide, self.activity_codes)

    @cached_property
    def bridge_neighbours(self) -> DataFrame:
        return star.bridge_neighbours(self.raw("town_neighbours"), self.towns)

    @cached_property
    def bridge_shopping(self) -> DataFrame:
        return star.bridge_shopping_flows(self.shopping_destinations, self.towns)

    # ------------------------------------------------------------ all months

    def fact_wide_months(self, months: list[str] | None = None) -> DataFrame:
        """Fact rows of several months at once, each with its own as-of date.

        Staging and the company and regime joins carry the month in their
        keys, so one plan covers every month without a loop of jobs.  The
        monthly history needs no names or secondary activities: they are NULL.
        """
        def scan(name: str) -> DataFrame:
            df = self.raw(name)
            return df.filter(F.col("_mes_referencia").isin(*months)) if months else df

        est = staging.clean_establishments(scan("registry_establishments"))
        enriched = conform.enrich_establishments(
            est, star.without_details(staging.companies_by_root(scan("registry_companies"))),
            staging.clean_tax_regime(scan("registry_tax_regime")),
            self.codes("naturezas"), self.activity_codes, self.town_codes)
        return star.establishment_fact_wide(star.without_details(enriched), self.as_of_by_month())

    @cached_property
    def monthly_summary_all(self) -> DataFrame:
        """The monthly history of every month: the published table when given, else the kept one.

        Under an as-of date of its own, a run rebuilds every month instead.
        """
        if self.params.history_path:
            cols = star.monthly_summary(self.fact_wide).columns
            return self.spark.read.parquet(self.params.history_path).select(*cols)
        if self.params.as_of:
            return star.monthly_summary(self.fact_wide_months())
        return kept_history(self)

    @cached_property
    def monthly_summary(self) -> DataFrame:
        return star.monthly_summary(self.fact_wide.withColumn("mes_referencia", F.lit(self.month)))

    # ------------------------------------------------------------ profile and marts

    @cached_property
    def town_profile(self) -> DataFrame:
        return self.small_table(profile.town_profile(
            self.towns, self.income, self.raw("town_gdp"), self.shopping_destinations, self.employment))

    @cached_property
    def density(self) -> DataFrame:
        return marts.competition_density(self.fact, self.dim_activity, self.dim_town)

    @cached_property
    def market_area(self) -> DataFrame:
        # The density grain feeds seven branches of the market-area plan.
        return marts.market_area(self.small_table(self.density), self.small_table(self.bridge_neighbours),
                                 self.dim_town, self.dim_activity, self.town_profile)

    @cached_property
    def dynamics(self) -> DataFrame:
        return marts.market_dynamics(self.fact_wide, self.dim_activity, self.dim_town)

    @cached_property
    def survival(self) -> DataFrame:
        return marts.cohort_survival(self.fact_wide, self.dim_activity, self.dim_town, self.as_of)

    @cached_property
    def case_origin(self) -> tuple | None:
        return marts.resolve_origin(self.dim_town, self.params.case_town, self.params.case_state)

    @cached_property
    def suppliers(self) -> DataFrame:
        return marts.nearby_suppliers(
            self.fact_wide, self.bridge_secondary, self.dim_town, self.activity_codes,
            self.case_origin, list(self.params.supplier_activities), self.params.radius_km)

    @cached_property
    def census_year(self) -> int | None:
        return marts.latest_class_year(self.employment)

    @cached_property
    def sector_employment(self) -> DataFrame:
        return marts.sector_employment(self.employment, self.fact_wide, self.dim_town,
                                       self.activities, self.month, self.census_year)

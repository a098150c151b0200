"""Monthly history maintained from a stream of landed snapshots.

Establishment extracts land as files, several per monthly snapshot.  A
Structured Streaming file source notices new files; ``foreachBatch`` then
rebuilds the history of the months they belong to from all files landed for
those months and overwrites only their partitions.  So:

- a month is right as soon as its last file has landed, however its files are
  spread over batches;
- a late month (landed after newer ones) simply gets its own partition;
- an archive delivered again replaces its earlier rows instead of adding to
  them: of each archive only the latest landing counts;
- a restart resumes from the checkpoint, and re-running a batch rewrites the
  same partitions, so the final table is the same.

Companies, regime rows and the reference tables are static inputs read in
batch; their month is the month being rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regmart.operators import conform, staging, star
from regmart.plans.model import RegistryModel


def month_history(model: RegistryModel, est_raw: DataFrame, names: list[str]) -> DataFrame:
    """History rows for the named months, all of whose raw establishment rows are in ``est_raw``.

    Each month's as-of date is its own latest extract date, taken from the
    delivered rows themselves.
    """
    months = est_raw.groupBy("_mes_referencia").agg(F.max("_data_referencia").alias("_asof"))
    est = staging.clean_establishments(est_raw)

    def static(name: str) -> DataFrame:
        return model.raw(name).where(F.col("_mes_referencia").isin(names))

    enriched = conform.enrich_establishments(
        est, star.without_details(staging.companies_by_root(static("registry_companies"))),
        staging.clean_tax_regime(static("registry_tax_regime")),
        model.codes("naturezas"), model.activity_codes, model.town_codes)
    # One row per month; a shuffle by month would put a whole month into one task.
    enriched = enriched.join(F.broadcast(months.withColumnRenamed("_mes_referencia", "mes_referencia")), "mes_referencia")
    enriched = star.without_details(enriched)
    fact = star.establishment_fact_wide(enriched, F.col("_asof"))
    return star.monthly_summary(fact)


def latest_landing(est_raw: DataFrame) -> DataFrame:
    """Of every archive of a month, the rows that landed last."""
    archive = ["_mes_referencia", "_arquivo_origem"]
    last = est_raw.groupBy(*archive).agg(F.max("_ingerido_em").alias("_ingerido_em"))
    return est_raw.join(F.broadcast(last), [*archive, "_ingerido_em"], "left_semi")  # a few dozen archives a month


def _write_months(history: DataFrame, out_dir: str) -> None:
    """Overwrite only the month partitions present in ``history``."""
    (history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("mes_referencia").parquet(out_dir))


def start_history_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         reference_root: str, schema, available_now: bool = True) -> StreamingQuery:
    """Stream the files landing in ``landing_dir`` into the history table at ``out_dir``."""
    stream = spark.readStream.schema(schema).parquet(landing_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        months = [r[0] for r in batch.select("_mes_referencia").distinct().collect()]
        if months:
            landed = spark.read.schema(schema).parquet(landing_dir).where(F.col("_mes_referencia").isin(months))
            _write_months(month_history(RegistryModel(spark, reference_root), latest_landing(landed), months), out_dir)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The history table with its published columns."""
    h = spark.read.parquet(out_dir)
    return h.select("mes_referencia", "sk_mes_referencia", "sk_municipio", "sk_cnae", "sk_porte",
                    "sk_situacao_cadastral", "opcao_mei", "qtd_estabelecimentos", "qtd_ativos",
                    "soma_idade_anos", "qtd_matrizes", "soma_capital_social_matrizes")

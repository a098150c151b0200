"""Validity history of establishments across monthly snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmart.operators.star import STATUS_CODES, UNKNOWN

STATE = ("situacao_codigo", "municipio_rfb_codigo", "cnae_principal")


def monthly_states(clean: DataFrame) -> DataFrame:
    """One row per establishment and month with its state; if rows differ, the least state counts, NULL last."""
    ranked = F.struct(*[c for name in STATE for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    return clean.where("cnpj_completo is not null").groupBy("cnpj_completo", "mes_referencia").agg(F.min(ranked).alias("state"))


def establishment_history(clean: DataFrame, months: Sequence[str]) -> DataFrame:
    """One row per establishment and unbroken run of months in the same state.

    ``clean`` holds staged establishments of all ``months`` (those that the
    registry has, in order).  A state is status, town and activity; if rows of
    one month differ, the least state counts, NULL last.  A run ends when the
    state changes or a month lacks the establishment; a month that the whole
    registry lacks ends none.  Only the states are shuffled, once reduced to a
    row per establishment and month.
    """
    places = F.create_map(*[F.lit(v) for pair in zip(months, range(len(months))) for v in pair]) if months else F.lit(None)
    monthly = monthly_states(clean).withColumn("place", F.element_at(places, F.col("mes_referencia")) if months else F.lit(0))
    in_time = Window.partitionBy("cnpj_completo").orderBy("place")
    continues = (F.lag("state").over(in_time) == F.col("state")) & (F.lag("place").over(in_time) == F.col("place") - 1)
    runs = monthly.withColumn("begins", (~F.coalesce(continues, F.lit(False))).cast("int")).withColumn(
        "versao", F.sum("begins").over(in_time).cast("int"))
    last = F.max("mes_referencia")
    return runs.groupBy("cnpj_completo", "versao").agg(
        F.min("mes_referencia").alias("valido_de"),
        F.when(last < F.lit(months[-1] if months else None), last).alias("valido_ate"),
        F.first("state").alias("state"),
    ).select("cnpj_completo", "versao", "valido_de", "valido_ate", *[F.col(f"state.{name}").alias(name) for name in STATE])


def month_after(month: str) -> str:
    year, number = map(int, month.split("-"))
    return f"{year + number // 12}-{number % 12 + 1:02}"


def status_transitions(clean: DataFrame, states_of_towns: DataFrame, months: Sequence[str]) -> DataFrame:
    """How many establishments went from one status to another between calendar months that the registry has.

    ``states_of_towns`` has the state (uf) of each registry town code.  Every monthly state
    is the present one of its month and the former one of the next, so one
    grouping by establishment and month pairs them, without a self join.
    """
    pairs = [month_after(m) for m in months if month_after(m) in months]
    sides = F.array(F.struct(F.col("mes_referencia").alias("mes"), F.lit(True).alias("now")),
                    F.struct(F.date_format(F.add_months(F.to_date("mes_referencia", "yyyy-MM"), 1), "yyyy-MM").alias("mes"), F.lit(False).alias("now")))
    side = lambda now: F.max(F.when(F.col("side.now") == now, F.col("state")))
    paired = monthly_states(clean).withColumn("side", F.explode(sides)).where(F.col("side.mes").isin(pairs)).groupBy(
        "cnpj_completo", F.col("side.mes").alias("mes_referencia")).agg(side(True).alias("atual"), side(False).alias("anterior"))
    known = F.coalesce("atual", "anterior")
    status = lambda name: F.when(F.col(name).isNotNull(), F.when(
        F.col(f"{name}.situacao_codigo").isin(*STATUS_CODES), F.col(f"{name}.situacao_codigo")).otherwise(UNKNOWN))
    return (
        paired.select("mes_referencia", known["municipio_rfb_codigo"].alias("codigo_rfb"), known["cnae_principal"].alias("cnae_principal"),
                      status("anterior").alias("situacao_anterior"), status("atual").alias("situacao_atual"))
        .groupBy("mes_referencia", "codigo_rfb", "cnae_principal", "situacao_anterior", "situacao_atual").agg(F.count(F.lit(1)).alias("n"))
        .join(states_of_towns, "codigo_rfb", "left")
        .groupBy("mes_referencia", F.coalesce("uf", F.lit("NI")).alias("uf"), "cnae_principal", "situacao_anterior", "situacao_atual")
        .agg(F.sum("n").alias("estabelecimentos"))
    )

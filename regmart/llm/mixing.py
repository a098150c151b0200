"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is cut into blocks of nearly equally many words.  Each block goes to the
source with the highest quotient of its target over 1, 3, 5, ..., so every
output shard (a run of consecutive blocks) has an integer quota per source and
close to the target proportions.  A source's documents lie in a seeded order;
its blocks are the consecutive runs of words in that order, wrapping round for
a second pass when the target exceeds what the source has.

Defined cases: a NULL text has no words; NULL sources form one source, ordered
last; documents without words are never taken; repeated rows each count; an
empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regmart.llm.common import lookup_table, read_table, words

WEIGHTS = (5, 2, 1)  # repeating over the sources in code-point order
SHARE = 1.5          # words of the mix per word of the corpus
MAX_REPEATS = 2      # passes over a source at most
OUTPUT_SHARDS = 64
BLOCKS_PER_SHARD = 1000
SLICES = 256         # parts of each source that are ordered separately


def source_targets(sizes: Sequence[int], weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> list[float]:
    """Words wanted of each source: by weight, at most ``max_repeats`` times its size, the excess reshared."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets = [0.0] * len(sizes)
    left, open_sources = share * sum(sizes), set(range(len(sizes)))
    while open_sources:
        unit = left / sum(weight[i] for i in open_sources)
        full = {i for i in open_sources if unit * weight[i] > max_repeats * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weight[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources -= full
    return targets


def shard_quotas(targets: Sequence[float], shards: int = OUTPUT_SHARDS,
                 blocks_per_shard: int = BLOCKS_PER_SHARD) -> list[list[int]]:
    """Blocks of each source in each output shard, by highest quotients (ties: the earlier source)."""
    quotas = [[0] * shards for _ in targets]
    queue = [(-t, i, 1) for i, t in enumerate(targets) if t > 0]
    heapq.heapify(queue)
    for block in range(shards * blocks_per_shard if queue else 0):
        _, i, divisor = queue[0]
        quotas[i][block // blocks_per_shard] += 1
        heapq.heapreplace(queue, (-targets[i] / (divisor + 2), i, divisor + 2))
    return quotas


def shard_ends(sizes: Sequence[int], targets: Sequence[float]) -> list[list[int]]:
    """For each source, how many of its words the output shards have taken up to each one's end.

    Its blocks are as long as it takes to end at the target.  A source too small for a block goes into one shard.
    """
    out = []
    for i, (size, target, quota) in enumerate(zip(sizes, targets, shard_quotas(targets))):
        blocks = quota if any(quota) else [int(shard == i % OUTPUT_SHARDS) for shard in range(OUTPUT_SHARDS)]
        out.append([min(round(target * done / sum(blocks)), MAX_REPEATS * size) for done in accumulate(blocks)])
    return out


def mix_documents(docs: DataFrame, keep: Sequence[str] = ("doc_id",), seed: int = 7) -> DataFrame:
    """Words taken of every document, with the ``keep`` columns in a struct named record.

    Further columns: size, source_size, target, taken, and shard, the first
    output shard that takes words of the document (NULL: none does).

    Each source is dealt into slices by hash.  A slice is ordered on its own
    and starts where the slices before it end, so a source holding a third of
    all rows is still ordered by many tasks.  Only one row per source reaches
    the driver.
    """
    spark = docs.sparkSession
    rank = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select(
        F.struct(*keep).alias("record"), "source", F.size(words(F.col("text"))).cast("long").alias("size"),
        rank.alias("rank"), F.pmod(rank, F.lit(SLICES)).cast("int").alias("slice"), "doc_id")
    slices = (docs.select("source", F.size(words(F.col("text"))).alias("size"),
                          F.pmod(rank, F.lit(SLICES)).cast("int").alias("slice"))
              .groupBy("source", "slice").agg(F.sum("size").alias("slice_size")))
    sizes = [(r[0], r[1]) for r in slices.groupBy("source").agg(F.sum("slice_size")).collect()]
    sizes.sort(key=lambda s: (s[0] is None, s[0] or ""))

    targets = source_targets([n for _, n in sizes])
    plan = [(source, n, target, ends) for (source, n), target, ends in zip(sizes, targets, shard_ends([n for _, n in sizes], targets))]
    plan = lookup_table(spark, plan, "plan_source string, source_size long, target double, ends array<long>")

    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(F.col("source").alias("slice_source"), F.col("slice").alias("slice_no"),
                           F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    in_slice = Window.partitionBy("source", "slice").orderBy("rank", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    begin = F.col("slice_start") + F.col("end_in_slice") - F.col("size")
    covered = lambda upto: F.greatest(F.lit(0), F.least("size", upto - F.col("begin")))
    total = F.element_at("ends", -1)
    return (
        sized.withColumn("end_in_slice", F.sum("size").over(in_slice))
        .join(starts, F.col("source").eqNullSafe(F.col("slice_source")) & (F.col("slice") == F.col("slice_no")))
        .join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
        .withColumn("begin", begin)
        .withColumn("taken", covered(total) + covered(total - F.col("source_size")))
        .select("record", "size", "source_size", "target", "taken",
                F.when(F.col("taken") > 0, F.size(F.filter("ends", lambda e: e <= F.col("begin")))).alias("shard"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as whole documents: each as often as its taken words come nearest to."""
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return (mix_documents(docs, docs.columns).where("taken > 0")
            .select("record", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy")).select("record.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of every document."""
    mix = mix_documents(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    return mix.select("record.doc_id", "size", "source_size", "target", "taken", "shard")

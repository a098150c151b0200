"""Benchmark decontamination by size-partitioned MinHash containment search.

Test items are short and documents can be long, so similarity of the two whole
texts says little; what counts is how much of the item a document contains.
Items are partitioned by their number of word shingles.  An item's sketch is
its shingles of least hash, as many as its size class needs: a document that
contains the wanted share of an item misses fewer shingles than the sketch
has, so at least one is found and no match is lost.  Documents are probed with
all their shingles; each hit is verified by the exact share of the item's
distinct shingles in the document.

Everything runs as DataFrame expressions.  Items are searched in blocks of
bounded size, each copied to all executors, so documents are never shuffled
and any number of items works.

Texts are compared as lower-case words of letters and digits.  Defined cases:
texts of fewer words than a shingle count as one shingle, so a very short item
matches only an equally short text; items or documents without words match
nothing; repeated items are searched once and all reported; NULL ids are
reported as NULL; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.llm.common import materialize, read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BLOCK_SHINGLES = 2_000_000  # item shingles searched at once: 16 MB of hashes


def with_shingles(texts: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace text by the hashes of its distinct word shingles; none without words."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    # The words are a column of their own, so that they are cut once and not for every shingle.
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - shingle_words)))
    hashes = F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(shingle_words)])))
    return texts.withColumn("words", words).withColumn(name, hashes).drop("text", "words")


def item_sketches(items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Per distinct item: its shingles, its size class and its sketch.

    Size classes double; a class of up to u shingles takes the
    floor((1 - c) * u) + 1 least hashes, one more than may be missing.
    """
    known = with_shingles(items.select("item_id", "text").where(F.col("text").rlike(r"[\p{L}\p{N}]")), "shingles")
    distinct = known.select("item_id", F.sort_array("shingles").alias("shingles")).groupBy("shingles").agg(
        F.collect_list("item_id").alias("item_ids"))
    size_class = F.ceil(F.log2(F.size("shingles"))).cast("int")
    upper = F.pow(F.lit(2.0), F.col("size_class"))
    return distinct.withColumn("size_class", size_class).withColumn(
        "sketch", F.slice("shingles", F.lit(1), (F.floor(F.round((1 - min_containment) * upper, 6)) + 1).cast("int")))


def contained_items(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Every item that a document contains: doc_id, text_key, item_id, containment."""
    sketches = materialize(item_sketches(items, min_containment).withColumn("item", F.monotonically_increasing_id()))
    total = sketches.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = -(-total // BLOCK_SHINGLES) or 1
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # explode_outer: with explode, Spark would filter on the array first and compute it a second time.
    probes = with_shingles(keyed, "doc_shingles").select("*", F.explode_outer("doc_shingles").alias("probe"))
    share = F.size(F.array_intersect("shingles", "doc_shingles")) / F.size("shingles")

    def search(block: int) -> DataFrame:
        # An item's shingles are copied once, not with each entry of its sketch.
        part = sketches.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block)
        keys = F.broadcast(part.select("item", F.explode("sketch").alias("probe")))
        lists = F.broadcast(part.select("item", "item_ids", "shingles"))
        return probes.join(keys, "probe").join(lists, "item").select("doc_id", "text_key", "item_ids", share.alias("containment")).where(
            F.col("containment") >= min_containment)

    found = reduce(DataFrame.unionByName, [search(b) for b in range(blocks)]).distinct()
    return found.select("doc_id", "text_key", F.explode("item_ids").alias("item_id"), "containment").distinct()


def without_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = contained_items(docs, items).select(
        F.coalesce("doc_id", F.lit(-1)).alias("_leak_id"), F.col("text_key").alias("_leak_text")).distinct()
    record = docs.select(F.struct("*").alias("record"), F.coalesce("doc_id", F.lit(-1)).alias("_leak_id"),
                         F.xxhash64("text").alias("_leak_text"))
    return record.join(leaks, ["_leak_id", "_leak_text"], "left_anti").select("record.*")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the share of each item that is there."""
    found = contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "containment")

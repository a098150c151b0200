"""Sharding by fixed virtual slots.

Every record hashes into one of a fixed number of virtual slots.  Bytes are
summed per slot, and a small slot-to-shard map, kept in numbered versions,
says which shard holds which slot.  Growing data are rebalanced by editing
the map: only the slots that overfill a shard move, all other records stay.

The map has at most one row per virtual slot, whatever the number of records,
so it is always small enough to copy to every executor.  Everything runs as
DataFrame expressions.

Defined cases: a NULL text counts as empty; a NULL id is hashed by its text
alone; repeated rows each get their own place; an empty table gives no rows;
other columns are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regmart.llm.common import read_table
from regmart.session import work_dir

SHARDS = 40
VIRTUAL_SLOTS = 4096
RECORD_OVERHEAD = 16  # bytes stored beside each text


def virtual_slot(doc_id: Column, text: Column, slots: int = VIRTUAL_SLOTS) -> Column:
    """The fixed virtual slot of a record; repeated ids with other texts spread out."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(slots)).cast("int")


def slotted_records(docs: DataFrame, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Per document: doc_id, size in bytes, text_crc32 and virtual_slot."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(F.col("doc_id"), F.col("text"), slots).alias("virtual_slot"),
    )


def slot_totals(records: DataFrame) -> DataFrame:
    """Bytes and rows per virtual slot."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def _deal_slots(slots: DataFrame, shards: int) -> DataFrame:
    """Give every slot without a shard to the shard that is lightest by then, heaviest slots first.

    ``slots`` has virtual_slot, bytes, rows and shard (NULL: to be dealt); the
    whole map is one array of at most VIRTUAL_SLOTS entries.
    """
    return slots.groupBy().agg(
        F.collect_list(F.struct("bytes", "virtual_slot", "rows", "shard")).alias("entries")
    ).select(F.explode(F.expr(f"""
        aggregate(
            sort_array(filter(entries, e -> e.shard is null), false),
            named_struct(
                'loads', array_sort(transform(sequence(0, {shards - 1}), s -> named_struct(
                    'load', aggregate(filter(entries, e -> e.shard = s), 0L, (sum, e) -> sum + e.bytes),
                    'shard', s))),
                'dealt', filter(entries, e -> e.shard is not null)),
            (state, e) -> named_struct(
                'loads', array_sort(concat(
                    slice(state.loads, 2, {shards}),
                    array(named_struct('load', state.loads[0].load + e.bytes, 'shard', state.loads[0].shard)))),
                'dealt', concat(state.dealt, array(named_struct(
                    'bytes', e.bytes, 'virtual_slot', e.virtual_slot, 'rows', e.rows,
                    'shard', state.loads[0].shard)))),
            state -> state.dealt)
    """)).alias("slot")).select("slot.virtual_slot", "slot.shard", "slot.bytes", "slot.rows")


def first_slot_map(totals: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A fresh map with near-equal bytes per shard."""
    return _deal_slots(totals.withColumn("shard", F.lit(None).cast("int")), shards)


def rebalanced_slot_map(slot_map: DataFrame, totals: DataFrame, shards: int = SHARDS,
                        tolerance: float = 0.02) -> DataFrame:
    """Edit a map for new slot totals or another number of shards, moving as few slots as needed.

    A shard keeps its slots, largest first, while they fit into the mean load
    plus ``tolerance``; the others, new slots and those of removed shards are
    dealt to the lightest shards.
    """
    old = F.broadcast(slot_map.select("virtual_slot", "shard"))
    held = totals.join(old, "virtual_slot", "left").withColumn(
        "shard", F.when(F.col("shard") < shards, F.col("shard")))
    limit = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards * (1 + tolerance)
    running = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
                                  .rowsBetween(Window.unboundedPreceding, 0))
    return _deal_slots(held.select(
        "virtual_slot", "bytes", "rows", F.when(running <= limit, F.col("shard")).alias("shard")), shards)


def store_slot_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write one version of the map (an existing version is never replaced) and read it back."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return load_slot_map(slot_map.sparkSession, folder, version)


def load_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The given version of a stored map, else the latest."""
    if version is None:
        version = spark.read.parquet(folder).agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{folder}/version={version}")


def place_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Shard and place of every record; places count from 0 in each shard without gaps.

    A record's place is its rank within its virtual slot plus the rows of the
    shard's earlier slots, so no task ever orders a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slot_map.select("virtual_slot", "shard",
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return records.withColumn("rank", rank).join(F.broadcast(slots), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") + F.col("rank") - 1).alias("slot"),
        "virtual_slot")


def shard_documents(docs: DataFrame, map_folder: str, shards: int = SHARDS) -> DataFrame:
    """Shards of near-equal bytes for all documents, storing version 0 of the slot map in ``map_folder``."""
    records = slotted_records(docs)
    slot_map = store_slot_map(first_slot_map(slot_totals(records), shards), map_folder, 0)
    return place_records(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return shard_documents(read_table(spark, root, "documents"), work_dir(spark, f"slot-map-{uuid.uuid4().hex}"))

"""Near-duplicate documents by SimHash fingerprints searched with BK-trees.

A fingerprint has 64 bits; two documents are linked when at most three bits
differ, and linked documents form groups.  Distinct fingerprints are dealt to
shards of candidates by parts of their bits: of any two that differ in at most
r bits, one of the bit parts (all but r of the parts a fingerprint is cut
into) is equal, so no link is lost.  Each shard builds BK-trees, whose
children hang on the integer distance to their parent, and a search follows
only the edges within the radius.  A tree never leaves its task: its size
follows the data, so it is not copied to every executor.

Defined cases: a NULL or empty text has fingerprint zero and is linked like
any other; NULL ids take part but are never a group's id unless it has no
other; repeated rows and exact copies share one fingerprint, searched once; an
empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.llm.common import materialize, read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHARD_FINGERPRINTS = 16  # mean number of fingerprints wanted per shard tree


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as an unsigned integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in zip([0, *ends], ends[last:])], dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes())


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit column."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = (fingerprint(t, shingle_words) for t in texts)
        return pd.Series(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return fingerprints(F.coalesce(text, F.lit("")))


class BKTree:
    """A metric tree over integers by Hamming distance."""

    def __init__(self, first: int):
        self.root = first
        self.children: dict[int, dict[int, int]] = {first: {}}

    def add(self, value: int) -> None:
        node = self.root
        while node != value:
            edges = self.children[node]
            distance = (node ^ value).bit_count()
            if distance not in edges:
                edges[distance] = value
                self.children[value] = {}
                return
            node = edges[distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        stack = [self.root]
        while stack:
            node = stack.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            for edge, child in self.children[node].items():
                if -radius <= edge - distance <= radius:
                    stack.append(child)


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join each group of near values in one shard: (value, first value of its group)."""
    tree = BKTree(values[0])
    head = {values[0]: values[0]}

    def find(v: int) -> int:
        while head[v] != v:
            head[v] = v = head[head[v]]
        return v

    for value in values[1:]:
        head[value] = value
        for near in tree.within(value, radius):
            a, b = find(value), find(near)
            head[max(a, b)] = min(a, b)
        tree.add(value)
    return ((v, find(v)) for v in values if find(v) != v)


def bit_parts(count: int, radius: int) -> tuple[list[int], int]:
    """Masks of which one selects equal bits in any two fingerprints within the radius.

    With p parts there is a mask for every choice of p - radius parts.  More
    parts mean longer keys: p grows with the number of fingerprints, so that a
    shard's tree stays small at any size.
    """
    parts = radius + 1
    while count >> (64 * (parts - radius) // parts) > SHARD_FINGERPRINTS:
        parts += 1
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = [sum(chosen) - (1 << 64 if sum(chosen) >> 63 else 0) for chosen in combinations(masks, parts - radius)]
    return signed, parts


def fingerprint_links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect every group of near fingerprints, from distinct ones."""
    masks, _ = bit_parts(prints.count(), radius)
    shards = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("part", "key"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["part"].tolist(), b["key"].tolist(), b["fingerprint"].tolist()))
        found = []
        for _, run in groupby(rows, key=lambda r: r[:2]):
            values = [r[2] & 0xFFFFFFFFFFFFFFFF for r in run]
            if len(values) > 1:
                found.extend(shard_links(values, radius))
            if len(found) > 100_000:
                yield as_frame(found)
                found = []
        yield as_frame(found)

    def as_frame(found: list[tuple[int, int]]) -> pd.DataFrame:
        pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (shards.repartition("part", "key").sortWithinPartitions("part", "key", "fingerprint")
            .mapInPandas(link, "a long, b long").distinct())


def link_groups(links: DataFrame) -> DataFrame:
    """Groups of linked nodes: (node, head), head being a group's least node, which has no row itself.

    Rounds of star contraction: every node's larger neighbours, then its
    smaller ones, are re-linked to its least neighbour, until all links of a
    group point to its least node.  The number of rounds grows with the
    logarithm of the longest chain.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.toDF("node", "head")
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.col("n"), F.min("b")).alias("m"))
        edges = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        edges = materialize(edges)
        least = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        joined = edges.join(least, F.col("a") == F.col("n"))
        edges = materialize(joined.select("a", F.col("m").alias("b"))
                            .union(joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = MAX_DISTANCE) -> DataFrame:
    """Per document: doc_id, text_key (a hash of the text), fingerprint, head (the group's least fingerprint) and component_id."""
    marked = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                                     fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")))
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    heads = link_groups(fingerprint_links(prints.select("fingerprint"), radius))
    grouped = prints.join(heads, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("head", "fingerprint").alias("head"))
    ids = grouped.groupBy("head").agg(F.min("least_id").alias("component_id"))
    groups = materialize(grouped.select("fingerprint", "head").join(ids, "head"))
    return marked.join(groups, "fingerprint")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            radius: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group: that with the least id (NULL last), then the least text hash."""
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    kept = near_duplicate_groups(docs, shingle_words, radius).groupBy("head").agg(F.min(member).alias("m")).select(
        F.coalesce("m.doc_id", F.lit(-1)).alias("_kept_id"), F.col("m.text_key").alias("_kept_text")).distinct()
    record = docs.select(F.struct("*").alias("record"), F.coalesce("doc_id", F.lit(-1)).alias("_kept_id"),
                         F.xxhash64("text").alias("_kept_text"))
    return record.join(kept, ["_kept_id", "_kept_text"]).dropDuplicates(["_kept_id", "_kept_text"]).select("record.*")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

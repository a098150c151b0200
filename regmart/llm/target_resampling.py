"""Drawing the documents whose words are most like those of a target set.

Importance resampling: words and pairs of neighbouring words are hashed into
buckets, counted over the whole corpus and over the target texts.  A document's
weight is the mean log ratio of its buckets' shares; with seeded noise added,
taking the highest scores draws documents in proportion to their weights.

A batch's texts are joined with a separator, so one regular expression finds the
words of all of them; where each text begins tells which pairs of words lie in two
texts and do not count.  Long batches and texts are read a piece at a time.

Defined cases: a NULL or empty text has no features and weight 0; a NULL id is
hashed as nothing; repeated rows each count and rank; an empty corpus gives no
rows; without target texts the weights favour words that are rare in the
corpus; very long texts need no more memory than their own bytes; other
columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regmart.llm.common import lookup_table, materialize, read_table

BUCKETS = 10_000
SHARE = 25          # percent of the eligible documents that are drawn
LEAST_WORDS = 20    # of an eligible document
SEED = 7
WORD, GAP = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")
PIECE = 1 << 22     # bytes whose words are held at once


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For a piece of the texts at a time: the text of each word, then the text and the bucket of each feature."""
    encoded = [(t or "").encode().lower() for t in texts]
    joined = b"\n".join(encoded)
    begins = np.cumsum([0] + [len(t) + 1 for t in encoded[:-1]])
    at, last_hash, last_owner = 0, 0, -1  # the word before a piece may pair with its first
    while at < len(joined):
        gap = GAP.search(joined, at + PIECE)
        end = gap.start() if gap else len(joined)
        found = [(m.start(), m[0]) for m in WORD.finditer(joined, at, end)]
        at = end
        if found:
            starts, words = zip(*found)
            owner = np.searchsorted(begins, starts, "right") - 1
            single = list(map(crc32, words))
            spaced = b"\0 ".join((b"", *words)).split(b"\0")[1:]
            double = np.fromiter(map(crc32, spaced, [last_hash, *single[:-1]]), np.int64, len(words))
            inside = owner == np.concatenate(([last_owner], owner[:-1]))
            last_hash, last_owner = single[-1], owner[-1]
            yield owner, np.concatenate((owner, owner[inside])), np.concatenate((single, double[inside])) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets in features(batch["text"].to_pylist()):
                total += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share of the target to that of the corpus."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())])


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """Words, features, weight and noisy score of every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, total = np.zeros((3, len(batch)), np.int64)
            for words, owner, buckets in features(batch["text"].to_pylist()):
                n_words += np.bincount(words, minlength=len(batch))
                n_features += np.bincount(owner, minlength=len(batch))
                total += np.bincount(owner, gains[buckets], len(batch)).astype(np.int64)
            weight = total // np.maximum(n_features, 1)
            added = np.array([noise(i, seed) for i in batch["doc_id"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_words": n_words, "n_features": n_features,
                                              "weight": weight, "score": weight + added})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = SEED) -> DataFrame:
    """Score of every document and its rank among the drawn ones (NULL: not drawn).

    Scores are whole thousandths of a bounded logarithm, so there are at most some ten
    thousand different ones, whatever the corpus: how many documents lie above each is
    worked out on the driver, and only documents of one score are ordered together.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = materialize(score_documents(docs, gains, seed).withColumn("eligible", F.col("n_words") >= LEAST_WORDS))
    levels = sorted(scored.where("eligible").groupBy("score").count().collect(), reverse=True)
    wanted, above, starts = share * sum(n for _, n in levels) // 100, 0, []
    for level, n in levels:
        if above < wanted:
            starts.append((level, above))
            above += n
    starts = lookup_table(docs.sparkSession, starts, "level long, above long")
    place = F.col("above") + F.row_number().over(Window.partitionBy("eligible", "score").orderBy("doc_id"))
    return (scored.join(starts, F.col("eligible") & (F.col("score") == F.col("level")), "left")
            .withColumn("place", place)
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= wanted, F.col("place")).alias("rank")))


def drawn_documents(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = SEED) -> DataFrame:
    """The drawn documents themselves, by id; documents that share an id are drawn together."""
    drawn = resample(docs, target, share, seed).where("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("drawn_id")), "left_semi")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its likeness to the benchmark's texts and its rank in the draw."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

"""Toxicity by a factorization machine over hashed terms.

Terms are a text's words and their stems (first letters), hashed into a fixed
number of buckets.  Besides a weight, every term has a short vector, and the
product of two terms' vectors scores their meeting in one text: an insult
beside the mention of a group weighs more than both alone, which additive
weights cannot express.

The machine is trained on a bounded sample of labelled documents, over all
buckets seen there, and scores every whole text.  Terms associated with the
labels learn in larger steps than others, which keeps chance words of a few texts
from being learned by heart; copies of a text count once for the association.

Defined cases: a NULL or empty text gets the score of a text without known
terms; a document labelled twice is toxic if any label says so; without labels
of both kinds every score is the known share of toxic labels, or 0; repeated
rows each give a row; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.llm.common import id_bucket, read_table

BUCKETS = 1 << 20
STEMS = (4, 6)
SAMPLE_LABELS = 12_000  # labelled documents used for training, at most
FACTORS = 4
STEPS = 120
TEXTS_PER_STEP = 500
DOUBT = 50.0            # squared deviation from chance at which a term learns in steps of half the size
TOXIC_SCORE = 0.3
HELD_OUT = (4, 2)       # buckets of ids, and the one never trained on
LETTERS = re.compile(r"[^\W\d_]+")


def word_terms(word: str) -> set[int]:
    return {crc32(w.encode()) % BUCKETS for w in (word, *(f"{word[:n]}~" for n in STEMS if len(word) >= n))}


def text_terms(text: str) -> set[int]:
    """Hashed terms of a whole text."""
    return set().union(*map(word_terms, set(LETTERS.findall(text.lower()))))


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over term pairs of their vectors' products)."""

    terms: np.ndarray    # known buckets, sorted
    bias: float
    weights: np.ndarray  # one per term
    vectors: np.ndarray  # terms x factors

    def scores(self, rows: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
        """Scores of ``count`` texts that hold the terms at ``places``; ``rows`` says which text."""
        total = self.bias + np.bincount(rows, self.weights[places], count)
        for factor in self.vectors.T:
            own = factor[places]
            total += 0.5 * (np.bincount(rows, own, count) ** 2 - np.bincount(rows, own ** 2, count))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def association(places: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, copies: np.ndarray, count: int) -> np.ndarray:
    """How surely each of ``count`` terms goes with or against the labels, 0 to 1; ``copies`` counts each text's equals."""
    once = 1 / copies
    share = np.clip((once * toxic).sum() / once.sum(), 1e-6, 1 - 1e-6)
    n = np.bincount(places, np.repeat(once, lengths), count)
    found = np.bincount(places, np.repeat(once * toxic, lengths), count)
    deviation = (found - share * n) ** 2 / (n * share * (1 - share))
    return deviation / (deviation + DOUBT)


def train(texts: Sequence[np.ndarray], toxic: np.ndarray) -> FactorizationMachine:
    """Fit to the logistic loss of all texts, given as their terms, a part of them at a time."""
    toxic = np.asarray(toxic, float)
    share = toxic.mean() if len(toxic) else 0.0
    lengths = np.array([len(t) for t in texts], np.int64)
    if not 0 < share < 1 or not lengths.any():
        bias = 30.0 * (2 * share - 1) if share in (0, 1) else np.log(share / (1 - share))
        return FactorizationMachine(np.zeros(0, np.int64), bias, np.zeros(0), np.zeros((0, FACTORS)))
    places = np.concatenate(texts).astype(np.int32)
    seen = np.bincount(places, minlength=BUCKETS) > 0
    terms = np.flatnonzero(seen)
    places = (np.cumsum(seen, dtype=np.int32) - 1)[places]
    keys = [hash(np.asarray(t).tobytes()) for t in texts]
    equal = Counter(keys)
    step_size = association(places, lengths, toxic, np.array([equal[k] for k in keys]), len(terms))[:, None].astype(np.float32)

    rng = np.random.default_rng(7)
    bias, begin = np.log(share / (1 - share)), np.cumsum(lengths) - lengths
    values = np.zeros((len(terms), 1 + FACTORS), np.float32)  # weight and vector of each term
    values[:, 1:] = step_size * rng.normal(0, 0.01, (len(terms), FACTORS))
    slope, largest = np.zeros_like(values), np.zeros(1 + FACTORS)
    waiting = np.zeros(0, np.int64)
    for _ in range(STEPS):
        if not len(waiting):
            waiting = rng.permutation(np.flatnonzero(lengths))
        rows, waiting = waiting[:TEXTS_PER_STEP], waiting[TEXTS_PER_STEP:]
        n = lengths[rows]
        at = np.concatenate([places[begin[r]:begin[r] + lengths[r]] for r in rows])
        own, first = values[at], np.cumsum(n) - n
        sums = np.add.reduceat(own, first)
        z = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - np.add.reduceat((own[:, 1:] ** 2).sum(1), first))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic[rows]) / len(rows)
        each = [error, *(error[:, None] * sums[:, 1:]).T]
        new = np.stack([np.bincount(at, np.repeat(e, n), len(terms)) for e in each], axis=1)
        new[:, 1:] -= new[:, :1] * values[:, 1:]
        new += np.array([1e-5] + [1e-4] * FACTORS) * values
        new *= step_size ** 2
        slope += (0.1 * (new - slope)).astype(np.float32)
        largest = np.maximum(0.99 * largest, np.abs(new).max(0))
        values -= (0.1 * slope / (largest + 1e-8)).astype(np.float32)
        bias -= 0.1 * error.sum() / (np.abs(error).sum() + 1e-8)
    return FactorizationMachine(terms, float(bias), values[:, 0], values[:, 1:])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Train on a bounded sample of the labelled documents that are not held out."""
    buckets, held_out = HELD_OUT

    @F.pandas_udf("array<int>")
    def terms_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(text_terms(t)))

    sample = (labels.where("toxic is not null").where(id_bucket(F.col("doc_id"), buckets) != held_out)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_LABELS))
    texts = docs.join(F.broadcast(sample), "doc_id").select(
        "toxic", terms_of(F.coalesce("text", F.lit(""))).alias("terms")).toPandas()
    return train(texts["terms"].tolist(), texts["toxic"].to_numpy())


def toxicity_score(text: Column, machine: FactorizationMachine) -> Column:
    """The machine's score of each text, 0 to 1."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        place = np.full(BUCKETS, -1)
        place[machine.terms] = np.arange(len(machine.terms))
        place = place.tolist()
        known: dict[str, list[int]] = {}
        scores = np.zeros(len(texts))
        for start in range(0, len(texts), TEXTS_PER_STEP):
            part = texts.iloc[start:start + TEXTS_PER_STEP]
            places, lengths = [], []
            for text in part:
                found: set[int] = set()
                for word in set(LETTERS.findall(text.lower())):
                    if word not in known:
                        known[word] = [place[t] for t in word_terms(word) if place[t] >= 0]
                    found.update(known[word])
                places.extend(found)
                lengths.append(len(found))
            rows = np.repeat(np.arange(len(part)), lengths)
            scores[start:start + len(part)] = machine.scores(rows, np.array(places, np.int64), len(part))
        return pd.Series(scores)

    return score(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    machine = learn_toxicity(docs, labels)
    buckets, held_out = HELD_OUT
    scored = docs.select("doc_id", (id_bucket(F.col("doc_id"), buckets) == held_out).alias("held_out"),
                         toxicity_score(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_documents(read_table(spark, root, "documents").select("doc_id", "text"),
                           read_table(spark, root, "labels"))

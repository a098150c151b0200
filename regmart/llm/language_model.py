"""Language-model scores of whole texts, beside those of a word-count model.

The model is a small causal self-attention network that reads and predicts
every subword id of a text, trained in numpy.  Its weights pass over all
training documents in rounds.  In each round every task trains a copy of the
weights on its documents, and the copies are averaged by how many ids they
saw, parameter by parameter, in Spark.  Texts are scored in overlapping
windows, each id once.

A network this small does not remember the words of a large corpus, so a
word's chance is a blend of the network's and of the word's share of the
corpus, each count less a discount that goes to the network.  The chances of
all words add up to at most one.  The word-count model gives every unknown
word the chance of a word seen once, so its own add up to more than one where
many words are new.

Counts of words can outgrow memory, so only the frequent ones, a bounded
number, go to every worker; all others are looked up by a join.

Texts are lower-cased (A-Z) and read as words; an end mark follows the last.
Defined cases: a NULL or empty text is the end mark alone; repeated rows each
give a row; a corpus without training documents gives every known word count
as 0 and scores by the untrained model; other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.llm.attention import Trainer, Weights, flat, initial_weights, shaped, word_log_probabilities
from regmart.llm.common import id_bucket, materialize, read_table
from regmart.llm.subwords import END, IdClasses, Lexicon, Subwords

TOKENIZER = "byte_bpe_50k.json"
HELD_OUT = (7, 2)               # buckets of ids, and the one not learned from
FREQUENT_WORDS = 100_000        # words whose counts go to every worker
DISCOUNT = 0.75                 # taken off every word's count and left to the network
NETWORK_SHARE = 0.4             # of a word's chance that comes from the network at any count
ROUNDS = ((1, 0.01), (15, 0.004))  # sixteenths of the training documents per round, and learning rate
TEXTS_AT_ONCE = 256
COUNTED_AT_ONCE = 2048  # texts whose words are counted together


@lru_cache(1)
def _subwords(tokenizer_json: str) -> Subwords:
    return Subwords(tokenizer_json)


@dataclass(frozen=True, eq=False)
class Corpus:
    """What every worker gets: counts of frequent words, classes of ids, and how a word's chance is blended."""

    table: dict[bytes, int]
    classes: IdClasses
    log_seen: float     # natural log of what one discounted occurrence adds to a word's chance
    log_network: float  # and of the network's part


@lru_cache(1)
def _worker_lexicon(corpus: Corpus, tokenizer_json: str) -> Lexicon:
    """One memory of words per worker process, kept from task to task."""
    return Lexicon(corpus.table, _subwords(tokenizer_json))


def _word_lists(texts: pa.StringArray | pd.Series, at_once: int = TEXTS_AT_ONCE) -> Iterator[pa.ListArray]:
    """The lower-case words of some texts at a time; white space at an end of a text leaves an empty word there."""
    for start in range(0, len(texts), at_once):
        yield pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts[start:start + at_once], pa.string())))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each lower-case word occurs in the texts, counted first within some texts at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in _word_lists(batch["text"], COUNTED_AT_ONCE):
                found = texts.flatten().value_counts()
                yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"])

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "word string, n long").where(
        "word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def id_counts(counts: DataFrame, tokenizer_json: str) -> DataFrame:
    """How often each subword id occurs in the counted words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = _subwords(tokenizer_json)
        for batch in batches:
            if len(batch):
                ids, begin = subwords.cut([w.encode() for w in batch["word"]])
                times = np.repeat(batch["n"].to_numpy(), np.diff(np.append(begin, len(ids))))
                found, place = np.unique(ids, return_inverse=True)
                yield pd.DataFrame({"id": found, "n": np.bincount(place, times).astype(np.int64)})

    return counts.mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def corpus_statistics(counts: DataFrame, ends: int, distinct: int, total: int, tokenizer_json: str) -> Corpus:
    """Statistics of the training documents from the counts of their words and end marks."""
    subwords = _subwords(tokenizer_json)
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    by_id = np.zeros(subwords.end + 1)
    found = id_counts(counts, tokenizer_json).toPandas()  # at most one row per id of the vocabulary
    by_id[found["id"].to_numpy(np.int64)] = found["n"]
    by_id[subwords.end] = ends
    left_over = DISCOUNT * distinct / total if total else 1
    return Corpus({r["word"].encode(): r["n"] for r in frequent} | {END: ends}, IdClasses(by_id, subwords.starts),
                  log((1 - NETWORK_SHARE) / max(1, total)), log(NETWORK_SHARE + (1 - NETWORK_SHARE) * left_over))


def _spelled(lexicon: Lexicon, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Places of all words and ends, where each text begins among them, the ids of each text, and where each word's begin."""
    places = lexicon.places(texts)
    first = np.cumsum([0] + [len(p) for p in places[:-1]])
    places = np.concatenate(places)
    ids, begin = lexicon.spell(places)
    return places, first, np.split(ids, begin[first[1:]]), begin


def train(docs: DataFrame, corpus: Broadcast, tokenizer_json: str) -> Weights:
    """Weights trained on all documents, in rounds of local training and averaging."""
    weights, done = flat(initial_weights(corpus.value.classes.class_share)), 0
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(sum(share for share, _ in ROUNDS)))
    for share, rate in ROUNDS:
        def learn(batches: Iterator[pd.DataFrame], start: np.ndarray = weights, rate: float = rate) -> Iterator[pd.DataFrame]:
            lexicon = _worker_lexicon(corpus.value, tokenizer_json)
            trainer = Trainer(shaped(start), rate)
            for batch in batches:
                for texts in _word_lists(batch["text"]):
                    trainer.learn(corpus.value.classes, _spelled(lexicon, texts)[2])
            if trainer.ids:
                yield pd.DataFrame({"place": np.arange(len(start)), "value": flat(trainer.w).astype(float) * trainer.ids,
                                    "ids": trainer.ids})

        texts = docs.where((part >= done) & (part < done + share)).select(F.coalesce("text", F.lit("")).alias("text"))
        averaged = texts.mapInPandas(learn, "place int, value double, ids long").groupBy("place").agg(
            (F.sum("value") / F.sum("ids")).alias("value")).toPandas()
        if len(averaged):
            weights = averaged.sort_values("place")["value"].to_numpy()
        done += share
    return shaped(weights)


def score_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Scores of every document by the word-count model and by the attention model, as log10 probabilities."""
    buckets, held_out = HELD_OUT
    # Ids travel as text: beside a NULL, pandas would round large numbers.
    docs = docs.select(F.col("doc_id").cast("string"), "text", (id_bucket(F.col("doc_id"), buckets) == held_out).alias("held_out"))
    known = docs.where("not held_out")
    counts = materialize(word_counts(known))
    ends = known.count()
    distinct, occurrences = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    train_tokens = occurrences + ends
    end_known = int(ends > 0)
    distinct += end_known  # the end mark is a distinct token, too
    unit = log10(train_tokens + distinct + 1)
    corpus = docs.sparkSession.sparkContext.broadcast(corpus_statistics(counts, ends, distinct, train_tokens, tokenizer_json))
    weights = train(known, corpus, tokenizer_json)
    log_seen, log_network = corpus.value.log_seen, corpus.value.log_network

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = _worker_lexicon(corpus.value, tokenizer_json)
        for batch in batches:
            done = 0
            for texts in _word_lists(batch["text"]):
                part = batch.iloc[done:done + len(texts)]
                done += len(texts)
                places, first, ids, begin = _spelled(lexicon, texts)
                network = log_network + word_log_probabilities(weights, corpus.value.classes, ids, begin)
                n = lexicon.counts[places]
                with np.errstate(divide="ignore"):
                    blend = np.logaddexp(log_seen + np.log(np.maximum(n - DISCOUNT, 0)), network)
                last = np.append(first[1:], len(n)) - 1
                rare = n == 0
                rare[last] = False
                listed = ~rare
                listed[last] = False
                where = np.flatnonzero(rare)
                cuts = np.searchsorted(where, first[1:])
                names = [lexicon.words[place].decode() for place in places[where]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].array, "held_out": part["held_out"].array,
                    "n_tokens": last - first + 1,
                    "n_frequent": np.add.reduceat(listed, first, dtype=np.int64),
                    "log_counts": np.add.reduceat(np.where(listed, np.log10(n + 1), 0), first),
                    "rare": [names[a:b] for a, b in pairwise((0, *cuts, len(names)))],
                    "network": np.split(network[where], cuts),
                    "score": np.add.reduceat(np.where(rare, 0, blend), first)})

    scored = materialize(docs.withColumn("text", F.coalesce("text", F.lit(""))).mapInPandas(
        score, "doc_id string, held_out boolean, n_tokens long, n_frequent long, log_counts double, rare array<string>, "
               "network array<double>, score double").withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode(F.arrays_zip(F.col("rare").alias("word"), "network")).alias("r")).select("row", "r.*")
    seen = F.log(F.col("n") - DISCOUNT) + log_seen
    found = rare.join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"),
        F.coalesce(F.sum(F.log10(F.col("n") + 1)), F.lit(0.0)).alias("rare_logs"),
        F.sum(F.when(F.col("n").isNull(), F.col("network"))
              .otherwise(seen + F.log1p(F.exp(F.col("network") - seen)))).alias("rare_scores"))
    return scored.drop("rare", "network").join(found, "row", "left").select(
        F.col("doc_id").cast("long"), "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + end_known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0)) + log10(ends + 1) - F.col("n_tokens") * unit).alias("base_score"),
        ((F.col("score") + F.coalesce("rare_scores", F.lit(0.0))) / log(10)).alias("score"))


def document_scores(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents; the tokenizer lies in ``tokenizer_dir``, else in $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return score_texts(read_table(spark, root, "documents"), file.read())

"""Exact token counts by a two-tier lookup of pre-token lengths.

A byte-level BPE tokenizer encodes each pre-token (a word with its leading
space, a number, a run of signs or of white space) on its own, so a text has
as many tokens as its pre-tokens have together.  The lengths of frequent
pre-tokens, learned from a bounded sample, go to every worker as a compact
table; a pre-token that is missing there is encoded once and remembered in the
worker's cache.  Nothing is shuffled, and the sample affects only the speed.

Defined cases: a NULL or empty text has no tokens; special tokens written in a
text count as one token each, as the tokenizer has it by default; repeated
rows each give a row; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regmart.llm.common import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SAMPLE_DOCUMENTS = 4_000   # documents that frequent pre-tokens are learned from, at most
FREQUENT = 20_000          # pre-tokens in the table sent to the workers
CACHED = 1_000_000         # lengths a worker remembers before it starts afresh
# How the tokenizer cuts texts into pre-tokens, and the same spelled out for Latin-1 texts, which is faster.
PRE_TOKENS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
LETTER, NUMBER, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r" \t-\r\x85\xa0"
LATIN_PRE_TOKENS = re.compile(rf" ?[{LETTER}]+|'(?:s|t|re|ve|m|ll|d)| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
                              rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def pre_tokens(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return PRE_TOKENS.findall(text)
    return LATIN_PRE_TOKENS.findall(text)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else from U+0100 on."""
    spare = iter(range(256, 512))
    return [chr(b if 33 <= b <= 126 or 161 <= b <= 255 and b != 173 else next(spare)) for b in range(256)]


class PreTokenLengths(dict):
    """Tokens per pre-token; a missing one is encoded and remembered."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.model = Tokenizer.from_str(tokenizer_json).model
        self.letters = dict(enumerate(byte_letters()))
        special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= CACHED:
            self.clear()
            self.update(self.frequent)
        self[pre_token] = n = len(self.model.tokenize(pre_token.encode().decode("latin-1").translate(self.letters)))
        return n

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, pre_tokens(p))) for p in parts)


@lru_cache(1)
def _worker_lengths(tokenizer_json: str, frequent: tuple[tuple[str, int], ...]) -> PreTokenLengths:
    """One cache per worker process, kept from task to task."""
    return PreTokenLengths(tokenizer_json, dict(frequent))


def frequent_lengths(docs: DataFrame, tokenizer_json: str) -> tuple[tuple[str, int], ...]:
    """Lengths of the most frequent pre-tokens of a bounded sample of the documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter(p for b in batches for t in b["text"] for p in pre_tokens(t))
        yield pd.DataFrame(seen.most_common(FREQUENT), columns=["pre_token", "n"])

    total = docs.count()
    if not total:
        return ()
    sample = docs.where("text is not null").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(total)) < SAMPLE_DOCUMENTS).select("text")
    seen: Counter = Counter()
    for pre_token, n in sample.mapInPandas(count, "pre_token string, n long").toLocalIterator():
        seen[pre_token] += n
    lengths = PreTokenLengths(tokenizer_json, {})
    return tuple((p, lengths[p]) for p, _ in seen.most_common(FREQUENT))


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    frequent = frequent_lengths(docs, tokenizer_json)

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(_worker_lengths(tokenizer_json, frequent).count).astype("int64")

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")
                       ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; the tokenizer lies in ``tokenizer_dir``, else in $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return count_tokens(read_table(spark, root, "documents").select("doc_id", "text"), file.read())

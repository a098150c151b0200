"""Importance resampling against a plain version on small documents made up for the test."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest

from regmart.llm import target_resampling
from test_text_operators import COLUMNS, ROWS, prose

TARGET = [(1, prose(3, 60)), (2, None), (3, "É4 x!"), (3, prose(8, 200))]


def plain_features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(rows, target):
    corpus = Counter(b for _, t in rows for b in plain_features(t)[1])
    wanted = Counter(b for _, t in target for b in plain_features(t)[1])
    s, t = corpus.total() + 10000, wanted.total() + 10000
    out = []
    for doc_id, text in rows:
        n, buckets = plain_features(text)
        gains = [floor(1000 * log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in buckets]
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = floor(sum(gains) / len(gains)) if gains else 0
        out.append((n, doc_id, len(buckets), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))))
    eligible = sorted((-score, i) for n, i, _, _, score in out if n >= 20)
    ranks = {i: rank + 1 for rank, (_, i) in enumerate(eligible[:len(eligible) * 25 // 100])}
    return {(i, m, weight, score, ranks.get(i)) for _, i, m, weight, score in out}


@pytest.mark.parametrize("piece", [1 << 22, 50])
def test_resampling(spark, monkeypatch, piece):
    monkeypatch.setattr(target_resampling, "PIECE", piece)
    docs = spark.createDataFrame(ROWS[:70], COLUMNS)
    target = spark.createDataFrame(TARGET, "item_id long, text string")
    found = target_resampling.resample(docs, target)
    assert {tuple(r) for r in found.collect()} == plain_resample([r[:2] for r in ROWS[:70]], TARGET)
    drawn = target_resampling.drawn_documents(docs, target)
    assert drawn.columns == docs.columns and drawn.count() == found.where("rank is not null").count() > 10


def test_pieces_change_nothing(monkeypatch):
    texts = [r[1] for r in ROWS[60:]] + ["a\0b \0 c", "ends in é", "é begins"]
    whole = [sorted(zip(owner.tolist(), buckets.tolist())) for _, owner, buckets in target_resampling.features(texts)]
    monkeypatch.setattr(target_resampling, "PIECE", 7)
    pieces = [pair for _, owner, buckets in target_resampling.features(texts) for pair in zip(owner.tolist(), buckets.tolist())]
    assert [sorted(pieces)] == whole
    assert whole == [sorted((i, b) for i, t in enumerate(texts) for b in plain_features(t)[1])]


def test_odd_tables(spark):
    docs = spark.createDataFrame(ROWS, COLUMNS)
    none = spark.createDataFrame([], "item_id long, text string")
    assert target_resampling.resample(docs, none).count() == len(ROWS)
    assert target_resampling.resample(docs.limit(0), none).count() == 0
    ranks = sorted(r["rank"] for r in target_resampling.resample(docs, none).collect() if r["rank"])
    assert ranks == list(range(1, len(ranks) + 1))

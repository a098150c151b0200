"""Personal-data spans against plain patterns and planted spans; all persons and numbers are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from regmart.llm import personal_data
from test_text_operators import COLUMNS, ROWS, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def right(kind, found):
        digits = re.sub(r"[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if right(kind, m[0])]


def test_fixed_patterns():
    rng = random.Random(3)
    pieces = ["a@b.c", "@", ".", "-", " ", "+1 ", "(", ")", "4", "12", "255", "300.", "1.2.3.4", "4111 1111-1111 1111", "x", "é", "5105105105105100", "+", "%", "@h-o.st", "\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 25))) for _ in range(20_000)]
    texts += ["a.b+c@d.e@f.g", "@b.c@x.y z@z", "1.2.3.4.5.6.7.8", "001.002.003.0004", "", "1" * 5000 + ".2.3.4"[:0]]
    for text in texts:
        assert personal_data.written(personal_data.base_spans(text)) == ",".join(plain_spans(text)), text


def test_scan(spark):
    docs = spark.createDataFrame(ROWS, COLUMNS)
    found = personal_data.scan_personal_data(docs).collect()
    assert len(found) == len(ROWS) and {r["spans"] for r in found} == {""} and {r["base_sha256"] for r in found} == {sha256(b"").hexdigest()}
    assert personal_data.scan_personal_data(docs.limit(0)).count() == 0


def test_learned_spans(spark):
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    cue = lambda: rng.choice(["phone", "call", "tel", "mobile"])
    texts = []
    for i in range(1500):
        text = prose(i, 30)
        if i % 5 == 0:
            text += f" email {prose(i, 1)}@{prose(i + 1, 1)}.com or {cue()} +1 ({digits(3)}) 555-{digits(4)}"
        if i % 5 == 1:
            text += f" {cue()} ({digits(3)}) 555-{digits(4)} {prose(i, 3)}"
        if i % 5 == 2:
            text += f" order {digits(9)} of 2024-{10 + i % 3}-{10 + i % 18} {prose(i, 3)}"
        texts.append((i, text))
    found = {r["doc_id"]: r for r in personal_data.scan_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for i, text in texts:
        base = plain_spans(text)
        assert found[i]["base_sha256"] == sha256(",".join(base).encode()).hexdigest()
        added = [f"learned:{m.start()}:{m.end()}" for m in re.finditer(r"\([0-9]{3}\) 555-[0-9]{4}", text)] if i % 5 == 1 else []
        assert found[i]["spans"] == ",".join(base + added), text


def test_cards_side_by_side(spark):
    def card(i):
        digits = f"4{i * 7919 % 10 ** 14:014}"
        return next(digits + c for c in "0123456789" if personal_data.luhn(digits + c))

    texts = [(i, f"{prose(i, 9)} {card(i)} {prose(i, 2)}" if i % 3 else f"{prose(i, 9)} {i * 104729 + 10 ** 15} {i}") for i in range(600)]
    texts.append((600, f"{card(1)} {card(2)}"))
    found = personal_data.scan_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).where("doc_id = 600").first()
    assert (found["n_card"], found["spans"]) == (0, "learned:0:16,learned:17:33")


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "a.@" * 100_000, "+1 " * 100_000, "1 " * 150_000, "A" * 300_000 + "@"):
        list(personal_data.candidates(text, personal_data.base_spans(text)))
    text = "a@b.cd, (415) 555-0100; " * 50_000
    assert len(list(personal_data.candidates(text, personal_data.base_spans(text)))) == 50_000


def test_reliable_labelers_outweigh_others():
    rng, counts = random.Random(1), {}
    right = (0.95, 0.9, 0.6, 0.8)
    for _ in range(20_000):
        truth = int(rng.random() < 0.3)
        voted = tuple(truth if rng.random() < p else 1 - truth for p in right)
        counts[voted] = counts.get(voted, 0) + 1
    share, chances = personal_data.reliabilities(counts)
    assert abs(share - 0.3) < 0.03
    assert all(abs(chances[i, t, t] - p) < 0.03 for i, p in enumerate(right) for t in (0, 1))

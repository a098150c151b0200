"""Personal data in texts: fixed patterns, and a span classifier trained by weak supervision.

Fixed patterns find mail addresses, IP addresses, card numbers and international
phone numbers.  Other spans may be personal, too: national phone numbers,
identity numbers, bank accounts, disguised mail addresses.  Labelers vote on every
such candidate and on the patterns' matches: a regular expression for the form, a
check of digits, a gazetteer of known domains, calling codes and issuers, and the words
before it.  Expectation-maximisation over how often each combination of votes
occurs in the whole corpus estimates how reliable the labelers are; the chances it gives
train a logistic classifier on form and surroundings, which decides on the candidates.

Defined cases: a NULL or empty text has no spans; a corpus without candidates adds
nothing to the fixed patterns; repeated rows each give a row; an empty table
gives no rows; texts are read whole, in time that grows with their length;
other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.llm.common import materialize, read_table

KINDS = ("email", "ip", "card", "phone", "learned")
LEARNED = KINDS.index("learned")

HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

CANDIDATES = (
    re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}\x20?(?:@|[(\[]at[)\]])\x20?[a-z0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[a-z0-9-]{1,63}){0,5}", re.I | re.A),
    # Cards side by side, which the fixed pattern reads as one long number and drops.
    re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])"),
    re.compile(r"(?<![\w.,:/+-])\(?[0-9][0-9\x20().-]{5,30}[0-9](?!\w)", re.A),
    re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)", re.A),
)
FORMS = re.compile(  # national phone and identity numbers
    r"\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,5}[\x20.-][0-9]{3,4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"
    r"|[0-9]{2}(?:[\x20.][0-9]{2}){4}|[\w.%+-]+\x20?[(\[]at[)\]].*", re.I | re.A)
ORDINARY = re.compile(  # dates, ranges of years, amounts, plain counts
    r"[0-9]{4}[-.][0-9]{1,2}[-.][0-9]{1,2}|[0-9]{1,2}[-.][0-9]{1,2}[-.][0-9]{4}|[0-9]{4}\x20?-\x20?[0-9]{4}"
    r"|[0-9]{1,3}(?:[.\x20][0-9]{3})+(?:\.[0-9]+)?|[0-9]{1,12}(?:\.[0-9]+)?", re.A)
# Words that often stand before personal data, and before other numbers, in English, French, German and Spanish.
CUES = frozenset("account address call card cell contact email fax iban ip mail mobile phone reach sms ssn tel telephone "
                 "whatsapp appelez carte compte courriel portable téléphone anrufen handy karte konto telefon "
                 "correo cuenta llame móvil tarjeta teléfono".split())
OTHER_CUES = frozenset("article chapter code date id invoice isbn issue item number order page part price ref reference section "
                       "serial total version year commande facture numéro prix référence bestellung nummer preis rechnung "
                       "seite factura número pedido precio página".split())
DOMAINS = frozenset("com org net edu gov io info biz de fr es uk it nl br mx pt ch at be us ca au".split())
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49",
                 "51", "52", "54", "55", "56", "57", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86", "90", "91")
ISSUERS = ("34", "35", "36", "37", "4", "51", "52", "53", "54", "55", "6011", "65")

# How often each labeler is taken to be right at first (form, check digits, gazetteer, context), and the weight of that in votes.
EXPECTED, EXPECTED_VOTES = (0.8, 0.95, 0.7, 0.8), 20
LABELERS = len(EXPECTED)
PERSONAL, NOT, ABSTAIN = 1, 0, 2      # votes
FEATURES = 1 << 12                    # hashed features of the classifier
SAMPLE_SPANS = 20_000                 # spans that the classifier is trained on, at most
THRESHOLD = 0.9                       # chance from which a candidate is reported
WORD = re.compile(r"\w+")
LEAST_DIGITS = 7                      # of a candidate that is no mail address
AROUND = 60                           # characters before a span in which cues are looked for

Span = tuple[int, int, int]  # place of the kind in KINDS, start, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def account_number(text: str) -> bool:
    """Whether an international bank account number has the right remainder."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by kind, then start."""
    spans, end = [], 0
    for m in HOST.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in MAILBOX:
            start -= 1
        if start < m.start():
            end = m.end()
            spans.append((0, start, end))
    spans += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := only_digits(m[0])) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    return spans + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(only_digits(m[0])) <= 15]


def candidates(text: str, found: list[Span]) -> Iterator[tuple[int, int]]:
    """Spans that may be personal data beside those found, none overlapping another."""
    taken = bytearray(len(text))
    for a, b in [s[1:] for s in found]:
        taken[a:b] = b"\1" * (b - a)
    for pattern in CANDIDATES:
        for m in pattern.finditer(text):
            a, b = m.span()
            if 1 not in taken[a:b] and ("@" in m[0] or "at" in m[0].lower() or len(only_digits(m[0])) >= LEAST_DIGITS):
                taken[a:b] = b"\1" * (b - a)
                yield a, b


def votes(text: str, start: int, end: int, matched: bool) -> list[int]:
    """What each labeler says of a span: PERSONAL, NOT or ABSTAIN."""
    span, digits = text[start:end], only_digits(text[start:end])
    form = PERSONAL if matched or FORMS.fullmatch(span) else NOT if ORDINARY.fullmatch(span) else ABSTAIN
    check = ABSTAIN
    if span[:2].isalpha() and span[2:4].isdigit() and "@" not in span:
        check = PERSONAL if account_number(span.replace(" ", "")) else NOT
    elif 13 <= len(digits) <= 19 and "@" not in span:
        check = PERSONAL if luhn(digits) else NOT
    if "@" in span or "at" in span:
        known = span.rstrip(")]").lower().replace(" ", ".").rpartition(".")[2] in DOMAINS
    elif span[0] == "+":
        known = digits.startswith(CALLING_CODES)
    else:
        known = digits.startswith(ISSUERS) if 13 <= len(digits) <= 19 else None
    before = {w.lower() for w in WORD.findall(text[max(0, start - AROUND):start])[-4:]}
    context = PERSONAL if before & CUES else NOT if before & OTHER_CUES else ABSTAIN
    return [form, check, ABSTAIN if known is None else PERSONAL if known else NOT, context]


def features(text: str, start: int, end: int, voted: Sequence[int]) -> list[int]:
    """Hashed features of a span: its shape, the words around it, and the votes."""
    span = text[start:end]
    shape = re.sub(r"[0-9]", "0", re.sub(r"[^\W\d]+", "a", span[:40]))
    before = WORD.findall(text[max(0, start - AROUND):start])[-2:]
    named = [f"shape {shape}", f"runs {re.sub('0+', '0', shape)}", f"length {min(len(span), 40) // 4}"]
    named += [f"before {w.lower()}" for w in before] + [f"vote {i} {v}" for i, v in enumerate(voted)]
    return sorted({crc32(f.encode()) % FEATURES for f in named})


def reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> tuple[float, np.ndarray]:
    """Share of personal spans, and the labelers' chances of each vote on ordinary and on personal spans."""
    voted = np.array(list(counts), np.int64).reshape(-1, LABELERS)
    weight = np.array(list(counts.values()), float)
    cast = np.stack([voted == NOT, voted == PERSONAL], 2).astype(float)  # abstentions say nothing
    expected = np.array([[[p, 1 - p], [1 - p, p]] for p in EXPECTED])  # labeler, truth, vote
    share, chances = 0.5, expected
    for _ in range(rounds):
        personal = posterior(share, chances, voted)
        truth = np.stack([1 - personal, personal], 1) * weight[:, None]
        share = (truth[:, 1].sum() + 1) / (weight.sum() + 2)
        chances = np.einsum("nt,nlv->ltv", truth, cast) + EXPECTED_VOTES * expected
        chances /= chances.sum(2, keepdims=True)
    return share, chances


def posterior(share: float, chances: np.ndarray, voted: np.ndarray) -> np.ndarray:
    """Chance that spans with these votes are personal."""
    odds = np.full(len(voted), np.log(share / (1 - share)))
    for labeler in range(LABELERS):
        for vote in (NOT, PERSONAL):
            odds += (voted[:, labeler] == vote) * np.log(chances[labeler, 1, vote] / chances[labeler, 0, vote])
    return 1 / (1 + np.exp(-odds))


def train_classifier(spans: list[list[int]], personal: np.ndarray, rounds: int = 300, rate: float = 0.1) -> np.ndarray:
    """Logistic weights of the hashed features, the last one being the constant, from chances instead of labels."""
    row = np.repeat(np.arange(len(spans)), [len(s) for s in spans])
    column = np.concatenate([np.asarray(s, np.int64) for s in spans])
    weights, first, second = np.zeros((3, FEATURES + 1))
    for step in range(1, rounds + 1):
        error = chance(weights, row, column, len(spans)) - personal
        slope = np.append(np.bincount(column, error[row], FEATURES), error.sum()) / len(spans) + 1e-4 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


def chance(weights: np.ndarray, row: np.ndarray, column: np.ndarray, n: int) -> np.ndarray:
    return 1 / (1 + np.exp(-(weights[-1] + np.bincount(row, weights[column], n))))


def written(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


SPANS = "doc_id long, base array<struct<kind:int,start:int,end:int>>, others array<struct<start:int,end:int,votes:array<int>,features:array<int>>>, matched array<struct<votes:array<int>,features:array<int>>>"
SPAN_TYPES = pa.schema([
    ("doc_id", pa.int64()),
    ("base", pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))),
    ("others", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))]))),
    ("matched", pa.list_(pa.struct([("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))])))])


def find_spans(docs: DataFrame) -> DataFrame:
    """Matches of the fixed patterns and other candidates of every document, with votes and features."""
    def judged(text: str, start: int, end: int, matched: bool) -> dict:
        voted = votes(text, start, end, matched)
        return {"votes": voted, "features": features(text, start, end, voted)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = base_spans(text or "")
                rows.append({
                    "doc_id": doc_id, "base": [dict(zip(("kind", "start", "end"), s)) for s in found],
                    "others": [{"start": a, "end": b} | judged(text, a, b, False) for a, b in candidates(text or "", found)],
                    "matched": [judged(text, a, b, True) for _, a, b in found]})
            yield pa.RecordBatch.from_pylist(rows, SPAN_TYPES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, SPANS)


def learn_classifier(spans: DataFrame) -> np.ndarray | None:
    """The span classifier, from the votes on all spans; None if there is nothing to decide on."""
    judged = spans.select(F.explode(F.concat("matched", F.transform("others", lambda s: F.struct(s["votes"], s["features"])))).alias("span"))
    counts = {tuple(r["votes"]): r["count"] for r in judged.groupBy(F.col("span.votes").alias("votes")).count().collect()}
    if not spans.where(F.size("others") > 0).limit(1).count():
        return None
    share, chances = reliabilities(counts)
    sample = (judged.groupBy("span").count().orderBy(F.xxhash64("span"), "span").limit(SAMPLE_SPANS).select("span.*").collect())
    return train_classifier([r["features"] for r in sample], posterior(share, chances, np.array([r["votes"] for r in sample])))


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of every document, counted by kind, with a digest of those of the fixed patterns."""
    spans = materialize(find_spans(docs))  # holds no texts
    weights = learn_classifier(spans)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                base, others = [tuple(s.values()) for s in row["base"]], row["others"]
                if others:
                    lengths = [len(s["features"]) for s in others]
                    chances = chance(weights, np.repeat(np.arange(len(others)), lengths), np.concatenate([s["features"] for s in others]), len(others))
                    others = sorted((LEARNED, s["start"], s["end"]) for s, p in zip(others, chances) if p >= THRESHOLD)
                kinds = [kind for kind, _, _ in base]
                rows.append({"doc_id": row["doc_id"], **{f"n_{name}": kinds.count(i) for i, name in enumerate(KINDS[:LEARNED])},
                             "base_sha256": sha256(written(base).encode()).hexdigest(), "spans": written(base + others)})
            yield pa.RecordBatch.from_pylist(rows, FOUND_TYPES)

    return spans.select("doc_id", "base", "others").mapInArrow(decide, FOUND)


FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
FOUND_TYPES = pa.schema([(name, pa.int64()) for name in ("doc_id", "n_email", "n_ip", "n_card", "n_phone")]
                        + [("base_sha256", pa.string()), ("spans", pa.string())])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return scan_personal_data(read_table(spark, root, "documents"))

"""Secrets in texts: fixed patterns plus credential formats learned by grammar inference.

Fixed patterns find assignments, access keys and long hexadecimal runs.  Their
matches in all documents also serve as labelled credentials: the shapes of a
bounded sample of them, and of ordinary runs, are each put into a prefix
tree whose statistically compatible states are merged (Hoeffding test) into a
probabilistic automaton.  Every other run of 8 or more credential characters is
scored by both automata and reported when it is far likelier a credential.

Defined cases: a NULL or empty text has no spans; a corpus without any
credential adds nothing to the fixed patterns; repeated rows each give a row;
an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import log, sqrt
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmart.llm.common import materialize, read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "learned")

SAMPLE_DOCUMENTS = 20_000  # documents whose ordinary runs are used for learning, at most
SAMPLE_RUNS = 5_000        # credentials, and as many long and as many short other runs, that the automata are built from, at most
LONGEST = 512              # characters of the runs that are learned from; longer ones, such as embedded images, are only scored
LONG = 16                  # characters of a long run; short ones are mostly words and would crowd long ones out of the sample
MERGE_ERROR = 0.05         # error probability of the test that keeps two states apart
MARGIN = 12.0              # log-odds from which a run counts as a credential

# Symbols of the automata: hexadecimal letters, other small letters, capitals, digits, the rest.
SHAPE = str.maketrans({c: s for chars, s in (("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"),
                                             ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A"), ("0123456789", "0"), ("+/_=-.", "-"))
                       for c in chars})

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start, then kind."""
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    return sorted(spans)


class State:
    __slots__ = ("count", "ends", "flow", "next")

    def __init__(self):
        self.count, self.ends = 0, 0
        self.flow: dict[str, int] = {}
        self.next: dict[str, State] = {}


def prefix_tree(runs: Iterable[str]) -> State:
    root = State()
    for run in runs:
        state = root
        for symbol in run:
            state.count += 1
            state.flow[symbol] = state.flow.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, State())
        state.count += 1
        state.ends += 1
    return root


def compatible(a: State, b: State) -> bool:
    """Whether the two states' futures may follow one distribution, by a Hoeffding bound on every frequency."""
    scale, pairs = sqrt(0.5 * log(2 / MERGE_ERROR)), [(a, b)]
    while pairs:
        a, b = pairs.pop()
        bound = scale * (1 / sqrt(a.count) + 1 / sqrt(b.count))
        if bound >= 1:  # too few runs to tell them apart, here or further on
            continue
        if abs(a.ends / a.count - b.ends / b.count) > bound:
            return False
        for symbol in a.flow.keys() | b.flow.keys():
            if abs(a.flow.get(symbol, 0) / a.count - b.flow.get(symbol, 0) / b.count) > bound:
                return False
            if symbol in a.next and symbol in b.next:
                pairs.append((a.next[symbol], b.next[symbol]))
    return True


def fold(into: State, tree: State) -> None:
    """Add a subtree's counts to a state and the states after it."""
    pairs = [(into, tree)]
    while pairs:
        a, b = pairs.pop()
        a.count += b.count
        a.ends += b.ends
        for symbol, child in b.next.items():
            a.flow[symbol] = a.flow.get(symbol, 0) + b.flow[symbol]
            if symbol in a.next:
                pairs.append((a.next[symbol], child))
            else:
                a.next[symbol] = child


# Per state: symbol to log probability and next state; "" is the end of a run, "?" any symbol not seen there.
Automaton = list[dict[str, tuple[float, int]]]


def infer_automaton(runs: Iterable[str]) -> Automaton:
    """Merge compatible prefix-tree states, breadth first, into a probabilistic automaton."""
    kept = [prefix_tree(runs)]
    for state in kept:  # grows while it is read
        for symbol, child in sorted(state.next.items()):
            if any(child is k for k in kept):
                continue
            same = next((k for k in kept if compatible(k, child)), None)
            if same is None:
                kept.append(child)
            else:
                state.next[symbol] = same
                fold(same, child)
    # Folding can hang new states on one that was already read.
    place = {id(s): i for i, s in enumerate(kept)}
    for state in kept:
        for child in state.next.values():
            if id(child) not in place:
                place[id(child)] = len(kept)
                kept.append(child)
    return [{s: (log(n / k.count), place[id(k.next[s])]) for s, n in k.flow.items()}
            | {"": (log(max(k.ends, 0.5) / k.count), i), "?": (log(0.5 / (k.count + 1)), i)} for i, k in enumerate(kept)]


def log_likelihood(automaton: Automaton, run: str) -> float:
    state, total = 0, 0.0
    for symbol in run:
        known = automaton[state]
        step, state = known.get(symbol) or known["?"]
        total += step
    return total + automaton[state][""][0]


def other_runs(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Runs of credential characters that no span overlaps."""
    for run in RUN.finditer(text):
        if not any(start < run.end() and run.start() < end for start, _, end in spans):
            yield run


def labelled_runs(text: str, ordinary: bool) -> list[tuple[bool, int, str]]:
    """Credentials and, if ``ordinary``, other runs of a text: whether it is a credential, its hash and its shape."""
    spans = base_spans(text)
    secrets = [text[a:b] if kind else ASSIGN.match(text, a)[2] for a, kind, b in spans]
    runs = [(True, s) for s in secrets] + [(False, m[0]) for m in (other_runs(text, spans) if ordinary else ())]
    return [(secret, crc32(run.encode()), run.translate(SHAPE)) for secret, run in runs if len(run) <= LONGEST]


def learn_formats(docs: DataFrame) -> tuple[Automaton, Automaton] | None:
    """Automata of credentials, sampled from those of all documents, and of other runs; None without credentials."""
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([r for row in zip(batch["text"], batch["ordinary"]) for r in labelled_runs(*row)], columns=["secret", "key", "run"])

    total = docs.count()
    if not total:
        return None
    texts = docs.where("text is not null").select(
        "text", (F.pmod(F.xxhash64("doc_id", "text"), F.lit(total)) < SAMPLE_DOCUMENTS).alias("ordinary"))
    runs = materialize(texts.mapInPandas(label, "secret boolean, key long, run string").distinct())
    pick = lambda which: [r[0] for r in runs.where(which).select("run").orderBy(F.xxhash64("key"), "run")
                          .limit(SAMPLE_RUNS).collect()]
    secrets = pick("secret")
    others = pick(f"not secret and length(run) >= {LONG}") + pick(f"not secret and length(run) < {LONG}")
    return (infer_automaton(secrets), infer_automaton(others)) if secrets and others else None


def span_finder(formats: tuple[Automaton, Automaton] | None) -> Callable[[str], tuple[list[Span], list[Span]]]:
    """A function from a text to its base spans and all its spans."""
    def credential(shape: str) -> bool:
        return log_likelihood(formats[0], shape) - log_likelihood(formats[1], shape) >= MARGIN

    remembered = lru_cache(100_000)(credential)

    def find(text: str) -> tuple[list[Span], list[Span]]:
        spans = base_spans(text)
        if formats is None:
            return spans, spans
        learned = [(m.start(), 3, m.end()) for m in other_runs(text, spans)
                   if (remembered if len(m[0]) <= LONGEST else credential)(m[0].translate(SHAPE))]
        return spans, sorted(spans + learned) if learned else spans

    return find


def written(spans: Iterable[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Spans of every document, counted by kind, with a digest of those of the fixed patterns."""
    formats = learn_formats(docs)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = span_finder(formats)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base, spans = find(text)
                kinds = [kind for _, kind, _ in base]
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2),
                             hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
            found = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    # Ids travel as text: beside a NULL, pandas would round large numbers.
    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(
        scan, "doc_id string, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

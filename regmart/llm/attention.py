"""A small causal self-attention model over subword ids, in numpy.

One attention head looks back over a window of ids and predicts the class of
the next one; within its class, an id has its share of the corpus.  The chance
of a word is that of its ids, given that a word starts, and of a new word
starting after them.  So the chances of all words add up to at most one.
"""

from __future__ import annotations

from math import gcd

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from regmart.llm.subwords import CLASSES, HALF, IdClasses

WIDTH = 16      # of an id's vector
WINDOW = 32     # positions attended to at once
FRESH = 24      # positions scored per window; those before them are context
BATCH = 128     # windows computed at once
# An id's vector is that of its rank modulo NEAR plus, beyond the first NEAR ranks, that of its rank's block.
NEAR, BLOCKS = 1024, 64  # powers of two

Weights = dict[str, np.ndarray]
CAUSAL = np.tri(WINDOW, dtype=np.float32)  # a position sees itself and those before it


def initial_weights(class_share: np.ndarray | None = None) -> Weights:
    """Weights that start from the classes' shares of the corpus."""
    rng = np.random.default_rng(7)
    shapes = {"ids": (NEAR, WIDTH), "blocks": (BLOCKS, WIDTH), "places": (WINDOW, WIDTH), "query": (WIDTH, WIDTH),
              "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "mix": (WIDTH, WIDTH),
              "out": (WIDTH, CLASSES), "bias": (CLASSES,)}
    weights = {name: rng.normal(0, 0.3 if name in ("ids", "query", "key", "value") else 0.05, shape).astype(np.float32)
               for name, shape in shapes.items()}
    if class_share is not None:
        weights["bias"] = np.log(class_share).astype(np.float32)
    return weights


def flat(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def _named(values: np.ndarray) -> Weights:
    """The weights as views of one array that holds them all."""
    like = initial_weights()
    parts = np.split(values, np.cumsum([w.size for w in like.values()])[:-1])
    return {name: part.reshape(w.shape) for (name, w), part in zip(like.items(), parts)}


def shaped(values: np.ndarray) -> Weights:
    return _named(values.astype(np.float32))


def _exp(scores: np.ndarray) -> None:
    if max(scores.max(initial=0), -scores.min(initial=0)) > 60:
        np.clip(scores, -60, 60, out=scores)
    np.exp(scores, out=scores)


def _times(a: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """A product over the last axis as one large matrix product instead of one per window."""
    return (a.reshape(-1, a.shape[-1]) @ matrix).reshape(*a.shape[:-1], -1)


def _sums(a: np.ndarray) -> np.ndarray:
    """Sums over the last axis; a matrix product is faster than a sum over a short axis."""
    return (a.reshape(-1, a.shape[-1]) @ np.ones(a.shape[-1], a.dtype)).reshape(*a.shape[:-1], 1)


def _turned(a: np.ndarray) -> np.ndarray:
    """Every window's matrix transposed in memory; small matrix products are much faster on such copies than on views."""
    return np.ascontiguousarray(a.transpose(0, 2, 1))


def _with_ones(rows: np.ndarray) -> np.ndarray:
    """Rows with a 1 at their end, so that one matrix product also adds the bias or finds its slope."""
    longer = np.ones((len(rows), rows.shape[1] + 1), rows.dtype)
    longer[:, :-1] = rows
    return longer


def _sums_by_row(rows: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    return np.stack([np.bincount(rows, column, count) for column in vectors.T.astype(float, order="C")], axis=1)


def _slope(inputs: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Slope of the matrix between inputs and errors; products of short pieces are faster than one over all rows."""
    piece = gcd(len(inputs), 256)
    cut = [a.reshape(-1, piece, a.shape[-1]) for a in (inputs, errors)]
    return (cut[0].transpose(0, 2, 1) @ cut[1]).sum(0)


def _parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ids given by rank, the rows of the two vectors that make up theirs; BLOCKS stands for no second one."""
    return rows & NEAR - 1, np.where(rows < NEAR, BLOCKS, rows // NEAR & BLOCKS - 1)


def _products(w: Weights) -> tuple[np.ndarray, np.ndarray]:
    """What turns a vector into its query for other vectors, and what is seen into its share of the hidden state."""
    return w["query"] @ w["key"].T * np.float32(WIDTH ** -0.5), w["value"] @ w["mix"]


def _forward(w: Weights, rows: np.ndarray, fresh: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Inputs, queries, attention, what it sees and the hidden states for windows of ids, given by rank.

    Queries and what follows from them are computed for the last ``fresh`` positions only.
    """
    to_query, to_hidden = _products(w)
    near, block = _parts(rows)
    x = w["ids"].take(near, 0)
    x += np.concatenate((w["blocks"], np.zeros_like(w["blocks"][:1]))).take(block, 0)
    x += w["places"]
    late = x[:, WINDOW - fresh:]
    q = _times(late, to_query)
    attention = q @ _turned(x)
    _exp(attention)
    attention *= CAUSAL[WINDOW - fresh:]
    seen = attention @ x
    total = _sums(attention)
    seen /= total
    return x, q, attention, total, seen, late + _times(seen, to_hidden)


def _class_shares(w: Weights, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unscaled class probabilities, and their sums over all classes and over those that start words."""
    scores = _with_ones(hidden) @ np.concatenate((w["out"], w["bias"][None]))
    _exp(scores)
    return scores, np.concatenate((_sums(scores), scores[:, :HALF] @ np.ones((HALF, 1), scores.dtype)), axis=1)


def windows(ids: np.ndarray, fresh: int = FRESH) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of a text's ids and, for their last ``fresh`` positions, the ids that follow (-1: none).

    The end mark, a text's last id, also fills the positions before its first.
    """
    count = -(-len(ids) // fresh)
    padded = np.full(count * fresh + WINDOW - fresh + 1, ids[-1], np.int64)
    padded[WINDOW - fresh + 1:][:len(ids)] = ids
    follow = np.full(count * fresh, -1, np.int64)
    follow[:len(ids)] = ids
    return sliding_window_view(padded[:-1], WINDOW)[::fresh], follow.reshape(count, fresh)


def all_windows(texts: list[np.ndarray], fresh: int = FRESH) -> tuple[np.ndarray, np.ndarray]:
    """The windows of several texts, one after another."""
    cut = [windows(ids, fresh) for ids in texts]
    return np.concatenate([c[0] for c in cut]), np.concatenate([c[1] for c in cut])


def log_probabilities(w: Weights, classes: IdClasses, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For every id of all texts, natural logs of its probability and of the chance that a word starts there.

    Every id is scored once, in batches over all texts.
    """
    inputs, follow = all_windows(texts)
    found = np.empty((2, follow.size))
    for i in range(0, len(inputs), BATCH):
        hidden = _forward(w, classes.rank.take(inputs[i:i + BATCH]), FRESH)[-1].reshape(-1, WIDTH)
        wanted = follow[i:i + BATCH].ravel()
        shares, sums = _class_shares(w, hidden)
        part = found[:, i * FRESH:i * FRESH + len(wanted)]
        part[0] = np.log(shares[np.arange(len(wanted)), classes.group[wanted]] / sums[:, 0]) + classes.within[wanted]
        part[1] = np.log(sums[:, 1] / sums[:, 0])
    real = follow.ravel() >= 0
    return found[0, real], found[1, real]


def word_log_probabilities(w: Weights, classes: IdClasses, texts: list[np.ndarray], begin: np.ndarray) -> np.ndarray:
    """Natural log probability of every word of all texts, given where each word's ids begin among all ids."""
    found, start = log_probabilities(w, classes, texts)
    start = start[begin]
    # A word ends where the next one starts; nothing follows a text's end mark.
    ends = np.append(start[1:], 0)
    ends[np.searchsorted(begin, np.cumsum(list(map(len, texts)))) - 1] = 0
    return np.add.reduceat(found, begin) - start + ends


class Trainer:
    """Adam steps on the windows of texts."""

    def __init__(self, weights: Weights, rate: float):
        self.rate, self.steps, self.ids = rate, 0, 0
        self.values = flat(weights)
        self.moments = np.zeros((2, len(self.values)), self.values.dtype)
        self.w, self.first = _named(self.values), _named(self.moments[0])

    def learn(self, classes: IdClasses, texts: list[np.ndarray]) -> None:
        inputs, follow = all_windows(texts, WINDOW)
        self.ids += sum(map(len, texts))
        for i in range(0, len(inputs), BATCH):
            wanted = follow[i:i + BATCH].ravel()
            self._step(classes.rank.take(inputs[i:i + BATCH]), np.where(wanted >= 0, classes.group[wanted], -1))

    def _step(self, rows: np.ndarray, wanted: np.ndarray) -> None:
        w = self.w
        to_query, to_hidden = _products(w)
        x, q, attention, total, seen, hidden = _forward(w, rows)
        flat_of = lambda a: a.reshape(-1, a.shape[-1])
        real = wanted >= 0
        # Errors stay unscaled: their scale is applied to the short vectors that they are multiplied by.
        error, sums = _class_shares(w, flat_of(hidden))
        error[np.arange(len(wanted)), wanted] -= sums[:, 0]
        scale = (real / (max(1, real.sum()) * sums[:, 0])).astype(np.float32)[:, None]
        d_hidden = ((error @ w["out"].T) * scale).reshape(hidden.shape)
        d_seen = _times(d_hidden, to_hidden.T)
        d_seen /= total
        d_attention = d_seen @ _turned(x)
        d_attention -= _sums(d_seen * seen)
        d_attention *= attention
        d_q = d_attention @ x
        each = flat_of(d_hidden + _times(d_q, to_query.T) + d_attention.transpose(0, 2, 1) @ q + attention.transpose(0, 2, 1) @ d_seen)
        d_to_query = flat_of(x).T @ flat_of(d_q) * np.float32(WIDTH ** -0.5)
        d_to_hidden = flat_of(seen).T @ flat_of(d_hidden)
        near, block = _parts(rows.ravel())
        far = np.flatnonzero(block < BLOCKS)
        slope = flat({
            "ids": _sums_by_row(near, each, NEAR),
            "blocks": _sums_by_row(block[far], each.take(far, 0), BLOCKS),
            "places": each.reshape(x.shape).sum(0), "query": d_to_query @ w["key"], "key": d_to_query.T @ w["query"],
            "value": d_to_hidden @ w["mix"].T, "mix": w["value"].T @ d_to_hidden,
            "out": _slope(flat_of(hidden) * scale, error), "bias": scale[:, 0] @ error}).astype(self.values.dtype)
        self.steps += 1
        first, second = self.moments
        first += 0.1 * (slope - first)
        second += 0.01 * (slope ** 2 - second)
        self.values -= self.rate / (1 - 0.9 ** self.steps) * first / (np.sqrt(second / (1 - 0.99 ** self.steps)) + 1e-8)

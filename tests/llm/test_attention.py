"""Subwords and the attention model against plain versions that take one word, id and position at a time."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest

from regmart.llm import attention
from regmart.llm.attention import FRESH, NEAR, WIDTH, WINDOW, Trainer, initial_weights, word_log_probabilities
from regmart.llm.subwords import END, HALF, IdClasses, Lexicon, Subwords
from regmart.llm.token_counts import byte_letters

WORDS = [b"the", "ça!!".encode(), b"thingsh", END, b"\xf0\x9f\x98\x80x", b"the"]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def subwords(tokenizer_json):
    return Subwords(tokenizer_json)


@pytest.fixture(scope="module")
def classes(subwords):
    counts = np.zeros(subwords.end + 1)
    np.add.at(counts, subwords.cut(WORDS)[0], 5)
    return IdClasses(counts, subwords.starts)


def test_longest_pieces(tokenizer_json, subwords):
    letters, vocabulary = byte_letters(), json.loads(tokenizer_json)["model"]["vocab"]
    plain = []
    for word in WORDS:
        text, own = "".join(letters[b] for b in b" " + word), []
        while text:
            n = next(n for n in range(len(text), 0, -1) if text[:n] in vocabulary)
            own.append(vocabulary[text[:n]])
            text = text[n:]
        plain.append(own if word else [subwords.end])
    ids, begin = subwords.cut(WORDS)
    assert [list(part) for part in np.split(ids, begin[1:])] == plain
    lexicon = Lexicon({b"the": 5, END: 2}, subwords)
    lexicon.places([[b"other", b"words"]])
    places, = lexicon.places([[w for w in WORDS if w]])
    ids, begin = lexicon.spell(places)
    assert [list(part) for part in np.split(ids, begin[1:])] == [p for p, w in zip(plain, WORDS) if w] + [[subwords.end]]
    assert list(lexicon.counts[places]) == [5, 0, 0, 0, 5, 2]


def next_id_chances(w, classes, before):
    """Chances of every id after the ids ``before``, by one query over single positions."""
    x = [w["ids"][r % NEAR] + (w["blocks"][r // NEAR] if r >= NEAR else 0) + place
         for r, place in zip(classes.rank[before], w["places"])]
    scores = np.array([x[-1] @ w["query"] @ (w["key"].T @ other) / WIDTH ** 0.5 for other in x])
    seen = sum(np.exp(s) * (other @ w["value"]) for s, other in zip(scores, x)) / np.exp(scores).sum()
    shares = np.exp((x[-1] + seen @ w["mix"]) @ w["out"] + w["bias"])
    return (shares / shares.sum())[classes.group] * np.exp(classes.within)


def test_plain_forward_pass_agrees(subwords, classes):
    w = initial_weights(classes.class_share)
    rng = np.random.default_rng(1)
    texts = [[WORDS[i] for i in rng.choice([0, 1, 2, 4], n)] + [END] for n in (0, 1, 25)]
    ids, begin = subwords.cut([word for text in texts for word in text])
    first = np.cumsum([0] + [len(t) for t in texts[:-1]])
    by_text = np.split(ids, begin[first[1:]])
    found = word_log_probabilities(w, classes, by_text, begin)
    assert classes.group[subwords.starts].max() < HALF <= classes.group[~subwords.starts].min()

    plain = []
    for own in by_text:
        padded = np.concatenate([np.full(WINDOW, subwords.end), own])
        for i, wanted in enumerate(own):
            # The first id that a window scores has WINDOW - FRESH + 1 ids before it there.
            chances = next_id_chances(w, classes, padded[FRESH - 1 + i // FRESH * FRESH:WINDOW + i])
            assert chances.sum() == pytest.approx(1, abs=1e-4)
            starts = chances[subwords.starts].sum()
            if subwords.starts[wanted]:
                if i:
                    plain[-1] += np.log(starts)
                plain.append(np.log(chances[wanted] / starts))
            else:
                plain[-1] += np.log(chances[wanted])
    assert found == pytest.approx(np.array(plain), rel=1e-3, abs=1e-3)


def test_training_learns_what_follows(subwords, classes):
    """Of a repeated sequence, the model comes to expect each id."""
    texts = [subwords.cut([b"the", b"thingsh"] * 40 + [END])[0]] * 20
    begin = subwords.cut(([b"the", b"thingsh"] * 40 + [END]) * 20)[1]
    trainer = Trainer(initial_weights(classes.class_share), 0.01)
    before = word_log_probabilities(trainer.w, classes, texts, begin).sum()
    for _ in range(60):
        trainer.learn(classes, texts)
    assert word_log_probabilities(trainer.w, classes, texts, begin).sum() > before / 4


def test_slopes_match_differences(classes):
    """One step's first moments are a tenth of the loss's slopes, found here by small changes of single weights."""
    rng = np.random.default_rng(3)
    rows, wanted = rng.integers(0, 2000, (2, WINDOW)), rng.integers(0, attention.CLASSES, 2 * WINDOW)

    def loss(w):
        shares, sums = attention._class_shares(w, attention._forward(w, rows)[-1].reshape(-1, WIDTH))
        return -np.log(shares[np.arange(len(wanted)), wanted] / sums[:, 0]).mean()

    start = {name: value.astype(float) for name, value in initial_weights().items()}
    trainer = Trainer({name: value.copy() for name, value in start.items()}, 0.0)
    trainer._step(rows, wanted)
    for name, value in start.items():
        place = np.unravel_index(np.abs(trainer.first[name]).argmax(), value.shape)
        moved = []
        for change in (1e-4, -1e-4):
            value[place] += change
            moved.append(loss(start))
            value[place] -= change
        assert 10 * trainer.first[name][place] == pytest.approx((moved[0] - moved[1]) / 2e-4, rel=0.02), name

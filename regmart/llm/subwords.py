"""Words as subword ids, and how common ids and words are in a corpus."""

from __future__ import annotations

import json
from itertools import chain, repeat

import ahocorasick
import numpy as np
import pyarrow as pa

from regmart.llm.token_counts import byte_letters

END = b""           # stands for the mark after a text's last word
SINGLE = 48         # frequent ids with a class of their own, among those that start words and among the others
HALF = 64           # classes of ids that start words; as many follow for the others
CLASSES = 2 * HALF
SMOOTHING = 0.1     # occurrences that every id is taken to have had besides those seen
CACHED = 400_000    # words a worker remembers before it starts afresh


class Subwords:
    """Cuts words into the longest pieces of a tokenizer's vocabulary, from left to right.

    The end mark has an id of its own, after those of the vocabulary.
    """

    def __init__(self, tokenizer_json: str):
        byte_of = {letter: chr(byte) for byte, letter in enumerate(byte_letters())}
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        self.end = max(vocabulary.values()) + 1
        self.pieces = ahocorasick.Automaton()
        self.lengths = np.zeros(self.end, np.int64)
        self.starts = np.zeros(self.end + 1, bool)
        self.starts[self.end] = True
        for letters, piece in vocabulary.items():
            text = "".join(byte_of.get(c, " ") for c in letters)
            if " " not in text[1:]:  # a space only starts words
                self.pieces.add_word(text, piece)
                self.lengths[piece] = len(text)
                self.starts[piece] = text[0] == " "
        self.pieces.make_automaton()

    def cut(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each read with a space before it, and where each word's ids begin."""
        text = b" " + b" ".join(words)
        found = np.fromiter(chain.from_iterable(self.pieces.iter_long(text.decode("latin-1"))), np.int64).reshape(-1, 2)
        ids = found[:, 1]
        begin = np.flatnonzero(np.frombuffer(text, np.uint8)[found[:, 0] - self.lengths[ids] + 1] == 32)
        ids[begin[[not word for word in words]]] = self.end
        return ids, begin


class IdClasses:
    """Rank of each id by its count, its class, and its log share of the class.

    Ids that start words never share a class with others, so the chance that
    the next id starts a word is the sum over the first half of the classes.
    """

    def __init__(self, counts: np.ndarray, starts: np.ndarray):
        counts = counts + SMOOTHING
        self.rank = np.empty(len(counts), np.int64)
        self.rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        self.group = np.empty(len(counts), np.int64)
        for first, members in ((0, np.flatnonzero(starts)), (HALF, np.flatnonzero(~starts))):
            members = members[np.argsort(-counts[members], kind="stable")]
            mass = np.cumsum(counts[members[SINGLE:]])
            place = np.arange(len(members))
            place[SINGLE:] = SINGLE + np.minimum((HALF - SINGLE) * mass / mass[-1], HALF - SINGLE - 1)
            self.group[members] = first + place
        total = np.bincount(self.group, counts, CLASSES)
        self.class_share = total / total.sum()
        self.within = np.log(counts / total[self.group])


def _appended(kept: np.ndarray, size: int, more: np.ndarray) -> np.ndarray:
    """``kept`` with ``more`` after its first ``size`` values, and room to spare whenever it has to grow."""
    if size + len(more) > len(kept):
        kept = np.concatenate((kept, np.zeros(max(len(kept) // 2, len(more)), kept.dtype)))
    kept[size:size + len(more)] = more
    return kept


class Lexicon:
    """A worker's memory of words: their ids, and their counts if they are in the table of frequent words, else 0."""

    def __init__(self, table: dict[bytes, int], subwords: Subwords):
        self.table, self.subwords = table, subwords
        self._forget()

    def _forget(self) -> None:
        self.words: list[bytes] = []
        self.place: dict[bytes, int] = {}
        self.n_ids, self.ids = 0, np.zeros(0, np.int32)
        self.begin, self.lengths, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0)
        self._learn([END])

    def _learn(self, new: list[bytes]) -> range:
        """Keep new words, and say where."""
        known = len(self.words)
        places = range(known, known + len(new))
        ids, begin = self.subwords.cut(new)
        self.begin = _appended(self.begin, known, self.n_ids + begin)
        self.lengths = _appended(self.lengths, known, np.diff(begin, append=len(ids)))
        self.counts = _appended(self.counts, known, np.array([self.table.get(w, 0) for w in new]))
        self.ids = _appended(self.ids, self.n_ids, ids)
        self.n_ids += len(ids)
        self.words += new
        self.place.update(zip(new, places))
        return places

    def places(self, texts: pa.ListArray | list[list[bytes]]) -> list[np.ndarray]:
        """Where the words of each text, and the end mark after them, are kept; empty words are left out."""
        if len(self.words) > CACHED:
            self._forget()
        texts = pa.array(texts)
        coded = texts.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        found = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(found < 0)
        if len(new):
            found[new] = self._learn([words[i] for i in new])
        end = self.place[END]
        by_text = np.split(found[coded.indices.to_numpy()], np.cumsum(texts.value_lengths())[:-1])
        return [np.append(own[own != end], end) for own in by_text]

    def spell(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words kept at these places, one after another, and where each word's ids begin."""
        lengths = self.lengths[places]
        begin = np.cumsum(lengths) - lengths
        return self.ids[np.repeat(self.begin[places] - begin, lengths) + np.arange(lengths.sum())], begin

"""Toxicity scores of documents from a small recurrent network.

Every word enters as a vector of its own, if it is known, and a vector made of
its characters.  A gated recurrent network reads the words of a window in both
directions, attention weighs what it notes, and a document is as toxic as its
worst window.  Training is plain numpy on a bounded sample of labelled
documents; Spark scores all of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.session import ship_package

#: Labelled documents that the network is trained on, chosen by a hash; never more than twice as many.
SAMPLE_DOCS = 4_000
#: Words per window; each window starts half a window after the one before.
WINDOW = 32
#: Words with a vector of their own: the most frequent of those in at least three documents.
VOCABULARY, IN_DOCS = 20_000, 3
WORD_SIZE, CHAR_SIZE, UNITS = 8, 8, 8
#: Bytes of a word have a vector for each place; all places from the last on share one.
PLACES = 12
TOXIC_FROM = 0.5
#: Chance that training hides a word's own vector, and likewise its characters, so that neither is learnt by heart.
BLANKED = 0.5
#: Windows that are scored together, and characters after which a group of texts is closed.
BLOCK, GROUP_CHARS = 512, 1_000_000

WORDS = re.compile(r"\w+")
Weights = dict[str, np.ndarray]


class _Numbers(dict):
    """Numbers words in the order in which they are looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


@dataclass(frozen=True)
class Windows:
    """Windows of several documents: ``at[i]`` holds word numbers, -1 after the end; ``first[d]`` is document d's first."""

    words: list[str]
    at: np.ndarray
    first: np.ndarray


def cut(texts: Iterable[str | None]) -> Windows:
    """All overlapping windows of whole ``texts``; a text without words has one window with an empty word."""
    numbers, flat, lengths = _Numbers(), [], []
    for text in texts:
        words = WORDS.findall((text or "").lower()) or [""]
        flat.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        lengths.append(len(words))
    if not flat:
        return Windows([], np.empty((0, WINDOW), np.int32), np.empty(0, np.int64))
    lengths = np.array(lengths)
    counts = np.maximum(1, -(-(lengths - WINDOW // 2) // (WINDOW // 2)))
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(lengths)), counts)
    offset = (np.arange(len(owner)) - first[owner]) * (WINDOW // 2)
    within = offset[:, None] + np.arange(WINDOW)
    ends = np.append(np.concatenate(flat), np.int32(-1))
    at = np.where(within < lengths[owner][:, None], (np.cumsum(lengths) - lengths)[owner][:, None] + within, -1)
    return Windows(list(numbers), ends[at], first)


@dataclass
class Network:
    """``known`` words and all weights. Arrays whose first axis has two rows hold one for each reading direction."""

    known: dict[str, int]
    weights: Weights

    def inputs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Input vector of each word, its own number, and the character places that it is made of with their owners."""
        encoded = [word.encode("utf-8", "surrogatepass") for word in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(words))
        owner = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(owner)) - (np.cumsum(lengths) - lengths)[owner]
        chars = np.minimum(place, PLACES - 1) * 256 + np.frombuffer(b"".join(encoded), np.uint8)
        own = np.fromiter((self.known.get(word, 0) for word in words), np.int64, len(words))
        vectors = np.zeros((len(words), CHAR_SIZE), np.float32)
        filled = np.flatnonzero(lengths)
        if len(filled):
            vectors[filled] = np.add.reduceat(self.weights["chars"][chars], (np.cumsum(lengths) - lengths)[filled])
        return np.hstack([self.weights["words"][own], vectors]), own, chars, owner

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Log-odds of each text's worst window."""
        scores, group, held = [], [], 0
        for text in texts:
            group.append(text)
            held += len(text or "")
            if held >= GROUP_CHARS:
                scores.append(self._worst(cut(group)))
                group, held = [], 0
        return np.concatenate([*scores, self._worst(cut(group))])

    def _worst(self, windows: Windows) -> np.ndarray:
        return np.maximum.reduceat(self.window_scores(windows), windows.first) if len(windows.first) else np.empty(0, np.float32)

    def window_scores(self, windows: Windows) -> np.ndarray:
        entering = self.inputs(windows.words)[0] @ self.weights["gates"] + self.weights["gate_bias"]
        return np.concatenate([read(self.weights, entering, windows.at[i:i + BLOCK])[0] for i in range(0, len(windows.at), BLOCK)])


def read(weights: Weights, entering: np.ndarray, at: np.ndarray, keep_gates: bool = False) -> tuple[np.ndarray, tuple]:
    """Log-odds of the windows ``at``, and what ``learn`` needs; ``entering`` holds each word's part in the gates."""
    there = (at >= 0).T.astype(np.float32)
    complete = there.all(axis=1)
    states, gates = np.zeros((WINDOW + 1, 2, len(at), UNITS), np.float32), []
    given = np.empty((2, len(at), 3 * UNITS), np.float32)
    steps = np.ascontiguousarray(at.T)
    for step in range(WINDOW):
        back = WINDOW - 1 - step
        for direction, here in ((0, step), (1, back)):
            np.take(entering[direction], steps[here], axis=0, out=given[direction], mode="wrap")
        looped = states[step] @ weights["loop"]
        both_gates = given[..., :2 * UNITS] + looped[..., :2 * UNITS]
        both_gates *= 0.5
        np.tanh(both_gates, out=both_gates)
        both_gates *= 0.5
        both_gates += 0.5
        reset, keep = both_gates[..., :UNITS], both_gates[..., UNITS:]
        new = reset * looped[..., 2 * UNITS:]
        new += given[..., 2 * UNITS:]
        np.tanh(new, out=new)
        state = np.subtract(states[step], new, out=states[step + 1])
        state *= keep
        state += new
        if not (complete[step] and complete[back]):
            state *= np.stack([there[step], there[back]])[..., None]
        if keep_gates:
            gates.append((reset, keep, new, looped[..., 2 * UNITS:]))
    both = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=2)
    attention = np.exp(np.minimum(both @ weights["look"], 30)) * there
    attention /= attention.sum(axis=0)
    says = both @ weights["say"]
    scores = (attention * says).sum(axis=0)
    return scores + weights["say_bias"], (at, there, states, gates, both, attention, says, scores)


def learn(weights: Weights, kept: tuple, slope: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Slopes of all weights behind the gates, and of each window's ``entering`` rows, from the ``slope`` of its score."""
    at, there, states, gates, both, attention, says, scores = kept
    by_say = attention * slope
    by_look = by_say * (says - scores)
    slopes = {"say": np.tensordot(by_say, both, 2), "look": np.tensordot(by_look, both, 2), "say_bias": slope.sum(),
              "loop": np.zeros_like(weights["loop"])}
    to_both = by_say[..., None] * weights["say"] + by_look[..., None] * weights["look"]
    entering = np.zeros((2, WINDOW, len(at), 3 * UNITS), np.float32)
    later = np.zeros_like(states[0])
    for step in reversed(range(WINDOW)):
        back = WINDOW - 1 - step
        reset, keep, new, looped = gates[step]
        later = later + np.stack([to_both[step, :, :UNITS], to_both[back, :, UNITS:]])
        later = later * np.stack([there[step], there[back]])[..., None]
        to_new = later * (1 - keep) * (1 - new ** 2)
        to_keep = later * (states[step] - new) * keep * (1 - keep)
        to_reset = to_new * looped * reset * (1 - reset)
        given = np.concatenate([to_reset, to_keep, to_new], axis=2)
        entering[0, step], entering[1, back] = given
        through = np.concatenate([to_reset, to_keep, to_new * reset], axis=2)
        slopes["loop"] += states[step].swapaxes(1, 2) @ through
        later = later * keep + through @ weights["loop"].swapaxes(1, 2)
    return slopes, entering.swapaxes(1, 2)


def _new_network(texts: list[str | None], toxic: np.ndarray, rng: np.random.Generator) -> Network:
    """Random weights, but each word's vector starts with how many more toxic documents use it than chance would have it."""
    share = float(toxic.sum() + 1) / (len(toxic) + 10)
    seen, seen_toxic = Counter(), Counter()
    for text, mark in zip(texts, toxic):
        words = sorted(set(WORDS.findall((text or "").lower())))
        seen.update(words)
        seen_toxic.update(words if mark else ())
    known = {word: i + 1 for i, (word, n) in enumerate(seen.most_common(VOCABULARY)) if n >= IN_DOCS}
    surplus = [(seen_toxic[word] - seen[word] * share) / (1 + seen[word] * share * (1 - share)) ** 0.5 for word in known]
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    weights = {"words": draw(len(known) + 1, WORD_SIZE, scale=0.01), "chars": draw(PLACES * 256, CHAR_SIZE, scale=0.01),
               "gates": draw(2, WORD_SIZE + CHAR_SIZE, 3 * UNITS, scale=0.3), "gate_bias": np.zeros((2, 1, 3 * UNITS), np.float32),
               "loop": draw(2, UNITS, 3 * UNITS, scale=0.2), "look": draw(2 * UNITS, scale=0.1), "say": draw(2 * UNITS, scale=0.3),
               "say_bias": np.float32(np.log(share / (1 - share)))}
    weights["words"][0], weights["words"][1:, 0] = 0, np.clip(surplus, -5, 10) / 2.5
    return Network(known, weights)


def train(texts: list[str | None], toxic: np.ndarray, rounds: int = 6, batches: int = 20, batch: int = 64, rate: float = 0.003,
          decay: float = 0.1, seed: int = 7) -> Network:
    """A network fitted to documents marked 0 or 1.

    Each round learns from one window of every document: the worst by the
    network so far, at first any.  It goes through all documents as often as
    it takes for at least so many ``batches``.
    """
    rng = np.random.default_rng(seed)
    network = _new_network(texts, toxic, rng)
    weights, windows = network.weights, cut(texts)
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    ends = np.append(windows.first[1:], len(windows.at))
    turn = 0
    for number in range(rounds if len(texts) else 0):
        if number:
            scores = network.window_scores(windows)
            worst = np.array([a + scores[a:b].argmax() for a, b in zip(windows.first, ends)])
        else:
            worst = rng.integers(windows.first, ends)
        passes = max(1, -(-batches * batch // len(texts)))
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(passes)])
        for chosen in (order[i:i + batch] for i in range(0, len(order), batch)):
            turn += 1
            numbers, at = np.unique(windows.at[worst[chosen]], return_inverse=True)
            hidden = int(numbers[0] < 0)  # the number of absent words comes first
            at = at.reshape(len(chosen), WINDOW) - hidden
            vectors, own, chars, owner = network.inputs([windows.words[n] for n in numbers[hidden:]])
            shown = np.repeat(rng.random((len(vectors), 2)) >= BLANKED, (WORD_SIZE, CHAR_SIZE), axis=1) / np.float32(1 - BLANKED)
            vectors = (vectors * shown).astype(np.float32)
            scores, kept = read(weights, vectors @ weights["gates"] + weights["gate_bias"], at, keep_gates=True)
            slope = ((1 / (1 + np.exp(-scores)) - toxic[chosen]) / len(chosen)).astype(np.float32)
            slopes, entering = learn(weights, kept, slope)
            to_words = np.zeros((2, len(vectors), 3 * UNITS), np.float32)
            there = at >= 0
            for direction in (0, 1):
                np.add.at(to_words[direction], at[there], entering[direction][there])
            slopes["gates"] = vectors.T @ to_words
            slopes["gate_bias"] = to_words.sum(axis=1, keepdims=True)
            to_vectors = (to_words @ weights["gates"].swapaxes(1, 2)).sum(axis=0) * shown
            slopes["words"], slopes["chars"] = np.zeros_like(weights["words"]), np.zeros_like(weights["chars"])
            np.add.at(slopes["words"], own, to_vectors[:, :WORD_SIZE])
            np.add.at(slopes["chars"], chars, to_vectors[owner, WORD_SIZE:])
            slopes["words"][0] = 0
            for name, slope in slopes.items():
                speed, size = moments[name]
                speed = 0.9 * speed + 0.1 * slope
                size = 0.99 * size + 0.01 * slope ** 2
                moments[name] = speed, size
                weights[name] = (weights[name] * (1 - rate * decay) - rate * (speed / (1 - 0.9 ** turn)) / (np.sqrt(size / (1 - 0.99 ** turn)) + 1e-6)
                                 ).astype(np.float32)
    return network


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents, by a hash of their ids, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Network:
    """Train on about ``sample_docs`` of the labelled documents that aren't held out, chosen by a hash."""
    marks = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    share = sample_docs / max(marks.count(), 1)
    chosen = marks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(2 * sample_docs)
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").limit(2 * sample_docs).collect()
    sample.sort(key=lambda row: (row.doc_id, row.text or "", row.toxic))
    return train([row.text for row in sample], np.array([row.toxic for row in sample], np.float32))


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``), having learnt from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Returns ``doc_id``, ``held_out`` (labels of these documents weren't learnt
    from), ``score`` (the chance of being toxic) and ``predicted`` (1 from
    ``toxic_from`` on).  Whole texts are read, in windows that overlap by half.
    A null or empty text counts as one empty word.  Null ids stay null and
    aren't held out; repeated rows each appear, and repeated labels each
    count.  Labels that are null or neither 0 nor 1 are ignored, as are other
    columns.  Without labels, all scores are low.
    """
    ship_package(docs.sparkSession)
    network = fit_toxicity(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = 1 / (1 + np.exp(-network.score(t.as_py() for t in batch.column(2)).astype(float)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(chances),
                                              pa.array((chances >= toxic_from).astype(np.int32))],
                                             names=["doc_id", "held_out", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("bigint"), held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(
        score, "doc_id bigint, held_out boolean, score double, predicted int")

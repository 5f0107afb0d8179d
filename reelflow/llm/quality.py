"""Document quality without hand labels.

Simple rules vote good or bad on each document, or abstain.  Expectation
maximisation over all documents' votes estimates how far each rule can be
trusted, which gives every pattern of votes a probability of being good.
These probabilities train a linear scorer on hashed character patterns, which
judges documents by more than the rules see.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.session import ship_package

#: Documents that the scorer is fitted on, chosen by a hash of their ids.
SAMPLE_DOCS = 8_000
FEATURES = 2_048
#: Documents scored below this chance of being good are rejected.
KEEP_FROM = 0.5

#: There are several kinds of bad text, so no rule is taken to find more than this share of it.
MOST_FOUND = 0.4

ABSTAIN, BAD, GOOD = 0, 1, 2
FUNCTION_WORDS = frozenset("""a an and are as at be by for from in is it of on or that the this to was with
    der die das ein eine ist und mit von zu den nicht auf für im
    le la les de des du et en un une est que qui pour pas sur dans
    el los las y es con por para se su al del""".encode().split())

# Classes of UTF-8 bytes: capitals A, other letters a, digits 9, white space; punctuation stands for itself.
_CLASSES = bytes(32 if b in b"\t\n\v\f\r " else 65 if 65 <= b <= 90 else 57 if 48 <= b <= 57
                 else 97 if 97 <= b <= 122 or b >= 128 else b for b in range(256))


@dataclass(frozen=True)
class Counts:
    """What the rules look at."""

    words: int
    distinct: int
    echoed: int
    function: int
    letters: int
    capitals: int
    marks: int
    bars: int
    doubled: int


def _counts(text: bytes, classes: bytes) -> Counts:
    words = text.lower().split()
    letters = classes.count(b"a") + classes.count(b"A")
    plain = letters + sum(map(classes.count, (b" ", b"9", b".", b",", b"'", b"-", b'"', b"?", b":", b";", b"(", b")")))
    doubled = sum(map(text.count, (b"!!", b"??", b"$$", b"##", b"%%", b"&&", b"**", b"==", b"__")))
    return Counts(len(words), len(set(words)), sum(map(eq, words, words[1:])), sum(map(FUNCTION_WORDS.__contains__, words)), letters,
                  classes.count(b"A"), len(text) - plain, text.count(b"|"), doubled)


def _vote(bad: bool, good: bool) -> int:
    return BAD if bad else GOOD if good else ABSTAIN


#: The rules; each abstains on texts too short to tell.
LABELLERS = {
    "capitals": lambda c: ABSTAIN if c.letters < 20 else _vote(c.capitals > 0.4 * c.letters, c.capitals < 0.15 * c.letters),
    "marks": lambda c: ABSTAIN if c.letters < 20 else _vote(c.marks > 0.08 * c.letters, c.marks < 0.01 * c.letters),
    "tables": lambda c: ABSTAIN if c.words < 10 else _vote(c.bars > 0.1 * c.words, not c.bars),
    "repetition": lambda c: ABSTAIN if c.words < 20 else _vote(c.distinct < 2 * c.words ** 0.5, c.distinct > 4 * c.words ** 0.5),
    "echoes": lambda c: ABSTAIN if c.words < 10 else _vote(c.echoed > 0.1 * c.words, c.echoed < 0.02 * c.words),
    "language": lambda c: ABSTAIN if c.words < 20 else _vote(c.function < 0.02 * c.words, c.function > 0.1 * c.words),
    "emphasis": lambda c: ABSTAIN if c.words < 10 else _vote(c.doubled > 0.05 * c.words, not c.doubled),
}


def describe(text: str | None) -> tuple[int, np.ndarray]:
    """Votes of all rules as digits to base 3, and hashed features: the rates of character-class patterns."""
    encoded = (text or "").encode()
    classes = encoded.translate(_CLASSES)
    counts = _counts(encoded, classes)
    votes = 0
    for labeller in LABELLERS.values():
        votes = 3 * votes + labeller(counts)
    row = np.frombuffer(b" " + classes + b" ", np.uint8)
    row = row[np.append(True, row[1:] != row[:-1])].astype(np.int64)  # runs of a class count as one
    rates = np.zeros(FEATURES, np.float32)
    for size in (1, 2, 4):
        if len(row) >= size:
            codes = np.zeros(len(row) - size + 1, np.int64)
            for k in range(size):
                codes = codes * 257 + row[k:len(row) - size + 1 + k]
            hashed = (codes * 0x9E3779B1 >> 7) % (FEATURES - 16)
            rates += np.bincount(hashed, minlength=FEATURES) / len(codes)
    variety = counts.distinct / max(counts.words, 1) ** 0.5
    rates[FEATURES - 16 + min(15, int(2 * variety))] = counts.words >= 20  # the last features tell how words repeat
    return votes, np.sqrt(rates)


def label_chances(patterns: dict[int, int], steps: int = 200) -> tuple[dict[int, float], np.ndarray]:
    """Chance of being good for each pattern of votes, and how often each rule is right on bad and on good texts.

    Expectation maximisation over the number of documents with each pattern.
    Rules count as independent given the quality, and abstaining tells
    nothing.  It starts from rules that are right four times out of five and
    most documents good.
    """
    votes = np.array([np.unravel_index(p, (3,) * len(LABELLERS)) for p in patterns]).reshape(-1, len(LABELLERS))
    cast = np.stack([votes == BAD, votes == GOOD]).astype(float)
    weight = np.array(list(patterns.values()), float)
    share, right = 0.8, np.full((2, len(LABELLERS)), 0.8)
    good = np.ones(len(votes))
    for _ in range(steps):
        says_good = np.log(right[1] / (1 - right[0]))
        says_bad = np.log((1 - right[1]) / right[0])
        margin = np.log(share / (1 - share)) + cast[1] @ says_good + cast[0] @ says_bad
        good = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        share = min(max(float(weight @ good / max(weight.sum(), 1)), 0.01), 0.99)
        for quality, belongs in enumerate((1 - good, good)):
            agreed, total = (weight * belongs) @ cast[quality], (weight * belongs) @ cast.sum(axis=0)
            right[quality] = (agreed + 4) / (total + 5)
        right[0] = np.minimum(right[0], MOST_FOUND)
    return dict(zip(patterns, good.tolist())), right


def fit_scorer(x: np.ndarray, chances: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights, with the intercept last, of a logistic model fitted to chances of being good."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weights, speed, size = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        slope = x.T @ (1 / (1 + np.exp(-(x @ weights))) - chances).astype(np.float32) / max(len(x), 1) + decay * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        weights = weights - rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-6)
    return weights


@dataclass(frozen=True)
class QualityModel:
    """Chances of all patterns of votes, and the scorer's weights with the intercept last."""

    chances: dict[int, float]
    weights: np.ndarray

    def judge(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text its chance of being good by the rules' votes, and by the scorer."""
        made = [describe(text) for text in texts]
        margins = np.array([x @ self.weights[:-1] for _, x in made], float) + self.weights[-1]
        return np.array([self.chances[v] for v, _ in made], float), 1 / (1 + np.exp(-margins))


def fit_quality(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Estimate the rules from all votes on ``docs`` (``doc_id``, ``text``), and fit the scorer on a sample.

    The sample has about ``sample_docs`` documents, chosen by a hash, and never more than twice as many.
    """
    ship_package(docs.sparkSession)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([describe(t.as_py())[0] for t in batch.column(0)], pa.int32())],
                                             names=["votes"])

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [describe(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([v for v, _ in made], pa.int32()),
                                              pa.array([x.astype("<f2").tobytes() for _, x in made], pa.binary())],
                                             names=["votes", "features"])

    counted = docs.select("text").mapInArrow(vote, "votes int").groupBy("votes").agg(F.count("votes").alias("n"))
    patterns = {row.votes: row.n for row in counted.collect()}
    chances, _ = label_chances(patterns)
    share = sample_docs / max(sum(patterns.values()), 1)
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share * 1_000_000).select("text")
    sample = chosen.mapInArrow(featurize, "votes int, features binary").limit(2 * sample_docs).collect()
    x = np.array([np.frombuffer(row.features, "<f2") for row in sample], np.float32).reshape(-1, FEATURES)
    return QualityModel(chances, fit_scorer(x, np.array([chances[row.votes] for row in sample], np.float32)))


def score_quality(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``votes_good`` (the chance that the rules' votes
    give), ``score`` (the chance that the scorer gives) and ``kept``.  A null
    or empty text has no words, so every rule abstains.  Null ids stay null,
    repeated rows each appear, and other columns are ignored.
    """
    model = fit_quality(docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, scores = model.judge(t.as_py() for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes), pa.array(scores), pa.array(scores >= keep_from)],
                                             names=["doc_id", "votes_good", "score", "kept"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "doc_id bigint, votes_good double, score double, kept boolean")


def keep_good(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with all their columns."""
    model, column = fit_quality(docs), docs.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.judge(t.as_py() for t in batch.column(column))[1] >= keep_from))

    return docs.mapInArrow(select, docs.schema)

"""The toxicity network: its slopes, its windows and its accuracy on made-up documents with made-up insults."""

import random
from zlib import crc32

import numpy as np
import pytest

from reelflow.llm import toxicity

SCHEMA = "doc_id bigint, text string, score string, toxic string"  # the last two clash with other columns
INSULTS = ("blorf", "gronk", "snark", "flurb")


def made_up(rng, toxic):
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 6))) for _ in range(rng.randint(5, 150))]
    for _ in range(1 + len(words) // 30 if toxic else 0):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(4)
    marks = [(i, int(rng.random() < 0.3)) for i in range(1500)]
    docs = [(i, made_up(rng, toxic), "x", None) for i, toxic in marks]
    docs += [(2000, None, "", ""), (2001, "", "", ""), (None, "no id", "", ""), docs[0], (2002, "fine " * 200_000 + "gronk blorf", "", "")]
    labels = spark.createDataFrame(marks + [(5000, 1), (3, None), (None, 1), (4, 7)], "doc_id bigint, toxic int")
    rows = toxicity.score_toxicity(spark.createDataFrame(docs, SCHEMA), labels).collect()
    return dict(marks), rows


def test_held_out_documents_are_judged_well(scored):
    marks, rows = scored
    judged = [(marks[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in marks]
    assert len(judged) > 200 and np.mean([a == b for a, b in judged]) > 0.95


def test_every_row_has_a_score(scored):
    marks, rows = scored
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == 1505 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert by_id[2000].score == by_id[2001].score < 0.5
    assert by_id[2002].predicted == 1  # the insults are the last of 200,000 words


def test_windows_cover_all_words_and_overlap_by_half():
    texts = ["", *(" ".join(f"w{i}" for i in range(n)) for n in (1, 16, 32, 33, 48, 49, 100))]
    windows = toxicity.cut(texts)
    for text, a, b in zip(texts, windows.first, [*windows.first[1:], len(windows.at)]):
        words = text.split() or [""]
        for i, row in enumerate(windows.at[a:b]):
            assert [windows.words[w] for w in row if w >= 0] == words[16 * i:16 * i + 32]
        assert 16 * (b - a - 1) + 32 >= len(words)


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(0)
    windows = toxicity.cut(["a b c d e f " * 8, "b c a", "x"])
    network = toxicity._new_network(["a b c"] * 3, np.array([0, 1, 0]), rng)
    weights = {name: np.asarray(w, float) for name, w in network.weights.items()}
    entering = rng.normal(0, 1, (2, len(windows.words), 3 * toxicity.UNITS)).astype(np.float32)
    slope = rng.normal(0, 1, len(windows.at)).astype(np.float32)
    slopes, _ = toxicity.learn(weights, toxicity.read(weights, entering, windows.at, keep_gates=True)[1], slope)
    for name in ("loop", "look", "say"):
        at, step = tuple(rng.integers(0, n) for n in weights[name].shape), 1e-2
        ends = []
        for sign in (1, -1):
            moved = {**weights, name: weights[name].copy()}
            moved[name][at] += sign * step
            ends.append(toxicity.read(moved, entering, windows.at)[0] @ slope)
        assert (ends[0] - ends[1]) / (2 * step) == pytest.approx(slopes[name][at], rel=0.02, abs=1e-3)


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score_toxicity(spark.createDataFrame([], SCHEMA), labels).count() == 0
    row, = toxicity.score_toxicity(spark.createDataFrame([(1, "a", "", "")], SCHEMA), labels).collect()
    assert row.predicted == 0

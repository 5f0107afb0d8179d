"""Conversation repair against a search over all edits. The turns are made up for these tests."""

import hashlib
import random
from heapq import heappop, heappush

import pytest

from reelflow.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, cost string"  # the last two clash with results
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_repair(symbols):
    """Cost and edits of the best repair: the cheapest path over (turns read, last role), ties to the first edits."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(symbols) and last in ("", "a"):
            return cost, edits
        moves = [(5, "I", at, role) for role in "ua"]
        if at < len(symbols):
            role, fault = symbols[at]
            heappush(heap, (cost + 2, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                moves += [(extra, "K", at + 1, role), (extra + 1, "R", at + 1, "u"), (extra + 1, "R", at + 1, "a")]
        for more, edit, to, role in moves:
            if (last, role) in FOLLOWS:
                heappush(heap, (cost + more, edits + edit, to, FOLLOWS[last, role]))


@pytest.mark.parametrize("waiting", [1, 5, 256])
def test_edits_are_the_cheapest(monkeypatch, waiting):
    monkeypatch.setattr(conversations, "WAITING", waiting)
    rng = random.Random(waiting)
    for trial in range(4000):
        turns = [(rng.choice("suaaux"), rng.choice([None] * 5 + ["blank", "duplicate", "truncated"]))
                 for _ in range(rng.randint(0, 60 if trial % 50 == 0 else 9))]
        assert "".join(conversations.edits_of(turns)) == plain_repair(turns)[1], turns


def reports(spark, rows):
    given = spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA)
    return {r.conv_id: r for r in conversations.report_repairs(conversations.repair_turns(given)).collect()}


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs(spark):
    long_text = "word " * 200_000 + "end."
    found = reports(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!"),  # sound
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "user", "Yes."),  # a repeated turn, a gap and a wrong role
        (3, None, "user", None), (3, 1, None, "no end"), (3, 2, "user", " \t\n"),  # nothing is left
        (None, 1, "user", long_text), (None, 2, "user", "So."),
        (4, 7, "user", "Question?"), (4, 8, "assistant", "Answer.\n"), (4, 9, "user", "Thanks.")])
    assert set(found) == {1, 2, 3, 4, None}
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hi?", "assistant:Hello!"))
    assert tuple(found[2])[1:] == (2, 0, 1, 0, 2, 3, "KDR", sha("user:Hi.", "assistant:Yes."))
    assert tuple(found[3])[1:] == (0, 2, 0, 1, 2, 6, "DDD", sha(""))
    assert found[None].repaired_sha256 == sha("user:" + long_text, "assistant:So.")
    assert (found[4].cost, found[4].audit, found[4].gaps) == (2, "KKD", 0)


def test_repaired_turns_keep_order_and_text(spark):
    given = spark.createDataFrame([(1, 2, "assistant", "B.", "", ""), (1, 1, "user", "A.", "", ""), (1, 3, "bot", "C", "", "")], SCHEMA)
    rows = conversations.repair_turns(given).collect()
    assert [(r.position, r.turn, r.given_role, r.role, r.text, r.edit, r.fault, r.cost) for r in rows] == [
        (1, 1, "user", "user", "A.", "keep", None, 0), (2, 2, "assistant", "assistant", "B.", "keep", None, 0),
        (3, 3, "bot", None, "C", "delete", "truncated", 2)]


def test_an_inserted_turn_is_empty(spark, monkeypatch):
    monkeypatch.setattr(conversations, "INSERT", 1)
    conversations._steps.cache_clear()
    edits = "".join(conversations.edits_of([("u", None)]))
    conversations._steps.cache_clear()
    assert edits == "KI"


def test_empty_table(spark):
    assert reports(spark, []) == {}

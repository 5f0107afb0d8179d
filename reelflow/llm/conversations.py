"""Repair of conversations whose turns don't follow each other as they should.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn.  A generalised LR parser reads the turns with the fewest
edits that make them so: its stacks share their lower parts, every turn may be
kept, given another role or deleted, turns may be inserted, and of stacks that
have become equal only the cheapest stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.session import ship_package

#: The grammar over the first letters of roles.
RULES = (("talk", ()), ("talk", ("pairs",)), ("talk", ("s", "pairs")),
         ("pairs", ("pair",)), ("pairs", ("pairs", "pair")), ("pair", ("u", "a")))
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Any stack can take over the further edits of any other for two inserted turns and a deleted one, so no stack
#: that is dearer than the cheapest by more than this can win.
FAR = 2 * INSERT + DELETE
EDITS = {"K": "keep", "R": "rerole", "D": "delete", "I": "insert"}
SPACE = " \t\n\v\f\r"
#: Turns that wait before the edits that all stacks share are given out.
WAITING = 256


class Stack:
    """A parser state and the stack below it, which other stacks may share."""

    def __init__(self, items: frozenset[tuple[int, int]], below: Stack | None):
        self.items, self.below = items, below

    def accepts(self) -> bool:
        """True if the conversation may end here."""
        return any(RULES[rule][0] == "talk" and dot == len(RULES[rule][1]) for rule, dot in self.items)


def _closed(items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
    """``items`` (a rule, and how far it is read) with the rules that may begin there."""
    while True:
        awaited = {RULES[rule][1][dot] for rule, dot in items if dot < len(RULES[rule][1])}
        more = items | {(i, 0) for i, (name, _) in enumerate(RULES) if name in awaited}
        if more == items:
            return frozenset(items)
        items = more


START = Stack(_closed({(i, 0) for i, (name, _) in enumerate(RULES) if name == "talk"}), None)


@cache
def _same(items: frozenset[tuple[int, int]], below: Stack) -> Stack:
    """The one stack with these parts."""
    return Stack(items, below)


@cache
def push(stack: Stack, symbol: str) -> Stack | None:
    """The stack after ``symbol``, with complete rules replaced by their names; None if it can't follow."""
    items = {(rule, dot + 1) for rule, dot in stack.items if RULES[rule][1][dot:dot + 1] == (symbol,)}
    if not items:
        return None
    top = _same(_closed(items), stack)
    for rule, dot in items:
        name, symbols = RULES[rule]
        if dot == len(symbols) and name != "talk":  # "talk" is complete only at the end of the conversation
            for _ in symbols:
                top = top.below
            return push(top, name)
    return top


Tops = dict[Stack, tuple[int, str]]


def _offer(tops: Tops, stack: Stack | None, cost: int, edits: str) -> bool:
    """Take over a way to reach ``stack`` if it is the first, or before the known one by cost and then by edits."""
    if stack is None or stack in tops and tops[stack] <= (cost, edits):
        return False
    tops[stack] = cost, edits
    return True


def _with_inserts(tops: Tops) -> Tops:
    """``tops`` and all that inserted turns reach from them."""
    changed = True
    while changed:
        changed = any([_offer(tops, push(stack, role), cost + INSERT, edits + "I")
                       for stack, (cost, edits) in list(tops.items()) for role in ROLES])
    return tops


@cache
def _steps(stack: Stack, initial: str, fault: str | None) -> tuple[tuple[Stack, int, str], ...]:
    """Where one turn can lead from ``stack``, at what cost and by which edits."""
    tops: Tops = {stack: (DELETE, "D")}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        _offer(tops, push(stack, initial), extra, "K")
        for role in ROLES:
            _offer(tops, push(stack, role), extra + REROLE, "R")
    return tuple((to, cost, edits) for to, (cost, edits) in _with_inserts(tops).items())


def edits_of(turns: Iterable[tuple[str, str | None]]) -> Iterator[str]:
    """The cheapest edits (K, R, D, I) of ``turns`` (a role's first letter, and a fault), in parts.

    Ties go to the first edits in alphabetical order.  A part is given out as
    soon as all stacks that are left agree on it.  Edits of equal cost never
    begin one another, as only an insert could make the difference, so
    comparing them early is exact.
    """
    tops, waiting = _with_inserts({START: (0, "")}), 0
    for initial, fault in turns:
        after: Tops = {}
        limit = min(cost for cost, _ in tops.values()) + FAR
        for stack, (cost, edits) in tops.items():
            if cost <= limit:
                for to, more, letters in _steps(stack, initial if initial in ("s", "u", "a") else "", fault):
                    _offer(after, to, cost + more, edits + letters)
        tops, waiting = after, waiting + 1
        if waiting >= WAITING:
            waiting = 0
            if settled := commonprefix([edits for _, edits in tops.values()]):
                yield settled
                tops = {stack: (cost, edits[len(settled):]) for stack, (cost, edits) in tops.items()}
    yield min(best for stack, best in tops.items() if stack.accepts())[1]


def fault_of(text: str | None, repeated: bool) -> str | None:
    """The first fault of a turn."""
    said = (text or "").rstrip(SPACE)
    return "blank" if not said else "duplicate" if repeated else None if said[-1] in ".!?" else "truncated"


def _repaired(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of ``repair_turns`` for the ``turns`` (``conv_id, turn, role, text, repeated``) of one conversation."""
    waiting: list[tuple] = []

    def read() -> Iterator[tuple[str, str | None]]:
        for conv_id, turn, role, text, repeated in turns:
            fault = fault_of(text, repeated)
            waiting.append((conv_id, turn, role, text, fault))
            yield (role or "")[:1], fault

    conv_id, position, open_pair = None, 0, False
    for edits in edits_of(read()):
        at = 0
        for letter in edits:
            position += 1
            turn = given = fault = None
            text = ""
            if letter != "I":
                conv_id, turn, given, text, fault = waiting[at]
                at += 1
            elif not position - 1 and waiting:
                conv_id = waiting[0][0]
            role = None if letter == "D" else given if letter == "K" else ROLES["a" if open_pair else "u"]
            if role:
                open_pair = role[0] == "u"
            cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter]
            yield (conv_id, position, turn, given, role, text, EDITS[letter], fault,
                   cost + (TRUNCATED if fault == "truncated" and letter != "D" else 0))
        del waiting[:at]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 4096, chars: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded length."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) >= most or size >= chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that make all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) sound.

    Returns a row per turn, in order: ``conv_id``, ``position`` from 1,
    ``turn``, ``given_role``, ``role`` (null if deleted), ``text``, ``edit``
    (keep, rerole, delete or insert), ``fault`` and ``cost``.  Rows of a
    conversation follow each other in one partition.

    Turns are taken by ``turn``, nulls first, ties by role and text.  A turn's
    fault is ``blank`` (null, or only white space), else ``duplicate`` (role
    and text came before), else ``truncated`` (doesn't end in ``.``, ``!`` or
    ``?``).  Blank and duplicate turns must go.  Another role costs 1, a
    deletion 2, an inserted turn with empty text 5, and a truncated turn that
    stays 5 more.  Of equally cheap repairs the alphabetically first sequence
    of edits (D, I, K, R) counts.  A role is known by its first letter; null
    and unknown ones must change or go.  Rows with a null ``conv_id`` form one
    conversation.  Other columns are ignored.

    Each conversation is read in order by one task, a batch at a time.  Turns
    wait in memory only while later ones can still change their edits.
    """
    ship_package(turns.sparkSession)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ordered = (turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text").repartition("conv_id")
               .withColumn("repeated", F.row_number().over(same) > 1)
               .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated"))
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("given_role", pa.string()),
                        ("role", pa.string()), ("text", pa.string()), ("edit", pa.string()), ("fault", pa.string()),
                        ("cost", pa.int64())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((row for _, turns in groupby(_rows(batches), key=lambda t: t[0]) for row in _repaired(turns)), schema)

    return ordered.mapInArrow(repair, "conv_id bigint, position bigint, turn bigint, given_role string, role string, "
                                      "text string, edit string, fault string, cost bigint")


def _report(conv_id: int | None, edits: Iterable[tuple]) -> tuple:
    """Row of ``report_repairs`` for the edits of one conversation."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = last = before = None
    distinct = illegal = total = 0
    audit, text_hash, mark = [], hashlib.sha256(), b""
    for _, _, turn, given, role, text, edit, fault, cost in edits:
        total += cost
        audit.append(edit[0].upper())
        if edit != "insert":
            initial = (given or "")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if fault:
                faults[fault] += 1
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        if edit != "delete":
            text_hash.update(mark + f"{role}:{text}".encode())
            mark = b"\n"
    gaps = 0 if first is None else last - first + 1 - distinct
    return conv_id, gaps, *faults.values(), illegal, total, "".join(audit), text_hash.hexdigest()


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation for ``edits``, as ``repair_turns`` returns them.

    ``gaps`` counts the turn numbers that are missing between the first and
    the last; ``blank``, ``duplicate`` and ``truncated`` count faults;
    ``illegal`` counts neighbours whose roles can't follow each other before
    the repair; ``cost`` and ``audit`` (the edits' first letters) describe the
    repair; ``repaired_sha256`` is the hash of the lines ``role:text`` that it
    leaves.
    """
    ship_package(edits.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_report(conv_id, rows) for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0])), schema)

    return edits.mapInArrow(report, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                                    "cost bigint, audit string, repaired_sha256 string")

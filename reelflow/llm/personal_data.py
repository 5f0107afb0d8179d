"""Personal data in text: exact formats, and further spans that boosted trees accept.

Four formats are found by rule.  Beside them, generous generators propose
overlapping spans around digits, at signs and assignments.  Boosted trees score
each by its form and the words before it, and those over a threshold are
taken, longest first, where they overlap no other span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.boosting import BoostedTrees, fit_trees
from reelflow.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Generated examples that the trees are fitted on, and as many to set the threshold.
TRAINING_SPANS = 4_000
#: Share of accepted spans that must be right on the examples that set the threshold.
PRECISION = 0.995

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match always starts at the first digit of a run; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Spans of the four exact formats, by kind and then start; they may overlap between kinds."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_at_most_255(part) for part in m.group().split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in _PHONE.finditer(text)
                    if 9 <= sum(map(str.isdigit, m.group())) <= 15]


def _at_most_255(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) < 3 or len(significant) == 3 and significant <= "255"


# Generators: words with a digit or at sign and long ones, their delimited parts, values after = or :, and numbers
# written in groups.  Every pattern takes a character run whole or not at all, which keeps long runs linear.
_WORD = re.compile(r"(?<!\S)(?:[^\s0-9@]*+[0-9@]\S*+|\S{16,}+)")
_PART = re.compile(r"""[^\s"'`\\,;:=&?|<>(){}\[\]#]++""")
_SEGMENT = re.compile(r"""[^\s"'`\\,;:=&?|<>(){}\[\]#/@]++""")
_ASSIGN = r"[=:](?<![=:][=:])[=:]*+>?[ \t]*+"
_VALUE = re.compile(_ASSIGN + r"""[\\"'`]*+([^\s"'`\\,;&|<>(){}\[\]]++)""")
_QUOTED = re.compile(_ASSIGN + r"""\\?("[^"\n]++|'[^'\n]++)""")
#: A value with delimiters in it ends where the next name and its = or : begin.
_WHOLE_VALUE = re.compile(_ASSIGN + r"""((?:[^\s,;&|?]|[,;&|?](?!["'{]*+[\w.-]++["']?[=:]))++)""")
_GROUP = re.compile(r"[0-9][0-9()./-]*+")
#: The longest account numbers are written in nine groups.
MAX_GROUPS = 9
_EDGES = "\"'`.,;:!?()[]{}<>*#$%&|\\"


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the punctuation around it."""
    while start < end and text[start] in _EDGES:
        start += 1
    while start < end and text[end - 1] in _EDGES:
        end -= 1
    return start, end


def _number_spans(text: str) -> Iterator[tuple[int, int]]:
    """Every number, and every row of up to ``MAX_GROUPS`` numbers with single spaces between them."""
    row: list[int] = []
    end = 0
    for match in _GROUP.finditer(text):
        if text[end:match.start()] not in (" ", " ("):
            row.clear()
        end = match.end()
        row = [*row[1 - MAX_GROUPS:], match.start()]
        yield from ((start, end) for start in row)


def _word_spans(text: str) -> Iterator[tuple[int, int]]:
    """Words that hold a digit or at sign or are long, and their parts."""
    for word in _WORD.finditer(text):
        yield word.span()
        for parts in (_PART, _SEGMENT):
            yield from (part.span() for part in parts.finditer(text, *word.span()))


def candidates(text: str) -> list[tuple[int, int]]:
    """Proposed spans of any length from five characters, which may overlap."""
    values = (m.span(1) for pattern in (_VALUE, _QUOTED, _WHOLE_VALUE) for m in pattern.finditer(text))
    spans = dict.fromkeys(_trimmed(text, *span) for found in (values, _word_spans(text), _number_spans(text))
                          for span in found if span[1] - span[0] >= 5)
    return [(start, end) for start, end in spans if end - start >= 5]


#: Words before a span that tell what it is.
SECRET_WORDS = re.compile(r"pass|pwd|secret|token|key|auth|credential|bearer", re.I)
CONTACT_WORDS = re.compile(r"phone|tel|call|fax|mobile|whatsapp|mail|contact|reach", re.I)
IDENTITY_WORDS = re.compile(r"ssn|social|passport|licen[cs]e no|iban|account|tax id|born|birth", re.I)
#: The name of a secret and its = or :, directly before the value.
SECRET_NAME = re.compile(r"""(?<![a-z])(?:\w*[_-])?(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer|"""
                         r"""(?:api|access|private|secret|auth|encryption|signing)?[ _-]?key)\\?["']?\s?[=:]+>?\s*\\?["'`]?$""", re.I)
#: How well-known kinds of keys and tokens begin.
KEY_STARTS = ("AKIA", "ASIA", "AIza", "eyJ", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_", "xox")
QUANTITY_WORDS = re.compile(r"[$€£%]|version|page|chapter|year|since|isbn|total|price|order|about|figure|table|room", re.I)


def features(text: str, start: int, end: int) -> list[float]:
    """Form of a span and hints in the 24 characters before it."""
    span, before = text[start:end], text[max(0, start - 24):start]
    digits, letters = sum(map(str.isdigit, span)), sum(map(str.isalpha, span))
    upper, length = sum(map(str.isupper, span)), len(span)
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    plain = span.replace("-", "").replace("_", "")
    return [length, digits, letters, digits / length, upper / length, switches, len(set(span)) / length,
            float(bool(plain) and all(c in "0123456789abcdef" for c in plain)), float("@" in span or "(at)" in span),
            length - digits - letters, float("=" in span or ":" in span), float(before[-1:] in ("=", ":", '"', "'")),
            length - len(span.lstrip("0123456789")), length - len(span.rstrip("0123456789")),
            float(len(set(span))), float(span.startswith(KEY_STARTS)), float("/" in span), float(" " in span), float(span.isascii()),
            float(text[start - 1:start].isalnum() or text[end:end + 1].isalnum()),
            *(float(bool(words.search(before)))
              for words in (SECRET_WORDS, SECRET_NAME, CONTACT_WORDS, IDENTITY_WORDS, QUANTITY_WORDS))]


def _example(random: Random) -> tuple[str, int, int, bool]:
    """A made-up span in its context, and whether it is personal or secret."""
    pick, number = random.choice, lambda n: "".join(random.choices("0123456789", k=n))
    mixed = lambda n, letters: "".join(random.choices(letters, k=n))
    word = lambda: mixed(random.randint(2, 9), "aeiounrstlmdh")
    hexadecimal, alphanumeric = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    lead = " ".join(word() for _ in range(random.randint(0, 4))) + " "
    if random.random() < 0.5:
        before, span = pick((
            lambda: (pick(("password=", "password: ", "pwd=", "secret=", "")), mixed(random.randint(12, 24), hexadecimal)),
            lambda: (pick(('token = "', "api_key=", "Bearer ", "key: ", "")), mixed(random.randint(24, 48), hexadecimal)),
            lambda: (pick(("access key ", "key ", "")), pick(("AKIA", mixed(4, alphanumeric[:26]))) + mixed(16, alphanumeric[:26] + "0123456789")),
            lambda: (pick(("token ", "secret: ", "")), mixed(random.randint(20, 40), alphanumeric)),
            lambda: (pick(("call ", "tel. ", "phone: ", "fax ")), f"({number(3)}) {number(3)}-{number(4)}"),
            lambda: (pick(("call ", "mobile ", "reach me on ")), f"{number(3)}{pick('-. ')}{number(3)}-{number(4)}"),
            lambda: (pick(("SSN ", "social security ", "tax id ")), f"{number(3)}-{number(2)}-{number(4)}"),
            lambda: (pick(("IBAN ", "account ")), mixed(2, "DEFRGBNL") + number(20)),
            lambda: (pick(("password=", "password: ", "pwd=", "secret=", 'api_key="', "passwd: ")),
                     pick((word() + word(), mixed(random.randint(8, 40), alphanumeric[:52])))),
            lambda: (pick(("token=", "Bearer ", "key: ", "")), mixed(random.randint(40, 900), alphanumeric + "-_")),
            lambda: (pick(("token=", "Bearer ", "")), "eyJ" + ".".join(mixed(random.randint(20, 500), alphanumeric + "-_") for _ in "abc")),
            lambda: (pick(("secret=", "key: ", "")), mixed(random.randint(40, 900), alphanumeric + "+/")),
        ))()
        if before[-1:] in ("", " "):
            before += pick(("", "", number(random.randint(1, 4)) + " "))
        after = pick((word(), word(), number(random.randint(1, 4))))
        return lead + before + span + " " + after, len(lead + before), len(lead + before + span), True
    before, span = pick((
        lambda: (pick(("", "in ", "since ", "year ")), str(random.randint(1500, 2100)) + pick(("", "-" + number(2), "s"))),
        lambda: (pick(("on ", "", "of ")), f"{number(4)}-{number(2)}-{number(2)}"),
        lambda: (pick(("", "at ")), f"{number(2)}/{number(2)}/{number(4)}"),
        lambda: (pick(("$", "€", "total ", "price ", "about ", "")), f"{number(random.randint(1, 3))},{number(3)}.{number(2)}"),
        lambda: (pick(("version ", "v", "release ")), f"{number(1)}.{number(2)}.{number(2)}"),
        lambda: (pick(("ISBN ", "")), f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}"),
        lambda: (pick(("", "the ", "a ")), word() + number(random.randint(1, 3))),
        lambda: (pick(("", "order ", "page ", "room ")), number(random.randint(5, 9))),
        lambda: (pick(("", "from ")), f"{number(2)}:{number(2)}-{number(2)}:{number(2)}"),
        lambda: (pick(("", "file ")), f"{word()}_{number(4)}.{pick(('jpg', 'pdf', 'txt'))}"),
        lambda: (pick(("", "see ")), f"https://{word()}.org/{word()}/{number(5)}"),
        lambda: ("", f"{number(4)} {number(4)} {number(3)}"),
        lambda: ("", " ".join(number(random.randint(1, 6)) for _ in range(random.randint(2, 12)))),
        lambda: (pick(("note: ", "author: ", "keywords: ", "color=", "name=", "passage: ", word() + ": ", word() + "=")), word() + word()),
        lambda: ("", "-".join(word() for _ in range(random.randint(3, 9)))),
        lambda: (pick(("", "", "key ", "token ")),
                 pick((str, str.upper, str.capitalize))("".join(word() for _ in range(random.randint(2, 5))))),
        lambda: ("", "".join(word().capitalize() for _ in range(random.randint(2, 6)))),
        lambda: ("see ", f"https://{word()}.org/" + "/".join(word() for _ in range(random.randint(2, 30)))),
    ))()
    return lead + before + span + " " + word(), len(lead + before), len(lead + before + span), False


def _in_a_record(random: Random, text: str, start: int, end: int, wanted: bool) -> tuple[str, int, int, bool]:
    """The same span as a field of a record without white space, between other fields."""
    name = lambda: "".join(random.choices("aeiounrstlmdh", k=random.randint(2, 8)))
    value = lambda: random.choice((name(), str(random.randrange(10 ** random.randint(1, 13))), f"{random.random():.6f}"))
    before, after = ([(name(), value()) for _ in range(random.randint(0, 6))] for _ in "ab")
    secret = random.choice(("password", "token", "api_key", "secret", "pwd") if wanted else ("id", "time", "size", "title"))
    if random.random() < 0.5:
        field = '"{}":"{}"'.format
        head = "{" + "".join(field(*f) + "," for f in before) + f'"{secret}":"'
        tail = '"' + "".join("," + field(*f) for f in after) + "}"
    else:
        head = "?" + "".join("{}={}&".format(*f) for f in before) + secret + "="
        tail = "".join("&{}={}".format(*f) for f in after)
    return head + text[start:end] + tail, len(head), len(head) + end - start, wanted


def examples(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of generated spans, and of what else is proposed in their texts."""
    random = Random(seed)
    rows, labels = [], []
    for _ in range(count):
        text, start, end, wanted = _example(random)
        if random.random() < 0.25 and " " not in text[start:end]:
            text, start, end, wanted = _in_a_record(random, text, start, end, wanted)
        span = _trimmed(text, start, end)
        # Parts of a secret are neither right nor wrong.
        others = [(a, b) for a, b in candidates(text) if a < span[0] or b > span[1]]
        for a, b in (span, *others):
            rows.append(features(text, a, b))
            labels.append(float(wanted and (a, b) == span))
    return np.array(rows), np.array(labels)


@cache
def fitted(spans: int = TRAINING_SPANS, precision: float = PRECISION) -> tuple[BoostedTrees, float]:
    """Trees, and the lowest score over which the wanted share of other examples is right."""
    trees = fit_trees(*examples(spans, seed=1))
    x, y = examples(spans, seed=2)
    scores = trees.score(x)
    order = np.argsort(-scores)
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    return trees, float(max(0.5, scores[order][np.flatnonzero(right >= precision).max(initial=0)]))


def find_spans(texts: list[str], trees: BoostedTrees, threshold: float) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the spans found by rule, and those that the trees add."""
    by_rule = [rule_spans(text) for text in texts]
    proposed, taken = [], [bytearray(len(text)) for text in texts]
    for i, (text, known) in enumerate(zip(texts, by_rule)):
        for _, start, end in known:
            taken[i][start:end] = b"\1" * (end - start)
        proposed += [(i, a, b) for a, b in candidates(text) if taken[i].find(1, a, b) < 0]
    scores = trees.score(np.array([features(texts[i], a, b) for i, a, b in proposed])) if proposed else np.empty(0)
    added: list[list[Span]] = [[] for _ in texts]
    accepted = [proposed[at] for at in np.flatnonzero(scores >= threshold)]
    for i, a, b in sorted(accepted, key=lambda span: span[1] - span[2]):
        if taken[i].find(1, a, b) < 0:
            taken[i][a:b] = b"\1" * (b - a)
            added[i].append(("secret" if any(map(str.isalpha, texts[i][a:b])) else "number", a, b))
    for known, more in zip(by_rule, added):
        yield known, sorted(more, key=lambda span: (span[0], span[1]))


def spell(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans: list[Span]) -> str:
    """Put ``[KIND]`` for every span; where some overlap, the one that starts first names them all."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _each_text(batch: pa.RecordBatch, column: int, trees: BoostedTrees, threshold: float):
    """Texts of a batch with their spans, a few hundred at a time."""
    for at in range(0, len(batch), 500):
        texts = [text or "" for text in batch.column(column).slice(at, 500).to_pylist()]
        yield from zip(texts, find_spans(texts, trees, threshold))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the number of spans of each exact format (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` over those spans as
    text, ``spans`` with the added ones behind them, and ``n_added``.  Starts
    and ends count code points.  A null text counts as empty, a null id stays
    null, repeated rows each appear, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    trees, threshold = fitted()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans for _, spans in _each_text(batch, 1, trees, threshold)]
            counts = [[sum(kind == k for k, _, _ in known) for known, _ in found] for kind in KINDS]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), *(pa.array(c, pa.int64()) for c in counts),
                pa.array([sha256(spell(known).encode()).hexdigest() for known, _ in found], pa.string()),
                pa.array([spell(known + added) for known, added in found], pa.string()),
                pa.array([len(added) for _, added in found], pa.int64()),
            ], names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_added"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        find, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
              "spans string, n_added bigint")


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span in its ``text`` column replaced by ``[KIND]``; other columns and nulls stay."""
    ship_package(docs.sparkSession)
    trees, threshold = fitted()
    column = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(column)
            texts = [redact(t, known + added) for t, (known, added) in _each_text(batch, column, trees, threshold)]
            cleaned = pa.array([t if g.is_valid else None for t, g in zip(texts, given)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [cleaned if i == column else c for i, c in enumerate(batch.columns)], names=batch.schema.names)

    return docs.mapInArrow(clean, docs.schema)

"""Packing, token rows, personal data, quality and pieces on small documents made up for these tests."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from reelflow.llm import byte_pairs, packing, personal_data, piece_codec, quality, token_rows

SCHEMA = "doc_id bigint, text string, part string, kept string"  # the last two clash with result columns
ODD = [(1, None, "x", None), (2, "", None, "y"), (3, "a b", "x", "y"), (3, "a b", "x", "y"), (None, "no id", "", ""),
       (4, "word " * 9000, "x", "y"), (5, "é 漢字 😀\n\t end", "x", "y")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens_of(text):
    return byte_pairs.encoder(byte_pairs.rank_file()).encode_ordinary(text or "")


def test_pack_keeps_every_piece_within_its_bin():
    rng = random.Random(3)
    lengths = [min(8192, int(rng.lognormvariate(6, 1.3)) + 1) for _ in range(3000)]
    places, capacities = packing.pack(lengths)
    inside = {}
    for (number, at), length in zip(places, lengths):
        inside.setdefault(number, []).append((at, at + length))
    for number, spans in inside.items():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        held = spans[-1][1]
        assert capacities[number] == min(c for c in packing.CAPACITIES if c >= held)
    assert sum(lengths) / sum(capacities) > 0.99


def test_packed_documents_cover_all_tokens(odd, empty):
    rows = packing.pack_documents(odd).collect()
    lengths = sorted(sum(r.n_tokens for r in rows if r.doc_id == d) for d in (4, 5))
    assert lengths == sorted(len(tokens_of(ODD[i][1])) for i in (5, 6))
    assert sum(r.doc_id == 3 for r in rows) == 2 and not any(r.doc_id in (1, 2) for r in rows)
    assert max(r.part for r in rows) == 1
    assert packing.pack_documents(empty).count() == 0


def test_token_rows_restore_every_document(odd, empty):
    restored = {}
    for row in token_rows.token_rows(odd, row_length=256).collect():
        ids, positions = np.frombuffer(row.input_ids, "<i4"), np.frombuffer(row.position_ids, "<i4")
        assert len(ids) == 256 and (ids[row.cu_seqlens[-1]:] == token_rows.PAD_ID).all()
        for doc, start, a, b in zip(row.doc_ids, row.token_starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            restored.setdefault(doc, []).append((start, ids[a:b].tolist()))
    for doc, text in ((4, ODD[5][1]), (5, ODD[6][1]), (None, "no id")):
        assert [i for _, part in sorted(restored[doc]) for i in part] == tokens_of(text)
    assert len(restored[3]) == 2 and set(restored) == {3, 4, 5, None}
    assert token_rows.token_rows(empty).count() == 0


def test_best_fit_decreasing_matches_a_plain_search():
    lengths = [random.Random(i).randint(1, 100) for i in range(400)]
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(100 - length)
    rows = token_rows.best_fit_decreasing(lengths, 100)
    assert sorted(100 - sum(lengths[i] for i in row) for row in rows) == sorted(rooms)


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    return ([("email", *m.span()) for m in EMAIL.finditer(text)]
            + [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
            + [("card", *m.span()) for m in CARD.finditer(text)
               if 13 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))]
            + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15])


def test_rule_spans_match_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choices("ab.@1234 +-()\n", k=rng.randint(1, 80)))
        assert personal_data.rule_spans(text) == plain_spans(text), text
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_trees_tell_held_out_examples_apart():
    trees, threshold = personal_data.fitted()
    x, y = personal_data.examples(2000, seed=11)
    accepted = trees.score(x) >= threshold
    assert y[accepted].mean() > 0.99 and accepted[y == 1].mean() > 0.95


def test_personal_data_is_found_and_blanked(spark, empty):
    # Made-up contact data and credentials.
    text = 'é write to jo@mail.example.com or +1 (555) 555-0100, password=b7db7aa4a5fcc78305, since 1999'
    docs = spark.createDataFrame([(1, text, "a", "b"), (2, None, None, None)], SCHEMA)
    first, second = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    known = personal_data.spell(plain_spans(text))
    assert (first.n_email, first.n_phone, first.n_ip, first.n_card, first.n_added) == (1, 1, 0, 0, 1)
    assert first.base_sha256 == sha256(known.encode()).hexdigest() and first.spans.startswith(known + ",secret:")
    assert second.spans == "" and second.base_sha256 == sha256(b"").hexdigest()
    blanked = personal_data.redact_personal_data(docs).orderBy("doc_id").collect()
    assert blanked[0].text == "é write to [EMAIL] or [PHONE], password=[SECRET], since 1999"
    assert blanked[1].text is None and blanked[0].kept == "b"
    assert personal_data.find_personal_data(empty).count() == 0


def test_every_secret_of_a_line_is_blanked():
    # Made-up numbers and credentials.
    rng = random.Random(6)
    token = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    assert (3, 14) in personal_data.candidates("12 078-05-1120")
    cases = [("SSN 12 078-05-1120", ["078-05-1120"]), ("user password=correcthorse ok", ["correcthorse"])]
    for one, two in [(token(32), token(40)), (token(24), token(300))]:
        cases += [(f'{{"id":123456,"user":"jo","password":"correcthorse","api_key":"{one}","n":17,"token":"{two}"}}',
                   ["correcthorse", one, two]),
                  (f"GET /a?id=1234567&token={one}&page=12&secret={two}&x=1", [one, two])]
    trees, threshold = personal_data.fitted()
    for text, secrets in cases:
        (known, added), = personal_data.find_spans([text], trees, threshold)
        assert not known and [text[a:b] for _, a, b in sorted(added, key=lambda s: s[1])] == secrets


def test_long_tokens_are_one_span():
    # Made-up tokens.
    rng = random.Random(7)
    token = lambda n: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    trees, threshold = personal_data.fitted()
    for secret in (f"eyJ{token(33)}.{token(400)}.{token(43)}", token(1200)):
        (known, added), = personal_data.find_spans([f"Authorization: Bearer {secret} end"], trees, threshold)
        assert (known, added) == ([], [("secret", 22, 22 + len(secret))])


def made_up_documents(count):
    """Plain sentences, with shouting, symbols, tables and echoes in every fifth."""
    rng, rows = random.Random(8), []
    words = ["".join(rng.choices("aeioustrnlmdh", k=rng.randint(2, 9))) for _ in range(900)] + ["the", "of", "and", "is"] * 60
    spoil = [lambda w: w.upper() + "!!", lambda w: w + "$$$", lambda w: w + " |", lambda w: "Echo"]
    for i in range(count):
        chosen, bad = rng.choices(words, k=rng.randint(40, 300)), i % 5 == 0
        kind = spoil[i // 5 % 4]
        rows.append((i, " ".join(kind(w) if bad else w + "." * (rng.random() < 0.1) for w in chosen), None, None))
    return rows


def test_quality_tells_good_from_bad(spark, odd, empty):
    judged = quality.score_quality(spark.createDataFrame(made_up_documents(2000), SCHEMA)).collect()
    assert all(row.kept for row in judged if row.doc_id % 5)
    assert sum(not row.kept for row in judged if row.doc_id % 5 == 0) > 0.95 * 400
    assert quality.score_quality(odd).count() == len(ODD)
    assert quality.keep_good(odd).columns == odd.columns
    assert quality.score_quality(empty).count() == 0 and quality.keep_good(empty).count() == 0


def test_pieces_match_the_library_and_decode_back(odd, empty):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=piece_codec.model_file())
    rng = random.Random(5)
    parts = ["a", "e", "the", " ", "  ", "\n", "é", "漢字", "😀", "▁", "ing", "<s>", "xxxxx", "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(500)] + ["the" * 200, "", " ", "a "]
    model = piece_codec.PieceModel(piece_codec.model_file())
    found = [ids[a:b].tolist() for ids, ends in model.encode(texts) for a, b in zip(ends, ends[1:])]
    assert found == library.encode(texts)
    encoded = piece_codec.encode_pieces(odd)
    assert sorted(r.text for r in piece_codec.decode_pieces(encoded).collect()) == sorted(t or "" for _, t, _, _ in ODD)
    assert piece_codec.decode_pieces(piece_codec.encode_pieces(empty)).count() == 0


def test_long_white_space_is_packed_whole(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_500_000, "c" + "\t \n" * 400_000]
    for text in texts:
        ids = byte_pairs.token_ids(byte_pairs.rank_file(), text)
        assert byte_pairs.encoder(byte_pairs.rank_file()).decode(ids) == text
    docs = spark.createDataFrame([(i, text, "", "") for i, text in enumerate(texts)], SCHEMA)
    placed = packing.pack_documents(docs).groupBy("doc_id").sum("n_tokens").collect()
    assert dict(map(tuple, placed)) == {i: len(byte_pairs.token_ids(byte_pairs.rank_file(), text)) for i, text in enumerate(texts)}
    assert {d for r in token_rows.token_rows(docs).collect() for d in r.doc_ids} == {0, 1, 2}


def test_waiting_pieces_are_all_counted():
    lengths = [random.Random(i).randint(1, 5000) for i in range(2000)]
    assert all(packing._range_of(a) <= packing._range_of(a + 1) for a in range(1, 9000))
    ranges = {}
    for length in sorted(lengths, reverse=True):
        counted = ranges.setdefault(packing._range_of(length), [0, 0])
        counted[0] += 1
        counted[1] += length
    assert packing._filled(sum(lengths), ranges.values()) == sum(lengths)
    assert 0.9 * 8192 < packing._filled(8192, ranges.values()) <= 8192

"""Vector codes against a plain version, and the tree search against all distances."""

import hashlib

import numpy as np

from reelflow.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error string"  # the last two clash with results


def plain_codes(rows, parts, entries, rounds, scale):
    """Codes, errors and the fingerprint by comparing every part with every entry."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = np.floor(np.array([np.float32(r[1]) for r in kept], float) * scale).astype(int).reshape(len(kept), parts, -1)
    first = sorted((i for i, r in enumerate(kept) if r[0] is not None), key=lambda i: (kept[i][0], kept[i][1]))[:entries]
    books = whole[first].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        apart = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = apart.argmin(axis=2)
        for part, number in np.ndindex(books.shape[:2] if step < rounds else (0, 0)):
            if (mine := nearest[:, part] == number).any():
                books[part, number] = whole[mine, part].sum(axis=0) // mine.sum()
    errors = apart.min(axis=2).sum(axis=1)
    totals = {}
    for row, error in zip(kept, errors):
        totals[row[2]] = totals.get(row[2], 0) + error
    mark = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return [(r[0], bytes(n.tolist()).hex(), e, totals[r[2]], mark) for r, n, e in zip(kept, nearest, errors)]


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_tree_search_equals_all_distances():
    rng = np.random.default_rng(5)
    for count, width, spread in ((1, 2, 5), (16, 3, 2), (40, 4, 30), (200, 2, 1000)):  # small spreads give many ties
        entries = rng.integers(-spread, spread, (count, width))
        rows = rng.integers(-spread, spread, (500, width))
        numbers, distances = vector_codes.nearest_entries(vector_codes.grow(entries), entries, rows)
        apart = ((rows[:, None] - entries) ** 2).sum(axis=2)
        assert (numbers == apart.argmin(axis=1)).all() and (distances == apart.min(axis=1)).all()


def test_codes_equal_a_plain_version(spark):
    rng = np.random.default_rng(6)
    rows = [(int(i), rng.normal(0, 0.2, 8).astype("f4").tolist(), int(i) % 3 or None, "x", None) for i in range(200)]
    rows += [(200, None, 1, "", ""), (201, [None] + [0.1] * 7, 1, "", ""), (202, [float("nan")] * 8, None, "", ""),
             (203, [float("inf")] * 8, 1, "", ""), (None, [0.5] * 8, 2, "", ""), rows[3], rows[3]]
    given = spark.createDataFrame(rows, SCHEMA)
    for options in (dict(parts=4, entries=6, rounds=3, scale=64), dict(parts=2, entries=250, rounds=2, scale=4096)):
        assert in_order(vector_codes.encode_vectors(given, **options).collect()) == in_order(plain_codes(rows, **options))


def test_widths_that_parts_do_not_divide_end_in_zeros(spark):
    uneven = spark.createDataFrame([(1, [0.5, 0.25, 0.125], 1, "", ""), (2, [0.5], 1, "", ""), (3, [], 1, "", "")], SCHEMA)
    padded = spark.createDataFrame([(1, [0.5, 0.25, 0.125, 0.0], 1, "", ""), (2, [0.5, 0.0, 0.0, 0.0], 1, "", ""),
                                    (3, [0.0] * 4, 1, "", "")], SCHEMA)
    codes = [in_order(vector_codes.encode_vectors(rows, parts=2, entries=2).collect()) for rows in (uneven, padded)]
    assert codes[0] == codes[1] and len(codes[0]) == 3


def test_tables_without_usable_vectors(spark):
    assert vector_codes.encode_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_codes.encode_vectors(spark.createDataFrame([(1, None, 1, "", ""), (None, [1.0], 1, "", "")], SCHEMA)).count() == 0

"""Edit batches: the Spark jobs equal a plain sequential application of the rules."""

from __future__ import annotations

import math
import random
import re

import pandas as pd
import pytest

from reelflow.operators import maintenance as M
from reelflow.tables import read_table

WS = " \t\n\r\f\x0b"
FILM_TEXT = ["title", "genres", "poster_url", "overview", "release_date"]


def _clean_text(v):
    if v is None:
        return None
    v = v.strip(WS)
    return v or None


def _nn(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def brute_films(films: pd.DataFrame, changes: pd.DataFrame) -> dict[int, dict]:
    table = {int(r.id): {c: _nn(getattr(r, c)) for c in FILM_TEXT + ["rating_avg"]} for r in films.itertuples()}
    for ch in changes.sort_values("seq").itertuples():
        listed = set(ch.set_fields if ch.set_fields is not None else [])
        if ch.op in ("insert", "update"):
            vals = {f: (_clean_text(_nn(getattr(ch, f))) if f in listed else None) for f in FILM_TEXT}
            rating = None
            if "rating_avg" in listed and _nn(ch.rating_avg) is not None:
                t = ch.rating_avg.strip(WS)
                rating = float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else 0.0
            insert = ch.op == "insert"
            if vals["title"] is None and (insert or "title" in listed):
                continue
            if vals["genres"] is None and (insert or "genres" in listed):
                continue
            if rating is not None and not (0 <= rating <= 5):
                continue
            if insert:
                new_id = max(table) + 1 if table else 1
                row = dict(vals)
                row["rating_avg"] = rating if "rating_avg" in listed else 0.0
                table[new_id] = row
            else:
                target = _nn(ch.id)
                if target is None or int(target) not in table:
                    continue
                row = dict(table[int(target)])
                for f in FILM_TEXT:
                    if f in listed:
                        row[f] = vals[f]
                if "rating_avg" in listed:
                    row["rating_avg"] = rating
                if row["title"] is None or row["genres"] is None:
                    continue
                table[int(target)] = row
        elif ch.op == "delete":
            target = _nn(ch.id)
            if target is not None and int(target) in table:
                del table[int(target)]
    return table


@pytest.mark.parametrize("folder", ["sf_small", "sf_medium", "odd_dir"])
def test_film_changes_match_sequential_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    films = read_table(spark, data_dir, "films")
    changes = read_table(spark, data_dir, "film_changes")
    got, rejects = M.apply_film_changes(films, changes)
    want = brute_films(films.toPandas(), changes.toPandas())
    collected = got.collect()
    assert sorted(r["id"] for r in collected) == sorted(want)
    got_rows = {r["id"]: {c: r[c] for c in FILM_TEXT + ["rating_avg"]} for r in collected}
    for i, row in want.items():
        for c, v in row.items():
            g = got_rows[i][c]
            if isinstance(v, float) and isinstance(g, float):
                assert (math.isnan(v) and math.isnan(g)) or abs(v - g) < 1e-12, (i, c, g, v)
            else:
                assert _nn(g) == _nn(v), (i, c, g, v)
    assert rejects.count() > 0


def test_insert_takes_next_id_after_deletes(spark):
    films = spark.createDataFrame(
        [(1, "A (1999)", "Drama", None, None, None, 0.0), (5, "B (2000)", "War", None, None, None, 1.0)],
        "id bigint, title string, genres string, poster_url string, overview string, release_date string, "
        "rating_avg double")
    changes = spark.createDataFrame([
        (1, "delete", 5, [], None, None, None, None, None, None),
        (2, "insert", None, ["title", "genres"], " New ", "Comedy", None, None, None, None),
        (3, "update", 5, ["overview"], None, None, None, "x", None, None),
        (4, "update", 1, ["genres"], None, None, None, None, None, None),
        (5, "update", 1, ["overview", "rating_avg"], None, None, None, None, None, "abc"),
    ], "seq bigint, op string, id bigint, set_fields array<string>, title string, genres string, "
       "poster_url string, overview string, release_date string, rating_avg string")
    table, rejects = M.apply_film_changes(films, changes)
    rows = {r["id"]: r for r in table.collect()}
    # After deleting 5 the largest id is 1, so the insert takes 2; the update
    # of 5 finds no film, clearing genres is refused, and unparsable rating
    # text becomes 0.0.
    assert sorted(rows) == [1, 2]
    assert rows[2]["title"] == "New" and rows[2]["rating_avg"] == 0.0
    assert rows[1]["genres"] == "Drama" and rows[1]["rating_avg"] == 0.0
    assert {r["seq"]: r["reason"] for r in rejects.collect()} == {3: "unknown_id", 4: "genres_required"}


def test_account_names_stay_unique(spark):
    accounts = spark.createDataFrame(
        [(1, "M", 25, 0, "01234", "a@x.org", "ann", 1), (2, "F", 18, 3, None, "b@x.org", "bob", 0)],
        "id bigint, gender string, age int, occupation int, zip string, email string, username string, "
        "dataset_user_id bigint")
    changes = spark.createDataFrame([
        (1, "insert", None, ["username", "email"], "ann", "c@x.org", None, None, None, None, None),
        (2, "profile", 1, ["username"], "ann2", None, None, None, None, None, None),
        (3, "insert", None, ["username", "email"], "ann", "c@x.org", None, None, None, None, None),
        (4, "register", None, ["username", "email"], "zed", "c@x.org", None, None, None, None, None),
        (5, "delete", 2, [], None, None, None, None, None, None, None),
        (6, "register", None, ["username", "email"], "bob", "b@x.org", None, "0", None, None, None),
        (7, "update", 1, ["age", "occupation"], None, None, None, "0", "0", None, None),
    ], "seq bigint, op string, id bigint, set_fields array<string>, username string, email string, "
       "gender string, age string, occupation string, zip string, dataset_user_id string")
    table, rejects = M.apply_account_changes(accounts, changes)
    rows = {r["id"]: r for r in table.collect()}
    assert {r["seq"]: r["reason"] for r in rejects.collect()} == {1: "username_taken", 4: "email_taken"}
    assert sorted(rows) == [1, 3, 4]
    assert rows[1]["username"] == "ann2" and rows[1]["age"] is None and rows[1]["occupation"] == 0
    assert rows[3]["username"] == "ann" and rows[4]["email"] == "b@x.org"
    assert 1 <= rows[4]["dataset_user_id"] <= 6040


ACCOUNT_TEXT = ["username", "email", "gender", "zip"]
EMAIL = re.compile(r"[^@\s]+@[^@\s]+\.[^@\s]+")


def _whole(v, lo, hi):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if lo <= n <= hi else None


def brute_accounts(accounts: pd.DataFrame, changes: pd.DataFrame) -> tuple[dict[int, dict], set[int]]:
    cols = ["gender", "age", "occupation", "zip", "email", "username", "dataset_user_id"]
    table = {int(r.id): {c: _nn(getattr(r, c)) for c in cols} for r in accounts.itertuples()}
    registered = set()
    for ch in changes.sort_values("seq").itertuples():
        listed = set(ch.set_fields if ch.set_fields is not None else [])
        if ch.op == "delete":
            t = _nn(ch.id)
            if t is not None and int(t) in table:
                del table[int(t)]
            continue
        if ch.op not in ("insert", "register", "update", "profile"):
            continue
        v = {f: (_clean_text(_nn(getattr(ch, f))) if f in listed else None) for f in ACCOUNT_TEXT}
        for f, lo, hi in [("age", -2**31, 2**31 - 1), ("occupation", -2**31, 2**31 - 1),
                          ("dataset_user_id", -2**63, 2**63 - 1)]:
            v[f] = _whole(_clean_text(_nn(getattr(ch, f))) if f in listed else None, lo, hi)
        if v["age"] == 0:
            v["age"] = None
        creating = ch.op in ("insert", "register")
        bad = ((v["username"] is None and (creating or "username" in listed))
               or (v["email"] is None and (creating or "email" in listed))
               or (v["email"] is not None and not EMAIL.fullmatch(v["email"]))
               or (v["gender"] is not None and v["gender"] not in ("M", "F"))
               or (v["age"] is not None and not 1 <= v["age"] <= 120))
        if creating:
            if bad:
                continue
            if ch.op == "insert" and any(r["username"] == v["username"] for r in table.values()):
                continue
            if any(r["email"] == v["email"] for r in table.values()):
                continue
            new_id = max(table) + 1 if table else 1
            table[new_id] = {c: v[c] for c in cols}
            if ch.op == "register":
                registered.add(new_id)
        else:
            t = _nn(ch.id)
            if t is None or int(t) not in table or bad:
                continue
            t = int(t)
            fields = ["username"] if ch.op == "profile" else cols
            row = dict(table[t])
            for f in fields:
                if f in listed:
                    row[f] = v[f]
            if "username" in listed and row["username"] is not None and any(
                    r["username"] == row["username"] for i, r in table.items() if i != t):
                continue
            table[t] = row
    return table, registered


@pytest.mark.parametrize("folder, block", [("sf_small", 4), ("sf_medium", M.EDITS_PER_BLOCK), ("odd_dir", 7)])
def test_account_changes_match_sequential_rules(spark, request, folder, block):
    data_dir = request.getfixturevalue(folder)
    accounts = read_table(spark, data_dir, "accounts")
    changes = read_table(spark, data_dir, "account_changes")
    got, _ = M.apply_account_changes(accounts, changes, block=block)
    want, registered = brute_accounts(accounts.toPandas(), changes.toPandas())
    collected = got.collect()
    assert sorted(r["id"] for r in collected) == sorted(want)
    got_rows = {r["id"]: r.asDict() for r in collected}
    for i, row in want.items():
        for c, v in row.items():
            if c == "dataset_user_id" and i in registered:
                assert 1 <= got_rows[i][c] <= 6040
                continue
            assert _nn(got_rows[i][c]) == v, (i, c, got_rows[i][c], v)


def test_film_edits_of_every_kind(spark):
    films = spark.createDataFrame(
        [(1, "A (1990)", None, None, None, None, 1.0), (2, None, None, "p", None, None, 2.0),
         (3, "C (1992)", "War", None, None, None, 3.0), (9, "Top (1999)", "Drama", None, None, None, 0.0)],
        "id bigint, title string, genres string, poster_url string, overview string, release_date string, "
        "rating_avg double")
    rows = [
        (1, "update", 1, ["overview"], None, None, None, "o1", None, None),
        (2, "update", 1, ["genres"], None, "Comedy", None, None, None, None),
        (3, "update", 1, ["overview"], None, None, None, "o2", None, None),
        (4, "update", 2, ["title"], "B (1991)", None, None, None, None, None),
        (5, "update", 2, ["title", "genres"], "B (1991)", "Horror", None, None, None, "4.5"),
        (6, "update", 11, ["overview"], None, None, None, "early", None, None),
        (7, "insert", None, ["title", "genres"], "New (2001)", "Sci-Fi", None, None, None, None),
        (8, "insert", None, ["title", "genres", "rating_avg"], "Newer (2002)", "War", None, None, None, "9"),
        (9, "insert", None, ["title", "genres", "rating_avg"], "Newest (2003)", "War", None, None, None, "2"),
        (10, "update", 11, ["overview", "poster_url"], None, None, None, "late", None, None),
        (11, "update", 10, ["release_date"], None, None, None, None, "2001", None),
        (12, "delete", 10, [], None, None, None, None, None, None),
        (13, "update", 10, ["overview"], None, None, None, "gone", None, None),
        (14, "delete", 10, [], None, None, None, None, None, None),
        (15, "delete", 3, [], None, None, None, None, None, None),
        (16, "update", 3, ["genres"], None, "Crime", None, None, None, None),
        (17, "delete", 42, [], None, None, None, None, None, None),
        (18, "rename", 1, [], None, None, None, None, None, None),
    ]
    changes = spark.createDataFrame(rows, "seq bigint, op string, id bigint, set_fields array<string>, title string, "
                                          "genres string, poster_url string, overview string, release_date string, "
                                          "rating_avg string")
    table, rejects = M.apply_film_changes(films, changes)
    assert sorted(map(tuple, table.collect())) == [
        (1, "A (1990)", "Comedy", None, "o2", None, 1.0), (2, "B (1991)", "Horror", "p", None, None, 2.0),
        (9, "Top (1999)", "Drama", None, None, None, 0.0), (11, "Newest (2003)", "War", None, "late", None, 2.0)]
    assert [r.seq for r in rejects.orderBy("seq").collect()] == [1, 4, 6, 8, 13, 14, 16, 17, 18]


def test_deleted_largest_ids_are_taken_again(spark):
    big = 2 ** 53 + 1
    films = spark.createDataFrame([(1, "A", "War", None, None, None, 1.0), (big, "B", "War", None, None, None, 2.0)],
                                  "id bigint, title string, genres string, poster_url string, overview string, "
                                  "release_date string, rating_avg double")
    new = lambda seq, title: (seq, "insert", None, ["title", "genres"], title, "War")
    gone = lambda seq, i: (seq, "delete", i, [], None, None)
    changes = spark.createDataFrame(
        [(*c, None, None, None, None) for c in
         [new(1, "C"), gone(2, big + 1), new(3, "D"), new(4, "E"), gone(5, big + 2), gone(6, big + 1), gone(7, big),
          new(8, "F"), (9, "update", 1, ["title"], "A2", None), new(10, "G"), gone(11, 3)]],
        "seq bigint, op string, id bigint, set_fields array<string>, title string, genres string, poster_url string, "
        "overview string, release_date string, rating_avg string")
    table, rejects = M.apply_film_changes(films, changes)
    assert sorted((r.id, r.title) for r in table.collect()) == [(1, "A2"), (2, "F")]
    assert rejects.count() == 0


def test_large_account_ids_stay_exact(spark):
    big = 2 ** 53 + 1
    accounts = spark.createDataFrame([(big, "M", None, 0, None, "a@x.org", "ann", big), (2, None, 18, None, None, None, None, None)],
                                     "id bigint, gender string, age int, occupation int, zip string, email string, "
                                     "username string, dataset_user_id bigint")
    changes = spark.createDataFrame([(1, "profile", big, ["username"], "eve", None, None, None, None, None, None)],
                                    "seq bigint, op string, id bigint, set_fields array<string>, username string, "
                                    "email string, gender string, age string, occupation string, zip string, "
                                    "dataset_user_id string")
    table, rejects = M.apply_account_changes(accounts, changes)
    assert [(r.id, r.username, r.dataset_user_id) for r in table.orderBy("id").collect()] == [(2, None, None), (big, "eve", big)]
    assert rejects.count() == 0


def test_account_edits_that_depend_on_each_other(spark):
    fields = ["username", "email"]
    accounts = spark.createDataFrame(
        [(1, None, None, None, None, "a@x.org", "ann", None), (2, None, None, None, None, "b@x.org", "bob", None)],
        "id bigint, gender string, age int, occupation int, zip string, email string, username string, "
        "dataset_user_id bigint")
    edits = [
        ("profile", 1, ["username"], "bob", None),    # taken by 2
        ("profile", 2, ["username"], "cy", None),     # frees "bob"
        ("profile", 1, ["username"], "bob", None),    # free now; frees "ann"
        ("insert", None, fields, "ann", "c@x.org"),   # account 3
        ("insert", None, fields, "ann", "d@x.org"),   # taken by 3, so no account 4 yet
        ("profile", 4, ["username"], "dee", None),    # unknown
        ("insert", None, fields, "dan", "d@x.org"),   # account 4
        ("profile", 4, ["username"], "dan", None),    # keeps its own name
        ("delete", 4, [], None, None),
        ("delete", 3, [], None, None),
        ("insert", None, fields, "dan", "c@x.org"),   # takes id 3 again
        ("update", 3, ["email"], None, "a@x.org"),    # updates may share an e-mail
        ("insert", None, fields, "eve", "c@x.org"),   # account 4 again
        ("insert", None, fields, "fay", "a@x.org"),   # taken by 1 and 3
        ("rename", 1, ["username"], "gil", None),
    ]
    changes = spark.createDataFrame(
        [(n, op, i, listed, name, mail, None, None, None, None, None) for n, (op, i, listed, name, mail) in enumerate(edits, 1)],
        "seq bigint, op string, id bigint, set_fields array<string>, username string, email string, gender string, "
        "age string, occupation string, zip string, dataset_user_id string")
    for block in (2, M.EDITS_PER_BLOCK):
        table, rejects = M.apply_account_changes(accounts, changes, block=block)
        assert sorted((r.id, r.username, r.email) for r in table.collect()) == [
            (1, "bob", "a@x.org"), (2, "cy", "b@x.org"), (3, "dan", "a@x.org"), (4, "eve", "c@x.org")]
        assert sorted(map(tuple, rejects.collect())) == [
            (1, "username_taken"), (5, "username_taken"), (6, "unknown_id"), (14, "email_taken"), (15, "unknown_op")]


@pytest.mark.parametrize("per_task", [7, 1_000_000])
def test_ids_are_dealt_as_one_by_one(spark, per_task):
    rng = random.Random(per_task)
    stored = {1, 2, 5, 6, 9}
    exists, moves, expected = set(stored), [], []
    for n in range(60):
        creates = rng.random() < 0.45
        row_id = None if creates else rng.choice([max(exists, default=1), rng.randint(1, 12)])
        moves.append((n, creates, row_id))
        if creates:
            expected.append((n, max(exists, default=0) + 1))
            exists.add(expected[-1][1])
        else:
            exists.discard(row_id)
    dealt = M.deal_ids(spark.createDataFrame(moves, "_n bigint, creates boolean, id bigint"),
                       spark.createDataFrame([(i,) for i in stored], "id bigint"), per_task)
    assert sorted(map(tuple, dealt.collect())) == expected


def test_many_reused_ids_take_no_further_jobs(spark):
    """Accounts and films whose largest id is deleted and taken again 300 times."""
    jobs = []
    for pairs in (3, 300):
        rows = [r for i in range(pairs) for r in ((2 * i, "delete", 9, [], None, None), (2 * i + 1, "insert", None, ["title", "genres"], f"F{i}", "War"))]
        changes = spark.createDataFrame([(*r, None, None, None, None) for r in rows],
                                        "seq bigint, op string, id bigint, set_fields array<string>, title string, genres string, "
                                        "poster_url string, overview string, release_date string, rating_avg string")
        films = spark.createDataFrame([(8, "A", "War", None, None, None, 1.0), (9, "B", "War", None, None, None, 1.0)],
                                      "id bigint, title string, genres string, poster_url string, overview string, "
                                      "release_date string, rating_avg double")
        group = f"reused-{pairs}"
        spark.sparkContext.setJobGroup(group, group)
        table, rejects = M.apply_film_changes(films, changes)
        assert sorted((r.id, r.title) for r in table.collect()) == [(8, "A"), (9, f"F{pairs - 1}")] and rejects.isEmpty()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setJobGroup("", "")
    assert jobs[1] <= jobs[0] + 3  # adaptive execution may add a job for a stage


def test_an_account_id_is_taken_again(spark):
    accounts = spark.createDataFrame([(1, "M", 25, 1, "1", "a@x.y", "a", 1), (4, "F", 25, 1, "1", "d@x.y", "d", 4)],
                                     "id bigint, gender string, age int, occupation int, zip string, email string, username string, "
                                     "dataset_user_id bigint")
    new = lambda seq, name: (seq, "insert", None, ["username", "email"], name, f"{name}@x.y")
    gone = lambda seq, i: (seq, "delete", i, [], None, None)
    rows = [gone(1, 4), new(2, "d"), (3, "update", 2, ["username"], "e", None), gone(4, 2), new(5, "e"), new(6, "e"), gone(7, 3), new(8, "f")]
    changes = spark.createDataFrame([(*r, None, None, None, None, None) for r in rows],
                                    "seq bigint, op string, id bigint, set_fields array<string>, username string, email string, "
                                    "gender string, age string, occupation string, zip string, dataset_user_id string")
    table, rejects = M.apply_account_changes(accounts, changes)
    assert sorted((r.id, r.username) for r in table.collect()) == [(1, "a"), (2, "e"), (3, "f")]
    assert sorted(r.seq for r in rejects.collect()) == [6, 7]

"""Apply batches of pending catalog and account edits to their tables.

Edits apply one by one in ``seq`` order, each seeing the result of the
earlier ones: an insert takes the next free id, an update or delete needs
its id to exist at that moment, and account names and e-mails must stay
unique.

A deleted row frees its id if it was the largest, and the next insert takes it
again.  ``deal_ids`` settles all ids beforehand from the order of inserts and
deletes alone, so every life of an id is then a key of its own.

Film edits reduce to joins and aggregates keyed by film: whether a film exists at an edit, whether its
title and genres are complete, and the last valid value of every field are
all minima and ``max_by`` values per film, so a film with many edits costs
partial aggregates, not one long task.

Account edits also depend on each other through usernames, e-mails and the
ids of new accounts.  Their verdicts are settled in rounds (``_settled``):
each round judges every edit at once against the earlier edits that the
round before accepted.  A verdict depends on earlier edits only, so every
round makes at least one more edit final, and verdicts that a round leaves
unchanged are those of applying the edits one by one.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelflow.functions.hashing import seeded_bucket
from reelflow.operators.catalog import ACCOUNT_COLUMNS, FILM_COLUMNS, FILM_TEXT_FIELDS, clean_movies, clean_users
from reelflow.operators.ranking import number_rows
from reelflow.session import ship_package, work_root

# Sign-ups link to a random dataset user in 1..DATASET_USERS.
DATASET_USERS = 6040
ACCOUNT_FIELDS = [c for c in ACCOUNT_COLUMNS if c != "id"]
# Running totals of one key are taken in blocks of this many edits, so a key
# that most edits share is worked on by several tasks.
EDITS_PER_BLOCK = 100_000
# Inserts and deletes that one task deals ids to; the next task goes on from there.
MOVES_PER_TASK = 1_000_000


def _cleaned_film_changes(changes: DataFrame) -> DataFrame:
    cleaned = clean_movies(changes)
    deletes = changes.where(~F.col("op").isin("insert", "update")).select(
        "seq", "op", "set_fields", *[F.lit(None).cast("string").alias(f) for f in FILM_TEXT_FIELDS],
        F.lit(None).cast("double").alias("rating_avg"), F.lit(True).alias("valid"),
        F.lit(None).cast("string").alias("reason"))
    return cleaned.unionByName(deletes).join(changes.select("seq", "id"), "seq")


def _listed_col(field: str):
    return F.coalesce(F.array_contains(F.col("set_fields"), field), F.lit(False))


def _follow_ids(rows: pa.Table) -> pa.Table:
    """Follow the largest ids through inserts and deletes in order.

    Rows without ``_n`` are ids that exist, down to one that is never reached.
    Returns the id of each insert, and for ``_n`` NULL whether each id that an
    insert or delete touched exists in the end.
    """
    moves = sorted(zip(*(rows.column(c).to_pylist() for c in ("_n", "id", "creates"))), key=lambda m: (m[0] is not None, m))
    largest, exists, touched, dealt = [], set(), set(), []
    for n, row_id, creates in moves:
        if n is None:
            largest.append(row_id)
            exists.add(row_id)
        elif creates:
            new = (largest[-1] if largest else 0) + 1
            largest.append(new)
            exists.add(new)
            touched.add(new)
            dealt.append((n, new, True))
        else:
            exists.discard(row_id)
            touched.add(row_id)
            while largest and largest[-1] not in exists:
                largest.pop()
    found = dealt + [(None, row_id, row_id in exists) for row_id in touched]
    return pa.table({name: pa.array([f[i] for f in found], kind)
                     for i, (name, kind) in enumerate((("_n", pa.int64()), ("id", pa.int64()), ("exists", pa.bool_())))})


def deal_ids(moves: DataFrame, ids: DataFrame, per_task: int = MOVES_PER_TASK) -> DataFrame:
    """The id that each insert takes (``_n, new_id``): 1 + the largest that exists at that moment, 1 if none does.

    ``moves`` holds the inserts and deletes (``_n``, their order; ``creates``;
    ``id``, for deletes), ``ids`` the stored ids.  What an insert takes depends
    on all moves before it, so they are followed in order, ``per_task`` at a
    time; only these three columns take part.  Deletes of unknown ids do nothing.
    """
    ship_package(moves.sparkSession)
    moves = moves.where(F.col("creates") | F.col("id").isNotNull())
    last, deletes = moves.agg(F.coalesce(F.max("_n"), F.lit(-1)), F.count_if(~F.col("creates"))).first()
    known, dealt = ids.select("id"), None
    for start in range(0, max(last, 0) + 1, per_task):
        part = moves.where((F.col("_n") >= start) & (F.col("_n") < start + per_task)).select("_n", "id", "creates")
        # A delete lowers the largest id by one place at most, so this many are enough.
        reachable = known.orderBy(F.desc("id")).limit(min(deletes, per_task) + 1)
        found = (part.unionByName(reachable, allowMissingColumns=True).groupBy(F.lit(0).alias("all"))
                 .applyInArrow(_follow_ids, "_n bigint, id bigint, exists boolean"))
        if start + per_task <= last:
            found = found.checkpoint()
            touched = found.where(F.col("_n").isNull())
            known = known.join(touched, "id", "left_anti").union(touched.where("exists").select("id")).checkpoint()
        new = found.where(F.col("_n").isNotNull()).select("_n", F.col("id").alias("new_id"))
        dealt = new if dealt is None else dealt.union(new)
    return dealt


def apply_film_changes(films: DataFrame, changes: DataFrame, block: int = EDITS_PER_BLOCK,
                       per_task: int = MOVES_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """The films table after the edits, and the rejected edits (``seq, reason``).

    All edits are applied at once with joins and aggregates keyed by film, that
    is by an id and the insert that last took it (-1 for a stored film).  Per
    film:

    * it exists from its creation (always, for a stored film; the insert's
      ``seq`` for a new one) until its first delete after that;
    * a stored film missing a title or genres rejects every update until one
      supplies what is missing (inserted films always have both); from that
      update on, every clean update is valid;
    * each field ends with the value of the last valid update listing it,
      else keeps its stored (or inserted) value.
    """
    work_root(films.sparkSession)
    films = films.select(*FILM_COLUMNS)
    cleaned = number_rows(_cleaned_film_changes(changes), ["seq"], "_n").withColumn("_block", F.floor(F.col("_n") / block))
    is_insert = (F.col("op") == "insert") & F.col("valid")
    moves = cleaned.where(is_insert | (F.col("op") == "delete")).select("_n", is_insert.alias("creates"), "id")
    numbered = cleaned.join(deal_ids(moves, films, per_task), "_n", "left").withColumn("id", F.coalesce("new_id", "id"))
    lives = _with_earlier(numbered, ["id"], {}, {"_life": F.when(F.col("new_id").isNotNull(), F.struct("_n"))})
    life = F.when(F.col("new_id").isNotNull(), F.col("_n")).otherwise(F.coalesce("_life._n", F.lit(-1)))
    film = lambda life: F.struct("id", life.cast("bigint").alias("life"))
    # The edits and the per-film summary below feed several branches; keep
    # them instead of recomputing their joins in each.
    edits = lives.withColumn("target", F.when(F.col("id").isNotNull(), film(life))).drop("_life", "_block", "_n", "new_id").checkpoint()
    films = films.withColumn("target", film(F.lit(-1)))
    base = films.select("target", F.lit(True).alias("_stored"),
                        (F.col("title").isNotNull()).alias("_t0"), (F.col("genres").isNotNull()).alias("_g0"))
    created = (edits.where(F.col("op") == "insert").where(F.col("target").isNotNull())
               .select("target", F.col("seq").alias("_created")))
    lives = (edits.where(F.col("target").isNotNull()).select("target").distinct()
             .join(base, "target", "left").join(created, "target", "left"))
    first_delete = (edits.where(F.col("op") == "delete").join(lives, "target")
                    .where(F.col("_stored").isNotNull() | (F.col("seq") > F.col("_created")))
                    .groupBy("target").agg(F.min("seq").alias("_deleted")))
    lives = lives.join(first_delete, "target", "left")
    alive = ((F.col("_stored").isNotNull() | F.coalesce(F.col("seq") > F.col("_created"), F.lit(False)))
             & (F.col("_deleted").isNull() | (F.col("seq") < F.col("_deleted"))))
    updates = edits.where(F.col("op") == "update").join(lives, "target", "left")
    clean_live = updates.where(F.col("valid") & alive)
    fixes = clean_live.groupBy("target").agg(
        F.min(F.when(_listed_col("title"), F.col("seq"))).alias("_ft"),
        F.min(F.when(_listed_col("genres"), F.col("seq"))).alias("_fg"),
        F.min(F.when(_listed_col("title") & _listed_col("genres"), F.col("seq"))).alias("_fb"))
    lives = lives.join(fixes, "target", "left")
    t0 = F.coalesce(F.col("_t0"), F.lit(True))
    g0 = F.coalesce(F.col("_g0"), F.lit(True))
    fixed_from = (F.when(t0 & g0, F.lit(-1)).when(~t0 & g0, F.col("_ft"))
                  .when(t0 & ~g0, F.col("_fg")).otherwise(F.col("_fb")))
    lives = lives.withColumn("_from", fixed_from).checkpoint()
    judged = updates.drop(*[c for c in lives.columns if c != "target"]).join(lives, "target", "left")
    update_reason = (F.when(~F.col("valid"), F.col("reason"))
                     .when(F.col("target").isNull() | ~alive, F.lit("unknown_id"))
                     .when(F.col("_from").isNull() | (F.col("seq") < F.col("_from")),
                           F.when(~t0 & ~_listed_col("title"), F.lit("title_required")).otherwise(F.lit("genres_required"))))
    judged = judged.withColumn("_why", update_reason)
    good = judged.where(F.col("_why").isNull())

    delete_reason = F.when(F.col("_deleted").isNull() | (F.col("seq") != F.col("_deleted")), F.lit("unknown_id"))
    deletes = edits.where(F.col("op") == "delete").join(lives.select("target", "_deleted"), "target", "left")
    rejects = (edits.where((F.col("op") == "insert") & ~F.col("valid")).select("seq", "reason")
               .unionByName(judged.where(F.col("_why").isNotNull()).select("seq", F.col("_why").alias("reason")))
               .unionByName(deletes.withColumn("reason", delete_reason).where(F.col("reason").isNotNull())
                            .select("seq", "reason"))
               .unionByName(edits.where(~F.col("op").isin("insert", "update", "delete"))
                            .select("seq", F.lit("unknown_op").alias("reason"))))

    fields = FILM_TEXT_FIELDS + ["rating_avg"]
    last = good.groupBy("target").agg(*[
        F.max_by(F.struct(F.col(f).alias("v")), F.when(_listed_col(f), F.col("seq"))).alias(f"_u_{f}")
        for f in fields])
    new_rows = edits.where(is_insert).select("target", *FILM_TEXT_FIELDS, F.when(_listed_col("rating_avg"), F.col("rating_avg"))
                                             .otherwise(F.lit(0.0)).alias("rating_avg"))
    stored = films.drop("id")
    patched = (stored.join(last.select("target"), "target", "left_semi").unionByName(new_rows).join(last, "target", "left")
               .select("target", *[F.when(F.col(f"_u_{f}").isNotNull(), F.col(f"_u_{f}.v")).otherwise(F.col(f)).alias(f)
                                   for f in fields]))
    gone = lives.where(F.col("_deleted").isNotNull()).select("target")
    table = (stored.join(last.select("target"), "target", "left_anti").unionByName(patched).join(gone, "target", "left_anti")
             .select(F.col("target.id").alias("id"), *fields))
    return table.select(*FILM_COLUMNS), rejects


def _creates() -> Column:
    return F.col("op").isin("insert", "register")


def _sets(field: str) -> Column:
    """Whether an edit, once accepted, writes ``field``."""
    writers = ["update", "profile"] if field == "username" else ["update"]
    return _creates() | (F.col("op").isin(writers) & _listed_col(field))


def _with_earlier(rows: DataFrame, keys: list[str], sums: dict[str, Column],
                  latest: dict[str, Column] | None = None) -> DataFrame:
    """Add what the earlier rows (smaller ``_n``) of each row's key amount to.

    ``sums`` are added up; of ``latest``, structs that start with ``_n``, the
    last one that is not NULL is taken.  Each block of rows is totalled by
    itself and continues from the totals of the blocks before it.
    """
    latest = latest or {}
    parts = {**{name: F.sum(c) for name, c in sums.items()}, **{name: F.max(c) for name, c in latest.items()}}
    inside = Window.partitionBy(*keys, "_block").orderBy("_n").rangeBetween(Window.unboundedPreceding, -1)
    blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "_block").agg(*[c.alias(f"_t_{name}") for name, c in parts.items()])
    carried = totals.select(*keys, "_block", *[F.sum(f"_t_{name}").over(blocks).alias(f"_c_{name}") for name in sums],
                            *[F.max(f"_t_{name}").over(blocks).alias(f"_c_{name}") for name in latest])
    both = rows.withColumns({name: c.over(inside) for name, c in parts.items()}).join(carried, [*keys, "_block"], "left")
    return both.withColumns({
        **{name: F.coalesce(name, F.lit(0)) + F.coalesce(f"_c_{name}", F.lit(0)) for name in sums},
        **{name: F.greatest(name, f"_c_{name}") for name in latest}}).drop(*[f"_c_{name}" for name in parts])


def _with_stored(edits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the stored account each edit names and how many stored accounts hold its username and e-mail."""
    named = (accounts.join(edits.select("id"), "id", "left_semi").dropDuplicates(["id"])
             .select("id", F.lit(True).alias("_stored"), F.col("username").alias("_username0"),
                     F.col("email").alias("_email0")))
    out = edits.join(named, "id", "left")
    for field in ("username", "email"):
        holders = (accounts.join(edits.select(field), field, "left_semi")
                   .groupBy(field).agg(F.count(F.lit(1)).alias(f"_{field}_holders")))
        out = out.join(holders, field, "left")
    return out


def _judged(edits: DataFrame, accounts: DataFrame, per_task: int) -> DataFrame:
    """Judge every edit (``why``: NULL if accepted) against the earlier edits that ``why`` accepts so far.

    Also sets ``target``, the account an edit works on.
    """
    ok = F.col("why").isNull()
    moves = edits.where(ok & (_creates() | (F.col("op") == "delete"))).select("_n", _creates().alias("creates"), "id")
    rows = (edits.drop("target").join(deal_ids(moves, accounts, per_task), "_n", "left")
            .withColumn("target", F.when(_creates(), F.col("new_id")).otherwise(F.col("id"))).drop("new_id"))
    rows = _with_earlier(
        rows, ["target"],
        {"_lives": F.when(ok & _creates(), 1).when(ok & (F.col("op") == "delete"), -1).otherwise(0)},
        {f"_{f}": F.when(ok & _sets(f), F.struct("_n", F.col(f).alias("v"))) for f in ("username", "email")})
    alive = F.coalesce(F.col("_stored").cast("int"), F.lit(0)) + F.col("_lives") > 0
    rows = rows.withColumns({"_alive": ~_creates() & alive, **{
        f"_{f}": F.when(~_creates(), F.coalesce(F.col(f"_{f}.v"), F.col(f"_{f}0"))) for f in ("username", "email")}})
    rows = rows.persist()  # read three times below

    # Who holds a name changes where an edit takes it up or gives it up.
    def moves(field: str) -> list[Column]:
        gives_up = ok & (_sets(field) | (F.col("op") == "delete"))
        return [F.struct(F.lit(field).alias("field"), F.col(field).alias("value"),
                         F.when(ok & _sets(field), 1).otherwise(0).alias("move"), F.lit(True).alias("asks")),
                F.struct(F.lit(field).alias("field"), F.when(gives_up, F.col(f"_{field}")).alias("value"),
                         F.lit(-1).alias("move"), F.lit(False).alias("asks"))]

    held = (rows.select("_n", "_block", F.inline(F.array(*moves("username"), *moves("email"))))
            .where(F.col("value").isNotNull()))
    held = (_with_earlier(held, ["field", "value"], {"holders": F.col("move")}).where("asks")
            .groupBy("_n").agg(*[F.max(F.when(F.col("field") == f, F.col("holders"))).alias(f"_{f}_moved")
                                 for f in ("username", "email")]))

    def taken(field: str) -> Column:
        own = F.when(F.col("_alive") & (F.col(f"_{field}") == F.col(field)), 1).otherwise(0)
        return F.coalesce(f"_{field}_holders", F.lit(0)) + F.coalesce(f"_{field}_moved", F.lit(0)) - own > 0

    changes = F.col("op").isin("update", "profile")
    why = (F.when(~(_creates() | changes | (F.col("op") == "delete")), F.lit("unknown_op"))
           .when(~_creates() & ~F.col("_alive"), F.lit("unknown_id"))
           .when(~F.col("valid"), F.col("reason"))
           .when(((F.col("op") == "insert") | (changes & _listed_col("username"))) & taken("username"),
                 F.lit("username_taken"))
           .when(_creates() & taken("email"), F.lit("email_taken")))
    judged = rows.join(held, "_n", "left").select(
        *[c for c in edits.columns if c not in ("why", "target", "_was")],
        "target", F.col("why").alias("_was"), why.alias("why")).checkpoint()
    rows.unpersist()
    return judged


def _settled(edits: DataFrame, accounts: DataFrame, per_task: int) -> DataFrame:
    """The edits with their final verdicts."""
    while True:
        edits = _judged(edits, accounts, per_task)
        if edits.where(F.col("why").isNull() != F.col("_was").isNull()).isEmpty():
            return edits


def _accounts_after(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """The accounts after the accepted edits: every field has the value written last."""
    deleted = F.col("op") == "delete"
    last = edits.where(F.col("why").isNull()).groupBy(F.col("target").alias("id")).agg(
        F.max(F.when(_creates() | deleted, F.struct("_n", deleted.alias("v")))).alias("_gone"),
        *[F.max(F.when(_sets(f), F.struct("_n", F.col(f).alias("v")))).alias(f"_{f}") for f in ACCOUNT_FIELDS])
    kept = accounts.join(last, "id", "left").where(~F.coalesce("_gone.v", F.lit(False)))
    new = last.where(~F.coalesce("_gone.v", F.lit(False))).join(accounts.select("id"), "id", "left_anti")
    return (kept.select("id", *[F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.v")).otherwise(F.col(f)).alias(f)
                                for f in ACCOUNT_FIELDS])
            .unionByName(new.select("id", *[F.col(f"_{f}.v").alias(f) for f in ACCOUNT_FIELDS])))


def _cleaned_account_changes(changes: DataFrame, seed: int) -> DataFrame:
    cleaned = clean_users(changes)
    kinds = {f.name: f.dataType for f in cleaned.schema.fields}
    others = changes.where(~F.col("op").isin("insert", "register", "update", "profile")).select(
        "seq", "op", "set_fields", *[F.lit(None).cast(kinds[f]).alias(f) for f in ACCOUNT_FIELDS],
        F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    linked = F.when(F.col("op") == "register", seeded_bucket(seed, DATASET_USERS, F.col("email")) + 1)
    return (cleaned.unionByName(others).join(changes.select("seq", "id"), "seq")
            .withColumn("dataset_user_id", F.coalesce(linked, F.col("dataset_user_id"))))


def apply_account_changes(accounts: DataFrame, changes: DataFrame, seed: int = 42, block: int = EDITS_PER_BLOCK,
                          per_task: int = MOVES_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """The accounts table after the edits, and the rejected edits (``seq, reason``)."""
    table = accounts.select(*ACCOUNT_COLUMNS)
    edits = (number_rows(_cleaned_account_changes(changes, seed), ["seq"], "_n")
             .withColumn("_block", F.floor(F.col("_n") / block)))
    start = _with_stored(edits, table).withColumn("why", F.when(~F.col("valid"), F.col("reason")))
    settled = _settled(start.checkpoint(), table, per_task)
    return _accounts_after(table, settled), settled.where(F.col("why").isNotNull()).select("seq", F.col("why").alias("reason"))

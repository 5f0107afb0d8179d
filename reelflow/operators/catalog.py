"""Catalog and account operators: API views, search, paging, display fields,
form cleaning and key lookups.

Searches follow the service's rules: a term matches anywhere, ignoring
case; ``%`` and ``_`` in the term are wildcards and a backslash is literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.hashing import seeded_key
from reelflow.functions.text import (DEFAULT_POSTER_URL, NO_OVERVIEW, blank_to_null, contains_ci, decimal_number,
                                     empty_to_default, trim_ws, whole_number)
from reelflow.operators.ranking import top_k

FILM_COLUMNS = ["id", "title", "genres", "poster_url", "overview", "release_date", "rating_avg"]
ACCOUNT_COLUMNS = ["id", "gender", "age", "occupation", "zip", "email", "username", "dataset_user_id"]
FILM_TEXT_FIELDS = ["title", "genres", "poster_url", "overview", "release_date"]

# Gender labels of the account list: male, female, missing.
GENDER_MALE_LABEL = "Nam"
GENDER_OTHER_LABEL = "Nữ"
MISSING_TEXT = "N/A"

# An e-mail address: one '@', text before it, a dotted domain after it and
# no white space.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def poster_or_default(c: Column) -> Column:
    return empty_to_default(c, DEFAULT_POSTER_URL)


def movie_view(films: DataFrame) -> DataFrame:
    """Films as the API returns them: stock poster and overview where missing."""
    return films.select("id", "title", "genres",
                        poster_or_default(F.col("poster_url")).alias("poster_url"),
                        empty_to_default(F.col("overview"), NO_OVERVIEW).alias("overview"),
                        "release_date", "rating_avg")


def user_view(accounts: DataFrame) -> DataFrame:
    """Accounts as the API returns them: every stored column, no credentials."""
    return accounts.select(*ACCOUNT_COLUMNS)


def lookup_films(films: DataFrame, requested_ids: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """Catalog rows of every requested film id, each film once."""
    keys = requested_ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull())
    return films.join(keys, "id", "left_semi").select(*FILM_COLUMNS)


def lookup_users_by_email(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Accounts whose e-mail equals that of some request exactly, each once."""
    return accounts.join(requests.select("email").distinct(), "email", "left_semi").select(*ACCOUNT_COLUMNS)


def refresh_film_ratings(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """``films`` with ``rating_avg`` as the mean of their ratings from 1 to 5 stars, or 0.0 without any."""
    means = (ratings.where(F.col("rating").between(1, 5)).groupBy(F.col("movie_id").alias("id"))
             .agg(F.avg("rating").alias("_mean")))
    return (films.join(means, "id", "left").withColumn("rating_avg", F.coalesce("_mean", F.lit(0.0)))
            .select(*FILM_COLUMNS))


def _matches_any(cols: list[str], term: str) -> Column:
    if term == "":
        return F.lit(True)
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(contains_ci(F.col(c), term), F.lit(False))
    return cond


def search_movies(films: DataFrame, term: str) -> DataFrame:
    """Films whose title or genres contain ``term``; an empty term keeps all."""
    return films.where(_matches_any(["title", "genres"], term)).select(*FILM_COLUMNS)


def search_users(accounts: DataFrame, term: str) -> DataFrame:
    """Accounts whose username or email contain ``term``; an empty term keeps all."""
    return accounts.where(_matches_any(["username", "email"], term)).select(*ACCOUNT_COLUMNS)


def filter_by_genre(films: DataFrame, genre: str) -> DataFrame:
    """Films whose raw genres text contains ``genre`` as a substring, ignoring case."""
    return films.where(F.lower(F.col("genres")).contains(genre.lower())).select("id", "title", "genres")


def quick_search(films: DataFrame, q: str, limit: int = 10) -> DataFrame:
    """Up to ``limit`` films whose title contains ``q``, lowest ids first; empty ``q`` finds nothing."""
    if q == "":
        return films.limit(0).select(F.lit(1).cast("int").alias("rank"), "id", "title")
    hits = films.where(F.coalesce(contains_ci(F.col("title"), q), F.lit(False)))
    return top_k(hits, [F.asc("id")], limit).select(F.col("rank").cast("int"), "id", "title")


def paginate_movies(films: DataFrame, term: str, page: int = 1, per_page: int = 20) -> DataFrame:
    """One page of the search result ordered by id; pages count from 1."""
    first = (max(page, 1) - 1) * per_page
    upto = top_k(search_movies(films, term), [F.asc("id")], first + per_page, "position")
    return upto.where(F.col("position") > first).select(F.col("position").cast("bigint"), "id", "title", "genres")


def page_totals(films: DataFrame, term: str, per_page: int = 20) -> DataFrame:
    """Matching films and the number of pages."""
    total = search_movies(films, term).agg(F.count(F.lit(1)).alias("total"))
    return total.select("total", F.ceil(F.col("total") / F.lit(per_page)).cast("bigint").alias("pages"))


def sample_movies(films: DataFrame, n: int = 30, seed: int = 42) -> DataFrame:
    """``n`` distinct films drawn uniformly under ``seed`` (all films if fewer)."""
    keyed = films.withColumn("_draw", seeded_key(seed, F.col("id")))
    return top_k(keyed, [F.asc("_draw"), F.asc("id")], n).select(
        F.col("rank").cast("int"), "id", "title", "genres", "poster_url")


def movie_display(films: DataFrame) -> DataFrame:
    """Display fields: three genres, rating text, release text, full-size poster."""
    genres = F.col("genres")
    top_genres = F.when(genres.isNull() | (genres == ""), F.array(F.lit(MISSING_TEXT))).otherwise(
        F.slice(F.split(genres, r"\|", -1), 1, 3))
    rating_text = F.format_string("%.1f", F.round(F.coalesce(F.col("rating_avg"), F.lit(0.0)), 1))
    poster = poster_or_default(F.col("poster_url"))
    at = F.instr(poster, "w500")
    poster_full = F.when(at > 0, F.concat(F.substring(poster, F.lit(1), at - 1), F.lit("original"),
                                          F.substring(poster, at + 4, F.lit(1 << 30)))).otherwise(poster)
    return films.select("id", "title", top_genres.alias("top_genres"), rating_text.alias("rating_text"),
                        empty_to_default(F.col("release_date"), MISSING_TEXT).alias("release_text"),
                        poster_full.alias("poster_full"))


def user_display(accounts: DataFrame) -> DataFrame:
    """Display labels of every account."""
    g = F.col("gender")
    gender_label = (F.when(g == "M", F.lit(GENDER_MALE_LABEL))
                    .when(g.isNull() | (g == ""), F.lit(MISSING_TEXT))
                    .otherwise(F.lit(GENDER_OTHER_LABEL)))
    age_text = F.when(F.col("age").isNull() | (F.col("age") == 0), F.lit(MISSING_TEXT)).otherwise(
        F.col("age").cast("string"))
    occ_text = F.coalesce(F.col("occupation").cast("string"), F.lit(MISSING_TEXT))
    linked = F.col("dataset_user_id")
    dataset_text = F.when(linked.isNotNull() & (linked != 0), linked.cast("string"))
    return accounts.select("id", "username", "email", gender_label.alias("gender_label"), age_text.alias("age_text"),
                           occ_text.alias("occupation_text"), dataset_text.alias("dataset_text"))


def next_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Next free key of every table: 1 + the largest id, 1 for an empty table."""
    parts = [df.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("bigint").alias("next_id"))
             .select(F.lit(name).alias("table_name"), "next_id") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _listed(field: str) -> Column:
    return F.coalesce(F.array_contains(F.col("set_fields"), field), F.lit(False))


def _listed_text(field: str) -> Column:
    return F.when(_listed(field), blank_to_null(F.col(field)))


def clean_movies(changes: DataFrame) -> DataFrame:
    """Cleaned catalog form values with the first failed rule.

    Text is trimmed and empty text becomes NULL; unlisted fields are NULL.
    A listed rating parses as a decimal number, other text gives 0.0.
    """
    forms = changes.where(F.col("op").isin("insert", "update"))
    texts = {f: _listed_text(f) for f in FILM_TEXT_FIELDS}
    raw_rating = F.col("rating_avg")
    rating = F.when(_listed("rating_avg") & raw_rating.isNotNull(),
                    F.coalesce(decimal_number(trim_ws(raw_rating)), F.lit(0.0)))
    cleaned = forms.select("seq", "op", "set_fields", *[texts[f].alias(f) for f in FILM_TEXT_FIELDS],
                           rating.alias("rating_avg"))
    is_insert = F.col("op") == "insert"

    def required(field: str) -> Column:
        return F.col(field).isNull() & (is_insert | _listed(field))

    reason = (F.when(required("title"), F.lit("title_required"))
              .when(required("genres"), F.lit("genres_required"))
              .when((F.col("rating_avg") < 0) | (F.col("rating_avg") > 5), F.lit("rating_out_of_range")))
    return cleaned.withColumn("reason", reason).select(
        "seq", "op", "set_fields", *FILM_TEXT_FIELDS, "rating_avg", F.col("reason").isNull().alias("valid"), "reason")


def clean_users(changes: DataFrame) -> DataFrame:
    """Cleaned account form values with the first failed rule."""
    forms = changes.where(F.col("op").isin("insert", "register", "update", "profile"))
    age = whole_number(_listed_text("age"), "int")
    cleaned = forms.select(
        "seq", "op", "set_fields",
        _listed_text("username").alias("username"),
        _listed_text("email").alias("email"),
        _listed_text("gender").alias("gender"),
        F.when(age != 0, age).alias("age"),
        whole_number(_listed_text("occupation"), "int").alias("occupation"),
        _listed_text("zip").alias("zip"),
        whole_number(_listed_text("dataset_user_id"), "bigint").alias("dataset_user_id"),
    )
    creating = F.col("op").isin("insert", "register")

    def required(field: str) -> Column:
        return F.col(field).isNull() & (creating | _listed(field))

    email = F.col("email")
    reason = (F.when(required("username"), F.lit("username_required"))
              .when(required("email"), F.lit("email_required"))
              .when(email.isNotNull() & ~email.rlike(EMAIL_PATTERN), F.lit("email_invalid"))
              .when(F.col("gender").isNotNull() & ~F.col("gender").isin("M", "F"), F.lit("gender_invalid"))
              .when((F.col("age") < 1) | (F.col("age") > 120), F.lit("age_out_of_range")))
    return cleaned.withColumn("reason", reason).select(
        "seq", "op", "set_fields", "username", "email", "gender", "age", "occupation", "zip", "dataset_user_id",
        F.col("reason").isNull().alias("valid"), "reason")


def user_conflicts(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each new-account request: is its username or email already taken?

    Only the (small) set of requested values is looked up in the accounts
    table, through semi-joins, before joining back to the requests.
    """
    reqs = changes.where(F.col("op").isin("insert", "register")).select(
        "seq", "op", blank_to_null(F.col("username")).alias("username"), blank_to_null(F.col("email")).alias("email"))
    taken_emails = (accounts.select("email").where(F.col("email").isNotNull())
                    .join(reqs.select("email"), "email", "left_semi").distinct()
                    .withColumn("email_hit", F.lit(True)))
    taken_names = (accounts.select("username").where(F.col("username").isNotNull())
                   .join(reqs.select("username"), "username", "left_semi").distinct()
                   .withColumn("name_hit", F.lit(True)))
    flagged = reqs.join(taken_emails, "email", "left").join(taken_names, "username", "left")
    return flagged.select(
        "seq", "op",
        F.when(F.col("op") == "insert", F.coalesce(F.col("name_hit"), F.lit(False))).alias("username_taken"),
        F.coalesce(F.col("email_hit"), F.lit(False)).alias("email_taken"))


def account_links(accounts: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Whether each account links to a dataset user with a vector.

    ``unlinked`` (no dataset user, or 0), ``vector`` or ``no_vector``.
    """
    link = F.col("dataset_user_id")
    vec_users = user_factors.select(F.col("user_id").alias("dataset_user_id"), F.lit(True).alias("_has"))
    joined = accounts.select(F.col("id").alias("account_id"), "dataset_user_id").join(
        vec_users, "dataset_user_id", "left")
    status = (F.when(link.isNull() | (link == 0), F.lit("unlinked"))
              .when(F.col("_has"), F.lit("vector")).otherwise(F.lit("no_vector")))
    return joined.select("account_id", "dataset_user_id", status.alias("status"))

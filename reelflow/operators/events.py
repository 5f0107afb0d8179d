"""Event operators: decode raw topic messages, validate them against the
event log's rules, apply the gateway's admission rule, derive implicit
ratings and attribute web requests to dataset users.

The same functions serve batch frames and streaming micro-batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.functions.eventjson import with_decoded
from reelflow.functions.timefmt import epoch_seconds, normalize_epoch_seconds
from reelflow.operators.ranking import number_rows

MESSAGE_KEY = ["topic", "partition", "msg_offset"]

# Longest event type the event log stores (characters).
MAX_EVENT_TYPE_LENGTH = 50
# Epoch-second times at or above this are rejected (milliseconds, typically).
MAX_EPOCH_SECONDS = 10 ** 11

# Star weights of implicit feedback: a click is worth 4 stars, a watch 5.
FEEDBACK_WEIGHTS: Mapping[str, int] = {"click": 4, "watch": 5}


FIELDS = ["user_id", "movie_id", "event_type", "timestamp"]


def decode_events(messages: DataFrame) -> DataFrame:
    """Raw messages -> ``topic, partition, msg_offset`` and the four typed fields."""
    return with_decoded(messages.select(*MESSAGE_KEY, "value")).select(*MESSAGE_KEY, *FIELDS)


def rejection_reason() -> Column:
    """The first event-log rule a decoded message breaks, or NULL.

    Expects the columns added by ``with_decoded``.
    """
    ts = F.col("timestamp")
    return (F.when(~F.col("json_object"), F.lit("malformed"))
            .when(F.col("user_id").isNull(), F.lit("null_user_id"))
            .when(F.col("movie_id").isNull(), F.lit("null_movie_id"))
            .when(F.col("event_type").isNull(), F.lit("null_event_type"))
            .when(ts.isNull(), F.lit("null_timestamp"))
            .when((ts > MAX_EPOCH_SECONDS) | (ts < 0), F.lit("timestamp_out_of_range"))
            .when(F.char_length("event_type") > MAX_EVENT_TYPE_LENGTH, F.lit("event_type_too_long")))


def checked_events(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``reason`` (NULL when the message is valid).

    Keeps ``value`` for quarantine and ``broker_ts`` so that callers can order or stamp events.
    """
    decoded = with_decoded(messages.select(*MESSAGE_KEY, "broker_ts", "value"))
    return decoded.withColumn("reason", rejection_reason()).drop("present", "json_object")


def accepted_events(messages: DataFrame) -> DataFrame:
    """Messages the event log accepts, decoded.

    Accepted rows are kept with a zero-or-one-row ``explode`` rather than a
    filter on ``reason``: a filter would be pushed below the decoding
    projection and repeat the JSON parser once per field.
    """
    rows = checked_events(messages)
    keep = [c for c in rows.columns if c not in ("value", "reason")]
    return rows.select(F.explode(F.when(F.col("reason").isNull(), F.array(F.struct(*keep)))).alias("_e")).select("_e.*")


def check_event_rows(messages: DataFrame) -> DataFrame:
    """Every message with ``valid`` and the first failed rule."""
    return checked_events(messages).select(*MESSAGE_KEY, F.col("reason").isNull().alias("valid"), "reason")


def to_event_log(valid: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Accepted messages -> event-log rows.

    ``id`` is derived from the message position (partition and offset), so a
    message processed twice gets the same id; ``processed_at`` defaults to
    the processing time.
    """
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return valid.select(
        message_id().alias("id"),
        F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"), "event_type",
        F.timestamp_seconds("timestamp").alias("event_timestamp"),
        stamp.alias("processed_at"))


def message_id() -> Column:
    """A positive id unique per (partition, offset) of one topic."""
    return F.shiftleft(F.col("partition").cast("bigint"), 40) + F.col("msg_offset") + F.lit(1)


def feedback_rating(event_type: Column, weights: Mapping[str, int] = FEEDBACK_WEIGHTS) -> Column:
    """Stars of an implicit-feedback event type (exact, case-sensitive), else NULL."""
    expr = None
    for name, stars in weights.items():
        expr = (F.when(event_type == name, F.lit(stars)) if expr is None
                else expr.when(event_type == name, F.lit(stars)))
    return expr.cast("int")


def implicit_ratings(events: DataFrame, weights: Mapping[str, int] = FEEDBACK_WEIGHTS) -> DataFrame:
    """One rating per click or watch event of the log (repeats kept)."""
    rated = events.where(F.col("event_type").isin(*weights.keys()))
    seconds = epoch_seconds(F.col("event_timestamp"))
    return rated.select(F.col("id").alias("event_id"), "user_id", "movie_id",
                        feedback_rating(F.col("event_type"), weights).alias("rating"),
                        seconds.alias("timestamp"), (seconds * 1000).alias("timestamp_ms"))


def assign_rating_ids(events: DataFrame, ratings: DataFrame,
                      weights: Mapping[str, int] = FEEDBACK_WEIGHTS) -> DataFrame:
    """Consecutive ratings keys for the feedback events, after the largest rating id."""
    feedback = events.where(F.col("event_type").isin(*weights.keys())).select(F.col("id").alias("event_id"))
    first = ratings.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar() + 1
    return number_rows(feedback, ["event_id"], "rating_id", start=first).select("event_id", "rating_id")


def combined_ratings(imported: DataFrame, messages: DataFrame,
                     weights: Mapping[str, int] = FEEDBACK_WEIGHTS) -> DataFrame:
    """Imported ratings and those that accepted click and watch messages imply, with all repeats, in epoch seconds."""
    feedback = accepted_events(messages).where(F.col("event_type").isin(*weights))
    streamed = feedback.select(F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"),
                               feedback_rating(F.col("event_type"), weights).alias("rating"), "timestamp")
    return imported.select(F.col("user_id").cast("bigint"), F.col("movie_id").cast("bigint"), "rating",
                           normalize_epoch_seconds(F.col("timestamp")).alias("timestamp")).unionByName(streamed)


def training_ratings(ratings: DataFrame) -> DataFrame:
    """Usable rating rows (ids and stars present), times in epoch seconds."""
    usable = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return usable.select("id", "user_id", "movie_id", "rating",
                         normalize_epoch_seconds(F.col("timestamp")).alias("timestamp"))


def admit_events(messages: DataFrame) -> DataFrame:
    """The gateway's admission rule over incoming request bodies.

    A body must be a JSON object with the keys ``user_id`` and ``movie_id``
    (a null value passes).  Admitted events take the receive time
    (``broker_ts``) in whole seconds as their timestamp.
    """
    keys = F.col("present")
    reason = (F.when(~F.col("json_object"), F.lit("not_json"))
              .when(~F.array_contains(keys, "user_id"), F.lit("no_user_id"))
              .when(~F.array_contains(keys, "movie_id"), F.lit("no_movie_id")))
    ok = F.col("reason").isNull()
    decoded = with_decoded(messages.select(*MESSAGE_KEY, "broker_ts", "value"))
    return (decoded.withColumn("reason", reason)
            .select(*MESSAGE_KEY, ok.alias("admitted"), "reason",
                    F.when(ok, F.col("user_id")).alias("user_id"),
                    F.when(ok, F.col("movie_id")).alias("movie_id"),
                    F.when(ok, F.col("event_type")).alias("event_type"),
                    F.when(ok, epoch_seconds(F.col("broker_ts"))).alias("timestamp")))


def attribute_actions(actions: DataFrame, accounts: DataFrame, films: DataFrame) -> DataFrame:
    """Web click and watch requests -> events under dataset users, with reasons.

    A click needs a movie id (not NULL or 0) and is filed under the
    account's dataset user, or the account id when unlinked.  A watch needs
    a catalog film and a linked account.  Returns every action with
    ``user_id, movie_id, event_type, timestamp`` and ``reason`` (NULL when
    the event is emitted).
    """
    acc = accounts.select(F.col("id").alias("account_id"), "dataset_user_id", F.lit(True).alias("_known"))
    film_ids = films.select(F.col("id").alias("movie_id"), F.lit(True).alias("_film"))
    joined = (actions.join(acc, "account_id", "left")
              .join(film_ids, "movie_id", "left"))
    link = F.when(F.col("dataset_user_id").isNotNull() & (F.col("dataset_user_id") != 0), F.col("dataset_user_id"))
    movie = F.col("movie_id")
    is_click = F.col("action") == "click"
    is_watch = F.col("action") == "watch"
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_account"))
              .when(is_click & (movie.isNull() | (movie == 0)), F.lit("no_movie"))
              .when(is_watch & F.col("_film").isNull(), F.lit("unknown_movie"))
              .when(is_watch & link.isNull(), F.lit("unlinked_account"))
              .when(~(is_click | is_watch), F.lit("unknown_action")))
    user = F.when(is_click, F.coalesce(link, F.col("account_id"))).otherwise(link)
    return joined.select(
        "account_id", "action", "received_at",
        user.cast("bigint").alias("user_id"), movie.cast("bigint").alias("movie_id"),
        F.col("action").alias("event_type"), epoch_seconds(F.col("received_at")).alias("timestamp"),
        reason.alias("reason"))

"""Signup-message operators: validate delivered messages and flatten users.

Input is a DataFrame of delivered messages with a BINARY ``payload`` column
(plus any metadata such as ``message_id`` and ``publish_time``).  The same
functions serve batch and streaming DataFrames: everything is a per-row
projection plus ``posexplode``, so no shuffle is involved and a message's
users come from that message alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import messages as M
from millrace.operators.fence import computed_once

USER_COLUMNS = M.USER_COLUMNS


def classify_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``users`` (ARRAY<VARIANT> of user elements) and ``reason``.

    ``reason`` is NULL for a valid message, otherwise the first that applies of
    'not_utf8', 'not_json', 'no_results', 'results_not_array', 'bad_user'.
    ``users`` is set only for valid messages, so an invalid message never
    yields a row, not even for its well-formed elements.
    """
    p = F.col(payload)
    step = messages.select("*", M.is_utf8(p).alias("_utf8"))
    step = step.select("*", F.when(F.col("_utf8"), M.parse_single_json(p)).alias("_doc"))
    step = step.select("*", M.results_of(F.col("_doc")).alias("_results"))
    step = step.select("*", M.results_array(F.col("_results")).alias("_elements"))
    step = step.select(
        "*",
        F.forall(F.col("_elements"), M.is_complete_user).alias("_complete"),
    )
    reason = (
        F.when(~F.col("_utf8"), F.lit("not_utf8"))
        .when(F.col("_doc").isNull(), F.lit("not_json"))
        .when(F.col("_results").isNull(), F.lit("no_results"))
        .when(F.col("_elements").isNull(), F.lit("results_not_array"))
        .when(~F.col("_complete"), F.lit("bad_user"))
    )
    return computed_once(step.select(
        *[c for c in messages.columns],
        F.when(reason.isNull(), F.col("_elements")).alias("users"),
        reason.alias("reason"),
    ))


def user_elements(
    messages: DataFrame,
    payload: str = "payload",
    keep: tuple[str, ...] = (),
    last_per_username: bool = False,
) -> DataFrame:
    """One row per user element of every valid message.

    Columns: ``keep`` (message metadata carried along), ``position`` (0-based
    index in ``results``), the eight user columns, all STRING.  Repeated users
    and redelivered messages each give their rows again.

    With ``last_per_username`` a message naming the same username more than
    once keeps only its element at the largest position.  That is decided
    inside each message's own array, so it needs no shuffle and works on
    streams as well.
    """
    needed = messages.select(*keep, payload)
    return users_of_classified(classify_messages(needed, payload), keep, last_per_username)


def users_of_classified(
    classified: DataFrame, keep: tuple[str, ...] = (), last_per_username: bool = False
) -> DataFrame:
    """Element rows from the output of :func:`classify_messages` (see :func:`user_elements`)."""
    valid = classified.where(F.col("reason").isNull())
    rows = F.transform(
        F.col("users"),
        lambda u, i: F.struct(
            i.alias("position"),
            *[M.user_leaf(u, path).alias(name) for name, path in M.USER_FIELDS],
        ),
    )
    if last_per_username:
        # Sorted by username and position, the last element of each run stays.
        named = F.transform(rows, lambda row: F.struct(row["login_username"].alias("name"), row["position"].alias("at"), row.alias("row")))
        valid = computed_once(valid.select(*keep, F.sort_array(named).alias("_named")))
        last = F.filter("_named", lambda x, i: (i + 1 == F.size("_named")) | ~x["name"].eqNullSafe(F.get("_named", i + 1)["name"]))
        rows = F.transform(last, lambda x: x["row"])
    exploded = valid.select(*keep, F.explode(rows).alias("_row"))
    return exploded.select(*keep, "_row.position", *[f"_row.{c}" for c in USER_COLUMNS])


def latest_per_username(elements: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One current row per username from elements carrying message metadata.

    ``elements`` has ``message_id``, ``publish_time``, ``position`` and the
    eight user columns.  The current
    row is the element with the greatest (publish_time, message_id,
    position); ``signups`` counts the distinct messages naming the user.
    Both are plain aggregations, pre-combined on every task, so a username
    holding a large share of all signups never gathers its rows in one place.

    ``deduplicated`` says each (message, username) pair occurs once already
    (redeliveries dropped, one element per username per message), so a row
    count replaces the distinct count; streaming aggregations need that form.
    """
    named = elements.where(F.col("login_username").isNotNull())
    newest = F.max(F.struct("publish_time", "message_id", "position", *USER_COLUMNS[1:]))
    per_user = named.groupBy("login_username").agg(
        newest.alias("_latest"),
        (F.count(F.lit(1)) if deduplicated else F.count_distinct("message_id")).alias("signups"),
    )
    return per_user.select(
        "login_username",
        *[F.col(f"_latest.{c}").alias(c) for c in USER_COLUMNS[1:]],
        F.col("_latest.publish_time").alias("last_seen"),
        "signups",
    )


def decode_users(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """The users-table rows: the eight STRING columns in table order."""
    return user_elements(messages, payload).select(*USER_COLUMNS)


def rejected_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Dead letters: every invalid delivered message, unchanged, with its reason."""
    return (
        classify_messages(messages, payload)
        .where(F.col("reason").isNotNull())
        .drop("users")
    )


def invalid_message_count(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """One row: how many delivered messages are invalid."""
    return rejected_messages(messages, payload).agg(F.count(F.lit(1)).alias("invalid_messages"))

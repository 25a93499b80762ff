"""Column expressions that validate and read signup message payloads.

A payload is valid when it is UTF-8 text holding exactly one JSON value (no
byte-order mark, only white space after it) that is an object whose
``results`` is an array (an empty object counts as an empty array) and every
element carries the eight fields the users table needs.

Spark's ``parse_json`` stops after the first JSON value and ignores anything
behind it, so the payload is parsed inside two wrappers, ``[payload]`` and
``{"v":payload}``.  Text after the value breaks at least one of them: text
starting with ``]`` breaks the object wrapper, text starting with ``}`` or
anything else breaks the array wrapper, and a second value after a comma adds
a second array element.  Everything stays in Spark's VARIANT type, which also
tells a missing key from a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (output column, JSON path inside one user element), in users-table order.
USER_FIELDS = (
    ("login_username", "$.login.username"),
    ("first_name", "$.name.first"),
    ("last_name", "$.name.last"),
    ("gender", "$.gender"),
    ("dob", "$.dob.date"),
    ("country", "$.location.country"),
    ("postcode", "$.location.postcode"),
    ("email", "$.email"),
)
USER_COLUMNS = tuple(name for name, _ in USER_FIELDS)
USERS_SCHEMA = ", ".join(f"{name} STRING" for name in USER_COLUMNS)

# Reasons a message is rejected, in the order they are tested.
REJECT_REASONS = ("not_utf8", "not_json", "no_results", "results_not_array", "bad_user")


def payload_text(payload: Column) -> Column:
    """Payload bytes reinterpreted as a STRING (no validation)."""
    return payload.cast("string")


def is_utf8(payload: Column) -> Column:
    """True when the payload bytes are valid UTF-8."""
    return F.is_valid_utf8(payload_text(payload))


def parse_single_json(payload: Column) -> Column:
    """The payload's JSON value as VARIANT; NULL unless it holds exactly one value."""
    text = payload_text(payload)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = (
        in_array.isNotNull()
        & in_object.isNotNull()
        & F.try_variant_get(in_array, "$[1]", "variant").isNull()
    )
    return F.when(single, F.try_variant_get(in_array, "$[0]", "variant"))


def results_of(doc: Column) -> Column:
    """The ``results`` member of a JSON object; NULL when absent or not an object."""
    return F.try_variant_get(doc, "$.results", "variant")


def results_array(results: Column) -> Column:
    """``results`` as ARRAY<VARIANT>: an empty array for ``{}``, NULL for anything else."""
    as_array = F.try_variant_get(results, "$", "array<variant>")
    as_object = F.try_variant_get(results, "$", "map<string,variant>")
    return F.when(as_array.isNotNull(), as_array).when(
        F.size(as_object) == 0, F.array().cast("array<variant>")
    )


def is_complete_user(element: Column) -> Column:
    """True when an element is an object holding every path the table needs.

    Each path must be present with object-valued parents; leaves may be null.
    """
    checks = [F.try_variant_get(element, path, "variant").isNotNull() for _, path in USER_FIELDS]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def user_leaf(element: Column, path: str) -> Column:
    """A leaf as text: strings kept exactly, numbers as decimal text, null as NULL."""
    return F.variant_get(element, path, "string")


def trimmed(text: Column) -> Column:
    """Text without white space of any script at either end."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def email_address(text: Column) -> Column:
    """An email address as it compares with others: trimmed and in lower case."""
    return F.lower(trimmed(text))

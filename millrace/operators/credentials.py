"""Take login credentials out of raw signup messages."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from millrace.functions.json_text import items, values_of, without_keys
from millrace.operators.signups import classify_messages

# Members of a user's login object that let others sign in, or guess how.
CREDENTIALS = frozenset(["password", "salt", "md5", "sha1", "sha256"])


def cleaned_message(payload: bytes) -> tuple[bytes, int]:
    """A valid message without credentials, and how many of its users had any."""
    text = payload.decode()
    parts, done, cleaned = [], 0, 0
    root = len(text) - len(text.lstrip(" \t\n\r"))
    users = [start for results in values_of(text, root, "results") for start, _ in items(text, results)]
    for user in users:
        had_any = False
        for login in values_of(text, user, "login"):
            cut = without_keys(text, login, CREDENTIALS)
            if cut:
                parts += [text[done:login], cut[1]]
                done, had_any = cut[0], True
        cleaned += had_any
    return ("".join(parts) + text[done:]).encode() if cleaned else payload, cleaned


@F.pandas_udf(StructType().add("payload", BinaryType()).add("cleaned", LongType()))
def _cleaned(payloads: pd.Series) -> pd.DataFrame:
    rows = [(None, None) if payload is None else cleaned_message(bytes(payload)) for payload in payloads]
    return pd.DataFrame(rows, columns=["payload", "cleaned"]).astype({"cleaned": "Int64"})


def without_credentials(messages: DataFrame) -> DataFrame:
    """The messages with cleaned payloads and ``cleaned``, the number of users that lost a credential.

    All else in a payload stays byte for byte, so numbers keep their digits
    and repeated keys lose every occurrence; Spark's own JSON functions can do
    neither.  An invalid message may hold credentials in any form: its payload
    and ``cleaned`` are NULL.
    """
    valid = F.when(F.col("reason").isNull(), F.col("payload"))
    return classify_messages(messages).select(
        *[c for c in messages.columns if c != "payload"], _cleaned(valid).alias("_new")
    ).select(*[F.col("_new.payload").alias(c) if c == "payload" else c for c in messages.columns], "_new.cleaned")

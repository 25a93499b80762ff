r"""Format conversations for training so that they can always be read back.

Each turn is ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``
with a line feed.  A turn is rendered as it is and then read by the parser that
also reads whole conversations.  If it doesn't come back the same, because it
holds a control string or something that looks escaped, it is escaped: in texts
``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on, roles are
percent-encoded.

Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: What a model may take for a control string, the template's own marks included.
CONTROL = r"<\|[^<>|]*+\|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""``text`` with one more backslash in every ``<|``, ``<\|``, ...; no control string is left."""
    return F.regexp_replace(text, F.lit(r"<(\\*+)\|"), F.lit(r"<\\$1|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, F.lit(r"<\\(\\*+)\|"), F.lit("<$1|"))


def render(role: Column, text: Column) -> Column:
    """One turn as ``read_turns`` expects it."""
    return F.concat(F.lit(BEGIN), role, F.lit("\n"), text, F.lit(END + "\n"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role`` and ``text``) of a formatted conversation, in order.

    Control strings cut it into pieces, of which every second one is a turn;
    the others are what stands between turns.
    """

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        return F.struct(F.try_url_decode(role).alias("role"), unescape(F.substr(piece, F.length(role) + 2)).alias("text"))

    return F.transform(F.filter(F.split(formatted, CONTROL, -1), lambda _, i: i % 2 == 1), read)


def _comes_back(role: Column, text: Column, shown_role: Column, shown_text: Column) -> Column:
    same = read_turns(render(shown_role, shown_text)) == F.array(F.struct(role.alias("role"), text.alias("text")))
    return F.coalesce(same, F.lit(False))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Null roles and
    texts count as empty, null ids are one conversation, null turns come
    first, and turns with the same number follow by role and text; repeated
    rows stay.  ``segments`` are the parts of ``formatted`` in order, each with
    ``learned``: whether it counts in training, as assistants' texts do.  An
    empty table has no conversations.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    role, text = F.col("role"), F.col("text")
    plain = _comes_back(role, text, role, text)
    shown = rows.withColumn("plain", plain).select(
        "conv_id", "turn", "role", F.when(F.col("plain"), role).otherwise(F.url_encode(role)).alias("shown_role"),
        "text", F.when(F.col("plain"), text).otherwise(escape(text)).alias("shown_text"), "plain",
    )
    escaped_in_vain = ~F.col("plain") & ~_comes_back(role, text, F.col("shown_role"), F.col("shown_text"))
    turn = F.struct("turn", "role", F.when(escaped_in_vain, F.raise_error(F.lit("a turn can't be read back"))).otherwise(F.col("shown_text")).alias("text"), "shown_role")
    whole = shown.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column) -> Column:
        parts = (
            (F.concat(F.lit(BEGIN), turn["shown_role"], F.lit("\n")), F.lit(False)),
            (turn["text"], turn["role"] == LEARNED_ROLE),
            (F.lit(END + "\n"), F.lit(False)),
        )
        return F.array(*[F.struct(part.alias("text"), learned.alias("learned")) for part, learned in parts])

    cut = whole.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return cut.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def conversation_report(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold when they are read back: digests and sizes of all turns and of what is learned."""
    found = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda part: part["learned"]), lambda part: unescape(part["text"])), "").alias("learned"),
    )
    told = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

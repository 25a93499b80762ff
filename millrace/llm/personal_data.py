"""Find and mask personal data: fixed forms first, then values that learned contexts give away.

Bootstrapped contextual extraction.  The fixed forms (and long hexadecimal
keys) are the seeds.  Every value that may identify somebody comes with the
words before it, and these make patterns of several widths: ``token =``,
``call * on``.  Patterns and values score each other in turns over the whole
corpus: a pattern is as good as the share of its values known or believed to be
identifiers, a value as good as the best pattern of its other contexts.  Values
after high-scoring patterns are then personal data too, whatever form they
have.

Everything is a built-in Spark expression; spans are found inside each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.array_scans import bind, running
from millrace.llm.checked_joins import if_small
from millrace.llm.row_keys import row_key
from millrace.operators.fence import computed_once
from millrace.session import checkpoint_root

# Each pattern starts only where a match can start and never gives characters
# back, so its time grows in line with the text however long a run of digits
# or letters is.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that learned contexts find.
LABELLED = "labelled"

_PART = r"""[^\x00-\x20"'<>,;:=()\[\]{}]"""
#: A number in groups, a word with a digit or an at sign in it, or anything after a colon or an equals sign.
VALUE = (
    rf"(?<!{_PART})(?:\+?[0-9]++(?:[\x20.()-]{{1,2}}[0-9]++)*+(?!{_PART})|[^\x00-\x20\"'<>,;:=()\[\]{{}}0-9@]*+[0-9@]{_PART}*+)"
    rf"|(?<=[:=]|[:=]\x20|[:=][\"']|[:=]\x20[\"']){_PART}++"
)
#: Forms that need no context, and keys, which have no kind of their own.
KNOWN_VALUE = r"^(?:\+[0-9][\x20().0-9-]+[0-9]|[0-9](?:[\x20-]?[0-9]){12,18}|[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+)$"
SEED_VALUE = rf"^[0-9a-fA-F]{{32,}}$|{KNOWN_VALUE}"
#: Characters before a value that its patterns come from; of a longer word they see the end.
CONTEXT = 200
CONTEXT_WORD = r"[\p{L}\p{N}_-]+"

#: ``start`` and ``end`` count code points, ``first`` and ``last`` bytes; ``before`` is the text between the last match and this one.
SPAN = "struct<start:bigint,end:bigint,first:bigint,last:bigint,value:string>"
FOUND = "struct<start:bigint,end:bigint,first:bigint,last:bigint,value:string,before:string>"
SPANS = f"array<{SPAN}>"


def _spans(text: Column, pattern: str, may_match: Column, before: bool = False) -> Column:
    """All matches with their places: gaps and matches alternate, so their lengths add up."""
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    matches = F.filter(matches, lambda pair: pair["match"].isNotNull())
    kind = FOUND if before else SPAN

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start, first = at["chars"] + F.length(pair["gap"]), at["bytes"] + F.octet_length(pair["gap"])
        end, last = start + F.length(pair["match"]), first + F.octet_length(pair["match"])
        context = (F.right(pair["gap"], F.lit(CONTEXT)).alias("before"),) if before else ()
        span = F.struct(start.alias("start"), end.alias("end"), first.alias("first"), last.alias("last"), pair["match"].alias("value"), *context)
        return F.struct(end.alias("chars"), last.alias("bytes")), span

    zero = F.lit(0).cast("long")
    placed = running(matches, F.struct(zero.alias("chars"), zero.alias("bytes")), place, kind)
    return F.when(may_match, placed).otherwise(F.array().cast(f"array<{kind}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def with_spans(docs: DataFrame, text: Column) -> DataFrame:
    """Add one array column of spans per kind in ``KINDS``, and ``pairs`` of contexts and values.

    Spans are in text order.  A null text has none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    rows = computed_once(docs.withColumns({"_text": text, "_digit": text.rlike("[0-9]")}))
    t = F.col("_text")
    email = _spans(t, EMAIL, F.contains(t, F.lit("@")))
    ip = F.filter(
        _spans(t, IP, F.col("_digit")),
        lambda span: F.forall(F.split(span["value"], r"\."), lambda part: part.cast("double") <= 255),
    )
    card = F.filter(
        _spans(t, CARD, F.col("_digit")), lambda span: (F.length(_digits(span["value"])) <= 19) & F.call_function("luhn_check", _digits(span["value"]))
    )
    phone = F.filter(
        _spans(t, PHONE, F.contains(t, F.lit("+"))), lambda span: F.length(_digits(span["value"])).between(9, 15)
    )
    pairs = F.transform(_spans(t, VALUE, F.col("_digit") | t.rlike("[:=@]"), before=True), _in_context)
    found = rows.withColumns({"email": email, "ip": ip, "card": card, "phone": phone, "pairs": F.filter(pairs, lambda pair: F.size(pair["patterns"]) > 0)})
    return computed_once(found.drop("_text", "_digit"))


def _in_context(span: Column) -> Column:
    """A value without the punctuation after it, and the patterns that the words before it make.

    A colon or an equals sign is part of the patterns.  Across the end of a
    sentence there are none.
    """
    def patterns(before: Column) -> Column:
        words = F.transform(F.regexp_extract_all(before, F.lit(CONTEXT_WORD), F.lit(0)), lambda word: F.lower(word))
        between = F.regexp_extract(before, r"[^\p{L}\p{N}_-]*\z", 0)
        sign = F.when(between.rlike("[:=]"), ":").otherwise("")

        def of(words: Column) -> Column:
            one, two, three = (F.get(words, F.size(words) - i) for i in (1, 2, 3))
            # One word by itself is no context, unless a sign makes it a label.
            made = F.array(
                F.when(sign != "", F.concat(one, sign)), F.concat(two, F.lit(" "), one, sign), F.concat(three, F.lit(" "), two, F.lit(" "), one, sign),
                F.concat(three, F.lit(" * "), one, sign),
            )
            return F.struct(
                F.concat(one, sign).alias("context"),
                F.when(between.rlike(r"[.!?\n]"), F.array().cast("array<string>")).otherwise(F.array_compact(made)).alias("patterns"),
            )

        return bind(words, of)

    value = F.rtrim(span["value"], F.lit(".:!?)"))
    cut = F.length(span["value"]) - F.length(value)
    return bind(bind(span["before"], patterns), lambda made: F.struct(
        made["context"].alias("context"), made["patterns"].alias("patterns"), span["start"].alias("start"), (span["end"] - cut).alias("end"),
        span["first"].alias("first"), (span["last"] - cut).alias("last"), value.alias("value"),
    ))


def trusted_patterns(pairs: DataFrame, rounds: int = 3, min_score: float = 0.8, min_values: int = 5) -> DataFrame:
    """Patterns whose values are identifiers, learned from ``pattern``, ``context`` and ``value`` rows.

    Returns ``pattern``, ``score`` and ``n_values``.  ``context`` is the
    last word before the value: patterns that share it tell the same, so none
    vouches for another.  Seeds keep score 1.  In each round
    a pattern scores the sum of its distinct values' scores over their number
    plus one, which holds rare patterns back; a value then takes the best score
    that another context gives it.  Patterns with fewer than ``min_values``
    values count for nothing.
    """
    links = pairs.where("value != ''").select("pattern", "context", "value").distinct().checkpoint()
    enough = links.groupBy("pattern").count().where(F.col("count") >= min_values).select("pattern").checkpoint()
    links = links.join(enough, "pattern").withColumn("seed", F.col("value").rlike(SEED_VALUE)).checkpoint()
    scored = links.withColumn("score", F.col("seed").cast("double"))
    for n in range(rounds):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("pattern_score"), F.count(F.lit(1)).alias("n_values")
        ).checkpoint()
        if n == rounds - 1:
            break
        # Per value the best context and the best of the others; written out, so that Spark can split a frequent value's rows.
        rated = links.join(patterns, "pattern").groupBy("value", "context").agg(F.max("pattern_score").alias("by_context")).checkpoint()
        best = rated.groupBy("value").agg(F.max(F.struct("by_context", "context")).alias("best")).checkpoint()
        second = rated.join(best, "value").where("context != best.context").groupBy("value").agg(F.max("by_context").alias("second"))
        support = best.join(second, "value", "left").checkpoint()
        others = F.when(F.col("context") != F.col("best.context"), F.col("best.by_context")).otherwise(F.col("second"))
        scored = links.join(support, "value").select("pattern", "value", F.greatest(F.col("seed").cast("double"), others).alias("score"))
    return patterns.where((F.col("pattern_score") >= min_score) & (F.col("n_values") >= min_values)).select(
        "pattern", F.col("pattern_score").alias("score"), "n_values"
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key`` and an array of spans per kind.

    ``row_key`` is a hash of id and text, so repeated rows share their spans.
    A null text has no spans; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select("doc_id", row_key().alias("row_key"), "text")
    found = with_spans(keyed, F.col("text")).drop("text").checkpoint()
    pairs = found.where(F.size("pairs") > 0).select("row_key", F.explode("pairs").alias("pair")).select(
        "row_key", "pair.*", F.explode("pair.patterns").alias("pattern")
    )
    hits = pairs.where(~F.col("value").rlike(KNOWN_VALUE)).join(trusted_patterns(pairs), "pattern").groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end", "first", "last", "value"))).alias(LABELLED)
    )
    return found.drop("pairs").join(hits, "row_key", "left").withColumn(
        LABELLED, F.coalesce(LABELLED, F.array().cast(SPANS))
    )


def span_digest(*kinds: str) -> Column:
    """``kind:start:end`` of all spans of these kinds, comma-joined."""
    return F.array_join(F.concat(*[
        F.transform(kind, lambda span: F.concat_ws(":", F.lit(name), span["start"], span["end"]))
        for kind, name in ((F.col(k), k) for k in kinds)
    ]), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind and all spans as text, one row per document."""
    found = find_personal_data(docs)
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in (*KINDS, LABELLED)],
        F.sha2(span_digest(*KINDS), 256).alias("base_sha256"),
        span_digest(*KINDS, LABELLED).alias("spans"),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets, e.g. ``[email]``.

    Overlapping spans are masked from the first one's start to the last one's
    end, under the first one's kind.  Other columns stay as they are.
    """
    names = docs.columns
    found = find_personal_data(docs.select("doc_id", "text"))
    marks = F.array_sort(F.concat(*[
        F.transform(F.col(kind), lambda span: F.struct(span["first"].alias("first"), span["last"].alias("last"), F.lit(name).alias("kind")))
        for kind, name in ((k, k) for k in (*KINDS, LABELLED))
    ]))
    marked = found.select("row_key", marks.alias("_marks")).where(F.size("_marks") > 0).dropDuplicates(["row_key"]).checkpoint()

    def masked_text(text: Column) -> Column:
        """The text between the marks, cut by bytes, which takes no longer at a long text's end."""

        def piece(at: Column, mark: Column) -> tuple[Column, Column]:
            kept = F.substring(text, (at + 1).cast("int"), (mark["first"] - at).cast("int")).cast("string")
            return F.greatest(at, mark["last"]), F.when(mark["first"] < at, "").otherwise(F.concat(kept, F.lit("["), mark["kind"], F.lit("]")))

        end = F.array_max(F.transform("_marks", lambda mark: mark["last"]))
        rest = F.substring(text, (end + 1).cast("int"), F.octet_length(text)).cast("string")
        return F.concat(F.array_join(running(F.col("_marks"), F.lit(0).cast("long"), piece, "string"), ""), rest)

    keyed = docs.withColumn("_row_key", row_key())
    small = if_small(marked, 64 * F.size("_marks") + 64)
    masked = keyed.join(small, F.col("_row_key") == F.col("row_key"), "left")
    text = F.when(F.col("_marks").isNull(), F.col("text")).otherwise(bind(F.col("text").cast("binary"), masked_text))
    return masked.select(*[text.alias("text") if name == "text" else F.col(f"`{name}`") for name in names])

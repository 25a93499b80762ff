"""Per-text counts for quality rules, as built-in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.fence import computed_once

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_distinct")


def words_of(text: Column) -> Column:
    """The words of a text (runs of anything but ASCII white space), in order."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the columns ``COUNTS`` to ``docs``; a null text counts as empty.

    ``n_repeat_words`` counts the words lying in any three-word window that
    occurs at least twice in the text.  Each window becomes one long: the high
    bits of its hash and, in just as many low bits as the text needs, its
    position.  Sorting these longs brings equal windows together, so a text of
    n words costs n log n inside its own row and nothing is shuffled.  Columns
    of ``docs`` with the names in ``COUNTS`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in COUNTS]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    spoken = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = computed_once(docs.select(
        F.struct(*kept).alias("_row"),
        words_of(text).alias("_words"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        spoken.alias("_lines"),
    ))
    n = F.size("_words")
    # Position bits: the least b with 2^b > number of words.
    bits = F.length(F.bin(n.cast("long")))
    window = F.transform(
        "_words",
        lambda word, i: F.call_function("shiftleft", F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits")).bitwiseOR(i.cast("long")),
    )
    hashed = computed_once(split.withColumn("_bits", bits)).select(
        "_row", "n_symbols", "n_upper", "_bits",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.slice(window, F.lit(1), F.greatest(n - 2, F.lit(0)))).alias("_windows"),
    )
    hashed = computed_once(hashed)

    def same(window: Column, other: Column) -> Column:
        return F.coalesce(F.call_function("shiftright", window.bitwiseXOR(other), F.col("_bits")) == 0, F.lit(False))

    # Most texts repeat nothing, which one comparison per window shows.
    repeats = F.exists(F.filter("_windows", lambda x, i: same(x, F.get("_windows", i + 1))), lambda x: F.lit(True))
    twice = F.when(
        repeats,
        F.filter("_windows", lambda x, i: same(x, F.get("_windows", i + 1)) | same(x, F.get("_windows", i - 1))),
    ).otherwise(F.slice("_windows", 1, 0))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    starts = computed_once(hashed.withColumn("_starts", F.transform(twice, lambda x: x.bitwiseAND(mask))).drop("_windows"))
    covered = F.array_union(
        F.array_union("_starts", F.transform("_starts", lambda p: p + 1)), F.transform("_starts", lambda p: p + 2)
    )
    counted = starts.withColumn("n_repeat_words", F.size(covered).cast("long"))
    return counted.select("_row.*", *COUNTS)

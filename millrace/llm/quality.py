"""Quality rules for documents: fixed limits first, then a learned decision list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.checked_joins import are_few
from millrace.llm.decision_lists import DecisionList, learn_decision_list
from millrace.llm.text_stats import COUNTS, with_text_counts
from millrace.session import checkpoint_root

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def features() -> dict[str, Column]:
    """What the learned rules test, from the columns of ``with_text_counts``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct") / words,
        "capital_share": F.col("n_upper") / chars,
        "word_length": F.col("word_chars") / words,
        "duplicate_lines": F.col("n_dup_lines").cast("double"),
    }


def base_failed() -> Column:
    """Whether a text is too short or repeats over half of its words."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def learn_quality_rules(counted: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn from the labelled documents that pass the fixed limits.

    ``counted`` has ``doc_id`` and the text counts, ``labels`` has ``doc_id``
    and ``quality`` (0: reject).  A document labelled more than once counts as
    rejected if any label says so; null ids and null labels are left out.
    """
    verdicts = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    labelled = counted.where(~base_failed()).select("doc_id", *COUNTS).join(verdicts, "doc_id")
    return learn_decision_list(labelled, features(), F.col("_quality") == 0, split_by=F.col("doc_id"))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``rule`` and ``kept``.

    ``rule`` is the number of the learned rule that rejects the document, 0 if
    none does.  A null or empty text has no words and fails the fixed limits;
    repeated rows each get the same verdict.  The counts are written once to
    the session's checkpoint folder, as learning and judging both read them.
    """
    checkpoint_root(docs.sparkSession)
    counted = with_text_counts(docs.select("doc_id", "text")).select("doc_id", *COUNTS).checkpoint()
    rules = learn_quality_rules(counted, labels)
    failed = base_failed()
    rule = rules.rejecting_rule(features())
    return counted.select("*", failed.alias("base_failed"), rule.alias("rule"), (~failed & (rule == 0)).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the fixed limits and every learned rule.

    Columns and values stay as they are; a column named like a text count or
    any other extra column goes through unchanged.
    """
    plain = docs.select(F.col("doc_id"), F.col("text"))
    checkpoint_root(docs.sparkSession)
    labelled = labels.where(F.col("quality").isNotNull()).select("doc_id").distinct().checkpoint()
    if are_few(labelled):
        # Only labelled texts need counting to learn; with many labels, counting all is cheaper than moving them.
        plain = plain.join(F.broadcast(labelled), "doc_id", "left_semi")
    counted = with_text_counts(plain).select("doc_id", *COUNTS)
    rules = learn_quality_rules(counted, labels)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document"), F.col("text").alias("_text"))
    judged = with_text_counts(whole, "_text").where(~base_failed() & (rules.rejecting_rule(features()) == 0))
    return judged.select("_document.*")

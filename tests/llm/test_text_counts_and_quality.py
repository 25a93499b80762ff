"""Text counts against plain Python, and rules learned from rows whose answer is known."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm.decision_lists import learn_decision_list
from millrace.llm.quality import keep_good_documents, quality_verdicts
from millrace.llm.text_stats import with_text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


TEXTS = [
    None, "", " \n\t ", "one", "a b", "a b c", "a b c a b c", "a a a a a", "x\x0by\x0cz\r\nx", "l one\nl one\n\n\nl one", "é 😀 # | <b> &",
    "the cat sat on the mat and the cat sat on the chair", "w " * 3000, "no break space stays one word",
]


def test_counts_equal_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in with_text_counts(docs).collect()}
    assert got == {i: plain_counts(text) for i, text in enumerate(TEXTS)}


def test_learned_list_finds_the_rule_behind_the_labels(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 100).alias("a"), (F.col("id") % 7).alias("b"))
    bad = (F.col("a") > 80) & (F.col("b") <= 2)
    features = {"a": F.col("a"), "b": F.col("b")}
    learned = learn_decision_list(rows, features, bad, F.col("id"))
    rejected = learned.rejecting_rule(features) > 0
    wrong = rows.where(rejected != bad).count()
    assert learned.rules and wrong <= 30, str(learned)


def test_no_labels_reject_nothing(spark):
    rows = spark.range(10)
    assert learn_decision_list(rows, {"id": F.col("id")}, F.lit(False), F.col("id")).rules == ()
    assert learn_decision_list(rows.limit(0), {"id": F.col("id")}, F.lit(True), F.col("id")).rules == ()


def made_up_corpus(spark):
    """Invented texts: plain ones, ones full of symbols, and short or repetitive ones."""
    def text(i):
        words = [f"w{(i * 31 + k * k) % 997}" for k in range(60)]
        if i % 5 == 0:
            words = [word + "###" for word in words]
        return " ".join(words[:20] if i % 7 == 0 else words)

    docs = [(i, text(i), None if i % 11 == 0 else "en", "s", i) for i in range(400)] + [(None, None, None, None, None)]
    labels = [(i, int(i % 5 > 0), 0) for i in range(0, 400, 2)] + [(5, None, None), (None, 0, 0)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_verdicts_and_stage_agree(spark):
    docs, labels = made_up_corpus(spark)
    verdicts = {r.doc_id: r for r in quality_verdicts(docs, labels).collect()}
    assert len(verdicts) == 401
    for doc_id, row in verdicts.items():
        short = doc_id is None or doc_id % 7 == 0
        assert row.base_failed == short
        assert row.kept == (not short and doc_id % 5 > 0)
    wide = docs.withColumn("n_words", F.lit("mine"))
    kept = keep_good_documents(wide, labels)
    assert kept.columns == wide.columns
    rows = kept.collect()
    assert {r.doc_id for r in rows} == {i for i, r in verdicts.items() if r.kept}
    assert {r.n_words for r in rows} == {"mine"}


@pytest.mark.parametrize("job", [quality_verdicts, keep_good_documents])
def test_empty_tables(spark, job):
    docs, labels = made_up_corpus(spark)
    assert job(docs.limit(0), labels).count() == 0
    assert job(docs, labels.limit(0)).count() > 0

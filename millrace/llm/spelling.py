"""Group spelling variants: words one letter apart, each pointing to its usual form.

A variable-length gram index finds the pairs.  From every place in a word runs
one gram: the shortest that few words hold, as longer grams are in the
dictionary only where the shorter one is frequent.  Which gram that is depends
on its own letters alone, so one edited letter changes only the grams that
cover it.  The largest number of grams over one letter is the word's bound: of
its rarest grams, one more than that always holds one which the edit left as it
was.  Only the lists of these grams are merged, at matching places and lengths,
and the edit distance settles each pair that meets there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import byte_slices, texts
from millrace.llm.staging import written_out

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 6
MIN_COUNT = 5
#: How many times as frequent as a word its usual form is at least.
RATIO = 5
#: Letters of a gram, with one mark at either end of the word.
SHORTEST, LONGEST = 2, 5
#: Grams that more words hold are frequent and go on to the next letter.
FREQUENT = 200
#: Different words that a task counts before it hands them on.
COUNTED_AT_ONCE = 200_000


def lower_ascii(word: str) -> str:
    """``word`` with A-Z in lower case and every other letter as it is."""
    return word.encode().lower().decode()


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n`` of every run of Latin letters with ``min_letters`` or more, A-Z lower-cased; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for run, n in found.items():
                if len(run) >= min_letters:
                    words[lower_ascii(run)] += n
            found.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())})

        for batch in byte_slices(batches, "_text", 4 << 20):
            for text in texts(batch, "_text"):
                found.update(RUN.findall(text))
            if len(found) > COUNTED_AT_ONCE:
                yield counted()
        yield counted()

    rows = docs.select(F.col(text_col).alias("_text")).mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def rare_grams(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """The grams by which each word meets all words one edit away: ``word``, ``n``, ``gram``, ``place`` and ``letters``."""
    letters = F.length("word")
    marked = F.concat(F.lit("^"), F.col("word"), F.lit("$"))
    places = F.sequence(F.lit(0), letters)
    spread = F.flatten(F.transform(places, lambda place: F.transform(
        F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), letters + 2 - place)),
        lambda size: F.struct(place.alias("place"), size.alias("size"), F.substr(marked, place + 1, size).alias("gram"), (place + size == letters + 2).alias("at_end")),
    )))
    grams = words.select("word", "n", F.explode(spread).alias("g")).select("word", "n", "g.*")
    dictionary = written_out(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("held_by")))
    # Grams that can't or needn't grow; the shortest at each place is the word's.
    ended = grams.join(dictionary, "gram").where((F.col("held_by") <= frequent) | (F.col("size") == LONGEST) | F.col("at_end"))
    by_place = ended.groupBy("word", "n").agg(F.sort_array(F.collect_list(F.struct("place", "size", "held_by", "gram"))).alias("grams"))
    own = written_out(by_place.withColumn("grams", F.filter("grams", lambda g, i: (i == 0) | (F.get("grams", i - 1)["place"] != g["place"]))))
    # Of the grams that begin 0, 1, ... places before a letter, those long enough cover it.
    covering = F.transform("grams", lambda _, i: sum(
        (F.coalesce(F.get("grams", i - back)["size"], F.lit(0)) > back).cast("int") for back in range(LONGEST)
    ))
    rarest = F.sort_array(F.transform("grams", lambda g: F.struct(g["held_by"].alias("held_by"), g["gram"].alias("gram"), g["place"].alias("place"))))
    kept = F.slice(rarest, F.lit(1), F.array_max(covering) + 1)
    return own.select("word", "n", letters.alias("letters"), F.explode(kept).alias("g")).select("word", "n", "g.gram", "g.place", "letters")


def near_words(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """All pairs of ``word`` and ``other`` that differ by one inserted, deleted or replaced letter, both ways round.

    ``words`` has distinct ``word`` of ``LONGEST`` letters or more and ``n``, which the pairs carry as ``n`` and ``other_n``.
    """
    held = written_out(rare_grams(words, frequent))
    # A word meets those of its length at the same place and those one letter shorter at it or just before it.
    meet = F.array(*[
        F.struct((F.col("place") - back).alias("place"), (F.col("letters") - shorter).alias("letters"), F.lit(shorter).alias("shorter"))
        for back, shorter in ((0, 0), (0, 1), (1, 1))
    ])
    seeking = held.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "gram", F.explode(meet).alias("m")).select("other", "other_n", "gram", "m.*")
    near = held.join(seeking, ["gram", "place", "letters"]).where(
        ((F.col("shorter") == 1) | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1)
    )
    pairs = written_out(near.select("word", "n", "other", "other_n").distinct())
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round doubles the steps taken."""
    roots = written_out(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written_out(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return roots


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_count: int = MIN_COUNT, ratio: int = RATIO, frequent: int = FREQUENT
) -> DataFrame:
    """One row per frequent word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    A word's form is the most frequent word one letter away (of equals the
    first in code-point order), if it is ``ratio`` times as frequent; else
    null, as is ``form_n``.  ``root`` is the last form that a chain of them
    reaches, the word itself if it has none.  Repeated rows count again.  Null
    and empty texts and empty tables have no words.
    """
    words = written_out(word_counts(docs, text_col).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words, frequent).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    near = written_out(near.select("word", "n_near", F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")))
    roots = last_forms(near.where(F.col("form").isNotNull()))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )

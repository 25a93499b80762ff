"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its typical n-grams.  The filters lie
side by side: a slot holds one bit per language, so the bitwise AND of an
n-gram's few slots names all languages that contain it at once.  A text's
n-grams are counted per language, the count that the filter's false positives
would give is taken off, and the language with the most left wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import byte_slices, texts, with_columns
from millrace.session import checkpoint_root

UNKNOWN = "und"
SIZES = (3, 4)
SLOT_BITS = 20
PROBES = 3
#: Texts are measured in pieces of this many characters, which bounds memory.
PIECE = 1 << 20
_PRIME = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngram_hashes(text: str) -> np.ndarray:
    """Hashes of the n-grams of a text's letters, each run of other characters read as one space."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[codes]
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0  # the first character after a word
    keep[:-1] |= (letters[1:] > 0) & (letters[:-1] == 0)  # and the one before it
    squeezed = letters[keep]
    # Two spaces in a row meet where two words lie more than one character apart.
    double = (squeezed[1:] == 0) & (squeezed[:-1] == 0)
    squeezed = np.concatenate([squeezed[:1], squeezed[1:][~double]]).astype(np.uint64)
    found = []
    for size in SIZES:
        n = len(squeezed) - size + 1
        if n <= 0:
            continue
        mixed = np.full(n, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ squeezed[i: i + n]) * _PRIME
        found.append(mixed ^ (mixed >> np.uint64(29)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    mixed = hashes * _PRIME
    return [(mixed >> np.uint64(64 - SLOT_BITS * (i + 1))) & np.uint64((1 << SLOT_BITS) - 1) for i in range(PROBES)]


@dataclass(frozen=True)
class LanguageFilters:
    """``slots[word, slot]`` holds the bits of up to 64 languages each."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positives: np.ndarray

    @staticmethod
    def build(members: dict[str, np.ndarray]) -> LanguageFilters:
        languages = tuple(members)
        slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << SLOT_BITS), np.uint64)
        for i, hashes in enumerate(members.values()):
            for slot in _slots(hashes):
                slots[i // 64, slot] |= np.uint64(1 << i % 64)
        filled = [np.mean(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]
        return LanguageFilters(languages, slots, np.array(filled) ** PROBES)

    def shares(self, text: str) -> np.ndarray | None:
        """Per language the corrected share of n-grams it contains; None for a text without letters."""
        counts, total = np.zeros(len(self.languages)), 0
        for begin in range(0, len(text), PIECE):
            hashes = ngram_hashes(text[begin: begin + PIECE])
            total += len(hashes)
            slots = _slots(hashes)
            for word, table in enumerate(self.slots):
                masks = table[slots[0]]
                for slot in slots[1:]:
                    masks = masks & table[slot]
                for i in range(word * 64, min(len(self.languages), word * 64 + 64)):
                    counts[i] += np.count_nonzero(masks & np.uint64(1 << i % 64))
        if not total:
            return None
        expected = self.false_positives
        return np.clip((counts / total - expected) / np.maximum(1 - expected, 1e-9), 0, 1)

    def predict(self, text: str) -> tuple[str, float]:
        """The language and its share; ties go to the earlier language, the more common one."""
        shares = self.shares(text)
        if shares is None or not self.languages:
            return UNKNOWN, 0.0
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def learn_languages(
    labelled: DataFrame, sample_bytes: int = 6_000_000, min_rate: float = 2e-6, min_ratio: float = 0.2
) -> LanguageFilters:
    """Learn filters from ``text`` and ``lang``; rows with a null in either are left out.

    Each language is learned from about ``sample_bytes`` of text: whole
    documents, one at least, chosen by the hash of their text, so that the same
    table gives the same filters.  Spark sums the n-gram counts; an n-gram belongs to a
    language if its rate there is at least ``min_rate`` and ``min_ratio``
    times its highest rate in any language, which leaves out quotations and
    wrong labels.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    found = labelled.where("text != ''").groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"), F.min(place).alias("first")).collect()
    if not found:
        return LanguageFilters.build({})
    sizes = {row["lang"]: row["size"] for row in found}
    up_to = [F.lit(x) for row in found for x in (row["lang"], max(row["first"], sample_bytes / row["size"]))]
    sample = labelled.where(place <= F.element_at(F.create_map(*up_to), F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", 2 << 20):
            by_language: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch, "text")):
                by_language.setdefault(lang, []).extend(ngram_hashes(text[i: i + PIECE]) for i in range(0, len(text), PIECE))
            for lang, hashes in by_language.items():
                grams, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": counts})

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    checkpoint_root(labelled.sparkSession)
    counted = counted.checkpoint()
    totals = {row["lang"]: row["n"] for row in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    rate = F.col("n") / F.element_at(F.create_map(*[F.lit(x) for pair in totals.items() for x in pair]), F.col("lang"))
    rated = counted.select("gram", "lang", rate.alias("rate")).where(F.col("rate") >= min_rate)
    typical = rated.groupBy("gram").agg(F.max("rate").alias("top"), F.collect_list(F.struct("lang", "rate")).alias("in"))
    rows = typical.select("gram", F.explode("in").alias("in"), "top").where(F.col("in.rate") >= min_ratio * F.col("top")).select("in.lang", "gram").toArrow()
    names = np.array(rows.column("lang").to_pylist(), object)
    grams = rows.column("gram").to_numpy().view(np.uint64)
    common = sorted(totals, key=lambda lang: (-sizes[lang], lang))
    return LanguageFilters.build({lang: grams[names == lang] for lang in common})


def with_language(docs: DataFrame, filters: LanguageFilters, text: Column | str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in place of the column ``text``.

    A null text and one without letters are ``und`` with score 0.  Repeated
    rows are told each, and an empty table stays empty.  A text
    whose n-grams no language knows gets the most common language, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, "lang_pred", "score")], F.col(text).alias("_text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "_text", 4 << 20):
            found = [shared.value.predict(text) for text in texts(batch, "_text")]
            yield with_columns(
                batch, "_text", lang_pred=pa.array([x[0] for x in found], pa.string()), score=pa.array([x[1] for x in found], pa.float64())
            )

    schema = rows.drop("_text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(predict, schema)


def language_report(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Documents whose id has a CRC-32 of 1 modulo 3 are held out of learning, as
    ``held_out`` says, so that the others' labels don't judge themselves.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    filters = learn_languages(docs.where(~held_out).select("text", "lang"))
    return with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), filters)

"""Count the tokens of whole texts without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import byte_slices, texts, with_columns

#: Text encoded at once, and units whose counts a worker remembers.
BATCH_BYTES = 4 << 20
REMEMBERED_UNITS = 400_000
#: Characters of a unit that is remembered at most; text without spaces is one long unit.
REMEMBERED_CHARS = 64
#: Before one space between two other characters no token of a word or byte-level vocabulary spans the cut.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


class UnitCounter:
    """Token counts of texts as sums over their units.

    A unit runs from one safe cut to the next.  The same units come up again
    and again, so each is encoded once while it is remembered; unknown units
    of a batch are encoded together.  This also bounds the memory that a very
    long text takes.  Where the vocabulary drops white space, plain words are
    the units.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # No token for a space at either end of a word: words are independent.
        self.words_only = not self._encode([" "])[0] and self._encode(["a b"]) == self._encode(["a  b"])
        ids = [tokens.ids for tokens in self.tokenizer.encode_batch_fast(["Aé", "aé"], add_special_tokens=False)]
        self.folds_case = self.words_only and ids[0] == ids[1]
        self.known: dict[str, int] = {}

    def _encode(self, units: list[str]) -> list[int]:
        return [len(tokens) for tokens in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]

    def units(self, text: str) -> list[str]:
        if not self.words_only:
            return SAFE_CUT.split(text)
        # Python lowers a final sigma by its place, and special strings are case-sensitive.
        if self.folds_case and "<" not in text and "Σ" not in text:
            text = text.lower()
        return text.replace("\n", " ").split(" ")

    def count(self, batch: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED_UNITS:
            self.known.clear()
        known, split = self.known, [self.units(text) for text in batch]
        fresh = {unit for units in split for unit in units if unit not in known}
        # A word and the stop or comma after it are tokens of their own, so the word's count serves both.
        stems = {unit: unit[:-1] for unit in fresh if self.words_only and unit[-1:] in (".", ",") and unit[-2:-1].isalpha()}
        todo = list({stems.get(unit, unit) for unit in fresh} | {unit[-1] for unit in stems})
        known.update(zip(todo, self._encode(todo)))
        known.update({unit: known[stem] + known[unit[-1]] for unit, stem in stems.items()})
        counts = [sum(map(known.__getitem__, units)) for units in split]
        for unit in fresh.union(todo):
            if len(unit) > REMEMBERED_CHARS:
                del known[unit]
        return counts


@lru_cache(maxsize=1)
def _counter(tokenizer_file: str) -> UnitCounter:
    return UnitCounter(tokenizer_file)


def with_token_counts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` in place of the text.

    ``tokenizer_file`` is a vocabulary of the ``tokenizers`` library, at the
    same path on every machine.  Counts are those of one call on the whole
    text, without special tokens at its ends, truncation or padding; special
    strings inside a text count as the library's defaults have it.  A null
    text has 0 bytes and 0 tokens, repeated rows have their counts each, and an
    empty table stays empty.  Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, "n_bytes", "n_tokens")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        counter = _counter(tokenizer_file)
        for batch in byte_slices(batches, "_text", BATCH_BYTES):
            yield with_columns(batch, "_text", n_tokens=pa.array(counter.count(texts(batch, "_text")), pa.int64()))

    schema = rows.drop("_text").withColumn("n_tokens", F.lit(0).cast("long")).schema
    return rows.mapInArrow(count, schema)

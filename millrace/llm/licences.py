"""Find licence texts, headers and notices in documents by word bigrams.

Whole published texts are the templates.  A document is cut into its lines and
sentences, and runs of them are joined and compared with a template by the Dice
coefficient of their word bigrams: twice the shared bigrams over the sum of
both counts.  A run that reaches the coefficient d shares at least d / (2 - d)
of a template's bigrams and has at most (2 - d) / d times as many, so a sliding
count of shared bigrams finds the only places where runs need comparing, and
runs too short or too long for a template never are.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import byte_slices, texts
from millrace.llm.licence_texts import NOTICES, WHOLE_TEXTS

MIN_DICE = 0.8
TEMPLATES = WHOLE_TEXTS + NOTICES

WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
#: Where a notice may begin or end.
BOUNDARY = re.compile(r"\n|(?<=[.;:!?])[^\S\n]+")


class Match(NamedTuple):
    """A run of units that is close to a template, by the numbers of its first unit and the one after its last."""

    shared: int
    dice: float
    licence: str
    first: int
    end: int


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def bigrams(words: list[str]) -> Counter:
    """Pairs of neighbouring words."""
    return Counter(zip(words, words[1:]))


def units_of(text: str) -> list[tuple[int, int]]:
    """Where each line or sentence of the text begins and ends."""
    cuts = [0, *(at for cut in BOUNDARY.finditer(text) for at in cut.span()), len(text)]
    return [(begin, end) for begin, end in zip(cuts[::2], cuts[1::2]) if begin < end]


class Template:
    """A licence text with its bigrams and the bounds that they put on any run close to it."""

    def __init__(self, licence: str, text: str, min_dice: float):
        self.licence, self.grams = licence, bigrams(words_of(text))
        self.size = self.grams.total()
        self.min_shared = math.ceil(self.size * min_dice / (2 - min_dice) - 1e-9)
        self.max_size = int(self.size * (2 - min_dice) / min_dice + 1e-9)

    def dense_places(self, hits: list[int], words: list[str]) -> Iterator[tuple[int, int]]:
        """Stretches of bigrams wherein runs of the largest size share enough of them; ``hits`` are the places of shared ones."""
        seen: Counter[tuple[str, str]] = Counter()
        shared = oldest = 0
        begin = end = None
        for at in hits:
            gram = words[at], words[at + 1]
            seen[gram] += 1
            shared += seen[gram] <= self.grams[gram]
            while at - hits[oldest] >= self.max_size:
                gone = words[hits[oldest]], words[hits[oldest] + 1]
                shared -= seen[gone] <= self.grams[gone]
                seen[gone] -= 1
                oldest += 1
            if shared >= self.min_shared:
                if begin is not None and hits[oldest] > end:
                    yield begin, end
                    begin = None
                begin, end = hits[oldest] if begin is None else begin, at
        if begin is not None:
            yield begin, end


class LicenceFinder:
    """Compares texts with all templates."""

    def __init__(self, templates: Iterable[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE):
        self.min_dice = min_dice
        self.templates = [Template(licence, text, min_dice) for licence, text in templates]
        self.holders: dict[tuple[str, str], list[Template]] = defaultdict(list)
        for template in self.templates:
            for gram in template.grams:
                self.holders[gram].append(template)
        self.marks = self._marks()

    def _marks(self) -> list[str]:
        """Words of which every text within reach of a template has at least one.

        A word that is missing takes both its bigrams along.  So of enough
        words that don't stand next to each other, one must be there.
        """
        frequent = Counter(word for template in self.templates for word in {word for gram in template.grams for word in gram})
        marks: set[str] = set()
        for template in self.templates:
            lost: set[tuple[str, str]] = set()
            for word in sorted({word for gram in template.grams for word in gram}, key=lambda word: (word not in marks, len(word) < 6, -frequent[word], word)):
                if template.size - sum(template.grams[gram] for gram in lost) < template.min_shared:
                    break
                lost |= {gram for gram in template.grams if word in gram}
                marks.add(word)
        return sorted(mark for mark in marks if not any(other in mark for other in marks if other != mark))

    def may_match(self, text: str) -> bool:
        """False only if the text is out of every template's reach."""
        lowered = text.lower()
        return any(mark in lowered for mark in self.marks)

    def matches(self, text: str) -> list[tuple[Match, int, int]]:
        """The runs closest to a template, none overlapping another, and where each begins and ends in the text.

        Of runs that overlap, the one that shares most bigrams counts.
        """
        if not self.may_match(text):
            return []
        units = units_of(text)
        words: list[str] = []
        begins = []
        for begin, end in units:
            begins.append(len(words))
            words += words_of(text[begin:end])
        begins.append(len(words))
        hits: dict[int, list[int]] = defaultdict(list)
        for at, gram in enumerate(zip(words, words[1:])):
            for template in self.holders.get(gram, ()):
                hits[id(template)].append(at)
        found = [match for template in self.templates for match in self._runs(template, hits[id(template)], words, begins)]
        taken: set[int] = set()
        chosen = []
        for match in sorted(found, key=lambda m: (-m.shared, -m.dice, m.first, m.end, m.licence)):
            run = range(match.first, match.end)
            if taken.isdisjoint(run):
                taken.update(run)
                chosen.append((match, units[match.first][0], units[match.end - 1][1]))
        return sorted(chosen, key=lambda found: found[1])

    def _runs(self, template: Template, hits: list[int], words: list[str], begins: list[int]) -> Iterator[Match]:
        """For each unit in a dense place, the closest run that begins with it."""
        unit = 0
        for low, high in template.dense_places(hits, words):
            while begins[unit + 1] <= low:
                unit += 1
            first = unit
            while first < len(begins) - 1 and begins[first] <= high:
                best = self._closest(template, first, words, begins)
                if best:
                    yield best
                first += 1
            unit = max(unit, first - 1)

    def _closest(self, template: Template, first: int, words: list[str], begins: list[int]) -> Match | None:
        best, shared, at = None, 0, begins[first]
        seen: Counter[tuple[str, str]] = Counter()
        for end in range(first + 1, len(begins)):
            if begins[end] == begins[end - 1]:
                continue
            size = begins[end] - begins[first] - 1
            if size > template.max_size:
                break
            for gram in zip(words[at: begins[end]], words[at + 1: begins[end]]):
                seen[gram] += 1
                shared += seen[gram] <= template.grams[gram]
            at = begins[end] - 1
            dice = 2 * shared / (size + template.size)
            if dice >= self.min_dice and (best is None or dice > best.dice):
                best = Match(shared, dice, template.licence, first, end)
        return best


def licence_notices(docs: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per licence text or notice: ``doc_id``, ``line_no`` (from 1), ``licence``, ``dice`` and ``notice``.

    Texts may be wrapped, commented out or on one line.  Null and empty texts
    have no notices, repeated rows give theirs again, an empty table gives none.
    """
    templates = tuple(templates)
    schema = docs.select("doc_id").schema.simpleString()[7:-1] + ", line_no int, licence string, dice double, notice string"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenceFinder(templates, min_dice)
        for batch in byte_slices(batches, "text", 4 << 20):
            rows = [
                (i, text.count("\n", 0, begin) + 1, match.licence, match.dice, text[begin:end])
                for i, text in enumerate(texts(batch, "text")) for match, begin, end in finder.matches(text)
            ]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(columns[0], pa.int64())),
                "line_no": pa.array(columns[1], pa.int32()), "licence": pa.array(columns[2], pa.string()),
                "dice": pa.array(columns[3], pa.float64()), "notice": pa.array(columns[4], pa.string()),
            })

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def licence_report(docs: DataFrame) -> DataFrame:
    """One row per document with a notice: its licences, how many notices it has and the best coefficient."""
    return licence_notices(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("licence")).alias("licences"), F.count(F.lit(1)).alias("n_notices"), F.max("dice").alias("dice")
    )

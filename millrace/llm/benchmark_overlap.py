"""Find documents that hold benchmark items, also paraphrased or edited ones.

Rare word sequences of the items are the seeds.  From every word of an item
runs one: three words if few items hold them, else as many more as it takes, so
that a phrase which many items share joins no document to all of them.  Seeds
join passages of documents to items, and Smith-Waterman alignment of the words
scores each such pair.  Pairs that share too few words for the least score are
passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import byte_slices, texts
from millrace.llm.checked_joins import are_few, if_few, if_small
from millrace.llm.row_keys import ROW_KEY, row_key
from millrace.llm.word_hashes import longer, ngram_hashes, word_hashes
from millrace.session import checkpoint_root

#: Words of a seed, and how many items may hold it before it takes one more word.
SEED_WORDS, LONGEST_SEED = 3, 8
RARE = 8
MIN_SCORE = 0.5
#: Slots of the filter that tasks get of all seeds: 1 MB, however many seeds there are.
FILTER_BITS = 23
MATCH, MISMATCH, GAP = 2, -1, -1


def _filter_of(grams: DataFrame) -> np.ndarray:
    """One bit per slot, packed, from the column ``gram``; at most 2^23 slot numbers come to the driver."""
    slot = F.call_function("shiftrightunsigned", F.col("gram"), F.lit(64 - FILTER_BITS)).cast("int")
    slots = grams.select(slot.alias("slot")).distinct().toArrow().column("slot").to_numpy()
    bits = np.zeros(1 << FILTER_BITS, np.bool_)
    bits[slots] = True
    return np.packbits(bits)


def _passes(grams: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slots = grams >> np.uint64(64 - FILTER_BITS)
    return (bits[slots >> np.uint64(3)] >> (np.uint8(7) - (slots & np.uint64(7)).astype(np.uint8))) & 1 > 0


def _hits(words: np.ndarray, ends: np.ndarray, begins: np.ndarray, seeds: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per reach: places and hashes of the sequences that pass the filter of its seeds.

    ``ends`` says for each word where its text ends, ``begins`` is the filter of all seeds' first words.
    """
    grams = ngram_hashes(words, SEED_WORDS)
    at = np.flatnonzero(_passes(grams, begins))
    at = at[at + SEED_WORDS <= ends[at]]
    grams = grams[at]
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {reach: [] for reach in seeds}
    for size in range(SEED_WORDS, LONGEST_SEED + 1):
        for reach, bits in seeds.items():
            passed = _passes(grams, bits)
            found[reach].append((at[passed], grams[passed]))
        inside = at + size < ends[at]
        at = at[inside]
        grams = longer(grams[inside], words[at + size])
    hits = {}
    for reach, parts in found.items():
        places, seen = (np.concatenate(column) for column in zip(*parts))
        order = np.argsort(places, kind="stable")
        hits[reach] = places[order], seen[order]
    return hits


def _item_words(items: DataFrame) -> DataFrame:
    """``item_id`` and its words' hashes, one row per distinct item."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", 4 << 20):
            words, bounds = word_hashes(texts(batch, "text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_pydict({"item_id": batch.column("item_id"), "item_words": lists})

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").distinct().mapInArrow(read, f"item_id {kind}, item_words array<long>")


def _item_seeds(items: DataFrame) -> DataFrame:
    """``item_key``, ``reach``, ``gram`` of every seed and ``begin``, the hash of its first three words.

    An item all of whose sequences are in many others keeps the longest ones.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = batch.column("item_words")[row].values.to_numpy().view(np.uint64)
                first = ngram_hashes(words, SEED_WORDS)
                for size in range(SEED_WORDS, LONGEST_SEED + 1):
                    grams = ngram_hashes(words, size)
                    same = pa.array([0] * len(grams), pa.int64())
                    yield pa.RecordBatch.from_pydict({
                        **{name: batch.column(name).slice(row, 1).take(same) for name in ("item_key", "reach")},
                        "place": pa.array(np.arange(len(grams))), "size": pa.array([size] * len(grams), pa.int32()),
                        "gram": pa.array(grams.view(np.int64)), "begin": pa.array(first[: len(grams)].view(np.int64)),
                    })

    grams = items.select("item_key", "reach", "item_words").mapInArrow(read, "item_key long, reach long, place long, size int, gram long, begin long").checkpoint()
    held = grams.groupBy("gram").agg(F.count_distinct("item_key").alias("held_by")).checkpoint()
    gram = F.struct("size", "gram", "begin")
    by_place = grams.join(held, "gram").groupBy("item_key", "reach", "place").agg(
        F.min(F.when(F.col("held_by") <= RARE, gram)).alias("rare"), F.max(gram).alias("longest")
    ).checkpoint()
    common = by_place.groupBy("item_key").agg((F.count("rare") == 0).alias("common"))
    seed = F.coalesce("rare", F.when(F.col("common"), F.col("longest")))
    seeds = by_place.join(common, "item_key").select("item_key", "reach", seed.alias("seed")).where("seed is not null")
    return seeds.select("item_key", "reach", "seed.gram", "seed.begin").distinct()


def _seed_items(seeds: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per reach: the hashes of its seeds in order, and the key of the item that holds each."""
    reach, grams, items = (column.to_numpy() for column in seeds.select("reach", "gram", "item_key").toArrow().columns)
    grams = grams.view(np.uint64)
    order = np.argsort(grams)
    return {r: (grams[own], items[own]) for r in np.unique(reach).tolist() for own in [order[reach[order] == r]]}


def _held_by(grams: np.ndarray, seeds: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the sequences that are seeds, in order, each with the key of an item that holds it."""
    first, last = (np.searchsorted(seeds, grams, side) for side in ("left", "right"))
    n = last - first
    numbers = np.repeat(np.arange(len(grams)), n)
    return numbers, items[np.arange(len(numbers)) + np.repeat(first - np.cumsum(n) + n, n)]


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and where it ends in the passage.

    One row per item word; gaps along the passage come from a running maximum.
    """
    along = np.arange(len(passage) + 1) * -GAP
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH), out=row[1:])
        above = np.maximum.accumulate(row + along) - along
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


def benchmark_matches(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document and item it holds: ``doc_id``, ``row_key``, ``item_id``, ``score``, ``first_word``, ``last_word``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  The score is the alignment's over that of the whole item
    (1: word for word).  Word numbers count from 0 and frame the best match.
    Null texts match nothing, and so do items of fewer than three words, which
    are too short to tell.  Repeated rows and items count once.
    """
    checkpoint_root(docs.sparkSession)
    # The longest copy that can reach the score: all words of an item and as many others as it can bear.
    copy = F.size("item_words") * (3 - 2 * min_score) + 1
    reach = F.pow(F.lit(2), F.ceil(F.log2(copy))).cast("long")
    items = _item_words(items).withColumns({"item_key": F.xxhash64("item_id", "item_words"), "reach": reach}).checkpoint()
    seeds = _item_seeds(items).checkpoint()
    docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    # One filter per power of two: items of one length don't set the passages of all others.
    reaches = [row.reach for row in seeds.select("reach").distinct().collect()]
    filters = docs.sparkSession.sparkContext.broadcast((
        _filter_of(seeds.select(F.col("begin").alias("gram"))), {reach: _filter_of(seeds.where(F.col("reach") == reach)) for reach in reaches}
    ))
    # With few seeds every task knows their items, and passages are scored where they lie.
    few = are_few(seeds)
    known = docs.sparkSession.sparkContext.broadcast(_seed_items(seeds) if few else {})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages: seeds less than a copy apart, with a copy's length on either side; long ones in overlapping parts.

        ``found`` has the keys of the items whose seeds they hold if these are few, else the seeds.
        """
        for batch in byte_slices(batches, "text", 4 << 20):
            words, bounds = word_hashes(texts(batch, "text"))
            for reach, (at, grams) in _hits(words, np.repeat(bounds[1:], np.diff(bounds)), *filters.value).items():
                if not len(at):
                    continue
                doc = np.searchsorted(bounds, at, side="right") - 1
                part = (at - bounds[doc]) // (8 * reach)
                new = np.flatnonzero((np.diff(at) > reach) | (np.diff(doc) > 0) | (np.diff(part) > 0)) + 1
                first, last = np.concatenate([[0], new]), np.concatenate([new, [len(at)]])
                begin = np.maximum(at[first] - reach, bounds[doc[first]])
                end = np.minimum(at[last - 1] + LONGEST_SEED + reach, bounds[doc[first] + 1])
                numbers, found = _held_by(grams, *known.value[reach]) if few else (np.arange(len(at)), grams.view(np.int64))
                ranges = np.searchsorted(numbers, np.stack([first, last]))
                # The filters let some sequences through that are no seeds.
                held = ranges[0] < ranges[1]
                first, begin, end, ranges = first[held], begin[held], end[held], ranges[:, held]
                rows = pa.array(doc[first])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(rows), "row_key": batch.column("row_key").take(rows),
                    "reach": pa.array([reach] * len(first), pa.int64()), "first_word": pa.array(begin - bounds[doc[first]]),
                    "words": pa.array([words[a:b].view(np.int64) for a, b in zip(begin, end)], pa.list_(pa.int64())),
                    "found": pa.array([np.unique(found[a:b]) for a, b in ranges.T], pa.list_(pa.int64())),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    passages = docs.mapInArrow(
        cut, f"doc_id {kind}, row_key {ROW_KEY}, reach long, first_word long, words array<long>, found array<long>"
    ).checkpoint()
    if few:
        pairs = passages.withColumn("item_key", F.explode("found")).drop("found")
    else:
        place = ["row_key", "reach", "first_word"]
        links = passages.select(*place, F.explode("found").alias("gram")).join(seeds.drop("begin"), ["gram", "reach"])
        pairs = links.select(*place, "item_key").distinct()
        pairs = pairs.join(passages.drop("found").dropDuplicates(place), place)
    pairs = pairs.join(if_small(items.drop("reach"), 8 * F.size("item_words") + 64), "item_key")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                passage, item = (batch.column(name)[row].values.to_numpy() for name in ("words", "item_words"))
                if np.isin(item, passage).sum() < min_score * len(item):
                    continue
                best, end = align(passage, item)
                if best >= min_score * MATCH * len(item):
                    back = align(passage[:end][::-1], item[::-1])[1]
                    offset = batch.column("first_word")[row].as_py()
                    found.append((row, best / (MATCH * len(item)), offset + end - back, offset + end - 1))
            rows, scores, first, last = zip(*found) if found else [()] * 4
            taken = batch.select(["doc_id", "row_key", "item_id"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_pydict({name: taken.column(name) for name in taken.schema.names} | {
                "score": pa.array(scores, pa.float64()), "first_word": pa.array(first, pa.int64()), "last_word": pa.array(last, pa.int64())
            })

    item_kind = items.schema["item_id"].dataType.simpleString()
    scored = pairs.select("doc_id", "row_key", "item_id", "first_word", "words", "item_words").mapInArrow(
        score, f"doc_id {kind}, row_key {ROW_KEY}, item_id {item_kind}, score double, first_word long, last_word long"
    )
    best = scored.groupBy("doc_id", "row_key", "item_id").agg(F.max(F.struct("score", -F.col("first_word"), "last_word")).alias("best"))
    return best.select("doc_id", "row_key", "item_id", "best.score", (-F.col("best.col2")).alias("first_word"), "best.last_word")


def drop_benchmark_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns and values stay as they are."""
    found = benchmark_matches(docs.select("doc_id", "text"), items).select(F.col("row_key").alias("_found")).distinct().checkpoint()
    return docs.join(if_few(found), row_key() == F.col("_found"), "left_anti")

"""Remove passages that occur more than once in a corpus, byte for byte.

The repeats are found as suffix arrays of many documents find them: suffixes
in sorted order, with the length of the prefix that neighbours share.  The
order is built column by column.  Each round puts one more symbol in front of
every string, sorts by it (the order so far settles ties) and updates the
shared prefixes; only the current column is needed, not the suffixes.

Texts are first cut at anchors.  A passage's anchor is the lowest hash of any
32 bytes in it, so equal passages have equal anchors.  All passages with one
anchor are lined up at it, which leaves a few hundred columns whatever the
texts' lengths.  Spark sorts the strings by anchor into its shuffle files, and
tasks read them in sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import byte_slices, texts, with_columns
from millrace.llm.checked_joins import if_few
from millrace.llm.staging import written_out

PASSAGE = 400
GRAM = 32
#: Bytes of a text whose anchors are sought at once.
CHUNK = 1 << 20
#: Different strings around one anchor that one task lines up at most.
BUSY_ANCHOR = 20_000
#: Copies of a piece beyond which it is looked up where it lies, not brought together with them.
MANY_COPIES = 1_000
#: Strings whose columns are sorted together.
STRINGS = 4_000
#: Places next to each other whose passages are compared at once by the bytes they all cover.
STEP = 16
_FACTOR = 0x9E3779B97F4A7C15
PIECES = "row_key long, begin long, windows int, lead int, anchor long, digest long"


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on, by doubling."""
    hashes, factor = data.astype(np.uint64) + np.uint64(1), _FACTOR
    size = 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor = pow(factor, 2, 1 << 64)
        size *= 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def cut_at_anchors(text: bytes, passage: int = PASSAGE) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of a text: where one begins, how many passages begin in it, the bytes before its anchor, anchor, digest.

    Every passage lies in one piece: that of the passages with the same anchor in a row.
    """
    low = np.uint64((1 << 21) - 1)
    for chunk in range(0, max(0, len(text) - passage + 1), CHUNK):
        part = text[chunk: chunk + CHUNK + passage - 1]
        hashes = _gram_hashes(np.frombuffer(part, np.uint8))
        places = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        # Least value of every window: the end of one block, the beginning of the next.
        width = passage - GRAM + 1
        padded = np.full(-(-len(places) // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(places)] = places
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - passage + 1
        anchors = (np.minimum(behind[:n], ahead[width - 1: width - 1 + n]) & low).astype(np.int64)
        begins = np.flatnonzero(np.diff(anchors, prepend=-1))
        ends = np.append(begins[1:], n)
        signed = hashes[anchors[begins]].view(np.int64)
        for begin, end, at, anchor in zip(begins.tolist(), ends.tolist(), anchors[begins].tolist(), signed.tolist()):
            digest = xxhash.xxh3_64_intdigest(part[begin: end + passage - 1])
            yield chunk + begin, end - begin, at - begin, anchor, digest - (1 << 63)


def _may_share(table: np.ndarray, groups: np.ndarray, passage: int) -> np.ndarray:
    """Whether each string (a column of ``table``) may have a passage in common with another one of its group.

    Passages that begin within ``STEP`` rows all cover the rows from the last
    beginning to the first end, so strings with a common passage agree there.
    """
    may = np.zeros(table.shape[1], np.bool_)
    starts = range(0, len(table) - passage + 1, STEP)
    ends = {start + passage for start in starts}
    total, factor, before = np.zeros(len(may), np.uint64), 1, {}
    for row in range(len(table) + 1):
        if row in ends:
            first = row - passage + STEP - 1
            whole = np.flatnonzero((table[first] > 0) & (table[row - 1] > 0))
            # Equal bytes in the same rows have equal sums; the group's number tells groups apart.
            sums = (total - before.pop(first))[whole] * np.uint64(_FACTOR) + groups[whole].astype(np.uint64)
            _, at, n = np.unique(sums, return_inverse=True, return_counts=True)
            may[whole[n[at] > 1]] = True
        if row % STEP == STEP - 1:
            before[row] = total.copy()
        if row < len(table):
            total += table[row] * np.uint64(factor)
            factor = factor * _FACTOR % (1 << 64)
    return may


def repeated_windows(groups: np.ndarray, leads: np.ndarray, strings: list[bytes], passage: int = PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """Passages that begin in more than one string of a group: numbers of the strings and places in them.

    Strings of a group are lined up at their anchors, ``leads`` bytes from their beginnings.
    """
    sizes = np.array([len(string) for string in strings])
    margin = int(leads.max())
    width = margin + int((sizes - leads).max())
    table = np.zeros((width, len(strings)), np.uint16)  # 0: no symbol
    for i, string in enumerate(strings):
        begin = margin - leads[i]
        table[begin: begin + len(string), i] = np.frombuffer(string, np.uint8).astype(np.uint16) + 1
    order = np.argsort(groups, kind="stable")
    order = order[_may_share(table, groups, passage)[order]]
    groups = groups[order].astype(np.int64)
    first = np.diff(groups, prepend=-1) != 0
    shared = np.zeros(len(order) + 1, np.int64)  # with the string before; the end of the order shares nothing
    rows, places = [order[:0]], [order[:0]]
    for column in range(width - 1, -1, -1):
        symbols = table[column, order]
        moved = np.argsort(groups * 257 + symbols, kind="stable")
        symbols = symbols[moved]
        same = ~first
        same[1:] &= (symbols[1:] == symbols[:-1]) & (symbols[1:] > 0)
        least = shared[moved]
        # Strings that weren't neighbours share the least of all between them.
        far = np.flatnonzero(same[1:] & (moved[1:] != moved[:-1] + 1)) + 1
        if len(far):
            ranges = np.stack([moved[far - 1] + 1, moved[far] + 1], axis=1).ravel()
            least[far] = np.minimum.reduceat(shared, ranges)[::2]
        shared[:-1] = np.where(same, least + 1, 0)
        order = order[moved]
        found = order[np.maximum(shared[:-1], shared[1:]) >= passage]
        rows.append(found)
        places.append(column - margin + leads[found])
    return np.concatenate(rows), np.concatenate(places)


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor, many anchors at once but all rows of each together."""
    waiting: list[pa.RecordBatch] = []
    for batch in (part for whole in batches for part in byte_slices([whole], "content", 2 << 20)):
        anchors = batch.column("anchor").to_numpy()
        new = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        if waiting and anchors[0] != waiting[-1].column("anchor")[-1].as_py():
            new = np.concatenate([[0], new])
        if len(new) and sum(b.num_rows for b in waiting) + new[-1] >= STRINGS:
            yield pa.Table.from_batches([*waiting, batch.slice(0, new[-1])])
            waiting = []
            batch = batch.slice(new[-1])
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _runs(rows: np.ndarray, places: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of each string that passages beginning at these places cover: string, start and end."""
    order = np.lexsort((places, rows))
    rows, places = rows[order], places[order]
    new = (np.diff(rows, prepend=-1) > 0) | (np.diff(places, prepend=0) > passage)
    last = np.append(new[1:], True)[: len(new)]
    return rows[new], places[new], places[last] + passage


def repeated_ranges(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """``row_key`` and ``ranges``: the bytes of a text that passages beginning anywhere else cover, too.

    ``docs`` has ``row_key`` (equal only for equal texts) and ``text``.  Ranges
    have ``start`` and ``end`` and may overlap; texts without any are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", 4 << 20):
            rows = [
                (key, *piece)
                for key, text in zip(batch.column("row_key").to_pylist(), texts(batch, "text"))
                for piece in cut_at_anchors(text.encode("utf-8", "replace"), passage)
            ]
            names = ("row_key", "begin", "windows", "lead", "anchor", "digest")
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_pydict({name: pa.array(column, kind) for name, column, kind in zip(names, zip(*rows) if rows else [()] * 6, kinds)})

    pieces = written_out(docs.mapInArrow(cut, PIECES))
    strings = written_out(pieces.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row_key", "begin", "windows", "lead")).alias("piece")
    ))
    # A piece with an equal one elsewhere is covered whole.
    same = ["anchor", "digest"]
    place = ("row_key", F.col("begin").alias("start"), (F.col("begin") + F.col("windows") + (passage - 1)).alias("end"))
    # Those with very many copies don't meet them in one task.
    frequent = if_few(strings.where(F.col("copies") > MANY_COPIES).select(*same))
    copied = pieces.join(frequent, same, "left_semi").select(*place).union(
        pieces.join(frequent, same, "left_anti").join(strings.where(F.col("copies") > 1).select(*same), same).select(*place)
    )
    # The others are compared with all different strings around their anchor.
    around = strings.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("copies").alias("fewest")).where("n > 1 and fewest = 1")
    rivals = strings.join(around, "anchor").select("piece.*", "anchor", (F.col("copies") == 1).alias("alone"), (F.col("n") > BUSY_ANCHOR).alias("busy"))
    wanted = rivals.groupBy("row_key").agg(F.collect_list(F.struct("begin", "windows", "lead", "anchor", "alone", "busy")).alias("pieces"))
    # One copy of each text stands for all; tasks drop their other copies before the texts move.
    sources = docs.select("row_key", "text").dropDuplicates(["row_key"]).join(wanted, "row_key")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces with their bytes."""
        for batch in byte_slices(batches, "text", 1 << 20):
            rows = []
            for key, text, found in zip(batch.column("row_key").to_pylist(), texts(batch, "text"), batch.column("pieces").to_pylist()):
                data = text.encode("utf-8", "replace")
                rows += [{"row_key": key, **piece, "content": data[piece["begin"]: piece["begin"] + piece["windows"] + passage - 1]} for piece in found]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("row_key", pa.int64()), ("begin", pa.int64()), ("lead", pa.int32()), ("anchor", pa.int64()),
                ("alone", pa.bool_()), ("busy", pa.bool_()), ("content", pa.binary()),
            ]))

    contents = sources.mapInArrow(read, "row_key long, begin long, lead int, anchor long, alone boolean, busy boolean, content binary")

    def line_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_anchors(batches):
            groups = np.unique(rows.column("anchor").to_numpy(), return_inverse=True)[1]
            keys, begins, leads, alone = (rows.column(name).to_numpy() for name in ("row_key", "begin", "lead", "alone"))
            found = _runs(*repeated_windows(groups, leads, rows.column("content").to_pylist(), passage), passage)
            # Strings that have copies elsewhere are covered whole.
            row, start, end = (column[alone[found[0]]] for column in found)
            yield pa.RecordBatch.from_pydict({"row_key": keys[row], "start": begins[row] + start, "end": begins[row] + end})

    def each_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "content", 1 << 17):
            rows = [
                (key, begin + i, alone, xxhash.xxh3_128_digest(content[i: i + passage]))
                for key, begin, alone, content in zip(*(batch.column(name).to_pylist() for name in ("row_key", "begin", "alone", "content")))
                for i in range(len(content) - passage + 1)
            ]
            yield pa.RecordBatch.from_pydict(dict(zip(("row_key", "start", "alone", "window"), map(pa.array, zip(*rows)))))

    dealt = contents.where("not busy").repartition("anchor").sortWithinPartitions("anchor")
    lined_up = dealt.mapInArrow(line_up, "row_key long, start long, end long")
    ranges = copied.union(lined_up)
    if around.where(F.col("n") > BUSY_ANCHOR).limit(1).count():
        # Too many strings for one task: Spark counts their passages one by one.
        windows = written_out(contents.where("busy").mapInArrow(each_window, "row_key long, start long, alone boolean, window binary"))
        repeated = windows.groupBy("window").count().where("count > 1").select("window")
        ranges = ranges.union(windows.where("alone").join(repeated, "window").select("row_key", "start", F.col("start") + passage))
    return ranges.groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def without_repeats(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` in place of ``text``.

    Bytes go if any string of ``passage`` bytes over them also begins
    elsewhere, in the same text or another one; all occurrences go, as the
    strings are judged on the input.  A null text counts as empty.  Repeated
    rows are copies of each other, so their texts of that length go whole.
    """
    fresh = ("kept", "n_bytes", "n_removed", "n_spans")
    keyed = docs.withColumn("_row_key", F.xxhash64("text", F.octet_length("text")))
    found = repeated_ranges(keyed.select(F.col("_row_key").alias("row_key"), "text"), passage)
    joined = keyed.join(found, F.col("_row_key") == F.col("row_key"), "left")
    rows = joined.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (*fresh, "text")], F.col("text").alias("_text"), F.col("ranges").alias("_ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "_text", 4 << 20):
            kept, sizes, removed, spans = [], [], [], []
            for text, ranges in zip(texts(batch, "_text"), batch.column("_ranges").to_pylist()):
                data, parts, at, n = text.encode("utf-8", "replace"), [], 0, 0
                for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                    if start > at or not n:
                        n += 1
                        parts.append(data[at:start])
                    at = max(at, end)
                parts.append(data[at:])
                kept.append(b"".join(parts))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                spans.append(n)
            rest = with_columns(batch.drop_columns(["_ranges"]), "_text", kept=pa.array(kept, pa.binary()))
            yield with_columns(rest, "", n_bytes=pa.array(sizes, pa.int64()), n_removed=pa.array(removed, pa.int64()), n_spans=pa.array(spans, pa.int64()))

    kinds = {"kept": F.lit(b""), **{name: F.lit(0).cast("long") for name in fresh[1:]}}
    return rows.mapInArrow(remove, rows.drop("_text", "_ranges").withColumns(kinds).schema)


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the SHA-256 of the remaining bytes."""
    return without_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )

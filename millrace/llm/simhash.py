"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Fingerprints are joined through a hierarchical index in Gray order.  In that
order neighbours differ in few bits, so a run of them agrees on many; a node
holds the bits that its whole run agrees on and that no node above it holds.
A search adds up the differing bits on its way down and leaves a node, with
all fingerprints under it, as soon as the sum is over the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow_text import byte_slices, texts, with_columns
from millrace.llm.checked_joins import if_few
from millrace.llm.components import least_reachable
from millrace.llm.row_keys import row_key
from millrace.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Entries or nodes under one node.
FAN_OUT = 8
#: Index nodes compared at once by one task.
FRONTIER = 2_000_000
#: Fingerprints that share a band before the band is cut more finely.
BUSY_BAND = 20_000


def fingerprints(batch: list[str], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text; 0 for a text without words."""
    digest = xxhash.xxh64_intdigest
    hashes: list[int] = []
    begins = []
    for text in batch:
        words = text.encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and ASCII white space only
        begins.append(len(hashes))
        if 0 < len(words) < shingle_words:
            hashes.append(digest(b" ".join(words), SEED))
        else:
            hashes.extend([digest(b" ".join(s), SEED) for s in zip(*[words[i:] for i in range(shingle_words)])])
    found = np.zeros(len(batch), np.uint64)
    ends = [*begins[1:], len(hashes)]
    packed = np.array(hashes, np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
    for i, (begin, end) in enumerate(zip(begins, ends)):
        if end > begin:
            ones = np.zeros(64, np.int64)
            for at in range(begin, end, 1 << 16):
                ones += np.unpackbits(packed[at: min(end, at + (1 << 16))], axis=1).sum(axis=0, dtype=np.int64)
            found[i] = np.packbits(2 * ones > end - begin).view(">u8")[0]
    return found


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` (a signed long) in place of the text; a null text counts as empty."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "fingerprint")]
    rows = docs.select(*kept, F.col(text_col).alias("_text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "_text", 1 << 20):
            yield with_columns(batch, "_text", fingerprint=pa.array(fingerprints(texts(batch, "_text"), shingle_words).view(np.int64)))

    return rows.mapInArrow(measure, rows.drop("_text").withColumn("fingerprint", F.lit(0).cast("long")).schema)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of nodes over distinct fingerprints of one or more groups, in Gray order per group.

    ``levels[0]`` are the fingerprints themselves.  Of each level are known:
    where a node's children begin, the bits that it adds to its ancestors'
    (``mask``) and their values (``bits``).
    """

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        order = np.lexsort((gray_rank(codes), groups))
        self.order, self.codes, groups = order, codes[order], groups[order]
        ones, zeros = self.codes, ~self.codes
        self.begins: list[np.ndarray] = []
        held = [~np.zeros(len(codes), np.uint64)]
        bits = [self.codes]
        while True:
            new_group = np.concatenate([[True], groups[1:] != groups[:-1]])
            first = np.flatnonzero(new_group)
            inside = np.arange(len(groups)) - np.repeat(first, np.diff([*first, len(groups)]))
            begin = np.flatnonzero(inside % FAN_OUT == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, begin), np.bitwise_and.reduceat(zeros, begin)
            self.begins.append(np.append(begin, len(groups)))
            groups = groups[begin]
            held.append(ones | zeros)
            bits.append(ones)
            if len(begin) == len(first):
                break
        self.roots = np.repeat(np.arange(len(groups)), self._leaves_per_root())
        # Bits that a parent holds are factored out of its children.
        self.masks = [
            mask & ~np.repeat(above, np.diff(begin)) for mask, above, begin in zip(held, held[1:], self.begins)
        ] + [held[-1]]
        self.bits = bits

    def _leaves_per_root(self) -> np.ndarray:
        bounds = self.begins[-1]
        for begins in reversed(self.begins[:-1]):
            bounds = begins[bounds]
        return np.diff(bounds)

    def pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places in ``codes`` of one group at most ``max_distance`` bits apart, in blocks."""
        size = max(1, FRONTIER // max(1, int(self._leaves_per_root().max())))
        for begin in range(0, len(self.codes), size):
            query = np.arange(begin, min(len(self.codes), begin + size))
            node, apart = self.roots[query], np.zeros(len(query), np.uint8)
            for level in range(len(self.masks) - 1, -1, -1):
                apart = apart + np.bitwise_count((self.codes[query] ^ self.bits[level][node]) & self.masks[level][node])
                near = apart <= max_distance
                query, node, apart = query[near], node[near], apart[near]
                if level:
                    first, n = self.begins[level - 1][node], np.diff(self.begins[level - 1])[node]
                    query, apart = np.repeat(query, n), np.repeat(apart, n)
                    node = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
            later = node > query
            yield query[later], node[later]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give both ends of every pair the lower of their labels until none moves."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if not (low < high).any():
            return labels
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _bands(code: Column, width: int, shift: int) -> list[Column]:
    """Every pair of four ``width``-bit blocks from bit ``shift`` up, as one long each, tagged by the pair."""
    low = (1 << width) - 1
    blocks = [F.call_function("shiftrightunsigned", code, F.lit(shift + i * width)).bitwiseAND(F.lit(low).cast("long")) for i in range(4)]
    return [
        ((blocks[i] * (1 << width)) + blocks[j] + F.lit(n << (2 * width)).cast("long")).alias("band")
        for n, (i, j) in enumerate(combinations(range(4), 2))
    ]


def near_links(codes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` (2 at most).

    Two fingerprints that differ in two bits agree on two of four 16-bit
    blocks at least, so they meet in one of six bands of 32 bits.  A band that
    very many share is cut by the same rule inside the blocks it leaves open,
    down to 16 open bits: no group then has over 65,536 fingerprints.  Within
    a group the links form stars, not all pairs.
    """
    if max_distance > 2:
        raise ValueError("bands hold for distances up to 2")
    spread = codes.select("fingerprint", F.explode(F.array(*_bands(F.col("fingerprint"), 16, 0))).alias("band"))
    busy = spread.groupBy("band").count().where(F.col("count") > BUSY_BAND).select("band", F.lit(True).alias("busy"))
    # The two blocks that a band leaves open, side by side.
    tag = F.call_function("shiftright", F.col("band"), F.lit(32))
    open_bits = F.lit(0).cast("long")
    for n, pair in enumerate(combinations(range(4), 2)):
        i, j = sorted(set(range(4)) - set(pair))
        block = [F.call_function("shiftrightunsigned", F.col("fingerprint"), F.lit(16 * k)).bitwiseAND(F.lit(0xFFFF).cast("long")) for k in (i, j)]
        open_bits = F.when(tag == n, block[0] * 65536 + block[1]).otherwise(open_bits)
    finer = F.when(F.col("busy"), F.array(*_bands(F.col("_open"), 8, 0))).otherwise(F.array(F.lit(-1).cast("long")))
    grouped = spread.join(busy, "band", "left").withColumn("_open", open_bits).select("fingerprint", "band", F.explode(finer).alias("finer"))
    dealt = grouped.repartition("band", "finer").sortWithinPartitions("band", "finer")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, members in _whole_groups(batches):
            index = GrayIndex(keys, members)
            labels = np.arange(len(members))
            for a, b in index.pairs(max_distance):
                labels = _merge(labels, a, b)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_pydict({"a": index.codes[moved].view(np.int64), "b": index.codes[labels[moved]].view(np.int64)})

    return dealt.mapInArrow(link, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group numbers and fingerprints of sorted rows, many groups at once but each of them whole."""
    rest = np.zeros((0, 3), np.int64)
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("band", "finer", "fingerprint")], axis=1)
        rest = np.concatenate([rest, rows])
        new = np.flatnonzero((rest[1:, :2] != rest[:-1, :2]).any(axis=1)) + 1
        if len(new) and new[-1] >= 50_000:
            yield _numbered(rest[: new[-1]])
            rest = rest[new[-1]:]
    if len(rest):
        yield _numbered(rest)


def _numbered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = np.concatenate([[False], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
    return np.cumsum(new), np.ascontiguousarray(rows[:, 2]).view(np.uint64)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``row_key``, ``fingerprint``, ``component`` and ``component_id``.

    ``component`` is the least fingerprint that chains of links reach, and
    ``component_id`` the least id of all documents they reach.  Only the first
    tells groups apart where ids are null or repeated.  Equal fingerprints are one node, however many documents have them.
    Null and empty texts have fingerprint 0 and are linked like any other;
    null ids never name a component unless all its ids are null.  ``row_key``
    is a hash of id and text.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select("doc_id", row_key().alias("row_key"), "text")
    marked = with_fingerprint(keyed, "text", shingle_words).checkpoint()
    codes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    stars = least_reachable(near_links(codes, max_distance))
    placed = codes.join(stars, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component", "component_id").checkpoint()
    return marked.join(named, "fingerprint").select("doc_id", "row_key", "fingerprint", "component", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` as 16 hexadecimal digits, and ``component_id``."""
    groups = near_duplicate_groups(docs)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the least id.

    Of repeated rows with that id one stays.  Columns and values stay as they are.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text")).checkpoint()
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(F.min("row_key").alias("first"))
    copies = groups.select("row_key").join(first, F.col("row_key") == F.col("first"), "left_anti")
    copies = copies.select(F.col("row_key").alias("_copy")).distinct().checkpoint()
    kept = docs.join(if_few(copies), row_key() == F.col("_copy"), "left_anti")
    repeated = groups.join(first, F.col("row_key") == F.col("first"), "left_semi").groupBy("row_key").count().where("count > 1")
    if repeated.limit(1).count():
        kept = kept.withColumn("_row_key", row_key()).dropDuplicates(["_row_key"]).drop("_row_key")
    return kept

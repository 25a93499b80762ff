"""Repeated passages against a count of every window; benchmark items that were copied and edited."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from millrace.llm import benchmark_overlap, checked_joins, repeated_passages
from millrace.llm.benchmark_overlap import benchmark_matches, drop_benchmark_documents
from millrace.llm.word_hashes import word_hashes


def plain_report(rows, size=400):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen = Counter(data[i: i + size] for _, data in texts for i in range(len(data) - size + 1))
    result = []
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if seen[data[i: i + size]] > 1:
                gone[i: i + size] = b"\1" * size
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(result)


def invented(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(2, 8))) for _ in range(n))


@pytest.mark.parametrize("busy", [20_000, 1])
def test_equal_to_counting_every_window(spark, monkeypatch, busy):
    monkeypatch.setattr(repeated_passages, "BUSY_ANCHOR", busy)
    monkeypatch.setattr(repeated_passages, "MANY_COPIES", min(busy, 3))
    shared, short = invented(0, 200), invented(1, 200)[:380]
    rows = [(i, f"{invented(i + 10, 60)} {shared[i * 20:]} {short} {invented(i + 50, 60)}") for i in range(12)]
    rows += [(100, None), (101, ""), (102, "a" * 1500), (103, "xy" * 900), (104, rows[0][1]), (105, "b" * 400), (106, "b" * 399)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, repeated_passages.repeated_passage_report(docs).collect())) == plain_report(rows)


def test_texts_longer_than_a_chunk(monkeypatch):
    text = invented(3, 3000).encode()
    whole = {(b + i, a) for b, n, _, a, _ in repeated_passages.cut_at_anchors(text) for i in range(n)}
    monkeypatch.setattr(repeated_passages, "CHUNK", 1000)
    assert {(b + i, a) for b, n, _, a, _ in repeated_passages.cut_at_anchors(text) for i in range(n)} == whole
    assert {place for place, _ in whole} == set(range(len(text) - 399))


def test_strings_that_share_no_passage_are_not_sorted(monkeypatch):
    """Only three of the strings around a common phrase share 400 bytes; the others agree in fewer, or lie in another group."""
    phrase, shared = invented(30, 60)[:350], invented(31, 200)[:420]
    strings = [f"{invented(i, 80)[:300]}{phrase}{invented(i + 100, 80)[:300]}".encode("ascii", "replace") for i in range(40, 80)]
    strings += [f"{invented(i, 80)[:299]}{i}{shared}".encode("ascii", "replace") for i in (1, 2, 3, 4)]
    groups, leads = np.array([0] * 43 + [1]), np.full(44, 300)
    sorted_at_once, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda values, **how: sorted_at_once.append(len(values)) or argsort(values, **how))
    rows, places = repeated_passages.repeated_windows(groups, leads, strings)
    assert max(sorted_at_once[1:]) == 3
    assert sorted(zip(rows.tolist(), places.tolist())) == [(row, at) for row in (40, 41, 42) for at in range(300, 321)]


def test_copies_of_a_text_are_lined_up_once(spark, monkeypatch):
    whole_anchors = repeated_passages._whole_anchors

    def each_once(batches):
        tables = list(whole_anchors(batches))
        rows = [(r["anchor"], r["row_key"], r["begin"]) for table in tables for r in table.to_pylist()]
        assert len(rows) == len(set(rows))
        return iter(tables)

    monkeypatch.setattr(repeated_passages, "_whole_anchors", each_once)
    text = invented(20, 200)
    rows = [(i, text) for i in range(50)] + [(50, f"{text[:600]} {invented(21, 100)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, repeated_passages.repeated_passage_report(docs).collect())) == plain_report(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.repeated_passage_report(docs).count() == 0


def test_copied_and_edited_items_are_found(spark):
    draw = random.Random(2)
    items = [(i, invented(i + 900, 40)) for i in range(20)] + [(20, "too short"), (21, None), (None, invented(999, 30))]
    docs, edited = [], set()
    for i, text in items[:20]:
        words = [("changed" if draw.random() < 0.12 else word) for word in text.split() if draw.random() > 0.04]
        docs.append((i, f"{invented(i, 150)} {' '.join(words)} {invented(i + 300, 150)}", "x"))
        edited.add((i, i))
    docs += [(100, items[0][1].upper().replace(" ", ",\n"), "x"), (200, invented(5000, 500), "x"), (201, None, "x"), (202, "too short", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(table, bench).collect()}
    assert set(found) == edited | {(100, 0)}
    whole = found[100, 0]
    assert (whole.score, whole.first_word, whole.last_word) == (1.0, 0, 39)
    kept = drop_benchmark_documents(table, bench)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {200, 201, 202}
    assert drop_benchmark_documents(table, bench.limit(0)).count() == len(docs)
    assert drop_benchmark_documents(table.limit(0), bench).count() == 0


def test_edited_copy_is_found_beside_a_whole_one(spark):
    item = invented(7000, 60)
    edited = " ".join("changed" if i % 6 == 5 else word for i, word in enumerate(item.split()))
    # In a long text, too, whose every part holds a sequence of the item.
    long = " ".join(f"{invented(i, 40)} {' '.join(item.split()[:3])}" for i in range(100))
    docs = spark.createDataFrame([(1, item), (2, edited), (3, f"{long} {edited} {long}")], "doc_id long, text string")
    found = {r.doc_id: r for r in benchmark_matches(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert set(found) == {1, 2, 3}
    assert found[2].score == found[3].score == (2 * 50 - 9) / 120
    assert found[3].first_word == 4300


def test_recall_of_edited_copies_against_full_alignment(spark):
    """Copies with up to half of their words edited, among items that begin with the same phrase."""
    draw = random.Random(11)
    phrase = "which of the following statements about the text is true"
    items = [(i, f"{phrase} {invented(i + 2000, draw.randint(15, 40))}") for i in range(40)] + [(40, invented(3000, 3000))]
    docs = []
    for i in range(400):
        words = []
        for word in items[i % 41][1].split():
            edit, rate = draw.random(), (i % 10) / 18
            words += [] if edit < rate / 4 else [word, "more"] if edit < rate / 2 else ["other"] if edit < rate else [word]
        docs.append((i, f"{invented(i + 4000, 60)} {' '.join(words)} {phrase} {invented(i + 5000, 60)}"))
    hashes = lambda texts: (lambda words, bounds: [words[a:b] for a, b in zip(bounds, bounds[1:])])(*word_hashes(texts))
    passages, wanted = hashes([text for _, text in docs]), hashes([text for _, text in items])
    close = {(i, j) for i, passage in enumerate(passages) for j, item in enumerate(wanted[:40]) if benchmark_overlap.align(passage, item)[0] >= len(item)}
    close |= {(i, 40) for i in range(40, 400, 41) if benchmark_overlap.align(passages[i], wanted[40])[0] >= 3000}
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert found <= close and len(found) >= 0.9 * len(close) and len(close) > 250


def test_passages_are_scored_where_they_lie(spark, monkeypatch):
    """Few seeds go to the passages; many are joined by shuffling, with the same result."""
    items = [(i, f"{invented(i // 2 + 8000, 12)} {invented(i + 8100, 25)}") for i in range(12)] + [(12, None), (None, invented(8200, 20))]
    docs = [(i, f"{invented(i, 80)} {items[i % 12][1]} {invented(i + 40, 80)}") for i in range(30)]
    docs += [docs[0], docs[0], (0, docs[1][1]), (None, docs[2][1]), (31, None), (32, ""), (33, " ".join(text for _, text in items[:12]))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(table, bench)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    rows = Counter(map(tuple, found.collect()))
    assert len(rows) >= 44 and max(rows.values()) == 1
    monkeypatch.setattr(checked_joins, "SENT_KEYS", 0)
    assert Counter(map(tuple, benchmark_matches(table, bench).collect())) == rows


def test_no_seed_is_in_many_items(spark):
    rows = [(i, 64, [*range(12), *range(100 * i + 100, 100 * i + 110)]) for i in range(30)] + [(i, 64, list(range(50, 60))) for i in range(100, 120)]
    seeds = benchmark_overlap._item_seeds(spark.createDataFrame(rows, "item_key long, reach long, item_words array<long>")).collect()
    items = {}
    for seed in seeds:
        items.setdefault(seed.gram, set()).add(seed.item_key)
    shared = [held for held in items.values() if len(held) > benchmark_overlap.RARE]
    # Only items that are alike as a whole keep common seeds.
    assert shared and all(min(held) >= 100 for held in shared)
    assert {seed.item_key for seed in seeds} == {row[0] for row in rows}

"""Fingerprints, index and groups against plain Python."""

import re

import numpy as np
import pytest
import xxhash

from millrace.llm import simhash
from millrace.llm.components import least_reachable


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64)) if hashes else 0


def plain_components(nodes, near):
    parent = {node: node for node in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in near:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def dense_codes():
    """Clusters of codes a few bits apart, so that many are linked and many are just too far."""
    draw = np.random.default_rng(5)
    bit = lambda top: np.uint64(1) << draw.integers(0, top, 1, dtype=np.uint64)[0]
    centres = draw.integers(0, 2**63, 20, dtype=np.uint64)
    return np.unique(np.array([centres[i % 20] ^ bit(64) ^ bit(20) ^ bit(20) for i in range(1200)], np.uint64))


def near_pairs(codes):
    return [(i, i + 1 + int(j)) for i in range(len(codes)) for j in np.flatnonzero(np.bitwise_count(codes[i + 1:] ^ codes[i]) <= 2)]


def test_index_finds_every_pair_within_its_group():
    codes = dense_codes()
    groups = np.arange(len(codes)) % 3
    index = simhash.GrayIndex(groups, codes)
    got = {tuple(sorted((int(index.order[a]), int(index.order[b])))) for x, y in index.pairs(2) for a, b in zip(x, y)}
    assert got == {(a, b) for a, b in near_pairs(codes) if groups[a] == groups[b]}


@pytest.mark.parametrize("busy", [20_000, 10])
def test_links_connect_the_same_components(spark, monkeypatch, busy):
    monkeypatch.setattr(simhash, "BUSY_BAND", busy)
    codes = dense_codes()
    signed = codes.view(np.int64).tolist()
    stars = least_reachable(simhash.near_links(spark.createDataFrame([(c,) for c in signed], "fingerprint long"))).collect()
    got = {code: code for code in signed} | {r.node: r.component for r in stars}
    assert got == plain_components(signed, [(signed[a], signed[b]) for a, b in near_pairs(codes)])


def test_long_chain_and_hub(spark):
    links = [(i, i + 1) for i in range(100, 400)] + [(7, i) for i in range(1000, 3000)] + [(5, 5)]
    got = {r.node: r.component for r in least_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 401)} | {i: 7 for i in range(1000, 3000)}


def test_groups_of_documents(spark):
    long = " ".join(f"word{i}" for i in range(400))
    texts = {3: long, 9: long.upper(), 12: "another text", 20: None, 21: "", 22: "x", 30: "another text", 31: "ÉCOLE a", 32: "école a"}
    docs = spark.createDataFrame([(i, t, "extra") for i, t in texts.items()] + [(12, "another text", "again")], "doc_id long, text string, component_id string")
    rows = simhash.near_duplicate_report(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert int(row.fingerprint, 16) == plain_fingerprint(texts[row.doc_id])
        assert row.component_id == {9: 3, 30: 12, 21: 20}.get(row.doc_id, row.doc_id)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 12, 20, 22, 31, 32]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_unlike_documents_with_null_or_repeated_ids_stay(spark):
    rows = [(None, "first text"), (None, "second text"), (None, "SECOND text"), (1, "third text"), (1, "fourth text"), (2, "fourth TEXT"), (3, "fifth text")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row.text.lower() for row in kept) == ["fifth text", "first text", "fourth text", "second text", "third text"]
    assert {row.doc_id for row in kept} == {None, 1, 3}

"""Vector codes against plain loops over all entries, on vectors that the tests make up."""

import hashlib
import math
import random
from collections import defaultdict

from millrace.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = [[math.floor(256 * x) for x in r[1]] for r in kept]
    width = len(vectors[0]) // parts
    cut = lambda v: [v[p * width: (p + 1) * width] for p in range(parts)]
    first = [cut(v) for _, v in sorted((r[0], v) for r, v in zip(kept, vectors))[:entries]]
    books = [[entry[p] for entry in first] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (apart(part, book[e]), e))
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in vectors:
                members[nearest(cut(v)[p], books[p])].append(cut(v)[p])
            for e, found in members.items():
                books[p][e] = [sum(column) // len(found) for column in zip(*found)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    out, labels = [], defaultdict(int)
    for r, v in zip(kept, vectors):
        codes = [nearest(part, book) for part, book in zip(cut(v), books)]
        error = sum(apart(part, book[c]) for part, book, c in zip(cut(v), books, codes))
        labels[r[2]] += error
        out.append((r[0], "".join(f"{c:02x}" for c in codes), error, r[2]))
    return sorted((i, code, error, labels[label], digest) for i, code, error, label in out)


def test_codes_equal_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "AT_ONCE", 50)
    draw = random.Random(5)
    rows = [(i, [draw.randint(-40, 40) / 128 for _ in range(32)], draw.choice([None, 1, 2]), 0) for i in range(300)]
    rows += [(7, rows[7][1], 1, 0), (-1, None, 1, 0), (-2, [], 1, 0), (-3, [float("nan")] * 32, 1, 0), (-4, [None] + [0.0] * 31, 1, 0), (-5, [float("-inf")] * 32, None, 0)]
    rows += [(1000 + i, [0.25] * 32, 3, 0) for i in range(100)]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert sorted(map(tuple, vector_codes.vector_code_report(vectors).collect())) == plain_codes(rows)


def test_few_large_and_no_vectors(spark):
    rows = [(1, [1e30] * 16, None, 0), (2, [-0.001] * 16, None, 0), (3, [0.0] * 15, None, 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {r.vec_id: r for r in vector_codes.vector_code_report(vectors).collect()}
    assert set(got) == {1, 2} and got[1].code == "00" * 16 and got[2].code == "01" * 16 and got[1].error == 0
    assert vector_codes.vector_code_report(vectors.limit(0)).count() == vector_codes.vector_code_report(vectors.where("vec_id > 9")).count() == 0

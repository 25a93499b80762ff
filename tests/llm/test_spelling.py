"""Spelling variants against a comparison of all pairs of words, on texts that the tests make up."""

import random
from collections import Counter

from millrace.llm import spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, ratio=5):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def edited(draw, word):
    at = draw.randrange(len(word))
    return draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice("abé") + word[at:], word[:at] + draw.choice("abé") + word[at + 1:]])


def test_variants_equal_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_AT_ONCE", 50)
    draw = random.Random(3)
    counts = Counter()
    for _ in range(60):
        word = "".join(draw.choices("abé", k=draw.randint(6, 11)))
        for n in (700, 120, 20, 5, 4):
            counts[word] += n
            word = edited(draw, word)
    words = [w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(words)
    docs = [(i, " 7".join(words[i::50]), 1) for i in range(50)] + [(50, None, 1), (51, "", 1), (52, "x" * 100_000 + " Éabababa ÉABABABA éabababa" * 3, 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, n int")
    counts["Éabababa"] += 6
    counts["éabababa"] += 3
    want = plain_variants({w: n for w, n in counts.items() if n >= 5 and len(w) >= 6})
    for frequent in (3, 40, 10_000):
        got = spelling.spelling_variants(docs, frequent=frequent).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(root != form for _, form, root, *_ in want if form)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "too few to count")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == spelling.spelling_variants(docs.limit(0)).count() == 0

"""Licence texts in documents, against a comparison of every run of lines and sentences with every template."""

import random
import textwrap
import time

import pytest

from millrace.llm.licence_texts import WHOLE_TEXTS
from millrace.llm.licences import TEMPLATES, LicenceFinder, bigrams, licence_notices, licence_report, units_of, words_of


@pytest.mark.parametrize("width", [60, 78, 10_000])
@pytest.mark.parametrize("comment", ["", "# ", " * "])
def test_whole_texts_are_found_wrapped_or_not(width, comment):
    finder = LicenceFinder()
    for licence, template in TEMPLATES:
        lines = [comment + line for line in textwrap.wrap(" ".join(template.split()), width)]
        text = "\n".join(["Copyright 2020 Some One", "", *lines, "", "import os", "and other text"])
        (match, begin, end), = finder.matches(text)
        assert match.licence == licence and match.dice > 0.97
        assert lines[0].strip(" #*") in text[begin:end] and lines[-1] in text[begin:end]


def test_matches_equal_all_runs_with_all_templates():
    draw = random.Random(6)
    templates = [(name, text) for name, text in TEMPLATES if len(text) < 400]
    finder = LicenceFinder(templates)
    grams = [bigrams(words_of(text)) for _, text in templates]
    for _ in range(150):
        text = ""
        for _ in range(draw.randint(1, 3)):
            words = draw.choice(templates)[1].split()
            words = [word if draw.random() > 0.12 else draw.choice(["", "other", word + "\n", word + ". And"]) for word in words]
            text += " ".join(words) + draw.choice(["\n", " ", "\nbetween them\n", ". "])
        units = units_of(text)
        closest = []  # the best run from each unit on, per template
        for gram in grams:
            for i, (begin, _) in enumerate(units):
                runs = [bigrams(words_of(text[begin:end])) for _, end in units[i:]]
                shared = [(run & gram).total() for run in runs]
                dice, n = max(((2 * n / (run.total() + gram.total()), n) for n, run in zip(shared, runs)), key=lambda best: best[0])
                closest += [(n, dice)] * (dice >= 0.8)
        best = max(closest, default=None)
        found = finder.matches(text)
        assert max(((match.shared, match.dice) for match, _, _ in found), default=None) == pytest.approx(best)
        assert all(a[2] <= b[1] for a, b in zip(found, found[1:]))


def test_odd_and_long_texts(spark):
    mit = dict(WHOLE_TEXTS)["MIT"]
    rows = [(1, None), (2, ""), (3, "license license license"), (4, "Released under the MIT License."), (4, "Released under the MIT License."), (5, f"{mit}\n" * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.n_notices, tuple(r.licences)) for r in licence_report(docs).collect()}
    assert found == {(4, 2, ("MIT",)), (5, 200, ("MIT",))}
    assert licence_notices(docs.limit(0)).count() == 0


def test_time_grows_with_the_text():
    start = time.process_time()
    LicenceFinder().matches("the software is provided, and the copyright notice. " * 100_000)
    assert time.process_time() - start < 30

"""Spans against Python's regular expressions; labels that give away values without a known form.

All names, numbers and keys here are made up for the tests.
"""

import hashlib
import re
import time

from pyspark.sql import functions as F

from millrace.llm import checked_joins
from millrace.llm.personal_data import mask_personal_data, personal_data_report, trusted_patterns

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "card":
        odd = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
        return 13 <= len(digits) <= 19 and (sum(odd) + sum(digits[-1::-2])) % 10 == 0
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, form in FORMS.items() for m in re.finditer(form, text or "") if is_valid(kind, m[0])]


TEXTS = [
    "a@b.c_d@e.f x@y z@q.r.s.", None, "", "9" * 5000 + " " + "a" * 20000 + "@", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4",
    "😀 +1 (743) 555-3824 then 4111 1111-1111 1111 end", "é" * 10 + "x@y.zz" + "12 " * 300, "a@b.c@d.e.f ..@a.b +1234567890123456789",
    "+1((((((((2345678 4111111111111112 4111  1111", "4111111111111111 4111111111111111",
]


def test_fixed_forms_equal_plain_regular_expressions(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, email string")
    rows = {r.doc_id: r for r in personal_data_report(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = plain_spans(text)
        assert rows[i].spans.split(",")[: len(want)] == (want or [""])[: len(want)]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [rows[i][f"n_{kind}"] for kind in FORMS] == [sum(w.startswith(f"{kind}:") for w in want) for kind in FORMS]


def labelled_docs(spark):
    keys = [(i, f'text api_key = "{hashlib.sha1(str(i).encode()).hexdigest()}" and Note: nothing{i} here') for i in range(30)]
    return spark.createDataFrame([*keys, (50, 'now api_key = "short-Key-77", Note: something'), (51, None), (52, "")], "doc_id long, text string")


def test_labels_of_known_values_reveal_unknown_ones(spark):
    rows = {r.doc_id: r for r in personal_data_report(labelled_docs(spark)).collect()}
    assert rows[50].spans == "labelled:15:27"
    assert all(rows[i].n_labelled == 1 for i in range(30)) and rows[51].spans == rows[52].spans == ""


def test_no_label_vouches_for_itself(spark):
    addresses = [f"10.0.0.{i}" for i in range(45)]
    pairs = [("server", value) for value in addresses + [f"backend-{i}" for i in range(55)]]
    pairs += [(label, value) for label in ("host", "peer") for value in addresses + [f"machine-{i}" for i in range(8)]]
    rows = spark.createDataFrame(pairs, "pattern string, value string").withColumn("context", F.col("pattern"))
    scores = {r.pattern: r.score for r in trusted_patterns(rows).collect()}
    assert set(scores) == {"host", "peer"} and min(scores.values()) > 0.9


def test_masking_keeps_everything_else(spark):
    docs = labelled_docs(spark).union(spark.createDataFrame([(60, "é a@b.cd, b@c.de"), (60, "é a@b.cd, b@c.de")], "doc_id long, text string"))
    docs = docs.withColumn("card", F.lit(1))
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[60] == "é [email], [email]"
    assert texts[50] == 'now api_key = "[labelled]", Note: something'
    assert texts[51] is None and texts[52] == ""
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_contexts_in_running_text_and_quoted_keys(spark):
    """Seeds in like contexts reveal a short number, a key in JSON and a value after a very long label."""
    label = "the_" * 20 + "secret"
    names = ["Ann", "Bob", "Cleo", "Dan", "Eve", "Finn", "Gus", "Hal"]
    key = lambda i: hashlib.md5(str(i).encode()).hexdigest()
    docs = [(i, f'Please call {name} on +1 555 010 00{i}{i} by 5 May. {{"api_key": "{key(i)}", "size": "{i}"}} {label}: {key(i + 50)}') for i, name in enumerate(names)]
    docs += [(100, "Then call Dana on 555 0142, or on 7 June."), (101, '{"api_key": "k7", "size": "k7"}'), (102, f"{label}=ab1 and size: ab1")]
    rows = {r.doc_id: r for r in personal_data_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    found = lambda i: [docs[i - 100 + len(names)][1][int(a):int(b)] for _, a, b in (span.split(":") for span in rows[i].spans.split(","))]
    assert found(100) == ["555 0142"] and found(101) == ["k7"] and found(102) == ["ab1"]


def test_time_grows_with_the_matches(spark):
    def seconds(n):
        docs = spark.createDataFrame([(1, "é 10.0.0.1, " * n)], "doc_id long, text string")
        start = time.monotonic()
        assert mask_personal_data(docs).first().text == "é [ip], " * n
        return time.monotonic() - start

    seconds(10)
    assert seconds(100_000) < 60


def test_many_spans_in_few_documents_are_not_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"{i}.1.1.1 and " * 40) for i in range(3)], "doc_id long, text string")
    monkeypatch.setattr(checked_joins, "SENT_BYTES", 5_000)
    masked = mask_personal_data(docs)
    assert "strategy=broadcast" not in masked._jdf.queryExecution().optimizedPlan().toString()
    assert {r.text for r in masked.collect()} == {"[ip] and " * 40}
    assert "strategy=broadcast" in mask_personal_data(docs.limit(1))._jdf.queryExecution().optimizedPlan().toString()

"""Mixing, token counts, languages and the pipeline on small tables the tests build."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from millrace.llm import source_mix
from millrace.llm.language import language_report, learn_languages
from millrace.llm.token_counts import UnitCounter, with_token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_targets(sizes, weights=(3, 1, 2)):
    """Share by weight, cap what is over twice its size, and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    open_, fixed = set(order), {}
    while True:
        level = (1.5 * sum(sizes.values()) - sum(fixed.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not over:
            return fixed | {s: level * weight[s] for s in open_}
        fixed |= {s: 2 * sizes[s] for s in over}
        open_ -= over


@pytest.mark.parametrize("stretch", [5000, 20])
def test_every_source_nears_its_target(spark, monkeypatch, stretch):
    monkeypatch.setattr(source_mix, "STRETCH", stretch)
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(0, 30), None, draw.choice(["a", "a", "a", "B", "c", "é", None]), 0) for i in range(2000)] + [(9999, None, None, "z", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = source_mix.mix_report(docs).collect()
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken in (0, r.size, 2 * r.size)
    want = plain_targets({s: n for s, n in sizes.items()})
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 60 for s in sizes)
    assert sorted(got) == sorted(source_mix.mix_report(docs.repartition(3)).collect())
    mixed = source_mix.mix_documents(docs.withColumns({"target": F.lit("kept"), "source_size": F.lit("too")}))
    assert mixed.columns == [*docs.columns, "target", "source_size", "copies"] and mixed.first().target == "kept"
    assert {r.doc_id: r.copies for r in mixed.collect()} == {r.doc_id: r.copies for r in got if r.copies}
    assert source_mix.mix_report(docs.limit(0)).count() == source_mix.mix_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_one_call_on_the_whole_text(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = [
        None, "", " ", "it's  don't.", "<|endoftext|> a <|ENDOFTEXT|>b", "x" * 3000, "ΑΣ ΑΣ. Σ", "a\tb\n\n c\x1cd e", "end., end.. 12, ٣٤. é́ É",
        "🙂🙂, word. Word, WORD. İstanbul", "a , b . c", "line\nline \n line", "word " * 5000,
    ]
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, n_tokens int")
    whole = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in with_token_counts(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    assert with_token_counts(docs.limit(0), path).count() == 0
    counter = UnitCounter(path)
    assert counter.count(texts[5:7] + ["x" * 3000 + "."]) and max(map(len, counter.known)) <= 64


def test_held_out_languages(spark):
    """Two invented languages with letters in common, told apart by their syllables."""
    draw = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi", "ré"], "bb": ["ak", "ot", "im", "ér"]}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=draw.randint(2, 4))) for _ in range(30))
    rows = [(i, text(lang), lang, "s", 0) for i in range(300) for lang in [("aa", "bb")[i % 3 == 0]]]
    odd = [(1000, None, "aa", None, 0), (1001, "123 !?", "bb", None, 0), (1002, text("bb"), None, None, 0), (1003, "中文", None, None, 0), (None, text("aa"), "bb", None, 0)]
    found = {r.doc_id: r for r in language_report(spark.createDataFrame(rows + odd, DOCS)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _, _ in rows)
    assert found[1000].lang_pred == found[1001].lang_pred == "und" and found[1002].lang_pred == "bb"
    assert found[1003].lang_pred == "aa" and found[1003].score == 0 and all(0 <= r.score <= 1 for r in found.values())
    assert language_report(spark.createDataFrame([], DOCS)).count() == 0
    learned = learn_languages(spark.createDataFrame(rows, DOCS), sample_bytes=1)
    assert sorted(learned.languages) == ["aa", "bb"]


def test_pipeline(spark, folder):
    source = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    docs = source
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == source.columns
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*source.columns, "copies"]
    assert 0 < mixed.count() < source.count()
    assert mixed.where(F.col("text").contains("###")).count() == 0

"""Ready-to-run corpus jobs over a folder of input tables.

Each takes ``(spark, folder)``, where ``folder`` holds ``documents``,
``pages``, ``benchmark``, ``labels`` and ``embeddings`` as ``<name>.parquet``, and returns a
DataFrame with one row per document, page or vector unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.benchmark_overlap import benchmark_matches
from millrace.llm.html_text import page_text_report
from millrace.llm.language import language_report
from millrace.llm.licences import licence_report
from millrace.llm.personal_data import personal_data_report
from millrace.llm.quality import quality_verdicts
from millrace.llm.repeated_passages import repeated_passage_report
from millrace.llm.simhash import near_duplicate_report
from millrace.llm.source_mix import mix_report
from millrace.llm.token_counts import with_token_counts
from millrace.llm.vector_codes import vector_code_report
from millrace.sources import read_table

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document's text, learned from two thirds of the documents."""
    return language_report(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur more than once."""
    return repeated_passage_report(read_table(spark, folder, "documents"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it holds, with the alignment's score and place."""
    items = read_table(spark, folder, "benchmark")
    return benchmark_matches(read_table(spark, folder, "documents"), items).drop("row_key")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's text holds personal data, by kind."""
    return personal_data_report(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it is in."""
    return near_duplicate_report(read_table(spark, folder, "documents"))


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document with a licence notice: its licences."""
    return licence_report(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it is too long for one context.

    The vocabulary's folder is the environment variable ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_report(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text_report(read_table(spark, folder, "pages"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    return quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as 16 bytes, one per part, and what the compression costs."""
    return vector_code_report(read_table(spark, folder, "embeddings"))

"""Prepare a corpus for training: filter, de-duplicate, decontaminate, mask and mix.

Every stage takes ``(spark, docs, folder)`` and returns documents; ``run``
writes each stage's result and reads it again, so a failed run loses one stage
at most and no stage's work is done twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.benchmark_overlap import drop_benchmark_documents
from millrace.llm.personal_data import mask_personal_data
from millrace.llm.quality import keep_good_documents
from millrace.llm.simhash import drop_near_duplicates
from millrace.llm.source_mix import mix_documents
from millrace.session import run_folder
from millrace.sources import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from ``labels``."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without items of ``benchmark``."""
    return drop_benchmark_documents(docs, read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked by its kind."""
    return mask_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes and how many ``copies`` of each."""
    return mix_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    results = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(results, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

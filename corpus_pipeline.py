"""Turns a crawl into packed training sequences, stage by stage.

Each stage reads what the one before it wrote:

* ``language`` drops documents whose language can't be told, or only those without letters if none has a label,
* ``exact_copies`` leaves one of each group of equal texts,
* ``near_copies`` leaves one of each group of near-duplicates,
* ``source_mix`` repeats or thins out documents until the sources have their target sizes,
* ``packing`` places the tokens in sequences for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantstream.llm import exact_dedup, language_id, mixing, near_dedup, packing
from plantstream.llm.common import read_table, written


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = language_id.train(docs)
    return language_id.keep_known_languages(docs, model) if model.languages else language_id.keep_texts(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", language),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("source_mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; returns the pieces of the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs

"""From raw documents to token ids in five stages.

``run(spark, tables_dir)`` reads ``documents`` and hands them from stage to stage: quality
rules, near-duplicate removal, surrogates for personal data, mixing of sources, and byte-level
BPE encoding. Each stage's result is written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import bpe, divergence, queries, simhash, surrogates
from tessella.session import fresh_folder
from tessella.sources.sinks import stage
from tessella.sources.tables import load_table


def reject_bad_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return divergence.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return surrogates.replace_personal_data(docs, queries.surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return queries.mixed(spark, docs, tables_dir)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode(docs, queries.multilingual_ranks())
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", reject_bad_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = load_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), fresh_folder(spark, name.replace(" ", "-")))
    return docs

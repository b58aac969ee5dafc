"""The training-data operators over a folder of tables, one function per job.

Each takes ``(spark, tables_dir)`` and returns one row per document, page or result with
sizes and digests, so that runs can be compared without moving texts. Tokenizer files are
read from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import (
    bpe, compression_quality, cross_polytope, divergence, mixing, rans, sharding, signatures, simhash, surrogates, threshold_topk, warc,
)
from tessella.session import fresh_folder
from tessella.sources.tables import load_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
END_OF_TEXT = 2
# Weights that sources take in turn, in the order of their names.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def _tokenizer_file(name: str) -> bytes:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def multilingual_ranks() -> bytes:
    """The rank file of the multilingual byte-level vocabulary."""
    return _tokenizer_file(MULTILINGUAL_RANKS)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again: token count and digests of both."""
    ranks = multilingual_ranks()
    encoded = bpe.encode(load_table(spark, tables_dir, "documents"), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids"
    )
    return bpe.decode(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicate group it belongs to."""
    found = simhash.near_duplicates(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", simhash.fingerprint_text().alias("fingerprint"), "component_id")


def surrogate_key(spark: SparkSession) -> str:
    """The secret from which surrogates are drawn: the session's, or a new one that nobody knows.

    Runs that must agree on surrogates set ``spark.tessella.surrogates.secret`` to the same value.
    """
    return spark.conf.get("spark.tessella.surrogates.secret", None) or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return surrogates.replace_personal_data(load_table(spark, tables_dir, "documents"), surrogate_key(spark))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    return cross_polytope.nearest(load_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into 8 shards of equal counts."""
    placed = sharding.assign_shards(load_table(spark, tables_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read the files back and sum them up per document."""
    folder = fresh_folder(spark, "token-files")
    rans.write_tokens(load_table(spark, tables_dir, "documents"), folder, _tokenizer_file(TOKENIZER).decode(), END_OF_TEXT)
    return rans.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _mix_options(spark: SparkSession, tables_dir: str) -> dict:
    """The options of the mix: sources take the weights in turn, and good documents are preferred."""
    labels = load_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    preferred = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    return {"weights": SOURCE_WEIGHTS, "quality": labels.select("doc_id", preferred.alias("weight"))}


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources at target weights takes from every document."""
    return mixing.mix(load_table(spark, tables_dir, "documents"), **_mix_options(spark, tables_dir))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` as often as the mix takes each, with their own columns."""
    return mixing.mixed_documents(docs, **_mix_options(spark, tables_dir))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and list their records."""
    folder = fresh_folder(spark, "web-archives")
    warc.write_archive(load_table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(spark, folder)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a third of the ids is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs, labels = (load_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = compression_quality.fit_on_labels(docs.where(~held_out), labels.where(~held_out))
    return compression_quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    return divergence.judge(load_table(spark, tables_dir, "documents"))


def search_benchmark_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that score highest for the text of every benchmark item."""
    index = signatures.build_index(load_table(spark, tables_dir, "documents"))
    return signatures.search(index, load_table(spark, tables_dir, "benchmark"))


def best_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 embeddings with the highest inner product for every one whose id is divisible by 100, exactly."""
    return threshold_topk.top_k(load_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)

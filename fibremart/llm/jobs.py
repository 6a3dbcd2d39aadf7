"""Runnable corpus jobs: each takes ``(spark, source_dir)`` and applies one operator to a whole table there.

``source_dir`` holds documents.parquet (doc_id, text), labels.parquet (doc_id, quality) and
embeddings.parquet (vec_id, embedding), benchmark.parquet (item_id, text). Tokenizer files are looked up in ``tokenizers``, by default the folder that
the environment variable TOKENIZER_DIR names; every machine needs them under that path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fibremart.llm import collocations, contamination, exact_search, forest_search, packing, passages, pii, quality, reuse, shards, simhash
from fibremart.session import new_run_dir

END_ID = 1
ORDER_KEY = 20_240_601


def vocabulary(name: str, tokenizers: str | None = None) -> str:
    """Path of a tokenizer file."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that an earlier document holds too, to cut or to inspect before training."""
    return passages.shared_passages(_documents(spark, source_dir)).drop("doc_key", "other_doc_key")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold email and network addresses, card and phone numbers, bank accounts."""
    return pii.summarise_findings(pii.find_personal_data(_documents(spark, source_dir)))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by SimHash over three words and two bits."""
    return simhash.near_duplicate_report(_documents(spark, source_dir), words=3, most=2)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest whole-number inner products of every hundredth vector, exactly."""
    return exact_search.exact_top_products(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id", "embedding")


def training_shards(spark: SparkSession, source_dir: str, path: str | None = None, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token shards in training order under ``path`` and list their sequences."""
    target = path or new_run_dir(spark, "training-order")
    ids = vocabulary("byte_bpe_50k.json", tokenizers)
    return shards.write_training_order(_documents(spark, source_dir), target, ids, END_ID, ORDER_KEY)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    return quality.quality_scores(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))


def packed_sequences(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 2,048 tokens."""
    return packing.pack_documents(_documents(spark, source_dir), vocabulary("byte_bpe_50k.json", tokenizers), END_ID)


def token_digests(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return reuse.encoding_digests(_documents(spark, source_dir), vocabulary("word_bpe_49k.json", tokenizers))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth vector by inner product."""
    return forest_search.nearest_by_forest(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id", "embedding")


def phrase_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.collocations(_documents(spark, source_dir))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark too, by runs of ten words."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return contamination.contamination_report(contamination.find_benchmark_text(_documents(spark, source_dir).select("doc_id", "text"), benchmark))

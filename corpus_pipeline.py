"""Prepares a corpus for training a language model.

The stages take the documents table in turn. Each gets all rows that the one before kept, as
written to Parquet, and works on all of them:

1. texts without a language are dropped;
2. one document of each group of near duplicates stays;
3. secrets in texts are redacted;
4. sources are mixed to their target weights, repeating or leaving out documents;
5. texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyspark.llm import byte_bpe, language_id, mixing, near_duplicates, secrets
from tidyspark.llm.corpus import read_documents, tokenizer_file
from tidyspark.session import scratch_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus: ``doc_id`` and ``token_ids`` of every document in the mix."""
    folder = scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
stored and read again as the next stage's documents.  ``folder`` holds the
``labels`` and ``benchmark`` tables that two of the stages need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcounts.llm import decontamination, ngram_jaccard, packing, secrets, toxicity
from stopcounts.llm.storage import staged
from stopcounts.llm.tokens import tokenizer_file


def without_toxic_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the compression score calls toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_jaccard.drop_near_duplicates(docs)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every secret."""
    return secrets.redact_secrets(docs, secrets.train_on_documents(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in pieces, each with its sequence and offset."""
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", without_toxic_texts),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_texts),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs

"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paylens.llm import queries
from paylens.llm.near_duplicates import drop_near_duplicates
from paylens.llm.packing import pack_documents
from paylens.llm.quality_cascade import keep_good_documents
from paylens.llm.secret_scan import redact_secrets
from paylens.llm.storage import written
from paylens.llm.toxicity import toxicity_score


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    model = queries.toxicity_model(spark, sf_dir, held_out=None)
    return docs.filter(toxicity_score(docs["text"], model) < queries.TOXIC_SCORE)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their secrets masked."""
    return redact_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the documents lies in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, end_id=2)


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", redacted_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``, each written as Parquet for the next."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

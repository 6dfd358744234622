"""From raw documents to token ids in five stages.

Each stage takes what the one before it kept, is written as Parquet, and is read again by
the next, so a lost executor costs at most the stage that runs. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wellbooks.llm.byte_bpe import RANK_FILE, encode_documents
from wellbooks.llm.jaccard_regions import keep_one
from wellbooks.llm.line_frequency import apply_rules
from wellbooks.llm.secret_ledger import redact, update_ledger
from wellbooks.llm.source_mix import take_mix
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import store_step


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject failing and depleted documents, and drop the lines that many documents share."""
    return apply_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are alike to 80 %."""
    return keep_one(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of every secret."""
    return redact(docs, update_ledger(docs, fresh_run_dir(spark, "secret_ledger")))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources does."""
    return take_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text with the 50k byte-level vocabulary."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the last one's result."""
    docs, folder = table_scan(spark, sf_dir, "documents"), fresh_run_dir(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        docs = store_step(stage(spark, docs, sf_dir), f"{folder}/{place}")
    return docs

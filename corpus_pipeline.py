"""From raw documents to token files: quality, duplicates, benchmark leaks, mixing, tokens.

Every stage takes (spark, docs, data_dir), works on all documents its
predecessor kept, and returns a DataFrame that is written before the next
stage reads it.  All but the last return documents with their own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dnsrare.llm.decontaminate import without_contaminated
from dnsrare.llm.mixing import mixed_documents
from dnsrare.llm.near_duplicates import without_near_duplicates
from dnsrare.llm.quality_rules import keep_good
from dnsrare.llm.token_files import TOKENIZER_FILE, tokenized
from dnsrare.session import scratch_path
from dnsrare.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs proven on the labelled ones."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, listed by document."""
    return tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
    ("token files", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to packed training sequences: the stages of corpus preparation, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlekit.llm.language import keep_identified
from settlekit.llm.mixing import mixed
from settlekit.llm.packing import pack_documents, read_tokenizer
from settlekit.llm.secrets import redact_secrets
from settlekit.llm.simhash import one_per_group
from settlekit.llm.storage import written
from settlekit.sources.tables import read_table


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without an identifiable language."""
    return keep_identified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return one_per_group(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return redact_secrets(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that good, poor and toxic text have their target weights."""
    return mixed(docs, read_table(spark, sf_dir, "labels"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and join documents into sequences of at most 2048 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("language", language),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

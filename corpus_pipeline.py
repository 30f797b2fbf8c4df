"""From raw documents to packed training sequences.

Each stage reads what the one before kept, written as Parquet:

1. quality - documents of poor quality go
2. language - documents without a clear language go
3. exact copies - of equal texts one stays
4. near copies - of each group of near duplicates one stays
5. packing - the remaining documents become fixed-length sequences of token ids

All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.catalog import read_table
from larder.llm import exact_dup, language, near_dup, packing, quality
from larder.llm.bpe import read_tokenizer
from larder.session import materialize


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def clear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return language.keep_identified(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dup.drop_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, read_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("language", clear_language),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the pieces of the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs

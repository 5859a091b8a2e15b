"""From raw documents to token ids and their training order.

Five stages, each a function of (spark, docs, data folder) that returns a
DataFrame. ``run`` writes the result of each stage as Parquet in the session's
checkpoint folder and reads it again for the next, so a lost executor never
repeats an earlier stage. Sorted by train_position, train_copy and doc_id, the
result is in training order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablelearn.llm.byte_pairs import encode_documents, read_vocabulary
from tablelearn.llm.mixing import ORDER, mix_documents
from tablelearn.llm.near_duplicates import one_of_each_group
from tablelearn.llm.quality_classifier import keep_good_documents
from tablelearn.llm.quality_rules import keep_clean_documents
from tablelearn.llm.storage import stored
from tablelearn.sources.tables import read_table


def classify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule, with cutoffs learned from all labelled documents."""
    return keep_clean_documents(docs, read_table(spark, data_dir, "labels"), read_table(spark, data_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and order the documents by the sources' weights."""
    return mix_documents(docs, with_order=True)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the columns that give its place in the mix."""
    return encode_documents(docs, read_vocabulary(os.environ["TOKENIZER_DIR"]), keep=ORDER)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

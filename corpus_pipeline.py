"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, table_dir)``, works on all documents that the
stage before it kept, and returns a DataFrame. All but the last return the
columns of the ``documents`` table. ``run`` writes every stage's result to
shared storage and hands it to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.columns import free_name
from linkrank.llm.decontamination import remove_passages
from linkrank.llm.languages import keep_known_languages
from linkrank.llm.near_duplicates import near_duplicate_components
from linkrank.llm.packing import pack_documents
from linkrank.llm.pseudonyms import pseudonymize, session_key
from linkrank.sources.scratch import cut_lineage
from linkrank.sources.tables import load_table


def known_language(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told."""
    return keep_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, that with the smallest doc_id.

    Rows are told apart by a key of their own, as copies may share a doc_id or
    have none. It is saved with them, so that every later read sees the same keys.
    """
    key = free_name(docs, "row_key")
    rows = cut_lineage(docs.withColumn(key, F.monotonically_increasing_id()))
    found = near_duplicate_components(rows.select(F.col(key).alias("doc_id"), "text"))
    groups = found.select(F.col("doc_id").alias(key), "component_id").join(rows.select(key, F.col("doc_id").alias("id")), key)
    first = F.min(F.struct(F.col("id").isNull(), "id", key))[key].alias(key)
    return rows.join(groups.groupBy("component_id").agg(first), key, "left_semi").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts."""
    clean = remove_passages(docs, load_table(spark, table_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_personal_data(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replaces personal numbers, addresses and dates by pseudonyms."""
    return pseudonymize(docs, session_key(spark))


def packed(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into training sequences."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_documents(docs, file.read())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` after all stages."""
    docs = load_table(spark, table_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, table_dir))
    return docs

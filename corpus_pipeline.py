"""Turn raw documents into tokens, one written table per stage.

Each stage takes what the one before it kept; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm import decontaminate, pieces, quality, repeats, simhash
from thermocline.llm.common import row_key, spare_name, table, written


def _counted(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their hosts' boilerplate lines."""
    return _counted(quality.clean(docs)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies; repeated rows go too.
    Rows without an id stay if no document with one is near."""
    groups = simhash.near_duplicates(docs, shingle=4, distance=4)
    name = spare_name(docs, "first")
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(name))
    return docs.join(first, docs["doc_id"].eqNullSafe(first[name]), "left_semi").dropDuplicates(["doc_id", "text"])


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    return _counted(repeats.without_repeats(docs)).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold nothing of the benchmark."""
    row = spare_name(docs, "row")
    keyed = docs.withColumn(row, row_key("doc_id", "text"))
    hits = decontaminate.benchmark_hits(keyed.select(F.col(row).alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    return keyed.join(hits.where("contaminated").select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    return pieces.encode_texts(docs, model).drop("decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of the documents in ``sf_dir`` that pass every stage: a row each with
    ``doc_id``, ``n_tokens``, digests and ``ids``.  The folder has ``benchmark`` too."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

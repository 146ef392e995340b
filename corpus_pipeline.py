"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), where
``folder`` holds the ``labels`` and ``benchmark`` tables, and all but the last
return the columns of ``docs``.  Documents leave as rejected ids, so a row
without a doc_id, which no step can judge, stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.bag_minhash import near_duplicates
from leadscope.llm.chunks import staged
from leadscope.llm.line_rules import apply_line_rules, without_lines
from leadscope.llm.packing import pack_documents
from leadscope.llm.pairwise_quality import rank_quality
from leadscope.llm.spaced_seeds import find_leaks
from leadscope.operators.joins import broadcast_if_small


def _ids(rows: DataFrame) -> DataFrame:
    """Distinct ids, written down and broadcast if they are few, so that texts aren't shuffled for them."""
    return broadcast_if_small(staged(rows.select("doc_id").where("doc_id is not null").distinct(), "ids"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among the rejected."""
    return docs.join(_ids(rejected), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that rank below the accepted quality, as learned from the labels."""
    ranked = rank_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return without(docs, ranked.where(~F.col("accepted")))


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the rules, and take boilerplate lines out of the others."""
    hosted = docs.select("doc_id", "text", F.col("source").alias("host"))
    # Near copies are still there at this stage.
    verdicts = staged(apply_line_rules(hosted, copies_once=True), "verdicts")
    kept = without(docs, verdicts.where(~F.col("kept")))
    cleaned = without_lines(kept, verdicts.where("kept"))
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the smallest id."""
    classes = staged(near_duplicates(docs), "classes")
    kept = without(docs, classes.where("doc_id <> class_id"))
    repeated = _ids(classes.groupBy("doc_id").count().where("count > 1"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without(docs, find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 ids, with the tokenizer in the folder named by TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Workers also hold what earlier stages loaded.
    return pack_documents(docs, path, remembered_words=100_000)


STAGES = [
    ("quality_ranking", drop_low_quality),
    ("line_rules", apply_rules),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on ``documents``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs

"""The corpus pipeline: from raw documents to token files in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
one before kept. ``folder`` holds the tables that a stage needs beside them.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import decontaminate, jobs, mixing, near_duplicates, quality
from storelens.operators.joins import semi_join_checked
from storelens.session import run_folder
from storelens.sources.catalog import TableSet

TARGETS = {"clean": 1.0, "toxic": 0.0}
MIN_RATE = 0.5  # documents that the target mix draws less often than this are left out


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # Documents may have columns with the measures' names.
    judged = quality.judge(docs.select(F.struct("*").alias("document"), "text"))
    return judged.where("kept").select("document.*")


def one_row_of_each_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each ``doc_id``; only rows that repeat one are shuffled."""
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = semi_join_checked(docs, repeated, ["doc_id"]).dropDuplicates(["doc_id"])
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; rows that repeat an id go too."""
    docs = one_row_of_each_id(docs)
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no ten words in a row with the benchmark."""
    found = decontaminate.find_contamination(docs, TableSet(spark, folder)["benchmark"])
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_wanted_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the target mix of domains draws; toxic text has no place in it."""
    labels = TableSet(spark, folder)["labels"].select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise("clean").alias("domain"))
    mixed = mixing.mix_to_targets(docs, labels, TARGETS)
    return docs.join(mixed.where(F.col("rate") < MIN_RATE).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents: each one's place, length and checksum."""
    return jobs.document_token_files(spark, docs)


STAGES = [
    ("quality_rules", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("domain_mix", keep_wanted_domains),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; each result is written and read again."""
    docs = TableSet(spark, folder)["documents"]
    target = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = os.path.join(target, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    decontaminate,
    language_model,
    mixing,
    near_duplicates,
    pseudonyms,
    quality,
    sharding,
    token_files,
    url_rules,
)
from storelens.session import run_folder
from storelens.sources.catalog import TableSet

SHARDS = 24
TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

# Shares of the corpus's tokens by domain. Toxic text is unwanted.
DOMAIN_TARGETS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}

URL_RULES = (
    url_rules.site_rule("org/", "allow"),
    url_rules.site_rule("example.org/es/", "block"),
    url_rules.site_rule("example.org/en/1", "block"),
    url_rules.site_rule("com/fr/", "allow"),
    url_rules.site_rule("com/de/", "block"),
    url_rules.UrlRule("spam hosts", "block", ("*spam*.*/*", "*cheap-*.*/*", "*casino*.*/*", "*-pills.*/*"), 2),
    url_rules.UrlRule("no pages", "block", ("*.jpg", "*.png", "*.gif", "*.css", "*.js", "*/login*", "*/wp-admin/*"), 1),
)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = TableSet(spark, folder)["documents"].select("doc_id", "text")
    return quality.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict for every page's URL; ``rule`` names a deciding site rule."""
    pages = TableSet(spark, folder)["pages"].select("page_id", "url")
    judged = url_rules.judge_urls(pages, URL_RULES)
    sites = [r.name for r in URL_RULES if r.rank > len(URL_RULES)]
    return judged.select("page_id", "host", "path", F.when(F.col("rule").isin(sites), F.col("rule")).alias("rule"),
                         "verdict", F.when(~F.col("rule").isin(sites), F.col("rule")).alias("pattern"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms."""
    docs = TableSet(spark, folder)["documents"].select("doc_id", "text")
    secret = spark.conf.get("storelens.pseudonym.secret", "not a secret: set storelens.pseudonym.secret")
    return pseudonyms.replace_personal_data(docs, secret)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle; row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = TableSet(spark, folder)["documents"].select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark in runs of ten words."""
    tables = TableSet(spark, folder)
    found = decontaminate.find_contamination(tables["documents"], tables["benchmark"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    docs = TableSet(spark, folder)["documents"].select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.score_documents(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of at least 90 percent of shared three-word shingles connect."""
    docs = TableSet(spark, folder)["documents"]
    return near_duplicates.near_duplicate_groups(docs, length=3, percent=90)


def domain_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` of labelled documents: toxic, else poor or good by quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor")
                         .when(F.col("quality") == 1, "good").alias("domain"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw rate of every document for the target shares of good, poor and toxic text."""
    tables = TableSet(spark, folder)
    docs = tables["documents"].select("doc_id", "text")
    mixed = mixing.mix_to_targets(docs, domain_labels(tables["labels"]), DOMAIN_TARGETS)
    return mixed.select("doc_id", "n_tokens", "membership", "rate")


def document_token_files(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids to files of a new folder and read them back, a row for each document."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    path = run_folder(spark, "token_files")
    token_files.write_token_files(docs, path, file, END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents: each one's place, length and checksum."""
    return document_token_files(spark, TableSet(spark, folder)["documents"])

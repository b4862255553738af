"""The corpus operators applied, with production parameters, to a folder of stored tables.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``. Those that need
a vocabulary read a rank file from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm import (
    decontaminate, language, mixing, page_layouts, page_text, quality, secret_scan, sharding, simhash, token_alignment,
    url_reputation, web_archive, wordpiece,
)
from logsieve.plans.workspace import run_folder
from logsieve.sources.readers import join_path

SHARDS = 16
VOCABULARY = "byte_bpe_50k.tiktoken"

#: About how many documents, drawn evenly from the whole table, have their texts set in layouts to train the page model.
LAYOUT_TEXTS = 600

#: Rules for addresses, with the verdict of each.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = quality.apply_policy(quality.quality_ledger(_table(spark, tables, "documents")))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_bits"
    )


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = _table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.with_language(texts, docs.filter(~held_out)).select("doc_id", "held_out", "lang_pred", "score")


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Every string in the documents that looks like a credential, and whether it is one."""
    dictionary = secret_scan.read_dictionary(_vocabulary())
    model = secret_scan.train(spark, secret_scan.invented_findings(4000), dictionary)
    return secret_scan.find_secrets(_table(spark, tables, "documents"), model, dictionary)


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two bits apart."""
    return simhash.near_duplicate_groups(_table(spark, tables, "documents"), shingle=3, max_distance=2)


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of the documents that holds a benchmark item, edited by a fifth at most."""
    return decontaminate.find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.assign_shards(_table(spark, tables, "documents"), SHARDS)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The number of words and of greedy longest-match tokens of every document."""
    return wordpiece.token_counts(_table(spark, tables, "documents"), wordpiece.read_vocabulary(_vocabulary()))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix with sources weighted 1, 2, 3, repeating, takes of every document, and in which slot first."""
    taken = mixing.words_taken(mixing.mix_sources(_table(spark, tables, "documents"), weights=(1, 2, 3), most=3.0))
    return taken.select("doc_id", "size", "source_size", "target", "taken", F.get("slots", F.lit(0)).alias("first_slot"))


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, by a model trained on texts of the documents set in page layouts."""
    documents = _table(spark, tables, "documents")
    one_in = max(1, documents.count() // LAYOUT_TEXTS)
    drawn = documents.filter((F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0) & F.length("text").between(50, 20_000))
    texts = drawn.select("text").limit(2 * LAYOUT_TEXTS)
    model = page_text.fit(page_layouts.labelled_pages([r["text"] for r in texts.collect()]))
    return page_text.extract_text(_table(spark, tables, "pages"), model)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """A verdict for the address of every page.

    An address ends in the number of the document that the page shows, so the
    labels of documents tell which pages turned out well: good and not toxic.
    """
    labels = _table(spark, tables, "labels").groupBy(F.col("doc_id").alias("shown")).agg(
        F.min(F.when((F.col("quality") == 1) & (F.col("toxic") == 0), 1).otherwise(0)).alias("good")
    )
    shown = F.regexp_extract(url_reputation.path_of(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    pages = _table(spark, tables, "pages").select("page_id", "url", F.nullif(shown, F.lit("")).cast("long").alias("shown"))
    return url_reputation.judge_urls(pages.join(labels, "shown", "left"), URL_RULES)


def token_links(spark: SparkSession, tables: str) -> DataFrame:
    """How two tokenizers cut every document, and how well their links are borne out by all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_corpus(
        _table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
    return token_alignment.alignment_scores(aligned, token_alignment.pair_counts(aligned))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The WARC record of every page: archived with equal payloads stored once, written to WARC files, and read back."""
    folder = run_folder(spark, "web-archive")
    web_archive.archive_pages(_table(spark, tables, "pages"), join_path(folder, "archive"))
    web_archive.write_files(web_archive.restore(spark, join_path(folder, "archive")), join_path(folder, "files"))
    return web_archive.described_pages(web_archive.read_files(spark, join_path(folder, "files")))

"""The operators applied to the tables of a data folder.

Every function takes the session and the folder that holds ``documents.parquet``
and its siblings, and covers the whole of the tables that it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import (
    decontamination,
    exact_duplicates,
    near_duplicates,
    page_text,
    perplexity,
    pieces,
    quality_rules,
    ranked_search,
    repeated_passages,
    sharding,
    source_divergence,
    token_files,
    web_archive,
)
from repopulse.session import work_dir

END_OF_TEXT = 2
SHARDS = 40


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize the documents into a token file and check it document by document."""
    path = work_dir(spark, "token-file")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_file(_table(spark, sf_dir, "documents"), path, vocabulary, END_OF_TEXT)
    return token_files.token_file_index(spark, path)


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the crawled pages, storing equal payloads once, and list the records."""
    path = work_dir(spark, "page-archive")
    web_archive.write_archive(_table(spark, sf_dir, "pages"), path)
    return web_archive.archive_index(spark, path)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return quality_rules.quality_signals(_table(spark, sf_dir, "documents"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is taken from the benchmark."""
    return decontamination.find_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, sf_dir, "documents"))


def repeated_document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document repeats of earlier ones, and what stays of it."""
    return repeated_passages.repeated_passages(_table(spark, sf_dir, "documents"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(_table(spark, sf_dir, "documents"), model, decoded=True)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents in shards whose row counts differ by one at most."""
    placed = sharding.balanced_shards(_table(spark, sf_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    return page_text.main_text(_table(spark, sf_dir, "pages"))


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well every document fits models of the documents labelled good and not toxic, and toxic."""
    labels = _table(spark, sf_dir, "labels")
    return perplexity.judge_documents(
        _table(spark, sf_dir, "documents"), labels.where("quality = 1 AND toxic = 0"), toxic_ids=labels.where("toxic = 1")
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that match each benchmark item best, found through a new index of all documents."""
    path = work_dir(spark, "search-index")
    ranked_search.build_index(_table(spark, sf_dir, "documents"), path)
    return ranked_search.search(spark, path, _table(spark, sf_dir, "benchmark"))


def exact_document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stays for every document and its exact copies."""
    return exact_duplicates.exact_duplicates(_table(spark, sf_dir, "documents"))


def source_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the vocabularies of the sources lie apart, and the terms that mark each source."""
    return source_divergence.source_divergence(_table(spark, sf_dir, "documents"))

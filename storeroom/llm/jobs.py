"""Runnable corpus jobs: each takes a Spark session and a folder of Parquet tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm import cover_trees, decontamination, filter_audit, license_scan, line_chunks, page_text, passages
from storeroom.llm import quality_ranking, simhash, source_mix, spelling_variants, url_rules, wavelet_shards
from storeroom.llm.batches import new_folder

# Every 100th vector is a query of the search report.
QUERY_STEP = 100


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Documents that hold benchmark items, to keep evaluations honest."""
    return decontamination.find_leaks(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))


def line_deduplication(spark: SparkSession, path: str) -> DataFrame:
    """Every document without the blocks of lines that earlier documents hold already."""
    return line_chunks.without_repeated_chunks(read_table(spark, path, "documents"))


def license_report(spark: SparkSession, path: str) -> DataFrame:
    """Licence and copyright notices per document, to know what may be trained on."""
    return license_scan.license_summary(read_table(spark, path, "documents"))


def token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Write all documents as searchable token shards and list what the files hold per document."""
    return documents_as_tokens(read_table(spark, path, "documents"))


def documents_as_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token shards to a new folder and list what the files hold per document."""
    folder = new_folder(docs.sparkSession)
    wavelet_shards.write_shards(docs, folder, tokenizer_file or default_tokenizer())
    return wavelet_shards.read_documents(docs.sparkSession, folder)


def source_mixture(spark: SparkSession, path: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    mixed = source_mix.mix_sources(read_table(spark, path, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, by inner product."""
    vectors = cover_trees.integer_vectors(read_table(spark, path, "embeddings"), "vec_id", "embedding")
    return cover_trees.top_inner_products(vectors, vectors.where(F.col("id") % QUERY_STEP == 0))


def url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Which crawled pages the URL rules let in."""
    return url_rules.judge_urls(read_table(spark, path, "pages"))


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Long passages that documents share, with the document that holds each first."""
    return passages.shared_passages(read_table(spark, path, "documents"))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, path, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels.

    A document whose id has a CRC-32 of 2 modulo 4 is ``held_out``: its label is
    never learned from, so accuracy can be measured on it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, path, "documents").select("doc_id", "text")
    model = quality_ranking.learn_quality(docs, read_table(spark, path, "labels").where(~held_out))
    scored = quality_ranking.with_quality(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality_ranking.ACCEPTED).cast("int").alias("predicted"))


def extracted_pages(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every crawled page, without menus, adverts, comments and the like."""
    return page_text.page_texts(read_table(spark, path, "pages"))


def filter_orders(spark: SparkSession, path: str) -> DataFrame:
    """What each document filter removes, per language and for every order of the filters."""
    return filter_audit.filter_interactions(read_table(spark, path, "documents"), read_table(spark, path, "labels"))


def word_variants(spark: SparkSession, path: str) -> DataFrame:
    """The words of all documents with the more frequent spelling that each may stand for."""
    return spelling_variants.spelling_variants(read_table(spark, path, "documents"))

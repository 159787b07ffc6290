"""Named jobs over a data folder: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the tables ``documents`` (doc_id, text, lang, source),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsieve.llm.contamination import benchmark_passages
from threadsieve.llm.credentials import find_secrets, summarize_secrets
from threadsieve.llm.html_text import extract_main_text
from threadsieve.llm.licenses import scan_licenses
from threadsieve.llm.near_duplicates import near_duplicate_classes
from threadsieve.llm.packing import packed_sequences
from threadsieve.llm.personal_data import find_personal_data, summarize_personal_data
from threadsieve.llm.quality_rules import judge_quality
from threadsieve.llm.sharding import assign_shards
from threadsieve.llm.url_filter import judge_urls
from threadsieve.llm.web_archive import read_archives, resolve_revisits, write_archives
from threadsieve.session import scratch_path
from threadsieve.sources.tables import read_table

#: Site policy: the longest rule that fits an address decides.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
COPY_PERCENT = 85


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated by whole documents or whole lines."""
    return scan_licenses(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"), COPY_PERCENT)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    return summarize_secrets(find_secrets(read_table(spark, folder, "documents")))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return packed_sequences(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_group")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"), source_column="source")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return summarize_personal_data(find_personal_data(read_table(spark, folder, "documents")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards hold equal numbers of rows."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report what the archives hold: response or revisit, and of which page."""
    path = scratch_path(spark, "web-archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return resolve_revisits(read_archives(spark, path)).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))

"""From raw documents to packed training sequences, in five stages.

Quality rules drop bad texts, one document of each near-duplicate class stays,
documents with benchmark passages go, personal data is replaced, and what
remains is tokenised and packed.  Each stage is written as Parquet and read
back before the next, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsieve.llm.contamination import benchmark_passages
from threadsieve.llm.near_duplicates import near_duplicate_classes
from threadsieve.llm.packing import packed_sequences
from threadsieve.llm.personal_data import find_personal_data, redact
from threadsieve.llm.quality_rules import judge_quality
from threadsieve.session import scratch_path
from threadsieve.sources.tables import read_table


def _with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose doc_id is, or is not, among ``ids``; the ids are the side that is hashed."""
    return docs.join(ids.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", how).select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; rows without an id go."""
    return _with_ids(docs, judge_quality(docs, source_column="source").where("kept"), "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id; of rows that repeat an id, one."""
    classes = near_duplicate_classes(docs)
    repeated = classes.groupBy("doc_id").count().where("count > 1")
    kept = _with_ids(docs, classes.where("kept"), "left_semi")
    if repeated.isEmpty():
        return kept
    return _with_ids(kept, repeated, "left_anti").unionByName(_with_ids(kept, repeated, "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return _with_ids(docs, benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")), "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    clean = find_personal_data(docs).withColumn("text", redact(F.col("text"), F.col("personal_data")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last stage's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

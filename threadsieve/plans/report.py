"""A full build that reports what it read and wrote, per content type and key range."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from threadsieve import constants as C
from threadsieve.operators import documents as dc
from threadsieve.operators.analysis import PLAIN, Analyzer, build_postings
from threadsieve.sources import publish as pub


def _sources(tables) -> dict[int, tuple[DataFrame, str, DataFrame]]:
    """Per content type: the stored table, its key, and the documents made from it."""
    t = tables
    return {
        C.POST: (t.post, "postid", dc.docs_post(t.post, t.thread, t.tagcontent)),
        C.FORUM: (t.forum, "forumid", dc.docs_forum(t.forum)),
        C.GROUP_MESSAGE: (t.groupmessage, "gmid", dc.docs_group_message(t.groupmessage, t.discussion)),
        C.SOCIAL_GROUP: (t.socialgroup, "groupid", dc.docs_social_group(t.socialgroup, t.forumuser)),
        C.VISITOR_MESSAGE: (t.visitormessage, "vmid", dc.docs_visitor_message(t.visitormessage)),
        C.BLOG_ENTRY: (t.blog_text, "blogtextid", dc.docs_blog_entry(t.blog_text, t.blog, t.tagcontent)),
        C.BLOG_COMMENT: (t.blog_text, "blogtextid", dc.docs_blog_comment(t.blog_text, t.blog, t.tagcontent)),
        C.ARTICLE: (t.cmsarticle, "contentid", dc.article_documents(t)),
    }


def _by_range(keys: DataFrame, first: int, step: int, name: str) -> DataFrame:
    """Rows of ``keys`` (key) per range of ``step`` keys from ``first`` on."""
    start = F.lit(first) + F.floor((F.col("key") - first) / F.lit(step)).cast("bigint") * step
    return keys.groupBy(start.alias("first_key")).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def build_report(tables, root: str, step: int = 1000, analyzer: Analyzer = PLAIN) -> tuple[DataFrame, DataFrame]:
    """Write every type's documents and postings and count them by ranges of ``step`` source keys.

    Returns (contenttypeid, first_key, source_rows, documents, postings), a row
    for each range that holds a stored row, and (contenttypeid, documents,
    seconds), what each type's write itself counted and how long it took.
    Ranges begin at a source's smallest key.  Few postings for many source rows
    point to lost content, very many to a range worth splitting.
    """
    spark, version = tables.spark, pub.new_version()
    reports, times = [], []
    for content_type, (source, key, docs) in _sources(tables).items():
        path, started, written = f"{pub.version_path(root, 'report', version)}/type={content_type}", time.monotonic(), Observation()
        docs.observe(written, F.count(F.lit(1)).alias("documents")).write.parquet(path + "/documents")
        stored = spark.read.schema(docs.schema).parquet(path + "/documents")
        postings = build_postings(stored, analyzer)
        postings.write.parquet(path + "/postings")
        times.append((content_type, written.get["documents"], round(time.monotonic() - started, 3)))

        first = source.agg(F.min(key)).first()[0]
        if first is None:
            continue
        terms = spark.read.schema(postings.schema).parquet(path + "/postings")
        counted = (_by_range(source.select(F.col(key).alias("key")).where("key IS NOT NULL"), first, step, "source_rows")
                   .join(_by_range(stored.select(F.col("primaryid").alias("key")), first, step, "documents"), "first_key", "left")
                   .join(_by_range(terms.select(F.expr("id div 64").alias("key")), first, step, "postings"), "first_key", "left"))
        reports.append(counted.fillna(0).select(F.lit(content_type).cast("bigint").alias("contenttypeid"), F.col("first_key").cast("bigint"),
                                                "source_rows", "documents", "postings"))
    seconds = spark.createDataFrame(times, "contenttypeid bigint, documents bigint, seconds double")
    seconds.write.parquet(pub.version_path(root, "report", version) + "/times")
    if not reports:
        return spark.createDataFrame([], "contenttypeid bigint, first_key bigint, source_rows bigint, documents bigint, postings bigint"), seconds
    return reduce(DataFrame.unionByName, reports), seconds

"""Access to the forum's source tables stored as one Parquet dataset per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class ForumTables:
    """Lazily opened source tables of one forum data set.

    Each property is a plain Parquet scan, so column pruning and filter
    pushdown reach the files whatever the caller selects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def post(self) -> DataFrame:
        return self.table("post")

    @cached_property
    def thread(self) -> DataFrame:
        return self.table("thread")

    @cached_property
    def forum(self) -> DataFrame:
        return self.table("forum")

    @cached_property
    def forumuser(self) -> DataFrame:
        return self.table("forumuser")

    @cached_property
    def tagcontent(self) -> DataFrame:
        return self.table("tagcontent")

    @cached_property
    def blog(self) -> DataFrame:
        return self.table("blog")

    @cached_property
    def blog_text(self) -> DataFrame:
        return self.table("blog_text")

    @cached_property
    def socialgroup(self) -> DataFrame:
        return self.table("socialgroup")

    @cached_property
    def discussion(self) -> DataFrame:
        return self.table("discussion")

    @cached_property
    def groupmessage(self) -> DataFrame:
        return self.table("groupmessage")

    @cached_property
    def visitormessage(self) -> DataFrame:
        return self.table("visitormessage")

    @cached_property
    def changelog(self) -> DataFrame:
        return self.table("changelog")

    @cached_property
    def reindexlog(self) -> DataFrame:
        return self.table("reindexlog")

    @cached_property
    def cmsarticle(self) -> DataFrame:
        return self.table("cmsarticle")

    @cached_property
    def cmsnode(self) -> DataFrame:
        return self.table("cmsnode")

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.table("dictionary")

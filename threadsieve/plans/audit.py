"""Stored items that no keyword search can find, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsieve import constants as C
from threadsieve.functions.cleaning import DEFAULT_RULES, CleaningRules
from threadsieve.functions.keys import pack_key
from threadsieve.functions.text import TOKEN_PATTERN, fold_text
from threadsieve.operators.documents import article_documents, searchable_sources


def unsearchable_items(tables, rules: CleaningRules = DEFAULT_RULES, bit: int = C.INDEX_POSTS_BIT) -> DataFrame:
    """(id, contenttypeid, primaryid, reason) of every item that searches never return; the first reason holds.

    ``orphan``: the stored row gives no document, because its thread,
    discussion, creator or place is missing.  ``forum``: the post's forum is not
    indexed.  ``no_words``: no word is left of its text after clean-up.
    """
    docs = searchable_sources(tables, article_documents(tables)).select("id", "contenttypeid", "primaryid", "groupparentid", "keywordtext")

    def stored(table: DataFrame, key: str, content_type: int) -> DataFrame:
        return table.select(F.lit(content_type).cast("bigint").alias("contenttypeid"), F.col(key).cast("bigint").alias("primaryid")).distinct()

    rows = (stored(tables.post, "postid", C.POST).unionByName(stored(tables.groupmessage, "gmid", C.GROUP_MESSAGE))
            .unionByName(stored(tables.socialgroup, "groupid", C.SOCIAL_GROUP)).unionByName(stored(tables.cmsarticle, "contentid", C.ARTICLE))
            .unionByName(stored(tables.blog_text, "blogtextid", C.BLOG_COMMENT)))
    # Entries and comments come from one table, so either kind of document accounts for a blog text.
    of_row = F.when(F.col("contenttypeid") == C.BLOG_ENTRY, F.lit(C.BLOG_COMMENT)).otherwise(F.col("contenttypeid")).cast("bigint")
    orphans = rows.join(docs.select(of_row.alias("contenttypeid"), "primaryid"), ["contenttypeid", "primaryid"], "left_anti")

    unindexed = tables.forum.where(F.col("options").bitwiseAND(bit) == 0).select(
        pack_key("forumid", C.POST).alias("groupparentid"), F.lit(C.POST).cast("bigint").alias("contenttypeid"), F.lit(True).alias("unindexed"))
    wordless = ~F.coalesce(F.regexp_like(fold_text(rules.apply(F.lower("keywordtext"))), F.lit(TOKEN_PATTERN)), F.lit(False))
    reason = F.when(F.col("unindexed"), "forum").when(wordless, "no_words")
    found = docs.join(unindexed, ["groupparentid", "contenttypeid"], "left").withColumn("reason", reason).where("reason IS NOT NULL")
    return (orphans.select(pack_key("primaryid", F.col("contenttypeid")).alias("id"), "contenttypeid", "primaryid", F.lit("orphan").alias("reason"))
            .unionByName(found.select("id", "contenttypeid", "primaryid", "reason")))

"""Cases that once gave wrong answers: ranks over many partitions, tag words, forums, deleted posts, pushed filters."""

import os

import pytest
from pyspark.sql import functions as F

from threadsieve import jobs
from threadsieve.operators.changes import thread_merge
from threadsieve.operators.documents import DocumentSpec, docs_custom, docs_group_message, docs_post
from threadsieve.operators.filters import exclude_unsearchable
from threadsieve.operators.matching import match_all_fields
from threadsieve.operators.ranking import SORT_COLUMNS, shape_results
from threadsieve.plans import index as ix
from threadsieve.plans.search import Criteria, open_index, open_live_index, search
from threadsieve.sources.tables import ForumTables


@pytest.mark.parametrize("sort,direction", [("title", "asc"), ("user", "desc"), ("dateline", "asc"), ("relevance", "desc")])
def test_ranks_count_from_one_in_order(spark, data_root, sort, direction):
    folder = os.path.join(data_root, "sf0.1")
    got = jobs.posts_sorted(spark, folder, sort=sort, direction=direction).toPandas().sort_values("rank")
    assert got["rank"].tolist() == list(range(1, len(got) + 1)) and got["id"].is_unique
    column = SORT_COLUMNS[sort]
    if column == "weight":
        keys = jobs.post_relevance(spark, folder, text="router").select("id", "weight")
    else:
        keys = jobs.post_documents(spark, folder).select("id", column)
    value = {r[0]: r[1].lower() if isinstance(r[1], str) else r[1] for r in keys.collect()}
    known = [(value[i], i) for i in got["id"] if value.get(i) is not None]
    signed = sorted(known, key=lambda k: k[1])
    assert known == sorted(signed, key=lambda k: k[0], reverse=direction == "desc")


def test_tag_words_match_in_decimal_form(spark):
    docs = spark.createDataFrame([(1, "x", "y", [7]), (2, "x", "y", [9_000_000_000_000_000_007]), (3, "x", "y", None)],
                                 "id long, grouptitle string, keywordtext string, taglist array<long>")
    found = lambda text: [r["id"] for r in match_all_fields(docs, text).collect()]
    assert (found("7"), found("007"), found("9000000000000000007")) == ([1], [], [2])


def test_only_posts_are_in_forums(spark):
    docs = spark.createDataFrame([(1, 1, 5 * 64 + 1), (2, 6, 5 * 64 + 6), (3, 1, 7 * 64 + 1)], "id long, contenttypeid long, groupparentid long")
    forum = spark.createDataFrame([(5, 0), (7, 16384)], "forumid long, options long")
    assert sorted(r["id"] for r in exclude_unsearchable(docs, forum).collect()) == [2, 3]
    assert sorted(r["id"] for r in exclude_unsearchable(docs, forum, excluded=(7,)).collect()) == [2]


def test_results_fold_comments_into_their_entry(spark):
    hits = spark.createDataFrame([(8, 10, 3), (9, 11, 3), (1, 12, 4)], "contenttypeid long, primaryid long, groupid long")
    assert sorted(map(tuple, shape_results(hits).collect())) == [(1, 12, 4), (8, None, 3)]


def test_filters_reach_the_post_scan(spark, tiny):
    for job, column in ((jobs.posts_by_user, "userid"), (jobs.posts_in_date_range, "dateline"), (jobs.member_posts, "userid")):
        plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line and "pagetext" in line or "FileScan" in line and "post.parquet" in line]
        assert any(f"({column}" in scan.split("PushedFilters")[1] or f"{column}," in scan.split("PushedFilters")[1] for scan in scans), job.__name__


class WithoutNewestPost(ForumTables):
    """The tables after the newest post was deleted and the deletion logged."""

    def __init__(self, spark, folder, postid, seq):
        super().__init__(spark, folder)
        self.post = self.table("post").where(F.col("postid") != postid)
        row = spark.createDataFrame([(seq, 1, postid, "delete")], "seq long, contenttypeid long, primaryid long, op string")
        self.changelog = self.table("changelog").select(row.columns).unionByName(row)


def test_a_deleted_newest_post_disappears(spark, tiny, tmp_path):
    root, tables = str(tmp_path / "index"), ForumTables(spark, tiny)
    newest = tables.post.join(tables.thread, "threadid", "left_semi").agg(F.max("postid")).first()[0]
    ix.rebuild_main(tables, root)
    cutoff, marks = ix.active_main_state(spark, root)
    changed = WithoutNewestPost(spark, tiny, newest, cutoff + 1)
    ix.refresh_delta(changed, changed.changelog, root, cutoff=cutoff, marks=marks)
    live = open_live_index(spark, root)
    assert live.documents.where(F.col("id") == newest * 64 + 1).isEmpty()
    assert search(None, Criteria(text="router"), index=live).where(F.col("id") == newest * 64 + 1).isEmpty()


def test_every_type_is_refreshed(spark, tiny, tmp_path):
    root, tables = str(tmp_path / "index"), ForumTables(spark, tiny)
    ix.rebuild_main(tables, root)
    cutoff, marks = ix.active_main_state(spark, root)
    blog = tables.blog.where("firstblogtextid IS NOT NULL").join(tables.blog_text.selectExpr("blogtextid firstblogtextid"), "firstblogtextid").first()
    message = docs_group_message(tables.groupmessage, tables.discussion).first()["primaryid"]
    visitor, gone = (r["vmid"] for r in tables.visitormessage.select("vmid").distinct().orderBy("vmid").take(2))
    moved = docs_post(tables.post, tables.thread, tables.tagcontent).first()

    # Edits made up for the test: an invented word replaces each text.
    changed = ForumTables(spark, tiny)
    for table, key, value in (("blog_text", "blogtextid", blog["firstblogtextid"]), ("groupmessage", "gmid", message),
                              ("visitormessage", "vmid", visitor), ("post", "postid", moved["primaryid"])):
        rows = getattr(tables, table)
        setattr(changed, table, rows.withColumn("pagetext", F.when(F.col(key) == value, "qwzxv").otherwise(F.col("pagetext"))))
    changed.visitormessage = changed.visitormessage.where(F.col("vmid") != gone)
    events = [(8, blog["blogid"], "update"), (4, message, "update"), (7, visitor, "update"), (7, gone, "delete"), (2, moved["groupid"], "merge")]
    log = spark.createDataFrame([(cutoff + i, *e) for i, e in enumerate(events, 1)], "seq long, contenttypeid long, primaryid long, op string")

    ix.refresh_delta(changed, log, root, cutoff=cutoff, marks=marks, every_type=True)
    live = open_live_index(spark, root)
    edited = {blog["firstblogtextid"] * 64 + 8, message * 64 + 4, visitor * 64 + 7, moved["primaryid"] * 64 + 1}
    assert {r["id"] for r in search(None, Criteria(text="qwzxv", group=False), index=live).collect()} == edited
    assert live.documents.where(F.col("id") == gone * 64 + 7).isEmpty()
    assert live.documents.count() == open_index(spark, root).documents.count() - 1


def test_a_merge_refreshes_the_posts_of_both_threads(spark):
    post = spark.createDataFrame([(10, 1), (11, 2), (12, 2), (13, 3), (14, None)], "postid long, threadid long")
    thread = spark.createDataFrame([(2, 9), (3, 13)], "threadid long, firstpostid long")
    merges = spark.createDataFrame([(1, 2), (1, 2), (None, None)], "oldthreadid long, newthreadid long")
    assert sorted(map(tuple, thread_merge(merges, thread, post).collect())) == [(1, 9), (1, 10), (1, 11), (1, 12)]


def test_custom_documents_follow_their_spec(spark):
    rows = spark.createDataFrame([(5, "A Title", "Some [b]BOLD[/b] text", 3), (6, None, None, None)], "n long, name string, body string, score int")
    spec = DocumentSpec(primaryid="n", contenttypeid=12, fields={"grouptitle": "name", "keywordtext": "body"}, clean_field="keywordtext",
                        attributes={"dateline": ("score * 2", "bigint"), "score": ("score", "int")})
    first, second = docs_custom(rows, spec).orderBy("primaryid").collect()
    assert (first["id"], first["contenttypeid"], first["grouptitle"], first["dateline"], first["score"]) == (5 * 64 + 12, 12, "a title", 6, 3)
    assert first["keywordtext"].split() == ["some", "bold", "text"] and first["taglist"] is None
    assert (second["id"], second["grouptitle"], second["keywordtext"], second["dateline"]) == (6 * 64 + 12, None, None, None)

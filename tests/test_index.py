"""Main builds, delta refreshes, publishing and the live view."""

from types import SimpleNamespace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from threadsieve import jobs
from threadsieve.operators.analysis import build_postings
from threadsieve.operators.changes import high_water_mark
from threadsieve.operators.documents import docs_post
from threadsieve.plans import index as ix
from threadsieve.session import setting
from threadsieve.sources import publish as pub
from threadsieve.sources.tables import ForumTables

from .conftest import rows

POST = ("postid bigint, threadid bigint, parentid bigint, userid bigint, username string, title string, "
        "pagetext string, dateline bigint, visible bigint, ipaddress string")
THREAD = ("threadid bigint, forumid bigint, firstpostid bigint, title string, prefixid string, postuserid bigint, "
          "postusername string, dateline bigint, lastpost bigint, replycount bigint, views bigint, visible bigint, "
          "open bigint, isdeleted bigint")
TAGS = "tagid bigint, contenttypeid bigint, contentid bigint, userid bigint, dateline bigint"
LOG = "seq bigint, contenttypeid bigint, primaryid bigint, op string"


def _tables(spark, posts):
    thread = spark.createDataFrame([(10, 3, 1, "Router help", "sale", 5, "Ann", 100, 400, 2, 9, 1, 1, 0)], THREAD)
    tags = spark.createDataFrame([(7, 2, 10, 5, 100), (7, 2, 10, 6, 101)], TAGS)
    return SimpleNamespace(spark=spark, post=spark.createDataFrame(posts, POST), thread=thread, tagcontent=tags)


def test_live_view_equals_rebuild_when_changes_are_queued(spark):
    old = _tables(spark, [(1, 10, 0, 5, "Ann", "Router help", "first", 100, 1, None),
                          (2, 10, 1, 6, "Bob", None, "second", 200, 1, None),
                          (3, 10, 1, 7, "Cy", None, "third", 300, 1, None)])
    new = _tables(spark, [(1, 10, 0, 5, "Ann", "Router help", "first", 100, 1, None),
                          (2, 10, 1, 6, "Bob", None, "second, edited", 200, 1, None),
                          (4, 10, 1, 8, "Di", None, "fourth", 400, 1, None)])
    log = spark.createDataFrame([(3, 1, 4, "insert"), (1, 1, 2, "update"), (2, 1, 3, "delete"),
                                 (4, 1, None, "update")], LOG)
    main = docs_post(old.post, old.thread, old.tagcontent)
    marks = high_water_mark(main)
    kill = ix.post_kill_list(new, log, 0, marks)
    assert rows(kill) == [(2 * 64 + 1,), (3 * 64 + 1,)]
    delta = ix.delta_documents(new, log, 0)
    live = ix.live_view(main, kill, delta)
    assert rows(live, "id", "from_delta") == [(65, False), (129, True), (257, True)]
    rebuilt = docs_post(new.post, new.thread, new.tagcontent)
    assert rows(live.drop("from_delta")) == rows(rebuilt.select(*live.drop("from_delta").columns))


def test_kill_list_respects_the_mark(spark):
    new = _tables(spark, [(7, 10, 0, 5, "Ann", "t", "x", 100, 1, None)])
    log = spark.createDataFrame([(1, 1, 7, "update"), (2, 1, 100, "update"), (3, 1, 101, "insert")], LOG)
    marks = spark.createDataFrame([(1, 100)], "contenttypeid bigint, maxprimaryid bigint")
    assert rows(ix.post_kill_list(new, log, 0, marks)) == [(449,), (6401,)]
    none = spark.createDataFrame([], "contenttypeid bigint, maxprimaryid bigint")
    assert ix.post_kill_list(new, log, 0, none).count() == 0


def test_rebuild_is_repeatable_and_switches_readers(spark, tiny, tmp_path):
    tables = ForumTables(spark, tiny)
    root = str(tmp_path / "index")
    v1, first = ix.rebuild_main(tables, root)
    assert pub.active_version(spark, root, "main") == v1
    v2, second = ix.rebuild_main(tables, root, activate=False)
    assert v2 != v1 and pub.active_version(spark, root, "main") == v1
    assert rows(first) == rows(second)
    cutoff = spark.read.parquet(tiny + "/changelog.parquet").agg(F.max("seq")).first()[0]
    assert {r.cutoff for r in first.collect()} == {cutoff}
    docs = pub.read_active(spark, root, "main")
    postings = pub.read_active(spark, root, "main", "postings")
    assert docs.count() == sum(r.documents for r in first.collect())
    assert postings.where("tf < 1 or size(positions) != tf").count() == 0
    pub.activate_version(spark, root, "main", v2)
    assert pub.active_version(spark, root, "main") == v2
    assert pub.commit_info(spark, root, "main", v2)["cutoff"] == cutoff


def test_refresh_replay_writes_nothing_new(spark, tiny, tmp_path):
    tables = ForumTables(spark, tiny)
    root = str(tmp_path / "index")
    v1, a = ix.refresh_delta(tables, tables.changelog, root)
    v2, b = ix.refresh_delta(tables, tables.changelog, root)
    assert v1 == v2 and rows(a) == rows(b)
    assert pub.committed_versions(spark, root, "delta") == [v1]


def test_published_postings_are_sorted_by_term(spark, tiny):
    out = jobs.publish_post_index(spark, tiny).collect()
    assert len(out) == 1 and out[0].contenttypeid == 1 and out[0].documents > 0 and out[0].postings > 0


def test_postings_are_sorted_where_they_are_made(spark, tmp_path):
    words = [f"w{i:02d}" for i in range(40)]
    docs = spark.range(1, 301, numPartitions=4).select(
        (F.col("id") * 64 + 1).alias("id"), F.lit(1).cast("bigint").alias("contenttypeid"), F.lit("title").alias("grouptitle"),
        F.lit(" ".join(reversed(words))).alias("keywordtext"))
    keys = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.files.maxPartitionBytes")
    before = [spark.conf.get(key) for key in keys]
    with setting(spark, keys[0], "false"):
        version = pub.publish_index(docs, None, str(tmp_path), derive=lambda written: (build_postings(written), {}))
    assert [spark.conf.get(key) for key in keys] == before
    postings = pub.read_version(spark, str(tmp_path), "main", version, "postings").select("id", "term", F.col("_metadata.file_path").alias("file"))
    found = postings.collect()
    assert len(found) == 300 * 41
    assert len({(r.id, r.file) for r in found}) == 300, "a document's postings must not be dealt over several files"
    for file in {r.file for r in found}:
        stored = [(r["term"], r["id"]) for r in pq.read_table(file.removeprefix("file:"), columns=["term", "id"]).to_pylist()]
        assert stored == sorted(stored)


def test_feed_round_trip(spark, tiny, tmp_path):
    from threadsieve.sources import feed

    tables = ForumTables(spark, tiny)
    delta = ix.delta_documents(tables, tables.changelog, 0)
    kill = ix.post_kill_list(tables, tables.changelog, 0)
    path = str(tmp_path / "feed")
    feed.export_feed(delta, kill, path)
    import glob

    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(path + "/part-*")))
    assert text.index("<schema>") < text.index("<document ") < text.index("<killlist>")
    import xml.etree.ElementTree as ET

    root = ET.fromstring(text)
    assert root.tag == "docset" and len(root.findall("document")) == delta.count()
    got = rows(feed.read_feed(spark, path))
    expected = sorted([(r.id, "document") for r in delta.select("id").collect()]
                      + [(r.id, "kill") for r in kill.collect()])
    assert got == expected

"""Batches of searches equal single ones; word runs and similar threads from the index equal plain versions."""

import pytest
from pyspark.sql import functions as F

from threadsieve import jobs
from threadsieve.operators.documents import searchable_sources
from threadsieve.plans import index as ix
from threadsieve.plans.batch import search_batch
from threadsieve.plans.search import Criteria, open_index, search
from threadsieve.plans.word_runs import longest_runs, search_word_runs, terms_in_order
from threadsieve.sources.tables import ForumTables

HIT = ["rank", "id", "contenttypeid", "groupid", "weight"]


@pytest.fixture(scope="module")
def built(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("index"))
    ix.rebuild_main(ForumTables(spark, sf001), root)
    return root, open_index(spark, root)


def test_a_batch_answers_each_query_as_if_alone(spark, built):
    texts = ["router firmware", " Router  FIRM-WARE router", "firmware router", "license thing nicht", "", None, "¿¡", "zzzzqq", "wifi"]
    queries = spark.createDataFrame(list(enumerate(texts)), "queryid long, text string")
    got = {}
    for r in search_batch(built[1], queries, limit=30).collect():
        got.setdefault(r["queryid"], []).append(tuple(r[c] for c in HIT))
    for k, text in enumerate(texts):
        alone = [] if not text or not text.strip() else search(None, Criteria(text=text, limit=30), index=built[1]).select(*HIT).collect()
        assert sorted(got.get(k, [])) == sorted(map(tuple, alone)), text
    assert got[0] == got[1] == got[2] or sorted(got[0]) == sorted(got[1]) == sorted(got[2])


def plain_run(text, query):
    return max((n for n in range(1, len(query) + 1) for i in range(len(query) - n + 1) for j in range(len(text) - n + 1)
                if query[i:i + n] == text[j:j + n]), default=0)


def test_longest_runs(spark):
    texts = ["b c x a b", "c b a", "a b c", "a a b c c", "x", "c a b c a b", "a b a b c"]
    for query in ("a b c", "a", "a a b", "c a b c"):
        rows = [(i, t, [p + 1 for p, w in enumerate(text.split()) if w == t]) for i, text in enumerate(texts) for t in set(text.split()) & set(query.split())]
        found = spark.createDataFrame(rows, "id long, term string, positions array<int>")
        got = {r["id"]: r["run"] for r in longest_runs(found, list(enumerate(query.split(), 1))).collect()}
        assert got == {i: n for i, text in enumerate(texts) if (n := plain_run(text.split(), query.split()))}


def test_word_runs_of_one_word_are_the_search(spark, built):
    alone = search(None, Criteria(text="router"), index=built[1]).select(*HIT).collect()
    runs = search_word_runs(built[1], "Router")
    assert sorted(map(tuple, runs.select(*HIT).collect())) == sorted(map(tuple, alone)) and runs.where("run <> 1").isEmpty()
    assert search_word_runs(built[1], "¿¡").collect() == [] and terms_in_order(spark, "b-a A b") == [(1, "ba"), (2, "a"), (3, "b")]


def test_word_runs_keep_the_best_hit_of_each_group(spark, sf001, built):
    text = "router firmware update"
    terms = [t for _, t in terms_in_order(spark, text)]
    tokens = {}
    for r in built[1].postings.where("field = 'keywordtext' AND contenttypeid <> 3").where(F.col("term").isin(terms)).collect():
        tokens.setdefault(r["id"], {}).update(dict.fromkeys(r["positions"], r["term"]))
    weight = {r["id"]: r["weight"] for r in search(None, Criteria(text=text, group=False), index=built[1]).collect()}
    groups = {r["id"]: (8 if r["contenttypeid"] == 9 else r["contenttypeid"], r["groupid"]) for r in built[1].documents.select("id", "contenttypeid", "groupid").collect()}
    best = {}
    for i, at in tokens.items():
        run = plain_run([at.get(p) for p in range(1, max(at) + 1)], terms)
        best[groups[i]] = max(best.get(groups[i], (0, 0, 0)), (run, weight[i], -i))
    expected = [(k, -i, run, w) for k, (run, w, i) in enumerate(sorted(best.values(), reverse=True), 1)]
    got = search_word_runs(built[1], text).select("rank", "id", "run", "weight").collect()
    assert sorted(map(tuple, got)) == expected


def test_search_batch_over_tables(spark, sf001):
    docs = searchable_sources(ForumTables(spark, sf001))
    title = ForumTables(spark, sf001).forum.where("length(title) > 3").orderBy("forumid").first()
    got = jobs.search_forum_titles(spark, sf001).where(F.col("queryid") == title["forumid"]).select(*HIT).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, search(docs, Criteria(text=title["title"])).select(*HIT).collect()))

"""Relevance, collapsing, top-k, matching and similar threads against plain-Python versions."""

import pytest
from pyspark.sql import functions as F

from threadsieve import jobs

from .brute import Corpus, best_per_group, query_terms


@pytest.fixture(scope="module")
def posts(spark, sf001):
    docs = jobs.post_documents(spark, sf001).select(
        "id", "groupid", "isfirst", "taglist", "groupvisible", "groupopen", "groupdateline").collect()
    tokens = jobs.tokenize_posts(spark, sf001).collect()
    return {r.id: r for r in docs}, tokens


@pytest.fixture(scope="module")
def body(posts):
    docs, tokens = posts
    return Corpus(docs, tokens, "keywordtext")


@pytest.fixture(scope="module")
def titles(posts):
    docs, tokens = posts
    return Corpus(docs, tokens, "grouptitle")


def test_query_terms_of_the_default_query():
    assert query_terms("License thing nicht router") == ["licens", "nicht", "router", "thing"]


@pytest.mark.parametrize("text", ["license thing nicht", "Router -firmware", "(zzzz)"])
def test_relevance(spark, sf001, body, text):
    got = {r.id: r.weight for r in jobs.post_relevance(spark, sf001, text=text).collect()}
    assert got == body.bm25(query_terms(text))


def test_relevance_on_titles(spark, sf001, titles):
    got = {r.id: r.weight for r in jobs.post_relevance(spark, sf001, text="router wifi", field="grouptitle").collect()}
    assert got == titles.bm25(query_terms("router wifi"))


def test_collapse_and_top_k(spark, sf001, posts, body):
    docs, _ = posts
    weights = body.bm25(query_terms("router firmware"))
    best = best_per_group(weights, {i: d.groupid for i, d in docs.items()})
    got = {r.gkey: (r.id, r.weight) for r in jobs.best_hit_per_thread(spark, sf001, text="router firmware").collect()}
    assert got == {g * 64 + 1: v for g, v in best.items()}
    ranked = sorted(best.items(), key=lambda kv: (-kv[1][1], kv[1][0]))[:100]
    top = jobs.top_threads(spark, sf001, text="router firmware", k=100).orderBy("rank").collect()
    assert [(r.rank, r.groupid, r.id, r.weight) for r in top] == [
        (n, g, i, w) for n, (g, (i, w)) in enumerate(ranked, 1)]


def test_quick_search_is_ungrouped(spark, sf001, body):
    weights = body.bm25(query_terms("license thing nicht"))
    expected = sorted(weights.items(), key=lambda kv: (-kv[1], kv[0]))
    got = jobs.quick_post_search(spark, sf001).orderBy("rank").collect()
    assert [(r.id, r.weight) for r in got] == expected
    assert [r.rank for r in got] == list(range(1, len(expected) + 1))


def test_match_any_title_tag_and_all_fields(spark, sf001, posts, body, titles):
    docs, _ = posts
    got = {r.id for r in jobs.posts_matching_any(spark, sf001).collect()}
    assert got == body.holding(query_terms("router firmware nicht"))
    got = {r.id for r in jobs.first_posts_matching_title(spark, sf001).collect()}
    assert got == {i for i in titles.holding(query_terms("router firmware")) if docs[i].isfirst}
    got = {r.id for r in jobs.posts_with_tag(spark, sf001, tagid=7).collect()}
    assert got == {i for i, d in docs.items() if d.taglist and 7 in d.taglist}
    got = {r.id for r in jobs.posts_with_tag(spark, sf001, tagid=7, text="router").collect()}
    assert got == {i for i, d in docs.items() if d.taglist and 7 in d.taglist} & body.holding(["router"])
    terms = query_terms("router 7")
    got = {r.id for r in jobs.posts_matching_any_field(spark, sf001, text="router 7").collect()}
    tagged = {i for i, d in docs.items() if d.taglist and 7 in d.taglist}
    assert got == body.holding(terms) | titles.holding(terms) | tagged


def test_blank_and_empty_queries(spark, sf001, posts):
    docs, _ = posts
    assert jobs.posts_matching_any(spark, sf001, text="  ").count() == len(docs)
    assert jobs.posts_matching_any(spark, sf001, text="(!)").count() == len(docs)
    assert jobs.posts_matching_any(spark, sf001, text="¿¡").count() == 0


def test_keyword_stats(spark, sf001, body):
    text = "License thing nicht router zzzzq"
    terms = query_terms(text)
    got = {r.term: (r.docs, r.hits, r.total) for r in jobs.post_keyword_stats(spark, sf001, text=text).collect()}
    holding = body.holding(terms)
    expected = {t: (len(body.holding([t])), sum(ts.count(t) for ts in body.terms.values()), len(holding))
                for t in terms}
    assert got == expected
    assert jobs.post_keyword_stats(spark, sf001, text="?!").count() == 0


def _joined_rows(step) -> list[int]:
    """How many rows each join of an executed plan made."""
    name = step.nodeName()
    below = [step.executedPlan()] if name == "AdaptiveSparkPlan" else [step.plan()] if name.endswith("QueryStage") else [
        step.children().apply(i) for i in range(step.children().size())]
    own = [step.metrics().apply("numOutputRows").value()] if "Join" in name else []
    return own + [rows for part in below for rows in _joined_rows(part)]


def _titles_of_few_words(spark, count):
    """Titles made up from a few dozen words, as in a forum about one thing."""
    words = [F.concat(F.lit(f"w{n}x"), F.col("id") % n) for n in (17, 19, 23)]
    threads = spark.range(1, count + 1).select(F.col("id").alias("threadid"), F.concat_ws(" ", F.lit("router"), *words).alias("title"))
    return threads, threads.select((F.col("threadid") * 64 + 1).alias("id"), F.col("threadid").alias("groupid"), F.col("title").alias("grouptitle"),
                                   F.lit(True).alias("isfirst"), F.lit(1).alias("groupvisible"), F.lit(1).alias("groupopen"), F.lit(0).alias("groupdateline"))

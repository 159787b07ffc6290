"""Postings, term statistics, word forms and exceptions against plain-Python versions."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from threadsieve import jobs
from threadsieve.functions.cleaning import clean_text
from threadsieve.functions.stemming import stem_word
from threadsieve.operators import analysis as an

from .conftest import rows

TOKEN = re.compile("[0-9_a-zа-я]+")


def _tokens_of(text):
    if text is None:
        return []
    t = text.lower().replace("ё", "е").replace("-", "").replace("­", "")
    return TOKEN.findall(t)


@pytest.fixture(scope="module")
def tokens(spark, sf001):
    return jobs.tokenize_posts(spark, sf001).collect()


def test_postings_invert_the_stemmed_tokens(spark, sf001, tokens):
    expected = defaultdict(list)
    for r in tokens:
        expected[(r.id, r.field, stem_word(r.term))].append(r.pos)
    got = jobs.post_postings(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        assert r.contenttypeid == 1
        assert r.tf == len(r.positions) > 0
        assert list(r.positions) == sorted(expected[(r.id, r.field, r.term)])


def test_term_statistics_laws(spark, sf001, tokens):
    per_doc = defaultdict(lambda: defaultdict(int))
    for r in tokens:
        per_doc[(r.field, stem_word(r.term))][r.id] += 1
    got = {(r.field, r.term): (r.df, r.cf) for r in jobs.post_term_statistics(spark, sf001).collect()}
    assert got == {k: (len(v), sum(v.values())) for k, v in per_doc.items()}
    assert all(1 <= df <= cf for df, cf in got.values())


def test_word_forms_then_stems(spark, sf001, tokens):
    forms = an.DEFAULT_WORDFORMS
    got = {(r.id, r.field, r.pos): (r.term, r.mapped) for r in jobs.post_tokens_with_wordforms(spark, sf001).collect()}
    expected = {(r.id, r.field, r.pos): ((forms[r.term], True) if r.term in forms else (stem_word(r.term), False))
                for r in tokens}
    assert got == expected


def test_exceptions_before_tokenising(spark, sf001):
    docs = jobs.post_documents(spark, sf001).select(
        "id", F.lower("grouptitle").alias("g"), clean_text(F.lower("keywordtext")).alias("k")).collect()
    pattern = re.compile(r"(?<![0-9_a-zа-яё])(?:(wi +fi)|(e +mail)|(c\+\+))(?![0-9_a-zа-яё])", re.I)
    keywords = ["wifi", "email", "cplusplus"]

    def replace(text):
        if text is None:
            return None
        return pattern.sub(lambda m: keywords[m.lastindex - 1], text)

    expected = set()
    for d in docs:
        for field, text in (("grouptitle", d.g), ("keywordtext", d.k)):
            for pos, term in enumerate(_tokens_of(replace(text)), 1):
                expected.add((d.id, field, pos, term))
    got = {tuple(r) for r in jobs.tokenize_posts_with_exceptions(spark, sf001).collect()}
    assert got == expected


def test_exceptions_on_made_up_rows(spark):
    df = spark.createDataFrame([(1, "Wi Fi and WI-FI, e   mail; C++ rocks", "t")], "id bigint, keywordtext string, grouptitle string")
    got = an.tokenize(df, an.Analyzer(exceptions=an.DEFAULT_EXCEPTIONS)).where("field = 'keywordtext'")
    assert [r.term for r in got.orderBy("pos").collect()] == ["wifi", "and", "wifi", "email", "cplusplus", "rocks"]


def test_stopwords_keep_positions(spark):
    df = spark.createDataFrame([(1, "the router and the modem", None)], "id bigint, keywordtext string, grouptitle string")
    got = an.remove_stopwords(an.tokenize(df)).orderBy("pos").collect()
    assert [(r.pos, r.term) for r in got] == [(2, "router"), (5, "modem")]
    assert an.remove_stopwords(an.tokenize(df), []).count() == 5


@pytest.mark.parametrize("invert", [an.build_postings, an.index_postings])
def test_postings_are_grouped_within_their_document(spark, invert):
    docs = spark.createDataFrame(
        [(65, 1, 1, "Router the routers", "fixed the fix of the router"), (129, 1, 0, "", None), (193, 1, 1, None, "the [b]the[/b]")],
        "id bigint, contenttypeid int, visible int, grouptitle string, keywordtext string")
    words = an.Analyzer(stopwords=("the",), wordforms={"fixed": "fix"})
    joined = an.Analyzer(stopwords=spark.createDataFrame([("the",)], "term string"), wordforms={"fixed": "fix"})
    assert "Exchange" not in invert(docs, words)._jdf.queryExecution().executedPlan().toString()
    found = rows(invert(docs, words), "id", "field", "term", "tf", "positions")
    assert (65, "keywordtext", "fix", 2, [1, 3]) in found and (65, "grouptitle", "router", 2, [1, 3]) in found
    assert rows(invert(docs, words)) == rows(invert(docs, joined)) and len(found) == 4


def test_postings_come_in_the_order_an_index_stores(spark):
    docs = spark.createDataFrame([(129, "b a b", None), (65, None, "c я a"), (72, "a", "B"), (None, "", None)],
                                 "id bigint, grouptitle string, keywordtext string").coalesce(1)
    found = [(r.id, r.term, r.tf, r.positions) for r in an.build_postings(docs, an.Analyzer(stopwords=("c",))).collect()]
    assert found == [(65, "a", 1, [3]), (129, "a", 1, [2]), (129, "b", 2, [1, 3]), (65, "я", 1, [2]),
                     (72, "a", 1, [1]), (72, "b", 1, [1])]

"""Searches that rank texts holding the query's words side by side, in order, above all others.

A published index stores the positions of every term.  Where neighbouring query
words stand at neighbouring positions, position minus place in the query stays
the same, so a run is a row of consecutive query places with one such
difference.  Only positions of the query's words are read and shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadsieve.functions.text import normalize_query
from threadsieve.operators import filters as flt
from threadsieve.operators.analysis import PLAIN, Analyzer, index_tokens
from threadsieve.operators.ranking import group_key, site_limit, term_weights, top_k
from threadsieve.plans.search import IndexSnapshot

_RESULT = "rank bigint, id bigint, contenttypeid bigint, groupid bigint, run bigint, weight bigint"


def terms_in_order(spark, text: str | None, analyzer: Analyzer = PLAIN) -> list[tuple[int, str]]:
    """The index terms of a query with their places, repeats included; dropped stopwords leave gaps."""
    query = spark.createDataFrame([(0, text or "")], "id bigint, q string").select("id", normalize_query("q").alias("q"))
    plain = Analyzer(clean_fields=(), exceptions=analyzer.exceptions, stopwords=analyzer.stopwords, wordforms=analyzer.wordforms,
                     stem=analyzer.stem, fields=("q",))
    return sorted((r["pos"], r["term"]) for r in index_tokens(query, plain).collect())


def longest_runs(positions: DataFrame, terms: list[tuple[int, str]]) -> DataFrame:
    """(id, run) from (id, term, positions): how many neighbouring query words stand together at most."""
    places = positions.sparkSession.createDataFrame(terms, "place int, term string")
    aligned = (positions.join(F.broadcast(places), "term").select("id", "place", F.explode("positions").alias("pos"))
               .select("id", "place", (F.col("pos") - F.col("place")).alias("shift")))
    before = Window.partitionBy("id", "shift").orderBy("place")
    runs = aligned.withColumn("run", F.col("place") - F.row_number().over(before))
    return runs.groupBy("id", "shift", "run").count().groupBy("id").agg(F.max("count").alias("run"))


def search_word_runs(index: IndexSnapshot, text: str | None, types=None, limit: int | None = None) -> DataFrame:
    """(rank, id, contenttypeid, groupid, run, weight): the longest run first, then relevance, then the lower id.

    Each thread, blog or discussion keeps its hit with the longest run, then
    the highest weight.  A text without terms finds nothing.
    """
    spark = index.documents.sparkSession
    terms = terms_in_order(spark, text, index.analyzer)
    if not terms:
        return spark.createDataFrame([], _RESULT)
    body = F.col("contenttypeid").isin(flt.content_type_ids(types)) & (F.col("field") == "keywordtext")
    size = index.stats.where(body).agg(F.sum("docs").alias("n"), F.sum("total_length").alias("total")).first()
    n = int(size["n"] or 0)
    matches = index.postings.where(body & F.col("term").isin(sorted({t for _, t in terms})))
    weights = (term_weights(matches.select("id", "dl", "term", "tf"), n, float(size["total"] or 0) / max(n, 1))
               .groupBy("id").agg(F.sum("w").cast("bigint").alias("weight")))
    scored = weights.join(longest_runs(matches.select("id", "term", "positions"), terms), "id")
    docs = flt.filter_live(index.documents).select("id", F.col("contenttypeid").cast("bigint"), "groupid")
    best = (docs.join(scored, "id").withColumn("gkey", group_key()).groupBy("gkey")
            .agg(F.max(F.struct("run", "weight", (-F.col("id")).alias("nid"), "contenttypeid", "groupid")).alias("b"))
            .select("b.*", (-F.col("b.nid")).alias("id")))
    order = [F.col("run").desc(), F.col("weight").desc(), F.col("id").asc()]
    return top_k(best, order, site_limit(limit)).select("rank", "id", "contenttypeid", "groupid", "run", "weight")

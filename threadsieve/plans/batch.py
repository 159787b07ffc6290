"""Many searches in one job: a table of queries joined with a published index's postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadsieve.operators import filters as flt
from threadsieve.operators.analysis import query_terms_frame
from threadsieve.operators.ranking import group_key, site_limit, term_weights
from threadsieve.plans.search import IndexSnapshot

#: Parts into which a query's hits are dealt for a first cut at the limit.
PARTS = 32


def limit_per_key(rows: DataFrame, key: str, order: list, limit: int, spread_by: str) -> DataFrame:
    """The first ``limit`` rows of each key with their rank.

    Rows are cut at the limit in parts first, so a key that holds most of the
    rows brings at most ``PARTS`` times the limit into one task.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(PARTS))
    parts = rows.withColumn("_part", part).withColumn("_r", F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order)))
    kept = parts.where(F.col("_r") <= limit).drop("_part", "_r")
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= limit)


def search_batch(index: IndexSnapshot, queries: DataFrame, types=None, limit: int | None = None) -> DataFrame:
    """Answer every row of ``queries`` (queryid, text) as a search of its own with default criteria.

    Returns (queryid, rank, id, contenttypeid, groupid, weight).  A term's
    weight in a document does not depend on who asks, so it is computed once per
    term and document; queries with the same terms are answered once.  Texts
    that are null, blank or without terms have no rows.
    """
    spark = queries.sparkSession
    terms = query_terms_frame(spark, queries.select("queryid", F.col("text").alias("q")), index.analyzer, key_cols=("queryid",))
    sets = terms.groupBy("queryid").agg(F.array_join(F.array_sort(F.collect_set("term")), " ").alias("qkey"))
    qterms = sets.select("qkey").distinct().select("qkey", F.explode(F.split("qkey", " ")).alias("term"))

    searched = F.col("contenttypeid").isin(flt.content_type_ids(types))
    body = searched & (F.col("field") == "keywordtext")
    size = index.stats.where(body).agg(F.sum("docs").alias("n"), F.sum("total_length").alias("total")).first()
    n = int(size["n"] or 0)
    matches = index.postings.where(body).join(qterms.select("term").distinct(), "term", "left_semi").select("id", "dl", "term", "tf")
    weights = term_weights(matches, n, float(size["total"] or 0) / max(n, 1)).select("term", "id", "w")
    scores = qterms.join(weights, "term").groupBy("qkey", "id").agg(F.sum("w").cast("bigint").alias("weight"))

    groups = flt.filter_live(index.documents).where(searched).select("id", F.col("contenttypeid").cast("bigint"), "groupid")
    best = (scores.join(groups, "id").withColumn("gkey", group_key()).groupBy("qkey", "gkey")
            .agg(F.max(F.struct("weight", (-F.col("id")).alias("nid"), "contenttypeid", "groupid")).alias("b"))
            .select("qkey", "gkey", "b.weight", (-F.col("b.nid")).alias("id"), "b.contenttypeid", "b.groupid"))
    order = [F.col("weight").desc(), F.col("id").asc()]
    ranked = limit_per_key(best, "qkey", order, site_limit(limit), "gkey")
    return sets.join(ranked, "qkey").select(F.col("queryid").cast("bigint"), "rank", "id", "contenttypeid", "groupid", "weight")

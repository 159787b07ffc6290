"""Results do not depend on how many shuffle partitions there are or in which order rows arrive."""

from pyspark.sql import functions as F

from threadsieve import jobs
from threadsieve.operators import analysis as an
from threadsieve.operators.documents import docs_post
from threadsieve.sources.tables import ForumTables


def _with_partitions(spark, n, build):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return build()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_ranking_ignores_partition_counts(spark, tiny):
    def ranked():
        return [tuple(r) for r in jobs.top_threads(spark, tiny, text="router firmware", k=50).orderBy("rank").collect()]

    assert _with_partitions(spark, 3, ranked) == _with_partitions(spark, 23, ranked)


def test_tokens_ignore_row_order(spark, tiny):
    t = ForumTables(spark, tiny)
    docs = docs_post(t.post, t.thread, t.tagcontent)
    shuffled = docs.repartition(5, F.rand(seed=7))
    a = sorted(tuple(r) for r in an.tokenize(docs).collect())
    b = sorted(tuple(r) for r in an.tokenize(shuffled).collect())
    assert a == b
    pa = sorted((r.id, r.field, r.term, r.tf, tuple(r.positions)) for r in an.build_postings(docs).collect())
    pb = sorted((r.id, r.field, r.term, r.tf, tuple(r.positions)) for r in an.build_postings(shuffled).collect())
    assert pa == pb

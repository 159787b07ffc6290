"""Searching a published index returns exactly what searching the tables returns."""

import pytest

from threadsieve.operators.documents import searchable_sources
from threadsieve.plans import index as ix
from threadsieve.plans.search import Criteria, Filter, open_index, search
from threadsieve.sources import publish as pub
from threadsieve.sources.tables import ForumTables

CRITERIA = [
    Criteria(text="router firmware"),
    Criteria(text="license thing nicht", types=("Thread",), group=False),
    Criteria(text="router wifi", title_only=True),
    Criteria(text="router", visible_only=True, sort="dateline", direction="asc"),
    Criteria(text="firmware", tagid=7, types=("Thread", "BlogEntry")),
    Criteria(text="router", filters=(Filter("dateline", "range", lo=1609459200),), sort="title", limit=20),
    Criteria(text="   "),
    Criteria(text="¿¡"),
]


@pytest.fixture(scope="module")
def built(spark, sf001, tmp_path_factory):
    tables = ForumTables(spark, sf001)
    root = str(tmp_path_factory.mktemp("index"))
    ix.rebuild_main(tables, root)
    return searchable_sources(tables), open_index(spark, root)


@pytest.mark.parametrize("criteria", CRITERIA, ids=[str(i) for i in range(len(CRITERIA))])
def test_index_search_equals_table_search(built, criteria):
    docs, index = built
    cols = ["rank", "id", "contenttypeid", "groupid", "weight"]
    from_tables = [tuple(r) for r in search(docs, criteria).select(*cols).orderBy("rank").collect()]
    from_index = [tuple(r) for r in search(None, criteria, index=index).select(*cols).orderBy("rank").collect()]
    assert from_index == from_tables


def test_live_index_equals_main_when_the_delta_repeats_it(spark, sf001, tmp_path):
    """A delta rebuilt from unchanged tables replaces documents by equal ones: searches must not move."""
    from threadsieve.plans.search import open_live_index

    tables = ForumTables(spark, sf001)
    root = str(tmp_path / "index")
    _, per_type = ix.rebuild_main(tables, root)
    cutoff = per_type.first().cutoff
    late = spark.read.parquet(sf001 + "/changelog.parquet").selectExpr(
        f"seq + {cutoff} as seq", "contenttypeid", "primaryid", "op")
    ix.refresh_delta(tables, late, root, cutoff=cutoff)
    main, live = open_index(spark, root), open_live_index(spark, root)
    assert live is not main and pub.read_active(spark, root, "delta").count() > 0
    assert live.documents.count() == main.documents.count()
    assert sorted(tuple(r) for r in live.stats.collect()) == sorted(tuple(r) for r in main.stats.collect())
    cols = ["rank", "id", "contenttypeid", "groupid", "weight"]
    for criteria in CRITERIA[:4]:
        a = [tuple(r) for r in search(None, criteria, index=main).select(*cols).orderBy("rank").collect()]
        b = [tuple(r) for r in search(None, criteria, index=live).select(*cols).orderBy("rank").collect()]
        assert a == b


def test_live_index_serves_edited_text(spark, sf001, tmp_path):
    """An edit published as a delta replaces the old text in searches; the kill list hides a post."""
    from pyspark.sql import functions as F

    from threadsieve.operators.analysis import Analyzer, field_statistics, index_postings
    from threadsieve.plans.search import open_live_index

    tables = ForumTables(spark, sf001)
    root = str(tmp_path / "index")
    _, per_type = ix.rebuild_main(tables, root)
    cutoff = per_type.first().cutoff
    main = open_index(spark, root)
    hits = search(None, Criteria(text="router", group=False), index=main).orderBy("rank").collect()
    edited, killed = hits[0].id, hits[1].id
    # Made-up edit for the test: the first hit's body becomes an invented word.
    changed = main.documents.where(F.col("id") == edited).withColumn("keywordtext", F.lit("qwzxv qwzxv"))
    kill = spark.createDataFrame([(edited,), (killed,)], "id bigint")
    analyzer = Analyzer(clean_fields=())
    pub.publish_index(changed, None, root, "delta", version="edit", kill=kill, info={"cutoff": cutoff},
                      derive=lambda w: (index_postings(w, analyzer), {"stats": field_statistics(w, analyzer)}))
    live = open_live_index(spark, root)
    found = search(None, Criteria(text="qwzxv", group=False), index=live).collect()
    assert [r.id for r in found] == [edited]
    after = {r.id for r in search(None, Criteria(text="router", group=False), index=live).collect()}
    assert edited not in after and killed not in after
    assert len(after) == len(hits) - 2

"""Ranked search over the document table: match, filter, collapse, sort, limit.

A search is one DataFrame plan.  Only postings of the query's terms are built;
corpus statistics (N, average length) are one small aggregate; the collapse is
a partial aggregate on the group key; the final top-k keeps at most ``limit``
rows per task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsieve import constants as C
from threadsieve.operators import filters as flt
from threadsieve.operators.analysis import PLAIN, Analyzer, query_terms
from threadsieve.operators.matching import is_blank
from threadsieve.operators.ranking import (SORT_COLUMNS, collapse_groups, global_rank, group_key, relevance,
                                           site_limit, sort_order, term_weights, top_k)


@dataclass(frozen=True)
class Filter:
    """One named filter: ``op`` is 'eq', 'ne' or 'range'."""

    name: str
    op: str = "eq"
    values: tuple = ()
    lo: int | None = None
    hi: int | None = None


@dataclass(frozen=True)
class Criteria:
    """What a search asks for.

    ``types`` are class names (None: all searchable types); ``group`` keeps one
    hit per thread, blog or discussion; ``sort`` is a sort name; ``limit`` is
    the site's cap (non-positive means the default cap); ``title_only`` matches
    titles of first posts; ``tagid`` requires a tag; ``visible_only`` hides
    hidden posts.
    """

    text: str | None = None
    types: tuple | None = None
    title_only: bool = False
    tagid: int | None = None
    filters: tuple = ()
    group: bool = True
    sort: str = "relevance"
    direction: str = "desc"
    limit: int | None = None
    visible_only: bool = False


@dataclass(frozen=True)
class IndexSnapshot:
    """One published index version: documents, postings and field statistics.

    Postings are stored per content type and sorted by term, and each row carries
    its document's field length and visibility, so a search reads only the
    postings of its terms and the statistics rows of its types.  ``analyzer`` is
    the one that made the postings, so that queries are analysed alike.
    """

    documents: DataFrame
    postings: DataFrame
    stats: DataFrame
    analyzer: Analyzer = PLAIN


def open_index(spark, root: str, kind: str = "main") -> IndexSnapshot:
    """The active version of a published index under ``root``."""
    from threadsieve.sources import publish as pub
    from threadsieve.sources.dictionaries import dictionary_analyzer

    version = pub.active_version(spark, root, kind)
    if version is None:
        raise RuntimeError(f"no active {kind} index under {root}")
    lists = "dictionaries" in pub.commit_info(spark, root, kind, version)["schemas"]
    return IndexSnapshot(*(pub.read_version(spark, root, kind, version, part) for part in ("documents", "postings", "stats")),
                         analyzer=dictionary_analyzer(pub.read_version(spark, root, kind, version, "dictionaries")) if lists else PLAIN)


def replace_documents(main: IndexSnapshot, changed: IndexSnapshot, hidden: DataFrame) -> IndexSnapshot:
    """``main`` without the ids of ``hidden``, plus everything in ``changed``.

    The statistics are main's, less the dropped documents (re-analysed; there
    are only as many as changed since the build), plus the changed ones'.
    """
    from threadsieve.operators.analysis import field_statistics

    documents = (main.documents.join(hidden, "id", "left_anti")
                 .unionByName(changed.documents, allowMissingColumns=True))
    postings = main.postings.join(hidden, "id", "left_anti").unionByName(changed.postings)
    dropped = field_statistics(main.documents.join(hidden, "id", "left_semi"), Analyzer(clean_fields=()))
    keys = ["contenttypeid", "visible", "field"]
    signed = (main.stats.select(*keys, "docs", "total_length")
              .unionByName(changed.stats.select(*keys, "docs", "total_length"))
              .unionByName(dropped.select(*keys, (-F.col("docs")).alias("docs"),
                                          (-F.col("total_length")).alias("total_length"))))
    stats = signed.groupBy(*keys).agg(F.sum("docs").alias("docs"), F.sum("total_length").alias("total_length"))
    return IndexSnapshot(documents, postings, stats, main.analyzer)


def open_live_index(spark, root: str) -> IndexSnapshot:
    """Main minus the kill list plus the delta, as one searchable snapshot.

    A delta built against another main build (another cutoff) is ignored.
    """
    from threadsieve.sources import publish as pub

    main = open_index(spark, root, "main")
    delta_version = pub.active_version(spark, root, "delta")
    main_version = pub.active_version(spark, root, "main")
    if delta_version is None or (pub.commit_info(spark, root, "delta", delta_version).get("cutoff")
                                 != pub.commit_info(spark, root, "main", main_version).get("cutoff")):
        return main
    delta = IndexSnapshot(*(pub.read_version(spark, root, "delta", delta_version, part)
                            for part in ("documents", "postings", "stats")))
    kill = pub.read_version(spark, root, "delta", delta_version, "killlist")
    return replace_documents(main, delta, kill.select("id").unionByName(delta.documents.select("id")).distinct())


def _index_hits(index: IndexSnapshot, terms, field: str, types, visible_only: bool) -> DataFrame:
    """(id, weight) from stored postings: BM25 with N and mean length from the stored statistics."""
    keep = F.col("contenttypeid").isin(types) & (F.col("field") == field)
    if visible_only:
        keep = keep & (F.col("visible") == 1)
    row = index.stats.where(keep).agg(F.sum("docs").alias("n"), F.sum("total_length").alias("total")).first()
    n = int(row["n"] or 0)
    if n == 0:
        return index.postings.select("id", F.lit(0).cast("bigint").alias("weight")).where(F.lit(False))
    matches = index.postings.where(keep & F.col("term").isin(list(terms))).select("id", "dl", "term", "tf")
    weights = term_weights(matches, n, float(row["total"] or 0) / n)
    return weights.groupBy("id").agg(F.sum("w").cast("bigint").alias("weight"))


def _scored(docs: DataFrame, criteria: Criteria, analyzer: Analyzer, index: IndexSnapshot | None = None) -> DataFrame:
    """Documents kept by the text and tag criteria, with their weight (0 without keywords)."""
    spark = docs.sparkSession
    field = "grouptitle" if criteria.title_only else "keywordtext"
    base = docs.where(F.col("isfirst") == F.lit(True)) if criteria.title_only else docs
    if criteria.tagid is not None:
        if criteria.tagid <= 0:
            raise ValueError("a tag id must be positive")
        base = base.where(F.coalesce(F.array_contains("taglist", F.lit(criteria.tagid).cast("bigint")), F.lit(False)))
    if is_blank(criteria.text):
        return base.withColumn("weight", F.lit(0).cast("bigint"))
    terms = query_terms(spark, criteria.text, analyzer)
    if not terms:
        return base.where(F.lit(False)).withColumn("weight", F.lit(0).cast("bigint"))
    if index is not None:
        hits = _index_hits(index, terms, field, flt.content_type_ids(criteria.types), criteria.visible_only)
        return base.join(hits, "id")
    # Statistics come from every document of the searched types, before other filters.
    hits = relevance(docs, terms, field, analyzer)
    return base.join(hits, "id")


def search(docs: DataFrame | None, criteria: Criteria = Criteria(), analyzer: Analyzer = PLAIN,
           forum: DataFrame | None = None, index: IndexSnapshot | None = None) -> DataFrame:
    """(rank, id, contenttypeid, groupid, weight, ...) of the best hits, in rank order.

    ``docs`` is the live document table, analysed at query time; or pass a
    published ``index`` (``open_index``) to score from its stored postings, which
    reads only the postings of the query's terms.  With ``forum`` given and no
    forum filter chosen, forums without the index-posts option are left out.
    """
    if index is not None:
        docs = index.documents
        analyzer = index.analyzer if analyzer is PLAIN else analyzer
    d = flt.filter_live(docs, criteria.visible_only)
    d = flt.filter_content_types(d, criteria.types)
    scored = _scored(d, criteria, analyzer, index)
    for f in criteria.filters:
        scored = flt.apply_filter(scored, f.name, f.op, f.values, f.lo, f.hi)
    if forum is not None and not any(f.name == "forumid" for f in criteria.filters):
        scored = flt.exclude_unsearchable(scored, forum)
    order = sort_order(criteria.sort, criteria.direction)
    sort_cols = sorted({c for c in ("usernamesort", "grouptitlesort", "groupusernamesort", "dateline",
                                    "groupdateline", "userid", "groupparentid", "replycount", "views",
                                    "groupstart") if c in scored.columns})
    carry = ["contenttypeid", "groupid", "primaryid"] + sort_cols
    if criteria.group:
        keyed = scored.withColumn("gkey", group_key())
        hits = collapse_groups(keyed.select("gkey", "id", "weight", *carry), carry=carry)
    else:
        hits = scored.select("id", "weight", *carry)
    limited = top_k(hits, order, site_limit(criteria.limit))
    return limited.select("rank", "id", F.col("contenttypeid").cast("bigint"), F.col("groupid").cast("bigint"),
                          "weight", "primaryid")


def quick_search(docs: DataFrame, text: str, analyzer: Analyzer = PLAIN, limit: int | None = None) -> DataFrame:
    """Relevance-ordered, ungrouped hits for the typed words."""
    c = Criteria(text=text, group=False, sort="relevance", direction="desc", limit=limit)
    return search(docs, c, analyzer)


def user_content(docs: DataFrame, userid: int, threads_only: bool = False, limit: int | None = None) -> DataFrame:
    """A member's posts, or the threads they started, newest first, capped at the default result limit."""
    d = flt.filter_live(docs)
    if threads_only:
        d = d.where((F.col("groupuserid") == userid) & (F.col("isfirst") == F.lit(True)))
    else:
        d = d.where(F.col("userid") == userid)
    order = [F.col("dateline").desc_nulls_last(), F.col("id").asc()]
    return top_k(d.select("id", "groupid", "dateline"), order, site_limit(limit)).select("rank", "id", "groupid")


def sorted_hits(hits: DataFrame, sort: str = "title", direction: str = "asc") -> DataFrame:
    """Rank every hit by one named sort key; no limit, ranked range-partitioned across tasks."""
    key = SORT_COLUMNS.get(sort)
    narrow = hits.select("id", key) if key in hits.columns else hits
    return global_rank(narrow, sort_order(sort, direction))


def keyword_stats(docs: DataFrame, text: str, field: str = "keywordtext", analyzer: Analyzer = PLAIN) -> DataFrame:
    """Documents and hits per query term (terms no document holds included) and the total matches.

    One rollup over the matched postings gives each term's counts and, in its
    grand-total row, the number of distinct documents holding any term; the
    result has one row per query term plus one, so it is read back whole.
    """
    from threadsieve.operators.ranking import query_postings

    spark = docs.sparkSession
    terms = [] if text is None else query_terms(spark, text, analyzer)
    if not terms:
        return spark.createDataFrame([], "term string, docs bigint, hits bigint, total bigint")
    m = query_postings(docs, terms, field, analyzer)
    rolled = m.rollup("term").agg(F.count_distinct("id").alias("docs"), F.sum("tf").alias("hits"),
                                  F.grouping("term").alias("g")).collect()
    total = next((int(r["docs"]) for r in rolled if r["g"] == 1), 0)
    per_term = {r["term"]: (int(r["docs"]), int(r["hits"])) for r in rolled if r["g"] == 0}
    return spark.createDataFrame([(t, *per_term.get(t, (0, 0)), total) for t in terms],
                                 "term string, docs bigint, hits bigint, total bigint")

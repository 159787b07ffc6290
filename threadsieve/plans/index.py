"""Index builds: the nightly main build, the delta refresh and the live view.

The main build fixes a cutoff (the largest change-log seq when it starts),
rebuilds every source from current rows, writes documents and postings as a
new version and stores per-type high-water marks with the cutoff.  Changes
logged after the cutoff stay pending.  A refresh rebuilds the pending keys
into a delta and a kill list that hides their old versions in main; the live
view is main minus the kill list plus the delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsieve import constants as C
from threadsieve.functions.cleaning import DEFAULT_RULES
from threadsieve.functions.keys import pack_key
from threadsieve.operators import changes as ch
from threadsieve.operators.analysis import PLAIN, Analyzer, field_statistics, index_postings
from threadsieve.operators.documents import (
    article_documents,
    docs_blog_comment,
    docs_blog_entry,
    docs_forum,
    docs_group_message,
    docs_post,
    docs_social_group,
    docs_visitor_message,
    searchable_sources,
    union_sources,
)
from threadsieve.plans.similar import title_weights
from threadsieve.session import checkpointed
from threadsieve.sources import publish as pub

DELTA_COLUMNS = ["id", "primaryid", "groupid", "keywordtext", "grouptitle", "visible"]


def delta_documents(tables, log: DataFrame, cutoff: int = 0) -> DataFrame:
    """Post documents of every pending key, rebuilt from current rows; vanished posts yield nothing.

    The pending keys are semi-joined to the post table first, so only the
    changed posts are joined to their threads.
    """
    pending = ch.pending_post_keys(log, tables.thread, tables.post, cutoff)
    keys = pending.select(F.col("primaryid").alias("postid"))
    changed = tables.post.join(keys, "postid", "left_semi")
    return docs_post(changed, tables.thread, tables.tagcontent)


def changed_documents(tables, pending: DataFrame, articles: DataFrame | None = None) -> DataFrame:
    """Documents of the pending keys of every type, rebuilt from current rows.

    Each source is semi-joined to its own type's ids, which the optimizer moves
    down to the source table, so unchanged rows are not joined or cleaned.
    """
    def of(docs: DataFrame, content_type: int, key: str = "primaryid") -> DataFrame:
        ids = pending.where(F.col("contenttypeid") == content_type).select(F.col("primaryid").alias(key))
        return docs.join(ids, key, "left_semi")

    changed_articles = [] if articles is None else [of(articles, C.ARTICLE)]
    return union_sources(
        docs_post(of(tables.post, C.POST, "postid"), tables.thread, tables.tagcontent),
        of(docs_blog_entry(tables.blog_text, tables.blog, tables.tagcontent), C.BLOG_ENTRY),
        of(docs_blog_comment(tables.blog_text, tables.blog, tables.tagcontent), C.BLOG_COMMENT),
        of(docs_group_message(tables.groupmessage, tables.discussion), C.GROUP_MESSAGE),
        of(docs_social_group(tables.socialgroup, tables.forumuser), C.SOCIAL_GROUP),
        of(docs_visitor_message(tables.visitormessage), C.VISITOR_MESSAGE),
        *changed_articles,
    )


def post_marks(tables) -> DataFrame:
    """High-water mark of the post index, from current documents."""
    return ch.high_water_mark(docs_post(tables.post, tables.thread, tables.tagcontent)
                              .select("contenttypeid", "primaryid"))


def active_main_state(spark, root: str) -> tuple[int, DataFrame] | None:
    """The active main version's cutoff and high-water marks; None before the first build.

    Marks must come from the build, not from current rows: a document deleted
    since is still in the index, perhaps above every current id.
    """
    version = pub.active_version(spark, root, "main")
    if version is None:
        return None
    marks = spark.read.parquet(pub.version_path(root, "main", version) + "/marks")
    return int(pub.commit_info(spark, root, "main", version)["cutoff"]), marks.select("contenttypeid", "maxprimaryid")


def post_kill_list(tables, log: DataFrame, cutoff: int = 0, marks: DataFrame | None = None) -> DataFrame:
    """Packed ids of pending post keys at or below the main build's mark."""
    pending = ch.pending_post_keys(log, tables.thread, tables.post, cutoff)
    marks = post_marks(tables) if marks is None else marks
    return ch.kill_list(pending, marks.where(F.col("contenttypeid") == C.POST))


def live_view(main: DataFrame, kill: DataFrame, delta: DataFrame) -> DataFrame:
    """Main minus killed and superseded ids, plus every delta row, flagged by ``from_delta``."""
    delta_ids = delta.select("id")
    kept = main.join(kill.select("id"), "id", "left_anti").join(delta_ids, "id", "left_anti")
    cols = [c for c in main.columns if c in delta.columns]
    return (kept.select(*cols).withColumn("from_delta", F.lit(False))
            .unionByName(delta.select(*cols).withColumn("from_delta", F.lit(True))))


def refresh_rows(delta: DataFrame, kill: DataFrame) -> DataFrame:
    """(id, in_delta, killed) for every id in the delta or the kill list."""
    a = delta.select("id", F.lit(True).alias("in_delta"), F.lit(False).alias("killed"))
    b = kill.select("id", F.lit(False).alias("in_delta"), F.lit(True).alias("killed"))
    return a.unionByName(b).groupBy("id").agg(F.max("in_delta").alias("in_delta"), F.max("killed").alias("killed"))


def main_documents(tables, rules=DEFAULT_RULES, articles: DataFrame | None = None) -> DataFrame:
    """Every source (forums included) in one frame, bodies cleaned once."""
    docs = searchable_sources(tables, articles).unionByName(docs_forum(tables.forum), allowMissingColumns=True)
    return docs.withColumn("keywordtext", rules.apply(F.col("keywordtext")))


def _analysed(written: DataFrame, analyzer: Analyzer):
    """Postings and field statistics of documents already written (and cleaned)."""
    return index_postings(written, analyzer), {"stats": field_statistics(written, analyzer)}


#: Tables that a main version stores besides documents and postings, for lookups that need no document texts.
LOOKUPS = ("titles", "members")


def write_lookups(spark, root: str, version: str) -> None:
    """Store a committed main version's title weights, sorted by term, and its groups' members, sorted by group."""
    documents, postings, stats = (pub.read_version(spark, root, "main", version, part) for part in ("documents", "postings", "stats"))
    grouped = [t for types in ch.GROUP_DOCUMENTS.values() for t in types]
    members = (documents.where(F.col("contenttypeid").isin(grouped))
               .select(F.col("contenttypeid").cast("bigint"), "groupid", "id", "isfirst"))
    for name, order, make in (("titles", ["term", "id"], lambda: title_weights(documents, postings, stats)),
                              ("members", ["contenttypeid", "groupid", "id"], lambda: members)):
        path = f"{pub.version_path(root, 'main', version)}/{name}"
        if not pub.has_output(spark, path, "parquet"):
            make().repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def read_lookup(spark, root: str, name: str) -> DataFrame:
    """One of the active main version's ``LOOKUPS``."""
    return spark.read.parquet(f"{pub.version_path(root, 'main', pub.active_version(spark, root, 'main'))}/{name}")


def rebuild_main(tables, root: str, analyzer: Analyzer = PLAIN, activate: bool = True,
                 articles: DataFrame | None = None) -> tuple[str, DataFrame]:
    """Nightly build of every source into a new main version; returns (version, per-type rows).

    Rows are (contenttypeid, documents, maxprimaryid, cutoff), read back from
    the committed version.
    """
    spark = tables.spark
    row = tables.changelog.agg(F.max("seq").alias("cutoff")).first()
    cutoff = int(row["cutoff"]) if row["cutoff"] is not None else 0
    docs = main_documents(tables, analyzer.rules, articles)
    # Bodies are already cleaned, so the analyser must not clean them again.
    post_analyzer = Analyzer(rules=analyzer.rules, clean_fields=(), exceptions=analyzer.exceptions,
                             stopwords=analyzer.stopwords, wordforms=analyzer.wordforms, stem=analyzer.stem)
    version = pub.publish_index(docs, None, root, "main", activate=False, info={"cutoff": cutoff},
                                derive=lambda written: _analysed(written, post_analyzer))
    written = pub.read_version(spark, root, "main", version)
    marks = ch.high_water_mark(written.select("contenttypeid", "primaryid"))
    marks_path = pub.version_path(root, "main", version) + "/marks"
    if not pub.has_output(spark, marks_path, "parquet"):
        marks.withColumn("cutoff", F.lit(cutoff).cast("bigint")).write.mode("overwrite").parquet(marks_path)
    write_lookups(spark, root, version)
    if activate:
        pub.activate_version(spark, root, "main", version)
    stats = written.groupBy("contenttypeid").agg(F.count(F.lit(1)).cast("bigint").alias("documents"))
    stored = spark.read.parquet(marks_path)
    return version, stats.join(stored, "contenttypeid").select(
        F.col("contenttypeid").cast("bigint"), "documents", "maxprimaryid", "cutoff")


def refresh_delta(tables, log: DataFrame, root: str, cutoff: int = 0, marks: DataFrame | None = None,
                  version: str | None = None, analyzer: Analyzer = PLAIN, every_type: bool = False,
                  articles: DataFrame | None = None) -> tuple[str, DataFrame]:
    """Rebuild pending post keys into a delta version with its kill list; returns (version, rows).

    With ``every_type`` blogs, groups, visitor messages and merged threads are
    refreshed too, as a live site needs; articles only if their current
    documents are given, else they stay as built.
    The version name ties the delta to its main's cutoff and to the log it
    covers, so replaying the same refresh writes nothing new.
    """
    spark = tables.spark
    if every_type:
        pending = ch.pending_keys(log, tables, cutoff)
        pending = checkpointed(pending.where(F.col("contenttypeid") != C.ARTICLE) if articles is None else pending)
        delta = changed_documents(tables, pending, articles)
        kill = ch.kill_list(pending, ch.high_water_mark(searchable_sources(tables)) if marks is None else marks)
    else:
        delta = delta_documents(tables, log, cutoff)
        kill = post_kill_list(tables, log, cutoff, marks)
    delta = delta.withColumn("keywordtext", analyzer.rules.apply(F.col("keywordtext")))
    if version is None:
        top = log.agg(F.max("seq").alias("s"), F.count(F.lit(1)).alias("n")).first()
        version = f"c{cutoff:020d}-s{int(top['s'] or 0):020d}-n{int(top['n']):012d}" + ("-every-type" if every_type else "")
    post_analyzer = Analyzer(rules=analyzer.rules, clean_fields=(), exceptions=analyzer.exceptions,
                             stopwords=analyzer.stopwords, wordforms=analyzer.wordforms, stem=analyzer.stem)
    pub.publish_index(delta, None, root, "delta", version=version, kill=kill, info={"cutoff": cutoff},
                      activate=True, derive=lambda written: _analysed(written, post_analyzer))
    written = pub.read_version(spark, root, "delta", version)
    written_kill = pub.read_version(spark, root, "delta", version, "killlist")
    return version, refresh_rows(written, written_kill)


CHANGE_COLUMNS = ["id", "contenttypeid", "version", "in_delta", "killed", "groupid", "grouptitle", "keywordtext"]


def current_marks(tables) -> DataFrame:
    """Each searchable type's largest primary id among its current documents, articles included."""
    return ch.high_water_mark(searchable_sources(tables, article_documents(tables)).select("contenttypeid", "primaryid"))


def publish_changes(tables, log: DataFrame, root: str, kind: str, version: str, cutoff: int = 0, marks: DataFrame | None = None,
                    analyzer: Analyzer = PLAIN) -> None:
    """Publish the documents, postings and kill list of everything that ``log`` touches after ``cutoff``, of every type.

    The part ``changes`` lists every touched id with its newest event as
    ``version`` and whether its old version is hidden, so that readers also
    learn of documents that are gone.  Documents keep their text as written;
    the postings are made from the cleaned text.  The version is tied to its
    main build by the cutoff, and publishing it again writes nothing new.
    """
    if pub.is_committed(tables.spark, root, kind, version):
        return
    dirty = checkpointed(ch.dirty_keys(log, tables, cutoff))
    marks = current_marks(tables) if marks is None else marks
    changes = dirty.join(marks, "contenttypeid", "left").select(
        pack_key("primaryid", F.col("contenttypeid")).alias("id"), "version",
        F.coalesce(F.col("primaryid") <= F.col("maxprimaryid"), F.lit(False)).alias("killed"))
    pub.publish_index(changed_documents(tables, dirty, article_documents(tables)), None, root, kind, version=version,
                      kill=changes.where("killed").select("id"), info={"cutoff": cutoff}, parts={"changes": changes},
                      derive=lambda written: (index_postings(written, analyzer), {"stats": field_statistics(written, analyzer)}))


def changed_rows(docs: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    """One row per changed id that a current document replaces or whose old version is hidden, with that document."""
    current = docs.select("id", *keys, "groupid", "grouptitle", "keywordtext", F.lit(True).alias("found"))
    rows = changes.join(current, ["id", *keys], "left").withColumn("in_delta", F.coalesce("found", F.lit(False)))
    typed = rows.withColumn("contenttypeid", F.pmod("id", F.lit(64)).cast("bigint"))
    return typed.where(F.col("in_delta") | F.col("killed")).select(*CHANGE_COLUMNS)


def refresh_all_types(tables, log: DataFrame, root: str, cutoff: int = 0, marks: DataFrame | None = None) -> DataFrame:
    """Refresh the delta of every searchable type, articles and both threads of a merge included; returns its rows."""
    top = log.agg(F.max("seq").alias("s"), F.count(F.lit(1)).alias("n")).first()
    version = f"c{cutoff:020d}-s{int(top['s'] or 0):020d}-n{int(top['n']):012d}-all"
    publish_changes(tables, log, root, "delta", version, cutoff, marks)
    return changed_rows(*(pub.read_version(tables.spark, root, "delta", version, part) for part in ("documents", "changes")))

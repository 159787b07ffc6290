"""Named jobs over a forum data set folder: each takes (spark, folder) and returns a DataFrame.

``folder`` holds one Parquet dataset per source table (post, thread, forum,
forumuser, tagcontent, blog, blog_text, socialgroup, discussion, groupmessage,
visitormessage, changelog, reindexlog, cmsarticle, cmsnode, dictionary).  Parameters default to the values a site would
use; the underlying operators take them explicitly.  Jobs that write (index
builds, refreshes, streams, feeds) put their output under the session's index
folder (``spark.threadsieve.indexDir``, else a folder inside
``spark.checkpoint.dir``), in a subfolder per input data set.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsieve import constants as C
from threadsieve.functions import cleaning as cl
from threadsieve.functions.crc import prefix_crc
from threadsieve.functions.keys import pack_key, unpack_id, unpack_type
from threadsieve.functions.text import normalize_query
from threadsieve.operators import analysis as an
from threadsieve.operators import changes as ch
from threadsieve.operators import documents as dc
from threadsieve.operators import filters as flt
from threadsieve.operators import matching as mt
from threadsieve.operators import ranking as rk
from threadsieve.plans import index as ix
from threadsieve.plans import search as se
from threadsieve.plans import similar as sim
from threadsieve.plans.audit import unsearchable_items
from threadsieve.plans.batch import search_batch
from threadsieve.plans.report import build_report
from threadsieve.plans.word_runs import search_word_runs
from threadsieve.session import index_root
from threadsieve.sources import feed as fd
from threadsieve.sources import publish as pub
from threadsieve.sources.dictionaries import dictionary_analyzer, site_dictionaries
from threadsieve.sources.ranged_scan import ranged_scan
from threadsieve.sources.tables import ForumTables

TOKEN_COLUMNS = ["id", "field", "pos", "term"]


def _tables(spark: SparkSession, folder: str) -> ForumTables:
    return ForumTables(spark, folder)


def output_root(spark: SparkSession, folder: str) -> str:
    """The index folder for one input data set."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{index_root(spark)}/{tag}"


def _log_files(folder: str, name: str) -> str:
    """A log table as a stream reads it: as a pattern it may stand for one file or for a folder of files."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def _posts(spark, folder) -> DataFrame:
    t = _tables(spark, folder)
    return dc.docs_post(t.post, t.thread, t.tagcontent)


def _lower_bodies(spark, folder) -> DataFrame:
    post = dc.distinct_by(_tables(spark, folder).post, "postid")
    return post.select("postid", F.lower("pagetext").alias("text"))


# Cleaning and scalar rules ---------------------------------------------------

def posts_without_literals(spark, folder):
    """Post bodies with literal smilies and hyphens deleted."""
    return _lower_bodies(spark, folder).select("postid", cl.strip_literals("text").alias("cleaned"))


def posts_without_quotes(spark, folder):
    """Post bodies with quote blocks deleted."""
    return _lower_bodies(spark, folder).select("postid", cl.strip_quotes("text").alias("cleaned"))


def posts_without_markup(spark, folder):
    """Post bodies with known markup tags deleted, inner text kept."""
    return _lower_bodies(spark, folder).select("postid", cl.strip_bbcode("text").alias("cleaned"))


def posts_without_smilies(spark, folder):
    """Post bodies with smiley codes deleted."""
    return _lower_bodies(spark, folder).select("postid", cl.strip_smilies("text").alias("cleaned"))


def cleaned_posts(spark, folder):
    """Post bodies after the full clean-up rule set."""
    return _lower_bodies(spark, folder).select("postid", cl.clean_text("text").alias("cleaned"))


def posts_valid_utf8(spark, folder):
    """Post bodies with invalid UTF-8 repaired."""
    post = dc.distinct_by(_tables(spark, folder).post, "postid")
    return post.select("postid", cl.repair_utf8("pagetext").alias("pagetext_valid"))


def post_keys(spark, folder):
    """Packed document and thread keys of every post, and their unpacked parts."""
    post = dc.distinct_by(_tables(spark, folder).post, "postid")
    d = post.select("postid", pack_key("postid", C.POST).alias("docid"), pack_key("threadid", C.POST).alias("threadkey"))
    return d.select("postid", "docid", "threadkey", unpack_id("docid").alias("unpacked_id"),
                    unpack_type("docid").alias("unpacked_type"))


def thread_prefix_hashes(spark, folder):
    """Unsigned CRC-32 of each thread's prefix."""
    return _tables(spark, folder).thread.select("threadid", "prefixid", prefix_crc("prefixid").alias("prefixcrc"))


def post_attributes(spark, folder):
    """Derived per-post search attributes."""
    t = _tables(spark, folder)
    return dc.derive_attributes(t.post, t.thread)


def normalized_thread_titles(spark, folder):
    """Every thread title normalised as the search form normalises queries."""
    return _tables(spark, folder).thread.select("threadid", normalize_query("title").alias("norm"))


# Documents ---------------------------------------------------------------------

def post_documents(spark, folder):
    """Post documents with their thread's attributes and tags."""
    return _posts(spark, folder)


def blog_entry_documents(spark, folder):
    t = _tables(spark, folder)
    return dc.docs_blog_entry(t.blog_text, t.blog, t.tagcontent)


def blog_comment_documents(spark, folder):
    t = _tables(spark, folder)
    return dc.docs_blog_comment(t.blog_text, t.blog, t.tagcontent)


def group_message_documents(spark, folder):
    t = _tables(spark, folder)
    return dc.docs_group_message(t.groupmessage, t.discussion)


def social_group_documents(spark, folder):
    t = _tables(spark, folder)
    return dc.docs_social_group(t.socialgroup, t.forumuser)


def article_documents(spark, folder):
    return dc.article_documents(_tables(spark, folder))


def visitor_message_documents(spark, folder):
    return dc.docs_visitor_message(_tables(spark, folder).visitormessage)


def forum_documents(spark, folder):
    return dc.docs_forum(_tables(spark, folder).forum)


# A member directory as documents: the name is the title, the member's counters are attributes.
MEMBER_SPEC = dc.DocumentSpec(
    primaryid="userid", contenttypeid=12,
    fields={"grouptitle": "username", "keywordtext": "username"},
    attributes={"groupid": ("userid", "bigint"), "userid": ("userid", "bigint"), "dateline": ("joindate", "bigint"),
                "groupdateline": ("joindate", "bigint"), "replycount": ("posts", "bigint"),
                "visible": ("1", "bigint"), "deleted": ("false", "boolean"), "isfirst": ("true", "boolean"),
                "grouptitlesort": ("username", "string"), "usernamesort": ("username", "string"),
                "groupusernamesort": ("username", "string"), "groupparentid": ("usergroupid * 64 + 12", "bigint")},
)


def member_documents(spark, folder):
    """Members as custom documents declared by a spec, bodies cleaned."""
    return dc.docs_custom(_tables(spark, folder).forumuser, MEMBER_SPEC)


def searchable_documents(spark, folder):
    """The six stored searchable sources stacked into one table."""
    return dc.searchable_sources(_tables(spark, folder))


def distinct_posts(spark, folder):
    """One row per post id, whatever the extract fetched twice."""
    return dc.dedupe_documents(_tables(spark, folder).post, "postid")


def tag_lists(spark, folder):
    """Distinct tag ids per tagged item."""
    return dc.tag_list(_tables(spark, folder).tagcontent)


def tagged_item_classes(spark, folder):
    """Each tagged item with its content class name."""
    tc = _tables(spark, folder).tagcontent.select(F.col("contenttypeid").cast("bigint"),
                                                  F.col("contentid").cast("bigint")).distinct()
    return dc.resolve_content_type(tc, id_col="contenttypeid", out="class")


def ranged_post_scan(spark, folder, step: int = 1000):
    """The post table read as inclusive key ranges."""
    return ranged_scan(_tables(spark, folder).post, "postid", step)


# Analysis ------------------------------------------------------------------------

def tokenize_posts(spark, folder):
    """Positioned tokens of both fields of every post document."""
    return an.tokenize(_posts(spark, folder))


def tokenize_posts_with_exceptions(spark, folder, exceptions=None):
    """Tokens after mapping exception phrases to single keywords."""
    analyzer = an.Analyzer(exceptions=exceptions or an.DEFAULT_EXCEPTIONS)
    return an.tokenize(_posts(spark, folder), analyzer)


def post_tokens_without_stopwords(spark, folder, stopwords=an.DEFAULT_STOPWORDS):
    """Tokens with stopwords dropped, positions kept."""
    return an.remove_stopwords(an.tokenize(_posts(spark, folder)), stopwords)


def post_tokens_with_wordforms(spark, folder, wordforms=None):
    """Tokens mapped to their listed base form, others stemmed."""
    return an.apply_wordforms(an.tokenize(_posts(spark, folder)), wordforms or an.DEFAULT_WORDFORMS)


def stem_post_terms(spark, folder):
    """Every distinct token of the post documents with its stem."""
    return an.stem_terms(an.tokenize(_posts(spark, folder)))


def post_field_lengths(spark, folder):
    """Tokens per post document and field."""
    return an.field_lengths(_posts(spark, folder))


def post_term_statistics(spark, folder):
    """Document and occurrence counts per field and term."""
    return an.term_statistics(an.build_postings(_posts(spark, folder)))


def post_postings(spark, folder):
    """Invert the post documents and write documents and postings side by side."""
    root = output_root(spark, folder) + "/postings-build"
    version = pub.publish_index(_posts(spark, folder), None, root, "main", derive=lambda written: (an.build_postings(written), {}))
    return pub.read_version(spark, root, "main", version, "postings").select(
        "id", F.col("contenttypeid").cast("bigint"), "field", "term", "tf", "positions")


def postings_with_site_dictionaries(spark, folder):
    """Postings of all searchable content, analysed with the site's own word lists, which the index keeps."""
    t = _tables(spark, folder)
    lists = site_dictionaries(t.dictionary)
    analyzer = dictionary_analyzer(lists)
    root = output_root(spark, folder) + "/dictionary-index"
    version = pub.publish_index(dc.searchable_sources(t), None, root, "main", parts={"dictionaries": lists}, derive=lambda written: (
        an.index_postings(written, analyzer), {"stats": an.field_statistics(written, analyzer)}))
    return pub.read_version(spark, root, "main", version, "postings").select(
        "id", F.col("contenttypeid").cast("bigint"), "field", "term", "tf", "positions")


def site_word_lists(spark, folder):
    """The site's stopwords, exceptions and word forms as clean tables."""
    return site_dictionaries(_tables(spark, folder).dictionary)


# Matching and filters ------------------------------------------------------------

def posts_matching_any(spark, folder, text="router firmware nicht"):
    return mt.match_any(_posts(spark, folder), text).select("id")


def first_posts_matching_title(spark, folder, text="router firmware"):
    return mt.match_title(_posts(spark, folder), text).select("id")


def posts_with_tag(spark, folder, tagid=7, text=None):
    return mt.match_tag(_posts(spark, folder), tagid, text).select("id")


def posts_matching_any_field(spark, folder, text="router 7"):
    return mt.match_all_fields(_posts(spark, folder), text).select("id")


def posts_by_user(spark, folder, column="userid", values=(1, 0)):
    return flt.filter_equals(_posts(spark, folder), column, list(values)).select("id")


def posts_not_by_user(spark, folder, column="userid", values=(1, 0)):
    return flt.filter_not_equals(_posts(spark, folder), column, list(values)).select("id")


def posts_in_date_range(spark, folder, column="dateline", lo=1609459200, hi=1640995199):
    return flt.filter_range(_posts(spark, folder), column, lo, hi).select("id")


def posts_in_forums(spark, folder, forumids=(3, 5), negate=False):
    return flt.filter_container(_posts(spark, folder), list(forumids), "forumid", negate).select("id")


def posts_with_prefix(spark, folder, prefixes=("sale", "wanted"), negate=False):
    return flt.filter_prefix(_posts(spark, folder), list(prefixes), negate).select("id")


def documents_of_types(spark, folder, types=("Thread", "BlogEntry")):
    return flt.filter_content_types(searchable_documents(spark, folder), types).select("id")


def live_posts(spark, folder, visible_only=False):
    return flt.filter_live(_posts(spark, folder), visible_only).select("id")


def searchable_forum_posts(spark, folder, excluded=(7,), bit=C.INDEX_POSTS_BIT):
    t = _tables(spark, folder)
    return flt.exclude_unsearchable(_posts(spark, folder), t.forum, list(excluded), bit).select("id")


def thread_members(spark, folder, only_first=False):
    """Post documents of deleted threads and of thread 1, to fan out group changes."""
    t = _tables(spark, folder)
    groups = (t.thread.where((F.col("isdeleted") == 1) | (F.col("threadid") == 1))
              .select(F.lit(C.POST).cast("bigint").alias("contenttypeid"), F.col("threadid").alias("groupid")))
    return ch.group_members(_posts(spark, folder), groups, only_first).select("id", "groupid")


# Ranking and searches ----------------------------------------------------------------

def post_relevance(spark, folder, text="license thing nicht", field="keywordtext"):
    docs = flt.filter_live(_posts(spark, folder))
    return rk.relevance(docs, an.query_terms(spark, text), field)


def best_hit_per_thread(spark, folder, text="license thing nicht"):
    docs = flt.filter_live(_posts(spark, folder))
    hits = rk.relevance(docs, an.query_terms(spark, text)).join(docs.select("id", "groupid", "contenttypeid"), "id")
    keyed = hits.withColumn("gkey", rk.group_key(fold_blog_comments=False))
    return rk.collapse_groups(keyed, carry=["groupid"]).select("gkey", "groupid", "id", "weight")


def top_threads(spark, folder, text="router firmware", k=100):
    docs = flt.filter_live(_posts(spark, folder))
    hits = rk.relevance(docs, an.query_terms(spark, text)).join(docs.select("id", "groupid", "contenttypeid"), "id")
    keyed = hits.withColumn("gkey", rk.group_key(fold_blog_comments=False))
    best = rk.collapse_groups(keyed, carry=["groupid"])
    order = [F.col("weight").desc(), F.col("id").asc()]
    return rk.top_k(best, order, rk.site_limit(k)).select("rank", "groupid", "id", "weight")


def posts_sorted(spark, folder, text="router", sort="title", direction="asc"):
    docs = _posts(spark, folder)
    hits = mt.match_any(docs, text)
    if rk.SORT_COLUMNS.get(sort) == "weight":
        hits = hits.join(rk.relevance(docs, an.query_terms(spark, text)), "id")
    return se.sorted_hits(hits, sort, direction).select("id", "rank")


def title_ordinals(spark, folder):
    return rk.sort_ordinals(_posts(spark, folder), "grouptitlesort")


def result_tuples(spark, folder, text="router"):
    return rk.shape_results(mt.match_any(searchable_documents(spark, folder), text))


def search_everything(spark, folder, text="router firmware"):
    docs = searchable_documents(spark, folder)
    res = se.search(docs, se.Criteria(text=text))
    return res.select("rank", "id", "contenttypeid", "groupid", "weight")


def search_main_index(spark, folder, text="router firmware"):
    """The same search read from the folder's active main index, which is built first if there is none.

    Only the postings of the query's terms are read; corpus statistics come from
    the index's stored per-type rows.
    """
    root = output_root(spark, folder)
    if pub.active_version(spark, root, "main") is None:
        ix.rebuild_main(_tables(spark, folder), root)
    res = se.search(None, se.Criteria(text=text), index=se.open_index(spark, root))
    return res.select("rank", "id", "contenttypeid", "groupid", "weight")


def search_live_index(spark, folder, text="router firmware"):
    """The search served the way a live site serves it: main plus the current delta, minus the kill list.

    Builds the main index if there is none, refreshes the delta with the
    changes of every type logged after that build's cutoff, and searches the live view.
    """
    root = output_root(spark, folder)
    if pub.active_version(spark, root, "main") is None:
        ix.rebuild_main(_tables(spark, folder), root)
    cutoff, marks = ix.active_main_state(spark, root)
    t = _tables(spark, folder)
    ix.refresh_delta(t, t.changelog, root, cutoff=cutoff, marks=marks, every_type=True)
    res = se.search(None, se.Criteria(text=text), index=se.open_live_index(spark, root))
    return res.select("rank", "id", "contenttypeid", "groupid", "weight")


def _main_index(spark, folder) -> str:
    """The root of the folder's published main index, which is built first if there is none."""
    root = output_root(spark, folder)
    if pub.active_version(spark, root, "main") is None:
        ix.rebuild_main(_tables(spark, folder), root)
    return root


def search_forum_titles(spark, folder):
    """A search for every forum's title, all in one job over the published index."""
    queries = _tables(spark, folder).forum.select(F.col("forumid").alias("queryid"), F.col("title").alias("text"))
    return search_batch(se.open_index(spark, _main_index(spark, folder)), queries)


def search_phrase(spark, folder, text="router firmware update"):
    """A search that ranks texts with the query's words side by side first."""
    return search_word_runs(se.open_index(spark, _main_index(spark, folder)), text)


def quick_post_search(spark, folder, text="license thing nicht"):
    res = se.quick_search(_posts(spark, folder), text)
    return res.select("rank", "id", "groupid", "weight")


def member_posts(spark, folder, userid=1, threads_only=False):
    return se.user_content(_posts(spark, folder), userid, threads_only)


def post_keyword_stats(spark, folder, text="License thing nicht router"):
    return se.keyword_stats(_posts(spark, folder), text)


def threads_similar_to(spark, folder, threadid=1, now=sim.DEFAULT_NOW, days=C.SIMILAR_DAYS, hide_closed=True):
    """The five threads most similar to one thread's title."""
    t = _tables(spark, folder)
    row = t.thread.where(F.col("threadid") == threadid).select("title").first()
    title = row["title"] if row else None
    return sim.similar_threads(_posts(spark, folder), title, threadid, now, days, hide_closed)


def similar_threads_for_all(spark, folder, now=sim.DEFAULT_NOW, days=C.SIMILAR_DAYS, hide_closed=True):
    """Similar threads of every thread, as one batch job."""
    t = _tables(spark, folder)
    return sim.similar_threads_all(_posts(spark, folder), t.thread.select("threadid", "title"), now, days, hide_closed)


def similar_threads_of_index(spark, folder, now=sim.DEFAULT_NOW, days=C.SIMILAR_DAYS, hide_closed=True):
    """Similar threads of every thread, read from the published index's title weights."""
    titles = ix.read_lookup(spark, _main_index(spark, folder), "titles")
    return sim.similar_threads_from_index(titles, _tables(spark, folder).thread.select("threadid", "title"), now, days, hide_closed)


# Change capture -----------------------------------------------------------------------

def pending_changes(spark, folder, cutoff=0):
    return ch.enqueue_changes(_tables(spark, folder).changelog, cutoff)


def thread_edit_fanout(spark, folder):
    t = _tables(spark, folder)
    return ch.thread_changes(t.changelog, t.thread, t.post)


def thread_delete_fanout(spark, folder):
    t = _tables(spark, folder)
    return ch.thread_delete(t.changelog, t.post)


def thread_merge_fanout(spark, folder):
    t = _tables(spark, folder)
    return ch.thread_merge(ch.merge_events(t.reindexlog), t.thread, t.post)


def group_event_documents(spark, folder):
    """Indexed documents of every deleted, merged or edited thread, discussion and blog."""
    members = ix.read_lookup(spark, _main_index(spark, folder), "members")
    return ch.group_fanout(_tables(spark, folder).reindexlog, members)


def refreshed_items(spark, folder, cutoff=0):
    """The refresh of every searchable type: what changed, what replaces it and what is hidden."""
    t = _tables(spark, folder)
    rows = ix.refresh_all_types(t, t.reindexlog, output_root(spark, folder) + "/all-types", cutoff)
    return rows.select(*[c for c in ix.CHANGE_COLUMNS if c != "version"])


def unfindable_items(spark, folder):
    """Stored items that no keyword search returns, with the reason."""
    return unsearchable_items(_tables(spark, folder))


def blog_entry_keys(spark, folder):
    t = _tables(spark, folder)
    return ch.blog_entry_changes(t.changelog, t.blog)


def blog_comment_keys(spark, folder):
    t = _tables(spark, folder)
    return ch.blog_comment_cascade(t.changelog, t.blog, t.blog_text)


def discussion_message_keys(spark, folder):
    t = _tables(spark, folder)
    return ch.discussion_changes(t.changelog, t.groupmessage)


def post_delta_documents(spark, folder, cutoff=0):
    t = _tables(spark, folder)
    return ix.delta_documents(t, t.changelog, cutoff).select(*ix.DELTA_COLUMNS)


def post_kill_list(spark, folder, cutoff=0):
    t = _tables(spark, folder)
    return ix.post_kill_list(t, t.changelog, cutoff)


def live_post_view(spark, folder, cutoff=0):
    t = _tables(spark, folder)
    main = _posts(spark, folder)
    kill = ix.post_kill_list(t, t.changelog, cutoff)
    delta = ix.delta_documents(t, t.changelog, cutoff)
    return ix.live_view(main.select("id"), kill, delta.select("id")).select("id", "from_delta")


def high_water_marks(spark, folder):
    return ch.high_water_mark(searchable_documents(spark, folder))


def build_statistics(spark, folder):
    docs = searchable_documents(spark, folder).unionByName(forum_documents(spark, folder), allowMissingColumns=True)
    return ch.build_stats(docs)


# Builds, refreshes, streams, feeds ---------------------------------------------------------

def rebuild_main_index(spark, folder):
    """Nightly full build into a new main version; rows per content type."""
    _, rows = ix.rebuild_main(_tables(spark, folder), output_root(spark, folder))
    return rows


def reported_build(spark, folder, step: int = 1000):
    """A full build's source rows, documents and postings per content type and key range."""
    report, _ = build_report(_tables(spark, folder), output_root(spark, folder), step)
    return report


def refresh_post_delta(spark, folder, cutoff=0):
    """Five-minute refresh of the post delta and kill list."""
    t = _tables(spark, folder)
    _, rows = ix.refresh_delta(t, t.changelog, output_root(spark, folder), cutoff)
    return rows


def publish_post_index(spark, folder):
    """Publish post documents and postings as a new version, activated."""
    root = output_root(spark, folder) + "/published"
    version = pub.publish_index(_posts(spark, folder), None, root, "main", derive=lambda written: (an.build_postings(written), {}))
    d = pub.read_version(spark, root, "main", version).groupBy("contenttypeid").agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"))
    p = pub.read_version(spark, root, "main", version, "postings").groupBy("contenttypeid").agg(
        F.count(F.lit(1)).cast("bigint").alias("postings"))
    return d.join(p, "contenttypeid", "left").select(F.col("contenttypeid").cast("bigint"), "documents",
                                                      F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"))


def export_delta_feed(spark, folder, cutoff=0):
    """Write the delta documents and kill list as an XML feed; rows say what the feed holds."""
    t = _tables(spark, folder)
    # Few bytes of text take long to clean, so they are dealt over all tasks rather than joined into a few.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    delta = ix.delta_documents(t, t.changelog, cutoff).repartition(tasks, "id")
    delta = delta.withColumn("keywordtext", cl.clean_text(F.col("keywordtext")))
    kill = ix.post_kill_list(t, t.changelog, cutoff)
    path = output_root(spark, folder) + f"/feed/c{cutoff}"
    fd.export_feed(delta, kill, path)
    return fd.read_feed(spark, path)


def stream_pending_changes(spark, folder):
    """Pending keys maintained by a stream over the change log, as of the last batch."""
    from threadsieve.streaming.refresh import read_pending_keys, stream_pending_keys

    root = output_root(spark, folder) + "/pending-stream"
    q = stream_pending_keys(spark, _log_files(folder, "changelog"), root + "/out", root + "/checkpoint")
    q.awaitTermination()
    return read_pending_keys(spark, root + "/out")


def stream_post_delta(spark, folder, cutoff=0):
    """The delta refresh run as a stream over the change log; rows of the last published delta."""
    from threadsieve.streaming.refresh import stream_refresh

    t = _tables(spark, folder)
    root = output_root(spark, folder) + "/delta-stream"
    q = stream_refresh(spark, t, _log_files(folder, "changelog"), root, root + "/checkpoint", cutoff)
    q.awaitTermination()
    version = pub.active_version(spark, root, "delta")
    docs = pub.read_version(spark, root, "delta", version)
    kill = pub.read_version(spark, root, "delta", version, "killlist")
    return ix.refresh_rows(docs, kill)


def stream_changed_items(spark, folder):
    """The index of every type kept fresh by a stream over the reindex log; each changed item's newest version."""
    from threadsieve.streaming.changes import newest_changes, stream_changes

    t = _tables(spark, folder)
    root = output_root(spark, folder) + "/change-stream"
    stream_changes(spark, t, _log_files(folder, "reindexlog"), root, root + "/checkpoint").awaitTermination()
    return newest_changes(spark, root)


def search_changed_index(spark, folder, text="router firmware"):
    """The default search over everything, articles included, as fresh as the stream over the reindex log.

    Builds the main index if there is none, lets the stream publish what is
    new in the log, and searches main with every changed item's newest version.
    """
    from threadsieve.streaming.changes import open_fresh_index, stream_changes

    t = _tables(spark, folder)
    root = output_root(spark, folder) + "/fresh"
    if pub.active_version(spark, root, "main") is None:
        ix.rebuild_main(t, root, articles=dc.article_documents(t))
    _, marks = ix.active_main_state(spark, root)
    stream_changes(spark, t, _log_files(folder, "reindexlog"), root, root + "/checkpoint", marks=marks).awaitTermination()
    res = se.search(None, se.Criteria(text=text), index=open_fresh_index(spark, root))
    return res.select("rank", "id", "contenttypeid", "groupid", "weight")

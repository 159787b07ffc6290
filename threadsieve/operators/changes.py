"""Change capture: from the change log to the set of document keys to rebuild.

The log holds one row per content change (``seq``, ``contenttypeid``,
``primaryid``, ``op``).  Every operation marks a key dirty; the delta rebuilds
dirty keys from current rows, so repeated or late events are harmless.  Group
level events (threads, blogs, discussions) fan out to the documents that copy
the group's attributes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsieve import constants as C
from threadsieve.functions.keys import pack_key

KEY_COLUMNS = ["contenttypeid", "primaryid"]


def _keys(df: DataFrame, content_type: int, key: str) -> DataFrame:
    return df.select(F.lit(content_type).cast("bigint").alias("contenttypeid"),
                     F.col(key).cast("bigint").alias("primaryid")).distinct()


def _events(log: DataFrame, content_type: int, cutoff: int = 0) -> DataFrame:
    return log.where((F.col("contenttypeid") == content_type) & F.col("primaryid").isNotNull()
                     & (F.col("seq") > cutoff))


def enqueue_changes(log: DataFrame, cutoff: int = 0, types=C.QUEUED_TYPES) -> DataFrame:
    """Keys pending after ``cutoff``: one row per accepted key with its largest seq."""
    accepted = log.where(F.col("primaryid").isNotNull() & F.col("contenttypeid").isin(list(types)))
    return (accepted.groupBy(F.col("contenttypeid").cast("bigint").alias("contenttypeid"),
                             F.col("primaryid").cast("bigint").alias("primaryid"))
            .agg(F.max("seq").cast("bigint").alias("last_seq"))
            .where(F.col("last_seq") > cutoff))


def thread_changes(log: DataFrame, thread: DataFrame, post: DataFrame, cutoff: int = 0,
                   full_fanout: bool = False) -> DataFrame:
    """Thread edits: a soft-deleted thread dirties all its posts, any other edit only its first post.

    With ``full_fanout`` every post of an edited thread is refreshed; by default
    replies keep the old thread attributes until the next full rebuild.
    """
    ev = (_events(log, C.THREAD, cutoff).where(~F.col("op").isin("delete", "merge"))
          .select(F.col("primaryid").cast("bigint").alias("threadid")).distinct())
    t = thread.select("threadid", "firstpostid", "isdeleted").join(ev, "threadid")
    every = t.where(F.lit(True) if full_fanout else (F.col("isdeleted") == 1)).select("threadid")
    firsts = t.where(F.col("isdeleted") != 1).select(F.col("firstpostid").alias("postid"))
    posts = post.select("postid", "threadid").join(every, "threadid", "left_semi").select("postid")
    return _keys(posts.unionByName(firsts), C.POST, "postid")


def thread_delete(log: DataFrame, post: DataFrame, cutoff: int = 0) -> DataFrame:
    """Every post of each hard-deleted thread."""
    ev = (_events(log, C.THREAD, cutoff).where(F.col("op") == "delete")
          .select(F.col("primaryid").cast("bigint").alias("threadid")).distinct())
    return _keys(post.select("postid", "threadid").join(ev, "threadid", "left_semi"), C.POST, "postid")


def thread_merge(merges: DataFrame, thread: DataFrame, post: DataFrame) -> DataFrame:
    """Threads merged: all posts of the old thread, and the refreshed posts of the surviving one.

    ``merges`` has (oldthreadid, newthreadid).  The old thread's posts are found
    by their current thread id, and also under the new id, since a merge moves them.
    """
    old = merges.select(F.col("oldthreadid").alias("threadid"))
    new = merges.select(F.col("newthreadid").alias("threadid"))
    moved = post.select("postid", "threadid").join(old.unionByName(new).distinct(), "threadid", "left_semi")
    t = thread.select("threadid", "firstpostid").join(new.distinct(), "threadid")
    firsts = t.select(F.col("firstpostid").alias("postid"))
    return _keys(moved.select("postid").unionByName(firsts), C.POST, "postid")


def merge_events(log: DataFrame, cutoff: int = 0) -> DataFrame:
    """Merges as (oldthreadid, newthreadid): the thread that ended and the one that took its posts.

    A log without survivors names one thread only, which then stands for both.
    """
    ev = _events(log, C.THREAD, cutoff).where(F.col("op") == "merge")
    survivor = "survivorid" if "survivorid" in log.columns else "primaryid"
    return ev.select(F.col("primaryid").cast("bigint").alias("oldthreadid"),
                     F.col(survivor).cast("bigint").alias("newthreadid")).distinct()


def blog_entry_changes(log: DataFrame, blog: DataFrame, cutoff: int = 0) -> DataFrame:
    """Blog-level events mapped to the text id of each blog's opening entry."""
    ev = _events(log, C.BLOG_ENTRY, cutoff).select(F.col("primaryid").cast("bigint").alias("blogid")).distinct()
    b = blog.select("blogid", "firstblogtextid").join(ev, "blogid")
    return _keys(b.where(F.col("firstblogtextid").isNotNull()), C.BLOG_ENTRY, "firstblogtextid")


def blog_comment_cascade(log: DataFrame, blog: DataFrame, blog_text: DataFrame, cutoff: int = 0) -> DataFrame:
    """A deleted blog (hard delete, or an event on a blog in state 'deleted') dirties its comments."""
    ev = _events(log, C.BLOG_ENTRY, cutoff).select(F.col("primaryid").cast("bigint").alias("blogid"), "op")
    e = ev.join(blog.select("blogid", "firstblogtextid", "state"), "blogid", "left")
    affected = (e.where((F.col("op") == "delete") | (F.col("state") == "deleted"))
                .select("blogid", "firstblogtextid").distinct())
    texts = blog_text.select("blogtextid", "blogid").join(affected, "blogid")
    comments = texts.where(F.col("firstblogtextid").isNull() | (F.col("blogtextid") != F.col("firstblogtextid")))
    return _keys(comments, C.BLOG_COMMENT, "blogtextid")


def discussion_changes(log: DataFrame, groupmessage: DataFrame, cutoff: int = 0) -> DataFrame:
    """Group messages queued themselves, or whose discussion is queued.

    Two semi-joins united, rather than one join with an OR condition, so each is
    an equi-join Spark can hash or sort-merge.
    """
    msgs = _events(log, C.GROUP_MESSAGE, cutoff).select(F.col("primaryid").cast("bigint").alias("gmid")).distinct()
    discs = (_events(log, C.DISCUSSION, cutoff)
             .select(F.col("primaryid").cast("bigint").alias("discussionid")).distinct())
    m = groupmessage.select("gmid", "discussionid")
    own = m.join(msgs, "gmid", "left_semi").select("gmid")
    by_discussion = m.join(discs, "discussionid", "left_semi").select("gmid")
    return _keys(own.unionByName(by_discussion), C.GROUP_MESSAGE, "gmid")


def pending_post_keys(log: DataFrame, thread: DataFrame, post: DataFrame, cutoff: int = 0) -> DataFrame:
    """Post keys to rebuild: queued posts plus thread edit and delete fan-outs."""
    queued = enqueue_changes(log, cutoff, types=(C.POST,)).select(*KEY_COLUMNS)
    keys = (queued.unionByName(thread_changes(log, thread, post, cutoff))
            .unionByName(thread_delete(log, post, cutoff)))
    return keys.distinct()


def pending_keys(log: DataFrame, tables, cutoff: int = 0) -> DataFrame:
    """Keys of every indexed type to rebuild: queued keys and all fan-outs, merged threads included.

    Blog events name a blog, so they are mapped to text ids.  The texts of a
    deleted blog are listed both as comments and as an entry, since a blog that
    is gone no longer tells which text opened it.
    """
    direct = tuple(t for t in C.QUEUED_TYPES if t not in (C.POST, C.BLOG_ENTRY))
    orphans = blog_comment_cascade(log, tables.blog, tables.blog_text, cutoff)
    parts = [
        pending_post_keys(log, tables.thread, tables.post, cutoff),
        thread_merge(merge_events(log, cutoff), tables.thread, tables.post),
        enqueue_changes(log, cutoff, types=direct).select(*KEY_COLUMNS),
        blog_entry_changes(log, tables.blog, cutoff),
        orphans,
        _keys(orphans, C.BLOG_ENTRY, "primaryid"),
        discussion_changes(log, tables.groupmessage, cutoff),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def dirty_keys(log: DataFrame, tables, cutoff: int = 0) -> DataFrame:
    """Keys of every searchable type that the log's events after ``cutoff`` touch, each with its newest event.

    Returns (contenttypeid, primaryid, version); ``version`` is the largest seq
    among all events that touch the key, be it itself, its thread, a merge, its
    discussion or its blog.  Events are reduced to one row per group before
    they meet the groups' members, so a hot thread with many events is still
    joined once.
    """
    survivor = F.col("survivorid") if "survivorid" in log.columns else F.lit(None)
    events = log.where(F.col("primaryid").isNotNull() & (F.col("seq") > cutoff)).select(
        F.col("contenttypeid").cast("bigint"), F.col("primaryid").cast("bigint"), survivor.cast("bigint").alias("survivorid"), "op", F.col("seq").cast("bigint"))

    def newest(touched: DataFrame, key: str, name: str) -> DataFrame:
        return touched.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(name)).agg(F.max("seq").alias("seq"))

    def keys(touched: DataFrame, content_type: int, key: str) -> DataFrame:
        return touched.select(F.lit(content_type).cast("bigint").alias("contenttypeid"), F.col(key).cast("bigint").alias("primaryid"), "seq")

    own = events.where(F.col("contenttypeid").isin([t for t in C.QUEUED_TYPES if t != C.BLOG_ENTRY])).select("contenttypeid", "primaryid", "seq")
    of_threads = events.where(F.col("contenttypeid") == C.THREAD)
    ended = of_threads.where(F.col("op").isin("delete", "merge"))
    edited = (of_threads.where(~F.col("op").isin("delete", "merge")).select("primaryid", "seq")
              .unionByName(of_threads.where(F.col("op") == "merge").select(F.col("survivorid").alias("primaryid"), "seq")))
    threads = tables.thread.select("threadid", "firstpostid", "isdeleted").join(newest(edited, "primaryid", "threadid"), "threadid")
    whole = ended.select("primaryid", "seq").unionByName(threads.where("isdeleted = 1").select(F.col("threadid").alias("primaryid"), "seq"))
    posts = tables.post.select("postid", "threadid").join(newest(whole, "primaryid", "threadid"), "threadid")

    messages = tables.groupmessage.select("gmid", "discussionid").join(
        newest(events.where(F.col("contenttypeid") == C.DISCUSSION), "primaryid", "discussionid"), "discussionid")

    of_blogs = events.where(F.col("contenttypeid") == C.BLOG_ENTRY).select(F.col("primaryid").alias("blogid"), "op", "seq")
    blogs = of_blogs.join(tables.blog.select("blogid", "firstblogtextid", "state"), "blogid", "left")
    gone = (blogs.where((F.col("op") == "delete") | (F.col("state") == "deleted"))
            .groupBy("blogid").agg(F.max("seq").alias("seq"), F.max("firstblogtextid").alias("firstblogtextid")))
    comments = (tables.blog_text.select("blogtextid", "blogid").join(gone, "blogid")
                .where(F.col("firstblogtextid").isNull() | (F.col("blogtextid") != F.col("firstblogtextid"))))

    parts = [own, keys(posts, C.POST, "postid"), keys(threads.where("isdeleted <> 1"), C.POST, "firstpostid"),
             keys(messages, C.GROUP_MESSAGE, "gmid"), keys(blogs.where("firstblogtextid IS NOT NULL"), C.BLOG_ENTRY, "firstblogtextid"),
             keys(comments, C.BLOG_COMMENT, "blogtextid")]
    return (reduce(DataFrame.unionByName, parts).where("primaryid IS NOT NULL")
            .groupBy("contenttypeid", "primaryid").agg(F.max("seq").alias("version")))


#: Types of the documents that a group of each type holds.
GROUP_DOCUMENTS = {C.THREAD: (C.POST,), C.DISCUSSION: (C.GROUP_MESSAGE,), C.BLOG_ENTRY: (C.BLOG_ENTRY, C.BLOG_COMMENT)}


def touched_groups(log: DataFrame) -> DataFrame:
    """Threads, discussions and blogs that the log touches: (contenttypeid of their documents, groupid, ended).

    A group has ended if it was ever deleted or merged into another; every other
    one with an event, or that took over a merged group, has changed.
    """
    events = log.where(F.col("primaryid").isNotNull() & F.col("contenttypeid").isin(list(GROUP_DOCUMENTS)))
    named = events.select("contenttypeid", F.col("primaryid").alias("groupid"), F.col("op").isin("delete", "merge").alias("ended"))
    survivors = (events.where((F.col("op") == "merge") & F.col("survivorid").isNotNull())
                 .select("contenttypeid", F.col("survivorid").alias("groupid"), F.lit(False).alias("ended")))
    groups = named.unionByName(survivors).groupBy("contenttypeid", "groupid").agg(F.max("ended").alias("ended"))
    held = F.create_map(*[x for t, types in GROUP_DOCUMENTS.items() for x in (F.lit(t).cast("bigint"), F.array(*(F.lit(d).cast("bigint") for d in types)))])
    return groups.select(F.explode(held[F.col("contenttypeid").cast("bigint")]).alias("contenttypeid"), F.col("groupid").cast("bigint"), "ended")


def group_fanout(log: DataFrame, members: DataFrame) -> DataFrame:
    """Documents that group events touch: all of an ended group, the first of a changed one.

    ``members`` is the index's map (contenttypeid, groupid, id, isfirst), which
    still lists what the source tables may have lost.
    """
    found = members.join(touched_groups(log), ["contenttypeid", "groupid"]).where(F.col("ended") | F.col("isfirst"))
    return found.select("id", "contenttypeid", "groupid", "ended")


def group_members(docs: DataFrame, groups: DataFrame, only_first: bool = False) -> DataFrame:
    """Documents of the given groups (``contenttypeid``, ``groupid``), all or only the first of each."""
    d = docs.join(groups.select("contenttypeid", "groupid").distinct(), ["contenttypeid", "groupid"], "left_semi")
    if only_first:
        d = d.where(F.col("isfirst") == F.lit(True))
    return d


def high_water_mark(docs: DataFrame) -> DataFrame:
    """Highest primary id per content type (the source id, not the packed id)."""
    return docs.groupBy("contenttypeid").agg(F.max("primaryid").cast("bigint").alias("maxprimaryid"))


def kill_list(pending: DataFrame, marks: DataFrame) -> DataFrame:
    """Packed ids of pending keys at or below their type's high-water mark; no mark, no ids."""
    j = pending.join(marks, "contenttypeid").where(F.col("primaryid") <= F.col("maxprimaryid"))
    return j.select(pack_key("primaryid", F.col("contenttypeid")).alias("id")).distinct()


def build_stats(docs: DataFrame) -> DataFrame:
    """Documents produced per source."""
    return docs.groupBy(F.col("contenttypeid").cast("bigint").alias("contenttypeid")).agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"))

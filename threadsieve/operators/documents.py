"""Document builders: flatten each kind of forum content into the unified document shape.

Every builder returns one row per document with ``id = primaryid * 64 + type``,
the searchable text fields ``grouptitle`` and ``keywordtext`` (lower-cased) and
the attributes searches filter, group and sort on.  Joins are plain equi-joins;
Spark picks broadcast or shuffle joins from measured sizes, and adaptive
execution splits hot keys such as the forum's one huge thread.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadsieve import constants as C
from threadsieve.functions.crc import prefix_crc
from threadsieve.functions.keys import pack_key

# Column order and types of the unified searchable document.
DOCUMENT_COLUMNS = [
    ("id", "bigint"), ("contenttypeid", "bigint"), ("primaryid", "bigint"), ("groupid", "bigint"),
    ("dateline", "bigint"), ("groupdateline", "bigint"), ("userid", "bigint"), ("groupuserid", "bigint"),
    ("grouptitle", "string"), ("keywordtext", "string"), ("taglist", "array<bigint>"),
    ("prefixcrc", "bigint"), ("visible", "bigint"), ("replycount", "bigint"), ("views", "bigint"),
    ("groupstart", "bigint"), ("groupvisible", "bigint"), ("groupopen", "bigint"),
    ("groupparentid", "bigint"), ("deleted", "boolean"), ("isfirst", "boolean"),
    ("grouptitlesort", "string"), ("usernamesort", "string"), ("groupusernamesort", "string"),
    ("members", "bigint"), ("discussions", "bigint"), ("messages", "bigint"), ("pictures", "bigint"),
    ("socialgroupcategoryid", "bigint"),
]

_COMMON = ["id", "contenttypeid", "primaryid", "groupid", "dateline", "groupdateline", "userid",
           "groupuserid", "grouptitle", "keywordtext"]
_SORTS = ["grouptitlesort", "usernamesort", "groupusernamesort"]


def _typed(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` with their declared types."""
    types = dict(DOCUMENT_COLUMNS)
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in columns])


#: Post columns that searches filter on; copies of a post agree in them.
POST_KEYS = ("postid", "threadid", "parentid", "userid", "dateline", "visible")


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key; the source's repeated rows are identical copies, so any copy serves.

    Further columns may be named as keys: that changes no result, and filters on
    them then reach the scan.
    """
    return df.dropDuplicates(list(keys))


#: Parts into which the posts of each thread are dealt.
THREAD_PARTS = 8


def hashed(attributes: DataFrame) -> DataFrame:
    """Marks the side with one row per thread, blog or discussion as the one a join hashes.

    That side is itself a join, whose size Spark estimates far too high.  Left to
    choose, Spark would send the texts to every task instead, and clean and
    tokenise them in as few tasks as the attributes have file splits.
    """
    return attributes.hint("shuffle_hash")


def tag_list(tagcontent: DataFrame, contenttypeid: int | None = None) -> DataFrame:
    """Distinct tag ids per tagged item, ascending, with their space-joined string form."""
    tc = tagcontent
    if contenttypeid is not None:
        tc = tc.where(F.col("contenttypeid") == contenttypeid)
    return (tc.where(F.col("contentid").isNotNull() & F.col("tagid").isNotNull())
            .groupBy("contenttypeid", "contentid")
            .agg(F.array_sort(F.collect_set(F.col("tagid").cast("bigint"))).alias("tags"))
            .withColumn("tagstring", F.array_join("tags", " ")))


def _tags_for(tagcontent: DataFrame, contenttypeid: int, key: str) -> DataFrame:
    return (tag_list(tagcontent, contenttypeid)
            .select(F.col("contentid").alias(key), F.col("tags").alias("taglist")))


def views_at_least_replies(views, replycount) -> Column:
    """Views raised to replies + 1 where the stored counter lags behind."""
    v, r = F.col(views), F.col(replycount)
    return F.when(v <= r, r + 1).otherwise(v)


def post_keywordtext(title="title", pagetext="pagetext") -> Column:
    """Title and body, NULL-safe, always joined by one space, lower-cased."""
    return F.lower(F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(" "),
                            F.coalesce(F.col(pagetext), F.lit(""))))


def derive_attributes(post: DataFrame, thread: DataFrame) -> DataFrame:
    """Derived per-post search attributes: views floor, first-post flag, body text, thread state."""
    p = distinct_by(post, "postid").select("postid", "threadid", "parentid", "title", "pagetext")
    t = thread.select("threadid", "views", "replycount", "visible", "isdeleted")
    return (p.join(t, "threadid")
            .select("postid",
                    views_at_least_replies("views", "replycount").cast("bigint").alias("views"),
                    (F.col("parentid") == 0).alias("isfirst"),
                    post_keywordtext().alias("keywordtext"),
                    F.col("visible").cast("bigint").alias("groupvisible"),
                    (F.col("isdeleted") == 0).alias("live")))


def thread_attributes(thread: DataFrame, tagcontent: DataFrame) -> DataFrame:
    """Per-thread attributes copied onto each of its posts, tags included."""
    t = thread.select(
        "threadid", "forumid", "title", "prefixid", "postuserid", "postusername", "dateline",
        "lastpost", "replycount", "views", "visible", "open")
    return t.join(_tags_for(tagcontent, C.THREAD, "threadid"), "threadid", "left")


def docs_post(post: DataFrame, thread: DataFrame, tagcontent: DataFrame) -> DataFrame:
    """Posts with their thread's attributes and tags; posts without a thread drop out.

    Texts are shuffled once, by thread and part of a thread: that brings copies
    of a post together and posts to their thread, and leaves no task with the
    texts of a huge thread, which later steps clean and split where they are.
    """
    dealt = post.select("postid", "threadid", "parentid", "userid", "username", "title", "pagetext", "dateline", "visible",
                        F.pmod(F.xxhash64("postid"), F.lit(THREAD_PARTS)).alias("part")).repartition("threadid", "part")
    p = distinct_by(dealt, *POST_KEYS, "part")
    t = thread_attributes(thread, tagcontent).select(
        "threadid", "forumid", F.col("title").alias("t_title"), "prefixid", "postuserid", "postusername",
        F.col("dateline").alias("t_dateline"), "lastpost", "replycount", "views",
        F.col("visible").alias("t_visible"), "open", "taglist",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(THREAD_PARTS - 1).cast("bigint"))).alias("part"))
    d = p.join(hashed(t), ["threadid", "part"])
    return _typed(d.select(
        pack_key("postid", C.POST).alias("id"),
        F.lit(C.POST).alias("contenttypeid"),
        F.col("postid").alias("primaryid"),
        F.col("threadid").alias("groupid"),
        "dateline",
        F.col("lastpost").alias("groupdateline"),
        "userid",
        F.col("postuserid").alias("groupuserid"),
        F.lower("t_title").alias("grouptitle"),
        post_keywordtext().alias("keywordtext"),
        "taglist",
        prefix_crc("prefixid").alias("prefixcrc"),
        "visible",
        "replycount",
        views_at_least_replies("views", "replycount").alias("views"),
        F.col("t_dateline").alias("groupstart"),
        F.col("t_visible").alias("groupvisible"),
        F.col("open").alias("groupopen"),
        pack_key("forumid", C.POST).alias("groupparentid"),
        F.lit(False).alias("deleted"),
        (F.col("parentid") == 0).alias("isfirst"),
        F.col("t_title").alias("grouptitlesort"),
        F.col("username").alias("usernamesort"),
        F.lower("postusername").alias("groupusernamesort"),
    ), [c for c, _ in DOCUMENT_COLUMNS[:24]])


_BLOG_COLUMNS = _COMMON + ["taglist", "visible", "groupparentid", "deleted", "isfirst"] + _SORTS


def _blog_texts(blog_text: DataFrame) -> DataFrame:
    return blog_text.select("blogtextid", "blogid", "bloguserid", "username", F.col("title").alias("bt_title"),
                            "pagetext", "dateline", F.col("state").alias("bt_state"))


def _blog_document(d: DataFrame, content_type: int, title: Column, title_sort: Column, isfirst: bool) -> DataFrame:
    return _typed(d.select(
        pack_key("blogtextid", content_type).alias("id"),
        F.lit(content_type).alias("contenttypeid"),
        F.col("blogtextid").alias("primaryid"),
        F.col("blogid").alias("groupid"),
        "dateline",
        F.col("lastcomment").alias("groupdateline"),
        F.col("bloguserid").alias("userid"),
        F.col("bloguserid").alias("groupuserid"),
        F.lower(title).alias("grouptitle"),
        F.lower("pagetext").alias("keywordtext"),
        "taglist",
        F.when(F.col("bt_state") == "visible", 1).otherwise(0).alias("visible"),
        pack_key("b_userid", content_type).alias("groupparentid"),
        F.lit(False).alias("deleted"),
        F.lit(isfirst).alias("isfirst"),
        title_sort.alias("grouptitlesort"),
        F.col("username").alias("usernamesort"),
        F.col("username").alias("groupusernamesort"),
    ), _BLOG_COLUMNS)


def _blogs(blog: DataFrame, tagcontent: DataFrame) -> DataFrame:
    b = blog.select("blogid", "firstblogtextid", F.col("userid").alias("b_userid"),
                    F.col("title").alias("b_title"), "lastcomment")
    return b.join(_tags_for(tagcontent, C.BLOG_ENTRY, "blogid"), "blogid", "left")


def docs_blog_entry(blog_text: DataFrame, blog: DataFrame, tagcontent: DataFrame) -> DataFrame:
    """The text row that opens each blog, with the blog's tags; the blog's own state does not filter."""
    b = _blogs(blog, tagcontent).drop("blogid")
    d = _blog_texts(blog_text).join(hashed(b), F.col("blogtextid") == F.col("firstblogtextid"))
    return _blog_document(d, C.BLOG_ENTRY, F.col("bt_title"), F.col("bt_title"), True)


def docs_blog_comment(blog_text: DataFrame, blog: DataFrame, tagcontent: DataFrame) -> DataFrame:
    """Every other text row of an existing blog, carrying the blog's title and tags."""
    d = (_blog_texts(blog_text).join(hashed(_blogs(blog, tagcontent)), "blogid")
         .where(F.col("blogtextid") != F.col("firstblogtextid")))
    return _blog_document(d, C.BLOG_COMMENT, F.col("b_title"), F.col("b_title"), False)


def docs_group_message(groupmessage: DataFrame, discussion: DataFrame) -> DataFrame:
    """Discussion messages titled and owned by the discussion's first message."""
    m = groupmessage.select("gmid", "discussionid", "postuserid", "postusername", "pagetext", "dateline", "state")
    d = discussion.select("discussionid", F.col("groupid").alias("d_groupid"), "firstpostid")
    f = groupmessage.select(F.col("gmid").alias("firstpostid"), F.col("postuserid").alias("f_userid"),
                            F.col("postusername").alias("f_username"), F.col("title").alias("f_title"))
    heads = d.join(f, "firstpostid")
    j = m.join(hashed(heads), "discussionid")
    return _typed(j.select(
        pack_key("gmid", C.GROUP_MESSAGE).alias("id"),
        F.lit(C.GROUP_MESSAGE).alias("contenttypeid"),
        F.col("gmid").alias("primaryid"),
        F.col("discussionid").alias("groupid"),
        "dateline",
        F.col("dateline").alias("groupdateline"),
        F.col("postuserid").alias("userid"),
        F.col("f_userid").alias("groupuserid"),
        F.lower("f_title").alias("grouptitle"),
        F.lower("pagetext").alias("keywordtext"),
        F.lit(None).cast("array<bigint>").alias("taglist"),
        F.when(F.col("state") == "visible", 1).otherwise(0).alias("visible"),
        pack_key("d_groupid", C.GROUP_MESSAGE).alias("groupparentid"),
        F.lit(False).alias("deleted"),
        (F.col("gmid") == F.col("firstpostid")).alias("isfirst"),
        F.col("f_title").alias("grouptitlesort"),
        F.col("postusername").alias("usernamesort"),
        F.col("f_username").alias("groupusernamesort"),
    ), _BLOG_COLUMNS)


def docs_social_group(socialgroup: DataFrame, forumuser: DataFrame) -> DataFrame:
    """Social groups with their creator's name and counters; a missing creator drops the group."""
    u = forumuser.select(F.col("userid").alias("creatoruserid"), F.col("username").alias("creator"))
    g = socialgroup.join(u, "creatoruserid")
    return _typed(g.select(
        pack_key("groupid", C.SOCIAL_GROUP).alias("id"),
        F.lit(C.SOCIAL_GROUP).alias("contenttypeid"),
        F.col("groupid").alias("primaryid"),
        F.col("groupid").alias("groupid"),
        "dateline",
        F.col("lastpost").alias("groupdateline"),
        F.col("creatoruserid").alias("userid"),
        F.lit(None).alias("groupuserid"),
        F.lower("name").alias("grouptitle"),
        F.lower("description").alias("keywordtext"),
        F.when(F.col("visible") > 0, 1).otherwise(0).alias("visible"),
        pack_key("socialgroupcategoryid", C.SOCIAL_GROUP).alias("groupparentid"),
        F.lit(False).alias("deleted"),
        F.lit(False).alias("isfirst"),
        F.col("name").alias("grouptitlesort"),
        F.col("creator").alias("usernamesort"),
        F.col("creator").alias("groupusernamesort"),
        "members", "discussions",
        F.col("visible").alias("messages"),
        F.col("picturecount").alias("pictures"),
        "socialgroupcategoryid",
    ), _COMMON + ["visible", "groupparentid", "deleted", "isfirst"] + _SORTS
       + ["members", "discussions", "messages", "pictures", "socialgroupcategoryid"])


def docs_visitor_message(visitormessage: DataFrame) -> DataFrame:
    """Profile messages, each its own group; the profile owner is not indexed."""
    v = visitormessage
    return _typed(v.select(
        pack_key("vmid", C.VISITOR_MESSAGE).alias("id"),
        F.lit(C.VISITOR_MESSAGE).alias("contenttypeid"),
        F.col("vmid").alias("primaryid"),
        F.col("vmid").alias("groupid"),
        "dateline",
        F.col("dateline").alias("groupdateline"),
        F.col("postuserid").alias("userid"),
        F.lit(None).alias("groupuserid"),
        F.lower("title").alias("grouptitle"),
        F.lower("pagetext").alias("keywordtext"),
        F.when(F.col("state") == "visible", 1).otherwise(0).alias("visible"),
        F.lit(0).alias("groupparentid"),
        F.lit(False).alias("deleted"),
        F.lit(True).alias("isfirst"),
        F.col("title").alias("grouptitlesort"),
        F.col("postusername").alias("usernamesort"),
        F.col("postusername").alias("groupusernamesort"),
    ), _COMMON + ["visible", "groupparentid", "deleted", "isfirst"] + _SORTS)


FORUM_COLUMNS = ["id", "contenttypeid", "primaryid", "groupid", "dateline", "groupdateline", "userid",
                 "grouptitle", "keywordtext", "visible", "groupparentid", "defaultuserid", "threadcount",
                 "replycount"]


def docs_forum(forum: DataFrame) -> DataFrame:
    """Forum titles and descriptions for the forum index, searched only when named."""
    return forum.select(
        pack_key("forumid", C.FORUM).alias("id"),
        F.lit(C.FORUM).cast("bigint").alias("contenttypeid"),
        F.col("forumid").cast("bigint").alias("primaryid"),
        F.col("forumid").cast("bigint").alias("groupid"),
        F.col("lastpost").cast("bigint").alias("dateline"),
        F.col("lastpost").cast("bigint").alias("groupdateline"),
        F.lit(0).cast("bigint").alias("userid"),
        F.lower("title").alias("grouptitle"),
        F.lower("description").alias("keywordtext"),
        F.when(F.col("displayorder") > 0, 1).otherwise(0).cast("bigint").alias("visible"),
        F.lit(0).cast("bigint").alias("groupparentid"),
        F.lit(0).cast("bigint").alias("defaultuserid"),
        F.col("threadcount").cast("bigint").alias("threadcount"),
        F.col("replycount").cast("bigint").alias("replycount"),
    )


def docs_article(cmsarticle: DataFrame, cmsnode: DataFrame, forumuser: DataFrame, tagcontent: DataFrame) -> DataFrame:
    """Content-management articles that have a place in the site; title and author may be missing.

    Content ids count per type, so only nodes of the article type belong to an
    article; of several, the one with the highest id holds.
    """
    node = (cmsnode.where(F.col("contenttypeid") == C.ARTICLE).groupBy("contentid")
            .agg(F.max_by(F.struct("userid", "publishdate", "title"), "nodeid").alias("n"))
            .select("contentid", F.col("n.userid").alias("n_userid"), "n.publishdate", F.col("n.title").alias("n_title")))
    a = cmsarticle.select("contentid", "pagetext").join(node, "contentid")
    a = a.join(forumuser.select(F.col("userid").alias("n_userid"), F.col("username").alias("author")), "n_userid", "left")
    a = a.join(_tags_for(tagcontent, C.ARTICLE, "contentid"), "contentid", "left")
    return _typed(a.select(
        pack_key("contentid", C.ARTICLE).alias("id"),
        F.lit(C.ARTICLE).alias("contenttypeid"),
        F.col("contentid").alias("primaryid"),
        F.col("contentid").alias("groupid"),
        F.col("publishdate").alias("dateline"),
        F.col("publishdate").alias("groupdateline"),
        F.col("n_userid").alias("userid"),
        F.lit(None).alias("groupuserid"),
        F.lower("n_title").alias("grouptitle"),
        F.lower("pagetext").alias("keywordtext"),
        "taglist",
        F.lit(1).alias("visible"),
        F.lit(0).alias("groupparentid"),
        F.lit(False).alias("deleted"),
        F.lit(True).alias("isfirst"),
        F.col("n_title").alias("grouptitlesort"),
        F.col("author").alias("usernamesort"),
        F.col("author").alias("groupusernamesort"),
    ), _BLOG_COLUMNS)


@dataclass(frozen=True)
class DocumentSpec:
    """How to turn an arbitrary table into documents.

    ``primaryid`` names the key column and ``contenttypeid`` the type (below 64).
    ``fields`` maps the text fields (``grouptitle``, ``keywordtext``) to source
    columns or expressions; ``attributes`` maps attribute names to
    ``(source column or expression, Spark type)``.  Any document column not given
    is a typed NULL.  ``clean_field`` names the one field the clean-up rules run on.
    """

    primaryid: str
    contenttypeid: int
    fields: dict = field(default_factory=dict)
    attributes: dict = field(default_factory=dict)
    clean_field: str | None = "keywordtext"


def _expr(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.expr(value)


def docs_custom(df: DataFrame, spec: DocumentSpec, rules=None) -> DataFrame:
    """Documents from any query, following ``spec``; absent columns are typed NULLs."""
    from threadsieve.functions.cleaning import DEFAULT_RULES

    rules = rules or DEFAULT_RULES
    types = dict(DOCUMENT_COLUMNS)
    cols = {
        "id": pack_key(F.col(spec.primaryid), spec.contenttypeid),
        "contenttypeid": F.lit(spec.contenttypeid),
        "primaryid": F.col(spec.primaryid),
    }
    for name, source in spec.fields.items():
        text = F.lower(_expr(source))
        if name == spec.clean_field:
            text = rules.apply(text)
        cols[name] = text
    out = []
    for name, source in spec.attributes.items():
        expr, spark_type = source if isinstance(source, tuple) else (source, types.get(name, "string"))
        cols[name] = _expr(expr).cast(spark_type)
    for name, spark_type in DOCUMENT_COLUMNS:
        out.append((cols[name] if name in cols else F.lit(None)).cast(spark_type).alias(name))
    extra = [cols[n].alias(n) for n in cols if n not in types]
    return df.select(*out, *extra)


def conform(df: DataFrame) -> DataFrame:
    """Give a document frame every unified column, NULL where its source has none."""
    present = set(df.columns)
    return df.select(*[(F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in DOCUMENT_COLUMNS])


def union_sources(*docs: DataFrame) -> DataFrame:
    """Stack document sources with different columns by name; ids never collide (the type is in the low bits)."""
    frames = [conform(d) for d in docs]
    out = frames[0]
    for d in frames[1:]:
        out = out.unionByName(d)
    return out


def article_documents(tables) -> DataFrame:
    """Articles of a forum data set as documents."""
    return docs_article(tables.cmsarticle, tables.cmsnode, tables.forumuser, tables.tagcontent)


def searchable_sources(tables, include_articles: DataFrame | None = None) -> DataFrame:
    """The searchable sources of a forum data set as one document frame."""
    docs = [
        docs_post(tables.post, tables.thread, tables.tagcontent),
        docs_blog_entry(tables.blog_text, tables.blog, tables.tagcontent),
        docs_blog_comment(tables.blog_text, tables.blog, tables.tagcontent),
        docs_group_message(tables.groupmessage, tables.discussion),
        docs_social_group(tables.socialgroup, tables.forumuser),
        docs_visitor_message(tables.visitormessage),
    ]
    if include_articles is not None:
        docs.append(include_articles)
    return union_sources(*docs)


def dedupe_documents(df: DataFrame, key: str = "postid", order: str | None = None) -> DataFrame:
    """One row per key.  With ``order``, the row with the largest order value wins; otherwise any copy."""
    if order is None:
        return distinct_by(df, key)
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order))
    return df.groupBy(key).agg(best.alias("_row")).select(key, *[F.col("_row." + c).alias(c) for c in others])


def resolve_content_type(df: DataFrame, class_col: str | None = None, id_col: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Attach a type id by class name, or a class name by type id, from the fixed type map."""
    if class_col is not None:
        mapping = F.create_map(*[x for k, v in C.CONTENT_TYPES.items() for x in (F.lit(k), F.lit(v).cast("bigint"))])
        return df.withColumn(out or "contenttypeid", F.try_element_at(mapping, F.col(class_col)))
    mapping = F.create_map(*[x for k, v in C.CONTENT_TYPES.items() for x in (F.lit(v).cast("bigint"), F.lit(k))])
    return df.withColumn(out or "class", F.try_element_at(mapping, F.col(id_col).cast("bigint")))

"""Attribute filters of a search.  All predicates are ANDed.

NULL attributes never pass an equals or range filter and always pass a
not-equals filter.  An empty value list matches nothing for equals and is a
no-op for not-equals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsieve import constants as C
from threadsieve.functions.crc import prefix_crc_value
from threadsieve.functions.keys import pack_key, unpack_id

# Filter names accepted by searches, mapped to the document column they test.
FILTER_COLUMNS = {
    "contenttype": "contenttypeid",
    "user": "userid",
    "dateline": "dateline",
    "groupid": "groupid",
    "prefixid": "prefixcrc",
    "sgmemberlimit": "members",
    "sgpicturelimit": "pictures",
    "forumid": "groupparentid",
    "messagegroupid": "groupparentid",
    "defaultuser": "groupuserid",
    "groupuser": "groupuserid",
    "defaultdateline": "groupdateline",
    "groupdateline": "groupdateline",
    "replycount": "replycount",
    "groupreplycount": "replycount",
    "sgcategory": "socialgroupcategoryid",
    "sgmessagelimit": "messages",
    "sgdiscussionlimit": "discussions",
}


def _values(values):
    if isinstance(values, (list, tuple, set, frozenset)):
        return sorted(set(values), key=lambda v: (v is None, v))
    return [values]


def equals(column: str, values) -> Column:
    vals = [v for v in _values(values) if v is not None]
    if not vals:
        return F.lit(False)
    if len(vals) == 1:
        return F.col(column) == F.lit(vals[0])
    return F.col(column).isin(vals)


def not_equals(column: str, values) -> Column:
    vals = [v for v in _values(values) if v is not None]
    if not vals:
        return F.lit(True)
    return F.col(column).isNull() | ~F.col(column).isin(vals)


def in_range(column: str, lo=None, hi=None) -> Column:
    c = F.col(column)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    if lo is None and hi is None:
        return F.lit(True)
    return cond


def filter_equals(docs: DataFrame, column: str, values) -> DataFrame:
    return docs.where(equals(column, values))


def filter_not_equals(docs: DataFrame, column: str, values) -> DataFrame:
    return docs.where(not_equals(column, values))


def filter_range(docs: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    return docs.where(in_range(column, lo, hi))


def container_keys(kind: str, ids) -> list[int]:
    """Forum ids pack with the Post type, message-group ids with the group-message type."""
    content_type = {"forumid": C.POST, "forum": C.POST, "messagegroupid": C.GROUP_MESSAGE}[kind]
    return [int(i) * C.TYPE_BITS + content_type for i in _values(ids) if i is not None]


def filter_container(docs: DataFrame, ids, kind: str = "forumid", negate: bool = False) -> DataFrame:
    keys = container_keys(kind, ids)
    return docs.where(not_equals("groupparentid", keys) if negate else equals("groupparentid", keys))


def filter_prefix(docs: DataFrame, prefixes, negate: bool = False) -> DataFrame:
    crcs = [prefix_crc_value(p) for p in _values(prefixes) if p is not None]
    return docs.where(not_equals("prefixcrc", crcs) if negate else equals("prefixcrc", crcs))


def content_type_ids(types) -> list[int]:
    """Class names (or ids) to searchable type ids; Thread means Post; None means all searchable types."""
    if types is None:
        return list(C.SEARCHABLE_TYPES)
    out = set()
    for t in types:
        if isinstance(t, int):
            out.add(C.POST if t == C.THREAD else t)
        elif t == "Thread":
            out.add(C.POST)
        elif t in C.CONTENT_TYPES:
            out.add(C.CONTENT_TYPES[t])
        else:
            raise ValueError(f"unknown content type: {t!r}")
    return sorted(out)


def filter_content_types(docs: DataFrame, types=None) -> DataFrame:
    return docs.where(F.col("contenttypeid").isin(content_type_ids(types)))


def filter_live(docs: DataFrame, visible_only: bool = False) -> DataFrame:
    cond = F.col("deleted") == F.lit(False)
    if visible_only:
        cond = cond & (F.col("visible") == 1)
    return docs.where(F.coalesce(cond, F.lit(False)))


def exclude_unsearchable(docs: DataFrame, forum: DataFrame, excluded=(), bit: int = C.INDEX_POSTS_BIT,
                         forum_chosen: bool = False) -> DataFrame:
    """Without a chosen forum, drop posts of excluded forums and of forums lacking the index-posts option.

    Only posts are in forums; documents of other types stay.
    """
    if forum_chosen:
        return docs
    unsearchable = (forum.where(F.col("options").bitwiseAND(F.lit(bit)) == 0)
                    .select(F.col("forumid").cast("bigint").alias("_forum")))
    d = docs.withColumn("_forum", F.when(F.col("contenttypeid") == C.POST, unpack_id("groupparentid")))
    d = d.where(not_equals("_forum", list(excluded)))
    return d.join(unsearchable, "_forum", "left_anti").drop("_forum")


def apply_filter(docs: DataFrame, name: str, op: str, values=None, lo=None, hi=None) -> DataFrame:
    """Apply a named search filter: op is 'eq', 'ne' or 'range'; unknown names are an error."""
    if name not in FILTER_COLUMNS:
        raise ValueError(f"unknown filter name: {name!r}")
    column = FILTER_COLUMNS[name]
    if name in ("forumid", "messagegroupid"):
        keys = container_keys(name, values)
        return docs.where(not_equals(column, keys) if op == "ne" else equals(column, keys))
    if name == "prefixid":
        return filter_prefix(docs, values, negate=(op == "ne"))
    if name == "contenttype":
        ids = content_type_ids(_values(values))
        return docs.where(not_equals(column, ids) if op == "ne" else equals(column, ids))
    if op == "eq":
        return filter_equals(docs, column, values)
    if op == "ne":
        return filter_not_equals(docs, column, values)
    if op == "range":
        return filter_range(docs, column, lo, hi)
    raise ValueError(f"unknown filter operator: {op!r}")

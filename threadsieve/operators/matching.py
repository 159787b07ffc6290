"""Keyword and tag matching: which documents a query's words select.

A query goes through the search form's normalisation and the same analyser as
the documents.  Blank text means no text filter; text that analyses to no
terms matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsieve.functions.text import QUERY_OPERATOR_CHARS
from threadsieve.operators.analysis import PLAIN, Analyzer, query_terms, stem_tokens
from threadsieve.operators.ranking import near_words, plain_vocabulary, query_postings


def is_blank(text) -> bool:
    """True when the normalised query is empty: no text filter applies."""
    if text is None:
        return True
    t = text.strip(" ").lower()
    for ch in QUERY_OPERATOR_CHARS:
        t = t.replace(ch, " ")
    return t.strip(" ").replace("-", "") == ""


def matched_ids(docs: DataFrame, terms, field: str = "keywordtext", analyzer: Analyzer = PLAIN) -> DataFrame:
    """Distinct ids of documents whose ``field`` holds one of ``terms``."""
    return query_postings(docs, terms, field, analyzer).select("id").distinct()


def holds_any(docs: DataFrame, terms: list, fields, analyzer: Analyzer = PLAIN) -> Column:
    """Whether one of ``fields`` holds a word whose stem is in ``terms``, decided in the document's own row."""
    near = F.concat(*(near_words(docs, terms, f, analyzer) for f in fields))
    return F.exists(stem_tokens(near) if analyzer.stem else near, lambda t: t.isin(terms))


def match_any(docs: DataFrame, text, field: str = "keywordtext", analyzer: Analyzer = PLAIN) -> DataFrame:
    """Documents whose field holds at least one word of the query."""
    if is_blank(text):
        return docs
    terms = query_terms(docs.sparkSession, text, analyzer)
    if not terms:
        return docs.where(F.lit(False))
    if plain_vocabulary(analyzer):
        return docs.where(F.col("id").isNotNull()).where(holds_any(docs, terms, (field,), analyzer))
    return docs.join(matched_ids(docs, terms, field, analyzer), "id", "left_semi")


def match_title(docs: DataFrame, text, analyzer: Analyzer = PLAIN) -> DataFrame:
    """First posts whose title holds at least one word of the query."""
    first = docs.where(F.col("isfirst") == F.lit(True))
    return match_any(first, text, "grouptitle", analyzer)


def match_tag(docs: DataFrame, tagid: int, text=None, analyzer: Analyzer = PLAIN) -> DataFrame:
    """Documents carrying ``tagid``, and matching ``text`` when it is given."""
    if tagid is None or tagid <= 0:
        raise ValueError("a tag id must be positive")
    tagged = docs.where(F.coalesce(F.array_contains("taglist", F.lit(tagid).cast("bigint")), F.lit(False)))
    return match_any(tagged, text, "keywordtext", analyzer)


def match_all_fields(docs: DataFrame, text, analyzer: Analyzer = PLAIN, fields=("grouptitle", "keywordtext")) -> DataFrame:
    """Documents holding any query word in any field; tag ids match as decimal words."""
    if is_blank(text):
        return docs
    terms = query_terms(docs.sparkSession, text, analyzer)
    if not terms:
        return docs.where(F.lit(False))
    tagged = F.exists("taglist", lambda tag: tag.cast("string").isin(terms))
    if plain_vocabulary(analyzer):
        return docs.where(F.col("id").isNotNull()).where(holds_any(docs, terms, fields, analyzer) | F.coalesce(tagged, F.lit(False)))
    ids = None
    for f in fields:
        m = matched_ids(docs, terms, f, analyzer)
        ids = m if ids is None else ids.unionByName(m)
    tag_hits = docs.where(tagged).select("id")
    ids = ids.unionByName(tag_hits).distinct()
    return docs.join(ids, "id", "left_semi")

"""Relevance, collapsing, sorting, ranking and result shaping.

Relevance is BM25 per field (k1 = 1.2, b = 0.75) with
``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``; each term's score is rounded to
a long in millionths before summing, so results never depend on row order.
Only postings of the query's terms are materialised: each document's length
travels with its tokens, so scoring needs no join back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadsieve import constants as C
from threadsieve.functions.text import token_array
from threadsieve.operators.analysis import PLAIN, Analyzer, remove_stopwords, stem_tokens, term_map
from threadsieve.session import checkpointed

K1 = 1.2
B = 0.75


def _field_text(docs: DataFrame, field: str, analyzer: Analyzer) -> Column:
    from threadsieve.functions.text import exceptions_expression

    text = F.lower(F.col(field))
    if field in analyzer.clean_fields:
        text = analyzer.rules.apply(text)
    if analyzer.exceptions:
        text = exceptions_expression(text, analyzer.exceptions)
    return text


def _token_arrays(docs: DataFrame, field: str, analyzer: Analyzer) -> DataFrame:
    """(id, toks), cleaned and split once: a generated column is not computed again by each filter and column that uses it."""
    return docs.select("id", F.explode(F.array(token_array(_field_text(docs, field, analyzer)))).alias("toks"))


def doc_lengths(docs: DataFrame, field: str = "keywordtext", analyzer: Analyzer = PLAIN) -> DataFrame:
    """(id, dl) for every document, 0 where the field has no tokens."""
    return docs.select("id", F.size(token_array(_field_text(docs, field, analyzer))).cast("bigint").alias("dl"))


def matching_postings(docs: DataFrame, terms, field: str = "keywordtext", analyzer: Analyzer = PLAIN) -> DataFrame:
    """(id, dl, term, tf) for the documents holding any of ``terms`` in ``field``.

    ``terms`` is a list of index terms or a one-column frame of them.  Stemming
    keeps a word's first character, so the vocabulary is narrowed to words
    sharing a first character with some query term before it is stemmed.
    """
    # The token array is built once and measured before it is exploded, so the
    # regular expressions run once per document and no exploded row carries
    # the whole array.
    arrays = _token_arrays(docs, field, analyzer)
    sized = arrays.select("id", "toks", F.size("toks").cast("bigint").alias("dl"))
    tokens = sized.select("id", "dl", F.posexplode("toks").alias("pos", "term"))
    tokens = remove_stopwords(tokens, analyzer.stopwords)
    if isinstance(terms, DataFrame):
        wanted = terms.select("term").distinct()
    else:
        terms = sorted(set(terms))
        if not terms:
            return tokens.where(F.lit(False)).select("id", "dl", "term", F.lit(0).cast("bigint").alias("tf"))
        if not analyzer.wordforms:
            # A word form may map to a base with another first letter; stems never do.
            firsts = sorted({t[0] for t in terms})
            tokens = tokens.where(F.substring("term", 1, 1).isin(firsts))
        wanted = None
    if analyzer.stem or analyzer.wordforms:
        m = term_map(tokens, analyzer)
        m = m.where(F.col("stem").isin(terms)) if wanted is None else m.join(
            wanted.withColumnRenamed("term", "stem"), "stem", "left_semi")
        tokens = tokens.join(m.select("term", "stem"), "term").select("id", "dl", F.col("stem").alias("term"))
    else:
        tokens = tokens.where(F.col("term").isin(terms)) if wanted is None else tokens.join(wanted, "term", "left_semi")
    return tokens.groupBy("id", "dl", "term").agg(F.count(F.lit(1)).alias("tf"))


def near_words(docs: DataFrame, terms: list, field: str, analyzer: Analyzer, tokens: Column | None = None) -> Column:
    """A field's words that share their first character with one of ``terms``: stems keep it, so no other word can match."""
    firsts = sorted({t[0] for t in terms})
    return F.filter(token_array(_field_text(docs, field, analyzer)) if tokens is None else tokens,
                    lambda t: F.substring(t, 1, 1).isin(firsts))


def _query_words(docs: DataFrame, terms: list, field: str, analyzer: Analyzer) -> DataFrame:
    """(id, dl, near) for every document: its length and its words that may match, stemmed in place."""
    near = _token_arrays(docs, field, analyzer).select(
        "id", F.size("toks").cast("bigint").alias("dl"), near_words(docs, terms, field, analyzer, F.col("toks")).alias("near"))
    return near.withColumn("near", stem_tokens("near")) if analyzer.stem else near


def _counted(words: DataFrame, terms: list) -> DataFrame:
    """(id, dl, term, tf) of the stemmed words that are query terms."""
    return (words.select("id", "dl", F.explode("near").alias("term")).where(F.col("term").isin(terms))
            .groupBy("id", "dl", "term").agg(F.count(F.lit(1)).alias("tf")))


def query_postings(docs: DataFrame, terms, field: str = "keywordtext", analyzer: Analyzer = PLAIN) -> DataFrame:
    """(id, dl, term, tf) for the documents holding a query term, by the shortest way the analyser allows."""
    if not isinstance(terms, DataFrame) and terms and plain_vocabulary(analyzer):
        return _counted(_query_words(docs, sorted(set(terms)), field, analyzer), sorted(set(terms)))
    return matching_postings(docs, terms, field, analyzer)


def corpus_size(docs: DataFrame, field: str = "keywordtext", analyzer: Analyzer = PLAIN, copies: Column | None = None):
    """(N, avgdl) of a document set, computed as one small aggregate.

    ``copies``, made from ``id``, says how many documents a row stands for, if not one.
    """
    return _mean_length(doc_lengths(docs, field, analyzer).select("dl", (F.lit(1) if copies is None else copies).alias("copies")))


def _mean_length(lengths: DataFrame) -> tuple[int, float]:
    """(N, avgdl) from rows (dl, copies)."""
    row = lengths.agg(F.sum("copies").alias("n"), F.sum(F.col("dl") * F.col("copies")).alias("total")).first()
    n = int(row["n"] or 0)
    return n, float(row["total"] or 0) / max(n, 1)


def bm25_term_weight(tf, dl, df, n, avgdl) -> Column:
    """round(1e6 * idf * tf*(k1+1) / (tf + k1*(1 - b + b*dl/avgdl))) as a long."""
    idf = F.log(F.lit(1.0) + (n - df + F.lit(0.5)) / (df + F.lit(0.5)))
    norm = tf + F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * dl / avgdl)
    return F.round(F.lit(1e6) * idf * tf * F.lit(K1 + 1.0) / norm).cast("bigint")


def term_weights(matches: DataFrame, n, avgdl, copies: Column | None = None) -> DataFrame:
    """Per (id, term) weight, with df counted over ``matches``; n and avgdl are numbers or columns.

    ``copies`` says how many documents a row stands for, if not one.
    """
    df_counts = matches.groupBy("term").agg((F.count(F.lit(1)) if copies is None else F.sum(copies)).alias("df"))
    m = matches.join(df_counts, "term")
    n_col = F.lit(n) if not isinstance(n, Column) else n
    a_col = F.lit(avgdl) if not isinstance(avgdl, Column) else avgdl
    return m.withColumn("w", bm25_term_weight(F.col("tf"), F.col("dl"), F.col("df"), n_col, a_col))


def relevance(docs: DataFrame, terms, field: str = "keywordtext", analyzer: Analyzer = PLAIN,
              stats=None) -> DataFrame:
    """(id, weight) for every document of ``docs`` holding at least one term.

    N, avgdl and df come from ``docs`` itself; pass ``stats=(N, avgdl)`` to reuse
    numbers already computed for the same set.  Without them every document's
    length and matching words are stored first, so texts are analysed once for both.
    """
    if stats is None and not isinstance(terms, DataFrame) and terms and plain_vocabulary(analyzer):
        terms = sorted(set(terms))
        words = _query_words(docs, terms, field, analyzer)
        words = checkpointed(words.withColumn("near", F.filter("near", lambda t: t.isin(terms))))
        matches, stats = _counted(words, terms), _mean_length(words.select("dl", F.lit(1).alias("copies")))
    else:
        matches = query_postings(docs, terms, field, analyzer)
    n, avgdl = stats if stats is not None else corpus_size(docs, field, analyzer)
    if n == 0:
        return matches.select("id", F.lit(0).cast("bigint").alias("weight")).where(F.lit(False))
    w = term_weights(matches, n, avgdl)
    return w.groupBy("id").agg(F.sum("w").cast("bigint").alias("weight"))


def plain_vocabulary(analyzer: Analyzer) -> bool:
    """True when an index term depends only on its surface form (no stopwords or word forms)."""
    return analyzer.stopwords is None and not analyzer.wordforms


def group_key(groupid="groupid", contenttypeid="contenttypeid", fold_blog_comments: bool = True) -> Column:
    """``groupid * 64 + type``; blog comments group under their entry's type."""
    t = F.col(contenttypeid)
    if fold_blog_comments:
        t = F.when(t == C.BLOG_COMMENT, F.lit(C.BLOG_ENTRY)).otherwise(t)
    return F.col(groupid).cast("bigint") * 64 + t.cast("bigint")


def collapse_groups(hits: DataFrame, key: str = "gkey", weight: str = "weight", carry=()) -> DataFrame:
    """The best hit per group: highest weight, then lowest id.

    A max over a struct is an ordinary partial aggregate, so a hot group is
    reduced map-side before the shuffle.
    """
    carried = [c for c in carry if c not in (key, weight, "id")]
    best = F.max(F.struct(F.col(weight).alias("w"), (-F.col("id")).alias("nid"),
                          *[F.col(c).alias(c) for c in carried]))
    return (hits.groupBy(key).agg(best.alias("b"))
            .select(key, (-F.col("b.nid")).alias("id"), F.col("b.w").alias(weight),
                    *[F.col("b." + c).alias(c) for c in carried]))


# Sort names accepted by searches, mapped to the document column they order by.
SORT_COLUMNS = {
    "user": "usernamesort", "defaultuser": "usernamesort", "groupuser": "usernamesort",
    "title": "grouptitlesort", "defaulttitle": "grouptitlesort",
    "dateline": "dateline",
    "defaultdateline": "groupdateline", "groupdateline": "groupdateline", "threadstart": "groupdateline",
    "bglastcomment": "groupdateline",
    "defaultuserid": "userid",
    "forum": "groupparentid",
    "replycount": "replycount", "groupreplycount": "replycount",
    "views": "views", "groupviews": "views",
    "rank": "weight", "relevance": "weight",
    "groupstart": "groupstart", "groupusername": "groupusernamesort",
}
STRING_SORTS = {"usernamesort", "grouptitlesort", "groupusernamesort"}


def sort_order(sort: str = "relevance", direction: str = "desc") -> list[Column]:
    """Ordering for a named sort: strings lower-cased in code-point order, NULLs last, ties by id."""
    if sort not in SORT_COLUMNS:
        raise ValueError(f"unknown sort name: {sort!r}")
    if direction not in ("asc", "desc"):
        raise ValueError(f"unknown sort direction: {direction!r}")
    name = SORT_COLUMNS[sort]
    key = F.lower(F.col(name)) if name in STRING_SORTS else F.col(name)
    key = key.desc_nulls_last() if direction == "desc" else key.asc_nulls_last()
    return [key, F.col("id").asc()]


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Attach a dense 1..n rank in ``order`` without a single-partition window.

    Rows are range-partitioned on the order, sorted within partitions, and
    numbered by their position; per-partition counts (one row per partition,
    so their size is bounded by the partition count) give each partition's
    offset.  The numbered rows are checkpointed first: every evaluation of a
    range partitioning samples its own boundaries, so counts and positions must
    come from the same one.  ``order`` must be a total order (end with a unique
    key), and ``df`` should be narrow.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    numbered = checkpointed(numbered)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))).fillna(0, ["_offset"]).select("_part", "_offset")
    out = numbered.join(F.broadcast(offsets), "_part")
    return (out.withColumn(rank_col, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_mid", "_part", "_local", "_offset"))


def top_k(hits: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with ranks 1..k; at most k rows ever reach one task."""
    limited = hits.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def site_limit(maxresults: int | None) -> int:
    """The site's result cap if positive, else the default cap."""
    return maxresults if maxresults and maxresults > 0 else C.DEFAULT_MAX_RESULTS


def dense_ordinals(values: DataFrame, value_col: str, out_col: str = "ordinal") -> DataFrame:
    """1-based dense ordinal of each distinct value in binary order, computed range-partitioned."""
    distinct_values = values.select(value_col).distinct()
    return global_rank(distinct_values, [F.col(value_col).asc()], out_col)


def sort_ordinals(docs: DataFrame, column: str = "grouptitlesort") -> DataFrame:
    """(id, ordinal): each document's sort string replaced by its dense position (NULL as '')."""
    keyed = docs.select("id", F.coalesce(F.col(column), F.lit("")).cast("binary").alias("_v"))
    ords = dense_ordinals(keyed, "_v")
    return keyed.join(ords, "_v").select("id", "ordinal")


def shape_results(hits: DataFrame) -> DataFrame:
    """Result tuples (type, item id, group id); blog entries and comments become (8, NULL, blog id)."""
    blog = F.col("contenttypeid").isin(C.BLOG_ENTRY, C.BLOG_COMMENT)
    return hits.select(
        F.when(blog, F.lit(C.BLOG_ENTRY)).otherwise(F.col("contenttypeid")).cast("bigint").alias("contenttypeid"),
        F.when(blog, F.lit(None)).otherwise(F.col("primaryid")).cast("bigint").alias("primaryid"),
        F.col("groupid").cast("bigint").alias("groupid"),
    ).distinct()

"""Text analysis: tokens, exceptions, stopwords, word forms, stems and postings.

Order of analysis: lower-case, clean (the body field only), exceptions,
tokenise, stopwords, word forms, then stem the words that had no word form.
Positions are counted before stopwords are removed.  Stemming runs once per
distinct term: Spark aggregates the vocabulary (partial aggregation shrinks it
map-side), a vectorised UDF stems it, and the result is joined back; adaptive
execution broadcasts the vocabulary when it is small and splits hot terms when
it is not.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from threadsieve.constants import TEXT_FIELDS
from threadsieve.functions.cleaning import DEFAULT_RULES, CleaningRules
from threadsieve.functions.stemming import base_or_stem_arrays, posting_batches, stem_arrays, stem_series
from threadsieve.functions.text import exceptions_expression, normalize_query, token_array

# Dictionaries shipped as defaults of the analyser's optional steps.
DEFAULT_EXCEPTIONS = {"wi fi": "wifi", "e mail": "email", "c++": "cplusplus"}
DEFAULT_STOPWORDS = ("the", "and", "a", "of", "to", "is", "it", "in", "on", "for", "и", "в", "не", "на")
DEFAULT_WORDFORMS = {"routers": "router", "drivers": "driver", "fixed": "fix", "works": "work", "broken": "break"}


# Vectorised stemming of batches of distinct terms.  Marked nondeterministic so
# the optimizer never moves a filter on its result below the vocabulary's
# distinct (or infers it across a join), which would stem every token instead
# of every distinct term.
stem_udf = F.pandas_udf(stem_series, StringType()).asNondeterministic()
# Whole token arrays, each distinct word of a batch stemmed once.
stem_tokens = F.pandas_udf(stem_arrays, ArrayType(StringType())).asNondeterministic()


@dataclass(frozen=True)
class Analyzer:
    """Settings of the analyser shared by documents and queries.

    ``exceptions`` map phrases to keywords, ``stopwords`` is a list or a
    one-column DataFrame (``term``), ``wordforms`` a dict or a DataFrame
    (``form``, ``base``).  Dictionaries are off by default; stemming is on.
    """

    rules: CleaningRules = DEFAULT_RULES
    clean_fields: tuple = ("keywordtext",)
    exceptions: dict | None = None
    stopwords: object = None
    wordforms: object = None
    stem: bool = True
    fields: tuple = TEXT_FIELDS


PLAIN = Analyzer()


def field_text(docs: DataFrame, analyzer: Analyzer = PLAIN, carry=(), name: str = "text", made=lambda text: text) -> DataFrame:
    """(id, carried columns..., field, text) for each analysed field, after clean-up and exceptions.

    ``made`` may turn the text into something else, then called ``name``.  It is
    computed once here, however often later steps use it.
    """
    parts = []
    for field_name in analyzer.fields:
        text = F.lower(F.col(field_name))
        if field_name in analyzer.clean_fields:
            text = analyzer.rules.apply(text)
        if analyzer.exceptions:
            text = exceptions_expression(text, analyzer.exceptions)
        parts.append(F.struct(F.lit(field_name).alias("field"), made(text).alias(name)))
    return docs.select("id", *carry, F.inline(F.array(*parts)))


def field_arrays(docs: DataFrame, analyzer: Analyzer = PLAIN, carry=()) -> DataFrame:
    """(id, carried columns..., field, toks, dl): each field's token array, built once, and its length."""
    arrays = field_text(docs, analyzer, carry, "toks", token_array)
    return arrays.select("id", *carry, "field", "toks", F.size("toks").cast("bigint").alias("dl"))


def tokenize(docs: DataFrame, analyzer: Analyzer = PLAIN) -> DataFrame:
    """One row per document, field and token position (from 1): (id, field, pos, term)."""
    t = field_text(docs, analyzer)
    return (t.select("id", "field", F.posexplode(token_array("text")).alias("p", "term"))
            .select("id", "field", (F.col("p") + 1).cast("int").alias("pos"), "term"))


def field_lengths(docs: DataFrame, analyzer: Analyzer = PLAIN) -> DataFrame:
    """Tokens per document and field; fields without tokens have no row."""
    return field_text(docs, analyzer, name="dl", made=lambda text: F.size(token_array(text)).cast("bigint")).where(F.col("dl") > 0)


def remove_stopwords(tokens: DataFrame, stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """Drop stopword tokens, keeping the other tokens' positions."""
    if stopwords is None:
        return tokens
    if isinstance(stopwords, DataFrame):
        return tokens.join(stopwords.select(F.col(stopwords.columns[0]).alias("term")).distinct(), "term",
                           "left_anti").select(*tokens.columns)
    words = sorted(set(stopwords))
    if not words:
        return tokens
    return tokens.where(~F.col("term").isin(words))


def _forms_frame(spark, wordforms) -> DataFrame:
    if isinstance(wordforms, DataFrame):
        return wordforms.select(F.col("form").alias("term"), F.col("base"))
    rows = sorted(dict(wordforms).items())
    return spark.createDataFrame(rows, "term string, base string")


def vocabulary(tokens: DataFrame) -> DataFrame:
    """Distinct terms of a token table."""
    return tokens.select("term").distinct()


def stem_terms(terms: DataFrame) -> DataFrame:
    """(term, stem) for each distinct term: English and Russian stems for 4+ character words."""
    return terms.select("term").distinct().select("term", stem_udf("term").alias("stem"))


def term_map(tokens: DataFrame, analyzer: Analyzer = PLAIN) -> DataFrame:
    """(term, index term, mapped) for the vocabulary: word form if listed, else the stem."""
    vocab = vocabulary(tokens)
    if analyzer.wordforms:
        forms = _forms_frame(tokens.sparkSession, analyzer.wordforms)
        v = vocab.join(forms, "term", "left")
        stemmed = stem_udf("term") if analyzer.stem else F.col("term")
        return v.select("term", F.coalesce("base", stemmed).alias("stem"), F.col("base").isNotNull().alias("mapped"))
    if analyzer.stem:
        return stem_terms(vocab).withColumn("mapped", F.lit(False))
    return vocab.select("term", F.col("term").alias("stem"), F.lit(False).alias("mapped"))


def apply_wordforms(tokens: DataFrame, wordforms=DEFAULT_WORDFORMS, stem: bool = True) -> DataFrame:
    """Replace listed forms by their base, stem the rest: (id, field, pos, term, mapped)."""
    m = term_map(tokens, Analyzer(wordforms=wordforms, stem=stem))
    return (tokens.join(m, "term")
            .select("id", "field", "pos", F.col("stem").alias("term"), "mapped"))


def _in_place(analyzer: Analyzer) -> bool:
    """Whether the analyser needs no table of word forms to be joined."""
    return analyzer.stem and not isinstance(analyzer.wordforms, DataFrame)


def _inverts_in_place(analyzer: Analyzer) -> bool:
    """Whether the analyser joins no table of words at all."""
    return _in_place(analyzer) and not isinstance(analyzer.stopwords, DataFrame)


def _stemmed_in_place(arrays: DataFrame, analyzer: Analyzer) -> DataFrame:
    """One row per token of ``toks`` with its position and stem, stopwords dropped, other columns kept.

    The arrays are stemmed where they are, so no token is shuffled or joined;
    listed word forms become their base instead.
    """
    convert = (F.pandas_udf(base_or_stem_arrays(dict(analyzer.wordforms)), ArrayType(StringType())).asNondeterministic()
               if analyzer.wordforms else stem_tokens)
    keep = [c for c in arrays.columns if c != "toks"]
    pairs = arrays.withColumn("stems", convert("toks")).select(*keep, F.posexplode(F.arrays_zip("toks", "stems")).alias("p", "t"))
    tokens = pairs.select(*keep, (F.col("p") + 1).cast("int").alias("pos"), F.col("t.toks").alias("term"), F.col("t.stems").alias("stem"))
    return remove_stopwords(tokens, analyzer.stopwords).withColumn("term", F.col("stem")).drop("stem")


def _inverted_in_place(arrays: DataFrame, analyzer: Analyzer) -> DataFrame:
    """One row per distinct term of ``toks`` with tf and its ascending positions, other columns kept.

    A document's tokens are grouped where they are, so neither tokens nor terms
    are shuffled.
    """
    kept = StructType([StructField(f.name, f.dataType) for f in arrays.schema if f.name != "toks"])
    found = kept.add("term", StringType()).add("tf", LongType()).add("positions", ArrayType(IntegerType()))
    return arrays.mapInArrow(posting_batches(dict(analyzer.wordforms or {}), analyzer.stopwords or ()), found)


def index_tokens(docs: DataFrame, analyzer: Analyzer = PLAIN) -> DataFrame:
    """Tokens after every analyser step: (id, field, pos, term) with index terms."""
    if _in_place(analyzer):
        arrays = field_text(docs, analyzer).select("id", "field", token_array("text").alias("toks"))
        return _stemmed_in_place(arrays, analyzer).select("id", "field", "pos", "term")
    tokens = remove_stopwords(tokenize(docs, analyzer), analyzer.stopwords)
    if not analyzer.wordforms:
        return tokens
    m = term_map(tokens, analyzer)
    return tokens.join(m, "term").select("id", "field", "pos", F.col("stem").alias("term"))


def build_postings(docs: DataFrame, analyzer: Analyzer = PLAIN, keep_type: bool = True) -> DataFrame:
    """Invert the fields: one row per (id, field, term) with tf and the ascending positions."""
    if _inverts_in_place(analyzer):
        post = _inverted_in_place(field_text(docs, analyzer, name="toks", made=token_array), analyzer)
    else:
        post = (index_tokens(docs, analyzer).groupBy("id", "field", "term")
                .agg(F.count(F.lit(1)).alias("tf"), F.array_sort(F.collect_list("pos")).alias("positions")))
    if keep_type:
        post = post.withColumn("contenttypeid", F.pmod(F.col("id"), F.lit(64)).cast("bigint"))
        return post.select("id", "contenttypeid", "field", "term", "tf", "positions")
    return post


INDEX_CARRY = ("contenttypeid", "visible")


def index_postings(docs: DataFrame, analyzer: Analyzer = PLAIN) -> DataFrame:
    """Postings as the published index stores them: (id, contenttypeid, visible, field, dl, term, tf, positions).

    Each row also carries its document's type, visibility and field length, so a
    search reads only the postings of its terms and needs no join for scoring.
    """
    arrays = field_arrays(docs, analyzer, INDEX_CARRY)
    if _inverts_in_place(analyzer):
        grouped = _inverted_in_place(arrays, analyzer)
    else:
        if _in_place(analyzer):
            tokens = _stemmed_in_place(arrays, analyzer)
        else:
            tokens = arrays.select("id", *INDEX_CARRY, "field", "dl",
                                   F.posexplode("toks").alias("p", "term")).withColumn("pos", (F.col("p") + 1).cast("int"))
            tokens = remove_stopwords(tokens, analyzer.stopwords)
            if analyzer.wordforms:
                m = term_map(tokens.select("term"), analyzer)
                tokens = tokens.join(m.select("term", "stem"), "term").withColumn("term", F.col("stem"))
        grouped = tokens.groupBy("id", *INDEX_CARRY, "field", "dl", "term").agg(
            F.count(F.lit(1)).alias("tf"), F.array_sort(F.collect_list("pos")).alias("positions"))
    return grouped.select("id", F.col("contenttypeid").cast("bigint"), F.col("visible").cast("bigint"), "field", "dl",
                          "term", "tf", "positions")


def field_statistics(docs: DataFrame, analyzer: Analyzer = PLAIN) -> DataFrame:
    """(contenttypeid, visible, field, docs, total_length) of the live documents: what BM25 needs of a corpus.

    One small row per type, visibility and field; a search sums the rows of the
    types it reads to get N and the mean field length.
    """
    live = docs.where(F.col("deleted") == F.lit(False))
    arrays = field_arrays(live, analyzer, INDEX_CARRY)
    return (arrays.groupBy(F.col("contenttypeid").cast("bigint").alias("contenttypeid"),
                           F.col("visible").cast("bigint").alias("visible"), "field")
            .agg(F.count(F.lit(1)).alias("docs"), F.sum("dl").cast("bigint").alias("total_length")))


def term_statistics(postings: DataFrame) -> DataFrame:
    """Per field and term: documents holding it (df) and total occurrences (cf)."""
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("cf"))


def query_terms_frame(spark, texts: DataFrame | str, analyzer: Analyzer = PLAIN, text_col: str = "q",
                      key_cols=()) -> DataFrame:
    """Analyse query strings like documents: normalise, exceptions, tokenise, stopwords, forms, stems.

    Returns distinct (key..., term) rows.  ``texts`` may be one string or a frame of queries.
    """
    if isinstance(texts, str):
        texts = spark.createDataFrame([(texts,)], f"{text_col} string")
    keys = list(key_cols)
    norm = normalize_query(F.col(text_col))
    if analyzer.exceptions:
        norm = exceptions_expression(norm, analyzer.exceptions)
    tokens = (texts.select(*keys, F.posexplode(token_array(norm)).alias("pos", "term"))
              .withColumn("id", F.lit(0)).withColumn("field", F.lit("q")))
    tokens = remove_stopwords(tokens, analyzer.stopwords)
    if analyzer.stem or analyzer.wordforms:
        m = term_map(tokens, analyzer)
        tokens = tokens.join(m, "term").select(*keys, F.col("stem").alias("term"))
    return tokens.select(*keys, "term").distinct()


def query_terms(spark, text: str, analyzer: Analyzer = PLAIN) -> list[str]:
    """The distinct index terms of one query, as a small list used for pushed-down filters."""
    if text is None or not text.strip():
        return []
    rows = query_terms_frame(spark, text, analyzer).collect()
    return sorted(r.term for r in rows)

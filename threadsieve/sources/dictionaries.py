"""Analyser dictionaries read from plain list files.

Stopword files hold one word per line (blank lines, padding and repeats are
tolerated); exception files hold ``phrase => keyword`` lines; word-form files
hold ``form > base`` lines.  Each becomes a clean, distinct DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadsieve.functions.text import token_array
from threadsieve.operators.analysis import Analyzer


def _lines(spark: SparkSession, paths) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(F.trim(F.regexp_replace("value", "[\\t\\r]", " ")).alias("line"))


def load_stopwords(spark: SparkSession, paths) -> DataFrame:
    """(term) from stopword files, lower-cased and distinct."""
    words = _lines(spark, paths).select(F.explode(F.split("line", " +")).alias("w"))
    return words.select(F.lower("w").alias("term")).where(F.col("term") != "").distinct()


def _pairs(spark: SparkSession, paths, sep: str, left: str, right: str) -> DataFrame:
    lines = _lines(spark, paths).where(F.col("line").contains(sep))
    parts = lines.select(F.split("line", F.lit(sep), 2).alias("p"))
    out = parts.select(F.lower(F.trim(F.regexp_replace(F.col("p")[0], " +", " "))).alias(left),
                       F.lower(F.trim(F.col("p")[1])).alias(right))
    # A repeated entry keeps its smallest value, so the result does not depend on file order.
    return out.where((F.col(left) != "") & (F.col(right) != "")).groupBy(left).agg(F.min(right).alias(right))


def load_exceptions(spark: SparkSession, paths) -> DataFrame:
    """(phrase, keyword) from ``phrase => keyword`` lines."""
    return _pairs(spark, paths, "=>", "phrase", "keyword")


def load_wordforms(spark: SparkSession, paths) -> DataFrame:
    """(form, base) from ``form > base`` lines."""
    return _pairs(spark, paths, ">", "form", "base")


def load_dictionaries(spark: SparkSession, stopwords=None, exceptions=None, wordforms=None) -> dict:
    """Whichever dictionaries are given, as DataFrames keyed by kind."""
    out = {}
    if stopwords:
        out["stopwords"] = load_stopwords(spark, stopwords)
    if exceptions:
        out["exceptions"] = load_exceptions(spark, exceptions)
    if wordforms:
        out["wordforms"] = load_wordforms(spark, wordforms)
    return out


def dictionary_rows(dicts: dict) -> DataFrame:
    """The loaded dictionaries as one (kind, entry, value) table."""
    frames = []
    if "stopwords" in dicts:
        frames.append(dicts["stopwords"].select(F.lit("stopword").alias("kind"), F.col("term").alias("entry"),
                                                F.lit(None).cast("string").alias("value")))
    if "exceptions" in dicts:
        frames.append(dicts["exceptions"].select(F.lit("exception").alias("kind"), F.col("phrase").alias("entry"),
                                                 F.col("keyword").alias("value")))
    if "wordforms" in dicts:
        frames.append(dicts["wordforms"].select(F.lit("wordform").alias("kind"), F.col("form").alias("entry"),
                                                F.col("base").alias("value")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_wordforms(spark: SparkSession, paths, out_path: str | None = None) -> DataFrame:
    """Merge compressed per-language word-form files into one sorted (form, base) table.

    Spark reads gzipped text directly; a later file's entry for the same form
    does not override an earlier one: the smallest base wins, so the result does
    not depend on file order.
    """
    lines = _lines(spark, paths).where(F.col("line").contains(">"))
    parts = lines.select(F.split("line", F.lit(">"), 2).alias("p")).select(
        F.lower(F.trim(F.col("p")[0])).alias("form"), F.lower(F.trim(F.col("p")[1])).alias("base"))
    merged = (parts.where((F.col("form") != "") & (F.col("base") != ""))
              .groupBy("form").agg(F.min("base").alias("base")))
    merged = merged.orderBy("form")
    if out_path:
        merged.write.mode("overwrite").parquet(out_path)
        return spark.read.parquet(out_path).orderBy("form")
    return merged


def site_dictionaries(lines: DataFrame) -> DataFrame:
    """The site's word lists from a table of their lines: (kind, entry, value).

    ``lines`` has (lineid, kind, line) with kind 'stopwords' (a word),
    'exceptions' (``phrase => keyword``) or 'wordforms' (``form > base``).
    Words, forms and bases stand as the single token that texts yield for them;
    lines that lack a part, or yield no or several tokens, are skipped.  Of
    lines for the same entry the one with the lowest lineid counts.
    """
    def trimmed(text: Column) -> Column:
        return F.regexp_replace(text, r"^\s+|\s+$", "")

    def token(text: Column) -> Column:
        return F.when(F.size(token_array(text)) == 1, token_array(text)[0])

    line, none = F.lower("line"), F.lit(None).cast("string")
    parts = F.when(F.col("kind") == "exceptions", F.split(line, "=>", 2)).when(F.col("kind") == "wordforms", F.split(line, ">", 2)).otherwise(F.array(line))
    left, right = trimmed(F.get("parts", F.lit(0))), trimmed(F.get("parts", F.lit(1)))
    read = lines.select("lineid", "kind", parts.alias("parts")).select(
        "lineid", "kind", left.alias("left"), right.alias("right"))
    phrase = F.when(F.length("left") > 0, F.regexp_replace("left", " +", " "))
    read = read.select("lineid", F.regexp_replace("kind", "s$", "").alias("kind"),
                       F.when(F.col("kind") == "exceptions", phrase).otherwise(token(F.col("left"))).alias("entry"),
                       F.when(F.col("kind") == "exceptions", F.when(F.length("right") > 0, F.col("right")))
                       .when(F.col("kind") == "wordforms", token(F.col("right"))).otherwise(none).alias("value"))
    usable = read.where(F.col("entry").isNotNull() & (F.col("value").isNotNull() | (F.col("kind") == "stopword")))
    return usable.groupBy("kind", "entry").agg(F.min_by("value", "lineid").alias("value"))


def dictionary_analyzer(rows: DataFrame, **settings) -> Analyzer:
    """An analyser that uses the lists of a (kind, entry, value) table; hand-kept lists fit in memory."""
    lists = {"stopword": {}, "exception": {}, "wordform": {}}
    for row in rows.collect():
        lists[row["kind"]][row["entry"]] = row["value"]
    return Analyzer(exceptions=lists["exception"] or None, stopwords=sorted(lists["stopword"]) or None, wordforms=lists["wordform"] or None, **settings)

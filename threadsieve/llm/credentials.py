"""Credentials in texts, judged by who owns them across the whole corpus.

Patterns find candidate secrets.  Each candidate's hash is counted over the
distinct repositories and owners that hold it: a value that many owners share
is an example copied from documentation, a value that only one or two have
looks live.  Everything is DataFrame operations; the texts are read once, and
only spans and hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsieve.llm.expressions import apart_from, bind, count_kind, matches, span_list
from threadsieve.llm.lineage import cut

ASSIGN = (r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"
          r"|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}+"
#: Long mixed tokens without a keyword: only their ownership tells a credential from an identifier.
OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z_-]*+[0-9])(?=[0-9a-z_-]*+[A-Z])(?=[0-9A-Z_-]*+[a-z])[A-Za-z0-9_-]{24,}+(?![+/=.@])"

BASE_KINDS = ("assign", "access", "hex")
#: A value held by at least this many owners is a copied example.
EXAMPLE_OWNERS = 3


def _secret(span: Column) -> Column:
    """The secret part of a match: without the keyword, quotes and equals sign."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGN, 1)).otherwise(span["value"])


def _candidates(text: Column) -> Column:
    base = F.concat(
        F.filter(matches(text, ASSIGN, "assign", 0), lambda s: F.length(_secret(s)) >= 12),
        F.filter(F.when(text.contains("AKIA"), matches(text, ACCESS, "access", 1)).otherwise(F.array()), lambda s: F.length(s["value"]) >= 18),
        matches(text, HEX, "hex", 2),
    )
    spans = bind(base, lambda b: F.concat(b, bind(matches(text, OPAQUE, "opaque", 3), lambda opaque: apart_from(opaque, b))))
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["rank"].alias("rank"),
        F.sha2(_secret(s), 256).alias("secret_sha256")))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 repository_column: str = "doc_id", owner_column: str = "source") -> DataFrame:
    """Secrets of every row, each with its owners across all rows.

    Returns ``(doc_id, secrets)`` for every input row; ``secrets`` lists spans
    ``(start, end, kind, rank, secret_sha256, repositories, owners, live)`` in
    code points.  ``live`` is false for values that at least three owners hold.
    Keyword assignments, access keys and long hexadecimal runs are always
    listed, opaque tokens only if live.  The secrets themselves are not returned.

    A null or empty text has no secrets; rows with a null owner or repository
    count as one unnamed owner or repository; repeated rows are reported each
    and counted once.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = cut(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
        _candidates(text).alias("spans")))
    listed = found.select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn("secret_sha256", F.col("span.secret_sha256"))
    owned = (listed.select("secret_sha256", "owner", "repository").distinct()
             .groupBy("secret_sha256", "owner").agg(F.count("*").alias("repositories"))
             .groupBy("secret_sha256").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))
    span = F.col("span")
    judged = (listed.join(owned, "secret_sha256").withColumn("live", F.col("owners") < EXAMPLE_OWNERS)
              .where(F.col("live") | (span["kind"] != "opaque"))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"), span["rank"].alias("rank"),
                  "secret_sha256", "repositories", "owners", "live"))).alias("secrets")))
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def summarize_secrets(found: DataFrame) -> DataFrame:
    """Per row: counts of the base kinds, a digest of their spans, all spans as text, and how many look live."""
    spans = F.col("secrets")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"))

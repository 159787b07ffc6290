"""Search-engine XML feed: the schema, one element per document, then the kill list.

The feed is written by Spark as ordered part files: a global sort on
(section, id) puts the header and schema in the first part, documents in id
order after it, and the kill list and footer last, so concatenating the parts
in name order yields one well-formed XML document.  Text is escaped inside the
executors with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsieve.session import checkpointed

# Characters XML 1.0 does not allow in text, removed before escaping.
_INVALID_XML = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]"

_ATTR_TYPES = {"bigint": "bigint", "int": "int", "boolean": "bool", "string": "string", "double": "float",
               "array<bigint>": "multi"}


def xml_escape(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, _INVALID_XML, "")
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def _schema_lines(docs: DataFrame, fields) -> list[str]:
    lines = ['<?xml version="1.0" encoding="utf-8"?>', "<docset>", "<schema>"]
    for f in fields:
        lines.append(f'<field name="{f}"/>')
    for sf in docs.schema.fields:
        if sf.name in fields or sf.name == "id":
            continue
        t = _ATTR_TYPES.get(sf.dataType.simpleString(), "string")
        lines.append(f'<attr name="{sf.name}" type="{t}"/>')
    lines.append("</schema>")
    return lines


def _element(name: str, value: Column) -> Column:
    return F.when(value.isNull(), F.lit("")).otherwise(F.concat(F.lit(f"<{name}>"), value, F.lit(f"</{name}>")))


def export_feed(docs: DataFrame, kill: DataFrame | None, path: str, fields=("grouptitle", "keywordtext"),
                partitions: int | None = None) -> None:
    """Write ``docs`` (with an ``id``) and the kill list (``id``) as one ordered XML feed under ``path``."""
    spark = docs.sparkSession
    body = []
    for sf in docs.schema.fields:
        if sf.name == "id":
            continue
        v = F.col(sf.name)
        if sf.dataType.simpleString().startswith("array"):
            v = F.array_join(v.cast("array<string>"), " ")
        elif sf.dataType.simpleString() == "boolean":
            v = v.cast("int").cast("string")
        else:
            v = v.cast("string")
        body.append(_element(sf.name, xml_escape(v)))
    doc_lines = docs.select(
        F.lit(1).alias("section"), F.col("id").cast("bigint").alias("id"),
        F.concat(F.lit('<document id="'), F.col("id").cast("string"), F.lit('">'), *body,
                 F.lit("</document>")).alias("value"))
    header = spark.createDataFrame([(0, i, line) for i, line in enumerate(_schema_lines(docs, fields))],
                                   "section int, id bigint, value string")
    parts = [header, doc_lines]
    if kill is not None:
        parts.append(spark.createDataFrame([(2, -1, "<killlist>")], "section int, id bigint, value string"))
        parts.append(kill.select(F.lit(2).alias("section"), F.col("id").cast("bigint").alias("id"),
                                 F.concat(F.lit("<id>"), F.col("id").cast("string"), F.lit("</id>")).alias("value")))
        parts.append(spark.createDataFrame([(3, 0, "</killlist>")], "section int, id bigint, value string"))
    parts.append(spark.createDataFrame([(4, 0, "</docset>")], "section int, id bigint, value string"))
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p.select(F.col("section").cast("int"), "id", "value"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning reads its input several times, so the lines are made once and stored.
    (checkpointed(lines).repartitionByRange(n, "section", "id").sortWithinPartitions("section", "id")
     .select("value").write.mode("overwrite").text(path))


def read_feed(spark, path: str) -> DataFrame:
    """(id, kind) of what a feed holds, read back line by line.

    Every document starts a line with ``<document id="N">`` and every killed id
    is a line ``<id>N</id>``; text inside elements is escaped, so neither can
    appear inside a value.
    """
    lines = spark.read.text(path)
    docs = lines.where(F.col("value").startswith('<document id="')).select(
        F.regexp_extract("value", '^<document id="([0-9]+)">', 1).cast("bigint").alias("id"),
        F.lit("document").alias("kind"))
    kills = lines.where(F.col("value").rlike("^<id>[0-9]+</id>$")).select(
        F.regexp_extract("value", "^<id>([0-9]+)</id>$", 1).cast("bigint").alias("id"), F.lit("kill").alias("kind"))
    return docs.unionByName(kills)

"""Publishing an index without a table format: immutable versions, marker last.

Layout under ``root/<kind>/`` (kind is ``main`` or ``delta``):

  v=<version>/documents/contenttypeid=N/...   documents, partitioned by type
  v=<version>/postings/contenttypeid=N/...    postings; each file is sorted by term and covers some documents whole
  v=<version>/killlist/...                    ids the version hides in main (delta only)
  v=<version>/_commit/                         written last: counts, cutoff, marks
  _active/v=<version>/                         written to switch readers to the version

Readers take the highest activated version whose commit marker is complete,
so they see either the old or the new version, never a partial one.  Writing
a version that is already committed does nothing, which makes replays safe.
"""

from __future__ import annotations

import json
import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadsieve.session import setting

#: Bytes of written documents whose postings one task makes: few enough to sort them in memory.
SEGMENT_BYTES = 16 << 20


def has_output(spark: SparkSession, path: str, fmt: str = "text") -> bool:
    """True when ``path`` holds the finished output of a write.

    A write that failed part-way leaves only its ``_temporary`` folder, which
    readers skip, so an unfinished write reads as empty.
    """
    try:
        return bool(spark.read.format(fmt).load(path).limit(1).collect())
    except AnalysisException:
        return False


def _versions_under(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the ``v=<version>`` folders matched by ``pattern`` that hold finished marker files."""
    try:
        files = spark.read.text(pattern).select(F.col("_metadata.file_path").alias("p")).distinct().collect()
    except AnalysisException:
        return []
    return sorted({m.group(1) for m in (re.search(r"/v=([^/]+)/", r["p"]) for r in files) if m})


def new_version() -> str:
    """A version name that sorts by creation time."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, kind: str, version: str) -> str:
    return f"{root.rstrip('/')}/{kind}/v={version}"


def is_committed(spark: SparkSession, root: str, kind: str, version: str) -> bool:
    return has_output(spark, version_path(root, kind, version) + "/_commit")


def committed_versions(spark: SparkSession, root: str, kind: str) -> list[str]:
    """Every version of ``kind`` whose commit marker is complete, oldest name first."""
    return _versions_under(spark, f"{root.rstrip('/')}/{kind}/v=*/_commit")


def _write_marker(spark: SparkSession, path: str, info: dict) -> None:
    spark.createDataFrame([(json.dumps(info, sort_keys=True),)], "info string").coalesce(1).write.mode(
        "overwrite").text(path)


def publish_index(docs: DataFrame, postings: DataFrame | None, root: str, kind: str = "main",
                  version: str | None = None, activate: bool = True, kill: DataFrame | None = None,
                  info: dict | None = None, parts: dict | None = None, derive=None) -> str:
    """Write a new version of a main or delta index; switch readers to it only when ``activate``.

    ``parts`` names further small tables stored with the version (such as field
    statistics).  ``derive``, if given, is called with the documents as written
    and returns ``(postings, parts)``: deriving them from the written documents
    means the source joins and clean-up run once, not once per output.

    Postings are sorted where they are made and never shuffled, so a word in
    very many documents spans many files, and a search reads the few pages of
    each file that hold its terms.
    """
    spark = docs.sparkSession
    version = version or new_version()
    base = version_path(root, kind, version)
    if not is_committed(spark, root, kind, version):
        # Each part's schema goes into the commit marker, so an empty part reads back as an empty table.
        schemas = {"documents": docs.schema.json()}
        (docs.write.mode("overwrite").option("parquet.block.size", SEGMENT_BYTES).partitionBy("contenttypeid")
         .parquet(base + "/documents"))
        if derive is not None:
            postings, derived = derive(spark.read.schema(docs.schema).parquet(base + "/documents"))
            parts = dict(parts or {}, **derived)
        if postings is not None:
            schemas["postings"] = postings.schema.json()
            with setting(spark, "spark.sql.files.maxPartitionBytes", SEGMENT_BYTES):
                (postings.sortWithinPartitions("contenttypeid", "term", "id")
                 .write.mode("overwrite").partitionBy("contenttypeid").parquet(base + "/postings"))
        if kill is not None:
            schemas["killlist"] = kill.schema.json()
            kill.write.mode("overwrite").parquet(base + "/killlist")
        for name, part in sorted((parts or {}).items()):
            schemas[name] = part.schema.json()
            part.write.mode("overwrite").parquet(f"{base}/{name}")
        _write_marker(spark, base + "/_commit", dict(info or {}, version=version, kind=kind, schemas=schemas))
    if activate:
        activate_version(spark, root, kind, version)
    return version


def activate_version(spark: SparkSession, root: str, kind: str, version: str) -> None:
    """Make ``version`` the one readers use (it must be committed)."""
    if not is_committed(spark, root, kind, version):
        raise RuntimeError(f"version {version} of {kind} is not committed")
    marker = f"{root.rstrip('/')}/{kind}/_active/v={version}"
    if not has_output(spark, marker):
        _write_marker(spark, marker, {"version": version})


def active_version(spark: SparkSession, root: str, kind: str = "main") -> str | None:
    """The highest activated, committed version, or None."""
    for v in reversed(_versions_under(spark, f"{root.rstrip('/')}/{kind}/_active/v=*")):
        if is_committed(spark, root, kind, v):
            return v
    return None


def commit_info(spark: SparkSession, root: str, kind: str, version: str) -> dict:
    row = spark.read.text(version_path(root, kind, version) + "/_commit").first()
    return json.loads(row["value"])


def _reader(spark: SparkSession, root: str, kind: str, version: str, part: str):
    schema = commit_info(spark, root, kind, version).get("schemas", {}).get(part)
    return spark.read.schema(StructType.fromJson(json.loads(schema))) if schema else spark.read


def read_version(spark: SparkSession, root: str, kind: str, version: str, part: str = "documents") -> DataFrame:
    """One part of a committed version, read with the schema it was written with."""
    return _reader(spark, root, kind, version, part).parquet(version_path(root, kind, version) + "/" + part)


def read_versions(spark: SparkSession, root: str, kind: str, versions: list[str], part: str = "documents") -> DataFrame:
    """One part of several committed versions in one scan, with the version of each row as ``batch``."""
    rows = _reader(spark, root, kind, versions[-1], part).option("recursiveFileLookup", True).parquet(
        *(f"{version_path(root, kind, version)}/{part}" for version in versions))
    rows = rows.withColumn("batch", F.regexp_extract("_metadata.file_path", "/v=([^/]+)/", 1))
    # Folders of several versions do not form one partitioned table, so the type comes from the id.
    return rows.withColumn("contenttypeid", F.pmod("id", F.lit(64)).cast("bigint")) if "contenttypeid" in rows.columns else rows


def read_active(spark: SparkSession, root: str, kind: str = "main", part: str = "documents") -> DataFrame | None:
    v = active_version(spark, root, kind)
    return None if v is None else read_version(spark, root, kind, v, part)

"""The extract's ranged read: inclusive key ranges from the minimum to the maximum key."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(df: DataFrame, key: str):
    """(min, max) of the key, or None for an empty table."""
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def range_count(lo: int, hi: int, step: int) -> int:
    return (hi - lo) // step + 1


def ranged_scan(df: DataFrame, key: str, step: int = 1000, max_partitions: int | None = None) -> DataFrame:
    """Every row with a key in [min, max], read as ranges of ``step`` keys, each range once.

    For file sources the key bounds are pushed to the scan and rows are grouped
    into contiguous key ranges by range partitioning, one or more ranges per task.
    An empty table gives no rows.
    """
    bounds = key_bounds(df, key)
    if bounds is None:
        return df.where(F.lit(False))
    lo, hi = bounds
    spark = df.sparkSession
    ranges = range_count(lo, hi, step)
    cap = max_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    parts = max(1, min(ranges, cap))
    scoped = df.where(F.col(key).between(lo, hi))
    return scoped.repartitionByRange(parts, F.col(key))


def ranged_jdbc_scan(spark: SparkSession, url: str, table: str, key: str, step: int = 1000,
                     properties: dict | None = None, prefix: str = "", max_partitions: int = 10_000) -> DataFrame:
    """Read ``prefix + table`` over JDBC in parallel key ranges between the key's min and max."""
    props = dict(properties or {})
    name = prefix + table
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, f"(SELECT * FROM {name} WHERE 1 = 0) e", properties=props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    parts = max(1, min(math.ceil((hi - lo + 1) / step), max_partitions))
    return spark.read.jdbc(url, name, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=parts,
                           properties=props).where(F.col(key).between(lo, hi))

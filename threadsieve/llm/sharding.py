"""Shards of equal row counts along a Hilbert curve over document metadata.

Text size, source and language are quantised by their quantiles over all
documents and read as coordinates; sorting by the position on a Hilbert curve
keeps documents that are close in all of them together, so a filter on any of
them needs few files.  The sorted run is then cut into shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadsieve.llm.lineage import cut

LEVEL_BITS = 5
SIZE_OVERHEAD = 8


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Positions of points on a Hilbert curve; ``levels`` has a row per dimension (after Skilling, 2004)."""
    x = levels.astype(np.int64).copy()
    dimensions = len(x)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(dimensions):
            swap = (x[0] ^ x[i]) & low
            upper = (x[i] >> bit) & 1 == 1
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= np.where(upper, 0, swap)
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(1, bits):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for row in x:
            index = index << 1 | (row >> bit) & 1
    return index


def _string_bounds(values: DataFrame, name: str) -> list[str]:
    """Whole values of a string column that cut its rows, in sorted order, into levels of like counts."""
    counted = cut(values.groupBy(F.col(name).alias("value")).count().repartitionByRange("value")
                  .withColumn("part", F.spark_partition_id()))
    before, total = [], 0
    for part, rows in sorted((r["part"], r["rows"]) for r in counted.groupBy("part").agg(F.sum("count").alias("rows")).collect()):
        before.append((part, total))
        total += rows
    if not total:
        return []
    offsets = F.broadcast(values.sparkSession.createDataFrame(before, "part int, before long"))
    upto = F.col("before") + F.sum("count").over(Window.partitionBy("part").orderBy("value"))
    levels = 1 << LEVEL_BITS
    found = (counted.join(offsets, "part").withColumn("upto", upto)
             .withColumn("first", F.expr(f"(upto - count) * {levels} div {total}")).withColumn("last", F.expr(f"upto * {levels} div {total}"))
             .where((F.col("last") > F.col("first")) & (F.col("first") < levels - 1)))
    return sorted(r["value"] for r in found.select("value").collect())


def _level(column: Column, bounds: list) -> Column:
    """How many of the bounds lie below a value."""
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < column)) if bounds else F.lit(0)


def assign_shards(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text",
                  dimension_columns: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Shard and place of every row, in the order of a Hilbert curve.

    Returns ``(doc_id, size, text_crc32, curve, shard, slot)``: ``size`` is the
    text's UTF-8 bytes plus eight for the id, ``slot`` counts from 0 in each
    shard.  Shards differ by at most one row.  The curve runs over the text
    size and the given columns.  Null texts are empty, null metadata sorts as
    an empty string, rows with a null id or equal ids are placed each; fewer
    rows than shards leave shards empty.
    """
    raw = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    names = [f"d{k}" for k in range(len(dimension_columns) + 1)]
    narrow = cut(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(raw).cast("long") + SIZE_OVERHEAD).alias("size"), F.crc32(raw).alias("text_crc32"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in zip(dimension_columns, names[1:], strict=True))).withColumn("d0", F.col("size")))

    steps = [k / (1 << LEVEL_BITS) for k in range(1, 1 << LEVEL_BITS)]
    sizes = narrow.agg(F.percentile_approx("d0", steps, 10_000)).first()[0]
    bounds = [sorted(set(sizes or [])), *(_string_bounds(narrow, n) for n in names[1:])]

    @F.pandas_udf("long")
    def curve(levels: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(levels.to_numpy().T, LEVEL_BITS))

    levels = F.struct(*(_level(F.col(n), b).alias(n) for n, b in zip(names, bounds, strict=True)))
    placed = cut(
        narrow.select("doc_id", "size", "text_crc32", curve(levels).alias("curve"))
        .repartitionByRange("curve", "doc_id", "text_crc32").sortWithinPartitions("curve", "doc_id", "text_crc32")
        .withColumn("row", F.monotonically_increasing_id()))
    part, within = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    # One row per partition: the rows before it.
    counts = sorted((r["part"], r["count"]) for r in placed.groupBy(part.alias("part")).count().collect())
    before, total = [], 0
    for number, count in counts:
        before.append((number, total))
        total += count
    offsets = F.broadcast(docs.sparkSession.createDataFrame(before, "part long, before long"))
    position = F.col("before") + within
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    return (placed.join(offsets, part == F.col("part")).withColumn("position", position).withColumn("shard", shard.cast("int"))
            .select("doc_id", "size", "text_crc32", "curve", "shard",
                    F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}").alias("slot")))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write the documents as one folder per shard, in curve order within and across its files; ids must be unique.

    A shard is written by as many tasks as its size asks for.  Folders are
    named by ``shard``, or by ``shard`` and underscores if the documents have
    such a column.
    """
    name = "shard"
    while name in docs.columns:
        name += "_"
    places = assigned.select(F.col("doc_id").alias(id_column), F.struct("shard", "slot").alias("_place"))
    placed = docs.join(places, id_column).repartitionByRange("_place").sortWithinPartitions("_place")
    placed.withColumn(name, F.col("_place.shard")).drop("_place").write.partitionBy(name).parquet(path)

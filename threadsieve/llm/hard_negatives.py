"""Hard negatives for contrastive training: rows of other labels that score almost like an anchor's positives.

Every vector is cut into segments, and each segment is summed up by its mean
and its deviation.  For two vectors, the products of the means plus or minus
the products of the deviations bound the score (Cauchy-Schwarz).  Pairs whose
bounds lie outside what an anchor looks for are dropped after a few coarse
segments, more of them after finer ones, and only the rest is scored exactly.

Anchors are a small stated part of the rows.  They meet all rows in blocks of
bounded size, and a task passes on only each anchor's best few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadsieve.llm.lineage import cut

#: Rows and anchors of one block, about.
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 1024
#: Segments per vector, from coarse to fine.
SEGMENTS = (4, 16)
#: Above this part of all pairs, scoring all of them at once is faster than scoring the chosen ones.
DENSE_SHARE = 0.05

_POSITIVES = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
_NONE = -np.inf


def whole_numbers(vectors: pa.ListArray, dimensions: int, scale: float) -> np.ndarray:
    """Vectors as rows of ``floor(scale * x)``; shorter ones are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return matrix


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, scaled so that their products bound the segment's part of a score."""
    size = -(-vectors.shape[1] // segments)
    parts = np.pad(vectors, ((0, 0), (0, size * segments - vectors.shape[1]))).reshape(len(vectors), segments, size)
    mean = parts.mean(axis=2)
    return mean * np.sqrt(size), np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2))


def exact_scores(anchors: np.ndarray, rows: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Scores of the wanted pairs that can lie between ``low`` and ``high`` of their anchor; all others are minus infinity."""
    at, to = None, None
    for segments in SEGMENTS:
        (mean_a, spread_a), (mean_r, spread_r) = summaries(anchors, segments), summaries(rows, segments)
        if at is None:
            middle, spread = mean_a @ mean_r.T, spread_a @ spread_r.T
            slack = 1e-9 * (np.abs(middle) + spread) + 1e-6
            at, to = np.nonzero(wanted & (middle + spread + slack >= low[:, None]) & (middle - spread - slack <= high[:, None]))
        else:
            middle, spread = (np.einsum("ij,ij->i", x[at], y[to]) for x, y in ((mean_a, mean_r), (spread_a, spread_r)))
            slack = 1e-9 * (np.abs(middle) + spread) + 1e-6
            near = (middle + spread + slack >= low[at]) & (middle - spread - slack <= high[at])
            at, to = at[near], to[near]
        if len(at) > DENSE_SHARE * wanted.size:
            return np.where(wanted, anchors @ rows.T, _NONE)
    scores = np.full(wanted.shape, _NONE)
    scores[at, to] = np.einsum("ij,ij->i", anchors[at], rows[to])
    return scores


def best(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rank by rank, the anchors that have a row of that rank and the row's column; the first of equal scores wins."""
    scores = scores.copy()
    every = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        column = scores.argmax(axis=1)
        found = scores[every, column] > _NONE
        yield every[found], column[found]
        scores[every, column] = _NONE


def _checked(anchors: np.ndarray, rows: np.ndarray) -> None:
    most = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    if most >= 2 ** 53:
        raise ValueError("components are too large for exact scores; use a smaller scale")


def _find(dimensions: int, scale: float, search, names: list[str]):
    """Run ``search`` on every pair of an anchor block and a row block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                a, r = (batch.column(c).slice(k, 1).flatten() for c in (0, 1))
                order = pa.array(np.argsort(r.field("vec_id").to_numpy(), kind="stable"))
                r = r.take(order)
                anchors, rows = (whole_numbers(x.field("vector"), dimensions, scale) for x in (a, r))
                _checked(anchors, rows)
                ids, labels = ([x.field(c).to_numpy(zero_copy_only=False) for x in (a, r)] for c in ("vec_id", "label"))
                found = list(search(a, anchors, rows, ids, labels[0][:, None] == labels[1]))
                columns = [np.concatenate([f[c] for f in found]).astype(np.int64) if found else [] for c in range(len(names))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def _positives(count: int):
    def search(a, anchors, rows, ids, same):
        wanted = same & (ids[0][:, None] != ids[1])
        # The scores of a few rows with the highest upper bounds tell what a positive has to reach.
        (mean_a, spread_a), (mean_r, spread_r) = summaries(anchors, SEGMENTS[0]), summaries(rows, SEGMENTS[0])
        bound = np.where(wanted, mean_a @ mean_r.T + spread_a @ spread_r.T, _NONE)
        first = np.argpartition(-bound, min(4 * count, len(rows)) - 1, axis=1)[:, :4 * count]
        tried = np.where(np.take_along_axis(wanted, first, axis=1), np.einsum("id,ijd->ij", anchors, rows[first]), _NONE)
        least = np.sort(tried, axis=1)[:, -count] if tried.shape[1] >= count else np.full(len(anchors), _NONE)
        scores = exact_scores(anchors, rows, wanted, least, np.full(len(anchors), np.inf))
        for at, column in best(scores, count):
            yield ids[0][at], ids[1][column], scores[at, column]

    return search


def _negatives(count: int, percent: tuple[int, int]):
    def search(a, anchors, rows, ids, same):
        positives = a.field("positives")
        owner = np.repeat(np.arange(len(anchors)), np.diff(positives.offsets.to_numpy()))
        positive_ids, reached = (positives.flatten().field(c).to_numpy() for c in ("positive_id", "positive_score"))
        # Bounds of all of an anchor's positives together, then those of each.
        low, high = np.full(len(anchors), np.inf), np.full(len(anchors), -np.inf)
        np.minimum.at(low, owner, percent[0] * reached / 100)
        np.maximum.at(high, owner, percent[1] * reached / 100)
        scores = exact_scores(anchors, rows, ~same, low, high)
        kth = np.arange(len(owner)) - np.searchsorted(owner, owner)
        for k in range(kth.max(initial=-1) + 1):
            of = np.flatnonzero(kth == k)
            own, goal = scores[owner[of]], reached[of][:, None]
            fit = np.where((percent[0] * goal <= 100 * own) & (100 * own <= percent[1] * goal), own, _NONE)
            for at, column in best(fit, count):
                yield ids[0][owner[of[at]]], positive_ids[of[at]], reached[of[at]], ids[1][column], fit[at, column]

    return search


def _block_pairs(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of rows; the few anchors are repeated, not the rows.

    The repeated anchors grow with the square of the table, while Spark takes
    them for as small as the anchors themselves.  The merge join keeps them from
    being gathered in the driver and sent to every task.
    """
    def blocks(table: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        count = -(-table.count() // size) or 1
        return (table.groupBy((F.pmod(F.xxhash64("vec_id"), F.lit(count))).cast("int").alias("block"))
                .agg(F.collect_list(F.struct(*table.columns)).alias(name))), count

    many, count = blocks(rows, BLOCK_ROWS, "of_rows")
    few, _ = blocks(anchors, BLOCK_ANCHORS, "of_anchors")
    spread = few.select("of_anchors", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"))
    return spread.join(many.hint("merge"), "block").select("of_anchors", "of_rows")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
                   scale: float = 256, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels that score ``percent`` of the positive's score.

    Components become ``floor(scale * x)``, so scores are whole numbers and the
    same in any order of summation.  An anchor's positives are its best
    ``positives`` other rows of the same label, or all there are; equal scores
    go by smaller id.  A negative's score lies between the two percentages of
    the positive's, ends included.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)`` with rank from 1.  Rows with a null id, label or vector,
    or with a component that is null or not finite, take no part.  Of rows that
    repeat an id, the smallest by label and vector counts.  Shorter vectors are
    filled up with zeros.  Anchors without a positive or negative have no row.
    """
    listed = vectors.select(vectors[id_column].cast("long").alias("vec_id"), vectors[label_column].cast("long").alias("label"),
                            vectors[vector_column].cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = listed.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = cut(usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    dimensions = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def ranked(found: DataFrame, count: int, score: str, row: str, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    def search(anchors: DataFrame, how, schema: str) -> DataFrame:
        names = [field.split()[0] for field in schema.split(", ")]
        return _block_pairs(anchors, rows).mapInArrow(_find(dimensions, scale, how, names), schema)

    near = cut(ranked(search(anchors, _positives(positives), _POSITIVES), positives, "positive_score", "positive_id", "anchor_id"))
    listed_positives = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = anchors.join(listed_positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    far = search(with_positives, _negatives(negatives, percent), _NEGATIVES)
    return (ranked(far, negatives, "negative_score", "negative_id", "anchor_id", "positive_id")
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"))

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadsieve.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def plain(rows, every, positives=5, negatives=3):
    """All pairs, one by one."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, a, own in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, v, label in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fit = [(n, i) for n, i, label in scored if label != own and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(fit[:negatives])]
    return sorted(out)


def made_up(count, dimensions, spread, seed=3):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(4, dimensions))
    labels = random.integers(0, 4, count)
    vectors = (centres[labels] + spread * random.normal(size=(count, dimensions))) / 4
    return [(i, [float(np.float32(x)) for x in v], int(label)) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]


@pytest.mark.parametrize("spread, dimensions", [(0.3, 20), (3.0, 64)])
def test_equals_all_pairs(spark, monkeypatch, spread, dimensions):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 7)
    rows = made_up(400, dimensions, spread)
    # Ties, copies and rows that take no part.
    rows += [(500, rows[0][1], rows[0][2]), (501, rows[0][1], rows[0][2]), (502, rows[10][1], 3 - rows[10][2]), (503, rows[10][1], None), (510, None, 1),
             (520, [float("nan")] * dimensions, 1), (530, [float("inf")] * dimensions, 1), (540, [None] * dimensions, 1), (None, rows[1][1], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = hn.hard_negatives(table.unionByName(table.where("vec_id < 9")), F.col("vec_id") % 10 == 0)
    expected = plain(rows, 10)
    assert len(expected) > 10 and sorted(map(tuple, got.collect())) == expected


def test_bounds_hold():
    random = np.random.default_rng(1)
    a, b = random.integers(-300, 300, (50, 37)).astype(float), random.integers(-300, 300, (60, 37)).astype(float)
    for segments in (1, 4, 16):
        (mean_a, spread_a), (mean_b, spread_b) = hn.summaries(a, segments), hn.summaries(b, segments)
        assert (np.abs(a @ b.T - mean_a @ mean_b.T) <= spread_a @ spread_b.T + 1e-6).all()


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0], 1, None), (1, [1.0], 1, None), (2, [0.8], 2, None)], SCHEMA)
    assert [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 52224)]
    assert hn.hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_repeated_anchors_are_never_broadcast(spark):
    rows = spark.range(60).select(F.col("id").alias("vec_id"), F.lit(1).alias("label"), F.array(F.lit(1.0), F.col("id") / 60).alias("vector"))
    pairs = hn._block_pairs(rows.where("vec_id % 5 = 0"), rows)
    assert pairs.count() == 1
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan

"""Vector searches against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from salescope.llm.collision_search import nearest_by_collisions
from salescope.llm.metric_tree import exact_nearest


def table(spark, x):
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [None, [], [math.nan] * 8, [math.inf] + [0.0] * 7, [None] + [1.0] * 7, [0.0] * 8]
    rows += [(len(rows) + i, v) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: r["rank"]):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def brute(x, q, k):
    scores = x @ x[q]
    order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:k]
    return [(i, scores[i]) for i in order]


def test_metric_tree_is_exact_with_ties(spark):
    x = np.random.default_rng(1).normal(size=(900, 8)).astype(np.float32)
    x[500:700] = x[3]  # many equal vectors
    got = found(exact_nearest(table(spark, x), F.col("vec_id") % 100 == 0, k=10))
    whole = np.append(np.floor(x.astype(float) * 1024), np.zeros((6, 8)), axis=0)
    usable = np.r_[0:900, 905]
    for q in range(0, 900, 100):
        want = [(int(usable[i]), int(s)) for i, s in brute(whole[usable], q, 10)]
        assert got[q] == want


def test_collision_search_finds_nearly_all(spark):
    x = np.random.default_rng(2).normal(size=(3000, 8)).astype(np.float32)
    got = found(nearest_by_collisions(table(spark, x), F.col("vec_id") % 50 == 0, k=20))
    assert len(got) == 60 and all(len(v) == 20 for v in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in brute(x.astype(float), q, 20)}) / 20 for q in got]
    assert np.mean(hits) >= 0.9


def test_fewer_vectors_than_asked_for(spark):
    x = np.eye(3, 8)
    assert [len(v) for v in found(nearest_by_collisions(table(spark, x), F.lit(True))).values()] == [2, 2, 2]
    assert exact_nearest(table(spark, x).limit(0), F.lit(True)).count() == 0

"""Nearest neighbours against comparing every pair. All vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from quire.llm import neighbours
from quire.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<double>"


def exact(rows, k):
    """The k best ids and scores of every row, by (score, id)."""
    found = {}
    for i, v in rows:
        others = sorted((-float(np.dot(v, w)), j) for j, w in rows if j != i)
        found[i] = others[:k]
    return found


def answers(table):
    got = {}
    for r in table.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r["rank"] == len(got[r.query_id])
    return got


def test_recall_of_clustered_vectors_of_different_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 50)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 24))
    rows = [(i, (centres[i % 8] + rng.normal(size=24)) * rng.uniform(0.5, 2)) for i in range(2000)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows], SCHEMA)
    got, want = answers(nearest_neighbours(table, F.col("vec_id") % 10 == 0)), exact(rows, 20)
    assert len(got) == 200
    hits = sum(len({j for _, j in got[i]} & {j for _, j in want[i]}) for i in got)
    assert hits >= 0.95 * 20 * 200
    for i, found in got.items():
        assert found == sorted(found) and len(found) == 20
        scores = {j: np.dot(rows[i][1], rows[j][1]) for _, j in found}
        assert all(abs(scores[j] + s) < 1e-12 for s, j in found)


def test_equal_vectors_ties_and_few_rows(spark):
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [(100, [0.0, 2.0]), (101, [0.5]), (102, [-1.0, -1.0])]
    odd = [(0, [1.0, 0.0]), (200, None), (201, [0.0, 0.0]), (202, [1.0, None]), (203, [float("nan"), 1.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 as shard", "2 as score").repartition(4)
    got = answers(nearest_neighbours(table, F.lit(True)))
    assert set(got) == {i for i, _ in rows}
    assert got[0] == [(-1.0, j) for j in range(1, 21)] and got[30] == [(-1.0, j) for j in range(20)]
    assert got[100][0] == (0.0, 0) and got[102][0] == (0.5, 101)
    few = answers(nearest_neighbours(table.filter("vec_id >= 100"), F.lit(True)))
    assert [j for _, j in few[100]] == [101, 102] and len(few) == 3
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table.filter("vec_id = 100"), F.lit(True)).count() == 0

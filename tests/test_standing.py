"""Standings against a direct solution of the same linear system."""

import numpy as np
import pytest

from quire.operators.standing import author_standing
from quire.plans import reports

SCHEMA = "surname1 string, givenNames1 string, surname2 string, givenNames2 string, articles bigint"


def solved(rows):
    people = sorted({p for r in rows for p in ((r[0], r[1]), (r[2], r[3]))}, key=repr)
    at = {p: i for i, p in enumerate(people)}
    w = np.zeros((len(people), len(people)))
    for a, b, c, d, n in rows:
        w[at[a, b], at[c, d]] = w[at[c, d], at[a, b]] = n
    x = np.linalg.solve(np.eye(len(people)) - 0.85 * w / w.sum(0), np.full(len(people), 0.15 / len(people)))
    return {p: (int((w[i] > 0).sum()), x[i]) for p, i in at.items()}


def check(got, rows):
    want = solved(rows)
    got = {(r.surname, r.givenNames): r for r in got}
    assert got.keys() == want.keys()
    for person, (coauthors, standing) in want.items():
        assert got[person].coauthors == coauthors and got[person].standing == pytest.approx(standing, rel=2e-4)
    assert sum(r.standing for r in got.values()) == pytest.approx(1, rel=1e-3)


def test_star_chain_and_lone_pair(spark):
    star = [("Hub", None, f"Ray{i:02d}", "", 1 + i % 3) for i in range(40)]
    chain = [(f"Link{i}", "A", f"Link{i + 1}", "A", 1000 ** (i % 2)) for i in range(8)]
    rows = star + chain + [("Ray00", "", "Link0", "A", 1), ("Lone", None, "Lone", "", 7)]
    check(author_standing(spark.createDataFrame(rows, SCHEMA)).collect(), rows)


def test_no_pairs(spark):
    assert author_standing(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sample_store(spark, small):
    check(reports.author_standing(spark, small).collect(), [tuple(r) for r in reports.coauthor_pairs(spark, small).collect()])

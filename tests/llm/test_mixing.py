"""Mixing sources: targets by hand, totals near the targets, the same mix on every run."""

from collections import defaultdict

import pytest

from quire.llm.mixing import mix_documents, source_targets, take_mix

SCHEMA = "doc_id bigint, source string, text string"


def made_up(spark):
    rows = []
    for source, n in (("b", 600), ("a", 40), (None, 300), ("c", 5)):
        rows += [(len(rows) + i, source, "w " * (1 + (i * 37) % 90)) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_follow_the_weights_and_stop_at_three_times_a_source(spark):
    sizes = [("x", 1000), ("y", 10), ("z", 100), (None, 90)]
    sized = spark.createDataFrame([(s, n) for s, n in sizes], "source string, size bigint")
    # y may give 30 at most; the other 1170 words are shared 5 : 1 : 5, which puts z (300) and the
    # null source (270) at their limits as well, so x gets the rest
    got = {r.source: r.target for r in source_targets(sized).collect()}
    weights = {"x": 5, "y": 2, "z": 1, None: 5}
    free, left = dict(weights), 1200.0
    want = {}
    while True:
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        above = [s for s in share if share[s] > 3 * dict(sizes)[s]]
        if not above:
            want |= share
            break
        for s in above:
            want[s] = 3.0 * dict(sizes)[s]
            left -= want[s]
            del free[s]
    assert got == pytest.approx(want)


def test_sources_come_near_their_targets(spark):
    docs = made_up(spark)
    rows = mix_documents(docs).collect()
    assert len(rows) == docs.count()
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
    for name in target:
        assert abs(taken[name] - target[name]) <= 90  # the longest document has 90 words
    again = {r.doc_id: r.taken for r in mix_documents(docs.repartition(3)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_the_mix_repeats_and_drops_documents(spark):
    docs = made_up(spark)
    mixed = take_mix(docs.selectExpr("*", "1 as copy", "2 as turn"))
    assert mixed.columns == ["doc_id", "source", "text", "copy", "turn"]
    want = {r.doc_id: r.copies for r in mix_documents(docs).collect() if r.copies}
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == want


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "a", "x y"), (2, "a", ""), (2, "a", "x"), (2, "a", "x")], SCHEMA)
    rows = mix_documents(docs).collect()
    assert len(rows) == 5 and all(r.taken <= 3 * r["size"] for r in rows)
    assert mix_documents(docs.limit(0)).count() == 0 and take_mix(docs.limit(0)).count() == 0
    assert mix_documents(docs.filter("text is null")).first().taken == 0

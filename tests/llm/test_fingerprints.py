"""Sketches against a plain edit of neighbouring texts. All texts are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from quire.llm.fingerprints import containment, fingerprint_documents, merge, sketch

SCHEMA = "doc_id bigint, text string"


def texts(n=300):
    rng = random.Random(3)
    return {i * 7: " ".join(f"w{rng.randrange(400)}é𝄞"[:rng.randrange(2, 7)] for _ in range(rng.randrange(0, 200)))
            for i in range(n)}


def test_edited_copies_and_likeness(spark):
    rows = texts() | {5: "a", 6: "", 8: "b c"}
    got = {r.doc_id: r for r in fingerprint_documents(spark.createDataFrame(list(rows.items()), SCHEMA)).collect()}
    order = sorted(rows, reverse=True)
    for i, k in enumerate(order):
        text, after = rows[k], rows[order[(i + 1) % len(order)]]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[k].n_chars == len(text)
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[k].near_next <= 1
        if len(text) > 400 and len(after) >= half:
            assert 0.2 < got[k].near_edited < 0.85 and got[k].near_next < 0.1


def test_a_passage_is_contained_in_the_long_text_that_quotes_it(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    part = " ".join(f"w{i}" for i in range(700, 900))
    row = spark.createDataFrame([(long, part)], "a string, b string").select(
        sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b")).select(
        containment(F.col("a"), F.col("b")).alias("in"), F.size("a").alias("n"),
        (merge(F.col("a"), F.col("b")) == F.col("a")).alias("merged")).first()
    assert row["in"] == 1.0 and row.merged
    assert 600 < row.n < 900  # a quarter of 2,996 shingles


def test_sketches_and_their_unions_follow_from_all_shingle_hashes(spark):
    rng = random.Random(8)
    words = [[rng.choice("abcdefgh") for _ in range(rng.choice([0, 1, 4, 6, 9, 40]))] for _ in range(80)]
    runs = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in words]
    every = sorted(set().union(*runs))
    table = spark.createDataFrame([(k, list(r)) for k, r in enumerate(every)], "k int, words array<string>")
    columns = [F.get("words", F.lit(i)) for i in range(5)]
    hashes = {every[r.k]: r.h for r in table.select("k", F.shiftrightunsigned(F.xxhash64(*columns), 33).alias("h")).collect()}

    def plain(shingles):
        found = sorted({hashes[s] for s in shingles})
        return [h for h in found if h < 2 ** 29] or found[:1]
    pairs = spark.createDataFrame([(i, " ".join(words[i]), " ".join(words[i - 1])) for i in range(80)], "i int, a string, b string")
    for r in pairs.select("i", sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b")).select(
            "i", "a", merge(F.col("a"), F.col("b")).alias("both"), containment(F.col("a"), F.col("b")).alias("near")).collect():
        a, b = plain(runs[r.i]), plain(runs[r.i - 1])
        assert r.a == a and r.both == plain(runs[r.i] | runs[r.i - 1])
        assert r.near == (len(set(a) & set(b)) / min(len(a), len(b)) if a and b else float(a == b))


def test_odd_rows(spark):
    rows = [(None, "x y z"), (None, None), (3, None), (3, "x y z"), (3, "x y z")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as range", "'t' as tie")
    got = fingerprint_documents(docs).collect()
    assert len(got) == 5
    assert len({r.fingerprint for r in got if r.n_chars}) == 1
    assert fingerprint_documents(docs.limit(0)).count() == 0
    assert fingerprint_documents(docs.filter("doc_id is null")).count() == 2
    one = fingerprint_documents(spark.createDataFrame([(1, "abcd")], SCHEMA)).first()
    assert one.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and one.near_next == 1.0


def test_no_python_in_the_plan(spark):
    plan = fingerprint_documents(spark.createDataFrame([(1, "a")], SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan

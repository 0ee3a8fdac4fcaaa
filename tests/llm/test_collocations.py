"""Collocations against counting every phrase in Python. All texts are made up for the tests."""

import random
import re
from collections import Counter

from quire.llm import collocations
from quire.llm.collocations import find_collocations

SCHEMA = "doc_id bigint, text string, lang string"


def plain_collocations(rows, support, longest, most):
    counts, total = Counter(), Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts[lang or "und", tuple(words[i:i + k])] += 1
    found = {}
    frequent = {key: a for key, a in counts.items() if a >= support and len(key[1]) > 1}
    for (lang, words), a in frequent.items():
        if any(b >= a and other == lang and len(w) > len(words) and f" {' '.join(words)} " in f" {' '.join(w)} "
               for (other, w), b in frequent.items()):
            continue
        n, cuts = total[lang], []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right, n))
    return {(lang, rank, p.decode(), -a, left, right, n, -s) for lang, rows in found.items()
            for rank, (s, a, p, left, right, n) in enumerate(sorted(rows)[:most], 1)}


def made_up_rows(rng, count):
    common = ["of the", "Old MILL", "red fox jumps", "à la carte", "one two three four five six"]
    rows = []
    for i in range(count):
        words = [rng.choice(common) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(80))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", " ", "\x1c"]) for w in words)
        rows.append((i, text, rng.choice(["en", "en", "fr", None])))
    return rows


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    rows = made_up_rows(random.Random(6), 600)
    rows += rows[:50] + [(None, None, "en"), (1, "", None), (2, " .\n", "xx"), (3, "word" * 5000, "en")]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as words", "2 as count").repartition(3)
    for size in (2 << 20, 5000):
        monkeypatch.setattr(collocations, "BYTES_AT_ONCE", size)
        monkeypatch.setattr(collocations, "KEYS_AT_ONCE", size)
        for support, longest, most in ((20, 5, 2000), (9, 3, 25)):
            got = {tuple(r) for r in find_collocations(table, support, longest, most).collect()}
            assert got == plain_collocations(rows, support, longest, most) and len(got) > 20


def test_no_rows_and_products_beyond_64_bits(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    many = 7 * 10**12
    counts = spark.createDataFrame([("en", 0, "", 10**13), ("en", 1, "a", many), ("en", 1, "b", many - 1), ("en", 2, "a b", many - 2)],
                                   "lang string, words int, phrase string, count bigint")
    row = collocations._scored(counts).first()
    assert row.score == 1000 * (many - 2) * 10**13 // (many * (many - 1))

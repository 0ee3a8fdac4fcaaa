"""SimHash groups against comparing every pair. All texts and numbers are made up for the tests."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from quire.llm import simhash
from quire.llm.simhash import drop_near_duplicates, fingerprint, group_near_duplicates, link_fingerprints, near_links


def groups(n, links):
    parent = list(range(n))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(n)]


def near_numbers(rng, n):
    """Random 64-bit numbers, most of them a few bits from another one."""
    values = [rng.getrandbits(64)]
    while len(values) < n:
        v = rng.choice(values) if rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randrange(1, 5)):
            v ^= 1 << rng.randrange(64)
        values.append(v)
    return np.array(sorted(set(values)), np.uint64).view(np.int64)


def all_pairs(values, radius):
    bits = [int(v) & (1 << 64) - 1 for v in values]
    return [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= radius]


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    text = "One two  two\tthree É four One two two"
    words = [w.lower() if w != "É" else w for w in text.split()]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode(), 3) & (1 << 64) - 1 == want
    assert fingerprint(b"", 3) == fingerprint(b" \n", 3) == 0
    assert fingerprint(b"A b", 3) & (1 << 64) - 1 == xxh64_intdigest(b"a b", 42)


def test_bit_sliced_links_equal_all_pairs():
    rng = random.Random(1)
    for radius in (0, 1, 3, 5):
        values = near_numbers(rng, 400)
        units = np.sort(np.array([rng.choice([1, 1, 1, 2, 3, *range(4, 60)]) for _ in values]))
        a, b = near_links(units, values, radius)
        place = {int(v): i for i, v in enumerate(values)}
        got = groups(len(values), [(place[int(x)], place[int(y)]) for x, y in zip(a, b)])
        assert got == groups(len(values), [(i, j) for i, j in all_pairs(values, radius) if units[i] == units[j]])


def test_links_connect_what_all_pairs_connect_also_in_split_buckets(spark, monkeypatch):
    values = near_numbers(random.Random(2), 900)
    want = groups(len(values), all_pairs(values, 3))
    place = {int(v): i for i, v in enumerate(values)}
    table = spark.createDataFrame([(int(v),) for v in values], "fp bigint")
    for tile in (2048, 16):
        monkeypatch.setattr(simhash, "TILE", tile)
        links = [(place[r.a], place[r.b]) for r in link_fingerprints(table, 3).collect()]
        assert groups(len(values), links) == want


def test_groups_of_documents_and_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    other = " ".join(f"v{i}" for i in range(400))
    rows = [(9, text), (4, text + " end"), (12, text.upper()), (3, other), (3, other), (20, None), (21, ""), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as key", "2 as fp")
    got = {r.doc_id: r for r in group_near_duplicates(docs).collect()}
    assert got[9].component_id == got[12].component_id == 4 and got[3].component_id == 3
    assert got[20].fingerprint == "0" * 16 and got[21].component_id == 20
    assert got[None].component_id is None
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["20", "3", "4", "None"]
    assert group_near_duplicates(docs.limit(0)).count() == 0

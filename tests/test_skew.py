"""Hot keys: a third of all rows on one key must give whole, exact results."""

import collections

from pyspark.sql import functions as F

from quire.operators import manifests, text
from quire.plans import jobs
from samples import PREFIX, article_files, manifest_lines, text_files


def test_a_word_that_is_a_third_of_all_tokens(spark):
    contents = {f"j{i % 4}/{i}.txt": ("hot " * 20) + f"w{i} w{i % 7} cold{i % 3}\n" * 2 for i in range(60)}
    files = text_files(spark, contents).repartition(6)
    expected = collections.Counter(w for c in contents.values() for w in c.split())
    assert dict(text.word_count(files).collect()) == dict(expected)
    by_file = {r.word: (r["count"], r.files) for r in text.word_file_counts(files).collect()}
    assert by_file["hot"] == (expected["hot"], 60)


def test_a_path_listed_on_a_third_of_all_lines(spark, scratch):
    hot = f"1 {PREFIX}sample.nxml"
    listing = [hot] * 40 + [f"2 {PREFIX}bom.nxml"] * 3 + [f"3 {PREFIX}p{i}.nxml" for i in range(77)]
    lines = manifest_lines(spark, {"m1": listing[:60], "m2": listing[60:]}).repartition(5)
    store = article_files(spark)
    missing = dict(manifests.missing_files(manifests.relocated_paths(lines), manifests.store_paths(store)).collect())
    assert missing == {f"{PREFIX}p{i}.nxml": 1 for i in range(77)}
    duplicates = {r.path: r.lines for r in manifests.duplicate_paths(manifests.relocated_paths(lines)).collect()}
    assert duplicates == {f"{PREFIX}sample.nxml": 40, f"{PREFIX}bom.nxml": 3}
    table = jobs.xml_to_parquet_job(lines, store, f"{scratch}/t").rows
    counts = dict(table.groupBy("authorSurname").agg(F.count(F.lit(1))).collect())
    assert counts == {"Vale": 43, "Reed": 43, None: 43}

"""Physical plans: Python only where XML or files are read, no shuffle in per-document work,
and pruned scans."""

import os

from pyspark.sql import functions as F

from quire.operators import articles, documents, manifests, text
from quire.operators.path_filter import files_passing
from quire.plans import reports
from quire.plans.jobs import article_rows_for_lines
from samples import PREFIX, article_files, manifest_lines


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_and_manifest_work_stays_in_the_jvm(spark, small):
    for df in (reports.word_count(spark, small), reports.line_frequency(spark, small),
               reports.rewrite_manifest_paths(spark, small), reports.manifest_missing_files(spark, small),
               reports.store_growth_by_month(spark, small)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_article_rows_need_no_shuffle_on_a_partitioned_input(spark):
    files = article_files(spark).repartition(spark.sparkContext.defaultParallelism)
    plan = plan_of(articles.article_author_rows(files).rows)
    # the only exchange is the one made above to partition the input
    assert plan.count("Exchange") == 1 and plan.count("ArrowEvalPython") == 1


def test_word_count_aggregates_before_the_shuffle(spark, small):
    plan = plan_of(reports.word_count(spark, small))
    assert plan.count("HashAggregate") == 2 and "partial_count" in plan


def test_summaries_do_not_read_file_contents(spark, small):
    for df in (reports.list_store_files(spark, small), reports.store_growth_by_month(spark, small),
               reports.journal_corpus_sizes(spark, small), reports.approx_file_size_quantiles(spark, small)):
        assert "content" not in plan_of(df)


def test_manifest_parsing_prunes_nothing_it_needs(spark, small):
    rows = manifests.parse_manifest_space(reports._lines(spark, small))
    plan = plan_of(rows)
    assert "ReadSchema: struct<manifest:string,line_no:bigint,line:string>" in plan
    assert os.path.isdir(small)
    assert "Exchange" not in plan_of(text.read_text_lines(reports._t(spark, small, "text_files")))


def exchanged_columns(df):
    """Output columns of every shuffle exchange in the formatted physical plan."""
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    columns, current = [], None
    for line in text.splitlines():
        if line.startswith("(") and ")" in line:
            current = line.split(")", 1)[1].strip()
        elif line.startswith(("Input", "Output")) and current and "Exchange" in current.split(" ")[0]:
            columns.append(f"{current}: {line}")
    return columns


def rows_for(spark, files, names, monkeypatch, most):
    """The article rows of a listing, fetched with at most ``most`` bytes of paths broadcast as they are."""
    lines = manifest_lines(spark, {"m": [f"1 {PREFIX}{n}" for n in names]})
    monkeypatch.setattr(documents, "LISTING_BROADCAST_BYTES", most)
    return article_rows_for_lines(lines.select("manifest", "line_no", F.substring_index("line", " ", -1).alias("path")), files)


def test_file_bytes_never_cross_the_network(spark, monkeypatch):
    files = article_files(spark).repartition(spark.sparkContext.defaultParallelism).checkpoint()
    for names in (["sample.nxml"], ["sample.nxml", "bom.nxml", "latin.nxml", "nbsp.nxml", "html.nxml"]):
        for most in (1 << 20, 0):
            result = rows_for(spark, files, names, monkeypatch, most)
            moved = exchanged_columns(result.rows) + exchanged_columns(result.quarantine)
            assert any("Exchange" in line for line in moved) and not any("content" in line for line in moved)


def test_short_and_long_listings_give_the_same_rows(spark, monkeypatch):
    files = article_files(spark)
    names = ["sample.nxml", "bom.nxml", "latin.nxml", "nbsp.nxml", "html.nxml", "truncated.nxml", "missing.nxml"]
    for listed in (names, names[:1] + names[-1:]):
        # the first line is repeated on purpose
        short, long = (rows_for(spark, files, listed + listed[:1], monkeypatch, most) for most in (1 << 20, 0))
        assert sorted(map(tuple, short.rows.collect())) == sorted(map(tuple, long.rows.collect())) != []
        assert sorted(map(tuple, short.quarantine.collect())) == sorted(map(tuple, long.quarantine.collect()))


def test_path_filter_keeps_all_listed_files_and_few_others(spark):
    files = spark.range(100_000).select(F.concat(F.lit("store/é "), "id").alias("path"), F.lit("x").alias("block"))
    listed = files.filter("path like '%7'").select("path")
    kept = files_passing(files, listed.union(listed), 10_000)
    assert kept.join(listed, "path", "left_semi").count() == 10_000
    assert kept.count() < 10_000 + 0.01 * 90_000
    assert files_passing(files, listed.limit(0), 0).count() == 0

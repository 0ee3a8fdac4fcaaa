"""Incremental jobs: files arrive in several waves; restarts neither repeat nor skip a file."""

import os

from pyspark.sql import functions as F

from quire.operators import articles, text
from quire.streaming import incremental
from samples import article_files, text_files

CONTENTS = {f"j{i % 3}/{i}.txt": f"alpha beta {i}\nGamma  gamma\tgamma\r\n{'x' * i}\n\n" for i in range(12)}


def land(df, folder, name, parts):
    """Write ``df`` into ``parts`` new files named ``<name>-<n>.parquet`` in ``folder``."""
    rows = df.collect()
    step = max(1, -(-len(rows) // parts))
    for n in range(parts):
        chunk = rows[n * step:(n + 1) * step]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).toPandas().to_parquet(
                os.path.join(folder, f"{name}-{len(os.listdir(folder)):04d}.parquet"), coerce_timestamps="us")


def test_word_count_survives_restarts(spark, scratch):
    files = text_files(spark, CONTENTS)
    landing, out, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "ck"))
    os.makedirs(landing)
    first, second = files.limit(5), files.subtract(files.limit(5))
    land(first, landing, "text_files", 2)
    incremental.run_word_count(incremental.table_stream(spark, landing, "text_files", 1), out, checkpoint)
    land(second, landing, "text_files", 3)
    for _ in range(2):  # the second run finds nothing new and must change nothing
        result = incremental.run_word_count(incremental.table_stream(spark, landing, "text_files", 1), out,
                                            checkpoint)
    assert sorted(result.collect()) == sorted(text.word_count(files).collect())


def test_line_counters_and_listing(spark, scratch):
    files = text_files(spark, CONTENTS)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(files, landing, "text_files", 4)
    stream = incremental.table_stream(spark, landing, "text_files", 1)
    counters = incremental.run_line_counters(stream, os.path.join(scratch, "c"), os.path.join(scratch, "ck1"))
    assert counters.first().asDict() == text.line_counters(text.read_text_lines(files)).first().asDict()
    listing = incremental.run_store_listing(incremental.table_stream(spark, landing, "text_files", 2).select(
        "path", "length"), os.path.join(scratch, "l"), os.path.join(scratch, "ck2"))
    assert sorted(listing.collect()) == sorted(files.select(F.col("length").alias("size"), "path").collect())


def test_article_rows_arrive_once(spark, scratch):
    files = article_files(spark)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(files, landing, "article_files", 3)
    out, quarantine = os.path.join(scratch, "rows"), os.path.join(scratch, "q")
    rows = incremental.run_article_rows(incremental.table_stream(spark, landing, "article_files", 1), out,
                                        quarantine, os.path.join(scratch, "ck"))
    expected = articles.article_author_rows(files).rows
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, expected.collect()))
    assert spark.read.parquet(quarantine).count() == 3


def test_late_files_are_not_dropped(spark, scratch):
    """A file arriving with a modification time years older than the files already seen counts."""
    files = text_files(spark, CONTENTS)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    first, second = files.limit(6), files.subtract(files.limit(6))
    land(first, landing, "text_files", 1)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    incremental.run_word_count(incremental.table_stream(spark, landing, "text_files"), out, checkpoint)
    land(second, landing, "text_files", 1)
    late = sorted(os.listdir(landing))[-1]
    os.utime(os.path.join(landing, late), (1_000_000_000, 1_000_000_000))  # made up: a 2001 timestamp
    result = incremental.run_word_count(incremental.table_stream(spark, landing, "text_files"), out, checkpoint)
    assert sorted(result.collect()) == sorted(text.word_count(files).collect())


def test_tables_stored_as_folders_of_part_files(spark, scratch):
    """Every streaming job equals its batch twin on tables as Spark writes them."""
    texts, documents = text_files(spark, CONTENTS), article_files(spark)
    texts.repartition(3).write.parquet(os.path.join(scratch, "text_files.parquet"))
    documents.repartition(3).write.parquet(os.path.join(scratch, "article_files.parquet"))
    from test_spec import SPEC_ROWS
    specs = spark.createDataFrame(SPEC_ROWS, "spec_name string, position int, name string, type string, x_path string")
    specs.write.parquet(os.path.join(scratch, "field_specs.parquet"))
    from quire.operators import spec
    from quire.operators.store import list_store_files
    pairs = [
        (incremental.streaming_word_count(spark, scratch), text.word_count(texts)),
        (incremental.streaming_line_counters(spark, scratch), text.line_counters(text.read_text_lines(texts))),
        (incremental.streaming_article_rows(spark, scratch), articles.article_author_rows(documents).rows),
        (incremental.streaming_spec_extraction(spark, scratch),
         spec.extract_fields(documents, spec.load_spec(specs, "article_info")).rows),
        (incremental.streaming_store_listing(spark, scratch), list_store_files(texts, documents)),
    ]
    for streamed, batch in pairs:
        rows = batch.collect()
        assert rows and sorted(map(repr, streamed.select(*batch.columns).collect())) == sorted(map(repr, rows))


def test_line_counters_without_files_are_zero(spark, scratch):
    text_files(spark, CONTENTS).limit(0).write.parquet(os.path.join(scratch, "text_files.parquet"))
    assert tuple(incremental.streaming_line_counters(spark, scratch).first()) == (0, 0, 0)

"""Incremental jobs over files arriving in the store, built on Structured Streaming.

A store table is a folder of Parquet files; new files are new arrivals. Each job reads the
table as a file stream, so progress (which files were taken into which batch) is recorded in
the query's checkpoint folder, and a restarted query resumes after the last committed batch.
The listing appends through Spark's file sink. Outputs that a batch replaces or splits are written
with ``foreachBatch``: each attempt at a batch writes a new
folder and then records it with a marker; a replayed batch that is already recorded is skipped
(its rows would be the same), and readers read recorded attempts only. So a file is never
counted twice or skipped, whatever the batch sizes, and nothing written is ever deleted.
Modification times play no part: late files are processed like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import articles, spec, text
from quire.operators.documents import Split
from quire.operators.articles import ARTICLE_ROW_COLUMNS
from quire.session import commit, committed, fresh_path, new_attempt, spread

MAX_FILE_AGE = "36500d"


def _article_row_schema() -> str:
    """DDL of the article-author rows, used when no batch has been committed yet."""
    def kind(column):
        if column in ("pmid", "pmc", "volume", "issue", "fpage", "lpage"):
            return "int"
        return "date" if column.startswith("pubDate") else "string"
    return ", ".join(["path string", "author_no int"] + [f"{c} {kind(c)}" for c in ARTICLE_ROW_COLUMNS])


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the tables ``<folder>/<name>*.parquet``, present and arriving later, as a stream.

    Each may be one file or a folder of files, as Spark writes it.
    """
    paths = f"{folder.rstrip('/')}/{name}*.parquet"
    schema = spark.read.parquet(paths).schema
    # By default a file older than a week relative to the newest one seen is ignored; late files
    # must count, so the age limit is set far beyond the life of a store.
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(paths)


def _run(frame: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Run a stream until every available file is processed, then stop."""
    query = (frame.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _attempt_path(folder: str, batch_id: int, attempt: str) -> str:
    return f"{folder.rstrip('/')}/batch={batch_id}/attempt={attempt}"


def _once_per_batch(write):
    """A ``foreachBatch`` handler that runs ``write(batch, batch_id, attempt)`` unless the batch
    was already committed, and commits it afterwards."""
    def handle(batch: DataFrame, batch_id: int, folder: str) -> None:
        spark = batch.sparkSession
        if str(batch_id) in committed(spark, folder):
            return
        attempt = new_attempt()
        write(batch, batch_id, attempt)
        commit(spark, folder, str(batch_id), attempt)
    return handle


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of every committed batch, with its ``batch`` number."""
    base = folder.rstrip("/")
    paths = [_attempt_path(base, int(b), a) for b, a in sorted(committed(spark, folder).items())]
    if not paths:
        return spark.createDataFrame([], schema + ", batch int")
    return spark.read.option("basePath", base).parquet(*paths).drop("attempt")


# ---- running word counts ----------------------------------------------------------------------

def run_word_count(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep token counts up to date; after each batch the changed counts are published.

    The counts live in the streaming state store (checkpointed), partitioned by word; each batch
    publishes only the words it changed, and the current count of a word is its latest publish.
    """
    counts = text.file_tokens(stream).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    publish = _once_per_batch(lambda df, batch_id, attempt: df.write.parquet(_attempt_path(out, batch_id, attempt)))
    _run(counts, lambda df, batch_id: publish(df, batch_id, out), checkpoint, output_mode="update")
    return current_word_counts(stream.sparkSession, out)


def current_word_counts(spark: SparkSession, out: str) -> DataFrame:
    published = _read_batches(spark, out, "word string, count bigint")
    return published.groupBy("word").agg(F.max_by("count", "batch").alias("count"))


# ---- running line counters --------------------------------------------------------------------

def run_line_counters(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep the long, short and digit-bearing long line counters up to date."""
    lines = text.read_text_lines(stream)
    counters = lines.agg(*text.line_counter_columns(F.col("line")))
    publish = _once_per_batch(lambda df, batch_id, attempt: df.write.parquet(_attempt_path(out, batch_id, attempt)))
    _run(counters, lambda df, batch_id: publish(df, batch_id, out), checkpoint, output_mode="update")
    spark = stream.sparkSession
    published = _read_batches(spark, out, "long_lines bigint, short_lines bigint, digit_lines bigint")
    return published.agg(*(F.coalesce(F.max_by(c, "batch"), F.lit(0).cast("bigint")).alias(c)
                           for c in ("long_lines", "short_lines", "digit_lines")))


# ---- appending jobs ---------------------------------------------------------------------------

def _append_split(make_split, out: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int, attempt: str) -> None:
        cache: list[DataFrame] = []
        split: Split = make_split(batch, cache)
        split.rows.write.parquet(_attempt_path(out, batch_id, attempt))
        split.quarantine.write.parquet(_attempt_path(quarantine, batch_id, attempt))
        for df in cache:
            df.unpersist()
    publish = _once_per_batch(write)
    return lambda batch, batch_id: publish(batch, batch_id, out)


def run_article_rows(stream: DataFrame, out: str, quarantine: str, checkpoint: str) -> DataFrame:
    """Append article-author rows for each arriving XML file; malformed files to quarantine."""
    def make(batch, cache):
        return articles.article_author_rows(spread(batch), cache=cache)
    _run(stream, _append_split(make, out, quarantine), checkpoint)
    return _read_batches(stream.sparkSession, out, _article_row_schema()).drop("batch")


def run_spec_extraction(stream: DataFrame, fields: list[spec.Field], out: str, quarantine: str,
                        checkpoint: str) -> DataFrame:
    """Append one record per arriving accepted file; the spec was checked before the start."""
    _run(stream, _append_split(lambda batch, cache: spec.extract_fields(spread(batch), fields, cache=cache),
                               out, quarantine), checkpoint)
    schema = ", ".join(["filePath string"] + [f"`{f.name}` {spec.COLUMN_TYPES[f.type]}" for f in fields])
    return _read_batches(stream.sparkSession, out, schema).drop("batch")


def run_store_listing(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append a ``size<TAB>path`` line for each arriving file.

    Spark's file sink records which output files belong to a finished batch, and readers of the
    folder see those only.
    """
    lines = stream.select(F.concat(F.col("length").cast("string"), F.lit("\t"), "path").alias("value"))
    (lines.writeStream.format("text").option("path", out).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    size = F.substring_index("value", "\t", 1)
    return stream.sparkSession.read.text(out).select(
        size.cast("bigint").alias("size"), F.substr("value", F.length(size) + 2).alias("path"))


# ---- results over a store folder --------------------------------------------------------------

def streaming_word_count(spark, folder):
    """Running token counts over the text files read as a stream."""
    return run_word_count(table_stream(spark, folder, "text_files"), fresh_path(spark, "stream-words"),
                          fresh_path(spark, "stream-words-checkpoint"))


def streaming_line_counters(spark, folder):
    """Running long, short and digit-bearing long line counters over the text files."""
    return run_line_counters(table_stream(spark, folder, "text_files"), fresh_path(spark, "stream-lines"),
                             fresh_path(spark, "stream-lines-checkpoint"))


def streaming_article_rows(spark, folder):
    """Article-author rows appended as article files arrive."""
    return run_article_rows(table_stream(spark, folder, "article_files"), fresh_path(spark, "stream-articles"),
                            fresh_path(spark, "stream-articles-quarantine"),
                            fresh_path(spark, "stream-articles-checkpoint"))


def streaming_spec_extraction(spark, folder, spec_name: str = "article_info"):
    """The article_info spec's record appended for each arriving accepted file."""
    fields = spec.load_spec(spark.read.parquet(f"{folder.rstrip('/')}/field_specs.parquet"), spec_name)
    return run_spec_extraction(table_stream(spark, folder, "article_files"), fields,
                               fresh_path(spark, "stream-records"), fresh_path(spark, "stream-records-quarantine"),
                               fresh_path(spark, "stream-records-checkpoint"))


def streaming_store_listing(spark, folder):
    """A manifest entry appended for each arriving file of either table."""
    columns = ["path", "length"]
    stream = (table_stream(spark, folder, "article_files").select(*columns)
              .unionByName(table_stream(spark, folder, "text_files").select(*columns)))
    return run_store_listing(stream, fresh_path(spark, "stream-listing"), fresh_path(spark, "stream-listing-checkpoint"))

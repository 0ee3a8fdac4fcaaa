"""Command line for the batch jobs, for use with ``spark-submit`` or ``python -m quire``.

Inputs are store tables (Parquet, the default) or, with ``--files``, directory trees of raw
files. Examples::

    python -m quire word-count text_files.parquet out/words
    python -m quire word-count --files /corpus/text out/words
    python -m quire list-files --files /corpus/articles out/manifest
    python -m quire relocate manifest_lines.parquet out/relocated
    python -m quire xml-to-avro manifest_lines.parquet article_files.parquet spec.json out/records
    python -m quire spec-coverage article_files.parquet spec.json
    python -m quire avro-to-parquet out/records out/flat
    python -m quire xml-to-parquet manifest_lines.parquet article_files.parquet out/articles
    python -m quire resume-xml-to-parquet manifest_lines.parquet article_files.parquet out/articles work/
    python -m quire articles-to-text --files /corpus/articles out/text
    python -m quire bundles-to-parquet /corpus/bundles spec.json out/records
    python -m quire mirror /corpus/articles hdfs://backup/corpus/articles
    python -m quire index-words --files /corpus/text out/index
    python -m quire find-phrase out/index "growth of beans"
    python -m quire stream-word-count landing/ out/counts state/words

Streaming jobs read ``<folder>/<table>*.parquet`` files as they arrive, process what is there,
record their progress under the checkpoint folder and stop; run them again to pick up new files.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quire.operators import records
from quire.operators.manifests import NEW_HOST, OLD_HOST, parse_manifest_space
from quire.operators.search import find_phrase, write_index
from quire.operators.spec import field_coverage, load_spec, specs_from_json
from quire.plans import jobs
from quire.plans.resumable import run_resumable
from quire.sources.files import list_files, read_files
from quire.sources.mirror import mirror_folder
from quire.sources.sinks import read_avro
from quire.sources.tables import read_manifest_text
from quire.streaming import incremental


def _table(spark, path, files=False, text=False):
    return read_files(spark, path, text=text) if files else spark.read.parquet(path)


def _store(spark, path, lines, files=False):
    """The store of a manifest job, and its paths. Of a directory tree, only listed files are opened."""
    if not files:
        return spark.read.parquet(path), None
    listing = list_files(spark, path)
    named = parse_manifest_space(lines).select("path")
    return read_files(spark, path, only=named, listing=listing), listing


def _manifest(spark, path, text_manifest=False):
    return read_manifest_text(spark, path) if text_manifest else spark.read.parquet(path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quire", description="Batch jobs over a corpus store.")
    parser.add_argument("--mode", default="errorifexists", help="output mode: errorifexists or overwrite")
    jobs_parser = parser.add_subparsers(dest="job", required=True)

    def job(name, *args, files=True, manifest=False):
        sub = jobs_parser.add_parser(name)
        for arg in args:
            sub.add_argument(arg)
        if files:
            sub.add_argument("--files", action="store_true", help="inputs are directory trees of raw files")
        if manifest:
            sub.add_argument("--text-manifest", action="store_true", help="the manifest is text files")
        return sub

    job("word-count", "input", "output")
    job("line-count", "input", "output")
    job("list-files", "input", "output")
    relocate = job("relocate", "manifest", "output", files=False, manifest=True)
    relocate.add_argument("--old-host", default=OLD_HOST, help="text to replace in the paths")
    relocate.add_argument("--new-host", default=NEW_HOST, help="text to put in its place")
    extract = job("xml-to-avro", "manifest", "store", "spec", "output", manifest=True)
    extract.add_argument("--spec-name", default=None, help="spec in a field_specs table (default: a JSON spec file)")
    extract.add_argument("--zone", default="UTC", help="time zone in which dates begin")
    job("spec-coverage", "store", "spec").add_argument(
        "--spec-name", default=None, help="spec in a field_specs table (default: a JSON spec file)")
    job("avro-to-parquet", "input", "output", files=False).add_argument(
        "--columns", default=None, help="columns to land, as 'name type, ...' (default: those of an article record)")
    job("xml-to-parquet", "manifest", "store", "output", manifest=True)
    job("resume-xml-to-parquet", "manifest", "store", "output", "work", manifest=True).add_argument(
        "--unit-bytes", type=int, default=None, help="bytes of files in a restartable unit (default: 128 GiB)")
    job("articles-to-text", "input", "output")
    job("bundles-to-parquet", "bundles", "spec", "output", files=False).add_argument(
        "--spec-name", default=None, help="spec in a field_specs table (default: a JSON spec file)")
    job("mirror", "source", "target", files=False)
    job("index-words", "input", "output")
    job("find-phrase", "index", "phrase", files=False)
    for name, table in (("stream-word-count", "text_files"), ("stream-line-counters", "text_files"),
                        ("stream-articles", "article_files"), ("stream-listing", "text_files")):
        sub = job(name, "folder", "output", "checkpoint", files=False)
        sub.add_argument("--table", default=table, help="table name of the arriving files")
        sub.add_argument("--files-per-batch", type=int, default=None)
    return parser


def run(argv: list[str], spark: SparkSession | None = None) -> jobs.JobResult:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"quire {args.job}").getOrCreate()
    files = getattr(args, "files", False)
    if args.job == "word-count":
        result = jobs.word_count_job(_table(spark, args.input, files, text=True), args.output, args.mode)
    elif args.job == "line-count":
        result = jobs.line_count_job(_table(spark, args.input, files, text=True), args.output, args.mode)
        print(json.dumps(result.counters))
    elif args.job == "list-files":
        store = (list_files(spark, args.input).withColumnRenamed("size", "length") if files
                 else spark.read.parquet(args.input))
        result = jobs.manifest_job(store, out=args.output, mode=args.mode)
    elif args.job == "relocate":
        result = jobs.relocate_job(_manifest(spark, args.manifest, args.text_manifest), args.output, mode=args.mode,
                                   pattern=args.old_host, replacement=args.new_host)
    elif args.job == "xml-to-avro":
        specs = spark.read.parquet(args.spec) if args.spec_name else specs_from_json(spark, args.spec)
        lines = _manifest(spark, args.manifest, args.text_manifest)
        store, paths = _store(spark, args.store, lines, files)
        result = jobs.xml_to_avro_job(lines, store, specs, args.output, spec_name=args.spec_name or "spec",
                                      mode=args.mode, zone=args.zone, stored_paths=paths)
    elif args.job == "spec-coverage":
        specs = spark.read.parquet(args.spec) if args.spec_name else specs_from_json(spark, args.spec)
        rows = field_coverage(_table(spark, args.store, files), load_spec(specs, args.spec_name or "spec"))
        for row in rows.collect():  # one row per field of the spec
            print(json.dumps(row.asDict()))
        result = jobs.JobResult(rows)
    elif args.job == "avro-to-parquet":
        columns = records.RECORD_FIELDS if args.columns is None else [
            (f.name, f.dataType.simpleString()) for f in StructType.fromDDL(args.columns)]
        result = jobs.avro_to_parquet_job(read_avro(spark, args.input), args.output, args.mode, columns)
    elif args.job == "resume-xml-to-parquet":
        rows = run_resumable(_manifest(spark, args.manifest, args.text_manifest), _table(spark, args.store, files),
                             args.output, args.work, unit_bytes=args.unit_bytes)
        result = jobs.JobResult(rows, spark.read.parquet(f"{args.output}.quarantine"))
    elif args.job == "articles-to-text":
        result = jobs.articles_to_text_job(_table(spark, args.input, files), args.output, mode=args.mode)
    elif args.job == "bundles-to-parquet":
        specs = spark.read.parquet(args.spec) if args.spec_name else specs_from_json(spark, args.spec)
        result = jobs.bundles_to_parquet_job(spark, args.bundles, args.bundles, specs, args.output, args.spec_name or "spec", mode=args.mode)
    elif args.job == "mirror":
        result = jobs.JobResult(mirror_folder(spark, args.source, args.target))
        for row in result.rows.groupBy("action").count().orderBy("action").collect():
            print(json.dumps(row.asDict()))
    elif args.job == "index-words":
        result = jobs.JobResult(write_index(_table(spark, args.input, files, text=True), args.output, args.mode))
    elif args.job == "find-phrase":
        result = jobs.JobResult(find_phrase(spark.read.parquet(args.index), args.phrase))
        for row in result.rows.toLocalIterator():
            print(json.dumps(row.asDict()))
    elif args.job == "xml-to-parquet":
        lines = _manifest(spark, args.manifest, args.text_manifest)
        store, paths = _store(spark, args.store, lines, files)
        result = jobs.xml_to_parquet_job(lines, store, args.output, mode=args.mode, stored_paths=paths)
    else:
        stream = incremental.table_stream(spark, args.folder, args.table, args.files_per_batch)
        if args.job == "stream-word-count":
            rows = incremental.run_word_count(stream, args.output, args.checkpoint)
        elif args.job == "stream-line-counters":
            rows = incremental.run_line_counters(stream, args.output, args.checkpoint)
        elif args.job == "stream-articles":
            rows = incremental.run_article_rows(stream, args.output, f"{args.output}.quarantine", args.checkpoint)
        else:
            rows = incremental.run_store_listing(stream.select("path", "length"), args.output, args.checkpoint)
        result = jobs.JobResult(rows)
    return result


if __name__ == "__main__":
    run(sys.argv[1:])

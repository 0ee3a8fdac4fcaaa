"""End-to-end batch jobs over the corpus store.

Each job reads DataFrames, runs operators and writes its outputs: the main result, and where
rows can be rejected, a quarantine table with the reason. Outputs are refused when they already
exist unless ``mode="overwrite"``. Every job returns its result as a DataFrame (with exact
``position`` columns where the written order matters) so callers can inspect or chain it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import articles, manifests, records, spec, store, text
from quire.operators.documents import files_named, missing_lines, plain_texts
from quire.operators.ordering import with_position
from quire.session import check_output, stored
from quire.sources.bundles import read_bundles
from quire.sources.files import list_files, read_files
from quire.sources.sinks import avro_schema_json, read_avro, write_avro, write_pairs, write_parquet, write_together
from quire.sources.tables import read_manifest_text


RECORD_VALUE = "value"
_PATH = "_listed_path"  # no field of a spec is likely to bear this name


class JobResult(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame | None = None
    counters: dict | None = None


def _require(**arguments) -> None:
    missing = [name for name, value in arguments.items() if value in (None, "")]
    if missing:
        raise ValueError(f"missing arguments: {', '.join(missing)}")


def _quarantine_path(out: str, quarantine: str | None) -> str:
    return quarantine or f"{out.rstrip('/')}.quarantine"


def word_count_job(files: DataFrame, out: str, mode: str = "errorifexists") -> JobResult:
    """Count every token of the text files; write ``word<TAB>count`` lines in byte order of the
    word. Returns ``(position, word, count)``."""
    _require(files=files, out=out)
    check_output(files.sparkSession, out, mode)
    ranked = with_position(text.word_count(files), "word")
    write_pairs(ranked, "word", "count", out, mode=mode, order_by="position", in_order=True)
    return JobResult(ranked)


def line_count_job(files: DataFrame, out: str, mode: str = "errorifexists") -> JobResult:
    """Count each distinct long line and write ``line<TAB>count`` in byte order of the line.

    The counters ``long_lines``, ``short_lines`` and ``digit_lines`` are summed from the line
    counts, where all short lines are one group, so the input is read once and work repeated after
    a lost executor is not counted twice.
    """
    _require(files=files, out=out)
    check_output(files.sparkSession, out, mode)
    long_line = F.when(text.is_long(F.col("line")), F.col("line"))
    counts = stored(text.read_text_lines(files).groupBy(long_line.alias("line")).agg(F.count(F.lit(1)).alias("count")),
                    "line-counts")
    line = F.col("line")
    kinds = {"long_lines": line.isNotNull(), "short_lines": line.isNull(), "digit_lines": line.rlike("[0-9]")}
    counters = counts.agg(*(F.coalesce(F.sum(F.when(kind, F.col("count"))), F.lit(0)).alias(name)
                            for name, kind in kinds.items())).first().asDict()
    ranked = with_position(counts.filter(line.isNotNull()), "line")
    write_pairs(ranked, "line", "count", out, mode=mode, order_by="position", in_order=True)
    return JobResult(ranked, counters=counters)


def articles_to_text_job(files: DataFrame, out: str, quarantine: str | None = None, mode: str = "errorifexists") -> JobResult:
    """Write the readable text of every article as plain text files, for the word and line jobs.

    The files hold many articles each, one after the other. Returns ``(path, text)``; malformed
    documents go to quarantine.
    """
    _require(files=files, out=out)
    spark = files.sparkSession
    q_path = _quarantine_path(out, quarantine)
    check_output(spark, out, mode)
    check_output(spark, q_path, mode)
    cache: list[DataFrame] = []
    split = plain_texts(files, cache)
    texts = stored(split.rows, "article-texts")
    lines = texts.filter("text != ''").select(F.expr("left(text, length(text) - 1)").alias("value"))  # the writer ends it
    write_together(spark, mode, (q_path, lambda path: write_parquet(split.quarantine, path, mode=mode)),
                   (out, lambda path: lines.write.mode("overwrite" if mode == "overwrite" else "errorifexists").text(path)))
    _release(cache)
    return JobResult(texts, spark.read.parquet(q_path))


def manifest_job(*stores: DataFrame, out: str, mode: str = "errorifexists") -> JobResult:
    """List every stored file and write ``size<TAB>path`` sorted by size, then path bytes.
    Returns ``(position, size, path)``."""
    _require(out=out)
    check_output(stores[0].sparkSession, out, mode)
    ranked = with_position(store.list_store_files(*stores), "size", "path")
    write_pairs(ranked, "size", "path", out, mode=mode, order_by="position", in_order=True)
    return JobResult(ranked)


def relocate_job(lines: DataFrame, out: str, quarantine: str | None = None, mode: str = "errorifexists",
                 pattern: str = manifests.OLD_HOST, replacement: str = manifests.NEW_HOST) -> JobResult:
    """Rewrite the retired host in every manifest line and write ``size<TAB>path`` lines.
    Rejected lines go to quarantine with manifest, line_no, the raw line and a reason."""
    _require(lines=lines, out=out)
    spark = lines.sparkSession
    q_path = _quarantine_path(out, quarantine)
    check_output(spark, out, mode)
    check_output(spark, q_path, mode)
    parsed = manifests.relocate(lines, pattern, replacement)
    write_together(lines.sparkSession, mode,
                   (q_path, lambda path: write_parquet(parsed.rejected, path, mode=mode)),
                   (out, lambda path: write_pairs(parsed.rows, "size", "path", path, mode=mode)))
    return JobResult(parsed.rows, parsed.rejected)


def _line_rejections(listed: DataFrame, doc_quarantine: DataFrame) -> DataFrame:
    return listed.join(doc_quarantine.select("path", "reason"), "path").select(
        "manifest", "line_no", "path", "reason")


def _release(cache: list[DataFrame]) -> None:
    for df in cache:
        df.unpersist()


def spec_records(lines: DataFrame, files: DataFrame, fields: list[spec.Field], cache: list[DataFrame] | None = None,
                 zone: str = "UTC", stored_paths: DataFrame | None = None) -> JobResult:
    """Key/value records for each tab-separated manifest line, plus per-line rejections.

    Each distinct listed file is parsed once; records are joined back to every line that lists
    it, so repeated lines repeat records without repeating work. ``stored_paths`` may name the
    store's paths where reading them from ``files`` would open the files.
    """
    parsed = manifests.parse_manifest_tab(lines)
    listed = parsed.rows.select("manifest", "line_no", "path")
    missing = missing_lines(listed, files if stored_paths is None else stored_paths)
    extracted = spec.extract_fields(files_named(files, listed), fields, path_name=_PATH, cache=cache, zone=zone)
    value = F.struct(F.col(_PATH).alias("filePath"), *[F.col(f"`{f.name}`") for f in fields]).alias(RECORD_VALUE)
    rows = listed.select(F.col("path").alias(_PATH)).join(extracted.rows, _PATH).select(F.lit(1).alias("key"), value)
    rejected_lines = parsed.rejected.select("manifest", "line_no", F.lit(None).cast("string").alias("path"),
                                            "reason")
    quarantine = rejected_lines.unionByName(missing).unionByName(_line_rejections(listed, extracted.quarantine))
    return JobResult(rows, quarantine)


def xml_to_avro_job(lines: DataFrame, files: DataFrame, specs: DataFrame, out: str,
                    spec_name: str = "article_info", quarantine: str | None = None,
                    mode: str = "errorifexists", zone: str = "UTC",
                    stored_paths: DataFrame | None = None) -> JobResult:
    """Extract a spec's fields from each file a tab-separated manifest lists; write key/value
    Avro records whose value fields are all required. Dates are midnight in ``zone``. The spec is
    checked before any document is read."""
    _require(lines=lines, files=files, specs=specs, out=out)
    fields = spec.load_spec(specs, spec_name)
    spark = lines.sparkSession
    q_path = _quarantine_path(out, quarantine)
    check_output(spark, out, mode)
    check_output(spark, q_path, mode)
    cache: list[DataFrame] = []
    result = spec_records(lines, files, fields, cache, zone, stored_paths)
    schema = avro_schema_json(result.rows, record_name="ArticleRecord", required=True)
    write_together(spark, mode, (q_path, lambda path: write_parquet(result.quarantine, path, mode=mode)),
                   (out, lambda path: write_avro(result.rows, path, mode=mode, schema_json=schema)))
    _release(cache)
    return JobResult(read_avro(spark, out), spark.read.parquet(q_path))


def avro_to_parquet_job(source: DataFrame | None, out: str | None, mode: str = "errorifexists",
                        fields: Sequence[tuple[str, str]] = records.RECORD_FIELDS) -> JobResult:
    """Land records, in envelopes or flat, as Parquet rows (Snappy, 128 MiB row groups).

    ``fields`` are the names and types of the columns; by default the five of an article record.
    """
    _require(source=source, out=out)
    flat = records.flatten_records(source, fields)
    write_parquet(flat, out, mode=mode)
    return JobResult(source.sparkSession.read.parquet(out))


def article_rows_for_lines(listed: DataFrame, files: DataFrame,
                           cache: list[DataFrame] | None = None) -> JobResult:
    """Author rows for each listed line (path column included), and listed files that are malformed.

    Lines are joined to one row per article; its authors are spread out afterwards.
    """
    judged = articles.article_table(files_named(files, listed), cache)
    rows = articles.explode_authors(listed.select("path").join(judged.rows, "path"))
    return JobResult(rows, _line_rejections(listed, judged.quarantine))


def xml_to_parquet_job(lines: DataFrame, files: DataFrame, out: str, quarantine: str | None = None,
                       mode: str = "errorifexists", stored_paths: DataFrame | None = None) -> JobResult:
    """Flatten each listed article into one Parquet row per distinct author, in the article
    table's column order. Blank lines are skipped; unknown paths and malformed files are
    quarantined."""
    _require(lines=lines, files=files, out=out)
    spark = lines.sparkSession
    q_path = _quarantine_path(out, quarantine)
    check_output(spark, out, mode)
    check_output(spark, q_path, mode)
    listed = manifests.parse_manifest_space(lines).select("manifest", "line_no", "path")
    cache: list[DataFrame] = []
    result = article_rows_for_lines(listed, files, cache)
    table = result.rows.select(*articles.ARTICLE_ROW_COLUMNS)
    rejected = result.quarantine.unionByName(missing_lines(listed, files if stored_paths is None else stored_paths))
    write_together(spark, mode, (q_path, lambda path: write_parquet(rejected, path, mode=mode)),
                   (out, lambda path: write_parquet(table, path, mode=mode)))
    _release(cache)
    return JobResult(spark.read.parquet(out), spark.read.parquet(q_path))


def spec_records_to_parquet(lines: DataFrame, files: DataFrame, specs: DataFrame, records_out: str,
                            out: str, spec_name: str = "article_info", mode: str = "errorifexists",
                            zone: str = "UTC") -> JobResult:
    """Chain: write the spec's key/value records, read them back, land them as flat Parquet in the
    spec's own schema."""
    first = xml_to_avro_job(lines, files, specs, records_out, spec_name=spec_name, mode=mode, zone=zone)
    columns = [("filePath", "string")] + [(f.name, spec.COLUMN_TYPES[f.type]) for f in spec.load_spec(specs, spec_name)]
    landed = avro_to_parquet_job(read_avro(lines.sparkSession, records_out), out, mode=mode, fields=columns)
    return JobResult(landed.rows, first.quarantine)


def store_to_article_table(files: DataFrame, manifest_out: str, out: str, mode: str = "errorifexists") -> JobResult:
    """Chain: list the XML files into a size-sorted manifest, then flatten every listed file."""
    manifest_job(files, out=manifest_out, mode=mode)
    lines = read_manifest_text(files.sparkSession, manifest_out)
    return xml_to_parquet_job(lines, files, out, mode=mode)


def relocated_manifest_extraction(lines: DataFrame, files: DataFrame, specs: DataFrame, relocated_out: str,
                                  out: str, spec_name: str = "article_info",
                                  mode: str = "errorifexists") -> JobResult:
    """Chain: relocate the manifest, then extract the spec from every file it lists."""
    spec.load_spec(specs, spec_name)  # fail on a bad spec before writing anything
    relocated = relocate_job(lines, relocated_out, mode=mode)
    relocated_lines = read_manifest_text(lines.sparkSession, relocated_out)
    extracted = xml_to_avro_job(relocated_lines, files, specs, out, spec_name=spec_name, mode=mode)
    return JobResult(extracted.rows, relocated.quarantine.select(
        "manifest", "line_no", F.lit(None).cast("string").alias("path"), "reason").unionByName(extracted.quarantine))


def folder_records_job(lines: DataFrame, root: str, store: str, specs: DataFrame, out: str, spec_name: str,
                       zone: str = "UTC", pattern: str = manifests.OLD_HOST, replacement: str = manifests.NEW_HOST,
                       quarantine: str | None = None, mode: str = "errorifexists") -> JobResult:
    """Extract a spec from the files of a real folder that a manifest lists, and write them as Parquet.

    Manifest lines are relocated first. A path that begins with ``store`` names the file at the same
    place below ``root``; no other file is opened. One row per accepted line: ``filePath``, as listed,
    and the spec's fields, with dates at midnight in ``zone``.
    """
    _require(lines=lines, root=root, specs=specs, out=out)
    spark = lines.sparkSession
    fields = spec.load_spec(specs, spec_name)
    q_path = _quarantine_path(out, quarantine)
    check_output(spark, out, mode)
    check_output(spark, q_path, mode)
    parsed = manifests.relocate(lines, pattern, replacement)
    listed = parsed.rows.select("manifest", "line_no", "path")
    here = listed.filter(F.col("path").startswith(store))
    listing = list_files(spark, root)
    local = here.select(F.concat(F.lit(root.rstrip("/")), F.substr("path", F.lit(len(store.rstrip("/")) + 1))).alias("path"))
    opened = read_files(spark, root, only=local, listing=listing)
    named = F.concat(F.lit(store.rstrip("/")), F.substr("path", F.lit(len(root.rstrip("/")) + 1)))
    cache: list[DataFrame] = []
    extracted = spec.extract_fields(opened.withColumn("path", named), fields, path_name=_PATH, cache=cache, zone=zone)
    rows = here.select(F.col("path").alias(_PATH)).join(extracted.rows, _PATH).withColumnRenamed(_PATH, "filePath")
    elsewhere = listed.filter(~F.col("path").startswith(store)).withColumn("reason", F.lit("not in this store"))
    rejected = (parsed.rejected.select("manifest", "line_no", F.lit(None).cast("string").alias("path"), "reason")
                .unionByName(elsewhere).unionByName(missing_lines(here, listing.select(named.alias("path"))))
                .unionByName(_line_rejections(here, extracted.quarantine)))
    write_together(spark, mode, (q_path, lambda path: write_parquet(rejected, path, mode=mode)),
                   (out, lambda path: write_parquet(rows, path, mode=mode)))
    _release(cache)
    return JobResult(spark.read.parquet(out), spark.read.parquet(q_path))


BUNDLE_SUFFIX = ".tar.gz"


def bundles_to_parquet_job(spark: SparkSession, root: str, store: str, specs: DataFrame, out: str, spec_name: str = "article_info",
                           quarantine: str | None = None, mode: str = "errorifexists", zone: str = "UTC") -> JobResult:
    """Extract a spec from the members of the compressed bundles below ``root`` and write them as Parquet.

    One row per accepted member: ``bundle``, the place of its bundle below ``root`` put after
    ``store`` and without its suffix, ``member`` and the spec's fields. Members are spread over all
    tasks before they are parsed, as one bundle may hold a large part of them. Malformed members,
    unreadable dates and broken bundles go to quarantine.
    """
    _require(root=root, specs=specs, out=out)
    fields = spec.load_spec(specs, spec_name)
    q_path = _quarantine_path(out, quarantine)
    check_output(spark, out, mode)
    check_output(spark, q_path, mode)
    place = F.substr("bundle", F.lit(len(root.rstrip("/")) + 1))
    name = F.concat(F.lit(store.rstrip("/")), F.left(place, F.length(place) - len(BUNDLE_SUFFIX)))
    members = read_bundles(spark, root, BUNDLE_SUFFIX).withColumn("bundle", name).repartition("bundle", "member", "length")
    # a broken bundle comes as a row without content, which the parser rejects like a malformed member
    files = members.select(F.struct("bundle", "member", "broken").alias("path"), "length", "content")
    cache: list[DataFrame] = []
    extracted = spec.extract_fields(files, fields, path_name=_PATH, cache=cache, zone=zone)
    rows = extracted.rows.select(f"{_PATH}.bundle", f"{_PATH}.member", *[F.col(f"`{f.name}`") for f in fields])
    rejected = extracted.quarantine.select("path.bundle", "path.member", F.coalesce("path.broken", "reason").alias("reason"))
    write_together(spark, mode, (q_path, lambda path: write_parquet(rejected, path, mode=mode)),
                   (out, lambda path: write_parquet(rows, path, mode=mode)))
    _release(cache)
    return JobResult(spark.read.parquet(out), spark.read.parquet(q_path))

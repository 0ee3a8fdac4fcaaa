"""Runnable results over a store folder.

Every function takes ``(spark, folder)``, reads the store's tables from ``folder`` (one
``<table>.parquet`` each), and returns a DataFrame. Functions that run a job write its outputs
to a fresh location below the session's shared scratch folder (``spark.checkpoint.dir``) and
return what was written, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.columns import TOKEN_PATTERN, utc_year
from quire.operators import articles, catalogue, documents, manifests, packing, records, related, search, spec, standing, store, text, versions
from quire.plans import jobs
from quire.session import fresh_path, spread, stored
from quire.sources.sinks import avro_schema_json, read_avro, write_avro, write_pairs, write_parquet
from quire.sources.tables import read_table

ARTICLE_INFO = "article_info"
JOURNAL_KEYS = "journal_keys"
REVIEW_DATES = "review_dates"
TOP_WORDS = 100
TRACKED_WORDS = 10_000


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _accepted(spark: SparkSession, name: str, split: Callable[[list[DataFrame]], tuple], quarantine: str | None) -> DataFrame:
    """The rows a step accepts, after writing those it rejects to ``quarantine``.

    The default is a new folder ``quire-<name>-quarantine-...`` in the scratch folder. A step that
    reads documents puts them on the list it is given, so that both outputs come from one pass.
    """
    cache: list[DataFrame] = []
    rows, rejected = split(cache)
    write_parquet(rejected, quarantine or fresh_path(spark, f"{name}-quarantine"))
    if cache:
        rows = stored(rows, name)
    for df in cache:
        df.unpersist()
    return rows


# ---- plain text -------------------------------------------------------------------------------

def read_text_lines(spark, folder):
    """Every text file as one row per line (path, line_no, line), blank lines kept."""
    return text.read_text_lines(_t(spark, folder, "text_files"))


def tokenize_words(spark, folder):
    """Every token occurrence of the text files, with its line and position in the line."""
    return text.tokenize_words(read_text_lines(spark, folder))


def word_count(spark, folder):
    """Occurrences of each distinct token over all text files."""
    return text.word_count(_t(spark, folder, "text_files"))


def sort_counts_by_key(spark, folder):
    """Word counts with their 1-based position in byte order of the word."""
    return text.sort_by_key(word_count(spark, folder))


def word_file_counts(spark, folder):
    """Occurrences of each token and the number of distinct files holding it."""
    return text.word_file_counts(_t(spark, folder, "text_files"))


def text_search_index(spark, folder):
    """Write the word index of the text files: each word's places in every file that has it."""
    return search.write_index(_t(spark, folder, "text_files"), fresh_path(spark, "word-index"))


def word_count_by_journal(spark, folder):
    """Token counts per folder that holds the text files."""
    return text.word_count_by_folder(_t(spark, folder, "text_files"))


def long_lines(spark, folder):
    """Line occurrences longer than 10 UTF-8 bytes."""
    return text.long_lines(read_text_lines(spark, folder))


def line_frequency(spark, folder):
    """Occurrences of each distinct long line; boilerplate surfaces with high counts."""
    return text.line_frequency(read_text_lines(spark, folder))


def line_length_counts(spark, folder):
    """Lines on each side of the 10-byte threshold, blank lines included."""
    return text.line_length_counts(read_text_lines(spark, folder))


def digit_line_count(spark, folder):
    """Long-line occurrences holding an ASCII digit."""
    return text.digit_line_count(read_text_lines(spark, folder))


def approx_distinct_words(spark, folder):
    """HyperLogLog++ estimate (1% standard error) of the number of distinct tokens."""
    tokens = text.file_tokens(_t(spark, folder, "text_files"))
    return tokens.agg(F.approx_count_distinct("word", 0.01).cast("double").alias("distinct_words"))


def approx_top_words(spark, folder, k: int = TOP_WORDS):
    """The ``k`` most frequent tokens, from a sketch of at most ``TRACKED_WORDS`` counters per task.

    A count is off by less than 0.1% of all tokens, however many different ones there are.
    """
    top = text.file_tokens(_t(spark, folder, "text_files")).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {TRACKED_WORDS})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("count_estimate"))


# ---- store listings ---------------------------------------------------------------------------

def _stores(spark, folder):
    return _t(spark, folder, "article_files"), _t(spark, folder, "text_files")


def list_store_files(spark, folder):
    """Every stored file as (size, path), for building manifests."""
    return store.list_store_files(*_stores(spark, folder))


def store_growth_by_month(spark, folder):
    """Files and bytes per UTC month of last modification."""
    return store.growth_by_month(*_stores(spark, folder))


def journal_corpus_sizes(spark, folder):
    """Files and bytes per folder name (journal) across the store."""
    return store.folder_sizes(*_stores(spark, folder))


def approx_file_size_quantiles(spark, folder):
    """Median, 90th and 99th percentile file size, from a quantile sketch."""
    return store.size_quantiles(*_stores(spark, folder))


# ---- manifests --------------------------------------------------------------------------------

def _lines(spark, folder):
    return _t(spark, folder, "manifest_lines")


def parse_manifest_tab(spark, folder, quarantine: str | None = None):
    """Manifest lines in the tab dialect as (size, path); lines without a tab are set aside."""
    return _accepted(spark, "manifest-lines", lambda _: manifests.parse_manifest_tab(_lines(spark, folder)), quarantine)


def parse_manifest_space(spark, folder):
    """Manifest lines of either dialect as (size, path), split at the first run of blanks."""
    return manifests.parse_manifest_space(_lines(spark, folder))


def rewrite_manifest_paths(spark, folder):
    """Parsed manifest paths moved from the retired host to the new one."""
    return manifests.relocated_paths(_lines(spark, folder))


def bad_manifest_lines(spark, folder):
    """Manifest lines a relocation would skip or reject, with the reason."""
    return manifests.manifest_line_problems(_lines(spark, folder))


def manifest_host_counts(spark, folder):
    """Manifest lines per manifest and storage host."""
    return manifests.host_counts(_lines(spark, folder))


def sort_manifest_by_size(spark, folder):
    """Parsed manifest entries with their position by numeric size, path, manifest, line."""
    ranked = manifests.sort_by_size(manifests.parse_manifest_space(_lines(spark, folder)))
    return ranked.select("position", "manifest", "line_no", "size", "path")


def manifest_missing_files(spark, folder):
    """Relocated manifest paths that name no stored file, with their line counts."""
    return manifests.missing_files(manifests.relocated_paths(_lines(spark, folder)),
                                   manifests.store_paths(*_stores(spark, folder)))


def unlisted_store_files(spark, folder):
    """XML files that no relocated manifest path names."""
    return manifests.unlisted_files(_t(spark, folder, "article_files"),
                                    manifests.relocated_paths(_lines(spark, folder)))


def duplicate_manifest_paths(spark, folder):
    """Paths listed on two or more manifest lines, and in how many manifests."""
    return manifests.duplicate_paths(manifests.relocated_paths(_lines(spark, folder)))


def manifest_size_mismatch(spark, folder):
    """Manifest lines whose listed size differs from the file's length."""
    return manifests.size_mismatches(manifests.relocated_paths(_lines(spark, folder)),
                                     manifests.store_paths(*_stores(spark, folder)))


def manifest_coverage(spark, folder):
    """Per manifest: lines, accepted lines, accepted lines naming missing files, stale sizes."""
    return manifests.coverage(_lines(spark, folder), manifests.store_paths(*_stores(spark, folder)))


def fetch_listed_documents(spark, folder, quarantine: str | None = None):
    """Each manifest line paired with the decoded XML text of the file it lists."""
    listed = manifests.parse_manifest_space(_lines(spark, folder)).filter(F.col("path").isNotNull())
    return _accepted(spark, "listed-documents", lambda _: documents.fetch_listed(
        listed.select("manifest", "line_no", "path"), _t(spark, folder, "article_files"), on_missing="quarantine"), quarantine)


# ---- records ----------------------------------------------------------------------------------

def read_record_envelopes(spark, folder):
    """Key/value article records with the five record fields as columns."""
    return records.read_record_envelopes(_t(spark, folder, "article_records"))


def conform_records(spark, folder):
    """Legacy flat records in the five-field record schema, taken by column name."""
    return records.conform_records(_t(spark, folder, "legacy_records"))


def record_field_completeness(spark, folder):
    """Per record field: records, nulls and empty placeholders."""
    return records.field_completeness(_t(spark, folder, "article_records"))


def duplicate_record_paths(spark, folder):
    """File paths held by several records, and how many distinct versions they have."""
    return records.duplicate_record_paths(_t(spark, folder, "article_records"))


def write_record_envelopes(spark, folder):
    """Conformed legacy records written as key/value Avro records, read back."""
    flat = records.conform_records(_t(spark, folder, "legacy_records"))
    envelopes = flat.select(F.lit(1).alias("key"), F.struct(*records.RECORD_NAMES).alias("value"))
    out = fresh_path(spark, "record-envelopes")
    write_avro(envelopes, out, schema_json=avro_schema_json(envelopes, record_name="ArticleRecord"))
    return read_avro(spark, out)


def avro_to_parquet_job(spark, folder):
    """Key/value records landed as flat Parquet rows (Snappy, 128 MiB row groups), read back."""
    return jobs.avro_to_parquet_job(_t(spark, folder, "article_records"), fresh_path(spark, "records-parquet")).rows


def write_parquet_snappy(spark, folder):
    """Flattened records written as Parquet (Snappy, 128 MiB row groups), then written again
    with overwrite into the same folder, and read back."""
    flat = records.flatten_records(_t(spark, folder, "article_records"))
    out = fresh_path(spark, "records-snappy")
    write_parquet(flat, out)
    write_parquet(flat, out, mode="overwrite")
    return spark.read.parquet(out)


# ---- XML documents ----------------------------------------------------------------------------

def _files(spark, folder):
    return spread(_t(spark, folder, "article_files"))


def quarantine_malformed_documents(spark, folder):
    """Article files that are not well-formed XML, with the parser's reason."""
    return documents.malformed_documents(_files(spark, folder))


def quarantine_reasons(spark, folder):
    """Malformed article files counted by kind of defect."""
    return documents.quarantine_reasons(_files(spark, folder))


def duplicate_file_contents(spark, folder):
    """Groups of byte-identical article files, by SHA-256 of their bytes."""
    return documents.duplicate_contents(_files(spark, folder))


def validate_field_spec(spark, folder):
    """Every configured field spec with its number of fields and faulty fields."""
    return spec.validate_field_specs(_t(spark, folder, "field_specs"))


def extract_spec_fields(spark, folder, spec_name: str = JOURNAL_KEYS, quarantine: str | None = None):
    """The typed fields of a field spec for every well-formed article file."""
    fields = spec.load_spec(_t(spark, folder, "field_specs"), spec_name)
    return _accepted(spark, "spec-fields", lambda cache: spec.extract_fields(_files(spark, folder), fields, cache=cache), quarantine)


def spec_field_coverage(spark, folder, spec_name: str = ARTICLE_INFO):
    """Per field of the article_info spec: documents where its XPath finds nothing, or its
    date cannot be read, out of all well-formed article files."""
    fields = spec.load_spec(_t(spark, folder, "field_specs"), spec_name)
    return spec.field_coverage(_files(spark, folder), fields)


def accepted_per_issn_year(spark, folder, quarantine: str | None = None):
    """Articles accepted per print ISSN and UTC year, from the article_info spec."""
    fields = spec.load_spec(_t(spark, folder, "field_specs"), ARTICLE_INFO)
    extracted = _accepted(spark, "accepted-dates", lambda cache: spec.extract_fields(
        _files(spark, folder), fields, cache=cache), quarantine)
    year = utc_year(F.col("articleDateAccepted"))
    return (extracted.groupBy(F.col("articleIssnPPub").alias("issn"), year.alias("year"))
            .agg(F.count(F.lit(1)).alias("articles")))


def journal_metadata(spark, folder, quarantine: str | None = None):
    """Journal identifiers, title, ISSNs and publisher of every article file."""
    return _accepted(spark, "journal-metadata", lambda cache: articles.journal_metadata(_files(spark, folder), cache), quarantine)


def article_metadata(spark, folder, quarantine: str | None = None):
    """Article ids, title, volume, issue and pages of every article file."""
    return _accepted(spark, "article-metadata", lambda cache: articles.article_metadata(_files(spark, folder), cache), quarantine)


def publication_dates(spark, folder, quarantine: str | None = None):
    """Electronic, archive-release and print publication dates of every article file."""
    return _accepted(spark, "publication-dates", lambda cache: articles.publication_dates(_files(spark, folder), cache), quarantine)


def extract_authors(spark, folder, quarantine: str | None = None):
    """The authors of every article file in document order, repeats kept."""
    return _accepted(spark, "extract-authors", lambda cache: articles.extract_authors(_files(spark, folder), cache), quarantine)


def distinct_authors(spark, folder):
    """The authors of every article file with later repeats removed."""
    return articles.distinct_authors(_files(spark, folder)).rows


def article_author_rows(spark, folder, quarantine: str | None = None):
    """One row per article and distinct author with the article's columns."""
    return _accepted(spark, "article-rows", lambda cache: articles.article_author_rows(
        _files(spark, folder), cache=cache), quarantine)


def article_rows_keep_authorless(spark, folder, quarantine: str | None = None):
    """Like article_author_rows, keeping authorless articles as one row."""
    return _accepted(spark, "article-rows", lambda cache: articles.article_author_rows(
        _files(spark, folder), keep_authorless=True, cache=cache), quarantine)


def _author_identities(spark, folder):
    lists = articles.distinct_authors(_files(spark, folder)).rows
    return lists.select("path", F.explode("authors").alias("a")).select("path", "a.*")


def author_publication_counts(spark, folder):
    """Articles listing each distinct author identity."""
    return (_author_identities(spark, folder).groupBy("surname", "givenNames", "email")
            .agg(F.count(F.lit(1)).alias("articles")))


def approx_distinct_authors(spark, folder):
    """A HyperLogLog estimate of the number of distinct author identities."""
    names = ("surname", "givenNames", "email")
    # hashes skip nulls, so which of the parts are null is hashed as well
    identity = F.struct(*names, *(F.col(n).isNull() for n in names))
    return _author_identities(spark, folder).agg(
        F.approx_count_distinct(identity, 0.01).cast("double").alias("distinct_authors"))


def author_count_histogram(spark, folder):
    """Articles per number of distinct authors, zero included."""
    lists = articles.distinct_authors(_files(spark, folder)).rows
    return (lists.groupBy(F.size("authors").cast("int").alias("authors"))
            .agg(F.count(F.lit(1)).alias("documents")))


def page_count_histogram(spark, folder):
    """Articles per number of printed pages; articles without a usable page range form the
    null group."""
    pages = articles.article_metadata(_files(spark, folder)).rows.select(
        articles.page_count(F.col("fpage"), F.col("lpage")).alias("pages"))
    return pages.groupBy("pages").agg(F.count(F.lit(1)).alias("articles"))


def journal_article_counts(spark, folder):
    """Articles and distinct-author listings per journal abbreviation."""
    parsed = articles.parse_articles(_files(spark, folder)).rows
    per_doc = parsed.select(articles.journal_columns()[0], F.size(articles.distinct_author_list()).alias("n"))
    return per_doc.groupBy("nlmTa").agg(F.count(F.lit(1)).alias("articles"), F.sum("n").alias("authors"))


def issn_journal_conflicts(spark, folder):
    """Print ISSNs that articles attribute to more than one journal abbreviation."""
    meta = articles.journal_metadata(_files(spark, folder)).rows.filter(F.col("ppub").isNotNull())
    return (meta.groupBy("ppub")
            .agg(F.count_distinct("nlmTa").alias("journals"), F.count(F.lit(1)).alias("articles"),
                 F.min("nlmTa").alias("first_nlmTa"), F.max("nlmTa").alias("last_nlmTa"))
            .filter(F.col("journals") >= 2))


def duplicate_articles_by_pmid(spark, folder):
    """PubMed ids held by two or more article files."""
    meta = articles.article_metadata(_files(spark, folder)).rows.filter(F.col("pmid").isNotNull())
    return (meta.groupBy("pmid").agg(F.count_distinct("path").alias("files"))
            .filter(F.col("files") >= 2))


def publication_year_counts(spark, folder):
    """Articles per year of electronic publication, undated ones as one group."""
    dates = articles.publication_dates(_files(spark, folder)).rows
    return (dates.groupBy(F.year("pubDateEpub").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("articles")))


def title_word_count(spark, folder):
    """Token counts over all article titles."""
    meta = articles.article_metadata(_files(spark, folder)).rows
    words = meta.select(F.explode(F.regexp_extract_all("articleTitle", F.lit(TOKEN_PATTERN), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# ---- jobs -------------------------------------------------------------------------------------

def word_count_job(spark, folder):
    """Run the word count job; returns (position, word, count) as written."""
    return jobs.word_count_job(_t(spark, folder, "text_files"), fresh_path(spark, "word-count")).rows


def line_count_job(spark, folder):
    """Run the line count job; returns (position, line, count) as written."""
    return jobs.line_count_job(_t(spark, folder, "text_files"), fresh_path(spark, "line-count")).rows


def articles_to_text_job(spark, folder):
    """Write the articles as plain text files; returns each article's text."""
    return jobs.articles_to_text_job(_files(spark, folder), fresh_path(spark, "article-text")).rows


def manifest_job(spark, folder):
    """Run the listing job over the whole store; returns (position, size, path)."""
    return jobs.manifest_job(*_stores(spark, folder), out=fresh_path(spark, "manifest")).rows


def relocate_job(spark, folder):
    """Run the relocation job over all manifest lines; returns the accepted, rewritten lines."""
    return jobs.relocate_job(_lines(spark, folder), fresh_path(spark, "relocated")).rows


def write_tab_pairs(spark, folder):
    """Word counts written as ``word<TAB>count`` text files, read back line by line."""
    out = fresh_path(spark, "tab-pairs")
    write_pairs(word_count(spark, folder), "word", "count", out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def xml_to_avro_job(spark, folder):
    """Run spec extraction for every tab-dialect manifest line; returns the written records."""
    return jobs.xml_to_avro_job(_lines(spark, folder), _files(spark, folder), _t(spark, folder, "field_specs"),
                                fresh_path(spark, "records-avro"), spec_name=ARTICLE_INFO).rows


def xml_to_parquet_job(spark, folder):
    """Run article flattening for every manifest line; returns the written rows."""
    return jobs.xml_to_parquet_job(_lines(spark, folder), _files(spark, folder),
                                   fresh_path(spark, "article-table")).rows


def spec_records_to_parquet(spark, folder):
    """Chain: spec records from listed files, written, read back and landed as Parquet."""
    return jobs.spec_records_to_parquet(
        _lines(spark, folder), _files(spark, folder), _t(spark, folder, "field_specs"),
        fresh_path(spark, "records-avro"), fresh_path(spark, "records-parquet"), spec_name=ARTICLE_INFO).rows


def store_to_article_table(spark, folder):
    """Chain: list the XML files into a manifest, then flatten every listed article."""
    return jobs.store_to_article_table(_files(spark, folder), fresh_path(spark, "xml-manifest"),
                                       fresh_path(spark, "article-table")).rows


def relocated_manifest_extraction(spark, folder):
    """Chain: relocate the manifest, then extract the spec from every listed file."""
    return jobs.relocated_manifest_extraction(
        _lines(spark, folder), _files(spark, folder), _t(spark, folder, "field_specs"),
        fresh_path(spark, "relocated"), fresh_path(spark, "records-avro"), spec_name=ARTICLE_INFO).rows


# ---- versions of the store ----------------------------------------------------------------------

def store_changes(spark, folder):
    """XML files added, removed or modified since the earlier listing."""
    return versions.store_changes(_t(spark, folder, "earlier_files"), _t(spark, folder, "article_files"))


def article_records_vs_store(spark, folder):
    """Earlier records against a fresh extraction of the same files."""
    fields = spec.load_spec(_t(spark, folder, "field_specs"), ARTICLE_INFO)
    cache: list = []
    compared = stored(versions.compare_records(_t(spark, folder, "earlier_records"), _files(spark, folder), fields, cache),
                      "compared-records")
    for parsed in cache:
        parsed.unpersist()
    return compared


def refresh_article_records(spark, folder, quarantine: str | None = None):
    """Earlier records brought up to date; only new and changed files are read.

    The records and the listing for the next run are written below the scratch folder.
    """
    fields = spec.load_spec(_t(spark, folder, "field_specs"), ARTICLE_INFO)
    files = _t(spark, folder, "article_files")
    rows = _accepted(spark, "refreshed-records", lambda cache: versions.refresh_records(
        _t(spark, folder, "earlier_records"), _t(spark, folder, "earlier_files"), files, fields, cache), quarantine)
    stored(files.select("path", "length", "modification_time"), "listing")
    return rows


def pack_store_files(spark, folder):
    """All stored files packed into large containers, as read back from them."""
    files = [f.select("path", "length", F.col("content").cast("binary").alias("content")) for f in _stores(spark, folder)]
    packed = packing.pack_files(files[0].unionByName(files[1]), fresh_path(spark, "containers"))
    return packed.select("container", "path", F.octet_length("content").cast("bigint").alias("length"),
                         F.sha2("content", 256).alias("sha256"))


# ---- articles, people and journals --------------------------------------------------------------

def article_catalogue(spark, folder, quarantine: str | None = None):
    """One entry per article, taken from its newest file."""
    return _accepted(spark, "catalogue", lambda cache: catalogue.article_catalogue(_files(spark, folder), cache), quarantine)


def coauthor_pairs(spark, folder):
    """Every two people who wrote an article together, with their number of articles."""
    return catalogue.coauthor_pairs(catalogue.article_catalogue(_files(spark, folder)).rows)


def author_standing(spark, folder):
    """Everyone's standing in the co-author network, with their number of co-authors."""
    return standing.author_standing(coauthor_pairs(spark, folder))


def review_time_by_journal(spark, folder, quarantine: str | None = None):
    """Days from receipt to acceptance per journal: median and 90th percentile."""
    fields = spec.load_spec(_t(spark, folder, "field_specs"), REVIEW_DATES)
    return _accepted(spark, "review-times", lambda cache: catalogue.review_times(_files(spark, folder), fields, cache), quarantine)


def journal_directory(spark, folder, quarantine: str | None = None):
    """Which journal abbreviations and ISSNs belong together."""
    return _accepted(spark, "journals", lambda cache: catalogue.journal_directory(_files(spark, folder), cache), quarantine)


def article_keywords(spark, folder, quarantine: str | None = None):
    """The ten words that best set each abstract apart."""
    return _accepted(spark, "keywords", lambda cache: catalogue.article_keywords(_files(spark, folder), cache=cache), quarantine)


def similar_articles(spark, folder, quarantine: str | None = None):
    """For each article the ten others whose abstracts are most like its own."""
    texts = _accepted(spark, "abstracts", lambda cache: catalogue.abstract_words(_files(spark, folder), cache), quarantine)
    return related.similar_texts(texts)


def xml_structure_profile(spark, folder, quarantine: str | None = None):
    """Every element and attribute path of the article files and how often it occurs."""
    return _accepted(spark, "structure", lambda cache: documents.structure_profile(_t(spark, folder, "article_files"), cache), quarantine)

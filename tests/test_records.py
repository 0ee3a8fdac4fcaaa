"""Article records: envelopes, flat legacy rows, Avro and Parquet round trips."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quire.operators import records
from quire.sources.sinks import avro_schema_json, read_avro, write_avro, write_parquet

VALUE = "struct<filePath:string,articleTitle:string,articlePublisherId:int,articleIssnPPub:string,articleDateAccepted:bigint>"


@pytest.fixture()
def envelopes(spark):
    rows = [(1, ("p1", "T1", 60412, "1234-5679", 1362614400000)), (1, ("p2", None, 0, "", None)), (1, None),
            (1, ("p1", "T1", 60412, "1234-5679", 1362614400000)), (1, ("p1", "T2", 60412, "1234-5679", None))]
    return spark.createDataFrame(rows, f"key int, value {VALUE}")


def test_envelopes_read_and_flatten(envelopes):
    assert records.read_record_envelopes(envelopes).count() == 5
    flat = records.flatten_records(envelopes).collect()
    assert len(flat) == 4
    assert flat[1].asDict() == {"filePath": "p2", "articleTitle": None, "articlePublisherId": 0,
                                "articleIssnPPub": "", "articleDateAccepted": None}


def test_conform_by_name_and_narrow_ids(spark):
    legacy = spark.createDataFrame([(5, "fp", "b1", "t", 2**40, "i"), (6, "fp2", "b1", None, 7, None)],
                                   "articleDateAccepted bigint, filePath string, batchTag string, articleTitle string, "
                                   "articlePublisherId bigint, articleIssnPPub string")
    out = records.conform_records(legacy)
    assert out.columns == records.RECORD_NAMES
    assert [tuple(r) for r in out.collect()] == [("fp", "t", None, "i", 5), ("fp2", None, 7, None, 6)]
    with pytest.raises(ValueError):
        records.conform_records(legacy.drop("articleTitle"))


def test_completeness_and_duplicates(envelopes):
    got = {r.field: (r.records, r.nulls, r.empties) for r in records.field_completeness(envelopes).collect()}
    assert got["articleTitle"] == (5, 2, 0) and got["articleIssnPPub"] == (5, 1, 1)
    assert got["articlePublisherId"] == (5, 1, 1) and got["articleDateAccepted"] == (5, 3, 0)
    dup = {r.filePath: (r.records, r.versions) for r in records.duplicate_record_paths(envelopes).collect()}
    assert dup == {"p1": (3, 2)}


def test_avro_round_trip_with_required_fields(spark, envelopes, scratch):
    clean = envelopes.filter(F.col("value").isNotNull() & F.col("value.articleTitle").isNotNull()
                             & F.col("value.articleDateAccepted").isNotNull())
    out = os.path.join(scratch, "avro")
    write_avro(clean, out, schema_json=avro_schema_json(clean, "ArticleRecord", required=True))
    back = read_avro(spark, out)
    assert sorted(back.collect()) == sorted(clean.collect())
    header = open(glob.glob(os.path.join(out, "*.avro"))[0], "rb").read(4096)
    assert b'"name":"filePath","type":"string"' in header and b'"null"' not in header
    with pytest.raises(FileExistsError):
        write_avro(clean, out)


def test_parquet_settings_and_overwrite(spark, envelopes, scratch):
    flat = records.flatten_records(envelopes)
    out = os.path.join(scratch, "parquet")
    write_parquet(flat, out)
    with pytest.raises(FileExistsError):
        write_parquet(flat, out)
    write_parquet(flat, out, mode="overwrite")
    assert sorted(spark.read.parquet(out).collect()) == sorted(flat.collect())
    files = glob.glob(os.path.join(out, "*.parquet"))
    assert files and all(".snappy." in f for f in files)
    meta = pq.ParquetFile(files[0]).metadata
    assert meta.row_group(0).column(0).compression == "SNAPPY"


def test_written_envelopes_flatten_back_to_the_conformed_rows(spark, small):
    from quire.plans import reports
    written = reports.write_record_envelopes(spark, small)
    assert {r.key for r in written.collect()} == {1}
    flat = written.select("value.*")
    assert sorted(map(repr, flat.collect())) == sorted(map(repr, reports.conform_records(spark, small).collect()))

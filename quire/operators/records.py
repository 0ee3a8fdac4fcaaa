"""Article records: the five-field rows an extraction run produces, in key/value envelopes
(``key``, ``value`` struct) or flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fixed article record schema, in order.
RECORD_FIELDS = [
    ("filePath", "string"),
    ("articleTitle", "string"),
    ("articlePublisherId", "int"),
    ("articleIssnPPub", "string"),
    ("articleDateAccepted", "bigint"),
]
RECORD_NAMES = [name for name, _ in RECORD_FIELDS]


def is_envelope(df: DataFrame) -> bool:
    return "value" in df.columns and df.schema["value"].dataType.typeName() == "struct"


def read_record_envelopes(df: DataFrame) -> DataFrame:
    """``(key, filePath, ...)``: one row per envelope; a null value gives five null fields."""
    return df.select("key", *[F.col("value").getField(n).alias(n) for n in RECORD_NAMES])


def conform_records(df: DataFrame, fields=RECORD_FIELDS) -> DataFrame:
    """Select the record fields by name in schema order and drop other columns.

    Values pass unchanged; a wider integer that does not fit the target becomes null. A missing
    target column is an error rather than a column of nulls.
    """
    missing = [name for name, _ in fields if name not in df.columns]
    if missing:
        raise ValueError(f"records lack the columns {missing}")
    return df.select(*[F.col(f"`{name}`").try_cast(kind).alias(name) for name, kind in fields])


def flatten_records(df: DataFrame, fields=RECORD_FIELDS) -> DataFrame:
    """Flat record rows from envelopes (null values skipped) or from flat rows."""
    if is_envelope(df):
        df = df.filter(F.col("value").isNotNull()).select("value.*")
    return conform_records(df, fields)


def field_completeness(envelopes: DataFrame) -> DataFrame:
    """``(field, records, nulls, empties)`` per record field, from one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("records")]
    for name, kind in RECORD_FIELDS:
        value = F.col("value").getField(name)
        empty = value == (F.lit("") if kind == "string" else F.lit(0))
        aggs.append(F.count_if(F.col("value").isNull() | value.isNull()).alias(f"n_{name}"))
        aggs.append(F.count_if(F.coalesce(empty, F.lit(False))).alias(f"e_{name}"))
    totals = envelopes.agg(*aggs)
    per_field = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"n_{name}").alias("nulls"),
                                   F.col(f"e_{name}").alias("empties")) for name in RECORD_NAMES])
    return totals.select("records", F.inline(per_field)).select("field", "records", "nulls", "empties")


def duplicate_record_paths(envelopes: DataFrame) -> DataFrame:
    """``(filePath, records, versions)`` for paths held by two or more records."""
    values = envelopes.filter(F.col("value").isNotNull() & F.col("value.filePath").isNotNull()).select("value.*")
    version = F.struct(*[F.col(n) for n in RECORD_NAMES[1:]])
    return (values.groupBy("filePath")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(version).alias("versions"))
            .filter(F.col("records") >= 2))

"""Writers for the store's output formats: tab- or space-separated text pairs, key/value record
files (Avro containers) and Parquet with the converter's settings.

Every writer refuses an existing output folder unless ``mode="overwrite"`` is passed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import avro_format, check_output, new_attempt, rename

PARQUET_BLOCK_SIZE = 128 * 1024 * 1024


def write_pairs(df: DataFrame, key: str | Column, value: str | Column, path: str, sep: str = "\t",
                mode: str = "errorifexists", order_by: str | None = None, in_order: bool = False) -> None:
    """Write unquoted ``key<sep>value`` text lines, nothing escaped.

    With ``order_by`` the files hold the lines in that column's order: part files follow the
    range partitions and each is sorted, so reading them by name gives the global order.
    ``in_order`` says the rows already follow that order (as ``with_position`` leaves them),
    which saves the range shuffle and the sort.
    """
    check_output(df.sparkSession, path, mode)
    key_col = F.col(key) if isinstance(key, str) else key
    value_col = F.col(value) if isinstance(value, str) else value
    text = F.concat(key_col.cast("string"), F.lit(sep), value_col.cast("string")).alias("value")
    if order_by is not None and not in_order:
        df = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    df.select(text).write.mode(_spark_mode(mode)).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  compression: str = "snappy", block_size: int = PARQUET_BLOCK_SIZE) -> None:
    """Parquet with the converter's settings: Snappy and 128 MiB row groups by default."""
    check_output(df.sparkSession, path, mode)
    (df.write.mode(_spark_mode(mode)).option("compression", compression)
     .option("parquet.block.size", str(block_size)).parquet(path))


def avro_schema_json(df: DataFrame, record_name: str = "Record", required: bool = False,
                     namespace: str = "quire") -> str:
    """An Avro schema for ``df``'s (possibly nested) columns; ``required`` drops the null unions."""
    type_names = {"string": "string", "int": "int", "bigint": "long", "double": "double",
                  "float": "float", "boolean": "boolean", "binary": "bytes"}

    def convert(field_type, name):
        if field_type.typeName() == "struct":
            return {"type": "record", "name": name,
                    "fields": [{"name": f.name, "type": wrap(convert(f.dataType, f.name[:1].upper() + f.name[1:]))}
                               for f in field_type.fields]}
        return type_names[field_type.simpleString()]

    def wrap(avro_type):
        return avro_type if required else ["null", avro_type]

    schema = convert(df.schema, record_name)
    schema["namespace"] = namespace
    return json.dumps(schema)


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists", schema_json: str | None = None) -> None:
    """Avro container files, optionally under an explicit writer schema."""
    spark = df.sparkSession
    check_output(spark, path, mode)
    writer = df.write.mode(_spark_mode(mode)).format(avro_format(spark))
    if schema_json:
        writer = writer.option("avroSchema", schema_json)
    writer.save(path)


def read_avro(spark, path: str) -> DataFrame:
    return spark.read.format(avro_format(spark)).load(path)


def _spark_mode(mode: str) -> str:
    return "errorifexists" if mode in ("error", "default") else mode


def write_together(spark, mode: str, *outputs: tuple[str, Callable[[str], None]]) -> None:
    """Write several outputs that belong together, each a path and a function that writes to a path.

    They are written beside their places and renamed when all are complete, so that a run that
    fails or is stopped leaves nothing in the way of the next one. With ``mode="overwrite"`` nothing
    can be in the way, and they are written in place.
    """
    if mode == "overwrite":
        for path, write in outputs:
            write(path)
        return
    attempt = new_attempt()
    places = [(f"{path.rstrip('/')}.unfinished-{attempt}", path) for path, _ in outputs]
    for (beside, _), (_, write) in zip(places, outputs):
        write(beside)
    moved = []
    try:
        for beside, path in places:
            rename(spark, beside, path, make_parent=True)
            moved.append((path, beside))
    except Exception:
        for path, beside in moved:
            rename(spark, path, beside)
        raise

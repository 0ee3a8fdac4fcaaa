"""XPath field specs: ordered ``(name, type, x_path)`` lists that say which typed fields to pull
out of each XML document.

A spec is configuration, not data: its rows alone are read on the driver, checked
in full before any document is read, and turned into one Spark ``xpath_*`` column per field.
XPath arguments must be literals for Spark, which is why the spec is collected.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions.columns import lenient_date_millis
from quire.operators.documents import Split, cached, parse_documents

COLUMN_TYPES = {"STRING": "string", "INT": "int", "DATE_YYYY_MM_DD": "bigint"}
FIELD_TYPES = tuple(COLUMN_TYPES)
_PROBE_DOCUMENT = "<r/>"
# Whether an expression compiles does not change, so each is checked once per process.
_known_validity: dict[str, bool] = {}


class Field(NamedTuple):
    position: int
    name: str
    type: str
    x_path: str


def xpath_validity(spark: SparkSession, expressions: list[str]) -> dict[str, bool]:
    """Whether each XPath 1.0 expression compiles, judged by Spark's own XPath engine.

    All expressions are tried in one tiny query; a failing group is halved until each broken
    expression stands alone, so a valid spec costs a single query.
    """
    result: dict[str, bool] = {x: _known_validity[x] for x in expressions if x in _known_validity}
    pending = [[x for x in dict.fromkeys(expressions) if x not in result]]
    while pending:
        group = pending.pop()
        if not group:
            continue
        try:
            spark.range(1).select(*[F.xpath_string(F.lit(_PROBE_DOCUMENT), F.lit(x)) for x in group]).collect()
            result.update({x: True for x in group})
        except Exception as error:
            if "Invalid XPath" not in str(error):
                raise  # the session failed, not an expression
            if len(group) == 1:
                result[group[0]] = False
            else:
                half = len(group) // 2
                pending += [group[:half], group[half:]]
    _known_validity.update(result)
    return result


def validate_field_specs(specs: DataFrame) -> DataFrame:
    """``(spec_name, fields, problems, valid)`` per spec.

    A field is faulty when its name is null or empty or repeats an earlier position's name, its
    type is not exactly STRING, INT or DATE_YYYY_MM_DD, or its XPath is null or does not compile.
    """
    spark = specs.sparkSession
    paths = [r.x_path for r in specs.select("x_path").filter("x_path is not null").distinct().orderBy("x_path").collect()]
    validity = spark.createDataFrame([(p, ok) for p, ok in xpath_validity(spark, paths).items()],
                                     "x_path string, xpath_ok boolean")
    earlier = Window.partitionBy("spec_name", "name").orderBy("position")
    checked = (specs.join(F.broadcast(validity), "x_path", "left")
               .withColumn("repeat", F.when(F.col("name").isNotNull(), F.row_number().over(earlier) > 1)))
    faulty = (F.col("name").isNull() | (F.col("name") == "") | F.coalesce(F.col("repeat"), F.lit(False))
              | ~F.coalesce(F.col("type").isin(*FIELD_TYPES), F.lit(False))
              | F.col("x_path").isNull() | ~F.coalesce(F.col("xpath_ok"), F.lit(False)))
    return (checked.groupBy("spec_name")
            .agg(F.count(F.lit(1)).alias("fields"), F.count_if(faulty).alias("problems"))
            .withColumn("valid", F.col("problems") == 0))


def specs_from_json(spark: SparkSession, path: str, spec_name: str = "spec") -> DataFrame:
    """A field spec file, a JSON array of ``{"xPath", "name", "type"}`` objects, as rows of the
    ``field_specs`` shape under ``spec_name``; positions follow the array order."""
    text = "\n".join(row.value for row in spark.read.text(path).collect())
    entries = json.loads(text)
    rows = [(spec_name, i + 1, e.get("name"), e.get("type"), e.get("xPath")) for i, e in enumerate(entries)]
    return spark.createDataFrame(rows, "spec_name string, position int, name string, type string, x_path string")


def load_spec(specs: DataFrame, spec_name: str) -> list[Field]:
    """The fields of one spec in position order; raises when the spec is missing or faulty."""
    rows = specs.filter(F.col("spec_name") == spec_name).orderBy("position").select(
        "position", "name", "type", "x_path").collect()
    if not rows:
        raise ValueError(f"no field spec named {spec_name!r}")
    problems = []
    seen = set()
    for r in rows:
        if not r.name or r.name in seen:
            problems.append(f"position {r.position}: missing or repeated name {r.name!r}")
        if r.type not in FIELD_TYPES:
            problems.append(f"position {r.position}: unknown type {r.type!r}")
        if r.x_path is None:
            problems.append(f"position {r.position}: no XPath")
        seen.add(r.name)
    if not problems:
        validity = xpath_validity(specs.sparkSession, [r.x_path for r in rows])
        problems += [f"position {r.position}: XPath does not compile" for r in rows if not validity[r.x_path]]
    if problems:
        raise ValueError(f"field spec {spec_name!r} is invalid: " + "; ".join(problems))
    return [Field(r.position, r.name, r.type, r.x_path) for r in rows]


def field_column(xml: Column, field: Field) -> Column:
    """A field's value by XPath rules: STRING as ``string()``; INT as ``number()`` truncated and
    clamped to 32 bits, 0 when not a number; DATE_YYYY_MM_DD as epoch milliseconds (null when the
    text cannot be read as a date)."""
    path = F.lit(field.x_path)
    if field.type == "STRING":
        return F.xpath_string(xml, path)
    if field.type == "INT":
        return F.xpath_int(xml, path)
    return lenient_date_millis(F.xpath_string(xml, path))


# Joins the values of several fields in one XPath result. U+0001 is not allowed anywhere in an
# XML 1.0 document, so it cannot occur inside a value.
SEPARATOR = "\u0001"
INT_MIN, INT_MAX = -2 ** 31, 2 ** 31 - 1


def _as_string(field: Field) -> str:
    return f"string(number({field.x_path}))" if field.type == "INT" else f"string({field.x_path})"


def fused_expression(fields: list[Field]) -> str:
    """One XPath whose string value holds every field's value, separated by ``SEPARATOR``."""
    parts = []
    for field in fields:
        parts += [_as_string(field), f"'{SEPARATOR}'"]
    return f"concat({', '.join(parts[:-1])})"


def fused_groups(spark: SparkSession, fields: list[Field]) -> list[list[Field]]:
    """Split the fields into as few fused XPaths as the XPath engine accepts (it limits the size
    of one expression); a group that does not compile is halved."""
    if any(SEPARATOR in f.x_path for f in fields):
        return [[f] for f in fields]
    groups, pending = [], [fields]
    while pending:
        group = pending.pop(0)
        if len(group) == 1 or xpath_validity(spark, [fused_expression(group)])[fused_expression(group)]:
            groups.append(group)
        else:
            half = len(group) // 2
            pending[:0] = [group[:half], group[half:]]
    return groups


def xpath_number_to_int(text: Column) -> Column:
    """An XPath number, as its string, truncated toward zero and clamped to 32 bits; NaN is 0."""
    clamped = F.least(F.greatest(text.try_cast("double"), F.lit(float(INT_MIN))), F.lit(float(INT_MAX)))
    return (F.when(text == "NaN", F.lit(0)).when(text == "Infinity", F.lit(INT_MAX))
            .when(text == "-Infinity", F.lit(INT_MIN)).otherwise(clamped.cast("int")))


def field_texts(xml: Column, fields: list[Field], groups: list[list[Field]]) -> tuple[list[Column], list[Column]]:
    """Columns to compute once per document (one XPath evaluation per group), and per field the
    expression over them: STRING text, INT value, or the DATE field's text."""
    once, per_field = [], {}
    for i, group in enumerate(groups):
        name = f"_xpath{i}"
        if len(group) == 1:
            field = group[0]
            kind = F.xpath_int if field.type == "INT" else F.xpath_string
            once.append(kind(xml, F.lit(field.x_path)).alias(name))
            per_field[field.name] = F.col(name)
            continue
        once.append(F.split(F.xpath_string(xml, F.lit(fused_expression(group))), SEPARATOR, -1).alias(name))
        for j, field in enumerate(group):
            value = F.col(name)[j]
            per_field[field.name] = xpath_number_to_int(value) if field.type == "INT" else value
    return once, [per_field[f.name].alias(f.name) for f in fields]


def _numbered(fields: list[Field]) -> list[Field]:
    return [f._replace(name=f"_field{i}") for i, f in enumerate(fields)]


def _typed_fields(files: DataFrame, fields: list[Field], zone: str, wanted: dict | None = None,
                  also: dict[str, Column] | None = None) -> DataFrame:
    """``path, length, _error`` and each field typed (a date null when unreadable), plus the
    raw text of each date field as ``_raw_<name>`` and the columns ``also`` of the same parse."""
    spark = files.sparkSession
    also = also or {}
    parsed = parse_documents(files, wanted, serialise=True)
    well_formed = F.col("doc.error").isNull()
    once, texts = field_texts(F.when(well_formed, F.col("doc.xml")), fields, fused_groups(spark, fields))
    # The XPath results come out of a one-row generator: Catalyst cannot push the later filters
    # below it, so each XPath runs once per document even when nothing is cached.
    evaluated = parsed.select("path", "length", F.col("doc.error").alias("_error"),
                              F.inline(F.array(F.struct(*once, *[c.alias(name) for name, c in also.items()]))))
    raw = evaluated.select("path", "length", "_error", *also, *texts)
    is_date = {f.name: f.type == "DATE_YYYY_MM_DD" for f in fields}
    return raw.select("path", "length", "_error", *also, *[
        (lenient_date_millis(F.col(f.name), zone) if is_date[f.name] else F.col(f.name)).alias(f.name)
        for f in fields], *[F.col(f.name).alias(f"_raw_{f.name}") for f in fields if is_date[f.name]])


def extract_fields(files: DataFrame, fields: list[Field], path_name: str = "filePath",
                   cache: list[DataFrame] | None = None, zone: str = "UTC", wanted: dict | None = None,
                   also: dict[str, Column] | None = None) -> Split:
    """One row per well-formed document: its path, then one typed column per field.

    Malformed documents and documents whose date fields cannot be read are quarantined with
    ``(path, length, reason)``. Dates are midnight in ``zone``. Each document is parsed once in
    Python and once in the JVM per fused group of fields. With a ``cache`` list, the judged rows
    (no document text) are cached so that both outputs share one evaluation. The columns ``also``,
    by name, read the nodes at the ``wanted`` paths of the same parse and follow the fields.
    """
    also = also or {}
    # fields may have any name, also that of another column: they get their names at the very end
    plain = _numbered(fields)
    typed = _typed_fields(files, plain, zone, wanted, also)
    reason = F.col("_error")
    for f, own in reversed(list(zip(fields, plain))):
        if f.type == "DATE_YYYY_MM_DD":
            reason = F.when(F.col("_error").isNull() & F.col(own.name).isNull(), F.concat(
                F.lit(f"unreadable date in {f.name}: '"), F.col(f"_raw_{own.name}"), F.lit("'"))).otherwise(reason)
    judged = cached(typed.select("path", "length", *also, *[f.name for f in plain], reason.alias("_reason")), cache)
    rows = judged.filter(F.col("_reason").isNull()).select(
        F.col("path").alias(path_name), *[F.col(own.name).alias(f.name) for f, own in zip(fields, plain)], *also)
    quarantine = judged.filter(F.col("_reason").isNotNull()).select(
        "path", "length", F.col("_reason").alias("reason"))
    return Split(rows, quarantine)


# What an XPath field holds when its expression matches nothing: XPath's string of an empty
# node-set, and the integer the INT conversion gives for NaN.
NO_MATCH = {"STRING": "", "INT": 0}


def field_coverage(files: DataFrame, fields: list[Field], zone: str = "UTC") -> DataFrame:
    """``(position, field, type, documents, no_match, unreadable)`` for each field of a spec.

    ``documents`` counts the well-formed documents; ``no_match`` those where a STRING or INT
    field holds its no-match value (``''`` or ``0``), a sign that the XPath misses them;
    ``unreadable`` those where a DATE field cannot be read, which rejects the document. One
    aggregate pass, summed per task before the single final row, whatever the corpus size.
    """
    plain = _numbered(fields)
    typed = _typed_fields(files, plain, zone)
    well_formed = F.col("_error").isNull()
    aggs = [F.count_if(well_formed).alias("documents")]
    for i, f in enumerate(plain):
        if f.type in NO_MATCH:
            no_match = F.count_if(well_formed & (F.col(f.name) == F.lit(NO_MATCH[f.type])))
            unreadable = F.lit(0).cast("bigint")
        else:
            no_match = F.lit(0).cast("bigint")
            unreadable = F.count_if(well_formed & F.col(f.name).isNull())
        aggs += [no_match.alias(f"m{i}"), unreadable.alias(f"u{i}")]
    totals = typed.agg(*aggs)
    per_field = F.array(*[F.struct(F.lit(f.position).alias("position"), F.lit(f.name).alias("field"),
                                   F.lit(f.type).alias("type"), F.col(f"m{i}").alias("no_match"),
                                   F.col(f"u{i}").alias("unreadable")) for i, f in enumerate(fields)])
    return totals.select("documents", F.inline(per_field)).select(
        "position", "field", "type", "documents", "no_match", "unreadable")

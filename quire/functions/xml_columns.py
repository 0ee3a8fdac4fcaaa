"""Arrow-batched Python columns around ``xmldoc``: the only per-document Python in the library.

Each runs one expat pass per document inside an executor task; the rows stay partitioned as
Spark read them and nothing is collected. What is found in a document takes many times its bytes
in Python, so it is handed on for a few documents at a time, however many Spark sends together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import SparkContext, cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType, StructType

from quire.functions import xmldoc
from quire.functions.xmldoc import decode_document, document_structure, document_text, scan_document, wanted_leads

# Ship this module and the parser with the functions themselves, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(xmldoc)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1024 * 1024  # of documents whose results are held together

NODE_TYPE = "struct<id:int,key:string,text:string,anc:array<int>,kids:array<struct<path:string,text:string>>>"


def pieces(batches: Iterator[pd.Series], most: int = PIECE_BYTES) -> Iterator[list[bytes | None]]:
    """The documents of all batches in order, in lists that end once they hold ``most`` bytes."""
    for contents in batches:
        piece, held = [], 0
        for data in contents:
            piece.append(data)
            held += len(data or b"") + 1000  # tiny documents have results too
            if held >= most:
                yield piece
                piece, held = [], 0
        if piece:
            yield piece


def node_fields(wanted: dict[str, str | None]) -> dict[str, str]:
    """The struct field that holds the nodes of each wanted path."""
    return {path: f"n{i}" for i, path in enumerate(wanted)}


def parsed_type(wanted: dict[str, str | None]) -> str:
    fields = ["error:string", "xml:string"]
    if wanted:
        per_path = ",".join(f"{name}:array<{NODE_TYPE}>" for name in node_fields(wanted).values())
        fields.append(f"nodes:struct<{per_path}>")
    return f"struct<{','.join(fields)}>"


def parse_xml(content: Column, wanted: dict[str, str | None] | None = None,
              serialise: bool = False) -> Column:
    """Struct ``(error, xml, nodes)`` for a binary column of XML files; see ``scan_document``.

    ``nodes`` has one array per wanted path (field names from ``node_fields``), in document
    order, so a column reads the nodes of its path without searching the others.
    """
    wanted = dict(wanted or {})
    key = (id(SparkContext._gateway), tuple(wanted.items()), serialise)
    if key not in _parsers:
        _parsers[key] = _parser(wanted, serialise)
    return _parsers[key](content)


# One function per kind of parse and JVM: a Python function is pickled (with this module and the
# parser, shipped by value) once per function object, not each time a query uses it.
_parsers: dict = {}


def _parser(wanted: dict[str, str | None], serialise: bool):
    leads = wanted_leads(wanted)
    fields = node_fields(wanted)

    @pandas_udf(parsed_type(wanted))
    def _parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for piece in pieces(batches):
            errors, nodes, xmls = [], [], []
            for data in piece:
                error, found, xml = scan_document(data, wanted, serialise, leads)
                errors.append(error)
                xmls.append(xml)
                grouped = {name: [] for name in fields.values()}
                for node in found:
                    grouped[fields[node.pop("path")]].append(node)
                nodes.append(grouped)
            columns = {"error": errors, "xml": xmls}
            if wanted:
                columns["nodes"] = nodes
            yield pd.DataFrame(columns)

    return _parse


@pandas_udf(StringType())
def _decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for piece in pieces(batches):
        yield pd.Series([None if data is None else decode_document(bytes(data)) for data in piece])


def decode_xml(content: Column) -> Column:
    """XML file bytes as text, decoded by the encoding the file declares (UTF-8 by default)."""
    return _decode(content)


STRUCTURE_TYPE = StructType().add("error", "string").add("paths", ArrayType(
    StructType().add("xPath", "string").add("n", "long").add("filled", "long")))


@pandas_udf(STRUCTURE_TYPE)
def _structure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for piece in pieces(batches):
        found = [document_structure(data) for data in piece]
        yield pd.DataFrame({"error": [error for error, _ in found], "paths": [
            [{"xPath": path, "n": n, "filled": filled} for path, n, filled in paths] for _, paths in found]})


def xml_structure(content: Column) -> Column:
    """Struct ``(error, paths)`` for XML files: every element and attribute path with its counts."""
    return _structure(content)


@pandas_udf(StructType().add("error", "string").add("text", "string"))
def _text(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for piece in pieces(batches):
        yield pd.DataFrame([document_text(data) for data in piece], columns=["error", "text"])


def xml_text(content: Column) -> Column:
    """Struct ``(error, text)`` for XML articles: their readable lines; see ``document_text``."""
    return _text(content)

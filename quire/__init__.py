"""quire: turn a store of journal-article XML and plain text files into analysis-ready tables
with Spark.

Subpackages:

- ``sources``: table readers and the text, Avro and Parquet writers.
- ``functions``: column expressions and the one per-document XML parse.
- ``operators``: composable ``DataFrame -> DataFrame`` steps (text statistics, manifests,
  XML field extraction, article and author rows, record conversion, sketches).
- ``plans``: end-to-end batch jobs that read, transform and write.
- ``streaming``: incremental versions of the jobs over arriving files.
"""

__version__ = "0.1.0"

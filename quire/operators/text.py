"""Word and line statistics over plain text files.

Inputs are ``text_files``-shaped DataFrames ``(path, content, ...)`` or the line rows
``read_text_lines`` makes. Counting uses ``groupBy().count()``, which Spark plans as a partial
aggregate in every task followed by a final one after the shuffle, so even a word that is an
eighth of all tokens reaches the shuffle as one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.columns import LINE_BREAK, TOKEN_PATTERN, folder_name
from quire.operators.ordering import with_position

LONG_LINE_BYTES = 10


def read_text_lines(files: DataFrame) -> DataFrame:
    """One row per line: ``(path, line_no, line)``.

    Lines end at LF, CRLF or a lone CR; a terminator at the very end adds no empty line and an
    empty file has no lines, while blank lines inside a file are kept with their exact text.
    """
    # a one-row generator, so that filters Spark infers for the explode cannot copy the split
    pieces = files.select("path", F.explode(F.array(F.split(F.col("content"), LINE_BREAK, -1))).alias("pieces"))
    exploded = pieces.select("path", F.size("pieces").alias("n"),
                             F.posexplode("pieces").alias("pos", "line"))
    # split() leaves one empty piece after a final terminator (the only piece of an empty file)
    last_empty = (F.col("pos") == F.col("n") - 1) & (F.col("line") == "")
    return exploded.filter(~last_empty).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def _tokens(text_col: str) -> F.Column:
    return F.regexp_extract_all(F.col(text_col), F.lit(TOKEN_PATTERN), F.lit(0))


def tokenize_words(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``(path, line_no, token_no, word)``.

    A token is a maximal run of characters other than space, tab, LF, CR and form feed; case,
    punctuation, no-break spaces and vertical tabs stay inside tokens.
    """
    return lines.select("path", "line_no", F.posexplode(_tokens("line")).alias("pos", "word")).select(
        "path", "line_no", (F.col("pos") + 1).cast("int").alias("token_no"), "word")


def sort_by_key(counts: DataFrame, key: str = "word") -> DataFrame:
    """Counts with a 1-based ``position`` in unsigned byte order of ``key``, as the counting jobs
    write them (Spark's binary string order is UTF-8 byte order)."""
    return with_position(counts, key)


def file_tokens(files: DataFrame) -> DataFrame:
    """``(path, word)`` per token occurrence, straight from file contents.

    Line terminators are token separators, so tokenizing whole contents gives the same tokens as
    tokenizing each line, without materialising the lines.
    """
    return files.select("path", F.explode(_tokens("content")).alias("word"))


def word_count(files: DataFrame) -> DataFrame:
    """``(word, count)``: occurrences of each distinct token over all files."""
    return file_tokens(files).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_file_counts(files: DataFrame) -> DataFrame:
    """``(word, count, files)``: occurrences and number of distinct files holding each token."""
    per_file = file_tokens(files).groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("files"))


def word_count_by_folder(files: DataFrame) -> DataFrame:
    """``(journal_dir, word, count)``: token counts per folder that holds the files."""
    tokens = files.select(folder_name(F.col("path")).alias("journal_dir"),
                          F.explode(_tokens("content")).alias("word"))
    return tokens.groupBy("journal_dir", "word").agg(F.count(F.lit(1)).alias("count"))


def is_long(line: F.Column, threshold: int = LONG_LINE_BYTES) -> F.Column:
    """Longer than ``threshold`` bytes in UTF-8 (exactly ``threshold`` is short)."""
    return F.octet_length(line) > threshold


def long_lines(lines: DataFrame, threshold: int = LONG_LINE_BYTES) -> DataFrame:
    return lines.filter(is_long(F.col("line"), threshold))


def line_frequency(lines: DataFrame, threshold: int = LONG_LINE_BYTES) -> DataFrame:
    """``(line, count)`` for each distinct long line; short lines never appear."""
    return long_lines(lines, threshold).groupBy("line").agg(F.count(F.lit(1)).alias("count"))


def line_counter_columns(line: F.Column, threshold: int = LONG_LINE_BYTES) -> list[F.Column]:
    """The three job counters as aggregate expressions over line rows."""
    long_ = is_long(line, threshold)
    return [F.count_if(long_).alias("long_lines"),
            F.count_if(~long_).alias("short_lines"),
            F.count_if(long_ & line.rlike("[0-9]")).alias("digit_lines")]


def line_length_counts(lines: DataFrame, threshold: int = LONG_LINE_BYTES) -> DataFrame:
    """One row ``(long_lines, short_lines)`` over every line, blank ones included."""
    return lines.agg(*line_counter_columns(F.col("line"), threshold)[:2])


def digit_line_count(lines: DataFrame, threshold: int = LONG_LINE_BYTES) -> DataFrame:
    """One row ``(digit_lines)``: long-line occurrences holding an ASCII digit, each once."""
    return lines.agg(line_counter_columns(F.col("line"), threshold)[2])


def line_counters(lines: DataFrame, threshold: int = LONG_LINE_BYTES) -> DataFrame:
    """One row ``(long_lines, short_lines, digit_lines)``."""
    return lines.agg(*line_counter_columns(F.col("line"), threshold))

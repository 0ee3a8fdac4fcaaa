"""Lines, tokens and counts of plain text files, including awkward line endings and spaces."""

import re

from pyspark.sql import functions as F

from quire.operators import text
from samples import text_files

ODD = {
    "a/1.txt": "see table 12, then figure 3\n",
    "a/2.txt": "line one\r\nline two\rline three\n\n  \nlast without end",
    "b/3.txt": "",
    "b/4.txt": "a\tA  a,\x0bb\xa0c\x0cd\n0123456789\néééééé\n",
    "b/5.txt": "\n",
}


def lines_of(spark, contents):
    return text.read_text_lines(text_files(spark, contents))


def test_lines_keep_blank_lines_and_drop_terminators(spark):
    got = {(r.path.split("/text/")[1], r.line_no): r.line for r in lines_of(spark, ODD).collect()}
    assert got == {("a/1.txt", 1): "see table 12, then figure 3",
                   ("a/2.txt", 1): "line one", ("a/2.txt", 2): "line two", ("a/2.txt", 3): "line three",
                   ("a/2.txt", 4): "", ("a/2.txt", 5): "  ", ("a/2.txt", 6): "last without end",
                   ("b/4.txt", 1): "a\tA  a,\x0bb\xa0c\x0cd", ("b/4.txt", 2): "0123456789",
                   ("b/4.txt", 3): "éééééé", ("b/5.txt", 1): ""}


def test_tokens_split_only_at_ascii_whitespace(spark):
    words = [r.word for r in text.tokenize_words(lines_of(spark, {"b/4.txt": ODD["b/4.txt"]}))
             .orderBy("line_no", "token_no").collect()]
    assert words == ["a", "A", "a,\x0bb\xa0c", "d", "0123456789", "éééééé"]


def test_word_count_laws(spark):
    files = text_files(spark, ODD)
    counts = text.word_count(files)
    tokens = text.tokenize_words(text.read_text_lines(files))
    assert counts.agg(F.sum("count")).first()[0] == tokens.count()
    by_file = text.word_file_counts(files).collect()
    assert all(1 <= r.files <= r["count"] for r in by_file)
    assert {(r.word, r["count"]) for r in by_file} == {(r.word, r["count"]) for r in counts.collect()}
    pieces = re.split(r"\r\n|\r|\n", "\n".join(ODD.values()))
    split_differently = text_files(spark, {f"p/{i}.txt": line + "\n" for i, line in enumerate(pieces)})
    assert sorted(text.word_count(split_differently).collect()) == sorted(counts.collect())


def test_line_thresholds_count_bytes(spark):
    lines = lines_of(spark, ODD)
    counters = text.line_counters(lines).first().asDict()
    total = lines.count()
    assert counters["long_lines"] + counters["short_lines"] == total
    long_ = {r.line for r in text.long_lines(lines).collect()}
    assert "éééééé" in long_ and "0123456789" not in long_
    assert counters["digit_lines"] == 1  # that with the table


def test_counts_follow_from_how_often_each_line_was_written(spark):
    times = {f"chapter {'i' * k} of the {k}th part": k for k in range(1, 8)} | {"é" * 5: 4, "é" * 6: 2}
    written = [line for line, k in times.items() for _ in range(k)]
    lines = lines_of(spark, {"one.txt": "\n".join(written[::2]), "two.txt": "\r".join(written[1::2])})
    assert dict(text.line_frequency(lines).collect()) == {line: k for line, k in times.items() if line != "é" * 5}
    assert text.line_length_counts(lines).first().asDict() == {"long_lines": 30, "short_lines": 4}
    assert text.digit_line_count(lines).first()[0] == 28


def test_word_counts_by_folder_sum_to_word_count(spark):
    files = text_files(spark, ODD)
    by_folder = text.word_count_by_folder(files).groupBy("word").agg(F.sum("count").alias("count"))
    assert sorted(by_folder.collect()) == sorted(text.word_count(files).collect())

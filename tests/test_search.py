"""The word index against a plain scan of the texts."""

import glob
import os
import re
from collections import defaultdict

import pytest

from quire.functions.columns import TOKEN_PATTERN
from quire.operators.search import find_phrase, write_index
from quire.plans import reports
from quire.sources.tables import read_table
from samples import text_files

TEXTS = {"a.txt": "to be or\r\nnot to be to be", "b.txt": "be to\n\n be to be to be", "none.txt": " \n\t", "copy.txt": "To be\x0bor not"}


def test_index_of_sample_files(spark, small):
    want = defaultdict(list)
    for r in read_table(spark, small, "text_files").collect():
        for place, word in enumerate(re.findall(TOKEN_PATTERN, r.content or ""), 1):
            want[word, r.path].append(place)
    assert {(r.word, r.path): r.positions for r in reports.text_search_index(spark, small).collect()} == want


@pytest.mark.parametrize("phrase", ["be", "to be", "be to be", "not  to\nbe", "to to", "absent be", "", "or not to be"])
def test_phrases(spark, scratch, phrase):
    files = text_files(spark, TEXTS)
    index = write_index(files, os.path.join(scratch, "index"))
    words, want = re.findall(TOKEN_PATTERN, phrase), {}
    for r in files.collect():
        tokens = re.findall(TOKEN_PATTERN, r.content)
        places = [i + 1 for i in range(len(tokens)) if words and tokens[i:i + len(words)] == words]
        if places:
            want[r.path] = places
    assert {r.path: r.positions for r in find_phrase(index, phrase).collect()} == want


def test_index_is_sorted_by_word_and_kept(spark, scratch):
    out = os.path.join(scratch, "index")
    files = text_files(spark, TEXTS)
    write_index(files, out)
    with pytest.raises(FileExistsError):
        write_index(files, out)
    words = [r.word for part in sorted(glob.glob(f"{out}/part-*")) for r in spark.read.parquet(part).collect()]
    assert words == sorted(words)

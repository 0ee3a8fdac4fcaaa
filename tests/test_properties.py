"""Property tests: line splitting and tokenizing laws on generated text with awkward characters."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quire.operators import text
from samples import text_files

ALPHABET = st.sampled_from(list("ab é\t\r\n\x0b\x0c\xa0 ,.0123"))
DOCUMENTS = st.lists(st.text(ALPHABET, max_size=40), min_size=1, max_size=30)


@settings(max_examples=6, deadline=None)
@given(DOCUMENTS)
def test_lines_and_tokens_follow_their_laws(spark, contents):
    files = text_files(spark, {f"d/{i}.txt": c for i, c in enumerate(contents)})
    lines = {}
    for r in text.read_text_lines(files).collect():
        lines.setdefault(r.path, []).append((r.line_no, r.line))
    for i, content in enumerate(contents):
        got = [line for _, line in sorted(lines.get(files.collect()[i].path, []))]
        normalised = re.sub(r"\r\n|\r", "\n", content)
        expected = normalised[:-1] if normalised.endswith("\n") else normalised
        assert "\n".join(got) == expected and (got != [] or content == "")
    counts = dict(text.word_count(files).collect())
    expected_counts = {}
    for content in contents:
        for word in re.findall(r"[^ \t\n\r\f]+", content):
            expected_counts[word] = expected_counts.get(word, 0) + 1
    assert counts == expected_counts

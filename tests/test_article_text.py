"""Articles as plain text, against an independent reading of the same trees."""

import os
import re
from collections import Counter
from xml.etree import ElementTree

import pytest

from quire.functions.columns import TOKEN_PATTERN
from quire.functions.xmldoc import document_text, scan_document
from quire.operators import text
from quire.plans.jobs import articles_to_text_job
from quire.sources.files import read_files
from quire.sources.tables import read_table
from samples import article_files, article_variants


def lines_of(root):
    """Own text of every line element, in document order, found by searching the finished tree."""
    inside = {id(e) for part in ("front/article-meta/abstract", "body") for top in root.findall(part)
              for e in top.iter() if e is not top and e.tag in ("title", "p")}
    titles = {id(e): e for e in root.findall("front/article-meta/title-group/article-title")}
    inside |= {id(e) for t in titles.values() for e in t.iter() if e.tag in ("title", "p")}

    def own(e):
        parts = [e.text or ""]
        for child in e:
            parts += [("" if child.tag in ("title", "p") else own(child)), child.tail or ""]
        return "".join(parts)

    found = [re.sub("[ \t\r\n]+", " ", own(e)).strip(" ") for e in root.iter() if id(e) in inside or id(e) in titles]
    return "".join(f"{line}\n" for line in found if line)


def test_nested_paragraphs_and_spaces():
    made_up = """<r><title>no</title><front><article-meta><title-group><article-title> A\t<i>b</i>c </article-title>
      <subtitle>no</subtitle></title-group><abstract><sec><title>T</title><p>one<list><p>in&#160;ner </p></list>
      more</p></sec>no</abstract><p>no</p></article-meta></front><body>no<p/><p> </p><fig><p>x&lt;y</p></fig></body><back><p>no</p></back></r>"""
    assert document_text(made_up.encode()) == (None, "A bc\nT\none more\nin ner\nx<y\n")
    assert document_text(b"<html><body>gone</body></html>") == (None, "")
    assert document_text(None)[0] and document_text(b"<r>")[0] and document_text(b"")[0]


def test_sample_store(spark, small, scratch):
    files = read_table(spark, small, "article_files")
    out = os.path.join(scratch, "text")
    job = articles_to_text_job(files, out)
    want = {}
    for r in files.collect():
        error, _, xml = scan_document(r.content, serialise=True)
        if error is None:
            want[r.path] = lines_of(ElementTree.fromstring(xml))
    assert {r.path: r.text for r in job.rows.collect()} == want
    assert job.quarantine.count() == files.count() - len(want) > 0
    words = Counter(w for t in want.values() for w in re.findall(TOKEN_PATTERN, t))
    assert {r.word: r["count"] for r in text.word_count(read_files(spark, out, text=True)
            .filter("path like '%.txt'").filter("path not like '%.crc'")).collect()} == words


def test_existing_output_is_kept(spark, scratch):
    files = article_files(spark, article_variants())
    out = os.path.join(scratch, "text")
    articles_to_text_job(files, out)
    with pytest.raises(FileExistsError):
        articles_to_text_job(files, out)
    assert articles_to_text_job(files, out, mode="overwrite").rows.count() == 7

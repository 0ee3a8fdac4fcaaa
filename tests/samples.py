"""Made-up inputs for the tests: invented journal articles and text; no real people or data."""

from __future__ import annotations

from datetime import datetime

ARTICLE = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE article PUBLIC "-//EXAMPLE//DTD Article//EN" "absent.dtd">
<article><front>
  <journal-meta>
    <journal-id journal-id-type="nlm-ta">Superseded</journal-id>
    <journal-id journal-id-type="nlm-ta">J Soil</journal-id>
    <journal-title-group><journal-title>Journal of Soil</journal-title></journal-title-group>
    <issn pub-type="ppub">1234-5679</issn>
    <issn pub-type="epub">8765-4325</issn>
    <publisher><publisher-name>North</publisher-name><publisher-name>Press</publisher-name></publisher>
  </journal-meta>
  <article-meta>
    <article-id pub-id-type="pmid">1001</article-id>
    <article-id pub-id-type="pmid">n/a</article-id>
    <article-id pub-id-type="pmc">PMC77</article-id>
    <article-id pub-id-type="publisher-id">60412</article-id>
    <title-group><article-title>Growth of <italic>beans</italic> at pH &lt; 7</article-title></title-group>
    <contrib-group>
      <contrib contrib-type="author"><name><surname>Vale</surname></name></contrib>
      <contrib contrib-type="author">
        <name><surname>Reed</surname><given-names>Sam</given-names></name>
        <address><email>sam@example.org</email></address>
      </contrib>
    </contrib-group>
    <contrib-group/>
    <contrib-group>
      <contrib contrib-type="author"><name><surname>Vale</surname></name></contrib>
      <contrib contrib-type="author"><collab>Soil Group</collab></contrib>
      <contrib contrib-type="editor"><name><surname>Stone</surname></name></contrib>
    </contrib-group>
    <pub-date pub-type="epub"><day>19</day><month>6</month><year>2013</year></pub-date>
    <pub-date pub-type="pmc-release"><year>2014</year></pub-date>
    <pub-date pub-type="ppub"><month>8</month><year>2013</year></pub-date>
    <volume>8</volume><issue> 11 </issue><fpage>e31</fpage><lpage>48</lpage>
    <history><date date-type="accepted"><day>7</day><month>3</month><year>2013</year></date></history>
  </article-meta>
</front></article>
"""

PREFIX = "hdfs://nn-new.store.invalid:8020/corpus/articles/unpacked/A-B/Journal_of_Soil/"


def article_variants() -> dict[str, bytes]:
    """The sample article and deliberately damaged or re-encoded copies of it."""
    base = ARTICLE.encode("utf-8")
    no_authors = ARTICLE.replace('contrib-type="author"', 'contrib-type="reviewer"')
    latin = ARTICLE.replace('encoding="UTF-8"', 'encoding="ISO-8859-1"').replace("Growth", "Gröwth")
    return {
        "sample.nxml": base,
        "copy (1).nxml": base,
        "bom.nxml": b"\xef\xbb\xbf" + base,
        "latin.nxml": latin.encode("latin-1"),
        "nbsp.nxml": ARTICLE.replace("at pH", "at&nbsp;pH").encode("utf-8"),
        "no_authors.nxml": no_authors.encode("utf-8"),
        "truncated.nxml": base[: len(base) // 2],
        "empty.nxml": b"",
        "extra_end.nxml": base + b"</article>\n",
        "html.nxml": b"<html><body><p>Service unavailable</p></body></html>",
    }


def article_files(spark, variants: dict[str, bytes] | None = None):
    rows = [(PREFIX + name, len(data), datetime(2014, 1, 1), bytearray(data))
            for name, data in (variants or article_variants()).items()]
    return spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp, content binary")


def text_files(spark, contents: dict[str, str]):
    rows = [(f"hdfs://nn-new.store.invalid:8020/corpus/text/{name}", len(text.encode("utf-8")),
             datetime(2014, 1, 1), text) for name, text in contents.items()]
    return spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp, content string")


def manifest_lines(spark, manifests: dict[str, list[str]]):
    rows = [(manifest, i + 1, line) for manifest, lines in manifests.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "manifest string, line_no bigint, line string")

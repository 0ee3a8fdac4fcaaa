"""Element and attribute paths of made-up documents, counted by hand, and their laws on the sample store."""

from quire.operators.documents import structure_profile
from quire.plans import reports
from samples import article_files

FIRST = b"""<!DOCTYPE a [<!ATTLIST b given CDATA "by the DTD"><!ENTITY e "<c>x</c>">]>
<a xmlns="urn:x" xmlns:p="urn:p" k=" "><b> </b><b k="v"><p:c p:k="1"/>&e;</b><B><![CDATA[ ]]></B></a>"""
SECOND = "<a><b>\u00a0</b><!-- text --><?pi text?></a>".encode()


def test_paths_are_counted_as_written(spark):
    files = article_files(spark, {"1.xml": FIRST, "2.xml": SECOND, "3.xml": SECOND, "bad.xml": b"<a><b></a>", "none.xml": b""})
    split = structure_profile(files)
    assert {r.xPath: tuple(r)[1:] for r in split.rows.collect()} == {
        "/a": (3, 3, 1, 3), "/a/@k": (1, 1, 1, 0), "/a/b": (3, 4, 2, 3), "/a/b/@k": (1, 1, 1, 1), "/a/b/p:c": (1, 1, 1, 0),
        "/a/b/p:c/@p:k": (1, 1, 1, 1), "/a/b/c": (1, 1, 1, 1), "/a/B": (1, 1, 1, 0)}
    assert split.quarantine.count() == 2


def test_laws_hold_on_the_sample_store(spark, small):
    rows = {r.xPath: r for r in reports.xml_structure_profile(spark, small).collect()}
    files = spark.read.parquet(f"{small}/article_files.parquet").count()
    for path, r in rows.items():
        parent = path.rpartition("/")[0]
        assert r.documents <= r.occurrences and r.filled <= r.occurrences and r.maxPerDocument <= r.occurrences
        assert not parent or r.documents <= rows[parent].documents
    roots = sum(r.documents for path, r in rows.items() if path.count("/") == 1)
    assert roots == files - reports.quarantine_malformed_documents(spark, small).count()

"""What is found in documents is handed on for a few of them at a time."""

import pandas as pd

from quire.functions import xml_columns
from quire.functions.xml_columns import PIECE_BYTES, pieces


def test_results_of_a_large_batch_come_in_pieces(spark):
    document = b"<article><front><title>%s</title></front></article>" % (b"x" * 5000)
    batch = pd.Series([document] * 1000 + [None, b"<open>"])
    parse = xml_columns._parser({"front/title": None}, serialise=False).func
    frames = list(parse(iter([batch, batch[:0], batch[:3]])))
    assert [len(f) for f in frames[-1:]] == [3] and sum(map(len, frames)) == len(batch) + 3
    assert max(map(len, frames)) <= PIECE_BYTES // len(document) + 1
    assert frames[-2]["error"].notna().tolist()[-2:] == [True, True]


def test_order_is_kept_and_a_large_document_stands_alone():
    batch = pd.Series([b"a" * 3000, b"b" * 9000, None, b"c"])
    assert [[d and d[:1] for d in piece] for piece in pieces(iter([batch]), 8000)] == [[b"a", b"b"], [None, b"c"]]

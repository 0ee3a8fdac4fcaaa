"""Quality classifier: gradient-boosted trees over document statistics.

A document is described by a dozen ratios of its characters and words, counted with numpy over the
bytes of a whole Arrow batch. The trees are grown on histograms of a bounded labelled sample, then
flattened into arrays, so that scoring moves all documents of a batch down a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.labels import held_out, labelled_sample

SAMPLE_ROWS = 20_000
FOLDS, HELD_OUT = 4, 2
GOOD = 0.7
BYTES_AT_ONCE = 4 << 20

_KINDS = {"space": b" \t\x0b\f\r", "line": b"\n", "lower": bytes(range(97, 123)), "upper": bytes(range(65, 91)),
          "digit": b"0123456789", "stop": b".,;:'\"()-", "bang": b"!?", "inner": bytes(range(128, 192)),
          "wide": bytes(range(192, 256))}
_KIND = np.full(256, len(_KINDS), np.uint8)  # everything else is a symbol
for _k, _chars in enumerate(_KINDS.values()):
    _KIND[list(_chars)] = _k
_SPACE, _LINE, _LOWER, _UPPER, _DIGIT, _STOP, _BANG, _INNER, _WIDE, _SYMBOL = range(len(_KINDS) + 1)
FEATURES = ("log_words", "chars_per_word", "upper_share", "digit_share", "symbols_per_word", "bangs_per_word",
            "stops_per_word", "lines_per_word", "distinct_share", "repeat_share", "wide_share", "capital_share")


def _word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key per word from its length and its first and last eight bytes, and from all bytes of longer ones."""
    from xxhash import xxh64_intdigest

    padded = np.r_[np.zeros(8, np.uint8), data, np.zeros(8, np.uint8)]
    eight = np.ndarray((len(data) + 9,), "<u8", padded, 0, (1,))  # the eight bytes from every position
    size = ends - starts
    cut = (64 - 8 * np.minimum(size, 8)).astype(np.uint64)
    with np.errstate(over="ignore"):
        keys = ((eight[starts + 8] << cut) * np.uint64(0x9E3779B97F4A7C15)
                ^ (eight[ends] >> cut) * np.uint64(0xC2B2AE3D27D4EB4F) ^ size.astype(np.uint64))
        for i in np.flatnonzero(size > 16):
            keys[i] ^= np.uint64(xxh64_intdigest(data[starts[i]:ends[i]]))
        return keys


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zeros for a null, empty or blank one."""
    out = np.zeros((len(texts), len(FEATURES)))
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    row = 0
    while row < len(texts):
        upto = max(row + 1, row + int(np.searchsorted(np.cumsum(sizes[row:]), BYTES_AT_ONCE, "right")))
        rows = row + np.flatnonzero(sizes[row:upto])
        if len(rows):
            data = np.frombuffer(b"".join(t for t in texts[row:upto].cast(pa.large_binary()).to_pylist() if t), np.uint8)
            out[rows] = _statistics(data, sizes[rows])
        row = upto
    return out


def _statistics(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Features of the texts of ``sizes`` bytes (none empty) that ``data`` holds one after another."""
    first = np.cumsum(sizes) - sizes
    kind = _KIND[data]
    count = [np.add.reduceat(kind == k, first, dtype=np.int64) for k in range(_SYMBOL + 1)]
    blank = kind <= _LINE
    before = np.r_[True, blank[:-1]]
    before[first] = True
    after = np.r_[blank[1:], True]
    after[first[1:] - 1] = True
    starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
    doc = np.searchsorted(first, starts, "right") - 1
    words = np.bincount(doc, minlength=len(sizes))
    keys = _word_keys(data, starts, ends)
    same = (keys[1:] == keys[:-1]) & (doc[1:] == doc[:-1])
    with np.errstate(over="ignore"):
        own = np.unique(keys + doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), return_index=True)[1]
    n = np.maximum(words, 1)
    chars = sizes - count[_INNER]
    letters = np.maximum(count[_LOWER] + count[_UPPER] + count[_WIDE], 1)
    found = np.column_stack([
        np.log1p(words), (chars - count[_SPACE] - count[_LINE]) / n, count[_UPPER] / letters, count[_DIGIT] / chars,
        count[_SYMBOL] / n, count[_BANG] / n, count[_STOP] / n, count[_LINE] / n,
        np.bincount(doc[own], minlength=len(sizes)) / n, np.bincount(doc[1:][same], minlength=len(sizes)) / n,
        count[_WIDE] / letters, np.bincount(doc[kind[starts] == _UPPER], minlength=len(sizes)) / n])
    return np.where(words[:, None] > 0, found, 0.0)


@dataclass(frozen=True)
class Trees:
    """All nodes of all trees in flat arrays; a leaf points at itself."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.limit[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              bins: int = 64, least: float = 1.0, ridge: float = 1.0) -> Trees:
    """Boost trees on the log loss. Splits are chosen from histograms of the binned features."""
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(1) for f in range(width)]
    binned = np.column_stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)]) + bins * np.arange(width)
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    total = np.full(n, base)
    nodes: list[list[float]] = []  # feature, limit, left, right, value
    roots = []
    for _ in range(trees if n else 0):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        roots.append(len(nodes))
        nodes.append([0, 0.0, len(nodes), len(nodes), 0.0])
        open_nodes = [(roots[-1], np.arange(n), depth)]
        while open_nodes:
            node, rows, left_over = open_nodes.pop()
            g, h = slope[rows].sum(), curve[rows].sum()
            nodes[node][4] = rate * g / (h + ridge)
            if left_over:
                flat = binned[rows].ravel()
                by_g, by_h = (np.bincount(flat, np.repeat(v[rows], width), bins * width).reshape(width, bins)
                              .cumsum(axis=1)[:, :-1] for v in (slope, curve))
                gain = by_g ** 2 / (by_h + ridge) + (g - by_g) ** 2 / (h - by_h + ridge) - g * g / (h + ridge)
                gain[(by_h < least) | (h - by_h < least)] = 0
                f, cut = divmod(int(gain.argmax()), bins - 1)
                if gain[f, cut] > 1e-6 and cut < len(cuts[f]):
                    low = x[rows, f] <= cuts[f][cut]
                    children = len(nodes), len(nodes) + 1
                    nodes[node][:4] = [f, cuts[f][cut], *children]
                    for child, part in zip(children, (rows[low], rows[~low])):
                        nodes.append([0, 0.0, child, child, 0.0])
                        open_nodes.append((child, part, left_over - 1))
                    continue
            total[rows] += nodes[node][4]
    table = np.array(nodes or [[0, 0, 0, 0, 0]], float)
    feature, left, right = (table[:, k].astype(np.int64) for k in (0, 2, 3))
    return Trees(base, np.array(roots, np.int64), feature, table[:, 1], left, right, table[:, 4], depth)


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Trees:
    """Trees for ``labels.quality`` from at most ``rows`` labelled documents outside the held-out part.

    Only the statistics of the sample reach the driver. Without labels every document scores 0.5.
    """
    sample = labelled_sample(documents, labels, "quality", FOLDS, HELD_OUT, rows)

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        found = text_statistics(texts)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    found = (sample.select(F.xxhash64("doc_id").alias("h"), "label", statistics("text").alias("x"))
             .orderBy("h", "x").limit(rows).collect())
    return fit_trees(np.array([r.x for r in found]).reshape(-1, len(FEATURES)), np.array([r.label for r in found], float))


def quality_score(text: Column, model: Trees) -> Column:
    """Probability that a text is of good quality; null and empty texts are scored like blank ones."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return score(text)


def score_documents(documents: DataFrame, model: Trees) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row.

    Repeated rows get equal scores; rows without an id are not held out; other columns are ignored.
    """
    return documents.select("doc_id", held_out(FOLDS, HELD_OUT).alias("held_out"),
                            F.explode(F.array(quality_score(F.col("text"), model))).alias("score")).select(
        "*", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def keep_good_documents(documents: DataFrame, model: Trees) -> DataFrame:
    """The documents predicted to be good, with their own columns."""
    return documents.filter(quality_score(F.col("text"), model) >= GOOD)

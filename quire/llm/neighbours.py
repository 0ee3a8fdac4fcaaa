"""Approximate nearest neighbours by a pruned graph over the vectors of each shard.

Vectors are dealt into shards of bounded size. A shard's graph grows in batches: a greedy search on
the graph so far proposes neighbours for every new vector, and pruning keeps a proposal only if no
kept neighbour is much closer to it than the vector itself, so that edges point in many directions.
A beam search answers queries on every shard, and the shards' best answers are ranked together.

Nearness is the largest inner product. One more component makes all vectors of a shard equally long,
after which the largest inner product and the smallest distance name the same neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.vector_codes import usable
from quire.session import stored

SHARD_ROWS = 1 << 14
QUERY_BLOCK = 1 << 12
DEGREE, MOST_EDGES = 32, 64  # pruning leaves the first number of edges, and starts beyond the second
BUILD_BEAM, SEARCH_BEAM = 64, 128
EXPANDED = 4  # beam entries that a search opens in each step
RELAXED = 1.2
SEEN_AT_ONCE = 1 << 24
PRUNED_AT_ONCE = 512


class Graph:
    """Points of equal length with up to ``MOST_EDGES`` edges each; ``order`` lists those already in it."""

    def __init__(self, points: np.ndarray, links: np.ndarray | None = None):
        size = np.einsum("ij,ij->i", points, points)
        longest = size.max(initial=0)
        self.points = np.c_[points, np.sqrt(longest - size)].astype(np.float32)
        self.norms = np.einsum("ij,ij->i", self.points, self.points)
        centre = np.argmin(self.norms - 2 * self.points @ self.points.mean(axis=0))
        order = np.random.default_rng(0).permutation(len(points))
        self.order = np.r_[centre, order[order != centre]]
        self.links = np.full((len(points), MOST_EDGES), -1, np.int32) if links is None else links
        if links is None:
            self._build()

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest points found for every query, nearest first, and all points opened on the way.

        Both are padded with -1. The search starts from the first points of the graph.
        """
        count, n = len(queries), len(self.points)
        rows = np.arange(count)[:, None]
        start = self.order[:beam]
        near = np.full((count, beam), -1, np.int64)
        far = np.full((count, beam), np.inf, np.float32)
        near[:, :len(start)] = start
        far[:, :len(start)] = self.norms[start] - 2 * queries @ self.points[start].T
        by = np.argsort(far, axis=1)
        near, far = near[rows, by], far[rows, by]
        seen = np.zeros((count, n), bool)
        seen[:, start] = True
        fresh, opened = near >= 0, []
        while True:
            row, place = np.nonzero(fresh & (np.cumsum(fresh, axis=1) <= EXPANDED))
            if not len(row):
                return near, np.concatenate(opened, axis=1)
            fresh[row, place] = False
            first = np.searchsorted(row, np.arange(count))
            step = np.full((count, EXPANDED), -1, np.int64)
            step[row, np.arange(len(row)) - first[row]] = near[row, place]
            opened.append(step)
            found = self.links[near[row, place]]
            key = (row[:, None] * n + found)[(found >= 0) & ~seen[row[:, None], found]]
            row, point = np.divmod(np.unique(key), n)
            if not len(row):
                continue
            seen[row, point] = True
            first = np.searchsorted(row, np.arange(count + 1))
            column = np.arange(len(row)) - first[row]
            more = np.full((count, np.diff(first).max()), -1, np.int64)
            distance = np.full(more.shape, np.inf, np.float32)
            more[row, column] = point
            distance[row, column] = self.norms[point] - 2 * np.einsum("ij,ij->i", queries[row], self.points[point])
            near, far = np.c_[near, more], np.c_[far, distance]
            by = np.argsort(far, axis=1)[:, :beam]
            fresh = np.c_[fresh, more >= 0][rows, by]
            near, far = near[rows, by], far[rows, by]

    def _prune(self, owners: np.ndarray, proposed: np.ndarray) -> None:
        """Give every owner new edges, chosen from its row of proposals (-1 for none)."""
        for start in range(0, len(owners), PRUNED_AT_ONCE):
            own, ids = owners[start:start + PRUNED_AT_ONCE], np.sort(proposed[start:start + PRUNED_AT_ONCE], axis=1)
            rows = np.arange(len(own))[:, None]
            left = (ids >= 0) & (ids != own[:, None]) & np.c_[np.ones(len(own), bool), ids[:, 1:] != ids[:, :-1]]
            x = self.points[ids]
            far = self.norms[ids] + self.norms[own, None] - 2 * np.einsum("ijk,ik->ij", x, self.points[own])
            by = np.argsort(np.where(left, far, np.inf), axis=1)
            ids, far, left, x = ids[rows, by], far[rows, by], left[rows, by], x[rows, by]
            norms = self.norms[ids]
            between = norms[:, :, None] + norms[:, None] - 2 * x @ x.transpose(0, 2, 1)
            edges = np.full((len(own), MOST_EDGES), -1, np.int32)
            for k in range(DEGREE):
                some = np.flatnonzero(left.any(axis=1))
                if not len(some):
                    break
                best = left[some].argmax(axis=1)
                edges[some, k] = ids[some, best]
                left[some, best] = False
                left[some] &= RELAXED**2 * between[some, best] > far[some]
            self.links[own] = edges

    def _link_back(self, sources: np.ndarray) -> None:
        """Let the neighbours of new points know them; full ones choose among old and new edges."""
        target = self.links[sources]
        source = np.broadcast_to(sources[:, None], target.shape)[target >= 0]
        target = target[target >= 0]
        by = np.argsort(target, kind="stable")
        target, source = target[by], source[by]
        while len(target):
            own, first = np.unique(target, return_index=True)
            turn = np.arange(len(target)) - np.repeat(first, np.diff(np.r_[first, len(target)]))
            now = turn < MOST_EDGES
            more = np.full((len(own), turn[now].max() + 1), -1, np.int64)
            more[np.searchsorted(own, target[now]), turn[now]] = source[now]
            both = np.c_[self.links[own], more]
            full = (both >= 0).sum(axis=1) > MOST_EDGES
            self.links[own[~full]] = -np.sort(-both[~full], axis=1)[:, :MOST_EDGES]
            self._prune(own[full], both[full])
            target, source = target[~now], source[~now]

    def _build(self) -> None:
        done, n = 1, len(self.points)
        whole = self.order
        while done < n:
            new = whole[done:done + max(1, min(done, n // 50, SEEN_AT_ONCE // n))]
            self.order = whole[:done]
            near, opened = self.search(self.points[new], BUILD_BEAM)
            self._prune(new, np.c_[near, opened])
            self._link_back(new)
            done += len(new)
        self.order = whole


def _bytes(array: np.ndarray, kind: str) -> pa.Array:
    return pa.array([np.ascontiguousarray(array, kind).tobytes()], pa.binary())


def _index_shard(table: pa.Table) -> pa.Table:
    """One row that holds a shard's distinct vectors, the ids that share each, and the graph."""
    vectors, ids = table.column("embedding").combine_chunks(), table.column("vec_id").to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    x = np.zeros((len(ids), lengths.max()))
    x[np.arange(x.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    x, node = np.unique(x, axis=0, return_inverse=True)
    by = np.lexsort((ids, node))
    return pa.table({"shard": table.column("shard")[:1], "vectors": _bytes(x, "<f8"), "nodes": _bytes(node[by], "<i4"),
                     "ids": _bytes(ids[by], "<i8"), "links": _bytes(Graph(x).links, "<i4")})


def _searchable(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    return (vectors.select(F.col("vec_id").cast("bigint"), vector.alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)))


def build_index(vectors: DataFrame, neighbours: int = 20) -> DataFrame:
    """The graphs of all shards, one row each, written to the shared scratch folder.

    Every usable vector is in it. Equal vectors are one point of a graph; of their ids the smallest
    ``neighbours`` + 1 are kept, since no answer can name more. Null vectors, zero ones and those with
    null, infinite or undefined components are left out, as are rows without an id. A shorter vector
    counts as if it went on with zeros.
    """
    usable_rows = _searchable(vectors)
    shards = -(-usable_rows.count() // SHARD_ROWS) or 1
    turn = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    dealt = (usable_rows.distinct().withColumn("turn", turn).filter(F.col("turn") <= neighbours + 1)
             .select("vec_id", "embedding", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard")))
    # a given number of partitions is never merged, so that shards are built side by side
    return stored(dealt.repartition(4 * shards, "shard").groupBy("shard").applyInArrow(
        _index_shard, "shard int, vectors binary, nodes binary, ids binary, links binary"), "vector-graphs")


def _pack(table: pa.Table) -> pa.Table:
    vectors = table.column("embedding").combine_chunks()
    return pa.table({"block": table.column("block")[:1], "query_ids": _bytes(table.column("vec_id").to_numpy(), "<i8"),
                     "lengths": _bytes(vectors.value_lengths().to_numpy(), "<i4"),
                     "queries": _bytes(vectors.flatten().to_numpy(), "<f8")})


def _answer(row: dict, neighbours: int) -> pa.RecordBatch:
    """A shard's best ids for each query of a block, with their exact inner products."""
    links = np.frombuffer(row["links"], "<i4").reshape(-1, MOST_EDGES)
    x = np.frombuffer(row["vectors"], "<f8").reshape(len(links), -1)
    nodes, ids = np.frombuffer(row["nodes"], "<i4"), np.frombuffer(row["ids"], "<i8")
    first = np.searchsorted(nodes, np.arange(len(x) + 1))
    asked, lengths = np.frombuffer(row["query_ids"], "<i8"), np.frombuffer(row["lengths"], "<i4")
    q = np.zeros((len(asked), max(x.shape[1], lengths.max())))
    q[np.arange(q.shape[1]) < lengths[:, None]] = np.frombuffer(row["queries"], "<f8")
    q = q[:, :x.shape[1]]  # beyond a shard's longest vector every product is zero
    graph, found = Graph(x, links), []
    beam, step = max(SEARCH_BEAM, neighbours + 1), max(1, SEEN_AT_ONCE // len(x))
    for start in range(0, len(q), step):
        some = q[start:start + step]
        near, _ = graph.search(np.c_[some, np.zeros(len(some))].astype(np.float32), beam)
        query, place = np.nonzero(near >= 0)
        node = near[query, place]
        score = np.einsum("ij,ij->i", some[query], x[node])
        copies = first[node + 1] - first[node]
        query, score = np.repeat(query, copies), np.repeat(score, copies)
        at = np.arange(len(query)) - np.repeat(np.cumsum(copies) - copies, copies) + np.repeat(first[node], copies)
        other = ids[at] != asked[start + query]
        query, score, vec = query[other], score[other], ids[at][other]
        by = np.lexsort((vec, -score, query))
        rank = np.arange(len(by)) - np.searchsorted(query[by], query[by])
        by = by[rank < neighbours]
        found.append((asked[start + query[by]], vec[by], score[by]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])


def search_index(index: DataFrame, queries: DataFrame, neighbours: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest vectors found for every query, except its own id.

    Ties go to the smaller ``vec_id``. Fewer vectors than ``neighbours`` are all returned. Of several
    query vectors with one id the smallest counts; unusable ones have no answer. Queries travel in
    blocks, each of which every shard answers, so that a task holds one graph and one block.
    """
    shards = index.count()
    asked = stored(_searchable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    packed = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).groupBy("block")
              .applyInArrow(_pack, "block int, query_ids binary, lengths binary, queries binary"))
    numbers = index.select("shard").distinct().agg(F.sort_array(F.collect_list("shard")).alias("shards")).first()[0]
    sent = packed.withColumn("shard", F.explode(F.lit(numbers).cast("array<int>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _answer(batch.slice(i, 1).to_pylist()[0], neighbours)

    tasks = 4 * max(shards, 1)
    found = (index.repartition(tasks, "shard").join(sent.repartition(tasks, "shard"), "shard")
             .mapInArrow(run, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, asked: Column, neighbours: int = 20) -> DataFrame:
    """The nearest other vectors of every row for which ``asked`` holds; see ``search_index``."""
    return search_index(build_index(vectors, neighbours), vectors.filter(asked), neighbours)

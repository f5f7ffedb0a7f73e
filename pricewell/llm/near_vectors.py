"""Near-duplicate embeddings by small-world graphs over shards of the vectors.

Every vector is looked up in the graph of every shard. Vectors that crowd around
one direction share a node of their graph. They are close enough to link with each
other, and a query that is near them all counts them without a look at each, so
the work stays in proportion to the vectors, however many are copies of one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell import storage
from pricewell.llm.components import connected_components
from pricewell.llm.vector_graph import VectorGraph
from pricewell.llm.vectors import finite_vectors, usual_length

SHARDS = 8
"""Shards that even a small table has, so that tasks can share the work."""
SHARD_ROWS = 100_000
"""Vectors in a shard on average, beyond which there are more shards."""
FOUND = 0.99
"""Share of links that a beam has to find in its audit."""
AUDITED = 500
"""Made-up queries in an audit, each as far from a node as a link may reach."""
BATCH = 1024
"""Vectors added or looked up at once."""
ROUNDING = 1e-6
"""Angle by which a link has to be certain before its cosine is left unchecked."""


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


class Shard:
    """The graph of a shard's vectors. `members[first[k]:first[k + 1]]` are the rows at node k, none further than `radius[k]`."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, least: float) -> None:
        self.vectors, self.least, self.reach = vectors, least, math.acos(least)
        self.graph = VectorGraph(2 * len(vectors), vectors.shape[1])
        self.owner = np.full(len(vectors), -1)
        self._gather(math.cos(0.7 * self.reach))
        centre = self._centres()
        far = np.flatnonzero(_angle((centre[self.owner] * vectors).sum(axis=1)) > self.reach / 2 - ROUNDING)
        for at in range(0, len(far), BATCH):  # what is not sure to link with all others at its node gets its own
            some = far[at:at + BATCH]
            self.owner[some] = self.graph.size + np.arange(len(some))
            self.graph.add(vectors[some].astype(np.float32))
        self.centre = self._centres()
        self.members = np.argsort(self.owner, kind="stable")
        self.first = np.searchsorted(self.owner[self.members], np.arange(self.graph.size + 1))
        self.radius = np.zeros(self.graph.size)
        np.maximum.at(self.radius, self.owner, _angle((self.centre[self.owner] * vectors).sum(axis=1)))
        self.count = np.diff(self.first)
        self.radius[self.count == 1] = 0
        self.name = np.full(self.graph.size, np.iinfo(np.int64).max)
        np.minimum.at(self.name, self.owner, ids)
        self.width = self._audited_width()

    def _gather(self, close: float) -> None:
        """Give every vector a node: the one nearest to it if within `close`, or its own."""
        at, n = 0, len(self.vectors)
        while at < n:
            batch = self.vectors[at:at + min(max(256, self.graph.size), BATCH)].astype(np.float32)
            found = self.graph.approach(batch)
            owner = np.where(found[0][1][:, 0] >= close, found[0][0][:, 0], -1) if found else np.full(len(batch), -1)
            rest = np.flatnonzero(owner < 0)
            near, leader = batch[rest] @ batch[rest].T >= close, np.full(len(rest), -1)
            for i in range(len(rest)):
                if leader[i] < 0:
                    leader[near[i] & (leader < 0)] = i
                    leader[i] = i
            new, leader = np.unique(leader, return_inverse=True)
            owner[rest] = self.graph.size + leader
            self.graph.add(batch[rest[new]], [(i[rest[new]], s[rest[new]]) for i, s in found])
            self.owner[at:at + len(batch)] = owner
            at += len(batch)

    def _centres(self) -> np.ndarray:
        """Mean directions of the nodes' vectors, which the graph takes over; a node left without any keeps its own."""
        order = np.argsort(self.owner, kind="stable")
        nodes, first = np.unique(self.owner[order], return_index=True)
        centre = self.graph.vectors[:self.graph.size].astype(np.float64)
        sums = np.add.reduceat(self.vectors[order], first)
        centre[nodes] = sums / np.linalg.norm(sums, axis=1)[:, None]
        self.graph.vectors[:self.graph.size] = centre
        return centre

    def _audited_width(self) -> int:
        """The smallest beam that finds enough of the nodes that a comparison with all of them links to made-up queries."""
        random = np.random.default_rng(len(self.owner))
        nodes = self.centre[random.choice(self.graph.size, min(AUDITED, self.graph.size), replace=False)]
        aside = random.normal(size=nodes.shape)
        aside -= (aside * nodes).sum(axis=1)[:, None] * nodes
        aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-300)[:, None]
        queries = (self.least * nodes + math.sin(self.reach) * aside).astype(np.float32)
        linked = queries @ self.graph.vectors[:self.graph.size].T >= self.least - ROUNDING
        width = 8
        while width < self.graph.size:
            found, _ = self.graph.search(queries, width)
            hits = np.take_along_axis(linked, np.maximum(found, 0), 1) & (found >= 0)
            if hits.sum() >= FOUND * linked.sum():
                break
            width *= 2
        return width

    def links(self, queries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(vectors linked to each query, query and name of each node with any of them).

        `own` is a query's row in this shard, or -1; its node needs no search.
        """
        at, nodes = [np.flatnonzero(own >= 0)], [self.owner[own[own >= 0]]]
        open_, width, widest = np.arange(len(queries)), self.width, self.reach + self.radius.max()
        single = queries.astype(np.float32)
        while len(open_):
            found, cosine = self.graph.search(single[open_], width)
            more = cosine[:, -1] >= math.cos(widest) - 1e-4  # even the last in the beam may link, so there may be others
            if width >= self.graph.size:
                more[:] = False
            row, col = np.nonzero((found >= 0) & (_angle(cosine) <= self.reach + self.radius[found] + 1e-3) & ~more[:, None])
            at.append(open_[row])
            nodes.append(found[row, col])
            open_, width = open_[more], 2 * width
        pairs = np.unique(np.concatenate(at) * self.graph.size + np.concatenate(nodes))
        at, node = np.divmod(pairs, self.graph.size)
        count = np.where(_angle((self.centre[node] * queries[at]).sum(axis=1)) + self.radius[node] <= self.reach - ROUNDING,
                         self.count[node], -1)
        alone = np.flatnonzero((count < 0) & (self.count[node] == 1))
        point = self.members[self.first[node[alone]]]
        count[alone] = (self.vectors[point] * queries[at[alone]]).sum(axis=1) >= self.least
        unsure = np.flatnonzero(count < 0)
        for k in np.unique(node[unsure]):
            points = self.vectors[self.members[self.first[k]:self.first[k + 1]]]
            which = unsure[node[unsure] == k]
            for some in np.array_split(which, len(which) * len(points) // 2**23 + 1):
                count[some] = (queries[at[some]] @ points.T >= self.least).sum(axis=1)
        total = np.bincount(at, count, len(queries)).astype(np.int64)
        return total, at[count > 0], self.name[node[count > 0]]


def _unit(column: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(which rows have a direction, their vectors at length 1)."""
    chosen, values = finite_vectors(column, length)
    values = values / np.maximum(np.abs(values).max(axis=1, initial=0), 1e-300)[:, None]  # squares of any entry stay in range
    size = np.linalg.norm(values, axis=1)
    chosen[chosen] = size > 0
    return chosen, values[size > 0] / size[size > 0][:, None]


def _look_up(parts: DataFrame, length: int, least: float) -> DataFrame:
    """(row, vec_id, n, near): a vector's links in one shard, and names of nodes that it links with.

    Each task has the vectors of its shard first and the queries after them, both by row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, shard, rows = None, [], None, np.zeros(0, np.int64)
        for b in batches:
            chosen, vectors = _unit(b.column(4), length)
            tasks, asks, row, ids = (c.filter(pa.array(chosen)).to_numpy(zero_copy_only=False) for c in b.columns[:4])
            edges = np.flatnonzero((np.diff(tasks) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for part in np.split(np.arange(len(tasks)), edges):
                if not len(part):
                    continue
                if tasks[part[0]] != task:
                    task, held, shard = tasks[part[0]], [], None
                if not asks[part[0]]:
                    held.append((row[part], ids[part], vectors[part]))
                    continue
                if not held:
                    continue  # an empty shard
                if shard is None:
                    rows, names, points = (np.concatenate(x) for x in zip(*held))
                    shard = Shard(names, points, least)
                for some in np.array_split(part, len(part) // BATCH + 1):
                    own = np.searchsorted(rows, row[some]).clip(max=len(rows) - 1)
                    own = np.where(rows[own] == row[some], own, -1)
                    total, at, near = shard.links(vectors[some], own)
                    near = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, np.arange(len(some) + 1)), pa.int32()), pa.array(near))
                    out = pa.RecordBatch.from_arrays([pa.array(row[some]), pa.array(ids[some]), pa.array(total - (own >= 0)), near],
                                                     ["row", "vec_id", "n", "near"])
                    yield out.filter(pa.array((total > 0)))

    return parts.mapInArrow(run, "row long, vec_id long, n long, near array<long>")


def near_vector_groups(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector of the column `embedding`.

    Two vectors link if their cosine, in double precision, is at least `least`.
    `n_links` counts the others that a vector links with, `component_id` is the
    smallest vec_id reachable over links, and `kept` marks the vector of that id.

    Vectors that are null or zero, hold null or non-finite entries, or differ in
    length from most others link with nothing, nor do rows without a vec_id, which are
    not kept. Repeated rows are vectors of their own and link with each other. Only
    `vec_id` and `embedding` are read. An empty table gives an empty result.
    """
    folder = storage.scratch_folder(vectors.sparkSession, "near_vectors")
    rows = storage.stage(vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "embedding"),
                         f"{folder}/rows")
    length, n = usual_length(rows), rows.count()
    shards = max(SHARDS, -(-n // SHARD_ROWS))
    slices = shards // 4  # a shard's graph is built once for every few shards' worth of queries
    usable = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") == length) & (F.size("embedding") > 0))
    usable = usable.withColumns({"shard": F.pmod(F.xxhash64("row"), F.lit(shards)), "slice": F.pmod(F.xxhash64("row", F.lit(1)), F.lit(slices))})
    points = usable.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).withColumn("asks", F.lit(False))
    queries = usable.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(True))
    parts = (points.unionByName(queries)
             .select((F.col("shard") * slices + F.col("slice")).cast("int").alias("task"), "asks", "row", "vec_id", "embedding")
             .repartitionById(shards * slices, "task").sortWithinPartitions("task", "asks", "row"))
    found = storage.stage(_look_up(parts, max(length, 1), least), f"{folder}/found")
    groups = connected_components(found.select("vec_id", F.explode("near").alias("near")), "vec_id", "near")
    counts = found.groupBy("row").agg(F.sum("n").alias("n"))
    component = F.coalesce("component", "vec_id")
    return (rows.select("row", "vec_id").join(counts, "row", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))

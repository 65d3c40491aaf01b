"""Approximate nearest neighbours by a neighbour graph and greedy search.

The graph starts from blocks of vectors that lie alike to random planes, and
NN-descent refines it: the neighbours of a node, joined with their vectors,
are compared with each other, since neighbours of neighbours are often near.
A query starts at a sample of nodes and moves along the graph to ever nearer
ones.  Both are joins of tables; no task sees more than a block, the
neighbourhood of a node, or rows of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.similarity_join import runs
from mrrkit.llm.tables import Workspace

NEAR = "array<struct<d: double, id: long>>"


@dataclass(frozen=True)
class Search:
    """Size of the graph and effort of a query.

    The graph is refined until at most the share ``unsettled`` of its lists changes in a round.
    """

    degree: int = 32
    trees: int = 8
    block: int = 768
    reverse: int = 16
    told: int = 5
    unsettled: float = 0.05
    starts: int = 1024
    beam: int = 160
    expand: int = 32
    most_rounds: int = 12


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of ``a`` and ``b``, good enough to choose by."""
    return np.sqrt(np.maximum(0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T))


def near_lists(ids: np.ndarray, d: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of distances, how many of ``ids`` are listed, then these ids and their distances: the ``most`` nearest ones; infinite distances do not count."""
    most = min(most, d.shape[1])
    best = np.argpartition(d, most - 1, axis=1)[:, :most]
    near = np.take_along_axis(d, best, axis=1)
    finite = np.isfinite(near)
    return finite.sum(axis=1), ids[best[finite]], near[finite]


def _emit(nodes: np.ndarray, sizes: np.ndarray, ids: np.ndarray, d: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    near = pa.StructArray.from_arrays([pa.array(d, pa.float64()), pa.array(ids, pa.int64())], names=["d", "id"])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), near)
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), lists, *map(pa.array, more.values())], names=["node", "near", *more])


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of rows whose vector is neither null nor zero, has finite components only, and has the usual length."""
    v = F.col(vector)
    good = F.col(key).isNotNull() & v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = table.where(good).select(F.col(key).cast("long").alias("id"), v.alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def nearest_entries(node: np.ndarray, d: np.ndarray, ids: np.ndarray, old: np.ndarray, degree: int) -> tuple[np.ndarray, ...]:
    """The ``degree`` nearest entries of each node, sorted; an id counts once, with its smallest distance, and is old if any of its entries is."""
    starts = lambda *keys: np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])]))
    order = np.lexsort((d, ids, node))
    node, d, ids, old = node[order], d[order], ids[order], old[order]
    once = starts(node, ids)
    node, d, ids, old = node[once], d[once], ids[once], np.logical_or.reduceat(old, once)
    order = np.lexsort((ids, d, node))
    node, d, ids, old = node[order], d[order], ids[order], old[order]
    first = starts(node)
    near = np.arange(len(node)) - np.repeat(first, np.diff(np.append(first, len(node)))) < degree
    return node[near], d[near], ids[near], old[near]


def merge_near(parts: DataFrame, degree: int) -> DataFrame:
    """One list for each node: the nearest of all its lists.

    ``changed`` tells whether it has ids that are in none of the node's lists
    marked as ``old``.  However many lists a node has, a task holds the
    nearest of those that it has read.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(node: np.ndarray, d: np.ndarray, ids: np.ndarray, old: np.ndarray) -> pa.RecordBatch:
            nodes, first = np.unique(node, return_index=True)
            real = np.isfinite(d)
            return _emit(nodes, np.add.reduceat(real.astype(np.int64), first), ids[real], d[real], changed=np.logical_or.reduceat(~old, first))

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes, lists = batch.column("node").to_numpy(), batch.column("near")
            sizes, near = lists.value_lengths().to_numpy(), lists.flatten()
            own = (nodes, np.full(len(nodes), np.inf), nodes, np.ones(len(nodes), bool))  # keeps nodes whose lists are empty
            read = (np.repeat(nodes, sizes), near.field("d").to_numpy(), near.field("id").to_numpy(), np.repeat(batch.column("old").to_numpy(zero_copy_only=False), sizes))
            entries = nearest_entries(*map(np.concatenate, zip(own, read, *([held] if held else []), strict=True)), degree)
            last = np.searchsorted(entries[0], entries[0][-1])  # the next batch may have more of the last node
            if last:
                yield emit(*(e[:last] for e in entries))
            held = tuple(e[last:] for e in entries)
        if held:
            yield emit(*held)

    return parts.select("node", "near", "old").repartition("node").sortWithinPartitions("node").mapInArrow(merge, f"node long, near {NEAR}, changed boolean")


def first_graph(vectors: DataFrame, s: Search) -> DataFrame:
    """Each node with its nearest ones in blocks of vectors on the same sides of random planes, for several sets of planes."""
    planes = 20

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, nodes = matrix(batch.column("vector")), batch.column("node")
            normals = np.random.default_rng(11).standard_normal((s.trees, x.shape[1], planes))
            for tree in range(s.trees):
                code = ((x @ normals[tree]) > 0) @ (1 << np.arange(planes)[::-1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), tree * (1 << planes)) + code), nodes, batch.column("vector")], names=["side", "node", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        side, nodes = table.column("side").to_numpy(), table.column("node").to_numpy()
        order = np.lexsort((nodes, side))
        x = matrix(table.column("vector").chunk(0))
        for some in np.array_split(order, -(-len(order) // s.block)):
            d = distances(x[some], x[some])
            d[side[some][:, None] >> planes != side[some] >> planes] = np.inf
            np.fill_diagonal(d, np.inf)
            yield _emit(nodes[some], *near_lists(nodes[some], d, s.degree))

    kind = vectors.schema["vector"].dataType.simpleString()
    dealt = vectors.mapInArrow(sides, f"side long, node long, vector {kind}").repartitionByRange("side", "node")
    return merge_near(dealt.mapInArrow(compare, f"node long, near {NEAR}").withColumn("old", F.lit(True)), s.degree).drop("changed")


def refine(graph: DataFrame, vectors: DataFrame, s: Search) -> DataFrame:
    """One round of NN-descent: compare the neighbours of each node, in either direction, with each other; ``changed`` tells whether its list has new ones."""
    links = graph.select("node", F.posexplode("near").alias("place", "to"))
    forward = links.select(F.col("node").alias("centre"), F.col("to.id").alias("node"))
    # Of those that name a node as neighbour, the ones that rank it highest; popular nodes keep a bounded number.
    ranked = links.withColumn("r", F.row_number().over(Window.partitionBy("to.id").orderBy("place", F.xxhash64("node"))))
    backward = ranked.where(F.col("r") <= s.reverse).select(F.col("to.id").alias("centre"), "node")
    # With its vector, a node brings the distance that a new neighbour has to beat.
    worst = graph.select("node", F.when(F.size("near") < s.degree, float("inf")).otherwise(F.element_at("near", -1)["d"]).alias("worst"))
    around = forward.unionByName(backward).distinct().join(vectors.join(worst, "node"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for group in runs(batches, ["centre"]):
            x, nodes = matrix(group.column("vector")), group.column("node").to_numpy()
            d = distances(x, x)
            np.fill_diagonal(d, np.inf)
            d[d >= group.column("worst").to_numpy()[:, None]] = np.inf
            some = np.flatnonzero(np.isfinite(d).any(axis=1))
            if len(some):
                held.append((nodes[some], *near_lists(nodes, d[some], s.told)))
            if len(held) > 200:
                yield _emit(*map(np.concatenate, zip(*held, strict=True)))
                held = []
        if held:
            yield _emit(*map(np.concatenate, zip(*held, strict=True)))

    found = around.repartition("centre").sortWithinPartitions("centre").mapInArrow(compare, f"node long, near {NEAR}")
    return merge_near(found.withColumn("old", F.lit(False)).unionByName(graph.withColumn("old", F.lit(True))), s.degree)


def settled_graph(vectors: DataFrame, s: Search, work: Workspace) -> DataFrame:
    """The first graph, refined for as long as more than a small share of its lists still changes."""
    graph, share = work.save(first_graph(vectors, s)), 1.0
    while share > s.unsettled:
        refined = work.save(refine(graph, vectors, s))
        share = refined.agg(F.avg(F.col("changed").cast("int"))).first()[0] or 0.0
        graph = refined.drop("changed")
    return graph


def measured(pairs: DataFrame) -> DataFrame:
    """``query``, ``id`` and the exact distance ``d`` of pairs with both vectors."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gap = matrix(batch.column("asked")) - matrix(batch.column("vector"))
                yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("id"), pa.array(np.sqrt((gap * gap).sum(axis=1)))], names=["query", "id", "d"])

    return pairs.select("query", "id", "asked", "vector").mapInArrow(measure, "query long, id long, d double")


def search(queries: DataFrame, graph: DataFrame, vectors: DataFrame, s: Search, work: Workspace) -> DataFrame:
    """Greedy search: ``query``, ``id`` and ``d`` of all nodes that each query (``query``, ``asked``) has met."""
    nodes = vectors.withColumnRenamed("node", "id")
    starts = F.broadcast(vectors.orderBy(F.xxhash64("node")).limit(s.starts).select(F.col("node").alias("id"), "vector").groupBy().agg(F.collect_list(F.struct("id", "vector")).alias("starts")))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            given = batch.column("starts")[0].values
            ids, x = given.field("id").to_numpy(), matrix(given.field("vector"))
            sizes, near, _ = near_lists(ids, distances(matrix(batch.column("asked")), x), s.expand)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("query").to_numpy(), sizes)), pa.array(near)], names=["query", "id"])

    first = queries.crossJoin(starts).mapInArrow(begin, "query long, id long")  # one row of bounded size on the right
    own = queries.select("query", F.col("query").alias("id"))  # a query that is a node starts from itself too
    fresh = first.unionByName(own).distinct()
    met = None
    for _ in range(s.most_rounds):
        found = measured(fresh.join(nodes, "id").join(queries, "query")).withColumn("open", F.lit(True))
        met = found if met is None else met.unionByName(found)
        place = F.row_number().over(Window.partitionBy("query").orderBy("d", "id"))
        turn = F.sum(F.col("open").cast("int")).over(Window.partitionBy("query").orderBy("d", "id"))
        now = F.col("open") & (F.col("place") <= s.beam) & (F.col("turn") <= s.expand)
        met = work.save(met.withColumn("place", place).withColumn("turn", turn).withColumn("now", now).select("query", "id", "d", (F.col("open") & ~F.col("now")).alias("open"), "now"))
        moving = met.where("now").select("query", F.col("id").alias("node"))
        met = met.drop("now")
        if moving.isEmpty():
            break
        reached = moving.join(graph, "node").select("query", F.explode("near.id").alias("id")).distinct()
        fresh = reached.join(met.select("query", "id"), ["query", "id"], "left_anti")
    return met


def nearest_neighbours(table: DataFrame, queries: DataFrame, most: int = 10, s: Search = Search(), key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``most`` nearest rows of ``table`` found for each row of ``queries``, by Euclidean distance.

    Columns: ``query_id``, ``rank`` (from 1), ``key`` and ``score`` (the exact
    distance); ties go to the smaller key.  A row is no neighbour of the query
    with its own key.  Vectors that are null, zero, of an unusual length or
    not finite take no part.  Equal vectors are one node of the graph.
    """
    work = Workspace(table.sparkSession, "neighbours")
    rows = usable_vectors(table, key, vector)
    # Of rows with one vector only the first can be among the nearest: one more than asked for, as a query may be one of them.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    members = rows.distinct().withColumn("place", place).where(F.col("place") <= most + 1)
    nodes = work.save(members.groupBy("vector").agg(F.min("id").alias("node"), F.collect_list("id").alias("members")))
    vectors = nodes.select("node", "vector")
    graph = settled_graph(vectors, s, work)
    asked = work.save(usable_vectors(queries, key, vector).select(F.col("id").alias("query"), F.col("vector").alias("asked")).dropDuplicates(["query"]))
    found = search(asked, graph, vectors, s, work).join(nodes.select(F.col("node").alias("id"), "members"), "id")
    found = found.select("query", "d", F.explode("members").alias("id")).where("id <> query")
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("d", "id"))).where(F.col("rank") <= most)
    return best.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), F.col("d").alias("score"))

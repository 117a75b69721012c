"""Nearest vectors by cosine: a neighbour graph from NN-descent and greedy search on it.

The graph starts from leaves of random hyperplane splits.  Each round every
vector brings its neighbours and those that name it together, and they take
over the better ones among each other, until the graph stops improving.  A
query starts at its own place in the graph and at the closest of a fixed number
of entry vectors, and moves along the graph to ever closer ones.

Equal vectors are one node, so many copies of a vector cost no more than one.
Defined cases: vectors that are null or zero or hold null or non-finite
components take no part; others must have one common length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.storage import stored

NEIGHBOURS = 24
LEAF = 256
ENTRIES = 512  # entry vectors sent to every task, whatever the table's size
BEAM = 128


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def unit_rows(column: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    """Vectors as rows of length one, scaled first so that no square overflows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def top(rows: DataFrame, limit: int, of: str = "u", other: str = "v") -> DataFrame:
    """The ``limit`` most similar rows of each ``of``."""
    return rows.withColumn("rank_", F.row_number().over(Window.partitionBy(of).orderBy(F.desc("sim"), other))).where(F.col("rank_") <= limit).drop("rank_")


def compare_members(members: DataFrame, size: int) -> DataFrame:
    """(u, v, sim): the closest members of the same ``pivot`` for each member.

    Only those closer than a member's ``bar``, its worst neighbour so far.
    ``size`` is the expected number of rows; many pivots share a task call.
    """
    parts = F.pmod(F.xxhash64("pivot"), F.lit(size // 40_000 + 1))

    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by("pivot")
        pivot, ids, x = part["pivot"].to_numpy(), part["id"].to_numpy(), unit_rows(part["vector"], len(part))
        starts = np.flatnonzero(np.append(True, np.diff(pivot) != 0))
        bar = part["bar"].to_numpy()
        u, v, sim = [], [], []
        for a, b in zip(starts, np.append(starts[1:], len(pivot))):
            if b - a > 1:
                near = x[a:b] @ x[a:b].T
                np.fill_diagonal(near, -2)
                k = min(NEIGHBOURS // 2, b - a - 1)
                best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                score = np.take_along_axis(near, best, axis=1)
                row, column = np.nonzero(score > bar[a:b, None])
                u.append(ids[a:b][row])
                v.append(ids[a:b][best[row, column]])
                sim.append(score[row, column])
        join = lambda x, t: pa.array(np.concatenate(x) if x else [], t)
        return pa.table({"u": join(u, pa.int64()), "v": join(v, pa.int64()), "sim": join(sim, pa.float32())})

    return members.groupBy(parts).applyInArrow(run, "u long, v long, sim float").where("u != v").distinct()


def leaves(nodes: DataFrame, n: int, seed: int) -> DataFrame:
    """(pivot, id, vector): nodes that lie on the same side of random hyperplanes."""
    bits = max(0, int(np.ceil(np.log2(max(1, n / LEAF)))))

    def run(batches):
        for batch in batches:
            x = unit_rows(batch.column(1), len(batch))
            planes = np.random.default_rng(seed).standard_normal((x.shape[1], bits)).astype(np.float32)
            side = (x @ planes > 0).astype(np.int64) @ (1 << np.arange(bits, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(side), *batch.columns], ["side", "id", "vector"])

    kind = nodes.schema["vector"].dataType.simpleString()
    dealt = nodes.select("id", "vector").mapInArrow(run, f"side long, id long, vector {kind}")
    # Clusters make some sides large; those are dealt further by chance.
    sizes = dealt.groupBy("side").agg(F.count(F.lit(1)).alias("size"))
    part = F.pmod(F.xxhash64("id", F.lit(seed)), F.ceil(F.col("size") / LEAF))
    return dealt.join(sizes, "side").select(F.xxhash64("side", part).alias("pivot"), "id", "vector", F.lit(-2.0).alias("bar"))


def named_by(graph: DataFrame) -> DataFrame:
    """The closest of the nodes that have a node among their neighbours."""
    return top(graph.select(F.col("v").alias("u"), F.col("u").alias("v"), "sim"), NEIGHBOURS)


def build_graph(nodes: DataFrame, rounds: int = 4) -> DataFrame:
    """(u, v, sim): about NEIGHBOURS close nodes of every node."""
    n = nodes.count()
    found = compare_members(leaves(nodes, n, 1), n)
    for seed in (2, 3):
        found = found.union(compare_members(leaves(nodes, n, seed), n))
    graph = stored(top(found.distinct(), NEIGHBOURS), "graph")
    before = graph.agg(F.avg("sim")).first()[0] or 0
    for _ in range(rounds):
        around = graph.select("u", "v").union(named_by(graph).select("u", "v")).distinct().union(nodes.select("id", F.col("id")))
        full = F.when(F.count(F.lit(1)) >= NEIGHBOURS, F.min("sim")).otherwise(F.lit(-2.0))
        known = nodes.join(graph.groupBy(F.col("u").alias("id")).agg(full.cast("double").alias("bar")), "id")
        members = around.select(F.col("u").alias("pivot"), F.col("v").alias("id")).join(known, "id")
        graph = stored(top(graph.union(compare_members(members, 2 * NEIGHBOURS * n)).distinct(), NEIGHBOURS), "graph")
        after = graph.agg(F.avg("sim")).first()[0] or 0
        if after - before < 1e-4:
            break
        before = after
    return graph


def greedy_search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, rounds: int = 20) -> DataFrame:
    """(query, v, sim): up to BEAM of the closest nodes met by each query."""
    entries = nodes.orderBy(F.xxhash64("id")).limit(ENTRIES).toArrow()
    ids = entries["id"].to_numpy()
    both_ways = graph.select("u", "v").union(named_by(graph).select("u", "v")).distinct()
    links = stored(both_ways.select(F.col("u").alias("v"), F.col("v").alias("next")), "graph")

    def enter(batches):
        x = unit_rows(entries["vector"], len(entries))
        k = min(8, len(ids))
        for batch in batches:
            near = unit_rows(batch.column(1), len(batch)) @ x.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            columns = [np.repeat(batch.column(0).to_numpy(), k), ids[best.ravel()], np.take_along_axis(near, best, axis=1).ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "v", "sim"])

    def measure(batches):
        for batch in batches:
            x, y = (unit_rows(batch.column(k), len(batch)) for k in (2, 3))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array((x * y).sum(axis=1))], ["query", "v", "sim"])

    if not len(ids):
        return queries.select("query", F.col("query").alias("v"), F.lit(0.0).cast("float").alias("sim")).limit(0)
    own = queries.select("query", F.col("node").alias("v"), F.lit(1.0).cast("float").alias("sim"))
    queries = queries.select("query", "vector")
    beam = queries.mapInArrow(enter, "query long, v long, sim float").union(own).dropDuplicates(["query", "v"])
    beam = stored(beam.withColumn("open", F.lit(True)), "beam")
    for _ in range(rounds):
        step = beam.where("open").join(links, "v").select("query", F.col("next").alias("v")).distinct()
        fresh = step.join(beam.select("query", "v"), ["query", "v"], "leftanti").join(nodes.withColumnRenamed("id", "v"), "v")
        pairs = fresh.join(queries.withColumnRenamed("vector", "wanted"), "query").select("query", "v", "vector", "wanted")
        met = pairs.mapInArrow(measure, "query long, v long, sim float").withColumn("open", F.lit(True))
        beam = stored(top(beam.withColumn("open", F.lit(False)).union(met), BEAM, "query"), "beam")
        if beam.where("open").isEmpty():
            break
    return beam.drop("open")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` rows nearest to each query row."""
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asked")).where(usable(F.col("vector")))
    alike = Window.partitionBy("vector")
    rows = stored(rows.withColumns({"r": F.row_number().over(alike.orderBy("id")), "node": F.min("id").over(alike)}), "vectors")
    # Of equal vectors only the smallest k + 1 ids can be among a query's results.
    members = rows.where(F.col("r") <= k + 1)
    nodes = stored(members.where("id = node").select("id", "vector"), "vectors")
    queries = stored(rows.where("asked").select(F.col("id").alias("query"), "node", "vector"), "vectors")
    close = greedy_search(queries, nodes, build_graph(nodes))
    pairs = close.select("query", F.col("v").alias("node")).join(members.select("node", "id", "vector"), "node").where("id != query")

    def cosine(batches):
        for batch in batches:
            x, y = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), -1) for c in (2, 3))
            x, y = (z / np.abs(z).max(axis=1, keepdims=True) for z in (x, y))
            score = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(score)], ["query_id", "vec_id", "score"])

    both = pairs.drop("node").join(queries.withColumnRenamed("vector", "wanted"), "query").select("query", "id", "vector", "wanted")
    scored = both.mapInArrow(cosine, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

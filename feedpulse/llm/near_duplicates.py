"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct word shingles.  In each of several
independent trees, documents are branched by minwise tokens: those that agree
on the next token stay together, so similar sets share a node with high
probability.  A node that is small enough is compared exhaustively by sketch.
A larger one is first compared in random parts, which finds most groups of near
copies, and branched further only where it holds several groups.  The deeper
that goes, the more trees there are, so that similar sets still meet in one of
them.  What is too large at the deepest level is compared block against block.
Every link is confirmed on the full sets.

Documents with equal sets are one class and enter the trees once.  First only
the strongest links that connect the documents of a node are confirmed.  Where
a node still holds documents that look alike but belong to different groups,
these form clusters, which most often are the same in several trees.  The full
sets of each distinct cluster are compared with each other.  A task hands on
no more links than it has documents, so large groups of copies cost no
quadratic number of rows, and no link that matters for the groups is skipped.

Defined cases: texts with fewer words than a shingle form one shingle of all
their words; null texts and texts without words are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.components import components
from feedpulse.llm.storage import stored
from feedpulse.llm.words import slices, split_words

TREES, DEPTH, FIRST_LEVEL = 10, 10, 2
MOST_TREES = 62  # they are bits of a long
MISSED = 0.001  # share of pairs at the wanted similarity that may part in all trees
NODE_LIMIT = 1024
NODE_ROWS = 8_000  # documents in nodes that one task compares
MIX = np.uint64(0x9E3779B97F4A7C15)
#: One odd multiplier for each minwise token of each tree.
FACTORS = np.random.default_rng(7).integers(0, 2**63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
#: The tokens that each tree branches by; later trees mix those of the first.
TOKENS = np.arange(TREES * DEPTH).reshape(TREES, DEPTH)
TOKENS = np.concatenate([TOKENS, [np.random.default_rng(k).permutation(TREES * DEPTH)[:DEPTH] for k in range(MOST_TREES - TREES)]])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text."""
    codes, offsets, words = split_words(texts, lower=True)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.cast(pa.large_binary()).to_pylist()] + [0], np.uint64)[codes]
    mixed = hashes[: max(0, len(hashes) - width + 1)].copy()
    for k in range(1, width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + hashes[k : k + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
    mixed ^= mixed >> np.uint64(29)
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= width:
            yield np.unique(mixed[a : b - width + 1])
        else:
            yield np.array([xxhash.xxh64_intdigest(hashes[a:b].tobytes())] if b > a else [], np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The least token under each of the hash functions."""
    best = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 4096):
        best = np.minimum(best, (shingles[k : k + 4096, None] * FACTORS).min(axis=0))
    return (best >> np.uint64(16)).astype("<u4")


def described(docs: DataFrame, width: int) -> DataFrame:
    """(id, n, set_key, sketch) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(1)):
                rows = [(len(s), xxhash.xxh64_intdigest(s.tobytes()) - 2**63, sketch(s).tobytes()) for s in shingle_sets(part, width)]
                n, key, marks = zip(*rows)
                columns = [batch.column(0).slice(start, len(part)), pa.array(n, pa.int64()), pa.array(key, pa.int64()), pa.array(marks, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "set_key", "sketch"])

    return docs.mapInArrow(run, "id long, n long, set_key long, sketch binary")


def sketches_of(column: pa.Array) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, "<u4").reshape(-1, TREES * DEPTH)


def trees_needed(level: int, share: float) -> int:
    """How many trees bring sets with ``share`` in common together at ``level``."""
    apart = 1 - share**level
    return max(TREES, int(np.ceil(np.log(MISSED) / np.log(apart)))) if apart > 0 else TREES


def branch(classes: DataFrame, level: int) -> DataFrame:
    """(tree, node, id): the node that each wanted tree puts a document in at ``level``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2).to_numpy()[:, None] >> np.arange(MOST_TREES) & 1
            row, tree = np.nonzero(wanted)
            marks, node = sketches_of(batch.column(1)), (tree + 1).astype(np.uint64) * MIX
            for k in range(level):
                node = (node ^ (node >> np.uint64(31)) ^ marks[row, TOKENS[tree, k]]) * MIX
            columns = [pa.array(tree), pa.array(node.view(np.int64)), batch.column(0).take(pa.array(row))]
            yield pa.RecordBatch.from_arrays(columns, ["tree", "node", "id"])

    return classes.select("id", "sketch", "trees").mapInArrow(run, "tree long, node long, id long")


def sized(rows: DataFrame) -> DataFrame:
    """``rows`` of nodes with two documents or more, with that number as ``size``."""
    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return stored(rows.join(sizes, "node"), "nodes")


def dealt(large: DataFrame) -> DataFrame:
    """(node, id): large nodes in small random parts, which differ from tree to tree.

    Near copies that share several nodes so meet enough others to become one group.
    """
    part = F.pmod(F.xxhash64("id", "node"), F.ceil(F.col("size") / NODE_LIMIT))
    return large.select(F.xxhash64("node", part).alias("node"), "id")


def mixed(rows: DataFrame, grouped: DataFrame) -> DataFrame:
    """``rows`` of nodes that hold documents of several groups: only these can bring new links."""
    named = rows.join(grouped.select("id", "grp"), "id")
    several = named.groupBy("node").agg(F.min("grp").alias("a"), F.max("grp").alias("b")).where("a < b").select("node")
    return rows.join(several, "node", "leftsemi")


def first_nodes(classes: DataFrame, share: float) -> tuple[DataFrame, DataFrame]:
    """Nodes of the first level: those that hold few documents, and the large ones."""
    n_trees = min(MOST_TREES, trees_needed(FIRST_LEVEL, share))
    rows = sized(branch(classes.withColumn("trees", F.lit(2**n_trees - 1).cast("long")), FIRST_LEVEL))
    return rows.where(F.col("size") <= NODE_LIMIT).select("node", "id"), rows.where(F.col("size") > NODE_LIMIT)


def with_main(rows: DataFrame, grouped: DataFrame) -> DataFrame:
    """``rows`` of nodes that hold several groups, with how many documents are in the largest and in others."""
    named = rows.select("node", "id").join(grouped.select("id", "grp"), "id")
    sizes = named.groupBy("node", "grp").agg(F.count(F.lit(1)).alias("n")).groupBy("node")
    sizes = sizes.agg(F.sum("n").alias("size"), F.max("n").alias("most"), F.max_by("grp", F.struct("n", "grp")).alias("main"))
    sizes = sizes.where("size > most").select("node", "main", "most", (F.col("size") - F.col("most")).alias("others"))
    return named.join(sizes, "node")


def deeper_nodes(large: DataFrame, grouped: DataFrame, share: float) -> tuple[list[DataFrame], DataFrame | None]:
    """Small nodes that large ones branch into, and what is too large at the deepest level.

    Only nodes with many documents outside their largest group go on.  Where
    there are few, these are compared with the whole node at once, so a large
    group of near copies soon leaves the trees.
    """
    deepest = max([k for k in range(FIRST_LEVEL, DEPTH + 1) if trees_needed(k, share) <= MOST_TREES], default=FIRST_LEVEL)
    n_trees, found = min(MOST_TREES, trees_needed(FIRST_LEVEL, share)), []
    for level in range(FIRST_LEVEL, deepest + 1):
        open_ = stored(with_main(large, grouped).join(large.select("node", "tree").distinct(), "node"), "nodes")
        found.append(block_pairs(open_.where(F.col("others") <= NODE_LIMIT)))
        open_ = open_.where(F.col("others") > NODE_LIMIT)
        if open_.isEmpty():
            return found, None
        if level == deepest:
            return [*found, dealt(open_.withColumn("size", F.col("others") + F.col("most")))], open_.select("node", "id")
        # Documents that met in a large node also get the trees that the next level needs.
        more = trees_needed(level + 1, share)
        trees = open_.groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, int(tree))")).alias("trees"))
        trees = trees.withColumn("trees", F.col("trees").bitwiseOR(F.lit(2**more - 2**n_trees).cast("long")))
        rows = sized(branch(grouped.join(trees, "id"), level + 1))
        found.append(rows.where(F.col("size") <= NODE_LIMIT).select("node", "id"))
        large, n_trees = rows.where(F.col("size") > NODE_LIMIT), more
    return found, None


def block_pairs(rows: DataFrame) -> DataFrame:
    """(node, id): small nodes in which all documents of large ones meet; ``rows`` come from :func:`with_main`.

    Only members of a node's largest group do not meet each other, so a node
    that is nearly one group costs little.
    """
    blocks = lambda n: F.ceil(F.col(n) / (NODE_LIMIT // 2))
    deal = lambda n: F.pmod(F.xxhash64("id"), n)
    in_main = F.col("grp") == F.col("main")
    rows = rows.withColumn("block", F.when(in_main, blocks("others") + deal(blocks("most"))).otherwise(deal(blocks("others"))))
    last = F.when(in_main, blocks("others")).otherwise(blocks("others") + blocks("most")) - 1
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last))).where("block != other")
    return rows.select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("node"), "id")


def strongest_links(near: np.ndarray, alike: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Those of the pairs ``near`` that connect the groups of rows as much as all do, strongest first."""
    group, kept = group.tolist(), []
    for i, j in near[np.argsort(-alike, kind="stable")].tolist():
        a, b = group[i], group[j]
        if a != b:
            group = [a if g == b else g for g in group]
            kept.append((i, j))
    return np.array(kept, np.int64).reshape(-1, 2)


def per_node(rows: DataFrame, n_parts: int, work, names: tuple[str, str]) -> DataFrame:
    """Apply ``work`` to the rows of every node; it returns two columns of numbers.

    Nodes are small: many of them share a task call.
    """

    def run(part: pa.Table) -> pa.Table:
        part = part.sort_by([("node", "ascending"), ("id", "ascending")]).combine_chunks()
        starts = np.flatnonzero(np.append(True, np.diff(part["node"].to_numpy()) != 0))
        found = [work(part.slice(a, b - a)) for a, b in zip(starts, np.append(starts[1:], len(part)))]
        x, y = np.concatenate([np.zeros((0, 2), np.int64), *found]).T
        return pa.table([pa.array(x), pa.array(y)], names=names)

    return rows.groupBy(F.pmod(F.xxhash64("node"), F.lit(n_parts))).applyInArrow(run, f"{names[0]} long, {names[1]} long")


def alike_pairs(node: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of different groups whose sketches agree often enough, and how often."""
    marks, group = sketches_of(node["sketch"]), node["grp"].to_numpy()
    pairs, found = [np.zeros((0, 2), np.int64)], [np.zeros(0)]
    for i in range(len(marks) - 1):
        alike = (marks[i + 1 :] == marks[i]).mean(axis=1)
        j = np.flatnonzero((alike >= least) & (group[i + 1 :] != group[i]))
        pairs.append(np.stack([np.full(len(j), i), i + 1 + j], axis=1))
        found.append(alike[j])
    return np.concatenate(pairs), np.concatenate(found)


def first_links(nodes: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """(a, b): the strongest likely links that connect the groups of each node."""

    def run(node: pa.Table) -> np.ndarray:
        return node["id"].to_numpy()[strongest_links(*alike_pairs(node, least), node["grp"].to_numpy())]

    rows = nodes.join(classes.select("id", "sketch", "grp"), "id")
    return per_node(rows, nodes.count() // NODE_ROWS + 1, run, ("a", "b")).distinct()


def clusters(pairs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """(key, id) of the rows that ``pairs`` connect; the key tells which ids are together."""
    least, before = np.arange(len(ids)), None
    while not np.array_equal(least, before):
        before = least.copy()
        low = least[pairs].min(axis=1)
        np.minimum.at(least, pairs[:, 0], low)
        np.minimum.at(least, pairs[:, 1], low)
    rows = np.unique(pairs)
    rows = rows[np.argsort(least[rows], kind="stable")]
    parts = np.split(ids[rows], np.flatnonzero(np.diff(least[rows])) + 1)
    key = [xxhash.xxh64_intdigest(part.tobytes()) - 2**63 for part in parts]
    return np.stack([np.repeat(np.array(key, np.int64), [len(part) for part in parts]), ids[rows]], axis=1)


def undecided(nodes: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """(node, id): clusters of documents of different groups that look alike, each once however many nodes hold it."""

    def run(node: pa.Table) -> np.ndarray:
        return clusters(alike_pairs(node, least)[0], node["id"].to_numpy())

    rows = nodes.join(classes.select("id", "sketch", "grp"), "id")
    return per_node(rows, nodes.count() // NODE_ROWS + 1, run, ("node", "id")).distinct()


def needed(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """Only the ``sets`` of some ids, so that no others are sent between tasks."""
    return sets.join(ids.distinct(), "id", "leftsemi")


def links_within(nodes: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links on full sets that connect the groups of each node."""

    def run(node: pa.Table) -> np.ndarray:
        ids, group = node["id"].to_numpy(), node["grp"].to_numpy().copy()
        shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in node["shingles"]]
        size = np.array([len(x) for x in shingles])
        codes = np.unique(np.concatenate(shingles), return_inverse=True)[1]
        starts, links = np.cumsum(size) - size, []
        for i in range(len(ids)):
            held = np.zeros(codes.max() + 1, np.int64)
            held[codes[starts[i] : starts[i] + size[i]]] = 1
            both = np.add.reduceat(held[codes], starts)
            for j in np.flatnonzero((100 * both >= percent * (size + size[i] - both)) & (group != group[i])):
                if group[j] != group[i]:
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return np.array(links, np.int64).reshape(-1, 2)

    rows = nodes.join(classes.select("id", "n", "grp"), "id")
    size = rows.agg(F.sum("n")).first()[0] or 0
    return per_node(rows.join(needed(sets, nodes.select("id")), "id"), size // 1_000_000 + 1, run, ("a", "b"))


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(1)):
                sets = pa.array([s.tobytes() for s in shingle_sets(part, width)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), sets], ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles binary")


def confirmed(links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, linked): whether the full sets of a and b are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    side = lambda end, name: needed(sets, links.select(F.col(end).alias("id"))).select(F.col("id").alias(end), F.col("shingles").alias(name))
    both = links.join(side("a", "x"), "a").join(side("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long, linked boolean")


def ends(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("a", "b")).alias("id")).distinct()


def merged(grouped: DataFrame, links: DataFrame) -> DataFrame:
    """``grouped`` with one group, named after its smallest id, where ``links`` connect several."""
    name = lambda end: grouped.select(F.col("id").alias(end), F.col("grp").alias(f"grp_{end}"))
    between = links.join(name("a"), "a").join(name("b"), "b").select(F.col("grp_a").alias("a"), F.col("grp_b").alias("b"))
    named = grouped.join(components(between).withColumnRenamed("id", "grp"), "grp", "left")
    return stored(named.select("id", "n", "sketch", F.coalesce("component", "grp").alias("grp")), "groups")


def groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Linked are documents whose shingle sets share at least ``percent`` of their
    union; a component is named after its smallest document id.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    all_docs = stored(described(docs, width), "sketches")
    classes = all_docs.where("n > 0").groupBy("set_key", "n").agg(F.min("id").alias("id"), F.min_by("sketch", "id").alias("sketch"))
    classes = stored(classes, "classes")
    share = percent / 100
    spread = (share * (1 - share) / (TREES * DEPTH)) ** 0.5
    # All trees use the same sketch, so they must also join pairs that agree on fewer of its tokens.
    wanted_share = share - 2 * spread
    # A sketch of 100 tokens misses a similarity by this much in one of 100,000 cases.
    least = share - 4.3 * spread

    sets_of = lambda ids: stored(full_sets(docs.join(ids, "id", "leftsemi"), width), "shingle-sets")
    linked = lambda likely: stored(confirmed(likely, sets, percent).where("linked").select("a", "b"), "confirmed")

    nodes, large = first_nodes(classes, wanted_share)
    single = classes.withColumn("grp", F.col("id"))
    likely = stored(first_links(nodes.union(dealt(large)), single, least), "links")
    sets = sets_of(ends(likely))
    grouped, crowded = merged(single, linked(likely)), None
    if not large.isEmpty():
        deeper, crowded = deeper_nodes(large, grouped, wanted_share)
        if deeper:
            found = stored(reduce(DataFrame.union, deeper), "small-nodes")
            more = stored(first_links(stored(mixed(found, grouped), "small-nodes"), grouped, least), "links")
            sets = sets.union(sets_of(ends(more).join(ends(likely), "id", "leftanti")))
            likely, nodes = likely.union(more), nodes.union(found)
            grouped = merged(grouped, linked(more))
    # Documents that look like no other one are decided.
    nodes = nodes.join(ends(likely), "id", "leftsemi").select("node", "id")
    if crowded is not None:
        nodes = nodes.union(block_pairs(with_main(crowded, grouped)))
    left = stored(undecided(stored(mixed(nodes, grouped), "small-nodes"), grouped, least), "undecided")
    if crowded is not None:
        sets = sets.union(sets_of(left.select("id").distinct().join(ends(likely), "id", "leftanti")))
    grouped = merged(grouped, stored(links_within(left, grouped, sets, percent), "confirmed"))

    by_class = classes.select("set_key", "n", "id").join(grouped.select("id", "grp"), "id").drop("id")
    component = F.when(F.col("n") > 0, F.col("grp")).otherwise(F.col("id"))
    result = all_docs.join(by_class, ["set_key", "n"], "left").withColumn("component_id", component)
    return result.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of every near-duplicate group.

    Rows without a document id are compared with nothing and all stay.
    """
    named = docs.where(F.col(doc_id).isNotNull())
    kept = groups(named, doc_id, text).where("kept").select(F.col("doc_id").alias(doc_id))
    return named.join(kept, doc_id, "leftsemi").select(*docs.columns).union(docs.where(F.col(doc_id).isNull()))

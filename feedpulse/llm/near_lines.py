"""Removing lines that repeat across documents, also with a few characters changed.

Lines are cut into one segment more than the number of allowed edits, so a
line within that distance holds at least one of the segments unchanged, near
its old place.  Lines are joined on segments found there and confirmed by a
banded bit-parallel edit distance that runs over many pairs at once.  Where
very many lines share a segment, the rest of each line is cut up again.

A line goes if an equal one, or one within the distance, comes earlier in
order of document id and position; the first stays where it is.

Defined cases: null and empty texts stay as they are; lines under ``min_chars``
go only if an equal one comes earlier, and those under ``exact_chars`` are never
touched, since words and brackets on a line of their own repeat by nature; rows
that repeat both id and text lose the same lines.  Among more than ``BUCKET``
lines that are equal but for a few characters, one whose only earlier partner is
shorter by some of those may stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import free_name, stored

BUCKET = 64  # lines that may be paired freely for sharing one segment
TABLE_CELLS = 4_000_000  # characters of paired lines that are compared at a time


def segments(length: Column, edits: int, i: int) -> tuple[Column, Column]:
    """Start and size of segment ``i`` of a line: even parts, the longer ones last."""
    size, longer = F.floor(length / (edits + 1)), length % (edits + 1)
    extra = F.greatest(F.lit(0), i - (edits + 1 - longer))
    return size * i + extra, size + F.when(F.lit(i) >= edits + 1 - longer, 1).otherwise(0)


def segment_places(line: Column, length: Column, prefix: Column, edits: int) -> Iterator[tuple[bool, Column, Column, Column]]:
    """Whether a segment is the line's own, its key, start and size; others are looked for in shorter lines.

    A segment of a line that is ``less`` characters shorter can lie only where
    the edits before and after it stay within the limit.
    """
    for i in range(edits + 1):
        for less in range(edits + 1):
            start, size = segments(length - less, edits, i)
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                part = F.substring(line, (start + shift + 1).cast("int"), size.cast("int"))
                yield less == shift == 0, F.xxhash64(prefix, F.lit(i), length - less, part), start + shift, size


def segment_keys(line: Column, prefix: Column, edits: int) -> Column:
    """All (key, asks, at, size): a line's own segments and those it looks for, its own among them."""
    keys = []
    for own, key, at, size in segment_places(line, F.char_length(line), prefix, edits):
        fields = lambda asks: F.struct(key.alias("key"), F.lit(asks).alias("asks"), at.cast("int").alias("at"), size.cast("int").alias("size"))
        keys += [fields(True), fields(False)] if own else [fields(True)]
    return F.array(*keys)


def line_pairs(lines: DataFrame, edits: int) -> DataFrame:
    """(a, b) candidates among distinct lines (id, line, first).

    ``first`` tells which line comes earlier.  Every line that has an earlier
    one within the edits is paired with such a line.
    """
    found, work = None, lines.select("id", F.col("line").alias("rest"), F.lit(0).cast("long").alias("prefix"))
    while True:
        rows = work.select("id", "prefix", F.inline(segment_keys(F.col("rest"), F.col("prefix"), edits)))
        shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high"), F.min("asks").alias("asked"))
        shared = shared.where("low != high and not asked").select("key", "n")
        rows = stored(rows.join(shared, "key"), "segments")
        few = rows.where(F.col("n") <= BUCKET)
        own = few.where("not asks").select("key", F.col("id").alias("b"))
        pairs = few.where("asks").select("key", F.col("id").alias("a")).join(own, "key").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        found = pairs if found is None else found.union(pairs)
        many = rows.where(F.col("n") > BUCKET)
        if many.isEmpty():
            return stored(found.distinct(), "line-pairs")
        # What is left of two lines without the shared segment is no further apart than they are.
        left = many.select("id", "prefix", "key", "at", "size").distinct().join(work, ["id", "prefix"])
        rest = F.concat(F.expr("substring(rest, 1, at)"), F.expr("substring(rest, at + size + 1)"))
        left = stored(left.select("id", F.col("key").alias("prefix"), rest.alias("rest")), "line-rests")
        # Nothing left to cut: all such lines lie within the edits, so each is paired with the earliest.
        short = F.char_length("rest") <= edits
        alike = left.where(short).select("id", "prefix").distinct()
        earliest = alike.join(lines, "id").groupBy("prefix").agg(F.min_by("id", "first").alias("to"))
        found = found.union(alike.join(earliest, "prefix").where("id != to").select(F.least("id", "to"), F.greatest("id", "to")))
        work = left.where(~short).select("id", "rest", "prefix").distinct()


def code_points(lines: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines as rows of code points, filled up with a number that is none, and their lengths."""
    texts = lines.to_pylist()
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = np.full((len(texts), width), -1, np.int64)
    rows[np.arange(width) < length[:, None]] = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return rows, length


def within(a: pa.Array, b: pa.Array, edits: int) -> np.ndarray:
    """Whether each pair of lines is at most ``edits`` (under 32) apart.

    Each column of the distance table keeps the 2 * edits + 1 cells around its
    diagonal as bits of vertical differences; the distance itself is followed
    along the band's lower edge and then along the last row.
    """
    width = max([0, *map(len, a.to_pylist()), *map(len, b.to_pylist())])
    (x, n), (y, m) = code_points(a, width + 2 * edits + 1), code_points(b, width)
    x = np.concatenate([np.full((len(x), edits), -2), x], axis=1)
    one, top = np.uint64(1), np.uint64(63)
    up = np.full(len(x), (~np.uint64(0)) << np.uint64(63 - edits))
    down = np.zeros(len(x), np.uint64)
    distance = np.minimum(n, edits)
    for j in range(width):
        equal = np.zeros(len(x), np.uint64)
        for k in range(2 * edits + 1):
            equal |= (x[:, j + 2 * edits - k] == y[:, j]).astype(np.uint64) << np.uint64(63 - k)
        same = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(same | up), same & up
        live, row = j < m, np.maximum(j + edits + 1 - n, 0).astype(np.uint64)
        edge = row == 0
        at = top - row
        bit = lambda v: (v >> at & one).astype(np.int64)
        distance += np.where(live, np.where(edge, 1 - bit(same), bit(right) - bit(left)), 0)
        up, down = left | ~((same >> one) | right), (same >> one) & right
    return (np.abs(n - m) <= edits) & (distance <= edits)


def close_pairs(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Lines of similar length share a table, so that its size follows theirs.
            size = np.maximum(*[pc.utf8_length(batch.column(k)).to_numpy() for k in (2, 3)])
            order, end = np.argsort(size, kind="stable"), len(batch)
            while end:
                start = max(0, end - max(1, TABLE_CELLS // max(1, int(size[order[end - 1]]))))
                part = batch.take(pa.array(order[start:end]))
                yield pa.RecordBatch.from_arrays(part.columns[:2], ["a", "b"]).filter(pa.array(within(part.column(2), part.column(3), edits)))
                end = start

    named = lambda k, text: lines.select(F.col("id").alias(k), F.col("line").alias(text))
    both = pairs.join(named("a", "x"), "a").join(named("b", "y"), "b").select("a", "b", "x", "y")
    return both.mapInArrow(run, "a long, b long")


def lines_with_shared_segments(distinct: DataFrame) -> DataFrame:
    """Ids of lines that have a segment key in common with another line."""
    keys = distinct.select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("key")
    return stored(keys.join(shared, "key").select("id").distinct(), "shared-lines")


def without_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = 1, min_chars: int = 40, removed: str | None = None, exact_chars: int = 15
) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts.

    ``removed`` names a column for the number of lines taken out, instead of any
    that ``docs`` has under this name.
    """
    row = F.xxhash64(doc_id, text)
    lines = docs.select(F.col(doc_id).alias("doc"), row.alias("row"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    # As a column, so that the keys do not count the characters again for each of their parts.
    lines = lines.withColumn("size", F.char_length("line")).where(F.col("size") >= min(exact_chars, min_chars)).withColumn("id", F.xxhash64("line"))
    place = F.struct("doc", "row", "pos")
    # Lines travel as hashes; only those that may have a near copy are looked up again.
    keys = F.array_distinct(F.array(*[key for _, key, _, _ in segment_places(F.col("line"), F.col("size"), F.lit(0).cast("long"), edits)]))
    keyed = lines.withColumn("keys", F.when(F.col("size") >= min_chars, keys))
    distinct = keyed.groupBy("id").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), F.first("keys").alias("keys"))
    distinct = stored(distinct, "lines")
    near = lines.join(lines_with_shared_segments(distinct), "id", "leftsemi").groupBy("id").agg(F.first("line").alias("line"), F.min(place).alias("first"))
    near = stored(near, "near-lines")
    close = close_pairs(line_pairs(near, edits), near.select("id", "line"), edits)
    order = near.select("id", "first")
    close = close.join(order.withColumnsRenamed({"id": "a", "first": "first_a"}), "a").join(order.withColumnsRenamed({"id": "b", "first": "first_b"}), "b")
    later = close.select(F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("id")).distinct().withColumn("near", F.lit(True))
    known = distinct.select("id", "first", "n").join(later, "id", "left").where("n > 1 or near")
    gone = lines.select("id", "doc", "row", "pos").join(known, "id").where(F.col("near").isNotNull() | (place != F.col("first")))
    key, cut = free_name(docs, "row"), free_name(docs, "cut")
    gone = gone.groupBy(F.col("row").alias(key)).agg(F.collect_set("pos").alias(cut))
    kept = F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(cut, i))
    result = docs.withColumn(key, row).join(gone, key, "left")
    if removed:
        result = result.withColumn(removed, F.coalesce(F.size(cut), F.lit(0)))
    clean = F.when(F.col(cut).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    names = [c for c in docs.columns if not removed or c.lower() != removed.lower()]
    return result.withColumn(text, clean).select(*names, *([removed] if removed else []))

"""Connected components of an edge table, computed by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the ``a`` and ``b`` columns of ``edges``.

    Alternates two steps until nothing changes: each id hands its larger, then
    its smaller neighbours to the smallest id it knows.  The number of passes
    grows with the logarithm of the longest path, and no id's neighbours are
    ever gathered in one place: only their minimum is.
    """
    pairs = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        after = stored(moved.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        # A star has each id on the left once and no centre among them.
        centres = after.select(F.col("v").alias("u")).distinct()
        if after.join(centres, "u", "leftsemi").isEmpty():
            return after.select(F.col("u").alias("id"), F.col("v").alias("component")).union(centres.select(F.col("u").alias("id"), "u"))
        pairs = after

"""Assembling report parts: six ordered rows per report date.

Positions 1 to 6 are the feed chart, feed text, messenger chart, messenger
text, feed heatmap and messenger heatmap.  Chart and heatmap payloads are
JSON arrays of points and cells, sorted, each collected within one (date,
product) group whose size is fixed by the report's shape (at most 7 metrics
x 3 series x 24 hours, or 7 cohorts x 8 periods), never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = [
    (1, "feed", "chart"),
    (2, "feed", "text"),
    (3, "messenger", "chart"),
    (4, "messenger", "text"),
    (5, "feed", "heatmap"),
    (6, "messenger", "heatmap"),
]

REPORT_COLUMNS = ["report_date", "position", "product", "kind", "payload"]


def _json_payload(rows: DataFrame, kind: str, fields: list[str]) -> DataFrame:
    return rows.groupBy("report_date", "product").agg(
        F.to_json(F.array_sort(F.collect_list(F.struct(*fields))), {"ignoreNullFields": "false"}).alias("payload")
    ).withColumn("kind", F.lit(kind))


def report_parts(
    report_dates: DataFrame,
    kpi_texts: DataFrame,
    chart_points: DataFrame,
    heatmap_cells: DataFrame,
) -> DataFrame:
    """Six rows per report date; a part without data keeps its row as '[]'."""
    charts = _json_payload(chart_points, "chart", ["metric", "series", "hour", "value"])
    cells = _json_payload(
        heatmap_cells, "heatmap", ["cohort_day", "period", "rate", "label", "intensity"]
    )
    texts = kpi_texts.select(
        "report_date", "product", F.col("text").alias("payload"), F.lit("text").alias("kind")
    )
    payloads = charts.unionByName(cells).unionByName(texts)
    skeleton = report_dates.select(
        "report_date",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(p).alias("position"), F.lit(prod).alias("product"), F.lit(k).alias("kind")
                    )
                    for p, prod, k in PARTS
                ]
            )
        ).alias("part"),
    ).select("report_date", "part.*")
    out = skeleton.join(payloads, ["report_date", "product", "kind"], "left")
    empty = F.when(F.col("kind") == "text", F.lit(None).cast("string")).otherwise(F.lit("[]"))
    return out.select(
        "report_date",
        F.col("position").cast("int"),
        "product",
        "kind",
        F.coalesce(F.col("payload"), empty).alias("payload"),
    )

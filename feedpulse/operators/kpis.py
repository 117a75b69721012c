"""KPI means over aligned hours, percentage changes and their wording.

A KPI is the unweighted mean of a metric's hourly values over the aligned
hours of a report date.  Means are taken from sums of exact integer
hundredths (all hourly values have at most two decimals), so the result
does not depend on how partitions are combined, and the tie-to-even rounding
that follows is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.numeric import pct_change, sum_of_hundredths, round_half_even
from feedpulse.functions.text import direction, two_decimals

KPI_METRICS = {
    "feed": ["feed_users", "likes_per_user", "views_per_user", "ctr"],
    "messenger": ["senders", "messages_per_sender", "receivers_per_sender"],
}

KPI_LABELS = {
    "feed_users": "Feed users per hour",
    "likes_per_user": "Likes per user",
    "views_per_user": "Views per user",
    "ctr": "CTR",
    "senders": "Senders per hour",
    "messages_per_sender": "Messages per sender",
    "receivers_per_sender": "Receivers per sender",
}

KPI_COLUMNS = [
    "report_date",
    "product",
    "metric",
    "aligned_hours",
    "value",
    "week_value",
    "month_value",
    "pct_week",
    "pct_month",
]


def _metric_rows(product: str) -> F.Column:
    return F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(m).alias("metric"))
            for i, m in enumerate(KPI_METRICS[product])
        ]
    )


def kpis(
    compare: DataFrame,
    report_dates: DataFrame,
    product: str,
    round_current: bool = True,
) -> DataFrame:
    """One row per (report_date, metric) of a product.

    ``value`` is the mean of the current values, rounded half to even to two
    decimals when ``round_current`` (the report's rule); week and month means
    stay unrounded; changes use ``value`` as it is and are rounded.  Every
    metric row exists for every report date, with ``aligned_hours`` 0 and
    NULL numbers when no hour aligned.
    """
    metrics = KPI_METRICS[product]
    long = compare.select(
        "report_date",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.col(f"{m}_current").alias("current"),
                        F.col(f"{m}_week").alias("week"),
                        F.col(f"{m}_month").alias("month"),
                    )
                    for m in metrics
                ]
            )
        ).alias("k"),
    ).select("report_date", "k.*")
    sums = long.groupBy("report_date", "metric").agg(
        F.count(F.lit(1)).alias("aligned_hours"),
        *[sum_of_hundredths(c).alias(f"_s_{c}") for c in ("current", "week", "month")],
        *[F.count(c).alias(f"_n_{c}") for c in ("current", "week", "month")],
    )

    def mean(c: str) -> F.Column:
        return F.try_divide(F.col(f"_s_{c}").cast("double"), F.col(f"_n_{c}") * F.lit(100.0))

    # The sum is exact; the mean is then rounded in double precision like any other value.
    value = round_half_even(mean("current"), 2) if round_current else mean("current")
    stats = sums.select(
        "report_date",
        "metric",
        "aligned_hours",
        value.alias("value"),
        mean("week").alias("week_value"),
        mean("month").alias("month_value"),
    )
    skeleton = report_dates.select("report_date", F.explode(_metric_rows(product)).alias("m")).select(
        "report_date", "m.position", "m.metric"
    )
    out = skeleton.join(stats, ["report_date", "metric"], "left").select(
        "report_date",
        F.lit(product).alias("product"),
        "metric",
        "position",
        F.coalesce(F.col("aligned_hours"), F.lit(0)).cast("long").alias("aligned_hours"),
        "value",
        "week_value",
        "month_value",
        pct_change("value", "week_value").alias("pct_week"),
        pct_change("value", "month_value").alias("pct_month"),
    )
    return out


def kpi_table(kpi_rows: DataFrame) -> DataFrame:
    """The public KPI columns, without the ordering helper."""
    return kpi_rows.select(*KPI_COLUMNS)


def kpi_text(kpi_rows: DataFrame) -> DataFrame:
    """One message per (report_date, product): one sentence per metric.

    Each change has its own direction word; a zero change is 'unchanged' and
    a missing one 'not available'; numbers print without sign.
    """
    label = F.create_map(*[x for k, v in KPI_LABELS.items() for x in (F.lit(k), F.lit(v))])
    sentence = F.concat(
        label[F.col("metric")],
        F.lit(": "),
        two_decimals("value"),
        F.lit("; "),
        two_decimals("pct_week"),
        F.lit("% "),
        direction("pct_week"),
        F.lit(" than a week ago, "),
        two_decimals("pct_month"),
        F.lit("% "),
        direction("pct_month"),
        F.lit(" than a month ago."),
    )
    parts = kpi_rows.select(
        "report_date", "product", F.struct("position", sentence.alias("s")).alias("part")
    )
    return parts.groupBy("report_date", "product").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["s"]), " ").alias(
            "text"
        )
    )

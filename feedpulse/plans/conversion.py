"""Jobs on what users do after they have seen a post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import conversion
from feedpulse.sources.tables import read_feed, table_path


def like_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's views that led to a like, and the likes without a view."""
    return conversion.like_conversion(read_feed(spark, table_path(data_dir, "feed_actions")))


# Result SQL (DuckDB): the latest view before each like is looked up by an as-of join.
LIKE_CONVERSION_SQL = """
WITH e AS (SELECT DISTINCT user_id, post_id, action, time FROM feed_actions
           WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND time IS NOT NULL AND action IN ('view', 'like')),
v AS (SELECT user_id, post_id, time FROM e WHERE action = 'view'),
l AS (SELECT e.user_id, e.post_id, e.time, v.time AS viewed
      FROM (SELECT * FROM e WHERE action = 'like') e ASOF LEFT JOIN v
      ON e.user_id = v.user_id AND e.post_id = v.post_id AND e.time >= v.time),
f AS (SELECT user_id, post_id, viewed AS time, min(l.time) AS liked FROM l WHERE viewed IS NOT NULL GROUP BY ALL),
a AS (SELECT CAST(v.time AS DATE) AS day, count(*) AS views, count(liked) AS liked_views,
             avg(epoch_us(liked) - epoch_us(v.time)) / 1e6 AS seconds_to_like
      FROM v LEFT JOIN f USING (user_id, post_id, time) GROUP BY 1),
b AS (SELECT CAST(time AS DATE) AS day, count(*) AS likes, count(*) FILTER (WHERE viewed IS NULL) AS unmatched_likes FROM l GROUP BY 1)
SELECT day, coalesce(views, 0) AS views, coalesce(liked_views, 0) AS liked_views, liked_views / views AS conversion,
       seconds_to_like, coalesce(likes, 0) AS likes, coalesce(unmatched_likes, 0) AS unmatched_likes
FROM a FULL JOIN b USING (day)"""

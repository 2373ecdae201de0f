"""Places that suddenly ask for far more help than in the day before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlens.operators.labels import with_labelled_sql


def is_request(label: str = "label") -> Column:
    """True for requests for help that are no reposts and have a place and a time."""
    return F.coalesce((F.col(label) == 0) & ~F.col("is_rt") & (F.col("place_norm") != "") & F.col("hour_ts").isNotNull(), F.lit(False))


def request_surges(counts: DataFrame, min_requests: int = 3, factor: float = 3) -> DataFrame:
    """Hours in which a place has ``min_requests`` or more, and over ``factor`` times the mean of the 24 hours before.

    ``counts`` has the ``requests`` of each ``place`` and ``hour_ts``, one row for both.
    """
    day_before = Window.partitionBy("place").orderBy(F.unix_seconds("hour_ts")).rangeBetween(-24 * 3600, -1)
    return (counts.withColumn("previous_24h", F.coalesce(F.sum("requests").over(day_before), F.lit(0)))
            .where((F.col("requests") >= min_requests) & (24 * F.col("requests") > factor * F.col("previous_24h")))
            .select("place", "hour_ts", "requests", "previous_24h"))


# DuckDB reference SQL.
REQUEST_SURGES_SQL = with_labelled_sql("""
, counts AS (
  SELECT place_norm AS place, hour_ts, count(*) AS requests FROM (
    SELECT * FROM labelled QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1)
  WHERE label = 0 AND NOT is_rt AND place_norm <> '' AND hour_ts IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT *, coalesce(sum(requests) OVER (PARTITION BY place ORDER BY hour_ts
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT AS previous_24h FROM counts)
WHERE requests >= 3 AND 24 * requests > 3 * previous_24h""")

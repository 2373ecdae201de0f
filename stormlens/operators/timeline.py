"""Time lines: hourly and daily volumes, rolling totals, lateness and rollups.

Hour- and day-level results have one row per time bucket, so they are bounded by the
event's time span rather than by data volume; windows over them (rolling sums,
shares) run on those small aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormlens.functions.timestamps import utc_date
from stormlens.operators.labels import with_labelled_sql
from stormlens.operators.prepare import with_prepared_sql


def hourly_timeline(prepared: DataFrame) -> DataFrame:
    p = prepared.where(F.col("hour_ts").isNotNull())
    return (p.groupBy("hour_ts")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(F.col("is_rt") == F.lit(False)).alias("originals"),
                 F.count_if(F.col("is_rt")).alias("retweets"),
                 F.countDistinct(F.col("user.id")).alias("authors"),
                 F.avg("engagement").alias("avg_engagement"),
                 F.sum("engagement").alias("tot_engagement"))
            .orderBy("hour_ts"))


def rolling_hourly_volume(prepared: DataFrame) -> DataFrame:
    """Posts per hour over the whole observed span (empty hours as 0), with a trailing
    24-hour total and the change from the previous hour."""
    counts = (prepared.where(F.col("hour_ts").isNotNull())
              .groupBy("hour_ts").agg(F.count(F.lit(1)).alias("posts")))
    span = counts.agg(F.min("hour_ts").alias("lo"), F.max("hour_ts").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"))
    dense = hours.join(counts, "hour_ts", "left").select("hour_ts", F.coalesce("posts", F.lit(0)).alias("posts"))
    w = Window.orderBy("hour_ts")
    return (dense.withColumn("posts_24h", F.sum("posts").over(w.rowsBetween(-23, 0)))
            .withColumn("change", F.col("posts") - F.coalesce(F.lag("posts").over(w), F.lit(0)))
            .select("hour_ts", "posts", F.col("posts_24h").cast("long"), F.col("change").cast("long")))


def late_arrivals(timestamps: DataFrame, threshold_hours: float = 3) -> DataFrame:
    t = timestamps.where(F.col("ts").isNotNull())
    late = F.col("lag_seconds") > F.lit(threshold_hours * 3600)
    return (t.groupBy("hour_ts")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if(late).alias("late"),
                 F.max("lag_seconds").alias("max_lag_seconds"))
            .withColumn("late_share", F.col("late") / F.col("posts"))
            .orderBy("hour_ts"))


def place_hour_rollup(prepared: DataFrame) -> DataFrame:
    """(place, hour), place subtotals and the grand total in one grouped rollup."""
    p = prepared.where(F.col("place_norm") != "")
    g = (p.rollup(F.col("place_norm").alias("place"), F.col("hour_of_day").alias("hour"))
         .agg(F.count(F.lit(1)).alias("posts"), F.avg("engagement").alias("avg_engagement"),
              F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, F.lit("place_hour"))
             .when(F.col("gid") == 1, F.lit("place")).otherwise(F.lit("all")))
    return g.select(level.alias("level"), "place", "hour", "posts", "avg_engagement")


def daily_summary(labelled: DataFrame) -> DataFrame:
    p = labelled.where(F.col("ts").isNotNull())
    return (p.groupBy(utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.countDistinct(F.col("user.id")).alias("authors"),
                 F.count_if(F.col("is_rt")).alias("retweets"),
                 F.count_if(F.col("label") == 0).alias("requests"),
                 F.count_if(F.col("label") == 1).alias("offers"),
                 F.count_if(F.col("label") == 2).alias("damage"),
                 F.avg("engagement").alias("avg_engagement"))
            .orderBy("day"))


def label_hourly_trend(labelled: DataFrame) -> DataFrame:
    p = labelled.where(F.col("hour_ts").isNotNull())
    agg = p.groupBy("hour_ts", "label").agg(F.count(F.lit(1)).alias("posts"))
    # At most four rows per hour reach each window partition.
    w = Window.partitionBy("hour_ts")
    return (agg.withColumn("share", F.col("posts") / F.sum("posts").over(w))
            .select("hour_ts", F.col("label").cast("int"), "posts", "share"))



# DuckDB reference SQL at default parameters.
HOURLY_TIMELINE_SQL = with_prepared_sql("""
SELECT hour_ts, count(*) AS posts, count(*) FILTER (WHERE is_rt = false) AS originals,
  count(*) FILTER (WHERE is_rt) AS retweets, count(DISTINCT "user".id) AS authors,
  avg(engagement) AS avg_engagement, sum(engagement)::BIGINT AS tot_engagement
FROM prepared WHERE hour_ts IS NOT NULL GROUP BY hour_ts""")

ROLLING_HOURLY_VOLUME_SQL = with_prepared_sql("""
, counts AS (SELECT hour_ts, count(*) AS posts FROM prepared WHERE hour_ts IS NOT NULL GROUP BY hour_ts),
hours AS (SELECT unnest(generate_series((SELECT min(hour_ts) FROM counts), (SELECT max(hour_ts) FROM counts),
                                        INTERVAL 1 HOUR)) AS hour_ts),
dense AS (SELECT h.hour_ts, coalesce(c.posts, 0) AS posts FROM hours h LEFT JOIN counts c USING (hour_ts))
SELECT hour_ts, posts,
  sum(posts) OVER (ORDER BY hour_ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)::BIGINT AS posts_24h,
  (posts - coalesce(lag(posts) OVER (ORDER BY hour_ts), 0))::BIGINT AS change
FROM dense""")

LATE_ARRIVALS_SQL = with_prepared_sql("""
SELECT hour_ts, count(*) AS posts, count(*) FILTER (WHERE lag_seconds > 10800) AS late,
  max(lag_seconds) AS max_lag_seconds, count(*) FILTER (WHERE lag_seconds > 10800) / count(*) AS late_share
FROM (SELECT hour_ts, ts, floor((epoch_us(received_at) - epoch_us(ts)) / 1000000.0)::BIGINT AS lag_seconds
      FROM prepared)
WHERE ts IS NOT NULL GROUP BY hour_ts""")

PLACE_HOUR_ROLLUP_SQL = with_prepared_sql("""
SELECT CASE grouping(place_norm, hour_of_day) WHEN 0 THEN 'place_hour' WHEN 1 THEN 'place' ELSE 'all' END AS level,
  place_norm AS place, hour_of_day AS hour, count(*) AS posts, avg(engagement) AS avg_engagement
FROM prepared WHERE place_norm <> '' GROUP BY ROLLUP (place_norm, hour_of_day)""")

DAILY_SUMMARY_SQL = with_labelled_sql("""
SELECT ts::DATE AS day, count(*) AS posts, count(DISTINCT "user".id) AS authors,
  count(*) FILTER (WHERE is_rt) AS retweets, count(*) FILTER (WHERE label = 0) AS requests,
  count(*) FILTER (WHERE label = 1) AS offers, count(*) FILTER (WHERE label = 2) AS damage,
  avg(engagement) AS avg_engagement
FROM labelled WHERE ts IS NOT NULL GROUP BY 1""")

LABEL_HOURLY_TREND_SQL = with_labelled_sql("""
SELECT hour_ts, label, count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY hour_ts) AS share
FROM labelled WHERE hour_ts IS NOT NULL GROUP BY hour_ts, label""")

"""Hashtag tables and reports.

``post_hashtags`` (one row per use) is the base of every hashtag report.  Aggregates
combine map-side, so a dominant tag is no hot spot; per-place rankings use a windowed
top-k that Spark limits per group before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormlens.operators.prepare import with_prepared_sql


def post_hashtags(prepared: DataFrame) -> DataFrame:
    """One row per tag use with its 0-based position; null tags are dropped."""
    return (prepared.select("id", "received_at", F.posexplode("hashtags_arr").alias("position", "hashtag"),
                            "hour_ts", "place_norm", "engagement")
            .where(F.col("hashtag").isNotNull())
            .select("id", "received_at", F.col("position").cast("int").alias("position"), "hashtag",
                    "hour_ts", "place_norm", "engagement"))


def hashtag_hourly_trends(uses: DataFrame) -> DataFrame:
    """Uses and distinct posts per (hour, tag).

    Distinct posts are counted in two aggregation steps keyed first by (hour, tag, post),
    so a hot tag's posts spread over many tasks before the final count.
    """
    u = uses.where(F.col("hour_ts").isNotNull() & (F.col("hashtag") != ""))
    per_post = u.groupBy("hour_ts", "hashtag", "id", "received_at").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("hour_ts", "hashtag").agg(
        F.sum("n").alias("uses"), F.count(F.lit(1)).alias("posts"))


def emerging_hashtags(uses: DataFrame, as_of=None, min_uses: int = 20, k: int = 50) -> DataFrame:
    """Tags growing fastest in the last 24 hours before ``as_of`` versus the 24 before.

    ``as_of`` (a datetime or ISO string, UTC) defaults to one hour after the latest hour
    bucket.  It is one value used
    in four comparisons, so it is fetched first (a one-row aggregate) and applied as a
    literal, which also lets the window bounds filter the scan.
    """
    u = uses.where(F.col("hour_ts").isNotNull() & (F.col("hashtag") != ""))
    if as_of is None:
        latest = u.agg(F.max(F.unix_seconds("hour_ts"))).first()[0]
        if latest is None:
            return u.sparkSession.createDataFrame([], "hashtag string, recent bigint, prior bigint, growth double")
        seconds = latest + 3600
    else:
        moment = _dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
        seconds = int((moment if moment.tzinfo else moment.replace(tzinfo=_dt.timezone.utc)).timestamp())
    start, mid, end = (F.timestamp_seconds(F.lit(seconds - back * 3600)) for back in (48, 24, 0))
    recent = (F.col("hour_ts") >= mid) & (F.col("hour_ts") < end)
    prior = (F.col("hour_ts") >= start) & (F.col("hour_ts") < mid)
    agg = (u.where((F.col("hour_ts") >= start) & (F.col("hour_ts") < end)).groupBy("hashtag")
           .agg(F.count_if(recent).alias("recent"), F.count_if(prior).alias("prior")))
    return (agg.where(F.col("recent") >= min_uses)
            .withColumn("growth", (F.col("recent") + 1).cast("double") / (F.col("prior") + 1))
            .orderBy(F.col("growth").desc(), F.col("hashtag").asc()).limit(k))


def tag_set(prepared: DataFrame) -> DataFrame:
    """Each row's distinct non-empty tags, sorted."""
    return prepared.select(F.array_sort(F.array_distinct(
        F.filter("hashtags_arr", lambda x: x.isNotNull() & (x != "")))).alias("tags"))


def hashtag_cooccurrence(prepared: DataFrame, min_posts: int = 10) -> DataFrame:
    """Pairs of tags used together in at least ``min_posts`` rows.

    Pairs are generated per row from its own (small) tag set with higher-order
    functions, then counted with map-side combining.
    """
    sets = tag_set(prepared)
    pairs = sets.select(F.explode(F.flatten(F.transform(
        "tags", lambda a, i: F.transform(F.slice("tags", i + 2, F.greatest(F.size("tags") - i - 1, F.lit(0))),
                                         lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))).alias("p"))
    pair_counts = (pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
                   .agg(F.count(F.lit(1)).alias("posts"))
                   .where(F.col("posts") >= min_posts))
    tag_counts = sets.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    a = tag_counts.select(F.col("tag").alias("tag_a"), F.col("n").alias("uses_a"))
    b = tag_counts.select(F.col("tag").alias("tag_b"), F.col("n").alias("uses_b"))
    return pair_counts.join(a, "tag_a").join(b, "tag_b").select("tag_a", "tag_b", "posts", "uses_a", "uses_b")


def top_hashtags_per_place(uses: DataFrame, k: int = 5) -> DataFrame:
    u = uses.where((F.col("place_norm") != "") & (F.col("hashtag") != ""))
    agg = u.groupBy(F.col("place_norm").alias("place"), "hashtag").agg(F.count(F.lit(1)).alias("uses"))
    w = Window.partitionBy("place").orderBy(F.col("uses").desc(), F.col("hashtag").asc())
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("place", F.col("rank").cast("int"), "hashtag", "uses"))


# DuckDB reference SQL at default parameters.
_USES = """
, uses AS (
  SELECT id, received_at, hour_ts, place_norm, engagement, hashtag
  FROM (SELECT *, unnest(hashtags_arr) AS hashtag FROM prepared) WHERE hashtag IS NOT NULL)"""

HASHTAG_HOURLY_TRENDS_SQL = with_prepared_sql(_USES + """
SELECT hour_ts, hashtag, count(*) AS uses, count(DISTINCT id::VARCHAR || '|' || epoch_us(received_at)::VARCHAR) AS posts
FROM uses WHERE hour_ts IS NOT NULL AND hashtag <> '' GROUP BY hour_ts, hashtag""")

EMERGING_HASHTAGS_SQL = with_prepared_sql(_USES + """
, u AS (SELECT * FROM uses WHERE hour_ts IS NOT NULL AND hashtag <> ''),
a AS (SELECT max(hour_ts) + INTERVAL 1 HOUR AS as_of FROM u),
c AS (SELECT hashtag,
        count(*) FILTER (WHERE hour_ts >= as_of - INTERVAL 24 HOURS AND hour_ts < as_of) AS recent,
        count(*) FILTER (WHERE hour_ts >= as_of - INTERVAL 48 HOURS AND hour_ts < as_of - INTERVAL 24 HOURS) AS prior
      FROM u, a GROUP BY hashtag)
SELECT hashtag, recent, prior, (recent + 1) / (prior + 1) AS growth FROM c WHERE recent >= 20
ORDER BY growth DESC, hashtag LIMIT 50""")

HASHTAG_COOCCURRENCE_SQL = with_prepared_sql("""
, s AS (SELECT row_number() OVER () AS rid,
          list_distinct(list_filter(hashtags_arr, lambda x: x IS NOT NULL AND x <> '')) AS tags FROM prepared),
u AS (SELECT rid, unnest(tags) AS tag FROM s),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts FROM u a JOIN u b ON a.rid = b.rid AND a.tag < b.tag
          GROUP BY 1, 2 HAVING count(*) >= 10),
c AS (SELECT tag, count(*) AS n FROM u GROUP BY tag)
SELECT tag_a, tag_b, posts, ca.n AS uses_a, cb.n AS uses_b
FROM pairs JOIN c ca ON ca.tag = tag_a JOIN c cb ON cb.tag = tag_b""")

TOP_HASHTAGS_PER_PLACE_SQL = with_prepared_sql(_USES + """
SELECT place, rank::INTEGER AS rank, hashtag, uses FROM (
  SELECT place_norm AS place, hashtag, count(*) AS uses,
         row_number() OVER (PARTITION BY place_norm ORDER BY count(*) DESC, hashtag) AS rank
  FROM uses WHERE place_norm <> '' AND hashtag <> '' GROUP BY place_norm, hashtag)
WHERE rank <= 5""")

"""Author, mention and repost-cascade reports, and posting sessions.

Counts of distinct values are split by Spark into two aggregation steps keyed by the
value, so one very active account or one very widely reposted original is spread over
many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormlens.operators.labels import with_labelled_sql
from stormlens.operators.prepare import with_prepared_sql


def user_activity(prepared: DataFrame) -> DataFrame:
    p = prepared.where(F.col("user.id").isNotNull()).withColumn("user_id", F.col("user.id"))
    main = (p.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.countDistinct("id").alias("distinct_posts"),
                 F.count_if(F.col("is_rt")).alias("retweets"),
                 F.countDistinct(F.when(F.col("place_norm") != "", F.col("place_norm"))).alias("places"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    # Engagement counts once per post: its latest delivery.
    latest = (p.groupBy("user_id", "id")
              .agg(F.max_by("engagement", "received_at").alias("engagement"))
              .groupBy("user_id").agg(F.sum("engagement").alias("tot_engagement")))
    return main.join(latest, "user_id").select(
        "user_id", "posts", "distinct_posts", "retweets", "places", "first_ts", "last_ts", "tot_engagement")


def top_mentioned_accounts(labelled: DataFrame, k: int = 100) -> DataFrame:
    m = (labelled.select(F.explode("entities.user_mentions").alias("m"), F.col("user.id").alias("author"), "label")
         .where(F.col("m.id").isNotNull()))
    return (m.groupBy(F.col("m.id").alias("mentioned_id"))
            .agg(F.count(F.lit(1)).alias("mentions"),
                 F.countDistinct("author").alias("mentioners"),
                 F.count_if(F.col("label") == 0).alias("requests"))
            .orderBy(F.col("mentions").desc(), F.col("mentioned_id").asc()).limit(k))


def retweet_cascades(prepared: DataFrame) -> DataFrame:
    rt = prepared.where(F.col("retweeted_status.id").isNotNull())
    cascades = (rt.groupBy(F.col("retweeted_status.id").alias("root_id"))
                .agg(F.count(F.lit(1)).alias("retweets"),
                     F.countDistinct(F.col("user.id")).alias("retweeters"),
                     F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                     F.max("engagement").alias("max_engagement")))
    originals = (prepared.where(F.col("retweeted_status").isNull()).select(F.col("id").alias("root_id"))
                 .distinct().withColumn("original_captured", F.lit(True)))
    return (cascades.join(originals, "root_id", "left")
            .withColumn("original_captured", F.coalesce("original_captured", F.lit(False))))


def repost_latency(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How fast each original spreads: delays from the original's creation to its
    reposts (first, approximate median, last) in whole seconds.

    Only reposts with a parseable time of their own and of the original count.  The
    median comes from a mergeable quantile sketch (rank error at most 1/``accuracy``
    of the reposts), so an original with a huge number of reposts is still combined
    map-side.
    """
    from stormlens.functions.timestamps import parse_created_at

    rt = (prepared.where(F.col("retweeted_status.id").isNotNull() & F.col("ts").isNotNull())
          .select(F.col("retweeted_status.id").alias("root_id"), "ts",
                  parse_created_at(F.col("retweeted_status.created_at")).alias("original_ts"))
          .where(F.col("original_ts").isNotNull())
          .withColumn("delay", F.unix_seconds("ts") - F.unix_seconds("original_ts")))
    return (rt.groupBy("root_id")
            .agg(F.min("original_ts").alias("original_ts"), F.count(F.lit(1)).alias("reposts"),
                 F.min("delay").alias("first_delay_seconds"),
                 F.percentile_approx("delay", 0.5, accuracy).alias("median_delay_seconds"),
                 F.max("delay").alias("last_delay_seconds")))


def engagement_growth(prepared: DataFrame) -> DataFrame:
    g = (prepared.groupBy("id")
         .agg(F.countDistinct("received_at").alias("deliveries"),
              F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
              F.min_by("engagement", "received_at").alias("first_engagement"),
              F.max_by("engagement", "received_at").alias("last_engagement")))
    return (g.where(F.col("deliveries") >= 2)
            .withColumn("growth", F.col("last_engagement") - F.col("first_engagement")))


def user_posting_sessions(prepared: DataFrame, gap_minutes: int = 30,
                          chunk_seconds: int = 600) -> DataFrame:
    """Sessions per author: a new one starts after more than ``gap_minutes`` of silence.

    Skew-safe sessionisation in three steps, none of which puts all of one author's
    posts in a single task:

    1. Posts are grouped into (author, time chunk) windows (``chunk_seconds``, ten
       minutes by default, so even an author with a third of all posts is spread over
       many tasks); the gap to the previous post is found within the chunk.
    2. A per-(author, chunk) summary (first post, last time, sessions started inside)
       has one row per active chunk; a window over it per author finds whether a chunk's
       first post continues the previous chunk's session and how many sessions came
       before it.
    3. Joining the summary back gives every post its session number; sessions are then
       aggregated with map-side combining.
    """
    gap = gap_minutes * 60
    posts = (prepared.where(F.col("user.id").isNotNull() & F.col("ts").isNotNull())
             .groupBy(F.col("user.id").alias("user_id"), "id").agg(F.min("ts").alias("ts"))
             .withColumn("t", F.unix_micros("ts"))
             .withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_seconds * 1_000_000)).cast("long")))
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("t", "id")
    posts = (posts.withColumn("prev_t", F.lag("t").over(in_chunk))
             .withColumn("starts_here", F.col("prev_t").isNotNull()
                         & ((F.col("t") - F.col("prev_t")) > F.lit(gap * 1_000_000))))
    summary = (posts.groupBy("user_id", "chunk")
               .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"),
                    F.count_if("starts_here").alias("inner_starts")))
    by_chunk = Window.partitionBy("user_id").orderBy("chunk")
    summary = (summary
               .withColumn("prev_last_t", F.lag("last_t").over(by_chunk))
               .withColumn("first_starts", F.col("prev_last_t").isNull()
                           | ((F.col("first_t") - F.col("prev_last_t")) > F.lit(gap * 1_000_000)))
               .withColumn("chunk_starts", F.col("inner_starts") + F.col("first_starts").cast("long"))
               .withColumn("before", F.coalesce(F.sum("chunk_starts").over(
                   by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("user_id", "chunk", "first_starts", "before"))
    joined = posts.join(summary, ["user_id", "chunk"])
    is_start = F.when(F.col("prev_t").isNull(), F.col("first_starts")).otherwise(F.col("starts_here"))
    running = Window.partitionBy("user_id", "chunk").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = joined.withColumn("session_no", (F.col("before") + F.sum(is_start.cast("long")).over(running)).cast("int"))
    return (numbered.groupBy("user_id", "session_no")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("posts")))


# DuckDB reference SQL at default parameters.
USER_ACTIVITY_SQL = with_prepared_sql("""
, p AS (SELECT *, "user".id AS user_id FROM prepared WHERE "user".id IS NOT NULL),
m AS (SELECT user_id, count(*) AS posts, count(DISTINCT id) AS distinct_posts,
        count(*) FILTER (WHERE is_rt) AS retweets,
        count(DISTINCT CASE WHEN place_norm <> '' THEN place_norm END) AS places,
        min(ts) AS first_ts, max(ts) AS last_ts
      FROM p GROUP BY user_id),
l AS (SELECT user_id, sum(e)::BIGINT AS tot_engagement
      FROM (SELECT user_id, id, arg_max_null(engagement, received_at) AS e FROM p GROUP BY user_id, id)
      GROUP BY user_id)
SELECT m.user_id, posts, distinct_posts, retweets, places, first_ts, last_ts, tot_engagement
FROM m JOIN l USING (user_id)""")

TOP_MENTIONED_ACCOUNTS_SQL = with_labelled_sql("""
SELECT m.id AS mentioned_id, count(*) AS mentions, count(DISTINCT author) AS mentioners,
  count(*) FILTER (WHERE label = 0) AS requests
FROM (SELECT unnest(entities.user_mentions) AS m, "user".id AS author, label FROM labelled)
WHERE m.id IS NOT NULL GROUP BY m.id ORDER BY mentions DESC, mentioned_id LIMIT 100""")

RETWEET_CASCADES_SQL = with_prepared_sql("""
, c AS (SELECT retweeted_status.id AS root_id, count(*) AS retweets, count(DISTINCT "user".id) AS retweeters,
          min(ts) AS first_ts, max(ts) AS last_ts, max(engagement) AS max_engagement
        FROM prepared WHERE retweeted_status.id IS NOT NULL GROUP BY 1)
SELECT c.*, EXISTS (SELECT 1 FROM prepared o WHERE o.id = c.root_id AND o.retweeted_status IS NULL)
  AS original_captured
FROM c""")

ENGAGEMENT_GROWTH_SQL = with_prepared_sql("""
SELECT id, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received,
  max(received_at) AS last_received, arg_min_null(engagement, received_at) AS first_engagement,
  arg_max_null(engagement, received_at) AS last_engagement,
  arg_max_null(engagement, received_at) - arg_min_null(engagement, received_at) AS growth
FROM prepared GROUP BY id HAVING count(DISTINCT received_at) >= 2""")

USER_POSTING_SESSIONS_SQL = with_prepared_sql("""
, p AS (SELECT "user".id AS user_id, id, min(ts) AS ts FROM prepared
        WHERE "user".id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts, id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT user_id, session_no::INTEGER AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS posts
FROM n GROUP BY 1, 2""")

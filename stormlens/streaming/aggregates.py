"""Event-time counts maintained continuously: hourly volume and trending hashtags.

Each micro-batch writes its own counts to its own partition, and readers add them up.  A row
counts however late it arrives and whatever dates other rows carry, a batch that runs again
replaces what it wrote, and no state is kept between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from stormlens.functions.timestamps import parse_created_at
from stormlens.operators.prepare import is_rt_col
from stormlens.streaming.sinks import read_appended, write_batch


def _start(rows: DataFrame, count: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str,
           available_now: bool) -> StreamingQuery:
    w = (rows.writeStream.foreachBatch(lambda df, batch_id: write_batch(count(df), out_path, batch_id))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_hourly_volume(posts: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Posts and reposts per event-time hour."""
    rows = (posts.select(parse_created_at("created_at").alias("ts"), is_rt_col().alias("is_rt"))
            .where(F.col("ts").isNotNull()))

    def count(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.window("ts", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("is_rt")).alias("retweets"))
                .select(F.col("w.start").alias("hour_ts"), "posts", "retweets"))

    return _start(rows, count, out_path, checkpoint, available_now)


def read_hourly_volume(spark: SparkSession, out_path: str) -> DataFrame:
    return (read_appended(spark, out_path, "hour_ts timestamp, posts bigint, retweets bigint")
            .groupBy("hour_ts").agg(F.sum("posts").alias("posts"), F.sum("retweets").alias("retweets")))


def start_trending_hashtags(posts: DataFrame, out_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Uses per hashtag in sliding three-hour windows starting on every whole hour."""
    rows = (posts.select(parse_created_at("created_at").alias("ts"),
                         F.explode(F.transform(F.col("entities.hashtags.text"), F.lower)).alias("hashtag"))
            .where(F.col("ts").isNotNull() & F.col("hashtag").isNotNull() & (F.col("hashtag") != "")))

    def count(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.window("ts", "3 hours", "1 hour").alias("w"), "hashtag")
                .agg(F.count(F.lit(1)).alias("uses"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "uses"))

    return _start(rows, count, out_path, checkpoint, available_now)


def read_trending_hashtags(spark: SparkSession, out_path: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of each window."""
    schema = "window_start timestamp, window_end timestamp, hashtag string, uses bigint"
    totals = (read_appended(spark, out_path, schema)
              .groupBy("window_start", "window_end", "hashtag").agg(F.sum("uses").alias("uses")))
    w = Window.partitionBy("window_start").orderBy(F.col("uses").desc(), F.col("hashtag").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start", "window_end", F.col("rank").cast("int"), "hashtag", "uses"))

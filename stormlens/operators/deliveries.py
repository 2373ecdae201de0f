"""Repeated deliveries: exact copies, the latest delivery per post, and a post-state
table merged batch by batch.

A post id may be delivered several times (later with larger counts), and some rows
are exact copies.  Latest-per-id uses ``max_by``, which combines map-side, so an id
delivered very often is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlens.sources.sinks import current_version, replace_table


def dedup_exact_posts(posts: DataFrame) -> DataFrame:
    """One row per (id, received_at) with the number of identical copies."""
    return posts.groupBy("id", "received_at").agg(
        F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("copies"))


def latest_delivery(df: DataFrame, key: str = "id", order: str = "received_at") -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (any one of equal copies)."""
    cols = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
              .select(key, "_r.*"))


_DELIVERED = ("received_at", "source_file", "favorite_count", "retweet_count")


def merge_batch(spark: SparkSession, state_path: str, posts: DataFrame) -> None:
    """Merges a batch of posts into the state table at ``state_path``.

    The table has one row for each post id: its latest delivery, how many there were, and
    every time of arrival with its number of equal deliveries.  A batch has all deliveries of
    its times of arrival and replaces what the table knew of these, so a batch may run again,
    and batches may be split at any time of arrival and come in any order.
    """
    new = (posts.groupBy("id", "received_at")
           .agg(F.max(F.struct(*_DELIVERED[1:])).alias("_r"), F.count(F.lit(1)).alias("copies"))
           .groupBy("id").agg(F.collect_list(F.struct("received_at", "_r.*", "copies")).alias("arrivals")))
    current = current_version(spark, state_path)
    if current:
        old = spark.read.parquet(current).select(F.col("id").alias("_id"), F.col("arrivals").alias("_old"))
        none = F.array().cast(new.schema["arrivals"].dataType)
        known = F.filter(F.coalesce("_old", none), lambda o: ~F.exists(
            F.coalesce("arrivals", none), lambda n: n.received_at.eqNullSafe(o.received_at)))
        found = F.coalesce(F.col("arrivals").isNotNull(), F.lit(False))
        new = new.join(old, F.col("id").eqNullSafe(F.col("_id")), "full").select(
            F.when(found, F.col("id")).otherwise(F.col("_id")).alias("id"),
            F.concat(F.coalesce("arrivals", none), known).alias("arrivals"))
    latest = F.array_max("arrivals")
    copies = F.aggregate("arrivals", F.lit(0).cast("long"), lambda n, a: n + a.copies)
    replace_table(new.select("id", *[latest[c].alias(c) for c in _DELIVERED], copies.alias("deliveries"), "arrivals"),
                  state_path, partition_col=None)


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Current post state: one row per id, with its latest delivery and how many there were."""
    return spark.read.parquet(current_version(spark, state_path)).drop("arrivals")


# DuckDB reference SQL.
DEDUP_EXACT_POSTS_SQL = """
SELECT id, received_at, min(source_file) AS source_file, count(*) AS copies FROM (SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM posts) GROUP BY id, received_at"""

UPSERT_POST_STATE_SQL = """
SELECT id, received_at, source_file, favorite_count, retweet_count, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS deliveries,
         row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn
  FROM (SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM posts))
WHERE rn = 1"""

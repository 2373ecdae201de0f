"""Approximate aggregates for dashboards: distinct authors (HyperLogLog++),
engagement quantiles (Greenwald-Khanna sketches) and heavy hashtags (frequent-item sketch).

All three are mergeable sketches: each task summarises its own rows in bounded memory
and only the summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_authors_per_hour(prepared: DataFrame, rsd: float = 0.01) -> DataFrame:
    p = prepared.where(F.col("hour_ts").isNotNull() & F.col("user.id").isNotNull())
    return (p.groupBy("hour_ts")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.approx_count_distinct(F.col("user.id"), rsd).cast("double").alias("authors_estimate")))


def approx_engagement_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p90/p99 per place; rank error at most n / ``accuracy``."""
    p = prepared.where((F.col("place_norm") != "") & F.col("engagement").isNotNull())
    q = F.percentile_approx("engagement", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy(F.col("place_norm").alias("place"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("place", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_heavy_hashtags(uses: DataFrame, phi: float = 0.002, tracked: int = 10_000) -> DataFrame:
    """Tags with about ``phi`` of all uses or more, from one sketch of ``tracked`` tags.

    Estimates are off by less than a tenth of ``phi`` of all uses, so a tag at ``phi`` is
    always listed and one below half of it never is.
    """
    tags = uses.where(F.col("hashtag").isNotNull() & (F.col("hashtag") != ""))
    most = int(2 / phi)
    found = tags.agg(F.expr(f"approx_top_k(hashtag, {most}, {max(tracked, most)})").alias("top"),
                     F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("hashtag"), F.col("t.count").alias("uses_estimate"),
                    (F.col("t.count") / F.col("total")).alias("share_estimate"))
            .where(F.col("share_estimate") >= 0.75 * phi)
            .orderBy(F.col("uses_estimate").desc(), "hashtag"))

"""Influence of accounts in the network of mentions, as PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.sources.steps import Steps

FOLLOW = 0.85                # probability of following a link instead of jumping anywhere
TOLERANCE = 5e-4             # largest relative error of an influence
LINKS_PER_PART = 10_000      # links of one account that are joined together
_STEPS_AT_ONCE = 6           # between two written tables


def mention_links(posts: DataFrame) -> DataFrame:
    """Each author (``source``) with each other account they mention (``target``), once."""
    return (posts.select(F.col("user.id").alias("source"), F.explode("entities.user_mentions.id").alias("target"))
            .where("source is not null and target is not null and source <> target").distinct())


def account_influence(posts: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``user_id``, ``mentioned_by`` and ``influence`` of every author and mentioned account.

    Influence is the share of time that an endless walk over the links spends at an account; it
    jumps anywhere with probability 0.15, and always from accounts that mention nobody.  Such
    jumps reach all accounts alike, so they only scale the result: it is enough to add up, for
    each account, the walks that end there, and to divide by the total.

    The sums grow towards their limit.  As a step passes on at most 0.85 of what the last one
    added, the growth between two written tables bounds what is still missing.  The links of
    an account that mentions very many others are dealt out to several parts.
    """
    steps = Steps(posts.sparkSession)
    links = steps.written(mention_links(posts))
    degrees = links.groupBy("source").agg(F.count(F.lit(1)).alias("degree")).withColumn(
        "parts", F.ceil(F.col("degree") / LINKS_PER_PART).cast("int"))
    flow = steps.written(links.join(degrees, "source").select(
        "source", F.pmod(F.xxhash64("target"), "parts").cast("int").alias("part"), "target",
        (FOLLOW / F.col("degree")).alias("weight")))
    mentioned = links.groupBy("target").agg(F.count(F.lit(1)).alias("mentioned_by"))
    # Only accounts that are mentioned and mention others pass on a value that still changes.
    inner = steps.written(degrees.join(mentioned, F.col("source") == F.col("target"), "left_semi"))
    fixed = flow.join(inner, "source", "left_anti").select("target", F.col("weight").alias("value"))
    moving = steps.written(flow.join(inner.select("source"), "source"))
    start = steps.written(fixed.groupBy("target").agg(F.sum("value").alias("value")))

    def passed_on(values: DataFrame) -> DataFrame:
        """The value of every mentioned account, from the values of the inner ones."""
        parts = values.select("source", "value", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        sent = moving.join(parts, ["source", "part"]).select("target", (F.col("weight") * F.col("value")).alias("value"))
        return start.union(sent).groupBy("target").agg((1 + F.sum("value")).alias("value"))

    values, total = inner.select("source", "parts", F.lit(1.0).alias("value")), None
    left = FOLLOW ** _STEPS_AT_ONCE / (1 - FOLLOW ** _STEPS_AT_ONCE)
    while True:
        for _ in range(_STEPS_AT_ONCE):
            values = inner.select("source", "parts").join(
                passed_on(values).withColumnRenamed("target", "source"), "source")
        values = steps.written(values)
        before, total = total, values.agg(F.sum("value")).first()[0] or 0.0
        if before is not None and (total - before) * left <= max(tolerance, total * 1e-13):
            break
    ids = posts.select(F.col("user.id").alias("user_id")).union(
        posts.select(F.explode("entities.user_mentions.id"))).where("user_id is not null").distinct()
    sums = steps.written(ids.join(passed_on(values).withColumnRenamed("target", "user_id"), "user_id", "left")
                         .join(mentioned.withColumnRenamed("target", "user_id"), "user_id", "left")
                         .select("user_id", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"),
                                 F.coalesce("value", F.lit(1.0)).alias("value")))
    whole = sums.agg(F.sum("value")).first()[0]
    return steps.result(sums.select("user_id", "mentioned_by", (F.col("value") / F.lit(whole)).alias("influence")))

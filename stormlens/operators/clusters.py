"""Distinct alerts: groups of post texts that are copies of each other with small changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.operators.similarity import keyed_sets, may_be_similar, similar_sets, text_tokens
from stormlens.sources.steps import Steps


def linked_groups(links: DataFrame, steps: Steps) -> DataFrame:
    """``node`` and ``group`` (its smallest node) for links of columns ``a`` and ``b``.

    In each round a node takes the smallest label among its neighbours and then the label of
    that label, so the longest path shrinks by half.
    """
    both = steps.written(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = steps.written(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("group"))
                           .withColumnRenamed("a", "node"))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("group").alias("near"))
        closer = steps.written(labels.join(near, F.col("node") == F.col("a")).select(
            "node", "group", F.least("group", "near").alias("next")))
        jump = closer.select(F.col("node").alias("next"), F.col("next").alias("then"))
        moved = steps.written(closer.join(jump, "next", "left").select(
            "node", F.least("next", "then").alias("group"), (F.least("next", "then") < F.col("group")).alias("moved")))
        labels = moved.select("node", "group")
        if moved.where("moved").isEmpty():
            return labels


def duplicate_alert_clusters(prepared: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``text``, ``cluster_id`` and ``posts`` of every distinct text of original posts.

    Texts belong together if their token sets have a Jaccard similarity of ``threshold`` or more,
    directly or through other texts.  Similar sets share a key.  First each set is compared with
    the smallest of each of its keys, which puts n near copies into few groups with n comparisons
    a key; then only sets of different groups are compared.  Texts without tokens stand alone.
    """
    steps = Steps(prepared.sparkSession)
    texts = steps.written(
        prepared.where(F.col("is_rt") == F.lit(False)).groupBy(F.lower("text_full").alias("text"))
        .agg(F.count(F.lit(1)).alias("posts")).where("text is not null and text <> ''")
        .withColumn("tokens", text_tokens("text"))
        .withColumn("id", F.when(F.size("tokens") > 0, F.xxhash64("tokens")).otherwise(F.xxhash64("text"))))
    sets = steps.written(texts.where(F.size("tokens") > 0).groupBy("id").agg(F.first("tokens").alias("tokens")))
    keyed = steps.written(keyed_sets(sets, threshold))
    row = F.struct("id", "tokens_n", "bits")
    least = keyed.groupBy("key").agg(F.min(row).alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = (keyed.join(least.select("key", "other"), "key").where((F.col("id") > F.col("other.id")) & may_be_similar(threshold, "other.{}".format))
            .select(F.col("other.id").alias("a"), F.col("id").alias("b")).distinct())
    groups = linked_groups(similar_sets(near, sets, threshold), steps)

    grouped = steps.written(keyed.join(least.select("key"), "key").join(groups.withColumnRenamed("node", "id"), "id", "left")
                            .withColumn("group", F.coalesce("group", "id")))
    # Of two groups with a common key, one at least isn't the key's largest.
    mixed = grouped.groupBy("key").agg(F.mode("group").alias("largest"), F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    smaller = grouped.join(mixed.select("key", "largest"), "key").where("group <> largest").select(
        "key", *[F.col(c).alias(f"other_{c}") for c in ("id", "tokens_n", "bits", "group")])
    across = (grouped.join(smaller, "key").where((F.col("group") != F.col("other_group")) & may_be_similar(threshold))
              .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct())
    found = similar_sets(across, sets, threshold)
    group_of = lambda name: groups.select(F.col("node").alias(name), F.col("group").alias(f"group_{name}"))
    links = (found.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
             .select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")))
    joined = linked_groups(links, steps).select(F.col("node").alias("group"), F.col("group").alias("whole"))
    clustered = steps.written(
        texts.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("group", "id"))
        .join(joined, "group", "left").select("text", F.coalesce("whole", "group").alias("whole"), "posts"))
    # A cluster is named after the smallest hash among its texts.
    names = clustered.groupBy("whole").agg(F.min(F.xxhash64("text")).alias("cluster_id"))
    return steps.result(clustered.join(names, "whole").select("text", "cluster_id", "posts"))


def cluster_sizes(clusters: DataFrame) -> DataFrame:
    """Number of texts and posts of each cluster."""
    return clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("texts"), F.sum("posts").alias("posts"))

"""Conversations put together from single replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.operators.deliveries import latest_delivery
from stormlens.operators.labels import with_labelled_sql
from stormlens.sources.steps import Steps


def reply_roots(replies: DataFrame, steps: Steps) -> DataFrame:
    """``id``, ``root`` and ``depth`` of replies, given as unique ``id`` with its ``parent``.

    The root is the first id on the way up that is no reply.  Each round lets a reply skip as
    far as the reply it has reached had come, so paths halve.  Of replies on their way to a
    root some arrive in every round; when none does, those left run into loops and are dropped.
    """
    known = replies.select(F.col("id").alias("parent"), F.lit(False).alias("root"))
    way = steps.written(replies.join(known, "parent", "left").select(
        "id", F.col("parent").alias("at"), F.lit(1).cast("long").alias("depth"), F.coalesce("root", F.lit(True)).alias("done")))
    done, left = way.where("done"), way.where("not done")
    while True:
        ahead = done.union(left).select(F.col("id").alias("at"), F.col("at").alias("next"), F.col("depth").alias("more"), "done")
        left = steps.written(left.drop("done").join(ahead, "at").select(
            "id", F.col("next").alias("at"), (F.col("depth") + F.col("more")).alias("depth"), "done"))
        arrived, left = left.where("done"), left.where("not done")
        if arrived.isEmpty():
            return done.select("id", F.col("at").alias("root"), "depth")
        done = done.union(arrived)


def reply_conversations(labelled: DataFrame) -> DataFrame:
    """One row for each root of replies: how many, by how many authors, how deep, and offers among them.

    ``labelled`` are raw or prepared posts with ``label``; of repeated deliveries the latest counts.
    ``root_captured`` is false and ``root_label`` null if the root is not among the posts.
    """
    steps = Steps(labelled.sparkSession)
    posts = steps.written(latest_delivery(labelled.select(
        "id", "received_at", F.col("in_reply_to_status_id").alias("parent"), F.col("user.id").alias("author"), "label")))
    roots = reply_roots(posts.where("parent is not null").select("id", "parent"), steps)
    talks = posts.join(roots, "id").groupBy("root").agg(
        F.count(F.lit(1)).alias("replies"), F.countDistinct("author").alias("authors"),
        F.max("depth").cast("int").alias("depth"), F.count_if(F.col("label") == 1).alias("offers"))
    captured = posts.select(F.col("id").alias("root"), F.col("label").alias("root_label"), F.lit(True).alias("found"))
    return steps.result(talks.join(captured, "root", "left").select(
        F.col("root").alias("root_id"), F.coalesce("found", F.lit(False)).alias("root_captured"), "root_label",
        "replies", "authors", "depth", "offers"))


# DuckDB reference SQL: from the roots down, so that loops are never entered.
REPLY_CONVERSATIONS_SQL = with_labelled_sql("""
, latest AS (
  SELECT id, in_reply_to_status_id AS parent, "user".id AS author, label FROM labelled
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
replies AS (SELECT * FROM latest WHERE parent IS NOT NULL),
walk AS (
  SELECT *, parent AS root, 1 AS depth FROM replies WHERE parent NOT IN (SELECT id FROM replies)
  UNION ALL
  SELECT r.*, w.root, w.depth + 1 FROM replies r JOIN walk w ON r.parent = w.id)
SELECT root AS root_id, any_value(l.id) IS NOT NULL AS root_captured, any_value(l.label) AS root_label, count(*) AS replies,
  count(DISTINCT w.author) AS authors, max(depth) AS depth, count(*) FILTER (WHERE w.label = 1) AS offers
FROM walk w LEFT JOIN latest l ON l.id = root GROUP BY root""").replace("WITH", "WITH RECURSIVE", 1)

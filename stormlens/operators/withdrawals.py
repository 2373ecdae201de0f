"""Removal of posts that their authors deleted, and of all reposts of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.sources.raw_lines import with_line_status

_NOTICE = "delete struct<status: struct<id: bigint>>"


def deletion_notices(lines: DataFrame) -> DataFrame:
    """``deleted_id`` and the number of ``notices`` for every id that a valid line deletes."""
    ok = with_line_status(lines).where("status = 'ok'")
    named = ok.select(F.from_json("line", _NOTICE)["delete"]["status"]["id"].alias("deleted_id"))
    return named.where("deleted_id is not null").groupBy("deleted_id").agg(F.count(F.lit(1)).alias("notices"))


def without_deleted(posts: DataFrame, deleted: DataFrame) -> DataFrame:
    """Posts of which neither the id nor that of the reposted original is in ``deleted_id``."""
    ids = deleted.select("deleted_id").distinct()
    return (posts.join(ids, F.col("id") == F.col("deleted_id"), "left_anti")
            .join(ids, F.col("retweeted_status.id") == F.col("deleted_id"), "left_anti"))


def withdrawals(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """What each deletion takes away: ``posts_removed`` with that id, and ``reposts_removed`` of it.

    Posts are counted by id before they meet the notices, so an original with very many
    reposts is one row.
    """
    original = F.col("retweeted_status.id")
    own = posts.groupBy(F.col("id").alias("deleted_id")).agg(F.count(F.lit(1)).alias("posts_removed"))
    reposts = (posts.where(original.isNotNull() & ~original.eqNullSafe(F.col("id")))
               .groupBy(original.alias("deleted_id")).agg(F.count(F.lit(1)).alias("reposts_removed")))
    return (notices.join(own, "deleted_id", "left").join(reposts, "deleted_id", "left")
            .fillna(0, ["posts_removed", "reposts_removed"]))



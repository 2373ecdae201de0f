"""Raw deliveries: cleaned posts from raw lines, per-file quality reports and previews.

All of it is line-parallel: parsing and cleaning are projections, and the per-file
reports are grouped aggregates with map-side combining (a file with a third of all
lines is still summarised by many tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.functions.timestamps import parse_created_at
from stormlens.operators.clean import clean_posts
from stormlens.sources.raw_lines import ok_posts, with_line_status


def clean_raw_posts(lines: DataFrame) -> DataFrame:
    """Cleaned posts of the ok lines (blank and corrupt lines dropped), with
    ``source_file`` and ``line_no`` first.  Notices such as delete messages are kept
    with null fields."""
    return clean_posts(ok_posts(lines))


def validate_post_batch(lines: DataFrame) -> DataFrame:
    """Per source file: line counts by status and common defects."""
    s = with_line_status(lines)
    ok = F.col("status") == "ok"
    pid = F.col("post.id")
    with_id = ok & pid.isNotNull()
    bad_ts = with_id & parse_created_at(F.col("post.created_at")).isNull()
    agg = (s.groupBy("source_file")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count_if(ok).alias("ok"),
                F.count_if(F.col("status") == "blank").alias("blank"),
                F.count_if(F.col("status") == "corrupt").alias("corrupt"),
                F.count_if(ok & pid.isNull()).alias("no_id"),
                F.count_if(bad_ts).alias("bad_created_at"),
                F.countDistinct(F.when(with_id, pid)).alias("distinct_ids"),
                F.count_if(with_id).alias("_with_id")))
    return (agg.withColumn("dup_ids", F.col("_with_id") - F.col("distinct_ids"))
            .select("source_file", "lines", "ok", "blank", "corrupt", "no_id", "bad_created_at",
                    "distinct_ids", "dup_ids"))


RECORD_JSON_OPTIONS = {"ignoreNullFields": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                       "timeZone": "UTC"}


def preview_per_source(cleaned: DataFrame) -> DataFrame:
    """One sample cleaned post per file: the lowest non-null id (then lowest line), or
    the lowest line when no row has an id.  A ``min`` over a struct picks it, which
    combines map-side."""
    body = [c for c in cleaned.columns if c not in ("source_file", "line_no", "undeclared")]
    record = F.to_json(F.struct(*[F.col(c) for c in body]), RECORD_JSON_OPTIONS)
    pick = F.struct(F.col("id").isNull().alias("no_id"), F.col("id").alias("id"),
                    F.col("line_no").alias("line_no"), record.alias("record"))
    return (cleaned.groupBy("source_file").agg(F.min(pick).alias("p"))
            .select("source_file", "p.line_no", "p.id", "p.record"))

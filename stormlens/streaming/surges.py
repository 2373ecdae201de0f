"""Alerts for surges of requests, kept up to date while posts stream in.

Only a post's first delivery counts, so each micro-batch writes for its posts when that was and
what it said, if no earlier batch knew an earlier one.  A post adds one to its place and hour, and
an even earlier delivery that comes later takes that back.  The alerts follow from these changes
of all batches, so late posts raise and withdraw alerts, and a batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormlens.operators.labels import with_labels
from stormlens.operators.prepare import prepare_posts
from stormlens.operators.surges import is_request, request_surges
from stormlens.sources.sinks import current_version, replace_table
from stormlens.streaming.sinks import read_appended, read_batches, write_batch

_CHANGE = "place string, hour long, requests long"
_DELIVERY = "struct<arrived: long, place: string, hour: long>"
_FIRST = f"id long, first {_DELIVERY}, known {_DELIVERY}, batch_id int"


def start_request_surges(posts: DataFrame, out_path: str, checkpoint: str, min_requests: int = 3, factor: float = 3,
                         available_now: bool = True) -> StreamingQuery:
    """Keeps the table of alerts under ``out_path`` up to date with a stream of raw posts."""
    counted = is_request()
    rows = with_labels(prepare_posts(posts)).select(
        "id", F.unix_micros("received_at").alias("arrived"), F.when(counted, F.col("place_norm")).otherwise("").alias("place"),
        F.when(counted, F.unix_seconds("hour_ts")).otherwise(0).alias("hour"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        written = lambda: read_batches(spark, f"{out_path}/first", _FIRST)
        first = batch.groupBy("id").agg(F.min(F.struct("arrived", "place", "hour")).alias("first"))
        # A batch that runs again must not see what it wrote before.
        before = written().where(F.col("batch_id") < batch_id).select(F.col("id").alias("known_id"), F.col("first").alias("known"))
        known = (first.select("id").join(before, F.col("id").eqNullSafe(F.col("known_id"))).groupBy("known_id").agg(F.min("known").alias("known")))
        write_batch(first.join(known, F.col("id").eqNullSafe(F.col("known_id")), "left")
                    .where("known is null or first.arrived < known.arrived").select("id", "first", "known"), f"{out_path}/first", batch_id)
        one = lambda delivery, n: F.struct(F.col(f"{delivery}.place").alias("place"), F.col(f"{delivery}.hour").alias("hour"), F.lit(n).alias("requests"))
        changes = written().where(F.col("batch_id") == batch_id).select(F.inline(F.array(one("first", 1), one("known", -1)))).where("place <> ''")
        write_batch(changes.groupBy("place", "hour").agg(F.sum("requests").alias("requests")), f"{out_path}/counts", batch_id)
        counts = (read_appended(spark, f"{out_path}/counts", _CHANGE).groupBy("place", "hour")
                  .agg(F.sum("requests").alias("requests")).where("requests > 0")
                  .select("place", F.timestamp_seconds("hour").alias("hour_ts"), "requests"))
        replace_table(request_surges(counts, min_requests, factor), f"{out_path}/alerts", None)

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_request_surges(spark: SparkSession, out_path: str) -> DataFrame:
    """The alerts that hold now."""
    schema = "place string, hour_ts timestamp, requests long, previous_24h long"
    current = current_version(spark, f"{out_path}/alerts")
    return spark.read.schema(schema).parquet(current) if current else spark.createDataFrame([], schema)

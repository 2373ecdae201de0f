"""How long requests for help wait for an offer of aid in the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormlens.operators.deliveries import latest_delivery
from stormlens.operators.labels import with_labelled_sql

CHUNK_SECONDS = 3600         # posts of a place that are put in order together
_REQUEST, _OFFER = 0, 1


def first_offers(labelled: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Each request with the earliest later offer in its place, and the wait in seconds.

    ``labelled`` has ``id``, ``received_at``, ``place_norm``, ``ts`` and ``label`` (0 request, 1
    offer).  Of repeated deliveries the latest counts; posts without a place or time don't.

    Requests and offers of a place are sorted together from late to early, so the first offer
    after each request is the least of those passed.  A busy place is cut into chunks of time;
    a request without an offer in the rest of its chunk takes the first of the next chunk that
    has one.
    """
    latest = latest_delivery(labelled.select("id", "received_at", "place_norm", "ts", "label"))
    posts = latest.where("place_norm <> '' and ts is not null and label in (0, 1)").select(
        F.col("place_norm").alias("place"), "id", "ts", "label", F.unix_micros("ts").alias("at"))
    posts = posts.withColumn("chunk", F.floor(F.col("at") / (chunk_seconds * 1_000_000)))
    offer = F.when(F.col("label") == _OFFER, F.struct("ts", "id"))
    later = Window.partitionBy("place", "chunk").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    chunks = posts.groupBy("place", "chunk").agg(F.min(offer).alias("offer"))
    next_chunks = Window.partitionBy("place").orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("place", "chunk", F.min("offer").over(next_chunks).alias("next_offer"))
    requests = (posts.withColumn("own", F.min(offer).over(later)).where(F.col("label") == _REQUEST)
                .join(chunks, ["place", "chunk"]).withColumn("offer", F.coalesce("own", "next_offer")))
    wait = F.floor((F.unix_micros("offer.ts") - F.col("at")) / 1_000_000).cast("long")
    return requests.select("place", F.col("id").alias("request_id"), F.col("ts").alias("requested_at"),
                           F.col("offer.id").alias("offer_id"), F.col("offer.ts").alias("offered_at"),
                           wait.alias("wait_seconds"))


def request_response_time(requests: DataFrame) -> DataFrame:
    """Per place the number of requests, those without a later offer, and median and longest wait."""
    return requests.groupBy("place").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("offered_at").isNull()).alias("unanswered"),
        F.expr("percentile(wait_seconds, 0.5)").alias("median_wait_seconds"), F.max("wait_seconds").alias("max_wait_seconds"))


# DuckDB reference SQL.
REQUEST_RESPONSE_TIME_SQL = with_labelled_sql("""
, latest AS (
  SELECT * FROM labelled QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1),
waits AS (
  SELECT r.place_norm AS place, (SELECT min(o.ts) FROM latest o
    WHERE o.label = 1 AND o.place_norm = r.place_norm AND o.ts > r.ts) - r.ts AS wait
  FROM latest r WHERE r.label = 0 AND r.place_norm <> '' AND r.ts IS NOT NULL)
SELECT place, count(*) AS requests, count(*) - count(wait) AS unanswered,
       median(epoch(wait)) AS median_wait_seconds, max(epoch(wait))::BIGINT AS max_wait_seconds
FROM waits GROUP BY place""")

"""Keyword labels and the jobs built on them: class weights, the train/test split,
review samples, and per-place and per-hour views of needs and offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormlens.config import NUM_CLASSES
from stormlens.functions.labels import class_name, class_name_sql, keyword_label, keyword_label_sql
from stormlens.operators.deliveries import latest_delivery
from stormlens.operators.prepare import with_prepared_sql


def with_labels(prepared: DataFrame) -> DataFrame:
    return prepared.withColumn("label", keyword_label("text_full", "hashtags_arr"))


def keyword_labels(prepared: DataFrame) -> DataFrame:
    return (with_labels(prepared)
            .select("id", "received_at", "label", class_name("label").alias("class_name")))


def class_weights(labelled: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """``sqrt((N / num_classes) / n_label)`` per present label; N from the same counts."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return (counts.withColumn("weight", F.sqrt((total.cast("double") / num_classes) / F.col("n")))
            .select(F.col("label").cast("int"), class_name("label").alias("class_name"), "n", "weight")
            .orderBy("label"))


def split_bucket(id_col="id", seed: int = 42):
    """0-99 from the first 8 hex digits of md5('<seed>:<id>'): stable under any
    partitioning, and the same for every delivery of an id."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string"))), 1, 8), 16, 10)
    return F.pmod(h.cast("decimal(20,0)"), F.lit(100)).cast("int")


def split_col(id_col="id", seed: int = 42, train_pct: int = 80):
    return F.when(split_bucket(id_col, seed) < train_pct, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(posts: DataFrame, seed: int = 42) -> DataFrame:
    return posts.select("id", "received_at", split_col("id", seed).alias("split"))


def latest_keys(df: DataFrame) -> DataFrame:
    """(id, received_at) of each id's latest delivery: two longs per row are shuffled,
    combined map-side."""
    return df.groupBy("id").agg(F.max("received_at").alias("received_at"))


def stratified_label_sample(labelled: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each distinct post (its latest delivery) kept independently with probability
    ``fraction``, decided by a seeded hash of its id: reproducible for a seed, the
    same under any partitioning, and no per-class quota.  The decision depends only on
    the id, so rows are filtered before the latest delivery is chosen."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    kept = labelled.where(u < F.lit(fraction)).select("id", "received_at", "label", "text_full")
    return latest_delivery(kept).select("id", F.col("label").cast("int"), "text_full")


def label_counts_by_place(labelled: DataFrame) -> DataFrame:
    p = labelled.where(F.col("place_norm") != "")
    agg = (p.groupBy(F.col("place_norm").alias("place"))
           .agg(F.count(F.lit(1)).alias("posts"),
                *[F.count_if(F.col("label") == i).alias(n)
                  for i, n in enumerate(("requests", "offers", "damage", "other"))]))
    ratio = F.when(F.col("offers") != 0, F.col("requests") / F.col("offers"))
    return agg.withColumn("request_offer_ratio", ratio).orderBy(F.col("posts").desc(), "place")


def help_request_feed(labelled: DataFrame, k: int = 5) -> DataFrame:
    """Per place, the ``k`` most engaged distinct requests for help (original posts).

    One row per id (latest delivery), then a windowed top-k per place; Spark keeps only
    ``k`` rows per place in each task before the shuffle, so a busy place is cheap.
    """
    cols = labelled.select("id", "received_at", "label", "is_rt", "place_norm", "text_full", "ts", "engagement",
                           F.col("user.screen_name").alias("user_handle"))
    # Only candidate rows are shuffled whole; the latest delivery of every id is found
    # on (id, received_at) alone and joined back.
    cand = cols.where((F.col("label") == 0) & (F.col("is_rt") == F.lit(False)) & (F.col("place_norm") != ""))
    req = latest_delivery(cand.join(latest_keys(labelled), ["id", "received_at"], "left_semi"))
    w = Window.partitionBy("place_norm").orderBy(
        F.col("engagement").desc_nulls_last(), F.col("ts").desc_nulls_last(), F.col("id").asc())
    return (req.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("place_norm").alias("place"), F.col("rank").cast("int"), "id", "text_full",
                    "ts", "engagement", "user_handle"))


def requests_by_place_and_hour(labelled: DataFrame) -> DataFrame:
    """Requests and offers per (place, hour), with offers in the trailing six hours.

    The trailing sum is a range window over the per-place hourly aggregate (one row
    per hour with activity), ordered by epoch seconds.
    """
    latest = latest_delivery(labelled.select("id", "received_at", "label", "place_norm", "hour_ts"))
    p = latest.where((F.col("place_norm") != "") & F.col("hour_ts").isNotNull() & F.col("label").isin(0, 1))
    agg = (p.groupBy(F.col("place_norm").alias("place"), "hour_ts")
           .agg(F.count_if(F.col("label") == 0).alias("requests"),
                F.count_if(F.col("label") == 1).alias("offers")))
    w = (Window.partitionBy("place").orderBy(F.unix_seconds("hour_ts"))
         .rangeBetween(-5 * 3600, 0))
    return agg.withColumn("offers_6h", F.sum("offers").over(w).cast("long"))


def verified_request_share(labelled: DataFrame) -> DataFrame:
    """Per place and UTC day: requests for help and the share of them posted by
    verified accounts, to weigh reports by the reliability of their source.  Every row
    counts (repeats included); places that normalise to '' and posts without a usable
    time are left out."""
    from stormlens.functions.timestamps import utc_date

    req = labelled.where((F.col("label") == 0) & (F.col("place_norm") != "") & F.col("ts").isNotNull())
    return (req.groupBy(F.col("place_norm").alias("place"), utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("verified")).alias("verified_requests"))
            .withColumn("verified_share", F.col("verified_requests") / F.col("requests")))


def with_labelled_sql(body: str) -> str:
    """A DuckDB query over ``labelled`` (prepared posts plus ``label``)."""
    return with_prepared_sql(f", labelled AS (SELECT *, {keyword_label_sql()} AS label FROM prepared)\n{body}")


KEYWORD_LABELS_SQL = with_labelled_sql(f"SELECT id, received_at, label, {class_name_sql()} AS class_name FROM labelled")

CLASS_WEIGHTS_SQL = with_labelled_sql(f"""
SELECT label, {class_name_sql()} AS class_name, n, sqrt((sum(n) OVER () / 4.0) / n) AS weight
FROM (SELECT label, count(*) AS n FROM labelled GROUP BY label) ORDER BY label""")

TRAIN_TEST_SPLIT_SQL = """
SELECT id, received_at,
  CASE WHEN ('0x' || substr(md5('42:' || id::VARCHAR), 1, 8))::UBIGINT % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM (SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM posts)"""

LABEL_COUNTS_BY_PLACE_SQL = with_labelled_sql("""
SELECT place_norm AS place, count(*) AS posts,
  count(*) FILTER (WHERE label = 0) AS requests, count(*) FILTER (WHERE label = 1) AS offers,
  count(*) FILTER (WHERE label = 2) AS damage, count(*) FILTER (WHERE label = 3) AS other,
  CASE WHEN count(*) FILTER (WHERE label = 1) <> 0
       THEN count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1) END AS request_offer_ratio
FROM labelled WHERE place_norm <> '' GROUP BY place_norm""")

_LATEST_LABELLED = """
, latest AS (
  SELECT * FROM labelled
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)"""

HELP_REQUEST_FEED_SQL = with_labelled_sql(_LATEST_LABELLED + """
SELECT place_norm AS place, rank::INTEGER AS rank, id, text_full, ts, engagement, user_handle FROM (
  SELECT *, "user".screen_name AS user_handle, row_number() OVER (PARTITION BY place_norm
    ORDER BY engagement DESC NULLS LAST, ts DESC NULLS LAST, id) AS rank
  FROM latest WHERE label = 0 AND is_rt = false AND place_norm <> '')
WHERE rank <= 5""")

REQUESTS_BY_PLACE_AND_HOUR_SQL = with_labelled_sql(_LATEST_LABELLED + """
, agg AS (
  SELECT place_norm AS place, hour_ts, count(*) FILTER (WHERE label = 0) AS requests,
         count(*) FILTER (WHERE label = 1) AS offers
  FROM latest WHERE place_norm <> '' AND hour_ts IS NOT NULL AND label IN (0, 1)
  GROUP BY place_norm, hour_ts)
SELECT place, hour_ts, requests, offers,
  sum(offers) OVER (PARTITION BY place ORDER BY hour_ts
                    RANGE BETWEEN INTERVAL 5 HOURS PRECEDING AND CURRENT ROW)::BIGINT AS offers_6h
FROM agg""")

VERIFIED_REQUEST_SHARE_SQL = with_labelled_sql("""
SELECT place_norm AS place, ts::DATE AS day, count(*) AS requests, count(*) FILTER (WHERE verified) AS verified_requests,
  count(*) FILTER (WHERE verified) / count(*) AS verified_share
FROM labelled WHERE label = 0 AND place_norm <> '' AND ts IS NOT NULL GROUP BY 1, 2""")

"""Streaming jobs over a data folder: each starts its stream on the folder's table,
runs it until the available input is processed, and returns the resulting table.
State and checkpoints live under ``<work>/streams/<data set>/<job>``, so running a
job again resumes from its checkpoint instead of re-reading processed input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormlens.plans.training import saved_classifier
from stormlens.session import dataset_tag, work_path
from stormlens.streaming import aggregates, ingest, scoring, surges
from stormlens.streaming.sources import table_stream


def _dirs(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    base = work_path(spark, "streams", dataset_tag(data_dir), job)
    return f"{base}/out", f"{base}/checkpoint"


def run_streaming_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines ingested as a stream into the prepared table (and the quarantine), exactly once."""
    out, ck = _dirs(spark, data_dir, "ingest")
    q = ingest.start_ingest(table_stream(spark, data_dir, "post_lines.parquet"), out, ck)
    q.awaitTermination()
    return ingest.read_ingested(spark, out)


def run_streaming_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and reposts per event-time hour, maintained as posts stream in, late ones included."""
    out, ck = _dirs(spark, data_dir, "hourly_volume")
    q = aggregates.start_hourly_volume(table_stream(spark, data_dir, "posts.parquet"), out, ck)
    q.awaitTermination()
    return aggregates.read_hourly_volume(spark, out)


def run_streaming_trending_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` hashtags of sliding three-hour event-time windows, maintained as posts stream in."""
    out, ck = _dirs(spark, data_dir, "trending_hashtags")
    q = aggregates.start_trending_hashtags(table_stream(spark, data_dir, "posts.parquet"), out, ck)
    q.awaitTermination()
    return aggregates.read_trending_hashtags(spark, out, k)


def run_streaming_request_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places that suddenly ask for far more help than in the day before, kept up to date as posts stream in."""
    out, ck = _dirs(spark, data_dir, "request_surges")
    surges.start_request_surges(table_stream(spark, data_dir, "posts.parquet"), out, ck).awaitTermination()
    return surges.read_request_surges(spark, out)


def run_streaming_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing posts scored as a stream with the saved classifier, exactly once."""
    model = saved_classifier(spark, data_dir)
    out, ck = _dirs(spark, data_dir, "scoring")
    q = scoring.start_scoring(table_stream(spark, data_dir, "post_lines.parquet"), model, out, ck)
    q.awaitTermination()
    return scoring.read_scored(spark, out)

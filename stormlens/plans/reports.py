"""Report jobs over the prepared posts of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormlens.operators import reports as R
from stormlens.plans.inputs import prepared


def run_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of prepared posts, repeats included: the denominator of the other reports."""
    return R.total_rows(prepared(spark, data_dir))


def run_top_viral_posts(spark: SparkSession, data_dir: str, limit: int = 1) -> DataFrame:
    """The most engaged stories, an original and its reposts counted as one root."""
    return R.top_viral_posts(prepared(spark, data_dir), limit)


def run_posts_per_hour(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Posts per UTC hour of day (null hour as its own group): the daily rhythm."""
    return R.posts_per_hour(prepared(spark, data_dir), limit)


def run_top_hashtags(spark: SparkSession, data_dir: str, min_len: int = 1, limit: int = 100) -> DataFrame:
    """Most used hashtags, every use counted, case folded."""
    return R.top_hashtags(prepared(spark, data_dir), min_len, limit)


def run_top_places(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Places with the most posts, by canonical place name."""
    return R.top_places(prepared(spark, data_dir), limit)


def run_sensitive_stats(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Posts flagged possibly sensitive versus not (null counts as not)."""
    return R.sensitive_stats(prepared(spark, data_dir), limit)


def run_efficient_hashtags(spark: SparkSession, data_dir: str, min_uses: int = 100,
                           limit: int = 10) -> DataFrame:
    """Frequently used hashtags ranked by the mean engagement of the posts using them."""
    return R.efficient_hashtags(prepared(spark, data_dir), min_uses, limit)


def run_geo_temporal_hotspots(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Place x hour-of-day combinations with the most posts."""
    return R.geo_temporal_hotspots(prepared(spark, data_dir), limit)


def run_early_vs_late(spark: SparkSession, data_dir: str, hours: int = 2) -> DataFrame:
    """Volume and engagement in the first observed hour buckets versus everything after."""
    return R.early_vs_late(prepared(spark, data_dir), hours)


def run_mentions_impact(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Volume and mean engagement by verified author and by whether the post mentions someone."""
    return R.mentions_impact(prepared(spark, data_dir), limit)


def run_top_hours_by_engagement(spark: SparkSession, data_dir: str, min_volume: int = 20,
                                limit: int = 100) -> DataFrame:
    """Hours of day with enough posts, ranked by mean engagement."""
    return R.top_hours_by_engagement(prepared(spark, data_dir), min_volume, limit)


def run_device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting apps ranked by number of posts, with their share of all rows."""
    return R.device_usage(prepared(spark, data_dir))


def run_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, reposts and mean engagement per language code."""
    return R.language_mix(prepared(spark, data_dir))


REPORT_JOBS = {
    "total_rows": run_total_rows,
    "top_viral_posts": run_top_viral_posts,
    "posts_per_hour": run_posts_per_hour,
    "top_hashtags": run_top_hashtags,
    "top_places": run_top_places,
    "sensitive_stats": run_sensitive_stats,
    "efficient_hashtags": run_efficient_hashtags,
    "geo_temporal_hotspots": run_geo_temporal_hotspots,
    "early_vs_late": run_early_vs_late,
    "mentions_impact": run_mentions_impact,
    "top_hours_by_engagement": run_top_hours_by_engagement,
    "device_usage": run_device_usage,
    "language_mix": run_language_mix,
}


def run_report_json_records(spark: SparkSession, data_dir: str, report: str = "top_hashtags",
                            n: int = 100, **params) -> DataFrame:
    """One report's rows as JSON objects in report order, at most ``n`` (below 1 counts
    as 1), as a reporting service returns them."""
    from stormlens.sources.sinks import to_json_records

    if report not in REPORT_JOBS:
        raise ValueError(f"unknown report {report!r}; choose one of {sorted(REPORT_JOBS)}")
    df = REPORT_JOBS[report](spark, data_dir, **params)
    return to_json_records(df, R.REPORT_ORDERS[report](), n)

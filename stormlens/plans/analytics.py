"""Jobs over the posts table: preparation views, hashtags, time lines, authors,
labels, features, metrics and approximate reports.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlens.functions.places import normalize_place
from stormlens.operators import (
    approx,
    clusters,
    deliveries,
    features,
    hashtags,
    labels,
    metrics,
    network,
    responses,
    similarity,
    timeline,
    users,
)
from stormlens.operators.alias_coverage import MAX_SHARE, place_alias_coverage
from stormlens.operators.prepare import engagement_scores, post_timestamps
from stormlens.plans.inputs import posts, prepared
from stormlens.session import dataset_tag, work_path
from stormlens.sources.sinks import replace_table
from stormlens.sources.tables import first_files, read_table


# Preparation views -------------------------------------------------------------------

def run_normalize_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical name of every distinct resolved place (null included) and its posts.

    The rewrite chain runs once per distinct place, after the aggregation."""
    p = prepared(spark, data_dir)
    return (p.groupBy("place").agg(F.count(F.lit(1)).alias("posts"))
            .select("place", normalize_place("place").alias("place_norm"), "posts"))


def run_post_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's UTC creation time, hour bucket and delivery lag in seconds."""
    return post_timestamps(posts(spark, data_dir))


def run_late_arrivals(spark: SparkSession, data_dir: str, threshold_hours: float = 3) -> DataFrame:
    """Per hour bucket, how many posts arrived late and the largest lag: sizes streaming lateness allowances."""
    return timeline.late_arrivals(post_timestamps(posts(spark, data_dir)), threshold_hours)


def run_engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: repost flag, story root and engagement, the inputs of the engagement reports."""
    return engagement_scores(posts(spark, data_dir))


def run_load_posts_first_files(spark: SparkSession, data_dir: str, files_limit: int | None = 15) -> DataFrame:
    """Posts of the first ``files_limit`` source files in byte order."""
    return first_files(posts(spark, data_dir), files_limit).select("source_file", "id", "received_at")


# Deliveries --------------------------------------------------------------------------

def run_dedup_exact_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct delivery (id, arrival time) with the number of identical copies."""
    return deliveries.dedup_exact_posts(posts(spark, data_dir))


def run_engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For posts delivered more than once, engagement at the first and last delivery and the gain."""
    return users.engagement_growth(prepared(spark, data_dir))


# Hashtags ----------------------------------------------------------------------------

def run_post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag use with the post's hour, place and engagement: the base of hashtag reports."""
    return hashtags.post_hashtags(prepared(spark, data_dir))


def run_hashtag_hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses and distinct posts per (hour, hashtag): the time series behind trending tags."""
    return hashtags.hashtag_hourly_trends(hashtags.post_hashtags(prepared(spark, data_dir)))


def run_emerging_hashtags(spark: SparkSession, data_dir: str, as_of=None, min_uses: int = 20,
                          k: int = 50) -> DataFrame:
    """Hashtags growing fastest in the latest 24 hours compared with the 24 before."""
    return hashtags.emerging_hashtags(hashtags.post_hashtags(prepared(spark, data_dir)), as_of, min_uses, k)


def run_hashtag_cooccurrence(spark: SparkSession, data_dir: str, min_posts: int = 10) -> DataFrame:
    """Pairs of hashtags used together in at least ``min_posts`` posts."""
    return hashtags.hashtag_cooccurrence(prepared(spark, data_dir), min_posts)


def run_top_hashtags_per_place(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most used hashtags of each place."""
    return hashtags.top_hashtags_per_place(hashtags.post_hashtags(prepared(spark, data_dir)), k)


def run_approx_heavy_hashtags(spark: SparkSession, data_dir: str, phi: float = 0.002) -> DataFrame:
    """Hashtags holding at least ``phi`` of all uses, from bounded-memory summaries."""
    return approx.approx_heavy_hashtags(hashtags.post_hashtags(prepared(spark, data_dir)), phi)


# Time lines --------------------------------------------------------------------------

def run_hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-by-hour volume, originals, reposts, distinct authors and engagement."""
    return timeline.hourly_timeline(prepared(spark, data_dir))


def run_rolling_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hour over the whole span (empty hours as 0) with a trailing 24-hour total."""
    return timeline.rolling_hourly_volume(prepared(spark, data_dir))


def run_place_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and engagement by place and hour of day, with place subtotals and a grand total."""
    return timeline.place_hour_rollup(prepared(spark, data_dir))


def run_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard row per UTC day: volume, authors, reposts, needs, offers, damage, engagement."""
    return timeline.daily_summary(labels.with_labels(prepared(spark, data_dir)))


def run_label_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts and shares of each keyword class."""
    return timeline.label_hourly_trend(labels.with_labels(prepared(spark, data_dir)))


def run_approx_distinct_authors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per hour (HyperLogLog++, within a few percent)."""
    return approx.approx_distinct_authors_per_hour(prepared(spark, data_dir))


def run_approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile engagement per place."""
    return approx.approx_engagement_quantiles(prepared(spark, data_dir))


# Authors -----------------------------------------------------------------------------

def run_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, reposts, distinct posts and places, active period and engagement."""
    return users.user_activity(prepared(spark, data_dir))


def run_top_mentioned_accounts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Accounts mentioned most often, by how many authors, and in how many requests for help."""
    return users.top_mentioned_accounts(labels.with_labels(prepared(spark, data_dir)), k)


def run_retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, reach and time span of each repost cascade, and whether its original was captured."""
    return users.retweet_cascades(prepared(spark, data_dir))


def run_repost_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each original spreads: first, median and last repost delay."""
    return users.repost_latency(prepared(spark, data_dir))


def run_user_posting_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Bursts of activity per author, split after more than ``gap_minutes`` of silence."""
    return users.user_posting_sessions(prepared(spark, data_dir), gap_minutes)


# Labels ------------------------------------------------------------------------------

def run_keyword_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword class of every post: request for help, offer of aid, damage report or other."""
    return labels.keyword_labels(prepared(spark, data_dir))


def run_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class sample weights that balance the keyword classes for training."""
    return labels.class_weights(labels.with_labels(prepared(spark, data_dir)))


def run_train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Deterministic 80/20 train/test assignment of every post, stable under partitioning."""
    return labels.train_test_split(posts(spark, data_dir), seed)


def run_stratified_label_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                seed: int = 7) -> DataFrame:
    """Reproducible random sample of distinct posts with their labels, for reviewing the rules."""
    return labels.stratified_label_sample(labels.with_labels(prepared(spark, data_dir)), fraction, seed)


def run_label_counts_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, offers, damage reports and other posts per place, with the request/offer ratio."""
    return labels.label_counts_by_place(labels.with_labels(prepared(spark, data_dir)))


def run_verified_request_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for help per place and day and the share posted by verified accounts."""
    return labels.verified_request_share(labels.with_labels(prepared(spark, data_dir)))


def run_help_request_feed(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per place, the ``k`` most engaged distinct requests for help: a feed for responders."""
    return labels.help_request_feed(labels.with_labels(prepared(spark, data_dir)), k)


def run_requests_by_place_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and offers per place and hour, with offers in the trailing six hours."""
    return labels.requests_by_place_and_hour(labels.with_labels(prepared(spark, data_dir)))


# Features ----------------------------------------------------------------------------

def _train_tokens(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    tok = features.with_tokens(prepared(spark, data_dir))
    return tok.where(labels.split_col("id", seed) == "train")


def run_post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model tokens of every post: text words plus hashtags, then without stop words."""
    return features.post_tokens(prepared(spark, data_dir))


def run_term_vocabulary(spark: SparkSession, data_dir: str, min_df: int = 10,
                        vocab_size: int = 5000) -> DataFrame:
    """The text-feature vocabulary chosen on training rows by document frequency and count."""
    return features.term_vocabulary(_train_tokens(spark, data_dir), min_df, vocab_size)


def _idf(spark: SparkSession, data_dir: str, min_df: int = 10, vocab_size: int = 5000) -> DataFrame:
    train = _train_tokens(spark, data_dir)
    vocab = features.term_vocabulary(train, min_df, vocab_size)
    return features.idf_table(vocab, train.agg(F.count(F.lit(1))).scalar())


def run_tf_idf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary term presence times IDF for every post, one row per (post, term)."""
    tok = features.with_tokens(prepared(spark, data_dir))
    return features.tf_idf_vectors(tok, _idf(spark, data_dir))


def run_assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero entries of every post's full feature vector (text features, then four numbers)."""
    p = prepared(spark, data_dir)
    idf = _idf(spark, data_dir)
    tfidf = features.tf_idf_vectors(features.with_tokens(p), idf)
    return features.assemble_features(p, tfidf, idf.agg(F.count(F.lit(1))).scalar())


def run_distinctive_terms_per_place(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Terms that characterise each place, by place-level TF-IDF."""
    return similarity.distinctive_terms_per_place(features.with_tokens(prepared(spark, data_dir)), k)


def run_near_duplicate_posts(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct post texts with token-set Jaccard similarity at or above ``threshold``."""
    return similarity.near_duplicate_posts(prepared(spark, data_dir), threshold)


# Stored predictions ------------------------------------------------------------------

def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 4x4 confusion matrix of stored held-out predictions, per training run."""
    return metrics.confusion_matrix(read_table(spark, data_dir, "scored_holdout"))


def run_per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest counts, precision, recall and F1 per class, per training run."""
    return metrics.per_class_metrics(read_table(spark, data_dir, "scored_holdout"))


def run_overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 of stored held-out predictions, per training run."""
    return metrics.overall_metrics(read_table(spark, data_dir, "scored_holdout"))


# Networks, clusters and response times -------------------------------------------------

def run_account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every account in the network of mentions, to weigh reports by their source."""
    return network.account_influence(posts(spark, data_dir))


def run_place_alias_coverage(spark: SparkSession, data_dir: str, max_share: float = MAX_SHARE) -> DataFrame:
    """Place spellings close to a known place that no rewrite rule covers, to grow the alias list."""
    return place_alias_coverage(prepared(spark, data_dir), read_table(spark, data_dir, "known_places"), max_share)


def run_duplicate_alert_clusters(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Every distinct text with its cluster of near copies; writes the size of each cluster."""
    found = clusters.duplicate_alert_clusters(prepared(spark, data_dir), threshold)
    replace_table(clusters.cluster_sizes(found), work_path(spark, "alert_clusters", dataset_tag(data_dir)), None)
    return found


def run_request_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long requests for help wait for an offer in the same place; writes each request with its first offer."""
    waits = responses.first_offers(labels.with_labels(prepared(spark, data_dir)))
    path = replace_table(waits, work_path(spark, "request_waits", dataset_tag(data_dir)), None)
    return responses.request_response_time(spark.read.schema(waits.schema).parquet(path))

"""Jobs that look into what posts say and how they hang together.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from stormlens.operators import places_in_text, research_release, rule_review, topics
from stormlens.operators.conversations import reply_conversations
from stormlens.operators.labels import with_labels
from stormlens.operators.similar_posts import similar_posts
from stormlens.plans.inputs import prepared
from stormlens.session import dataset_tag, work_path
from stormlens.sources.sinks import replace_table
from stormlens.sources.tables import read_table


def run_keyword_rule_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which labelling keywords decide labels and which match by accident, to improve the rules."""
    return rule_review.keyword_rule_review(prepared(spark, data_dir))


def run_reply_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations put together from single replies, to see which requests were answered with an offer."""
    return reply_conversations(with_labels(prepared(spark, data_dir)))


def run_locate_posts_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known places that posts name in their text; writes the number of posts per place and label."""
    located = places_in_text.locate_posts_by_text(
        with_labels(prepared(spark, data_dir)), read_table(spark, data_dir, "known_places"))
    path = replace_table(located, work_path(spark, "located_posts", dataset_tag(data_dir)), None)
    located = spark.read.schema(located.schema).parquet(path)
    replace_table(places_in_text.posts_per_known_place(located),
                  work_path(spark, "posts_per_known_place", dataset_tag(data_dir)), None)
    return located


def run_release_posts_for_research(spark: SparkSession, data_dir: str, secret: str | None = None,
                                   min_authors: int = 5) -> DataFrame:
    """Writes the posts without ids, handles, links and phone numbers, and returns the written release.

    Releases under one ``secret`` have equal keys for equal authors; without one, a new secret is
    drawn and forgotten, so that nobody can link this release to another.
    """
    release = research_release.release_posts_for_research(
        with_labels(prepared(spark, data_dir)), secret or secrets.token_hex(32), min_authors)
    path = replace_table(release, work_path(spark, "research_release", dataset_tag(data_dir)), None)
    return spark.read.schema(release.schema).parquet(path)


def run_request_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themes among the requests for help, with their leading terms and share of posts."""
    return topics.request_topics(with_labels(prepared(spark, data_dir)))


def run_similar_posts_for_requests(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each incoming request the posts most similar in wording, to find earlier reports of the same need."""
    return similar_posts(prepared(spark, data_dir), read_table(spark, data_dir, "score_requests"), k)

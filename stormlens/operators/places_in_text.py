"""Known places that posts name in their text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.functions.places import normalize_place
from stormlens.functions.text import word_tokens
from stormlens.operators.deliveries import latest_delivery


def _words(text):
    return word_tokens(F.translate(text, "'", ""), min_len=1)


def locate_posts_by_text(labelled: DataFrame, known_places: DataFrame) -> DataFrame:
    """``id``, ``known_name`` and ``label`` of every post and known place whose words its text holds in a row.

    Case, punctuation and apostrophes don't matter.  A name inside a longer known name does not
    count there.  Runs of words are joined to names of equal length by their text, so Spark
    broadcasts the names while they are few and shuffles beyond.  Of repeated deliveries the latest
    counts; null texts name nothing.
    """
    names = (known_places.select(normalize_place("name").alias("known_name")).where("known_name <> ''").distinct()
             .withColumn("words", _words("known_name")).where(F.size("words") > 0)
             .select("known_name", F.array_join("words", " ").alias("run"), F.size("words").alias("n")))
    lengths = F.coalesce(names.agg(F.array_sort(F.collect_set("n"))).scalar(), F.array().cast("array<int>"))
    posts = latest_delivery(labelled.select("id", "received_at", "text_full", "label")).where("text_full is not null")
    runs = (posts.select("id", "label", _words("text_full").alias("words"), F.explode(lengths).alias("n"))
            .where(F.size("words") >= F.col("n"))
            .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)))
            .select("id", "label", "n", "at", F.array_join(F.slice("words", F.col("at"), F.col("n")), " ").alias("run")))
    found = runs.join(names, ["run", "n"]).groupBy("id", "label").agg(
        F.collect_list(F.struct("at", "n", "known_name")).alias("found"))
    inside = lambda a, b: (b.n > a.n) & (b.at <= a.at) & (b.at + b.n >= a.at + a.n)
    alone = F.filter("found", lambda a: ~F.exists("found", lambda b: inside(a, b)))
    return found.select("id", F.explode(F.array_distinct(F.transform(alone, lambda a: a.known_name))).alias("known_name"), "label")


def posts_per_known_place(located: DataFrame) -> DataFrame:
    """Number of posts that name each place, by label."""
    return located.groupBy("known_name", "label").agg(F.count(F.lit(1)).alias("posts"))

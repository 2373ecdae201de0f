"""Themes among the requests for help."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.config import KEYWORD_RULES
from stormlens.operators.deliveries import latest_delivery
from stormlens.operators.features import term_vocabulary, with_tokens
from stormlens.operators.research_release import LINK
from stormlens.sources.steps import Steps


def request_topics(labelled: DataFrame, topics: int = 8, terms: int = 10, min_df: int = 5, vocab_size: int = 5000,
                   max_share: float = 0.3, seed: int = 11) -> DataFrame:
    """``topic``, its leading ``terms``, and number and share of the ``posts`` that are mostly about it.

    Topics come from latent Dirichlet allocation over the distinct texts of requests (label 0) that are
    no reposts.  Links, the keywords that make a post a request, and words in more than ``max_share`` of
    the texts say nothing about a theme and are left out.  A text without any other word has no
    topic, and its posts don't count.
    """
    steps = Steps(labelled.sparkSession)
    posts = latest_delivery(labelled.select("id", "received_at", "text_full", "hashtags_arr", "is_rt", "label"))
    text = F.lower(F.regexp_replace("text_full", LINK, " "))
    texts = (posts.where("label = 0 and not is_rt and text_full is not null").groupBy(text.alias("text_full"))
             .agg(F.count(F.lit(1)).alias("posts"), F.min("hashtags_arr").alias("hashtags_arr")))
    tokens = steps.written(with_tokens(texts).select("clean_tokens", "posts"))
    most = max_share * tokens.count()
    # At most vocab_size terms reach the driver, as the vectoriser needs them.
    keywords = {word for kind in ("text", "tags") for phrase in KEYWORD_RULES[0][kind] for word in phrase.split()}
    vocabulary = [r.term for r in term_vocabulary(tokens, min_df, vocab_size).orderBy("term_index").collect()
                  if r.doc_freq <= most and r.term not in keywords]
    schema = "topic int, terms array<string>, posts long, share double"
    if not vocabulary:
        return labelled.sparkSession.createDataFrame([], schema)
    counted = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="clean_tokens", outputCol="features", binary=True)
    rows = steps.written(counted.transform(tokens).where(F.size(F.array_intersect(
        "clean_tokens", F.array(*[F.lit(t) for t in vocabulary]))) > 0).select("features", "posts"))
    model = LDA(k=topics, maxIter=40, seed=seed, optimizer="online", subsamplingRate=0.2).fit(rows)
    shares = vector_to_array("topicDistribution")
    sizes = (model.transform(rows).select((F.array_position(shares, F.array_max(shares)) - 1).cast("int").alias("topic"), "posts")
             .groupBy("topic").agg(F.sum("posts").alias("posts")))
    names = labelled.sparkSession.createDataFrame(
        [(r.topic, [vocabulary[i] for i in r.termIndices]) for r in model.describeTopics(terms).collect()],
        "topic int, terms array<string>")
    total = rows.agg(F.sum("posts")).scalar()
    return steps.result(names.join(sizes, "topic", "left").select(
        "topic", "terms", F.coalesce("posts", F.lit(0)).alias("posts"), (F.coalesce("posts", F.lit(0)) / total).alias("share")))

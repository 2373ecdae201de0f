"""How far the inputs of scoring requests differ from those that the classifier learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.operators.features import NUMERIC_FEATURES, assemble_features, tf_idf_vectors, with_tokens


def sparse_moments(entries: DataFrame, rows: int) -> DataFrame:
    """``mean`` and sample ``deviation`` of each feature over all rows, from its non-zero values.

    The mean and variance of the non-zero values are combined with those of the zeros, which
    only need their number.
    """
    found = entries.groupBy("feature_index").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("m"), F.var_pop("value").alias("v"))
    squares = F.expr(f"v * n + m * m * n * ({rows} - n) / {max(rows, 1)}")
    return found.select("feature_index", (F.col("m") * F.col("n") / F.lit(rows)).alias("mean"),
                        F.when(F.lit(rows > 1), F.sqrt(squares / F.lit(max(rows - 1, 1)))).alias("deviation"))


def scoring_input_drift(train: DataFrame, requests: DataFrame, idf: DataFrame) -> DataFrame:
    """Mean of every feature over training posts and requests, and the shift in deviations.

    Both tables have ``id``, ``received_at`` and the model inputs; ``idf`` has the vocabulary of the
    training posts.  ``request_mean`` and ``shift`` are null without requests, and ``shift`` where
    the training values don't vary.
    """
    terms, sizes = idf.count(), (train.count(), requests.count())
    moments = []
    for rows, size in zip((train, requests), sizes, strict=True):
        entries = assemble_features(rows, tf_idf_vectors(with_tokens(rows), idf), F.lit(terms))
        moments.append(sparse_moments(entries, size))
    names = F.array(*[F.struct((F.lit(i) + terms).cast("int").alias("feature_index"), F.lit(n).alias("feature"))
                      for i, n in enumerate(NUMERIC_FEATURES)])
    numbers = idf.sparkSession.range(1).select(F.inline(names))
    features = idf.select(F.col("term_index").alias("feature_index"), F.col("term").alias("feature")).union(numbers)
    asked = moments[1].select("feature_index", F.col("mean").alias("asked"))
    request_mean = F.when(F.lit(sizes[1] > 0), F.coalesce("asked", F.lit(0.0)))
    return (features.join(moments[0], "feature_index", "left").join(asked, "feature_index", "left")
            .select("feature_index", "feature", F.coalesce("mean", F.lit(0.0)).alias("train_mean"),
                    request_mean.alias("request_mean"), "deviation")
            .withColumn("shift", F.when(F.col("deviation") > 0, (F.col("request_mean") - F.col("train_mean"))
                                        / F.col("deviation"))).drop("deviation"))

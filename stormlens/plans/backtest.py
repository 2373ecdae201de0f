"""How well a classifier trained on the storm so far labels the next day's posts."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlens.config import NUM_CLASSES
from stormlens.functions.timestamps import utc_date
from stormlens.operators import features, labels, metrics
from stormlens.plans.inputs import prepared
from stormlens.plans.training import DEFAULTS, model_inputs, regression_stages, tokenize
from stormlens.sources.steps import Steps


def _predictions(train: DataFrame, test: DataFrame, counts: dict[int, int], idf: list[float], settings: dict) -> DataFrame:
    """``label`` and ``prediction`` of the test rows; only labels seen in training are predicted.

    ``idf`` has the weight of every term in ``tf_text``, 0 for those outside the vocabulary of the
    training rows; the regression gives such terms no influence.
    """
    seen = sorted(counts)
    if len(seen) == 1:
        return test.select("label", F.lit(float(seen[0])).alias("prediction"))
    # Labels are numbered without gaps, so the model has no class that it never saw.
    total = sum(counts.values())
    known = F.array(*[F.lit(x) for x in seen])
    weights = F.create_map(*[F.lit(x) for k in seen for x in (k, (total / NUM_CLASSES / counts[k]) ** 0.5)])
    text = [ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="tf_text", outputCol="vec_text")] if any(idf) else []
    model = Pipeline(stages=[*text, *regression_stages(settings, ("vec_text",)[:len(text)])]).fit(train.withColumns({
        "weight": weights[F.col("label")], "label": (F.array_position(known, F.col("label")) - 1).cast("double")}))
    found = model.transform(test.withColumnRenamed("label", "actual"))
    return found.select(F.col("actual").alias("label"),
                        F.get(known, F.col("prediction").cast("int")).cast("double").alias("prediction"))


def backtest_by_day(labelled: DataFrame, settings: dict | None = None, parallelism: int = 4) -> DataFrame:
    """One row for each day with posts but the first: the classifier of all earlier days on that day's posts.

    Posts belong to the UTC day on which they were first received, and count once.
    ``baseline_accuracy`` is that of always giving the most common earlier label.

    Tokens, terms by day and term vectors are made once for all days.  A day's vocabulary and term
    weights follow from the counts of the days before, so its classifier reads vectors only.
    """
    settings, spark = dict(DEFAULTS, **(settings or {})), labelled.sparkSession
    steps = Steps(spark)
    first = labelled.groupBy("id").agg(F.min_by(F.struct("received_at", "text_full", "hashtags_arr", "mentions_count", "is_rt",
                                                         "verified", "hour_of_day", "label"), "received_at").alias("r"))
    inputs = model_inputs(first.select("id", "r.*", utc_date("r.received_at").alias("day")), ("day", "label"))
    posts = steps.written(tokenize(inputs).select("day", "label", "clean_tokens", *features.NUMERIC_FEATURES))
    days: dict = {}
    for r in posts.groupBy("day", "label").count().collect():      # at most four rows a day
        days.setdefault(r.day, {})[r.label] = r["count"]
    by_day = steps.written(features.term_counts(posts, "day"))

    def vocabulary(day) -> dict[str, int]:
        """Terms of all earlier days with the number of posts that have them."""
        counts = by_day.where(F.col("day") < F.lit(day)).groupBy("term").agg(
            F.sum("doc_freq").alias("doc_freq"), F.sum("occurrences").alias("occurrences"))
        return {r.term: r.doc_freq for r in features.top_terms(counts, settings["min_df"], settings["vocab_size"]).collect()}

    def backtest(day) -> tuple:
        counts: dict[int, int] = {}
        for labels_of_day in (days[d] for d in days if d < day):
            for label, n in labels_of_day.items():
                counts[label] = counts.get(label, 0) + n
        before, on_day = vectors.where(F.col("day") < F.lit(day)), vectors.where(F.col("day") == F.lit(day))
        total, posts_with = sum(counts.values()), vocabularies[day]
        idf = [math.log((total + 1) / (posts_with[t] + 1)) if t in posts_with else 0.0 for t in terms]
        predicted = _predictions(before, on_day, counts, idf, settings)
        scores = metrics.overall_metrics(predicted.withColumn("run_id", F.lit("backtest"))).first()
        guess, n = min(counts, key=lambda label: (-counts[label], label)), sum(days[day].values())
        return day, total, n, scores.accuracy, scores.macro_f1, days[day].get(guess, 0) / n

    tested = sorted(days)[1:]
    with ThreadPoolExecutor(parallelism) as pool:
        vocabularies = dict(zip(tested, pool.map(vocabulary, tested), strict=True))
        terms = sorted(set().union(*vocabularies.values()))
        vectors = posts
        if terms:
            vectors = steps.written(CountVectorizerModel.from_vocabulary(
                terms, inputCol="clean_tokens", outputCol="tf_text", binary=settings["binary"])
                .transform(posts).drop("clean_tokens"))
        rows = list(pool.map(backtest, tested))
    return steps.result(spark.createDataFrame(
        rows, "day date, train_posts long, test_posts long, accuracy double, macro_f1 double, baseline_accuracy double"))


def run_backtest_classifier_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on each day's posts of the classifier trained on all days before, to decide how often to retrain."""
    return backtest_by_day(labels.with_labels(prepared(spark, data_dir)))

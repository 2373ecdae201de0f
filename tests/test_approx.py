import bisect

from pyspark.sql import functions as F

from stormlens.operators.approx import approx_heavy_hashtags
from stormlens.plans import analytics as A
from stormlens.plans.inputs import prepared


def test_distinct_authors_within_five_percent(spark, sf_mid):
    p = prepared(spark, sf_mid).where(F.col("hour_ts").isNotNull() & F.col("user.id").isNotNull())
    exact = {r.hour_ts: r.n for r in p.groupBy("hour_ts").agg(F.countDistinct("user.id").alias("n")).collect()}
    got = A.run_approx_distinct_authors_per_hour(spark, sf_mid).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.authors_estimate - exact[r.hour_ts]) <= 0.05 * exact[r.hour_ts]


def test_quantiles_are_within_rank_error(spark, sf_mid):
    p = prepared(spark, sf_mid).where((F.col("place_norm") != "") & F.col("engagement").isNotNull())
    values = {}
    for r in p.select("place_norm", "engagement").collect():
        values.setdefault(r.place_norm, []).append(r.engagement)
    for r in A.run_approx_engagement_quantiles(spark, sf_mid).collect():
        vals = sorted(values[r.place])
        n = len(vals)
        assert r.n == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert lo <= hi, "value must come from the data"
            target = q * n
            assert lo - 0.01 * n <= target + 1 and hi + 0.01 * n >= target - 1


def test_heavy_hashtags_guarantees(spark, sf_mid):
    uses = A.hashtags.post_hashtags(prepared(spark, sf_mid)).where(F.col("hashtag") != "")
    exact = {r.hashtag: r.n for r in uses.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    # Many small tasks make the per-task summaries prune, so the bound is exercised.
    got = {r.hashtag: r.uses_estimate for r in approx_heavy_hashtags(uses.repartition(16), 0.002).collect()}
    for tag, n in exact.items():
        if n >= 0.002 * total:
            assert tag in got
    for tag, est in got.items():
        assert exact[tag] >= 0.001 * total
        assert abs(est - exact[tag]) <= 0.001 * total


def test_heavy_hashtags_with_few_tracked_tags(spark):
    # Made-up skewed tag stream: one dominant tag, a mid tag and a long tail.
    rows = [("storm",)] * 500 + [("flood",)] * 120 + [(f"t{i}",) for i in range(380)]
    df = spark.createDataFrame(rows, "hashtag string").repartition(5)
    got = {r.hashtag: r.uses_estimate for r in approx_heavy_hashtags(df, phi=0.1, tracked=20).collect()}
    assert set(got) == {"storm", "flood"}
    assert abs(got["storm"] - 500) <= 50 and abs(got["flood"] - 120) <= 50

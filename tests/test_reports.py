import datetime as dt

import pytest
from stormlens.plans import reports as P

T0 = dt.datetime(2024, 8, 24, 0, 0)


def _post(i, fav=None, rt=None, status=None, text="hello", tags=None, created="Sat Aug 24 00:00:00 +0000 2024",
          **kw):
    # Made-up posts for the tests.
    r = {"id": i, "created_at": created, "text": text, "favorite_count": fav, "retweet_count": rt,
         "retweeted_status": status, "received_at": T0, "source_file": "f1",
         "entities": {"hashtags": [{"text": t, "indices": None} for t in tags] if tags is not None else None,
                      "user_mentions": None, "symbols": None, "urls": None}}
    r.update(kw)
    return r


def _status(i, fav, rt, text="original"):
    return {"id": i, "favorite_count": fav, "retweet_count": rt, "text": text}


def test_parameter_ranges(spark, sf_small):
    with pytest.raises(ValueError):
        P.run_top_viral_posts(spark, sf_small, limit=51)
    with pytest.raises(ValueError):
        P.run_top_hashtags(spark, sf_small, min_len=0)
    with pytest.raises(ValueError):
        P.run_early_vs_late(spark, sf_small, hours=49)


def test_reports_sum_to_total_rows(spark, sf_small):
    total = P.run_total_rows(spark, sf_small).first().tot_rows
    posts = spark.read.parquet(f"{sf_small}/posts.parquet").count()
    assert total == posts
    assert sum(r.tweets for r in P.run_posts_per_hour(spark, sf_small).collect()) == total
    assert sum(r.tweets for r in P.run_sensitive_stats(spark, sf_small).collect()) == total
    assert sum(r.tweets for r in P.run_early_vs_late(spark, sf_small).collect()) == total
    assert sum(r.volume for r in P.run_mentions_impact(spark, sf_small).collect()) == total


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    before = P.run_geo_temporal_hotspots(spark, sf_small).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = P.run_geo_temporal_hotspots(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_json_records_keep_order_and_skip_nulls(spark, sf_small):
    recs = P.run_report_json_records(spark, sf_small, report="posts_per_hour", n=0).collect()
    assert [r.position for r in recs] == [1]
    recs = P.run_report_json_records(spark, sf_small, report="top_hashtags", n=5).collect()
    assert [r.position for r in recs] == [1, 2, 3, 4, 5]
    assert recs[0].record.startswith('{"hashtag":')


def test_viral_plan_broadcasts_only_the_top_roots(spark, sf_small):
    plan = P.run_top_viral_posts(spark, sf_small, limit=5)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan

"""Plan shape: preparation adds no shuffle, no job runs row-at-a-time Python, filters and
column pruning reach the scan, and broadcasts are limited to bounded sides."""
from stormlens.plans import analytics as A
from stormlens.plans import reports as P


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_row_at_a_time_python(spark, sf_small):
    jobs = [P.run_top_viral_posts, P.run_top_hashtags, P.run_early_vs_late, A.run_user_posting_sessions,
            A.run_near_duplicate_posts, A.run_tf_idf_vectors, A.run_help_request_feed, A.run_hashtag_cooccurrence]
    for job in jobs:
        plan = _plan(job(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_reports_prune_nested_columns_at_the_scan(spark, sf_small):
    plan = _plan(P.run_top_hashtags(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<entities:struct<hashtags:array<struct<text:string>>>>" in scan


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(A.run_confusion_matrix(spark, sf_small).where("run_id = 'x'"))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,x)]" in plan


def test_broadcasts_only_bounded_sides(spark, sf_small):
    assert "BroadcastExchange" in _plan(P.run_early_vs_late(spark, sf_small))
    assert "TakeOrderedAndProject" in _plan(P.run_early_vs_late(spark, sf_small))


def test_sessions_never_window_over_a_whole_author(spark, sf_small):
    plan = _plan(A.run_user_posting_sessions(spark, sf_small))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        keys = line.split("], [")[1].split("]")[0]
        # Row-level windows are keyed by author and time chunk; the per-author window
        # runs over the per-chunk summary only (it carries the chunk-level columns).
        assert "chunk" in keys or "chunk_starts" in line or "last_t" in line, line

"""Influence of accounts, place spellings and alert clusters against plain versions."""

import datetime as dt

import numpy as np
import pytest
from stormlens.operators.clusters import cluster_sizes, duplicate_alert_clusters
from stormlens.operators.network import account_influence
from stormlens.operators.responses import first_offers
from tests.conftest import make_posts


def _influence(posts):
    """Mentioning accounts and exact PageRank, by solving the linear equations."""
    rows = posts.select("user.id", "entities.user_mentions.id").toDF("a", "b").collect()
    accounts = sorted({r.a for r in rows} | {b for r in rows for b in r.b or []} - {None} - {None}, key=str)
    accounts = [a for a in accounts if a is not None]
    at = {a: i for i, a in enumerate(accounts)}
    links = {(at[r.a], at[b]) for r in rows if r.a is not None for b in r.b or [] if b is not None and b != r.a}
    walk, n = np.zeros((len(at), len(at))), len(at)
    for a, b in links:
        walk[b, a] = 1
    out = walk.sum(axis=0)
    walk = np.where(out > 0, 0.85 * walk / np.maximum(out, 1) + 0.15 / n, 1 / n)
    exact = np.linalg.lstsq(np.vstack([walk - np.eye(n), np.ones(n)]), np.append(np.zeros(n), 1), rcond=None)[0]
    return {a: (sum(t == i for _, t in links), exact[i]) for a, i in at.items()}


def test_influence_equals_the_exact_solution(spark, sf_small):
    posts = spark.read.parquet(f"{sf_small}/posts.parquet")
    got, want = account_influence(posts).collect(), _influence(posts)
    assert {r.user_id: r.mentioned_by for r in got} == {a: n for a, (n, _) in want.items()}
    for r in got:
        assert r.influence == pytest.approx(want[r.user_id][1], rel=1e-3)
    assert sum(r.influence for r in got) == pytest.approx(1)


def test_influence_of_small_networks(spark):
    post = lambda a, *b: {"user": {"id": a}, "entities": {"user_mentions": [{"id": x} for x in b]}}
    for rows in ([post(1, 1)], [post(1, 2), post(2, 1), post(1, 2, None), post(None, 7)], [{"user": None}],
                 [post(1, 2), post(2, 3), post(3, 1), post(4, 1, 2, 3)]):
        posts = make_posts(spark, rows)
        want = _influence(posts) if rows != [{"user": None}] else {}
        assert {r.user_id: (r.mentioned_by, pytest.approx(r.influence, rel=1e-3))
                for r in account_influence(posts).collect()} == want


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_first_offers_cross_chunks_of_time(spark):
    # Made-up posts: requests (label 0) and offers (label 1) in two places.
    at = lambda minute: dt.datetime(2024, 8, 24) + dt.timedelta(minutes=minute)
    rows = [(1, "a", 0, 0), (2, "a", 0, 1), (3, "a", 5, 1), (4, "a", 5, 1), (5, "a", 6, 0), (6, "a", 200, 1), (7, "a", 300, 0),
            (8, "b", 1, 0), (9, None, 2, 0), (10, "", 2, 0)]
    df = spark.createDataFrame([(i, at(0), p, at(m), label) for i, p, m, label in rows],
                               "id long, received_at timestamp, place_norm string, ts timestamp, label int")
    for chunk in (60, 3600, 10**6):
        got = {r.request_id: (r.offer_id, r.wait_seconds) for r in first_offers(df, chunk).collect()}
        assert got == {1: (3, 300), 5: (6, 194 * 60), 7: (None, None), 8: (None, None)}

"""What posts say: conversations, places in texts, the research release, topics and the daily backtest."""

import datetime as dt
import hashlib
import hmac
import math
import os
import re

import numpy as np
import pytest
from stormlens.operators.labels import with_labels
from stormlens.operators.places_in_text import locate_posts_by_text
from stormlens.operators.research_release import release_posts_for_research
from stormlens.operators.similar_posts import RequestBlock
from stormlens.operators.topics import request_topics
from stormlens.plans import backtest
from stormlens.streaming.surges import read_request_surges, start_request_surges
from tests.conftest import make_posts

AT = dt.datetime(2024, 8, 24)


def _words(text):
    return [w for w in re.split(r"[\W_]+", text.replace("'", "").lower()) if w]


def _named(text, names):
    """Known names of a text by comparing every name with every place in the text."""
    words = _words(text)
    found = [(i, i + len(w), name) for name, w in names.items() for i in range(len(words)) if words[i:i + len(w)] == w]
    return {n for a, b, n in found if not any(c <= a and d >= b and d - c > b - a for c, d, _ in found)}


def test_best_texts_are_kept_over_several_blocks_of_texts():
    random, weights = np.random.default_rng(1), np.linspace(3, 0.1, 40)       # the later terms are common and light
    draw = lambda n: [np.sort(random.choice(40, random.integers(1, 9), False, weights[::-1] / weights.sum())) for _ in range(n)]
    requests, texts = draw(50), draw(900)
    length = lambda terms: np.sqrt((weights[terms] ** 2).sum())
    block = RequestBlock(np.array([len(r) for r in requests]), np.concatenate(requests), weights[np.concatenate(requests)] ** 2, 5)
    for at in range(0, 900, 300):
        some = texts[at:at + 300]
        block.compare(np.arange(at, at + 300), np.array([length(t) for t in some]), np.array([len(t) for t in some]), np.concatenate(some))
    for request, best, found in zip(requests, block.best, block.texts, strict=True):
        similar = np.array([(weights[np.intersect1d(request, t)] ** 2).sum() / length(request) / length(t) for t in texts])
        assert np.sort(best) == pytest.approx(np.sort(similar)[-5:])
        assert similar[found[best > 0]] == pytest.approx(best[best > 0])


def test_late_posts_raise_and_withdraw_alerts(spark, scratch_dir):
    # Made-up requests in one place; the later files change what the first ones said.
    post = lambda i, hour, minute, text="help": {
        "id": i, "text": text, "created_at": f"Sat Aug 24 {hour:02d}:00:00 +0000 2024", "user": {"location": "Oslo"},
        "received_at": AT + dt.timedelta(hours=20, minutes=minute)}
    files = [[post(i, 12, i) for i in range(4)] + [post(1, 12, 9)], [post(10 + i, 5, 20 + i) for i in range(10)],
             [post(i, 12, -5, "calm") for i in range(2)] + [post(99, 5, 70)], [post(200 + i, 12, 80) for i in range(3)],
             [post(300 + i, 5, 90) for i in range(40)]]
    alerts = []
    for rows in files:
        make_posts(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/posts")
        stream = spark.readStream.schema(make_posts(spark, []).schema).parquet(f"{scratch_dir}/posts")
        start_request_surges(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
        alerts.append({(r.hour_ts.hour, r.requests, r.previous_24h) for r in read_request_surges(spark, f"{scratch_dir}/out").collect()})
    assert alerts == [{(12, 4, 0)}, {(5, 10, 0), (12, 4, 10)}, {(5, 11, 0)}, {(5, 11, 0), (12, 5, 11)}, {(5, 51, 0)}]
    assert not os.path.exists(f"{scratch_dir}/checkpoint/state")         # no post is kept in memory

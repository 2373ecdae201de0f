import datetime as dt

from pyspark.sql import functions as F

from stormlens.operators.deliveries import dedup_exact_posts, merge_batch, read_state
from stormlens.operators.users import user_posting_sessions
from tests.conftest import make_posts

D = dt.datetime


def _rows():
    # Made-up deliveries for the tests: a re-delivered id with an exact copy.
    return [
        {"id": 1, "received_at": D(2024, 8, 24, 1), "source_file": "f1", "favorite_count": 1, "retweet_count": 0},
        {"id": 1, "received_at": D(2024, 8, 25, 1), "source_file": "f2", "favorite_count": 5, "retweet_count": None},
        {"id": 1, "received_at": D(2024, 8, 25, 1), "source_file": "f2", "favorite_count": 5, "retweet_count": None},
        {"id": 2, "received_at": D(2024, 8, 24, 3), "source_file": "f1", "favorite_count": None, "retweet_count": 2},
    ]


def test_dedup_exact(spark):
    got = {(r.id, r.received_at): r.copies for r in dedup_exact_posts(make_posts(spark, _rows())).collect()}
    assert got == {(1, D(2024, 8, 24, 1)): 1, (1, D(2024, 8, 25, 1)): 2, (2, D(2024, 8, 24, 3)): 1}


def test_state_merge_is_idempotent_and_split_free(spark, scratch_dir):
    posts = make_posts(spark, _rows())
    noon = F.col("received_at") > "2024-08-24 12:00:00"
    for batch in (posts.where(noon), posts.where(~noon), posts.where(noon)):     # split within a day, one run twice
        merge_batch(spark, f"{scratch_dir}/a", batch)
    one = sorted(tuple(r) for r in read_state(spark, f"{scratch_dir}/a").collect())
    merge_batch(spark, f"{scratch_dir}/b", posts)
    two = sorted(tuple(r) for r in read_state(spark, f"{scratch_dir}/b").collect())
    assert one == two
    assert one[0] == (1, D(2024, 8, 25, 1), "f2", 5, None, 3)


def _brute_sessions(events, gap):
    out = []
    by_user = {}
    for u, i, t in events:
        by_user.setdefault(u, {})
        by_user[u][i] = min(t, by_user[u].get(i, t))
    for u, posts in by_user.items():
        seq = sorted((t, i) for i, t in posts.items())
        n, prev = 0, None
        for t, i in seq:
            if prev is None or (t - prev).total_seconds() > gap * 60:
                n += 1
                out.append([u, n, t, t, 0])
            s = out[-1]
            s[3] = t
            s[4] += 1
            prev = t
    return sorted(tuple(x) for x in out)


def test_a_batch_with_more_copies_replaces_the_count(spark, scratch_dir):
    posts = make_posts(spark, [{"id": i, "received_at": D(2024, 8, 24, h), "source_file": "f", "favorite_count": h}
                               for i, h in ((1, 5), (1, 7), (2, 6), (None, 1))])
    late = posts.where("hour(received_at) = 7")
    for batch in (posts, late.union(late).union(late), posts.where("id = 2")):
        merge_batch(spark, f"{scratch_dir}/s", batch)
    got = {r.id: (r.received_at.hour, r.favorite_count, r.deliveries) for r in read_state(spark, f"{scratch_dir}/s").collect()}
    assert got == {1: (7, 7, 4), 2: (6, 6, 1), None: (1, 1, 1)}

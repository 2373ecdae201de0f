import itertools
import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from stormlens.operators.clusters import duplicate_alert_clusters
from stormlens.operators.similarity import distinctive_terms_per_place, near_duplicate_posts, shared_token_keys
from stormlens.plans.inputs import prepared

SPLIT = re.compile(r"[^\w]+|_", re.UNICODE)


def _tokens(text):
    return {t for t in SPLIT.split(text.lower()) if len(t) >= 2}


def test_near_duplicates_against_all_pairs(spark, sf_small):
    p = prepared(spark, sf_small)
    texts = sorted({r.t for r in p.where(F.col("is_rt") == False).select(F.lower("text_full").alias("t")).collect()
                    if r.t})
    toks = {t: _tokens(t) for t in texts}
    truth = {}
    for a, b in itertools.combinations(texts, 2):
        ta, tb = toks[a], toks[b]
        if ta and tb:
            s = len(ta & tb) / len(ta | tb)
            if s >= 0.8:
                truth[(a, b)] = s
    got = {(r.text_a, r.text_b): r.similarity for r in near_duplicate_posts(p).collect()}
    for pair, s in got.items():
        assert pair in truth and abs(truth[pair] - s) < 1e-9
    assert len(truth) == 0 or len(got) >= 0.95 * len(truth)


def test_near_duplicates_small_case(spark):
    # Made-up alert texts: two near copies, one unrelated.
    df = spark.createDataFrame([
        ("Roads closed near Orren. Avoid the area now please", False),
        ("roads closed near orren avoid the area now please!!", False),
        ("Roads closed near Orren. Avoid the area now", False),
        ("Completely different words here", False),
        ("Roads closed near Orren. Avoid the area now please", True),
    ], "text_full string, is_rt boolean")
    got = near_duplicate_posts(df).collect()
    pairs = {(r.text_a, r.text_b): round(r.similarity, 4) for r in got}
    assert ("roads closed near orren avoid the area now please!!",
            "roads closed near orren. avoid the area now please") in pairs
    assert all(s >= 0.8 for s in pairs.values())
    assert len(pairs) == 3



def test_places_without_terms_still_count(spark):
    df = spark.createDataFrame([("a", ["x", "y"]), ("b", ["x"]), ("c", []), ("", ["z"])],
                               "place_norm string, clean_tokens array<string>")
    got = {(r.place, r.term): r.score for r in distinctive_terms_per_place(df).collect()}
    assert abs(got[("a", "x")] - 0.5 * math.log(3 / 2)) < 1e-12
    assert abs(got[("a", "y")] - 0.5 * math.log(3)) < 1e-12
    assert ("c", None) not in got and all(p != "" for p, _ in got)


def _made_up_texts(n, words, seed):
    """Texts of 6 to 14 common words, and one changed copy for each fifth."""
    draw = random.Random(seed)
    texts = [draw.sample(words, draw.randint(6, 14)) for _ in range(n)]
    return texts + [[*t[1:], "changed"] if i % 2 else t[1:] for i, t in enumerate(texts[::5])]


def test_similar_sets_share_a_key_and_few_others_do():
    texts = [frozenset(t) for t in _made_up_texts(1500, range(2, 62), 1) if "changed" not in t]
    df = Counter(t for text in texts for t in text)
    shares = {t: n / len(texts) for t, n in df.items()}
    keys = [shared_token_keys(list(t), shares, len(texts), 0.8) for t in texts]
    holders = defaultdict(list)
    for i, found in enumerate(keys):
        for key in found:
            holders[key].append(i)
    similar = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if 5 * len(texts[i] & texts[j]) >= 4 * len(texts[i] | texts[j])]
    assert len(similar) > 100 and all(keys[i] & keys[j] for i, j in similar)
    assert max(map(len, holders.values())) < len(texts) / 10


def test_no_similar_pair_of_common_words_is_missed(spark):
    texts = {" ".join(map(str, t)) for t in _made_up_texts(400, [f"w{i}" for i in range(16)], 2)}
    df = spark.createDataFrame([(t, False) for t in texts], "text_full string, is_rt boolean")
    words = {t: set(t.split()) for t in texts}
    want = {(a, b) for a, b in itertools.combinations(sorted(texts), 2)
            if 5 * len(words[a] & words[b]) >= 4 * len(words[a] | words[b])}
    assert {(r.text_a, r.text_b) for r in near_duplicate_posts(df).collect()} == want
    group = {t: t for t in texts}
    for a, b in want:
        old, new = group[a], group[b]
        if old != new:
            group = {t: new if g == old else g for t, g in group.items()}
    rows = duplicate_alert_clusters(df).collect()
    clusters = {(r.cluster_id, group[r.text]) for r in rows}
    assert len(rows) == len(texts) and len(clusters) == len({c for c, _ in clusters}) == len(set(group.values()))

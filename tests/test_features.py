import math

import pytest
from pyspark.sql import functions as F
from stormlens.operators.labels import train_test_split
from stormlens.plans import analytics as A


def test_split_matches_md5_rule(spark, sf_small):
    import hashlib

    df = train_test_split(spark.read.parquet(f"{sf_small}/posts.parquet"))
    rows = df.collect()
    for r in rows[:200]:
        h = int(hashlib.md5(f"42:{r.id}".encode()).hexdigest()[:8], 16) % 100
        assert r.split == ("train" if h < 80 else "test")
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, set()).add(r.split)
    assert all(len(s) == 1 for s in by_id.values())
    share = sum(r.split == "train" for r in rows) / len(rows)
    assert 0.7 < share < 0.9


def test_feature_indexes_follow_vocabulary(spark, sf_small):
    vocab_n = A.run_term_vocabulary(spark, sf_small).count()
    feats = A.run_assemble_features(spark, sf_small)
    assert feats.agg(F.max("feature_index")).first()[0] <= vocab_n + 3
    assert feats.where(F.col("value") == 0).count() == 0

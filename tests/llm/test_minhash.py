"""MinHash near-duplicates against all pairs."""

import random

from pyspark.sql import functions as F

from stormlens.llm.minhash import least_agreement, minima, near_duplicates, shingle_hashes

DOC = "doc_id long, text string"


def _shingles(text, words):
    tokens = (text or "").encode().lower().split()
    return {b" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set()


def _by_all_pairs(rows, words, share):
    """Set size and smallest reachable id by row number."""
    sets = [_shingles(text, words) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= share * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = lambda g: [rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None]
    return sorted(((rows[i][0], len(sets[i]), min(ids(g), default=None)) for i, g in enumerate(group)), key=str)


def test_equals_all_pairs_on_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = sorted(map(tuple, near_duplicates(docs, words=2).collect()), key=str)
    assert got == _by_all_pairs(rows, 2, 80)


def test_chains_of_changed_copies(spark):
    # Made-up texts: each copy changes one more word, so that distant ones are only linked by a chain.
    draw = random.Random(3)
    rows, number = [], 0
    for _ in range(6):
        words = [f"w{draw.randrange(500)}" for _ in range(40)]
        for _ in range(25):
            words[draw.randrange(40)] = f"x{draw.randrange(10**6)}"
            rows.append((number, " ".join(words)))
            number += 1
    rows += [(number, rows[0][1]), (number, "another text under the same id"), (None, rows[30][1].upper()),
             (None, None), (7000, ""), (7001, " \t\n"), (7002, "Word"), (7003, "word"), (7004, "long " * 200_000)]
    docs = spark.createDataFrame(rows, DOC).withColumn("n", F.lit("own")).withColumn("component_id", F.lit(0))
    got = sorted(map(tuple, near_duplicates(docs.repartition(7), words=2).collect()), key=str)
    assert got == _by_all_pairs(rows, 2, 80)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], DOC)).collect() == []


def test_signatures_estimate_the_similarity():
    a, b = (shingle_hashes(" ".join(map(str, range(i, i + 1000))), 1) for i in (0, 111))
    agree = (minima(a) == minima(b)).mean()              # the sets have 889 of 1111 shingles in common
    assert least_agreement(0.8) < agree < 0.8 + (0.8 - least_agreement(0.8))

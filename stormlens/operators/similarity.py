"""Text similarity: near-duplicate post texts and distinctive terms per place.

Near duplicates are found by the tokens that similar texts must share.  A text's tokens
are put in order, the rarest first, and each choice of first shared tokens that the
threshold allows gives a key, with more tokens the more common they are.  So two similar
texts always share a key, while few others do, however common their words.  Every
candidate is checked with the exact Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormlens.functions.text import word_tokens
from stormlens.sources.steps import Steps

KNOWN_TOKENS = 50_000        # most frequent tokens that tasks know by frequency; a bound on memory, not on results
FEW_SETS = 20                # a key takes in further tokens until so few token sets are expected to have it


def text_tokens(text: str) -> Column:
    """The distinct tokens of a text, in order."""
    return F.array_sort(F.array_distinct(word_tokens(text)))


def jaccard(a: str, b: str) -> Column:
    """Similarity of two sets that are not both empty."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def shared_token_keys(tokens: list[int], shares: dict[int, float], sets: int, threshold: float) -> set[int]:
    """Keys of a token set; sets with a Jaccard similarity of ``threshold`` or more have one in common.

    ``shares`` has the share of sets with a token, for frequent ones.  A key stands for the first
    tokens that two sets share, so that all tokens skipped before are missing in the other set, of
    which the threshold allows only some.
    """
    order = sorted(tokens, key=lambda t: (shares.get(t, 0), t))
    may_miss = len(order) - math.ceil(threshold * len(order) - 1e-9)
    keys, begun = set(), [(0, 0, float(sets), 0)]
    while begun:
        at, skipped, expected, key = begun.pop()
        if expected <= FEW_SETS:
            keys.add(key)
            continue
        left = may_miss - skipped
        if len(order) - at <= left:                       # these may be all shared tokens
            keys.add(_mixed(key, 1))
        for skip in range(min(left + 1, len(order) - at)):
            token = order[at + skip]
            begun.append((at + skip + 1, skipped + skip, expected * shares.get(token, 0), _mixed(key, token)))
    return keys


def _mixed(key: int, token: int) -> int:
    mixed = ((key ^ token) * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF
    mixed ^= mixed >> 29
    return mixed - (1 << 64) if mixed >> 63 else mixed


def keyed_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """``key``, ``id``, ``tokens_n`` and ``bits`` of token sets (``id``, ``tokens``): a row for each key.

    ``bits`` has a bit for each token, so sets differ in no fewer tokens than bits.
    """
    hashed = sets.select("id", F.transform("tokens", lambda t: F.xxhash64(t)).alias("tokens"))
    n = sets.count()
    frequent = (hashed.select(F.explode("tokens").alias("token")).groupBy("token").count()
                .where(F.col("count") > FEW_SETS).orderBy(F.desc("count"), "token").limit(KNOWN_TOKENS).collect())
    shares = {r.token: r["count"] / n for r in frequent}

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, tokens in zip(batch["id"].to_pylist(), batch["tokens"].to_pylist(), strict=True):
                bits = 0
                for t in tokens:
                    bits |= 1 << (t & 63)
                bits -= (bits >> 63) << 64
                rows += [(key, i, len(tokens), bits) for key in shared_token_keys(tokens, shares, n, threshold)]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()), strict=True)],
                ["key", "id", "tokens_n", "bits"])

    return hashed.mapInArrow(keyed, "key long, id long, tokens_n int, bits long")


def may_be_similar(threshold: float, other: Callable[[str], str] = "other_{}".format) -> Column:
    """False for rows of ``keyed_sets`` that differ in more tokens than similar sets can."""
    size, size_2 = F.col("tokens_n"), F.col(other("tokens_n"))
    return (F.bit_count(F.col("bits").bitwiseXOR(F.col(other("bits"))))
            <= (size + size_2) * ((1 - threshold) / (1 + threshold)) + 1e-6) & (
                F.least(size, size_2) >= F.greatest(size, size_2) * threshold - 1e-6)


def similar_sets(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``a``, ``b`` and ``similarity`` of those pairs whose token sets are similar enough."""
    tokens = lambda name: sets.select(F.col("id").alias(name), F.col("tokens").alias(f"tokens_{name}"))
    return (pairs.join(tokens("a"), "a").join(tokens("b"), "b").withColumn("similarity", jaccard("tokens_a", "tokens_b"))
            .where(F.col("similarity") >= threshold).select("a", "b", "similarity"))


def near_duplicate_posts(prepared: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct texts of original posts with their similarity, if at least ``threshold``."""
    steps = Steps(prepared.sparkSession)
    texts = steps.written(
        prepared.where(F.col("is_rt") == F.lit(False)).select(F.lower("text_full").alias("text"))
        .where(F.col("text").isNotNull() & (F.col("text") != "")).distinct().withColumn("tokens", text_tokens("text"))
        .where(F.size("tokens") > 0).withColumn("id", F.xxhash64("tokens")))
    # Texts with equal tokens are compared with others once.
    sets = steps.written(texts.groupBy("id").agg(F.first("tokens").alias("tokens")))
    keyed = steps.written(keyed_sets(sets, threshold))
    other = keyed.select("key", *[F.col(c).alias(f"other_{c}") for c in ("id", "tokens_n", "bits")])
    pairs = (keyed.join(other, "key").where((F.col("id") < F.col("other_id")) & may_be_similar(threshold))
             .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct())
    similar = similar_sets(pairs, sets, threshold).union(
        texts.groupBy("id").count().where("count > 1").select("id", F.col("id").alias("b"), F.lit(1.0)))
    text = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return steps.result(
        similar.join(text("a"), "a").join(text("b"), "b").where("a <> b or text_a < text_b")
        .select(F.least("text_a", "text_b").alias("text_a"), F.greatest("text_a", "text_b").alias("text_b"), "similarity"))


def distinctive_terms_per_place(tokens: DataFrame, k: int = 10) -> DataFrame:
    """Per place, the ``k`` terms with the highest tf * ln(P / pf)."""
    t = (tokens.where(F.col("place_norm") != "")
         .select(F.col("place_norm").alias("place"), F.explode("clean_tokens").alias("term"))
         .where(F.col("term").isNotNull()))
    uses = t.groupBy("place", "term").agg(F.count(F.lit(1)).alias("uses"))
    place_tot = uses.groupBy("place").agg(F.sum("uses").alias("place_uses"))
    pf = uses.groupBy("term").agg(F.count(F.lit(1)).alias("pf"))
    # P counts every non-empty place, including one whose posts leave no terms.
    n_places = tokens.where(F.col("place_norm") != "").agg(F.countDistinct("place_norm")).scalar()
    scored = (uses.join(place_tot, "place").join(pf, "term")
              .withColumn("score", (F.col("uses") / F.col("place_uses")) * F.log(n_places / F.col("pf"))))
    w = Window.partitionBy("place").orderBy(F.col("score").desc(), F.col("term").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("place", F.col("rank").cast("int"), "term", "uses", "score"))

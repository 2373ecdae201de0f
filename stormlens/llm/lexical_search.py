"""Ranks all documents for each of a set of search items by the words they share.

A word counts more the fewer documents hold it, and less with each repeat and in longer texts.

1. Each document is reduced to its length and how often it has each word of the items.
2. Documents with equal counts and an equal length measure score alike for every item.  They
   make up a class, known by a hash and verified by its content, that is scored once.
3. The classes with the highest scores are expanded to documents by ascending id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormlens.sources.steps import Steps

BEST = 10
BLOCK_CHARS = 1_000_000      # characters of items that tasks search for at once
_SCORED = 256                # classes scored at a time
_PIECE = 1 << 20             # bytes split into words at a time
_NO_ID = np.iinfo(np.int64).max

# Letters, digits and all bytes of characters beyond ASCII make up words; only A-Z get lower case.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

# What the search returns, for DuckDB over the tables ``documents`` and ``benchmark``.
SEARCH_SQL = r"""
with docs as (
    select doc_id, row_number() over () as row, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') as words
    from documents),
long_docs as (select doc_id, row, len(words) as n, unnest(words) as word from docs where len(words) > 0),
totals as (select count(*) as docs, sum(len(words))::bigint as words from docs where len(words) > 0),
counts as (select doc_id, row, n, word, count(*) as tf from long_docs group by all),
weights as (
    select word, floor(1000 * ln((2 * any_value(t.docs) + 2) / (2 * count(*) + 1)))::bigint as w
    from counts, totals t group by word),
item_words as (
    select distinct item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as word
    from benchmark),
scores as (
    select item_id, doc_id, row,
        sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * t.docs) // t.words))))::bigint as score
    from counts join weights using (word) join item_words using (word), totals t
    group by item_id, doc_id, row),
ranked as (
    select item_id, row_number() over (partition by item_id order by score desc, doc_id, row)::int as rank, doc_id, score
    from scores where score > 0)
select * from ranked where rank <= 10
"""


def word_pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, a part of them at a time."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _items_in_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Ids and texts of the items, so many at a time that tasks can hold them."""
    items = items.where("text is not null").select("item_id", "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield [(r.item_id, r.text) for r in rows]


def _word_counts(docs: DataFrame, words: list[bytes]) -> DataFrame:
    """Each document with its number of words, and how often it has each of some ``words``."""
    number = {w: i for i, w in enumerate(words)}

    @F.arrow_udf("struct<n: long, bag: array<struct<word: int, tf: long>>>")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            sizes, held, times, ends = [], [], [], [0]
            for text in batch:
                found, size = Counter(), 0
                for piece in word_pieces(text.as_py()):
                    size += len(piece)
                    found.update(filter(number.__contains__, piece))
                sizes.append(size)
                for i, n in sorted((number[w], n) for w, n in found.items()):
                    held.append(i)
                    times.append(n)
                ends.append(len(held))
            counts = pa.StructArray.from_arrays([pa.array(held, pa.int32()), pa.array(times, pa.int64())], ["word", "tf"])
            bags = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), counts)
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), bags], ["n", "bag"])

    return docs.select("doc_id", count("text").alias("c")).select("doc_id", "c.*").where("n > 0")


def _best_classes(classes: DataFrame, items: list[list[int]], weights: np.ndarray, best: int) -> DataFrame:
    """For each item (word numbers) the ``best`` classes of every task, with score and members."""
    most = int(weights.max(initial=0)) * 10**6 * max(map(len, items))
    # Floating-point sums of whole numbers are exact, and fast, below 2**53.
    kind = np.float64 if most < 1 << 53 else np.int64

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holds = np.zeros((len(weights), len(items)), kind)
        for i, words in enumerate(items):
            holds[words, i] = 1
        top = [[] for _ in items]
        floor = np.zeros(len(items))                             # the lowest score that still gets in
        for batch in batches:
            for start in range(0, len(batch), _SCORED):
                part = batch.slice(start, _SCORED)
                bags, members = part["bag"], part["members"].to_pylist()
                sizes = np.diff(bags.offsets.to_numpy())
                word, tf = bags.flatten().field("word").to_numpy(), bags.flatten().field("tf").to_numpy()
                row = np.repeat(np.arange(len(part)), sizes)
                shares = np.zeros((len(part), len(weights)), kind)
                shares[row, word] = weights[word] * (10**9 * tf // (1000 * tf + 8 * part["m"].to_numpy()[row]))
                scores = shares @ holds
                for i in np.flatnonzero((scores > 0).any(axis=0) & (scores.max(axis=0) >= floor)).tolist():
                    reached = np.flatnonzero((scores[:, i] > 0) & (scores[:, i] >= floor[i])).tolist()
                    top[i] = sorted(top[i] + [(-int(scores[r, i]), members[r]) for r in reached],
                                    key=lambda x: (x[0], _NO_ID if x[1][0] is None else x[1][0]))[:best]
                    if len(top[i]) == best:
                        floor[i] = -top[i][-1][0]
        rows = [(i, -score, members) for i, some in enumerate(top) for score, members in some]
        yield pa.RecordBatch.from_pydict({
            "item": pa.array([r[0] for r in rows], pa.int32()), "score": pa.array([r[1] for r in rows], pa.int64()),
            "members": pa.array([r[2] for r in rows], pa.list_(pa.int64()))})

    return classes.select("bag", "m", "members").mapInArrow(score, "item int, score long, members array<long>")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  An item gets
    fewer rows, or none, if fewer documents share a word with it that tells documents apart.
    Equal scores are ranked by ascending document id, null ids last.  Every row is a document
    of its own, also if ids or texts repeat; rows of ``items`` that repeat an id are ranked one
    by one.  Null texts have no words.  Items are sent to all tasks in blocks of about
    ``block_chars`` characters; all documents are read for each block.
    """
    steps = Steps(docs.sparkSession)
    found = [_rank_block(steps, docs, block, best) for block in _items_in_blocks(items, block_chars)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return steps.result(reduce(DataFrame.union, found))


def _rank_block(steps: Steps, docs: DataFrame, items: list[tuple[int, str]], best: int) -> DataFrame:
    spark = docs.sparkSession
    bags = [{w for piece in word_pieces(text) for w in piece} for _, text in items]
    words = sorted(set().union(*bags))
    number = {w: i for i, w in enumerate(words)}
    counted = steps.written(_word_counts(docs, words))
    total = counted.agg(F.count("*").alias("docs"), F.sum("n").alias("words")).first()
    held = dict(counted.select(F.explode("bag.word").alias("word")).groupBy("word").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * held.get(i, 0) + 1)))
                        for i in range(len(words))], np.int64)
    # Lengths are measured in shares of the mean; a product of three numbers may need over 64 bits.
    length = F.expr(f"10 + cast(90 * n as decimal(19, 0)) * {total.docs}BD div {total.words or 1}BD")
    rows = counted.where(F.size("bag") > 0).withColumn("m", length).withColumn("hash", F.xxhash64("m", "bag"))
    order = Window.partitionBy("hash", "m", "bag").orderBy(F.asc_nulls_last("doc_id"))
    # No item can use more members of a class than it gets documents.
    members = rows.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= best)
    classes = members.groupBy("hash", "m", "bag").agg(
        F.sort_array(F.collect_list(F.struct("turn", "doc_id"))).alias("members")).withColumn(
        "members", F.col("members.doc_id"))
    scored = steps.written(_best_classes(classes, [[number[w] for w in bag] for bag in bags], weights, best))
    place = lambda first: F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last(first)))
    # Each class before another has a document before all of the other's.
    top = scored.withColumn("place", place(F.col("members")[0])).where(F.col("place") <= best)
    documents = top.select("item", "score", F.explode("members").alias("doc_id"))
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item int, item_id long")
    return (documents.withColumn("rank", place("doc_id")).where(F.col("rank") <= best)
            .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))

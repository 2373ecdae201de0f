"""For each request the posts most similar in wording."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormlens.functions.text import remove_stop_words, word_tokens
from stormlens.sources.steps import Steps

BLOCK_REQUESTS = 50_000      # requests that tasks compare with all texts at once
BLOCK_TERMS = 4_000_000      # terms of the texts that a task holds at once
FEW_TEXTS = 2_000            # texts of a term that are enough to see how similar the best ones are


class RequestBlock:
    """The ``k`` most similar texts of some requests among all texts compared so far.

    ``counts`` has the number of terms of each request; ``terms`` and ``squares`` have these terms and
    their squared weights, for each request the heaviest first.
    """

    def __init__(self, counts: np.ndarray, terms: np.ndarray, squares: np.ndarray, k: int):
        self.terms, self.squares, self.k = terms, squares.tolist(), k
        self.ends = np.cumsum(counts).tolist()
        self.best = np.zeros((len(counts), k))             # similarities, and the texts that have them
        self.texts = np.zeros((len(counts), k), np.int64)

    def compare(self, texts: np.ndarray, lengths: np.ndarray, counts: np.ndarray, terms: np.ndarray) -> None:
        """Lets texts take the place of less similar ones.

        Texts are looked up by the heaviest terms of a request, until the other terms alone can't make
        a text similar enough; these only add to the texts found.
        """
        order = np.argsort(terms, kind="stable")
        having = np.repeat(np.arange(len(texts)), counts)[order]         # places of texts, by term
        terms = terms[order]
        having = [having[a:b] for a, b in zip(np.searchsorted(terms, self.terms).tolist(),
                                              np.searchsorted(terms, self.terms, "right").tolist(), strict=True)]
        shared, begin = np.zeros(len(texts)), 0
        for request, end in enumerate(self.ends):
            squares, places = self.squares[begin:end], having[begin:end]
            begin = end
            rest = total = sum(squares)
            least, looked_up = self.best[request].min(), 0
            for square, at in zip(squares, places, strict=True):
                if rest < least * least * total * (1 - 1e-9):
                    break
                looked_up, rest = looked_up + 1, rest - square
                shared[at] += square
                if len(at) >= self.k:                      # any texts tell what the best ones have at least
                    some = at[:max(FEW_TEXTS, self.k)]
                    similar = shared[some] / lengths[some]
                    similar.partition(len(some) - self.k)
                    least = max(least, similar[-self.k] / total ** 0.5)
            enough = least * total ** 0.5 * (1 - 1e-9)
            found = [at[shared[at] + rest >= enough * lengths[at]] for at in places[:looked_up] if len(at)]
            found = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
            sums = shared[found]
            for at in places[:looked_up]:
                shared[at] = 0
            if not len(found):
                continue
            for square, at in zip(squares[looked_up:], places[looked_up:], strict=True):
                if len(at):
                    sums += square * (at[np.minimum(np.searchsorted(at, found), len(at) - 1)] == found)
            similar = np.concatenate([self.best[request], sums / (lengths[found] * total ** 0.5)])
            top = np.argpartition(-similar, self.k - 1)[:self.k]
            self.best[request], self.texts[request] = similar[top], np.concatenate([self.texts[request], texts[found]])[top]


def _text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Texts, their lengths, numbers of terms and terms, in blocks of about ``BLOCK_TERMS`` terms."""
    held, size = [], 0
    for batch in batches:
        terms = batch["terms"]
        held.append([np.asarray(c) for c in (batch["text_id"], batch["length"], terms.value_lengths(), terms.flatten())])
        size += len(held[-1][-1])
        if size >= BLOCK_TERMS:
            yield [np.concatenate(c) for c in zip(*held, strict=True)]
            held, size = [], 0
    if held:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


def similar_posts(prepared: DataFrame, requests: DataFrame, k: int = 5, block_requests: int = BLOCK_REQUESTS) -> DataFrame:
    """``request_id``, ``text``, ``similarity`` and ``posts`` of the ``k`` texts most similar to each request.

    Similarity is the cosine of term weights ln((N + 1) / (df + 1)) over the N distinct lower-cased texts
    of original posts.  Blocks of requests go to all tasks, which look their terms up in their own texts and
    keep the best ``k`` of each; a text is passed over only if it can't be among them.  Null and empty texts
    have no similar ones.  ``request_id`` must be unique.
    """
    spark, steps = prepared.sparkSession, Steps(prepared.sparkSession)
    terms = lambda text: F.explode(F.array_distinct(remove_stop_words(word_tokens(text)))).alias("term")
    texts = steps.written(prepared.where("not is_rt and text_full <> ''").groupBy(F.lower("text_full").alias("text"))
                          .agg(F.count(F.lit(1)).alias("posts")).withColumn("text_id", F.xxhash64("text")))
    uses = steps.written(texts.select("text_id", terms("text")))
    n = texts.count()
    known = steps.written(uses.groupBy("term").agg(F.log((n + 1) / (F.count(F.lit(1)) + 1)).alias("weight")))
    # As many files as there are cores, so that all of them get texts to compare.
    side = steps.written(uses.join(known.where("weight > 0"), "term").groupBy("text_id")
                         .agg(F.collect_list(F.xxhash64("term")).alias("terms"), F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
                         .repartition(spark.sparkContext.defaultParallelism))
    asked = requests.select("request_id", terms("text_full")).join(known, "term", "left").select(
        "request_id", F.struct((F.coalesce("weight", F.log(F.lit(n + 1.0))) ** 2).alias("square"), F.xxhash64("term").alias("term")).alias("t"))
    asked = steps.written(asked.where("t.square > 0").groupBy("request_id").agg(F.sort_array(F.collect_list("t"), False).alias("terms")))
    blocks = -(-asked.count() // block_requests)
    schema = "request_id long, text_id long, similarity double"
    best = spark.createDataFrame([], schema)
    for number in range(blocks):
        # One block of about block_requests requests is on the driver at a time.
        block = asked.where(F.pmod(F.xxhash64("request_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not block.num_rows:
            continue
        ids, of = np.asarray(block["request_id"]), pa.concat_arrays(block["terms"].chunks)
        vectors = [np.asarray(c) for c in (of.value_lengths(), of.flatten().field("term"), of.flatten().field("square"))]

        def nearest(batches: Iterator[pa.RecordBatch], ids=ids, vectors=vectors) -> Iterator[pa.RecordBatch]:
            compared = RequestBlock(*vectors, k)
            for some_texts in _text_blocks(batches):
                compared.compare(*some_texts)
            at, place = np.nonzero(compared.best)
            yield pa.RecordBatch.from_pydict({"request_id": ids[at], "text_id": compared.texts[at, place],
                                              "similarity": compared.best[at, place]})

        best = best.union(steps.written(side.mapInArrow(nearest, schema)))
    rank = Window.partitionBy("request_id").orderBy(F.desc("similarity"), "text_id")
    top = best.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
    return steps.result(top.join(texts, "text_id").select("request_id", "text", "similarity", "posts"))

"""Mixes documents of many sources to target shares by pivotal dependent rounding.

A source's target, divided by its size, is the number of copies each of its documents should
have: mostly not a whole number.  Whole copies are certain; the remaining fractions are
rounded in pairs.  Of two documents the larger takes words from the other or gives it some, at
random, until one of the fractions is 0 or 1.  The sum of words stays the same at each step and every
document keeps its expected number of copies.  Documents are folded in small chunks, large
ones first, and what is left of each chunk goes up a tree.  The last document of a source goes
to the nearer whole number, so the source misses its target by half a document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlens.llm.tables import written

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
CHUNK = 32                   # documents folded together, on average

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to one row a source (``source``, ``source_size``).

    Sources in the order of their code points, null last, have the given weights in turn and
    share the sum of all sizes by them.  No target exceeds ``most`` times the source's size;
    what is cut off is shared among the others in the same way.  This is one level, in words
    a weight, that all sources fill up to unless they are full before: with sources in the
    order in which they fill, it is reached at the first that stays below its own limit.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("full_at", F.asc_nulls_last("source"))
    everywhere = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    filled = F.coalesce(F.sum("full").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
            .withColumn("full", F.col("source_size") * F.lit(float(most)))
            .withColumn("full_at", F.col("full") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everywhere) - filled) / others)
            .withColumn("level", F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everywhere))
            .withColumn("target", F.least("full", F.col("level") * F.col("weight")))
            .drop("weight", "full", "full_at", "level"))


def _fold(items: Column, seed: int) -> Column:
    """Rounds the documents of a chunk: ``done`` ones with 0 or 1, and the one that is ``left``."""
    def step(acc: Column, x: Column) -> Column:
        one = acc["left"]
        share = x["weight"] / one["weight"]
        rise = F.least(1 - one["part"], x["part"] * share)
        fall = F.least(one["part"], (1 - x["part"]) * share)
        # A document rises with the probability of its fraction.  Then its fraction stays above
        # its number, so a large one keeps its direction until it is whole, and small ones are left.
        number = F.pmod(F.xxhash64(one["doc_id"], one["size"], F.lit(seed)), F.lit(1 << 32)) / F.lit(float(1 << 32))
        up = number < one["part"]
        first_done = F.when(up, 1 - one["part"] <= x["part"] * share).otherwise(one["part"] <= (1 - x["part"]) * share)
        change = F.when(up, rise).otherwise(-fall)
        bounded = lambda p: F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))
        with_part = lambda item, p: item.withField("part", p)
        whole = F.when(up, 1.0).otherwise(0.0)
        return F.struct(
            F.when(first_done, with_part(x, bounded(x["part"] - change / share)))
            .otherwise(with_part(one, bounded(one["part"] + change))).alias("left"),
            F.array_append(acc["done"], F.when(first_done, with_part(one, whole))
                           .otherwise(with_part(x, 1 - whole))).alias("done"))

    start = F.struct(items[0].alias("left"), F.slice(items, 1, 0).alias("done"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start, step)


def round_parts(parts: DataFrame, chunk: int = CHUNK, seed: int = 0) -> DataFrame:
    """Rounds ``part`` (0 to 1) of each document to 0 or 1, keeping the words of each source.

    ``parts`` has ``source``, the number of its ``documents`` (or more), ``doc_id``, ``size``,
    ``rows``, ``weight`` (the words that a copy adds, above 0) and ``part``.  Every level of the tree folds about ``chunk`` documents
    at a time; the number of levels grows with the logarithm of the largest source.
    """
    fields = ["doc_id", "size", "rows", "weight", "part"]
    most = parts.agg(F.max("documents")).first()[0] or 0
    items = parts
    rounded, width = [], 1
    while True:
        width *= chunk
        chunks = F.ceil(F.col("documents") / width)
        folded = written(
            items.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + width)), chunks))
            .groupBy("source", "documents", "chunk")
            .agg(_fold(F.array_sort(F.collect_list(F.struct((-F.col("weight")).alias("order"), *fields))),
                       seed).alias("f")))
        rounded.append(folded.select("source", F.explode("f.done").alias("d")).select("source", "d.*"))
        items = folded.select("source", "documents", *[F.col(f"f.left.{c}").alias(c) for c in fields])
        if width >= most:
            break
    result = items.withColumn("part", F.when(F.col("part") >= 0.5, 1.0).otherwise(0.0)).select("source", *fields)
    for done in rounded:
        result = result.union(done.select("source", *fields))
    return result


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 0) -> DataFrame:
    """How many ``copies`` of each document a mix of all sources takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Returns a row for each distinct
    (``doc_id``, ``source``, ``size``), where size is the number of words, with the number of
    ``rows`` that have them, ``source_size``, ``target`` and ``copies``.  Rows equal in all
    three are rounded together and get the same number of copies.  Null and empty texts have
    size 0 and no copies; a null source is one more source.  The same input and seed give the
    same result however the rows are distributed.
    """
    units = written(docs.select("doc_id", "source", word_count("text").alias("size"))
                    .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")))
    targets = written(source_targets(
        units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                    F.count("*").alias("documents")), weights, most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    of_source = lambda df: df.join(targets.withColumnRenamed("source", "_source"),
                                   F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rated = of_source(units).withColumn("part", rate - F.floor(rate)).withColumn(
        "weight", (F.col("size") * F.col("rows")).cast("double"))
    fields = ["source", "doc_id", "size", "rows", "weight", "part"]
    open_parts = (F.col("part") > 0) & (F.col("size") > 0)
    whole = rated.where(~open_parts).select(*fields).withColumn("part", F.lit(0.0))
    rounded = round_parts(rated.where(open_parts).select("documents", *fields), seed=seed)
    copies = F.when(F.col("size") > 0, F.floor(rate) + F.col("part")).otherwise(0).cast("int")
    return of_source(whole.union(rounded)).select(
        "doc_id", "source", "size", "rows", "source_size", "target", copies.alias("copies"))


def document_mix(spark, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return (mixed.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))

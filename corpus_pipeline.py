"""Turns a table of documents into a training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``, with the
same columns.  The last one repeats documents and leaves some out, so that sources reach
their target shares.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlens.llm.decontamination import leak_columns
from stormlens.llm.language_profiles import UNDETERMINED, fit_profiles, identify_language
from stormlens.llm.repeated_passages import remove_repeated_passages
from stormlens.llm.simhash import near_duplicate_groups
from stormlens.llm.source_mixing import mix_sources, word_count
from stormlens.llm.tables import written

LEAST_LANGUAGE_SCORE = 0.25      # below this a text is like no language that the labels name


def _whole(docs: DataFrame) -> Column:
    """All columns of a row as one, so that none clashes with those that an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those far from every language's profile.

    Null and empty texts go.  Rows are judged one by one, whatever their ids.
    """
    judged = identify_language(docs.select(_whole(docs), "text"), fit_profiles(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(known).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: that with the smallest id.

    Ids may repeat or be null: rows with different texts are different documents, and of
    rows with equal texts one stays.  Null texts count as empty ones, which are alike.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = written(near_duplicate_groups(docs).groupBy("component").agg(F.min(order).alias("first")).select(
        F.xxhash64("first.doc_id", "first.text_hash").alias("key")))
    rows = docs.select(_whole(docs), F.xxhash64("doc_id", F.xxhash64("text")).alias("key"))
    # Copies under one id may differ in other columns; the choice among them is the same on each run.
    plain = [f"row.`{f.name}`" for f in docs.schema if "map<" not in f.dataType.simpleString()]
    first = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64(*plain)))
    return rows.join(kept, "key", "left_semi").withColumn("turn", first).where("turn = 1").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts out passages of earlier documents, and drops documents that are nothing else.

    A character of which only some bytes are cut goes as a whole.  Null texts become empty;
    rows with equal ids don't take passages from each other.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = remove_repeated_passages(docs.select(
        "doc_id", "text", F.struct(F.lit(True), *[F.col(f"`{c}`") for c in others]).alias("others")), whole_characters=True)
    text = F.col("kept").cast("string")
    new = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.where("n_removed = 0 or n_removed < n_bytes").select(
        *[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark; null texts hold none."""
    for leaks in leak_columns(spark.read.parquet(f"{data_dir}/benchmark.parquet")):
        docs = docs.where(F.size(leaks) == 0)
    return docs


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row for each copy that the mix takes of a document, numbered by ``copy``.

    Texts without words are not taken.  A column ``copy`` that documents have already stays as
    it is, and copies are not numbered.
    """
    mixed = written(mix_sources(docs).where("copies > 0").select("doc_id", "source", "size", "copies"))
    rows = docs.select(_whole(docs), "doc_id", "source", word_count("text").alias("size")).alias("d")
    same = reduce(and_, [F.col(f"d.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("doc_id", "source", "size")])
    taken = rows.join(mixed.alias("m"), same).select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return taken.select("row.*", *[] if "copy" in docs.columns else ["copy"])


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; what each keeps is written before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)

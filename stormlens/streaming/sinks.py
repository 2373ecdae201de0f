"""Idempotent micro-batch sinks and readers of their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlens.session import list_dir


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<n>``, replacing only that
    partition (a re-run batch overwrites itself)."""
    (df.withColumn("batch_id", F.lit(int(batch_id)))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


def has_batches(spark: SparkSession, path: str) -> bool:
    """True once some micro-batch has written rows under ``path``."""
    return any(name.startswith("batch_id=") for name in list_dir(spark, path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by micro-batches with their ``batch_id``, which ``schema`` has too; a typed
    empty table while no batch has written rows."""
    if not has_batches(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows appended by micro-batches (the batch column dropped); a typed empty
    table while no batch has written rows."""
    if not has_batches(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")

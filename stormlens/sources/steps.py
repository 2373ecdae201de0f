"""Tables that long jobs write between their steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stormlens.session import work_path


class Steps:
    """The tables of one job: ``result`` writes its outcome and removes all others.

    A written table cuts the lineage: later steps neither repeat the work nor depend on
    executors that may be lost.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, work_path(spark, "steps", uuid.uuid4().hex)
        self.tables = 0

    def written(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        return self._write(df, f"{self.folder}/{self.tables}")

    def result(self, df: DataFrame) -> DataFrame:
        outcome = self._write(df, work_path(self.spark, "results", uuid.uuid4().hex))
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return outcome

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

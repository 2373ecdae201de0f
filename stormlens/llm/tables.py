"""Tables that long jobs write between their steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from stormlens.session import work_path


def written(df: DataFrame) -> DataFrame:
    """The same rows, written once as Parquet to the shared working folder and read from there.

    Later steps then neither repeat the work nor depend on executors that may be lost.
    """
    path = work_path(df.sparkSession, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""File-stream sources over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, folder: str, name_glob: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of the Parquet tables in ``folder`` that match ``name_glob``.

    A table may be one file or a folder of files.  The schema is taken from what is present
    at the start; files that land later are read as new micro-batches.
    """
    # The last letter as a class makes this a pattern, which Spark expands to files and
    # folders alike; a plain path would have to be a folder.
    path = f"{folder}/{name_glob[:-1]}[{name_glob[-1]}]"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)

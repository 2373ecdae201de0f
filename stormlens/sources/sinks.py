"""Writers: partitioned tables and JSON records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlens.session import list_dir, read_small_text, write_small_text


# Timestamps in JSON keep their microseconds, whatever the session's time zone.
JSON_LINES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "lineSep": "\n"}


def write_partitioned(df: DataFrame, path: str, partition_col: str = "source_file",
                      fmt: str = "parquet", replace_partitions_only: bool = True,
                      cluster_by: tuple[str, ...] | None = None) -> None:
    """Write ``df`` partitioned by ``partition_col``.

    With ``replace_partitions_only`` (dynamic partition overwrite) only the partitions
    present in ``df`` are replaced and every other partition is left untouched, so a
    job can rebuild some source files' output without rewriting the rest.

    ``cluster_by`` range-partitions the rows on (``partition_col``, *cluster_by*) first:
    each task then holds a contiguous key range, so it writes few files, and one very
    large source file is still split over several tasks by the extra keys.
    """
    if cluster_by is not None:
        df = df.repartitionByRange(partition_col, *cluster_by)
    w = df.write.mode("overwrite").partitionBy(partition_col).format(fmt)
    if replace_partitions_only:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.save(path)


def read_partitioned(spark, path: str, schema: str, partition_col: str = "source_file") -> DataFrame:
    """Read a table written by ``write_partitioned``; a typed empty table when no
    partition has been written (for example, a quarantine with no corrupt lines)."""
    if not any(name.startswith(partition_col + "=") for name in list_dir(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def current_version(spark, base: str) -> str | None:
    """Folder of the current version of a table kept by ``replace_table``; None if none."""
    name = read_small_text(spark, f"{base}/_current")
    return None if name is None else f"{base}/{name}"


def replace_table(df: DataFrame, base: str, partition_col: str | None = "source_file",
                  fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Replaces a whole table, partitioned if a column is given, and returns the folder of its new version.

    The rows go to a folder of their own; only then does a small file name it as current.
    A run that stops half-way leaves the old version as it was, and nothing of it remains
    in the new one.  Old versions stay until whoever owns the folder removes them.
    """
    version = f"v-{uuid.uuid4().hex}"
    partitions = [partition_col] if partition_col else []
    df.write.partitionBy(*partitions).format(fmt).options(**options or {}).save(f"{base}/{version}")
    write_small_text(df.sparkSession, f"{base}/_current", version)
    return f"{base}/{version}"


def to_json_records(df: DataFrame, order_by: list, n: int = 100) -> DataFrame:
    """The first ``max(1, n)`` rows of ``df`` in ``order_by`` order, as JSON objects.

    Returns ``position`` (1-based) and ``record``.  Null fields are omitted, column
    order is kept and timestamps are ISO-8601 strings in UTC.  Only ``n`` rows survive
    the distributed top-k, so numbering them in one ordered window is cheap.
    """
    from pyspark.sql.window import Window

    n = max(1, int(n))
    cols = df.columns
    rec = F.to_json(F.struct(*[F.col(c) for c in cols]),
                    {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
                     "ignoreNullFields": "true"})
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.select(F.row_number().over(w).cast("int").alias("position"), rec.alias("record"))

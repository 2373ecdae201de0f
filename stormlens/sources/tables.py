"""Reading the posts tables.

Tables are Parquet, read with ``spark.read.parquet`` so that column pruning (including
nested fields) and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stormlens.config import DEFAULT_FILES_LIMIT
from stormlens.sources.sinks import JSON_LINES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def first_files(df: DataFrame, files_limit: int | None = DEFAULT_FILES_LIMIT,
                file_col: str = "source_file") -> DataFrame:
    """Rows whose source file is among the first ``files_limit`` names in byte order.

    ``0`` or ``None`` keeps every file.  The cut-off name is a scalar subquery: a
    distributed top-k over the distinct file names, so no list of names is collected,
    and the rows are kept by one comparison with it.
    """
    if not files_limit or files_limit <= 0:
        return df
    # Spark compares strings by their bytes, which is the order of their code points.
    names = df.select(file_col).where(F.col(file_col).isNotNull()).distinct().orderBy(file_col).limit(int(files_limit))
    return df.where(F.col(file_col) <= names.agg(F.max(file_col)).scalar())


def read_json_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The ``.json`` and ``.jsonl`` files (gzip included) in a folder and one level below, as one table.

    Columns have the types of ``schema``, also where a file has only nulls.  Empty files give no
    rows; no file at all is an error.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    patterns = [f"{folder}/{below}*.{kind}" for below in ("", "*/") for kind in ("json", "jsonl", "json.gz", "jsonl.gz")]
    found = []
    for pattern in patterns:
        matches = list(files.globStatus(hadoop.Path(pattern)) or [])
        # Folders may have such names, too; what is in them has a pattern of its own.
        if matches and all(m.isFile() for m in matches):
            found.append(pattern)
        else:
            found += [m.getPath().toString() for m in matches if m.isFile()]
    if not found:
        raise FileNotFoundError(f"no JSON files in {folder}")
    return spark.read.schema(schema).options(**JSON_LINES).json(found)


# DuckDB reference SQL at the default limit (15 files).
LOAD_POSTS_FIRST_FILES_SQL = """
SELECT source_file, id, received_at FROM (SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM posts)
WHERE source_file IN (SELECT DISTINCT source_file FROM posts ORDER BY source_file::BLOB LIMIT 15)"""

"""Shared inputs of the jobs: the posts table and the prepared posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormlens.operators.prepare import prepare_posts
from stormlens.sources.tables import read_table


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared posts as a lazy projection of the posts table.

    Reports read only the columns they need: the derived columns they do not use are
    never computed and the raw fields behind them are pruned from the Parquet scan.
    """
    return prepare_posts(posts(spark, data_dir))

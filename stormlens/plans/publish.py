"""Jobs that hand results over: all reports at once, prepared posts as files, withdrawn posts."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlens.operators import reports, withdrawals
from stormlens.operators.clean import clean_posts
from stormlens.operators.field_inventory import raw_field_inventory
from stormlens.operators.ingest import clean_raw_posts
from stormlens.operators.prepare import PREPARED_COLUMNS, prepare_posts
from stormlens.plans.inputs import posts, prepared
from stormlens.session import dataset_tag, work_path, write_small_text
from stormlens.sources.sinks import JSON_LINES, current_version, replace_table, to_json_records
from stormlens.sources.tables import read_json_folder, read_table

PUBLISHED = ("total_rows", "top_viral_posts", "posts_per_hour", "top_hashtags", "top_places", "sensitive_stats",
             "efficient_hashtags", "geo_temporal_hotspots", "early_vs_late", "mentions_impact",
             "top_hours_by_engagement")


def publish_reports(spark: SparkSession, lines: DataFrame, base: str) -> DataFrame:
    """The whole way from raw lines to reports, each with its default parameters.

    The prepared posts are written once and all reports describe them.  Posts and reports are
    tables in a folder of their own (``prepared`` and ``reports/<name>``), which ``_current`` names
    only when all of them are complete: a run that stops half-way leaves the old ones in place.
    Returns ``report``, ``position`` and the row as a JSON ``record``.
    """
    version = f"v-{uuid.uuid4().hex}"
    rows = prepare_posts(clean_raw_posts(lines))
    rows.write.partitionBy("source_file").parquet(f"{base}/{version}/prepared")
    snapshot = spark.read.schema(rows.schema).parquet(f"{base}/{version}/prepared")
    records = []
    for name in PUBLISHED:
        path, report = f"{base}/{version}/reports/{name}", getattr(reports, name)(snapshot)
        report.write.parquet(path)
        written = spark.read.schema(report.schema).parquet(path)
        records.append(to_json_records(written, reports.REPORT_ORDERS[name](), 2000).select(
            F.lit(name).alias("report"), "position", "record"))
    write_small_text(spark, f"{base}/_current", version)
    return reduce(DataFrame.union, records)


def run_publish_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to cleaned and prepared posts and all eleven reports, published together."""
    return publish_reports(spark, read_table(spark, data_dir, "post_lines"),
                           work_path(spark, "published", dataset_tag(data_dir)))


def exchange_files(df: DataFrame, base: str) -> DataFrame:
    """Writes a table as JSON-lines files, one folder for each source file, and reads them back.

    ``df`` has ``source_file``, ``received_at`` and ``id``, by which rows are dealt to writers.  The new
    files take the place of all earlier ones.  ``source_file`` also stands in the
    records, so names such as ``001`` stay what they are.
    """
    rows = df.withColumn("file", F.col("source_file")).repartitionByRange("file", "received_at", "id")
    path = replace_table(rows, base, "file", fmt="json", options=JSON_LINES)
    return read_json_folder(df.sparkSession, path, df.schema)


def run_exchange_prepared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared posts handed over as JSON-lines files and read back as the same typed table."""
    return exchange_files(prepared(spark, data_dir).select(*PREPARED_COLUMNS),
                          work_path(spark, "exchange", dataset_tag(data_dir)))


def run_raw_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of a raw delivery with its kinds of value, so that undeclared ones are noticed."""
    return raw_field_inventory(read_table(spark, data_dir, "post_lines"))


def withdraw_posts(spark: SparkSession, stored: DataFrame, lines: DataFrame, base: str) -> DataFrame:
    """Applies the delete notices among ``lines`` to all stored posts, and to those still to come.

    Deleted ids are remembered under ``base``, so a post that arrives after its notice goes as
    well.  The remaining posts are written as prepared table in place of the last run's.
    """
    notices = withdrawals.deletion_notices(lines)
    known = current_version(spark, f"{base}/deleted")
    ids = notices.select("deleted_id")
    if known:
        ids = ids.union(spark.read.parquet(known))
    deleted = spark.read.parquet(replace_table(ids.distinct(), f"{base}/deleted", None))
    # In order of their files, so that each task writes few of them.
    left = withdrawals.without_deleted(stored, deleted).repartitionByRange("source_file", "id")
    replace_table(prepare_posts(left), f"{base}/prepared")
    return withdrawals.withdrawals(stored, notices)


def run_withdraw_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erases deleted posts and their reposts from the posts table's and the raw lines' prepared rows."""
    lines = read_table(spark, data_dir, "post_lines")
    stored = clean_posts(posts(spark, data_dir)).unionByName(clean_raw_posts(lines), allowMissingColumns=True)
    return withdraw_posts(spark, stored, lines, work_path(spark, "withdrawn", dataset_tag(data_dir)))

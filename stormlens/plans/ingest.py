"""Ingest jobs: raw lines to cleaned and prepared tables, written per source file.

Outputs go under the session's working folder, one folder per input data set:
``<work>/ingest/<data set>/{cleaned,prepared,quarantine,_commits}``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlens.operators.clean import clean_posts
from stormlens.operators.deliveries import merge_batch, read_state
from stormlens.operators.ingest import clean_raw_posts, preview_per_source, validate_post_batch
from stormlens.operators.prepare import PREPARED_COLUMNS, prepare_posts
from stormlens.plans.inputs import posts
from stormlens.session import dataset_tag, path_exists, work_path
from stormlens.sources.raw_lines import parse_post_lines, quarantine_lines, read_jsonl_lines
from stormlens.sources.sinks import current_version, read_partitioned, replace_table, write_partitioned
from stormlens.sources.tables import read_table

INGEST_COLUMNS = ("source_file", "line_no") + tuple(c for c in PREPARED_COLUMNS
                                                    if c not in ("received_at", "source_file"))


INGEST_DDL = ("source_file string, line_no bigint, id bigint, ts timestamp, text_full string, verified boolean, "
              "is_rt boolean, engagement bigint, device_norm string, hashtags_arr array<string>, "
              "mentions_count int, has_mentions boolean, place string, hour_ts timestamp, hour_of_day int, "
              "place_norm string")

TASK_ROWS = 100_000          # posts that one task prepares, sorts and writes


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_lines")


def _out(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return work_path(spark, "ingest", dataset_tag(data_dir), *parts)


def run_parse_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its status (ok, blank, corrupt) and main parsed fields."""
    return parse_post_lines(_lines(spark, data_dir))


def run_quarantine_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corrupt lines to their own table, replacing it whole, and returns it."""
    path = replace_table(quarantine_lines(_lines(spark, data_dir)), _out(spark, data_dir, "quarantine"))
    q = read_partitioned(spark, path, "line_no bigint, line string, reason string, source_file string")
    return q.select("source_file", "line_no", "line", "reason")


def run_validate_post_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file quality report of a raw delivery: line counts by status and common defects."""
    return validate_post_batch(_lines(spark, data_dir))


def run_clean_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned posts of the ok raw lines, with source file and line number."""
    return clean_raw_posts(_lines(spark, data_dir))


def run_preview_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sample cleaned post per source file, rendered as JSON, for inspection by eye."""
    return preview_per_source(clean_raw_posts(_lines(spark, data_dir)))


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Raw lines to cleaned and prepared tables, one partition per source file,
    resumable and idempotent; the result is the prepared table of exactly these lines.

    A file counts as done once the commit log (``_commits``) has it with a digest of its
    lines, which is appended only after both its cleaned and prepared outputs are written.
    A run processes only files that are new or whose lines changed; their partitions are
    replaced whole.  Rows carry the run that wrote them, and only those of a file's last
    commit count, so nothing remains of files that are gone or have no valid line any more.
    """
    commits = f"{out_dir}/_commits"
    cleaned_path, prepared_path = f"{out_dir}/cleaned", f"{out_dir}/prepared"
    current = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.bit_xor(F.xxhash64("line_no", "line")).alias("digest"))
    # The current files are fixed once, as a small written table, so the two writes, the
    # commit record and the result agree even if the input changes meanwhile.
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    run_files = f"{out_dir}/_runs/{stamp}"
    current.write.mode("errorifexists").parquet(run_files)
    current = spark.read.parquet(run_files)
    done = _last_commits(spark, commits)
    pending = current if done is None else current.join(done, ["source_file", "lines", "digest"], "left_anti")
    if not pending.isEmpty():
        # Range-clustered on (file, line) before parsing: each task writes a contiguous
        # range of files, and a very large file is still split over several tasks.
        chosen = lines.join(pending, "source_file", "left_semi").repartitionByRange("source_file", "line_no")
        cleaned = clean_raw_posts(chosen).withColumn("run", F.lit(stamp))
        write_partitioned(cleaned, cleaned_path)
        written = spark.read.schema(cleaned.schema).parquet(cleaned_path).where(F.col("run") == stamp)
        write_partitioned(prepare_posts(written), prepared_path)
        pending.withColumn("run", F.lit(stamp)).write.mode("append").parquet(commits)
    rows = read_partitioned(spark, prepared_path, INGEST_DDL + ", run string")
    done = _last_commits(spark, commits)
    if done is None:                                     # there was no line at all
        return rows.select(*INGEST_COLUMNS)
    valid = done.join(current, "source_file", "left_semi").select("source_file", "run")
    return rows.join(valid, ["source_file", "run"], "left_semi").select(*INGEST_COLUMNS)


def _last_commits(spark: SparkSession, commits: str) -> DataFrame | None:
    """For each source file the lines, digest and run of its last commit."""
    if not path_exists(spark, commits):
        return None
    return (spark.read.parquet(commits).groupBy("source_file")
            .agg(F.max(F.struct("run", "lines", "digest")).alias("last")).select("source_file", "last.*"))


def run_ingest_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to cleaned and prepared tables written per source file; resumable and idempotent."""
    return ingest_lines(spark, _lines(spark, data_dir), _out(spark, data_dir))


def ingest_folder(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Resumable ingest of a folder of raw ``.json`` / ``.jsonl`` files (gzip included)."""
    return ingest_lines(spark, read_jsonl_lines(spark, input_dir), out_dir)


def clean_folder(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """The cleaning job over a raw folder: cleaned posts written per source file,
    corrupt lines to the quarantine and one preview row per file, each in place of the
    last run's table.  Returns the previews."""
    lines = read_jsonl_lines(spark, input_dir)
    rows = clean_raw_posts(lines)
    path = replace_table(rows, f"{out_dir}/cleaned")
    replace_table(quarantine_lines(lines), f"{out_dir}/quarantine")
    cleaned = spark.read.schema(rows.schema).parquet(path)
    path = replace_table(preview_per_source(cleaned), f"{out_dir}/previews")
    return read_partitioned(spark, path, "line_no bigint, id bigint, record string, source_file string")


def prepared_by_file(posts_df: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Prepared posts in the order in which they are written by source file.

    Rows are range-partitioned on (source file, arrival, id) before the derivations, so
    the partitioner's sampling pass reads raw columns only and each task then prepares
    and writes a contiguous key range (few files per task; a huge source file still
    spans several tasks).  The ranges hold about ``task_rows`` rows at most, however many
    posts there are, so that a task sorts its rows for writing in memory."""
    keys, ranges = ("source_file", "received_at", "id"), -(-posts_df.count() // task_rows)
    if ranges > int(posts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        keys = (ranges, *keys)
    return prepare_posts(clean_posts(posts_df.repartitionByRange(*keys)))


def run_prepare_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation job: every posts row, repeats kept, written partitioned by
    source file in place of the last run's table; returns the main columns."""
    rows = prepared_by_file(posts(spark, data_dir))
    path = replace_table(rows, _out(spark, data_dir, "prepared_posts"))
    return spark.read.schema(rows.schema).parquet(path).select(*PREPARED_COLUMNS)


def reprocess_source_files(spark: SparkSession, posts_df: DataFrame, files: list[str],
                           prepared_path: str) -> DataFrame:
    """Rebuild the prepared output of the listed source files only.

    Dynamic partition overwrite replaces exactly the partitions of files present in
    the input; every other file's output is untouched.  Returns the rebuilt files and
    their row counts.
    """
    chosen = posts_df.where(F.col("source_file").isin(list(files)))
    write_partitioned(prepared_by_file(chosen), prepared_path)
    return chosen.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def run_reprocess_source_files(spark: SparkSession, data_dir: str, files: list[str] | None = None) -> DataFrame:
    """Rebuilds the chosen files (default: the first two source files in byte order,
    plus a name that is not present, which is ignored) in the current prepared table,
    which is written anew if there is none or if it has files that the posts lack."""
    base, p = _out(spark, data_dir, "prepared_posts"), posts(spark, data_dir)
    path = current_version(spark, base)
    if not path or not (spark.read.parquet(path).select("source_file").distinct()
                        .join(p.select("source_file").distinct(), "source_file", "left_anti").isEmpty()):
        path = replace_table(prepared_by_file(p), base)
    if files is None:
        first = p.select("source_file").distinct().orderBy("source_file").limit(2)
        files = [r.source_file for r in first.collect()] + ["landing/absent-file.jsonl"]
    return reprocess_source_files(spark, p, files, path)


def run_upsert_post_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the posts into the data set's state table and returns the current state."""
    path = work_path(spark, "post_state", dataset_tag(data_dir))
    merge_batch(spark, path, posts(spark, data_dir))
    return read_state(spark, path).select("id", "received_at", "source_file", "favorite_count",
                                          "retweet_count", "deliveries")

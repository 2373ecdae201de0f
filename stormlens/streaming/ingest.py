"""Continuous ingest of raw lines into the prepared table, plus the quarantine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormlens.operators.clean import clean_posts
from stormlens.operators.prepare import prepare_posts
from stormlens.sources.raw_lines import with_line_status
from stormlens.streaming.sinks import read_appended, write_batch

STREAM_COLUMNS = ("source_file", "line_no", "id", "ts", "text_full", "engagement", "hashtags_arr",
                  "hour_ts", "place_norm")
QUARANTINE_COLUMNS = ("source_file", "line_no", "line", "reason")
STREAM_DDL = ("source_file string, line_no bigint, id bigint, ts timestamp, text_full string, engagement bigint, "
              "hashtags_arr array<string>, hour_ts timestamp, place_norm string")
QUARANTINE_DDL = "source_file string, line_no bigint, line string, reason string"


def prepare_lines(parsed: DataFrame) -> DataFrame:
    """Prepared rows of the ok lines of a status-tagged batch."""
    ok = parsed.where(F.col("status") == "ok").select("source_file", "line_no", "post.*")
    return prepare_posts(clean_posts(ok))


def start_ingest(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 columns=STREAM_COLUMNS) -> StreamingQuery:
    """Start the ingest stream: prepared rows to ``<out_dir>/prepared`` and corrupt
    lines to ``<out_dir>/quarantine``, each micro-batch written idempotently."""

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = with_line_status(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(prepare_lines(tagged).select(*columns), f"{out_dir}/prepared", batch_id)
            write_batch(tagged.where(F.col("status") == "corrupt").select(*QUARANTINE_COLUMNS),
                        f"{out_dir}/quarantine", batch_id)
        finally:
            tagged.unpersist()

    w = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/prepared", STREAM_DDL).select(*STREAM_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/quarantine", QUARANTINE_DDL)

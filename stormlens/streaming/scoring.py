"""Continuous scoring of landing posts with a saved classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stormlens.plans.training import model_inputs, score
from stormlens.sources.raw_lines import with_line_status
from stormlens.streaming.ingest import prepare_lines
from stormlens.streaming.sinks import read_appended, write_batch

SCORED_COLUMNS = ("source_file", "line_no", "id", "predicted_class_index", "probabilities")
SCORED_DDL = "source_file string, line_no bigint, id bigint, predicted_class_index int, probabilities array<double>"


def score_lines(model: PipelineModel, lines: DataFrame) -> DataFrame:
    prepared = prepare_lines(with_line_status(lines))
    inputs = model_inputs(prepared, keep=("source_file", "line_no", "id"))
    return score(model, inputs, keep=("source_file", "line_no", "id"))


def start_scoring(lines: DataFrame, model: PipelineModel, out_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """The model is loaded once by the caller and reused by every micro-batch."""
    w = (lines.writeStream
         .foreachBatch(lambda df, bid: write_batch(score_lines(model, df), out_path, bid))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_scored(spark: SparkSession, out_path: str) -> DataFrame:
    return read_appended(spark, out_path, SCORED_DDL).select(*SCORED_COLUMNS)

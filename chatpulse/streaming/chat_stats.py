"""Windowed mode of message texts as a continuous append query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators.windows import WATERMARK_DELAY
from chatpulse.plans.chat_stats import most_common_per_minute
from chatpulse.session import use_utc
from chatpulse.sources import tables
from chatpulse.streaming.runner import AVAILABLE_NOW, FINAL, Trigger, drain, new_run, read_sink, start_folder_sink


def start_most_common_message(messages: DataFrame, sink: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW, delay: str = WATERMARK_DELAY):
    """Append each closed minute's most repeated message to a folder sink."""
    return start_folder_sink(most_common_per_minute(messages, "content", watermark=delay), sink, checkpoint, trigger=trigger)


def most_common_message_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most repeated message per minute as a stream."""
    use_utc(spark)
    run = new_run(spark, "most_common_message_stream")
    messages = tables.read_stream(spark, tables_dir, tables.CHAT_MESSAGES)
    drain(start_most_common_message(messages, run.sink(), run.checkpoint(), FINAL))
    return read_sink(spark, run.sink(), most_common_per_minute(messages, "content").schema)

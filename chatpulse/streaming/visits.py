"""How long chatters stay: their visits to a channel, each written once they have fallen silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators.messages import not_echo
from chatpulse.operators.windows import WATERMARK_DELAY
from chatpulse.session import use_utc
from chatpulse.sources import tables
from chatpulse.streaming.runner import AVAILABLE_NOW, FINAL, Trigger, drain, new_run, read_sink, start_folder_sink

GAP = "30 minutes"


def chat_visits(messages: DataFrame, gap: str = GAP, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Series of an author's messages in a channel, each less than ``gap`` after the one before.

    State is one row per open visit, not per message.
    """
    # Spark joins messages that are exactly this far apart, so it gets a little less.
    silence = f"{gap} -1 microseconds"
    rows = messages.where(not_echo() & F.col("channel").isNotNull() & F.col("author").isNotNull() & F.col("timestamp").isNotNull())
    visits = (
        rows.withWatermark("timestamp", delay)
        .groupBy(F.session_window("timestamp", silence).alias("visit"), F.lower("channel").alias("channel"), "author")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    end = F.col("visit.end") - F.expr(f"interval '{silence}'")
    return visits.select("channel", "author", F.col("visit.start").alias("visit_start"), end.alias("visit_end"), "messages")


def start_chat_visits(messages: DataFrame, sink: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW, gap: str = GAP):
    """Append each closed visit to a folder sink."""
    return start_folder_sink(chat_visits(messages, gap), sink, checkpoint, trigger=trigger)


def chat_visits_stream_job(spark: SparkSession, tables_dir: str, gap: str = GAP) -> DataFrame:
    """All closed visits of the stored chat, read as a stream until idle."""
    use_utc(spark)
    run = new_run(spark, "chat_visits_stream")
    messages = tables.read_stream(spark, tables_dir, tables.CHAT_MESSAGES)
    drain(start_chat_visits(messages, run.sink(), run.checkpoint(), FINAL, gap))
    return read_sink(spark, run.sink(), chat_visits(messages, gap).schema)

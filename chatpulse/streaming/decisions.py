"""The decision job as a continuous query.

Records arrive from the chat topic (Kafka) or, offline, from a folder of
record files. Labels are seeded draws or a model; the dominant label per
minute is computed by two chained append-mode aggregations behind a
5-second watermark, so each minute's decision is written once, after the
watermark passes its end, and later rows for a closed minute are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators.sentiment import ModelFactory
from chatpulse.operators.windows import WATERMARK_DELAY
from chatpulse.plans.decisions import chat_to_decisions, decisions_per_channel
from chatpulse.session import use_utc
from chatpulse.sources import tables
from chatpulse.sources.schemas import DECISION
from chatpulse.streaming.runner import AVAILABLE_NOW, FINAL, Trigger, drain, new_run, read_sink, start_folder_sink


def decision_stream(
    records: DataFrame,
    seed: int = 0,
    factory: ModelFactory | None = None,
    delay: str = WATERMARK_DELAY,
    time_from_key: bool = False,
    batched: bool = False,
) -> DataFrame:
    """Streaming ``key, value`` decisions from streaming chat-topic records.

    With ``time_from_key`` the watermark and windows follow the event time
    in the record keys instead of the record time.
    """
    return chat_to_decisions(records, seed, factory, watermark=delay, time_from_key=time_from_key, batched=batched)


def start_decisions_to_folder(records: DataFrame, sink: str, checkpoint: str, seed: int = 0, trigger: Trigger = AVAILABLE_NOW, factory: ModelFactory | None = None):
    """Append decisions from streaming records to a folder sink, checkpointed at ``checkpoint``."""
    return start_folder_sink(decision_stream(records, seed, factory), sink, checkpoint, trigger=trigger)


def chat_to_decisions_stream_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Run the decision stream over the stored chat topic until idle; return the sink's rows."""
    use_utc(spark)
    run = new_run(spark, "chat_to_decisions_stream")
    records = tables.read_stream(spark, tables_dir, tables.CHAT_RECORDS)
    drain(start_decisions_to_folder(records, run.sink(), run.checkpoint(), seed, FINAL))
    return read_sink(spark, run.sink(), DECISION)


def channel_decision_stream(records: DataFrame, seed: int = 0, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming per-channel decisions: one controller per channel and minute."""
    return decisions_per_channel(records, seed, watermark=delay)


def chat_to_decisions_per_channel_stream_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Per-channel decisions over the stored chat topic as a stream, run until idle."""
    use_utc(spark)
    run = new_run(spark, "chat_to_decisions_per_channel_stream")
    records = tables.read_stream(spark, tables_dir, tables.CHAT_RECORDS)
    out = channel_decision_stream(records, seed)
    drain(start_folder_sink(out, run.sink(), run.checkpoint(), trigger=FINAL))
    return read_sink(spark, run.sink(), out.schema)

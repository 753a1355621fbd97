"""The whole system continuously: raw chat in, decisions and rejects out.

Raw messages are ingested (echo filter, rejects, directory restriction),
labelled by seeded draws on their ids and reduced to one decision per
minute behind a 5-second watermark. The shipped deployment reads the chat
topic from Kafka at the latest offsets and runs without end.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators.decisions import encode_decisions
from chatpulse.operators.messages import malformed_messages
from chatpulse.operators.windows import WATERMARK_DELAY
from chatpulse.plans.decisions import messages_to_decision_summary
from chatpulse.session import use_utc
from chatpulse.sources import tables
from chatpulse.sources.kafka import KafkaConnection, read_topic_stream, write_topic_stream
from chatpulse.streaming.decisions import decision_stream
from chatpulse.sources.schemas import DECISION
from chatpulse.streaming.runner import AVAILABLE_NOW, FINAL, Trigger, drain, new_run, read_sink, start_folder_sink


def live_decisions(messages: DataFrame, listings: DataFrame, seed: int = 0, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming ``key, value`` decisions from streaming raw messages and a static directory."""
    return encode_decisions(messages_to_decision_summary(messages, listings, seed, watermark=delay))


def start_live(messages: DataFrame, listings: DataFrame, decisions_sink: str, rejects_sink: str, checkpoints: str, seed: int = 0, trigger: Trigger = AVAILABLE_NOW):
    """Two queries over raw chat: decisions and rejects, each with its own checkpoint."""
    return (
        start_folder_sink(live_decisions(messages, listings, seed), decisions_sink, f"{checkpoints}/decisions", trigger=trigger),
        start_folder_sink(malformed_messages(messages), rejects_sink, f"{checkpoints}/rejects", trigger=trigger),
    )


def live_chat_to_decisions_stream_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Run the live pipeline over the stored raw chat until idle; return the decisions sink."""
    use_utc(spark)
    run = new_run(spark, "live_chat_to_decisions_stream")
    messages = tables.read_stream(spark, tables_dir, tables.CHAT_MESSAGES)
    listings = tables.stream_listings(spark, tables_dir)
    drain(*start_live(messages, listings, run.sink("decisions"), run.sink("rejects"), run.checkpoint(), seed, FINAL))
    return read_sink(spark, run.sink("decisions"), DECISION)


def start_chat_to_decisions_live(
    spark: SparkSession,
    conn: KafkaConnection,
    chat_topic: str,
    decision_topic: str,
    checkpoint: str,
    seed: int = 0,
    trigger_interval: str | None = None,
    starts: Mapping[int, int] | str = "latest",
    time_from_key: bool = True,
):
    """The shipped deployment: chat topic to the decision topic, without end.

    ``starts`` is an offset per partition, or where to start in all of them. Spark
    publishes records with the time of publishing, so minutes follow the event
    time in the keys unless ``time_from_key`` is off.
    """
    use_utc(spark)
    records = read_topic_stream(spark, conn, chat_topic, starts)
    return write_topic_stream(decision_stream(records, seed, time_from_key=time_from_key), conn, decision_topic, checkpoint, trigger_interval)

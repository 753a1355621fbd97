"""Continuous ingestion and the incoming-message log.

Both are stateless: each message is handled alone, so no watermark is set
and nothing is dropped as late. The directory is read once per run as a
static table and joined to the stream with a size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators.directory import directory_channels, subscribed_messages
from chatpulse.operators.messages import (
    malformed_messages,
    prepare_messages,
    prepared_from_records,
    topic_records,
    valid_messages,
)
from chatpulse.plans.feed import incoming_log_lines
from chatpulse.session import use_utc
from chatpulse.sources import tables
from chatpulse.sources.kafka import KafkaConnection, write_topic_stream
from chatpulse.sources.schemas import INGESTED_RECORD
from chatpulse.streaming.runner import AVAILABLE_NOW, Trigger, drain, new_run, read_sink, start_folder_sink


def kept_stream(messages: DataFrame, listings: DataFrame) -> DataFrame:
    """Streaming messages kept by the ingest rules, against a static directory."""
    return subscribed_messages(valid_messages(messages), directory_channels(listings))


def start_ingest(messages: DataFrame, listings: DataFrame, records_sink: str, rejects_sink: str, checkpoints: str, trigger: Trigger = AVAILABLE_NOW):
    """Two queries over one source: chat-topic records and rejects, each with its own checkpoint."""
    records = topic_records(kept_stream(messages, listings))
    rejects = malformed_messages(messages)
    return (
        start_folder_sink(records, records_sink, f"{checkpoints}/records", trigger=trigger),
        start_folder_sink(rejects, rejects_sink, f"{checkpoints}/rejects", trigger=trigger),
    )


def ingest_chat_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the stored chat as a stream until idle; return the records sink."""
    use_utc(spark)
    run = new_run(spark, "ingest_chat_stream")
    messages = tables.read_stream(spark, tables_dir, tables.CHAT_MESSAGES)
    listings = tables.stream_listings(spark, tables_dir)
    drain(*start_ingest(messages, listings, run.sink("records"), run.sink("rejects"), run.checkpoint()))
    return prepared_from_records(read_sink(spark, run.sink("records"), INGESTED_RECORD))


def start_incoming_log(messages: DataFrame, sink: str, checkpoint: str, clock: dt.datetime, trigger: Trigger = AVAILABLE_NOW):
    """Write one ``IN:`` text line per non-echo message to a text folder."""
    return start_folder_sink(incoming_log_lines(messages, clock).select("line"), sink, checkpoint, fmt="text", trigger=trigger)


def incoming_log_stream_job(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """The incoming log over the stored chat as a stream; the clock is fixed once per run."""
    use_utc(spark)
    clock = clock or dt.datetime.now(dt.timezone.utc)
    run = new_run(spark, "incoming_log_stream")
    messages = tables.read_stream(spark, tables_dir, tables.CHAT_MESSAGES)
    drain(start_incoming_log(messages, run.sink(), run.checkpoint(), clock))
    return spark.read.text(run.sink()).select(F.col("value").alias("line"))


def start_ingest_to_topic(messages: DataFrame, listings: DataFrame, conn: KafkaConnection, topic: str, rejects_sink: str, checkpoints: str):
    """Publish keyed chat records to the chat topic; rejects go to a folder.

    Spark's Kafka sink sets the record time itself, so readers take event
    time from the ``<channel>-<millis>`` key (see ``records_event_time``).
    """
    records = prepare_messages(kept_stream(messages, listings))
    return (
        write_topic_stream(records, conn, topic, f"{checkpoints}/records"),
        start_folder_sink(malformed_messages(messages), rejects_sink, f"{checkpoints}/rejects", trigger=Trigger(processing_time="10 seconds")),
    )

"""The whole system as three continuous queries that only share topic folders.

The producer ingests raw chat into the chat topic, the decision job reads that topic and
writes the decision topic, and the player turns each decision into a key. Each has its
own checkpoint, so any of them can be stopped and started again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.keys import event_time_from_key, window_key_end
from chatpulse.functions.text import decode_utf8
from chatpulse.operators.decisions import decide, decisions_to_actions, encode_decisions
from chatpulse.operators.sentiment import random_sentiment
from chatpulse.operators.windows import WATERMARK_DELAY
from chatpulse.plans.decisions import SENTIMENT, dominant_sentiment
from chatpulse.session import use_utc
from chatpulse.sources import tables
from chatpulse.streaming.actions import start_actions
from chatpulse.streaming.ingest import start_ingest
from chatpulse.streaming.runner import AVAILABLE_NOW, FINAL, Trigger, drain, new_run, read_sink, start_folder_sink

DECISION_TOPIC = "chat-buttons"


def decision_records(records: DataFrame, seed: int = 0, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Chat-topic records to decision-topic records, with event time and labels taken from the record keys.

    Neither depends on where and when a record was published, so replayed chat is
    decided alike. A record's offset is a hash of its key, which is its identity here.
    """
    key = decode_utf8("key")
    keyed = records.select(key.alias("key"), event_time_from_key(key, "timestamp").alias("timestamp"))
    labelled = random_sentiment(keyed, seed, ("key",), SENTIMENT)
    decisions = encode_decisions(decide(dominant_sentiment(labelled, watermark=delay, seeded=True), seed))
    return decisions.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(DECISION_TOPIC).alias("topic"),
        F.lit(0).alias("partition"),
        F.shiftrightunsigned(F.xxhash64("key"), 1).alias("offset"),
        window_key_end("key").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def start_producer(messages: DataFrame, listings: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW):
    """Raw chat to ``<root>/chat``, what cannot be keyed to ``<root>/rejected_chat``."""
    return start_ingest(messages, listings, f"{root}/chat", f"{root}/rejected_chat", f"{root}/_checkpoints/producer", trigger)


def start_decider(spark: SparkSession, root: str, seed: int = 0, trigger: Trigger = AVAILABLE_NOW):
    """``<root>/chat`` to ``<root>/decisions``."""
    records = tables.read_stream_folder(spark, f"{root}/chat", tables.CHAT_RECORDS)
    return start_folder_sink(decision_records(records, seed), f"{root}/decisions", f"{root}/_checkpoints/decider", trigger=trigger)


def start_player(spark: SparkSession, root: str, trigger: Trigger = AVAILABLE_NOW):
    """``<root>/decisions`` to ``<root>/actions``, unreadable ones to ``<root>/rejected_decisions``."""
    records = tables.read_stream_folder(spark, f"{root}/decisions", tables.DECISION_RECORDS)
    return start_actions(records, f"{root}/actions", f"{root}/rejected_decisions", f"{root}/_checkpoints/player", trigger)


def read_actions(spark: SparkSession, root: str) -> DataFrame:
    """The keys to press so far, with the decision behind each."""
    schema = decisions_to_actions(tables.read_stream_folder(spark, f"{root}/decisions", tables.DECISION_RECORDS)).schema
    return read_sink(spark, f"{root}/actions", schema).select("window_key", "avg_sentiment", "button", "key_press")


def chat_to_actions_through_topics_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Run producer, decision job and player one after another over the stored chat; return the keys to press."""
    use_utc(spark)
    root = new_run(spark, "chat_to_actions_through_topics").root
    messages = tables.read_stream(spark, tables_dir, tables.CHAT_MESSAGES)
    drain(*start_producer(messages, tables.stream_listings(spark, tables_dir), root))
    drain(start_decider(spark, root, seed, FINAL))
    drain(*start_player(spark, root))
    return read_actions(spark, root)

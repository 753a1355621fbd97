"""Ingest rules for raw chat: echo filter, rejects and chat-topic shaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.keys import epoch_millis, message_key

MISSING_CHANNEL = "missing channel"
MISSING_TIMESTAMP = "missing timestamp"
CHAT_TOPIC = "chat-messages"


def not_echo() -> Column:
    """True unless the message is flagged as the relay bot's own; a null flag keeps it.

    Written as plain comparisons so the Parquet reader can push it down.
    """
    return F.col("echo").isNull() | (F.col("echo") == F.lit(False))


def drop_echo(messages: DataFrame) -> DataFrame:
    """Remove the bot's own messages, keeping every column unchanged."""
    return messages.where(not_echo())


def reject_reason() -> Column:
    """Why a message cannot be keyed, or null when it can."""
    return (
        F.when(F.col("channel").isNull(), F.lit(MISSING_CHANNEL))
        .when(F.col("timestamp").isNull(), F.lit(MISSING_TIMESTAMP))
    )


def keyable() -> Column:
    """True when a message has both a channel and an event time."""
    return F.col("channel").isNotNull() & F.col("timestamp").isNotNull()


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Non-echo messages without a channel or event time, each with a reason."""
    return (
        drop_echo(messages)
        .where(~keyable())
        .select("id", "channel", "author", "content", "timestamp", reject_reason().alias("reason"))
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Non-echo messages that carry both a channel and an event time."""
    return drop_echo(messages).where(keyable())


def split_malformed(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)``: keyable non-echo messages, and the others with a reason."""
    return valid_messages(messages), malformed_messages(messages)


def topic_records(messages: DataFrame, topic: str = CHAT_TOPIC) -> DataFrame:
    """Messages as a reader of the chat topic sees them, with event time as record time, plus the channel.

    The offset is a hash of the message rather than a position: a message that
    is written again gets the same identity, and so the same seeded label.
    """
    identity = F.xxhash64("id", "received_at", "channel", "timestamp", "content")
    millis = epoch_millis("timestamp")
    return messages.select(
        message_key("channel", millis).cast("binary").alias("key"),
        F.col("content").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.shiftrightunsigned(identity, 1).alias("offset"),
        F.timestamp_millis(millis).alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.col("channel"),
    )


def prepared_from_records(records: DataFrame) -> DataFrame:
    """The columns of ``prepare_messages`` from written ``topic_records``."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.unix_millis("timestamp").alias("timestamp"),
        "channel",
    )


def prepare_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """Shape messages as chat-topic records: key, value (text), epoch-ms time, channel, and the columns to ``keep``."""
    millis = epoch_millis("timestamp")
    return messages.select(
        message_key("channel", millis).alias("key"),
        F.col("content").alias("value"),
        millis.alias("timestamp"),
        F.col("channel"),
        *keep,
    )

"""Ingesting raw chat: echo filter, directory restriction, rejects and chat-topic records.

Kept, rejected and dropped rows partition the input exactly: echoes are
dropped, unkeyable non-echo rows are rejected with a reason, and the rest
are kept when their channel is listed in the directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.operators.directory import (
    channel_directory,
    directory_channels,
    malformed_listings,
    subscribed_messages,
)
from chatpulse.operators.messages import (
    drop_echo,
    malformed_messages,
    prepare_messages,
    prepared_from_records,
    reject_reason,
    split_malformed,
    topic_records,
)
from chatpulse.operators.recovery import LOST, PUBLISHED, repaired_messages
from chatpulse.session import use_utc, work_dir
from chatpulse.sources import tables


def ingest_chat(messages: DataFrame, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)``: chat-topic records and messages that cannot be keyed."""
    valid, rejects = split_malformed(messages)
    kept = subscribed_messages(valid, directory_channels(listings))
    return topic_records(kept), rejects


def ingest_chat_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keyed chat-topic records from raw chat (echoes dropped, unlisted channels skipped).

    Writes ``records``, which the decision jobs can read, and ``rejects`` under
    ``out_dir`` (by default a new work folder) and returns the written records.
    """
    use_utc(spark)
    out_dir = out_dir or work_dir(spark, "ingest_chat")
    records, rejects = ingest_chat(tables.chat_messages(spark, tables_dir), tables.stream_listings(spark, tables_dir))
    rejects.write.parquet(f"{out_dir}/rejects")
    return prepared_from_records(tables.written(records, f"{out_dir}/records"))


def recover_rejected_messages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What becomes of each message that ingestion rejects, once its raw chat line has been read.

    Writes the repaired messages of listed channels as chat-topic ``records``, and those
    beyond repair with a reason as ``lost``, under ``out_dir`` or a new work folder.
    """
    use_utc(spark)
    out_dir = out_dir or work_dir(spark, "recovered_messages")
    channels = directory_channels(tables.stream_listings(spark, tables_dir))
    repaired = tables.written(repaired_messages(tables.chat_messages(spark, tables_dir), channels), f"{out_dir}/repaired")
    topic_records(repaired.where(F.col("outcome") == PUBLISHED)).write.parquet(f"{out_dir}/records")
    repaired.where(F.col("outcome") == LOST).select("id", "raw_data", reject_reason().alias("reason")).write.parquet(f"{out_dir}/lost")
    shaped = prepare_messages(repaired, "id", "outcome")
    fields = ("key", "value", "timestamp", "channel")
    return shaped.select("id", "outcome", *(F.when(F.col("outcome") == PUBLISHED, F.col(c)).alias(c) for c in fields))


def malformed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-echo messages without channel or time, with the reason."""
    return malformed_messages(tables.chat_messages(spark, tables_dir))


def drop_echo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw chat without the relay bot's own messages."""
    return drop_echo(tables.chat_messages(spark, tables_dir))


def subscribed_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw chat restricted to listed channels (semi join)."""
    listings = tables.stream_listings(spark, tables_dir)
    return subscribed_messages(tables.chat_messages(spark, tables_dir), directory_channels(listings))


def channel_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of each parsable directory response."""
    return channel_directory(tables.stream_listings(spark, tables_dir)).drop("fetched_at")


def directory_channels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lower-cased channel names with entry counts and first fetch time."""
    return directory_channels(tables.stream_listings(spark, tables_dir))


def malformed_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory responses with no channel list, with the reason."""
    return malformed_listings(tables.stream_listings(spark, tables_dir))


# Cross-check SQL (DuckDB, tables as views under their own names) ---------------

_ENTRIES_SQL = """
entries AS (
  SELECT response_id, fetched_at, i::INTEGER AS position,
         json_extract_string(body, '$.data[' || i || '].user_name') AS user_name,
         json_extract_string(body, '$.data[' || i || '].user_login') AS user_login
  FROM (
    SELECT response_id, fetched_at, body,
           unnest(range(json_array_length(body, '$.data')::BIGINT)) AS i
    FROM stream_listings
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
  )
)"""

CHANNEL_DIRECTORY_SQL = "WITH" + _ENTRIES_SQL + """
SELECT response_id, position, user_name, user_login FROM entries"""

DIRECTORY_CHANNELS_SQL = "WITH" + _ENTRIES_SQL + """
SELECT lower(user_name) AS channel, count(*) AS entries, min(fetched_at) AS first_seen
FROM entries WHERE user_name IS NOT NULL AND user_name <> ''
GROUP BY lower(user_name)"""

MALFORMED_LISTINGS_SQL = """
SELECT response_id, fetched_at, status,
       CASE WHEN NOT json_valid(body) THEN 'not json' ELSE 'no data array' END AS reason
FROM stream_listings
WHERE NOT coalesce(CASE WHEN json_valid(body)
                        THEN json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY' END, false)"""

_CHANNELS_SQL = "WITH" + _ENTRIES_SQL + """,
listed AS (SELECT DISTINCT lower(user_name) AS channel FROM entries WHERE user_name IS NOT NULL AND user_name <> '')"""

DROP_ECHO_SQL = "SELECT * FROM chat_messages WHERE echo IS NOT TRUE"

SUBSCRIBED_MESSAGES_SQL = _CHANNELS_SQL + """
SELECT * FROM chat_messages WHERE lower(channel) IN (SELECT channel FROM listed)"""

MALFORMED_MESSAGES_SQL = """
SELECT id, channel, author, content, timestamp,
       CASE WHEN channel IS NULL THEN 'missing channel' ELSE 'missing timestamp' END AS reason
FROM chat_messages
WHERE echo IS NOT TRUE AND (channel IS NULL OR timestamp IS NULL)"""

INGEST_CHAT_SQL = _CHANNELS_SQL + """
SELECT channel || '-' || (epoch_us(timestamp) // 1000) AS key, content AS value,
       epoch_us(timestamp) // 1000 AS timestamp, channel
FROM chat_messages
WHERE echo IS NOT TRUE AND channel IS NOT NULL AND timestamp IS NOT NULL
  AND lower(channel) IN (SELECT channel FROM listed)"""

"""Reading the chat topic: decoding, event-time recovery, payload checks, offsets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators.records import (
    EARLIEST,
    decode_records,
    invalid_payload_records,
    records_event_time,
    records_from_offsets,
)
from chatpulse.sources import tables


def decode_chat_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat-topic records with key and value decoded and repaired."""
    return decode_records(tables.chat_records(spark, tables_dir))


def chat_records_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel and event time recovered from record keys."""
    return records_event_time(tables.chat_records(spark, tables_dir))


def invalid_payload_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose value is not valid UTF-8, with the repaired text."""
    return invalid_payload_records(tables.chat_records(spark, tables_dir))


def chat_records_from_offsets_job(
    spark: SparkSession, tables_dir: str, starts: Mapping[int, int] | None = None
) -> DataFrame:
    """Records from per-partition starting offsets; by default every partition from the earliest."""
    return records_from_offsets(tables.chat_records(spark, tables_dir), starts or {}, EARLIEST)


# Cross-check SQL (DuckDB). Keys of the chat topic are valid UTF-8, so decode() applies.

CHAT_RECORDS_EVENT_TIME_SQL = """
WITH parsed AS (
  SELECT topic, "partition", "offset", timestamp,
         CASE WHEN regexp_matches(decode(key), '^(.*)-([0-9]+)$')
              THEN TRY_CAST(regexp_extract(decode(key), '^(.*)-([0-9]+)$', 2) AS BIGINT) END AS key_millis,
         regexp_extract(decode(key), '^(.*)-([0-9]+)$', 1) AS prefix
  FROM chat_records
)
SELECT topic, "partition", "offset",
       CASE WHEN key_millis IS NOT NULL THEN prefix END AS channel,
       key_millis,
       coalesce(make_timestamp(key_millis * 1000)::TIMESTAMPTZ, timestamp) AS event_time,
       timestamp AS record_time,
       CASE WHEN key_millis IS NOT NULL THEN 'key' ELSE 'record' END AS time_source
FROM parsed"""

"""Per-minute statistics of raw chat: modes, volumes, lateness and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators.audits import arrival_delay_percentiles, late_arrival_audit
from chatpulse.operators.sketches import approx_most_common_in_window
from chatpulse.operators.windows import count_per_window, flatten_window, most_common_in_window
from chatpulse.session import use_utc
from chatpulse.sources import tables


def most_common_per_minute(messages: DataFrame, column: str, watermark: str | None = None) -> DataFrame:
    """``window_start, window_end, avg_<column>, count``: the most repeated cell per minute."""
    return flatten_window(most_common_in_window(messages, column, watermark=watermark))


def most_common_message_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most repeated whole message per minute."""
    return most_common_per_minute(tables.chat_messages(spark, tables_dir), "content")


def most_active_author_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author with most messages per minute."""
    return most_common_per_minute(tables.chat_messages(spark, tables_dir), "author")


def channel_counts_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per channel and minute."""
    return count_per_window(tables.chat_messages(spark, tables_dir), "channel")


def approx_most_common_message_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most repeated message per minute from bounded summaries."""
    return approx_most_common_in_window(tables.chat_messages(spark, tables_dir), "content")


def late_arrival_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per minute that a 5-second-watermark stream would drop, by arrival order."""
    return late_arrival_audit(tables.chat_messages(spark, tables_dir))


def arrival_delay_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-channel receive delay: share over 5 s and approximate percentiles."""
    use_utc(spark)
    return arrival_delay_percentiles(tables.chat_messages(spark, tables_dir))


# Cross-check SQL (DuckDB, tables as views under their own names) ---------------


def _mode_sql(column: str) -> str:
    return f"""
WITH counts AS (
  SELECT epoch_us(timestamp) // 60000000 AS m, {column} AS v, count(*) AS n
  FROM chat_messages WHERE timestamp IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY n DESC, v DESC NULLS LAST) AS r FROM counts
)
SELECT to_timestamp(m * 60) AS window_start, to_timestamp(m * 60 + 60) AS window_end,
       v AS avg_{column}, n AS count
FROM ranked WHERE r = 1"""


MOST_COMMON_MESSAGE_PER_MINUTE_SQL = _mode_sql("content")

MOST_ACTIVE_AUTHOR_PER_MINUTE_SQL = _mode_sql("author")

CHANNEL_COUNTS_PER_MINUTE_SQL = """
SELECT to_timestamp((epoch_us(timestamp) // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us(timestamp) // 60000000) * 60 + 60) AS window_end,
       channel, count(*) AS count
FROM chat_messages WHERE timestamp IS NOT NULL GROUP BY ALL"""

LATE_ARRIVAL_AUDIT_SQL = """
WITH rows AS (
  SELECT epoch_us(received_at) AS r, epoch_us(timestamp) AS t,
         (epoch_us(timestamp) // 60000000) AS m,
         (epoch_us(received_at) - epoch_us(timestamp)) // 1000 AS delay
  FROM chat_messages WHERE timestamp IS NOT NULL
),
arrivals AS (SELECT r, max(t) AS mt FROM rows GROUP BY r),
seen AS (
  SELECT r, max(mt) OVER (ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM arrivals
)
SELECT to_timestamp(m * 60) AS window_start, to_timestamp(m * 60 + 60) AS window_end,
       count(*) AS rows,
       sum(CASE WHEN wm IS NOT NULL AND (m + 1) * 60000000 <= wm - 5000000 THEN 1 ELSE 0 END) AS late_rows,
       max(delay) AS max_delay_ms
FROM rows JOIN seen USING (r)
GROUP BY m"""

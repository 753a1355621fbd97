"""Labelled and ordered chat feeds and their log lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.logs import incoming_line, render_result, scored_line
from chatpulse.models import keyword_factory
from chatpulse.operators.messages import drop_echo
from chatpulse.operators.ordering import number_rows
from chatpulse.operators.sentiment import ModelFactory, add_scored_sentiment, add_sentiment, random_sentiment
from chatpulse.plans.decisions import kept_messages
from chatpulse.session import use_utc, work_dir
from chatpulse.sources import tables

FEED_COLUMNS = ("id", "timestamp", "channel", "author", "content")
# Feed order: event time, then id; the remaining columns (nulls first) only
# break ties, so positions are reproducible and rows still tied are identical.
FEED_ORDER = ("timestamp", "id", "channel", "author", "content")


def clock_column(clock: dt.datetime | Column | None) -> Column:
    """The processing clock: a column, a fixed timestamp, or (by default) the job's start time."""
    if isinstance(clock, Column):
        return clock
    return F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")


def order_by_event_time(messages: DataFrame) -> DataFrame:
    """Non-echo messages with an event time, numbered 1..n by (timestamp, id)."""
    rows = drop_echo(messages).where(F.col("timestamp").isNotNull()).select(*FEED_COLUMNS)
    return number_rows(rows, list(FEED_ORDER)).select("position", *FEED_COLUMNS)


def scored_feed(messages: DataFrame, listings: DataFrame, factory: ModelFactory, batched: bool = False) -> DataFrame:
    """Kept messages in event-time order, each with the classifier's first result."""
    rows = kept_messages(messages, listings).select(*FEED_COLUMNS)
    numbered = number_rows(rows, list(FEED_ORDER))
    scored = add_scored_sentiment(numbered, factory, batched=batched)
    return scored.select(
        "position",
        *FEED_COLUMNS,
        F.col("sentiment.label").alias("sentiment_label"),
        F.col("sentiment.score").alias("sentiment_score"),
    )


def incoming_log_lines(messages: DataFrame, clock: dt.datetime | Column | None = None) -> DataFrame:
    """One ``IN:`` line per non-echo message; works on streams too."""
    return drop_echo(messages).select(
        "id",
        incoming_line(F.col("timestamp"), clock_column(clock), F.col("author"), F.col("content"), F.col("id")).alias("line"),
    )


def scored_log_lines(
    feed: DataFrame, clock: dt.datetime | Column | None = None, keep: tuple[str, ...] = ("position",)
) -> DataFrame:
    """One ``OUT:`` line per scored-feed row, with the ``keep`` columns that give its feed order."""
    result = render_result(F.col("sentiment_label"), F.col("sentiment_score"))
    return feed.select(
        *keep,
        scored_line(F.col("timestamp"), clock_column(clock), F.col("author"), F.col("content"), F.col("id"), result).alias("line"),
    )


def write_lines(lines: DataFrame, out_dir: str, order: tuple[str, ...] = ()) -> None:
    """Write the ``line`` column as a text folder, part files following ``order`` when given.

    The sort is a distributed range sort; reading the part files in name
    order gives the lines in that order.
    """
    if order:
        lines = lines.orderBy(*order)
    lines.select("line").write.text(out_dir)


def random_sentiment_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Seeded label per message."""
    rows = tables.chat_messages(spark, tables_dir).select("id", "channel", "timestamp", "content")
    return random_sentiment(rows, seed)


def add_sentiment_job(spark: SparkSession, tables_dir: str, factory: ModelFactory = keyword_factory) -> DataFrame:
    """Model label per message."""
    return add_sentiment(tables.chat_messages(spark, tables_dir).select("id", "content"), factory)


def add_scored_sentiment_job(spark: SparkSession, tables_dir: str, factory: ModelFactory = keyword_factory) -> DataFrame:
    """Model label and score per message, all fields kept."""
    return add_scored_sentiment(tables.chat_messages(spark, tables_dir), factory)


def order_by_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-echo messages numbered by (time, id)."""
    return order_by_event_time(tables.chat_messages(spark, tables_dir))


def scored_feed_job(
    spark: SparkSession, tables_dir: str, factory: ModelFactory = keyword_factory, out_dir: str | None = None
) -> DataFrame:
    """Listed-channel messages in time order with the model's result, written to ``out_dir`` or a new work folder."""
    use_utc(spark)
    scored = scored_feed(tables.chat_messages(spark, tables_dir), tables.stream_listings(spark, tables_dir), factory)
    return tables.written(scored, out_dir or work_dir(spark, "scored_feed"))


def incoming_log_lines_job(spark: SparkSession, tables_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """One ``IN:`` log line per non-echo message."""
    use_utc(spark)
    return incoming_log_lines(tables.chat_messages(spark, tables_dir), clock)


def scored_log_lines_job(
    spark: SparkSession,
    tables_dir: str,
    clock: dt.datetime | None = None,
    factory: ModelFactory = keyword_factory,
    out_dir: str | None = None,
) -> DataFrame:
    """One ``OUT:`` log line per scored-feed message, written to ``out_dir`` or a new work folder."""
    use_utc(spark)
    scored = scored_feed(tables.chat_messages(spark, tables_dir), tables.stream_listings(spark, tables_dir), factory)
    return tables.written(scored_log_lines(scored, clock), out_dir or work_dir(spark, "scored_log_lines"))


# Cross-check SQL (DuckDB, tables as views under their own names) ---------------

RANDOM_SENTIMENT_SQL = """
SELECT id, channel, timestamp, content,
       ['positive', 'negative', 'neutral'][(('0x' || substr(md5('0|' || id), 1, 8))::BIGINT % 3) + 1] AS sentiment
FROM chat_messages"""

ORDER_BY_EVENT_TIME_SQL = """
SELECT row_number() OVER (
         ORDER BY timestamp, id, channel NULLS FIRST, author NULLS FIRST, content NULLS FIRST
       ) AS position, id, timestamp, channel, author, content
FROM chat_messages WHERE echo IS NOT TRUE AND timestamp IS NOT NULL"""

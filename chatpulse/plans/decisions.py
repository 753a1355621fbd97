"""From chat to controller decisions: labels, windowed mode, button, encoded record.

The flagship job reads the chat topic's records, labels each, finds the
dominant label per event-time minute and publishes one decision per
non-empty minute. With seeded labels the plan is a scan, one partial-then-final
hash aggregation and projections: no Python, no sort, and one shuffle whose
size is bounded by minutes x tasks. A model's labels take a second aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.decisions import button_to_key, seeded_button
from chatpulse.functions.keys import event_time_from_key, key_channel
from chatpulse.functions.text import decode_utf8
from chatpulse.models import keyword_factory, short_word_factory
from chatpulse.operators.decisions import decide, encode_decisions
from chatpulse.operators.directory import directory_channels, subscribed_messages
from chatpulse.operators.messages import valid_messages
from chatpulse.operators.sentiment import ModelFactory, label_records, model_agreement, random_sentiment
from chatpulse.functions.draws import SENTIMENTS
from chatpulse.operators.windows import (
    MINUTE,
    flatten_window,
    mode_of_known_values,
    most_common_in_window,
    ties_of_known_values,
    window_value_counts,
)
from chatpulse.session import use_utc, work_dir
from chatpulse.sources import tables

SENTIMENT = "sentiment"


def dominant_sentiment(
    labelled: DataFrame,
    time_col: str = "timestamp",
    keys: tuple[str, ...] = (),
    watermark: str | None = None,
    seeded: bool = False,
) -> DataFrame:
    """``window, *keys, avg_sentiment, count`` from rows with a ``sentiment`` column.

    ``seeded`` says the labels are seeded draws, so only the three
    sentiments occur and the mode needs a single aggregation.
    """
    if seeded:
        return mode_of_known_values(labelled, SENTIMENT, SENTIMENTS, MINUTE, time_col, keys, watermark)
    return most_common_in_window(labelled, SENTIMENT, MINUTE, time_col, keys, watermark)


def chat_to_decisions(
    records: DataFrame,
    seed: int = 0,
    factory: ModelFactory | None = None,
    watermark: str | None = None,
    time_from_key: bool = False,
    batched: bool = False,
) -> DataFrame:
    """Chat-topic records to decision records ``key, value``, one per non-empty minute.

    Without ``factory`` labels are seeded draws on the record identity; with
    one, the model labels the decoded text. ``watermark`` makes the job a
    valid append-mode stream. ``time_from_key`` takes event time from
    ``<channel>-<millis>`` keys where present (replayed history carries its
    publish time as record time), else from the record. A ``batched`` model
    takes a list of texts at a time.
    """
    if time_from_key:
        records = records.withColumn("timestamp", event_time_from_key(decode_utf8("key"), F.col("timestamp")))
    labelled = label_records(records, seed, factory, batched=batched)
    summary = dominant_sentiment(labelled, watermark=watermark, seeded=factory is None)
    return encode_decisions(decide(summary, seed))


def replay_decisions_from_keys(records: DataFrame, seed: int = 0) -> DataFrame:
    """Decisions with event time taken from ``<channel>-<millis>`` keys when present.

    Replayed history carries its publish time as the record time; the key
    keeps the original event time, so windows are assigned from it.
    """
    return chat_to_decisions(records, seed, time_from_key=True)


def decisions_per_channel(records: DataFrame, seed: int = 0, watermark: str | None = None) -> DataFrame:
    """One decision per channel and minute, the channel recovered from the record key.

    Records whose key has no channel form one null-channel group. A hot
    channel costs nothing extra: the counts are combined per task before the
    shuffle on (minute, channel).
    """
    labelled = label_records(records, seed).withColumn("channel", key_channel(decode_utf8("key")))
    summary = dominant_sentiment(labelled, keys=("channel",), watermark=watermark, seeded=True)
    identity = (F.coalesce(F.col("channel"), F.lit("")), F.col("window.start").cast("long"))
    decided = summary.withColumn("button", seeded_button(F.col("avg_sentiment"), seed, *identity))
    return flatten_window(decided).select(
        "channel", "window_start", "window_end", "avg_sentiment", "count", "button"
    )


def sentiment_counts(records: DataFrame, seed: int = 0, factory: ModelFactory | None = None) -> DataFrame:
    """Records per minute and label: ``window_start, window_end, sentiment, count``.

    With ``factory`` the labels are the model's for the decoded text (null
    text gives a null label), so the mix can be compared with the seeded draws.
    """
    counts = window_value_counts(label_records(records, seed, factory), SENTIMENT)
    return flatten_window(counts.select("window", F.col("__value").alias(SENTIMENT), F.col("__count").alias("count")))


def channel_sentiment_per_hour(records: DataFrame, seed: int = 0) -> DataFrame:
    """Records per channel (from the record key), hour and label.

    One hash aggregation with a map-side partial step; a hot channel is
    combined per task before the shuffle.
    """
    labelled = label_records(records, seed).withColumn("channel", key_channel(decode_utf8("key")))
    counts = window_value_counts(labelled, SENTIMENT, duration="1 hour", keys=("channel",))
    return counts.select(
        "channel",
        F.col("window.start").alias("hour_start"),
        F.col("__value").alias(SENTIMENT),
        F.col("__count").alias("count"),
    )


def tied_sentiment_windows(records: DataFrame, seed: int = 0) -> DataFrame:
    """Minutes where two or more labels share the top count, with the label the tie rule picks."""
    tied = ties_of_known_values(label_records(records, seed), SENTIMENT, SENTIMENTS)
    return flatten_window(tied).select("window_start", "window_end", "avg_sentiment", "top_count", "tied")


def kept_messages(messages: DataFrame, listings: DataFrame) -> DataFrame:
    """Messages the ingest job keeps: not echo, keyable, from a listed channel."""
    return subscribed_messages(valid_messages(messages), directory_channels(listings))


def messages_to_decision_summary(messages: DataFrame, listings: DataFrame, seed: int = 0, watermark: str | None = None) -> DataFrame:
    """Kept messages labelled by seeded draws on their id, reduced to the dominant label per minute."""
    labelled = random_sentiment(kept_messages(messages, listings), seed, ("id",), SENTIMENT)
    return decide(dominant_sentiment(labelled, watermark=watermark, seeded=True), seed)


def chat_messages_to_decisions(messages: DataFrame, listings: DataFrame, seed: int = 0) -> DataFrame:
    """Raw chat to encoded decision records ``key, value``."""
    return encode_decisions(messages_to_decision_summary(messages, listings, seed))


def chat_messages_to_actions(messages: DataFrame, listings: DataFrame, seed: int = 0) -> DataFrame:
    """Raw chat to per-minute decisions with plain columns and the key each button presses."""
    decided = messages_to_decision_summary(messages, listings, seed)
    return flatten_window(decided).select(
        "window_start",
        "window_end",
        "avg_sentiment",
        "count",
        "button",
        button_to_key(F.col("button")).alias("key_press"),
    )


# Jobs over the stored tables -------------------------------------------------


def chat_to_decisions_job(spark: SparkSession, tables_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Seeded label per chat-topic record, dominant label per minute, one encoded decision (key, JSON value) per non-empty minute.

    The decisions are written to ``out_dir``, by default a new work folder, and read back.
    """
    use_utc(spark)
    decisions = chat_to_decisions(tables.chat_records(spark, tables_dir), seed)
    return tables.written(decisions, out_dir or work_dir(spark, "chat_to_decisions"))


def chat_to_decisions_with_model_job(
    spark: SparkSession, tables_dir: str, seed: int = 0, factory: ModelFactory = keyword_factory, out_dir: str | None = None
) -> DataFrame:
    """The same with a user model labelling the decoded text."""
    use_utc(spark)
    decisions = chat_to_decisions(tables.chat_records(spark, tables_dir), seed, factory)
    return tables.written(decisions, out_dir or work_dir(spark, "chat_to_decisions_with_model"))


def chat_to_decisions_per_channel_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """One decision per channel (from the record key) and minute."""
    use_utc(spark)
    return decisions_per_channel(tables.chat_records(spark, tables_dir), seed)


def replay_decisions_from_keys_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Decisions with event time taken from ``<channel>-<millis>`` keys, for replayed history."""
    use_utc(spark)
    return replay_decisions_from_keys(tables.chat_records(spark, tables_dir), seed)


def dominant_sentiment_per_minute_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Winning label and its count per minute."""
    use_utc(spark)
    labelled = label_records(tables.chat_records(spark, tables_dir), seed)
    return flatten_window(dominant_sentiment(labelled, seeded=True))


def channel_sentiment_per_hour_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Seeded-label mix per channel and hour of the chat topic."""
    use_utc(spark)
    return channel_sentiment_per_hour(tables.chat_records(spark, tables_dir), seed)


def tied_windows_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Minutes where labels tie for the top count, with the label the tie rule picks."""
    use_utc(spark)
    return tied_sentiment_windows(tables.chat_records(spark, tables_dir), seed)


def sentiment_counts_per_minute_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Records per minute and label."""
    use_utc(spark)
    return sentiment_counts(tables.chat_records(spark, tables_dir), seed)


def model_sentiment_counts_per_minute_job(spark: SparkSession, tables_dir: str, factory: ModelFactory = keyword_factory) -> DataFrame:
    """Records per minute and label when a user model labels the text."""
    use_utc(spark)
    return sentiment_counts(tables.chat_records(spark, tables_dir), factory=factory)


def model_agreement_job(
    spark: SparkSession, tables_dir: str, first: ModelFactory = keyword_factory, second: ModelFactory = short_word_factory
) -> DataFrame:
    """How often two sentiment models give the chat topic's records each pair of labels."""
    return model_agreement(tables.chat_records(spark, tables_dir), first, second)


def chat_messages_to_decisions_job(spark: SparkSession, tables_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Raw chat through the ingest rules to encoded decisions, labels seeded by message id; written like the others."""
    use_utc(spark)
    decisions = chat_messages_to_decisions(
        tables.chat_messages(spark, tables_dir), tables.stream_listings(spark, tables_dir), seed
    )
    return tables.written(decisions, out_dir or work_dir(spark, "chat_messages_to_decisions"))


def chat_messages_to_actions_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """The same as plain columns plus the key each decision presses."""
    use_utc(spark)
    return chat_messages_to_actions(
        tables.chat_messages(spark, tables_dir), tables.stream_listings(spark, tables_dir), seed
    )


# Cross-check SQL (DuckDB, tables as views under their own names) ---------------
# Each statement restates one job's result independently of Spark; the tests
# run both and compare the rows.

_RECORD_LABELS_SQL = """
labelled AS (
  SELECT timestamp AS ts,
         ['positive', 'negative', 'neutral'][
           (('0x' || substr(md5('0|' || topic || '|' || "partition" || '|' || "offset"), 1, 8))::BIGINT % 3) + 1
         ] AS sentiment
  FROM chat_records WHERE timestamp IS NOT NULL
)"""

_MODE_SQL = """
counts AS (
  SELECT (epoch_us(ts) // 60000000) * 60000000 AS w, sentiment, count(*) AS n
  FROM labelled GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY w ORDER BY n DESC, sentiment DESC NULLS LAST) AS r
  FROM counts
),
best AS (
  SELECT w, sentiment AS avg_sentiment, n AS count,
         strftime(make_timestamp(w), '%Y-%m-%d %H:%M:%S') || '_' ||
         strftime(make_timestamp(w + 60000000), '%Y-%m-%d %H:%M:%S') AS key
  FROM ranked WHERE r = 1
),
decided AS (
  SELECT *,
         (CASE avg_sentiment WHEN 'positive' THEN ['up', 'right', 'A']
                             WHEN 'negative' THEN ['down', 'left', 'B']
                             ELSE ['up', 'right', 'A', 'down', 'left', 'B'] END) AS pool
  FROM best
),
buttons AS (
  SELECT *, pool[(('0x' || substr(md5('0|' || key), 1, 8))::BIGINT % len(pool)) + 1] AS button
  FROM decided
)"""

CHAT_TO_DECISIONS_SQL = (
    "WITH" + _RECORD_LABELS_SQL + "," + _MODE_SQL + """
SELECT key, '{"avg_sentiment":"' || avg_sentiment || '","button":"' || button || '"}' AS value
FROM buttons"""
)

DOMINANT_SENTIMENT_PER_MINUTE_SQL = (
    "WITH" + _RECORD_LABELS_SQL + "," + _MODE_SQL + """
SELECT to_timestamp(w / 1000000) AS window_start, to_timestamp(w / 1000000 + 60) AS window_end,
       avg_sentiment, count
FROM best"""
)

SENTIMENT_COUNTS_PER_MINUTE_SQL = (
    "WITH" + _RECORD_LABELS_SQL + """
SELECT to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us(ts) // 60000000) * 60 + 60) AS window_end,
       sentiment, count(*) AS count
FROM labelled GROUP BY ALL"""
)

TIED_WINDOWS_SQL = (
    "WITH" + _RECORD_LABELS_SQL + """,
counts AS (
  SELECT (epoch_us(ts) // 60000000) AS m, sentiment, count(*) AS n FROM labelled GROUP BY ALL
),
tops AS (SELECT m, max(n) AS top_count FROM counts GROUP BY m)
SELECT to_timestamp(m * 60) AS window_start, to_timestamp(m * 60 + 60) AS window_end,
       max(sentiment) AS avg_sentiment, top_count, count(*)::INTEGER AS tied
FROM counts JOIN tops USING (m) WHERE n = top_count
GROUP BY m, top_count HAVING count(*) >= 2"""
)

REPLAY_DECISIONS_FROM_KEYS_SQL = CHAT_TO_DECISIONS_SQL.replace(
    "SELECT timestamp AS ts,",
    """SELECT coalesce(
           CASE WHEN regexp_matches(decode(key), '^(.*)-([0-9]+)$')
                THEN make_timestamp(TRY_CAST(regexp_extract(decode(key), '^(.*)-([0-9]+)$', 2) AS BIGINT) * 1000)::TIMESTAMPTZ
           END, timestamp) AS ts,""",
)

_MESSAGE_LABELS_SQL = """
listed AS (
  SELECT DISTINCT lower(json_extract_string(body, '$.data[' || i || '].user_name')) AS channel
  FROM (
    SELECT body, unnest(range(json_array_length(body, '$.data')::BIGINT)) AS i
    FROM stream_listings
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
  )
),
kept AS (
  SELECT m.* FROM chat_messages m
  WHERE coalesce(echo, false) = false AND m.channel IS NOT NULL AND m.timestamp IS NOT NULL
    AND lower(m.channel) IN (SELECT channel FROM listed WHERE channel IS NOT NULL AND channel <> '')
),
labelled AS (
  SELECT timestamp AS ts,
         ['positive', 'negative', 'neutral'][(('0x' || substr(md5('0|' || id), 1, 8))::BIGINT % 3) + 1] AS sentiment
  FROM kept
)"""

CHAT_MESSAGES_TO_DECISIONS_SQL = (
    "WITH" + _MESSAGE_LABELS_SQL + "," + _MODE_SQL + """
SELECT key, '{"avg_sentiment":"' || avg_sentiment || '","button":"' || button || '"}' AS value
FROM buttons"""
)

CHAT_MESSAGES_TO_ACTIONS_SQL = (
    "WITH" + _MESSAGE_LABELS_SQL + "," + _MODE_SQL + """
SELECT to_timestamp(w / 1000000) AS window_start, to_timestamp(w / 1000000 + 60) AS window_end,
       avg_sentiment, count, button,
       CASE button WHEN 'A' THEN 'x' WHEN 'B' THEN 'z' ELSE button END AS key_press
FROM buttons"""
)

_CHANNEL_LABELS_SQL = """
labelled AS (
  SELECT timestamp AS ts,
         CASE WHEN regexp_matches(decode(key), '^(.*)-([0-9]+)$')
              THEN regexp_extract(decode(key), '^(.*)-([0-9]+)$', 1) END AS channel,
         ['positive', 'negative', 'neutral'][
           (('0x' || substr(md5('0|' || topic || '|' || "partition" || '|' || "offset"), 1, 8))::BIGINT % 3) + 1
         ] AS sentiment
  FROM chat_records WHERE timestamp IS NOT NULL
)"""

CHAT_TO_DECISIONS_PER_CHANNEL_SQL = "WITH" + _CHANNEL_LABELS_SQL + """,
counts AS (SELECT channel, epoch_us(ts) // 60000000 AS m, sentiment, count(*) AS n FROM labelled GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel, m ORDER BY n DESC, sentiment DESC) AS r FROM counts
),
best AS (
  SELECT channel, m, sentiment AS avg_sentiment, n AS count,
         (CASE sentiment WHEN 'positive' THEN ['up', 'right', 'A']
                         WHEN 'negative' THEN ['down', 'left', 'B']
                         ELSE ['up', 'right', 'A', 'down', 'left', 'B'] END) AS pool
  FROM ranked WHERE r = 1
)
SELECT channel, to_timestamp(m * 60) AS window_start, to_timestamp(m * 60 + 60) AS window_end,
       avg_sentiment, count,
       pool[(('0x' || substr(md5('0|' || coalesce(channel, '') || '|' || (m * 60)), 1, 8))::BIGINT % len(pool)) + 1] AS button
FROM best"""

CHANNEL_SENTIMENT_PER_HOUR_SQL = "WITH" + _CHANNEL_LABELS_SQL + """
SELECT channel, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour_start, sentiment, count(*) AS count
FROM labelled GROUP BY ALL"""

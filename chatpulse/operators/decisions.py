"""Decisions: button draws, payload encoding, and reading decision records back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.decisions import (
    button_to_key,
    encode_decision,
    is_json_object,
    json_string_field,
    seeded_button,
)
from chatpulse.functions.keys import window_key
from chatpulse.functions.text import decode_utf8, parse_whole_json
from chatpulse.session import accept_duplicate_json_keys

NULL_VALUE = "null value"
INVALID_JSON = "invalid json"
NOT_AN_OBJECT = "not an object"


def add_button(summary: DataFrame, seed: int = 0, sentiment_col: str = "avg_sentiment", identity: tuple[str, ...] = ("key",)) -> DataFrame:
    """Append ``button``, drawn from the label's pool by the seed and the decision identity."""
    return summary.withColumn(
        "button", seeded_button(F.col(sentiment_col), seed, *[F.col(c) for c in identity])
    )


def with_window_key(summary: DataFrame) -> DataFrame:
    """Add ``key`` = ``<start>_<end>`` for the ``window`` struct."""
    return summary.withColumn("key", window_key(F.col("window.start"), F.col("window.end")))


def decide(summary: DataFrame, seed: int = 0) -> DataFrame:
    """Window summary (``window, avg_sentiment, count``) to decisions with key and button."""
    return add_button(with_window_key(summary), seed)


def encode_decisions(decisions: DataFrame, *keep: str) -> DataFrame:
    """Decision records ``key, value`` with a JSON payload of label and button, and the columns to ``keep``."""
    return decisions.select("key", encode_decision(F.col("avg_sentiment"), F.col("button")).alias("value"), *keep)


def _classified(records: DataFrame) -> DataFrame:
    accept_duplicate_json_keys(records.sparkSession)
    value = decode_utf8("value")
    parsed = parse_whole_json(value)
    reason = (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(parsed.isNull(), F.lit(INVALID_JSON))
        .when(~is_json_object(parsed), F.lit(NOT_AN_OBJECT))
    )
    return records.select(
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("_key"),
        value.alias("_value"),
        parsed.alias("_json"),
        reason.alias("_reason"),
    )


def decisions_to_actions(records: DataFrame) -> DataFrame:
    """Readable decision records to the key each one presses (replays included)."""
    ok = _classified(records).where(F.col("_reason").isNull())
    button = json_string_field(F.col("_json"), "button")
    return ok.select(
        "partition",
        "offset",
        F.col("_key").alias("window_key"),
        json_string_field(F.col("_json"), "avg_sentiment").alias("avg_sentiment"),
        button.alias("button"),
        button_to_key(button).alias("key_press"),
    )


def malformed_decisions(records: DataFrame) -> DataFrame:
    """Decision records whose payload is missing or not a JSON object, with the reason."""
    return (
        _classified(records)
        .where(F.col("_reason").isNotNull())
        .select(
            "partition",
            "offset",
            F.col("_key").alias("key"),
            F.col("_value").alias("value"),
            F.col("_reason").alias("reason"),
        )
    )


def duplicate_decisions_audit(records: DataFrame) -> DataFrame:
    """Window keys published more than once, and whether their payloads disagree.

    One aggregation keyed by window key; distinct payloads are counted with
    null as one value of its own.
    """
    decoded = records.select(
        decode_utf8("key").alias("window_key"), decode_utf8("value").alias("_value"), "timestamp"
    ).where(F.col("window_key").isNotNull())
    audit = decoded.groupBy("window_key").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct("_value") + F.max(F.col("_value").isNull().cast("int"))).alias("payloads"),
        F.min("timestamp").alias("first_published"),
        F.max("timestamp").alias("last_published"),
    )
    return audit.where(F.col("copies") >= 2).select(
        "window_key",
        "copies",
        F.col("payloads").cast("long").alias("payloads"),
        (F.col("payloads") > 1).alias("conflicting"),
        "first_published",
        "last_published",
    )

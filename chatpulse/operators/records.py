"""Broker records: decoding, event-time recovery and payload checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.keys import key_channel, key_millis, millis_to_timestamp
from chatpulse.functions.text import count_replacements, decode_utf8, is_valid_utf8

EARLIEST = -2
LATEST = -1


def decode_records(records: DataFrame) -> DataFrame:
    """Binary key and value as repaired UTF-8 text, with the record metadata."""
    return records.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "timestamp",
    )


def records_event_time(records: DataFrame) -> DataFrame:
    """Channel and epoch-ms time from ``<channel>-<millis>`` keys, falling back to record time."""
    key = decode_utf8("key")
    millis = key_millis(key)
    from_key = millis_to_timestamp(millis)
    return records.select(
        "topic",
        "partition",
        "offset",
        F.when(millis.isNotNull(), key_channel(key)).alias("channel"),
        millis.alias("key_millis"),
        F.coalesce(from_key, F.col("timestamp")).alias("event_time"),
        F.col("timestamp").alias("record_time"),
        F.when(from_key.isNotNull(), F.lit("key")).otherwise(F.lit("record")).alias("time_source"),
    )


def invalid_payload_records(records: DataFrame) -> DataFrame:
    """Records whose value is not well-formed UTF-8, with the repaired text."""
    raw = F.col("value").cast("string")
    repaired = F.make_valid_utf8(raw)
    return records.where(F.col("value").isNotNull() & ~is_valid_utf8("value")).select(
        "topic",
        "partition",
        "offset",
        "value",
        repaired.alias("repaired"),
        count_replacements(raw).alias("bad_sequences"),
    )


def records_from_offsets(records: DataFrame, starts: Mapping[int, int], default: int = EARLIEST) -> DataFrame:
    """Records at or after each partition's starting offset.

    ``-2`` starts at the earliest record, ``-1`` after the last one. A start
    below the smallest retained offset simply starts there, so lost offsets
    never fail the read. Partitions absent from ``starts`` use ``default``.
    """
    starts = {int(p): int(o) for p, o in starts.items()}
    part = F.col("partition")
    listed = sorted(starts)
    cond = _start_condition(default)
    if listed:
        cond = ~part.isin(listed) & cond
    for p in listed:
        cond = cond | ((part == p) & _start_condition(starts[p]))
    return decode_records(records.where(cond))


def _start_condition(off: int):
    """A filter the Parquet reader can push down (plain comparisons, no CASE)."""
    if off == EARLIEST:
        return F.lit(True)
    if off == LATEST:
        return F.lit(False)
    return F.col("offset") >= F.lit(int(off))

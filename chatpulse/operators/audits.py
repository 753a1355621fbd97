"""Delay and lateness audits of the chat and decision streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.keys import window_key_end, window_key_start
from chatpulse.functions.text import decode_utf8
from chatpulse.operators.ordering import exclusive_running_max
from chatpulse.operators.windows import MINUTE

PERCENTILES = (0.50, 0.95, 0.99)
# Sketch accuracy of percentile_approx: rank error at most n / 1000, well inside a 1% rank tolerance.
PERCENTILE_ACCURACY = 1_000
LATE_AFTER_MS = 5_000
WATERMARK_DELAY_US = 5_000_000
MINUTE_US = 60_000_000


def millis_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1000)).cast("long")


def _percentile_columns(delay: Column) -> list[Column]:
    qs = F.percentile_approx(delay, list(PERCENTILES), PERCENTILE_ACCURACY)
    return [
        qs.getItem(i).cast("long").alias(f"p{int(round(q * 100))}_ms") for i, q in enumerate(PERCENTILES)
    ]


def decision_delay_percentiles(records: DataFrame) -> DataFrame:
    """Hourly approximate percentiles of publish time minus window end.

    Percentiles come from mergeable sketches (``percentile_approx``), so a
    busy hour is summarised per task before the shuffle.
    """
    key = decode_utf8("key")
    end = F.when(window_key_start(key).isNotNull(), window_key_end(key))
    delays = records.select(end.alias("_end"), millis_between(F.col("timestamp"), end).alias("_delay"))
    per_hour = (
        delays.where(F.col("_end").isNotNull())
        .groupBy(F.window("_end", "1 hour").alias("_hour"))
        .agg(F.count(F.lit(1)).alias("decisions"), *_percentile_columns(F.col("_delay")))
    )
    return per_hour.select(F.col("_hour.start").alias("hour_start"), "decisions", "p50_ms", "p95_ms", "p99_ms")


def arrival_delay_percentiles(messages: DataFrame) -> DataFrame:
    """Per-channel receive delay: row count, share above 5 s and approximate percentiles."""
    delays = messages.where(F.col("channel").isNotNull() & F.col("timestamp").isNotNull()).select(
        "channel", millis_between(F.col("received_at"), F.col("timestamp")).alias("_delay")
    )
    return delays.groupBy("channel").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg((F.col("_delay") > LATE_AFTER_MS).cast("double")).alias("late_share"),
        *_percentile_columns(F.col("_delay")),
    )


def late_arrival_audit(messages: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Per-minute rows that a 5-second-watermark stream would drop, arrivals ordered by ``received_at``.

    The watermark a row meets is the greatest event time among rows received
    strictly earlier, minus 5 s; the row is late when its minute ends at or
    before it. Rows are first reduced to one row per (received_at, minute),
    then a distributed exclusive running max over ``received_at`` gives each
    its watermark; no step sees more than one range partition at once.
    """
    minute_us = F.unix_micros(F.window("timestamp", MINUTE).start)
    rows = messages.where(F.col("timestamp").isNotNull()).select(
        F.unix_micros("received_at").alias("_recv"),
        F.unix_micros("timestamp").alias("_ts"),
        minute_us.alias("_minute"),
        millis_between(F.col("received_at"), F.col("timestamp")).alias("_delay"),
    )
    per_arrival = rows.groupBy("_recv", "_minute").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_ts").alias("_max_ts"), F.max("_delay").alias("_max_delay")
    )
    scanned = exclusive_running_max(per_arrival, "_recv", "_max_ts", "_seen", num_partitions)
    minute_end_us = F.col("_minute") + F.lit(MINUTE_US)
    late = F.col("_seen").isNotNull() & (minute_end_us <= F.col("_seen") - F.lit(WATERMARK_DELAY_US))
    return (
        scanned.groupBy("_minute")
        .agg(
            F.sum("_n").alias("rows"),
            F.sum(F.when(late, F.col("_n")).otherwise(F.lit(0))).alias("late_rows"),
            F.max("_max_delay").alias("max_delay_ms"),
        )
        .select(
            F.timestamp_micros("_minute").alias("window_start"),
            F.timestamp_micros(F.col("_minute") + F.lit(MINUTE_US)).alias("window_end"),
            F.col("rows").cast("long"),
            F.col("late_rows").cast("long"),
            F.col("max_delay_ms").cast("long"),
        )
    )

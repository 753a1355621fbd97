"""Event-time windows and the windowed mode ("most common value per window").

The mode is two aggregations: counts per (window, value), then the largest
``(count, value)`` struct per window. Both are hash aggregates with a
map-side partial step, so a hot window or a hot value is reduced to one row
per task before any shuffle. Structs compare by count, then value, with
null smallest: ties go to the greater value and null wins only outright.
Both steps are legal on append-mode streams after a watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MINUTE = "1 minute"
WATERMARK_DELAY = "5 seconds"

_VALUE = "__value"
_COUNT = "__count"
_BEST = "__best"


def with_watermark(df: DataFrame, time_col: str = "timestamp", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Tolerate ``delay`` of disorder on ``time_col``; has no effect on batch input."""
    return df.withWatermark(time_col, delay)


def tumbling(time_col: str | Column, duration: str = MINUTE) -> Column:
    """Epoch-aligned ``[start, end)`` window of ``duration``."""
    return F.window(time_col, duration)


def window_value_counts(
    df: DataFrame,
    column: str,
    time_col: str = "timestamp",
    duration: str = MINUTE,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Rows per window, extra keys and value: ``window, *keys, value, count``.

    Rows with a null time are dropped; a null value is a value like any other.
    A string time column is parsed as a timestamp.
    """
    time = F.col(time_col)
    if isinstance(df.schema[time_col].dataType, T.StringType):
        time = time.cast("timestamp")
    return (
        df.where(time.isNotNull())
        .groupBy(tumbling(time, duration).alias("window"), *keys, F.col(column).alias(_VALUE))
        .agg(F.count(F.lit(1)).alias(_COUNT))
    )


def window_argmax(counts: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Keep the value with the highest count per window: ``window, *keys, avg_<column>, count``."""
    return (
        counts.groupBy("window", *keys)
        .agg(F.max(F.struct(F.col(_COUNT), F.col(_VALUE))).alias(_BEST))
        .select(
            "window",
            *keys,
            F.col(f"{_BEST}.{_VALUE}").alias(f"avg_{column}"),
            F.col(f"{_BEST}.{_COUNT}").alias("count"),
        )
    )


def most_common_in_window(
    df: DataFrame,
    column: str,
    duration: str = MINUTE,
    time_col: str = "timestamp",
    keys: Sequence[str] = (),
    watermark: str | None = None,
) -> DataFrame:
    """Windowed mode of ``column``: ``window, *keys, avg_<column>, count``.

    ``count`` is the winner's count, not the window's total. Pass
    ``watermark`` (for example ``"5 seconds"``) on streams; each window is
    then emitted once, after the watermark passes its end.
    """
    if watermark:
        df = df.withWatermark(time_col, watermark)
    return window_argmax(window_value_counts(df, column, time_col, duration, keys), column, keys)


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def tied_windows(counts: DataFrame, column: str) -> DataFrame:
    """Windows where two or more values share the top count, with the value the tie rule picks.

    ``counts`` comes from :func:`window_value_counts`, so each window holds at
    most one row per distinct value; the per-window step works on those.
    """
    per_window = Window.partitionBy("window")
    top = counts.withColumn("top_count", F.max(_COUNT).over(per_window))
    return (
        top.where(F.col(_COUNT) == F.col("top_count"))
        .groupBy("window")
        .agg(
            F.max(F.col(_VALUE)).alias(f"avg_{column}"),
            F.first("top_count").alias("top_count"),
            F.count(F.lit(1)).cast("int").alias("tied"),
        )
        .where(F.col("tied") >= 2)
    )


def count_per_window(df: DataFrame, column: str, time_col: str = "timestamp", duration: str = MINUTE) -> DataFrame:
    """``window_start, window_end, <column>, count`` for every value present in a window."""
    counts = window_value_counts(df, column, time_col, duration)
    return flatten_window(
        counts.select("window", F.col(_VALUE).alias(column), F.col(_COUNT).alias("count"))
    )


def mode_of_known_values(
    df: DataFrame,
    column: str,
    values: Sequence[str],
    duration: str = MINUTE,
    time_col: str = "timestamp",
    keys: Sequence[str] = (),
    watermark: str | None = None,
) -> DataFrame:
    """Windowed mode when ``column`` can only hold ``values``: one aggregation, one shuffle.

    Each window keeps one counter per known value (a plain hash aggregate
    with a map-side partial step); the winner is the greatest
    ``(count, value)`` pair, the same rule as :func:`most_common_in_window`.
    Only valid when every row's value is one of ``values`` (for example
    seeded draws); the output columns are those of the general form.
    """
    if watermark:
        df = df.withWatermark(time_col, watermark)
    counters = [
        F.count_if(F.col(column) == F.lit(v)).alias(f"__n{i}") for i, v in enumerate(values)
    ]
    counted = df.where(F.col(time_col).isNotNull()).groupBy(
        tumbling(time_col, duration).alias("window"), *keys
    ).agg(*counters)
    pairs = F.array(*[F.struct(F.col(f"__n{i}").alias(_COUNT), F.lit(v).alias(_VALUE)) for i, v in enumerate(values)])
    best = F.array_max(pairs)
    return counted.select(
        "window",
        *keys,
        best.getField(_VALUE).alias(f"avg_{column}"),
        best.getField(_COUNT).alias("count"),
    )


def ties_of_known_values(df: DataFrame, column: str, values: Sequence[str], duration: str = MINUTE, time_col: str = "timestamp") -> DataFrame:
    """Windows where two or more known values share the top count, in one aggregation."""
    counters = [F.count_if(F.col(column) == F.lit(v)).alias(f"__n{i}") for i, v in enumerate(values)]
    counted = df.where(F.col(time_col).isNotNull()).groupBy(tumbling(time_col, duration).alias("window")).agg(*counters)
    pairs = F.array(*[F.struct(F.col(f"__n{i}").alias(_COUNT), F.lit(v).alias(_VALUE)) for i, v in enumerate(values)])
    best = F.array_max(pairs)
    top = best.getField(_COUNT)
    tied = sum((F.col(f"__n{i}") == top).cast("int") for i in range(len(values)))
    return (
        counted.select("window", best.getField(_VALUE).alias(f"avg_{column}"), top.alias("top_count"), tied.alias("tied"))
        .where(F.col("tied") >= 2)
    )

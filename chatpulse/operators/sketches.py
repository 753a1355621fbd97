"""Approximate windowed mode with bounded state per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.operators.windows import MINUTE

# Distinct values a window's summary keeps counters for.
TRACKED_ITEMS = 1_000


def approx_most_common_in_window(
    df: DataFrame,
    column: str,
    duration: str = MINUTE,
    time_col: str = "timestamp",
    tracked: int = TRACKED_ITEMS,
) -> DataFrame:
    """Approximate mode of ``column`` per window: ``window_start, window_end, avg_<column>, count``.

    Spark's frequent-items summary is built per task and merged, so a window's
    state is bounded by ``tracked`` values. Null times and null values are ignored.
    """
    rows = df.where(F.col(time_col).isNotNull() & F.col(column).isNotNull())
    top = F.call_function("approx_top_k", F.col(column), F.lit(1), F.lit(tracked))
    best = rows.groupBy(F.window(time_col, duration).alias("_w")).agg(F.get(top, F.lit(0)).alias("_top"))
    return best.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        F.col("_top.item").alias(f"avg_{column}"),
        F.col("_top.count").alias("count"),
    )

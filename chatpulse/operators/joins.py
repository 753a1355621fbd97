"""Joins against small dimension tables with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.session import ensure_checkpoint_dir

# Largest number of rows a side may have to be shipped to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast only after counting it.

    The side is written once with a reliable checkpoint under the shared
    folder and counted there; the same rows are then broadcast, so a
    directory or offset table is computed once per run even when a stream
    joins it in every micro-batch, and nothing stays cached in memory. Above
    the limit Spark plans a shuffle join (with adaptive skew handling).
    """
    if small.isStreaming:
        return small
    ensure_checkpoint_dir(small.sparkSession)
    kept = small.checkpoint(eager=True)
    return F.broadcast(kept) if kept.count() <= limit else kept

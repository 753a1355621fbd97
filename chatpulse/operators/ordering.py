"""Total orders and ordered scans without a single-partition step.

Spark's ``row_number()`` over an unpartitioned window moves every row into
one task. Here rows are range-partitioned on the sort key (plus a unique
tie-breaker, so even a key shared by a third of the rows is split), sorted
inside each partition and checkpointed. Each partition then only needs the
number of rows (or the running aggregate) of the partitions before it; that
table has one row per partition, a proven bound, and is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.operators.joins import bounded_broadcast
from chatpulse.session import ensure_checkpoint_dir

_TIE = "__tie"
_ROW = "__row"
_PART = "__part"
_LOCAL = "__local"
_LOCAL_BITS = 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _sorted_layout(df: DataFrame, keys: Sequence[str], num_partitions: int | None) -> DataFrame:
    """Range-partition and sort on ``keys`` plus a unique tie-breaker; checkpointed.

    The tie-breaker is the row's id at scan time, which is stable across
    task retries because scan splits are deterministic. The checkpoint fixes
    the layout so that the per-partition counts and the rows agree.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tied = df.withColumn(_TIE, F.monotonically_increasing_id())
    order = [*keys, _TIE]
    laid = (
        tied.repartitionByRange(_partitions(df, num_partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn(_ROW, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_ROW), _LOCAL_BITS))
        .withColumn(_LOCAL, F.col(_ROW).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop(_TIE, _ROW)
    )
    return laid.checkpoint(eager=True)


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    out: str = "position",
    group: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... in ``order`` (within each ``group`` when given).

    Rows equal in every order column get consecutive positions in an
    arbitrary but fixed order. Inside a partition a group's rows are
    contiguous, so a row's position is the group's rows in earlier
    partitions plus its distance from the group's first row here.
    """
    group = list(group)
    laid = _sorted_layout(df, [*group, *order], num_partitions)
    spans = laid.groupBy(_PART, *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_LOCAL).alias("_first")
    )
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # Renamed and compared null-safely, so that a null group keeps its rows.
    keys = [_PART, *group]
    offsets = spans.select(
        *(F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)),
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)))
    joined = laid.join(bounded_broadcast(offsets), same).drop(*(f"_key{i}" for i in range(len(keys))))
    numbered = joined.withColumn(out, F.col("_before") + F.col(_LOCAL) - F.col("_first") + 1)
    return numbered.drop(_PART, _LOCAL, "_before", "_first")


def exclusive_running_max(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows with a strictly smaller ``order``, a long.

    Rows equal in ``order`` never see each other; ``out`` is null when no
    earlier row has a value. Partitions are cut on ``order`` alone, so equal
    values stay together; each runs its own window and then takes in the
    maximum of all earlier partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    laid = (
        df.repartitionByRange(_partitions(df, num_partitions), order)
        .withColumn(_PART, F.spark_partition_id().cast("long"))
        .checkpoint(eager=True)
    )
    per_part = laid.groupBy(_PART).agg(F.max(value).alias("_pmax"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(_PART, F.max("_pmax").over(before).alias("_carry"))
    earlier = Window.partitionBy(_PART).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    scanned = laid.withColumn(out, F.max(value).over(earlier)).join(bounded_broadcast(carry), _PART, "left")
    return scanned.withColumn(out, F.greatest(out, "_carry")).drop(_PART, "_carry")


def running_last(
    df: DataFrame, group: str, order: Sequence[str], value: str, out: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = the last non-null ``value`` of the group at or before each row in ``order``.

    Rows are cut into ranges of (group, order), so a large group is spread over several
    tasks; each range then takes in the last value of the group's earlier ranges. Rows
    equal in ``order`` follow each other in an arbitrary but fixed order.
    """
    laid = _sorted_layout(df, [group, *order], num_partitions)
    ends = laid.where(F.col(value).isNotNull()).groupBy(_PART, group).agg(F.max_by(value, _LOCAL).alias("_last"))
    parts = laid.select(_PART, group).distinct().join(ends, [_PART, group], "left")
    before = Window.partitionBy(group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = parts.select(_PART, group, F.last("_last", ignorenulls=True).over(before).alias("_carry")).where("_carry is not null")
    upto = Window.partitionBy(_PART, group).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
    scanned = laid.withColumn(out, F.last(value, ignorenulls=True).over(upto)).join(bounded_broadcast(carry), [_PART, group], "left")
    return scanned.withColumn(out, F.coalesce(out, "_carry")).drop(_PART, _LOCAL, "_carry")

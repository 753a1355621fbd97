"""Repeatable uniform draws derived from a seed and a row identity.

A draw is ``h('<seed>|<identity>') mod n`` where ``h`` reads the first eight
hex digits of the MD5 digest as a number. It depends only on the row's own
identity, never on partitioning, task retries or evaluation count, so a
replayed micro-batch writes identical records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three sentiment labels, in draw order.
SENTIMENTS = ("positive", "negative", "neutral")


def seeded_hash(seed: int, *identity: Column) -> Column:
    """First 8 hex digits of md5('<seed>|<part1>|<part2>|...') as a non-negative long."""
    parts = [F.lit(str(int(seed)))] + [c.cast("string") for c in identity]
    text = F.concat_ws("|", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def pick(options: Sequence[str] | Column, draw: Column, size: Column | int | None = None) -> Column:
    """``options[draw mod size]`` for a literal list or an array column."""
    arr = options if isinstance(options, Column) else F.array(*[F.lit(o) for o in options])
    n = F.size(arr) if size is None else (F.lit(size) if isinstance(size, int) else size)
    return F.element_at(arr, (F.pmod(draw, n) + 1).cast("int"))


def seeded_sentiment(seed: int, *identity: Column) -> Column:
    """One of positive, negative, neutral, drawn uniformly from the row identity."""
    return pick(SENTIMENTS, seeded_hash(seed, *identity), 3)

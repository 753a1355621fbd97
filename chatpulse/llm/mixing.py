"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

The mix is a number of equal blocks. They go to sources, and then to the shards
of a source, by highest quotients, so every quota is a whole number of blocks. A
shard lays its documents end to end in a seeded order and gives whole passes and
then a run of blocks from a seeded start, which cuts at most two documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.llm.linking import stored
from chatpulse.llm.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 64
#: A source is split into shards of about this many words.
SHARD_WORDS = 5_000_000


def sainte_lague(weights: np.ndarray, seats: int) -> np.ndarray:
    """Whole seats in proportion to weights: each goes to the highest quotient weight / (2 * seats held + 1)."""
    weights = np.asarray(weights, float)
    held = np.zeros(len(weights), np.int64)
    if seats <= 0 or weights.sum() <= 0:
        return held
    # All but a few seats at once: a divisor that gives out no more than there are.
    low, high = weights.sum() / (seats + len(weights) + 1), 4 * weights.sum() / seats + weights.max()
    for _ in range(200):
        middle = (low + high) / 2
        if np.floor(weights / middle + 0.5).sum() <= seats:
            high = middle
        else:
            low = middle
    held = np.floor(weights / high + 0.5).astype(np.int64)
    for _ in range(int(seats - held.sum())):
        held[np.argmax(weights / (2 * held + 1))] += 1
    return held


def target_sizes(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Share of all sizes dealt out by weight; what exceeds ``most`` times a size goes to the others by weight."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    target, free, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), share * sizes.sum()
    while free.any():
        target[free] = left * weights[free] / weights[free].sum()
        above = free & (target > most * sizes)
        if not above.any():
            break
        target[above] = most * sizes[above]
        left -= target[above].sum()
        free &= ~above
    return target


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    Returns doc_id, size (words; null text 0), source_size, target (its source's),
    taken, and how it is taken: ``passes`` whole copies and the word ranges
    ``parts``. Sources in code point order, null last, weigh 5, 2, 1 in turn and
    share 150 % of all words, none more than twice its own. Documents without
    words are taken zero times. The same input and seed give the same mix. The
    number of sources and shards, not of documents, passes through the driver.
    """
    measured = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes",
    )
    sources = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    table = sources.toPandas()
    table = table.iloc[sorted(range(len(table)), key=lambda i: (table.source[i] is None, table.source[i] or ""))]
    table["target"] = target_sizes(table.source_size, np.resize(WEIGHTS, len(table)), SHARE, MAX_PASSES)
    blocks = sainte_lague(table.target.to_numpy(), round(table.target.sum() / BLOCK_WORDS))
    table["blocks"], table["shards"] = blocks, -(-table.source_size // SHARD_WORDS).clip(lower=1)
    spark = docs.sparkSession
    quotas = spark.createDataFrame(
        list(table[["source", "source_size", "target", "blocks", "shards"]].astype(object).itertuples(index=False, name=None)),
        "source string, source_size long, target double, blocks long, shards long",
    )
    dealt = measured.join(F.broadcast(quotas), measured.source.eqNullSafe(quotas.source)).select(
        "doc_id", measured.source, "size", "source_size", "target",
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")).alias("shard"),
    )
    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("words")).toPandas()
    shards["blocks"] = 0
    for source, quota in zip(table.source, table.blocks):
        mine = shards.source.isna() if source is None else shards.source == source
        shards.loc[mine, "blocks"] = sainte_lague(shards.words[mine].to_numpy(), int(quota))
    runs = spark.createDataFrame(
        list(shards[["source", "shard", "words", "blocks"]].astype(object).where(shards[["source", "shard", "words", "blocks"]].notna(), None).itertuples(index=False, name=None)),
        "source string, shard long, words long, blocks long",
    ).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "words",
        F.least(F.col("blocks") * BLOCK_WORDS, F.col("words") * MAX_PASSES).alias("quota"),
    )
    runs = runs.withColumn("passes", F.expr("if(words > 0, quota div words, 0)")).withColumn(
        "run", F.col("quota") - F.col("passes") * F.col("words")
    ).withColumn(
        "start", F.pmod(F.xxhash64("_source", "_shard", F.lit(seed)), F.expr(f"words div {BLOCK_WORDS} + 1")) * BLOCK_WORDS
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
    placed = dealt.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(runs, placed.source.eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    begin = F.col("end") - F.col("size")

    def overlap(start, stop):
        """Words of the document inside a range of the shard."""
        return F.struct(
            (F.greatest(begin, start) - begin).alias("from"), (F.least("end", stop) - begin).alias("to")
        )

    stop = F.col("start") + F.col("run")
    # A run that passes the shard's end goes on from its beginning.
    parts = F.array(overlap(F.col("start"), F.least(stop, "words")), overlap(F.lit(0), stop - F.col("words")))
    placed = placed.withColumn("parts", F.filter(parts, lambda p: p["from"] < p["to"]))
    partial = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["to"] - p["from"])
    return placed.select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + partial).alias("taken"),
        F.when(F.col("size") > 0, F.col("passes")).otherwise(0).alias("passes"), "parts",
    )


@F.pandas_udf(T.StringType())
def cut_words(text: pd.Series, start: pd.Series, stop: pd.Series) -> pd.Series:
    """The text from one word up to another, with the white space between them."""
    import re

    def cut(text: str | None, start: int, stop: int) -> str | None:
        if text is None:
            return None
        spans = [m.span() for m in re.finditer(WORD, text)]
        return text[spans[start][0] : spans[stop - 1][1]]

    return pd.Series([cut(*row) for row in zip(text, start, stop)], dtype=object)


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document once per pass, and the parts taken of the last; columns as in ``docs``."""
    taken = F.struct("size", "passes", "parts").alias("_taken")
    mix = mix_sources(docs, seed).where("taken > 0").select(F.col("doc_id").alias("_id"), taken)
    size = F.col("_taken.size")
    whole = F.array_repeat(F.struct(F.lit(0).cast("long").alias("from"), size.alias("to")), F.col("_taken.passes").cast("int"))
    rows = docs.join(mix, docs.doc_id == mix["_id"]).withColumn("_part", F.explode(F.concat(whole, "_taken.parts")))
    is_cut = F.col("_part.to") - F.col("_part.from") < size
    cut = cut_words(F.when(is_cut, F.col("text")), F.col("_part.from"), F.col("_part.to"))
    rows = rows.withColumn("text", F.when(is_cut, cut).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(docs.columns)


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each stored document the mix takes."""
    return mix_sources(read_table(spark, tables_dir, "documents"))

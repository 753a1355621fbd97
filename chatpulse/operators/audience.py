"""Chatters and channels: shared audiences, decisive chatters and moments when the chat runs high."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.draws import SENTIMENTS, seeded_sentiment
from chatpulse.operators.joins import bounded_broadcast
from chatpulse.operators.messages import not_echo
from chatpulse.operators.windows import tumbling

#: Minutes that a channel's usual pace is taken over.
PACE_MINUTES = 60


def shared_audience(messages: DataFrame) -> DataFrame:
    """Each two channels with chatters in common: how many, of how many, and their Jaccard similarity.

    Chatters who write in the same set of channels are counted together first, so a
    busy set of channels, or a bot in all of them, is paired once and not per chatter.
    """
    chatters = messages.where(not_echo() & F.col("channel").isNotNull() & F.col("author").isNotNull())
    sets = chatters.groupBy("author").agg(F.sort_array(F.collect_set(F.lower("channel"))).alias("channels"))
    sets = sets.groupBy("channels").agg(F.count(F.lit(1)).alias("n"))
    sizes = sets.select(F.explode("channels").alias("channel"), "n").groupBy("channel").agg(F.sum("n").alias("chatters"))
    first = sets.where(F.size("channels") > 1).select("channels", "n", F.posexplode("channels").alias("at", "channel_a"))
    later = F.expr("slice(channels, at + 2, size(channels))")
    pairs = first.select("channel_a", F.explode(later).alias("channel_b"), "n").groupBy("channel_a", "channel_b").agg(F.sum("n").alias("shared"))
    for side in "ab":
        pairs = pairs.join(sizes.toDF(f"channel_{side}", f"chatters_{side}"), f"channel_{side}")
    either = F.col("chatters_a") + F.col("chatters_b") - F.col("shared")
    return pairs.select("channel_a", "channel_b", "shared", "chatters_a", "chatters_b", (F.col("shared") / either).alias("similarity"))


def _winner(counts: list[Column]) -> Column:
    """The label with the highest count, ties to the greater one; null where nothing is counted."""
    best = F.array_max(F.array(*(F.struct(n.alias("n"), F.lit(s).alias("label")) for n, s in zip(counts, SENTIMENTS))))
    return F.when(best["n"] > 0, best["label"])


def decisive_chatters(messages: DataFrame, seed: int = 0) -> DataFrame:
    """For each author the minutes they wrote in, won, and would have turned by staying away.

    ``messages`` are those that decide (see ``plans.decisions.kept_messages``). Rows without
    an author count in their minutes only. Labels are counted per minute and author, and
    each is set against its minute's totals, a table of one row per minute.
    """
    labelled = messages.select(tumbling("timestamp").start.alias("minute"), "author", seeded_sentiment(seed, F.col("id")).alias("label"))
    own = labelled.groupBy("minute", "author").agg(*(F.count_if(F.col("label") == s).alias(s) for s in SENTIMENTS))
    totals = bounded_broadcast(own.groupBy("minute").agg(*(F.sum(s).alias(f"all_{s}") for s in SENTIMENTS)))
    both = own.where("author is not null").join(totals, "minute")
    winner = _winner([F.col(f"all_{s}") for s in SENTIMENTS])
    without = _winner([F.col(f"all_{s}") - F.col(s) for s in SENTIMENTS])
    won = sum(F.when(winner == s, F.col(s)).otherwise(0) for s in SENTIMENTS) > 0
    return both.groupBy("author").agg(
        F.sum(sum(F.col(s) for s in SENTIMENTS)).alias("messages"),
        F.count(F.lit(1)).alias("minutes"),
        F.count_if(won).alias("won"),
        F.count_if(~winner.eqNullSafe(without)).alias("decisive"),
    )


def chat_highlights(messages: DataFrame, factor: float = 3, floor: int = 3) -> DataFrame:
    """Unbroken minutes in which a channel's chat runs far above its usual pace.

    Pace is the number of distinct message ids in a minute; the usual pace is its average
    over the hour before, silent minutes included. Messages are reduced to one
    row per channel and minute before minutes are compared.
    """
    rows = messages.where(not_echo() & F.col("channel").isNotNull() & F.col("timestamp").isNotNull()).select(
        F.lower("channel").alias("channel"), F.expr("unix_seconds(date_trunc('minute', timestamp)) div 60").alias("minute"), "id", "author"
    )
    pace = rows.groupBy("channel", "minute").agg(F.count_distinct("id").alias("pace"))
    by_channel = Window.partitionBy("channel").orderBy("minute")
    before = F.coalesce(F.sum("pace").over(by_channel.rangeBetween(-PACE_MINUTES, -1)), F.lit(0))
    high = pace.withColumn("before", before).where((F.col("pace") >= floor) & (F.col("pace") * PACE_MINUTES > F.col("before") * F.lit(factor)))
    high = high.withColumn("run", F.col("minute") - F.row_number().over(by_channel))
    authors = rows.join(high.select("channel", "minute", "run"), ["channel", "minute"]).groupBy("channel", "run")
    chatters = authors.agg(F.count_distinct("author").alias("chatters"))
    runs = high.groupBy("channel", "run").agg(
        F.min("minute").alias("first"), F.max("minute").alias("last"), F.sum("pace").alias("messages"), F.max("pace").alias("peak"),
        (F.min_by("before", "minute") / F.lit(PACE_MINUTES)).alias("usual_pace"),
    )
    return runs.join(chatters, ["channel", "run"]).select(
        "channel", F.timestamp_seconds(F.col("first") * 60).alias("highlight_start"), F.timestamp_seconds((F.col("last") + 1) * 60).alias("highlight_end"),
        "messages", "peak", "usual_pace", "chatters",
    )

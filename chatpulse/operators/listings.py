"""What chat did between one directory listing of a channel and the next: an as-of join.

A message belongs to the last listing of its channel that was fetched at or before it.
Listings and messages are laid in one order (channel, time) that is cut into ranges of
rows, so a busy channel spreads over several tasks. Only the last listing of each range
is carried to the next, in one small row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.draws import SENTIMENTS, seeded_sentiment
from chatpulse.operators.directory import directory_entries
from chatpulse.operators.messages import not_echo
from chatpulse.operators.ordering import running_last


def channel_listings(listings: DataFrame) -> DataFrame:
    """Each response's listed channels: response_id, channel, fetched_at, next_fetched_at and viewers.

    Channels compare in lower case; ``viewers`` is the greatest whole count among a
    channel's entries in the response, null where none has one. ``next_fetched_at`` is that
    of the channel's next listing by time and response.
    """
    count = F.try_variant_get("entry", "$.viewer_count", "variant")
    whole = F.when(F.schema_of_variant(count) == "BIGINT", F.try_variant_get(count, "$", "bigint"))
    listed = (
        directory_entries(listings)
        .where(F.col("user_name") != "")
        .groupBy("response_id", F.lower("user_name").alias("channel"), "fetched_at")
        .agg(F.max(whole).alias("viewers"))
    )
    # A channel has at most one row per response here, however busy its chat.
    order = Window.partitionBy("channel").orderBy("fetched_at", "response_id")
    return listed.withColumn("next_fetched_at", F.lead("fetched_at").over(order))


def chat_mood_per_listing(messages: DataFrame, listings: DataFrame, seed: int = 0) -> DataFrame:
    """Volume, chatters and dominant mood of the chat from each listing of a channel until its next.

    Echoes and messages without a time or before the first listing count nowhere. The
    mood is the most common seeded label of the messages, ties to the greater label. A
    listing without messages has none.
    """
    listed = channel_listings(listings)
    chat = messages.where(not_echo() & F.col("timestamp").isNotNull() & F.col("channel").isNotNull()).select(
        F.lower("channel").alias("channel"), F.col("timestamp").alias("at"), F.lit(None).cast("long").alias("response_id"),
        "author", seeded_sentiment(seed, F.col("id")).alias("sentiment"),
    )
    # At equal times a listing comes before the messages, and of several the last one counts.
    marks = listed.select(
        "channel", F.col("fetched_at").alias("at"), "response_id", F.lit(None).cast("string").alias("author"),
        F.lit(None).cast("string").alias("sentiment"),
    )
    rows = chat.union(marks).withColumn("is_message", F.col("response_id").isNull())
    # Messages of one author and label between two listings are first reduced to a row.
    placed = running_last(rows, "channel", ["at", "is_message", "response_id"], "response_id", "listing").where("is_message and listing is not null")
    by_author = placed.groupBy("channel", "listing", "author").agg(*(F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS))
    counts = by_author.groupBy("channel", "listing").agg(
        F.count("author").alias("chatters"), *(F.sum(s).alias(s) for s in SENTIMENTS)
    )
    best = F.array_max(F.array(*(F.struct(F.col(s).alias("n"), F.lit(s).alias("label")) for s in SENTIMENTS)))
    moods = counts.select(
        F.col("channel").alias("_channel"), "listing", sum(F.col(s) for s in SENTIMENTS).alias("messages"), "chatters", best["label"].alias("avg_sentiment")
    )
    joined = listed.join(moods, (F.col("channel") == F.col("_channel")) & (F.col("response_id") == F.col("listing")), "left")
    return joined.select(
        "response_id", "channel", "fetched_at", "next_fetched_at", "viewers",
        F.coalesce("messages", F.lit(0)).alias("messages"), F.coalesce("chatters", F.lit(0)).alias("chatters"), "avg_sentiment",
    )

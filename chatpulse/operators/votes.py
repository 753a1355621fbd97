"""Direct control: chatters vote by typing a button's name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.decisions import ALL_BUTTONS, button_to_key
from chatpulse.operators.windows import tumbling


def voted_button(content: Column) -> Column:
    """The button a message names, alone but for spaces around it and one leading ``!``, in any case; else null."""
    name = F.lower(F.regexp_replace(F.trim(content), "^!", ""))
    return F.try_element_at(F.create_map(*(F.lit(x) for b in ALL_BUTTONS for x in (b.lower(), b))), name)


def votes_to_actions(messages: DataFrame) -> DataFrame:
    """Each minute's most voted button and the key it presses.

    An author has one vote a minute over all channels: the latest, at equal times the
    greater button. Ties between buttons go to the greater one too. Rows without an author
    don't vote, and repeated messages change nothing.
    """
    votes = messages.where("author is not null and timestamp is not null").select(
        tumbling("timestamp").alias("window"), "author", "timestamp", voted_button(F.col("content")).alias("button")
    )
    latest = votes.where("button is not null").groupBy("window", "author").agg(F.max(F.struct("timestamp", "button")).alias("vote"))
    counts = latest.groupBy("window").agg(
        F.count(F.lit(1)).alias("voters"), *(F.count_if(F.col("vote.button") == b).alias(f"_{i}") for i, b in enumerate(ALL_BUTTONS))
    )
    best = F.array_max(F.array(*(F.struct(F.col(f"_{i}").alias("votes"), F.lit(b).alias("button")) for i, b in enumerate(ALL_BUTTONS))))
    return counts.withColumn("best", best).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "best.button", "best.votes", "voters", button_to_key(F.col("best.button")).alias("key_press"),
    )

"""Repairing messages that cannot be keyed, from the raw chat line they came in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.operators.joins import bounded_broadcast
from chatpulse.operators.messages import drop_echo, keyable

#: @<tags> :<sender> PRIVMSG #<channel> :<text>
RAW_LINE = r"(?s)^@([^ ]+) :[^ ]+ PRIVMSG #([^ ]+) :.*\z"
SENT_TAG = "sent-ts="
PUBLISHED, NOT_LISTED, LOST = "published", "not listed", "lost"


def repaired_messages(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Non-echo messages without a channel or time, with what their raw line can restore and the ``outcome``.

    The time is the last ``sent-ts`` tag, up to 13 digits of epoch milliseconds. What
    a message has is never replaced. A message that still lacks one of the two is
    ``lost``; the others are ``published`` if their channel is among ``channels``.
    """
    readable = F.col("raw_data").rlike(RAW_LINE)
    tags = F.split(F.regexp_extract("raw_data", RAW_LINE, 1), ";")
    sent = F.try_element_at(F.filter(tags, lambda tag: tag.startswith(SENT_TAG)), F.lit(-1))
    millis = F.regexp_extract(sent, rf"^{SENT_TAG}([0-9]{{1,13}})\z", 1)
    time = F.when(readable & (millis != ""), F.timestamp_millis(F.when(millis != "", millis).cast("long")))
    repaired = (
        drop_echo(messages).where(~keyable())
        .withColumn("channel", F.coalesce("channel", F.when(readable, F.regexp_extract("raw_data", RAW_LINE, 2))))
        .withColumn("timestamp", F.coalesce("timestamp", time))
    )
    names = bounded_broadcast(channels.select(F.col("channel").alias("_listed")).distinct())
    outcome = F.when(~keyable(), LOST).when(F.col("_listed").isNull(), NOT_LISTED).otherwise(PUBLISHED)
    return repaired.join(names, F.lower(repaired["channel"]) == names["_listed"], "left").withColumn("outcome", outcome).drop("_listed")

"""Who is in the chat and how it moves: moods, highlights, shared audiences, decisive chatters; and the chat to share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators.audience import chat_highlights, decisive_chatters, shared_audience
from chatpulse.operators.listings import chat_mood_per_listing
from chatpulse.operators.privacy import shareable_chat
from chatpulse.plans.decisions import kept_messages
from chatpulse.session import use_utc, work_dir
from chatpulse.sources import tables


def chat_mood_per_listing_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Viewers of each directory listing, with the chat's volume and mood until the channel's next one."""
    use_utc(spark)
    return chat_mood_per_listing(tables.chat_messages(spark, tables_dir), tables.stream_listings(spark, tables_dir), seed)


def shared_audience_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chatters that each two channels have in common."""
    return shared_audience(tables.chat_messages(spark, tables_dir))


def decisive_chatters_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """How many of the per-minute decisions each chatter took part in, won and turned."""
    use_utc(spark)
    return decisive_chatters(kept_messages(tables.chat_messages(spark, tables_dir), tables.stream_listings(spark, tables_dir)), seed)


def chat_highlights_job(spark: SparkSession, tables_dir: str, factor: float = 3, floor: int = 3) -> DataFrame:
    """Stretches in which a channel's chat runs far above its usual pace."""
    use_utc(spark)
    return chat_highlights(tables.chat_messages(spark, tables_dir), factor, floor)


def shareable_chat_job(spark: SparkSession, tables_dir: str, secret: str = "secret", out_dir: str | None = None) -> DataFrame:
    """The chat with pseudonyms, written to ``out_dir`` or a new work folder. Pass a secret of your own to publish it."""
    return tables.written(shareable_chat(tables.chat_messages(spark, tables_dir), secret), out_dir or work_dir(spark, "shareable_chat"))

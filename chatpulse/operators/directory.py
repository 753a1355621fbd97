"""The live-channel directory: flatten responses and restrict chat to listed channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.text import parse_whole_json
from chatpulse.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from chatpulse.session import accept_duplicate_json_keys

NOT_JSON = "not json"
NO_DATA_ARRAY = "no data array"


def _parsed(listings: DataFrame) -> DataFrame:
    """Add ``_entries`` (the ``data`` array, when the body is an object holding one) and ``_problem``.

    Only an object can have a ``data`` field, so one cast of that field to
    an array both validates the body and yields the entries.
    """
    accept_duplicate_json_keys(listings.sparkSession)
    body = parse_whole_json(F.col("body"))
    entries = F.try_variant_get(body, "$.data", "array<variant>")
    return listings.select(
        "*",
        F.when(body.isNull(), F.lit(NOT_JSON)).when(entries.isNull(), F.lit(NO_DATA_ARRAY)).alias("_problem"),
        entries.alias("_entries"),
    )


def _text_field(entry, name: str):
    """An entry's field as text; null when absent or JSON null."""
    return F.try_variant_get(entry, f"$.{name}", "string")


def directory_entries(listings: DataFrame) -> DataFrame:
    """One row per entry of every parsable response, in order, duplicates kept, with the whole ``entry``."""
    parsed = _parsed(listings).where(F.col("_problem").isNull())
    entries = parsed.select(
        "response_id",
        "fetched_at",
        F.posexplode("_entries").alias("position", "entry"),
    )
    return entries.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        _text_field(F.col("entry"), "user_name").alias("user_name"),
        _text_field(F.col("entry"), "user_login").alias("user_login"),
        "fetched_at",
        "entry",
    )


def channel_directory(listings: DataFrame) -> DataFrame:
    """One row per entry of every parsable response, in order, duplicates kept."""
    return directory_entries(listings).drop("entry")


def malformed_listings(listings: DataFrame) -> DataFrame:
    """Responses that yield no channel list, with the reason."""
    return (
        _parsed(listings)
        .where(F.col("_problem").isNotNull())
        .select("response_id", "fetched_at", "status", F.col("_problem").alias("reason"))
    )


def directory_channels(listings: DataFrame) -> DataFrame:
    """Distinct lower-cased channel names with their entry count and first fetch time."""
    return (
        channel_directory(listings)
        .where(F.col("user_name").isNotNull() & (F.col("user_name") != ""))
        .groupBy(F.lower("user_name").alias("channel"))
        .agg(F.count(F.lit(1)).alias("entries"), F.min("fetched_at").alias("first_seen"))
    )


def subscribed_messages(messages: DataFrame, channels: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Messages whose lower-cased channel is in ``channels`` (a semi join; rows never multiply).

    The directory is a small snapshot that does not grow with the chat, so it
    is broadcast after a size check; the chat side is never shuffled for it.
    """
    names = bounded_broadcast(channels.select(F.col("channel").alias("_listed")).distinct(), limit)
    return messages.join(names, F.lower(messages["channel"]) == names["_listed"], "left_semi")

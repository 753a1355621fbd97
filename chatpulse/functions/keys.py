"""Record keys and times: message keys, window keys, epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock format of window bounds inside a decision key.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# A message key: channel, a hyphen, epoch milliseconds. The channel may hold hyphens.
MESSAGE_KEY_PATTERN = r"(?s)^(.*)-([0-9]+)\z"
# A decision key: window start and end joined by an underscore.
WINDOW_KEY_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"_([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\z"
)
# Epoch milliseconds that still fit Spark's microsecond timestamps.
MAX_TIMESTAMP_MILLIS = 9_223_372_036_854_775


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_millis(ts: Column | str) -> Column:
    """Event time as whole epoch milliseconds, rounded down."""
    return F.unix_millis(_c(ts))


def message_key(channel: Column | str, millis: Column | str) -> Column:
    """``<channel>-<epoch ms>``, the chat-topic record key."""
    return F.concat(_c(channel), F.lit("-"), _c(millis).cast("string"))


def key_channel(key_text: Column | str) -> Column:
    """The text before the last hyphen when only ASCII digits follow it, else null."""
    k = _c(key_text)
    return F.when(k.rlike(MESSAGE_KEY_PATTERN), F.regexp_extract(k, MESSAGE_KEY_PATTERN, 1))


def key_millis(key_text: Column | str) -> Column:
    """The digits after the last hyphen as epoch milliseconds, null unless they fit a long."""
    k = _c(key_text)
    digits = F.when(k.rlike(MESSAGE_KEY_PATTERN), F.regexp_extract(k, MESSAGE_KEY_PATTERN, 2))
    return digits.try_cast("bigint")


def millis_to_timestamp(millis: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null outside the representable range."""
    m = _c(millis)
    in_range = m.between(-MAX_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS)
    return F.when(in_range, F.timestamp_millis(F.when(in_range, m)))


def format_key_time(ts: Column | str) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM:SS`` in the session zone (UTC)."""
    return F.date_format(_c(ts), KEY_TIME_FORMAT)


def window_key(start: Column | str, end: Column | str) -> Column:
    """``<start>_<end>``, each as ``YYYY-MM-DD HH:MM:SS`` in the session zone (UTC)."""
    return F.concat_ws("_", format_key_time(start), format_key_time(end))


def window_key_end(key_text: Column | str) -> Column:
    """The end bound of a well-formed window key as a timestamp, else null."""
    k = _c(key_text)
    end = F.when(k.rlike(WINDOW_KEY_PATTERN), F.regexp_extract(k, WINDOW_KEY_PATTERN, 2))
    return F.try_to_timestamp(end, F.lit(KEY_TIME_FORMAT))


def window_key_start(key_text: Column | str) -> Column:
    """The start bound of a well-formed window key as a timestamp, else null."""
    k = _c(key_text)
    start = F.when(k.rlike(WINDOW_KEY_PATTERN), F.regexp_extract(k, WINDOW_KEY_PATTERN, 1))
    return F.try_to_timestamp(start, F.lit(KEY_TIME_FORMAT))


def event_time_from_key(key_text: Column | str, record_time: Column | str) -> Column:
    """Epoch-ms time from a ``<channel>-<millis>`` key, else the record time."""
    return F.coalesce(millis_to_timestamp(key_millis(key_text)), _c(record_time))

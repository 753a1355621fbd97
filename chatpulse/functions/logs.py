"""Log lines for incoming and scored chat messages.

Lines use the collector's format: times as ``YYYY-MM-DD HH:MM:SS.ffffff`` and
the text ``None`` for any missing field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _field(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def _time(c: Column) -> Column:
    return F.coalesce(F.date_format(c, LOG_TIME_FORMAT), F.lit("None"))


def incoming_line(timestamp: Column, clock: Column, author: Column, content: Column, msg_id: Column) -> Column:
    """``IN: CHAT_TIME_STAMP: ... CURRENT_TIME_STAMP: ... AUTHOR: ... CONTENT: ... ID: ...``"""
    return F.concat(
        F.lit("IN: CHAT_TIME_STAMP: "), _time(timestamp),
        F.lit(" CURRENT_TIME_STAMP: "), _time(clock),
        F.lit(" AUTHOR: "), _field(author),
        F.lit(" CONTENT: "), _field(content),
        F.lit(" ID: "), _field(msg_id),
    )


def render_result(label: Column, score: Column) -> Column:
    """A classifier result rendered as ``{'label': '<label>', 'score': <score>}``."""
    return F.when(
        label.isNull() & score.isNull(), F.lit("None")
    ).otherwise(
        F.concat(
            F.lit("{'label': "),
            F.when(label.isNull(), F.lit("None")).otherwise(F.concat(F.lit("'"), label, F.lit("'"))),
            F.lit(", 'score': "),
            _field(score),
            F.lit("}"),
        )
    )


def scored_line(timestamp: Column, clock: Column, author: Column, content: Column, msg_id: Column, result: Column) -> Column:
    """``OUT: ... ID: <id> SENTIMENT: <result>``"""
    return F.concat(
        F.lit("OUT: CHAT_TIME_STAMP: "), _time(timestamp),
        F.lit(" CURRENT_TIME_STAMP: "), _time(clock),
        F.lit(" AUTHOR: "), _field(author),
        F.lit(" CONTENT: "), _field(content),
        F.lit(" ID: "), _field(msg_id),
        F.lit(" SENTIMENT: "), result,
    )

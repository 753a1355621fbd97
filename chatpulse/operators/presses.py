"""Were the decisions pressed? Matches the player's key presses with the decision records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.decisions import button_to_key, decode_decision
from chatpulse.functions.text import decode_utf8
from chatpulse.operators.audits import millis_between
from chatpulse.session import accept_duplicate_json_keys

RECORD = ["topic", "partition", "offset"]
LATE_AFTER_SECONDS = 60


def key_press_audit(records: DataFrame, presses: DataFrame, limit_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """One row per decision record that should press a key or was pressed, with its ``outcome``.

    The first that applies: ``unexpected`` (no key to press, or no such record),
    ``missed``, ``repeated``, ``wrong key``, ``late`` (over the limit after the record's
    time) and ``on time``. Presses without a topic, partition or offset were made by hand
    and are left out. ``delay_ms`` belongs to the first press; clocks may make it negative.
    """
    accept_duplicate_json_keys(records.sparkSession)
    decisions = records.select(
        *RECORD,
        decode_utf8("key").alias("window_key"),
        button_to_key(decode_decision(decode_utf8("value"))["button"]).alias("expected_key"),
        F.col("timestamp").alias("_published"),
    )
    pressed = presses.dropna(subset=RECORD).groupBy(*RECORD).agg(
        F.count(F.lit(1)).alias("_presses"), F.min("pressed_at").alias("_first"), F.first("key").alias("_key")
    )
    both = decisions.join(pressed, RECORD, "full").where("expected_key is not null or _presses is not null")
    delay = millis_between(F.col("_first"), F.col("_published"))
    outcome = (
        F.when(F.col("expected_key").isNull(), "unexpected")
        .when(F.col("_presses").isNull(), "missed")
        .when(F.col("_presses") > 1, "repeated")
        .when(~F.col("_key").eqNullSafe(F.col("expected_key")), "wrong key")
        .when(delay > int(limit_seconds * 1000), "late")
        .otherwise("on time")
    )
    return both.select(
        *RECORD, "window_key", "expected_key", F.coalesce("_presses", F.lit(0)).cast("long").alias("presses"),
        delay.alias("delay_ms"), outcome.alias("outcome"),
    )

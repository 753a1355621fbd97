"""Putting decisions right afterwards: minutes that were never decided, and minutes decided without their late chat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.draws import SENTIMENTS, seeded_sentiment
from chatpulse.operators.audits import MINUTE_US, WATERMARK_DELAY_US
from chatpulse.operators.decisions import decide, decisions_to_actions, encode_decisions
from chatpulse.operators.ordering import exclusive_running_max
from chatpulse.plans.decisions import chat_to_decisions, kept_messages
from chatpulse.session import use_utc, work_dir
from chatpulse.sources import tables


def missing_decisions(records: DataFrame, published: DataFrame, seed: int = 0) -> DataFrame:
    """Decisions of the minutes that have chat but no published decision that presses a key.

    Adding the result to the published records leaves nothing for a second run.
    """
    served = decisions_to_actions(published).where("key_press is not null and window_key is not null")
    return chat_to_decisions(records, seed).join(served.select(F.col("window_key").alias("key")), "key", "left_anti")


def _winner(prefix: str) -> Column:
    """The label with the highest count, ties to the greater one; null where all counts are zero."""
    best = F.array_max(F.array(*(F.struct(F.col(f"{prefix}{s}").alias("n"), F.lit(s).alias("label")) for s in SENTIMENTS)))
    return F.when(best["n"] > 0, best["label"])


def late_decision_corrections(messages: DataFrame, listings: DataFrame, seed: int = 0) -> DataFrame:
    """Decisions that late chat would have changed: key, value, on_time_sentiment and late_rows.

    A row is late when its minute had closed, 5 seconds behind the newest event time among
    rows received before it. Rows are counted per arrival time, minute and label first,
    so what is ordered is much smaller than the chat.
    """
    label = seeded_sentiment(seed, F.col("id"))
    rows = kept_messages(messages, listings).select(
        F.unix_micros("received_at").alias("_received"), F.unix_micros("timestamp").alias("_time"), label.alias("_label")
    )
    minute = F.col("_time") - F.pmod("_time", F.lit(MINUTE_US))
    arrivals = rows.groupBy("_received", minute.alias("_minute")).agg(
        F.max("_time").alias("_newest"), *(F.count_if(F.col("_label") == s).alias(s) for s in SENTIMENTS)
    )
    seen = exclusive_running_max(arrivals, "_received", "_newest", "_seen")
    late = F.coalesce(F.col("_minute") + MINUTE_US <= F.col("_seen") - WATERMARK_DELAY_US, F.lit(False))
    counts = seen.groupBy("_minute").agg(
        *(F.sum(s).alias(f"all_{s}") for s in SENTIMENTS),
        *(F.sum(F.when(~late, F.col(s)).otherwise(0)).alias(f"timely_{s}") for s in SENTIMENTS),
        F.sum(F.when(late, sum(F.col(s) for s in SENTIMENTS)).otherwise(0)).alias("late_rows"),
    )
    window = F.struct(F.timestamp_micros("_minute").alias("start"), F.timestamp_micros(F.col("_minute") + MINUTE_US).alias("end"))
    changed = counts.select(
        window.alias("window"), _winner("all_").alias("avg_sentiment"), _winner("timely_").alias("on_time_sentiment"), "late_rows"
    ).where(~F.col("avg_sentiment").eqNullSafe(F.col("on_time_sentiment")))
    decided = decide(changed, seed)
    return encode_decisions(decided, "on_time_sentiment", "late_rows")


# Jobs over the stored tables -------------------------------------------------


def missing_decisions_backfill_job(spark: SparkSession, tables_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Decision records for the minutes an outage left undecided, written to ``out_dir`` or a new work folder."""
    use_utc(spark)
    missing = missing_decisions(tables.chat_records(spark, tables_dir), tables.decision_records(spark, tables_dir), seed)
    return tables.written(missing, out_dir or work_dir(spark, "missing_decisions"))


def late_decision_corrections_job(spark: SparkSession, tables_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Corrected decisions of the minutes that late chat changes, written to ``out_dir`` or a new work folder."""
    use_utc(spark)
    corrections = late_decision_corrections(tables.chat_messages(spark, tables_dir), tables.stream_listings(spark, tables_dir), seed)
    return tables.written(corrections, out_dir or work_dir(spark, "late_decision_corrections"))

"""Downstream of the decision topic: key presses, quarantine, at-least-once and delay audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators.audits import decision_delay_percentiles
from chatpulse.operators.decisions import decisions_to_actions, duplicate_decisions_audit, malformed_decisions
from chatpulse.operators.presses import LATE_AFTER_SECONDS, key_press_audit
from chatpulse.operators.votes import votes_to_actions
from chatpulse.plans.decisions import kept_messages
from chatpulse.session import use_utc, work_dir
from chatpulse.sources import tables


def actions_and_rejects(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(actions, rejects)`` from decision records; a bad record never stops the job."""
    return decisions_to_actions(records), malformed_decisions(records)


def decisions_to_actions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Key press for each readable decision record, written to ``out_dir``; the others go to ``<out_dir>_rejects``."""
    out_dir = out_dir or work_dir(spark, "decisions_to_actions")
    actions, rejects = actions_and_rejects(tables.decision_records(spark, tables_dir))
    rejects.write.parquet(f"{out_dir}_rejects")
    return tables.written(actions, out_dir)


def malformed_decisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision records whose payload is missing or not a JSON object."""
    return malformed_decisions(tables.decision_records(spark, tables_dir))


def duplicate_decisions_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window keys published more than once and whether the copies disagree."""
    return duplicate_decisions_audit(tables.decision_records(spark, tables_dir))


def decision_delay_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly approximate percentiles of publish time minus window end."""
    use_utc(spark)
    return decision_delay_percentiles(tables.decision_records(spark, tables_dir))


def key_press_audit_job(spark: SparkSession, tables_dir: str, limit_seconds: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Whether each decision record was pressed exactly once, with the right key and on time."""
    return key_press_audit(tables.decision_records(spark, tables_dir), tables.key_presses(spark, tables_dir), limit_seconds)


def chat_votes_to_actions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each minute's button by the votes of listed channels' chatters, and the key it presses."""
    use_utc(spark)
    return votes_to_actions(kept_messages(tables.chat_messages(spark, tables_dir), tables.stream_listings(spark, tables_dir)))

"""The action job as a continuous query over the decision topic.

Stateless per record; the checkpoint takes the place of a consumer group,
and unreadable records go to a second sink instead of stopping the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators.decisions import decisions_to_actions, malformed_decisions
from chatpulse.sources import tables
from chatpulse.sources.kafka import KafkaConnection, read_topic_stream
from chatpulse.streaming.runner import AVAILABLE_NOW, Trigger, drain, new_run, read_sink, start_folder_sink


def start_actions(records: DataFrame, actions_sink: str, rejects_sink: str, checkpoints: str, trigger: Trigger = AVAILABLE_NOW):
    """Two queries over decision records: actions and rejects, each with its own checkpoint."""
    return (
        start_folder_sink(decisions_to_actions(records), actions_sink, f"{checkpoints}/actions", trigger=trigger),
        start_folder_sink(malformed_decisions(records), rejects_sink, f"{checkpoints}/rejects", trigger=trigger),
    )


def decisions_to_actions_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored decision topic as a stream from the start; return the actions sink."""
    run = new_run(spark, "decisions_to_actions_stream")
    records = tables.read_stream(spark, tables_dir, tables.DECISION_RECORDS)
    drain(*start_actions(records, run.sink("actions"), run.sink("rejects"), run.checkpoint()))
    return read_sink(spark, run.sink("actions"), decisions_to_actions(records).schema)


def start_actions_from_topic(
    spark: SparkSession,
    conn: KafkaConnection,
    topic: str,
    actions_sink: str,
    rejects_sink: str,
    checkpoints: str,
    trigger: Trigger = AVAILABLE_NOW,
    starts: str = "earliest",
):
    """The action job on the live decision topic.

    ``starts`` applies only to a new checkpoint: ``earliest`` replays what
    the topic retains, ``latest`` acts only on decisions published from now
    on. Later runs resume where the checkpoint left off.
    """
    records = read_topic_stream(spark, conn, topic, starts)
    return start_actions(records, actions_sink, rejects_sink, checkpoints, trigger)

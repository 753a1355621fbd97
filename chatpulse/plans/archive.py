"""An archive of the chat topic that grows run by run.

``messages`` holds each message once, in a folder per event date, and ``progress`` the
last archived offset of each topic partition. Progress is written after the messages, so
a run that was interrupted reads its records again; messages it had already
written are found in the archive and not added twice.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions.keys import key_millis, millis_to_timestamp
from chatpulse.functions.text import decode_utf8
from chatpulse.session import use_utc, work_dir
from chatpulse.sources import tables

MESSAGE = ["topic", "key", "value", "event_time"]
ARCHIVED = "topic string, key binary, value binary, event_time timestamp, event_date date"
PROGRESS = "topic string, partition int, offset long"
# The last millisecond of the year 9999.
LAST_MILLIS = 253_402_300_799_999


def archived_messages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The messages archived so far."""
    return _stored(spark, f"{archive_dir}/messages", ARCHIVED)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing was written there yet
        return spark.createDataFrame([], schema)


def topic_messages(records: DataFrame) -> DataFrame:
    """The distinct messages of topic records: retries and replays of a message are one.

    Event time is that of the key, up to the year 9999, else the record's.
    """
    millis = key_millis(decode_utf8("key"))
    from_key = millis_to_timestamp(F.when(millis <= LAST_MILLIS, millis))
    return (
        records.select("topic", "key", "value", F.coalesce(from_key, "timestamp").alias("event_time"))
        .distinct()
        .withColumn("event_date", F.to_date("event_time"))
    )


def archive_chat(records: DataFrame, archive_dir: str) -> DataFrame:
    """Add the messages of records after the last archived offsets; returns the whole archive.

    ``records`` is the topic as it stands. One run at a time may write to an archive.
    """
    spark = records.sparkSession
    places = records.groupBy("topic", "partition").agg(F.max("offset").alias("to"))
    done = _stored(spark, f"{archive_dir}/progress", PROGRESS).groupBy("topic", "partition").agg(F.max("offset").alias("after"))
    # One row per topic partition.
    ahead = places.join(done, ["topic", "partition"], "left").where("after is null or to > after").collect()
    if ahead:
        fresh = topic_messages(records.where(reduce(or_, (_range(row) for row in ahead))))
        fresh = tables.written(fresh, work_dir(spark, "archive"))
        dates = fresh.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).first()
        known = archived_messages(spark, archive_dir).where(F.col("event_date").between(dates["first"], dates["last"])).alias("known")
        same = reduce(and_, (F.col(f"fresh.{c}").eqNullSafe(F.col(f"known.{c}")) for c in MESSAGE))
        added = fresh.alias("fresh").join(known, same, "left_anti")
        # One folder per date: rows of a date are dealt to a few files, however many there are.
        added.repartition("event_date", F.pmod(F.xxhash64(*MESSAGE), F.lit(8))).write.mode("append").partitionBy("event_date").parquet(f"{archive_dir}/messages")
        progress = spark.createDataFrame([(row["topic"], row["partition"], row["to"]) for row in ahead], PROGRESS)
        progress.coalesce(1).write.mode("append").parquet(f"{archive_dir}/progress")
    return archived_messages(spark, archive_dir)


def _range(row):
    """Records of a topic partition after the last archived one, as a filter that reaches the scan."""
    here = (F.col("topic") == row["topic"]) & (F.col("partition") == row["partition"]) & (F.col("offset") <= row["to"])
    return here if row["after"] is None else here & (F.col("offset") > row["after"])


def chat_archive_job(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Archive the stored chat topic in ``archive_dir``, which may hold earlier runs, or in a new work folder."""
    use_utc(spark)
    return archive_chat(tables.chat_records(spark, tables_dir), archive_dir or work_dir(spark, "chat_archive"))

"""The growing archive of the chat topic."""

import shutil
from collections import Counter

from pyspark.sql import functions as F

from chatpulse.functions.keys import key_millis, millis_to_timestamp
from chatpulse.functions.text import decode_utf8
from chatpulse.plans.archive import archive_chat, chat_archive_job
from chatpulse.sources import tables


def rows(df):
    return Counter((r.topic, r.key and bytes(r.key), r.value and bytes(r.value), r.event_time) for r in df.collect())


def test_archive_has_every_message_once(spark, any_dir):
    records = tables.chat_records(spark, any_dir)
    time = F.coalesce(millis_to_timestamp(key_millis(decode_utf8("key"))), "timestamp").alias("event_time")
    archive = chat_archive_job(spark, any_dir)
    assert rows(archive) == Counter(set(rows(records.select("topic", "key", "value", time))))
    assert archive.where(F.to_date("event_time") != F.col("event_date")).isEmpty()


def test_several_runs_and_an_interrupted_one_give_the_archive_of_one_run(spark, sf01, scratch_dir):
    records = tables.chat_records(spark, sf01)
    for part in (1, 2, 3):
        archive_chat(records.where(F.col("offset") < part * records.count() // 14), f"{scratch_dir}/parts")
    # A run that stopped before it noted its progress: its messages are there, its offsets are not.
    shutil.copytree(f"{scratch_dir}/parts/messages", f"{scratch_dir}/stopped/messages")
    whole = rows(archive_chat(records, f"{scratch_dir}/whole"))
    for name in ("parts", "stopped", "whole"):
        assert rows(archive_chat(records, f"{scratch_dir}/{name}")) == whole
    assert max(whole.values()) == 1


def test_keys_far_in_the_future_and_nulls(spark, scratch_dir):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    made = [("c-1000", "x", 0, 1), ("c-1000", "x", 1, 1), (None, None, 0, 2), (None, None, 1, 2), (f"c-{10**15}", "x", 0, 3), ("", "", 0, 4)]
    data = [(*(None if x is None else x.encode() for x in (k, v)), "t", p, o) for k, v, p, o in made]
    records = spark.createDataFrame([(*r, None) for r in data], schema).withColumn("timestamp", F.timestamp_seconds(F.lit(86400)))
    got = archive_chat(records, f"{scratch_dir}/archive")
    assert got.count() == 4 and {str(r.event_date) for r in got.collect()} == {"1970-01-01", "1970-01-02"}

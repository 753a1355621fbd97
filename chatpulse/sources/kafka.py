"""Kafka transport for the chat and decision topics.

Spark's Kafka connector (``spark-sql-kafka-0-10``) must be on the classpath,
for example with ``--packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>``.
These helpers only assemble options and column shapes; the same
transformations run on folder transports when no broker is at hand.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLAIN_LOGIN = "org.apache.kafka.common.security.plain.PlainLoginModule"


def _jaas_quote(text: str) -> str:
    """Quote a value for a JAAS option: backslashes and double quotes escaped."""
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


@dataclass(frozen=True)
class KafkaConnection:
    """Broker address and SASL/PLAIN credentials over TLS.

    ``repr`` never shows the secret, so connections can be logged.
    """

    bootstrap_servers: str
    username: str | None = None
    password: str | None = None

    def __repr__(self) -> str:
        return f"KafkaConnection(bootstrap_servers={self.bootstrap_servers!r}, username={self.username!r}, password=***)"

    def options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.username is not None:
            opts.update(
                {
                    "kafka.security.protocol": "SASL_SSL",
                    "kafka.ssl.endpoint.identification.algorithm": "https",
                    "kafka.sasl.mechanism": "PLAIN",
                    "kafka.sasl.jaas.config": (
                        f"{PLAIN_LOGIN} required username={_jaas_quote(self.username)} "
                        f"password={_jaas_quote(self.password or '')};"
                    ),
                }
            )
        return opts


def starting_offsets(topic: str, starts: Mapping[int, int] | str = "latest") -> str:
    """``latest``/``earliest`` or the per-partition JSON map (-2 earliest, -1 latest)."""
    if isinstance(starts, str):
        return starts
    return json.dumps({topic: {str(int(p)): int(o) for p, o in starts.items()}})


def source_options(
    conn: KafkaConnection,
    topic: str,
    starts: Mapping[int, int] | str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of a topic subscription; lost offsets do not fail the query by default."""
    opts = dict(conn.options())
    opts.update(
        {
            "subscribe": topic,
            "startingOffsets": starting_offsets(topic, starts),
            "failOnDataLoss": str(fail_on_data_loss).lower(),
        }
    )
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_topic_stream(spark: SparkSession, conn: KafkaConnection, topic: str, starts: Mapping[int, int] | str = "latest", **kw) -> DataFrame:
    """The topic as a stream of broker records (key, value, topic, partition, offset, timestamp, ...)."""
    return spark.readStream.format("kafka").options(**source_options(conn, topic, starts, **kw)).load()


def read_topic(spark: SparkSession, conn: KafkaConnection, topic: str, starts: Mapping[int, int] | str = "earliest") -> DataFrame:
    """The topic's retained records as a batch DataFrame."""
    opts = source_options(conn, topic, starts)
    opts.pop("maxOffsetsPerTrigger", None)
    return spark.read.format("kafka").options(**opts).load()


def as_kafka_rows(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Keep only the ``key`` and ``value`` columns the Kafka sink writes, as strings."""
    return df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def write_topic_stream(df: DataFrame, conn: KafkaConnection, topic: str, checkpoint: str, trigger_interval: str | None = None):
    """Append ``key, value`` rows of a stream to a topic (at-least-once; records are repeatable)."""
    writer = (
        as_kafka_rows(df)
        .writeStream.format("kafka")
        .options(**conn.options())
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


def write_topic(df: DataFrame, conn: KafkaConnection, topic: str) -> None:
    """Write ``key, value`` rows of a batch DataFrame to a topic."""
    as_kafka_rows(df).write.format("kafka").options(**conn.options()).option("topic", topic).save()

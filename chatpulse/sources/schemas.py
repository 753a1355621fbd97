"""Declared schemas of every input and output shape.

Nothing is inferred: each reader passes one of these, so a file or topic
with unexpected columns fails early instead of changing the plan.
"""

from pyspark.sql import types as T

TAG = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

HYPE_CHAT = T.StructType(
    [
        T.StructField("amount", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("exponent", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("is_system_message", T.BooleanType()),
    ]
)

# Raw chat messages as the chat client delivers them.
CHAT_MESSAGE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("echo", T.BooleanType()),
        T.StructField("first", T.BooleanType()),
        T.StructField("tags", T.ArrayType(TAG)),
        T.StructField("raw_data", T.StringType()),
        T.StructField("hype_chat_data", HYPE_CHAT),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CHAT_MESSAGE_COLUMNS = [f.name for f in CHAT_MESSAGE.fields]

# A broker record, as Spark's Kafka source exposes it.
BROKER_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One fetch of the live-streams directory.
STREAM_LISTING = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# A chat-topic record as the ingest job writes it to a folder: readers of the topic skip the channel.
INGESTED_RECORD = T.StructType([*BROKER_RECORD.fields, T.StructField("channel", T.StringType())])

# A decision record: window key and JSON payload.
DECISION = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

SCORED = T.StructType(
    [T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())]
)

# A key press as the emulator received it, with the decision record that the player was handling.
KEY_PRESS = T.StructType(
    [
        T.StructField("press_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("pressed_at", T.TimestampType()),
    ]
)

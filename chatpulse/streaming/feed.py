"""Event-time ordered chat as a stream, optionally scored by a model.

Streaming Spark cannot sort or number rows of an append stream, and
collecting a minute's messages into one row would put a busy minute into a
single task. Instead:

1. A stateful append-mode aggregation behind a 5-second watermark keeps one
   state row per distinct message (with its number of copies) until the
   minute closes, then emits the closed minute's rows once.
2. ``foreachBatch`` numbers the rows of the minutes that closed in the
   batch with the distributed ordering operator, optionally scores them,
   and writes them to ``<sink>/batch_id=<n>`` in overwrite mode, so a
   re-run of a batch after a failure replaces its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.models import keyword_factory
from chatpulse.operators.messages import not_echo
from chatpulse.operators.ordering import number_rows
from chatpulse.operators.sentiment import ModelFactory, add_scored_sentiment
from chatpulse.operators.windows import MINUTE, WATERMARK_DELAY
from chatpulse.plans.feed import FEED_COLUMNS, FEED_ORDER, clock_column, scored_log_lines
from chatpulse.session import use_utc
from chatpulse.sources import tables
from chatpulse.streaming.ingest import kept_stream
from chatpulse.streaming.runner import AVAILABLE_NOW, FINAL, Trigger, drain, new_run, start_batches

_COPIES = "__copies"
_TS_US = "__ts_us"
LINE_ORDER = ("window_start", "position")
_OTHER_COLUMNS = [c for c in FEED_COLUMNS if c != "timestamp"]


def closed_minutes(rows: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Distinct rows with copy counts, emitted once per closed one-minute window.

    The event time enters the grouping key as epoch microseconds, since a
    streaming aggregation allows only one event-time column (the window).
    """
    return (
        rows.withWatermark("timestamp", delay)
        .groupBy(
            F.window("timestamp", MINUTE).alias("window"),
            F.unix_micros("timestamp").alias(_TS_US),
            *_OTHER_COLUMNS,
        )
        .agg(F.count(F.lit(1)).alias(_COPIES))
    )


def number_closed_minutes(batch: DataFrame) -> DataFrame:
    """Expand copies and number each window's rows in feed order (time, then id)."""
    rows = batch.select(
        F.col("window.start").alias("window_start"),
        F.timestamp_micros(F.col(_TS_US)).alias("timestamp"),
        *_OTHER_COLUMNS,
        F.explode(F.sequence(F.lit(1), F.col(_COPIES).cast("int"))).alias("_copy"),
    ).drop("_copy")
    return number_rows(rows, list(FEED_ORDER), group=["window_start"])


def _batch_writer(sink: str, factory: ModelFactory | None, clock=None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        numbered = number_closed_minutes(batch)
        if clock is not None:
            # Sorted before scoring: a sort reads its input twice, and the model should not.
            numbered = numbered.orderBy(*LINE_ORDER)
        columns = ["window_start", "position", *FEED_COLUMNS]
        if factory is not None:
            numbered = add_scored_sentiment(numbered, factory).select(
                *columns,
                F.col("sentiment.label").alias("sentiment_label"),
                F.col("sentiment.score").alias("sentiment_score"),
            )
        else:
            numbered = numbered.select(*columns)
        if clock is not None:
            lines = scored_log_lines(numbered, clock, keep=LINE_ORDER)
            lines.select("line").write.mode("overwrite").text(f"{sink}/batch_id={batch_id}")
            return
        numbered.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return handle


def start_ordered_feed(rows: DataFrame, sink: str, checkpoint: str, factory: ModelFactory | None = None, trigger: Trigger = AVAILABLE_NOW):
    """Append each closed minute's numbered (and optionally scored) rows under ``sink``."""
    return start_batches(closed_minutes(rows), _batch_writer(sink, factory), checkpoint, trigger)


FEED_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("position", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)
SCORED_FEED_SCHEMA = T.StructType(
    FEED_SCHEMA.fields
    + [T.StructField("sentiment_label", T.StringType()), T.StructField("sentiment_score", T.DoubleType())]
)


def start_scored_log(rows: DataFrame, sink: str, checkpoint: str, factory: ModelFactory, clock, trigger: Trigger = AVAILABLE_NOW):
    """Write each closed minute's ``OUT:`` lines, in feed order, as text under ``sink``."""
    return start_batches(closed_minutes(rows), _batch_writer(sink, factory, clock_column(clock)), checkpoint, trigger)


def read_feed(spark: SparkSession, sink: str, scored: bool = False) -> DataFrame:
    """The feed written so far (all batch folders), empty when no minute has closed."""
    schema = SCORED_FEED_SCHEMA if scored else FEED_SCHEMA
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(sink)
    except AnalysisException:
        # No micro-batch has closed a minute yet, so the sink folder was never created.
        return spark.createDataFrame([], schema)


def ordered_feed_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each closed minute's messages with their position in it."""
    use_utc(spark)
    run = new_run(spark, "ordered_feed_stream")
    messages = tables.read_stream(spark, tables_dir, tables.CHAT_MESSAGES)
    rows = messages.where(not_echo() & F.col("timestamp").isNotNull()).select(*FEED_COLUMNS)
    drain(start_ordered_feed(rows, run.sink(), run.checkpoint(), trigger=FINAL))
    return read_feed(spark, run.sink())


def scored_log_stream_job(spark: SparkSession, tables_dir: str, factory: ModelFactory = keyword_factory, clock: dt.datetime | None = None) -> DataFrame:
    """``OUT:`` lines of each closed minute's scored listed-channel messages, as a text stream; the clock is fixed per run."""
    use_utc(spark)
    clock = clock or dt.datetime.now(dt.timezone.utc)
    run = new_run(spark, "scored_log_stream")
    messages = tables.read_stream(spark, tables_dir, tables.CHAT_MESSAGES)
    rows = kept_stream(messages, tables.stream_listings(spark, tables_dir)).select(*FEED_COLUMNS)
    drain(start_scored_log(rows, run.sink(), run.checkpoint(), factory, clock, FINAL))
    try:
        return spark.read.option("recursiveFileLookup", "true").text(run.sink()).select(F.col("value").alias("line"))
    except AnalysisException:
        return spark.createDataFrame([], "line string")


def scored_feed_stream_job(spark: SparkSession, tables_dir: str, factory: ModelFactory = keyword_factory) -> DataFrame:
    """The same for listed channels, with the model's result."""
    use_utc(spark)
    run = new_run(spark, "scored_feed_stream")
    messages = tables.read_stream(spark, tables_dir, tables.CHAT_MESSAGES)
    rows = kept_stream(messages, tables.stream_listings(spark, tables_dir)).select(*FEED_COLUMNS)
    drain(start_ordered_feed(rows, run.sink(), run.checkpoint(), factory, FINAL))
    return read_feed(spark, run.sink(), scored=True)

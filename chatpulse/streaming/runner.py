"""Starting streaming queries into folder sinks with a checkpoint each.

A folder sink (Parquet or text) with a checkpoint is exactly-once: the sink
keeps a log of committed files and the checkpoint keeps source offsets,
watermark and window state, so a query stopped at any point and started
again on the same checkpoint neither loses nor repeats output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chatpulse.session import work_dir


EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run: ``available_now`` drains what exists and stops.

    Such a run leaves minutes that its last rows completed to the next run on the same
    checkpoint, so runs that follow each other write what one run without a stop would.
    ``final`` closes them at once, for input that has come to its end. The batch without
    data that does this moves the watermark on, and a later run would drop late rows
    that a run without a stop keeps.
    """

    available_now: bool = True
    processing_time: str | None = None
    final: bool = False

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)

    def start(self, spark: SparkSession, writer, *path: str) -> StreamingQuery:
        """Start the query; it keeps the settings that the session has at this moment."""
        before = spark.conf.get(EMPTY_BATCHES)
        if not self.processing_time:
            spark.conf.set(EMPTY_BATCHES, str(self.final).lower())
        try:
            return self.apply(writer).start(*path)
        finally:
            spark.conf.set(EMPTY_BATCHES, before)


AVAILABLE_NOW = Trigger()
FINAL = Trigger(final=True)


def start_folder_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: Trigger = AVAILABLE_NOW,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a folder of ``fmt`` files, checkpointed at ``checkpoint``."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return trigger.start(df.sparkSession, writer, path)


def start_batches(df: DataFrame, handler, checkpoint: str, trigger: Trigger = AVAILABLE_NOW, output_mode: str = "append") -> StreamingQuery:
    """Hand each micro-batch to ``handler(batch_df, batch_id)``; checkpointed at ``checkpoint``."""
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    return trigger.start(df.sparkSession, writer)


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent micro-batches.

    Spark counts after the map-side partial aggregation, so two late rows of
    one minute and label may count once.
    """
    return sum(
        op.get("numRowsDroppedByWatermark", 0)
        for progress in query.recentProgress
        for op in progress.get("stateOperators", [])
    )


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows committed to a Parquet folder sink, read with the stream's schema (empty if none)."""
    return spark.read.schema(schema).parquet(path)


def drain(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


@dataclass(frozen=True)
class RunFolders:
    """Sink and checkpoint folders of one run under the shared work root."""

    root: str

    def sink(self, name: str = "out") -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str = "out") -> str:
        return f"{self.root}/_checkpoints/{name}"


def new_run(spark: SparkSession, name: str) -> RunFolders:
    """Folders for a new run of ``name`` under the shared work root."""
    return RunFolders(work_dir(spark, name))

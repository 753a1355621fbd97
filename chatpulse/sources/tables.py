"""Readers for the stored tables, always with a declared schema.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reading
with an explicit schema keeps column pruning and filter pushdown intact and
never triggers schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.sources import schemas

CHAT_MESSAGES = "chat_messages"
CHAT_RECORDS = "chat_records"
DECISION_RECORDS = "decision_records"
STREAM_LISTINGS = "stream_listings"
KEY_PRESSES = "key_presses"

TABLE_SCHEMAS = {
    CHAT_MESSAGES: schemas.CHAT_MESSAGE,
    CHAT_RECORDS: schemas.BROKER_RECORD,
    DECISION_RECORDS: schemas.BROKER_RECORD,
    STREAM_LISTINGS: schemas.STREAM_LISTING,
    KEY_PRESSES: schemas.KEY_PRESS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def chat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw chat messages."""
    return read_table(spark, tables_dir, CHAT_MESSAGES)


def chat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the chat topic."""
    return read_table(spark, tables_dir, CHAT_RECORDS)


def decision_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the decision topic."""
    return read_table(spark, tables_dir, DECISION_RECORDS)


def stream_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live-channel directory responses."""
    return read_table(spark, tables_dir, STREAM_LISTINGS)


def key_presses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys the emulator received."""
    return read_table(spark, tables_dir, KEY_PRESSES)


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``folder`` as a stream with the declared schema.

    The table may be one file ``<name>.parquet`` or a folder of that name
    holding part files; the path is given as a glob so the file source
    accepts either. In the folder layout, files added later are read by
    later triggers.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def read_stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder whose Parquet files all hold rows of table ``name`` as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet folder and read them back, so that later steps do not compute them again."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""Readers for the corpus tables, with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from chatpulse.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table of a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))

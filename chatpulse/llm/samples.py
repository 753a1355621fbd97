"""Bounded samples of labelled documents to fit classifiers on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(docs: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each non-null label, chosen by a hash of doc_id; all rows of a rarer label."""
    known = docs.where(F.col(label).isNotNull())
    shares = known.groupBy(F.col(label).alias("_label")).agg((F.lit(size) / F.count("*")).alias("_share"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) / 1_000_000
    return known.join(F.broadcast(shares), F.col(label) == F.col("_label")).where(chance < F.col("_share")).select(docs.columns)


def held_out(folds: int, fold: int):
    """Whether a document is kept from learning: CRC-32 of its id as text, modulo ``folds``, is ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold

"""Fixity audit of WARC replicas with Merkle trees over ordered offset ranges.

Record digests are hashed by range of offsets, and ranges by wider range, up to
one root for each file. Only files with different roots are looked into, and of
those only the ranges that differ, down to the records that were altered or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.llm.linking import stored

#: Bytes of the narrowest range, and how many ranges make the next wider one.
RANGE_BYTES = 1 << 18
FANOUT = 16
#: Pages written to one WARC file, about.
FILE_RECORDS = 5_000


def warc_records(pages: DataFrame, file_records: int = FILE_RECORDS) -> DataFrame:
    """Pages as WARC resource records in files: (file, offset, length, page_id, record).

    Files hold about ``file_records`` pages each, in page_id order, and offsets
    are in bytes. A null url or html counts as empty.
    """
    files = max(1, -(-pages.count() // file_records))
    body = F.coalesce("html", F.lit(""))
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    records = pages.select(
        F.pmod(F.xxhash64("page_id"), F.lit(files)).alias("file"), "page_id", F.concat(header, body, F.lit("\r\n\r\n")).alias("record")
    ).withColumn("length", F.octet_length("record").cast("long"))
    lengths = records.select("file", "page_id", "length")
    order = Window.partitionBy("file").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lengths.select("file", "page_id", F.coalesce(F.sum("length").over(order), F.lit(0)).alias("offset"))
    return records.join(offsets, ["file", "page_id"]).select("file", "offset", "length", "page_id", "record")


def record_digests(records: DataFrame) -> DataFrame:
    """SHA-256 of the record at each place (file, offset, digest), written once; a null record counts as empty.

    Several records at one place have a common digest that does not depend on their order.
    Those without an offset share the place -1.
    """
    digest = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    each = records.select("file", F.coalesce("offset", F.lit(-1)).cast("long").alias("offset"), digest.alias("digest"))
    total = F.sum(F.xxhash64("digest").cast("decimal(20,0)")).cast("string")
    places = each.groupBy("file", "offset").agg(F.count("*").alias("n"), F.min("digest").alias("one"), total.alias("all"))
    several = F.sha2(F.concat_ws(" ", "n", "one", "all"), 256)
    return stored(places.select("file", "offset", F.when(F.col("n") == 1, F.col("one")).otherwise(several).alias("digest")), "digests")


def merkle_levels(digests: DataFrame, height: int) -> list[DataFrame]:
    """Hash trees of all files, from the narrowest ranges to the roots: each level is (file, range, hash)."""
    parts = digests.select("file", F.expr(f"offset div {RANGE_BYTES}").alias("range"), F.struct("offset", "digest").alias("part"))
    levels = []
    for _ in range(height):
        joined = F.to_json(F.array_sort(F.collect_list("part")))
        levels.append(parts.groupBy("file", "range").agg(F.sha2(joined, 256).alias("hash")))
        parts = levels[-1].select("file", F.expr(f"range div {FANOUT}").alias("up"), F.struct("range", "hash").alias("part"))
        parts = parts.withColumnRenamed("up", "range")
    return levels


def _different(left: DataFrame, right: DataFrame, key: list[str], value: str) -> DataFrame:
    """Keys whose values differ or that one side lacks, with both values."""
    both = left.withColumnRenamed(value, "original").join(right.withColumnRenamed(value, "replica"), key, "full")
    return both.where(~F.col("original").eqNullSafe(F.col("replica")))


def fixity_audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two copies: (file, offset, original, replica, finding).

    Both need ``file``, ``offset`` and ``record``. The finding is ``altered``,
    ``missing`` (only in the original) or ``extra``; digests stand in the other
    columns. Equal copies give no rows. Repeated records at one place, and all records
    without an offset, are compared as one.
    """
    left, right = record_digests(original), record_digests(replica)
    end = left.union(right).agg(F.max("offset")).first()[0] or 0
    height, widest = 1, end // RANGE_BYTES
    while widest:
        height, widest = height + 1, widest // FANOUT
    trees = list(zip(merkle_levels(left, height), merkle_levels(right, height)))
    suspects = None
    for a, b in reversed(trees):
        if suspects is not None:
            up = F.expr(f"range div {FANOUT}")
            a, b = (
                x.withColumn("up", up).join(suspects.withColumnRenamed("range", "up"), ["file", "up"], "left_semi").drop("up")
                for x in (a, b)
            )
        suspects = stored(_different(a, b, ["file", "range"], "hash").select("file", "range"), "ranges")
    inside = F.expr(f"offset div {RANGE_BYTES}")
    left, right = (
        x.withColumn("range", inside).join(suspects, ["file", "range"], "left_semi").drop("range") for x in (left, right)
    )
    finding = F.when(F.col("replica").isNull(), "missing").when(F.col("original").isNull(), "extra").otherwise("altered")
    return _different(left, right, ["file", "offset"], "digest").withColumn("finding", finding).withColumn("offset", F.expr("nullif(offset, -1)"))

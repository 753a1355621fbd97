"""Lines that many documents share, kept only in the newest of them.

Documents come in batches, the newest first. Each batch is reduced to a sorted run:
one row per line, with how many of its documents have the line. Merge anti-joins with
the runs so far tell which lines are new; for these the batch names the document that
keeps the line. When a level holds two runs, they are merged into one of the next level.
Runs are bucketed by line, so that a join reads them in order without a shuffle, and
what a batch costs depends on the runs' size, not on the texts before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.llm.linking import stored
from chatpulse.llm.tables import read_table
from chatpulse.session import work_dir

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
SPACE = b" \t\n\x0b\x0c\r"


def _lines(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Hashes of the distinct long lines of each text, with the places where they stand."""
    for batch in batches:
        rows = []
        for doc_id, version, text in zip(*(c.to_pylist() for c in batch.columns)):
            places: dict[bytes, list[int]] = {}
            for at, line in enumerate(text.encode().split(b"\n")):
                if len(line) >= shortest:
                    line = line.strip(SPACE).lower()  # of bytes: only A to Z
                    if len(line) >= shortest and (line.isascii() or len(line.decode()) >= shortest):
                        places.setdefault(blake2b(line, digest_size=16).digest(), []).append(at)
            rows += [(doc_id, version, line, at) for line, at in places.items()]
        types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32()))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "version", "line", "places"])


class Runs:
    """Sorted runs of lines by level: (line, documents, keeper); over all runs a line has one keeper."""

    def __init__(self, spark: SparkSession):
        self.spark, self.levels = spark, []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, rows: DataFrame) -> str:
        name = f"lines_{uuid.uuid4().hex}"
        rows = rows.repartition(self.buckets, "line")
        rows.write.bucketBy(self.buckets, "line").sortBy("line").option("path", work_dir(self.spark, "run")).saveAsTable(name)
        return name

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (line, doc_id), whose documents are older than all before."""
        run = lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        for level in self.levels:
            for name in level:
                known = self.spark.table(name).where("keeper is not null").select("line", F.lit(True).alias("known"))
                run = run.join(known.hint("merge"), "line", "left").withColumn("keeper", F.expr("if(known, null, keeper)")).drop("known")
        self._push(self._write(run), 0)

    def _push(self, name: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == 2:
            merged = self._write(self.merged(self.levels[level]))
            self._drop(self.levels[level])
            self.levels[level] = []
            self._push(merged, level + 1)

    def merged(self, names: list[str] | None = None) -> DataFrame:
        """One row per line of some runs, by default of all, read side by side in the order of their lines."""
        first, *others = names if names is not None else [x for level in self.levels for x in level]
        rows = self.spark.table(first)
        for name in others:
            other = self.spark.table(name).toDF("line", "more", "other").hint("merge")
            documents = F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))
            rows = rows.join(other, "line", "full").select("line", documents.alias("documents"), F.coalesce("keeper", "other").alias("keeper"))
        return rows

    def _drop(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        """Forget the runs' tables."""
        for level in self.levels:
            self._drop(level)


def repeated_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Lines that at least ``min_documents`` rows of (line, doc_id) have, with the greatest doc_id of each as ``keeper``."""
    shares = [(i + 1) / batches for i in range(batches - 1)]
    cuts = sorted(set(lines.agg(F.percentile_approx("doc_id", shares or [0.5])).first()[0] or [])) if shares else []
    runs = Runs(lines.sparkSession)
    newest = None
    for cut in [*cuts[::-1], None]:
        batch = lines if cut is None else lines.where(F.col("doc_id") > cut)
        runs.add(batch if newest is None else batch.where(F.col("doc_id") <= newest))
        newest = cut
    found = stored(runs.merged().where(F.col("documents") >= min_documents), "repeated-lines")
    runs.close()
    return found


@F.pandas_udf(T.StringType())
def _without(text: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts without the lines at some places."""

    def cut(text: str, places) -> str:
        gone = set(places)
        return "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)

    return pd.Series([None if t is None else cut(t, d) for t, d in zip(text, dropped)], dtype=object)


def without_repeated_lines(
    docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES
) -> DataFrame:
    """Texts without the long lines that newer documents have too: (doc_id, n_lines, n_dropped, kept_text).

    Lines are compared without white space at their ends and with A to Z in lower case.
    One of at least ``min_characters`` that at least ``min_documents`` rows have stays only
    where doc_id is greatest, there each time it stands. Shorter lines always stay.
    ``n_lines`` counts the lines before. A null or empty text is one empty line; a null
    doc_id keeps its lines; repeated rows count as documents of their own.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    lines = stored(
        texts.select("doc_id", "version", "text").where("doc_id is not null").mapInArrow(
            lambda parts: _lines(parts, min_characters), "doc_id long, version long, line binary, places array<int>"
        ),
        "lines",
    )
    found = repeated_lines(lines.select("line", "doc_id"), min_documents, batches)
    dropped = (
        lines.join(found, "line").where("doc_id != keeper").groupBy("doc_id", "version")
        .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("dropped"))
    )
    rows = texts.join(dropped, ["doc_id", "version"], "left")
    cut = _without(F.when(F.col("dropped").isNotNull(), F.col("text")), "dropped")
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    return rows.select(
        "doc_id",
        (breaks + 1).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(cut).alias("kept_text"),
    )


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of all stored documents and a digest of what stays of each."""
    kept = without_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

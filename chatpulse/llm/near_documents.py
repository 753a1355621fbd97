"""Near-duplicate documents by minwise signatures made of darts.

Every word shingle owns a region of weight by time in which darts fall at fixed,
hashed places. A document throws the darts that land inside its shingles'
weights and keeps the earliest one of each coordinate; two documents agree in a
coordinate with a chance equal to their weighted Jaccard similarity. All shingles
weigh the same here, so that is the similarity of the plain sets, by which links
are defined. A long document needs no more darts than a short one. Coordinates are joined into bands,
and documents that meet in a band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.linking import SIMILARITY, similar_classes, stored
from chatpulse.llm.words import lists, mix, shingles, slices, words
from chatpulse.llm.tables import read_table

#: With 24 bands of 5 coordinates a pair of similarity 0.8 is missed once in 14,000 times.
BANDS, ROWS = 24, 5


def distinct_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and where each text's start."""
    found, first = shingles(words(column))
    text = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(first))
    distinct = np.unique((text << np.uint64(48)) | (found >> np.uint64(16)))
    at = np.searchsorted(distinct >> np.uint64(48), np.arange(len(column) + 1, dtype=np.uint64))
    return distinct & np.uint64(2**48 - 1), at


def _uniform(seed: np.ndarray, stream: int) -> np.ndarray:
    """Hashed numbers in (0, 1]."""
    return ((mix(seed + np.uint64(stream * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart's time for each coordinate of each set; infinite for an empty set.

    Darts reach a region of unit weight at rate 1, each with a hashed weight and
    coordinate. A set looks at all darts up to a time at which every coordinate
    has probably been hit, and looks twice as far where one has not.
    """
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    total = np.bincount(owner, weights, n)
    until = size * (np.log(size) + 3) / np.maximum(total, 1e-300)
    best = np.full(n * size, np.inf)
    todo = total > 0
    while todo.any():
        mine = np.flatnonzero(todo[owner])
        cells = np.ceil(weights[mine]).astype(int)
        at = np.repeat(mine, cells)
        level = np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells)
        seed, row = mix(elements[at] ^ mix(level.astype(np.uint64) + np.uint64(1))), owner[at]
        u = _uniform(seed, 0)
        near = np.flatnonzero(u >= np.exp(-until)[row])
        seed, row, at, level, time = seed[near], row[near], at[near], level[near], -np.log(u[near])
        throw = 1
        while len(time):
            inside = level + _uniform(seed, throw) <= weights[at]
            place = (mix(seed + np.uint64(throw + 1)) % np.uint64(size)).astype(int)
            np.minimum.at(best, (row * size + place)[inside], time[inside])
            time = time - np.log(_uniform(seed, throw + 2))
            near = np.flatnonzero(time <= until[row])
            seed, row, at, level, time = seed[near], row[near], at[near], level[near], time[near]
            throw += 3
        todo &= np.isinf(best.reshape(n, size)).any(1)
        until = until * 2
    return best.reshape(n, size)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of a signature matrix."""
    parts = np.ascontiguousarray(signatures).view(np.uint64).reshape(len(signatures), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for j in range(parts.shape[2]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, j])
    return key


def _sign(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        elements, first = distinct_shingles(part.column("text"))
        some = np.diff(first) > 0
        keys = band_keys(dart_signatures(elements, np.ones(len(elements)), first, bands * rows), bands)[some]
        keys = lists(keys.reshape(-1), np.concatenate([[0], np.cumsum(some * bands)]))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("content"), keys], ["doc_id", "content", "keys"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        elements, first = distinct_shingles(part.column("text"))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists(elements, first)], ["id", "elements"])


def near_duplicate_documents(
    docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Class of every document: (doc_id, class_id, kept).

    Documents are linked when their sets of five-word shingles reach the Jaccard
    similarity; ``class_id`` is the smallest doc_id reachable by links and
    ``kept`` marks that document. Equal texts form one item before banding. A
    null text, or one without words, is a class of its own. ``docs`` needs a
    distinct ``doc_id`` and ``text``; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    signed = stored(
        texts.withColumn("content", F.md5("text")).mapInArrow(
            lambda batches: _sign(batches, bands, rows), "doc_id long, content string, keys array<long>"
        ),
        "signatures",
    )
    some = signed.where(F.size("keys") > 0)
    items = some.groupBy("content").agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"))
    classes = similar_classes(
        items.select("id", "keys"),
        lambda met: texts.join(met.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi").mapInArrow(
            _shingle_sets, "id long, elements array<long>"
        ),
        similarity,
    )
    placed = items.select("content", "id").join(classes, "id", "left")
    placed = placed.select("content", F.coalesce("class_id", "id").alias("class_id"))
    # Texts without words have no item, so their content matches nothing and they stand alone.
    return signed.join(placed, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    ).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all stored documents."""
    return near_duplicate_documents(read_table(spark, tables_dir, "documents"))

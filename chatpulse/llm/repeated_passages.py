"""Passages of 20 words and more that repeat across documents.

Paragraphs (lines) are signed with MinHash, banded for high recall and compared
exactly, so slightly edited copies are found. A passage copied into the middle
of other text lies in paragraphs that are not alike; for these, runs of 32 words
are compared too. They are picked by their content, so the same passage gives the same
runs wherever it stands, with or without punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.linking import SIMILARITY, similar_classes, stored
from chatpulse.llm.near_documents import _shingle_sets, band_keys
from chatpulse.llm.tables import read_table
from chatpulse.llm.words import SHINGLE_WORDS, Words, lists, mix, powers_to, slices, words

MIN_WORDS = 20
#: Any 51 words in a row that two texts share contain a run that is picked in both.
RUN_WORDS, WINDOW = 32, 20
RECALL = 0.99
SPANS = "_passages_to_cut"
ROWS = 5


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """The fewest bands of ``rows`` values in which a pair of this similarity meets with this chance."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each value and the ``width - 1`` after it; fewer at the end."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.append(pick(values[:-step], values[step:]), values[len(values) - step :]) if len(values) > step else values
        reach += step
    return values


def _runs(found: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of runs of RUN_WORDS that are picked by content alone.

    Of any WINDOW runs that begin one after another, the one with the least hash is picked.
    So two texts that share RUN_WORDS + WINDOW - 1 words in a row share a picked run,
    and picked runs inside a shared passage overlap.
    """
    n = len(hashes) - RUN_WORDS + 1
    if n <= 0:
        return np.zeros(0, int), np.zeros(0, int)
    up, down = powers_to(len(hashes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)])
    run = mix((total[RUN_WORDS:] - total[:-RUN_WORDS]) * down[:n])
    # Of equal runs those at every WINDOW-th word come first, so that a few words over and over give few picks.
    begin = np.arange(n)
    order = (run & ~np.uint64(31)) | (begin % WINDOW).astype(np.uint64)
    inside = begin + RUN_WORDS <= np.repeat(found.first[1:], found.counts)[:n]
    order[~inside] = np.iinfo(np.uint64).max
    least = _sliding(order, WINDOW, np.minimum)
    picked = np.flatnonzero(inside & (_sliding(least[::-1], WINDOW, np.maximum)[::-1] == order))
    return picked, picked + RUN_WORDS - 1


def _paragraphs(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of each line of enough words."""
    n = len(found.starts)
    if n == 0:
        return np.zeros(0, int), np.zeros(0, int)
    breaks = np.cumsum(found.data == 10)
    line = breaks[found.starts] + np.searchsorted(found.offsets, found.starts, "right")
    # Both counts only grow, so a change of their sum is a new line or text.
    first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
    last = np.append(first[1:], n) - 1
    enough = last - first + 1 >= MIN_WORDS
    return first[enough], last[enough]


def _contents(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the words of each run, in order."""
    length = last - first + 1
    at = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
    place = np.arange(len(at)) - np.repeat(np.cumsum(length) - length, length)
    spread = mix(hashes[at] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return mix(np.add.reduceat(spread, np.cumsum(length) - length)) if len(at) else np.zeros(0, np.uint64)


def _minhash(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """The smallest of ``size`` hash functions over the shingles of each run of words."""
    if not len(first):
        return np.zeros((0, size), np.uint64)
    shingle = np.zeros(len(hashes) - SHINGLE_WORDS + 1, np.uint64)
    for j in range(SHINGLE_WORDS):
        shingle = shingle * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + len(shingle)]
    length = last - first + 2 - SHINGLE_WORDS
    begin = np.cumsum(length) - length
    mine = shingle[np.repeat(first - begin, length) + np.arange(length.sum())]
    return np.stack([np.minimum.reduceat(mix(mine + np.uint64(k * 0x632BE59BD9B4E019 % 2**64)), begin) for k in range(size)], 1)


def _passages(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        found = words(part.column("text"))
        hashes = found.hashes()
        doc_ids = part.column("doc_id").to_numpy(zero_copy_only=False)
        whole, runs = _paragraphs(found), _runs(found, hashes)
        keys = band_keys(_minhash(hashes, *whole, bands * ROWS), bands).reshape(-1)
        first, last = (np.concatenate(x) for x in zip(whole, runs))
        text = np.searchsorted(found.first, first, "right") - 1
        # Paragraphs and runs are told apart, so a run never stands for a whole paragraph.
        content = _contents(hashes, first, last) ^ (np.arange(len(first)) >= len(whole[0])).astype(np.uint64)
        at = np.minimum(np.arange(len(first) + 1), len(whole[0])) * bands
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids[text], pa.int64()),
                pa.array(found.starts[first] - found.offsets[text], pa.int64()),
                pa.array(found.ends[last] - found.offsets[text], pa.int64()),
                pa.array(content.view(np.int64)),
                lists(keys, at),
            ],
            ["doc_id", "start", "stop", "content", "keys"],
        )


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Passages to remove because an earlier document has them: (doc_id, start, stop, kept_doc_id).

    Positions are bytes of the UTF-8 text; rows of a document may overlap. Of
    each cluster the passage in the smallest doc_id stays, with any repeats
    inside that document. Null and short texts have no passages. ``docs`` needs
    ``doc_id`` and ``text``.
    """
    texts = docs.select("doc_id", "text")
    bands = bands_for(similarity, recall, ROWS)
    found = stored(
        texts.mapInArrow(
            lambda batches: _passages(batches, bands),
            "doc_id long, start long, stop long, content long, keys array<long>",
        ),
        "passages",
    )
    paragraphs = found.where(F.size("keys") > 0).groupBy(F.col("content").alias("id"))
    items = paragraphs.agg(F.min(F.struct("doc_id", "start", "stop")).alias("at"), F.first("keys").alias("keys"))

    def elements(met: DataFrame) -> DataFrame:
        places = items.join(met, "id", "left_semi").select("id", "at.*")
        inside = F.decode(F.expr("substring(encode(text, 'UTF-8'), cast(start + 1 as int), cast(stop - start as int))"), "UTF-8")
        return (
            texts.join(places, "doc_id").select(F.col("id").alias("doc_id"), inside.alias("text"))
            .mapInArrow(_shingle_sets, "id long, elements array<long>")
        )

    classes = similar_classes(items.select("id", "keys"), elements, similarity)
    placed = found.drop("keys").join(classes.withColumnRenamed("id", "content"), "content", "left")
    placed = placed.withColumn("cluster", F.coalesce("class_id", "content")).drop("class_id", "content")
    kept = placed.groupBy("cluster").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("_last"))
    # Stored, so that the join sees a plain table: it is broadcast if small, else a common passage is split over tasks.
    kept = stored(kept.where("kept_doc_id < _last").drop("_last"), "kept-passages")
    return placed.join(kept, "cluster").where("doc_id != kept_doc_id").select("doc_id", "start", "stop", "kept_doc_id")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column(SPANS).to_pylist()):
            if spans:
                data, kept, at = text.encode(), [], 0
                for span in sorted(spans, key=lambda s: s["start"]):
                    kept.append(data[at : max(at, span["start"])])
                    at = max(at, span["stop"])
                text = b"".join([*kept, data[at:]]).decode()
            texts.append(text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns([SPANS])


def without_repeats(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents with repeated passages cut out; those left without any word are dropped."""
    spans = repeated_passages(docs, similarity).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias(SPANS))
    cut = docs.join(spans, "doc_id", "left").select(*docs.columns, SPANS).mapInArrow(_without, docs.schema)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("long"))
    return cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all stored documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))

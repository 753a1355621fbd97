"""Text quality by the votes of the nearest labelled documents in a latent semantic space.

Terms are the shapes of three neighbouring characters (letters by case, digits,
each mark) and repeated words, which mark lists, shouting and symbol noise in any
language. A singular value decomposition of labelled documents gives the space;
every document is compared with all of their vectors, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.samples import held_out, sample_per_label
from chatpulse.llm.tables import read_table
from chatpulse.llm.words import mix, slices, words

TERMS = 2048
DIMENSIONS = 48
NEIGHBOURS = 15
#: Labelled documents of each quality that are kept as voters.
VOTERS = 2500
THRESHOLD = 0.3
FOLDS, HELD_OUT = 5, 0
BLOCK = 1024

_SHAPES = np.ones(256, np.uint64)
_SHAPES[33:127] = np.arange(10, 104)
_SHAPES[65:91], _SHAPES[97:123], _SHAPES[48:58] = 2, 1, 3
_SHAPES[32], _SHAPES[:32] = 4, 5


def term_counts(column: pa.Array) -> np.ndarray:
    """How often each text has each hashed term; the last column counts words equal to the one before."""
    found = words(column)
    n, shape = len(column), _SHAPES[found.data]
    out = np.zeros((n, TERMS), np.float32)
    if len(shape) > 2:
        text = np.repeat(np.arange(n), np.diff(found.offsets))
        term = mix(shape[:-2] * np.uint64(16384) + shape[1:-1] * np.uint64(128) + shape[2:]) % np.uint64(TERMS - 1)
        same = text[:-2] == text[2:]
        out[:] = np.bincount((text[:-2] * TERMS + term.astype(int))[same], minlength=n * TERMS).reshape(n, TERMS)
    hashes, text = found.hashes(), found.text_of
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    out[:, -1] = np.bincount(text[1:][again], minlength=n)
    return out


@dataclass
class Voters:
    """Term weights, the projection to the latent space, and the labelled vectors with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def fit(counts: np.ndarray, labels: np.ndarray) -> Voters:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        terms = _unit(np.sqrt(counts) * weights)
        # The leading right singular vectors, by repeated multiplication of a random start.
        axes = np.random.default_rng(0).standard_normal((TERMS, DIMENSIONS + 10)).astype(np.float32)
        for _ in range(8):
            axes, _ = np.linalg.qr(terms.T @ (terms @ axes))
        _, _, turn = np.linalg.svd(terms @ axes, full_matrices=False)
        axes = (axes @ turn.T)[:, :DIMENSIONS]
        return Voters(weights, axes, _unit(terms @ axes), labels.astype(np.float32))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest voters, weighted by cosine similarity."""
        vectors = _unit(_unit(np.sqrt(counts) * self.weights) @ self.axes)
        near = np.full((len(vectors), 0), 0, np.float32)
        label = near
        for at in range(0, len(self.vectors), BLOCK):
            near = np.concatenate([near, vectors @ self.vectors[at : at + BLOCK].T], 1)
            label = np.concatenate([label, np.broadcast_to(self.labels[at : at + BLOCK], (len(vectors), len(self.labels[at : at + BLOCK])))], 1)
            if near.shape[1] > NEIGHBOURS:
                top = np.argpartition(-near, NEIGHBOURS - 1, 1)[:, :NEIGHBOURS]
                near, label = np.take_along_axis(near, top, 1), np.take_along_axis(label, top, 1)
        weight = np.maximum(near, 0).astype(float)
        total = weight.sum(1)
        return np.where(total > 0, (weight * label).sum(1) / np.maximum(total, 1e-12), self.labels.mean())


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _score(batches: Iterator[pa.RecordBatch], voters: Voters) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        score = np.clip(voters.score(term_counts(part.column("text"))), 0, 1)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("held_out"), pa.array(score, pa.float64()), pa.array((score >= THRESHOLD).astype(np.int32))],
            ["doc_id", "held_out", "score", "predicted"],
        )


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The term counts of labelled documents, so that no text goes to the driver."""
    for part in slices(batches):
        counts = pa.array([row.tobytes() for row in term_counts(part.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), counts], ["doc_id", "quality", "counts"])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every whole text: doc_id, held_out, score from 0 to 1 and predicted (1 from 0.3 on).

    ``labels`` has doc_id and quality; a bounded number of labelled documents of
    each quality votes, none that is held out. An empty or null text resembles no
    voter and gets the voters' mean label. Without any labelled document every score is 0.5.
    """
    marked = labels.select("doc_id", "quality").where("quality in (0, 1)").where(~held_out(FOLDS, HELD_OUT))
    chosen = sample_per_label(marked, "quality", VOTERS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text != ''")
    learned = rows.mapInArrow(_learn, "doc_id long, quality int, counts binary").orderBy("doc_id").collect()
    known = docs.select("doc_id", "text", held_out(FOLDS, HELD_OUT).alias("held_out"))
    if not learned:
        return known.select("doc_id", "held_out", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    counts = np.stack([np.frombuffer(row.counts, np.float32) for row in learned])
    fitted = Voters.fit(counts, np.array([row.quality for row in learned]))
    # Plain arrays: executors may lack this package, and so the class.
    voters = docs.sparkSession.sparkContext.broadcast((fitted.weights, fitted.axes, fitted.vectors, fitted.labels))
    return known.mapInArrow(
        lambda batches: _score(batches, Voters(*voters.value)), "doc_id long, held_out boolean, score double, predicted int"
    )


def score_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all stored documents."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))

"""Language identification by prediction by partial matching on bytes.

Each language has a tree of byte contexts up to three long, with counts frozen
after learning. A byte costs -log2 of its probability in the longest context
known; where it is new there, an escape is paid (as often as the context has
distinct successors) and the next shorter context decides. The language that
codes a text in the fewest bits wins. All languages share one tree, so a text is
looked up once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.samples import held_out, sample_per_label
from chatpulse.llm.tables import read_table
from chatpulse.llm.words import slices, utf8

ORDER = 3
#: Whole documents of each language that the model learns from.
LEARNED_DOCUMENTS = 300
UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2


class ByteContexts:
    """Frozen code lengths of every byte string up to ORDER + 1 long that was seen in some language.

    Strings of one length are nodes numbered from 1; node 0 stands for all others.
    """

    def __init__(self, texts: dict[str, list[bytes]]):
        self.languages = sorted(texts)
        joined = [[np.frombuffer(t, np.uint8) for t in texts[x]] for x in self.languages]
        seen = np.unique(np.concatenate([np.unique(t) for ts in joined for t in ts] + [np.zeros(0, np.uint8)]))
        self.codes = np.zeros(256, np.int64)
        self.codes[seen] = np.arange(1, len(seen) + 1)
        self.width = len(seen) + 1
        data = [np.concatenate(ts) if ts else np.zeros(0, np.uint8) for ts in joined]
        edges = [np.concatenate([[0], np.cumsum([len(t) for t in ts])]).astype(int) for ts in joined]
        self.steps: list[np.ndarray] = []
        self.costs: list[np.ndarray] = []
        self.escapes: list[np.ndarray] = []
        n = len(self.languages)
        shorter = np.full((1, n), 8.0)  # a byte never seen at all: one of 256
        for length in range(1, ORDER + 2):
            paths = [self._paths(d, e) for d, e in zip(data, edges)]
            whole = [np.arange(len(d)) >= np.repeat(e[:-1], np.diff(e)) + length - 1 for d, e in zip(data, edges)]
            # p[-1] holds the nodes one shorter; each extends the node that ends a byte earlier.
            keys = []
            for p, d, ok in zip(paths, data, whole):
                context = np.concatenate([[0], p[-1][:-1]]) if length > 1 else np.zeros(len(d), np.int64)
                keys.append((context * self.width + self.codes[d])[ok])
            nodes = np.unique(np.concatenate(keys))
            size = (int(shorter.shape[0]) if length > 1 else 1) * self.width
            step = np.zeros(size, np.int32)
            step[nodes] = np.arange(1, len(nodes) + 1)
            counts = np.stack([np.bincount(step[k], minlength=len(nodes) + 1) for k in keys], 1).astype(float)
            context = np.concatenate([[0], nodes // self.width])
            contexts = int(shorter.shape[0]) if length > 1 else 1
            total, kinds = np.zeros((contexts, n)), np.zeros((contexts, n))
            np.add.at(total, context, counts)
            np.add.at(kinds, context, counts > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
                hit = -np.log2(counts / (total + kinds)[context])
            # The same bytes without the first one: where an escape leads.
            suffix = np.zeros(len(nodes) + 1, np.int64)
            if length > 1:
                for k, p, ok in zip(keys, paths, whole):
                    suffix[step[k]] = p[-1][ok]
            lower = shorter[suffix] if length > 1 else np.repeat(shorter, len(nodes) + 1, 0)
            cost = np.where(counts > 0, hit, escape[context] + lower)
            cost[0] = escape[0] + shorter[0] if length == 1 else 0
            self.steps.append(step)
            self.escapes.append(escape.astype(np.float32))
            self.costs.append(cost.astype(np.float32))
            shorter = cost

    @classmethod
    def of(cls, state: dict) -> ByteContexts:
        """The model whose attributes these are."""
        model = cls.__new__(cls)
        vars(model).update(state)
        return model

    def _paths(self, data: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
        """For each length known so far, the node of the string that ends at each byte of its text."""
        codes, found = self.codes[data], [np.zeros(len(data), np.int64)]
        starts = edges[:-1][edges[:-1] < len(data)]
        for length, step in enumerate(self.steps, 1):
            context = np.zeros(len(data), np.int64)
            context[1:] = found[-1][:-1]
            node = step[context * self.width + codes].astype(np.int64)
            if length > 1:
                node[context == 0] = 0
                node[starts] = 0
            found.append(node)
        return found

    def bits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text in each language."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        if not len(data):
            return total
        found = self._paths(data, offsets)
        first = np.zeros(len(data), bool)
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        cost = self.costs[-1][found[-1]]
        todo = np.flatnonzero(found[-1] == 0)
        for length in range(ORDER, 0, -1):
            # Not coded yet: pay the escape from the longer context, if it is known, and try the shorter one.
            context = np.where(first[todo], 0, found[length][todo - 1])
            known = context > 0
            cost[todo[known]] += self.escapes[length][context[known]]
            cost[todo] += self.costs[length - 1][found[length][todo]]
            todo = todo[found[length][todo] == 0]
        some = np.flatnonzero(np.diff(offsets))
        total[some] = np.add.reduceat(cost, offsets[some], 0, dtype=np.float64)
        return total


def _identify(batches: Iterator[pa.RecordBatch], model: ByteContexts) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    for part in slices(batches):
        bits = model.bits(*utf8(part.column("text")))
        letters = part.column("letters").to_numpy(zero_copy_only=False).astype(bool)
        best = bits.argmin(1)
        behind = np.minimum(bits - bits.min(1, keepdims=True), 1000)
        score = np.where(letters, 1 / np.exp2(-behind).sum(1), 0.0)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("held_out"), pa.array(names[np.where(letters, best, -1)], pa.string()), pa.array(score)],
            ["doc_id", "held_out", "lang_pred", "score"],
        )


def identify_languages(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Language of every whole text: doc_id, held_out, lang_pred and the probability of that language.

    ``learn_from`` has doc_id, text and lang; a bounded number of whole documents
    of each language is learned, none that is held out. A text that is null or
    has no letter is ``und`` with score 0; equal code lengths go to the first language by name.
    Where no language is known, every text is ``und``.
    """
    sample = sample_per_label(learn_from.select("doc_id", "text", "lang").where(~held_out(FOLDS, HELD_OUT)), "lang", LEARNED_DOCUMENTS)
    texts: dict[str, list[bytes]] = {}
    for row in sample.where("text != ''").select("lang", "text").collect():
        texts.setdefault(row.lang, []).append(row.text.encode())
    # Plain arrays: executors may lack this package, and so the class.
    model = docs.sparkSession.sparkContext.broadcast(vars(ByteContexts(texts)) if texts else {})
    rows = docs.select(
        "doc_id", "text", held_out(FOLDS, HELD_OUT).alias("held_out"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"),
    )
    if not texts:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(
        lambda batches: _identify(batches, ByteContexts.of(model.value)), "doc_id long, held_out boolean, lang_pred string, score double"
    )


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_languages(docs, docs)

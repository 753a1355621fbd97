"""Packing tokenized documents into sequences of a fixed length by bin completion.

Pieces of equal length are interchangeable, so the search runs over the counts
of each length, a table no longer than a sequence whatever the corpus holds. The
search takes the largest length left, lists the fillings of the room beside it
that no other filling dominates, and repeats a chosen filling as often as the
counts allow. Branches that cannot beat the best packing so far, which the
best-fit choices give first, are cut by the space they must waste. Spark then
numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from threading import Timer

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.llm.linking import stored
from chatpulse.llm.tables import read_table
from chatpulse.workers import worker_cache

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
#: Words whose ids a worker remembers; others are encoded each time.
REMEMBERED_WORDS = 1_200_000
#: A worker that gets no text for so long forgets them, since it may live on and do other work.
REMEMBERED_SECONDS = 5
MARKS = ".,;:!?"
#: Steps the search may take beyond its first, greedy descent.
SEARCH_STEPS = 1_000
FILLINGS_TRIED = 400
FILLINGS_KEPT = 4
#: Pieces of one length are numbered in groups of about this many.
GROUP_PIECES = 200_000

# White space to Python's split() but not to the tokenizer.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


class WordEncoder(dict):
    """Token ids, as little-endian bytes, of words met before; encodes new ones.

    Meant for tokenizers that drop white space, whose ids for a text are those
    of its words in turn.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Whether letters are split from marks and taken in lower case, so that "Word," needs only "word" and ",".
        self.plain = self._new("Word,") == self._new("word") + self._new(",")
        self.pause = Timer(REMEMBERED_SECONDS, self.clear)

    def begin_pause(self) -> None:
        """Forget all words after a while, unless ``pause`` is cancelled before. The tokenizer stays."""
        self.pause.cancel()
        self.pause = Timer(REMEMBERED_SECONDS, self.clear)
        self.pause.daemon = True
        self.pause.start()

    def _new(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        small = letters.lower() if "Σ" not in letters else letters
        if self.plain and small != word and letters.isalpha() and small.isalpha():
            ids = self[small] + (self[word[len(letters) :]] if letters != word else b"")
        else:
            ids = self._new(word)
        if len(self) < REMEMBERED_WORDS and len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(c in text for c in _SEPARATORS):
            return self[text]
        return b"".join(map(self.__getitem__, text.split()))


def _pieces(batches: Iterator[pa.RecordBatch], path: str, size: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoders = worker_cache("encoders")
    if path not in encoders:
        encoders[path] = WordEncoder(path)
    encoder = encoders[path]
    encoder.pause.cancel()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    try:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<u4").astype(np.int32)) if with_ids else row)
            columns = list(zip(*rows)) or [[]] * (5 + with_ids)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names[: 5 + with_ids])
    finally:
        encoder.begin_pause()


def tokenized_pieces(
    docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Token ids of every whole text, ended by id 0 and cut only where longer than ``size``.

    One row per piece: doc_id, piece, start, length, the CRC-32 of its ids and, if
    asked for, the ids. A null text counts as empty: one piece of length 1.
    """
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _pieces(batches, path, size, with_ids), schema)


def _fillings(lengths: list[int], counts: dict[int, int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated sets of lengths that fit the room, as (waste, lengths), least waste first.

    A set is dominated if a length left over fits beside it, or fits in the place of a shorter one.
    """
    leaves: list[tuple[int, tuple[int, ...]]] = []
    stack: list[tuple[int, int, tuple[int, ...]]] = [(room, bisect_right(lengths, room) - 1, ())]
    for _ in range(FILLINGS_TRIED):
        if not stack:
            break
        space, at, chosen = stack.pop()
        if at >= 0 and chosen and chosen[-1] == lengths[at] and chosen.count(lengths[at]) >= counts[lengths[at]]:
            at -= 1
        if at >= 0 and lengths[at] > space:
            at = bisect_right(lengths, space) - 1
        if at < 0 or not space:
            leaves.append((space, chosen))
            if not space:
                break
            continue
        stack.append((space, at - 1, chosen))
        stack.append((space - lengths[at], at, (*chosen, lengths[at])))
    found = []
    for space, chosen in sorted(leaves, key=lambda leaf: (leaf[0], len(leaf[1]))):
        fits = [(0, space), *((x, x + space) for x in set(chosen))]
        if not space or not any(
            counts[y] > chosen.count(y)
            for low, high in fits
            for y in lengths[bisect_right(lengths, low) : bisect_right(lengths, high)]
        ):
            found.append((space, chosen))
        if len(found) == FILLINGS_KEPT:
            break
    if not found:  # the listing ended early: the plain best fit
        space, best = room, ()
        for item in reversed(lengths):
            n = min(counts[item], space // item)
            space, best = space - n * item, best + (item,) * n
        found.append((space, best))
    return found


def complete_bins(counts: dict[int, int], size: int, steps: int = SEARCH_STEPS) -> list[tuple[tuple[int, ...], int]]:
    """Pack items, given as how many there are of each length, into few bins: (lengths of a bin, number of such bins)."""
    counts = {int(k): int(v) for k, v in counts.items() if v > 0}
    total = sum(k * v for k, v in counts.items())
    bound = -(-total // size)
    best: list[tuple[tuple[int, ...], int]] | None = None
    best_bins = float("inf")
    path: list[tuple[tuple[int, ...], int]] = []
    options: list[list[tuple[int, tuple[int, ...]]]] = []
    order = sorted(counts)
    bins, rest = 0, total
    forward = True
    while True:
        if forward:
            if not rest:
                if bins < best_bins:
                    best, best_bins = list(path), bins
                forward = False
            elif bins + -(-rest // size) >= best_bins:
                forward = False
            else:
                lengths = [k for k in order if counts[k]]
                largest = lengths[-1]
                counts[largest] -= 1
                options.append([(w, (largest, *f)) for w, f in _fillings([k for k in lengths if counts[k]], counts, size - largest)][::-1])
                counts[largest] += 1
        if best_bins == bound or (best is not None and steps <= 0):
            return best or []
        if not forward:
            # Step back to the last bin that has another filling.
            if not path:
                return best or []
            items, times = path.pop()
            for item in items:
                counts[item] += times
            bins, rest = bins - times, rest + times * sum(items)
            if not options[-1]:
                options.pop()
                continue
            steps -= 1
        items = options[-1].pop()[1]
        times = min(counts[item] // items.count(item) for item in set(items))
        for item in items:
            counts[item] -= times
        path.append((items, times))
        bins, rest = bins + times, rest - times * sum(items)
        forward = True


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first number, copies in a bin, first bin, offset in the bin), by first number."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    first_bin = 0
    for items, times in plan:
        offset = 0
        for item in sorted(set(items), reverse=True):
            copies = items.count(item)
            places.setdefault(item, []).append((used.get(item, 0), copies, first_bin, offset))
            used[item] = used.get(item, 0) + copies * times
            offset += copies * item
        first_bin += times
    return {k: np.array(v, np.int64) for k, v in places.items()}


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``size`` that have ``doc_id`` and ``piece``.

    Sequences are filled without gaps from offset 0. Pass stored rows: they are read twice.
    """
    by_length = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(complete_bins(by_length, size))
    # Lengths that fill many pieces are numbered in groups, each starting where the one before ends.
    groups = max(1, -(-sum(by_length.values()) // GROUP_PIECES))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = grouped.withColumn("_number", F.row_number().over(within) - 1).join(starts, ["length", "_group"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.empty((2, len(length)), np.int64)
        lengths, numbers = length.to_numpy(), number.to_numpy()
        for item in np.unique(lengths):
            mine = lengths == item
            table = places[int(item)]
            first, copies, first_bin, offset = table[np.searchsorted(table[:, 0], numbers[mine], "right") - 1].T
            turn, slot = np.divmod(numbers[mine] - first, copies)
            out[0, mine], out[1, mine] = first_bin + turn, offset + slot * item
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    placed = numbered.withColumn("_place", place("length", F.col("_number") + F.col("_start")))
    return placed.select(*(F.col(c) for c in pieces.columns), "_place.sequence_id", "_place.offset")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, joined in order (sequence_id, ids), from placed pieces with ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole documents and pack them: one row per piece with its sequence and offset.

    ``docs`` needs ``doc_id`` and ``text``; repeated ids are packed once per row.
    The tokenizer's folder defaults to the environment's TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_pieces(stored(tokenized_pieces(docs, folder, size), "pieces"), size)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))

"""Phrases whose words occur together far more often than apart, by language.

Counts are kept as sorted streams of phrases, as an external-memory estimator of
n-gram models keeps them: a phrase's left part is looked up in prefix order and its
right part in suffix order, by merge joins that walk two sorted streams in step.

A phrase can only be frequent if its words, pairs and triples are. So words are counted
first, then pairs of frequent words, then triples of frequent pairs. Pairs and triples
are only counted by their hashed place, and what is frequent is passed on as a bitmap of
fixed size. That may let a rare phrase through but never hides a frequent one; the
phrases that are left are counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.llm.linking import stored
from chatpulse.llm.tables import read_table
from chatpulse.llm.words import Words, mix, slices, utf8, words

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN = "und"
#: Places in the bitmap of frequent words, pairs or triples: 8 MB each.
PLACES = 2**26
#: Texts are looked at in slices of this size: all phrases of a slice are in memory at once, many times longer than its text.
SLICE_BYTES = 500_000
#: A language's phrases are first ranked in so many groups, so that no task sorts them all.
RANKING_GROUPS = 64

# Letters in lower case; marks that end a piece of text become line breaks.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?")] = 10


def _split(column: pa.Array) -> tuple[Words, np.ndarray]:
    """The lower-case words of each text, and the number of the piece of text that holds each word."""
    data, offsets = utf8(column)
    data = _PLAIN[data]
    plain = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    found = words(plain)
    breaks = np.concatenate([[0], np.cumsum((data >= 10) & (data <= 13))])
    return found, breaks[found.starts] + found.text_of


def _phrases(found: Words, first: np.ndarray, length: np.ndarray) -> pa.Array:
    """Runs of ``length`` words from each ``first`` word on, joined by single spaces."""
    word = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
    size = (found.ends - found.starts)[word] + 1
    begin = np.cumsum(size) - size
    data = np.append(found.data, np.uint8(32))[
        np.minimum(np.repeat(found.starts[word] - begin, size) + np.arange(size.sum()), len(found.data))
    ]
    data[begin + size - 1] = 32
    # The space after a phrase's last word is left out.
    last = np.cumsum(length) - 1
    keep = np.ones(len(data), bool)
    keep[(begin + size - 1)[last]] = False
    ends = (begin + size)[last] - np.arange(1, len(last) + 1)
    return pa.LargeStringArray.from_buffers(
        len(first), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(data[keep])
    )


@dataclass
class Part:
    """Some texts cut into words, with a hash of the run of 1, 2 and 3 words that begins at each word."""

    found: Words
    languages: list[str]
    spoken: np.ndarray
    hashes: list[np.ndarray]
    possible: list[np.ndarray]

    def places(self, size: int) -> np.ndarray:
        return (self.hashes[size - 1] % np.uint64(PLACES)).astype(np.int64)


def _parts(batches: Iterator[pa.RecordBatch], frequent: list[np.ndarray]) -> Iterator[Part]:
    """Cut texts into words; ``possible[k]`` tells where a run of k + 1 words begins whose shorter runs are all frequent."""
    for batch in slices(batches, size_bytes=SLICE_BYTES):
        found, piece = _split(batch.column("text"))
        if not len(piece):
            continue
        langs = batch.column("lang").dictionary_encode()
        names = langs.dictionary.to_pylist()
        spoken = langs.indices.to_numpy()[found.text_of]
        hashes = [mix(found.hashes() ^ np.array([_number(name) for name in names], np.uint64)[spoken])]
        for size in (1, 2):
            hashes.append(mix(hashes[-1] * np.uint64(3) + np.roll(hashes[0], -size)))
        part = Part(found, names, spoken, hashes, [np.ones(len(piece), bool)])
        joined = np.append(piece[1:] == piece[:-1], False)
        for size, bits in enumerate(frequent, 1):
            at = part.places(size)
            part.possible[-1] &= (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            part.possible.append(part.possible[-1] & joined & np.roll(part.possible[-1], -1))
        yield part


def _number(name: str) -> int:
    """A 64-bit number for a language's name, the same in every process."""
    return int.from_bytes(name.encode(), "little") * 0x9E3779B97F4A7C15 % 2**64


def _count_places(batches: Iterator[pa.RecordBatch], frequent: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How many possible runs of one word more than is known fall on each place."""
    for part in _parts(batches, frequent):
        size = len(frequent) + 1
        place, n = np.unique(part.places(size)[part.possible[-1]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n)], ["place", "n"])


def _count_phrases(batches: Iterator[pa.RecordBatch], frequent: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count the longest possible run of up to 5 words that begins at each word, or the words themselves while nothing is known."""
    for part in _parts(batches, frequent):
        length, reach = np.ones(len(part.spoken), np.int64), part.possible[1:]
        while frequent and len(reach) < MAX_WORDS - 1:
            reach.append(reach[-1] & np.append(reach[-1][1:], False))
        for more in reach:
            length += more
        first = np.flatnonzero(length > 1) if frequent else np.arange(len(length))
        if not len(first):
            continue
        runs, n = _phrases(part.found, first, length[first]).dictionary_encode(), len(part.languages)
        kind, where, counts = np.unique(
            runs.indices.to_numpy().astype(np.int64) * n + part.spoken[first], return_index=True, return_counts=True
        )
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(part.languages, pa.string()).take(pa.array(kind % n)),
                runs.dictionary.take(pa.array(kind // n)).cast(pa.string()),
                pa.array(counts, pa.int64()),
                pa.array(part.places(1)[first[where]]),
            ],
            ["lang", "phrase", "n", "place"],
        )


def _bitmap(places: DataFrame) -> np.ndarray:
    """Places as one bitmap, put together from at most PLACES / 32768 parts."""
    part = F.bitmap_bucket_number(F.col("place") + 1).alias("part")
    parts = places.groupBy(part).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("place") + 1)).alias("bits"))
    out = np.zeros((PLACES // 32768, 4096), np.uint8)
    for row in parts.collect():
        out[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def _size(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def _part(phrase: str, size: Column) -> Column:
    """The first words of a phrase, or its last ones if ``size`` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), size)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 5 words that occur at least ``min_count`` times (lang, phrase, n), and all words of each language (lang, total)."""
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")).where("text != ''")
    often = F.col("n") >= min_count
    frequent: list[Broadcast] = []

    def counted(count: Callable, schema: str) -> DataFrame:
        known = list(frequent)
        return texts.mapInArrow(lambda batches: count(batches, [bits.value for bits in known]), schema)

    phrases = "lang string, phrase string, n long, place long"
    single = counted(_count_phrases, phrases).groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.first("place").alias("place"))
    single = stored(single, "words")
    frequent.append(docs.sparkSession.sparkContext.broadcast(_bitmap(single.where(often))))
    for _ in ("pairs", "triples"):
        places = counted(_count_places, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).where(often)
        frequent.append(docs.sparkSession.sparkContext.broadcast(_bitmap(places)))
    runs = counted(_count_phrases, phrases).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    # Every phrase of two words and more begins some run.
    begins = F.transform(F.sequence(F.lit(2), _size("phrase")), lambda k: _part("phrase", k))
    longer = runs.select("lang", F.explode(begins).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counts = single.drop("place").union(longer).where(often)
    return stored(counts, "phrases"), single.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language, those first whose parts are least expected together.

    ``score`` is 1000 times the phrase's count ``a`` over the count its two parts
    ``l`` and ``r`` would have together by chance, at the cut where that is least, the
    earliest of equal ones; ``n`` counts the language's words. A phrase that occurs only
    inside one longer phrase is left out. Letters A to Z count in lower case, and no phrase
    spans a mark or a line break. ``docs`` needs ``text`` and ``lang``; a null
    language is ``und``, a null or empty text has no words, and repeated rows count again.
    """
    counts, totals = phrase_counts(docs, min_count)
    candidates = counts.where(F.instr("phrase", " ") > 0)
    size = _size("phrase")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), size.alias("size"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("first", _part("phrase", F.col("k"))).withColumn("rest", _part("phrase", F.col("k") - F.col("size")))
    in_prefix_order = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    in_suffix_order = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    # Decimals: the products may need more than 64 bits.
    exact = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r", "total")}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["total"], exact["l"] * exact["r"])
    scored = (
        cuts.join(in_prefix_order, ["lang", "first"]).join(in_suffix_order, ["lang", "rest"])
        .join(F.broadcast(totals), "lang")  # a row per language
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.first("a").alias("a"), F.first("total").alias("n"))
    )
    inside = F.inline(F.array(
        F.struct(F.when(F.col("k") == F.col("size") - 1, F.col("first")).alias("phrase"), F.col("a").alias("longer")),
        F.struct(F.when(F.col("k") == 1, F.col("rest")).alias("phrase"), F.col("a").alias("longer")),
    ))
    extended = cuts.where("size > 2 and (k = 1 or k = size - 1)").select("lang", inside).where("phrase is not null")
    extended = extended.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(extended.hint("merge"), ["lang", "phrase"], "left").where("longer is null or longer < a")
    free = free.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_GROUPS)).alias("group"))
    best = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    for keys in (["lang", "group"], ["lang"]):
        free = free.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= top)
    return free.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of all stored documents."""
    return collocations(read_table(spark, tables_dir, "documents"))

"""Near-duplicate embeddings by spherical-cap filters from a product code.

A filter is a direction; a vector belongs to every filter whose direction it
points towards by more than a threshold. Directions are all pairs of two small
codebooks, one per half of the coordinates, so a vector's filters are listed from
two short tables of products. A vector far from all codewords of one code passes
none of its filters, so several independent codes are used. Vectors of cosine 0.98
pass mostly the same filters and meet there; all who meet are compared exactly. The code grows with the number
of vectors, so a filter holds about as many at any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.linking import components, stored
from chatpulse.llm.tables import read_table

COSINE = 0.98
CODES = 20
#: Filters that an average vector passes over all codes. A pair at the least cosine shares about two thirds of them.
FILTERS_PASSED = 40
#: A fuller filter is compared in blocks of about this many vectors, each pair of blocks on its own.
BLOCK = 1024
SEED = 11


def passed_filters(vectors: np.ndarray, codewords: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number of every filter that each unit vector passes, by row, then filter."""
    dims = vectors.shape[1]
    half = (dims + 1) // 2
    least = -NormalDist().inv_cdf(min(0.5, FILTERS_PASSED / CODES / codewords**2))
    rows, filters = [], []
    for code in range(CODES):
        rng = np.random.default_rng([SEED, dims, codewords, code])
        # A rotation spreads each vector evenly over both halves.
        turned = vectors @ np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        books = [rng.standard_normal((codewords, width)) for width in (half, dims - half)]
        left = turned[:, :half] @ books[0].T
        right = turned[:, half:] @ books[1].T if dims > half else np.zeros((len(turned), codewords))
        row, first = np.nonzero(left >= least - right.max(1, keepdims=True))
        hit, second = np.nonzero(left[row, first][:, None] + right[row] >= least)
        rows.append(row[hit])
        filters.append((code * codewords + first[hit]) * codewords + second)
    row, passed = np.concatenate(rows), np.concatenate(filters)
    order = np.argsort(row, kind="stable")
    return row[order], passed[order]


def _filters(batches: Iterator[pa.RecordBatch], codewords: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            rows = [np.array(v) for v in part.column("unit").to_pylist()]
            sizes = np.array([len(v) for v in rows])
            filters: list[list[int]] = [[] for _ in rows]
            for size in np.unique(sizes):
                mine = np.flatnonzero(sizes == size)
                row, passed = passed_filters(np.stack([rows[i] for i in mine]), codewords)
                for i, own in zip(mine, np.split(passed, np.searchsorted(row, np.arange(1, len(mine))))):
                    filters[i] = own.tolist()
            yield part.append_column("filters", pa.array(filters, pa.list_(pa.int64())))


def _compare(vectors, ids, copies, filters, number, side, other, least) -> list[tuple[int, int, int]]:
    """Links among the vectors of one filter: (id, vectors linked and first met here, smallest id joined)."""
    close = vectors @ vectors.T >= least
    np.fill_diagonal(close, False)
    if side != other:  # two blocks of a fuller filter: pairs inside a block are compared elsewhere
        close &= filters["block"][:, None] != filters["block"][None, :]
    if not close.any():
        return []
    mine = np.flatnonzero(close.any(1))
    close, ids, copies = close[np.ix_(mine, mine)], ids[mine], copies[mine]
    lowest = ids
    while True:
        lower = np.minimum(lowest, np.where(close, lowest[None, :], np.iinfo(np.int64).max).min(1))
        if (lower == lowest).all():
            break
        lowest = lower
    # A pair counts only in the first filter that both pass.
    earlier = [np.array(filters["lists"][i]) for i in mine]
    earlier = [x[x < number] for x in earlier]
    names, place = np.unique(np.concatenate(earlier), return_inverse=True)
    has = np.zeros((len(mine), max(1, len(names))), np.float32)
    has[np.repeat(np.arange(len(mine)), [len(x) for x in earlier]), place] = 1
    count = ((close & (has @ has.T == 0)) * copies[None, :]).sum(1)
    return list(zip(ids.tolist(), count.tolist(), lowest.tolist()))


def _links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each filter; rows come sorted by filter, and one may go over several batches."""
    key = ["label", "size", "filter", "side", "other"]
    held: list[pa.RecordBatch] = []

    def done(rows: pa.Table) -> list[tuple[int, int, int]]:
        parts = [rows.column(k).combine_chunks().to_numpy() for k in key]
        edges = np.flatnonzero(np.any([p[1:] != p[:-1] for p in parts], 0)) + 1
        ids, copies, block = (rows.column(k).combine_chunks().to_numpy() for k in ("id", "copies", "block"))
        units, lists = rows.column("unit").combine_chunks(), rows.column("filters").combine_chunks()
        values, offsets = units.values.to_numpy(), units.offsets.to_numpy()
        out = []
        for a, b in zip([0, *edges], [*edges, len(ids)]):
            if b - a > 1:
                vectors = values[offsets[a] : offsets[b]].reshape(b - a, -1)
                if (vectors @ vectors.T >= least).sum() > b - a:
                    own = {"block": block[a:b], "lists": lists.slice(a, b - a).to_pylist()}
                    out += _compare(vectors, ids[a:b], copies[a:b], own, parts[2][a], parts[3][a], parts[4][a], least)
        return out

    def batch_of(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "n", "lowest"])

    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[-1].as_py() for k in key]
        same = np.all([batch.column(k).to_numpy() == v for k, v in zip(key, last)], 0)
        begin = int(np.argmax(same))
        if held and (begin > 0 or [held[-1].column(k)[-1].as_py() for k in key] != last):
            yield batch_of(done(pa.Table.from_batches([*held, batch.slice(0, begin)])))
            held = []
        elif begin > 0:
            yield batch_of(done(pa.Table.from_batches([batch.slice(0, begin)])))
        held.append(batch.slice(begin))
    if held:
        yield batch_of(done(pa.Table.from_batches(held)))


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and class of every vector: (vec_id, n_links, component_id, kept).

    Vectors are linked when their labels are equal and their cosine, in double
    precision, reaches the threshold. Null, empty or zero vectors, those with null
    or non-finite components, and those without a label link with nothing.
    ``vectors`` needs a distinct ``vec_id``, ``embedding`` and ``label``.
    """
    wide = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(wide, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), wide.alias("wide"), norm.alias("norm"))
    finite = F.col("norm").isNotNull() & ~F.isnan("norm") & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    usable = rows.where(finite & F.col("label").isNotNull())
    # Equal vectors are compared once.
    classes = stored(
        usable.groupBy("label", "wide").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("norm").alias("norm")
        ).select("id", "label", "copies", "wide", F.transform("wide", lambda x: x / F.col("norm")).alias("unit")),
        "vectors",
    )
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    codewords = int(np.ceil(np.sqrt(max(4096, 16 * most))))
    schema = "id long, label long, copies long, unit array<double>, filters array<long>"
    listed = stored(
        classes.drop("wide").mapInArrow(lambda batches: _filters(batches, codewords), schema), "filters"
    )
    met = listed.withColumn("size", F.size("unit")).withColumn("filter", F.explode("filters"))
    full = met.groupBy("label", "size", "filter").agg(F.count("*").alias("n")).where("n > 1")
    met = met.join(full, ["label", "size", "filter"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    met = met.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    met = met.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select(
        "label", "size", "filter", F.least("block", "with").alias("side"), F.greatest("block", "with").alias("other"),
        "block", "id", "copies", "unit", "filters",
    )
    key = ["label", "size", "filter", "side", "other"]
    found = stored(
        met.repartition(*key).sortWithinPartitions(*key).mapInArrow(
            lambda batches: _links(batches, cosine), "id long, n long, lowest long"
        ),
        "vector-links",
    )
    joined = components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    result = classes.join(counts, "id", "left").join(joined, "id", "left").select(
        "label", "wide", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("class_id", "id").alias("component_id"),
    )
    return rows.drop("norm").join(result, ["label", "wide"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and classes of all stored embeddings."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))

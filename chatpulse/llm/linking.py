"""From banded signatures to exact links and classes, without listing all pairs of a group.

Items that share a band key are candidates. Each is compared with the first and
the last item of its bucket, which settles buckets of up to three items and
joins the members of a dense group. Items of buckets that still hold several
classes are dealt anew by their rarest elements: two sets can only be similar if
they share one of these, while a passage that thousands of unlike items have in
common is not among them. In those buckets every pair of two classes is looked
at, in blocks, through short outlines of the sets. An outline never hides a
similar pair, and the few pairs it lets through are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.words import mix
from chatpulse.session import work_dir

SIMILARITY = 0.8
#: A fuller bucket is looked at in blocks of about this many items, each pair of blocks on its own.
BLOCK = 1024


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared work folder and read them back, which cuts their lineage."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _rows(*pairs: tuple[str, str]) -> Column:
    """Several rows (u, v) from one, each given by two expressions."""
    return F.inline(F.array(*(F.struct(F.expr(u).alias("u"), F.expr(v).alias("v")) for u, v in pairs)))


def _is_settled(edges: DataFrame) -> bool:
    """Whether each larger end (u) has one smaller end (v) that is nobody's larger end, so v is the class."""
    places = edges.select(_rows(("u", "1"), ("v", "0")))
    above = places.groupBy("u").agg(F.sum("v").alias("above"), F.min("v").alias("least"))
    return above.where("above > 1 or above = 1 and least = 0").agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each linked id with the smallest id it reaches (id, class_id).

    Large-star and small-star steps in turn: neighbours are only ever reduced to
    their minimum, so an id with very many links is aggregated before the shuffle.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "edges"
    )
    while not _is_settled(edges):
        both = edges.select(_rows(("u", "v"), ("v", "u")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("v"), F.least("u", "m").alias("m"))
        large = edges.join(least, "v").select("u", F.col("m").alias("v"))
        small = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u").select(_rows(("u", "m"), ("v", "m")))
        edges = stored(small.where("u != v").distinct(), "edges")
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("class_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("class_id")).union(roots)


def exact_links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Keep the pairs (a, b) whose element sets (id, elements) reach an exact Jaccard similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("elements").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("elements").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a").join(right, "b")
        # Sets whose sizes differ too much cannot be similar enough.
        .where(F.least(F.size("x"), F.size("y")) >= similarity * F.greatest(F.size("x"), F.size("y")))
        .withColumn("common", common)
        .where(F.col("common") >= similarity * (F.size("x") + F.size("y") - F.col("common")))
        .select("a", "b")
    )


def _pairs(members: DataFrame) -> DataFrame:
    """Each bucket member with the bucket's two ends, smaller id first."""
    ends = members.select("id", F.explode(F.array("lo", "hi")).alias("other")).where("id != other")
    return ends.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _rare_buckets(sets: DataFrame, similarity: float) -> DataFrame:
    """Each set (id, elements) under its rarest elements (key, id, near), so many that similar sets share one.

    Sets of Jaccard similarity s have s * size elements in common, so they cannot
    differ in all of the first (1 - s) * size + 1 by any fixed order. The smaller
    of the two has 2s / (1 + s) of its elements in common, so it finds a shared one
    sooner. ``near`` marks those places; a pair needs to be compared only where at
    least one of the two is near.
    """
    each = sets.select("id", F.explode("elements").alias("key"))
    known = each.groupBy("key").agg(F.count("*").alias("sets"))
    ordered = each.join(known, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("sets", "key"))).alias("all"))

    def reach(share: float) -> Column:
        return F.size("all") - F.ceil(F.size("all") * share - 1e-9).cast("int") + 1

    rare = ordered.select(
        "id", reach(2 * similarity / (1 + similarity)).alias("soon"), F.posexplode(F.slice("all", 1, reach(similarity))).alias("at", "rare")
    )
    rare = rare.where("rare.sets > 1").select("rare.key", "id", F.expr("at < soon").alias("near"))
    return rare.join(rare.groupBy("key").agg(F.count("*").alias("n"), F.max("near").alias("any")).where("n > 1 and any").select("key"), "key")


def _mixed(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the buckets that hold several classes, with their class_id and the bucket's size n."""
    placed = members.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    buckets = placed.groupBy("key").agg(F.min("class_id").alias("p"), F.max("class_id").alias("q"), F.count("*").alias("n"))
    return placed.join(buckets.where("p < q").drop("p", "q"), "key")


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each set (id, elements) its size and outline: a bit per hashed place, set where an odd number of elements fall.

    Two outlines differ in at most as many bits as the sets differ in elements.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            first = part.column("elements").offsets.to_numpy()
            values = part.column("elements").values.to_numpy()[first[0] : first[-1]].view(np.uint64)
            size = np.diff(first).astype(np.int64)
            width = 2 ** np.ceil(np.log2(np.maximum(64, 2 * size))).astype(np.int64)
            end = np.cumsum(width)
            inside = mix(values) & np.repeat(width - 1, size).astype(np.uint64)
            odd = np.bincount(np.repeat(end - width, size) + inside.astype(np.int64), minlength=end[-1]) & 1
            offsets = np.concatenate([[0], end // 8]).astype(np.int32)
            bits = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(odd))])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(size), bits], ["id", "size", "bits"])


def _differing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many bits each left row differs from each right row; only a piece of the rows is unpacked at a time."""
    agreed = np.zeros((len(left), len(right)))
    for at in range(0, right.shape[1], 512):
        x, y = (1 - 2 * np.unpackbits(rows[:, at : at + 512], axis=1).astype(np.float32) for rows in (left, right))
        agreed += x @ y.T
    return (8 * right.shape[1] - agreed) / 2


def _possible(items: dict[str, np.ndarray], bits: list[bytes], similarity: float, nearest: bool) -> Iterator[np.ndarray]:
    """Pairs of places in one bucket whose classes differ and whose outlines allow the similarity."""
    classes, sizes, own = items["class_id"], items["size"], items["own"]
    widths = np.array([8 * len(b) for b in bits])
    names, counts = np.unique(classes, return_counts=True)
    apart = classes != names[counts.argmax()]
    for width in np.unique(widths):
        # Similar sets have outlines of equal width or one twice as wide, which is folded.
        mine = np.flatnonzero((widths == width) | (widths == 2 * width))
        folded = np.zeros((len(mine), width // 8), np.uint8)
        for row, i in enumerate(mine):
            folded[row] = np.bitwise_xor.reduce(np.frombuffer(bits[i], np.uint8).reshape(-1, width // 8))
        rest = np.flatnonzero(apart[mine])
        for at in range(0, len(rest), 512):
            left = rest[at : at + 512]
            i, j = mine[left][:, None], mine[None, :]
            differ = _differing(folded[left], folded)
            allowed = (classes[i] != classes[j]) & ((widths[i] == width) | (widths[j] == width))
            allowed &= differ <= (1 - similarity) / (1 + similarity) * (sizes[i] + sizes[j]) + 1e-3
            allowed &= np.minimum(sizes[i], sizes[j]) >= similarity * np.maximum(sizes[i], sizes[j]) - 1e-6
            if not own.all():  # two blocks of a fuller bucket: pairs inside a block are looked at elsewhere
                allowed &= own[i] != own[j]
            if nearest:
                best = np.where(allowed, differ, np.inf).argmin(1)
                some = np.flatnonzero(allowed[np.arange(len(left)), best])
                yield np.stack([mine[left[some]], mine[best[some]]])
            else:
                x, y = np.nonzero(allowed)
                yield np.stack([mine[left[x]], mine[y]])


def _look(batches: Iterator[pa.RecordBatch], similarity: float, nearest: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("items")
        edges, fields = column.offsets.to_numpy(), column.values
        numbers = {k: fields.field(k).to_numpy(zero_copy_only=False) for k in ("id", "class_id", "size", "own")}
        for a, b in zip(edges[:-1], edges[1:]):
            items = {k: v[a:b] for k, v in numbers.items()}
            for x, y in _possible(items, fields.field("bits").slice(a, b - a).to_pylist(), similarity, nearest):
                if len(x):
                    ids = items["id"][x], items["id"][y]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ids)), pa.array(np.maximum(*ids))], ["a", "b"])


def _possible_pairs(mixed: DataFrame, outlines: DataFrame, similarity: float, nearest: bool) -> DataFrame:
    """Pairs (a, b) of different classes in one bucket that may be similar: all, or only each item's nearest."""
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = mixed.join(outlines, "id").withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    side, other = F.least("block", "with").alias("side"), F.greatest("block", "with").alias("other")
    item = F.struct("id", "class_id", "size", "bits", (F.col("block") == F.least("block", "with")).alias("own"))
    buckets = placed.groupBy("key", side, other).agg(F.collect_list(item).alias("items"), F.min("class_id").alias("p"), F.max("class_id").alias("q"))
    return buckets.where("p < q").select("items").mapInArrow(
        lambda batches: _look(batches, similarity, nearest), "a long, b long"
    ).distinct()


def similar_classes(
    keys: DataFrame,
    elements_of: Callable[[DataFrame], DataFrame],
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Classes of items joined by exact similarity links (id, class_id); items without a link are left out.

    ``keys`` has a distinct long ``id`` and its band keys (array of long).
    ``elements_of`` gets the ids that met in some bucket and returns their
    element sets (id, elements), so only those are ever built.
    """
    spread = keys.select("id", F.explode("keys").alias("key"))
    ends = spread.groupBy("key").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    members = stored(spread.join(ends, "key"), "buckets")
    pairs = _pairs(members)
    met = members.select("id").distinct()
    sets = stored(elements_of(met), "elements")
    links = stored(exact_links(pairs, sets, similarity), "links")
    classes = components(links)
    mixed = _mixed(members, classes).select("id").distinct()
    members = stored(_rare_buckets(sets.join(mixed, "id", "left_semi"), similarity), "buckets")
    outlines = stored(sets.join(mixed, "id", "left_semi").mapInArrow(_outlines, "id long, size long, bits binary"), "outlines")
    # Each item's nearest of another class joins most of what belongs together, so few pairs are left for the full look.
    for nearest in (True, False):
        fresh = stored(_possible_pairs(_mixed(members, classes), outlines, similarity, nearest), "pairs")
        more = stored(exact_links(fresh, sets, similarity), "links")
        if not more.isEmpty():
            classes = components(classes.toDF("a", "b").union(more))
    return classes

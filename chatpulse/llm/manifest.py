"""A manifest of a dataset as a tree of SHA-256 digests, by which any document can be verified alone.

Documents are leaves. Each source has its own tree, and the sources' roots make the
last one. A parent's digest covers up to 16 children. It keeps a copy of the hash
state before each child, so replacing a child resumes the matching state and hashes
only the replacement and what stands right of it. Tasks work on subtrees of 256
leaves; the parents above a subtree reach it as one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.llm.linking import stored
from chatpulse.operators.ordering import number_rows

CHILDREN = 16
#: Leaves of a subtree that one task handles at once: two levels of the tree.
SUBTREE = CHILDREN**2
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<slot: int, children: array<string>>>"
PLACED = f"tree string, subtree long, subroot string, path {PATH}"


def leaf_digest(**fields: Column) -> Column:
    """SHA-256 of a document's fields in their fixed order, each as its length in bytes and its value; a null as a dash."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(written(fields.get(name, F.col(name))) for name in FIELDS)), 256)


class Parent:
    """A node over some children, with the hash state before each of them."""

    def __init__(self, children: list[str]):
        self.children, self.before, state = children, [], sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def replaced(self, slot: int, child: str) -> str:
        """The digest with another child in a slot."""
        state = self.before[slot].copy()
        state.update("".join([child, *self.children[slot + 1 :]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.children[:slot] + self.children[slot + 1 :])


def _levels(digests: list[str], nodes: int) -> list[list[Parent]]:
    """The parents over a subtree's nodes, level by level; none where the whole tree is a single node."""
    levels: list[list[Parent]] = []
    while nodes > 1 and len(levels) < 2:
        levels.append([Parent(digests[i : i + CHILDREN]) for i in range(0, len(digests), CHILDREN)])
        digests, nodes = [p.digest for p in levels[-1]], -(-nodes // CHILDREN)
    return levels


def _above(levels: list[list[Parent]], place: int) -> list[tuple[Parent, int]]:
    """The parents over one node of a subtree, each with the slot it is reached from."""
    steps = []
    for level in levels:
        place, slot = divmod(place, CHILDREN)
        steps.append((level[place], slot))
    return steps


def _top(digests: pd.Series, nodes: pd.Series) -> pd.Series:
    tops = []
    for subtree, n in zip(digests, nodes):
        levels = _levels(list(subtree), n)
        tops.append(levels[-1][0].digest if levels else subtree[0])
    return pd.Series(tops)


def _subtrees(nodes: DataFrame) -> list[DataFrame]:
    """The subtrees of all trees from the leaves up, the last holding the roots: (tree, subtree, items, nodes, top).

    ``nodes`` has tree, place (from 0), digest and whatever else describes a leaf.
    """
    layers = []
    while True:
        sizes = nodes.groupBy("tree").agg(F.count("*").alias("nodes"))
        item = F.struct("place", *(c for c in nodes.columns if c not in ("tree", "place")))
        groups = nodes.groupBy("tree", F.expr(f"place div {SUBTREE}").alias("subtree")).agg(F.array_sort(F.collect_list(item)).alias("items"))
        top = F.pandas_udf(_top, "string")("items.digest", "nodes")
        layers.append(stored(groups.join(sizes, "tree").withColumn("top", top), "subtrees"))
        if layers[-1].where(F.col("nodes") > SUBTREE).isEmpty():
            return layers
        nodes = layers[-1].select("tree", F.col("subtree").alias("place"), F.col("top").alias("digest"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All parents above each node of subtrees whose own parents are known."""
    for batch in batches:
        rows = []
        for group in batch.to_pylist():
            levels = _levels([x["digest"] for x in group["items"]], group["nodes"])
            for i, item in enumerate(group["items"]):
                own = [{"slot": slot, "children": parent.children} for parent, slot in _above(levels, i)]
                rows.append({"tree": group["tree"], "subtree": item["place"], "subroot": group["subroot"], "path": own + group["path"]})
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("children", pa.list_(pa.string()))]))
        schema = pa.schema([("tree", pa.string()), ("subtree", pa.int64()), ("subroot", pa.string()), ("path", kind)])
        yield from pa.Table.from_pylist(rows, schema).to_batches()


def _with_paths(layers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest subtrees with the parents above each; ``roots`` (tree, subtree 0, subroot, path) has those above each tree."""
    above = roots
    for layer in layers[:0:-1]:
        above = layer.join(above, ["tree", "subtree"]).mapInArrow(_paths, PLACED)
    return layers[0].join(above, ["tree", "subtree"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root")
    for batch in batches:
        for group in batch.to_pylist():
            levels = _levels([x["digest"] for x in group["items"]], group["nodes"])
            upper = [(Parent(step["children"]), step["slot"]) for step in group["path"]]
            siblings = "".join(parent.siblings(slot) for parent, slot in upper).encode()
            root = upper[-1][0].digest if upper else group["top"]
            folded: dict[str, str] = {}
            rows = []
            for i, item in enumerate(group["items"]):
                own, proof, digest = _above(levels, i), sha256(), item["received"]
                for parent, slot in own:
                    proof.update(parent.siblings(slot).encode())
                    digest = parent.replaced(slot, digest)
                proof.update(siblings)
                top = digest
                if top not in folded:
                    for parent, slot in upper:
                        digest = parent.replaced(slot, digest)
                    folded[top] = digest
                rows.append((item["doc_id"], item["digest"], group["subroot"], root, proof.hexdigest(), folded[top]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def verified_manifest(leaves: DataFrame) -> DataFrame:
    """The manifest of a dataset, and what each document received from elsewhere makes of its root.

    ``leaves`` has doc_id, source, ``leaf`` (see :func:`leaf_digest`) and ``received``,
    the same digest of the copy to verify. Returns doc_id, leaf, the root of its source
    (``subroot``) and of all sources (``root``), ``proof_sha256`` over the siblings that
    prove the document, ``folded_root``, the root with the received leaf in place of its
    own, and ``verified``, whether that is the root. Leaves ascend by doc_id, equal ones by
    digest; a null source is a source of its own and comes first. An empty table has no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # sorts as the sources do, null first
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "received")
    # Stored, because finding the order reads the rows twice and the digests cost the whole texts.
    numbered = number_rows(stored(rows, "leaves"), ["doc_id", "digest"], "place", ["tree"]).withColumn("place", F.col("place") - 1)
    by_source = _subtrees(numbered)
    subroots = by_source[-1].select(F.col("tree").alias("source"), F.col("top").alias("digest"))
    ordered = number_rows(subroots, ["source"], "place")
    sources = _subtrees(ordered.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), "digest", "source"))
    nothing = sources[-1].select("tree", F.expr("0L").alias("subtree"), F.expr("string(null)").alias("subroot"), F.array().cast(PATH).alias("path"))
    tops = _with_paths(sources, nothing)
    each = tops.mapInArrow(_paths, PLACED).select(F.col("subtree").alias("place"), "path")
    named = tops.select(F.inline("items")).join(each, "place")
    roots = stored(named.select(F.col("source").alias("tree"), F.expr("0L").alias("subtree"), F.col("digest").alias("subroot"), "path"), "sources")
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return _with_paths(by_source, roots).mapInArrow(_verify, schema).withColumn("verified", F.col("folded_root") == F.col("root"))

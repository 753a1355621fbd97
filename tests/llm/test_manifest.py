"""The manifest of documents made up for the test, against digests computed one after another."""

from hashlib import sha256

from pyspark.sql import functions as F

from chatpulse.llm.manifest import leaf_digest, verified_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place long"


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_manifest(rows, received):
    sources = {}
    for row in rows:
        fields = (row[0], row[3], row[2], row[4], row[1])
        leaf = digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))
        sources.setdefault(row[3], []).append((row[0], leaf))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf in sorted(sources[s])]) for s in order}
    whole = tree([trees[s][-1][0] for s in order])
    root, out = whole[-1][0], []
    for number, source in enumerate(order):
        for place, (doc_id, leaf) in enumerate(sorted(sources[source])):
            folded, proof = received.get(doc_id, leaf), ""
            for levels, at in ((trees[source], place), (whole, number)):
                for level in levels[:-1]:
                    run, slot = level[at // 16 * 16 :][:16], at % 16
                    proof += "".join(run[:slot] + run[slot + 1 :])
                    folded = digest("".join(run[:slot] + [folded] + run[slot + 1 :]))
                    at //= 16
            out.append((doc_id, leaf, trees[source][-1][0], root, digest(proof), folded, folded == root))
    return sorted(out)


def check(spark, rows, received):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", leaf_digest())
    copy = F.create_map(*(F.lit(x) for pair in received.items() for x in pair)) if received else None
    other = F.coalesce(F.try_element_at(copy, F.col("doc_id")), "leaf") if received else F.col("leaf")
    got = sorted(tuple(r) for r in verified_manifest(docs.withColumn("received", other)).collect())
    assert got == plain_manifest(rows, received)
    return got


def test_every_document_is_proven_and_changed_ones_are_noticed(spark):
    # Sources of one document, of one more than a subtree holds, and without a name; more than 16 sources.
    sizes = {None: 3, "": 1, "é": 2, "big": 257, "b": 17, **{f"s{i}": 1 for i in range(14)}}
    rows, doc_id = [], 1000
    for source, size in sizes.items():
        for i in range(size):
            doc_id -= 1
            rows.append((doc_id, None if i % 5 == 4 else f"tëxt {i}", None if i % 3 else "en", source, i or None, "own", 7))
    got = check(spark, rows, {999: "0" * 64, 800: "1" * 64})
    assert sorted(r[0] for r in got if not r[-1]) == [800, 999]


def test_repeated_rows_are_leaves_of_their_own_and_one_document_is_its_own_root(spark):
    row = (5, "text", "en", "s", 4, None, None)
    assert len(check(spark, [row, row], {})) == 2
    (single,) = check(spark, [row], {})
    assert single[1] == single[2] == single[3] == single[5]


def test_an_empty_dataset_has_an_empty_manifest(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", leaf_digest())
    assert verified_manifest(docs.withColumn("received", F.col("leaf"))).isEmpty()

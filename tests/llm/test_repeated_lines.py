"""Line deduplication on texts made up for the test, against a plain dictionary of lines."""

import random

import pytest

from chatpulse.llm.repeated_lines import without_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, line string, places int"


def plain(rows, shortest=40, least=5):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    having = {}
    for doc_id, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            having.setdefault(line, []).append(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < shortest or len(having[key(x)]) < least or max(having[key(x)]) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize("batches", [1, 4, 7])
def test_a_shared_line_stays_only_in_the_newest_document(spark, batches):
    rng = random.Random(batches)
    shared = [f"Shared line number {i}, long enough to be counted" for i in range(12)]
    shared += ["É" * 39, "É" * 40, "short", "x" * 50_000]
    pads = ["", " ", "\t", "\r", " "]
    texts = {i: "\n".join(rng.choice(pads) + rng.choice([str.upper, str])(rng.choice(shared)) + rng.choice(pads) for _ in range(rng.randrange(1, 9))) for i in range(60)}
    rows = [*texts.items(), (100, None), (101, ""), (102, "\n\n"), (103, "\n".join(["Only here, but in this text more than once"] * 9)), (-5, texts[3])]
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in without_repeated_lines(docs, batches=batches).collect())
    assert got == plain(rows) and sum(r[2] for r in got) > 50
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("lines_")]


def test_repeated_rows_count_as_documents_and_null_ids_keep_their_lines(spark):
    line = "One line that is long enough to be compared at all"
    rows = [(1, f"{line}\na"), (1, f"{line}\na"), (1, f"b\n{line}"), (2, line), (2, line), (None, line)]
    got = [tuple(r) for r in without_repeated_lines(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted([(1, 2, 1, "a"), (1, 2, 1, "a"), (1, 2, 1, "b"), (2, 1, 0, line), (2, 1, 0, line), (None, 1, 0, line)], key=str)


def test_no_documents_have_no_lines(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).isEmpty()

"""Collocations of texts made up for the test, against a plain count of all phrases."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatpulse.llm.collocations import PLACES, _count_phrases, collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def plain_collocations(rows, min_count, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        known = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {q[i:j] for q, a in known.items() for i in range(len(q)) for j in range(i + 1, len(q) + 1) if j - i < len(q) and own[q[i:j]] <= a}
        rows = []
        for p, a in known.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return out


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(1)
    words = ["new", "York", "city", "of", "the", "É", "x\x01", "San", "a" * 300]
    ends = [" ", " ", " ", "\t ", ". ", "\n", "\r\n", ", ", ";"]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(60))) for _ in range(80)]
    texts += [None, "", " \n", "new York city " * 500, "new York city", "the.the,the;the"]
    rows = [(i % 7, t, (None, "en", "fr")[i % 3], "own", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for min_count, top in ((3, 10_000), (12, 5)):
        want = plain_collocations([(r[1], r[2]) for r in rows], min_count, top)
        got = [tuple(r) for r in collocations(docs, min_count, top).collect()]
        assert len(want) >= 5 and sorted(got) == sorted(want)


def test_no_text_has_no_collocations(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert collocations(spark.createDataFrame([(1, None, None, None, None), (2, " ", "en", "", 0)], SCHEMA)).isEmpty()


def test_counting_phrases_takes_little_memory_where_all_of_them_are_frequent():
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["so", "many", "common", "words"], k=400)) for _ in range(2000)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts)})
    every = np.full(PLACES // 8, 255, np.uint8)
    tracemalloc.start()
    try:
        runs = sum(pc.sum(part.column("n")).as_py() for part in _count_phrases(iter([batch]), [every] * 3))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert runs == 2000 * 399  # one begins at each word but a text's last
    assert peak < 120e6

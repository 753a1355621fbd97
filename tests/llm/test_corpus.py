"""The corpus operators on small rows made up for the tests, against plain Python."""

import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatpulse.llm import fixity, language_id, linking, mixing, near_documents, near_vectors, packing, quality_rules
from chatpulse.llm import repeated_passages, transcripts
from chatpulse.llm.quality_classifier import score_quality
from chatpulse.workers import worker_cache

DOCS = "doc_id long, text string, lang string, source string, n_chars long, words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) + ("." if rng.random() < 0.15 else "") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base, passage = prose(1, 300), prose(2, 70)
    edited = base.split()
    edited[150] = "changed"
    return {
        0: base, 1: base, 2: " ".join(edited), 3: None, 4: "", 5: " \n\t", 6: prose(3, 120) + ". " + passage,
        7: prose(4, 200) + ". " + passage + " " + prose(5, 50), 8: prose(6, 5000), 9: "a b c", 10: "one line\n" * 30 + "é ß",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    # "words" is a column of the user's own whose name also occurs inside the operators.
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i != 4 else None, 1, "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


def test_near_documents_are_classed_with_the_smallest_id(docs, texts):
    got = {r.doc_id: (r.class_id, r.kept) for r in near_documents.near_duplicate_documents(docs).collect()}
    assert got == {i: (0 if i < 3 else i, i == 0 or i > 2) for i in texts}


def test_dart_signatures_agree_as_often_as_the_weighted_similarity():
    elements = np.arange(1, 61, dtype=np.uint64)
    left, right = np.ones(40), np.where(np.arange(40) < 10, 2.5, 1.0)
    first = np.array([0, 40, 80])
    sketch = near_documents.dart_signatures(
        np.concatenate([elements[:40], elements[20:]]), np.concatenate([left, right]), first, 4000
    )
    shared, union = 20.0, 40 + 55 - 20.0
    assert abs((sketch[0] == sketch[1]).mean() - shared / union) < 0.03


def test_a_text_is_near_its_own_repetition(spark):
    rows = [(20 * k + i, " ".join([prose(100 + i, 150)] * (k + 1))) for k in range(3) for i in range(20)]
    got = near_documents.near_duplicate_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i % 20 for i, _ in rows}


def test_components_reach_the_smallest_id_along_any_links(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (3, 2), (2, 3), (3, 2)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    least = {i: i for pair in links if pair[0] != pair[1] for i in pair}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    got = linking.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(least) and {r.id: r.class_id for r in got} == least


def test_single_links_in_a_large_bucket_of_unlike_items_are_found(spark):
    rng = random.Random(5)
    sets = [rng.sample(range(60), 30) for _ in range(4000)]
    for i in range(8):
        sets[3000 + i] = sets[i][1:] + [next(x for x in range(60) if x not in sets[i])]
    rows = spark.createDataFrame(list(enumerate(sets)), "id long, elements array<long>")
    keys = rows.select("id", F.array(F.lit(1).cast("long")).alias("keys"))
    classes = linking.similar_classes(keys, lambda met: rows.join(met, "id", "left_semi")).where("id != class_id")
    assert {(r.id, r.class_id) for r in classes.collect()} == {(3000 + i, i) for i in range(8)}


def test_near_documents_equal_all_pairs_by_plain_python(spark):
    rng = random.Random(7)
    made = []
    for family in range(12):  # copies edited more and more, on both sides of the similarity
        text = prose(100 + family, 60 + 20 * family).split()
        for _ in range(8):
            made.append(" ".join(text))
            for place in rng.sample(range(len(text)), 2):
                text[place] = "edit%d" % rng.randrange(10**6)
    rng.shuffle(made)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (WORD.findall(t) for t in made)]
    expected = list(range(len(made)))
    for b in range(len(made)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    got = near_documents.near_duplicate_documents(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    assert [r.class_id for r in got.orderBy("doc_id").collect()] == expected
    assert 12 < len(set(expected)) < len(made)


def test_a_bucket_of_very_long_texts_takes_little_memory():
    n, width = 400, 2**18
    bits = np.random.default_rng(1).integers(0, 256, (n, width // 8), np.uint8)
    bits[399] = bits[0]
    items = {"class_id": np.arange(n), "size": np.full(n, 100_000), "own": np.ones(n, bool)}
    packed = [row.tobytes() for row in bits]
    tracemalloc.start()
    pairs = np.concatenate(list(linking._possible(items, packed, 0.8, False)), axis=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {tuple(sorted(p)) for p in pairs.T.tolist()} == {(0, 399)}
    assert peak < 100e6


def test_a_passage_inside_other_text_is_found_in_the_later_document(docs, texts):
    rows = repeated_passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in rows} == {(1, 0), (2, 0), (7, 6)}
    for r in rows:
        if r.doc_id == 7:
            assert texts[7].encode()[r.start : r.stop].decode() in texts[6]
    left = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs).collect()}
    assert left[6] == texts[6] and left[8] == texts[8] and len(left[7]) < len(texts[7])


def test_a_passage_of_55_words_is_found_in_text_without_punctuation(spark):
    words = [prose(i, 1).strip(".") for i in range(900)]
    rng, rows, shared = random.Random(9), [], {}
    for pair in range(100):
        passage = " ".join(rng.choices(words, k=55))
        for doc_id in (2 * pair, 2 * pair + 1):
            before, after = (" ".join(rng.choices(words, k=rng.randrange(1, 150))) for _ in range(2))
            rows.append((doc_id, f"{before} {passage} {after}", "own"))
            shared[doc_id] = (len(before) + 1, len(before) + 1 + len(passage))
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(2 * i + 1, 2 * i) for i in range(100)}
    assert all(shared[r.doc_id][0] <= r.start < r.stop <= shared[r.doc_id][1] for r in found)


def test_a_few_words_over_and_over_give_few_runs():
    import pyarrow as pa

    found = repeated_passages.words(pa.array(["a b " * 5000, "a", None, "c " * 3000]))
    assert len(repeated_passages._runs(found, found.hashes())[0]) < 13_000 / 15


def test_quality_counts_equal_plain_python(docs, texts):
    for r in quality_rules.quality_rules(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality_rules.passing_documents(docs).columns == docs.columns


def test_boilerplate_is_removed_and_documents_of_little_else_rejected(spark):
    rows = [(i, f"Menu of this host, all rights 2{i}\n{prose(i, 40 if i else 4) if i < 12 else ''}", "h") for i in range(13)]
    rows = [(i, t.replace("Menu", "Menu " + "item " * 30), s) for i, t, s in rows]
    got = {r.doc_id: r for r in quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not got[0].kept and not got[12].kept and got[1].clean_text == prose(1, 40)


def test_mixing_reaches_its_targets_and_gives_those_words(docs):
    mix = mixing.mix_sources(docs).collect()
    by_source = {r.target: 0 for r in mix}
    for r in mix:
        by_source[r.target] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken - target) <= mixing.BLOCK_WORDS for target, taken in by_source.items())
    given = Counter()
    for r in mixing.mixed_documents(docs).collect():
        given[r.doc_id] += len(WORD.findall(r.text))
    assert given == Counter({r.doc_id: r.taken for r in mix if r.taken})


def test_columns_of_the_users_own_may_have_any_name(docs):
    named = docs.select("*", *(F.lit(7).alias(c) for c in ("size", "parts", "passes", "spans", "taken", "host", "keys", "content", "class_id", "boilerplate")))
    for operator in (mixing.mixed_documents, repeated_passages.without_repeats, quality_rules.passing_documents):
        kept = operator(named)
        assert kept.columns == named.columns and {tuple(r)[6:] for r in kept.collect()} == {(7,) * 10}
    assert near_documents.near_duplicate_documents(named).count() == docs.count()


def test_seats_go_to_the_highest_quotients():
    for weights, seats in (([53, 24, 23], 7), ([1, 1, 1], 2), ([0, 5], 3), ([3.5, 1.2, 9], 101)):
        held = [0] * len(weights)
        for _ in range(seats):
            held[max(range(len(weights)), key=lambda i: weights[i] / (2 * held[i] + 1))] += 1
        assert mixing.sainte_lague(np.array(weights), seats).tolist() == held


def test_packing_keeps_every_token_once_without_gaps(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.tokenized_pieces(docs, folder, 512, with_ids=True)
    placed = packing.pack_pieces(pieces, 512).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, packing.TOKENIZER_FILE))
    for i, text in texts.items():
        own = sorted((r for r in placed if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    ends = Counter()
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    # No packing needs fewer sequences than there are pieces of more than half a sequence.
    least = max(math.ceil(sum(ends.values()) / 512), sum(r.length > 256 for r in placed))
    assert max(ends.values()) <= 512 and len(ends) == least


def test_search_beats_best_fit_where_it_wastes_space():
    # Best fit puts 5 with 4 and needs three bins of 12; 5+7, 4+4+4 need two.
    assert sum(n for _, n in packing.complete_bins({7: 1, 5: 1, 4: 3}, 12)) == 2


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centre = rng.standard_normal((12, 64))
    rows = [(i, (centre[i % 12] + 0.1 * rng.standard_normal(64)).tolist(), i % 2) for i in range(240)]
    rows += [(240, rows[0][1], 0), (241, None, 0), (242, [0.0] * 64, 0), (243, [None] * 64, 0), (244, rows[0][1], None), (245, [float("nan")] * 64, 0)]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = {i: np.array(np.float32(v), float) / np.linalg.norm(np.float32(v)) for i, v, label in rows[:241]}
    label = {i: x for i, _, x in rows}
    links = {i: {j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98} for i in unit}
    assert sum(map(len, links.values())) > 1000
    assert {i: got[i].n_links for i in unit} == {i: len(x) for i, x in links.items()}
    assert all(got[i].n_links == 0 and got[i].kept for i in range(241, 246))


def test_close_vectors_share_a_filter():
    rng = np.random.default_rng(3)
    one, other = rng.standard_normal((2, 20000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other = 0.98 * one + math.sqrt(1 - 0.98**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    passed = [set(zip(*(x.tolist() for x in near_vectors.passed_filters(v, 64)))) for v in (one, other)]
    assert len({row for row, _ in passed[0] & passed[1]}) >= 0.9995 * len(one)


def test_classifiers_learn_from_small_samples(spark):
    rows = [(i, prose(i, 30) if i % 2 else prose(i, 30).upper() + " ###", "a" if i % 2 else "b") for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, "a"), (201, "12 34", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows) and got[200].lang_pred == got[201].lang_pred == "und"
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scores = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert all(scores[i].predicted == i % 2 for i in range(200)) and 0 <= scores[200].score <= 1


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", prose(i, 3000)) for i in range(60)] + [(60, None, None)], "page_id long, url string, html string")
    records = fixity.warc_records(pages, 40).persist()
    bad = records.selectExpr("file", "offset", "if(page_id = 3, 'x', record) record", "page_id").where("page_id != 5")
    found = {(r.file, r.offset): r.finding for r in fixity.fixity_audit(records, bad).collect()}
    where = {r.page_id: (r.file, r.offset) for r in records.collect()}
    assert found == {where[3]: "altered", where[5]: "missing"}
    assert fixity.fixity_audit(records, records).isEmpty()


def test_audit_compares_records_without_a_place_and_several_at_one(spark):
    schema = "file long, offset long, record string"
    records = [(1, None, "a"), (1, None, "b"), (1, 0, "c"), (1, 0, "d"), (1, 9, "e"), (2, None, None)]
    kept = spark.createDataFrame(records, schema)
    assert fixity.fixity_audit(kept, spark.createDataFrame(records[::-1], schema)).isEmpty()
    damaged = spark.createDataFrame([(1, None, "x"), *records[1:4], (1, 9, "E"), records[5]], schema)
    assert {(r.file, r.offset, r.finding) for r in fixity.fixity_audit(kept, damaged).collect()} == {(1, None, "altered"), (1, 9, "altered")}


def test_words_that_grow_in_lower_case_keep_their_ids():
    folder = os.environ["TOKENIZER_DIR"]
    encoder = packing.WordEncoder(os.path.join(folder, packing.TOKENIZER_FILE))
    for text in ("BİLGİ.", "GÜVENLİ,", "İ", "STRASSE, ẞ ΣΑΣ."):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_remembered_words_are_forgotten_after_a_pause(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_SECONDS", 0.2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [prose(1, 50), None]})
    first = list(packing._pieces(iter([texts]), path, 16, True))
    encoder = worker_cache("encoders")[path]
    until = time.monotonic() + 10
    while encoder and time.monotonic() < until:
        time.sleep(0.05)
    assert not encoder
    assert list(packing._pieces(iter([texts]), path, 16, True)) == first


def test_unmarked_turns_get_their_speaker_in_chunks_too(spark, monkeypatch):
    # Made-up chat turns: users write little, assistants much, and every third turn lacks its marker.
    rows = []
    for conv in range(30):
        for turn in range(8):
            role = ("user", "assistant")[turn % 2]
            text = prose(conv * 10 + turn, 4 if role == "user" else 60)
            rows.append((conv, turn, text if turn % 3 == 2 else f"{role.title()}: {text}", role, True))
    lines = spark.createDataFrame(rows, "conv_id long, line long, text string, role string, after_blank boolean")
    model = transcripts.fit_speakers(lines)
    whole = {(r.conv_id, r.line): r.speaker for r in transcripts.speakers(lines, model).collect()}
    assert whole == {(c, n): role for c, n, _, role, _ in rows}
    monkeypatch.setattr(transcripts, "CHUNK_LINES", 3)
    assert {(r.conv_id, r.line): r.speaker for r in transcripts.speakers(lines, model).collect()} == whole
    turns = transcripts.chat_turns(lines, model).where("conv_id = 0").orderBy("first_line").collect()
    assert [t.role for t in turns] == ["user", "assistant"] * 4 and turns[0].text == prose(0, 4)


def test_viterbi_finds_the_best_of_all_paths():
    import itertools

    import pyarrow as pa

    rng = np.random.default_rng(2)
    model = {"first": rng.random(3), "change": rng.random((2, 3, 3)), "seen": rng.random((3, 4))}
    chunks = [[{"line": i, "seen": int(rng.integers(4)), "gap": int(rng.integers(2))} for i in range(n)] for n in (1, 6, 3, 6, 2)]
    before, end = np.array([-1, -1, 2, 0, 1]), np.array([-1, 1, -1, 2, -1])
    lists = pa.array(chunks)
    paths, best = transcripts.viterbi(model, lists, before, end), transcripts.best_between(model, lists, before < 0)

    def score(lines, path, role):
        total = 0.0
        for line, now in zip(lines, path):
            total += (model["first"][now] if role < 0 else model["change"][line["gap"], role, now]) + model["seen"][now, line["seen"]]
            role = now
        return total

    for lines, path, a, b, matrix in zip(chunks, paths, before, end, best):
        every = [p for p in itertools.product(range(3), repeat=len(lines)) if b < 0 or p[-1] == b]
        assert tuple(path) == max(every, key=lambda p: score(lines, p, a))
        assert np.isclose(max(score(lines, p, a) for p in every), matrix[a, b] if b >= 0 else matrix[a].max())


def test_only_the_marker_that_opens_a_turn_is_removed(spark, monkeypatch):
    # Made-up chat lines; a "speaker" column of the user's own must not matter.
    said = [("user", "User: what is it?"), ("assistant", "Assistant: see below"), ("assistant", "Answer: 42 is the value"), ("assistant", "a: b")]
    lines = spark.createDataFrame([(1, i, t, r, False, "own") for i, (r, t) in enumerate(said * 20)], "conv_id long, line long, text string, role string, after_blank boolean, speaker string")
    turns = transcripts.chat_turns(lines, transcripts.fit_speakers(lines)).orderBy("first_line").collect()
    assert [t.text for t in turns[:2]] == ["what is it?", "see below\nAnswer: 42 is the value\na: b"]


def test_turns_go_on_over_chunk_borders(spark, monkeypatch):
    # Made-up speakers of 40 lines, in turns that end inside chunks, at their borders and after several of them.
    said = ["user"] * 3 + ["assistant"] * 11 + ["user"] * 1 + ["assistant"] * 1 + ["user"] * 24
    lines = spark.createDataFrame([(1, i, str(i), s) for i, s in enumerate(said)], "conv_id long, line long, text string, speaker string")
    monkeypatch.setattr(transcripts, "CHUNK_LINES", 3)
    monkeypatch.setattr(transcripts, "speakers", lambda rows, model: rows)
    turns = transcripts.chat_turns(lines, {}).orderBy("first_line").collect()
    assert [(t.first_line, t.role) for t in turns] == [(0, "user"), (3, "assistant"), (14, "user"), (15, "assistant"), (16, "user")]
    assert "\n".join(t.text for t in turns) == "\n".join(map(str, range(40)))


@pytest.mark.parametrize("operator", [
    near_documents.near_duplicate_documents, repeated_passages.repeated_passages, quality_rules.quality_rules,
    mixing.mix_sources, mixing.mixed_documents, lambda d: packing.pack_documents(d),
    lambda d: language_id.identify_languages(d, d), lambda d: score_quality(d, d.selectExpr("doc_id", "1 as quality")),
    lambda d: near_vectors.near_vectors(d.selectExpr("doc_id as vec_id", "array(1f) as embedding", "1 as label")),
    lambda d: fixity.fixity_audit(*[fixity.warc_records(d.selectExpr("doc_id as page_id", "text as url", "text as html"))] * 2),
    lambda d: transcripts.chat_turns(*(lambda x: (x, transcripts.fit_speakers(x)))(d.selectExpr("doc_id as conv_id", "doc_id as line", "text", "'user' as role", "true as after_blank"))),
])
def test_an_empty_table_gives_an_empty_result(docs, operator):
    assert operator(docs.limit(0)).isEmpty()

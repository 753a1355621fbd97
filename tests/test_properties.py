"""Properties checked on small generated inputs against plain Python."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatpulse.functions.decisions import encode_decision
from chatpulse.functions.keys import window_key, window_key_end, window_key_start
from chatpulse.operators.decisions import decisions_to_actions
from chatpulse.operators.ordering import number_rows
from chatpulse.operators.windows import mode_of_known_values, most_common_in_window

BASE = dt.datetime(2024, 2, 17, 18, 0, tzinfo=dt.timezone.utc)
LABELS = ["positive", "negative", "neutral"]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.integers(0, 179), st.sampled_from(LABELS + ["a", "a b", None])), min_size=0, max_size=40
)


def _frame(spark, rows):
    data = [(BASE + dt.timedelta(seconds=s), v) for s, v in rows]
    return spark.createDataFrame(data, "timestamp timestamp, v string")


def _brute_mode(rows):
    groups = {}
    for s, v in rows:
        groups.setdefault(s // 60, Counter())[v] += 1
    out = {}
    for minute, counts in groups.items():
        best = max(counts.items(), key=lambda kv: (kv[1], kv[0] is not None, kv[0] or ""))
        out[minute] = (best[0], best[1])
    return out


@SETTINGS
@given(rows=rows_strategy)
def test_mode_equals_a_plain_counter(spark, rows):
    got = {
        int((r.window.start.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()) // 60: (r.avg_v, r["count"])
        for r in most_common_in_window(_frame(spark, rows), "v").collect()
    }
    assert got == _brute_mode(rows)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 179), st.sampled_from(LABELS)), max_size=40))
def test_single_aggregation_mode_equals_the_general_one(spark, rows):
    df = _frame(spark, rows)
    general = sorted(map(tuple, most_common_in_window(df, "v").collect()))
    single = sorted(map(tuple, mode_of_known_values(df, "v", LABELS).collect()))
    assert general == single


@SETTINGS
@given(
    label=st.one_of(st.none(), st.text(max_size=12)),
    button=st.one_of(st.none(), st.text(max_size=6)),
    minute=st.integers(0, 10_000),
)
def test_decision_round_trip(spark, label, button, minute):
    start = BASE + dt.timedelta(minutes=minute)
    df = spark.createDataFrame(
        [(label, button, start, start + dt.timedelta(minutes=1))], "l string, b string, s timestamp, e timestamp"
    )
    encoded = df.select(
        window_key(F.col("s"), F.col("e")).cast("binary").alias("key"),
        encode_decision(F.col("l"), F.col("b")).cast("binary").alias("value"),
        F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"),
        F.col("s").alias("timestamp"),
    )
    (row,) = decisions_to_actions(encoded).collect()
    assert (row.avg_sentiment, row.button) == (label, button)
    (back,) = df.select(
        window_key_start(window_key(F.col("s"), F.col("e"))).alias("s2"),
        window_key_end(window_key(F.col("s"), F.col("e"))).alias("e2"),
        F.col("s"),
        F.col("e"),
    ).collect()
    assert (back.s2, back.e2) == (back.s, back.e)


@SETTINGS
@given(
    keys=st.lists(st.integers(0, 5), min_size=1, max_size=60),
    parts=st.integers(1, 9),
)
def test_numbering_is_a_permutation_in_key_order(spark, keys, parts):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int")
    got = sorted((r.position, r.k) for r in number_rows(df, ["k"], num_partitions=parts).collect())
    assert [p for p, _ in got] == list(range(1, len(keys) + 1))
    assert [k for _, k in got] == sorted(keys)


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(0, 12), st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=60),
    parts=st.integers(1, 7),
)
def test_exclusive_running_max_equals_brute_force(spark, rows, parts):
    from chatpulse.operators.ordering import exclusive_running_max

    df = spark.createDataFrame([(i, o, v) for i, (o, v) in enumerate(rows)], "i int, o int, v long")
    got = {r.i: r.seen for r in exclusive_running_max(df, "o", "v", "seen", num_partitions=parts).collect()}
    for i, (o, _) in enumerate(rows):
        earlier = [v for (o2, v) in rows if o2 < o and v is not None]
        assert got[i] == (max(earlier) if earlier else None)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 179), st.sampled_from(LABELS)), max_size=40))
def test_general_tie_audit_equals_the_single_aggregation_one(spark, rows):
    from chatpulse.operators.windows import ties_of_known_values, tied_windows, window_value_counts

    df = _frame(spark, rows)
    general = sorted(map(tuple, tied_windows(window_value_counts(df, "v"), "v").collect()))
    single = sorted(map(tuple, ties_of_known_values(df, "v", LABELS).collect()))
    assert general == single


@SETTINGS
@given(
    channel=st.text(alphabet=st.sampled_from("ab-9_ü"), min_size=0, max_size=8),
    millis=st.integers(0, 4_102_444_800_000),
)
def test_message_key_round_trip(spark, channel, millis):
    from chatpulse.functions.keys import key_channel, key_millis, message_key

    df = spark.createDataFrame([(channel, millis)], "c string, m long")
    row = df.select(message_key("c", "m").alias("k")).select(
        "k", key_channel("k").alias("c2"), key_millis("k").alias("m2")
    ).first()
    assert (row.c2, row.m2) == (channel, millis)


@SETTINGS
@given(data=st.lists(st.binary(max_size=12), min_size=1, max_size=20))
def test_utf8_repair_matches_python(spark, data):
    from chatpulse.functions.text import count_replacements, decode_utf8

    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(data)], "i int, b binary")
    got = {
        r.i: (r.t, r.n)
        for r in df.select("i", decode_utf8("b").alias("t"), count_replacements(F.col("b").cast("string")).alias("n")).collect()
    }
    for i, b in enumerate(data):
        text = b.decode("utf-8", "replace")
        added = text.count("�") - b.decode("utf-8", "ignore").count("�")
        assert got[i] == (text, added)


@SETTINGS
@given(
    offsets=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30)), min_size=1, max_size=40, unique=True),
    starts=st.dictionaries(st.integers(0, 3), st.one_of(st.just(-2), st.just(-1), st.integers(0, 35)), max_size=4),
)
def test_offset_starts_equal_brute_force(spark, offsets, starts):
    from chatpulse.operators.records import records_from_offsets

    df = spark.createDataFrame(
        [(None, None, "chat", p, o, None, 0) for p, o in offsets],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    got = sorted((r.partition, r.offset) for r in records_from_offsets(df, starts).collect())

    def keep(p, o):
        s = starts.get(p, -2)
        return s == -2 or (s != -1 and o >= s)

    assert got == sorted((p, o) for p, o in offsets if keep(p, o))

"""Basic scenarios and one case per semantic rule, on small rows built here.

All rows are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chatpulse.functions.decisions import ALL_BUTTONS, NEGATIVE_BUTTONS, POSITIVE_BUTTONS, encode_decision
from chatpulse.functions.keys import epoch_millis, key_channel, key_millis, millis_to_timestamp
from chatpulse.functions.text import decode_utf8
from chatpulse.operators.decisions import add_button, decisions_to_actions, malformed_decisions
from chatpulse.operators.messages import malformed_messages
from chatpulse.operators.sentiment import add_sentiment
from chatpulse.operators.windows import most_common_in_window
from chatpulse.sources.kafka import KafkaConnection, source_options

def test_add_sentiment_keeps_columns_and_appends_the_models_first_label(spark):
    df = spark.createDataFrame([(7, "gg"), (8, None)], "n int, body string")

    def model(text):
        return [{"label": f"len{len(text)}", "score": 0.5}, {"label": "second", "score": 0.4}]

    out = add_sentiment(df.where("body is not null"), lambda: model, text_col="body")
    assert [tuple(r) for r in out.collect()] == [(7, "gg", "len2")]
    assert out.columns == ["n", "body", "sentiment"]


def test_the_more_frequent_label_wins_though_another_sorts_higher(spark):
    noon = dt.datetime(2026, 3, 4, 12, 0, 21)
    rows = [(noon, "calm"), (noon, "calm"), (noon, "wild"), (noon + dt.timedelta(seconds=9), "wild")]
    found = most_common_in_window(spark.createDataFrame(rows, "timestamp timestamp, mood string"), "mood", "5 seconds").collect()
    assert sorted((r.window.start.second, r.avg_mood, r["count"]) for r in found) == [(20, "calm", 2), (30, "wild", 1)]


def test_a_button_needs_only_a_label_and_an_identity(spark):
    df = spark.createDataFrame([(k, "negative") for k in "abc"], "k string, avg_sentiment string")
    assert {r.button for r in add_button(df, identity=("k",)).collect()} <= set(NEGATIVE_BUTTONS)


@pytest.mark.parametrize("text", ['{"button":"A"} xyz', '{"button":"A"}{}', '{"button":"A"}]', '{"button":"A"},1', "[1] {", ""])
def test_text_behind_a_json_value_makes_it_invalid(spark, text):
    records = spark.createDataFrame([(b"k", text.encode(), 0, 1)], "key binary, value binary, partition int, offset long")
    records = records.withColumn("timestamp", F.lit(None).cast("timestamp"))
    assert [r.reason for r in malformed_decisions(records).collect()] == ["invalid json"]
    assert decisions_to_actions(records).isEmpty()


def test_keys_must_end_with_their_digits(spark):
    row = spark.createDataFrame([("a-1\n", "a-1")], "bad string, good string")
    assert tuple(row.select(key_millis("bad"), key_millis("good")).first()) == (None, 1)


def test_rows_of_a_null_group_are_numbered_too(spark):
    from chatpulse.operators.ordering import number_rows

    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2)], "g string, n int")
    got = sorted((r.g or "", r.n, r.position) for r in number_rows(df, ["n"], group=["g"]).collect())
    assert got == [("", 1, 1), ("", 3, 2), ("a", 2, 1)]


@pytest.mark.parametrize(
    "label,pool",
    [("positive", POSITIVE_BUTTONS), ("negative", NEGATIVE_BUTTONS), ("neutral", ALL_BUTTONS), ("POSITIVE", ALL_BUTTONS), (None, ALL_BUTTONS)],
)
def test_buttons_come_from_the_label_pool_and_cover_it(spark, label, pool):
    df = spark.range(600).select(F.col("id").cast("string").alias("key"), F.lit(label).cast("string").alias("avg_sentiment"))
    drawn = [r.button for r in add_button(df).collect()]
    assert set(drawn) == set(pool)
    for b in pool:
        assert abs(drawn.count(b) / len(drawn) - 1 / len(pool)) < 0.08


def _mode(spark, values, times=None):
    base = dt.datetime(2024, 2, 17, 18, 31, 5)
    times = times or [base] * len(values)
    df = spark.createDataFrame(list(zip(times, values)), "timestamp timestamp, v string")
    return [(r.avg_v, r["count"]) for r in most_common_in_window(df, "v").orderBy("window").collect()]


def test_mode_is_the_whole_cell_and_counts_the_winner(spark):
    assert _mode(spark, ["negative", "negative", "positive"]) == [("negative", 2)]
    assert _mode(spark, ["a b", "a b", "a"]) == [("a b", 2)]


def test_ties_go_to_the_greatest_value(spark):
    assert _mode(spark, ["negative", "neutral", "positive"] * 2) == [("positive", 2)]


def test_null_is_a_candidate_that_loses_ties(spark):
    assert _mode(spark, [None, None, None, "a", "a"]) == [(None, 3)]
    assert _mode(spark, [None, None, "a", "a"]) == [("a", 2)]


def test_windows_are_half_open_and_skip_null_times(spark):
    t1 = dt.datetime(2024, 2, 17, 18, 31, 59, 999000)
    t2 = dt.datetime(2024, 2, 17, 18, 32, 0)
    assert len(_mode(spark, ["x", "y"], [t1, t2])) == 2
    assert _mode(spark, ["x"], [None]) == []


def test_epoch_millis_and_message_keys(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 2, 17, 18, 31, 0, 767999, tzinfo=dt.timezone.utc), "a-b-1708194660767")],
        "ts timestamp, key string",
    )
    row = df.select(
        epoch_millis("ts").alias("ms"), key_channel("key").alias("ch"), millis_to_timestamp(key_millis("key")).alias("t")
    ).first()
    assert row.ms == 1708194660767
    assert row.ch == "a-b"
    assert row.t == dt.datetime(2024, 2, 17, 18, 31, 0, 767000)


def test_bad_rows_are_rejected_and_others_continue(spark):
    messages = spark.createDataFrame(
        [("1", None, "a", "x", dt.datetime(2024, 1, 1), False), ("2", "c", "a", "", None, None), ("3", "c", "a", None, dt.datetime(2024, 1, 1), None)],
        "id string, channel string, author string, content string, timestamp timestamp, echo boolean",
    )
    reasons = {r.id: r.reason for r in malformed_messages(messages).collect()}
    assert reasons == {"1": "missing channel", "2": "missing timestamp"}
    records = spark.createDataFrame(
        [(b"k", b"{oops", 0, 1), (b"k", b"{}", 0, 2), (b"k", b'{"button":"L"}', 0, 3)],
        "key binary, value binary, partition int, offset long",
    ).withColumn("timestamp", F.lit(None).cast("timestamp"))
    assert [r.reason for r in malformed_decisions(records).collect()] == ["invalid json"]
    actions = {r.offset: (r.button, r.key_press) for r in decisions_to_actions(records).collect()}
    assert actions == {2: (None, None), 3: ("L", None)}


def test_payload_encoding_and_repair(spark):
    df = spark.createDataFrame([(None, "A", bytearray(b"a\xff"))], "label string, button string, raw binary")
    row = df.select(encode_decision(F.col("label"), F.col("button")).alias("v"), decode_utf8("raw").alias("t")).first()
    assert row.v == '{"avg_sentiment":null,"button":"A"}'
    assert json.loads(row.v) == {"avg_sentiment": None, "button": "A"}
    assert row.t == "a�"


def test_equal_times_are_ordered_by_id(spark):
    from chatpulse.plans.feed import order_by_event_time

    t = dt.datetime(2024, 2, 17, 18, 31)
    df = spark.createDataFrame(
        [("b", "c", "u", "x", t, None), ("a", "c", "u", "y", t, False), ("c", "c", "u", "z", t, True)],
        "id string, channel string, author string, content string, timestamp timestamp, echo boolean",
    )
    assert [(r.position, r.id) for r in order_by_event_time(df).orderBy("position").collect()] == [(1, "a"), (2, "b")]


def test_credentials_are_escaped_and_hidden():
    # Made-up credential with a quote and a backslash, for the escaping check.
    secret = 'p"a\\ss'
    conn = KafkaConnection("broker:9092", "key", secret)
    jaas = source_options(conn, "chat", {0: -1, 1: 5})["kafka.sasl.jaas.config"]
    assert 'password="p\\"a\\\\ss";' in jaas
    assert secret not in repr(conn)
    assert json.loads(source_options(conn, "chat", {0: -1, 1: 5})["startingOffsets"]) == {"chat": {"0": -1, "1": 5}}


def test_decode_decision_reads_string_fields_only(spark):
    from chatpulse.functions.decisions import decode_decision

    # Made-up payloads, including a cut-off one.
    df = spark.createDataFrame(
        [('{"button":"A","avg_sentiment":"positive"}',), ('{"button":1}',), ("[1]",), ('{"avg',), (None,)], "v string"
    )
    got = [r.d for r in df.select(decode_decision(F.col("v")).alias("d")).collect()]
    assert [None if d is None else (d.avg_sentiment, d.button) for d in got] == [
        ("positive", "A"), (None, None), None, None, None
    ]


def test_kafka_rows_keep_only_key_and_value_as_text(spark):
    from chatpulse.sources.kafka import as_kafka_rows, starting_offsets

    df = spark.createDataFrame([("c-1", "hi", 1, "c")], "key string, value string, timestamp long, channel string")
    assert as_kafka_rows(df).columns == ["key", "value"]
    assert starting_offsets("chat") == "latest"
    assert json.loads(starting_offsets("chat", {2: -2})) == {"chat": {"2": -2}}

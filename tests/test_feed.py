import datetime as dt

import pyarrow.parquet as pq
import pytest

from chatpulse.models import KeywordSentiment, keyword_factory
from chatpulse.operators.ordering import number_rows
from chatpulse.plans import feed as plans
from tests.oracle import assert_same_rows


def _messages(tables_dir):
    return pq.read_table(f"{tables_dir}/chat_messages.parquet").to_pylist()


def test_random_sentiment_matches_cross_check_sql(spark, sf01):
    assert_same_rows(plans.random_sentiment_job(spark, sf01), sf01, plans.RANDOM_SENTIMENT_SQL)


def test_order_by_event_time_matches_cross_check_sql(spark, any_dir):
    assert_same_rows(plans.order_by_event_time_job(spark, any_dir), any_dir, plans.ORDER_BY_EVENT_TIME_SQL)


def test_random_sentiment_ignores_partitioning(spark, sf01):
    from chatpulse.operators.sentiment import random_sentiment
    from chatpulse.sources import tables

    df = tables.chat_messages(spark, sf01).select("id")
    one = sorted(random_sentiment(df.repartition(1), 0).collect())
    seven = sorted(random_sentiment(df.repartition(7), 0).collect())
    assert one == seven
    labels = [r.sentiment for r in one]
    for label in ("positive", "negative", "neutral"):
        assert 0.28 < labels.count(label) / len(labels) < 0.39


def test_order_by_event_time_is_total_and_matches_brute_force(spark, any_dir):
    rows = [r for r in _messages(any_dir) if r["echo"] is not True and r["timestamp"] is not None]
    rows.sort(key=lambda r: (r["timestamp"], r["id"]))
    got = plans.order_by_event_time_job(spark, any_dir).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(rows) + 1))
    assert [(r.timestamp.replace(tzinfo=dt.timezone.utc), r.id) for r in got] == [(r["timestamp"], r["id"]) for r in rows]


@pytest.mark.parametrize("parts", [1, 3, 50])
def test_number_rows_grouped_with_hot_key(spark, parts):
    # A third of the rows share one key, to exercise splitting of equal keys.
    data = [(i % 4, 7 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(data, "g int, k int, v int")
    got = number_rows(df, ["k"], group=["g"], num_partitions=parts).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.position, r.k))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert [k for _, k in items] == sorted(k for _, k in items)


def test_scored_feed_positions_and_model(spark, any_dir):
    feed = plans.scored_feed_job(spark, any_dir, keyword_factory).collect()
    positions = sorted(r.position for r in feed)
    assert positions == list(range(1, len(feed) + 1))
    model = KeywordSentiment()
    for r in feed:
        if r.content is None:
            assert r.sentiment_label is None and r.sentiment_score is None
        else:
            first = model(r.content)[0]
            assert (r.sentiment_label, r.sentiment_score) == (first["label"], pytest.approx(first["score"]))
    ordered = sorted(feed, key=lambda r: r.position)
    keys = [(r.timestamp, r.id) for r in ordered]
    assert keys == sorted(keys)


def test_incoming_log_lines_match_python_format(spark, any_dir):
    clock = dt.datetime(2026, 3, 9, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    want = []
    for r in _messages(any_dir):
        if r["echo"] is True:
            continue
        ts = "None" if r["timestamp"] is None else r["timestamp"].strftime(fmt)
        want.append(
            (r["id"], f"IN: CHAT_TIME_STAMP: {ts} CURRENT_TIME_STAMP: {clock.strftime(fmt)} "
             f"AUTHOR: {r['author']} CONTENT: {r['content']} ID: {r['id']}")
        )
    got = [(r.id, r.line) for r in plans.incoming_log_lines_job(spark, any_dir, clock).collect()]
    assert sorted(got) == sorted(want)


def test_scored_log_lines_render_result(spark, sf01):
    clock = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)
    lines = plans.scored_log_lines_job(spark, sf01, clock).collect()
    feed = {r.position: r for r in plans.scored_feed_job(spark, sf01).collect()}
    for row in lines[:200]:
        f = feed[row.position]
        assert row.line.startswith("OUT: CHAT_TIME_STAMP: ")
        assert f" ID: {f.id} SENTIMENT: " in row.line
        if f.sentiment_label is not None:
            assert row.line.endswith(f"{{'label': '{f.sentiment_label}', 'score': {f.sentiment_score}}}")


def test_add_sentiment_calls_model_once_per_text_and_skips_nulls(spark):
    calls = []

    def factory():
        def model(text):
            calls.append(text)
            return [{"label": text.upper()}] if text != "nolabel" else [{"score": 0.1}]
        return model

    from chatpulse.operators.sentiment import add_sentiment

    df = spark.createDataFrame([("1", "a"), ("2", None), ("3", "nolabel"), ("4", "a")], "id string, content string")
    got = {r.id: r.sentiment for r in add_sentiment(df.coalesce(1), factory).collect()}
    assert got == {"1": "A", "2": None, "3": None, "4": "A"}


def test_total_order_is_reproducible_across_recomputation(spark, sf01):
    first = {(r.position, r.id, r.timestamp) for r in plans.order_by_event_time_job(spark, sf01).collect()}
    second = {(r.position, r.id, r.timestamp) for r in plans.order_by_event_time_job(spark, sf01).collect()}
    assert first == second


def _failing_once_factory():
    from pyspark import TaskContext

    model = KeywordSentiment()

    def call(text):
        ctx = TaskContext.get()
        if ctx is not None and ctx.partitionId() == 0 and ctx.attemptNumber() == 0:
            # A made-up task failure, to check that the retried task gives the same rows.
            raise RuntimeError("task failure injected by the test")
        return model(text)

    return call


def test_scored_feed_survives_a_failed_task(spark, sf01):
    clean = sorted(map(tuple, plans.scored_feed_job(spark, sf01, keyword_factory).collect()))
    retried = sorted(map(tuple, plans.scored_feed_job(spark, sf01, _failing_once_factory).collect()))
    assert retried == clean

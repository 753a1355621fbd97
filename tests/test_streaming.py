import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatpulse.operators.windows import flatten_window, most_common_in_window
from chatpulse.operators.messages import prepared_from_records
from chatpulse.plans import actions, chat_stats, decisions, feed, ingest
from chatpulse.sources import tables
from chatpulse.streaming import actions as actions_stream
from chatpulse.streaming import chat_stats as chat_stats_stream
from chatpulse.streaming import decisions as decisions_stream
from chatpulse.streaming import feed as feed_stream
from chatpulse.streaming import ingest as ingest_stream
from chatpulse.streaming import live
from chatpulse.streaming.runner import FINAL, Trigger, drain, rows_dropped_by_watermark, start_folder_sink


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _closed_before(spark, tables_dir, name, where=None):
    df = tables.read_table(spark, tables_dir, name)
    if where is not None:
        df = df.where(where)
    latest = df.agg(F.max("timestamp")).first()[0]
    return latest - dt.timedelta(seconds=5)


def _end_of_key(key):
    return dt.datetime.strptime(key.split("_")[1], "%Y-%m-%d %H:%M:%S")


def test_decision_stream_emits_exactly_the_closed_minutes(spark, sf01):
    limit = _closed_before(spark, sf01, tables.CHAT_RECORDS)
    batch = [r for r in decisions.chat_to_decisions_job(spark, sf01).collect() if _end_of_key(r.key) <= limit]
    stream = decisions_stream.chat_to_decisions_stream_job(spark, sf01).collect()
    assert Counter(map(tuple, stream)) == Counter(map(tuple, batch))
    assert len({r.key for r in stream}) == len(stream)


def test_live_stream_emits_exactly_the_closed_minutes(spark, sf01):
    kept = decisions.kept_messages(tables.chat_messages(spark, sf01), tables.stream_listings(spark, sf01))
    limit = kept.agg(F.max("timestamp")).first()[0] - dt.timedelta(seconds=5)
    batch = [r for r in decisions.chat_messages_to_decisions_job(spark, sf01).collect() if _end_of_key(r.key) <= limit]
    stream = live.live_chat_to_decisions_stream_job(spark, sf01).collect()
    assert Counter(map(tuple, stream)) == Counter(map(tuple, batch))


def test_stateless_streams_equal_their_batch_jobs(spark, sf01):
    assert _rows(ingest_stream.ingest_chat_stream_job(spark, sf01)) == _rows(ingest.ingest_chat_job(spark, sf01))
    assert _rows(actions_stream.decisions_to_actions_stream_job(spark, sf01)) == _rows(actions.decisions_to_actions_job(spark, sf01))
    clock = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
    lines = ingest_stream.incoming_log_stream_job(spark, sf01, clock)
    assert _rows(lines) == _rows(feed.incoming_log_lines_job(spark, sf01, clock).select("line"))


def test_most_common_message_stream(spark, sf01):
    limit = _closed_before(spark, sf01, tables.CHAT_MESSAGES)
    batch = chat_stats.most_common_message_per_minute_job(spark, sf01).where(F.col("window_end") <= F.lit(limit))
    assert _rows(chat_stats_stream.most_common_message_stream_job(spark, sf01)) == _rows(batch)


def test_ordered_feed_stream_numbers_each_closed_minute(spark, sf01):
    messages = tables.chat_messages(spark, sf01)
    kept = messages.where(~F.coalesce("echo", F.lit(False)) & F.col("timestamp").isNotNull())
    limit = kept.agg(F.max("timestamp")).first()[0] - dt.timedelta(seconds=5)
    want = {}
    for r in kept.select("id", "timestamp").collect():
        start = r.timestamp.replace(second=0, microsecond=0)
        if start + dt.timedelta(minutes=1) <= limit:
            want.setdefault(start, []).append((r.timestamp, r.id))
    got = {}
    for r in feed_stream.ordered_feed_stream_job(spark, sf01).collect():
        got.setdefault(r.window_start, []).append((r.position, r.timestamp, r.id))
    assert set(got) == set(want)
    for start, items in got.items():
        items.sort()
        assert [p for p, _, _ in items] == list(range(1, len(items) + 1))
        assert [(t, i) for _, t, i in items] == sorted(want[start])


def test_stateless_stream_restart_neither_loses_nor_repeats(spark, sf01, scratch_dir):
    messages = tables.chat_messages(spark, sf01)
    source = os.path.join(scratch_dir, "source")
    listings = tables.stream_listings(spark, sf01)
    parts = messages.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts):
        part.write.parquet(f"{source}/part={i}")
        stream = tables.read_stream_folder(spark, source, tables.CHAT_MESSAGES).drop("part")
        drain(*ingest_stream.start_ingest(stream, listings, f"{scratch_dir}/records", f"{scratch_dir}/rejects", f"{scratch_dir}/cp"))
    got = _rows(prepared_from_records(spark.read.parquet(f"{scratch_dir}/records")))
    assert got == _rows(ingest.ingest_chat_job(spark, sf01))
    rejects = _rows(spark.read.parquet(f"{scratch_dir}/rejects"))
    assert rejects == _rows(ingest.malformed_messages_job(spark, sf01))


def test_ingested_folder_feeds_the_decision_stream_in_the_right_minutes(spark, sf01, scratch_dir):
    ingest.ingest_chat_job(spark, sf01, out_dir=f"{scratch_dir}/chat")
    records = tables.read_stream_folder(spark, f"{scratch_dir}/chat/records", tables.CHAT_RECORDS)
    drain(decisions_stream.start_decisions_to_folder(records, f"{scratch_dir}/out", f"{scratch_dir}/cp", trigger=FINAL))
    kept = decisions.kept_messages(tables.chat_messages(spark, sf01), tables.stream_listings(spark, sf01))
    times = [r.timestamp for r in kept.select("timestamp").collect()]
    closed = {t.replace(second=0, microsecond=0) for t in times}
    closed = {t for t in closed if t + dt.timedelta(seconds=65) <= max(times)}
    got = [r.key.split("_")[0] for r in spark.read.parquet(f"{scratch_dir}/out").collect()]
    assert sorted(got) == sorted(spark.createDataFrame([(t,) for t in closed], "t timestamp").selectExpr("cast(t as string) t").toPandas().t)


def _windowed_streams():
    """Each windowed stream over records or messages, as (table, start(rows, sink, checkpoint, trigger))."""
    def listed(rows):
        body = '{"data": [{"user_name": "c0"}, {"user_name": "c1"}]}'
        return rows.sparkSession.createDataFrame([(1, None, 200, body)], "response_id long, fetched_at timestamp, status int, body string")

    return {
        "decisions": (tables.CHAT_RECORDS, lambda r, s, c, t: [decisions_stream.start_decisions_to_folder(r, s, c, trigger=t)]),
        "channels": (tables.CHAT_RECORDS, lambda r, s, c, t: [start_folder_sink(decisions_stream.channel_decision_stream(r), s, c, trigger=t)]),
        "texts": (tables.CHAT_MESSAGES, lambda r, s, c, t: [chat_stats_stream.start_most_common_message(r, s, c, t)]),
        "feed": (tables.CHAT_MESSAGES, lambda r, s, c, t: [feed_stream.start_ordered_feed(r.select(*feed.FEED_COLUMNS), s, c, trigger=t)]),
        "live": (tables.CHAT_MESSAGES, lambda r, s, c, t: live.start_live(r, listed(r), s, f"{s}-rejects", c, trigger=t)),
    }


@pytest.mark.parametrize("name", ["decisions", "channels", "texts", "feed", "live"])
def test_restarted_streams_equal_a_run_without_a_stop(spark, scratch_dir, name):
    # Made-up rows: each part brings rows up to 80 seconds older than the newest of the part before.
    table, begin = _windowed_streams()[name]
    schema = tables.TABLE_SCHEMAS[table]
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for part in range(4):
        rows = []
        for i in range(150):
            at, n = start + dt.timedelta(seconds=part * 70 + i), part * 150 + i
            given = {"key": f"c{n % 2}-1".encode(), "value": b"x", "topic": "t", "partition": 0, "offset": n, "timestamp": at}
            if table == tables.CHAT_MESSAGES:
                given = {"id": str(n), "channel": f"c{n % 2}", "author": "a", "content": f"x{n % 3}", "timestamp": at}
            rows.append(tuple(given.get(f.name) for f in schema.fields))
        for run in ("whole", "parts"):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/{run}/part={part}")
        source = tables.read_stream_folder(spark, f"{scratch_dir}/parts", table).drop("part")
        drain(*begin(source, f"{scratch_dir}/b", f"{scratch_dir}/cp-b", FINAL if part == 3 else Trigger()))
    source = tables.read_stream_folder(spark, f"{scratch_dir}/whole", table, 1).drop("part")
    drain(*begin(source, f"{scratch_dir}/a", f"{scratch_dir}/cp-a", FINAL))
    whole, parts = (spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/{x}") for x in "ab")
    assert _rows(whole) == _rows(parts) and whole.count() >= 4


def _step_rows(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime(2024, 2, 17, 18, m, s, tzinfo=dt.timezone.utc), label) for m, s, label in rows],
        "timestamp timestamp, sentiment string",
    )


def test_late_rows_and_restarts_follow_the_watermark(spark, scratch_dir):
    source, sink, cp = (os.path.join(scratch_dir, n) for n in ("source", "sink", "cp"))
    steps = [
        [(31, 10, "positive"), (31, 20, "negative"), (32, 4, "neutral")],
        [(31, 30, "negative")],
        [(32, 5, "neutral")],
        [(31, 40, "positive"), (31, 41, "positive")],
        [(40, 0, "neutral")],
    ]
    expected_new = [set(), set(), {(31, "negative", 2)}, set(), {(32, "neutral", 2)}]
    schema = "timestamp timestamp, sentiment string"
    seen = set()
    dropped = []
    for i, rows in enumerate(steps):
        _step_rows(spark, rows).coalesce(1).write.parquet(f"{source}/step={i}")
        stream = spark.readStream.schema(schema).parquet(source).drop("step")
        summary = flatten_window(most_common_in_window(stream, "sentiment", watermark="5 seconds"))
        query = start_folder_sink(summary, sink, cp, trigger=FINAL)
        drain(query)
        dropped.append(rows_dropped_by_watermark(query))
        now = {(r.window_start.minute, r.avg_sentiment, r["count"]) for r in spark.read.parquet(sink).collect()}
        assert now - seen == expected_new[i], f"step {i + 1}"
        seen = now
    assert spark.read.parquet(sink).count() == 2
    assert dropped[3] == 1


def test_per_channel_stream_emits_the_closed_minutes_of_the_batch_job(spark, sf01):
    limit = _closed_before(spark, sf01, tables.CHAT_RECORDS)
    batch = decisions.chat_to_decisions_per_channel_job(spark, sf01).where(F.col("window_end") <= F.lit(limit))
    stream = decisions_stream.chat_to_decisions_per_channel_stream_job(spark, sf01)
    assert _rows(stream) == _rows(batch)


def test_decision_stream_with_key_time_matches_the_replay_job(spark, sf01):
    stream = tables.read_stream(spark, sf01, tables.CHAT_RECORDS)
    keyed = decisions_stream.decision_stream(stream, time_from_key=True)
    from chatpulse.session import work_dir

    root = work_dir(spark, "key-time-test")
    drain(start_folder_sink(keyed, f"{root}/out", f"{root}/cp", trigger=FINAL))
    got = _rows(spark.read.parquet(f"{root}/out"))
    records = tables.chat_records(spark, sf01)
    from chatpulse.functions.keys import event_time_from_key
    from chatpulse.functions.text import decode_utf8

    latest = records.select(event_time_from_key(decode_utf8("key"), F.col("timestamp")).alias("t")).agg(F.max("t")).first()[0]
    limit = latest - dt.timedelta(seconds=5)
    want = Counter(tuple(r) for r in decisions.replay_decisions_from_keys_job(spark, sf01).collect() if _end_of_key(r.key) <= limit)
    assert got == want


def test_tables_stored_as_folders_stream_like_single_files(spark, sf01, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    tables.chat_records(spark, sf01).repartition(3).write.parquet(os.path.join(folder, "chat_records.parquet"))
    from chatpulse.session import work_dir

    root = work_dir(spark, "folder-table-test")
    stream = tables.read_stream(spark, folder, tables.CHAT_RECORDS)
    drain(decisions_stream.start_decisions_to_folder(stream, f"{root}/out", f"{root}/cp", trigger=FINAL))
    from_folder = _rows(spark.read.parquet(f"{root}/out"))
    assert from_folder == _rows(decisions_stream.chat_to_decisions_stream_job(spark, sf01))


def test_feed_sink_reads_empty_before_any_minute_closes(spark, scratch_dir):
    got = feed_stream.read_feed(spark, os.path.join(scratch_dir, "never-written"))
    assert got.count() == 0
    assert got.columns[:2] == ["window_start", "position"]


def test_scored_log_stream_writes_the_closed_minutes_lines(spark, sf01):
    clock = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)
    kept = decisions.kept_messages(tables.chat_messages(spark, sf01), tables.stream_listings(spark, sf01))
    limit = kept.agg(F.max("timestamp")).first()[0] - dt.timedelta(seconds=5)
    feed_rows = feed.scored_feed_job(spark, sf01)
    closed = feed_rows.where(F.date_trunc("minute", "timestamp") + F.expr("INTERVAL 1 MINUTE") <= F.lit(limit))
    want = _rows(feed.scored_log_lines(closed, clock).select("line"))
    got = _rows(feed_stream.scored_log_stream_job(spark, sf01, clock=clock))
    assert got == want


def test_scored_log_files_follow_minute_then_position(spark, sf01, scratch_dir):
    import glob

    from chatpulse.models import keyword_factory

    clock = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)
    messages = tables.read_stream(spark, sf01, tables.CHAT_MESSAGES)
    rows = ingest_stream.kept_stream(messages, tables.stream_listings(spark, sf01)).select(*feed.FEED_COLUMNS)
    sink = os.path.join(scratch_dir, "log")
    drain(feed_stream.start_scored_log(rows, sink, os.path.join(scratch_dir, "cp"), keyword_factory, clock, FINAL))
    lines = []
    for batch_dir in sorted(glob.glob(f"{sink}/batch_id=*"), key=lambda p: int(p.rsplit("=", 1)[1])):
        for part in sorted(glob.glob(f"{batch_dir}/part-*")):
            with open(part, encoding="utf-8") as handle:
                lines.extend(handle.read().splitlines())
    stamps = [line.split(" CURRENT_TIME_STAMP")[0].removeprefix("OUT: CHAT_TIME_STAMP: ") for line in lines]
    assert len(lines) > 100
    assert stamps == sorted(stamps)


def test_continuous_trigger_drains_and_stops_cleanly(spark, sf01, scratch_dir):
    from chatpulse.streaming.runner import Trigger

    messages = tables.read_stream(spark, sf01, tables.CHAT_MESSAGES)
    queries = ingest_stream.start_ingest(
        messages,
        tables.stream_listings(spark, sf01),
        f"{scratch_dir}/records",
        f"{scratch_dir}/rejects",
        f"{scratch_dir}/cp",
        trigger=Trigger(processing_time="1 second"),
    )
    for query in queries:
        query.processAllAvailable()
        query.stop()
        assert query.exception() is None
    assert _rows(prepared_from_records(spark.read.parquet(f"{scratch_dir}/records"))) == _rows(ingest.ingest_chat_job(spark, sf01))


def test_model_decision_stream_emits_the_closed_minutes_of_the_batch_job(spark, sf01):
    from chatpulse.models import keyword_factory
    from chatpulse.session import work_dir

    root = work_dir(spark, "model-stream-test")
    stream = tables.read_stream(spark, sf01, tables.CHAT_RECORDS)
    drain(decisions_stream.start_decisions_to_folder(stream, f"{root}/out", f"{root}/cp", trigger=FINAL, factory=keyword_factory))
    limit = _closed_before(spark, sf01, tables.CHAT_RECORDS)
    batch = [
        r for r in decisions.chat_to_decisions_with_model_job(spark, sf01, factory=keyword_factory).collect()
        if _end_of_key(r.key) <= limit
    ]
    assert _rows(spark.read.parquet(f"{root}/out")) == Counter(map(tuple, batch))


def test_restart_on_a_finished_checkpoint_repeats_nothing(spark, sf01):
    from chatpulse.session import work_dir

    root = work_dir(spark, "restart-test")
    messages = tables.read_stream(spark, sf01, tables.CHAT_MESSAGES)
    rows = messages.where(F.col("timestamp").isNotNull()).select(*feed.FEED_COLUMNS)
    for attempt in range(2):
        drain(chat_stats_stream.start_most_common_message(messages, f"{root}/mode", f"{root}/cp-mode", FINAL))
        drain(feed_stream.start_ordered_feed(rows, f"{root}/feed", f"{root}/cp-feed", trigger=FINAL))
        mode = spark.read.parquet(f"{root}/mode")
        ordered = feed_stream.read_feed(spark, f"{root}/feed")
        if attempt == 0:
            first = (_rows(mode), _rows(ordered))
    assert (_rows(mode), _rows(ordered)) == first
    assert mode.count() == mode.select("window_start").distinct().count()
    assert ordered.count() == ordered.select("window_start", "position").distinct().count()


def test_scored_log_calls_the_model_once_for_each_text(spark, scratch_dir):
    calls = os.path.join(scratch_dir, "calls")
    os.mkdir(calls)

    def counting():
        def model(text):
            import uuid

            open(os.path.join(calls, f"{text}-{uuid.uuid4().hex}"), "w").close()
            return [{"label": "neutral", "score": 1.0}]

        return model

    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(str(i), start + dt.timedelta(seconds=i), "c", "a", f"text{i}") for i in range(200)]
    spark.createDataFrame(rows, "id string, timestamp timestamp, channel string, author string, content string").write.parquet(f"{scratch_dir}/rows")
    stream = spark.readStream.schema(spark.read.parquet(f"{scratch_dir}/rows").schema).parquet(f"{scratch_dir}/rows")
    drain(feed_stream.start_scored_log(stream, f"{scratch_dir}/log", f"{scratch_dir}/cp", counting, start, FINAL))
    lines = spark.read.option("recursiveFileLookup", "true").text(f"{scratch_dir}/log").count()
    assert lines == 180 and len(os.listdir(calls)) == lines


def test_three_queries_joined_by_topics_can_each_be_restarted(spark, sf01, scratch_dir):
    from chatpulse.streaming import topics
    from tests.test_corrections import MINUTE, label_of, minute_key, winner

    listings = tables.stream_listings(spark, sf01)
    kept = decisions.kept_messages(tables.chat_messages(spark, sf01), listings).select("channel", "timestamp").collect()
    closed = max(r.timestamp for r in kept) - dt.timedelta(seconds=5)
    minutes = {}
    for r in kept:
        start = r.timestamp.replace(second=0, microsecond=0)
        if start + MINUTE <= closed:
            minutes.setdefault(start, []).append(label_of(f"{r.channel}-{round(r.timestamp.timestamp() * 1000)}"))
    want = {minute_key(m): winner(labels) for m, labels in minutes.items()}
    whole = topics.chat_to_actions_through_topics_job(spark, sf01)
    assert {r.window_key: r.avg_sentiment for r in whole.collect()} == want and whole.count() == len(want)
    # The same chat in event-time order and in parts, each query stopped and started again after each part.
    messages = tables.chat_messages(spark, sf01)
    for part, (low, high) in enumerate([(0, 3), (3, 5), (5, 9)]):
        days = F.coalesce(F.dayofmonth("timestamp") - 2, F.lit(0))
        messages.where((days >= low) & (days < high)).coalesce(1).write.parquet(f"{scratch_dir}/raw/part={part}")
        source = tables.read_stream_folder(spark, f"{scratch_dir}/raw", tables.CHAT_MESSAGES).drop("part")
        drain(*topics.start_producer(source, listings, scratch_dir))
        drain(topics.start_decider(spark, scratch_dir, trigger=FINAL if part == 2 else Trigger()))
        drain(*topics.start_player(spark, scratch_dir))
    assert _rows(topics.read_actions(spark, scratch_dir)) == _rows(whole)

"""Backfilled and corrected decisions and the key-press audit, against plain Python over the stored tables."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from chatpulse.plans import actions, corrections, decisions
from chatpulse.sources import tables

MINUTE = dt.timedelta(minutes=1)


def label_of(identity, seed=0):
    return ("positive", "negative", "neutral")[int(hashlib.md5(f"{seed}|{identity}".encode()).hexdigest()[:8], 16) % 3]


def winner(labels):
    return max((n, label) for label, n in Counter(labels).items())[1] if labels else None


def minute_key(start):
    return f"{start:%Y-%m-%d %H:%M:%S}_{start + MINUTE:%Y-%m-%d %H:%M:%S}"


def test_backfill_decides_exactly_the_unserved_minutes(spark, any_dir):
    served = {r.window_key for r in actions.decisions_to_actions_job(spark, any_dir).collect() if r.key_press}
    every = {tuple(r) for r in decisions.chat_to_decisions_job(spark, any_dir).collect()}
    got = corrections.missing_decisions_backfill_job(spark, any_dir)
    assert {tuple(r) for r in got.collect()} == {r for r in every if r[0] not in served}


def test_a_second_backfill_finds_nothing_to_do(spark, sf01):
    records, published = tables.chat_records(spark, sf01), tables.decision_records(spark, sf01)
    missing = corrections.missing_decisions(records, published)
    added = missing.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("chat-buttons").alias("topic"),
        F.lit(9).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    assert corrections.missing_decisions(records, published.union(added)).isEmpty()
    every = corrections.missing_decisions(records, published.limit(0))
    assert every.count() == decisions.chat_to_decisions(records).count()


def test_corrections_are_the_minutes_whose_winner_late_chat_changes(spark, any_dir):
    kept = decisions.kept_messages(tables.chat_messages(spark, any_dir), tables.stream_listings(spark, any_dir))
    rows = sorted((r.received_at, r.timestamp, r.id) for r in kept.select("received_at", "timestamp", "id").collect())
    minutes, newest, waiting, now = defaultdict(lambda: ([], [])), None, None, None
    for received, time, id_ in rows:
        if received != now:
            newest, waiting, now = max((x for x in (newest, waiting) if x), default=None), None, received
        start = time.replace(second=0, microsecond=0)
        late = newest is not None and start + MINUTE <= newest - dt.timedelta(seconds=5)
        minutes[start][late].append(label_of(id_))
        waiting = max(time, waiting or time)
    want = {(minute_key(m), winner(timely), len(late)) for m, (timely, late) in minutes.items() if winner(timely + late) != winner(timely)}
    got = corrections.late_decision_corrections_job(spark, any_dir).collect()
    assert {(r.key, r.on_time_sentiment, r.late_rows) for r in got} == want and len(got) == len(want) > 5
    assert {(r.key, r.value) for r in got} <= {tuple(r) for r in decisions.chat_messages_to_decisions_job(spark, any_dir).collect()}


def test_key_press_audit_names_the_first_fault_of_each_record(spark, any_dir):
    expected = {("chat-buttons", r.partition, r.offset): r for r in actions.decisions_to_actions_job(spark, any_dir).collect()}
    published = {(r.topic, r.partition, r.offset): r.timestamp for r in tables.decision_records(spark, any_dir).collect()}
    pressed = defaultdict(list)
    for r in tables.key_presses(spark, any_dir).collect():
        if None not in (r.topic, r.partition, r.offset):
            pressed[(r.topic, r.partition, r.offset)].append((r.pressed_at, r.key))
    want = {}
    for record in {*published, *pressed}:
        key = expected[record].key_press if record in expected else None
        presses = pressed.get(record, [])
        if key is None and not presses:
            continue
        first = min((at for at, _ in presses), default=None)
        delay = (first - published[record]) // dt.timedelta(milliseconds=1) if presses and record in published else None
        if key is None:
            outcome = "unexpected"
        elif len(presses) != 1:
            outcome = "repeated" if presses else "missed"
        else:
            outcome = "wrong key" if presses[0][1] != key else "late" if delay > 60_000 else "on time"
        want[record] = (key, len(presses), delay, outcome)
    got = actions.key_press_audit_job(spark, any_dir).collect()
    assert {(r.topic, r.partition, r.offset): (r.expected_key, r.presses, r.delay_ms, r.outcome) for r in got} == want
    assert len(got) == len(want) and {r.outcome for r in got} >= {"missed", "repeated", "on time", "unexpected"}


def test_votes_count_once_per_author_and_minute(spark, any_dir):
    names = {b.lower(): b for b in ("up", "down", "left", "right", "A", "B")}
    kept = decisions.kept_messages(tables.chat_messages(spark, any_dir), tables.stream_listings(spark, any_dir))
    latest = {}
    for r in kept.select("timestamp", "author", "content").collect():
        button = names.get((r.content or "").strip(" ").removeprefix("!").lower())
        if button and r.author is not None:
            place = (r.timestamp.replace(second=0, microsecond=0), r.author)
            latest[place] = max(latest.get(place, (r.timestamp, "")), (r.timestamp, button))
    minutes = defaultdict(list)
    for (start, _), (_, button) in latest.items():
        minutes[start].append(button)
    want = {(m, winner(v), Counter(v)[winner(v)], len(v)) for m, v in minutes.items()}
    got = actions.chat_votes_to_actions_job(spark, any_dir).collect()
    assert {(r.window_start, r.button, r.votes, r.voters) for r in got} == want and len(got) == len(want)
    assert all(r.key_press == {"A": "x", "B": "z"}.get(r.button, r.button) and r.window_end - r.window_start == MINUTE for r in got)


def test_model_agreement_follows_its_laws(spark, any_dir):
    from chatpulse.models import keyword_factory, short_word_factory

    def pairs(first, second):
        return {(r.label_a, r.label_b): r.records for r in decisions.model_agreement_job(spark, any_dir, first, second).collect()}

    values = [r.value for r in tables.chat_records(spark, any_dir).select("value").collect()]
    models = keyword_factory(), short_word_factory()
    texts = [None if v is None else bytes(v).decode("utf-8", "replace") for v in values]
    labels = [tuple(None if t is None else m(t)[0]["label"] for m in models) for t in texts]
    both = pairs(keyword_factory, short_word_factory)
    assert both == Counter(labels) and sum(both.values()) == len(values)
    assert {(b, a): n for (a, b), n in both.items()} == pairs(short_word_factory, keyword_factory)
    assert all(a == b for a, b in pairs(keyword_factory, keyword_factory))

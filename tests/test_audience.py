"""Audience jobs against plain Python over the stored tables."""

import datetime as dt
import hashlib
import json
import re
from collections import Counter, defaultdict

from chatpulse.plans import audience, decisions, ingest
from chatpulse.sources import tables
from chatpulse.sources.schemas import CHAT_MESSAGE
from chatpulse.streaming import visits
from chatpulse.streaming.runner import Trigger, drain
from tests.test_corrections import label_of, winner


def spoken(spark, tables_dir):
    """Messages that are no echoes."""
    return [r for r in tables.chat_messages(spark, tables_dir).collect() if not r.echo]


def test_messages_belong_to_the_last_listing_of_their_channel(spark, any_dir):
    bodies = {r.response_id: r for r in tables.stream_listings(spark, any_dir).collect()}
    listed = defaultdict(dict)
    for r in ingest.channel_directory_job(spark, any_dir).collect():
        if r.user_name:
            entry = json.loads(bodies[r.response_id].body)["data"][r.position]
            viewers = listed[r.user_name.lower()].setdefault((bodies[r.response_id].fetched_at, r.response_id), [])
            if type(entry.get("viewer_count")) is int:
                viewers.append(entry["viewer_count"])
    chat = defaultdict(list)
    for r in spoken(spark, any_dir):
        earlier = [at for at in listed.get((r.channel or "").lower(), ()) if r.timestamp and at[0] <= r.timestamp]
        if earlier:
            chat[(r.channel.lower(), max(earlier))].append(r)
    want = set()
    for channel, places in listed.items():
        order = sorted(places)
        for at, following in zip(order, [*order[1:], (None, None)]):
            rows = chat[(channel, at)]
            mood = winner([label_of(r.id) for r in rows])
            want.add((at[1], channel, at[0], following[0], max(places[at], default=None), len(rows), len({r.author for r in rows} - {None}), mood))
    got = Counter(tuple(r) for r in audience.chat_mood_per_listing_job(spark, any_dir).collect())
    assert got == Counter(want) and sum(r[5] for r in want) > 100


def test_shared_audience_counts_common_chatters(spark, any_dir):
    chatters = defaultdict(set)
    for r in spoken(spark, any_dir):
        if r.channel is not None and r.author is not None:
            chatters[r.channel.lower()].add(r.author)
    want = set()
    for a in chatters:
        for b in chatters:
            common = len(chatters[a] & chatters[b])
            if a < b and common:
                want.add((a, b, common, len(chatters[a]), len(chatters[b]), common / len(chatters[a] | chatters[b])))
    got = [tuple(r) for r in audience.shared_audience_job(spark, any_dir).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_decisive_chatters_turn_minutes_by_staying_away(spark, any_dir):
    kept = decisions.kept_messages(tables.chat_messages(spark, any_dir), tables.stream_listings(spark, any_dir))
    minutes = defaultdict(list)
    for r in kept.select("timestamp", "author", "id").collect():
        minutes[r.timestamp.replace(second=0, microsecond=0)].append((r.author, label_of(r.id)))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for rows in minutes.values():
        best = winner([label for _, label in rows])
        for author in {a for a, _ in rows} - {None}:
            own = [label for a, label in rows if a == author]
            others = winner([label for a, label in rows if a != author])
            for i, n in enumerate((len(own), 1, best in own, others != best)):
                want[author][i] += n
    got = audience.decisive_chatters_job(spark, any_dir).collect()
    assert {r.author: list(r[1:]) for r in got} == want and all(r.decisive <= r.won <= r.minutes <= r.messages for r in got)


def test_highlights_are_runs_of_minutes_above_the_usual_pace(spark, any_dir):
    ids, authors = defaultdict(lambda: defaultdict(set)), defaultdict(lambda: defaultdict(set))
    for r in spoken(spark, any_dir):
        if r.channel is not None and r.timestamp is not None:
            minute = int(r.timestamp.timestamp()) // 60
            ids[r.channel.lower()][minute].add(r.id)
            authors[r.channel.lower()][minute].add(r.author)
    want = set()
    for channel, paces in ids.items():
        before = {m: sum(len(paces[x]) for x in range(m - 60, m) if x in paces) for m in list(paces)}
        high = sorted(m for m in paces if len(paces[m]) >= 3 and len(paces[m]) * 60 > 3 * before[m])
        while high:
            run = [m for i, m in enumerate(high) if m == high[0] + i]
            high = high[len(run):]
            sizes = [len(paces[m]) for m in run]
            people = set().union(*(authors[channel][m] for m in run)) - {None}
            want.add((channel, run[0] * 60, run[-1] * 60 + 60, sum(sizes), max(sizes), before[run[0]] / 60, len(people)))
    got = [(r[0], int(r[1].timestamp()), int(r[2].timestamp()), *r[3:]) for r in audience.chat_highlights_job(spark, any_dir).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_shared_chat_names_nobody(spark, any_dir):
    def small(text):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)

    def pseudonym(name):
        return "user_" + hashlib.sha256(f"pepper|{small(name)}".encode()).hexdigest()[:16]

    rows = tables.chat_messages(spark, any_dir).collect()
    names = {small(r.author) for r in rows if r.author is not None}

    def hidden(text):
        parts = re.split("([A-Za-z0-9_]+)", text)
        for i in range(1, len(parts), 2):
            if small(parts[i]) in names or parts[i - 1].endswith("@"):
                parts[i] = pseudonym(parts[i])
        return "".join(parts)

    want = Counter((r.channel, r.timestamp, r.author and pseudonym(r.author), r.content and hidden(r.content)) for r in rows)
    shared = audience.shareable_chat(tables.chat_messages(spark, any_dir), "pepper")
    assert Counter(tuple(r) for r in shared.collect()) == want
    assert "pepper" not in shared._jdf.queryExecution().toString()


def test_names_in_mentions_and_ordinary_words(spark):
    # Made-up chatters and messages.
    rows = [("Ann", "hi @Bob and ann, annie! @@x a@Ann @"), ("the", "The end"), (None, None), ("", "é@Zoë")]
    chat = spark.createDataFrame([(None, None, *r) for r in rows], "channel string, timestamp timestamp, author string, content string")
    name = {x: "user_" + hashlib.sha256(f"s|{x}".encode()).hexdigest()[:16] for x in ("ann", "bob", "x", "the", "zo", "")}
    got = {(r.author, r.content) for r in audience.shareable_chat(chat, "s").collect()}
    assert got == {
        (name["ann"], f"hi @{name['bob']} and {name['ann']}, annie! @@{name['x']} a@{name['ann']} @"),
        (name["the"], f"{name['the']} end"), (None, None), (name[""], f"é@{name['zo']}ë"),
    }


def test_rejected_messages_are_restored_from_their_raw_line(spark, any_dir):
    listed = {r.channel for r in ingest.directory_channels_job(spark, any_dir).collect()}
    want = Counter()
    for r in spoken(spark, any_dir):
        if r.channel is not None and r.timestamp is not None:
            continue
        line = re.fullmatch(r"@([^ ]+) :([^ ]+) PRIVMSG #([^ ]+) :(.*)", r.raw_data or "", re.S)
        sent = [t[8:] for t in line[1].split(";") if t.startswith("sent-ts=")] if line else []
        channel = r.channel if r.channel is not None else line and line[3]
        millis = round(r.timestamp.timestamp() * 1000) if r.timestamp else None
        if millis is None and sent and re.fullmatch("[0-9]{1,13}", sent[-1]):
            millis = int(sent[-1])
        if channel is None or millis is None:
            want[(r.id, "lost", None, None, None, None)] += 1
        elif channel.lower() in listed:
            want[(r.id, "published", f"{channel}-{millis}", r.content, millis, channel)] += 1
        else:
            want[(r.id, "not listed", None, None, None, None)] += 1
    assert Counter(tuple(r) for r in ingest.recover_rejected_messages_job(spark, any_dir).collect()) == want
    assert {outcome for _, outcome, *_ in want} >= {"lost", "published"}


def test_visits_end_after_a_full_gap_of_silence(spark, any_dir, scratch_dir):
    times = defaultdict(list)
    for r in spoken(spark, any_dir):
        if None not in (r.channel, r.author, r.timestamp):
            times[(r.channel.lower(), r.author)].append(r.timestamp)
    gap, latest = dt.timedelta(minutes=30), max(max(t) for t in times.values()) - dt.timedelta(seconds=5)
    want = Counter()
    for who, rows in times.items():
        rows.sort()
        starts = [0, *(i for i in range(1, len(rows)) if rows[i] - rows[i - 1] >= gap), len(rows)]
        for a, b in zip(starts, starts[1:]):
            if rows[b - 1] + gap <= latest:
                want[(*who, rows[a], rows[b - 1], b - a)] += 1
    assert Counter(tuple(r) for r in visits.chat_visits_stream_job(spark, any_dir).collect()) == want


def test_a_message_exactly_one_gap_later_begins_a_visit_and_restarts_lose_none(spark, scratch_dir):
    # Made-up messages of one chatter: the third comes exactly a gap after the second, the last ones close all visits.
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    parts = [[0, 599], [1199, 1300], [9000]]
    for i, seconds in enumerate(parts):
        rows = [{"id": str(s), "channel": "C", "author": "a", "timestamp": start + dt.timedelta(seconds=s)} for s in seconds]
        spark.createDataFrame([tuple(r.get(f.name) for f in CHAT_MESSAGE.fields) for r in rows], CHAT_MESSAGE).coalesce(1).write.parquet(f"{scratch_dir}/in/part={i}")
        source = tables.read_stream_folder(spark, f"{scratch_dir}/in", tables.CHAT_MESSAGES).drop("part")
        drain(visits.start_chat_visits(source, f"{scratch_dir}/out", f"{scratch_dir}/cp", Trigger(final=i == 2), "10 minutes"))
    got = [((r.visit_start - start.replace(tzinfo=None)).seconds, (r.visit_end - start.replace(tzinfo=None)).seconds, r.messages) for r in spark.read.parquet(f"{scratch_dir}/out").collect()]
    assert sorted(got) == [(0, 599, 2), (1199, 1300, 2)]

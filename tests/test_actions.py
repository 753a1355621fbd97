import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

from chatpulse.plans import actions as plans

KEYS = {"up": "up", "down": "down", "left": "left", "right": "right", "A": "x", "B": "z"}


def _rows(tables_dir):
    return pq.read_table(f"{tables_dir}/decision_records.parquet").to_pylist()


def _dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _brute(tables_dir):
    actions, rejects = {}, {}
    for r in _rows(tables_dir):
        key, value = _dec(r["key"]), _dec(r["value"])
        pk = (r["partition"], r["offset"])
        if value is None:
            rejects[pk] = (key, value, "null value")
            continue
        try:
            obj = json.loads(value)
        except ValueError:
            rejects[pk] = (key, value, "invalid json")
            continue
        if not isinstance(obj, dict):
            rejects[pk] = (key, value, "not an object")
            continue
        s = obj.get("avg_sentiment")
        b = obj.get("button")
        s = s if isinstance(s, str) else None
        b = b if isinstance(b, str) else None
        actions[pk] = (key, s, b, KEYS.get(b))
    return actions, rejects


def test_actions_and_rejects_match_python_json(spark, any_dir):
    want_actions, want_rejects = _brute(any_dir)
    got_actions = {
        (r.partition, r.offset): (r.window_key, r.avg_sentiment, r.button, r.key_press)
        for r in plans.decisions_to_actions_job(spark, any_dir).collect()
    }
    got_rejects = {
        (r.partition, r.offset): (r.key, r.value, r.reason) for r in plans.malformed_decisions_job(spark, any_dir).collect()
    }
    assert got_actions == want_actions
    assert got_rejects == want_rejects


def test_odd_payloads(spark):
    from chatpulse.operators.decisions import decisions_to_actions, malformed_decisions

    # Made-up payloads: field order, spacing, wrong types and cut-off JSON.
    values = [
        b'{ "button" : "B", "avg_sentiment" : "negative" }',
        b'{"avg_sentiment":null,"button":"L"}',
        b"{}",
        b'{"button": 3}',
        b"[1]",
        b'{"avg_sentiment":"neu',
        None,
        b'{"button":"a\xff"}',
        b'{"button":"up","button":"B"}',
    ]
    df = spark.createDataFrame(
        [(b"k", v, "t", 0, i, None, 0) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    got = {r.offset: (r.avg_sentiment, r.button, r.key_press) for r in decisions_to_actions(df).collect()}
    assert got == {
        0: ("negative", "B", "z"),
        1: (None, "L", None),
        2: (None, None, None),
        3: (None, None, None),
        7: (None, "a�", None),
        8: (None, "B", "z"),
    }
    reasons = {r.offset: r.reason for r in malformed_decisions(df).collect()}
    assert reasons == {4: "not an object", 5: "invalid json", 6: "null value"}


def test_duplicate_audit_matches_brute_force(spark, any_dir):
    groups = defaultdict(list)
    for r in _rows(any_dir):
        key = _dec(r["key"])
        if key is not None:
            groups[key].append((_dec(r["value"]), r["timestamp"]))
    want = {}
    for key, items in groups.items():
        if len(items) >= 2:
            payloads = len({v for v, _ in items})
            want[key] = (len(items), payloads, payloads > 1)
    got = {r.window_key: (r.copies, r.payloads, r.conflicting) for r in plans.duplicate_decisions_audit_job(spark, any_dir).collect()}
    assert got == want


def _within_rank_bounds(values, q, reported):
    values = sorted(values)
    n = len(values)
    lo = min(max(math.ceil((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1] <= reported <= values[hi - 1]


def test_delay_percentiles_within_rank_bounds(spark, any_dir):
    import datetime as dt
    import re

    pattern = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})_(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})$")
    hours = defaultdict(list)
    for r in _rows(any_dir):
        key = _dec(r["key"])
        m = pattern.match(key or "")
        if not m:
            continue
        end = dt.datetime.strptime(m.group(2), "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        delay = (r["timestamp"] - end) // dt.timedelta(milliseconds=1)
        hours[end.replace(minute=0, second=0)].append(delay)
    got = plans.decision_delay_percentiles_job(spark, any_dir).collect()
    assert len(got) == len(hours)
    for row in got:
        values = hours[row.hour_start.replace(tzinfo=dt.timezone.utc)]
        assert row.decisions == len(values)
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            assert _within_rank_bounds(values, q, v)

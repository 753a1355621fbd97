import pytest

from chatpulse.plans import decisions as plans
from tests.oracle import assert_same_rows

CASES = [
    (plans.chat_to_decisions_job, plans.CHAT_TO_DECISIONS_SQL),
    (plans.dominant_sentiment_per_minute_job, plans.DOMINANT_SENTIMENT_PER_MINUTE_SQL),
    (plans.sentiment_counts_per_minute_job, plans.SENTIMENT_COUNTS_PER_MINUTE_SQL),
    (plans.tied_windows_job, plans.TIED_WINDOWS_SQL),
    (plans.replay_decisions_from_keys_job, plans.REPLAY_DECISIONS_FROM_KEYS_SQL),
    (plans.chat_messages_to_decisions_job, plans.CHAT_MESSAGES_TO_DECISIONS_SQL),
    (plans.chat_messages_to_actions_job, plans.CHAT_MESSAGES_TO_ACTIONS_SQL),
    (plans.chat_to_decisions_per_channel_job, plans.CHAT_TO_DECISIONS_PER_CHANNEL_SQL),
    (plans.channel_sentiment_per_hour_job, plans.CHANNEL_SENTIMENT_PER_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


def test_model_label_mix_matches_the_model_per_record(spark, sf01):
    import datetime as dt
    from collections import Counter

    import pyarrow.parquet as pq

    from chatpulse.models import KeywordSentiment

    model = KeywordSentiment()
    want = Counter()
    for r in pq.read_table(f"{sf01}/chat_records.parquet").to_pylist():
        if r["timestamp"] is None:
            continue
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        label = None if text is None else model(text)[0]["label"]
        want[(r["timestamp"].replace(second=0, microsecond=0), label)] += 1
    got = Counter()
    for row in plans.model_sentiment_counts_per_minute_job(spark, sf01).collect():
        got[(row.window_start.replace(tzinfo=dt.timezone.utc), row.sentiment)] += row["count"]
    assert got == want


def test_channel_sentiment_per_hour_matches_brute_force(spark, any_dir):
    import datetime as dt
    import hashlib
    import re
    from collections import Counter

    import pyarrow.parquet as pq

    labels = ["positive", "negative", "neutral"]
    want = Counter()
    for r in pq.read_table(f"{any_dir}/chat_records.parquet").to_pylist():
        if r["timestamp"] is None:
            continue
        ident = f"0|{r['topic']}|{r['partition']}|{r['offset']}"
        label = labels[int(hashlib.md5(ident.encode()).hexdigest()[:8], 16) % 3]
        key = None if r["key"] is None else bytes(r["key"]).decode("utf-8", "replace")
        m = re.match(r"(?s)^(.*)-([0-9]+)$", key or "")
        channel = m.group(1) if m else None
        want[(channel, r["timestamp"].replace(minute=0, second=0, microsecond=0), label)] += 1
    got = Counter()
    for row in plans.channel_sentiment_per_hour_job(spark, any_dir).collect():
        got[(row.channel, row.hour_start.replace(tzinfo=dt.timezone.utc), row.sentiment)] += row["count"]
    assert got == want

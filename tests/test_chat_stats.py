import datetime as dt
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from chatpulse.plans import chat_stats as plans
from tests.oracle import assert_same_rows

CASES = [
    (plans.most_common_message_per_minute_job, plans.MOST_COMMON_MESSAGE_PER_MINUTE_SQL),
    (plans.most_active_author_per_minute_job, plans.MOST_ACTIVE_AUTHOR_PER_MINUTE_SQL),
    (plans.channel_counts_per_minute_job, plans.CHANNEL_COUNTS_PER_MINUTE_SQL),
    (plans.late_arrival_audit_job, plans.LATE_ARRIVAL_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)


def _messages(tables_dir):
    return pq.read_table(f"{tables_dir}/chat_messages.parquet").to_pylist()


def test_late_arrival_with_many_partitions(spark, sf01):
    from chatpulse.operators.audits import late_arrival_audit
    from chatpulse.sources import tables

    few = {r.window_start: tuple(r) for r in late_arrival_audit(tables.chat_messages(spark, sf01), 1).collect()}
    many = {r.window_start: tuple(r) for r in late_arrival_audit(tables.chat_messages(spark, sf01), 37).collect()}
    assert few == many
    assert sum(r[3] for r in few.values()) > 0


def test_approx_mode_within_error_bound(spark, any_dir):
    windows = defaultdict(Counter)
    for r in _messages(any_dir):
        if r["timestamp"] is None or r["content"] is None:
            continue
        start = r["timestamp"].replace(second=0, microsecond=0)
        windows[start][r["content"]] += 1
    got = plans.approx_most_common_message_per_minute_job(spark, any_dir).collect()
    assert len(got) == len(windows)
    for row in got:
        counts = windows[row.window_start.replace(tzinfo=dt.timezone.utc)]
        n = sum(counts.values())
        assert counts[row.avg_content] >= max(counts.values()) - 0.01 * n
        assert abs(row["count"] - counts[row.avg_content]) <= 0.01 * n


def test_approx_mode_of_long_windows_is_within_one_percent(spark, sf01):
    from chatpulse.operators.sketches import approx_most_common_in_window
    from chatpulse.sources import tables

    got = approx_most_common_in_window(tables.chat_messages(spark, sf01), "content", "1 day").collect()
    windows = defaultdict(Counter)
    for r in _messages(sf01):
        if r["timestamp"] is not None and r["content"] is not None:
            windows[r["timestamp"].replace(hour=0, minute=0, second=0, microsecond=0)][r["content"]] += 1
    assert len(got) == len(windows)
    for row in got:
        counts = windows[row.window_start.replace(tzinfo=dt.timezone.utc)]
        assert counts[row.avg_content] >= max(counts.values()) - 0.01 * sum(counts.values())


def test_arrival_delay_percentiles_within_rank_bounds(spark, any_dir):
    groups = defaultdict(list)
    for r in _messages(any_dir):
        if r["channel"] is None or r["timestamp"] is None:
            continue
        groups[r["channel"]].append((r["received_at"] - r["timestamp"]) // dt.timedelta(milliseconds=1))
    got = plans.arrival_delay_percentiles_job(spark, any_dir).collect()
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[row.channel])
        n = len(values)
        assert row.messages == n
        assert row.late_share == pytest.approx(sum(v > 5000 for v in values) / n)
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= v <= values[hi - 1]


def test_late_arrival_audit_survives_a_failed_task(spark, sf01):
    import pandas as pd
    from pyspark import TaskContext
    from pyspark.sql import functions as F

    from chatpulse.operators.audits import late_arrival_audit
    from chatpulse.sources import tables

    @F.pandas_udf("boolean")
    def keep_all(ids: pd.Series) -> pd.Series:
        ctx = TaskContext.get()
        if ctx is not None and ctx.partitionId() == 0 and ctx.attemptNumber() == 0:
            # A made-up task failure, to check that the retried task gives the same rows.
            raise RuntimeError("task failure injected by the test")
        return ids.notna() | ids.isna()

    messages = tables.chat_messages(spark, sf01)
    clean = sorted(map(tuple, late_arrival_audit(messages, 5).collect()))
    retried = sorted(map(tuple, late_arrival_audit(messages.where(keep_all("id")), 5).collect()))
    assert retried == clean

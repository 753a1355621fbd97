import json

import pyarrow.parquet as pq
import pytest

from chatpulse.operators.records import records_from_offsets
from chatpulse.plans import records as plans
from chatpulse.sources import tables
from tests.oracle import assert_same_rows


def _records(tables_dir):
    return pq.read_table(f"{tables_dir}/chat_records.parquet").to_pylist()


def _dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def test_decode_matches_python_replacement(spark, any_dir):
    want = {(r["partition"], r["offset"]): (_dec(r["key"]), _dec(r["value"])) for r in _records(any_dir)}
    got = {(r.partition, r.offset): (r.key, r.value) for r in plans.decode_chat_records_job(spark, any_dir).collect()}
    assert got == want


def test_event_time_matches_cross_check_sql(spark, sf01):
    assert_same_rows(plans.chat_records_event_time_job(spark, sf01), sf01, plans.CHAT_RECORDS_EVENT_TIME_SQL)


def test_invalid_payloads_match_python(spark, any_dir):
    want = {}
    for r in _records(any_dir):
        v = r["value"]
        if v is None:
            continue
        try:
            bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            text = bytes(v).decode("utf-8", "replace")
            valid_fffd = bytes(v).decode("utf-8", "ignore").count("�")
            want[(r["partition"], r["offset"])] = (text, text.count("�") - valid_fffd)
    got = {(r.partition, r.offset): (r.repaired, r.bad_sequences) for r in plans.invalid_payload_records_job(spark, any_dir).collect()}
    assert want and got == want


@pytest.mark.parametrize(
    "starts",
    [{}, {0: -2, 1: -1, 2: 5, 3: 10**12, 4: -5, 5: 0}, {0: 3}],
)
def test_from_offsets_matches_brute_force(spark, any_dir, starts):
    rows = _records(any_dir)
    def keep(r):
        s = starts.get(r["partition"], -2)
        return s == -2 or (s != -1 and r["offset"] >= s)
    want = sorted((r["partition"], r["offset"]) for r in rows if keep(r))
    got = sorted((r.partition, r.offset) for r in records_from_offsets(tables.chat_records(spark, any_dir), starts).collect())
    assert got == want


def test_key_parsing_edge_cases(spark):
    from chatpulse.operators.records import records_event_time

    # Made-up keys covering the formats other producers use.
    keys = [b"a-b-1708194660767", b"chan-12x", b"deadbeef", None, b"c-99999999999999999999", b"-5", b"x-0001"]
    df = spark.createDataFrame(
        [(k, b"v", "t", 0, i, None, 0) for i, k in enumerate(keys)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    got = {r.offset: (r.channel, r.key_millis, r.time_source) for r in records_event_time(df).collect()}
    assert got[0] == ("a-b", 1708194660767, "key")
    assert got[1] == (None, None, "record")
    assert got[2] == (None, None, "record")
    assert got[3] == (None, None, "record")
    assert got[4] == (None, None, "record")
    assert got[5] == ("", 5, "key")
    assert got[6] == ("x", 1, "key")
    assert json.dumps(got[0])

"""Physical-plan properties the jobs are designed to have."""

from chatpulse.models import keyword_factory
from chatpulse.plans import decisions, feed, ingest
from chatpulse.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _python_nodes(plan: str) -> int:
    return sum(plan.count(node) for node in ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas"))


def test_flagship_reads_four_columns_and_shuffles_once(spark, sf01):
    plan = _plan(decisions.chat_to_decisions(tables.chat_records(spark, sf01)))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert _python_nodes(plan) == 0


def test_seeded_labels_and_buttons_stay_in_the_jvm(spark, sf01):
    raw = decisions.chat_messages_to_decisions(tables.chat_messages(spark, sf01), tables.stream_listings(spark, sf01))
    assert _python_nodes(_plan(raw)) == 0
    for job in (decisions.chat_to_decisions_per_channel_job, feed.random_sentiment_job):
        assert _python_nodes(_plan(job(spark, sf01))) == 0


def test_model_labels_use_one_arrow_python_step(spark, sf01):
    plan = _plan(decisions.chat_to_decisions(tables.chat_records(spark, sf01), factory=keyword_factory))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_ingest_never_shuffles_the_chat(spark, sf01):
    plan = _plan(ingest.ingest_chat(tables.chat_messages(spark, sf01), tables.stream_listings(spark, sf01))[0])
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "IsNotNull(channel)" in plan and "IsNotNull(timestamp)" in plan


def test_total_order_has_no_single_partition_step_over_rows(spark, sf01):
    plan = _plan(feed.order_by_event_time_job(spark, sf01))
    rows_side = plan.split("BroadcastExchange")[0]
    assert "SinglePartition" not in rows_side

import os

from chatpulse.__main__ import batch_jobs, run
from chatpulse.operators.distilling import term_weights_factory


def test_every_batch_job_is_listed():
    jobs = batch_jobs()
    assert {"chat_to_decisions", "ingest_chat", "decisions_to_actions", "scored_log_lines"} <= set(jobs)
    assert {"chat_archive", "shared_audience", "late_decision_corrections", "distilled_sentiment_model"} <= set(jobs)


def test_what_later_runs_need_is_kept_beside_the_output(spark, sf001, scratch_dir):
    run(spark, "distilled_sentiment_model", sf001, scratch_dir)
    archive = os.path.join(scratch_dir, "archive")
    for again in ("first", "second"):
        run(spark, "chat_archive", sf001, os.path.join(scratch_dir, again), archive_dir=archive)
    factory = term_weights_factory(spark, os.path.join(scratch_dir, "distilled_sentiment_model_model"))
    assert factory()("gg")[0]["label"] == "positive"
    first, second = (spark.read.parquet(os.path.join(scratch_dir, again, "chat_archive")).count() for again in ("first", "second"))
    assert first == second > 0 and os.listdir(archive)


def test_run_writes_output_and_rejects(spark, sf001, scratch_dir):
    run(spark, "ingest_chat", sf001, scratch_dir)
    run(spark, "incoming_log_lines", sf001, scratch_dir)
    assert spark.read.parquet(os.path.join(scratch_dir, "ingest_chat", "records")).count() > 0
    assert spark.read.parquet(os.path.join(scratch_dir, "ingest_chat", "rejects")).columns[-1] == "reason"
    run(spark, "decisions_to_actions", sf001, scratch_dir)
    assert spark.read.parquet(os.path.join(scratch_dir, "decisions_to_actions_rejects")).columns[-1] == "reason"
    lines = spark.read.text(os.path.join(scratch_dir, "incoming_log_lines_lines"))
    assert lines.first().value.startswith("IN: CHAT_TIME_STAMP: ")


def test_scored_log_is_written_in_feed_order(spark, sf001, scratch_dir):
    import glob

    run(spark, "scored_log_lines", sf001, scratch_dir)
    lines = []
    for part in sorted(glob.glob(os.path.join(scratch_dir, "scored_log_lines_lines", "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    stamps = [line.split(" CURRENT_TIME_STAMP")[0] for line in lines]
    assert len(lines) > 10 and stamps == sorted(stamps)


def test_stream_once_over_a_folder(spark, sf01, scratch_dir):
    import argparse

    from chatpulse.__main__ import stream
    from chatpulse.plans import decisions
    from chatpulse.sources import tables

    source = os.path.join(scratch_dir, "incoming")
    tables.chat_records(spark, sf01).write.parquet(source)
    args = argparse.Namespace(job="decisions", source_dir=source, out_dir=os.path.join(scratch_dir, "out"), once=True, final=True, interval="1 second", seed=None)
    for query in stream(spark, args):
        query.awaitTermination()
    written = spark.read.parquet(os.path.join(scratch_dir, "out", "decisions"))
    assert 0 < written.count() <= decisions.chat_to_decisions_job(spark, sf01).count()

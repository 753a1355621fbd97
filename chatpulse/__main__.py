"""Command line: batch jobs over a folder of tables, and the long-running streams.

    python -m chatpulse list
    python -m chatpulse run <job> <tables_dir> <out_dir> [--seed N]
    python -m chatpulse stream decisions <source_dir> <out_dir> [--interval 10s] [--once]
    python -m chatpulse stream ingest <source_dir> <out_dir> --listings <tables_dir> [--once]
    python -m chatpulse stream actions <source_dir> <out_dir> [--once]
    python -m chatpulse stream decisions-kafka --bootstrap HOST:PORT --chat-topic T
        --decision-topic T --checkpoint DIR [--username-env NAME --password-env NAME]

Folder streams read Parquet files of the table's schema as they land in
``source_dir`` and keep sinks and checkpoints under ``out_dir``.

``--once`` handles what has arrived and stops. Minutes completed by a run's last rows are
written by the next run, so the runs together write what a single one without a stop
would. Add ``--final`` where no more input will come: it writes those minutes at once.

Outputs are new Parquet folders; jobs with a ``line`` column also write a text
folder. ``ingest_chat`` writes ``records`` and ``rejects`` folders; the
action job writes its rejects beside its output.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from chatpulse.plans import actions, archive, audience, chat_stats, corrections, decisions, distilling, feed, ingest, records
from chatpulse.session import use_utc
from chatpulse.sources import tables

JOB_MODULES = (decisions, ingest, records, actions, chat_stats, feed, archive, audience, corrections, distilling)


def batch_jobs() -> dict:
    """Every batch job by name (its function name without ``_job``)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name.removesuffix("_job")] = fn
    return jobs


def run(spark: SparkSession, job: str, tables_dir: str, out_dir: str, seed: int | None = None, archive_dir: str | None = None) -> None:
    """Run one batch job and write its output (and rejects, where it has them) under ``out_dir``."""
    fn = batch_jobs()[job]
    takes = inspect.signature(fn).parameters
    kwargs = {"seed": seed} if seed is not None and "seed" in takes else {}
    # What later runs need is kept beside the output, unless an archive is to grow elsewhere.
    kept = {"archive_dir": archive_dir or f"{out_dir}/{job}_archive", "model_dir": f"{out_dir}/{job}_model"}
    kwargs |= {name: path for name, path in kept.items() if name in takes}
    if "out_dir" in takes:
        df = fn(spark, tables_dir, out_dir=f"{out_dir}/{job}", **kwargs)
    else:
        df = tables.written(fn(spark, tables_dir, **kwargs), f"{out_dir}/{job}")
    if "line" in df.columns:
        order = ("position",) if "position" in df.columns else ()
        feed.write_lines(df, f"{out_dir}/{job}_lines", order)


def stream(spark: SparkSession, args: argparse.Namespace) -> list:
    """Start one of the long-running streams; returns its queries."""
    from chatpulse.sources.kafka import KafkaConnection
    from chatpulse.streaming import actions as actions_stream
    from chatpulse.streaming import decisions as decisions_stream
    from chatpulse.streaming import ingest as ingest_stream
    from chatpulse.streaming import live
    from chatpulse.streaming.runner import Trigger

    trigger = Trigger(final=args.final) if args.once else Trigger(processing_time=args.interval)
    out = args.out_dir
    if args.job == "decisions":
        source = tables.read_stream_folder(spark, args.source_dir, tables.CHAT_RECORDS)
        return [decisions_stream.start_decisions_to_folder(source, f"{out}/decisions", f"{out}/_checkpoints/decisions", args.seed or 0, trigger)]
    if args.job == "ingest":
        source = tables.read_stream_folder(spark, args.source_dir, tables.CHAT_MESSAGES)
        listings = tables.stream_listings(spark, args.listings)
        return list(ingest_stream.start_ingest(source, listings, f"{out}/records", f"{out}/rejects", f"{out}/_checkpoints", trigger))
    if args.job == "actions":
        source = tables.read_stream_folder(spark, args.source_dir, tables.DECISION_RECORDS)
        return list(actions_stream.start_actions(source, f"{out}/actions", f"{out}/rejects", f"{out}/_checkpoints", trigger))
    if args.job == "decisions-kafka":
        import os

        user = os.environ.get(args.username_env) if args.username_env else None
        password = os.environ.get(args.password_env) if args.password_env else None
        conn = KafkaConnection(args.bootstrap, user, password)
        return [live.start_chat_to_decisions_live(spark, conn, args.chat_topic, args.decision_topic, args.checkpoint, args.seed or 0, args.interval)]
    raise SystemExit(f"unknown stream {args.job}")


def main(argv: list[str] | None = None) -> None:
    """Command-line entry: ``list`` or ``run``."""
    parser = argparse.ArgumentParser(prog="chatpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    runner = sub.add_parser("run")
    runner.add_argument("job")
    runner.add_argument("tables_dir")
    runner.add_argument("out_dir")
    runner.add_argument("--seed", type=int, default=None)
    runner.add_argument("--archive-dir")
    streamer = sub.add_parser("stream")
    streamer.add_argument("job", choices=["decisions", "ingest", "actions", "decisions-kafka"])
    streamer.add_argument("source_dir", nargs="?")
    streamer.add_argument("out_dir", nargs="?")
    streamer.add_argument("--listings")
    streamer.add_argument("--interval", default="10 seconds")
    streamer.add_argument("--once", action="store_true")
    streamer.add_argument("--final", action="store_true")
    streamer.add_argument("--seed", type=int, default=None)
    streamer.add_argument("--bootstrap")
    streamer.add_argument("--chat-topic")
    streamer.add_argument("--decision-topic")
    streamer.add_argument("--checkpoint")
    streamer.add_argument("--username-env")
    streamer.add_argument("--password-env")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(batch_jobs()):
            print(name)
        return
    spark = SparkSession.builder.appName(f"chatpulse-{args.job}").getOrCreate()
    use_utc(spark)
    if args.command == "stream":
        for query in stream(spark, args):
            query.awaitTermination()
        return
    run(spark, args.job, args.tables_dir, args.out_dir, args.seed, args.archive_dir)


if __name__ == "__main__":
    main()

"""Run jobs and reports on a data lake of language-model call telemetry."""

from __future__ import annotations

import logging
import os
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.audits import charges
from meterlake.operators.encoding import encode_bronze_messages, encode_call_messages
from meterlake.operators.events import Events
from meterlake.operators.validation import get_accepted_events, check
from meterlake.plans import end_to_end, erasure, incremental, maintenance, retention
from meterlake.plans.analyses import ANALYSES
from meterlake.plans.redrive import redrive
from meterlake.plans.transform import transform
from meterlake.queries import catalog
from meterlake.reports import budgets, dashboard, rate_limits
from meterlake.schemas import CALL_LOG_SCHEMA, TopicNames, to_ddl
from meterlake.session import build_session
from meterlake.sources.archive import Archive
from meterlake.sources.kafka import KafkaTopics
from meterlake.sources.lake import Lake
from meterlake.sources.object_store import ObjectStore
from meterlake.sources.snapshot import load_report_data
from meterlake.sources.topics import FolderTopics, TriggerConfig, Topics
from meterlake.streaming import (
    daily_close,
    dedup,
    error_windows,
    live_gold,
    pairing,
    quota,
    visits,
)
from meterlake.streaming.ingest import run_ingest

VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "figures": dashboard.headline_figures,
    "details": dashboard.details,
    "latest": dashboard.latest,
    "latency": dashboard.latency_matrix,
    "cost": dashboard.cost_matrix,
    "models": dashboard.model_list,
}
LIVE_JOBS = ("gold", "close", "sessions", "dedup", "errors", "quota", "visits")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or in a new one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    args.run(spark or build_session(f"meterlake {args.command}"), args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a call log as prompt and response messages."""
    topics = _build_topics(args)
    topics.publish(encode_call_messages(_read_call_log(spark, args), topics.names))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Republish all Bronze events as messages."""
    topics = _build_topics(args)
    topics.publish(encode_bronze_messages(_lake(spark, args).bronze(), topics.names))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate and redact messages, and store them in Bronze."""
    run_ingest(
        _build_topics(args),
        _lake(spark, args),
        _build_pacing(args),
        args.run_no,
        _create_stop_event(args),
    )


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver and Gold from all of Bronze."""
    transform(_lake(spark, args))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the days in Silver and Gold affected by recent arrivals."""
    lake = _lake(spark, args)
    days = incremental.refresh(lake, lake.bronze(), args.since, args.load_no)
    print(f"Days rewritten: {len(days)}")


def _run(spark: SparkSession, args: Namespace) -> None:
    """Publish a call log if one is given, ingest, transform, and show the detail table."""
    calls = _read_call_log(spark, args) if args.calls else None
    _write_or_show(
        end_to_end.run_all(_lake(spark, args), _build_topics(args), calls), args
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Show a dashboard view."""
    gold = load_report_data(_lake(spark, args).gold, args.snapshot)
    in_range = gold.where(
        col("day").between(args.first.isoformat(), args.last.isoformat())
    )
    _write_or_show(
        VIEWS[args.view](dashboard.select_models(in_range, args.models)), args
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the "gold" view. The default query returns cost by day and model."""
    _write_or_show(
        dashboard.query_gold(_lake(spark, args).gold.read(), args.text), args
    )


def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Run a report or an audit on the lake's tables."""
    _write_or_show(ANALYSES[args.name](_lake(spark, args)), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a folder of exported tables."""
    _write_or_show(catalog()[args.name](spark, args.archive), args)


def _live(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the topics."""
    lake = _lake(spark, args)
    topics = _build_topics(args)
    messages = topics.stream(spark, _build_pacing(args))
    events = Events.unstack(get_accepted_events(check(messages, topics.names)))
    close = daily_close.DailyClose(lake, timedelta(hours=args.lateness_hours))
    job_factories = {
        "gold": lambda: live_gold.maintain_live_gold(messages, lake, topics.names),
        "close": lambda: close.job(messages, topics.names),
        "sessions": lambda: pairing.join_streams(events, lake),
        "dedup": lambda: dedup.deduplicate_responses(events.responses, lake),
        "errors": lambda: error_windows.monitor_errors(
            events.responses, lake, args.partitions
        ),
        "quota": lambda: quota.monitor_quotas(events.responses, lake, args.quota),
        "visits": lambda: visits.track_visits(events.prompts, lake),
    }
    job_factories[args.job]().run(_build_pacing(args), _create_stop_event(args))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Append events to Bronze from an archive or from another writer's Bronze tables."""
    lake = _lake(spark, args)
    if args.archive:
        maintenance.backfill(lake, Archive(spark, args.archive).events())
    else:
        print(f"Values that did not convert: {maintenance.migrate(lake, args.drifted)}")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in Bronze, or in the named tables."""
    lake = _lake(spark, args)
    for table in (
        map(lake.stored_table, args.tables) if args.tables else lake.stores().values()
    ):
        print(
            f"Folders of {table.path} compacted: {maintenance.compact(table, args.before)}"
        )


def _scrub(spark: SparkSession, args: Namespace) -> None:
    """Scrub the Bronze prompts that were flagged as leaking PII."""
    lake = _lake(spark, args)
    responses = lake.responses.read_or_empty().where(
        f"arrival_date >= DATE'{args.since}'"
    )
    partition_count = maintenance.scrub_leaked_pii(lake.prompts, responses, args.before)
    print(f"Folders scrubbed: {partition_count}")


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the listed users' events from Bronze and Silver, and update Gold."""
    erasure_requests = spark.read.parquet(args.requests)
    print(f"Events erased: {erasure.erase_users(_lake(spark, args), erasure_requests)}")


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Delete expired calls from Bronze and Silver, and freeze the corresponding days in Gold."""
    retention.apply_retention(_lake(spark, args), args.cut_off)


def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Refetch rejected messages, repair known errors, and store those that pass validation."""
    recovered = redrive(
        _lake(spark, args), _build_topics(args).read(spark), args.run_no
    )
    print(f"Messages recovered: {recovered}")


def _charges(spark: SparkSession, args: Namespace) -> None:
    """Update the price list from a call log if one is given, and check each charge against it."""
    lake = _lake(spark, args)
    if args.calls:
        lake.prices.overwrite_folders(
            charges.build_price_list(_read_call_log(spark, args))
        )
    _write_or_show(
        charges.audit_charges(lake.responses.read(), lake.prices.read()), args
    )


def _budgets(spark: SparkSession, args: Namespace) -> None:
    """Compare each team's spending with its monthly budget."""
    costs = budgets.compute_daily_team_costs(_lake(spark, args).silver.read())
    _write_or_show(
        budgets.compute_budget_alerts(costs, spark.read.parquet(args.budgets)), args
    )


def _rate_limit(spark: SparkSession, args: Namespace) -> None:
    """Simulate a per-user rate limit on a call log."""
    refill_interval = timedelta(seconds=args.refill_seconds)
    _write_or_show(
        rate_limits.replay_rate_limit(
            _read_call_log(spark, args), args.allowance, refill_interval
        ),
        args,
    )


def _lake(spark: SparkSession, args: Namespace) -> Lake:
    if not args.endpoint:
        return Lake(spark, args.root)
    bucket, _, prefix = args.root.split("://")[-1].partition("/")
    credentials = map(os.environ.get, ("METERLAKE_ACCESS_KEY", "METERLAKE_SECRET_KEY"))
    return ObjectStore(bucket, args.endpoint, *credentials).lake(spark, prefix)


def _build_topics(args: Namespace) -> Topics:
    names = TopicNames(args.prompts_topic, args.responses_topic)
    if args.brokers:
        return KafkaTopics(args.brokers, names)
    return FolderTopics(args.topics_folder, names)


def _read_call_log(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(to_ddl(CALL_LOG_SCHEMA)).parquet(args.calls)


def _build_pacing(args: Namespace) -> TriggerConfig:
    return TriggerConfig(args.batch_size, args.flush_seconds, args.drain)


def _create_stop_event(args: Namespace) -> Event:
    """Return an event set on SIGINT or SIGTERM, unless ``--drain`` makes the job stop by itself."""
    stop_event = Event()
    if not args.drain:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    lake, topics, trigger, output, maintenance_opts = _build_parent_parsers()
    parser = ArgumentParser(prog="meterlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("publish", _publish, topics).add_argument(
        "--calls", required=True, help="Parquet log"
    )
    add_command("ingest", _ingest, lake, topics, trigger).add_argument(
        "--run-no", type=int
    )
    add_command("transform", _transform, lake)
    add_command("run", _run, lake, topics, output).add_argument(
        "--calls", help="Parquet log"
    )

    refresh = add_command("refresh", _refresh, lake)
    refresh.add_argument(
        "--since", type=date.fromisoformat, required=True, help="arrival date"
    )
    refresh.add_argument(
        "--load-no", type=int, default=0, help="label of the replaced sessions"
    )

    report = add_command("report", _report, lake, output)
    report.add_argument("view", choices=VIEWS, nargs="?", default="figures")
    report.add_argument("--models", nargs="*", help="default: all")
    report.add_argument(
        "--first", type=date.fromisoformat, default=date.min, help="first day"
    )
    report.add_argument(
        "--last", type=date.fromisoformat, default=date.max, help="last day"
    )
    report.add_argument(
        "--snapshot", help="a file to read instead of Gold, if it exists"
    )

    sql = add_command("sql", _sql, lake, output)
    sql.add_argument("text", nargs="?", default=dashboard.COST_BY_DAY_AND_MODEL)
    add_command("analyze", _analyze, lake, output).add_argument(
        "name", choices=ANALYSES
    )

    query = add_command("query", _query, output)
    query.add_argument(
        "name", choices=catalog(), metavar="NAME", help="see docs/queries.md"
    )
    query.add_argument("--archive", required=True, help="a folder of exported tables")

    live = add_command("live", _live, lake, topics, trigger)
    live.add_argument("job", choices=LIVE_JOBS)
    live.add_argument(
        "--quota", type=int, default=quota.DAILY_QUOTA, help="daily tokens per user"
    )
    partitions = error_windows.STATE_PARTITIONS
    live.add_argument(
        "--partitions", type=int, default=partitions, help="of the errors' state"
    )
    lateness = daily_close.ALLOWED_LATENESS / timedelta(hours=1)
    live.add_argument(
        "--lateness-hours", type=float, default=lateness, help="until a day closes"
    )

    source = add_command("backfill", _backfill, lake).add_mutually_exclusive_group(
        required=True
    )
    source.add_argument("--archive", help="a folder of exported tables")
    source.add_argument(
        "--drifted", help="a folder with prompts/ and responses/ of mixed schemas"
    )

    add_command("replay", _replay, lake, topics)
    tables_help = (
        "such as live/unique_responses, whose job must be stopped; default: Bronze"
    )
    add_command("compact", _compact, lake, maintenance_opts).add_argument(
        "tables", nargs="*", help=tables_help
    )

    scrub = add_command("scrub", _scrub, lake, maintenance_opts)
    since_help = "heed only the flags that arrived from this date on"
    scrub.add_argument(
        "--since", type=date.fromisoformat, default=date.min, help=since_help
    )

    erase = add_command("erase", _erase, lake)
    erase.add_argument(
        "--requests", required=True, help="Parquet table with a user_id column"
    )
    expire = add_command("expire", _expire, lake)
    expire.add_argument(
        "--cut-off", type=date.fromisoformat, required=True, help="first day kept"
    )
    add_command("redrive", _redrive, lake, topics).add_argument("--run-no", type=int)

    add_command("charges", _charges, lake, output).add_argument(
        "--calls", help="Parquet log"
    )
    budgets_help = "Parquet table of team, month_start and budget_usd"
    budget_alerts = add_command("budgets", _budgets, lake, output)
    budget_alerts.add_argument("--budgets", required=True, help=budgets_help)
    rate_limit = add_command("rate-limit", _rate_limit, output)
    rate_limit.add_argument("--calls", required=True, help="Parquet log")
    rate_limit.add_argument(
        "--allowance", type=int, default=rate_limits.BUCKET_CAPACITY
    )
    rate_limit.add_argument(
        "--refill-seconds",
        type=float,
        default=rate_limits.REFILL_INTERVAL.total_seconds(),
    )
    return parser


def _build_parent_parsers() -> list[ArgumentParser]:
    lake, topics, trigger, output, maintenance_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )

    lake.add_argument("--root", required=True, help="folder or URI of the lake")
    lake.add_argument(
        "--endpoint", help="URL of an S3-compatible store that holds the root"
    )

    source = topics.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    source.add_argument(
        "--topics-folder", help="a shared folder to use instead of a broker"
    )
    topics.add_argument("--prompts-topic", default=TopicNames().prompts)
    topics.add_argument("--responses-topic", default=TopicNames().responses)

    trigger.add_argument(
        "--batch-size", type=int, help="messages that are stored without waiting"
    )
    trigger.add_argument(
        "--flush-seconds", type=int, default=TriggerConfig().flush_seconds
    )
    trigger.add_argument(
        "--drain", action="store_true", help="stop when nothing is waiting"
    )

    output.add_argument("--output", help="write all rows to this new Parquet folder")
    output.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    before_help = (
        "leave alone what arrived from this date on; needed while ingest is running"
    )
    maintenance_opts.add_argument(
        "--before", type=date.fromisoformat, default=date.max, help=before_help
    )
    return [lake, topics, trigger, output, maintenance_opts]

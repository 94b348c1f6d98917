"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import Deployment
from tillhouse.jobs.bronze import reprocess_days
from tillhouse.jobs.daily import rebuild_lake, run_daily_batch, run_nightly_batch
from tillhouse.jobs.dimensions import extend_calendar
from tillhouse.jobs.fact_load import (
    LoadOptions,
    load_fact,
    refresh_fact_from_silver,
    reprice_fact,
)
from tillhouse.jobs.governed import GovernedLake
from tillhouse.jobs.inspection import get_alarm_history, query_lake
from tillhouse.jobs.metrics import check_rules
from tillhouse.jobs.models import write_baselines
from tillhouse.jobs.silver import rebuild_from_bronze, refine_table
from tillhouse.jobs.summaries import refresh_revenue_summary
from tillhouse.jobs.tenants import refresh_tenants
from tillhouse.jobs.upkeep import compact_lake
from tillhouse.jobs.warehouse import set_up_warehouse
from tillhouse.model import FACT
from tillhouse.plans.dimensions import build_date_dimension
from tillhouse.plans.silver import Checks
from tillhouse.queries import (
    access,
    audits,
    health,
    loads,
    reports,
    star,
    streams,
    uploads,
)
from tillhouse.session import build_session
from tillhouse.sources.inputs import MasterData, PaymentFeeds, input_path, read_input
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.tables import Lake
from tillhouse.streaming.enrichment import alert_on_anomalies, enrich_events
from tillhouse.streaming.events import read_records
from tillhouse.streaming.ingest import DELIVERY_INTERVAL, ingest_events
from tillhouse.streaming.merge import (
    MERGE_INTERVAL,
    merge_deliveries,
    redrive_dead_letters,
    replay_events,
)
from tillhouse.streaming.monitors import watch_lag, watch_quality

# Registry of the public functions in the query modules, keyed by name.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (loads, uploads, streams, star, reports, audits, access, health)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "--lake": {"required": True, "help": "the root folder of the lake"},
    "--inputs": {"required": True, "help": "the folder that holds the input tables"},
    "--landing": {
        "required": True,
        "help": "the folder with source=/year=/month=/day= uploads",
    },
    "--stream": {
        "required": True,
        "help": "the folder in which Parquet files of events appear",
    },
    "--config": {"help": "a TOML file of sources, rules, access policy and tenants"},
    "--prefix": {
        "default": "",
        "help": "goes before the lake's schemas in a shared catalog",
    },
    "--persona": {
        "required": True,
        "help": "decides the layers and how personal columns look",
    },
    "--principal": {
        "required": True,
        "help": "whose grants decide which payments are seen",
    },
    "--rules": {
        "required": True,
        "help": "the name of a rule set in the configuration",
    },
    "--batch-id": {"required": True, "help": "stamped on what this run writes"},
    "--first": {"required": True, "type": date.fromisoformat, "help": "the first day"},
    "--last": {"required": True, "type": date.fromisoformat, "help": "the last day"},
    "--since": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "an arrival time in UTC",
    },
    "--lookback-hours": {
        "type": float,
        "default": 0,
        "help": "read this far behind each mark",
    },
    "--continuous": {
        "action": "store_true",
        "help": "keep running instead of catching up once",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; otherwise a preview is shown"
    },
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of those that `list` shows",
    },
    "source": {"help": "the name of an input table"},
    "statement": {"help": "the SQL text"},
}

type Handler = Callable[[SparkSession, Namespace], None]

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(spark or build_session(), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="A payments lakehouse on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--prefix") if "--lake" in options else options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


# Scheduled jobs


@_command("setup", "--lake")
def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create the Gold and control tables and initialize the watermarks."""
    set_up_warehouse(_lake(spark, args))


@_command("load-fact", "--lake", "--inputs", "--batch-id", "--lookback-hours")
def _load_fact(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the fact table from the payment feeds and refresh the revenue summary."""
    lake = _lake(spark, args)
    options = LoadOptions(timedelta(hours=args.lookback_hours))
    load_fact(lake, PaymentFeeds.read(spark, args.inputs), args.batch_id, options)
    refresh_revenue_summary(lake, args.batch_id)


@_command("nightly", "--lake", "--inputs", "--batch-id", "--lookback-hours")
def _nightly(spark: SparkSession, args: Namespace) -> None:
    """Load the fact table from the feeds and refresh the dimensions, serving tables and summary."""
    feeds = PaymentFeeds.read(spark, args.inputs)
    master_data = MasterData.read(spark, args.inputs)
    options = LoadOptions(timedelta(hours=args.lookback_hours))
    run_nightly_batch(
        _lake(spark, args), feeds, master_data, args.batch_id, options=options
    )


@_command("daily", "--lake", "--inputs", "--landing", "--config", "--batch-id")
def _daily(spark: SparkSession, args: Namespace) -> None:
    """Load new uploads through Bronze, Silver and Gold into the serving tables and summary."""
    landing = LandingFolder(spark, args.landing)
    master_data = MasterData.read(spark, args.inputs)
    configs = _load_deployment(spark, args).upload_jobs()
    run_daily_batch(
        _lake(spark, args), landing, master_data, args.batch_id, silver_jobs=configs
    )


@_command("extend-calendar", "--first", "--last", "--lake", "--inputs", "--batch-id")
def _extend_calendar(spark: SparkSession, args: Namespace) -> None:
    """Extend the date dimension beyond the years that have payments."""
    codes_df = _codes(spark, args)
    dates_df = build_date_dimension(codes_df, args.first, args.last)
    extend_calendar(_lake(spark, args), dates_df, codes_df, args.batch_id)


@_command("refine-table", "source", "--lake", "--inputs", "--config", "--batch-id")
def _refine_table(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load a configured source table into Silver."""
    config = _load_deployment(spark, args).silver_config(args.source)
    source_df = spark.read.parquet(input_path(args.inputs, args.source))
    refine_table(
        _lake(spark, args), source_df, config, args.batch_id, _codes(spark, args)
    )


@_command("refresh-gold", "--lake", "--inputs", "--batch-id")
def _refresh_gold(spark: SparkSession, args: Namespace) -> None:
    """Apply Silver changes to the fact table and refresh the revenue summary."""
    lake = _lake(spark, args)
    refresh_fact_from_silver(
        lake, read_input(spark, args.inputs, "currencies"), args.batch_id
    )
    refresh_revenue_summary(lake, args.batch_id)


@_command(
    "check-rules", "source", "--rules", "--lake", "--inputs", "--config", "--batch-id"
)
def _check_rules(spark: SparkSession, args: Namespace) -> None:
    """Run a configured data quality rule set on an input table and store the results as metrics."""
    rules = _load_deployment(spark, args).rule_set(args.rules)
    tables = {args.source: spark.read.parquet(input_path(args.inputs, args.source))}
    results_df = check_rules(_lake(spark, args), tables, rules, args.batch_id)
    results_df.show(len(rules), truncate=False)


@_command("deliver-tenants", "--lake", "--inputs", "--config", "--batch-id")
def _deliver_tenants(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh each configured tenant's subset of the fact table."""
    tenancy = _load_deployment(spark, args).tenancy()
    companies_df = read_input(spark, args.inputs, "company_profiles")
    refresh_tenants(_lake(spark, args), companies_df, tenancy, args.batch_id)


# Streaming jobs


@_command("ingest-events", "--lake", "--inputs", "--stream", "--config", "--continuous")
def _ingest_events(spark: SparkSession, args: Namespace) -> None:
    """Ingest events into Bronze and route invalid events to the dead-letter table."""
    stream_df = read_records(spark, args.stream)
    interval = _get_trigger_interval(args, DELIVERY_INTERVAL)
    codes_df = _codes(spark, args)
    checks = _get_event_checks(spark, args)
    ingest_events(
        _lake(spark, args), stream_df, codes_df, interval, checks
    ).awaitTermination()


@_command("merge-events", "--lake", "--config", "--continuous")
def _merge_events(spark: SparkSession, args: Namespace) -> None:
    """Merge newly ingested events into Silver."""
    interval = _get_trigger_interval(args, MERGE_INTERVAL)
    checks = _get_event_checks(spark, args)
    merge_deliveries(_lake(spark, args), interval, checks=checks).awaitTermination()


@_command("enrich-events", "--lake", "--inputs", "--stream", "--config", "--continuous")
def _enrich_events(spark: SparkSession, args: Namespace) -> None:
    """Store valid events enriched with USD amounts and company attributes from the lake."""
    stream_df = read_records(spark, args.stream)
    interval = _get_trigger_interval(args, DELIVERY_INTERVAL)
    master_data = replace(MasterData.read(spark, args.inputs), companies=None)
    checks = _get_event_checks(spark, args)
    enrich_events(
        _lake(spark, args), stream_df, master_data, interval, checks
    ).awaitTermination()


@_command("learn-baselines", "--lake")
def _learn_baselines(spark: SparkSession, args: Namespace) -> None:
    """Compute and store per-company payment amount baselines from the current fact table."""
    lake = _lake(spark, args)
    write_baselines(lake, lake.table(FACT).read())


@_command("alert-events", "--lake", "--inputs", "--stream", "--config", "--continuous")
def _alert_events(spark: SparkSession, args: Namespace) -> None:
    """Write an alert for each event that is anomalous relative to its stored baseline."""
    stream_df = read_records(spark, args.stream)
    interval = _get_trigger_interval(args, DELIVERY_INTERVAL)
    master_data = MasterData.read(spark, args.inputs)
    checks = _get_event_checks(spark, args)
    alert_on_anomalies(
        _lake(spark, args), stream_df, master_data, interval, checks
    ).awaitTermination()


@_command("watch-lag", "--lake", "--stream", "--continuous")
def _watch_lag(spark: SparkSession, args: Namespace) -> None:
    """Monitor per-shard lag and update the lag alarm."""
    stream_df = read_records(spark, args.stream)
    interval = _get_trigger_interval(args, DELIVERY_INTERVAL)
    watch_lag(_lake(spark, args), stream_df, interval).awaitTermination()


@_command("watch-quality", "--lake", "--inputs", "--stream", "--config", "--continuous")
def _watch_quality(spark: SparkSession, args: Namespace) -> None:
    """Monitor the hourly event validation pass rate and update the quality alarm."""
    stream_df = read_records(spark, args.stream)
    interval = _get_trigger_interval(args, DELIVERY_INTERVAL)
    codes_df = _codes(spark, args)
    checks = _get_event_checks(spark, args)
    watch_quality(
        _lake(spark, args), stream_df, codes_df, interval, checks
    ).awaitTermination()


# Recovery and maintenance


@_command("reprocess-days", "--first", "--last", "--lake", "--landing", "--batch-id")
def _reprocess_days(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the Bronze partitions in a date range by reloading their source files."""
    landing = LandingFolder(spark, args.landing)
    reprocess_days(_lake(spark, args), landing, args.first, args.last, args.batch_id)


@_command("rebuild-silver", "--lake", "--inputs", "--config", "--batch-id")
def _rebuild_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver by revalidating all of Bronze after a rule or code list correction."""
    for config in _load_deployment(spark, args).upload_jobs():
        rebuild_from_bronze(
            _lake(spark, args), _codes(spark, args), args.batch_id, config
        )


@_command("rebuild-lake", "--lake", "--inputs", "--config", "--batch-id")
def _rebuild_lake(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver and remove rows that now fail validation from Gold and the dashboards."""
    master_data = MasterData.read(spark, args.inputs)
    configs = _load_deployment(spark, args).upload_jobs()
    rebuild_lake(_lake(spark, args), master_data, args.batch_id, silver_jobs=configs)


@_command("redrive-events", "--lake", "--inputs", "--config", "--batch-id")
def _redrive_events(spark: SparkSession, args: Namespace) -> None:
    """Revalidate dead-letter events and merge those that now pass into Silver."""
    codes_df = _codes(spark, args)
    checks = _get_event_checks(spark, args)
    redrive_dead_letters(_lake(spark, args), codes_df, args.batch_id, checks)


@_command(
    "replay-events",
    "--since",
    "--lake",
    "--inputs",
    "--stream",
    "--config",
    "--batch-id",
)
def _replay_events(spark: SparkSession, args: Namespace) -> None:
    """Backfill a gap in Silver by replaying retained stream records."""
    lake = _lake(spark, args)
    stream_df = read_records(spark, args.stream)
    codes_df = _codes(spark, args)
    checks = _get_event_checks(spark, args)
    replay_events(
        lake, stream_df, codes_df, args.since, args.batch_id, checks
    ).awaitTermination()


@_command("reprice", "--lake", "--inputs", "--batch-id")
def _reprice(spark: SparkSession, args: Namespace) -> None:
    """Apply late and corrected exchange rates to the fact table and refresh the revenue summary."""
    lake = _lake(spark, args)
    reprice_fact(lake, read_input(spark, args.inputs, "currencies"), args.batch_id)
    refresh_revenue_summary(lake, args.batch_id)


@_command("compact", "--lake")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files produced by frequent runs."""
    compact_lake(_lake(spark, args))


# Ad hoc queries


@_command("query", "name", "--inputs", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.inputs), args.output)


@_command("sql", "statement", "--lake", "--output")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Answer SQL over the lake's tables, such as gold.fact_money_in."""
    _write_or_show(query_lake(_lake(spark, args), args.statement), args.output)


@_command(
    "sql-as",
    "statement",
    "--persona",
    "--principal",
    "--lake",
    "--inputs",
    "--config",
    "--output",
)
def _sql_as(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query with the access policy enforced, on tables such as gold_fact_money_in."""
    grants_df = read_input(spark, args.inputs, "access_grants")
    lake = GovernedLake(
        _lake(spark, args), grants_df, _load_deployment(spark, args).access_policy()
    )
    _write_or_show(
        lake.query(args.statement, args.persona, args.principal), args.output
    )


@_command("alarms", "--lake", "--inputs", "--output")
def _alarms(spark: SparkSession, args: Namespace) -> None:
    """Show the alarm history, with active alarms first, then the most recently cleared."""
    alarms_df = get_alarm_history(
        _lake(spark, args), read_input(spark, args.inputs, "query_log")
    )
    _write_or_show(
        alarms_df.orderBy(alarms_df.cleared_at.desc_nulls_first(), "raised_at"),
        args.output,
    )


def _lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.prefix)


def _load_deployment(spark: SparkSession, args: Namespace) -> Deployment:
    return Deployment.read(spark, args.config) if args.config else Deployment()


def _get_event_checks(spark: SparkSession, args: Namespace) -> Checks:
    return _load_deployment(spark, args).payment_job().events


def _codes(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_input(spark, args.inputs, "lookup_codes")


def _get_trigger_interval(args: Namespace, interval: str) -> str | None:
    return interval if args.continuous else None


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)

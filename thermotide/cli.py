"""The command line: one subcommand per job. Cluster settings come from spark-submit as usual."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from thermotide.analytics.deadband import deadband_compress
from thermotide.jobs import (
    erasure,
    inspection,
    lifecycle,
    migration,
    quarantine,
    reports,
    upserts,
)
from thermotide.models import faults
from thermotide.models.clusters import cluster_devices
from thermotide.models.forecast import run_forecast
from thermotide.plans.catalog import get_all_queries
from thermotide.schemas import SAMPLE_SCHEMA
from thermotide.session import build_session, get_working_session
from thermotide.sources.brokers import (
    EARLIEST,
    LATEST,
    TimeBound,
    Broker,
    Delivery,
    Subscription,
)
from thermotide.sources.files import read_parquet_stream
from thermotide.sources.kafka import open_broker
from thermotide.sources.store import (
    FileStore,
    ReadingsTable,
    open_file_store,
    open_quarantine_table,
)
from thermotide.streaming import alerts, dashboards, forwarding
from thermotide.streaming.ingest import Ingest
from thermotide.streaming.publish import TelemetryPipeline, publish_samples
from thermotide.streaming.runtime import (
    AVAILABLE_NOW,
    DEFAULT_INTERVAL,
    StreamJob,
    await_queries,
)

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _bound(text: str) -> TimeBound:
    return text if text in (EARLIEST, LATEST) else datetime.fromisoformat(text)


def _add_key_value_arg(parser: Parser, flag: str, meaning: str) -> None:
    parser.add_argument(
        flag,
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def _add_broker(parser: Parser, required: bool = True) -> None:
    where = parser.add_mutually_exclusive_group(required=required)
    where.add_argument("--kafka", metavar="SERVERS", help="Kafka's bootstrap servers")
    where.add_argument(
        "--messages", metavar="PATH", help="Parquet files in place of a broker"
    )
    parser.add_argument(
        "--commits", metavar="PATH", help="those files' consumer group positions"
    )
    _add_key_value_arg(parser, "--broker-option", "an option for the source or sink")


def _broker_from_args(args: Arguments) -> Broker:
    format, location = (
        ("kafka", args.kafka) if args.kafka else ("parquet", args.messages)
    )
    return open_broker(format, location, dict(args.broker_option), args.commits)


def _add_delivery(parser: Parser) -> None:
    parser.add_argument("--topic", required=True)
    parser.add_argument("--acks", default=Delivery.acks)
    parser.add_argument("--retries", type=int, default=Delivery.retries)
    parser.add_argument("--linger-ms", type=int, default=Delivery.linger_ms)


def _delivery_from_args(args: Arguments) -> Delivery:
    return Delivery(args.acks, args.retries, args.linger_ms)


def _add_topics(parser: Parser) -> None:
    _add_broker(parser)
    parser.add_argument("--topics", help="names separated by commas (default: all)")


def _add_table(parser: Parser) -> None:
    parser.add_argument(
        "--format", default="parquet", help="the readings table's data source"
    )
    parser.add_argument(
        "--table", metavar="PATH", help="its location, if the format takes one"
    )
    _add_key_value_arg(
        parser, "--table-option", "an option for the connector, such as its keyspace"
    )
    _add_key_value_arg(
        parser,
        "--column",
        "the table's own name for a column, as in device_id=deviceId",
    )


def _table(args: Arguments) -> ReadingsTable:
    return ReadingsTable(
        args.format, args.table, dict(args.table_option), dict(args.column)
    )


def _add_store(parser: Parser) -> None:
    parser.add_argument(
        "--store", metavar="PATH", required=True, help="a store on files"
    )
    parser.add_argument(
        "--store-format", default="parquet", help="the format of those files"
    )


def _store_from_args(spark: SparkSession, args: Arguments) -> FileStore:
    return open_file_store(spark, args.store, format=args.store_format)


def _add_report(parser: Parser) -> None:
    _add_table(parser)
    parser.add_argument(
        "--text-time",
        action="store_true",
        help="the table has time_text instead of reading_time",
    )


def _add_pace(parser: Parser) -> None:
    parser.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="the time between batches"
    )
    parser.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=AVAILABLE_NOW,
        help="work off what is available, then stop",
    )


def _add_day(parser: Parser) -> None:
    parser.add_argument(
        "--day", type=date.fromisoformat, required=True, help="a UTC day"
    )


def _add_cutoff(parser: Parser) -> None:
    parser.add_argument(
        "--cutoff", type=datetime.fromisoformat, required=True, help="an instant"
    )


def _path(flag: str, meaning: str, required: bool = True) -> Callable[[Parser], object]:
    return lambda parser: parser.add_argument(
        flag, metavar="PATH", required=required, help=meaning
    )


_add_output_arg = _path(
    "--output", "a new folder for the results (default: print them)", False
)
_add_quarantine_arg = _path("--quarantine", "the table of rejected input")
_add_samples_arg = _path("--samples", "the producers' samples, as Parquet")
_add_folder_arg = _path("--folder", "where the job keeps all that it writes")


def _output_results(args: Arguments, **results: DataFrame) -> None:
    for name, rows in results.items():
        if args.output:
            rows.write.parquet(f"{args.output}/{name}")
        else:
            print(name)
            rows.show(truncate=False)


def _sample_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_parquet_stream(spark, args.samples, SAMPLE_SCHEMA)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Encode samples as JSON envelopes and publish them."""
    samples = (
        _sample_stream(spark, args)
        if args.progress
        else spark.read.parquet(args.samples)
    )
    stream = publish_samples(
        samples,
        _broker_from_args(args),
        args.topic,
        _delivery_from_args(args),
        args.progress,
        args.interval,
    )
    await_queries([stream] if stream else [])


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest topics into the readings table, optionally as a consumer group."""
    tables = _table(args).sink(spark), open_quarantine_table(spark, args.quarantine)
    job = Ingest(spark, _broker_from_args(args), args.topics, *tables, args.progress)
    if args.group:
        await_queries([job.resume(args.group, args.start, args.interval)])
    else:
        await_queries([job.start(args.start, args.interval)])


def telemetry(spark: SparkSession, args: Arguments) -> None:
    """Publish the available samples, ingest them and report, on files or on your own services."""
    broker = _broker_from_args(args) if args.kafka or args.messages else None
    store = _table(args) if args.table or args.format != "parquet" else None
    job = TelemetryPipeline(
        spark, args.folder, args.topic, broker, store, _delivery_from_args(args)
    )
    await_queries(job.start(_sample_stream(spark, args), AVAILABLE_NOW))
    _output_results(args, **job.reports(args.day).separately())


def inspect(spark: SparkSession, args: Arguments) -> None:
    """Infer a schema from a snapshot of topics and parse their payloads with it."""
    found = inspection.inspect_topics(
        spark, _broker_from_args(args), args.topics, args.since, args.until
    )
    _output_results(
        args, texts=found.texts(), fields=found.schema_report(), records=found.records()
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """Report each device's extremes, its count and its extremes on a day."""
    run = (
        reports.run_text_time_reports if args.text_time else reports.run_device_reports
    )
    _output_results(args, **run(spark, _table(args), args.day).separately())


def sql_report(spark: SparkSession, args: Arguments) -> None:
    """Ask a SQL view for each device's maximum, its count and a day's readings."""
    run = (
        reports.run_text_time_sql_reports if args.text_time else reports.run_sql_reports
    )
    _output_results(args, **vars(run(spark, _table(args), args.day, args.view)))


def copy(spark: SparkSession, args: Arguments) -> None:
    """Copy a readings table into a store, unless that exists already."""
    _store_from_args(spark, args).create(_table(args).read(spark))


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the store's changed days without their outdated rows and small files."""
    _store_from_args(spark, args).table.compact(args.day)


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a log of writes into the store."""
    outcomes = upserts.merge_writes(
        _store_from_args(spark, args), spark.read.parquet(args.writes)
    )
    _output_results(args, outcomes=outcomes)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild one day of the store from the retained messages."""
    lifecycle.backfill_day(
        _store_from_args(spark, args),
        _broker_from_args(args).read(spark, args.topics),
        args.day,
    )


def expire(spark: SparkSession, args: Arguments) -> None:
    """Archive old readings by the hour and write the others to a new store."""
    lifecycle.expire_readings(
        _table(args), args.cutoff, args.archive, _store_from_args(spark, args)
    )


def migrate(spark: SparkSession, args: Arguments) -> None:
    """Add the readings of the text-time table to the store."""
    legacy = spark.read.parquet(args.legacy)
    store = _store_from_args(spark, args)
    rejects = migration.open_legacy_quarantine(spark, args.quarantine)
    _output_results(args, outcomes=migration.migrate_legacy(legacy, store, rejects))


def compress(spark: SparkSession, args: Arguments) -> None:
    """Keep only the readings that tell something new, within a bound on the error."""
    _output_results(
        args,
        kept=deadband_compress(
            _table(args).read(spark), args.max_error, args.max_pause
        ),
    )


def erase(spark: SparkSession, args: Arguments) -> None:
    """Write copies of tables without some devices' rows, and a receipt."""
    tables = {name: spark.read.parquet(path) for name, path in args.source}
    if not tables:
        raise SystemExit("erase: name at least one --source")
    erasure.erase_devices(spark.read.parquet(args.devices), tables, args.folder).show()


def recover(spark: SparkSession, args: Arguments) -> None:
    """Salvage readings from the ingest's quarantine."""
    quarantine.recover_rejects(
        open_quarantine_table(spark, args.quarantine).read(), args.folder
    )


def forecast(spark: SparkSession, args: Arguments) -> None:
    """Forecast each device's hours of a day, and report the errors as far as it has passed."""
    run_forecast(_table(args).read(spark), args.day, args.folder).errors.show()


def cluster(spark: SparkSession, args: Arguments) -> None:
    """Group devices by their daily profile, and write the groups and their centres."""
    devices = cluster_devices(
        _table(args).read(spark), f"{args.folder}/centres", args.clusters
    )
    devices.write.parquet(f"{args.folder}/devices")


def predict_faults(spark: SparkSession, args: Arguments) -> None:
    """Learn from the inspections before a cutoff, score the later ones and report the quality."""
    inspections = spark.read.parquet(args.inspections)
    readings = _table(args).read(spark)
    faults.predict_faults(
        inspections, readings, args.cutoff, args.folder
    ).quality.show()


def follow(spark: SparkSession, args: Arguments) -> None:
    """Run one of the live jobs on some topics."""
    job: StreamJob = args.make_job(spark, args)
    session = get_working_session(spark, job.settings) if job.settings else spark
    messages = _broker_from_args(args).stream(
        session, Subscription(args.topics, args.start), job.progress
    )
    await_queries(job.start(messages, args.interval))
    _output_results(args, result=job.result())


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a data folder."""
    run = get_all_queries()[args.name]
    settable = dict(list(signature(run).parameters.items())[2:])
    parsers = {date: date.fromisoformat, datetime: _bound, int: int, str: str}
    changed = {}
    for name, text in args.set:
        if name not in settable:
            raise SystemExit(f"query: {args.name} takes {list(settable)}, not {name!r}")
        changed[name] = parsers[type(settable[name].default)](text)
    _output_results(args, **{args.name: run(spark, args.data, **changed)})


def _add_live_jobs(parser: Parser) -> None:
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def job(
        name: str, kind: type[StreamJob], *extra: Callable, **inputs: Callable
    ) -> Parser:
        def make_job(spark: SparkSession, args: Arguments) -> StreamJob:
            return kind(
                spark,
                args.folder,
                **{key: get(spark, args) for key, get in inputs.items()},
            )

        sub = jobs.add_parser(name, help=kind.__doc__.splitlines()[0])
        for add in (_add_topics, _add_folder_arg, _add_pace, _add_output_arg, *extra):
            add(sub)
        sub.add_argument("--start", choices=[EARLIEST, LATEST], default=EARLIEST)
        sub.set_defaults(make_job=make_job)
        return sub

    job("device-report", dashboards.LiveDeviceReport)
    job("last-state", dashboards.LastState)
    job("sliding-extremes", dashboards.SlidingExtremes)
    job("sessions", dashboards.DeviceSessions)
    job("reject-rate", dashboards.RejectRate)
    job("silence", alerts.SilenceAlerts)
    job(
        "records",
        alerts.RecordAlerts,
        _add_table,
        history=lambda s, args: _table(args).read(s),
    )
    job(
        "undelivered",
        alerts.UndeliveredSamples,
        _add_samples_arg,
        samples=_sample_stream,
    )
    job("archive", forwarding.TopicArchive)
    clean = job(
        "clean-topic",
        forwarding.CleanTopic,
        topic=lambda _, args: args.to_topic,
        sink=lambda _, args: _broker_from_args(args) if args.kafka else None,
        allow_disorder=lambda _, args: args.allow_disorder,
    )
    clean.add_argument("--to-topic", required=True)
    clean.add_argument(
        "--allow-disorder",
        action="store_true",
        help="go on if a lagging partition breaks order",
    )


def build_parser() -> Parser:
    """The parser for all subcommands."""
    parser = Parser(prog="thermotide", description=__doc__, fromfile_prefix_chars="@")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *argument_groups: Callable) -> Parser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for add in argument_groups:
            add(sub)
        sub.set_defaults(run=run)
        return sub

    sub = command(publish, _add_samples_arg, _add_broker, _add_delivery, _add_pace)
    sub.add_argument(
        "--progress", metavar="PATH", help="follow the samples as a stream"
    )

    sub = command(ingest, _add_topics, _add_table, _add_quarantine_arg, _add_pace)
    sub.add_argument(
        "--progress", metavar="PATH", required=True, help="the stream's checkpoint"
    )
    sub.add_argument("--start", choices=[EARLIEST, LATEST], default=LATEST)
    sub.add_argument(
        "--group", help="begin at this consumer group's positions, and commit to it"
    )

    sub = command(
        telemetry,
        _add_samples_arg,
        _add_delivery,
        _add_table,
        _add_folder_arg,
        _add_day,
    )
    _add_broker(sub, required=False)
    _add_output_arg(sub)

    sub = command(inspect, _add_topics, _add_output_arg)
    sub.add_argument(
        "--since", type=_bound, default=EARLIEST, help="an instant (default: earliest)"
    )
    sub.add_argument(
        "--until", type=_bound, default=LATEST, help="an instant (default: latest)"
    )

    command(report, _add_report, _add_day, _add_output_arg)
    command(sql_report, _add_report, _add_day, _add_output_arg).add_argument(
        "--view", default="sensor"
    )

    command(copy, _add_table, _add_store)
    command(compact, _add_store).add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="a UTC day (default: all)",
    )
    command(
        merge, _add_store, _path("--writes", "the log, as Parquet"), _add_output_arg
    )
    command(backfill, _add_store, _add_topics, _add_day)
    command(
        expire,
        _add_table,
        _add_cutoff,
        _add_store,
        _path("--archive", "the hourly summaries"),
    )
    command(
        migrate,
        _path("--legacy", "the old table"),
        _add_store,
        _add_quarantine_arg,
        _add_output_arg,
    )
    command(recover, _add_quarantine_arg, _add_folder_arg)
    sub = command(compress, _add_table, _add_output_arg)
    sub.add_argument("--max-error", type=int, default=2, help="in degrees")
    sub.add_argument("--max-pause", type=int, default=21_600, help="in seconds")
    sub = command(erase, _path("--devices", "their ids, as Parquet"), _add_folder_arg)
    _add_key_value_arg(
        sub, "--source", "a name for a Parquet table's copy, and the table's path"
    )

    command(forecast, _add_table, _add_day, _add_folder_arg)
    command(cluster, _add_table, _add_folder_arg).add_argument(
        "--clusters", type=int, default=4
    )
    add_inspections = _path("--inspections", "the technicians' verdicts, as Parquet")
    command(predict_faults, _add_table, add_inspections, _add_cutoff, _add_folder_arg)

    command(follow, _add_live_jobs)
    sub = command(query, _path("--data", "the folder with the tables"), _add_output_arg)
    sub.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    _add_key_value_arg(sub, "--set", "another value for one of the query's arguments")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand that `argv` names."""
    args = build_parser().parse_args(argv)
    args.run(build_session(), args)

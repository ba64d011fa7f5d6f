"""Run jobs and built-in queries from the command line."""

from __future__ import annotations

import argparse
import configparser
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clicksieve import queries
from clicksieve.functions.time import DAY
from clicksieve.jobs import alert_tables
from clicksieve.jobs.ingest import load_files, recover_rejects
from clicksieve.operators.alerts import ALERT_KEY, MICRO_BATCH_TTL, STREAM_TTL
from clicksieve.session import build_session
from clicksieve.sinks.alerts import (
    AlertLog,
    AlertSink,
    AlertStore,
    CassandraSink,
    ConsoleSink,
    open_alert_table,
)
from clicksieve.sinks.snapshots import RETENTION_SECONDS, SnapshotTable
from clicksieve.sinks.table import AppendTable
from clicksieve.sinks.text import export_alerts
from clicksieve.sources.spool import Spool, read_whole_files
from clicksieve.sources.tables import BYTES_PER_TRIGGER
from clicksieve.sources.topics import open_topic
from clicksieve.streaming import chains, closed_windows, ingest, micro_batch
from clicksieve.streaming.runner import WATERMARK_SECONDS

_OPTIONS = {
    "topic": {"required": True, "help": "kafka://host:port/name, or a folder"},
    "spool": {
        "required": True,
        "help": "the folder into which finished log files are moved",
    },
    "checkpoint": {"required": True, "help": "a folder on shared storage, one per job"},
    "table": {
        "required": True,
        "help": "a table's folder; detectors also take cassandra://keyspace.table",
    },
    "every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "run on this clock until stopped (default: drain and end)",
    },
    "ttl": {
        "type": int,
        "metavar": "SECONDS",
        "help": "how long alerts live, 0 for ever (default: %(default)s)",
    },
    "delay": {
        "type": int,
        "metavar": "SECONDS",
        "help": "how long windows await late actions (default: %(default)s)",
    },
    "max-lead": {
        "type": int,
        "metavar": "SECONDS",
        "help": "ignore actions stamped further ahead of their arrival",
    },
    "echo": {
        "type": int,
        "nargs": "?",
        "const": 0,
        "metavar": "ROWS",
        "help": "also print all alerts, or a preview",
    },
    "retention": {
        "type": int,
        "metavar": "SECONDS",
        "help": "how long replaced files stay (default: %(default)s)",
    },
    "span": {
        "type": int,
        "metavar": "SECONDS",
        "help": "the arrival time per partition (default: %(default)s)",
    },
    "quarantine": {"help": "the table for unusable messages"},
    "days": {
        "type": lambda text: [date.fromisoformat(day) for day in text.split(",")],
        "help": "only these UTC days",
    },
    "files": {"required": True, "help": "a folder of text files"},
    "data": {"required": True, "help": "the folder with the tables"},
    "output": {
        "help": "a new plain Parquet folder for a query's whole result, or for the kept alerts"
    },
}
_DEFAULTS = {"retention": RETENTION_SECONDS, "span": DAY}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``clicksieve.queries``, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if info.name != "common"
    ]
    modules = [
        import_module(f"{queries.__name__}.{module_name}")
        for module_name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _sink(
    spark: SparkSession,
    args: argparse.Namespace,
    *,
    keyed: bool = False,
    reasons: bool = False,
) -> AlertSink:
    if args.table.startswith("cassandra://"):
        columns = (*ALERT_KEY, "reason") if reasons else ALERT_KEY
        sink = CassandraSink(args.table.removeprefix("cassandra://"), columns)
    elif keyed:
        sink = AlertStore(spark, args.table, retention_seconds=args.retention)
    else:
        sink = AlertLog(spark, args.table, retention_seconds=args.retention)
    return sink if args.echo is None else ConsoleSink(sink, args.echo or None)


def _run_streaming_job(
    start: Callable, spark: SparkSession, args: argparse.Namespace, output, **options
) -> None:
    has_watermark = "delay_seconds" in options
    messages = open_topic(args.topic).subscribe(
        spark, None if has_watermark else BYTES_PER_TRIGGER
    )
    start(
        messages,
        args.checkpoint,
        output,
        quarantine=args.quarantine,
        every_seconds=args.every,
        **options,
    ).wait()


def _detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the combined rule to closed five-minute windows and store alerts with a TTL."""
    options = {
        "ttl_seconds": args.ttl,
        "delay_seconds": args.delay,
        "max_lead_seconds": args.max_lead,
    }
    _run_streaming_job(
        closed_windows.start_fraud_job,
        spark,
        args,
        _sink(spark, args, keyed=True),
        **options,
    )


def _three_rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the three rules to each ten-second micro-batch."""
    _run_streaming_job(
        micro_batch.start_three_rule_job,
        spark,
        args,
        _sink(spark, args, reasons=True),
        ttl_seconds=args.ttl,
    )


def _one_pass(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the combined rule to each ten-second micro-batch."""
    _run_streaming_job(
        micro_batch.start_one_pass_job,
        spark,
        args,
        _sink(spark, args),
        ttl_seconds=args.ttl,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a topic into an action table, deduplicating messages."""
    _run_streaming_job(
        ingest.start_ingest, spark, args, args.table, span_seconds=args.span
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair messages quarantined only for formatting errors and move them to the action table."""
    quarantine = SnapshotTable(
        spark, args.quarantine or f"{args.checkpoint}/quarantine"
    )
    print(
        f"recovered: {recover_rejects(quarantine, AppendTable(spark, args.table)).count()}"
    )


def _relay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the lines of spooled files to a topic and archive the files."""
    spool = Spool(spark, args.spool)
    topic = open_topic(args.topic)
    ingest.start_relay(spool, topic, args.checkpoint, every_seconds=args.every).wait()


def _spool_to_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Relay spooled files and apply the three rules over 100-second windows."""
    spool = Spool(spark, args.spool)
    sink = _sink(spark, args, reasons=True)
    options = {"quarantine": args.quarantine, "every_seconds": args.every}
    chains.start_spool_to_alerts(spool, args.checkpoint, sink, **options).wait()


def _all_detectors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the relay and all three detectors, writing alerts to one keyed store."""
    spool = Spool(spark, args.spool)
    topic = open_topic(args.topic)
    store = _sink(spark, args, keyed=True, reasons=True)
    chains.start_all_detectors(
        spark, topic, args.checkpoint, store, spool=spool, every_seconds=args.every
    ).wait()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild alerts for the days covered by a topic's stored messages."""
    alert_tables.backfill(
        spark, args.topic, args.table, days=args.days, quarantine=args.quarantine
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop overwritten and expired rows from an alert table and list its superseded folders."""
    table = open_alert_table(spark, args.table)
    table.shed()
    if args.output:
        alert_tables.publish(table.live(), args.output)
    for folder in table.superseded():
        print(f"superseded: {folder}")


def _load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load archived log files into a new action table and record invalid files in a rejects table."""
    load_files(read_whole_files(spark, args.files), args.table)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export an alert table to a new folder of text files."""
    export_alerts(
        open_alert_table(spark, args.table).read(),
        args.files,
        args.echo is not None,
        args.echo or None,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of tables."""
    result = get_builtin_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def read_config(path: str) -> dict[str, str]:
    """Parse a config file of ``option = value`` lines into a dict."""
    config = configparser.ConfigParser(interpolation=None)
    config.read_string(f"[options]\n{Path(path).read_text()}")
    return dict(config["options"])


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line options, falling back to values from the ``--config`` file."""
    config_parser = argparse.ArgumentParser(add_help=False, allow_abbrev=False)
    config_parser.add_argument(
        "--config",
        type=read_config,
        default={},
        help="a file of 'option = value' lines",
    )
    config = config_parser.parse_known_args(argv)[0].config
    parser = argparse.ArgumentParser(prog="clicksieve", description=__doc__)
    if unknown := sorted(set(config) - set(_OPTIONS)):
        parser.error(f"unknown options in the config file: {', '.join(unknown)}")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: str, **defaults
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name,
            parents=[config_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for option in options:
            required = _OPTIONS[option].get("required", False) and option not in config
            default = config.get(option, (_DEFAULTS | defaults).get(option))
            command.add_argument(
                f"--{option}",
                **{**_OPTIONS[option], "required": required, "default": default},
            )
        command.set_defaults(run=handler)
        return command

    detector_options = (
        "topic",
        "checkpoint",
        "table",
        "every",
        "ttl",
        "echo",
        "quarantine",
        "retention",
    )
    add_command(
        "detect",
        _detect,
        *detector_options,
        "delay",
        "max-lead",
        ttl=STREAM_TTL,
        delay=WATERMARK_SECONDS,
    )
    add_command("three-rules", _three_rules, *detector_options, ttl=MICRO_BATCH_TTL)
    add_command("one-pass", _one_pass, *detector_options, ttl=MICRO_BATCH_TTL)
    add_command(
        "ingest", _ingest, "topic", "checkpoint", "table", "every", "quarantine", "span"
    )
    add_command("recover", _recover, "checkpoint", "table", "quarantine")
    add_command("relay", _relay, "spool", "topic", "checkpoint", "every")
    add_command(
        "spool-to-alerts",
        _spool_to_alerts,
        "spool",
        "checkpoint",
        "table",
        "every",
        "echo",
        "quarantine",
        "retention",
    )
    add_command(
        "all-detectors",
        _all_detectors,
        "spool",
        "topic",
        "checkpoint",
        "table",
        "every",
        "echo",
        "retention",
    )
    add_command("backfill", _backfill, "topic", "table", "days", "quarantine")
    add_command("compact", _compact, "table", "output")
    add_command("load-files", _load_files, "files", "table")
    add_command("export", _export, "table", "files", "echo")
    names = sorted(get_builtin_queries())
    add_command("query", _query, "data", "output").add_argument(
        "name", choices=names, metavar="NAME", help=", ".join(names)
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)

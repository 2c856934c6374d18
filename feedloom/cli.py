"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import signal
import sys
import time
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from feedloom.commands import COMMANDS
from feedloom.errors import UsageError
from feedloom.schemas import TOPICS
from feedloom.session import build_session
from feedloom.sources.brokers import Broker, FolderBroker, KafkaBroker
from feedloom.sources.jdbc import JdbcWarehouse
from feedloom.sources.scratch import temporary_scratch
from feedloom.sources.tables import ParquetWarehouse, Warehouse
from feedloom.streaming.runner import Run

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "FEEDLOOM_JDBC_PASSWORD"

_KAFKA_SCHEME = "kafka://"

# argparse options for each command parameter. ``run`` maps to two flags: --checkpoint and --interval.
_FLAGS: dict[str, dict[str, Any]] = {
    "topic": {"choices": list(TOPICS)},
    "name": {"help": "what to follow or to run"},
    "feed": {"help": "folder of JSON-lines files"},
    "broker": {"help": f"{_KAFKA_SCHEME}HOST:PORT[,HOST:PORT], or a folder of topics"},
    "tables": {
        "help": f"a JDBC URL, with the password in {PASSWORD_ENV_VAR}, or a folder of Parquet tables"
    },
    "to": {
        "help": "where to write, in the form of --tables; by default the same place"
    },
    "checkpoint": {
        "help": "shared folder in which the stream keeps its position and state"
    },
    "interval": {
        "help": "such as '30 seconds', to run until stopped; by default the job ends when it has caught up"
    },
    "batch_minutes": {
        "type": int,
        "help": "work off a backlog in micro-batches of this span of arrival time",
    },
    "batch_bytes": {
        "type": int,
        "help": "work off a backlog in micro-batches of this size, oldest files first",
    },
    "minutes": {"type": int, "help": "length of a window"},
    "slide_minutes": {
        "type": int,
        "help": "distance between window starts; by default windows do not overlap",
    },
    "wait_minutes": {"type": int, "help": "how long state is kept"},
    "mode": {"choices": ["append", "replace", "incremental"]},
    "whole": {
        "action": "store_true",
        "help": "publish all members of each record, not only the declared ones",
    },
    "size": {"type": int, "help": "number of messages"},
    "load_no": {
        "type": int,
        "help": "number to record with the rows that this load adds",
    },
    "data": {
        "help": "dataset folder of Parquet extracts, in place of --feed, --broker and --tables"
    },
    "day": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD: the first UTC day that is predicted, or kept",
    },
    "output": {"help": "folder to write to"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Process entry point: set up logging and signal handling, then run the command given in ``argv``."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    # Raise SystemExit on SIGTERM so that streams are stopped and scratch files are cleaned up.
    signal.signal(signal.SIGTERM, lambda signum, _: sys.exit(128 + signum))
    try:
        execute(argv)
    except UsageError as error:
        sys.exit(f"feedloom: {error}")


def execute(argv: Sequence[str] | None, spark: SparkSession | None = None) -> None:
    """Run the command given in ``argv``, using ``spark`` if provided or a new session otherwise."""
    arguments = vars(_build_parser().parse_args(argv))
    name = arguments.pop("command")
    command = COMMANDS[name]
    if not arguments:
        command()
        return

    spark = spark or build_session(f"feedloom {name}")
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = spark
    start_time = time.monotonic()
    with temporary_scratch(spark):
        command(**_resolve_arguments(spark, arguments))
    log.info("%s finished in %.1f s", name, time.monotonic() - start_time)


def open_broker(spark: SparkSession, address: str, options: dict[str, str]) -> Broker:
    """Return a Kafka broker for a ``kafka://`` address, otherwise a folder-backed broker."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaBroker(spark, address.removeprefix(_KAFKA_SCHEME), options)
    return FolderBroker(spark, address, options)


def open_warehouse(
    spark: SparkSession, address: str, options: dict[str, str]
) -> Warehouse:
    """Return a JDBC warehouse for a ``jdbc:`` address, otherwise a Parquet warehouse."""
    if not address.startswith("jdbc:"):
        return ParquetWarehouse(spark, address)
    credentials = (
        {"password": os.environ[PASSWORD_ENV_VAR]}
        if PASSWORD_ENV_VAR in os.environ
        else {}
    )
    return JdbcWarehouse(spark, address, {**credentials, **options})


def _resolve_arguments(spark: SparkSession, flags: dict[str, Any]) -> dict[str, Any]:
    arguments = dict(flags)
    broker_options = dict(arguments.pop("broker_option", []))
    jdbc_options = dict(arguments.pop("jdbc_option", []))
    if arguments.get("broker"):
        arguments["broker"] = open_broker(spark, arguments["broker"], broker_options)
    for flag in ("tables", "to"):
        if arguments.get(flag):
            arguments[flag] = open_warehouse(spark, arguments[flag], jdbc_options)
    if "interval" in arguments:
        checkpoint = arguments.pop("checkpoint")
        interval = arguments.pop("interval")
        if interval and not checkpoint:
            raise UsageError("running at an interval needs a checkpoint")
        arguments["run"] = checkpoint and Run(checkpoint, interval)
    return arguments


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedloom", description="Spark jobs for a social status feed."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        _add_flags(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    return parser


def _add_flags(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    parameters = [
        parameter
        for name, parameter in inspect.signature(command).parameters.items()
        if name != "spark"
    ]
    for parameter in parameters:
        required_or_default = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        if parameter.name == "run":
            parser.add_argument(
                "--checkpoint", **_FLAGS["checkpoint"], **required_or_default
            )
            parser.add_argument("--interval", **_FLAGS["interval"])
        else:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_FLAGS[parameter.name],
                **required_or_default,
            )

    passthrough_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
    }
    names = {parameter.name for parameter in parameters}
    if "broker" in names:
        parser.add_argument(
            "--broker-option",
            help="option for Spark's Kafka or file source",
            **passthrough_kwargs,
        )
    if "tables" in names:
        parser.add_argument(
            "--jdbc-option",
            help="option for Spark's JDBC source, such as user",
            **passthrough_kwargs,
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value

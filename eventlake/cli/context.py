"""Shared context for CLI commands: settings, Spark session and warehouse."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from eventlake.runtime import cached
from eventlake.schema import REGISTRY
from eventlake.sources.registry import (
    EVENT_SUBJECT,
    SCHEMAS,
    Contract,
    get_latest_contract,
)
from eventlake.sources.topic import Topic, open_topic
from eventlake.sources.warehouse import Warehouse

OK, FAILED, INVALID = 0, 1, 2

_SHOWN_ROWS = 50


class InvalidSettings(Exception):
    """Raised when settings fail validation, before the command does any work."""


@contextmanager
def checking_settings() -> Iterator[None]:
    """Re-raise ValueError as InvalidSettings so that it is not reported as a job failure."""
    try:
        yield
    except ValueError as exc:
        raise InvalidSettings(exc) from exc


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


class Context:
    """Command context that starts Spark lazily on first use."""

    def __init__(self, settings: Namespace):
        self.settings = settings

    @cached_property
    def spark(self) -> SparkSession:
        builder = SparkSession.builder.appName(f"eventlake {self.settings.command}")
        return (
            SparkSession.getActiveSession()
            or builder.config("spark.ui.enabled", "false").getOrCreate()
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        with checking_settings():
            return Warehouse(self.spark, self.settings.warehouse, self.settings.prefix)

    @cached_property
    def topic(self) -> Topic:
        with checking_settings():
            return open_topic(
                self.spark, self.settings.topic, dict(self.settings.kafka_option)
            )

    @cached_property
    def registry(self) -> DataFrame:
        if self.settings.registry:
            return self.spark.read.schema(REGISTRY).parquet(self.settings.registry)
        return self.warehouse.table(SCHEMAS).read()

    @cached_property
    def contract(self) -> Contract | None:
        return get_latest_contract(self.registry, self.settings.subject)

    def present(self, result: DataFrame, name: str = "") -> None:
        """Write the result to ``--output`` (in subdirectory ``name``, if given), or print a preview if unset."""
        if self.settings.output:
            result.write.parquet(f"{self.settings.output}/{name}")
        else:
            result.show(_SHOWN_ROWS, truncate=80)

    def verdict(self, findings: DataFrame, failure_condition: str) -> int:
        """Output the findings and return FAILED if any match the SQL predicate ``failure_condition``, else OK."""
        with cached(findings):
            self.present(findings)
            return OK if findings.filter(failure_condition).isEmpty() else FAILED


def add_command(
    subparsers,
    name: str,
    handler: Callable[[Context], int | None],
    *,
    topic: bool = False,
    registry: bool = False,
    output: bool = False,
) -> ArgumentParser:
    """Register a subcommand, using the handler's docstring as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    if topic:
        parser.add_argument(
            "--topic",
            required=True,
            help="kafka://servers/name, or a folder of message files",
        )
        kafka_help = (
            "a setting of the Kafka client, such as group.id=loader; repeatable"
        )
        parser.add_argument(
            "--kafka-option",
            type=name_and_value,
            action="append",
            default=[],
            help=kafka_help,
        )
    if registry:
        parser.add_argument(
            "--registry",
            help="Parquet path of registered schemas; default: the warehouse's own",
        )
        parser.add_argument("--subject", default=EVENT_SUBJECT)
    if output:
        parser.add_argument(
            "--output", help="a new folder to write the whole result to, as Parquet"
        )
    return parser

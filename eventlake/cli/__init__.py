"""Command-line interface. Exit codes: 0 for success, 1 for a failed job or check, 2 for invalid settings."""

import argparse
import logging
from collections.abc import Sequence

from eventlake.cli import ingest, lake, quality, reports, warehouse
from eventlake.cli.context import FAILED, INVALID, OK, Context, InvalidSettings

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventlake", description="Event analytics for a web shop on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the database names in the catalog"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (ingest, warehouse, quality, lake, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("eventlake").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    try:
        return args.run(Context(args)) or OK
    except InvalidSettings as exc:
        log.error("Invalid settings: %s", exc)
        return INVALID
    except FileNotFoundError as exc:
        log.error("%s failed: %s", args.command, exc)
        return FAILED
    except Exception:
        log.exception("%s failed", args.command)
        return FAILED

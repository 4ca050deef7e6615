"""User-configured data tests and freshness checks for any stored table."""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.quality.data_tests import DECLARED_TESTS, DataTest, evaluate
from eventlake.quality.freshness import FreshnessThresholds, check_freshness
from eventlake.runtime import run_concurrently, create_small_df
from eventlake.sources.warehouse import LANDING

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "table_name string, column_name string, check_name string, observed bigint, status string"


@dataclass(frozen=True)
class FreshnessCheck:
    table: str
    column: str
    limits: FreshnessThresholds = FreshnessThresholds()
    kind = "freshness"


Check = DataTest | FreshnessCheck

DEFAULT_CHECKS = (*DECLARED_TESTS, FreshnessCheck(LANDING.short_name, "ingested_at"))


def parse_checks(config_json: str) -> list[Check]:
    """Parse a JSON list of objects with ``table_name``, ``column_name`` and ``check_name``.

    'accepted_values' also requires ``values``, and 'freshness' optionally accepts ``warn_after_minutes`` and
    ``error_after_minutes``. Anything else raises a ValueError.
    """

    def build_data_test(
        table: str, column: str, kind: str, values: Sequence[str] = ()
    ) -> DataTest:
        if (kind == "accepted_values") != isinstance(values, list):
            raise ValueError(
                "accepted_values, and no other check, takes a list of values"
            )
        return DataTest(table, column, kind, tuple(values))

    def build_check(
        table_name: str, column_name: str, check_name: str, **options
    ) -> Check:
        if check_name == FreshnessCheck.kind:
            return FreshnessCheck(
                table_name, column_name, FreshnessThresholds(**options)
            )
        return build_data_test(table_name, column_name, check_name, **options)

    try:
        return [build_check(**entry) for entry in json.loads(config_json)]
    except TypeError as exc:
        raise ValueError(f"not a list of checks: {exc}") from exc


def run_checks(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    now: datetime,
    checks: Sequence[Check] = DEFAULT_CHECKS,
) -> DataFrame:
    """Return one row per check with its ``observed`` value and ``status``. ``read_table`` loads a table by name.

    Data tests on the same table share one scan. A check that cannot run, e.g. because of a missing table or
    column, gets the status 'error' and does not block the other checks.
    """
    check_groups = defaultdict(list)
    for check in dict.fromkeys(checks):
        check_groups[check.table if isinstance(check, DataTest) else check].append(
            check
        )

    def run_group(group: list[Check]) -> list[tuple]:
        first = group[0]
        try:
            df = read_table(first.table)
            if isinstance(first, DataTest):
                return evaluate(df, group).drop("failing_rows").collect()
            freshness = check_freshness(
                df.select(F.col(first.column).alias("ingested_at")), [now], first.limits
            )
            return [
                (
                    first.table,
                    first.column,
                    first.kind,
                    *freshness.select("age_seconds", "status").first(),
                )
            ]
        except (PySparkException, FileNotFoundError, KeyError) as exc:
            if len(group) > 1:
                return [row for check in group for row in run_group([check])]
            log.error(
                "Cannot check %s.%s: %s",
                first.table,
                first.column,
                str(exc).partition("\n")[0],
            )
            return [(first.table, first.column, first.kind, None, "error")]

    return create_small_df(
        spark,
        [
            row
            for rows in run_concurrently(spark, run_group, check_groups.values())
            for row in rows
        ],
        _RESULT_SCHEMA,
    )

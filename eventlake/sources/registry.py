"""Table-backed schema registry: event contract lookup and schema version registration."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventlake.runtime import collect_control_rows, create_small_df
from eventlake.schema import (
    EVENT_TYPES,
    LAKE_EVENT,
    LINE_FIELDS,
    OPTIONAL_FIELDS,
    REGISTRY,
    STATUSES,
    TIME,
)
from eventlake.sources.spec import TableSpec
from eventlake.sources.table import Table

EVENT_SUBJECT = "ecommerce_events-value"

SCHEMAS = TableSpec(
    "meta.schema_registry", "Every version of each message schema", REGISTRY
)


class IncompatibleSchema(Exception):
    """Raised when a new schema version is not backward compatible with the previous one."""


@dataclass(frozen=True)
class ContractField:
    """A message schema field. ``kind`` is 'string', 'int', 'double' or 'enum'; only enums have ``symbols``."""

    name: str
    kind: str | None
    nullable: bool
    symbols: tuple[str, ...] = ()

    def accepts_all_of(self, previous: "ContractField | None") -> bool:
        if previous is None:
            return self.nullable
        is_type_compatible = self.kind == previous.kind or (
            previous.kind,
            self.kind,
        ) == ("int", "double")
        accepts_previous_values = is_type_compatible and set(previous.symbols) <= set(
            self.symbols
        )
        return accepts_previous_values and (self.nullable or not previous.nullable)


@dataclass(frozen=True)
class Contract:
    """One registered version of a message schema."""

    schema_id: int
    version: int
    fields: tuple[ContractField, ...]


def event_fields() -> tuple[ContractField, ...]:
    """Return the schema fields of the messages that this library publishes."""
    enums = {"event_type": EVENT_TYPES, "status": STATUSES}
    dtypes = {
        "schema_id": "int",
        "schema_version": "int",
        **{
            field.name: (
                "string" if field.dataType == TIME else field.dataType.simpleString()
            )
            for field in LAKE_EVENT
        },
        **dict.fromkeys(enums, "enum"),
        **dict.fromkeys(OPTIONAL_FIELDS, "string"),
    }
    nullable = (*LINE_FIELDS, *OPTIONAL_FIELDS)
    return tuple(
        ContractField(name, dtype, name in nullable, enums.get(name, ()))
        for name, dtype in dtypes.items()
    )


def parse_contract_fields(
    schema_fields: Iterable[Row | None],
) -> tuple[ContractField, ...]:
    """Parse the fields of a stored or requested schema, skipping null and unnamed entries."""
    named_fields = [
        entry
        for entry in schema_fields
        if entry is not None and entry.field_name is not None
    ]
    return tuple(
        ContractField(
            entry.field_name,
            entry.field_type,
            bool(entry.is_nullable),
            tuple(entry.symbols or ()),
        )
        for entry in named_fields
    )


def get_latest_contract(
    registry_df: DataFrame, subject: str = EVENT_SUBJECT
) -> Contract | None:
    """Return the latest schema version of a subject, or None if the subject is not registered."""
    latest = (
        registry_df.filter(F.col("subject") == subject)
        .orderBy(F.desc("schema_version"))
        .first()
    )
    return latest and Contract(
        latest.schema_id,
        latest.schema_version,
        parse_contract_fields(latest.schema_fields),
    )


class RegistrationResult(NamedTuple):
    """Request outcome: 'existing' or 'registered' with a ``contract``, or 'refused' due to ``stricter`` fields."""

    outcome: str
    contract: Contract | None
    latest_version: int
    stricter: Sequence[str] = ()


def register_all(
    registry: Table, requests: Iterable[tuple[str, Sequence[ContractField]]]
) -> list[RegistrationResult]:
    """Process (subject, fields) registration requests in order and append the new versions in a single write.

    Re-registering a subject's schema is a no-op, regardless of field and symbol order. New versions must be
    backward compatible: added fields must be nullable, and existing fields may only be widened. Identical schemas
    share a schema ID across subjects.
    """
    versions = defaultdict(list)
    new_rows = []
    results = []
    for row in collect_control_rows(registry.read().orderBy("schema_version")):
        versions[row.subject].append(
            Contract(
                row.schema_id,
                row.schema_version,
                parse_contract_fields(row.schema_fields),
            )
        )
    for subject, fields in requests:
        result = _resolve_registration(
            tuple(fields),
            versions[subject],
            [contract for contracts in versions.values() for contract in contracts],
        )
        results.append(result)
        if result.outcome == "registered":
            versions[subject].append(result.contract)
            field_rows = [
                (field.name, field.kind, field.nullable, list(field.symbols) or None)
                for field in fields
            ]
            new_rows.append(
                (result.contract.schema_id, subject, result.latest_version, field_rows)
            )
    if new_rows:
        registry.append(create_small_df(registry.spark, new_rows, REGISTRY).coalesce(1))
    return results


def register(
    registry: Table, fields: Sequence[ContractField], subject: str = EVENT_SUBJECT
) -> Contract:
    """Get or register the subject's version with these fields. Raises ``IncompatibleSchema`` on a breaking change."""
    [result] = register_all(registry, [(subject, fields)])
    if incompatible_fields := ", ".join(result.stricter):
        raise IncompatibleSchema(
            f"stricter than version {result.latest_version} of {subject}: {incompatible_fields}"
        )
    return result.contract


def _resolve_registration(
    fields: tuple[ContractField, ...],
    versions: list[Contract],
    all_contracts: list[Contract],
) -> RegistrationResult:
    def normalise_fields(schema_fields: Iterable[ContractField]) -> set[tuple]:
        return {
            (field.name, field.kind, field.nullable, *sorted(field.symbols, key=repr))
            for field in schema_fields
        }

    def find_matching_contract(contracts: list[Contract]) -> Contract | None:
        matches = [
            contract
            for contract in contracts
            if normalise_fields(contract.fields) == normalise_fields(fields)
        ]
        return min(matches, key=lambda contract: contract.schema_id, default=None)

    latest_version = versions[-1].version if versions else 0
    if existing := find_matching_contract(versions):
        return RegistrationResult("existing", existing, latest_version)
    previous_fields = {
        field.name: field for field in (versions[-1].fields if versions else fields)
    }
    if incompatible_fields := [
        field.name
        for field in fields
        if not field.accepts_all_of(previous_fields.get(field.name))
    ]:
        return RegistrationResult("refused", None, latest_version, incompatible_fields)
    matching_contract = find_matching_contract(all_contracts)
    max_id = max((contract.schema_id for contract in all_contracts), default=0)
    return RegistrationResult(
        "registered",
        Contract(
            matching_contract.schema_id if matching_contract else max_id + 1,
            latest_version + 1,
            fields,
        ),
        latest_version + 1,
    )

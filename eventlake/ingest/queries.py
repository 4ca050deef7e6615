"""Queries that run event publishing and message validation against a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.ingest import importing, inspection, landing, publish, validation
from eventlake.runtime import (
    collect_control_rows,
    scratch_folder,
    create_small_df,
    union_all,
)
from eventlake.sources import dataset
from eventlake.sources.registry import (
    EVENT_SUBJECT,
    SCHEMAS,
    parse_contract_fields,
    get_latest_contract,
    register_all,
)
from eventlake.sources.topic import FolderTopic
from eventlake.sources.warehouse import LANDING, Warehouse

_SHOWN_MEMBERS = (
    "schema_id bigint, schema_version int, event_type string, status string, "
    "event_time string, ingested_at string, price double, shipping_city string"
)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending events and read the messages back with selected JSON fields."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic").path)
    contract = get_latest_contract(dataset.schema_registry(spark, data_dir))
    publish.publish(
        dataset.pending_events(spark, data_dir),
        contract,
        topic,
        Warehouse.scratch(spark),
    )
    published = topic.read().withColumn(
        "members", F.from_json("msg_value", _SHOWN_MEMBERS)
    )
    return published.select("msg_key", "msg_value", "members.*")


def contract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each message's violations of the latest registered event contract."""
    contract = get_latest_contract(dataset.schema_registry(spark, data_dir))
    return validation.validate(
        dataset.topic_messages(spark, data_dir), contract, Warehouse.scratch(spark)
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that cannot be loaded, with the rejection reason."""
    rejected = landing.rejected_messages(dataset.topic_messages(spark, data_dir))
    return Warehouse.scratch(spark).table(landing.REJECTS).replace(rejected).read()


def load_nulled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quantities and prices that lenient casting turns into null during the load."""
    return inspection.nulled_values(dataset.topic_messages(spark, data_dir))


def topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five messages and the last message of every partition."""
    return inspection.peek(dataset.topic_messages(spark, data_dir))


def schema_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply producers' registration requests to a copy of the registry and count invalid messages per event schema."""
    registry = (
        Warehouse.scratch(spark)
        .table(SCHEMAS)
        .replace(dataset.schema_registry(spark, data_dir))
    )
    rows = collect_control_rows(
        dataset.schema_requests(spark, data_dir).orderBy("request_id")
    )
    requests = {
        row.request_id: (row.subject, parse_contract_fields(row.schema_fields))
        for row in rows
    }
    event_schemas = {
        request_id: fields
        for request_id, (subject, fields) in requests.items()
        if subject == EVENT_SUBJECT
    }
    messages = dataset.topic_messages(spark, data_dir)
    invalid_counts = dict(
        zip(
            event_schemas,
            validation.count_invalid(messages, list(event_schemas.values())),
        )
    )
    outcomes = [
        (
            row.request_id,
            row.subject,
            outcome,
            contract and contract.schema_id,
            latest,
            invalid_counts.get(row.request_id),
        )
        for row, (outcome, contract, latest, _) in zip(
            rows, register_all(registry, requests.values())
        )
    ]
    return create_small_df(
        spark,
        outcomes,
        "request_id long, subject string, outcome string, schema_id long, latest_version int, invalid_messages long",
    )


def landing_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the pending events into a copy of the landing table and label each row 'landed' or 'refused'."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(LANDING).replace(dataset.raw_events(spark, data_dir))
    appends = table.state().appends
    importing.import_rows(warehouse, dataset.pending_events(spark, data_dir))
    outcome_dfs = {
        "landed": table.read_appends(appends, appends + 1),
        "refused": warehouse.read(importing.REJECTED_ROWS),
    }
    results = union_all(
        df.withColumn("outcome", F.lit(outcome)) for outcome, df in outcome_dfs.items()
    )
    return results.withColumn(
        "landing_rows", F.lit(table.read().count()).cast("bigint")
    )

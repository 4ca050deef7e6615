"""Explicit schemas and accepted values. Jobs never rely on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The expected status for each event type, followed by the accepted values of
# the other enum fields.
STATUS_BY_TYPE = {
    "page_view": "viewed",
    "add_to_cart": "carted",
    "checkout_started": "checkout_started",
    "order_created": "created",
    "order_paid": "paid",
    "order_cancelled": "cancelled",
}
EVENT_TYPES = tuple(STATUS_BY_TYPE)
STATUSES = tuple(STATUS_BY_TYPE.values())
CURRENCIES = ("USD",)
PAYMENT_METHODS = ("card", "paypal", "bank_transfer", "cash_on_delivery")
DEVICES = ("web", "ios", "android")
SOURCES = ("direct", "email", "ads", "organic")

# Fields populated only for order line events. Other events send them as explicit nulls.
LINE_FIELDS = ("order_id", "product_id", "quantity", "price")

# Fields added in newer schema versions. The landing table stores them only in raw_payload.
OPTIONAL_FIELDS = ("campaign_id", "voucher_code", "shipping_city")

# Maximum delay between event time and the producer's ingestion timestamp for an on-time event.
ALLOWED_DELAY_SECONDS = 30

TEXT = StringType()
TIME = TimestampNTZType()
COUNT = LongType()
PRICE = DecimalType(18, 2)
MONEY = DecimalType(38, 2)
RATE = DecimalType(18, 8)


def build_schema(*columns: tuple[str, DataType, str]) -> StructType:
    """Build a schema from (name, type, description) tuples. Descriptions become column comments."""
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, dtype, comment in columns
        ]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


def extend_schema(
    schema: StructType, *columns: tuple[str, DataType, str]
) -> StructType:
    return StructType(schema.fields + build_schema(*columns).fields)


def schemas_match(left: StructType, right: StructType) -> bool:
    """Check whether two schemas have the same field names, order and types, ignoring comments and nullability."""
    return left.simpleString() == right.simpleString()


EVENT = build_schema(
    ("event_id", TEXT, "Business key; a redelivered event repeats it"),
    ("event_type", TEXT, "What the user did"),
    ("event_time", TIME, "When it happened, in UTC"),
    ("user_id", TEXT, "Who did it"),
    ("session_id", TEXT, "The session it belongs to"),
    ("order_id", TEXT, "The order, from the cart on"),
    ("product_id", TEXT, "The product of a cart or order line"),
    ("quantity", IntegerType(), "Units on the line"),
    ("price", PRICE, "Price of one unit"),
    ("currency", TEXT, "Currency of the price"),
    ("status", TEXT, "State that the event leads to"),
    ("payment_method", TEXT, "How the user pays"),
    ("device", TEXT, "Kind of client"),
    ("source", TEXT, "Channel that brought the user"),
    ("ingested_at", TIME, "When the sender stamped this delivery, in UTC"),
    ("raw_payload", TEXT, "The sender's JSON snapshot of the event"),
)
EVENT_COLUMNS = tuple(EVENT.names)
REQUIRED_COLUMNS = (
    "event_id",
    "event_type",
    "event_time",
    "user_id",
    "session_id",
    "ingested_at",
)

# Maximum byte lengths that downstream consumers with fixed-width string columns can rely on.
TEXT_WIDTHS = {
    "event_id": 64,
    "event_type": 32,
    "user_id": 64,
    "session_id": 64,
    "order_id": 64,
    "product_id": 64,
    "currency": 8,
    "status": 32,
    "payment_method": 32,
    "device": 32,
    "source": 32,
}

# Schema of the JSON payload: all event fields except raw_payload itself.
PAYLOAD = StructType([field for field in EVENT if field.name != "raw_payload"])

OPTIONAL = build_schema(
    ("campaign_id", TEXT, "Marketing campaign behind the event"),
    ("voucher_code", TEXT, "Voucher the user entered"),
    ("shipping_city", TEXT, "Where the order goes"),
)

LAKE_EVENT = StructType(
    [
        (
            StructField(field.name, DoubleType(), metadata=field.metadata)
            if field.name == "price"
            else field
        )
        for field in EVENT
    ]
)

PENDING_EVENT = StructType(
    [field for field in LAKE_EVENT if field.name not in ("status", "raw_payload")]
    + OPTIONAL.fields
)

MESSAGE = build_schema(
    ("topic_partition", LongType(), "Partition of the message log"),
    ("topic_offset", LongType(), "Position within the partition"),
    ("broker_time", TIME, "When the log received the message, in UTC"),
    ("msg_key", TEXT, "Message key, normally the event id"),
    ("msg_value", TEXT, "Message body, normally one JSON object"),
)
MESSAGE_POSITION = ("topic_partition", "topic_offset")
MESSAGE_CORRECTION = extend_schema(
    select_fields(MESSAGE, *MESSAGE_POSITION, "msg_value"),
    ("mend_id", COUNT, "Number of the attempt; later ones are greater"),
)

CHECKPOINT = build_schema(
    ("job_name", TEXT, "Name of the export job"),
    ("source_table", TEXT, "Table the job reads"),
    ("target_table", TEXT, "Table the job appends to"),
    ("last_success_start", TIME, "Start of the last exported window"),
    (
        "last_success_end",
        TIME,
        "End of that window, excluded; the next one starts here",
    ),
    ("status", TEXT, "Outcome of the last run"),
    ("row_count", COUNT, "Rows in that window"),
    ("updated_at", TIME, "When this row was saved, in UTC"),
)

_CONTRACT_FIELD = StructType(
    [
        StructField("field_name", TEXT),
        StructField("field_type", TEXT),
        StructField("is_nullable", BooleanType()),
        StructField("symbols", ArrayType(TEXT)),
    ]
)
REGISTRY = build_schema(
    ("schema_id", LongType(), "Id that senders stamp on their events"),
    ("subject", TEXT, "The message family that the schema describes"),
    ("schema_version", IntegerType(), "Version within the subject"),
    ("schema_fields", ArrayType(_CONTRACT_FIELD), "Declared members"),
)
SCHEMA_REQUEST = extend_schema(
    select_fields(REGISTRY, "subject", "schema_fields"),
    ("request_id", COUNT, "Orders the requests"),
)

MINUTE_METRICS = build_schema(
    ("metric_minute", TIME, "Minute in which the events happened, in UTC"),
    ("event_count", COUNT, "Events of any type"),
    ("page_view_count", COUNT, "Pages viewed"),
    ("add_to_cart_count", COUNT, "Lines added to carts"),
    ("checkout_started_count", COUNT, "Checkouts begun"),
    ("order_paid_count", COUNT, "Order lines paid"),
    ("gross_revenue", MONEY, "Price times quantity of the paid lines"),
    ("created_order_count", COUNT, "Order lines created"),
    ("cancelled_order_count", COUNT, "Order lines cancelled"),
)
FUNNEL_COUNTS = (
    "page_view_count",
    "add_to_cart_count",
    "checkout_started_count",
    "order_paid_count",
)
ORDER_COUNTS = ("created_order_count", "cancelled_order_count")

GOLD_METRICS = extend_schema(
    MINUTE_METRICS,
    ("paid_event_count", COUNT, "Order lines paid"),
    ("cancellation_rate", RATE, "Cancelled over created lines; may exceed 1"),
)

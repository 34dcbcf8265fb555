"""Schemas for the raw and cleaned tables, plus event log constants."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Values of the event log's `event` column.
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
PURCHASE = "transaction"

# Event payload keys extracted during cleaning.
OFFER_PAYLOAD_KEY = "offer id"
AMOUNT_PAYLOAD_KEY = "amount"

# Completion events use a different payload key for the offer ID.
COMPLETED_OFFER_PAYLOAD_KEY = "offer_id"

# Composite key that identifies an offer receipt.
RECEIPT_KEY = ("person", "offer_id", "received_time")


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RAW_OFFERS = _build_schema(
    id=StringType(),
    reward=LongType(),
    difficulty=LongType(),
    duration=DoubleType(),
    offer_type=StringType(),
    channels=ArrayType(StringType()),
)
RAW_CUSTOMERS = _build_schema(
    id=StringType(),
    gender=StringType(),
    age=LongType(),
    became_member_on=StringType(),
    income=DoubleType(),
)
RAW_EVENTS = _build_schema(
    person=StringType(),
    event=StringType(),
    time=LongType(),
    value=MapType(StringType(), StringType()),
)
RAW_DELIVERIES = StructType([*RAW_EVENTS, StructField("delivery", IntegerType())])
NUMBERED_LINES = _build_schema(line_id=LongType(), line=StringType())

CLEAN_OFFERS = _build_schema(
    id=StringType(),
    reward=LongType(),
    difficulty=LongType(),
    duration=DoubleType(),
    offer_type=StringType(),
    web=IntegerType(),
    mobile=IntegerType(),
    social=IntegerType(),
)
CLEAN_CUSTOMERS = _build_schema(
    id=StringType(),
    gender=StringType(),
    age=LongType(),
    became_member_on=DateType(),
    income=DoubleType(),
)
CLEAN_EVENTS = _build_schema(
    person=StringType(),
    event=StringType(),
    time=LongType(),
    offer_id=StringType(),
    amount=DoubleType(),
)

"""Explicit schemas for the warehouse's input and core tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()

# Money and percentages are exact decimals, never doubles.
AMOUNT = DecimalType(12, 2)
ROUBLES = DecimalType(14, 2)
MART_TOTAL = DecimalType(16, 2)
TOTAL = DecimalType(38, 2)
PERCENT = DecimalType(5, 2)
RATE = DecimalType(12, 4)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PAYMENT = dict(
    client_id=ID, merchant_id=ID, amount=AMOUNT, currency=TEXT, status=TEXT, tx_ts=TIME
)
CLIENT = dict(client_id=ID, full_name=TEXT, city=TEXT, segment=TEXT, registered_at=DATE)
MERCHANT = dict(merchant_id=ID, merchant_name=TEXT, category=TEXT)
FACT = dict(
    tx_id=ID,
    client_id=ID,
    merchant_id=ID,
    tx_ts=TIME,
    tx_date=DATE,
    amount=AMOUNT,
    currency=TEXT,
    amount_rub=ROUBLES,
    status=TEXT,
)
WIDE = dict(
    tx_id=ID,
    tx_ts=TIME,
    tx_date=DATE,
    client_id=ID,
    city=TEXT,
    segment=TEXT,
    merchant_id=ID,
    category=TEXT,
    amount=AMOUNT,
    currency=TEXT,
    amount_rub=ROUBLES,
    status=TEXT,
)
DAILY_MART = dict(
    report_date=DATE,
    city=TEXT,
    category=TEXT,
    tx_total=COUNT,
    tx_success=COUNT,
    tx_declined=COUNT,
    sum_rub=MART_TOTAL,
    avg_check_rub=ROUBLES,
    declined_share=PERCENT,
)
CLIENT_MART = dict(
    client_id=ID,
    full_name=TEXT,
    city=TEXT,
    segment=TEXT,
    tx_count=COUNT,
    total_rub=MART_TOTAL,
    avg_check_rub=ROUBLES,
    declined_share=PERCENT,
    last_tx_ts=TIME,
)

INPUTS = {
    "transactions_raw": schema(tx_id=ID, **PAYMENT, loaded_at=TIME),
    "transactions_resent": schema(resend_id=ID, tx_id=ID, **PAYMENT, loaded_at=TIME),
    "incoming_payments": schema(batch_ts=TIME, **PAYMENT),
    "payment_messages": schema(message_id=ID, sent_at=TIME, payload=TEXT),
    "dim_client": schema(**CLIENT),
    "dim_merchant": schema(**MERCHANT),
    "client_exports": schema(export_id=ID, **CLIENT, changed_at=TIME),
    "merchant_exports": schema(export_id=ID, **MERCHANT, changed_at=TIME),
    "fx_rates": schema(rate_id=ID, rate_date=DATE, currency=TEXT, rate_rub=RATE),
}

"""Streaming ingestion of CSV landing files and the JSON message feed into staging."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from paystrata import schemas
from paystrata.functions.times import load_time
from paystrata.operators.keyed import anti_join, all_not_null, union_all
from paystrata.operators.loads import insert_if_absent, range_filter
from paystrata.plans.staging import stage_payments
from paystrata.plans.warehouse import Warehouse
from paystrata.schemas import ID, TEXT, TIME, schema
from paystrata.session import run_in_parallel
from paystrata.sources.landing import split_valid_and_rejected, stream_landing_files
from paystrata.sources.messages import STAGED, parse_messages
from paystrata.sources.table import TableLayout, Marks
from paystrata.streaming.runner import Pace, read_inbox, run_stream

UNREADABLE_RECORDS = TableLayout(
    "stg.unreadable_records",
    schema(source_file=TEXT, unreadable_record=TEXT, reason=TEXT, loaded_at=TIME),
    sort_by=("loaded_at",),
    defaults={"loaded_at": load_time},
)
BAD_MESSAGES = TableLayout(
    "stg.bad_messages",
    schema(message_id=ID, sent_at=TIME, payload=TEXT, outcome=TEXT, loaded_at=TIME),
    key=("message_id",),
    sort_by=("message_id",),
    defaults={"loaded_at": load_time},
)


def load_records(warehouse: Warehouse, records: DataFrame, marks: Marks) -> None:
    """Stage a batch of CSV files, and quarantine corrupt records and files with an invalid header."""
    quarantine, (payments, rejected_df) = warehouse.table(
        UNREADABLE_RECORDS
    ), split_valid_and_rejected(records)
    if not quarantine.has_reached(marks):
        quarantine.append(rejected_df, marks)
    if not warehouse.staging.has_reached(marks):
        stage_payments(warehouse, payments, marks)


def ingest_files(warehouse: Warehouse, landing: str, pace: Pace = Pace()) -> None:
    """Load each CSV file under ``landing`` into staging exactly once, across restarts."""
    records = stream_landing_files(warehouse.spark, landing, pace.max_files)
    run_stream(warehouse, "landing_files", records, load_records, pace)


def load_messages(warehouse: Warehouse, parsed: DataFrame, marks: Marks) -> None:
    """Stage valid messages and quarantine invalid ones, skipping ids already in the target table."""
    messages = parsed.dropDuplicates(["message_id"])
    is_valid = col("outcome") == STAGED
    existing_df = warehouse.staging.read().filter(range_filter(parsed, "message_id"))
    run_in_parallel(
        warehouse.spark,
        lambda: stage_payments(
            warehouse,
            anti_join(messages.filter(is_valid), existing_df, ["message_id"]),
            marks,
        ),
        lambda: insert_if_absent(
            warehouse.table(BAD_MESSAGES), parsed.filter(~is_valid)
        ),
    )


def consume_feed(warehouse: Warehouse, inbox: str, pace: Pace = Pace()) -> None:
    """Parse the payment messages in ``inbox`` and load each exactly once, however late it is redelivered."""
    messages = read_inbox(warehouse.spark, inbox, "payment_messages", pace)
    run_stream(warehouse, "message_feed", parse_messages(messages), load_messages, pace)


def get_message_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome and parsed payment columns of each message consumed so far."""
    staged = (
        warehouse.staging.read()
        .filter(all_not_null("message_id"))
        .withColumn("outcome", lit(STAGED))
    )
    return union_all([staged, warehouse.table(BAD_MESSAGES).read()]).select(
        "message_id", "outcome", *schemas.PAYMENT
    )

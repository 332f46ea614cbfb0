"""Parse payments from JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    size,
    when,
)

from paystrata import schemas
from paystrata.operators.keyed import any_of

STAGED = "staged"
BAD_JSON = "bad_json"
BAD_VALUE = "bad_value"

# Required format of each typed field. Casts alone would also accept whitespace, exponents and date-only values.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
FIELD_PATTERNS = {
    "client_id": INTEGER_PATTERN,
    "merchant_id": INTEGER_PATTERN,
    "amount": r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z",
    "tx_ts": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z",
}
# Matches the next number outside a JSON string, along with the text preceding it.
NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_fields(messages: DataFrame) -> DataFrame:
    """Add ``_fields``, the payment fields as raw strings; null unless the payload is exactly one JSON object.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the payload is
    parsed as the first element of an array whose second element must be a sentinel (``seal``).
    Numbers are quoted first, because the parser would otherwise reformat them.
    """
    sentinel = md5("payload")
    quoted = regexp_replace("payload", NEXT_NUMBER_PATTERN, '$1"$2"')
    wrapped = concat(lit("["), quoted, lit(',{"seal":"'), sentinel, lit('"}]'))
    fields = ",".join(f"{name}:string" for name in schemas.PAYMENT)
    elements = col("_elements")
    is_single_object = (size(elements) == 2) & (get(elements, 1)["seal"] == sentinel)
    parsed = messages.withColumn(
        "_elements",
        from_json(wrapped, f"array<struct<{fields},seal:string>>", STRICT_JSON),
    )
    return parsed.withColumn("_fields", when(is_single_object, get(elements, 0)))


def _text(name: str) -> Column:
    return col("_fields")[name]


def _try_cast_field(name: str) -> Column:
    """Cast the field to its schema type, returning null if it is missing or invalid."""
    if name not in FIELD_PATTERNS:
        return _text(name)
    return when(
        _text(name).rlike(FIELD_PATTERNS[name]),
        _text(name).try_cast(schemas.PAYMENT[name]),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``outcome`` and the payment columns parsed from ``payload``.

    The outcome is ``bad_json`` unless the payload is exactly one JSON object, ``bad_value`` if a field
    is present but invalid, and otherwise ``staged``. Numbers may be quoted, missing fields are null
    and unknown fields are ignored. An invalid message has nulls in all payment columns.
    """
    typed_df = _with_fields(messages).withColumns(
        {name: _try_cast_field(name) for name in schemas.PAYMENT}
    )
    has_invalid_field = any_of(
        _text(name).isNotNull() & col(name).isNull() for name in FIELD_PATTERNS
    )
    outcome = (
        when(col("_fields").isNull(), BAD_JSON)
        .when(has_invalid_field, BAD_VALUE)
        .otherwise(STAGED)
    )
    return typed_df.withColumn("outcome", outcome).select(
        *messages.columns,
        "outcome",
        *[
            when(col("outcome") == STAGED, col(name)).alias(name)
            for name in schemas.PAYMENT
        ],
    )

"""Input table schemas and schema validation."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from twinclock.columns import EXTRACTION, RECEPTION, RESUMED, TIME

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
# Avoids overflow and precision loss in sums and products of 64-bit integers.
WIDE_INTEGER = DecimalType(38, 0)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STREAM_COLUMNS = {"exchange": STRING, "symbol": STRING, "name": STRING}
TICK_COLUMNS = {
    TIME: TIMESTAMP,
    **STREAM_COLUMNS,
    "value": DOUBLE,
    "sequence": BIGINT,
    RECEPTION: BIGINT,
    EXTRACTION: BIGINT,
    RESUMED: BIGINT,
}
DELIVERY_COLUMNS = {**TICK_COLUMNS, "delivery_id": BIGINT, "delivered_at": TIMESTAMP}
LINE_COLUMNS = {
    "line_id": BIGINT,
    "topic": STRING,
    "logged_at": TIMESTAMP,
    "payload": STRING,
}
CADENCE_COLUMNS = {
    "symbol": STRING,
    "name": STRING,
    "regime": STRING,
    "q_d_arrival_p50": DOUBLE,
    "q_d_extraction_p50": DOUBLE,
}

TICK_SCHEMA = build_schema(TICK_COLUMNS)
DELIVERY_SCHEMA = build_schema(DELIVERY_COLUMNS)
LINE_SCHEMA = build_schema(LINE_COLUMNS)
CADENCE_SCHEMA = build_schema(CADENCE_COLUMNS)

INPUT_SCHEMAS = {
    "binance_ticks": TICK_SCHEMA,
    "kucoin_ticks": TICK_SCHEMA,
    "kucoin_cadence": CADENCE_SCHEMA,
    "late_ticks": DELIVERY_SCHEMA,
    "tick_lines": LINE_SCHEMA,
}


def validate_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type.

    Extra columns and column order are ignored. Timestamps without a time zone are treated as UTC.
    """
    actual_types = {
        field.name: (
            TIMESTAMP if field.dataType == TimestampNTZType() else field.dataType
        )
        for field in actual
    }
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif (actual_type := actual_types[field.name].simpleString()) != expected_type:
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")

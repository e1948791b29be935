"""Strict decoding of raw JSON feed lines into ticks, entirely inside the JVM.

``from_json`` coerces types and ignores trailing text. Parsing into a variant preserves each field's
JSON type, so every rejected line gets a precise rejection reason.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import EXTRACTION
from twinclock.settings import MILLISECOND, instant
from twinclock.sources.schemas import BIGINT, DOUBLE, STRING, TICK_COLUMNS, TIMESTAMP

ACCEPTED = "accepted"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"

_OPTIONAL_FIELDS = ("value", EXTRACTION)
_MAX_EPOCH_MILLIS = instant("9999-12-31 23:59:59.999") // MILLISECOND


def _try_cast_variant(field: Column, data_type: str) -> Column:
    return F.try_variant_get(field, "$", data_type)


def _decode_string(field: Column) -> Column:
    return F.when(
        F.schema_of_variant(field) == "STRING", _try_cast_variant(field, "string")
    )


def _decode_double(field: Column) -> Column:
    is_number = F.schema_of_variant(field).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, _try_cast_variant(field, "double"))


def _decode_bigint(field: Column) -> Column:
    """Decode a 64-bit integer from a quoted or unquoted JSON integer."""
    is_integer = (F.schema_of_variant(field) == "BIGINT") | _decode_string(field).rlike(
        r"\A-?[0-9]+\z"
    )
    return F.when(is_integer, _try_cast_variant(field, "bigint"))


def _decode_timestamp(field: Column) -> Column:
    millis = _decode_bigint(field)
    return F.when(millis.between(0, _MAX_EPOCH_MILLIS), F.timestamp_millis(millis))


_DECODERS = {
    STRING: _decode_string,
    DOUBLE: _decode_double,
    BIGINT: _decode_bigint,
    TIMESTAMP: _decode_timestamp,
}


def _with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``_fields``: the top-level fields, or null unless the payload is exactly one JSON object.

    The parser stops after the first value. To detect trailing text, the payload is wrapped in an
    array with its hash as a sentinel, which is the second element only if nothing follows the object.
    """
    sentinel = F.xxhash64("payload")
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get("_parsed", "$[1]", "bigint") == sentinel
    return lines_df.withColumn("_parsed", F.try_parse_json(wrapped_payload)).withColumn(
        "_fields",
        F.when(
            is_single_value,
            F.try_variant_get("_parsed", "$[0]", "map<string, variant>"),
        ),
    )


def decode_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``outcome`` and the nine tick columns, which are null unless the line is accepted."""
    fields, tick = F.col("_fields"), F.col("_tick")
    decoded_columns = [
        _DECODERS[data_type](fields[name]).alias(name)
        for name, data_type in TICK_COLUMNS.items()
    ]
    is_present = {
        name: fields[name].isNotNull() & ~F.is_variant_null(fields[name])
        for name in TICK_COLUMNS
    }
    has_missing_field = reduce(
        or_,
        [~is_present[name] for name in TICK_COLUMNS if name not in _OPTIONAL_FIELDS],
    )
    has_bad_type = reduce(
        or_, [is_present[name] & tick[name].isNull() for name in TICK_COLUMNS]
    )
    outcome = (
        F.when(fields.isNull(), MALFORMED)
        .when(has_missing_field, MISSING_FIELD)
        .when(has_bad_type, BAD_TYPE)
        .otherwise(ACCEPTED)
    )
    return (
        _with_parsed_fields(lines_df)
        .withColumn("_tick", F.struct(*decoded_columns))
        .withColumn("outcome", outcome)
        .withColumn("_tick", F.when(F.col("outcome") == ACCEPTED, tick))
        .select(*lines_df.columns, "outcome", "_tick.*")
    )

"""Strict JSON parsing and typed field extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
    xxhash64,
)

from foresift.functions import ColumnOrName, evaluate_once, quoted

# Spark's parser allows these by default; the JSON standard does not.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Variant types inferred for numbers without a decimal point or an exponent.
INTEGER_TYPE_PATTERN = r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$"


def parse_json_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless the entire string is a single valid JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an
    object and followed by a marker field containing its hash, which is verified after parsing.
    """
    marker = xxhash64(text)
    wrapped = concat(
        lit('{"value":'), text, lit(',"marker":'), marker.cast("string"), lit("}")
    )
    parsed = from_json(wrapped, f"value {data_type}, marker long", STRICT_JSON_OPTIONS)
    return evaluate_once(
        parsed, lambda fields: when(fields["marker"] == marker, fields["value"])
    )


def json_field(text: ColumnOrName, path: str, data_type: str) -> Column:
    """Extract a JSON path such as ``$.scores[0]`` as ``data_type``, or null if it is missing or the cast fails."""
    return try_variant_get(parse_json_strict(text, "variant"), path, data_type)


def json_integer(text: ColumnOrName, key: str) -> Column:
    """Extract a top-level JSON integer as a double. Strings, floats and all other types return null."""

    def extract_integer(value: Column) -> Column:
        return when(
            schema_of_variant(value).rlike(INTEGER_TYPE_PATTERN),
            try_variant_get(value, "$", "double"),
        )

    return evaluate_once(
        parse_json_strict(text, f"struct<{quoted(key)}: variant>")[key], extract_integer
    )

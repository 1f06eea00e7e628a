"""Strict JSON decoding and lossless JSON encoding."""

import re
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from atalaya.functions.expressions import bind

JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# NaN and Infinity are still allowed because common JSON writers produce them.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "error",
}
# Randomised so that a payload cannot forge the field. Results do not depend on its name.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"
# A JSON number with a fraction or an exponent.
_REAL_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
)


def to_json_line(*fields: Column | str) -> Column:
    """Serialise fields as a single-line JSON object, with unescaped non-ASCII and microsecond UTC timestamps."""
    return to_json(struct(*fields), JSON_WRITE_OPTIONS)


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as it appears in JSON records, regardless of the session time zone."""
    return btrim(to_json(array(timestamp), JSON_WRITE_OPTIONS), lit('["]'))


def _quote_real_numbers(text: Column | str, schema: str) -> Column:
    """Quote real numbers in the schema's string fields, so Spark doesn't reformat 1.50 as 1.5."""
    field_pattern = "|".join(dict.fromkeys(re.findall(r"(\w+):?\s+string\b", schema)))
    return regexp_replace(
        text,
        rf'("(?:{field_pattern})"\s*+:\s*+)({_REAL_NUMBER_PATTERN})(?=\s*+[,}}])',
        '$1"$2"',
    )


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse a string into a struct, returning null unless it is exactly one complete JSON object.

    A field of the wrong type becomes null without invalidating its record. ``from_json`` alone can't
    distinguish that from a truncated record, and ignores anything after the first value. The input is
    therefore wrapped in an array that ends with a sentinel: input that closes the array early loses
    the sentinel and can't forge one. The few records with a parse error are parsed again without the
    schema's fields: if that also fails, the JSON is malformed. Numbers in string fields are kept verbatim.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        _quote_real_numbers(text, schema),
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )

    def parse_envelope(*fields: str) -> Column:
        item_schema = ", ".join([*fields, f"{_SENTINEL_FIELD} boolean"])
        return from_json(
            envelope,
            f"{_SENTINEL_FIELD} array<struct<{item_schema}>>, error string",
            _STRICT_JSON_OPTIONS,
        )

    def extract_record(parsed: Column) -> Column:
        items = parsed[_SENTINEL_FIELD]
        is_well_formed = parsed["error"].isNull() | parse_envelope()["error"].isNull()
        return when(
            get(items, 1)[_SENTINEL_FIELD] & is_well_formed,
            get(items, 0).dropFields(_SENTINEL_FIELD),
        )

    return bind(parse_envelope(schema), extract_record)

"""Parsers for source values stored as strings. Malformed input returns null."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numbers import finite

# Spark's casts alone are too lenient: they accept '45f', 'NaN', hexadecimal and stray control characters.
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})"
_ISO_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?\z"
)


def is_null_or_empty(text: Column) -> Column:
    """Return whether the string is null or empty. Whitespace-only strings are not considered empty."""
    return text.isNull() | (text == "")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits, allowing a sign, leading zeros and surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number such as '-5.', '.5' or '1.25e3'. Null or empty input returns 0."""
    return F.when(is_null_or_empty(text), 0.0).when(
        text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double"))
    )


def parse_id_list(text: Column) -> Column:
    """Parse a list such as '[3, 7]', '3' or '[]' into an array of ids. Returns null if any token is invalid."""
    list_body = F.rtrim(F.ltrim(text, F.lit("[")), F.lit("]"))
    ids = F.transform(F.split(list_body, ","), parse_integer)
    return F.when(list_body == "", F.array().cast("array<bigint>")).when(
        F.forall(ids, F.isnotnull), ids
    )


def parse_day_first_time(text: Column) -> Column:
    """Parse 'dd/MM/yyyy HH:mm:ss' or 'yyyy-MM-dd HH:mm:ss' as a local timestamp, truncated to whole seconds."""
    iso_text = F.regexp_replace(F.trim(text), _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return F.regexp_extract(iso_text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )


def normalise_code(text: Column) -> Column:
    """Trim a bill number or address and uppercase its ASCII letters. Returns null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(
        trimmed != "",
        F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase),
    )

"""Strict parsers for numbers and timestamps in message fields. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(16,2)"
AMOUNT_TOTAL_TYPE = "decimal(26,2)"

# Spark's casts also accept padding, exponents and partial dates, so the input is validated with a regex first.
_INTEGER_PATTERN = r"^-?[0-9]+\z"
_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?\z"


def as_integer(col: Column | str, data_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign, returning null if the value overflows `data_type`."""
    return F.regexp_extract(col, _INTEGER_PATTERN, 0).try_cast(data_type)


def as_epoch(col: Column | str, max_digits: int) -> Column:
    """Parse an unsigned epoch timestamp of at most `max_digits` digits: 10 for seconds, 13 for milliseconds."""
    return F.regexp_extract(col, rf"^[0-9]{{1,{max_digits}}}\z", 0).try_cast("bigint")


def as_amount(col: Column | str) -> Column:
    """Parse a plain decimal number as a monetary amount, rounding half cents away from zero."""
    return F.regexp_extract(col, _DECIMAL_PATTERN, 0).try_cast(AMOUNT_TYPE)


def date_id(col: Column | str) -> Column:
    """Extract `yyyy-MM-dd` from a valid `yyyy-MM-dd HH:mm:ss[.fraction]` string, without time zone conversion."""
    return F.regexp_extract(col, _TIMESTAMP_PATTERN, 1).try_cast("date").cast("string")


def sum_or_zero(col: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(col), F.lit(0))


def integer_sum(col: Column) -> Column:
    """Sum untrusted integers like `sum_or_zero`, returning null on 64-bit overflow instead of raising."""
    return sum_or_zero(col.cast("decimal(28,0)")).try_cast("bigint")

"""Strict parsing of single CSV lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import with_pushdown_barrier

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def with_csv_fields(
    df: DataFrame, csv_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Parse `csv_col` into string columns, keeping only rows that are one CSV line with exactly the given fields.

    Fields are unquoted but not trimmed, and empty fields become null. Lines are validated with a regex first
    because `from_csv` tolerates stray quotes and an incorrect field count.
    """
    line_pattern = "^" + ",".join([_FIELD_PATTERN] * len(field_names)) + r"\z"
    schema = ", ".join(f"{name} string" for name in field_names)
    well_formed = df.filter(F.regexp_like(csv_col, F.lit(line_pattern)))
    parsed = with_pushdown_barrier(
        well_formed, "_fields", F.from_csv(csv_col, schema, {"escape": '"'})
    )
    return parsed.selectExpr(
        *df.columns, *(f"nullif(_fields.{name}, '') AS {name}" for name in field_names)
    )

"""Strict JSON parsing that stays in the JVM and parses each message once."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_MAP_TYPE = "map<string,string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Randomized so that producers cannot spoof the sentinel.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(4)}"


def with_pushdown_barrier(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so Catalyst cannot inline it into downstream filters."""
    return df.withColumn(output_col, F.explode(F.array(value)))


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, schema: str
) -> DataFrame:
    """Parse the JSON object in `json_col` into the struct column `output_col`, using the DDL `schema`.

    The struct is null unless the entire input is a single well-formed object. A field with a type mismatch,
    such as a number where an object is expected, becomes null without affecting the other fields.

    Spark's parsers ignore trailing content after the first value, so the input is wrapped in an array whose
    second element must be the sentinel. `from_json` is the fast path; the few records that do not match the
    schema are reparsed as a variant to distinguish syntax errors from type mismatches.
    """
    wrapper_schema = (
        f"{_SENTINEL_FIELD} array<struct<{schema}, {_SENTINEL_FIELD} boolean>>"
    )
    wrapped = F.expr(
        f"""concat('{{"{_SENTINEL_FIELD}":[', {json_col}, ',{{"{_SENTINEL_FIELD}":true}}]}}')"""
    )
    df = with_pushdown_barrier(
        df,
        output_col,
        F.from_json(wrapped, f"{wrapper_schema}, misfit string", _STRICT_JSON_OPTIONS),
    )
    reparsed = (
        f"try_cast(try_parse_json({output_col}.misfit) AS struct<{wrapper_schema}>)"
    )
    body = F.expr(
        f"if({output_col}.misfit IS NULL, {_unwrap_expr(output_col)}, {_unwrap_expr(reparsed)})"
    )
    return with_pushdown_barrier(df, output_col, body).withColumn(
        output_col, F.col(output_col).dropFields(_SENTINEL_FIELD)
    )


def _unwrap_expr(wrapper: str) -> str:
    elements = f"{wrapper}.{_SENTINEL_FIELD}"
    return f"if(get({elements}, 1).{_SENTINEL_FIELD}, get({elements}, 0), NULL)"


def may_contain_any(json_col: str, terms: Sequence[str]) -> Column:
    """Build a cheap prefilter that is true for any JSON containing one of `terms` as a string value or key.

    This lets a job skip most messages without parsing them. Escape sequences can encode a term differently, so
    input with ASCII escapes always passes. All input passes if any term is not a plain ASCII identifier.
    """
    if not all(term.isascii() and term.isidentifier() for term in terms):
        return F.lit(True)
    literal_matches = (f"""contains({json_col}, '{term}"')""" for term in terms)
    return F.expr(" OR ".join([*literal_matches, rf"contains({json_col}, r'\u00')"]))


def has_member(json_col: str, key: str) -> Column:
    """Check whether the JSON object has the top-level `key`, even if its value is null."""
    return may_contain_any(json_col, [key]) & F.array_contains(
        F.json_object_keys(json_col), key
    )


def members_except(json_col: str, excluded: Column) -> Column:
    """Return the top-level fields not in `excluded` as a string map, or null if there are none."""
    has_other_fields = (
        F.size(F.array_except(F.json_object_keys(json_col), excluded)) > 0
    )
    other_fields = F.map_filter(
        F.from_json(json_col, FIELD_MAP_TYPE),
        lambda key, _: ~F.array_contains(excluded, key),
    )
    return F.when(has_other_fields, other_fields)


def merge_maps(base: str, overrides: str) -> Column:
    """Merge two field maps. Values in `overrides` take precedence, even if null. A null map is treated as empty."""
    base_only = (
        f"map_filter({base}, (key, _) -> NOT map_contains_key({overrides}, key))"
    )
    return F.expr(
        f"coalesce(map_concat({base_only}, {overrides}), {overrides}, {base})"
    )

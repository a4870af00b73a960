"""Joins published as append-only changelogs with retractions.

An outer join that eagerly emits a null-padded row must retract it when the matching row arrives.
A changelog has two extra columns: `origin`, the source message ids that uniquely identify a row, and
`withdrawn`, which marks a second copy of the row as a retraction of the first.

Each join side has an *arrival* column: a struct of its micro-batch id and `msg_id`, or null if unmatched.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import first_by_key


def get_arrival_order(df: DataFrame, alias: str) -> Column:
    """Return the arrival struct for `df`, defaulting to batch 0 if there is no `batch` column."""
    batch_expr = "batch" if "batch" in df.columns else "0L"
    return F.expr(f"named_struct('batch', {batch_expr}, 'msg_id', msg_id) AS {alias}")


def with_join_metadata(joined: DataFrame, arrival_cols: Sequence[str]) -> DataFrame:
    """Add each joined row's `origin`, the `batch` that completed it, and the processing time `row_op_ts`."""
    return joined.selectExpr(
        "*",
        f"struct({', '.join(f'{name}.msg_id AS {name}' for name in arrival_cols)}) AS origin",
        f"greatest({', '.join(arrival_cols)}).batch AS batch",
        "current_timestamp() AS row_op_ts",
    )


def build_outer_join_changelog(
    joined: DataFrame,
    inner_sides: Sequence[str],
    outer_sides: Mapping[str, Sequence[str]],
    batch_id: int,
    all_versions: bool = False,
) -> DataFrame:
    """Return the changelog entries for micro-batch `batch_id`, given the current outer join result `joined`.

    `inner_sides` lists the arrival columns of the inner sides. `outer_sides` maps each outer side's arrival
    column to the columns it populates. A null-padded row that is created and superseded in the same batch is
    omitted unless `all_versions` is set. `caused_by` is the id of the message that emitted or retracted a row.
    """
    arrival_cols = [*inner_sides, *outer_sides]
    completed_at = F.greatest(*arrival_cols)
    entries = joined.withColumns({"_cause": completed_at, "withdrawn": F.lit(False)})
    if all_versions or batch_id > 0:
        padded = _build_null_padded_versions(joined, inner_sides, outer_sides)
        emitted = (
            completed_at < F.col("_replaced")
            if all_versions
            else completed_at.batch < F.col("_replaced.batch")
        )
        with_retractions = padded.filter(emitted).withColumn(
            "withdrawn", F.expr("explode(array(false, true))")
        )
        cause = F.when(F.col("withdrawn"), F.col("_replaced")).otherwise(completed_at)
        entries = entries.unionByName(
            with_retractions.withColumn("_cause", cause).drop("_replaced")
        )
    batch_entries = entries.filter(f"_cause.batch = {batch_id}").selectExpr(
        "*", "_cause.msg_id AS caused_by"
    )
    return with_join_metadata(batch_entries, arrival_cols).drop(
        "_cause", "batch", *arrival_cols
    )


def standing(log: DataFrame) -> DataFrame:
    """Return the changelog rows that have not been retracted."""
    retractions = log.filter("withdrawn").select("origin")
    return (
        log.filter("NOT withdrawn")
        .join(retractions, "origin", "left_anti")
        .select(log.columns)
    )


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserts and retractions that turn snapshot `before` into `after`."""
    combined = before.withColumn("withdrawn", F.lit(True)).unionByName(
        after.withColumn("withdrawn", F.lit(False))
    )
    origin_count = F.count("*").over(Window.partitionBy("origin"))
    return (
        combined.withColumn("_copies", origin_count)
        .filter("_copies = 1")
        .drop("_copies")
    )


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop changelog metadata, leaving the business columns, which are deterministic across runs."""
    return df.drop("row_op_ts", "origin", "caused_by", "withdrawn")


def _build_null_padded_versions(
    joined: DataFrame,
    inner_sides: Sequence[str],
    outer_sides: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return every version of each joined row with one or more of its matched outer sides set to null.

    `_replaced` holds the earliest arrival that superseded the version.
    """

    def nullify_sides(sides: tuple[str, ...]) -> Column:
        padded_cols = [
            F.expr(f"if({side in sides}, NULL, {name}) AS {name}")
            for side, side_cols in outer_sides.items()
            for name in (side, *side_cols)
        ]
        all_matched = F.expr(" AND ".join(f"{side} IS NOT NULL" for side in sides))
        return F.when(
            all_matched,
            F.struct(*padded_cols, F.array_min(F.array(*sides)).alias("_replaced")),
        )

    subsets = [
        sides
        for size in range(len(outer_sides))
        for sides in combinations(outer_sides, size + 1)
    ]
    outer_cols = {
        name for side, side_cols in outer_sides.items() for name in (side, *side_cols)
    }
    inner_cols = [name for name in joined.columns if name not in outer_cols]
    padded = joined.select(
        *inner_cols, F.inline(F.array_compact(F.array(*map(nullify_sides, subsets))))
    )
    return first_by_key(padded, [*inner_sides, *outer_sides], ["_replaced"])

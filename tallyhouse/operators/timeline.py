"""Skew-resistant lag, lead and forward/backward fill per key.

A window partitioned by a hot key sorts all of that key's rows in one task. A timeline partitions each key's
rows into time slices instead. Only the *boundary rows* (the first and last of each slice) share a window across
slices, so that window holds at most two rows per slice, regardless of how many rows the key has.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.session import get_num_splits

SLICE_SECONDS = 60

SLICE = "_slice"
IS_FIRST_IN_SLICE = "_opens_slice"
IS_LAST_IN_SLICE = "_closes_slice"
POSITION_IN_SLICE = "_place_in_slice"
_INNER_SLICE = "_inner_slice"


@dataclass(frozen=True)
class Timeline:
    """Window operations over rows grouped by `keys` and ordered by the integer column `time`, then by `ties`.

    Without a `slice_width`, slices are equal-sized range partitions instead of fixed time intervals. This costs
    a sampling pass and an extra shuffle, but can also split a key whose rows all have the same timestamp.
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    slice_width: int | None = SLICE_SECONDS

    @property
    def inside(self) -> WindowSpec:
        """Window over a key's rows within one slice."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(self.time, *self.ties)

    @property
    def across(self) -> WindowSpec:
        """Window over a key's boundary rows across all slices. Interior rows stay partitioned by slice."""
        return Window.partitionBy(*self.keys, _INNER_SLICE).orderBy(
            self.time, *self.ties
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the helper columns required by the `inside` and `across` windows."""
        if self.slice_width:
            df = df.withColumn(SLICE, F.expr(f"{self.time} div {self.slice_width}"))
        else:
            repartitioned = df.repartitionByRange(
                get_num_splits(df), *self.keys, self.time, *self.ties
            )
            df = repartitioned.withColumn(SLICE, F.spark_partition_id())
        window = self.inside
        df = df.withColumns(
            {
                POSITION_IN_SLICE: F.row_number().over(window),
                IS_LAST_IN_SLICE: F.isnull(F.lead(SLICE).over(window)),
            }
        )
        return df.selectExpr(
            "*",
            f"{POSITION_IN_SLICE} = 1 AS {IS_FIRST_IN_SLICE}",
            f"if({POSITION_IN_SLICE} = 1 OR {IS_LAST_IN_SLICE}, NULL, {SLICE}) AS {_INNER_SLICE}",
        )

    @staticmethod
    def unsliced(df: DataFrame) -> DataFrame:
        return df.drop(
            SLICE, IS_FIRST_IN_SLICE, IS_LAST_IN_SLICE, POSITION_IN_SLICE, _INNER_SLICE
        )

    def with_previous(
        self, df: DataFrame, output_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct `output_col` with `columns` from the key's previous row, or null for its first row."""
        return self._with_neighbour(
            df, output_col, columns, offset=1, edge=IS_FIRST_IN_SLICE
        )

    def with_next(
        self, df: DataFrame, output_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct `output_col` with `columns` from the key's next row, or null for its last row."""
        return self._with_neighbour(
            df, output_col, columns, offset=-1, edge=IS_LAST_IN_SLICE
        )

    def filled(
        self, df: DataFrame, forward: Sequence[str] = (), backward: Sequence[str] = ()
    ) -> DataFrame:
        """Forward-fill nulls in the `forward` columns and backward-fill nulls in the `backward` columns, per key.

        Runs three passes: within slices, across boundary rows, and within slices again to fill interior rows.
        """
        fill_exprs = {name: F.expr(f"lag({name}) IGNORE NULLS") for name in forward}
        fill_exprs |= {name: F.expr(f"lead({name}) IGNORE NULLS") for name in backward}
        df = self.sliced(df)
        for window in (self.inside, self.across, self.inside):
            df = df.withColumns(
                {
                    name: F.coalesce(name, expr.over(window))
                    for name, expr in fill_exprs.items()
                }
            )
        return self.unsliced(df)

    def _with_neighbour(
        self,
        df: DataFrame,
        output_col: str,
        columns: Sequence[str],
        offset: int,
        edge: str,
    ) -> DataFrame:
        neighbour = F.lag(F.struct(*columns), offset)
        df = self.sliced(df).withColumn(output_col, neighbour.over(self.inside))
        resolved_neighbour = F.when(F.col(edge), neighbour.over(self.across)).otherwise(
            F.col(output_col)
        )
        return self.unsliced(df.withColumn(output_col, resolved_neighbour))

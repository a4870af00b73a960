"""Storage for dimension tables, whose names and columns are defined by the routing rules.

Each dimension is an upsert table of string columns under `dim/`, with two metadata columns: `_pk`, the primary
key, and `_written`, which maps each column ever written for that key to the last `msg_id` that wrote it. This
preserves a column's value when a later rule omits it, and distinguishes "never written" from "written as null".
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import MergeStrategy, union_all
from tallyhouse.session import run_concurrently
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.tables import get_current_version, create_empty_df
from tallyhouse.storage.upserts import UpsertTable

_DIM_DIR = "dim"
_LONG_FORMAT_SCHEMA = (
    "sink_table string, pk string, column_name string, column_value string"
)
_EMPTY_NAME = "%"


def escape_name(name: str) -> str:
    """Percent-encode a configured name for paths and case-insensitive schemas. Lowercase identifiers are unchanged."""
    escaped = re.sub(
        r"^_|[^a-z0-9_]", lambda match: "%" + match.group().encode().hex("%"), name
    )
    return escaped or _EMPTY_NAME


def configured_name(stored: str) -> str:
    return "" if stored == _EMPTY_NAME else unquote(stored)


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose name and columns are defined by the routing rules."""

    name: str
    columns: Sequence[str]

    @staticmethod
    def exists(root: Folder, name: str) -> bool:
        return get_current_version(root / _DIM_DIR / escape_name(name)) is not None

    @classmethod
    def open(
        cls, root: Folder, name: str, extra_columns: Sequence[str] = ()
    ) -> "Dimension":
        """Return the dimension with its existing columns under `root`, if any, followed by `extra_columns`."""
        stored_columns: list[str] = []
        if version := get_current_version(root / _DIM_DIR / escape_name(name)):
            latest_batch = version / f"batch={version.numbered('batch')[-1]}"
            stored_columns = [
                col
                for col in root.spark.read.parquet(latest_batch.path).columns
                if col[0] != "_"
            ]
        return cls(
            name,
            list(
                dict.fromkeys([*map(configured_name, stored_columns), *extra_columns])
            ),
        )

    @property
    def table(self) -> UpsertTable:
        fields = [f"{column} string" for column in self._quoted] + [
            "_pk string",
            "_written map<string,bigint>",
        ]
        return UpsertTable(
            f"{_DIM_DIR}/{escape_name(self.name)}",
            ", ".join(fields),
            merge=MergeStrategy(("_pk",), self._merge),
            view=lambda df: df.drop("_pk", "_written"),
        )

    def rows_from(self, routed_changes: DataFrame) -> DataFrame:
        """Return the changes routed to this table, each pruned to the columns listed in its rule."""
        column_exprs = (
            f"if(array_contains(sink_columns, _names[{index}]), data[_names[{index}]], NULL) AS {column}"
            for index, column in enumerate(self._quoted)
        )
        table_changes = routed_changes.filter(F.col("sink_table") == self.name).filter(
            "pk IS NOT NULL"
        )
        return self._with_names(table_changes).selectExpr(
            *column_exprs,
            "pk AS _pk",
            "map_from_arrays(sink_columns, array_repeat(msg_id, size(sink_columns))) AS _written",
        )

    def cells(self, root: Folder) -> DataFrame:
        """Unpivot the table to one row per key and column, omitting columns never written for that key."""
        value_map = f"map_from_arrays(_names, array({', '.join(self._quoted)}))"
        return (
            self._with_names(self.table.stored(root))
            .selectExpr(
                "_pk AS pk",
                "_written",
                f"explode({value_map}) AS (column_name, column_value)",
            )
            .filter("_written[column_name] IS NOT NULL")
            .withColumn("sink_table", F.lit(self.name))
            .drop("_written")
        )

    @property
    def _quoted(self) -> list[str]:
        return [f"`{escape_name(name)}`" for name in self.columns]

    def _with_names(self, df: DataFrame) -> DataFrame:
        """Add the configured names as an array column. They can contain any character, so are never inlined in SQL."""
        return df.withColumn("_names", F.split(F.lit(",".join(self.columns)), ","))

    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge rows by key, taking each column's value from the highest `msg_id` that wrote it."""
        msg_id_exprs = [
            f"_written[_names[{index}]]" for index in range(len(self.columns))
        ]
        values = ", ".join(
            f"max_by({col}, {msg_id}) AS {col}"
            for col, msg_id in zip(self._quoted, msg_id_exprs)
        )
        max_msg_ids = ", ".join(f"max({msg_id})" for msg_id in msg_id_exprs)
        merged = F.expr(
            f"struct({values}, map_from_arrays(_names, array({max_msg_ids})) AS _written) AS _merged"
        )
        return (
            self._with_names(df)
            .groupBy("_pk", "_names")
            .agg(merged)
            .selectExpr("_pk", "_merged.*")
        )


def read_long_format(root: Folder, dimensions: Sequence[Dimension]) -> DataFrame:
    """Union the given dimensions in long format, with one row per `sink_table`, `pk` and `column_name`."""
    return union_all(
        [
            create_empty_df(root.spark, _LONG_FORMAT_SCHEMA),
            *(dimension.cells(root) for dimension in dimensions),
        ]
    )


class AllDimensions:
    """All stored dimension tables, exposed as a single long-format output."""

    name = _DIM_DIR

    def read(self, root: Folder) -> DataFrame:
        return read_long_format(
            root,
            run_concurrently(
                root.spark, lambda name: Dimension.open(root, name), self.names(root)
            ),
        )

    def was_streamed_to(self, root: Folder) -> bool:
        return any(
            Dimension(name, columns=()).table.was_streamed_to(root)
            for name in self.names(root)
        )

    def names(self, root: Folder) -> list[str]:
        table_names = map(configured_name, (root / _DIM_DIR).children())
        return [name for name in table_names if Dimension.exists(root, name)]


DIMENSIONS = AllDimensions()

"""Test helpers for generating synthetic text, building edge-case rows and reading sample tables without Spark."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "spread",
    "count",
    "_lane",
    "id",
    "size",
    "label",
    "score",
    "weight",
    "a.b",
)


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(2)


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return add_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def add_conflicting_columns(df: DataFrame, *more: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in (*CONFLICTING_COLUMNS, *more)}
    )


def kept_clashes(row, *more: str) -> bool:
    return all(row[name] == "theirs" for name in (*CONFLICTING_COLUMNS, *more))


def prose(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    random = Random(seed)
    syllables = (
        "an ble do en fi gra hu is ko la mer no or pi qua re sto tu ve wa".split()
    )
    return " ".join(
        "".join(random.choices(syllables, k=random.randint(1, 3)))
        for _ in range(num_words)
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def run_duckdb_query(data_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{Path(data_dir, f'{table}.parquet')}'"
        )
        return connection.execute(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

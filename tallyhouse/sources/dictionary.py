"""The code dictionary (a code-to-name lookup table), read from the landing zone or from the shop database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.messages import Landing

DICTIONARY_TABLE = "base_dic"


class DictionarySource(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current dictionary: `dic_code` and `dic_name`, one row per code."""


@dataclass(frozen=True)
class LandedDictionary:
    landing: Landing

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema("dic_code string, dic_name string")
        return broadcast_if_small(
            reader.parquet(self.landing.location(DICTIONARY_TABLE))
        )


@dataclass(frozen=True)
class JdbcDictionary:
    """JDBC dictionary source. The connection `properties` may contain a password, so the repr omits them."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.jdbc(
            self.url, DICTIONARY_TABLE, properties=dict(self.properties)
        )
        return broadcast_if_small(
            df.selectExpr("cast(dic_code AS string)", "cast(dic_name AS string)")
        )


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return LandedDictionary(Landing(data_dir)).read(spark)


def with_name(
    df: DataFrame, dictionary: DataFrame, code_col: str, name_col: str
) -> DataFrame:
    """Look up `code_col` in the dictionary and add `name_col`. Rows with a null or unknown code are dropped."""
    return df.join(
        dictionary.selectExpr(f"dic_code AS {code_col}", f"dic_name AS {name_col}"),
        code_col,
    )

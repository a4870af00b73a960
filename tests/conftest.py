import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.storage.folder import Folder
from tallyhouse.streaming.job import Warehouse
from tests.support.chaos import generate_fuzz_messages
from tests.support.shop import ShopDataBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Lets the many short-lived sessions share their generated classes.
            "spark.sql.artifact.isolation.enabled": "false",
            # The optimising JIT compiler costs more than it saves on thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "3",
            # Use a zone with DST that is neither UTC nor the shop's, to expose reliance on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample landing folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def chaos_dir(tmp_path_factory) -> str:
    return ShopDataBuilder(tmp_path_factory.mktemp("chaos")).land(
        generate_fuzz_messages(seed=1), files=3
    )


@pytest.fixture
def shop(tmp_path) -> ShopDataBuilder:
    return ShopDataBuilder(tmp_path / "landing")


@pytest.fixture
def root(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "tables"))


@pytest.fixture
def warehouse(spark, shop, tmp_path) -> Warehouse:
    return Warehouse.over(spark, shop.land(), str(tmp_path / "warehouse"))

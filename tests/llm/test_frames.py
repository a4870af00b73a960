"""Test that lookups match with and without broadcasting, and that executors do not need the library installed."""

import pickletools

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tallyhouse.llm.frames import BROADCAST_CONF_KEY, with_lookup
from tallyhouse.llm.page_layout import Page
from tallyhouse.llm.personal_data import find_spans
from tallyhouse.llm.quality import QualityModel
from tallyhouse.llm.shingles import Shingling
from tallyhouse.llm.texts import CHUNK_BYTES, iter_text_chunks
from tallyhouse.llm.toxicity import ToxicityModel
from tallyhouse.session import settings_applied
from tests.llm.support import (
    create_documents_df,
    create_df,
    kept_clashes,
    get_physical_plan,
)


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000", True), ("10", False)])
def test_lookup_is_broadcast_only_within_threshold(spark, limit, is_broadcast):
    documents_df = create_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    ).withColumn("found", F.lit("stale"))
    lookup_df = create_df(spark, [(1, "one"), (3, "three")], "key long, found string")
    with settings_applied(
        spark, {BROADCAST_CONF_KEY: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined = with_lookup(
            documents_df, F.col("doc_id"), lookup_df, spread_by=F.col("text")
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
        result = sorted(joined.collect(), key=lambda row: row.text)
    assert [row.found for row in result] == ["one", "one", None, None]
    assert all(map(kept_clashes, result))


def test_chunks_are_size_bounded_and_never_split_a_text():
    texts = [b"", b"x" * 3 * CHUNK_BYTES, *[b"y" * 1000] * 3000]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk] == texts
    assert max(sum(map(len, chunk[1:])) for chunk in chunks) <= CHUNK_BYTES
    assert list(iter_text_chunks(pa.array([], pa.binary()))) == []


@pytest.mark.parametrize(
    "task_code", [Page, find_spans, QualityModel, Shingling, ToxicityModel]
)
def test_pickled_task_code_references_no_tallyhouse_modules_outside_llm(task_code):
    names = [
        str(argument)
        for _, argument, _ in pickletools.genops(cloudpickle.dumps(task_code))
    ]
    assert [
        name
        for name in names
        if name.startswith("tallyhouse.") and not name.startswith("tallyhouse.llm")
    ] == []

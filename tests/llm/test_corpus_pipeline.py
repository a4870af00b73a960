"""Test that each pipeline stage handles its injected defects and leaves other documents unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import create_df, kept_clashes, prose, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = prose(1000, 30)
# Synthetic documents covering low-quality text, duplicates, benchmark contamination and an email address.
CLEAN_DOCS = {n: prose(n, 100) for n in range(40)}
LOW_QUALITY_DOCS = {
    n: prose(n, 100).replace(" ", "!!! ").upper() for n in range(40, 60)
}
DUPLICATE_AND_CONTAMINATED_DOCS = {
    60: CLEAN_DOCS[0],
    61: CLEAN_DOCS[1] + " and more",
    62: f"{prose(62, 100)} {BENCHMARK_QUESTION}",
}
PII_DOCS = {63: f"{prose(63, 100)} ann [at] example [dot] org"}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    documents = [
        *(
            CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_AND_CONTAMINATED_DOCS | PII_DOCS
        ).items(),
        (2, CLEAN_DOCS[2]),
        (64, prose(64, 100_000)),
    ]
    labels = [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | LOW_QUALITY_DOCS]
    tables = {
        "documents": add_conflicting_columns(
            create_df(
                spark,
                [(n, text, None, None, len(text)) for n, text in documents],
                DOCUMENTS_SCHEMA,
            )
        ),
        "labels": create_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_df(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_end_to_end(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    expected = CLEAN_DOCS | {63: f"{prose(63, 100)} [EMAIL]", 64: prose(64, 100_000)}
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected.items())
    assert all(
        row.n_chars == len(row.text) and row.epoch == 0 and kept_clashes(row)
        for row in rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_null_rows(spark, corpus_dir, name, stage):
    empty_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    result = stage(spark, empty_df, corpus_dir)
    assert result.collect() == [] and result.drop("epoch").dtypes == empty_df.dtypes

    edge_cases = [(None,) * 5, (None,) * 5, (1, "", "", "", 0)]
    actual = Counter(
        map(
            tuple,
            stage(
                spark, create_df(spark, edge_cases, DOCUMENTS_SCHEMA), corpus_dir
            ).collect(),
        )
    )
    assert actual in {
        "quality": [Counter(edge_cases), Counter()],
        "mixing": [Counter()],
    }.get(name, [Counter(edge_cases)])

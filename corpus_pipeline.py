"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, PII redaction, mixing.

Each stage takes a session, the previous stage's output and the corpus table directory. Every stage except the
last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.mixing import document_sizes, mix
from tallyhouse.llm.personal_data import redact_pii
from tallyhouse.llm.queries import (
    QUALITY_THRESHOLD,
    build_mix_plan,
    build_quality_model,
    read_table,
)
from tallyhouse.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    materialize_to,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose quality score meets the threshold. Null text is scored as an empty string."""
    return docs.filter(
        build_quality_model(spark, sf_dir).score("text") >= QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with no words or a null id are kept."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap benchmark passages. Rows with no words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for changed text. Keeps all rows, even with null text."""
    redacted_text = redact_pii("text")
    n_chars = F.when(redacted_text != F.col("text"), F.length(redacted_text)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted_text, "n_chars": n_chars})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. `epoch` indexes repeated rows."""
    return mix(docs, build_mix_plan(document_sizes(docs)))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_folder = create_scratch_folder(spark, name)
        # Clean up the stage's scratch tables as soon as its output is written.
        with scratch_scope(spark):
            docs = materialize_to(stage_folder, stage(spark, docs, sf_dir))
    return docs

"""Queries that run each operator with production settings on a directory of corpus tables, with per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import with_benchmark_overlap
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.language_model import train_language_model
from tallyhouse.llm.mixing import (
    assign_cyclic_weights,
    document_sizes,
    plan_mix,
    with_allocation,
)
from tallyhouse.llm.personal_data import PII_KINDS, detect_pii
from tallyhouse.llm.quality import QualityModel, train_quality_model
from tallyhouse.llm.top_k import quantise_vectors, top_k
from tallyhouse.llm.toxicity import train_toxicity_model
from tallyhouse.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Hosts whose names contain one of these words form the seed set for distrust scores.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, holding out one of five folds."""
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~_in_fold(0, of=5))
        .selectExpr("doc_id", "quality AS label")
    )
    return train_quality_model(read_table(spark, data_dir, "documents"), labels_df)


def build_mix_plan(sizes_df: DataFrame) -> DataFrame:
    """Plan a mix that allocates the corpus's total word count by `SOURCE_WEIGHTS`, up to three epochs per source."""
    return plan_mix(
        sizes_df,
        assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_epochs=3,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's trust and distrust scores."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_HOST_WORDS
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: matched word count, spans and benchmark items."""
    documents_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_overlap(documents_df, benchmark_df).selectExpr(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        "cast(size(overlap.item_ids) AS long) AS n_items",
        "sha2(array_join(overlap.item_ids, ','), 256) AS items_sha256",
        "overlap.contaminated",
        "array_join(transform(overlap.spans, span -> concat(span.start, ':', span.end)), ',') AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    sizes_df = document_sizes(read_table(spark, data_dir, "documents"))
    return with_allocation(sizes_df, build_mix_plan(sizes_df)).selectExpr(
        "doc_id",
        "size",
        "allotment.source_size",
        "allotment.target",
        "size * allotment.copies AS taken",
        "source",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each id divisible by 50, quantising at a scale of 256."""
    vectors_df = quantise_vectors(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors_df.filter("id % 50 = 0"), vectors_df, k=5).withColumnRenamed(
        "id", "vec_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    score = build_quality_model(spark, data_dir).score("text")
    return _predict(
        read_table(spark, data_dir, "documents"),
        _in_fold(0, of=5),
        score,
        QUALITY_THRESHOLD,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of unobfuscated matches, and the spans of all matches."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = read_table(spark, data_dir, "documents").select(
        "doc_id", detect_pii("text").alias("found")
    )
    return pii_df.withColumn(
        "plain", F.expr("filter(found, span -> span.plain)")
    ).selectExpr(
        "doc_id",
        *(
            f"cast(size(filter(plain, span -> span.kind = '{kind}')) AS long) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
        "cast(size(found) - size(plain) AS long) AS n_added",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and degree at Jaccard similarity 0.8 over five-word shingles."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out one of three folds from training."""
    documents_df = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    return _predict(
        documents_df,
        held_out,
        train_toxicity_model(documents_df, labels_df).score("text"),
        TOXICITY_THRESHOLD,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained with one of five folds held out."""
    documents_df = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = train_language_model(documents_df.filter(~held_out))
    return model.with_scores(documents_df).select(
        "doc_id",
        held_out.alias("held_out"),
        "scores.n_tokens",
        "scores.n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "scores.base_score",
        "scores.score",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `of` equals `fold`. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _predict(
    documents_df: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents_df.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

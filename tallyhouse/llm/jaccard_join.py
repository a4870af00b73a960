"""Jaccard similarity self-join and near-duplicate removal based on word shingles.

1. Documents with identical shingles are collapsed into one weighted *set*, so exact duplicates add no comparisons.
2. The chosen-path search groups candidate sets into connected *neighbourhoods*.
3. Texts within each neighbourhood are compared exactly. Tasks emit only link counts and spanning edges.
4. The connected components of those edges are the near-duplicate classes.

A neighbourhood too large for one task is partitioned into blocks. A linear pass finds its *core*, whose members need
no pairwise comparison. Only the blocks of non-core members (the *fringe*) are compared against all other blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.chosen_path import SimilaritySearch, find_candidate_edges
from tallyhouse.llm.frames import unique_column_name, with_lookup
from tallyhouse.llm.shingles import Shingling
from tallyhouse.llm.texts import map_texts, utf8
from tallyhouse.operators.components import connected_components
from tallyhouse.storage.scratch import materialize

_ANCHORS_PER_BLOCK = 1 / 8
_SIGNATURE_TYPE = (
    "struct<fingerprint: binary, size: long, sketch: array<long>, digest: binary>"
)

CoreFinder = Callable[[pa.Table], pa.Table]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have a Jaccard similarity of at least `search.threshold`.

    Texts are split on ASCII whitespace, and only A-Z are lower-cased. A text shorter than `width` words is one
    shingle. Every link is verified against the full texts, and the threshold is inclusive. Each task holds two
    blocks of about `block_sets` sets or `block_shingles` shingles.

    Rows with null or blank text, or a null `doc_id`, are never linked. Repeated rows count as ordinary duplicates.
    Different texts sharing an id belong to one class. Only `doc_id` and `text` are read. Empty input returns no rows.
    """

    width: int = 5
    search: SimilaritySearch = SimilaritySearch()
    block_sets: int = 768
    block_shingles: int = 500_000

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `class_id` (the minimum id in its connected component) and `n_links`.

        `n_links` is the number of other documents similar to this one, including exact duplicates.
        """
        return self._classified(documents, self._shingling.tight_core).drop("row_key")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return the documents with the minimum id in each class, unchanged, keeping one copy of repeated rows."""
        # Only class membership is needed, not exact link counts, so the core only has to be connected.
        linked = self._classified(documents, self._shingling.connected_core).filter(
            "n_links > 0"
        )
        status_col = unique_column_name(documents, "fate")
        status = F.when(F.expr("any(doc_id != class_id)"), "dropped").when(
            F.count("*") > 1, "repeated"
        )
        duplicates = linked.groupBy(F.col("row_key").alias("key")).agg(
            status.alias(status_col)
        )
        duplicates = materialize(
            duplicates.filter(F.isnotnull(status_col)), "duplicates"
        )
        annotated = with_lookup(
            documents, _row_key(), duplicates, spread_by=F.spark_partition_id()
        )
        deduplicated = annotated.filter(F.isnull(status_col))
        is_repeated = F.col(status_col) == "repeated"
        if not duplicates.filter(is_repeated).isEmpty():
            deduplicated = deduplicated.union(
                annotated.filter(is_repeated).dropDuplicates(["doc_id", "text"])
            )
        return deduplicated.drop(status_col)

    @property
    def _shingling(self) -> Shingling:
        return Shingling(
            self.width, Fraction(self.search.threshold).limit_denominator()
        )

    def _classified(self, documents: DataFrame, find_core: CoreFinder) -> DataFrame:
        signatures = self._signatures(documents)
        first_doc = F.min(
            F.struct(F.col("doc_id").alias("id"), "row_key", "size")
        ).alias("first")
        grouped = (
            signatures.filter("size > 0")
            .groupBy("fingerprint")
            .agg(first_doc, F.count("*").alias("weight"))
        )
        sets = materialize(
            grouped.select("fingerprint", "weight", "first.*"), "shingle-sets"
        )
        duplicate_sets = sets.filter("weight > 1").selectExpr(
            "fingerprint AS key", "id AS original"
        )
        joined = with_lookup(
            signatures, F.col("fingerprint"), duplicate_sets, spread_by=F.col("row_key")
        )
        canonical = joined.filter(
            "size > 0 AND doc_id = coalesce(original, doc_id)"
        ).withColumnRenamed("doc_id", "id")

        neighbours = connected_components(find_candidate_edges(canonical, self.search))
        comparisons = materialize(
            self._compare(_with_texts(neighbours, sets, documents), find_core),
            "comparisons",
        )
        roots = connected_components(
            comparisons.selectExpr("id AS a", "root AS b")
        ).withColumnRenamed("node", "id")
        link_counts = comparisons.groupBy("row_key").agg(F.sum("links").alias("links"))
        assignments = (
            sets.join(roots, "id", "left")
            .join(link_counts, "row_key", "left")
            .selectExpr(
                "fingerprint AS key",
                "coalesce(root, id) AS class_id",
                "weight - 1 + coalesce(links, 0) AS n_links",
                "id",
            )
        )
        assignments = assignments.filter("n_links > 0 OR class_id != id").drop("id")
        return with_lookup(
            signatures, F.col("fingerprint"), assignments, spread_by=F.col("row_key")
        ).selectExpr(
            "doc_id",
            "row_key",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
        )

    def _signatures(self, df: DataFrame) -> DataFrame:
        compute_signatures = self._shingling.signatures
        text = F.when(F.isnotnull("doc_id"), F.col("text"))
        signature = map_texts(text, lambda: compute_signatures, _SIGNATURE_TYPE)
        signatures = df.select(
            F.col("doc_id").cast("long"),
            _row_key().alias("row_key"),
            signature.alias("signed"),
        )
        return materialize(
            signatures.select("doc_id", "row_key", "signed.*"), "signatures"
        )

    def _compare(self, members: DataFrame, find_core: CoreFinder) -> DataFrame:
        """Compare neighbouring sets, returning rows of `row_key`, `id`, a connected `root` and partial `links`."""
        sizes = members.groupBy(F.col("neighbourhood").alias("key")).agg(
            self._blocks(F.lit(True)).alias("blocks")
        )
        members = with_lookup(
            members,
            F.col("neighbourhood"),
            sizes.filter("blocks > 1"),
            spread_by=F.col("id"),
        )
        small_df = members.filter("blocks IS NULL").withColumns(
            {"block": F.lit(0), "other": F.lit(0)}
        )
        large_df = members.filter("blocks IS NOT NULL")
        if large_df.isEmpty():
            return self._compare_cells(small_df)

        large_df = self._with_core(large_df, find_core)
        block = F.expr(
            "if(in_core, fringe_blocks + pmod(row_key, core_blocks), pmod(row_key, fringe_blocks))"
        )
        other_block = F.expr(
            "explode(sequence(0, fringe_blocks + if(in_core, 0, core_blocks) - 1))"
        )
        block_pairs = (
            large_df.filter("fringe_blocks > 0")
            .withColumn("block", block)
            .withColumn("other", other_block)
        )
        core = large_df.filter("in_core").selectExpr(
            "row_key", "id", "core_id AS root", "core_weight - weight AS links"
        )
        return self._compare_cells(
            small_df.unionByName(block_pairs.select(small_df.columns))
        ).unionByName(core)

    def _with_core(self, members: DataFrame, find_core: CoreFinder) -> DataFrame:
        """Flag core members using anchors replicated to each block of a neighbourhood; add core and fringe sizes."""
        is_sampled = (
            F.pmod(F.xxhash64("row_key"), F.ceil(F.col("blocks") / _ANCHORS_PER_BLOCK))
            == 0
        )
        block_id = F.expr(
            "explode(if(anchor, sequence(0, blocks - 1), array(pmod(row_key, blocks))))"
        )
        assigned = members.withColumn(
            "anchor", is_sampled | F.expr("id = neighbourhood")
        ).withColumn("block", block_id)
        core = assigned.groupBy("neighbourhood", "block").applyInArrow(
            lambda group: find_core(group), "row_key long"
        )
        core = core.distinct().selectExpr("row_key AS key", "true AS in_core")
        in_core = F.col("in_core")
        members = with_lookup(
            members, F.col("row_key"), core, spread_by=F.col("id")
        ).fillna({"in_core": False})
        totals = members.groupBy(F.col("neighbourhood").alias("key")).agg(
            self._blocks(in_core).alias("core_blocks"),
            self._blocks(~in_core).alias("fringe_blocks"),
            F.expr("min(id) FILTER (WHERE in_core) AS core_id"),
            F.expr("sum(weight) FILTER (WHERE in_core) AS core_weight"),
        )
        return with_lookup(
            members, F.col("neighbourhood"), totals, spread_by=F.col("id")
        )

    def _compare_cells(self, members: DataFrame) -> DataFrame:
        compare = self._shingling.compare
        block_pairs = members.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        grouped = block_pairs.drop("size", "blocks", "other").groupBy(
            "neighbourhood", "low", "high"
        )
        return grouped.applyInArrow(
            lambda group: compare(group), "row_key long, id long, root long, links long"
        )

    def _blocks(self, condition: Column) -> Column:
        """Return the number of blocks needed for the group members that satisfy `condition`."""
        num_shingles = F.sum(F.when(condition, F.col("size")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / self.block_sets,
                num_shingles / self.block_shingles,
            )
        )


def _with_texts(
    neighbours: DataFrame, shingle_sets: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return one row per shingle set that has neighbours, with its `neighbourhood` and a representative `text`."""
    members = neighbours.union(neighbours.selectExpr("root", "root").distinct()).toDF(
        "id", "neighbourhood"
    )
    members = members.join(shingle_sets, "id").selectExpr(
        "row_key AS key", "id", "weight", "size", "neighbourhood"
    )
    texts = documents.select(_row_key().alias("row_key"), utf8("text").alias("text"))
    matched = with_lookup(
        texts, F.col("row_key"), members, spread_by=F.spark_partition_id()
    ).filter("id IS NOT NULL")
    return materialize(matched.distinct(), "neighbours")


def _row_key() -> Column:
    """Hash `doc_id` and `text` to distinguish rows that share an id."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")

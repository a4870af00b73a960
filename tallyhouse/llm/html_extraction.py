"""Extract the main text of web pages using each host's most common content paths.

A site renders its articles with a few templates. Scoring a page in isolation can pick the wrong container, for
example when the comments are longer than the article, but most of a site's pages agree. Each page therefore votes
for the DOM path of its best container, votes are counted per host, and a second pass uses each host's top paths.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import unique_column_name, with_lookup
from tallyhouse.llm.page_layout import Page
from tallyhouse.llm.texts import map_texts, iter_text_chunks, utf8


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, paths_per_host: int = 4
) -> DataFrame:
    """Add or replace the `text` column of `pages` (`url`, `html`) with the extracted article text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are removed. Character
    references are decoded, and blocks are joined in document order with whitespace collapsed to single spaces.

    A page with no host, or with none of its host's paths, falls back to its own best container. Null or empty HTML
    yields an empty string. Returns one row per input row, and each duplicate row counts as a separate vote.
    """
    paths_col = unique_column_name(pages, "paths")
    top_paths = select_top_paths(pages, min_votes, paths_per_host).toDF(
        "key", paths_col
    )
    joined = with_lookup(pages, _extract_host(), top_paths, spread_by=F.col("url"))
    return joined.withColumn(
        "text", F.arrow_udf(_extract_main_texts, "string")(utf8("html"), paths_col)
    ).drop(paths_col)


def select_top_paths(
    pages: DataFrame, min_votes: int = 2, paths_per_host: int = 4
) -> DataFrame:
    """Return the top `paths` for each `host` by descending vote count, breaking ties lexicographically."""
    best_path = map_texts("html", lambda: _find_best_paths, "string")
    votes = (
        pages.filter(_extract_host() != "")
        .groupBy(_extract_host().alias("host"), best_path.alias("path"))
        .count()
    )
    # Sort null paths (pages without prose) last, because filtering them out would parse each page twice.
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.isnull("path"), F.desc("count"), "path")
    )
    top_paths = (
        votes.filter(F.col("count") >= min_votes)
        .withColumn("place", rank)
        .filter(f"place <= {paths_per_host}")
    )
    ranked = F.array_sort(F.collect_list(F.struct("place", "path")))
    return top_paths.groupBy("host").agg(F.array_compact(ranked["path"]).alias("paths"))


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), "://([^/?#]*)", 1)
    )


def _find_best_paths(pages: list[bytes]) -> list[str | None]:
    return [Page(html.decode(errors="replace")).best_path() for html in pages]


def _extract_main_texts(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for pages, paths in batches:
        host_paths = iter(paths.to_pylist())
        for chunk in iter_text_chunks(pages):
            texts = [
                Page(html.decode(errors="replace")).main_text(next(host_paths) or [])
                for html in chunk
            ]
            yield pa.array(texts, pa.string())

"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

Texts are normalised to lower-case words separated by single spaces. A *window* is an n-gram of `window` words from
an item, or the whole item if it is shorter. Every window contains one of the item's non-overlapping *tiles* of half
that length, so the automaton indexes only the tiles, avoiding the 13x size overhead of indexing every window. Each
document is scanned once, and the candidate windows around each matched tile are verified by exact lookup.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import unique_column_name, with_lookup
from tallyhouse.llm.texts import map_texts, utf8

# The automaton and its window index use about 80 bytes of memory on each worker per byte of benchmark text.
AUTOMATON_BYTES = 2 << 20

# Words are sequences of ASCII letters, ASCII digits and non-ASCII characters.
_NORMALISATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_WORD_PATTERN = re.compile("[^ ]+")
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_MATCHES_TYPE = f"struct<n_words: long, item_ids: array<string>, spans: {_SPANS_TYPE}>"


class _Scanner:
    """Matches texts against benchmark items using a tile automaton and an index from windows to item ids."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int) -> None:
        self._windows: defaultdict[bytes, list[str | None]] = defaultdict(list)
        self._automaton = ahocorasick.Automaton()
        for item_id, text in items:
            if words := text.translate(_NORMALISATION_TABLE).split():
                width = min(window, len(words))
                tile_size = (width + 1) // 2 if width == window else width
                for start in range(len(words) - width + 1):
                    self._windows[b" ".join(words[start : start + width])].append(
                        item_id
                    )
                for start in range(0, len(words) - tile_size + 1, tile_size):
                    pattern = _join_and_pad(words[start : start + tile_size]).decode(
                        "latin-1"
                    )
                    self._automaton.add_word(
                        pattern,
                        (tile_size, {width, *self._automaton.get(pattern, (0, ()))[1]}),
                    )
        self._automaton.make_automaton()

    def __call__(self, texts: list[bytes]) -> list[tuple]:
        return [self._scan(text.translate(_NORMALISATION_TABLE)) for text in texts]

    def _scan(self, normalised: bytes) -> tuple:
        words = normalised.split()
        matched, word_spans = set(), []
        for start, end in sorted(self._windows_near_tiles(words)):
            if (window := b" ".join(words[start:end])) in self._windows:
                matched.add(window)
                if word_spans and start <= word_spans[-1][1]:
                    word_spans[-1][1] = max(word_spans[-1][1], end)
                else:
                    word_spans.append([start, end])
        # Normalisation only replaces single ASCII bytes, so word offsets still match the original text.
        offsets = (
            [
                m.span()
                for m in _WORD_PATTERN.finditer(normalised.decode(errors="replace"))
            ]
            if matched
            else []
        )
        item_ids = {
            item_id for window in matched for item_id in self._windows[window]
        } - {None}
        spans = [
            (start, end, offsets[start][0], offsets[end - 1][1])
            for start, end in word_spans
        ]
        return len(words), list(item_ids), spans

    def _windows_near_tiles(self, words: list[bytes]) -> set[tuple[int, int]]:
        padded_text = _join_and_pad(words)
        matches = (
            list(self._automaton.iter(padded_text.decode("latin-1")))
            if self._windows
            else []
        )
        if not matches:
            return set()
        space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
        tile_ends = np.searchsorted(
            space_offsets, [end_offset for end_offset, _ in matches]
        ).tolist()
        return {
            (start, start + width)
            for tile_end, (_, (tile_size, widths)) in zip(tile_ends, matches)
            for width in widths
            for start in range(
                max(tile_end - width, 0),
                min(tile_end - tile_size, len(words) - width) + 1,
            )
        }


def _join_and_pad(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def with_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    output: str = "overlap",
    item_texts: Sequence[str] = ("text",),
    window: int = 13,
    percent: int = 5,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add or replace the struct column `output`, describing how each document's `text` overlaps the benchmark.

    - `n_words`, `n_hit`: the total word count and the number of words covered by a matching window.
    - `item_ids`: the ids of the items with a matching window, as sorted strings.
    - `spans`: the matched ranges, as word indices and code point offsets in the original text (end-exclusive).
    - `contaminated`: true if there is a match and at least `percent` percent of the words are matched.

    `benchmark` must have `item_id` and the `item_texts` columns, such as question and answer. Null texts are treated
    as empty. Rows sharing an id form one item. Items with a null id still match but are omitted from `item_ids`.
    An empty benchmark matches nothing. Returns one row per document row, including duplicates.

    A benchmark larger than `automaton_bytes` is hash-partitioned into parts of about that size, each of which
    requires its own scan of the documents.
    """
    texts = F.explode(F.array(*map(utf8, item_texts))).alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), texts).distinct()
    num_parts = math.ceil(
        (items.select(F.sum(F.length("text") + 16)).first()[0] or 1) / automaton_bytes
    )

    def find_matches(part: int) -> Column:
        rows = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part
        ).collect()
        items_bc = documents.sparkSession.sparkContext.broadcast(
            [(item_id, bytes(text)) for item_id, text in rows]
        )
        return map_texts(
            "text", lambda: _Scanner(items_bc.value, window), _MATCHES_TYPE
        )

    match_cols = [
        unique_column_name(documents, f"{output}{part}") for part in range(num_parts)
    ]
    digest = F.sha2(utf8("text"), 256)
    scanned = documents
    for part in range(1, num_parts):
        matches = documents.select(
            digest.alias("key"), find_matches(part).alias(match_cols[part])
        )
        matches = matches.filter(
            F.size(F.col(match_cols[part])["spans"]) > 0
        ).dropDuplicates(["key"])
        scanned = with_lookup(
            scanned, digest, matches, spread_by=F.spark_partition_id()
        )
    scanned = scanned.withColumn(match_cols[0], find_matches(0))
    return scanned.withColumn(
        output, _summarise_overlap(list(map(F.col, match_cols)), percent)
    ).drop(*match_cols)


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Filter out the documents that `with_benchmark_overlap` flags as contaminated, leaving the rest unchanged."""
    overlap_col = unique_column_name(documents, "overlap")
    annotated = with_benchmark_overlap(documents, benchmark, overlap_col, **options)
    return annotated.filter(~F.col(overlap_col)["contaminated"]).drop(overlap_col)


def _summarise_overlap(matches: list[Column], percent: int) -> Column:
    def collect_distinct(field: str) -> Column:
        return F.array_sort(
            F.array_distinct(
                F.flatten(F.array_compact(F.array(*(part[field] for part in matches))))
            )
        )

    spans = (
        matches[0]["spans"]
        if len(matches) == 1
        else _merge_spans(collect_distinct("spans"))
    )
    n_words = matches[0]["n_words"]
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end_word"] - span["first_word"],
    )
    return F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        collect_distinct("item_ids").alias("item_ids"),
        spans.alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= percent * n_words)).alias("contaminated"),
    )


def _merge_spans(sorted_spans: Column) -> Column:
    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged = last.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        merged = merged.withField("end", F.greatest(last["end"], span["end"]))
        extended = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged)
        return F.when(span["first_word"] <= last["end_word"], extended).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(sorted_spans, F.array().cast(_SPANS_TYPE), merge_or_append)

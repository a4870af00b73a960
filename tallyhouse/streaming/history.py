"""State for stream joins and deduplication that bounds lookups by event time without dropping late rows.

A watermark bounds state by evicting it and dropping later arrivals, but change events can arrive days late.
Instead, a job writes the rows it has seen to Parquet, in event-time *buckets* sized by its time limit, and each
micro-batch reads only the buckets within range of its own rows. A late row just causes an older bucket to be read.

    day=D/span=F_L/batch=B/      the rows of micro-batch B in buckets F to L

A span is a single bucket, or several sparse buckets combined to avoid small files.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.local_time import DAY_SECONDS
from tallyhouse.operators.joins import broadcast_if_small, semi_join
from tallyhouse.operators.keyed import first_by_key
from tallyhouse.session import cached, meanwhile
from tallyhouse.storage.folder import Folder
from tallyhouse.streaming.job import MicroBatch

HISTORY_DIR = "history"
_MIN_BUCKET_SECONDS = 60


class BucketStats(NamedTuple):
    """Row count and minimum and maximum event time for one bucket of a batch."""

    number: int
    rows: int
    first: int
    last: int


@dataclass(frozen=True)
class HistoryStore:
    """Stores the rows a job has seen up to micro-batch `batch_id`, bucketed by the `time` column (epoch seconds).

    Buckets are `limit` seconds wide if that divides a day evenly and narrower otherwise, but at least one minute.
    """

    state: Folder
    batch_id: int
    time: str = "ts"
    limit: int = 0
    rows_per_span: int = 10_000

    def census(self, df: DataFrame) -> list[BucketStats]:
        """Return statistics for each bucket in `df`, in bucket order. There are at most 1,440 buckets per day."""
        stats_df = df.groupBy(F.expr(self._bucket)).agg(
            F.count("*"), F.min(self.time), F.max(self.time)
        )
        return sorted(BucketStats(*row) for row in stats_df.collect())

    def record(
        self, df: DataFrame, bucket_stats: list[BucketStats] | None = None
    ) -> None:
        """Write this batch's rows to the history. A retry adds only the spans missing from the failed attempt."""
        spans = self._spans(self.census(df) if bucket_stats is None else bucket_stats)
        if not spans:
            return
        splits = [-math.inf, *(first for first, _ in spans), math.inf]
        bucketed_df = df.selectExpr("*", f"{self._bucket} AS bucket")
        partitioned_df = Bucketizer(
            splits=splits, inputCol="bucket", outputCol="span"
        ).transform(bucketed_df)
        partitioned_df = partitioned_df.withColumn(
            "span", F.col("span").cast("int")
        ).hint("rebalance", "span")
        with self._folder.temporary() as staging_dir:
            partitioned_df.sortWithinPartitions("span", self.time).write.parquet(
                staging_dir.path, partitionBy="span"
            )
            for span_index, (first, last) in enumerate(spans, start=1):
                batch_dir = (
                    self._folder
                    / f"day={self._day(first)}"
                    / f"span={first}_{last}"
                    / f"batch={self.batch_id}"
                )
                if not batch_dir.exists():
                    (staging_dir / f"span={span_index}").move_to(batch_dir)

    def recall(
        self, df: DataFrame, reach: int, bucket_stats: list[BucketStats] | None = None
    ) -> DataFrame | None:
        """Read earlier batches' rows, with their `batch` column, from buckets within `reach` seconds of rows in `df`.

        Only the relevant days are listed and only spans with a matching bucket are read. Return None if none match.
        """
        bucket_stats = self.census(df) if bucket_stats is None else bucket_stats
        return self.between(
            df, [(bucket.first - reach, bucket.last + reach) for bucket in bucket_stats]
        )

    def between(
        self, template_df: DataFrame, time_ranges: Sequence[tuple[int, int]]
    ) -> DataFrame | None:
        """Like `recall`, but read the buckets that overlap `time_ranges`. `template_df` provides the stored schema."""
        days = self._folder.numbered("day")
        bucket_ids = set()
        for start, end in time_ranges:
            for day in _get_values_in_range(
                days, start // DAY_SECONDS, end // DAY_SECONDS
            ):
                clipped_start = max(start, day * DAY_SECONDS)
                clipped_end = min(end, (day + 1) * DAY_SECONDS - 1)
                bucket_ids.update(
                    range(clipped_start // self._width, clipped_end // self._width + 1)
                )
        return self._read(template_df, sorted(bucket_ids))

    def _read(self, template_df: DataFrame, bucket_ids: list[int]) -> DataFrame | None:
        paths, matched_ids = [], set()
        for day_dir in (
            self._folder / f"day={day}" for day in set(map(self._day, bucket_ids))
        ):
            for span in day_dir.children():
                if ids_in_span := _get_values_in_range(
                    bucket_ids, *map(int, span.removeprefix("span=").split("_"))
                ):
                    paths.append((day_dir / span).path)
                    matched_ids.update(ids_in_span)
        if not paths:
            return None
        schema = template_df.selectExpr(
            "*", "0L AS bucket", "0L AS day", "'' AS span", "0L AS batch"
        ).schema
        history_df = (
            template_df.sparkSession.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )
        in_range_df = history_df.filter(
            f"batch < {self.batch_id} AND bucket IN ({', '.join(map(str, matched_ids))})"
        )
        return in_range_df.drop("bucket", "day", "span")

    def _spans(self, bucket_stats: list[BucketStats]) -> list[tuple[int, int]]:
        spans, row_count = [], 0
        for bucket in bucket_stats:
            is_same_day = spans and self._day(bucket.number) == self._day(spans[-1][0])
            if is_same_day and row_count + bucket.rows <= self.rows_per_span:
                spans[-1], row_count = (
                    spans[-1][0],
                    bucket.number,
                ), row_count + bucket.rows
            else:
                spans.append((bucket.number, bucket.number))
                row_count = bucket.rows
        return spans

    def _day(self, bucket_id: int) -> int:
        return bucket_id * self._width // DAY_SECONDS

    @property
    def _width(self) -> int:
        return max(
            math.gcd(self.limit or _MIN_BUCKET_SECONDS, DAY_SECONDS),
            _MIN_BUCKET_SECONDS,
        )

    @property
    def _bucket(self) -> str:
        return f"floor({self.time} / {self._width})"

    @property
    def _folder(self) -> Folder:
        return self.state / HISTORY_DIR


@contextmanager
def join_inputs(batch: MicroBatch, limit: int, hops: int = 1) -> Iterator[DataFrame]:
    """Record the batch's rows, which include all sides of a join, and yield them with join candidates from history.

    Each row has an event time `ts` and an array `links` of its join keys. Historical rows are included if they are
    reachable through at most `hops` shared keys, each spanning at most `limit` seconds. The `batch` column
    distinguishes old rows from new: a join result is new if at least one side comes from this batch.
    """
    history = HistoryStore(batch.state, batch.id, limit=limit)
    join_key = F.expr("explode(links) AS link")
    with cached(batch.rows) as batch_df, ExitStack() as cache_stack:
        # This also populates the cache. Otherwise the concurrent history write and join would each parse the messages.
        bucket_stats = history.census(batch_df)
        history_df = history.recall(batch_df, hops * limit, bucket_stats)
        inputs_df = new_df = batch_df.selectExpr("*", f"{batch.id}L AS batch")
        with meanwhile(batch.spark, lambda: history.record(batch_df, bucket_stats)):
            for hop in range(0 if history_df is None else hops):
                matched_df = semi_join(
                    history_df.select("*", join_key), inputs_df.select(join_key)
                )
                # Only multi-hop joins have rows with two join keys, which could match twice.
                matched_df = (
                    matched_df.dropDuplicates(["msg_id"]) if hop else matched_df
                )
                inputs_df = new_df.unionByName(
                    cache_stack.enter_context(cached(matched_df.drop("link")))
                )
            yield inputs_df


@contextmanager
def first_arrivals(
    batch: MicroBatch, keys: Sequence[str], time: str
) -> Iterator[DataFrame]:
    """Deduplicate by `keys` and `time`, yielding the lowest-`msg_id` row for each key not seen in an earlier batch."""
    history = HistoryStore(batch.state, batch.id, time)
    dedup_cols = [*keys, time]
    with cached(
        first_by_key(batch.rows, dedup_cols, ["msg_id"])
    ) as deduped_df, ExitStack() as cache_stack:
        new_df, keys_df = deduped_df, deduped_df.select(dedup_cols)
        seen_df = history.recall(keys_df, reach=0) if batch.id else None
        if seen_df is not None:
            # Find duplicates using only the keys. As long as there are few, full rows are not shuffled or cached again.
            duplicates_df = cache_stack.enter_context(
                cached(seen_df.join(broadcast_if_small(keys_df), dedup_cols, "semi"))
            )
            new_df = deduped_df.join(
                broadcast_if_small(duplicates_df), dedup_cols, "anti"
            )
        history.record(new_df.select(dedup_cols))
        yield new_df


def _get_values_in_range(sorted_values: list[int], lower: int, upper: int) -> list[int]:
    return sorted_values[
        bisect_left(sorted_values, lower) : bisect_right(sorted_values, upper)
    ]

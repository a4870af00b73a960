"""Detection of automated traffic and of device ids shared by many phones.

There are no labels to train on, so each signal is a linear ramp from a value that is normal for a person to one that
is implausible. Signals are combined as independent evidence (noisy-OR), and each device's strong signals are listed
with its score.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.local_time import day_from_seconds
from tallyhouse.operators.keyed import deduplicate_messages
from tallyhouse.sources.app_log import read_log
from tallyhouse.storage.scratch import materialize
from tallyhouse.traffic.sessions import DEVICE_TIMELINE, SESSION_GAP_MS

SUSPECT_SCORE_THRESHOLD = 0.5
_RAPID_GAP_MS = 500
# Minimum number of inter-event gaps for a device's timing features to be meaningful.
_MIN_GAPS = 20


@dataclass(frozen=True)
class Signal:
    """A signal whose strength scales linearly from 0 when `measure` is at `normal` to 1 when it is at `damning`."""

    name: str
    measure: str
    normal: float
    damning: float

    @property
    def strength(self) -> str:
        return f"least(greatest(({self.measure} - {self.normal}D) / ({self.damning - self.normal}D), 0D), 1D)"


SCRIPT_SIGNALS = (
    Signal("bursts", "peak_per_minute", normal=30, damning=90),
    Signal("never_rests", "peak_hours_per_day", normal=14, damning=22),
    Signal("hasty", "hasty_share", normal=0.4, damning=0.9),
    Signal("clockwork", "gap_variation", normal=0.3, damning=0.05),
)
SHARED_ID_SIGNALS = (
    Signal("many_users", "users", normal=4, damning=12),
    Signal("many_models", "models", normal=1, damning=5),
)


def compute_device_features(records: DataFrame) -> DataFrame:
    """Compute per-device features for the signals. Redeliveries are deduplicated so they don't count as rapid events."""
    deduplicated = deduplicate_messages(
        records, "mid", "ts", "common.uid", "common.model"
    )
    gap = f"if(ts - previous.ts <= {SESSION_GAP_MS}, ts - previous.ts, NULL) AS gap"
    events = DEVICE_TIMELINE.with_previous(deduplicated, "previous", ["ts"]).selectExpr(
        "mid", "ts", "uid", "model", gap
    )
    events = materialize(events, "device-activity")
    device_stats = events.groupBy("mid").agg(
        F.expr("count(*) AS records"),
        F.expr("count(DISTINCT uid) AS users"),
        F.expr("count(DISTINCT model) AS models"),
        F.expr(
            f"if(count(gap) >= {_MIN_GAPS}, avg(cast(gap < {_RAPID_GAP_MS} AS int)), NULL) AS hasty_share"
        ),
        F.expr(
            f"if(count(gap) >= {_MIN_GAPS}, try_divide(stddev_pop(gap), avg(gap)), NULL) AS gap_variation"
        ),
    )
    peak_stats = (
        events.groupBy("mid", F.expr("ts div 60000 AS minute"))
        .count()
        .groupBy("mid", day_from_seconds(F.expr("minute * 60")).alias("day"))
        .agg(
            F.max("count").alias("peak"),
            F.expr("bit_count(bit_or(shiftleft(1, int(minute div 60 % 24)))) AS hours"),
        )
        .groupBy("mid")
        .agg(
            F.max("peak").alias("peak_per_minute"),
            F.max("hours").alias("peak_hours_per_day"),
        )
    )
    return device_stats.join(peak_stats, "mid")


def score_devices(device_features: DataFrame) -> DataFrame:
    """Add `script_score`, `shared_id_score`, the combined `score`, `is_suspect` and `signs` (the strong signals)."""

    def combine_signals(signals: tuple[Signal, ...]) -> str:
        return "1 - " + " * ".join(f"(1 - {signal.strength})" for signal in signals)

    signals = SCRIPT_SIGNALS + SHARED_ID_SIGNALS
    strong_signals = ", ".join(
        f"if({signal.strength} >= {SUSPECT_SCORE_THRESHOLD}, '{signal.name}', NULL)"
        for signal in signals
    )
    return device_features.selectExpr(
        "*",
        f"{combine_signals(SCRIPT_SIGNALS)} AS script_score",
        f"{combine_signals(SHARED_ID_SIGNALS)} AS shared_id_score",
        f"{combine_signals(signals)} AS score",
        f"{combine_signals(signals)} >= {SUSPECT_SCORE_THRESHOLD} AS is_suspect",
        f"concat_ws(',', {strong_signals}) AS signs",
    )


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every device for automation and id sharing, so suspect devices can be excluded from visitor metrics."""
    return score_devices(
        compute_device_features(read_log(spark, data_dir, "common.uid", "common.model"))
    )

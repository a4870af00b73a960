"""Conversion of epoch timestamps to the shop's local time, independent of the session time zone.

Spark's `to_date`, `hour` and `date_format` interpret timestamps in the session time zone, so these functions use
epoch arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_ZONE = "Asia/Shanghai"
HOUR_SECONDS = 3600
DAY_SECONDS = 86_400


def day_from_seconds(epoch_seconds: Column | str, time_zone: str = SHOP_ZONE) -> Column:
    return _day(_to_local_seconds(F.timestamp_seconds(epoch_seconds), time_zone))


def day_from_millis(epoch_millis: Column | str, time_zone: str = SHOP_ZONE) -> Column:
    return _day(_to_local_seconds(F.timestamp_millis(epoch_millis), time_zone))


def hour_from_seconds(
    epoch_seconds: Column | str, time_zone: str = SHOP_ZONE
) -> Column:
    seconds_since_midnight = F.pmod(
        _to_local_seconds(F.timestamp_seconds(epoch_seconds), time_zone), DAY_SECONDS
    )
    return (seconds_since_midnight / HOUR_SECONDS).cast("int")


def format_epoch_millis(
    epoch_millis: Column | str, time_zone: str = SHOP_ZONE
) -> Column:
    """Format epoch milliseconds as `yyyy-MM-dd HH:mm:ss` in `time_zone`."""
    local_seconds = _to_local_seconds(F.timestamp_millis(epoch_millis), time_zone)
    return F.timestamp_add(
        "SECOND", local_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("string")


def _to_local_seconds(timestamp: Column, time_zone: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))


def _day(local_seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(local_seconds / DAY_SECONDS).cast("int"))

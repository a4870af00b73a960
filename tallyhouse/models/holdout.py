"""Time-based holdout: the most recent days are excluded from training so that models are evaluated on later data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_DAYS = 3


def get_holdout_start_day(
    df: DataFrame, day_column: Column | str, holdout_days: int = HOLDOUT_DAYS
) -> Column:
    """Return the first of the `holdout_days` calendar days ending on the latest `day_column` value in `df`."""
    latest_day = df.agg(F.max(F.unix_date(day_column))).first()[0] or 0
    return F.date_from_unix_date(F.lit(latest_day - holdout_days + 1))

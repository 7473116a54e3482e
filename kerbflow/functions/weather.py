"""Forecast interval and rain threshold definitions used for planning."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

FORECAST_INTERVAL = timedelta(hours=3)
RAIN_PROB_THRESHOLD = 0.5


def is_rain_likely(rain_prob: str = "rain_prob") -> Column:
    """Check whether the rain probability meets the threshold. Return null if the probability is null."""
    return col(rain_prob) >= RAIN_PROB_THRESHOLD

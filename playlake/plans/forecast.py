"""Forecasts of each app's daily peak of players.

A forecast is the app's usual level, with recent days counting more, times
what its weekday usually does to it. How fast old days fade and whether
weekdays matter is chosen for each app by the choice that would have forecast
its past weeks best. Only one row per app and day takes part, so an app's whole
series fits into one call.
"""

from __future__ import annotations

import sys
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Workers run these functions: ship them by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Recorded days that an app needs, days that are held back as a test, and days that are forecast.
LEAST_DAYS, TEST_DAYS, AHEAD = 28, 7, 7

#: Days after which a peak counts half; weight of "weekdays don't matter" against a weekday's own record.
HALF_LIVES = (4, 14, 60)
WEEKDAY_PRIOR = 4.0
#: Past weeks on which the choices are compared.
TRIALS = 6


def _usual(values: np.ndarray, weights: np.ndarray) -> float:
    """The weighted median: half of the weight lies at or below it."""
    order = np.argsort(values, kind="stable")
    reached = np.cumsum(weights[order])
    return float(values[order][np.searchsorted(reached, reached[-1] / 2)])


def _predict(days: np.ndarray, peaks: np.ndarray, wanted: np.ndarray, half_life: float, weekdays: bool) -> np.ndarray:
    """Forecasts for the ``wanted`` days (as day numbers) from the recorded ones before them."""
    # Errors count in relation to the peak, so a low day weighs more than a high one.
    fading = 0.5 ** ((days[-1] - days) / half_life)
    level = _usual(peaks, fading / np.maximum(peaks, 1))
    if not weekdays or level <= 0:
        return np.full(len(wanted), level)
    factors = np.ones(7)
    for weekday in range(7):
        same = days % 7 == weekday
        factors[weekday] = (WEEKDAY_PRIOR + (fading[same] * peaks[same] / level).sum()) / (WEEKDAY_PRIOR + fading[same].sum())
    return level * factors[wanted % 7]


def forecast(days: np.ndarray, peaks: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Forecasts by the choice of parameters that did best on the last recorded weeks."""

    def error(half_life: float, weekdays: bool) -> float:
        total = 0.0
        for end in range(len(days), max(len(days) - TRIALS * TEST_DAYS, 2 * TEST_DAYS), -TEST_DAYS):
            known, tested = slice(0, end - TEST_DAYS), slice(end - TEST_DAYS, end)
            guess = _predict(days[known], peaks[known], days[tested], half_life, weekdays)
            total += (np.abs(guess - peaks[tested]) / np.maximum(peaks[tested], 1)).sum()
        return total

    best = min(((h, w) for w in (False, True) for h in HALF_LIVES), key=lambda choice: error(*choice))
    return _predict(days, peaks, wanted, *best)


def _forecast_app(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("day")
    days = series["day"].to_numpy("datetime64[D]").astype(np.int64)
    peaks = series["peak"].to_numpy(np.float64)
    known = slice(0, len(days) - TEST_DAYS)
    last = series["day"].iloc[-1]
    tests = forecast(days[known], peaks[known], days[-TEST_DAYS:])
    coming = forecast(days, peaks, days[-1] + np.arange(1, AHEAD + 1))
    return pd.DataFrame(
        {
            "app_id": series["app_id"].iloc[0],
            "day": [*series["day"].iloc[-TEST_DAYS:], *(last + timedelta(days=i) for i in range(1, AHEAD + 1))],
            "actual": [*peaks[-TEST_DAYS:], *[None] * AHEAD],
            "forecast": np.concatenate([tests, coming]),
        }
    )


def forecast_daily_peaks(peaks: DataFrame) -> DataFrame:
    """Per app its last seven recorded days, forecast from those before them, and the next seven days.

    ``peaks`` has one row per app_id and day. Days without an app or a peak are
    left out, and so are apps with fewer than 28 recorded days. ``actual`` is
    the recorded peak, or NULL for the days to come.
    """
    recorded = peaks.filter("app_id is not null and day is not null and peak is not null").select("app_id", "day", "peak")
    long_enough = recorded.groupBy("app_id").count().filter(f"count >= {LEAST_DAYS}").select("app_id")
    return (
        recorded.join(long_enough, "app_id")
        .groupBy("app_id")
        .applyInPandas(_forecast_app, "app_id long, day date, actual double, forecast double")
    )

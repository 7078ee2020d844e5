"""Forecast next year's monthly accident counts per department."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.register import Register

FORECAST_YEAR = 2024

# Exponential decay: the weight of each year relative to the following year.
_RECENCY_DECAY = 0.7
# Fraction of the national trend that is expected to continue.
_TREND_DAMPING = 0.5
# A monthly count above this multiple of its baseline is an outlier, such as a batch loaded with a default date.
_SPIKE_FACTOR = 5
# A department's latest year must deviate by this many standard deviations to count as a level shift.
_SHIFT_SIGMAS = 2


def monthly_accident_forecast(
    register: Register, year: int = FORECAST_YEAR, history_years: int = 4
) -> DataFrame:
    """Return each department's monthly `forecast` for `year`, with the `actual` and `previous_year` counts.

    A single department's monthly counts are too noisy to extrapolate, so the forecast is top-down: the
    national total with a damped trend, times the department's share, times the month's share. Department
    seasonality is added in proportion to its historical persistence. Outlier spikes are smoothed first.

    All steps after the initial aggregation operate on twelve rows per department.
    """
    if history_years < 2:
        raise ValueError("a forecast needs at least two years of history")
    year_cols = [f"y{an}" for an in range(year - history_years, year)]
    history = [F.col(name) for name in year_cols]
    weights = _RECENCY_DECAY ** np.arange(history_years)[::-1]

    df = _monthly_counts(register, range(year - history_years, year + 1)).withColumn(
        "previous_year", history[-1]
    )
    df = df.withColumn(
        "known", F.max(F.greatest(*history)).over(Window.partitionBy("dep")) > 0
    ).filter("known")
    df = _with_seasonality(
        _with_shares(_smooth_spikes(df, year_cols), history, weights), history, weights
    )
    total = _weighted_sum(
        [_window_sum(count) for count in history], _trend_weights(weights)
    )
    forecast = F.greatest(
        total * (F.col("dep_share") * F.col("month_share") + F.col("season")),
        F.lit(0.0),
    )
    return df.select(
        "dep",
        "mois",
        F.col(f"y{year}").alias("actual"),
        "previous_year",
        forecast.alias("forecast"),
    )


def _smooth_spikes(df: DataFrame, year_cols: list[str]) -> DataFrame:
    """Replace counts far above both the same month in other years and their own year's median with a baseline."""
    second_highest_count = F.sort_array(F.array(*year_cols), asc=False)[1]

    def smooth(name: str) -> Column:
        baseline = F.greatest(
            second_highest_count, F.median(name).over(Window.partitionBy("dep"))
        )
        return F.when(F.col(name) > _SPIKE_FACTOR * (baseline + 1), baseline).otherwise(
            F.col(name)
        )

    return df.withColumns({name: smooth(name) for name in year_cols})


def _with_shares(
    df: DataFrame, history: list[Column], weights: np.ndarray
) -> DataFrame:
    """Add `month_share` and `dep_share`, adjusting the latter for any significant level shift in the latest year."""
    weighted_count = _weighted_sum(history, weights)
    latest_count = history[-1]
    df = df.withColumns(
        {
            "month_share": F.try_divide(
                _window_sum(weighted_count, "mois"), _window_sum(weighted_count)
            ),
            "steady_share": F.try_divide(
                _window_sum(weighted_count, "dep"), _window_sum(weighted_count)
            ),
            "latest_total": _window_sum(latest_count),
            "latest_of_dep": _window_sum(latest_count, "dep"),
        }
    )
    expected = F.col("steady_share") * F.col("latest_total")
    residual = F.col("latest_of_dep") - expected
    shift_weight = F.greatest(
        1 - F.try_divide(_SHIFT_SIGMAS**2 * expected, F.pow(residual, 2)), F.lit(0.0)
    )
    shift = F.coalesce(
        F.try_divide(shift_weight * residual, "latest_total"), F.lit(0.0)
    )
    return df.withColumn("dep_share", F.col("steady_share") + shift)


def _with_seasonality(
    df: DataFrame, history: list[Column], weights: np.ndarray
) -> DataFrame:
    """Add `season`: each row's weighted mean residual from the national seasonality, scaled by persistence.

    Persistence is the regression slope of the latest year's residuals on earlier ones, across all rows. It is
    near 0 when the residuals are noise, and near 1 when departments have their own seasonal patterns.
    """

    def seasonal_residual(count: Column) -> Column:
        excess = count - _window_sum(count, "dep") * F.col("month_share")
        return F.coalesce(F.try_divide(excess, _window_sum(count)), F.lit(0.0))

    residuals = [seasonal_residual(count) for count in history]
    df = df.withColumns(
        {
            "earlier": _weighted_sum(residuals[:-1], weights[:-1] / weights[:-1].sum()),
            "latest": residuals[-1],
            "usual": _weighted_sum(residuals, weights / weights.sum()),
        }
    )
    slope = F.try_divide(
        _window_sum(F.col("earlier") * F.col("latest")),
        _window_sum(F.pow("earlier", 2)),
    )
    persistence = F.least(F.greatest(slope, F.lit(0.0)), F.lit(1.0))
    return df.withColumn("season", persistence * F.col("usual"))


def _monthly_counts(register: Register, years: range) -> DataFrame:
    """Pivot accident counts into twelve monthly rows per department, with one column per year."""
    accidents = register.accidents("an", "mois", "dep").filter(
        F.col("dep").isNotNull() & F.col("an").isin(*years)
    )
    counts = accidents.groupBy("dep", "an", F.col("mois").alias("counted")).count()
    months = counts.withColumn("mois", F.explode(F.sequence(F.lit(1), F.lit(12))))
    same_month = F.col("counted") == F.col("mois")
    by_year = (
        F.sum(
            F.when(same_month & (F.col("an") == an), F.col("count")).otherwise(0)
        ).alias(f"y{an}")
        for an in years
    )
    return months.groupBy("dep", "mois").agg(*by_year)


def _trend_weights(weights: np.ndarray) -> np.ndarray:
    """Return coefficients that extrapolate yearly totals one year ahead, using a damped weighted linear fit."""
    year_offsets = np.arange(1 - len(weights), 1)
    slope, level = np.polyfit(year_offsets, np.eye(len(weights)), 1, w=np.sqrt(weights))
    return level + _TREND_DAMPING * slope


def _window_sum(value: Column, *partition_cols: str) -> Column:
    return F.sum(value).over(Window.partitionBy(*partition_cols))


def _weighted_sum(values: list[Column], weights: np.ndarray) -> Column:
    return sum(
        (value * float(weight) for value, weight in zip(values, weights)), F.lit(0.0)
    )

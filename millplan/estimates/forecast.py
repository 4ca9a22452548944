"""Forecast each material's demand for the next four weeks.

Demand for many strips follows a four-week cycle, so the history is split into four-week periods. The model
forecasts a material's line count from a smoothed level and trend, then multiplies it by the material's
typical line quantity, because a single mistyped quantity would otherwise dominate. Hyperparameters are
shared by all materials and selected by backtesting on the last observed period.
"""

from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millplan.estimates.weekly_demand import assign_lines_to_weeks
from millplan.functions.constants import typed_lit
from millplan.functions.quantities import TOTAL_TYPE, or_zero, total
from millplan.storage.scratch import materialize

PERIOD_WEEKS = 4
LOOK_BACK_PERIODS = 4
# A line is an outlier if its log2 quantity bucket exceeds the material's mean bucket by more than this.
TYPICAL_LINE_LOG2_RANGE = 3

# Hyperparameter grid. Weight of each period relative to the following one:
DECAYS = (0.35, 0.5)
# Line count per period at which the trend is damped by half:
TREND_LINES = (30, 100)
# Offset subtracted from the line count, since the median minimizes absolute error and lies below the mean:
DISCOUNTS = (0.5, 1.0, 1.5)

_PARAMS_SCHEMA = (
    "struct<level:array<double>,trend:array<double>,trend_lines:double,discount:double>"
)


def forecast_demand(
    components: DataFrame, schedules: DataFrame, first_monday: date, history_weeks: int
) -> DataFrame:
    """Forecast the period following the history for each material with historical demand.

    ``actual_qty`` is the demand scheduled for that period. It is included for comparison and not used for fitting.
    """
    weeks = history_weeks + PERIOD_WEEKS
    history = materialize(
        _build_demand_history(
            assign_lines_to_weeks(components, schedules, first_monday, weeks), weeks
        )
    )
    forecast = _forecast_period(
        typed_lit(_select_best_params(history), _PARAMS_SCHEMA), period=0
    )
    return history.select(
        "material_id", "last_period_qty", "actual_qty", forecast.alias("forecast_qty")
    )


def _build_demand_history(lines: DataFrame, weeks: int) -> DataFrame:
    """Return each material's ``lines`` per period and its ``typical_line`` quantity prior to periods 0 and 1.

    Periods count backwards: 0 is the forecast period, 1 is the last historical period, and so on.
    """
    period, bucket, count, quantity = map(F.col, ("period", "size", "count", "qty"))
    # Pre-aggregating leaves at most a few hundred rows per material, which bounds the window partition size.
    histogram = lines.groupBy(
        "material_id",
        F.floor((weeks - 1 - F.col("week")) / PERIOD_WEEKS).alias("period"),
        F.floor(F.log2("required_qty")).alias("size"),
    ).agg(F.count("*").alias("count"), F.sum("required_qty").alias("qty"))

    material_window = Window.partitionBy("material_id")
    typical_qtys = []
    for target in (0, 1):
        prior_count = F.when(period > target, count)
        mean_bucket = F.sum(prior_count * bucket).over(material_window) / F.sum(
            prior_count
        ).over(material_window)
        histogram = histogram.withColumn(
            f"typical_{target}",
            (period > target) & (bucket <= mean_bucket + TYPICAL_LINE_LOG2_RANGE),
        )
        is_typical = F.col(f"typical_{target}")
        typical_qtys.append(
            F.sum(F.when(is_typical, quantity)).cast("double")
            / F.sum(F.when(is_typical, count))
        )

    history = histogram.groupBy("material_id").agg(
        F.array(
            *(
                total(F.when(period == lag, count))
                for lag in range(LOOK_BACK_PERIODS + 2)
            )
        ).alias("lines"),
        F.array(*map(or_zero, typical_qtys)).alias("typical_line"),
        total(F.when(period == 1, quantity)).alias("last_period_qty"),
        total(F.when(period == 0, quantity)).alias("actual_qty"),
    )
    return history.filter(F.col("typical_line")[0] > 0)


def _build_forecast_params(decay: float, trend_lines: float, discount: float) -> dict:
    """Express a weighted linear fit as per-lag weights for its level (weighted mean) and extrapolated trend."""
    lags = np.arange(1, LOOK_BACK_PERIODS + 1)
    level = decay**lags / (decay**lags).sum()
    mean_lag = level @ lags
    trend = level * (mean_lag - lags) / (level @ (mean_lag - lags) ** 2) * mean_lag
    return {
        "level": level.tolist(),
        "trend": trend.tolist(),
        "trend_lines": trend_lines,
        "discount": discount,
    }


def _select_best_params(history: DataFrame) -> dict:
    """Grid search in a single pass for the parameters with the lowest absolute error on the last observed period."""
    candidates = [
        _build_forecast_params(*values)
        for values in product(DECAYS, TREND_LINES, DISCOUNTS)
    ]
    trials = history.select(
        "*",
        F.posexplode(typed_lit(candidates, f"array<{_PARAMS_SCHEMA}>")).alias(
            "no", "trial"
        ),
    )
    error = F.abs(_forecast_period(F.col("trial"), period=1) - F.col("last_period_qty"))
    best = (
        trials.groupBy("no")
        .agg(F.sum(error).cast(TOTAL_TYPE).alias("error"))
        .orderBy("error", "no")
        .first()
    )
    return candidates[best.no if best else 0]


def _forecast_period(params: Column, period: int) -> Column:
    """Forecast a period's demand from the preceding periods."""
    past_counts = [
        F.col("lines")[period + lag] for lag in range(1, LOOK_BACK_PERIODS + 1)
    ]
    level, trend = (
        sum(params[term][i] * count for i, count in enumerate(past_counts))
        for term in ("level", "trend")
    )
    line_count = (
        level + trend * level / (level + params["trend_lines"]) - params["discount"]
    )
    return F.greatest(line_count, F.lit(0.0)) * F.col("typical_line")[period]

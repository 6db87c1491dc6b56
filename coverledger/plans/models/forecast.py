"""Daily sales forecast for the report month: recent level x seasonal factor x weekday factor."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import null_to_zero, total
from coverledger.functions.dates import date_literal, in_period
from coverledger.sources.storage import materialize

# The level is the daily mean over this many months before the report month.
LEVEL_MONTHS = 3
# Exponential decay per year applied to older years' weights in the seasonal factor.
YEARLY_DECAY = 0.5
# Shrinkage strength: the sales count at which a line's own factors and the pooled factors have equal weight.
POOLING_SALES = 500


def sales_forecast(sales: DataFrame, settings: Settings) -> DataFrame:
    """Forecast sales per line and day of the report month, alongside last month's daily mean and actuals to date.

    The seasonal factor compares the same month in prior years with the months preceding it, so it also captures
    typical growth. Sales from the report month itself are never used in the forecast.
    """
    start = settings.month_start()
    stop = settings.month_start(1)
    eligible_sales = sales.filter(
        F.isnotnull("line") & in_period("paid_date", settings.history_start, stop)
    )
    daily_counts = materialize(
        eligible_sales.groupBy("line", F.col("paid_date").alias("day")).count()
    )
    history = daily_counts.filter(F.col("day") < date_literal(start))

    # Each factor is the ratio of observed sales to the sales expected on the same days without that effect.
    effects = {"season": _seasonal_components(settings)}
    history_days = [
        settings.history_start + timedelta(offset)
        for offset in range((start - settings.history_start).days)
    ]
    for weekday in range(7):
        weekday_share = sum(day.weekday() == weekday for day in history_days) / max(
            len(history_days), 1
        )
        effects[f"weekday{weekday}"] = (
            _count_sales_where(F.weekday("day") == weekday),
            total("count") * weekday_share,
        )
    pooled_factors = history.agg(
        *((observed + 1) / (expected + 1) for observed, expected in effects.values())
    ).first()
    factors = [
        ((observed + POOLING_SALES * pooled_factor) / (expected + POOLING_SALES)).alias(
            name
        )
        for (name, (observed, expected)), pooled_factor in zip(
            effects.items(), pooled_factors
        )
    ]
    line_components = history.groupBy("line").agg(
        _daily_mean(settings.month_start(-LEVEL_MONTHS), start).alias("level"),
        _daily_mean(settings.month_start(-1), start).alias("baseline"),
        *factors,
    )

    forecast_days = F.sequence(
        date_literal(start), date_literal(stop - timedelta(days=1))
    )
    weekday_factor = F.get(
        F.array(*(f"weekday{weekday}" for weekday in range(7))), F.weekday("day")
    )
    return (
        line_components.withColumn("day", F.explode(forecast_days))
        .join(daily_counts, ["line", "day"], "left")
        .select(
            "line",
            "day",
            (F.col("level") * F.col("season") * weekday_factor).alias("forecast"),
            "baseline",
            F.when(
                F.col("day") <= date_literal(settings.run_date), null_to_zero("count")
            ).alias("actual"),
        )
    )


def _seasonal_components(settings: Settings) -> tuple[Column, Column]:
    """Return decay-weighted sales for the report month in prior years: observed, and expected from the preceding level."""
    observed = F.lit(0.0)
    expected = F.lit(0.0)
    months_back = 12
    while settings.month_start(-months_back - LEVEL_MONTHS) >= settings.history_start:
        start = settings.month_start(-months_back)
        stop = settings.month_start(1 - months_back)
        weight = YEARLY_DECAY ** (months_back // 12 - 1)
        observed += _count_sales_where(in_period("day", start, stop)) * weight
        expected += (
            _daily_mean(settings.month_start(-months_back - LEVEL_MONTHS), start)
            * (stop - start).days
            * weight
        )
        months_back += 12
    return observed, expected


def _count_sales_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("count")))


def _daily_mean(start: date, stop: date) -> Column:
    return _count_sales_where(in_period("day", start, stop)) / (stop - start).days

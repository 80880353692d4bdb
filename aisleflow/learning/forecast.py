"""Hourly revenue forecasting based on daily and weekly seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from aisleflow.analytics.revenue import deduplicate_revenue_windows
from aisleflow.functions.clock import (
    HOUR,
    WEEK,
    from_millis,
    timestamp_literal,
    duration_millis,
    period_start,
    to_millis,
)
from aisleflow.functions.money import amount, sum_cents

HALF_LIFE_DAYS = 56

# Added to the variance of the dates to shrink the trend towards zero when history is short.
TREND_DAMPING = 49.0


def _fit_seasonal_model(history: DataFrame) -> DataFrame:
    """Return one row of fitted parameters: weekday levels, hourly shares and the growth rate.

    Recent days have higher weights. Days with no revenue rows are treated as outages and excluded.
    """
    hourly_sums = [
        sum_cents(col("cents"), F.hour("hour_start") == hour) for hour in range(24)
    ]
    daily_revenue = history.groupBy(
        "day", F.weekday(col("hour_start").cast("date")).alias("weekday")
    ).agg(F.sum("cents").alias("total"), array(*hourly_sums).alias("hours"))
    day = col("day")
    total = col("total")
    weight = col("weight")

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(when(value.isNotNull(), weight)))

    covariance = weighted_mean(day * total) - weighted_mean(day) * weighted_mean(total)
    slope = covariance / (
        weighted_mean(day * day)
        - weighted_mean(day) * weighted_mean(day)
        + TREND_DAMPING
    )
    levels = [
        weighted_mean(when(col("weekday") == weekday, total)) for weekday in range(7)
    ]
    hour_totals = [F.sum(weight * col("hours")[hour]) for hour in range(24)]
    return daily_revenue.withColumn("weight", F.pow(2.0, day / HALF_LIFE_DAYS)).agg(
        array(*[coalesce(level, weighted_mean(total)) for level in levels]).alias(
            "levels"
        ),
        array(
            *[
                try_divide(hour_total, F.sum(weight * total))
                for hour_total in hour_totals
            ]
        ).alias("shares"),
        try_divide(slope, weighted_mean(total)).alias("growth"),
        weighted_mean(day).alias("middle_day"),
    )


def forecast_revenue(
    revenue: DataFrame, origin: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Return actual and out-of-sample forecast revenue per hour of ``horizon`` from ``origin``.

    The forecast is the weekday's level, times the hour's share of a day, times a linear trend.
    """
    hour_start = col("hour_start")
    origin_ts = timestamp_literal(origin)
    day = datediff(hour_start.cast("date"), origin_ts.cast("date")).cast("double")
    hourly_revenue = (
        deduplicate_revenue_windows(revenue)
        .groupBy(period_start(col("window_start"), HOUR).alias("hour_start"))
        .agg(F.sum("cents").alias("cents"))
    )
    offsets = sequence(
        lit(0), lit(duration_millis(horizon) - 1), lit(duration_millis(HOUR))
    )
    level = (
        col("levels")[F.weekday(hour_start.cast("date"))]
        * col("shares")[F.hour(hour_start)]
    )
    trend = 1 + col("growth") * (day - col("middle_day"))
    return (
        _fit_seasonal_model(
            hourly_revenue.filter(hour_start < origin_ts).withColumn("day", day)
        )
        .withColumn("offset", explode(offsets))
        .withColumn("hour_start", from_millis(to_millis(origin_ts) + col("offset")))
        .join(hourly_revenue, "hour_start", "left")
        .select(
            hour_start,
            amount(coalesce("cents", lit(0.0))).alias("actual_revenue"),
            amount(greatest(level * trend, lit(0.0))).alias("forecast_revenue"),
        )
    )

"""Hourly click forecasts per ad for a single day.

The forecast is the site's traffic for that hour and day type, multiplied by the ad's share of it.
Medians and outlier capping make both factors robust to one-off spikes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    least,
    lit,
    percentile,
    sequence,
    sqrt,
    when,
)

from footfall.functions.numbers import sum_if
from footfall.functions.times import hour_of_day
from footfall.runtime import materialize

SATURDAY = 5
# Prior strength: an ad's own hourly seasonality gets half the weight at this many clicks per hour.
SEASONALITY_PRIOR_CLICKS = 300.0
BURST_STDDEVS = 4.0


def forecast_hourly_clicks(clicks: DataFrame, day: date) -> DataFrame:
    """Forecast hourly clicks on `day` for every ad clicked before that day.

    Returns 24 rows per ad with the forecast, actual and previous-day (naive baseline) clicks.
    """
    hour = hour_of_day(col("click_second")).alias("click_hour")
    hourly_clicks = materialize(
        clicks.groupBy("ad_id", "click_day", hour).agg(count("*").alias("clicks"))
    )
    day_offset = datediff("click_day", lit(day))
    history = hourly_clicks.filter(day_offset < 0)
    observed = hourly_clicks.groupBy("ad_id", "click_hour").agg(
        sum_if(day_offset == 0, "clicks").alias("actual_clicks"),
        sum_if(day_offset == -1, "clicks").alias("naive_clicks"),
    )
    capped_history = materialize(_cap_outliers(history))
    expected_clicks = coalesce(col("share") * col("site_clicks"), lit(0.0))
    return (
        _compute_hourly_shares(capped_history)
        .join(_forecast_site_clicks(capped_history, day), "click_hour", "left")
        .join(observed, ["ad_id", "click_hour"], "left")
        .fillna(0, ["actual_clicks", "naive_clicks"])
        .select(
            *observed.columns, _poisson_median(expected_clicks).alias("forecast_clicks")
        )
    )


def _sum_clicks_over(*partition_cols: str) -> Column:
    return F.sum("clicks").over(Window.partitionBy(*partition_cols))


def _cap_outliers(history: DataFrame) -> DataFrame:
    """Cap each count at a few standard deviations above the ad's expected clicks for that hour."""
    total_clicks = history.agg(F.sum("clicks")).scalar()
    expected_clicks = col("usual")
    upper_bound = expected_clicks + BURST_STDDEVS * sqrt(expected_clicks) + 2
    return (
        history.withColumn("of_ad", _sum_clicks_over("ad_id"))
        .withColumn("of_hour", _sum_clicks_over("click_day", "click_hour"))
        .withColumn("usual", col("of_ad") / total_clicks * col("of_hour"))
        .select(
            "ad_id",
            "click_day",
            "click_hour",
            least("clicks", upper_bound).alias("clicks"),
        )
    )


def _compute_hourly_shares(history: DataFrame) -> DataFrame:
    """Compute each ad's `share` of clicks by hour of day, shrunk towards its overall share."""
    hourly_clicks = history.groupBy("ad_id", "click_hour").agg(
        F.sum("clicks").alias("clicks")
    )
    total_clicks = history.agg(F.sum("clicks")).scalar()
    overall_share = col("overall")
    seasonality = (col("clicks") + SEASONALITY_PRIOR_CLICKS) / (
        overall_share * _sum_clicks_over("click_hour") + SEASONALITY_PRIOR_CLICKS
    )
    return (
        history.groupBy("ad_id")
        .agg(F.sum("clicks").alias("of_ad"))
        .withColumn("overall", col("of_ad") / total_clicks)
        .withColumn("click_hour", explode(sequence(lit(0), lit(23))))
        .join(hourly_clicks, ["ad_id", "click_hour"], "left")
        .fillna(0, ["clicks"])
        .select("ad_id", "click_hour", (overall_share * seasonality).alias("share"))
    )


def _forecast_site_clicks(history: DataFrame, day: date) -> DataFrame:
    """Forecast site-wide clicks for each hour of `day` from the most similar historical days.

    Days are weighted by clicks, so sparse days caused by incorrect client clocks do not skew it.
    """
    weekday = F.weekday("click_day")
    day_clicks = col("day_clicks")
    weight = ceil(day_clicks)

    def weighted_median(value: Column) -> Column:
        return percentile(value, 0.5, weight)

    similar_days = [
        weekday == day.weekday(),
        (weekday >= SATURDAY) == (day.weekday() >= SATURDAY),
    ]
    daily_medians = [
        weighted_median(when(is_similar, day_clicks)) for is_similar in similar_days
    ]
    site_clicks = weighted_median(col("clicks") / day_clicks) * coalesce(
        *daily_medians, weighted_median(day_clicks)
    )
    return (
        history.groupBy("click_day", "click_hour")
        .agg(F.sum("clicks").alias("clicks"))
        .withColumn("day_clicks", _sum_clicks_over("click_day"))
        .groupBy("click_hour")
        .agg(site_clicks.alias("site_clicks"))
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which minimizes the expected absolute error."""
    return floor(mean + 1 / 3).cast("double")

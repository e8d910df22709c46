"""Forecast daily order line counts per product for the coming week.

Daily demand for a single product is noisy, but total demand has strong weekly seasonality. The
forecast therefore allocates the total from the same weekday last week across products. A product's
share of last week is recent but noisy, while its share of the order history is stable but stale.
The weights for the two are fitted by predicting each day of last week from the other six.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import time
from larder.learning.linear import fit_least_squares
from larder.storage.scratch import materialize

DAYS_PER_WEEK = 7
FORECAST_START_DATE = datetime.date(2025, 6, 8)


def forecast(
    products: DataFrame,
    fact: DataFrame,
    events: DataFrame,
    start_date: datetime.date = FORECAST_START_DATE,
) -> DataFrame:
    """Return predicted and actual daily line counts per product for the week from `start_date`.

    Predictions use only the fact table and events added before `start_date`.
    """
    demand = materialize(_aggregate_daily_lines(products, fact, events, start_date))
    sum_exprs = [
        F.sum("history"),
        *(F.sum(F.col("earlier")[day]) for day in range(DAYS_PER_WEEK)),
    ]
    history_total, *day_totals = (
        total or 0 for total in demand.agg(*sum_exprs).first()
    )

    daily_demand = demand.select(
        "*", F.posexplode("earlier").alias("day", "last_week_lines")
    )
    day_total = F.lit(day_totals).cast("array<double>")[F.col("day")]
    week_lines = F.aggregate("earlier", F.lit(0.0), lambda acc, x: acc + x)

    def build_features(recent_lines: Column, recent_total: Column) -> dict[str, Column]:
        shares = {
            "recent": (recent_lines, recent_total),
            "steady": (F.col("history"), F.lit(history_total)),
        }
        return {
            name: day_total * F.coalesce(F.try_divide(*share), F.lit(0.0))
            for name, share in shares.items()
        }

    label = F.col("last_week_lines").cast("double")
    train_features = build_features(week_lines - label, sum(day_totals) - day_total)
    train_df = daily_demand.withColumns({**train_features, "label": label})
    prediction = fit_least_squares(
        train_df, list(train_features), fallback=F.col("recent")
    )
    return daily_demand.withColumns(
        build_features(week_lines, F.lit(sum(day_totals)))
    ).select(
        "product_id",
        F.date_add(F.lit(start_date), F.col("day")).alias("forecast_date"),
        F.col("actual")[F.col("day")].alias("actual_lines"),
        "last_week_lines",
        F.greatest(prediction, F.lit(0.0)).alias("predicted_lines"),
    )


def compute_rmse(forecasts: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the forecast and the seasonal naive baseline (last week)."""
    prediction_columns = {
        "forecast_rmse": "predicted_lines",
        "last_week_rmse": "last_week_lines",
    }
    errors = {
        name: F.col(column) - F.col("actual_lines")
        for name, column in prediction_columns.items()
    }
    return forecasts.agg(
        *(F.sqrt(F.avg(error**2)).alias(name) for name, error in errors.items())
    )


def _aggregate_daily_lines(
    products: DataFrame, fact: DataFrame, events: DataFrame, start_date: datetime.date
) -> DataFrame:
    """Count each product's historical lines and daily events in the prior and forecast weeks."""
    day_offset = F.datediff(time.utc_date("added_at"), F.lit(start_date)).alias("day")
    line_events = events.where(F.col("order_id").isNotNull()).select(
        "event_id", "product_id", day_offset
    )
    by_product = (
        line_events.where(F.col("day").between(-DAYS_PER_WEEK, DAYS_PER_WEEK - 1))
        .distinct()
        .groupBy("product_id")
    )
    counts = by_product.agg(
        F.array(
            *(
                F.count_if(F.col("day") == n)
                for n in range(-DAYS_PER_WEEK, DAYS_PER_WEEK)
            )
        )
    )
    daily_counts = F.coalesce("counts", F.lit([0] * 2 * DAYS_PER_WEEK))
    return (
        products.select("product_id")
        .distinct()
        .join(fact.groupBy("product_id").count(), "product_id", "left")
        .join(counts.toDF("product_id", "counts"), "product_id", "left")
        .select(
            "product_id",
            F.coalesce("count", F.lit(0)).alias("history"),
            F.slice(daily_counts, 1, DAYS_PER_WEEK).alias("earlier"),
            F.slice(daily_counts, DAYS_PER_WEEK + 1, DAYS_PER_WEEK).alias("actual"),
        )
    )

"""Daily revenue forecast with a trend and calendar seasonality.

A linear model of daily revenue on a time trend, day of week and month of
year, fitted with Spark ML on one row per day.  Spike days are left out of
the fit so promotions do not bend the baseline.  The forecast covers the
``horizon`` days after the last sale date, with a 95% band from the residual
spread.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.trends import demand_spikes

Z_95 = 1.96


def _calendar_features(df: DataFrame, origin) -> DataFrame:
    return df.withColumns(
        {
            "_t": (F.unix_date("sale_date") - origin).cast("double"),
            "_dow": (F.dayofweek("sale_date") - 1).cast("double"),
            "_month": (F.month("sale_date") - 1).cast("double"),
        }
    )


def _model() -> Pipeline:
    encoder = OneHotEncoder(inputCols=["_dow", "_month"], outputCols=["_dow_v", "_month_v"])
    assembler = VectorAssembler(inputCols=["_t", "_dow_v", "_month_v"], outputCol="_features")
    regression = LinearRegression(featuresCol="_features", labelCol="daily_revenue", regParam=1e-6)
    return Pipeline(stages=[encoder, assembler, regression])


def fit_daily_model(history: DataFrame, origin):
    """Fit on ``history`` (``sale_date``, ``daily_revenue``); returns the model
    and the residual standard deviation."""
    train = _calendar_features(history, origin)
    model = _model().fit(train)
    resid = model.transform(train).select((F.col("daily_revenue") - F.col("prediction")).alias("_r"))
    sigma = resid.agg(F.stddev_samp("_r")).first()[0] or 0.0
    return model, sigma


def revenue_forecast(sales: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast, with a 95% band, for the ``horizon`` days after the last sale date."""
    # One row per day, checkpointed so the fit does not recompute the lake.
    days = demand_spikes(sales).checkpoint()
    history = days.filter(~F.col("is_spike")).select("sale_date", "daily_revenue")
    bounds = days.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    origin = F.unix_date(bounds.select("first").scalar())
    model, sigma = fit_daily_model(history, origin)
    future = bounds.select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("sale_date")
    )
    scored = model.transform(_calendar_features(future, origin))
    return scored.select(
        "sale_date",
        F.col("prediction").alias("forecast_revenue"),
        (F.col("prediction") - F.lit(Z_95 * sigma)).alias("lower_95"),
        (F.col("prediction") + F.lit(Z_95 * sigma)).alias("upper_95"),
    ).orderBy("sale_date")

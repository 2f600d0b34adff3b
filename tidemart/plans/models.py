"""Statistical models fitted with Spark ML on the gold facts.

Design matrices use indicator columns for categories; the category lists are
read from the data (a handful of payment methods, currencies or carriers).
Fitting runs as distributed aggregations (L-BFGS gradient sums for the logistic
model, the Gram matrix for least squares), so no training rows reach the driver.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The forecast runs per category inside Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_LEVEL = "NULL"
COEFFICIENTS = "feature string, coefficient double, rows bigint"


def _levels(df: DataFrame, col: str) -> list[str | None]:
    """Distinct values of a low-cardinality category column, NULL included."""
    return sorted((r[0] for r in df.select(col).distinct().collect()), key=lambda v: (v is None, v or ""))


def _indicator(col: str, level: str | None) -> Column:
    c = F.col(col)
    return (c.isNull() if level is None else c.eqNullSafe(level)).cast("double")


def _feature_name(prefix: str, level: str | None) -> str:
    return f"{prefix}={NULL_LEVEL if level is None else level}"


def _coefficients(
    spark: SparkSession, names: list[str], intercept: float, coefs: list[float], train: DataFrame, cols: list[str]
) -> DataFrame:
    """One row per feature: name, fitted coefficient and rows where the feature is non-zero."""
    counts = train.agg(F.count(F.lit(1)).alias("intercept"), *[F.count_if(F.col(c) != 0).alias(c) for c in cols]).first()
    rows = [("intercept", float(intercept), int(counts["intercept"]))]
    rows += [(n, float(b), int(counts[c])) for n, b, c in zip(names, coefs, cols)]
    return spark.createDataFrame(rows, COEFFICIENTS)


def payment_failure_model(fact_payments: DataFrame, model_path: str | None = None, l2: float = 0.0005) -> DataFrame:
    """Logistic model of FAILED against SUCCESS payments by method, currency and log amount.

    Minimises mean log-loss + ``l2`` x sum of squared coefficients (intercept free).
    Spark's penalty is regParam/2 x ||b||^2 on unstandardised features, so regParam
    is 2 x ``l2``.  Without such payments there are no coefficients.
    """
    spark = fact_payments.sparkSession
    data = fact_payments.where(F.col("payment_status").isin("SUCCESS", "FAILED")).select(
        "payment_method",
        "original_currency",
        F.coalesce(F.log1p(F.col("payment_amount_usd").cast("double")), F.lit(0.0)).alias("log_amount"),
        (F.col("payment_status") == "FAILED").cast("double").alias("label"),
    ).checkpoint()
    if data.isEmpty():
        return spark.createDataFrame([], COEFFICIENTS)
    cols, names = [], []
    for prefix, col, base in (("method", "payment_method", "CARD"), ("currency", "original_currency", "USD")):
        for level in _levels(data, col):
            if level == base:
                continue
            name = f"_f{len(cols)}"
            data = data.withColumn(name, _indicator(col, level))
            cols.append(name)
            names.append(_feature_name(prefix, level))
    cols.append("log_amount")
    names.append("log_amount")
    train = VectorAssembler(inputCols=cols, outputCol="features").transform(data)
    lr = LogisticRegression(
        regParam=2 * l2, elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=1000, tol=1e-10
    )
    model = lr.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return _coefficients(spark, names, model.intercept, list(model.coefficients), train, cols)


WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def delivery_days_model(fact_shipments: DataFrame, model_path: str | None = None) -> DataFrame:
    """Least-squares fit of delivery days on carrier and shipping weekday indicators.

    The base levels are the alphabetically first carrier and Monday; levels never
    present are left out.  Solved through the normal equations, an exact solution.
    Without dated deliveries there are no coefficients.
    """
    spark = fact_shipments.sparkSession
    data = fact_shipments.where(F.col("delivery_days").isNotNull() & F.col("shipment_date").isNotNull()).select(
        "carrier",
        F.date_format("shipment_date", "EEE").alias("weekday"),
        F.col("delivery_days").cast("double").alias("label"),
    ).checkpoint()
    if data.isEmpty():
        return spark.createDataFrame([], COEFFICIENTS)
    carriers = _levels(data, "carrier")
    named = [c for c in carriers if c is not None]
    base_carrier = named[0] if named else None
    present_days = set(_levels(data, "weekday"))
    cols, names = [], []
    for level in carriers:
        if level == base_carrier and level is not None:
            continue
        name = f"_f{len(cols)}"
        data = data.withColumn(name, _indicator("carrier", level))
        cols.append(name)
        names.append(_feature_name("carrier", level))
    for day in WEEKDAYS[1:]:
        if day in present_days:
            name = f"_f{len(cols)}"
            data = data.withColumn(name, _indicator("weekday", day))
            cols.append(name)
            names.append(f"weekday={day}")
    train = VectorAssembler(inputCols=cols, outputCol="features").transform(data)
    lr = LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal", standardization=False, fitIntercept=True)
    model = lr.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return _coefficients(spark, names, model.intercept, list(model.coefficients), train, cols)


def weekly_category_units(fact_order_items: DataFrame) -> DataFrame:
    """Units sold per product category and Monday-based order week."""
    return (
        fact_order_items.where(F.col("order_date_key").isNotNull())
        .groupBy("product_category", F.date_trunc("week", "order_date_key").cast("date").alias("week_start"))
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )


def category_demand_forecast(fact_order_items: DataFrame, horizon: int = 4, alpha: float = 0.5, beta: float = 0.2) -> DataFrame:
    """Forecast units per category for the ``horizon`` weeks after the last whole week with sales.

    Each category's weekly series (weeks without sales count as 0) is smoothed with
    Holt's linear method; the forecast for h weeks ahead is level + h x trend,
    floored at 0.  The series are one row per week, so each category's history is a
    small group handled by ``applyInPandas``.
    """
    import pandas as pd

    # The last week counts only if the orders reach its Sunday.
    last_day = fact_order_items.agg(F.max("order_date_key").alias("_last_day"))
    whole_weeks = F.date_add("week_start", 6) <= F.col("_last_day")
    weekly = weekly_category_units(fact_order_items).crossJoin(F.broadcast(last_day)).where(whole_weeks).drop("_last_day").checkpoint()
    last_week = weekly.agg(F.max("week_start").alias("_last"))
    series = weekly.crossJoin(last_week)

    def holt(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start")
        last = pd.Timestamp(pdf["_last"].iloc[0])
        weeks = pd.date_range(pd.Timestamp(pdf["week_start"].iloc[0]), last, freq="7D")
        units = pdf.set_index(pd.to_datetime(pdf["week_start"]))["units"].reindex(weeks, fill_value=0).astype(float)
        level, trend = units.iloc[0], 0.0
        for y in units.iloc[1:]:
            prev = level
            level = alpha * y + (1 - alpha) * (level + trend)
            trend = beta * (level - prev) + (1 - beta) * trend
        rows = [
            (pdf["product_category"].iloc[0], (last + pd.Timedelta(weeks=h)).date(), h, max(level + h * trend, 0.0), len(units))
            for h in range(1, horizon + 1)
        ]
        return pd.DataFrame(rows, columns=["product_category", "week_start", "weeks_ahead", "forecast_units", "history_weeks"])

    return series.groupBy("product_category").applyInPandas(
        holt,
        "product_category string, week_start date, weeks_ahead int, forecast_units double, history_weeks int",
    )

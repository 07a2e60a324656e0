"""Daily outpatient forecast from a model fitted per series on recent history.

Instead of a plain weekday mean, each series gets a ridge regression on
weekday indicators, the three special-day flags and a linear trend, fitted
over the last ``train_days`` days (days without lines count as zero). The
fit runs in ``applyInPandas`` grouped by series: every group holds at most
``train_days`` + 31 rows, whatever the size of the facts, because the facts
were reduced to daily totals first. The weekday-mean forecast is returned
alongside for comparison.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.operators.calendar import month_days, with_day_flags
from spendcast.operators.forecast import attach_one_row
from spendcast.plans.outpatient import DEFAULT_AS_OF, OutpatientRun, holiday_adjusted_month
from spendcast.sources.tables import Tables

TRAIN_DAYS = 182
RIDGE = 1.0

_OUT = "date date, category string, subcategory string, forecast bigint"


def _design(pdf: pd.DataFrame, origin: dt.date) -> np.ndarray:
    n = len(pdf)
    x = np.zeros((n, 11))
    wd = pdf["weekday"].to_numpy()
    x[np.arange(n), wd] = 1.0
    x[:, 7] = pdf["holiday"].to_numpy(dtype=float)
    x[:, 8] = pdf["non_working"].to_numpy(dtype=float)
    x[:, 9] = pdf["tourist"].to_numpy(dtype=float)
    days = (pd.to_datetime(pdf["date"]) - pd.Timestamp(origin)).dt.days.to_numpy(dtype=float)
    x[:, 10] = days / 365.0
    return x


def _fit_predict(origin: dt.date, ridge: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["_train"]]
        future = pdf[~pdf["_train"]]
        if future.empty:
            return pd.DataFrame(columns=["date", "category", "subcategory", "forecast"])
        xt, y = _design(train, origin), train["qty"].to_numpy(dtype=float)
        reg = ridge * np.eye(xt.shape[1])
        reg[:7, :7] = 0.0
        beta = np.linalg.solve(xt.T @ xt + reg + 1e-9 * np.eye(xt.shape[1]), xt.T @ y) if len(train) else np.zeros(11)
        pred = np.maximum(np.rint(_design(future, origin) @ beta), 0.0).astype("int64")
        return pd.DataFrame({
            "date": future["date"].to_numpy(),
            "category": future["category"].to_numpy(),
            "subcategory": future["subcategory"].to_numpy(),
            "forecast": pred,
        })

    return run


def learned_forecast(run: OutpatientRun, days: DataFrame, train_days: int = TRAIN_DAYS,
                     ridge: float = RIDGE) -> DataFrame:
    """Forecast every day in ``days`` (a short list of dates) for every series active in the training window."""
    t = run.as_of
    lo = t - dt.timedelta(days=train_days)
    series = run.series
    names = series.filter((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(t))).select(
        "category", "subcategory"
    ).distinct()
    grid = names.select(
        "category", "subcategory",
        F.explode(F.sequence(F.lit(lo), F.lit(t - dt.timedelta(days=1)))).alias("date"),
    )
    train = grid.join(series, ["date", "category", "subcategory"], "left").select(
        "date", "category", "subcategory", F.coalesce(F.col("qty"), F.lit(0.0)).alias("qty"),
        F.lit(True).alias("_train"),
    )
    wanted = days.agg(F.collect_set("date").alias("_days"))
    future = attach_one_row(names, wanted).select(
        F.explode("_days").alias("date"), "category", "subcategory",
        F.lit(0.0).alias("qty"), F.lit(False).alias("_train"),
    )
    rows = with_day_flags(train.unionByName(future), run.calendar).withColumn("weekday", F.weekday("date"))
    return rows.groupBy("category", "subcategory").applyInPandas(_fit_predict(lo, ridge), _OUT)


def learned_daily_forecast(run: OutpatientRun) -> DataFrame:
    """Model forecast and weekday-mean forecast for each day of the as-of month."""
    baseline = holiday_adjusted_month(run).select(
        "date", "category", "subcategory", F.col("forecast").alias("weekday_mean_forecast")
    )
    return learned_forecast(run, month_days(run.spark, run.as_of)).join(baseline, ["date", "category", "subcategory"], "left")


def learned_daily_forecast_report(spark, tables_dir, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per series and day of the as-of month: model forecast next to the weekday-mean forecast."""
    return learned_daily_forecast(OutpatientRun(Tables(spark, tables_dir), as_of))

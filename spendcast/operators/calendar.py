"""Special-day calendar, month spines and business-day numbering.

Calendars are generated with ``sequence`` + ``explode`` (at most 31 rows per
month), so they are tiny by construction and safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcast.functions.columns import parse_day_first, trim_ws

# Activity factors of low-activity days, applied in this order and rounded
# half to even after each step: holiday 10 %, non-working day 50 %, tourist day 25 %.
HOLIDAY_FACTOR = 0.10
NON_WORKING_FACTOR = 0.50
TOURIST_FACTOR = 0.25

# Day types recognised in the special-days sheet, after trimming and lower-casing.
DAY_TYPES = ("holiday", "non-working", "tourist")


def parse_dates(special_days: DataFrame) -> DataFrame:
    return special_days.select("date_text", parse_day_first("date_text").alias("date"))


def holiday_calendar(special_days: DataFrame) -> DataFrame:
    """One row per valid special date with its three flags (a date may carry several)."""
    typed = special_days.select(
        parse_day_first("date_text").alias("date"),
        F.lower(trim_ws("day_type")).alias("day_type"),
    ).filter(F.col("date").isNotNull() & F.col("day_type").isin(*DAY_TYPES))
    return typed.groupBy("date").agg(
        F.bool_or(F.col("day_type") == "holiday").alias("holiday"),
        F.bool_or(F.col("day_type") == "non-working").alias("non_working"),
        F.bool_or(F.col("day_type") == "tourist").alias("tourist"),
    )


def month_days(spark: SparkSession, any_day: dt.date) -> DataFrame:
    """Every date of the month of ``any_day`` (one column ``date``)."""
    first = any_day.replace(day=1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.last_day(F.lit(first)))).alias("date")
    )


def days_of_anchor(anchor: DataFrame, anchor_col: str = "anchor") -> DataFrame:
    """Explode a one-row frame holding a date into every day of that date's month."""
    a = F.col(anchor_col)
    return anchor.select(
        F.explode(F.sequence(F.trunc(a, "month"), F.last_day(a))).alias("date")
    )


def with_day_flags(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach the holiday / non-working / tourist flags (false when absent)."""
    return days.join(calendar, "date", "left").select(
        *[c for c in days.columns],
        F.coalesce("holiday", F.lit(False)).alias("holiday"),
        F.coalesce("non_working", F.lit(False)).alias("non_working"),
        F.coalesce("tourist", F.lit(False)).alias("tourist"),
    )


def adjust_for_special_days(base: Column) -> Column:
    """Scale a forecast by the factors of each special type of the day, in order.

    Expects boolean columns ``holiday``, ``non_working`` and ``tourist``.
    Each step rounds half to even; a day of several types compounds.
    """
    x = base.cast("double")
    x = F.when(F.col("holiday"), F.rint(x * F.lit(HOLIDAY_FACTOR))).otherwise(x)
    x = F.when(F.col("non_working"), F.rint(x * F.lit(NON_WORKING_FACTOR))).otherwise(x)
    x = F.when(F.col("tourist"), F.rint(x * F.lit(TOURIST_FACTOR))).otherwise(x)
    return x.cast("long")


def is_business_day() -> Column:
    """Monday to Friday and not flagged as special (needs the three flag columns)."""
    return (F.weekday("date") < 5) & ~(F.col("holiday") | F.col("non_working") | F.col("tourist"))


def business_day_index(days: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """Number the business days of a month; count the total and those from ``as_of``."""
    flagged = with_day_flags(days, calendar).withColumn("is_business", is_business_day())
    month = F.trunc("date", "month")
    running = Window.partitionBy(month).orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(month)
    biz = F.col("is_business").cast("int")
    return flagged.select(
        "date",
        "is_business",
        F.sum(biz).over(running).cast("int").alias("business_day_no"),
        F.sum(biz).over(whole).cast("int").alias("business_days_total"),
        F.sum(F.when(F.col("date") >= F.lit(as_of), biz).otherwise(0))
        .over(whole)
        .cast("int")
        .alias("business_days_from_as_of"),
    )

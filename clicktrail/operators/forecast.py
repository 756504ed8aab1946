"""Next week's revenue per campaign, with a test on the last week that is known.

A campaign's level is its mean weekly revenue, where recent weeks weigh more and
weeks without revenue count as zero. The week's revenue is spread over weekdays
as the purchases of all campaigns are: single campaigns sell too little, and
single amounts vary too much, to show a weekly rhythm of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7


def covered_days(daily: DataFrame, least: float = 0.1) -> tuple[dt.date, dt.date] | None:
    """The first and last day with at least a tenth (``least``) of the busiest day's purchases.

    Wrong clocks and late bookings leave a few purchases on days far outside the
    time that the table covers. None if no purchase has a time.
    """
    days = daily.where("day is not null").groupBy("day").agg(F.sum("purchases").alias("n"))
    busy = days.withColumn("busiest", F.max("n").over(Window.partitionBy())).where(F.col("n") >= least * F.col("busiest"))
    found = busy.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    return (found["first"], found["last"]) if found["last"] else None


def _weeks_ago(last: dt.date) -> Column:
    """0 for the seven days that end with ``last``, 1 for the week before, and so on; negative for later days."""
    return F.floor(F.date_diff(F.lit(last), F.col("day")) / WEEK)


def forecast_week(daily: DataFrame, last: dt.date, weeks: int, decay: float = 0.8) -> DataFrame:
    """Revenue of each campaign on each of the seven days after ``last``, from the ``weeks`` weeks up to it."""
    past = daily.withColumn("_ago", _weeks_ago(last)).where(F.col("_ago").between(0, weeks - 1))
    weights = sum(decay**ago for ago in range(weeks))
    levels = past.groupBy("campaignId").agg((F.sum(F.col("revenue") * F.pow(F.lit(decay), "_ago")) / weights).alias("_level"))
    weekdays = past.groupBy(F.weekday("day").alias("_weekday")).agg(F.sum("purchases").alias("_n"))
    weekdays = weekdays.select("_weekday", (F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("_share"))
    days = F.sequence(F.lit(last + dt.timedelta(1)), F.lit(last + dt.timedelta(WEEK)))
    ahead = levels.select("campaignId", "_level", F.explode(days).alias("day")).withColumn("_weekday", F.weekday("day"))
    share = F.coalesce("_share", F.lit(0.0))
    return ahead.join(weekdays, "_weekday", "left").select("campaignId", "day", (F.col("_level") * share).alias("forecast"))


def backtest(daily: DataFrame, last: dt.date, weeks: int, decay: float = 0.8) -> DataFrame:
    """How far off a forecast of the week up to ``last`` is, made from the weeks before it.

    Columns: campaignId, error and lastWeekError, the root of the mean squared
    daily error of the forecast and of taking the week before for a forecast.
    """
    ago = _weeks_ago(last)
    made = forecast_week(daily, last - dt.timedelta(WEEK), weeks - 1, decay)
    known = daily.where(ago == 0).select("campaignId", "day", "revenue")
    repeated = daily.where(ago == 1).select("campaignId", F.date_add("day", WEEK).alias("day"), F.col("revenue").alias("before"))
    rows = made.unionByName(known, allowMissingColumns=True).unionByName(repeated, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in ("forecast", "revenue", "before")]

    def error(name: str) -> Column:
        return F.sqrt(F.sum(F.pow(F.col(name) - F.col("revenue"), F.lit(2))) / WEEK)

    by_day = rows.groupBy("campaignId", "day").agg(*sums)
    return by_day.groupBy("campaignId").agg(error("forecast").alias("error"), error("before").alias("lastWeekError"))


def revenue_forecast(daily: DataFrame, decay: float = 0.8) -> DataFrame:
    """Each campaign's revenue on the seven days after the last covered one, with the errors of ``backtest``.

    ``daily`` has campaignId, day, purchases and revenue; it is read several
    times. Only whole weeks count, back from the last covered day. With less than
    one there is no forecast, with less than two there are no errors.
    """
    covered = covered_days(daily)
    first, last = covered or (dt.date(1970, 1, 1),) * 2
    weeks = ((last - first).days + 1) // WEEK
    made = forecast_week(daily, last, max(weeks, 1), decay).where(F.lit(weeks > 0)).alias("f")
    errors = backtest(daily, last, max(weeks, 2), decay).where(F.lit(weeks > 1)).alias("e")
    return made.join(errors, F.col("f.campaignId").eqNullSafe(F.col("e.campaignId")), "left").select(
        "f.campaignId", "day", "forecast", "error", "lastWeekError"
    )

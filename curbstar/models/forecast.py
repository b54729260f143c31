"""Forecast daily ticket counts per violation code.

The citywide daily total is modelled by a Poisson regression on the weekday and one annual harmonic, then
allocated to violations by their historical share on that weekday. This pooling lets rare violations benefit
from patterns that are only clear in the frequent ones.
"""

import datetime
import math
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sin,
    unix_date,
    when,
)

from curbstar.functions.measures import or_zero
from curbstar.functions.times import to_calendar_date
from curbstar.storage.scratch import materialize

_DAYS_IN_YEAR = 365.25
# Prior strength: a violation's own weekday share gets half the weight at this many tickets on that weekday.
_PRIOR_TICKETS = 200.0
_RIDGE_PENALTY = 0.01


class Period(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: datetime.date
    last: datetime.date

    def holds(self, date_col: str) -> Column:
        return col(date_col).between(self.first, self.last)

    def each_day(self) -> Column:
        return explode(sequence(lit(self.first), lit(self.last))).alias("ticket_date")


def _calendar_features(seasonal: bool) -> Column:
    features = [
        (F.weekday("ticket_date") == weekday).cast("double") for weekday in range(1, 7)
    ]
    if seasonal:
        angle = unix_date("ticket_date") * (2 * math.pi / _DAYS_IN_YEAR)
        features += [sin(angle), cos(angle)]
    return array_to_vector(array(*features))


def _forecast_city_totals(
    history_counts: DataFrame, history: Period, horizon: Period, seasonal: bool
) -> DataFrame:
    single_row = history_counts.sparkSession.range(1, numPartitions=1)
    date_spine = single_row.select(history.each_day(), lit(0).alias("tickets"))
    by_date = date_spine.unionByName(history_counts.drop("violation_code")).groupBy(
        "ticket_date"
    )
    totals = materialize(by_date.agg(F.sum("tickets").alias("label")))
    features = _calendar_features(seasonal)
    regression = GeneralizedLinearRegression(
        family="poisson", regParam=_RIDGE_PENALTY, predictionCol="city_tickets"
    )
    model = regression.fit(totals.withColumn("features", features))
    return model.transform(
        single_row.select(horizon.each_day()).withColumn("features", features)
    )


def _weekday_shares(history_counts: DataFrame) -> DataFrame:
    """Compute each code's share of citywide tickets per weekday, shrunk towards its overall share."""
    weekday_sums = [
        F.sum(when(F.weekday("ticket_date") == day, col("tickets"))) for day in range(7)
    ]
    by_code = history_counts.groupBy("violation_code").agg(
        array(*map(or_zero, weekday_sums)).alias("week")
    )
    weekday_counts = by_code.select(
        "violation_code", posexplode("week").alias("weekday", "own")
    )
    weekday_counts = weekday_counts.withColumn(
        "city", F.sum("own").over(Window.partitionBy("weekday"))
    )
    code_window = Window.partitionBy("violation_code")
    overall_share = F.sum("own").over(code_window) / F.sum("city").over(code_window)
    share = (col("own") + _PRIOR_TICKETS) / (
        col("city") + _PRIOR_TICKETS / overall_share
    )
    return weekday_counts.select("violation_code", "weekday", share.alias("share"))


def forecast_violations(
    facts: DataFrame, history: Period, horizon: Period, seasonal: bool = True
) -> DataFrame:
    """Return ``forecast`` and ``actual`` counts for each code seen in ``history`` and each day in ``horizon``.

    Only facts within ``history`` are used for training. Disable ``seasonal`` when the history covers only a
    few months, as the annual harmonic would overfit.
    """
    dated = facts.withColumn("ticket_date", to_calendar_date("event_time"))
    daily_counts = materialize(
        dated.groupBy("violation_code", "ticket_date").agg(count("*").alias("tickets"))
    )
    history_counts = daily_counts.filter(history.holds("ticket_date"))
    if history_counts.isEmpty():
        return history_counts.withColumnRenamed("tickets", "actual").withColumn(
            "forecast", lit(0.0)
        )

    city_forecast = _forecast_city_totals(
        history_counts, history, horizon, seasonal
    ).withColumn("weekday", F.weekday("ticket_date"))
    forecast_inputs = _weekday_shares(history_counts).join(city_forecast, "weekday")
    return forecast_inputs.join(
        daily_counts, ["violation_code", "ticket_date"], "left"
    ).select(
        "violation_code",
        "ticket_date",
        or_zero("tickets").alias("actual"),
        (col("share") * col("city_tickets")).alias("forecast"),
    )

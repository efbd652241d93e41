"""Restock demand forecast per location and coming local day.

Two means over the same local weekday in the last ``weeks`` full weeks before ``as_of`` say what
a location will lack, days without any counting as zero: its net outflow (pickups minus
dropoffs) and the trolleys that staff brought and reported.  Where staff bring more than
flows out, trolleys leave unscanned, so the need is the larger of the two, never negative,
rounded up to whole trolleys.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.timefn import iso_weekday, local_date, local_date_of, local_day_bounds
from fleetflow.plans.sql import LOG_CTE
from fleetflow.plans.sql import local_date as sql_local_date
from fleetflow.runtime import date_lit, to_utc_datetime, ts_lit


def forecast_window(as_of, weeks: int = 8) -> Column:
    """Predicate on ``event_ts`` for the weeks that a forecast learns from, as a UTC range the scan can prune on."""
    today = local_date_of(to_utc_datetime(as_of))
    start, end = local_day_bounds(today - timedelta(days=7 * weeks))[0], local_day_bounds(today)[0]
    return (F.col("event_ts") >= ts_lit(start)) & (F.col("event_ts") < ts_lit(end))


def restock_demand_forecast(log: DataFrame, locations: DataFrame, restocks: DataFrame, as_of,
                            horizon: int = 7, weeks: int = 8) -> DataFrame:
    """Rows per (location, forecast_date) for the ``horizon`` local days after ``as_of``.

    ``log`` is the de-duplicated scan log and ``restocks`` the validated restock
    submissions (``accepted``, ``location_id``, ``event_ts``, ``trolley_count``).
    """
    today = local_date_of(to_utc_datetime(as_of))
    first = today - timedelta(days=7 * weeks)
    last = today - timedelta(days=1)
    window = (F.col("d") >= date_lit(first.isoformat())) & (F.col("d") <= date_lit(last.isoformat()))

    flow = (log.select("location_id", "action", local_date("event_ts").alias("d")).where(window)
            .groupBy("location_id", iso_weekday("d").alias("weekday"))
            .agg((F.count_if(F.col("action") == "pickup") - F.count_if(F.col("action") == "dropoff"))
                 .alias("net")))
    brought = (restocks.where(F.col("accepted"))
               .select("location_id", "trolley_count", local_date("event_ts").alias("d")).where(window)
               .groupBy("location_id", iso_weekday("d").alias("weekday"))
               .agg(F.sum("trolley_count").alias("brought")))
    days = F.sequence(date_lit(today.isoformat()), date_lit((today + timedelta(days=horizon - 1)).isoformat()))
    grid = locations.select("location_id", F.explode(days).alias("forecast_date")) \
        .withColumn("weekday", iso_weekday("forecast_date"))
    out = grid.join(flow, ["location_id", "weekday"], "left").join(brought, ["location_id", "weekday"], "left")
    expected = F.coalesce(F.col("net"), F.lit(0)).cast("double") / F.lit(weeks)
    restocked = F.coalesce(F.col("brought"), F.lit(0)).cast("double") / F.lit(weeks)
    return out.select(
        "location_id", "forecast_date", "weekday",
        expected.alias("expected_net_outflow"),
        restocked.alias("recent_restock_trolleys"),
        F.greatest(F.ceil(expected), F.ceil(restocked), F.lit(0)).cast("long").alias("trolleys_to_bring_back"),
    ).orderBy("location_id", "forecast_date")


RUNS = 8  # weekly forecasts that a backtest replays


def backtest_window(as_of, weeks: int = 8) -> Column:
    """Predicate on ``event_ts`` for all weeks that a backtest compares or learns from."""
    return forecast_window(as_of, weeks + RUNS)


def restock_forecast_backtest(log: DataFrame, locations: DataFrame, as_of, weeks: int = 8) -> DataFrame:
    """Per location: what ``restock_demand_forecast`` would have said in each of the last weeks, and what happened.

    Each of the weekly runs forecasts its next seven dates from the same weekday of the ``weeks`` before it, so the
    forecast for a date is the mean net outflow 7, 14, ... days earlier, all of them before that run.  One table of daily flows
    therefore holds everything: it becomes one list per location, of a fixed length, and both
    the forecasts and the naive ones (the flow seven days earlier) are read from it.
    """
    today, days = local_date_of(to_utc_datetime(as_of)), 7 * RUNS
    first = today - timedelta(days=days + 7 * weeks)
    at = F.datediff(local_date("event_ts"), date_lit(first.isoformat()))
    net = F.count_if(F.col("action") == "pickup") - F.count_if(F.col("action") == "dropoff")
    flows = (log.groupBy("location_id", at.alias("at")).agg(net.alias("net")).where((F.col("at") >= 0) & (F.col("at") < days + 7 * weeks))
             .groupBy("location_id").agg(F.map_from_entries(F.collect_list(F.struct("at", "net"))).alias("net")))
    on = lambda day: F.coalesce(F.element_at("net", day), F.lit(0))
    dates = F.sequence(F.lit(7 * weeks), F.lit(7 * weeks + days - 1))
    before = lambda day: reduce(lambda a, b: a + b, [on(day - 7 * week) for week in range(1, weeks + 1)])
    lists = locations.select("location_id").join(flows, "location_id", "left").select(
        "location_id", F.transform(dates, lambda day: before(day).cast("double") / F.lit(weeks)).alias("expected_outflow"),
        F.transform(dates, on).alias("actual_outflow"), F.transform(dates, lambda day: on(day - 7)).alias("naive"))

    def mean(a: str, b: str, of: Callable[[Column], Column]) -> Column:
        apart = F.zip_with(a, b, lambda x, y: of(x - y).cast("double"))
        return F.aggregate(apart, F.lit(0.0), lambda total, x: total + x) / F.lit(days)

    return lists.select("location_id", "expected_outflow", "actual_outflow",
                        mean("expected_outflow", "actual_outflow", F.abs).alias("mean_abs_error"),
                        mean("expected_outflow", "actual_outflow", lambda x: x).alias("bias"),
                        mean("naive", "actual_outflow", F.abs).alias("naive_mean_abs_error"))


RESTOCK_FORECAST_BACKTEST_SQL = f"""
WITH {LOG_CTE},
f AS (SELECT location_id, {sql_local_date('event_ts')} AS d,
             count(*) FILTER (WHERE action = 'pickup') - count(*) FILTER (WHERE action = 'dropoff') AS net FROM log GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-05-06', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS d),
g AS (SELECT l.location_id, days.d, coalesce(a.net, 0) AS actual, coalesce(n.net, 0) AS naive,
             (SELECT coalesce(sum(p.net), 0) FROM f p WHERE p.location_id = l.location_id AND p.d < days.d AND p.d >= days.d - 56
                AND (days.d - p.d) % 7 = 0) / 8.0 AS expected
      FROM locations l CROSS JOIN days LEFT JOIN f a ON a.location_id = l.location_id AND a.d = days.d
      LEFT JOIN f n ON n.location_id = l.location_id AND n.d = days.d - 7)
SELECT location_id, list(CAST(expected AS DOUBLE) ORDER BY d) AS expected_outflow, list(actual ORDER BY d) AS actual_outflow,
       avg(abs(expected - actual)) AS mean_abs_error, avg(expected - actual) AS bias, avg(abs(naive - actual)) AS naive_mean_abs_error
FROM g GROUP BY 1
"""

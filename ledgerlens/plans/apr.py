"""The pool's stored daily APR table: history, expected APR and its moving averages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.functions.clock import as_utc, latest_date, midnight
from ledgerlens.plans.fees import stored_apr
from ledgerlens.plans.supply import history_path, merge_by_day
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources import Tables

APR_COLUMNS = ["date", "total_fees", "pool_revenue", "total_value_locked", "daily_apr", "weekly_moving_avg",
               "monthly_moving_avg", "quarterly_moving_avg", "half_year_moving_avg", "yearly_moving_avg"]
# Moving-average windows of the stored table, in calendar days.
WINDOWS = {"weekly": 7, "monthly": 30, "quarterly": 90, "half_year": 180, "yearly": 365}
# Expected arbitrage APR: trailing days, and the share of the pool APR expected to be captured.
EXPECTED_DAYS = 30
EXPECTED_FACTOR = 0.7


def apr_history_report(apr: DataFrame) -> DataFrame:
    """The stored table, one row per date, newest first; averages are read as stored."""
    return stored_apr(apr).select(*APR_COLUMNS).orderBy(F.desc("date"))


def apr_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily APR table with its stored moving averages, newest first."""
    return apr_history_report(Tables(spark, tables_dir).apr)


def apr_clock(apr: DataFrame) -> datetime:
    """Default ``as_of``: the midnight that ends the newest stored date."""
    newest = latest_date(apr, "date")
    if newest is None:
        raise ValueError("the APR table is empty; pass as_of explicitly")
    return midnight(newest + timedelta(days=1))


def expected_apr_report(apr: DataFrame, as_of: datetime, days: int = EXPECTED_DAYS,
                        factor: float = EXPECTED_FACTOR) -> DataFrame:
    """round(mean daily APR since ``as_of - days`` x 100 x factor, 4); exactly one row.

    A date counts when its midnight is at or after the instant ``as_of - days``;
    the bound is turned into a first date on the driver so it reaches the scan.
    """
    cutoff = as_utc(as_of) - timedelta(days=days)
    first = cutoff.date() if cutoff == midnight(cutoff.date()) else cutoff.date() + timedelta(days=1)
    mean = stored_apr(apr).where(F.col("date") >= F.lit(first)).agg(F.avg("daily_apr").alias("m"))
    return mean.select(F.round(F.col("m") * F.lit(100.0) * F.lit(factor), 4).alias("expected_pool_arb_apr"))


def expected_apr(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Expected arbitrage APR from the trailing 30 days of stored daily APR."""
    apr = Tables(spark, tables_dir).apr
    return expected_apr_report(apr, as_of or apr_clock(apr))


def moving_averages(apr: DataFrame) -> DataFrame:
    """The five moving averages recomputed from ``daily_apr`` over calendar-day windows.

    Missing dates and NULL values are skipped.  The window is unpartitioned,
    which is right for a table of one row per date.
    """
    daily = stored_apr(apr).select("date", "daily_apr", F.unix_date("date").alias("n"))
    cols = []
    for name, width in WINDOWS.items():
        w = Window.orderBy("n").rangeBetween(-(width - 1), 0)
        cols.append(F.avg("daily_apr").over(w).alias(f"{name}_moving_avg"))
    return daily.select("date", *cols)


def refresh_apr_moving_averages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Recompute the moving averages and merge them by date into a lasting copy of the APR table.

    Returns the recomputed averages, read back from the stored table; dates
    that the input no longer has stay stored.
    """
    checkpoint_dir(spark)
    apr = Tables(spark, tables_dir).apr
    averages = moving_averages(apr)
    others = stored_apr(apr).select("date", "total_fees", "pool_revenue", "total_value_locked", "daily_apr")
    updated = others.join(averages, "date", "left").select(*APR_COLUMNS)
    table = merge_by_day(spark, updated, path or history_path(spark, tables_dir, "pool_apr_daily"), "date", complete=False)
    return table.join(averages.select("date"), "date", "left_semi").select("date", *[f"{name}_moving_avg" for name in WINDOWS])


def average_drift(apr: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Stored versus recomputed moving averages per (date, window)."""
    recomputed = moving_averages(apr)
    base = stored_apr(apr).join(recomputed.select(
        "date", *[F.col(f"{n}_moving_avg").alias(f"re_{n}") for n in WINDOWS]), "date")
    pairs = F.array(*[
        F.struct(F.lit(n).alias("window"), F.col(f"{n}_moving_avg").alias("stored"), F.col(f"re_{n}").alias("recomputed"))
        for n in WINDOWS
    ])
    long = base.select("date", F.inline(pairs)).where(F.col("stored").isNotNull() | F.col("recomputed").isNotNull())
    abs_diff = F.abs(F.col("stored") - F.col("recomputed"))
    one_null = F.col("stored").isNull() != F.col("recomputed").isNull()
    return long.select(
        "date", "window", "stored", "recomputed", abs_diff.alias("abs_diff"),
        (F.coalesce(abs_diff > F.lit(tolerance), F.lit(False)) | one_null).alias("drifted"),
    )


def stored_average_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored moving averages disagree with values recomputed from daily APR."""
    return average_drift(Tables(spark, tables_dir).apr)


APR_HISTORY_SQL = f"""
SELECT DISTINCT {', '.join(APR_COLUMNS)} FROM pool_apr_daily ORDER BY date DESC
"""

EXPECTED_APR_SQL = """
WITH clock AS (SELECT timezone('UTC', CAST(max(date) + 1 AS TIMESTAMP)) AS t FROM pool_apr_daily),
d AS (SELECT DISTINCT date, daily_apr FROM pool_apr_daily)
SELECT round(avg(daily_apr) * 100 * 0.7, 4) AS expected_pool_arb_apr
FROM d, clock WHERE timezone('UTC', CAST(date AS TIMESTAMP)) >= clock.t - INTERVAL 30 DAY
"""

_AVG_SQL = ",\n  ".join(
    f"(SELECT avg(b.daily_apr) FROM d b WHERE b.date BETWEEN a.date - {w - 1} AND a.date) AS {n}_moving_avg"
    for n, w in WINDOWS.items()
)
REFRESH_APR_MOVING_AVERAGES_SQL = f"""
WITH d AS (SELECT DISTINCT date, daily_apr FROM pool_apr_daily)
SELECT a.date,
  {_AVG_SQL}
FROM d a ORDER BY a.date
"""

_DRIFT_ROWS = "\n  UNION ALL ".join(
    f"SELECT s.date, '{n}' AS window, s.{n}_moving_avg AS stored, r.{n}_moving_avg AS recomputed FROM s JOIN r USING (date)"
    for n in WINDOWS
)
STORED_AVERAGE_DRIFT_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM pool_apr_daily),
r AS ({REFRESH_APR_MOVING_AVERAGES_SQL.replace('ORDER BY a.date', '')}),
long AS ({_DRIFT_ROWS})
SELECT date, "window", stored, recomputed, abs(stored - recomputed) AS abs_diff,
       coalesce(abs(stored - recomputed) > 0.0001, false) OR ((stored IS NULL) <> (recomputed IS NULL)) AS drifted
FROM long WHERE stored IS NOT NULL OR recomputed IS NOT NULL
"""

"""Week of the year from the calendar's week of the season.

The calendar numbers weeks within 13-week seasons that do not align with
years. Ordering a year's days by their surrogate key, a new season starts on
the year's first day and on every day that has week 1 when the previous day of
the year did not. Counting season starts gives the season, and
``(season - 1) * 13 + week`` the week of the year. A year's days form one
window partition (a few hundred rows), so the ordering never concentrates more
than one year of calendar days on a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weeks in one season of the calendar.
WEEKS_PER_SEASON = 13


def infer_seasons(calendar_weeks: DataFrame) -> DataFrame:
    """Season and week of year for distinct (dateId, year, weekNumber) with a known year."""
    rows = calendar_weeks.where(F.col("year").isNotNull()).select("dateId", "year", "weekNumber").distinct()
    days = rows.groupBy("year", "dateId").agg(F.max(F.col("weekNumber") == 1).alias("_hasWeek1"))
    by_day = Window.partitionBy("year").orderBy("dateId")
    starts = days.withColumn(
        "_start",
        (F.row_number().over(by_day) == 1)
        | (F.col("_hasWeek1") & ~F.coalesce(F.lag("_hasWeek1").over(by_day), F.lit(False))),
    )
    seasons = starts.withColumn(
        "season",
        F.sum(F.col("_start").cast("int")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).select("year", "dateId", "season")
    return rows.join(seasons, ["year", "dateId"]).select(
        "dateId",
        "year",
        "weekNumber",
        F.col("season").cast("int").alias("season"),
        ((F.col("season") - 1) * WEEKS_PER_SEASON + F.col("weekNumber")).cast("int").alias("weekOfYear"),
    )

"""Reports over the hourly index of every station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.operators import index_reports
from smogline.plans.index import AIR_QUALITY_INDEX_SQL, air_quality_index


def daily_worst_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst index hour and unhealthy hours per station and day."""
    return index_reports.daily_worst_category(air_quality_index(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive hours in category 2 or worse."""
    return index_reports.pollution_episodes(air_quality_index(spark, data_dir))


def category_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours where a station's category changes."""
    return index_reports.category_change_events(air_quality_index(spark, data_dir))


def top_polluted_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten worst hours per station."""
    return index_reports.top_polluted_hours(air_quality_index(spark, data_dir))


def monthly_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category per station and month."""
    return index_reports.monthly_category_shares(air_quality_index(spark, data_dir))


def station_aqi_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate index percentiles per station."""
    return index_reports.station_aqi_percentiles(air_quality_index(spark, data_dir))


# Reference SQL (DuckDB) of the index reports, over the index's own SQL.
_INDEX = f"({AIR_QUALITY_INDEX_SQL})"

DAILY_WORST_CATEGORY_SQL = f"""
SELECT station, CAST(ts AS DATE) AS day, max(aqi) AS max_aqi, max(category) AS worst_category,
  count(*) AS hours, count(*) FILTER (WHERE category >= 2) AS unhealthy_hours
FROM {_INDEX} GROUP BY station, CAST(ts AS DATE)
"""

TOP_POLLUTED_HOURS_SQL = f"""
SELECT station, CAST(rank AS INTEGER) AS rank, ts, aqi, category FROM (
  SELECT station, ts, aqi, category, row_number() OVER (PARTITION BY station ORDER BY aqi DESC, ts ASC) AS rank
  FROM {_INDEX} WHERE aqi IS NOT NULL
) WHERE rank <= 10
"""

MONTHLY_CATEGORY_SHARES_SQL = f"""
WITH c AS (
  SELECT station, CAST(date_trunc('month', ts) AS DATE) AS month, category, count(*) AS hours
  FROM {_INDEX} GROUP BY ALL
)
SELECT station, month, category, hours, hours / sum(hours) OVER (PARTITION BY station, month) AS share FROM c
"""

CATEGORY_COUNTS_SQL = f"SELECT category, count(*) AS n FROM {_INDEX} GROUP BY category"

POLLUTION_EPISODES_SQL = f"""
WITH b AS (
  SELECT station, ts, aqi, category,
    epoch_us(ts) // 3600000000 - row_number() OVER (PARTITION BY station ORDER BY ts) AS grp
  FROM {_INDEX} WHERE category >= 2
)
SELECT station, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours, max(aqi) AS peak_aqi,
  max(category) AS worst_category
FROM b GROUP BY station, grp
"""

CATEGORY_CHANGE_EVENTS_SQL = f"""
SELECT ts, station, previous_category, category,
  CAST((epoch_us(ts) - epoch_us(previous_ts)) // 3600000000 AS BIGINT) AS hours_since_previous
FROM (
  SELECT ts, station, category, lag(category) OVER w AS previous_category, lag(ts) OVER w AS previous_ts
  FROM {_INDEX} WINDOW w AS (PARTITION BY station ORDER BY ts)
) WHERE previous_ts IS NOT NULL AND category IS DISTINCT FROM previous_category
"""

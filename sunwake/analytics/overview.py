"""Fleet overview query in Spark SQL, over the tables registered by `sunwake.jobs.setup.register_tables`."""

from pyspark.sql import DataFrame, SparkSession

from sunwake.functions.times import DAY_MS

FLEET_OVERVIEW_SQL = """
WITH week AS (
    SELECT device_id, count(*) AS readings, max(timestamp) AS last_ms,
        max(speed) FILTER (WHERE abs(speed) < double('Infinity')) AS max_speed
    FROM IDENTIFIER(:database || '.telemetry')
    WHERE event_date BETWEEN date_from_unix_date(:first_day) AND date_from_unix_date(:last_day)
        AND timestamp >= :start_ms AND timestamp < :end_ms
    GROUP BY device_id
)
SELECT coalesce(state.id, week.device_id) AS device_id, state.id IS NOT NULL AS in_state,
    state.updated_at, state.speed, state.soc, coalesce(week.readings, 0) AS readings, week.last_ms, week.max_speed
FROM IDENTIFIER(:database || '.telemetry_latest') AS state FULL JOIN week ON state.id = week.device_id
"""


def fleet_overview(
    spark: SparkSession, start_ms: int, end_ms: int, database: str | None = None
) -> DataFrame:
    """Return each vehicle's latest state, full outer joined with its history aggregated over ``[start_ms, end_ms)``."""
    day_bounds = {"first_day": start_ms // DAY_MS, "last_day": (end_ms - 1) // DAY_MS}
    database = database or spark.catalog.currentDatabase()
    return spark.sql(
        FLEET_OVERVIEW_SQL,
        {"database": database, "start_ms": start_ms, "end_ms": end_ms, **day_bounds},
    )

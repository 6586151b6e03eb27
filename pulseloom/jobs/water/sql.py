"""DuckDB reference queries for the water gauge jobs."""

TIMESTAMPED_LEVELS = """
    SELECT *, if(ts BETWEEN 0 AND 4102444799, epoch_ms(ts * 1000), NULL) AS event_time
    FROM water_levels WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND height IS NOT NULL"""

COUNT_CHANGELOG = """
    WITH counted AS (
        SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n
        FROM water_levels WHERE sensor_id IS NOT NULL
    )
    SELECT seq, true AS is_add, sensor_id, n AS readings FROM counted
    UNION ALL SELECT seq, false, sensor_id, n - 1 FROM counted WHERE n > 1"""

GAUGE_TIMES = """
    SELECT sensor_id, ts FROM water_levels WHERE sensor_id IS NOT NULL AND ts IS NOT NULL"""

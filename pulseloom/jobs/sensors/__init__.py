"""Temperature sensors: selecting and routing readings, windows, alerts and exports."""

from pulseloom.jobs.sensors.alerts import (
    live_jump_alerts,
    live_rise_alerts,
    sensor_alert_backfill,
    sensor_jump_alerts,
    sensor_rise_alerts,
)
from pulseloom.jobs.sensors.exports import (
    export_sensor_files,
    index_reading_counts,
    live_temperature_hash,
    live_temperature_table,
    sensor_hash_store,
    sensor_search_append,
    sensor_table_upsert,
    sensor_text_files,
)
from pulseloom.jobs.sensors.forecast import (
    sensor_forecast_alerts,
    sensor_forecast_model,
)
from pulseloom.jobs.sensors.lateness import (
    live_window_min,
    sensor_late_rows,
    sensor_window_firings,
    sensor_window_min,
)
from pulseloom.jobs.sensors.live_windows import (
    live_arrival_windows,
    live_count_windows,
    live_sessions,
    live_tumbling_windows,
    sensor_arrival_windows_stream,
    sensor_count_windows_stream,
    sensor_sessions_stream,
    sensor_tumbling_average_stream,
    sensor_window_coldest_stream,
)
from pulseloom.jobs.sensors.monitors import (
    live_sensor_deadlines,
    live_sensor_profiles,
    sensor_state_profile,
    sensor_timer_deadlines,
)
from pulseloom.jobs.sensors.running import (
    live_moving_average,
    live_running_minimums,
    sensor_moving_average,
    sensor_moving_average_stream,
    sensor_running_coldest,
    sensor_running_coldest_stream,
    sensor_running_min,
    sensor_running_min_stream,
    sensor_running_reduce,
)
from pulseloom.jobs.sensors.selection import (
    sensor_branch_union,
    sensor_health_status,
    sensor_id_hash,
    sensor_id_tokens,
    sensor_label_map,
    sensor_route_threshold,
    sensor_select_sql,
)
from pulseloom.jobs.sensors.windows import (
    sensor_arrival_windows,
    sensor_count_windows,
    sensor_sessions,
    sensor_tumbling_average,
    sensor_window_coldest,
)

__all__ = [
    "export_sensor_files",
    "index_reading_counts",
    "live_arrival_windows",
    "live_count_windows",
    "live_jump_alerts",
    "live_moving_average",
    "live_rise_alerts",
    "live_running_minimums",
    "live_sensor_deadlines",
    "live_sensor_profiles",
    "live_sessions",
    "live_temperature_hash",
    "live_temperature_table",
    "live_tumbling_windows",
    "live_window_min",
    "sensor_alert_backfill",
    "sensor_arrival_windows",
    "sensor_arrival_windows_stream",
    "sensor_branch_union",
    "sensor_count_windows",
    "sensor_count_windows_stream",
    "sensor_forecast_alerts",
    "sensor_forecast_model",
    "sensor_hash_store",
    "sensor_health_status",
    "sensor_id_hash",
    "sensor_id_tokens",
    "sensor_jump_alerts",
    "sensor_label_map",
    "sensor_late_rows",
    "sensor_moving_average",
    "sensor_moving_average_stream",
    "sensor_rise_alerts",
    "sensor_route_threshold",
    "sensor_running_coldest",
    "sensor_running_coldest_stream",
    "sensor_running_min",
    "sensor_running_min_stream",
    "sensor_running_reduce",
    "sensor_search_append",
    "sensor_select_sql",
    "sensor_sessions",
    "sensor_sessions_stream",
    "sensor_state_profile",
    "sensor_table_upsert",
    "sensor_text_files",
    "sensor_timer_deadlines",
    "sensor_tumbling_average",
    "sensor_tumbling_average_stream",
    "sensor_window_coldest",
    "sensor_window_coldest_stream",
    "sensor_window_firings",
    "sensor_window_min",
]

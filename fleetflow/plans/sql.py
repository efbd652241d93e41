"""Shared SQL text for the check queries kept beside each report.

The check SQL states what a report returns in plain DuckDB SQL over the stored
tables (registered as views under their table names); the tests compare each report
with it.  ``LOG_CTE`` is the merged, de-duplicated scan log those queries start from.
"""

LOG_CTE = """
log AS (
  SELECT DISTINCT * FROM (
    SELECT event_id, trolley_id, user_id, location_id, action, event_ts, latitude, longitude,
           created_at, condition, source, dwell_minutes
    FROM trolley_events
    UNION ALL
    SELECT event_id, trolley_id, user_id, location_id, action, event_ts, latitude, longitude,
           created_at, 'good', 'app_user', CAST(NULL AS DECIMAL(18,1))
    FROM trolley_events_v1))
"""

def local_date(ts: str) -> str:
    return f"CAST(timezone('Australia/Melbourne', {ts}) AS DATE)"


def local_hour(ts: str) -> str:
    return f"CAST(hour(timezone('Australia/Melbourne', {ts})) AS INTEGER)"

-- Sessions starting in each UTC hour of each day.
WITH s AS (
  SELECT session_id, timezone('UTC', min(action_time)) AS t
  FROM user_visit_action WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT CAST(t AS DATE) AS date, CAST(hour(t) AS INTEGER) AS hour, count(*) AS session_count
FROM s WHERE t IS NOT NULL GROUP BY 1, 2

-- Each active day of a user with the latest one before it, found by a join instead of a window.
WITH days AS (
  SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day FROM user_visit_action
  WHERE user_id IS NOT NULL AND action_time IS NOT NULL
),
gaps AS (
  SELECT d.user_id, d.day, min(d.day - e.day) AS gap_days
  FROM days d JOIN days e ON d.user_id = e.user_id AND e.day < d.day GROUP BY d.user_id, d.day
)
SELECT CAST(gap_days AS INTEGER) AS gap_days, count(*) AS returns, count(DISTINCT user_id) AS users
FROM gaps GROUP BY gap_days

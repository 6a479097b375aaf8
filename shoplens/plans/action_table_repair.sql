-- Per day of the actions: how many there are, and what repeated and late deliveries the log had of them.
WITH deliveries AS (
  SELECT * EXCLUDE (date), min(date) AS delivered, count(*) AS n FROM user_visit_action GROUP BY ALL
),
days AS (SELECT coalesce(CAST(action_time AS DATE), delivered) AS day, delivered, n FROM deliveries)
SELECT day, count(*) AS actions, CAST(sum(n - 1) AS BIGINT) AS removed_rows,
       count(*) FILTER (WHERE delivered > day) AS late_actions
FROM days GROUP BY day

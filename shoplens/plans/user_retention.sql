-- Active users per cohort (day of first activity) and day since, by self-join on distinct days.
WITH days AS (
  SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day FROM user_visit_action
  WHERE user_id IS NOT NULL AND action_time IS NOT NULL
),
cohorts AS (SELECT user_id, min(day) AS cohort_date FROM days GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_after, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day, cohort_size

-- Actions before a session's first payment, found by a running count of payments.
WITH marked AS (
  SELECT session_id, action_time, search_keyword,
         count(pay_category_ids) OVER (PARTITION BY session_id ORDER BY action_time) AS payments,
         count(pay_category_ids) OVER (PARTITION BY session_id) AS all_payments
  FROM user_visit_action WHERE session_id IS NOT NULL AND action_time IS NOT NULL
),
sessions AS (
  SELECT session_id, count(*) FILTER (payments = 0) AS steps,
         count(*) FILTER (payments = 0 AND search_keyword <> '') > 0 AS searched,
         epoch(min(action_time) FILTER (payments > 0)) - epoch(min(action_time)) AS seconds
  FROM marked WHERE all_payments > 0 GROUP BY session_id
)
SELECT steps, count(*) AS sessions, count(*) FILTER (searched) AS searching_sessions, avg(seconds) AS mean_seconds
FROM sessions GROUP BY steps

-- Clicks and visitors so far, and first-time visitors, at every moment with activity.
WITH moments AS (
  SELECT action_time, count(click_category_id) AS clicks
  FROM user_visit_action WHERE action_time IS NOT NULL GROUP BY action_time
),
newcomers AS (
  SELECT first_time, count(*) AS visitors
  FROM (SELECT user_id, min(action_time) AS first_time FROM user_visit_action
        WHERE user_id IS NOT NULL AND action_time IS NOT NULL GROUP BY user_id)
  GROUP BY first_time
)
SELECT action_time, CAST(sum(clicks) OVER so_far AS BIGINT) AS clicks_so_far,
       coalesce(visitors, 0) AS new_visitors,
       CAST(sum(coalesce(visitors, 0)) OVER so_far AS BIGINT) AS visitors_so_far
FROM moments LEFT JOIN newcomers ON first_time = action_time
WINDOW so_far AS (ORDER BY action_time)

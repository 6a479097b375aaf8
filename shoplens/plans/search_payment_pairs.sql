-- Each user's searches lined up with their payments by position.
WITH known AS (SELECT * FROM user_visit_action WHERE user_id IS NOT NULL AND action_time IS NOT NULL),
searches AS (
  SELECT user_id, action_time AS search_time, search_keyword,
         row_number() OVER (PARTITION BY user_id ORDER BY action_time, search_keyword) AS position
  FROM known WHERE search_keyword <> ''
),
payments AS (
  SELECT user_id, action_time AS pay_time, pay_category_ids,
         row_number() OVER (PARTITION BY user_id ORDER BY action_time, pay_category_ids) AS position
  FROM known WHERE pay_category_ids IS NOT NULL
)
SELECT user_id, position, search_time, search_keyword, pay_time, pay_category_ids
FROM searches JOIN payments USING (user_id, position)

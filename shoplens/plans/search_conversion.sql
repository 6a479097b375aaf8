-- Sessions per keyword, and those with a click, order or payment at or after their first search of it.
WITH known AS (
  SELECT * FROM user_visit_action WHERE session_id IS NOT NULL AND action_time IS NOT NULL
),
searches AS (
  SELECT session_id, search_keyword, min(action_time) AS searched FROM known
  WHERE search_keyword IS NOT NULL AND search_keyword <> '' GROUP BY session_id, search_keyword
),
later AS (
  SELECT s.search_keyword, s.session_id,
         bool_or(k.click_category_id IS NOT NULL) AS clicked,
         bool_or(k.order_category_ids IS NOT NULL) AS ordered,
         bool_or(k.pay_category_ids IS NOT NULL) AS paid
  FROM searches s JOIN known k ON k.session_id = s.session_id AND k.action_time >= s.searched
  GROUP BY s.search_keyword, s.session_id
)
SELECT search_keyword, count(*) AS search_sessions,
       count(*) FILTER (WHERE clicked) AS click_sessions, count(*) FILTER (WHERE ordered) AS order_sessions,
       count(*) FILTER (WHERE paid) AS pay_sessions, count(*) FILTER (WHERE paid) / count(*) AS pay_rate
FROM later GROUP BY search_keyword

-- One summary row per session over every action with a session id.
SELECT
  session_id,
  min(user_id) AS user_id,
  coalesce(list_sort(list_distinct(list(CASE WHEN search_keyword <> '' THEN search_keyword END))), []) AS search_keywords,
  coalesce(list_sort(list_distinct(list(click_category_id))), []) AS click_category_ids,
  min(action_time) AS start_time,
  CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS visit_length,
  count(*) AS step_length
FROM user_visit_action
WHERE session_id IS NOT NULL
GROUP BY session_id

-- How far each session gets along the target page flow of each page task without a detour.
WITH tasks AS (
  SELECT task_id, CASE WHEN json_valid(task_param) THEN task_param END AS j
  FROM analysis_task WHERE task_type = 'page'
),
flows AS (
  SELECT task_id, TRY_CAST(json_extract_string(j, '$.startDate[0]') AS DATE) AS start_date,
         TRY_CAST(json_extract_string(j, '$.endDate[0]') AS DATE) AS end_date,
         list_transform(list_filter(string_split(json_extract_string(j, '$.targetPageFlow[0]'), ','), lambda x: x <> ''),
                        lambda x: TRY_CAST(x AS BIGINT)) AS flow
  FROM tasks
),
walks AS (  -- all pages of a session in order
  SELECT task_id, flow, session_id, list(page_id ORDER BY action_time, page_id) AS pages
  FROM user_visit_action JOIN flows ON date BETWEEN start_date AND end_date AND len(flow) >= 2
  WHERE session_id IS NOT NULL AND action_time IS NOT NULL
  GROUP BY ALL
),
depths AS (
  SELECT task_id, flow, session_id,
         list_max(list_transform(range(1, len(pages) + 1), lambda i: list_max(list_transform(
             range(0, len(flow) + 1), lambda n: CASE WHEN pages[i:i + n - 1] = flow[1:n] THEN n ELSE 0 END)))) AS depth
  FROM walks
)
SELECT task_id, session_id, CAST(depth AS INTEGER) AS depth, depth = len(flow) AS completed
FROM depths WHERE depth > 0

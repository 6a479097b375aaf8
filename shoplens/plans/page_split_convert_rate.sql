-- Per page task and flow step: direct transitions, views of the first page and their rate.
WITH tp AS (
WITH t AS (
  SELECT task_id, task_type,
         json_valid(task_param) AND task_param IS NOT NULL AS ok,
         CASE WHEN json_valid(task_param) THEN task_param END AS j
  FROM analysis_task
),
v AS (
  SELECT task_id, task_type, coalesce(ok, false) AS ok,
         json_extract_string(j, '$.startDate[0]') AS sd, json_extract_string(j, '$.endDate[0]') AS ed,
         json_extract_string(j, '$.startAge[0]') AS sa, json_extract_string(j, '$.endAge[0]') AS ea,
         json_extract_string(j, '$.professionals[0]') AS pr, json_extract_string(j, '$.cities[0]') AS ci,
         json_extract_string(j, '$.sex[0]') AS sx, json_extract_string(j, '$.keywords[0]') AS kw,
         json_extract_string(j, '$.categoryIds[0]') AS ca, json_extract_string(j, '$.targetPageFlow[0]') AS pf
  FROM t
)
SELECT task_id, task_type,
       ok AND TRY_CAST(sd AS DATE) IS NOT NULL AND TRY_CAST(ed AS DATE) IS NOT NULL AS valid,
       TRY_CAST(sd AS DATE) AS start_date, TRY_CAST(ed AS DATE) AS end_date,
       TRY_CAST(sa AS INTEGER) AS start_age, TRY_CAST(ea AS INTEGER) AS end_age,
       list_filter(string_split(pr, ','), lambda x: x <> '') AS professionals,
       list_filter(string_split(ci, ','), lambda x: x <> '') AS cities,
       sx AS sex,
       list_filter(string_split(kw, ','), lambda x: x <> '') AS keywords,
       list_transform(list_filter(string_split(ca, ','), lambda x: x <> ''), lambda x: TRY_CAST(x AS BIGINT)) AS category_ids,
       list_transform(list_filter(string_split(pf, ','), lambda x: x <> ''), lambda x: TRY_CAST(x AS BIGINT)) AS target_page_flow
FROM v
),
p AS (SELECT * FROM tp WHERE valid AND task_type = 'page' AND len(target_page_flow) >= 2),
steps AS (
  SELECT task_id, CAST(i AS INTEGER) AS step, target_page_flow[i] AS from_page, target_page_flow[i + 1] AS to_page
  FROM (SELECT task_id, target_page_flow, unnest(range(1, len(target_page_flow))) AS i FROM p)
),
a AS (
  SELECT p.task_id, u.session_id, u.action_time, u.page_id
  FROM user_visit_action u JOIN p ON u.date BETWEEN p.start_date AND p.end_date
  WHERE u.session_id IS NOT NULL AND u.action_time IS NOT NULL
),
m AS (
  SELECT task_id, page_id, lead(page_id) OVER (PARTITION BY task_id, session_id ORDER BY action_time, page_id) AS next_page
  FROM a
),
tr AS (
  SELECT s.task_id, s.step, count(m.page_id) AS transitions
  FROM steps s LEFT JOIN m ON m.task_id = s.task_id AND m.page_id = s.from_page AND m.next_page = s.to_page
  GROUP BY s.task_id, s.step
),
fv AS (
  SELECT s.task_id, s.step, count(a.page_id) AS from_views
  FROM steps s LEFT JOIN a ON a.task_id = s.task_id AND a.page_id = s.from_page
  GROUP BY s.task_id, s.step
)
SELECT s.task_id, s.step, s.from_page, s.to_page, tr.transitions, fv.from_views,
       CASE WHEN fv.from_views > 0 THEN tr.transitions / fv.from_views END AS rate
FROM steps s JOIN tr USING (task_id, step) JOIN fv USING (task_id, step)

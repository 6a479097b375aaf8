-- Per valid session task: session count and half-up ratios of each length bucket.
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
p AS (SELECT * FROM tp WHERE valid AND task_type = 'session'),
a AS (
  SELECT p.task_id, u.*
  FROM user_visit_action u JOIN p ON u.date BETWEEN p.start_date AND p.end_date
),
s AS (
  SELECT task_id, session_id, min(user_id) AS user_id,
         coalesce(list_sort(list_distinct(list(CASE WHEN search_keyword <> '' THEN search_keyword END))), []) AS search_keywords,
         coalesce(list_sort(list_distinct(list(click_category_id))), []) AS click_category_ids,
         min(action_time) AS start_time,
         CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT) AS visit_length,
         count(*) AS step_length
  FROM a WHERE session_id IS NOT NULL GROUP BY task_id, session_id
),
ts AS (
  SELECT s.task_id, s.session_id, s.user_id, s.search_keywords, s.click_category_ids, s.start_time,
         s.visit_length, s.step_length, ui.age, ui.professional, ui.city, ui.sex
  FROM s JOIN user_info ui ON s.user_id = ui.user_id JOIN p ON p.task_id = s.task_id
  WHERE (p.start_age IS NULL OR p.end_age IS NULL OR coalesce(ui.age BETWEEN p.start_age AND p.end_age, false))
    AND (p.professionals IS NULL OR coalesce(list_contains(p.professionals, ui.professional), false))
    AND (p.cities IS NULL OR coalesce(list_contains(p.cities, ui.city), false))
    AND (p.sex IS NULL OR coalesce(ui.sex = p.sex, false))
    AND (p.keywords IS NULL OR coalesce(list_has_any(s.search_keywords, p.keywords), false))
    AND (p.category_ids IS NULL OR coalesce(list_has_any(s.click_category_ids, p.category_ids), false))
),
fa AS (
  SELECT a.* FROM a WHERE EXISTS (SELECT 1 FROM ts WHERE ts.task_id = a.task_id AND ts.session_id = a.session_id)
),
k AS (
  SELECT task_id, count(*) AS n,
    count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3) AS v_1s_3s,
    count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6) AS v_4s_6s,
    count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9) AS v_7s_9s,
    count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30) AS v_10s_30s,
    count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60) AS v_30s_60s,
    count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180) AS v_1m_3m,
    count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600) AS v_3m_10m,
    count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800) AS v_10m_30m,
    count(*) FILTER (WHERE visit_length >= 1801) AS v_30m,
    count(*) FILTER (WHERE step_length BETWEEN 1 AND 3) AS s_1_3,
    count(*) FILTER (WHERE step_length BETWEEN 4 AND 6) AS s_4_6,
    count(*) FILTER (WHERE step_length BETWEEN 7 AND 9) AS s_7_9,
    count(*) FILTER (WHERE step_length BETWEEN 10 AND 30) AS s_10_30,
    count(*) FILTER (WHERE step_length BETWEEN 31 AND 60) AS s_30_60,
    count(*) FILTER (WHERE step_length >= 61) AS s_60
  FROM ts GROUP BY task_id
)
SELECT p.task_id, CAST(coalesce(k.n, 0) AS BIGINT) AS session_count,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.v_1s_3s + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS visit_length_1s_3s_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.v_4s_6s + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS visit_length_4s_6s_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.v_7s_9s + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS visit_length_7s_9s_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.v_10s_30s + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS visit_length_10s_30s_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.v_30s_60s + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS visit_length_30s_60s_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.v_1m_3m + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS visit_length_1m_3m_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.v_3m_10m + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS visit_length_3m_10m_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.v_10m_30m + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS visit_length_10m_30m_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.v_30m + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS visit_length_30m_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.s_1_3 + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS step_length_1_3_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.s_4_6 + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS step_length_4_6_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.s_7_9 + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS step_length_7_9_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.s_10_30 + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS step_length_10_30_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.s_30_60 + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS step_length_30_60_ratio,
  CASE WHEN coalesce(k.n, 0) > 0 THEN CAST(floor((200 * k.s_60 + k.n) // (2 * k.n)) AS DOUBLE) / 100 END AS step_length_60_ratio
FROM p LEFT JOIN k ON k.task_id = p.task_id

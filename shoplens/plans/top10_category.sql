-- Per valid session task: the ten categories with most clicks, then orders, then payments.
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
hits AS (
  SELECT task_id, session_id, click_category_id AS category_id, 1 AS c, 0 AS o, 0 AS q
  FROM fa WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT task_id, session_id, TRY_CAST(trim(e) AS BIGINT), 0, 1, 0
  FROM (SELECT task_id, session_id, unnest(string_split(order_category_ids, ',')) AS e FROM fa
        WHERE order_category_ids IS NOT NULL)
  WHERE trim(e) <> '' AND TRY_CAST(trim(e) AS BIGINT) IS NOT NULL
  UNION ALL
  SELECT task_id, session_id, TRY_CAST(trim(e) AS BIGINT), 0, 0, 1
  FROM (SELECT task_id, session_id, unnest(string_split(pay_category_ids, ',')) AS e FROM fa
        WHERE pay_category_ids IS NOT NULL)
  WHERE trim(e) <> '' AND TRY_CAST(trim(e) AS BIGINT) IS NOT NULL
),
funnel AS (
  SELECT task_id, category_id, CAST(sum(c) AS BIGINT) AS click_count,
         CAST(sum(o) AS BIGINT) AS order_count, CAST(sum(q) AS BIGINT) AS pay_count
  FROM hits GROUP BY task_id, category_id
),
top10 AS (
  SELECT task_id, category_id, click_count, order_count, pay_count FROM (
    SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY click_count DESC, order_count DESC,
                                 pay_count DESC, category_id) AS r FROM funnel) WHERE r <= 10
),
top_sessions AS (
  SELECT task_id, category_id, session_id, click_count FROM (
    SELECT f.task_id, f.click_category_id AS category_id, f.session_id, count(*) AS click_count,
           row_number() OVER (PARTITION BY f.task_id, f.click_category_id ORDER BY count(*) DESC, f.session_id) AS r
    FROM fa f JOIN top10 t ON t.task_id = f.task_id AND t.category_id = f.click_category_id
    GROUP BY f.task_id, f.click_category_id, f.session_id) WHERE r <= 10
)
SELECT * FROM top10

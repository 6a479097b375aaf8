-- Per area task: the three most clicked products of each area, with cities and product details.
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
p AS (SELECT * FROM tp WHERE valid AND task_type = 'area'),
c AS (
  SELECT p.task_id, ci.area, ci.city_name, u.click_product_id AS product_id
  FROM user_visit_action u JOIN p ON u.date BETWEEN p.start_date AND p.end_date
  JOIN city_info ci ON ci.city_id = u.city_id
  WHERE u.click_product_id IS NOT NULL
),
per AS (
  SELECT task_id, area, product_id, count(*) AS click_count,
         array_to_string(list_sort(list_distinct(list(city_name))), ',') AS city_infos
  FROM c GROUP BY task_id, area, product_id
),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id, area ORDER BY click_count DESC, product_id) AS r FROM per)
  WHERE r <= 3
)
SELECT t.task_id, t.area,
       CASE t.area WHEN 'East' THEN 'A' WHEN 'North' THEN 'A' WHEN 'South' THEN 'A'
                   WHEN 'Central' THEN 'B' WHEN 'Northeast' THEN 'B' ELSE 'C' END AS area_level,
       t.product_id, t.city_infos, t.click_count, pi.product_name,
       CASE WHEN json_valid(pi.extend_info) THEN TRY_CAST(json_extract(pi.extend_info, '$.product_status') AS INTEGER) END AS product_status
FROM top t LEFT JOIN product_info pi ON pi.product_id = t.product_id

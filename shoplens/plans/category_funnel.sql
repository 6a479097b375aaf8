-- Clicks, orders and payments per category over the whole action log.
WITH hits AS (
  SELECT click_category_id AS category_id, 1 AS c, 0 AS o, 0 AS p
  FROM user_visit_action WHERE click_category_id IS NOT NULL
  UNION ALL
  SELECT TRY_CAST(trim(e) AS BIGINT), 0, 1, 0
  FROM (SELECT unnest(string_split(order_category_ids, ',')) AS e FROM user_visit_action
        WHERE order_category_ids IS NOT NULL)
  WHERE trim(e) <> '' AND TRY_CAST(trim(e) AS BIGINT) IS NOT NULL
  UNION ALL
  SELECT TRY_CAST(trim(e) AS BIGINT), 0, 0, 1
  FROM (SELECT unnest(string_split(pay_category_ids, ',')) AS e FROM user_visit_action
        WHERE pay_category_ids IS NOT NULL)
  WHERE trim(e) <> '' AND TRY_CAST(trim(e) AS BIGINT) IS NOT NULL
)
SELECT category_id, CAST(sum(c) AS BIGINT) AS click_count, CAST(sum(o) AS BIGINT) AS order_count,
       CAST(sum(p) AS BIGINT) AS pay_count
FROM hits GROUP BY category_id

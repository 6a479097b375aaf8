-- Orders per product, and those by users without any payment for the product.
WITH ordered AS (
  SELECT user_id, TRY_CAST(trim(id) AS BIGINT) AS product_id
  FROM (SELECT user_id, unnest(string_split(order_product_ids, ',')) AS id FROM user_visit_action)
),
paid AS (
  SELECT DISTINCT user_id, TRY_CAST(trim(id) AS BIGINT) AS product_id
  FROM (SELECT user_id, unnest(string_split(pay_product_ids, ',')) AS id FROM user_visit_action)
)
SELECT o.product_id, count(*) AS orders, count(*) FILTER (p.user_id IS NULL) AS unpaid_orders,
       count(DISTINCT o.user_id) FILTER (p.user_id IS NULL) AS users_without_payment
FROM ordered o LEFT JOIN paid p ON p.user_id = o.user_id AND p.product_id = o.product_id
WHERE o.user_id IS NOT NULL AND o.product_id IS NOT NULL GROUP BY o.product_id
